"""Read inputs, publish outputs and incrementally update tables on shared storage."""
