"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package. See README.md in this directory.
"""
