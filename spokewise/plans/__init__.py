"""Job and query entry points. Each takes a SparkSession and the input data directory.

A plan reads its tables, applies operators and returns a DataFrame. Plans that write outputs also
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory holds reference SQL for the exact results, which the tests compare against.
"""
