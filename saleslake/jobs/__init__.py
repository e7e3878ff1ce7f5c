"""Named jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the order system's tables as ``{table}.parquet``.
Jobs that write the lake create a fresh lake folder of their own under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""
