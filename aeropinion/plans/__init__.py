"""Named end-to-end jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
(models, sinks, stream checkpoints) do so under the shared checkpoint folder
of the session (``spark.checkpoint.dir``), in a fresh folder per run.
"""
