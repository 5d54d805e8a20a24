"""Batch jobs: the pipeline stages that write tables and files.

Each job takes a Spark session, the input ``data`` and an ``output_dir``, which defaults to a new
folder under ``spark.checkpoint.dir``. It returns a DataFrame read back from its output.
"""
