"""Streaming jobs that incrementally update stored tables as files arrive in a raw table's folder.

Each job processes the available files, then stops. Rerun it with the same ``output_dir``, on a
schedule or after a failure, and it resumes from its checkpoint with exactly-once semantics.
With ``spark.cineshard.streaming.interval`` set, it keeps running instead.
"""
