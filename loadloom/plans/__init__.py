"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``. Pass the same directory again to resume or overwrite a run.
If it is omitted, the job starts from scratch in the session's shared directory.
"""
