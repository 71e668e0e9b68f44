"""Batch jobs that keep tables up to date.

Each job takes a SparkSession, the input table directory and an ``out_dir``, and returns the data it wrote.
Rerunning a job with the same ``out_dir`` resumes where it left off. If ``out_dir`` is omitted, the job
uses a new directory under ``spark.checkpoint.dir``.
"""
