"""Predefined jobs that run on an election dataset.

A plan takes a SparkSession and the dataset directory, and returns its result as a DataFrame. Plans
that write tables or checkpoints also take ``work_dir``. Rerunning with the same ``work_dir`` resumes
or refreshes the output; if it is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""
