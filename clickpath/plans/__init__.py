"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the input tables. Jobs that persist tables or models also take ``out_dir``;
if it is omitted, they start from empty state in a temporary directory under
``spark.checkpoint.dir`` that exists for the lifetime of the Spark application.
"""
