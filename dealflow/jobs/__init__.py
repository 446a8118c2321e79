"""Batch entry points.

Every job takes a Spark session and ``data_dir``, the input table directory, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains reference SQL queries for the job results.
"""
