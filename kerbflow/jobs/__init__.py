"""Batch jobs.

A job takes a SparkSession and the folder of its input tables, and returns a DataFrame. A job that
writes tables also takes an ``output_dir``, which can be the input folder of a downstream job.
"""
