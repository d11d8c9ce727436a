"""Batch jobs, grouped by subject area.

Every job takes a SparkSession and the source table directory, and returns its result as a
DataFrame. Jobs that write a table also take a ``target`` and return the written data.
"""
