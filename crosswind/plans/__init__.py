"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job use a temporary warehouse and return what the job wrote. Most queries also have a reference SQL
definition in ``sql/``, which the tests validate them against.
"""
