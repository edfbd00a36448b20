"""Temporarily override the shared SparkSession's configuration in a test."""

from contextlib import contextmanager


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
