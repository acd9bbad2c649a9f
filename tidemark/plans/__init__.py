"""Whole jobs and named queries.

Each query function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.  Jobs with sinks take their
output locations as arguments.
"""
