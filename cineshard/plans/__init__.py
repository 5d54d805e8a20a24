"""Queries over the cinema chain's tables.

Each query takes a SparkSession and ``data`` (a data directory or a :class:`cineshard.Tables`) and
returns a DataFrame.
"""
