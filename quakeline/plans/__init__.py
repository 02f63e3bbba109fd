"""Jobs: each composes sources and operators into one unit a data team runs.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables as ``<root>/<name>.parquet``, and returns a DataFrame.
"""
