"""Jobs: compositions of the operators over the stored tables.

Each job function takes ``(spark, tables_dir, ...)`` where ``tables_dir``
holds the input tables as Parquet, and returns a DataFrame.
"""
