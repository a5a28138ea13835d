"""Named reports and jobs over a folder of Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Any side outputs are written to a new
folder under ``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with
equivalent DuckDB SQL, used as an independent reference implementation in tests.
"""
