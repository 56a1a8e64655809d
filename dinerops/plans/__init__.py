"""Jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, data_dir)``; tables are read from
``<data_dir>/<table>.parquet`` with their declared schemas.
"""
