"""End-to-end jobs.

Each job takes ``(spark, base)`` where ``base`` is a folder of ``<table>.parquet``
files, reads only the tables it needs and returns a DataFrame. Jobs that export
files write them under a fresh folder below ``spark.checkpoint.dir`` and return
the table read back from what they wrote.

Where a job's result can be stated in plain SQL, the module holds that SQL as a
constant (DuckDB dialect, tables as views under their own names); the tests run
it and compare.
"""
