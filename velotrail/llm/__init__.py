"""Jobs that prepare text for training language models: filters, de-duplication, sharding, tokenising.

Every operator takes DataFrames and column names and returns a DataFrame. ``queries`` holds
one ready job per operator over a folder of tables. Where an operator writes intermediate
tables, it puts them under ``spark.checkpoint.dir``.
"""
