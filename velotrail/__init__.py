"""Cycling telemetry analytics on Spark.

The package turns sensor samples, daily wellness records, calendar events and
GPX routes into ride summaries, slope profiles, model features and predictions.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, window functions and MLlib estimators, so the same code runs on a
laptop session and on a cluster.

Sub-packages:

* ``functions``  – column expressions (slope, bands, great-circle distance, labels, seeded draws)
* ``sources``    – table readers, payload and stream decoders, GPX parsing, file sinks
* ``operators``  – per-ride and per-route window pipelines, aggregations, selections
* ``ml``         – splits, scalers, window augmentation, route-time and power models
* ``plans``      – end-to-end jobs that read a folder of tables and return a DataFrame
* ``streaming``  – the incremental ride refresh built on Structured Streaming
"""

__version__ = "0.1.0"
