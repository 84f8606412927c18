"""Sentiment analytics for short social posts on Spark.

The package ingests crawled posts into a staging table, cleans and tags them
by topic, builds labelled train and test sets, trains and evaluates
three-class classifiers (0 NEGATIVE, 1 NEUTRAL, 2 POSITIVE), publishes
predictions to a product table, applies retention, and reports on serving
logs. Everything is a DataFrame transformation; writers store the results.

Sub-packages:

- ``functions``: column builders (cleaners, label maps, probabilities, time).
- ``sources``: table readers and the JSON / CSV landing formats.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs and the named queries over a table folder.
- ``streaming``: Structured Streaming versions of ingest, scoring and counters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
