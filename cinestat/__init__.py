"""Film-catalogue analytics on Apache Spark.

Landed film records (nested JSON-shaped rows) are cleaned into one typed
catalogue row per released film, enriched with profit and return on
investment, and summarised into rankings, searches, franchise and director
reports, chart datasets and yearly trends.  A JSON delivery feed can be
ingested in batch or with Structured Streaming, upserting each film so the
newest fetch wins.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so the work runs on the cluster.
"""

__version__ = "0.1.0"
