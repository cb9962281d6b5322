"""tillroll: customer and basket analytics on invoice lines, built on Spark.

The package turns a table of invoice lines into a clean line table, sales
reports, recency / frequency / monetary (RFM) customer scores and segments,
reduced customer coordinates (PCA and Fisher discriminants), customer
clusters (k-means, k-medoids, DBSCAN, Ward), cluster validation and naming,
and association rules for cross-selling, overall and per segment.

Layout:

* ``functions``  column-level helpers (rounding, text normalisation, quantiles)
* ``operators``  DataFrame -> DataFrame transformations, one concern per module
* ``sources``    readers and writers for tables, sheet exports and rule files
* ``plans``      jobs that read the input tables and chain operators
* ``streaming``  Structured Streaming ingestion and running revenue
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
