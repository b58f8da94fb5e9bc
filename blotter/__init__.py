"""blotter: Spark-native analytics over incident report tables.

The library turns a raw incident table (one row per report: when, where, what
kind, how severe, what outcome) and an incident message feed into summary
tables, rates, cross-tabulations, trends, live KPIs, data-quality reports,
K-means segments, a PCA view and a Ward grouping of cities.  Every job is a
DataFrame / Spark SQL / Structured Streaming plan; numpy runs only inside
Spark tasks for the distance kernels of K-means and the silhouette.
"""

__all__ = ["jobs"]
