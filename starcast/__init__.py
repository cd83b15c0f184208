"""starcast: find fast-growing code repositories in public activity archives, on Spark.

Hourly archive lines become a validated event table (silver), daily per-repository
counts (gold), rolling 7-day features, 2-day-ahead growth labels, MLlib models,
scored snapshots and dashboard queries. Every step is a DataFrame transformation;
I/O lives in ``starcast.sources`` and the end-to-end jobs in ``starcast.plans`` and
``starcast.streaming``.
"""

__version__ = "0.1.0"
