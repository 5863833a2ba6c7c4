"""tracksight: user-behaviour analytics on Spark.

DataFrame-in, DataFrame-out operators for API request logs (time buckets,
per-series history features, isolation-forest anomaly scoring) and monthly
account panels (gap checks, look-ahead churn labels, history features,
chronological splits, boosted-tree churn models with threshold tuning,
evaluation and TreeSHAP attribution).

Subpackages:

* ``functions``  - column expressions shared by the operators
* ``sources``    - readers for Parquet tables, CSV logs, zipped archives and
  CSV panel exports
* ``operators``  - the DataFrame operators
* ``plans``      - end-to-end jobs that read tables from a data folder
* ``streaming``  - Structured Streaming jobs over the request log
"""

__version__ = "0.1.0"
