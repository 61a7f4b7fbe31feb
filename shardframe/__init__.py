"""shardframe: partitioned layouts, fragment queries, sorts, joins and searches on Spark.

Every public function takes and returns Spark DataFrames (or paths of datasets that
Spark reads and writes). Nothing is computed on the driver beyond small metadata:
layout descriptions, per-file row counts and scalar bounds.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
