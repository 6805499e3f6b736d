"""deptrail: dependency usage over time, computed with Spark.

The library reads the landed history of package manifests of many code
repositories, derives when each dependency was added, updated or removed,
builds a time-aware dependency graph and reports how many packages used each
library on any day. Everything is expressed with DataFrames so that Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
