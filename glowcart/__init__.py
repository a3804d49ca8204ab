"""glowcart: clickstream analytics and product recommendation for a members-only shop, on Spark.

Every public function takes and returns DataFrames (or paths for sources and sinks) and builds a
declarative plan, so Catalyst prunes columns, pushes filters to the Parquet scan and picks join
strategies; Python runs on executors only in the few operators that need per-partition numpy work.
"""

__version__ = "0.1.0"
