"""tillroll: retail analytics on Spark.

The package answers business questions over a retail chain's order feed,
catalogue, stock and flat sales extracts, plus searches over people and gym
activity records.  Every job is a Spark DataFrame plan: sources read typed
tables, operators hold the reusable relational building blocks, plans hold the
named analyses and loads, and streaming holds the incremental versions of the
order and line feeds.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
