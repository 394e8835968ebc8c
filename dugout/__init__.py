"""dugout: baseball box scores and fantasy-league ownership on Spark.

The package turns raw schedule and box-score feeds, a fantasy league's
transaction log and its player registry into modelled tables: a signed
transaction ledger, a type-2 ownership history, scored box scores and the
flagship table that credits every performance to the fantasy team that owned
the player at game time.

Layout:

* ``functions`` - column expressions (name rules, timestamp parsing, scoring).
* ``operators`` - reusable DataFrame operators (latest row per key, ordered
  neighbours that survive hot keys, the binned point-in-time join, profiles).
* ``sources`` - reading and writing stored tables and landed files.
* ``plans`` - the models and reports, each a DataFrame -> DataFrame function.
* ``streaming`` - incremental refresh with Structured Streaming.
* ``jobs`` - runnable entry points taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
