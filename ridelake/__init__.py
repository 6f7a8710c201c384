"""ridelake: Spark-native analytics for lakes of taxi trip records.

The package reads monthly trip files whose schemas drift across years,
audits that drift, derives time and duration features, removes invalid
trips and measures demand by day, hour and pickup zone.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune columns, push filters into the Parquet scan and plan
partial aggregation before each shuffle.

Layout:

* ``ridelake.sources``    - readers for the trip tables, the lake listing and streams
* ``ridelake.functions``  - column expressions: time parsing, durations, cleaning rules
* ``ridelake.operators``  - composable operators (features, cleaning, demand, audit, ...)
* ``ridelake.plans``      - end-to-end jobs taking ``(spark, base_dir)``
* ``ridelake.streaming``  - Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
