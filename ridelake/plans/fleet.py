"""Jobs on the yellow fleet as a whole: its flow between zones, its size at any minute and how it meets the green one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions import times
from ridelake.operators import cleaning, fleet, flow
from ridelake.plans.common import LIGHT_SQL, STRICT_SQL, cut_micros_sql, light_yellow, nan_sql
from ridelake.sources import tables


def zone_flow_rank(spark: SparkSession, base: str) -> DataFrame:
    """How much each location is a hub: where a cab that keeps following typical trips ends up."""
    return flow.flow_rank(light_yellow(spark, base))


def taxis_on_road(spark: SparkSession, base: str) -> DataFrame:
    """How many yellow taxis carry passengers at each full minute."""
    return fleet.taxis_on_road(cleaning.clean_strict(tables.yellow_trips(spark, base)))


def yellow_gap_at_green_pickup(spark: SparkSession, base: str) -> DataFrame:
    """For every green pickup, the last yellow pickup in its zone and how many seconds ago it was."""
    green = tables.green_trips(spark, base).select("PULocationID", "lpep_pickup_datetime", "source_path")
    found = fleet.last_pickup_before(green, tables.yellow_trips(spark, base))
    gap = times.whole_seconds("lpep_pickup_datetime") - times.whole_seconds("last_yellow_pickup")
    return found.select("PULocationID", "lpep_pickup_datetime", "last_yellow_pickup", gap.cast("bigint").alias("gap_seconds"), "source_path")


def near_duplicate_trips(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips that were delivered again, exactly or with small differences in times and total."""
    return fleet.near_repeats(tables.yellow_trips(spark, base)).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount",
        "source_path", "exact_copies", "near_copies")


def distance_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean yellow trips whose recorded distance is far out of line with other trips between the same zones."""
    trips = light_yellow(spark, base).select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "source_path")
    found = fleet.distance_outliers(trips)
    return found.select(*trips.columns[:-1], "pair_trips", "q1_distance", "q3_distance", "source_path")


# Reference SQL (DuckDB) for the jobs above.

TAXIS_ON_ROAD_SQL = f"""WITH trips AS (SELECT epoch_us(tpep_pickup_datetime) AS a, epoch_us(tpep_dropoff_datetime) AS b
  FROM yellow_trips WHERE {STRICT_SQL}),
minutes AS (SELECT unnest(generate_series((a + 59999999) // 60000000, (b - 1) // 60000000)) AS m FROM trips)
SELECT make_timestamp(m * 60000000) AS minute, COUNT(*) AS taxis FROM minutes GROUP BY 1"""

YELLOW_GAP_AT_GREEN_PICKUP_SQL = f"""WITH yellow AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS seen FROM yellow_trips),
found AS (SELECT g.PULocationID, lpep_pickup_datetime, seen AS last_yellow_pickup, source_path
  FROM green_trips g ASOF LEFT JOIN yellow y ON g.PULocationID = y.zone AND g.lpep_pickup_datetime >= y.seen)
SELECT PULocationID, lpep_pickup_datetime, last_yellow_pickup,
  ({cut_micros_sql("lpep_pickup_datetime")} - {cut_micros_sql("last_yellow_pickup")}) // 1000000 AS gap_seconds, source_path FROM found"""

_ALL = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, "
        "PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
        "total_amount, congestion_surcharge, Airport_fee, source_path")

NEAR_DUPLICATE_TRIPS_SQL = f"""WITH kinds AS (SELECT {_ALL}, COUNT(*) AS n FROM yellow_trips GROUP BY ALL),
points AS (SELECT *, row_number() OVER () AS id, epoch_us(tpep_pickup_datetime) AS up, epoch_us(tpep_dropoff_datetime) AS off,
  CASE WHEN total_amount IS NOT NULL AND NOT {nan_sql("total_amount")} THEN CAST(round(total_amount * 100) AS BIGINT) END AS paid FROM kinds),
near AS (SELECT a.id, SUM(b.n) AS copies FROM points a JOIN points b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
  AND a.id <> b.id AND abs(a.up - b.up) <= 60000000 AND abs(a.off - b.off) <= 60000000
  AND (abs(a.paid - b.paid) <= 100 OR (a.paid IS NULL AND b.paid IS NULL)) GROUP BY 1)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount, source_path,
  n - 1 AS exact_copies, CAST(coalesce(copies, 0) AS BIGINT) AS near_copies
FROM points LEFT JOIN near USING (id), unnest(generate_series(1, n)) WHERE n > 1 OR copies > 0"""


DISTANCE_OUTLIERS_SQL = f"""WITH trips AS (SELECT *, CAST(round(trip_distance * 100) AS BIGINT) AS d FROM yellow_trips WHERE {LIGHT_SQL}),
placed AS (SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY d) AS place,
  COUNT(*) OVER (PARTITION BY PULocationID, DOLocationID) AS n FROM trips),
quartiles AS (SELECT PULocationID, DOLocationID, n, MIN(d) FILTER (WHERE place = (n + 3) // 4) AS q1, MIN(d) FILTER (WHERE place = (3 * n + 3) // 4) AS q3
  FROM placed WHERE n >= 10 GROUP BY ALL)
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, n AS pair_trips, q1 / 100 AS q1_distance, q3 / 100 AS q3_distance, source_path
FROM trips JOIN quartiles USING (PULocationID, DOLocationID) WHERE d > q3 + 3 * (q3 - q1) OR d < q1 - 3 * (q3 - q1)"""
