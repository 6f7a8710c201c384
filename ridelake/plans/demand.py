"""Demand jobs over yellow trips (and green trips where named)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import paths, times
from ridelake.operators import anomalies, cleaning, demand, features, heatmap, lake, models, refresh, training, zones
from ridelake.plans.common import (
    DURATION_SQL,
    LIGHT_SQL,
    STRICT_SQL,
    folder_year_sql,
    hour_sql,
    light_yellow,
    nan_sql,
    output_path,
    parse_time_sql,
    strict_yellow_features,
    write_table,
)
from ridelake.session import job_dir
from ridelake.sources import tables


def hourly_demand_raw(spark: SparkSession, base: str) -> DataFrame:
    """Trips per pickup hour over every yellow trip, sorted by hour."""
    return demand.order_by_hour(demand.hourly_demand(tables.yellow_trips(spark, base)))


def hourly_demand_light(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean trips per pickup hour (the bar chart's data), sorted by hour."""
    return demand.order_by_hour(demand.hourly_demand(light_yellow(spark, base)))


def daily_demand(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean trips per calendar pickup date (the scatter plot's data); no gap filling."""
    return demand.daily_demand(light_yellow(spark, base))


def zone_hour_demand(spark: SparkSession, base: str) -> DataFrame:
    """Trips per (pickup zone, hour of day) over every yellow trip, nulls as their own groups."""
    return demand.zone_hour_demand(tables.yellow_trips(spark, base))


def top_zone_hours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 busiest (pickup zone, hour) cells over every yellow trip, ranked."""
    return demand.top_zone_hours(demand.zone_hour_demand(tables.yellow_trips(spark, base)), k=20)


def location_hour_demand(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean trips per (location, hour): the long form behind the heatmap."""
    return demand.location_hour_demand(light_yellow(spark, base))


def hourly_share(spark: SparkSession, base: str) -> DataFrame:
    """Each pickup hour's percentage of light-clean trips (the pie chart's data)."""
    return demand.hourly_share(demand.hourly_demand(light_yellow(spark, base)))


def location_totals(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean trips per non-null pickup location, summed over all hours."""
    return demand.location_totals(light_yellow(spark, base))


def top_locations(spark: SparkSession, base: str) -> DataFrame:
    """The 40 pickup locations with the most light-clean trips, ranked."""
    return demand.top_locations(demand.location_totals(light_yellow(spark, base)), k=40)


def demand_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean trip counts with a row per location and a column per hour of day."""
    return heatmap.demand_matrix_from_trips(light_yellow(spark, base))


def top_location_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of the 40 busiest zones, from one aggregation of the light-clean trips."""
    return heatmap.top_location_cells(light_yellow(spark, base), k=40)


def demand_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: log-scaled hourly pickups of the 40 busiest zones after light cleaning."""
    return heatmap.demand_heatmap(light_yellow(spark, base), k=40)


def yearly_demand_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """The flagship heatmap computed separately within each year folder."""
    light = light_yellow(spark, base).withColumn("year", paths.folder_year("source_path"))
    return heatmap.demand_heatmap_by(light, "year", k=40)


def weekday_hour_demand(spark: SparkSession, base: str) -> DataFrame:
    """Strictly clean trips per (weekday, hour) of pickup."""
    return demand.weekday_hour_demand(strict_yellow_features(spark, base), pickup="pickup_ts")


def top_od_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The 50 busiest pickup-to-drop-off zone pairs of light-clean trips, with mean distance."""
    return demand.top_od_pairs(light_yellow(spark, base), k=50)


def duration_stats_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Duration and distance statistics of strictly clean trips per pickup hour."""
    return demand.duration_stats_by_hour(strict_yellow_features(spark, base))


def average_hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Mean light-clean pickups per hour of day per observed day; always 24 rows."""
    return demand.average_hourly_demand(light_yellow(spark, base))


def borough_hour_demand(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean pickups per (borough, hour) through the zone lookup."""
    return zones.borough_hour_demand(light_yellow(spark, base), tables.taxi_zones(spark, base))


def top_locations_named(spark: SparkSession, base: str) -> DataFrame:
    """The 40 busiest pickup zones with trimmed zone and borough names, for labelling the heatmap."""
    top = demand.top_locations(demand.location_totals(light_yellow(spark, base)), k=40)
    return zones.name_locations(top, tables.taxi_zones(spark, base)).select(
        "rank", "location", "total_trips", "zone_name", "borough")


def airport_pickup_share(spark: SparkSession, base: str) -> DataFrame:
    """Per year folder, the share of light-clean pickups that start in airport zones."""
    light = light_yellow(spark, base).withColumn("year", paths.folder_year("source_path"))
    return zones.airport_pickup_share(light, tables.taxi_zones(spark, base))


def _yellow_green(spark: SparkSession, base: str, light: bool) -> DataFrame:
    parts = []
    for name, reader in (("yellow", tables.yellow_trips), ("green", tables.green_trips)):
        df = reader(spark, base)
        if light:
            df = cleaning.clean_light(df)
        parts.append(lake.canonical_trips(df, name))
    return lake.union_canonical(parts)


def monthly_demand_trend(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean trips and fares per calendar month of pickup for yellow and green taxis."""
    trips = _yellow_green(spark, base, light=True)
    return (trips.groupBy("dataset", times.month_start("pickup_ts").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare")))


def yellow_green_zone_share(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup zone, yellow and green trip counts and the green share."""
    return zones.fleet_zone_share(_yellow_green(spark, base, light=False))


def cross_era_hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Pickups per (year folder, hour) across legacy and modern yellow trips, times unified."""
    parts = [lake.canonical_trips(tables.legacy_trips(spark, base), "yellow"),
             lake.canonical_trips(tables.yellow_trips(spark, base), "yellow")]
    trips = lake.union_canonical(parts)
    return (trips.groupBy("year", times.pickup_hour("pickup_ts").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def zone_hour_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Zone-hours of light-clean yellow pickups far from the same weekday-hour of the last four weeks.

    Pickups outside the months that the lake's files cover are left out, so a
    stray timestamp years away neither opens nor stretches the span that is
    scored.
    """
    trips = models.in_covered_months(light_yellow(spark, base))
    return anomalies.zone_hour_anomalies(trips, weeks=4, threshold=3.0, min_change=5.0)


def trip_speed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean speed and share of implausibly fast trips per borough and pickup hour, over strictly clean trips."""
    return zones.trip_speed_profile(strict_yellow_features(spark, base), tables.taxi_zones(spark, base))


def refresh_zone_demand(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean pickups per zone and calendar hour, kept current by counting only new and changed monthly files.

    The table and the ledger of counted file versions stay in the job's folder.  A run
    over unchanged input only lists the tables' files.
    """
    def count(trips: DataFrame) -> DataFrame:
        return (trips.groupBy("source_path", "PULocationID", times.hour_slot("tpep_pickup_datetime").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("trip_count")))

    state = refresh.storage_state(spark, *[tables.table_path(base, name) for name in ("yellow_trips", "lake_files")])
    return refresh.refresh_counts(light_yellow(spark, base), tables.lake_files(spark, base), job_dir(spark, "refresh_zone_demand", base),
                                  count, state)


def demand_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean pickups with subtotals for every year, borough, zone and hour of day."""
    return demand.demand_subtotals(features.with_folder_year(light_yellow(spark, base)), tables.taxi_zones(spark, base))


def demand_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the table that a demand forecast learns from: pickups per zone and hour beside those an hour, a day and a week before."""
    found = training.demand_with_lags(light_yellow(spark, base), training.covered_months(tables.yellow_trips(spark, base)))
    return write_table(found, output_path(spark, "demand_training_table", base, "hours"))


# Reference SQL (DuckDB) for the jobs above.

DEMAND_TRAINING_TABLE_SQL = f"""WITH months AS (SELECT DISTINCT strptime(regexp_extract(source_path, '_([0-9]{{4}}-[0-9]{{2}})[.]parquet$', 1), '%Y-%m') AS month
  FROM yellow_trips),
hours AS (SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS slot, COUNT(*) AS n FROM yellow_trips WHERE {LIGHT_SQL} GROUP BY ALL),
slots AS (SELECT DISTINCT zone, slot + to_hours(lag) AS slot FROM hours, unnest([0, 1, 24, 168]) AS l(lag)),
looked AS (SELECT s.zone, s.slot, coalesce(h0.n, 0) AS n,
  {", ".join(f"CASE WHEN date_trunc('month', s.slot - to_hours({h})) IN (SELECT month FROM months) THEN coalesce(h{h}.n, 0) END AS lag_{h}h" for h in (1, 24, 168))}
  FROM slots s LEFT JOIN hours h0 ON h0.zone = s.zone AND h0.slot = s.slot
  {" ".join(f"LEFT JOIN hours h{h} ON h{h}.zone = s.zone AND h{h}.slot = s.slot - to_hours({h})" for h in (1, 24, 168))}
  WHERE date_trunc('month', s.slot) IN (SELECT month FROM months))
SELECT zone AS PULocationID, slot AS hour_start, CAST(hour(slot) AS INTEGER) AS pickup_hour, CAST(dayofweek(slot) + 1 AS INTEGER) AS pickup_dow,
  n AS trip_count, lag_1h, lag_24h, lag_168h FROM looked WHERE greatest(n, lag_1h, lag_24h, lag_168h) > 0"""

REFRESH_ZONE_DEMAND_SQL = f"""SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, COUNT(*) AS trip_count
FROM yellow_trips WHERE {LIGHT_SQL} GROUP BY 1, 2"""

DEMAND_SUBTOTALS_SQL = f"""SELECT CASE GROUPING(year, borough, location, pickup_hour) WHEN 15 THEN 'all' WHEN 7 THEN 'year'
    WHEN 3 THEN 'borough' WHEN 1 THEN 'zone' ELSE 'hour' END AS level, year, borough, location, pickup_hour, COUNT(*) AS trip_count
FROM (SELECT {folder_year_sql()} AS year, borough, PULocationID AS location, {hour_sql("tpep_pickup_datetime")} AS pickup_hour
  FROM yellow_trips LEFT JOIN taxi_zones ON location_id = PULocationID WHERE {LIGHT_SQL})
GROUP BY ROLLUP (year, borough, location, pickup_hour) HAVING COUNT(*) > 0"""

_P = "tpep_pickup_datetime"
_HOUR = hour_sql(_P)
_LIGHT_CELLS = f"""SELECT PULocationID AS location, {_HOUR} AS hour, COUNT(*) AS trip_count
FROM yellow_trips WHERE {LIGHT_SQL} GROUP BY 1, 2"""
_LIGHT_TOTALS = f"""SELECT PULocationID AS location, COUNT(*) AS total_trips
FROM yellow_trips WHERE {LIGHT_SQL} AND PULocationID IS NOT NULL GROUP BY 1"""
_TOP40 = f"""SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, location) AS INTEGER) AS rank,
  location, total_trips FROM ({_LIGHT_TOTALS}) ORDER BY total_trips DESC, location LIMIT 40"""
_HOUR_COUNTS = ",\n  ".join(f"COUNT(*) FILTER (WHERE {_HOUR} = {h}) AS h{h:02d}" for h in range(24))
_HOUR_LOGS = ",\n  ".join(f"ln(1 + h{h:02d}) AS h{h:02d}" for h in range(24))

HOURLY_DEMAND_RAW_SQL = f"SELECT {_HOUR} AS pickup_hour, COUNT(*) AS trip_count FROM yellow_trips GROUP BY 1"

HOURLY_DEMAND_LIGHT_SQL = (f"SELECT {_HOUR} AS pickup_hour, COUNT(*) AS trip_count FROM yellow_trips "
                           f"WHERE {LIGHT_SQL} GROUP BY 1")

DAILY_DEMAND_SQL = (f"SELECT CAST({_P} AS DATE) AS pickup_date, COUNT(*) AS trip_count FROM yellow_trips "
                    f"WHERE {LIGHT_SQL} GROUP BY 1")

ZONE_HOUR_DEMAND_SQL = (f"SELECT PULocationID, {_HOUR} AS pickup_hour, COUNT(*) AS trip_count "
                        f"FROM yellow_trips GROUP BY 1, 2")

TOP_ZONE_HOURS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID NULLS FIRST,
  pickup_hour NULLS FIRST) AS INTEGER) AS rank, PULocationID, pickup_hour, trip_count
FROM ({ZONE_HOUR_DEMAND_SQL})
ORDER BY trip_count DESC, PULocationID NULLS FIRST, pickup_hour NULLS FIRST LIMIT 20"""

LOCATION_HOUR_DEMAND_SQL = _LIGHT_CELLS

HOURLY_SHARE_SQL = f"""SELECT pickup_hour, trip_count, 100.0 * trip_count / SUM(trip_count) OVER () AS share_pct
FROM ({HOURLY_DEMAND_LIGHT_SQL})"""

LOCATION_TOTALS_SQL = _LIGHT_TOTALS

TOP_LOCATIONS_SQL = _TOP40

DEMAND_MATRIX_SQL = f"""SELECT PULocationID AS location,
  {_HOUR_COUNTS}
FROM yellow_trips WHERE {LIGHT_SQL} AND PULocationID IS NOT NULL GROUP BY 1"""

TOP_LOCATION_CELLS_SQL = f"""SELECT c.location, c.hour, c.trip_count FROM ({_LIGHT_CELLS}) c
WHERE c.location IN (SELECT location FROM ({_TOP40}))"""

DEMAND_HEATMAP_SQL = f"""WITH m AS (SELECT PULocationID AS location, COUNT(*) AS total_trips,
  {_HOUR_COUNTS}
FROM yellow_trips WHERE {LIGHT_SQL} AND PULocationID IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM m ORDER BY total_trips DESC, location LIMIT 40)
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, location) AS INTEGER) AS rank, location, total_trips,
  {_HOUR_LOGS}
FROM top"""

YEARLY_DEMAND_HEATMAP_SQL = f"""WITH m AS (SELECT {folder_year_sql()} AS year, PULocationID AS location,
  COUNT(*) AS total_trips,
  {_HOUR_COUNTS}
FROM yellow_trips WHERE {LIGHT_SQL} AND PULocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_trips DESC, location) AS INTEGER) AS rank
FROM m)
SELECT year, rank, location, total_trips,
  {_HOUR_LOGS}
FROM r WHERE rank <= 40"""

WEEKDAY_HOUR_DEMAND_SQL = f"""SELECT CAST(dayofweek({_P}) + 1 AS INTEGER) AS pickup_dow, {_HOUR} AS pickup_hour,
  COUNT(*) AS trip_count FROM yellow_trips WHERE {STRICT_SQL} GROUP BY 1, 2"""

TOP_OD_PAIRS_SQL = f"""WITH p AS (SELECT PULocationID, DOLocationID, COUNT(*) AS trip_count,
  AVG(trip_distance) AS avg_distance FROM yellow_trips
  WHERE {LIGHT_SQL} AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
  PULocationID, DOLocationID, trip_count, avg_distance
FROM p ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 50"""

DURATION_STATS_BY_HOUR_SQL = f"""SELECT {_HOUR} AS pickup_hour, COUNT(*) AS trips,
  AVG({DURATION_SQL}) AS avg_duration_min, MIN({DURATION_SQL}) AS min_duration_min,
  MAX({DURATION_SQL}) AS max_duration_min,
  AVG(CASE WHEN NOT {nan_sql('trip_distance')} THEN trip_distance END) AS avg_distance
FROM yellow_trips WHERE {STRICT_SQL} GROUP BY 1"""

AVERAGE_HOURLY_DEMAND_SQL = f"""WITH t AS (SELECT CAST({_P} AS DATE) AS d, {_HOUR} AS h FROM yellow_trips
  WHERE {LIGHT_SQL} AND {_P} IS NOT NULL),
days AS (SELECT COUNT(DISTINCT d) AS n FROM t),
hours AS (SELECT CAST(range AS INTEGER) AS pickup_hour FROM range(24))
SELECT hours.pickup_hour, CAST(COUNT(t.h) AS BIGINT) AS trip_count,
  CASE WHEN (SELECT n FROM days) > 0 THEN COUNT(t.h) / (SELECT n FROM days) ELSE 0.0 END AS avg_per_day
FROM hours LEFT JOIN t ON t.h = hours.pickup_hour GROUP BY hours.pickup_hour"""

BOROUGH_HOUR_DEMAND_SQL = f"""SELECT z.borough, {hour_sql("t." + _P)} AS pickup_hour, COUNT(*) AS trip_count
FROM yellow_trips t LEFT JOIN taxi_zones z ON z.location_id = t.PULocationID
WHERE {LIGHT_SQL} GROUP BY 1, 2"""

TOP_LOCATIONS_NAMED_SQL = f"""SELECT t.rank, t.location, t.total_trips,
  regexp_replace(z.zone, '^\\s+|\\s+$', '', 'g') AS zone_name,
  regexp_replace(z.borough, '^\\s+|\\s+$', '', 'g') AS borough
FROM ({_TOP40}) t LEFT JOIN taxi_zones z ON z.location_id = t.location"""

AIRPORT_PICKUP_SHARE_SQL = f"""WITH t AS (SELECT {folder_year_sql()} AS year, PULocationID FROM yellow_trips
  WHERE {LIGHT_SQL}),
a AS (SELECT location_id FROM taxi_zones
  WHERE lower(regexp_replace(service_zone, '^\\s+|\\s+$', '', 'g')) = 'airport')
SELECT year, COUNT(*) AS trips,
  CAST(COUNT(*) FILTER (WHERE PULocationID IN (SELECT location_id FROM a)) AS BIGINT) AS airport_trips,
  COUNT(*) FILTER (WHERE PULocationID IN (SELECT location_id FROM a)) / COUNT(*) AS airport_share
FROM t GROUP BY 1"""

MONTHLY_DEMAND_TREND_SQL = f"""SELECT dataset, CAST(date_trunc('month', ts) AS DATE) AS month_start,
  COUNT(*) AS trip_count, SUM(fare_amount) AS total_fare
FROM (SELECT 'yellow' AS dataset, tpep_pickup_datetime AS ts, fare_amount FROM yellow_trips WHERE {LIGHT_SQL}
      UNION ALL
      SELECT 'green', lpep_pickup_datetime, fare_amount FROM green_trips WHERE {LIGHT_SQL})
GROUP BY 1, 2"""

YELLOW_GREEN_ZONE_SHARE_SQL = """SELECT PULocationID,
  COUNT(*) FILTER (WHERE dataset = 'yellow') AS yellow_trips_n,
  COUNT(*) FILTER (WHERE dataset = 'green') AS green_trips_n,
  COUNT(*) FILTER (WHERE dataset = 'green') / COUNT(*) AS green_share
FROM (SELECT 'yellow' AS dataset, PULocationID FROM yellow_trips
      UNION ALL SELECT 'green', PULocationID FROM green_trips)
WHERE PULocationID IS NOT NULL GROUP BY 1"""

CROSS_ERA_HOURLY_DEMAND_SQL = f"""SELECT year, {hour_sql("ts")} AS pickup_hour, COUNT(*) AS trip_count
FROM (SELECT {folder_year_sql()} AS year, {parse_time_sql("pickup_datetime")} AS ts FROM legacy_trips
      UNION ALL SELECT {folder_year_sql()}, tpep_pickup_datetime FROM yellow_trips)
GROUP BY 1, 2"""

_NAMED_MONTH = "TRY_CAST(regexp_extract(source_path, '_([0-9]{4}-[0-9]{2})[.]parquet$', 1) || '-01' AS DATE)"

def zone_hour_anomalies_sql(weeks: int = 4, threshold: float = 3.0, min_change: float = 5.0) -> str:
    """DuckDB SQL for ``zone_hour_anomalies`` with the given parameters.

    Every count is compared with the same weekday-hours before it, looked up
    backwards; hours with no trips of their own come from the weeks after a
    counted hour.
    """
    w = float(weeks)
    m = f"(CAST(hs AS DOUBLE) / {w})"
    return f"""WITH span AS (
  SELECT min({_NAMED_MONTH}) AS lo, max({_NAMED_MONTH}) + INTERVAL 1 MONTH AS hi FROM yellow_trips WHERE {LIGHT_SQL}),
r AS (
  SELECT PULocationID AS zone, date_trunc('hour', {_P}) AS slot FROM yellow_trips
  WHERE {LIGHT_SQL} AND PULocationID IS NOT NULL AND {_P} IS NOT NULL
    AND {_P} >= (SELECT lo FROM span) AND {_P} < (SELECT hi FROM span)),
c AS (SELECT zone, slot, COUNT(*) AS n FROM r GROUP BY 1, 2),
b AS (SELECT min(slot) + to_days({7 * weeks}) AS lo, max(slot) AS hi FROM c),
w AS (SELECT range AS k FROM range(1, {weeks + 1})),
cand AS (SELECT zone, slot FROM c UNION SELECT c.zone, c.slot + to_days(CAST(7 * w.k AS INTEGER)) FROM c CROSS JOIN w),
hist AS (
  SELECT cand.zone, cand.slot, SUM(COALESCE(h.n, 0)) AS hs, SUM(COALESCE(h.n, 0) * COALESCE(h.n, 0)) AS hs2
  FROM cand CROSS JOIN w LEFT JOIN c h ON h.zone = cand.zone AND h.slot = cand.slot - to_days(CAST(7 * w.k AS INTEGER))
  GROUP BY 1, 2),
s AS (
  SELECT hist.zone, hist.slot, COALESCE(c.n, 0) AS trip_count, {m} AS m,
    sqrt(greatest(CAST(hs2 AS DOUBLE) / {w} - {m} * {m}, 0.0)) AS sd
  FROM hist LEFT JOIN c ON c.zone = hist.zone AND c.slot = hist.slot, b
  WHERE hist.slot >= b.lo AND hist.slot <= b.hi),
z AS (SELECT *, trip_count - m AS change, (trip_count - m) / greatest(sd, sqrt(m), 1.0) AS z_score FROM s)
SELECT zone AS PULocationID, slot AS pickup_hour_start, CAST(dayofweek(slot) + 1 AS INTEGER) AS pickup_dow,
  {hour_sql("slot")} AS pickup_hour, trip_count, m AS baseline_mean, sd AS baseline_std, z_score,
  CASE WHEN change > 0 THEN 'spike' ELSE 'drop' END AS kind
FROM z WHERE abs(z_score) >= {float(threshold)} AND abs(change) >= {float(min_change)}"""


ZONE_HOUR_ANOMALIES_SQL = zone_hour_anomalies_sql()

TRIP_SPEED_PROFILE_SQL = f"""WITH t AS (
  SELECT PULocationID, {_HOUR} AS pickup_hour, trip_distance AS miles, {DURATION_SQL} / 60.0 AS hours
  FROM yellow_trips WHERE {STRICT_SQL} AND NOT {nan_sql("trip_distance")}),
cells AS (SELECT PULocationID, pickup_hour, COUNT(*) AS n, SUM(miles) AS miles, SUM(hours) AS hours,
  COUNT(*) FILTER (WHERE miles / hours > 80.0) AS fast FROM t GROUP BY 1, 2)
SELECT regexp_replace(z.borough, '^\\s+|\\s+$', '', 'g') AS borough, pickup_hour, SUM(n) AS trips,
  SUM(miles) AS total_miles, SUM(hours) AS total_hours, SUM(miles) / SUM(hours) AS mean_speed_mph,
  SUM(fast) AS implausible_trips, SUM(fast) / SUM(n) AS implausible_share
FROM cells LEFT JOIN taxi_zones z ON z.location_id = cells.PULocationID GROUP BY 1, 2"""
