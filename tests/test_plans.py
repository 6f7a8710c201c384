"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from ridelake.plans import demand, lake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_light_cleaning_is_pushed_into_the_scan(spark, sf001):
    text = formatted(demand.demand_heatmap(spark, sf001))
    assert "PushedFilters" in text and "GreaterThan(trip_distance,0.0)" in text
    assert "IsNotNull(passenger_count)" in text


def test_heatmap_reads_only_the_columns_it_needs(spark, sf001):
    text = formatted(demand.demand_heatmap(spark, sf001))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("fare_amount" not in line and "source_path" not in line for line in read)
    assert "tpep_pickup_datetime" in read[0] and "PULocationID" in read[0]


def test_no_python_evaluation_on_trip_rows(spark, sf001):
    for job in (demand.demand_heatmap, demand.hourly_demand_raw, demand.top_od_pairs, lake.scan_years):
        text = plan_text(job(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, job.__name__


def test_top_k_is_a_bounded_sort(spark, sf001):
    text = formatted(demand.top_zone_hours(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_heatmap_aggregates_partially_before_the_shuffle(spark, sf001):
    text = formatted(demand.demand_heatmap(spark, sf001))
    assert text.count("HashAggregate") >= 2
    assert text.count("Exchange") <= 2


def test_year_folder_range_reaches_the_scan(spark, sf001):
    text = formatted(lake.scan_years(spark, sf001))
    assert "GreaterThanOrEqual(source_path,lake/yellow/2011/)" in text
    assert "LessThan(source_path,lake/yellow/2025/)" in text


def test_anomalies_read_the_checkpointed_counts_not_the_trips(spark, sf001):
    # The hourly counts are checkpointed when the job is built; the scoring
    # plan and its span subquery read those counts, never the trip table.
    text = formatted(demand.zone_hour_anomalies(spark, sf001))
    assert "yellow_trips" not in text
    assert "Subquery" in text
    assert "Window" not in text and "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_speed_profile_joins_zones_after_aggregating(spark, sf001):
    text = formatted(demand.trip_speed_profile(spark, sf001))
    read = [line for line in text.splitlines() if "ReadSchema" in line and "tpep_pickup_datetime" in line]
    assert read and "fare_amount" not in read[0] and "source_path" not in read[0]
    tree = text.splitlines()
    join = next(i for i, line in enumerate(tree) if "HashJoin" in line)
    # The trip side of the join is already a final aggregate: one row per (zone, hour).
    assert "HashAggregate" in tree[join + 1]
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
