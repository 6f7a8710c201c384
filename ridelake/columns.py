"""Canonical column names and declared table schemas."""

from __future__ import annotations

# The 19 canonical trip columns, in canonical order.
CANONICAL_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "total_amount",
    "VendorID",
    "RatecodeID",
    "payment_type",
    "store_and_fwd_flag",
)

# The six columns the demand analyses need.
DEMAND_COLUMNS = (
    "tpep_pickup_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "passenger_count",
    "fare_amount",
)

# Pickup-time column names in order of preference: yellow, green, legacy.
PICKUP_CANDIDATES = ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")
DROPOFF_CANDIDATES = ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime")

YELLOW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, source_path string"
)

GREEN_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double, "
    "source_path string"
)

LEGACY_SCHEMA = (
    "vendor_id string, pickup_datetime string, dropoff_datetime string, passenger_count bigint, "
    "trip_distance double, pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
    "dropoff_latitude double, PULocationID bigint, DOLocationID bigint, rate_code bigint, "
    "store_and_fwd_flag string, payment_type string, fare_amount double, surcharge double, "
    "mta_tax double, tip_amount double, tolls_amount double, total_amount double, source_path string"
)

LAKE_FILES_SCHEMA = (
    "path string, size_bytes bigint, modified_at timestamp_ntz, "
    "columns array<struct<name:string,type:string,nullable:boolean>>"
)

TAXI_ZONES_SCHEMA = "location_id bigint, borough string, zone string, service_zone string"

TABLE_SCHEMAS = {
    "yellow_trips": YELLOW_SCHEMA,
    "green_trips": GREEN_SCHEMA,
    "legacy_trips": LEGACY_SCHEMA,
    "lake_files": LAKE_FILES_SCHEMA,
    "taxi_zones": TAXI_ZONES_SCHEMA,
}

# Hour-of-day column names of the demand matrix and heatmap.
HOUR_COLUMNS = tuple(f"h{h:02d}" for h in range(24))

# Schema eras of the yellow lake, as (label, first year, last year).
DEFAULT_ERAS = (("2011-2014", 2011, 2014), ("2015-2024", 2015, 2024))
