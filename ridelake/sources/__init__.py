"""Readers for the trip tables, the lake listing and trip streams."""

from ridelake.sources.lake import lake_listing, list_lake, read_footers, read_lake
from ridelake.sources.tables import (
    green_trips,
    lake_files,
    legacy_trips,
    read_table,
    stream_table,
    table_path,
    taxi_zones,
    yellow_trips,
)

__all__ = [
    "lake_listing",
    "list_lake",
    "read_footers",
    "read_lake",
    "green_trips",
    "lake_files",
    "legacy_trips",
    "read_table",
    "stream_table",
    "table_path",
    "taxi_zones",
    "yellow_trips",
]
