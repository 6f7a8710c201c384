"""Trip validity rules as named column predicates.

Strict cleaning applies C1-C6 in order; light cleaning, used by the demand
charts, applies C7 and then C3.  A predicate is null when a compared value
is null; ``filter`` drops such rows, and ``passes`` turns the null into
False for counting.  Light cleaning drops NaN and so keeps the bare comparison
``trip_distance > 0``, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.times import duration_minutes

DEFAULT_MAX_MINUTES = 360

STRICT_RULES = ("C1", "C2", "C3", "C4", "C5", "C6")
ALL_RULES = STRICT_RULES + ("C7",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _or_nan(column, comparison: Column) -> Column:
    """A comparison that NaN passes, said outright.

    Spark orders NaN above every number, but Parquet statistics leave it out, so
    a bare comparison would skip row groups whose other values all fail.
    """
    return F.isnan(_col(column)) | comparison


def has_times(pickup="pickup_ts", dropoff="dropoff_ts") -> Column:
    """C1: both timestamps are non-null."""
    return _col(pickup).isNotNull() & _col(dropoff).isNotNull()


def times_ordered(pickup="pickup_ts", dropoff="dropoff_ts") -> Column:
    """C2: drop-off strictly after pickup, at full precision."""
    return _col(dropoff) > _col(pickup)


def positive_distance(distance="trip_distance") -> Column:
    """C3: distance > 0; NaN passes."""
    return _or_nan(distance, _col(distance) > F.lit(0.0))


def nonnegative_passengers(passengers="passenger_count") -> Column:
    """C4: passenger count >= 0; zero and NaN pass."""
    return _or_nan(passengers, _col(passengers) >= F.lit(0.0))


def nonnegative_total(total="total_amount") -> Column:
    """C5: total amount >= 0; zero and NaN pass."""
    return _or_nan(total, _col(total) >= F.lit(0.0))


def duration_within(pickup="pickup_ts", dropoff="dropoff_ts",
                    max_minutes: float = DEFAULT_MAX_MINUTES) -> Column:
    """C6: 0 < duration <= max_minutes, with duration as in ``duration_minutes``."""
    minutes = duration_minutes(pickup, dropoff)
    return (minutes > F.lit(0.0)) & (minutes <= F.lit(float(max_minutes)))


def not_missing(*columns) -> Column:
    """C7: every column is non-null and, for floating point, not NaN."""
    out = F.lit(True)
    for c in columns:
        out = out & _col(c).isNotNull() & ~F.isnan(_col(c))
    return out


def passes(predicate: Column) -> Column:
    """A predicate with null read as failure, for counting."""
    return F.coalesce(predicate, F.lit(False))


def strict_rules(pickup, dropoff, distance="trip_distance", passengers="passenger_count",
                 total="total_amount", max_minutes: float = DEFAULT_MAX_MINUTES,
                 present: set[str] | None = None) -> dict[str, Column]:
    """C1-C6 in order.  C3-C5 are skipped when ``present`` lacks their column."""
    rules = {
        "C1": has_times(pickup, dropoff),
        "C2": times_ordered(pickup, dropoff),
    }
    guarded = (("C3", distance, positive_distance), ("C4", passengers, nonnegative_passengers),
               ("C5", total, nonnegative_total))
    for rule, column, make in guarded:
        if present is None or column in present:
            rules[rule] = make(column)
    rules["C6"] = duration_within(pickup, dropoff, max_minutes)
    return rules


def light_rule(distance="trip_distance", passengers="passenger_count") -> Column:
    """C7 then C3: present, non-NaN passengers and distance, and distance > 0."""
    return not_missing(passengers, distance) & (_col(distance) > F.lit(0.0))


def conjunction(predicates) -> Column:
    """All predicates joined with AND; True when there are none."""
    out = None
    for p in predicates:
        out = p if out is None else out & p
    return F.lit(True) if out is None else out
