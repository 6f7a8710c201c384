"""Value drift from sketches against exact shares."""

from __future__ import annotations

import pytest

from ridelake.plans import history
from tests.comparison import duck


def test_drift_is_within_the_allowed_error(spark, sf001):
    found = {(r["measure"], r["year"]): r for r in history.yearly_value_drift(spark, sf001).collect()}
    exact = duck(sf001).sql(history.YEARLY_VALUE_DRIFT_SQL).fetchall()
    assert len(found) == len(exact) > 150
    for measure, year, previous, count, missing, drift in exact:
        row = found[measure, year]
        assert (row["previous_year"], row["value_count"]) == (previous, count) and row["missing_share"] == pytest.approx(missing)
        assert (row["drift"] is None) == (drift is None) and (drift is None or abs(row["drift"] - drift) <= 0.02), (measure, year)
