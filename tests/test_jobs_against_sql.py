"""Every batch job equals its reference SQL on the landed tables."""

from __future__ import annotations

import pytest

from terrace.plans import catalog, events
from terrace.plans.reference_sql import DAILY_ACTIVE_CUSTOMERS_EXACT_SQL
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_approximate_customers_are_near_the_exact_counts(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    found = {(r.event_date, r.channel): (r.events, r.approx_customers) for r in events.daily_active_customers_job(spark, base_dir).collect()}
    _, rows = duckdb_rows(base_dir, DAILY_ACTIVE_CUSTOMERS_EXACT_SQL)
    assert len(found) == len(rows)
    for day, channel, n, customers in rows:
        assert found[day, channel][0] == n
        assert abs(found[day, channel][1] - customers) <= (0 if customers < 100 else 0.03 * customers)
