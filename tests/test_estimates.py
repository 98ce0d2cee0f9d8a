"""Tests that approximate results stay within their documented error bounds."""

import pytest

from subtally.eda.anomalies import find_heavy_users


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_finds_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    events_df = spark.range(400_000, numPartitions=8).selectExpr(
        "case when id % 100 = 0 then -1 when id % 250 = 1 then -2 else id end as user_id",
        "date '2025-01-05' as activity_date",
    )
    (heavy_user,) = find_heavy_users(events_df).collect()
    assert heavy_user.user_id == -1
    assert abs(heavy_user.n_events - 4000) <= 0.0025 * 400_000
