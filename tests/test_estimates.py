"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from pulselake.queries import analytics, shared_sql
from tests.comparison import run_sql
from tests.odd_landing import write_edge_case_landing


@pytest.fixture(scope="module", params=["large", "odd"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_landing(edge_case_dir, seed=1)
    return str(edge_case_dir)


def assert_near_rank(
    sorted_values: list[float], estimate: float, quantile: float, tolerance: float
) -> None:
    ranks = range(
        bisect_left(sorted_values, estimate) + 1,
        bisect_right(sorted_values, estimate) + 1,
    )
    assert any(
        abs(rank - quantile * len(sorted_values)) <= tolerance * len(sorted_values) + 1
        for rank in ranks
    )


def test_lab_percentiles(spark, folder):
    sql = f"""SELECT code, unit, list(value_num ORDER BY value_num) AS ordered FROM {shared_sql.CURRENT_OBSERVATIONS}
        WHERE code IS NOT NULL AND value_num IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["code"], row["unit"]): row["ordered"]
        for row in run_sql(sql, folder).to_pylist()
    }
    for row in analytics.lab_value_percentiles(spark, folder).collect():
        sorted_values = groups.pop((row.code, row.unit))
        assert row.results == len(sorted_values)
        for estimate, quantile in (
            (row.p025, 0.025),
            (row.p500, 0.5),
            (row.p975, 0.975),
        ):
            assert_near_rank(sorted_values, estimate, quantile, 0.005)
    assert not groups


def test_vital_percentiles(spark, folder):
    sql = f"""SELECT metric, {shared_sql.week("measured_at")} AS week, list(value ORDER BY value) AS ordered
        FROM {shared_sql.select_unpivoted_vitals(shared_sql.CURRENT_RECOVERIES)} WHERE measured_at IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["metric"], row["week"]): row["ordered"]
        for row in run_sql(sql, folder).to_pylist()
    }
    for row in analytics.vital_percentiles(spark, folder).collect():
        sorted_values = groups.pop((row.metric, row.week_start))
        assert (row.measurements, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for estimate, quantile in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert_near_rank(sorted_values, estimate, quantile, 0.01)
    assert not groups


def test_active_users(spark, folder):
    activity_sql = " UNION ".join(
        f"SELECT user_id, {shared_sql.day('received_at')} AS day FROM {resource}_records WHERE user_id IS NOT NULL"
        for resource in ("cycle", "sleep", "recovery", "workout")
    )
    daily_rows = run_sql(
        f"SELECT day, list(user_id) AS users FROM ({activity_sql}) GROUP BY day", folder
    ).to_pylist()
    users_by_day = {row["day"]: row["users"] for row in daily_rows}
    estimates = analytics.active_users_estimate(spark, folder).collect()
    assert sorted(row.day for row in estimates) == sorted(users_by_day)
    for row in estimates:
        trailing_users = {
            user
            for lag in range(28)
            for user in users_by_day.get(row.day - timedelta(days=lag), ())
        }
        assert row.daily_users == pytest.approx(
            len(users_by_day[row.day]), rel=0.05, abs=2
        )
        assert row.users_28d == pytest.approx(len(trailing_users), rel=0.05, abs=2)
