"""Tests that fitness and fatigue match the daily recurrence relation over decades of data."""

import random
from datetime import date, timedelta

import pytest

from pulselake.analytics.training import compute_fitness_fatigue
from tests.builders import make_df, values


def test_fitness_fatigue_matches_recurrence_over_long_history_with_gaps(spark):
    rng = random.Random(0)
    days = [*rng.sample(range(-1500, 2500), 900), -1, 0, 1023, 1024, 6000, 6001]
    load_by_day = {day: rng.uniform(0, 21) for day in days}
    rows = [*[(1, day, load) for day, load in load_by_day.items()], (2, 1024, 0.0)]
    workouts_df = make_df(
        spark, "user_id BIGINT, day BIGINT, workout_strain DOUBLE", rows
    )
    result_df = compute_fitness_fatigue(
        workouts_df.selectExpr(
            "* EXCEPT (day)", "timestamp_seconds(day * 86400) AS start"
        )
    )

    *history, zero_load_row = values(
        result_df, "user_id", "day", "daily_load", "fitness", "fatigue", "load_ratio"
    )
    assert zero_load_row[2:] == (0, 0, 0, None)
    fitness = fatigue = 0.0
    for day, row in zip(range(min(days), max(days) + 1), history, strict=True):
        load = load_by_day.get(day, 0.0)
        fitness = fitness * 41 / 42 + load / 42
        fatigue = fatigue * 6 / 7 + load / 7
        assert row[:2] == (1, date(1970, 1, 1) + timedelta(day))
        assert row[2:] == pytest.approx(
            (load, fitness, fatigue, fatigue / fitness), rel=1e-11, abs=0
        )
