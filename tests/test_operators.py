"""Test the generic operators against brute-force results on random rows with ties, nulls and a skewed key."""

import random
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pulselake.functions.times import from_micros
from pulselake.operators import checks
from pulselake.operators.chains import traverse_chains
from pulselake.operators.components import find_connected_components
from pulselake.operators.ordered import (
    Running,
    with_running_aggregates,
    with_global_row_number,
)
from pulselake.operators.temporal import (
    as_of_join,
    covering_interval_join,
    with_trailing_sums,
)
from tests.builders import make_df, values

HOUR_MICROS = 3_600_000_000


def _random_owner_id(rng: random.Random) -> int | None:
    return rng.choice([1, 1, 1, 2, 3, None])


def _random_timestamp(rng: random.Random):
    """Return a nullable timestamp on either side of the epoch; values often tie or differ by one microsecond."""
    if rng.random() < 0.05:
        return None
    return from_micros(
        rng.randint(-40, 40) * 6 * HOUR_MICROS + rng.choice([0, 0, 0, 1, -1, 12_345])
    )


@pytest.mark.parametrize("slice_width", [1, 17, 10_000])
def test_running_aggregates_are_independent_of_slice_width(spark, slice_width):
    rng = random.Random(slice_width)
    rows = [
        (n, _random_owner_id(rng), rng.choice([None, *range(9)])) for n in range(300)
    ]
    result_df = with_running_aggregates(
        make_df(spark, "n INT, g INT, v INT", rows).repartition(5),
        ["g"],
        ["n"],
        F.floor(F.col("n") / slice_width),
        before={"total": Running(F.sum, F.col("v"))},
        after={"next": Running(F.min, F.col("n"))},
    )
    expected = []
    for n, group, _ in rows:
        preceding = [v for m, g, v in rows if g == group and m < n and v is not None]
        following = [m for m, g, _ in rows if g == group and m > n]
        expected.append(
            (n, sum(preceding) if preceding else None, min(following, default=None))
        )
    assert values(result_df, "n", "total", "next") == expected


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_global_row_numbers_are_consecutive_across_partitions(
    spark, scratch, configure, size
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(size).selectExpr("id % 3 AS a", "-id AS b")
    numbered = values(
        with_global_row_number(df, ["a", "b"], "n", scratch, start=10), "a", "b", "n"
    )
    assert [row_number for _, _, row_number in numbered] == list(range(10, 10 + size))


def test_as_of_join_matches_latest_event_at_or_before_probe(spark):
    rng = random.Random(3)
    probes, events = (
        [(n, _random_owner_id(rng), _random_timestamp(rng)) for n in range(200)]
        for _ in range(2)
    )
    ddl = "n INT, g INT, t TIMESTAMP"
    result_df = as_of_join(
        make_df(spark, ddl, probes), make_df(spark, ddl, events), "g", "t", ["t", "n"]
    )
    expected = [
        (
            n,
            max(
                [
                    (ts, m)
                    for m, h, ts in events
                    if g and t and ts and h == g and ts <= t
                ],
                default=(0, None),
            )[1],
        )
        for n, g, t in probes
    ]
    assert values(result_df, "n", "match.n") == expected


@pytest.mark.parametrize("seed", range(3))
def test_covering_interval_join_matches_latest_starting_interval(spark, seed):
    rng = random.Random(seed)
    lengths = [
        -5,
        0,
        1,
        2,
        7,
        8,
        12_345,
        12_346,
        6 * HOUR_MICROS,
        2**36,
        24 * HOUR_MICROS + 1,
        90 * HOUR_MICROS,
    ]
    points = [(n, _random_owner_id(rng), _random_timestamp(rng)) for n in range(400)]
    intervals = []
    for n in range(150):
        start = _random_timestamp(rng)
        has_end = start and rng.random() > 0.02
        end = start + timedelta(microseconds=rng.choice(lengths)) if has_end else None
        intervals.append((n, _random_owner_id(rng), start, end))
    result_df = covering_interval_join(
        make_df(spark, "n INT, g INT, t TIMESTAMP", points),
        make_df(spark, "id INT, g INT, s TIMESTAMP, e TIMESTAMP", intervals),
        *("g", "t", "s", "e"),
    )

    def find_covering(group, t):
        return [
            (s, n)
            for n, g, s, e in intervals
            if g and t and s and g == group and s <= t and (not e or e > t)
        ]

    assert values(result_df, "n", "match.id") == [
        (n, max(find_covering(g, t), default=(0, None))[1]) for n, g, t in points
    ]


def test_trailing_sums_include_window_start_and_exclude_probe_time(spark):
    rng = random.Random(4)
    lookback = timedelta(days=2)
    probes = [(n, _random_owner_id(rng), _random_timestamp(rng)) for n in range(200)]
    events = [
        (_random_owner_id(rng), _random_timestamp(rng), rng.choice([None, *range(9)]))
        for _ in range(200)
    ]
    result_df = with_trailing_sums(
        make_df(spark, "n INT, g INT, t TIMESTAMP", probes),
        make_df(spark, "g INT, t TIMESTAMP, v INT", events),
        *("g", "t", lookback, {"total": F.col("v")}),
    )
    expected = []
    for n, group, t in probes:
        in_window = [
            v
            for g, ts, v in events
            if g
            and t
            and ts
            and g == group
            and t - lookback <= ts < t
            and v is not None
        ]
        expected.append((n, sum(in_window) if in_window else None))
    assert values(result_df, "n", "total") == expected


def test_trailing_sums_keep_precision_after_large_value(spark):
    events = [(1, from_micros(0), 1e300), (1, from_micros(50 * HOUR_MICROS), 0.25)]
    result_df = with_trailing_sums(
        make_df(spark, "g INT, t TIMESTAMP", [(1, from_micros(51 * HOUR_MICROS))]),
        make_df(spark, "g INT, t TIMESTAMP, v DOUBLE", events),
        *("g", "t", timedelta(days=2), {"total": F.col("v")}),
    )
    assert values(result_df, "total") == [0.25]


def test_chain_traversal_stops_at_end_or_cycle(spark, scratch):
    rng, base = random.Random(5), 2**60
    edges = [
        (0, base + n, base + n + 1 if n < 69 else base + 30, n == 0) for n in range(70)
    ]
    edges += [(1, 5000, 5001, False), (1, 5001, None, False)]
    for chain in range(2, 40):
        nodes = [100 * chain + n for n in range(rng.randint(1, 20))]
        edges += [
            (chain, node, rng.choice([None, *nodes]), node == nodes[0])
            for node in nodes
        ]

    successors = {node: successor for _, node, successor, _ in edges}
    expected = {}
    for node in [node for _, node, _, is_start in edges if is_start]:
        step = 0
        while node is not None and node not in expected:
            expected[node] = step
            node, step = successors[node], step + 1
    edges_df = make_df(
        spark, "chain INT, node BIGINT, successor BIGINT, is_start BOOLEAN", edges
    )
    assert values(traverse_chains(edges_df, scratch)) == sorted(expected.items())


@pytest.mark.parametrize(("shuffled", "most_writes"), [(False, 2), (True, 10)])
def test_chain_traversal_iterates_only_for_out_of_order_nodes(
    spark, scratch, shuffled, most_writes
):
    nodes = list(range(-200, 200))
    scratch_spy = Mock(wraps=scratch)
    if shuffled:
        random.Random(6).shuffle(nodes)
    edges = [
        (0, node, successor, node == nodes[0])
        for node, successor in zip(nodes, [*nodes[1:], None])
    ]
    edges_df = make_df(
        spark, "chain INT, node BIGINT, successor BIGINT, is_start BOOLEAN", edges
    )
    assert values(traverse_chains(edges_df, scratch_spy), "step", "node") == list(
        enumerate(nodes)
    )
    assert scratch_spy.keep.call_count <= most_writes


def test_connected_components_handle_long_chains_and_skewed_keys(spark, scratch):
    chain = [
        (member, f"link{member + offset}") for member in range(300) for offset in (0, 1)
    ]
    skewed = [(member, "placeholder") for member in range(1000, 3000)] + [
        (2999, "own"),
        (3000, "own"),
    ]
    isolated = [(5000, None), (5001, None), (5002, "single"), (5002, "single")]
    components = find_connected_components(
        make_df(spark, "member INT, tie STRING", chain + skewed + isolated), scratch
    )
    summary_df = (
        components.groupBy("group")
        .agg(F.min("member"), F.max("member"), F.count("*"))
        .drop("group")
    )
    assert values(summary_df) == [
        (0, 299, 300),
        (1000, 3000, 2001),
        (5000, 5000, 1),
        (5001, 5001, 1),
        (5002, 5002, 1),
    ]


def test_checks_count_null_rows_and_duplicate_keys(spark):
    df = make_df(
        spark,
        "k STRING, v INT",
        [("a", 1), ("a", None), ("a", 3), (None, None), (None, 5), ("b", 6)],
    )
    assert values(checks.check_table(df, "k", ["k", "v"])) == [
        ("k", "not_null", 6, 2, False),
        ("k", "unique", 6, 1, False),
        ("v", "not_null", 6, 2, False),
    ]
    assert values(checks.find_duplicate_keys(df, "k")) == [("a", 3)]
    assert values(checks.find_null_violations(df, ["k", "v"]), "null_columns") == [
        ["k"],
        ["k", "v"],
        ["v"],
    ]
    assert values(checks.find_orphans(df, df.filter("v = 1"), "k")) == [("b", 6)]
    assert (
        values(checks.check_table(df.limit(0), "k", ["k"]), "rows_checked", "passed")
        == [(0, True)] * 2
    )
