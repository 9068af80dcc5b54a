"""Distributed traversal of linked lists of any length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.operators.frames import union_all
from pulselake.operators.lookup import lookup_join
from pulselake.storage.scratch import Scratch

# A run never spans more than one bucket of node ids, which bounds how much of a chain a single task sorts.
_SLICE_BITS = 20


def traverse_chains(links_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the nodes reachable from each chain's start, as (node, step) with the start at step 0.

    `links_df` has one row per node: `chain`, a bigint `node` unique across all chains, a nullable `successor`,
    and `is_start`. Traversal stops at a node with no successor or when it detects a cycle.

    Nodes are mostly linked in id order, so these sequential runs are contracted first. The runs are then
    traversed by pointer doubling: the first `stride` runs of a chain are ranked, and `jump` points `stride`
    runs (`span` nodes) ahead. The number of iterations is logarithmic in the run count of the longest
    traversal, and each chain drops out once its own traversal is complete.
    """
    run_offsets_df = scratch.keep(_with_run_offsets(links_df))
    state_df = run_offsets_df.filter("is_last").selectExpr(
        "chain",
        "head AS node",
        "successor AS jump",
        "offset + 1L AS span",
        "successor IS NOT NULL AS goes_on",
        "if(is_start, named_struct('run', 0L, 'step', 0L), NULL) AS at",
    )
    visited_dfs = [state_df.filter("at.run = 0")]
    stride = 1
    while not (
        active_chains_df := state_df.filter(
            f"goes_on AND at.run = {stride - 1}"
        ).select("chain")
    ).isEmpty():
        state_df = scratch.keep(
            _double_pointers(
                lookup_join(state_df, active_chains_df, ["chain"], "semi"), stride
            )
        )
        visited_dfs.append(state_df.filter(F.col("at.run") >= stride))
        stride *= 2
    run_heads_df = union_all(visited_dfs).selectExpr("node AS head", "at.step")
    return run_offsets_df.join(run_heads_df, "head").selectExpr(
        "node", "step + offset AS step"
    )


def _with_run_offsets(links_df: DataFrame) -> DataFrame:
    """Add each node's `offset` from the `head` of its run. A traversal can only enter a run at its head."""
    window = Window.partitionBy("chain", F.shiftright("node", _SLICE_BITS)).orderBy(
        "node"
    )
    in_degrees_df = links_df.groupBy(F.col("successor").alias("node")).agg(
        F.count("*").alias("entries")
    )
    continues_run = (F.lag("successor").over(window) == F.col("node")) & F.expr(
        "entries = 1 AND NOT is_start"
    )
    run_head = F.last(
        F.when(F.col("is_head"), F.struct("node", "place", "is_start")),
        ignorenulls=True,
    )
    return (
        links_df.join(in_degrees_df, "node", "left")
        .withColumns(
            {
                "is_head": ~continues_run.eqNullSafe(True),
                "place": F.row_number().over(window),
            }
        )
        .withColumns(
            {
                "run": run_head.over(window),
                "is_last": F.lead("is_head", 1, True).over(window),
            }
        )
        .withColumns(
            {"head": F.col("run.node"), "offset": F.col("place") - F.col("run.place")}
        )
        .select(
            "chain", "node", "successor", "is_last", "run.is_start", "head", "offset"
        )
    )


def _double_pointers(state_df: DataFrame, stride: int) -> DataFrame:
    reached_df = (
        state_df.filter("at IS NOT NULL AND jump IS NOT NULL")
        .groupBy(F.col("jump").alias("node"))
        .agg(
            F.expr(
                f"min(named_struct('run', at.run + {stride}, 'step', at.step + span)) AS arrival"
            )
        )
    )
    next_hop_df = state_df.selectExpr(
        "node AS jump", "jump AS double_jump", "span AS onward_span"
    )
    return lookup_join(
        state_df.join(reached_df, "node", "left"), next_hop_df, ["jump"]
    ).selectExpr(
        "chain",
        "node",
        "double_jump AS jump",
        "span + onward_span AS span",
        "goes_on",
        "coalesce(at, arrival) AS at",
    )
