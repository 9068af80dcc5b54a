"""Connected components of members linked by shared values, such as people who share addresses."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.lookup import lookup_join
from pulselake.storage.scratch import Scratch


def find_connected_components(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Given (member, tie) rows, map each member to `group`, the representative member of its component.

    Members are in the same component if a path of shared `tie` values of any length connects them.
    Null `tie` values are ignored.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020), treating each `tie` as a
    hyperedge instead of expanding it into pairs. Each iteration relabels every member with the
    highest-ranked member it shares an edge with. The graph shrinks by a constant factor per
    iteration, and an edge of any size costs one row per member.
    """
    mappings = []
    edges = memberships.filter("tie IS NOT NULL")
    for iteration in count():
        representatives = (
            edges.groupBy("tie")
            .agg(
                F.max(
                    F.struct(
                        F.xxhash64("member", F.lit(iteration)).alias("rank"), "member"
                    )
                ).alias("leader"),
                F.expr("min(member) <> max(member) AS shared"),
            )
            .filter("shared")
        )
        shared_edges = scratch.keep(
            lookup_join(edges, representatives, ["tie"], "inner")
        )
        if shared_edges.isEmpty():
            break
        mapping = shared_edges.groupBy("member").agg(
            F.max("leader")["member"].alias("group")
        )
        mappings.append(mapping)
        edges = (
            lookup_join(shared_edges, mapping, ["member"])
            .selectExpr("group AS member", "tie")
            .distinct()
        )

    # Compose the mappings in reverse so that only the last joins are large.
    components = None
    for mapping in reversed(
        [memberships.selectExpr("member", "member AS group").distinct(), *mappings]
    ):
        components = (
            mapping
            if components is None
            else _compose_group_mappings(mapping, components)
        )
    return components


def _compose_group_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    final_groups = later.selectExpr("member AS group", "group AS final")
    return lookup_join(earlier, final_groups, ["group"]).selectExpr(
        "member", "coalesce(final, group) AS group"
    )
