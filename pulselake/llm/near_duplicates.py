"""Near-duplicate document clustering by word shingle similarity, using MinHash with tensored banding.

A single cluster may contain a third of the corpus, so candidate pairs are never enumerated:

1. Collapse exact duplicates into one node.
2. Prune nodes that share fewer than two half keys with other nodes, since they cannot collide in any table.
3. Prune nodes with too many exclusive shingles to match any node in their buckets.
4. Verify the remaining nodes against an anchor and likely neighbours, then compare unmatched nodes in blocks.
5. Compute connected components from the verified edges.

Steps 2 to 4 lose no connections between candidates, and every edge is verified on the full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.bloom import BlockedBloomFilter
from pulselake.llm.columns import unique_column_name, whole_text, with_lookup_match
from pulselake.llm.minhash import SimilarityConfig
from pulselake.llm.near_candidates import (
    assign_lsh_buckets,
    find_candidate_nodes,
    count_exclusive_shingles,
    build_signature_nodes,
)
from pulselake.llm.near_links import find_verified_edges
from pulselake.operators.components import find_connected_components
from pulselake.operators.lookup import lookup_join
from pulselake.storage.scratch import Scratch


def with_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's smallest `doc_id`) and `kept` (whether the row has that id).

    Null or blank texts have no shingles and match nothing. Matching depends only on the text, so
    duplicate rows get identical results. A row with a null `doc_id` still connects other rows, but
    is kept only if every `doc_id` in its component is null.
    """
    match_col = unique_column_name(documents, "_class")
    joined = with_lookup_match(
        documents,
        {"digest": _digest()},
        _compute_components(documents, similarity),
        match_col,
    )
    size = F.zeroifnull(F.col(match_col)["size"])
    component = F.when(size == 0, F.col("doc_id")).otherwise(
        F.col(match_col)["component_id"]
    )
    output_columns = {
        "n_shingles": size,
        "component_id": component,
        "kept": component.eqNullSafe(F.col("doc_id")),
    }
    return joined.withColumns(output_columns).drop(match_col)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per component, with the smallest `doc_id`. Null or blank texts are all kept."""
    match_col = unique_column_name(documents, "_class")
    digest_col = unique_column_name(documents, "_digest")
    scratch = Scratch(documents.sparkSession)
    # Most texts have no duplicates. The Bloom filter lets them bypass the shuffle.
    duplicates = _compute_components(documents, similarity).filter("rows > 1")
    flagged = BlockedBloomFilter(duplicates, "digest", scratch).flag(
        documents, _digest(), match_col
    )
    candidates = with_lookup_match(
        flagged.filter(F.col(match_col)).drop(match_col),
        {"digest": _digest()},
        duplicates,
        match_col,
    )
    is_first = F.col(match_col)["is_first"] & F.col(match_col)[
        "component_id"
    ].eqNullSafe(F.col("doc_id"))
    canonical = (
        candidates.filter(is_first)
        .withColumn(digest_col, _digest())
        .dropDuplicates([digest_col])
        .drop(digest_col)
    )
    deduplicated = candidates.filter(F.col(match_col).isNull()).union(canonical)
    return (
        flagged.filter(~F.col(match_col))
        .drop(match_col)
        .union(deduplicated.drop(match_col))
    )


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _compute_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `size`, `component_id`, the component's `rows` count and `is_first` for each non-blank text's `digest`."""
    texts = documents.select("doc_id", _digest().alias("digest"), "text")
    with Scratch(documents.sparkSession) as scratch:
        nodes = scratch.keep(build_signature_nodes(texts, similarity))
        candidates = scratch.keep(find_candidate_nodes(nodes))
        candidate_texts = BlockedBloomFilter(
            candidates, "digest", scratch
        ).possible_hits(texts, F.col("digest"))
        contents = candidate_texts.select(
            "digest", whole_text().alias("text")
        ).dropDuplicates(["digest"])
        contents = scratch.keep(
            contents.join(candidates, "digest").select("node", "size", "halves", "text")
        )

        members = scratch.keep(
            assign_lsh_buckets(
                candidates, count_exclusive_shingles(contents, similarity), similarity
            )
        )
        edges = find_verified_edges(
            members, contents, similarity, nodes.count(), scratch
        )
        endpoints = edges.select(
            F.explode(F.array("one", "other")).alias("member"),
            F.col("other").alias("tie"),
        )
        node_groups = find_connected_components(endpoints, scratch).selectExpr(
            "member AS node", "group"
        )
        return Scratch(documents.sparkSession).keep(
            _label_components(nodes, node_groups, scratch)
        )


def _label_components(
    nodes: DataFrame, node_groups: DataFrame, scratch: Scratch
) -> DataFrame:
    joined = scratch.keep(nodes.drop("halves").join(node_groups, "node", "left"))
    connected = joined.filter("group IS NOT NULL")
    isolated = joined.filter("group IS NULL")
    components = connected.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"),
        F.sum("rows").alias("rows"),
    )
    labelled = lookup_join(
        connected.drop("rows"), components, ["group"], "inner"
    ).selectExpr(
        "digest",
        "size",
        "first.doc_id AS component_id",
        "rows",
        "digest = first.digest AS is_first",
    )
    return labelled.union(
        isolated.selectExpr("digest", "size", "doc_id", "rows", "true")
    )
