"""Near-duplicate candidate generation with MinHash LSH buckets, without enumerating pairs of texts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import to_list_array, apply_text_udf
from pulselake.llm.columns import with_struct_fields
from pulselake.llm.minhash import SimilarityConfig, shingle_hashes
from pulselake.operators.lookup import lookup_join


def build_signature_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one `node` per distinct non-blank text, with its `size`, `halves`, `rows` count and minimum `doc_id`."""

    def compute_signatures(batch: list[str]) -> pa.Array:
        hash_sets = shingle_hashes(batch, similarity.shingle_words)
        half_keys = to_list_array(similarity.bands.half_keys(hash_sets))
        return pa.StructArray.from_arrays(
            [pa.array(map(len, hash_sets), pa.int64()), half_keys], ["size", "halves"]
        )

    return (
        with_struct_fields(
            texts,
            apply_text_udf(compute_signatures, "size BIGINT, halves ARRAY<BIGINT>"),
        )
        .filter("size > 0")
        .groupBy("digest", "size", "halves")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share at least two half keys with other nodes. `rank` increases with the collision count."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    tie_break = F.shiftrightunsigned(F.xxhash64("digest"), 1) / float(2**63)
    return (
        lookup_join(half_keys, shared_keys, ["half"], "inner")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("agreements"),
        )
        .filter(F.size("halves") > 1)
        .join(nodes.select("node", "digest", "size"), "node")
        .select(
            "node",
            "digest",
            "size",
            "halves",
            (F.col("agreements") + tie_break).alias("rank"),
        )
    )


def count_exclusive_shingles(
    contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles exclusive to each node as `private`. Hash collisions can only lower the count."""

    def hash_shingles(texts: list[str]) -> pa.Array:
        return to_list_array(
            [
                hashes.view("int64")
                for hashes in shingle_hashes(texts, similarity.shingle_words)
            ]
        )

    return (
        contents.select(
            "node", apply_text_udf(hash_shingles, "ARRAY<BIGINT>").alias("shingles")
        )
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def assign_lsh_buckets(
    candidates: DataFrame, exclusive_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each `node` to every bucket `key` where it could match, with the bucket's `leader` and its `rank`.

    Only a node's non-exclusive shingles can overlap, which gives an upper bound (`reach`) on the size
    of a matching node. The smaller node of any matching pair satisfies `reach >= size`, so a node is
    kept in a bucket only if its `reach` is at least the size of the smallest such member.
    """
    numerator, denominator = similarity.ratio
    max_overlap = F.col("size") - F.zeroifnull("private")
    entries = (
        candidates.join(exclusive_counts, "node", "left")
        .filter(denominator * max_overlap >= numerator * F.col("size"))
        .withColumn(
            "reach",
            F.call_function(
                "div", (numerator + denominator) * max_overlap, F.lit(numerator)
            )
            - F.col("size"),
        )
        .select(
            "node",
            "size",
            "reach",
            "rank",
            F.explode(similarity.bands.table_keys(F.col("halves"))).alias("key"),
        )
    )
    buckets = entries.groupBy("key").agg(
        F.max_by("node", "rank").alias("leader"),
        F.max("rank").alias("rank"),
        F.min(F.when(F.col("reach") >= F.col("size"), F.col("size"))).alias("smallest"),
        F.count("*").alias("members"),
    )
    members = lookup_join(
        entries.select("key", "node", "reach"),
        buckets.filter("members > 1"),
        ["key"],
        "inner",
    )
    return members.filter("reach >= smallest").select("key", "node", "leader", "rank")
