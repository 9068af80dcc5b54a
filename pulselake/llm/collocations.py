"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

The score is 1000 times the probability ratio used in pointwise mutual information (Church and Hanks, 1990),
evaluated at the phrase's lowest-scoring split point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.phrase_counts import PhraseCounts, ShardingConfig, count_phrases
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import top_n_per_key
from pulselake.operators.ordered import Running, with_running_aggregates
from pulselake.storage.scratch import Scratch

# SQL expressions for the subphrases of a `path` split after `cut` words, keyed by count column name.
_SUBPHRASE_EXPRS = {
    "l": "slice(path, 1, cut + 1)",
    "r": "concat(slice(path, 1, 1), slice(path, cut + 2, size(path)))",
    "n": "slice(path, 1, 1)",
}
_SCORE_EXPR = "cast(a AS DECIMAL(19)) * n * 1000 div (cast(l AS DECIMAL(19)) * r)"


def mine_collocations(
    documents: DataFrame,
    max_words: int = 5,
    least: int = 100,
    absorbed_percent: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each `phrase` of 2 to `max_words` words occurring at least `least` times per `lang`, with its `score`.

    `a` is the count of the phrase, `l` of its first `cut` words, `r` of the remainder, and `n` of all words in the
    language. The score is floor(1000 * a * n / (l * r)), computed exactly at the lowest-scoring split point.
    Ties go to the earliest split.

    Input is handled as in `count_phrases`: null text is treated as empty, a null language becomes 'und', and
    duplicate rows are counted separately. Other columns are ignored, and empty input returns no rows.

    Args:
        absorbed_percent: Drop a phrase if a longer frequent phrase containing it accounts for at least this
            percentage of its occurrences.
    """
    counts = count_phrases(documents, max_words, least, sharding)
    scratch = Scratch(documents.sparkSession)
    frequent_df = scratch.keep(
        counts.listed().filter("size(path) > 2").withColumnRenamed("count", "a")
    )
    return _score_candidates(
        scratch.keep(_drop_subsumed_phrases(frequent_df, absorbed_percent)),
        counts,
        scratch,
    )


def get_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` collocations per language with their `rank`, by score, then frequency, then UTF-8 bytes.

    To avoid skew from a dominant language, each language is first pruned within hash buckets (one per
    shuffle partition) and then ranked in score buckets.
    """
    num_partitions = int(
        collocations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    order_by = [-F.col("score"), -F.col("a"), F.col("phrase")]
    candidates_df = top_n_per_key(
        collocations,
        ["lang", F.pmod(F.hash("phrase"), F.lit(num_partitions))],
        order_by,
        top_n,
    )
    candidates_df = Scratch(collocations.sparkSession).keep(candidates_df.drop("place"))
    running_aggs = {"rank": Running(F.sum, F.lit(1))}
    ranked_df = with_running_aggregates(
        candidates_df, ["lang"], order_by, -F.floor(32 * F.log1p("score")), running_aggs
    )
    return ranked_df.withColumn("rank", F.zeroifnull("rank") + 1).filter(
        F.col("rank") <= top_n
    )


def _drop_subsumed_phrases(frequent_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases for which one longer phrase accounts for at least `threshold_percent` of the occurrences.

    Counts never increase as a phrase grows, so only phrases that are one word longer need to be checked.
    """
    subphrases_expr = "explode(array(slice(path, 1, size(path) - 1), filter(path, (word, depth) -> depth <> 1))) AS path"
    extensions_df = (
        frequent_df.filter("size(path) > 3")
        .selectExpr(subphrases_expr, "a")
        .groupBy("path")
        .agg(F.max("a").alias("longer"))
    )
    joined_df = frequent_df.join(extensions_df, "path", "left")
    return joined_df.filter(
        F.isnull("longer") | (100 * F.col("longer") < threshold_percent * F.col("a"))
    ).drop("longer")


def _score_candidates(
    candidates_df: DataFrame, counts: PhraseCounts, scratch: Scratch
) -> DataFrame:
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, size(path) - 2)) AS cut"
    )
    subphrases_df = scratch.keep(
        counts.look_up(
            splits_df.selectExpr(
                f"explode(array({', '.join(_SUBPHRASE_EXPRS.values())})) AS path"
            )
        )
    )
    for count_col, expr in _SUBPHRASE_EXPRS.items():
        splits_df = lookup_join(
            splits_df.withColumn("part", F.expr(expr)),
            subphrases_df.toDF("part", count_col),
            ["part"],
        )
    min_score_split = F.min(
        F.struct(F.expr(_SCORE_EXPR).alias("score"), "cut", *_SUBPHRASE_EXPRS)
    ).alias("weakest")
    phrase_expr = "array_join(slice(path, 2, size(path)), ' ') AS phrase"
    return (
        splits_df.groupBy("path", "a")
        .agg(min_score_split)
        .selectExpr("path[0] AS lang", phrase_expr, "a", "weakest.*")
    )
