"""Lookup joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `key` with null-safe equality.

    Spark broadcasts `lookup` if it is small at runtime, and otherwise splits skewed partitions.
    Skew join optimisation requires both sides to come directly from a shuffle, which is not the case
    for a side just aggregated by the join key. Comparing the key as a struct forces that shuffle.
    """
    lookup = lookup.withColumn("_lookup_key", F.struct(*key)).drop(*key)
    return df.join(lookup, F.struct(*key) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def filter_by_keys(
    df: DataFrame, batch: DataFrame, key: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows whose key is in `batch`, or the other rows with `how='anti'`. Null keys never match.

    Only the batch's distinct keys are joined, so Spark can broadcast them if there are few and
    filter `df` without a shuffle.
    """
    return lookup_join(df, batch.select(*key).dropna().distinct(), key, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join, salting hot keys to spread them evenly over all tasks. Use when downstream work is expensive.

    Spark only splits partitions that are large in bytes. Here a key is hot if it exceeds a quarter of one
    task's share of the rows, so there are at most four hot keys per task, few enough to broadcast.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).count()
    hot = counts.filter(F.col("count") * 4 * num_tasks > df.count()).select(
        key, F.lit(16 * num_tasks).alias("_salts")
    )
    salts = F.coalesce("_salts", F.lit(1))
    left = df.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), salts)
    )
    right = lookup.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )
