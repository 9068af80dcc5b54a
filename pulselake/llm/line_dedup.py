"""Cross-document line deduplication for boilerplate such as menus, notices and licences. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import (
    ascii_lower,
    unique_column_name,
    whole_text,
    with_lookup_match,
)
from pulselake.operators.lookup import lookup_join
from pulselake.storage.scratch import Scratch

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines repeated across documents from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII letters.
    Only their 128-bit hashes are aggregated and joined. Each text is shuffled at most once, to join it
    with the line positions to drop.

    A null or empty text counts as one empty line. Rows that share a `doc_id` count as one document but
    are rewritten independently. The same applies to rows with a null `doc_id`, which sort last.

    Args:
        min_documents: Drop lines that appear in at least this many documents.
        min_length: Lines with fewer code points than this are always kept.
        keep_first: Keep all occurrences of a line in the document with the smallest `doc_id` that contains it.
    """
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    with Scratch(documents.sparkSession) as scratch:
        line_hashes = scratch.keep(_hash_lines(documents, join_keys, min_length))
        # A distinct count groups by hash and document first, which avoids skew from very common lines.
        repeated_lines = (
            line_hashes.groupBy(*_HASH_COLUMNS)
            .agg(
                F.count_distinct(F.struct("doc_id")).alias("documents"),
                F.min("doc_id").alias("first_holder"),
            )
            .filter(F.col("documents") >= min_documents)
        )
        drop_masks = Scratch(documents.sparkSession).keep(
            lookup_join(line_hashes, repeated_lines, _HASH_COLUMNS, "inner")
            .filter(
                ~(F.lit(keep_first) & F.col("doc_id").eqNullSafe(F.col("first_holder")))
            )
            .groupBy(*join_keys)
            .agg(F.sort_array(F.collect_set("position")).alias("positions"))
            .select(
                *join_keys,
                F.size("positions").alias("count"),
                _positions_to_mask(F.col("positions")).alias("flags")
            )
        )

    match_col = unique_column_name(documents, "_loss")
    kept_lines = F.zip_with(
        _split_lines(),
        F.col(match_col)["flags"],
        lambda line, drop: F.when(~drop.eqNullSafe(True), line),
    )
    output_columns = {
        "text": F.when(F.col(match_col).isNull(), whole_text()).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.zeroifnull(F.col(match_col)["count"]).cast("long"),
    }
    return (
        with_lookup_match(documents, join_keys, drop_masks, match_col)
        .withColumns(output_columns)
        .drop(match_col)
    )


def _split_lines() -> Column:
    return F.split(whole_text(), "\n")


def _positions_to_mask(positions: Column) -> Column:
    """Convert sorted positions to a boolean mask ending at the last position, so lines can be filtered in one pass."""

    def build_mask_segment(position: Column, previous: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(False), position - previous - 1), True
        )

    return F.flatten(
        F.array_compact(
            F.zip_with(positions, F.array_prepend(positions, -1), build_mask_segment)
        )
    )


def _hash_lines(
    documents: DataFrame, join_keys: dict[str, Column], min_length: int
) -> DataFrame:
    trimmed_lines = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return (
        documents.select(
            *[expr.alias(name) for name, expr in join_keys.items()], "text"
        )
        .select(*join_keys, F.posexplode(trimmed_lines).alias("position", "line"))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            *join_keys,
            "position",
            *[F.xxhash64(F.lit(name), "line").alias(name) for name in _HASH_COLUMNS]
        )
    )
