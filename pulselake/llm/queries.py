"""Predefined corpus queries. Each takes a SparkSession and a folder of tables and returns a DataFrame.

The input tables are `documents`, `labels` and `embeddings`. Large values are reported as digests so that
runs are easy to compare. Tokenizer files are loaded from the folder set in the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import language_id, markov, pivot_search, sentence_pieces
from pulselake.llm.collocations import mine_collocations, get_top_collocations
from pulselake.llm.line_dedup import drop_repeated_lines
from pulselake.llm.minhash import SimilarityConfig
from pulselake.llm.near_duplicates import with_components
from pulselake.llm.packing import pack
from pulselake.llm.personal_data import PLAIN_KINDS, find_personal_data
from pulselake.llm.secret_samples import generate_labelled_samples
from pulselake.llm.secret_scan import KNOWN_KINDS, find_secrets
from pulselake.llm.token_pieces import tokenize_and_chunk
from pulselake.llm.toxicity import classify_toxicity
from pulselake.sources.landing import Landing

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and apply its language's threshold, holding out a fifth of the labels."""
    tables = Landing(spark, folder)
    held_out = in_fold(0, 5)
    return classify_toxicity(
        tables.table("documents"), tables.table("labels").filter(~held_out)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return each document's line counts and remaining text digest."""
    deduplicated = drop_repeated_lines(Landing(spark, folder).table("documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return sentence_pieces.round_trip(
        Landing(spark, folder).table("documents"), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a span digest for known secret kinds, plus all spans including random strings."""
    documents = Landing(spark, folder).table("documents")
    return _build_span_report(
        find_secrets(documents, markov.train(generate_labelled_samples(documents))),
        "secrets",
        KNOWN_KINDS,
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component at a 0.85 similarity threshold, and whether it is retained."""
    components = with_components(
        Landing(spark, folder).table("documents"), SimilarityConfig(0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language mixture, holding out a quarter from training."""
    documents = Landing(spark, folder).table("documents")
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        documents, language_id.train(documents.filter(~held_out))
    )
    mixture = F.transform(
        "languages",
        lambda entry: F.concat_ws(":", entry["lang"], F.round(entry["share"], 2)),
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(mixture, ",").alias("mixture"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document chunk in the 4,096-token training sequences."""
    documents = Landing(spark, folder).table("documents").select("doc_id", "text")
    chunks = tokenize_and_chunk(documents, get_tokenizer_path(WORD_TOKENIZER), END_ID)
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for each embedding whose id is a multiple of 50."""
    vectors = Landing(spark, folder).table("embeddings")
    return pivot_search.top_k(
        pivot_search.build_pivot_table(vectors), vectors.filter("vec_id % 50 = 0")
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of two to five words per language, with the counts used to score them."""
    ranked = get_top_collocations(
        mine_collocations(Landing(spark, folder).table("documents")), 2000
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a span digest for plain PII kinds, plus all spans including obfuscated ones."""
    return _build_span_report(
        find_personal_data(Landing(spark, folder).table("documents")),
        "personal_data",
        PLAIN_KINDS,
    )


def _build_span_report(
    documents: DataFrame, spans_col: str, counted_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return documents.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )
