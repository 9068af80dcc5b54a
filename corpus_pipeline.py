"""Five-stage pipeline from raw documents to packed training sequences. Each stage writes a Parquet table."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import markov
from pulselake.llm.columns import apply_preserving_columns
from pulselake.llm.line_dedup import drop_repeated_lines
from pulselake.llm.near_duplicates import drop_near_duplicates
from pulselake.llm.packing import pack
from pulselake.llm.queries import END_ID, WORD_TOKENIZER, get_tokenizer_path
from pulselake.llm.secret_samples import generate_labelled_samples
from pulselake.llm.secret_scan import redact_secrets
from pulselake.llm.token_pieces import tokenize_and_chunk
from pulselake.llm.toxicity import classify_toxicity
from pulselake.sources.landing import Landing
from pulselake.storage.scratch import Scratch, releasing_scratch


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the per-language threshold learned from `labels`.

    Texts are scored in full, null text is treated as empty, and duplicate rows get the same result.
    A null language is calibrated like any other. If there are no labelled documents, all rows
    are kept.
    """
    labels = Landing(spark, sf_dir).table("labels")
    return apply_preserving_columns(
        docs, lambda df: classify_toxicity(df, labels).filter("NOT rejected")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document containing it, and drop documents that become blank.

    Documents that were already blank or null are kept, with null text converted to empty. Rows sharing a
    `doc_id` are not deduplicated against each other, and null ids sort last. `n_chars` is recomputed.
    """
    has_content = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return _update_char_count(
        apply_preserving_columns(
            docs, lambda df: drop_repeated_lines(df).filter(has_content)
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold.

    Exactly one row with the smallest `doc_id` is kept, even with duplicates or ties. A null id is kept
    only if all ids in its cluster are null. Null and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random keys without dropping any documents.

    Texts are scanned in full, nulls become empty, duplicate rows are masked identically, and `n_chars` is recomputed.
    """
    model = markov.train(generate_labelled_samples(docs))
    return _update_char_count(
        apply_preserving_columns(docs, lambda df: redact_secrets(df, model))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 4,096-token sequence.

    Only documents longer than a sequence are split. Null or empty text yields just the end token. Duplicate
    rows and rows with a null `doc_id` are packed normally. Other input columns are dropped.
    """
    chunks = tokenize_and_chunk(
        docs.select("doc_id", "text"), get_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return pack(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, each to what the one before wrote under `spark.checkpoint.dir`.

    All stages but the last return the columns that they were given, further ones unchanged whatever
    their names. Every stage turns an empty table into an empty one. Once a stage is written, its
    intermediate results and the table of the stage before it are removed.
    """
    docs = Landing(spark, sf_dir).table("documents")
    scratch = nullcontext()
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = Scratch(spark)
        with previous_scratch, releasing_scratch():
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
