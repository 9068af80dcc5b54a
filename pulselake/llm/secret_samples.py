"""Synthetic training samples for the secret scanner, for use when a corpus has no labelled data."""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import whole_text
from pulselake.operators.sampling import bounded_sample

# Common key alphabets: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)
# Words that are common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
    abstract account adapter add address application array async attribute authentication base buffer build cache
    callback channel check class client column command component configuration connection context controller count
    create current data database default delete descriptor document element error event exception execution factory
    field file filter find format function get group handler header http image implementation index input instance
    interface item json key length list listener load manager maximum message method model module name network node
    number object option output package parameter parser path policy process property provider query queue read
    repository request resource response result schema server service session set settings size source state stream
    string system table test thread timeout type update user util validation value version view window worker write
""".split()
_CODE_ROWS = 250
_WORD_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z][a-z]++(?![A-Z0-9])"


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 500, pairs_per_doc: int = 30
) -> DataFrame:
    """Generate (`value`, `is_secret`) rows, with random keys as positives and identifiers as negatives.

    Identifiers use words from up to `max_documents` documents, so that long words in the corpus's languages
    are not mistaken for keys. Common source code words are also used, so an empty corpus still yields samples.
    """
    sampled_df = bounded_sample(
        documents.select("doc_id", "text"), "doc_id", max_documents
    )
    corpus_df = sampled_df.select(
        F.xxhash64("doc_id").alias("seed"),
        F.regexp_extract_all(whole_text(), F.lit(_WORD_PATTERN), 0),
    )
    code_df = documents.sparkSession.range(_CODE_ROWS, numPartitions=1).select(
        "id", F.lit(_CODE_WORDS)
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, words in zip(*batch.columns):
                rng, words = Random(seed.as_py()), words.as_py() or _CODE_WORDS
                values = [
                    value
                    for _ in range(pairs_per_doc)
                    for value in (_key(rng), _random_name(rng, words))
                ]
                yield pa.record_batch(
                    {"value": values, "is_secret": [True, False] * pairs_per_doc}
                )

    return (
        corpus_df.union(code_df)
        .toDF("seed", "words")
        .mapInArrow(generate_batches, "value STRING, is_secret BOOLEAN")
    )


def _key(rng: Random) -> str:
    return "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 44)))


def _random_name(rng: Random, words: list[str]) -> str:
    """Generate a random name formatted as an identifier, path or slug."""
    apply_case = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    parts = [
        apply_case(_random_name_part(rng, words)) for _ in range(rng.randint(1, 5))
    ]
    return rng.choice(["", "", "_", "-", "/"]).join(parts)


def _random_name_part(rng: Random, words: list[str]) -> str:
    """Return a word or, less often, a number, a pseudo-word simulating another language, or a repeated character."""
    candidate_weights = {
        rng.choice(words): 80,
        str(rng.randrange(10 ** rng.choice([1, 2, 4, 8, 20]))): 10,
        "".join(rng.choices(ascii_lowercase + 3 * "aeiou", k=rng.randint(3, 20))): 8,
        rng.choice("-_/x0") * rng.randint(3, 20): 2,
    }
    return rng.choices(list(candidate_weights), list(candidate_weights.values()))[0]
