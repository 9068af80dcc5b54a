"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each language is a distribution over hashed character n-grams, and a document is a mixture of them.
Expectation-maximisation (EM) estimates the mixture proportions. Languages are then selected greedily
in descending order of proportion, each only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm import stretches
from pulselake.llm.batches import broadcast_model, apply_text_udf
from pulselake.llm.columns import whole_text, with_struct_fields
from pulselake.llm.hashing import code_points
from pulselake.llm.letters import is_word_char

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
# A task flushes its counts once it has buffered this many languages, which take 1 MB each.
_MAX_BUFFERED_LANGUAGES = 64
# Knuth's constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_SHARES_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
_RESULT_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("languages", _SHARES_TYPE)]
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language probabilities of n-gram hash buckets, with languages in alphabetical order.

    Storage is sparse: only observed (language, bucket) pairs are kept, so small languages use little memory.

    Attributes:
        background: Baseline probability of each bucket, shared by all languages.
        first_entries: Start offset of each bucket's entries in `speakers` and `boosts`.
        speakers: Language index of each entry.
        boosts: Probability that each entry adds to the background.
        fixed_penalty: Log-likelihood gain, in nats, required to add a language, regardless of text length.
        penalty_per_gram: Additional gain required per n-gram, so that isolated foreign words do not add up.
        tolerance: EM stops when no proportion changes by more than this.
    """

    languages: tuple[str, ...]
    background: np.ndarray
    first_entries: np.ndarray
    speakers: np.ndarray
    boosts: np.ndarray
    fixed_penalty: float = 40.0
    penalty_per_gram: float = 0.01
    tolerance: float = 0.002

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language, its proportion in the full mixture, and the selected (language, share) pairs."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        buckets, counts = count_ngrams(text)
        likelihoods = self.probabilities(buckets)
        weights = (counts / counts.sum()).astype(np.float32)
        penalty = self.fixed_penalty / counts.sum() + self.penalty_per_gram

        proportions, full_loglik = self._fit_mixture(likelihoods, weights)
        language_logliks = np.log(likelihoods) @ weights
        selected = [language_logliks.argmax()]
        shares = np.ones(1)
        best_loglik = language_logliks.max()
        for candidate in np.argsort(-proportions, kind="stable"):
            if full_loglik - best_loglik <= penalty:
                break
            if candidate not in selected:
                trial_shares, trial_loglik = self._fit_mixture(
                    likelihoods[[*selected, candidate]], weights
                )
                if trial_loglik - best_loglik > penalty:
                    selected = [*selected, candidate]
                    shares = trial_shares
                    best_loglik = trial_loglik

        ranked = sorted(zip(selected, shares.tolist()), key=lambda pair: -pair[1])
        main = ranked[0][0]
        return (
            self.languages[main],
            min(float(proportions[main]), 1.0),
            [(self.languages[i], s) for i, s in ranked],
        )

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        """Return a dense (language, bucket) probability matrix for the given buckets."""
        offsets = self.first_entries.take(buckets)
        sizes = self.first_entries[1:].take(buckets) - offsets
        columns = np.repeat(np.arange(len(buckets)), sizes)
        entries = (offsets - np.cumsum(sizes) + sizes).take(columns) + np.arange(
            len(columns)
        )
        boosts = np.zeros((len(self.languages), len(buckets)), np.float32)
        boosts.ravel()[
            self.speakers.take(entries) * np.int64(len(buckets)) + columns
        ] = self.boosts.take(entries)
        return boosts + self.background.take(buckets)

    def _fit_mixture(
        self, likelihoods: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Estimate the mixture proportions with EM and return them with the log-likelihood per n-gram."""
        shares = np.full(len(likelihoods), 1 / len(likelihoods), np.float32)
        delta = 1.0
        while delta > self.tolerance:
            new_shares = shares * (likelihoods @ (weights / (shares @ likelihoods)))
            shares, delta = new_shares, np.abs(new_shares - shares).max()
        return shares, np.log(shares @ likelihoods) @ weights


def train(documents: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train a model on the n-grams of every `text` with a non-null `lang`. Rows are not deduplicated.

    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle. The model includes
    every language, at 8 bytes per observed bucket and at most 1 MB per language.

    Args:
        smoothing: Interpolation weight of the background distribution pooled over all languages, so
            that an unseen n-gram does not favour any of them.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
        for language, text in (row for batch in batches for row in zip(*batch.columns)):
            for buckets in _iter_ngram_buckets(text.as_py()):
                np.add.at(counts_by_language[language.as_py()], buckets, 1)
            if len(counts_by_language) == _MAX_BUFFERED_LANGUAGES:
                yield from _flush_counts(counts_by_language)
        yield from _flush_counts(counts_by_language)

    labelled = documents.filter(F.col("lang").isNotNull()).select(
        whole_text("lang").alias("lang"), whole_text()
    )
    partial_counts = labelled.mapInArrow(
        count_partition_ngrams, "lang STRING, bucket BIGINT, grams BIGINT"
    )
    totals = (
        partial_counts.groupBy("bucket", "lang")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    totals = totals.sort_by([("bucket", "ascending"), ("lang", "ascending")])
    languages = totals["lang"].unique().sort()
    language_indices = pc.index_in(totals["lang"], languages).to_numpy()
    buckets = totals["bucket"].to_numpy()
    ngram_counts = totals["grams"].to_numpy()

    frequencies = (
        ngram_counts / np.bincount(language_indices, ngram_counts)[language_indices]
    )
    pooled_probs = (
        np.bincount(buckets, frequencies, 2**_BUCKET_BITS) + 2.0**-_BUCKET_BITS
    ) / (len(languages) + 1)
    return LanguageModel(
        tuple(languages.to_pylist()),
        background=(smoothing * pooled_probs).astype(np.float32),
        first_entries=np.searchsorted(buckets, np.arange(2**_BUCKET_BITS + 1)),
        speakers=language_indices,
        boosts=((1 - smoothing) * frequencies).astype(np.float32),
    )


def _flush_counts(
    counts_by_language: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    while counts_by_language:
        language, counts = counts_by_language.popitem()
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "grams": counts[buckets],
            }
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the detected `languages` by descending share, the top language as `lang_pred`, and its `score`.

    The score is the top language's proportion in the mixture of all languages, so it is low for both
    multilingual and ambiguous texts. Ties are broken alphabetically. Null texts and texts without
    letters are labelled 'und' with a score of 0, as is every text if the model has no languages.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: pa.array(
            [model_broadcast.value.identify(text) for text in texts], _RESULT_TYPE
        ),
        "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>",
    )
    return with_struct_fields(documents, prediction)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets of a text's n-grams and the n-gram count for each bucket."""

    def merge_counts(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        totals = np.bincount(*map(np.append, left, right)).astype(np.int64)
        return np.flatnonzero(totals), totals[totals > 0]

    return reduce(
        merge_counts,
        (
            np.unique(buckets, return_counts=True)
            for buckets in _iter_ngram_buckets(text)
        ),
    )


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram (n >= 2) hash buckets per chunk, after normalising to lowercase words and single spaces."""
    text = f"{text.lower()} "
    overlap = code_points(" ")
    for chunk_slice in stretches.iter_overlapping_slices(len(text)):
        points = np.concatenate([overlap, code_points(text[chunk_slice])])
        word_mask = is_word_char(points)
        points = np.where(word_mask, points, ord(" "))[
            word_mask | np.append(True, word_mask[:-1])
        ]
        hashes, buckets = points * _HASH_MULTIPLIER, []
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ points[offset:]) * _HASH_MULTIPLIER
            # Skip n-grams that end inside the overlap, since the previous chunk already emitted them.
            buckets.append(
                hashes[max(len(overlap) - offset, 0) :] >> (32 - _BUCKET_BITS)
            )
        overlap = points[1 - _MAX_NGRAM_LENGTH :]
        yield np.concatenate(buckets)
