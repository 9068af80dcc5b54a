"""Classification of strings as random or ordinary identifiers, using two character-level Markov models."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters used in keys and identifiers. A space represents any other character and also pads the start.
_ALPHABET = f" {ascii_letters}{digits}+/=_-"
_ALPHABET_INDEX = np.array([max(_ALPHABET.find(chr(code)), 0) for code in range(128)])


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character given its preceding context."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, value: str) -> float:
        """Score a string in nats: positive if it looks random, negative if it looks like an identifier."""
        order = self.log_ratios.ndim - 1
        symbols = _encode_symbols(" " * order + value)
        return float(
            self.log_ratios[
                tuple(
                    symbols[offset : offset + len(value)] for offset in range(order + 1)
                )
            ].sum()
        )


def train(
    samples: DataFrame, order: int = 2, smoothing: float = 30.0
) -> RandomnessModel:
    """Fit both models on `value`, labelled by the boolean `is_secret`. Rows where either is null are ignored.

    Spark counts the character n-grams, whose cardinality is bounded by the alphabet. A model with no
    samples falls back to a uniform distribution.

    Args:
        order: Number of preceding characters used as context, at most 3.
        smoothing: Weight of the next lower-order model, as a pseudocount.
    """
    if not 0 <= order <= 3:
        raise ValueError("order must be from 0 to 3")
    padded = F.concat(
        F.lit(" " * order), F.regexp_replace("value", f"[^{_ALPHABET}]", " ")
    )
    ends = F.sequence(F.lit(order + 1), F.length("padded"))
    ngram_counts = (
        samples.filter("is_secret IS NOT NULL AND value <> ''")
        .select(F.col("is_secret").cast("int"), padded.alias("padded"))
        .select(
            "is_secret",
            F.explode(
                F.transform(
                    ends, lambda end: F.substring("padded", end - order, order + 1)
                )
            ),
        )
        .groupBy("is_secret", F.col("col").alias("gram"))
        .count()
        .toArrow()
    )
    counts = np.zeros((2,) + (len(_ALPHABET),) * (order + 1))
    symbol_indices = (
        _encode_symbols("".join(ngram_counts["gram"].to_pylist()))
        .reshape(-1, order + 1)
        .T
    )
    counts[ngram_counts["is_secret"].to_numpy(), *symbol_indices] = ngram_counts[
        "count"
    ].to_numpy()
    ordinary_probs, secret_probs = (
        _estimate_transition_probs(class_counts, smoothing) for class_counts in counts
    )
    return RandomnessModel(np.log(secret_probs / ordinary_probs).astype(np.float32))


def _encode_symbols(value: str) -> np.ndarray:
    return _ALPHABET_INDEX[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]


def _estimate_transition_probs(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Estimate the probability of the last axis given the others, recursively backing off to shorter contexts."""
    backoff_probs = (
        _estimate_transition_probs(counts.sum(axis=0), smoothing)
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + smoothing * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + smoothing
    )
