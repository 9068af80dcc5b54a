"""Text normalization and surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing names and addresses. Empty strings become null."""
    return null_if_empty(F.lower(F.trim(text)))


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hash of the hyphen-joined parts. Nulls become empty strings, so separators are preserved."""
    return F.md5(
        F.concat_ws(
            "-", *[F.coalesce(part.cast("string"), F.lit("")) for part in parts]
        )
    )
