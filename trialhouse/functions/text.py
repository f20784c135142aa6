"""Text normalization helpers for matching manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(column: str | Column) -> Column:
    """Check whether a value is non-empty after trimming spaces."""
    return F.trim(column) != ""


def normalize_name(column: str | Column) -> Column:
    """Trim and lowercase a name, returning null if it is blank."""
    return F.when(has_text(column), F.lower(F.trim(column)))


def casefold(column: str | Column) -> Column:
    """Trim and case-fold text so letters with the same uppercase form match, e.g. ß and ss."""
    # Without the trim between lower() and upper(), Spark would optimize upper() away.
    return F.lower(F.trim(F.upper(column)))


def split_words(column: str | Column) -> Column:
    """Tokenize text into sequences of Unicode letters and digits."""
    return F.regexp_extract_all(column, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
