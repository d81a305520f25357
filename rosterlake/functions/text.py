"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(text: Column | str, trim: bool = False) -> Column:
    """Normalize a name for comparison by uppercasing and optionally trimming it."""
    return F.upper(F.trim(text) if trim else text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def exceeds_length(text: Column | str, max_length: int) -> Column:
    """Check whether the text exceeds `max_length` code points, testing the cheaper byte length first."""
    return (F.octet_length(text) > max_length) & (F.length(text) > max_length)


def extract_words(text: Column | str) -> Column:
    """Extract words as sequences of Unicode letters and combining marks."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
