"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null if invalid or out of range.

    A plain cast is too permissive because it accepts whitespace.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_padded_integer(text: Column) -> Column:
    """Like `parse_integer`, but allow leading and trailing spaces."""
    return parse_integer(F.trim(text))


def parse_integer_strict(text: Column) -> Column:
    """Like `parse_padded_integer`, but fail the job on invalid non-null input."""
    parse_error = F.raise_error(F.concat(F.lit("not an integer: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(parse_padded_integer(text), parse_error))


def bytes_to_kb(size: Column) -> Column:
    """Convert bytes to KB (1024 bytes), rounded half to even at two decimal places."""
    return F.bround(size / 1024, 2)
