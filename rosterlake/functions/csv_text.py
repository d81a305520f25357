"""CSV parsing expressions for jobs that need information Spark's CSV reader discards.

The built-in reader cannot distinguish an empty field from a missing one, count a line's fields, or map
columns by each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.text import is_blank

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers match a field of any length without backtracking.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_lines(content: Column) -> Column:
    """Split file content into non-blank lines, without line terminators."""
    lines = F.split(F.ltrim(content, F.lit(BYTE_ORDER_MARK)), r"[\r\n]+")
    return F.filter(lines, lambda line: ~is_blank(line))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote extends to the end of the line."""
    field = f',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field))
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = F.regexp_replace(field, f'\\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse the column names from a header line."""
    return F.transform(split_fields(line), unquote)
