"""The shared grammar for tokenizing CSV text into records and fields.

A record ends at LF or CRLF. A field that starts with a double quote extends to its closing quote
and may contain separators, line breaks and doubled quotes. Any other quote, including an unclosed
one, is treated as a literal character. A byte order mark and blank lines are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def split_records(content: Column | str, separator: str = ",") -> Column:
    """Split file content into an array of raw records, dropping line endings and blank lines."""
    field_regex = _field_pattern(separator)
    record_regex = (
        rf"(?:\A\ufeff)?+({field_regex}(?:{separator}{field_regex})*+)\r?(?:\n|\z)"
    )
    return F.array_remove(F.regexp_extract_all(content, F.lit(record_regex), 1), "")


def split_fields(record: Column) -> Column:
    """Split a comma-separated record into an array of unquoted fields."""
    raw = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_field_pattern(',')}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column, *, starts_quoted: bool) -> Column:
    """Return whether a line of a comma-separated file ends inside a quoted field."""
    closed_field_regex = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
    text = F.concat(F.lit('"'), line) if starts_quoted else line
    has_open_quote = text.rlike(rf'\A(?:{closed_field_regex})*+"{_QUOTED_TEXT}\z')
    return F.when(line.contains('"'), has_open_quote).otherwise(starts_quoted)


def can_close_quote(line: Column) -> Column:
    """Return whether the line has an unescaped quote that would close an open quoted field."""
    return F.replace(line, F.lit('""')).contains('"')


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}")?+(?:[^{separator}\r\n]++|\r(?!\n|\z))*+'


def _unquote(field: Column) -> Column:
    quoted_regex = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_regex, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, quoted_regex, 2))
    return F.when(field.rlike(quoted_regex), unquoted).otherwise(field)
