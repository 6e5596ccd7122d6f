"""Parse CSV files that are each stored as a single string value.

Spark's CSV reader applies one header to all files in a scan and doesn't expose a record's field count.
These expressions preserve both per file, so millions of small files can be validated in one scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    trim,
    when,
)

from trophylake.functions.parsing import ColumnOrName

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\x{FEFF}"
_UNTERMINATED_QUOTE = rf'^(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def header_record(content: ColumnOrName) -> Column:
    """Extract the first record without parsing the rest; null if the file has no records."""
    first_record = regexp_extract(
        content, rf"\A{_BYTE_ORDER_MARK}?+(?:{_LINE_END})*+({_RECORD})", 1
    )
    return nullif(first_record, lit(""))


def records(content: ColumnOrName) -> Column:
    """Split the content into raw records, header first. Empty lines and a byte order mark are skipped."""
    pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({_RECORD})(?:{_LINE_END}|\z)"
    return array_remove(regexp_extract_all(content, lit(pattern), 1), "")


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field; an empty field, quoted or not, becomes null."""
    unquoted = replace(
        regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def column_names(header: ColumnOrName) -> Column:
    """Return a header's column names in order, unquoted, trimmed and lowercased."""
    return transform(
        split_raw_fields(header), lambda field: lower(trim(unquote(field)))
    )


def ends_inside_quotes(record: ColumnOrName) -> Column:
    """Check whether the record's last field has an unterminated quote."""
    return rlike(record, lit(_UNTERMINATED_QUOTE))
