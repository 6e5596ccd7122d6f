"""Parse integers, prices, dates, timestamps and achievement ids from exported text.

Invalid text yields null, with ANSI mode on or off. Each cast is guarded by a regex because Spark's
casts accept more than the export formats allow (tabs as padding, exponents, five-digit years).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_substr,
    substring_index,
    when,
)

ColumnOrName = Column | str

MONEY_TYPE = "decimal(12,2)"

# Valid formats for exported values. All but the achievement id allow surrounding spaces.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_PRICE_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_DATE_PATTERN = (
    r"^ *(?!0000)[0-9]{4}(?:-[0-9]{1,2}-[0-9]{1,2}(?:[ T]|\z)|(?:-[0-9]{1,2})? *\z)"
)
_TIMESTAMP_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ACHIEVEMENT_ID_PATTERN = r"^[0-9]+_[0-9]+\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def read_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer: ``' 07 '`` is 7, while ``'7.0'`` and ``'1E+5'`` yield null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def read_price(text: ColumnOrName) -> Column:
    """Parse a price as a decimal with two places, rounding half away from zero."""
    return _cast_if_matches(text, _PRICE_PATTERN, MONEY_TYPE)


def read_date(text: ColumnOrName) -> Column:
    """Parse a date, discarding any time component. A year or year-month resolves to its first day."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def read_time(text: ColumnOrName) -> Column:
    """Parse a timestamp without time zone, truncated to the second. Date-only values yield null."""
    return regexp_substr(text, lit(_TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to epoch seconds, independent of the session time zone and DST."""
    return (as_column(timestamp) - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return expr(_EPOCH) + as_column(seconds).cast("interval second")


def is_achievement_id(text: ColumnOrName) -> Column:
    """Check whether the text exactly matches ``<game digits>_<number digits>``; false for null."""
    return coalesce(as_column(text).rlike(_ACHIEVEMENT_ID_PATTERN), lit(False))


def read_achievement_id(text: ColumnOrName) -> Column:
    """Return the achievement id if it is well-formed, otherwise null."""
    return when(is_achievement_id(text), as_column(text))


def read_game_prefix(achievement_id: ColumnOrName) -> Column:
    """Extract the game id from the prefix of a well-formed achievement id."""
    prefix = substring_index(achievement_id, "_", 1)
    return when(is_achievement_id(achievement_id), prefix.try_cast("bigint"))
