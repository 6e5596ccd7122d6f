"""Column expressions that clean display text and build string keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    when,
)

from trophylake.functions.parsing import ColumnOrName, as_column

# The placeholder for missing text, and the prefix of the device names that the catalogue keeps.
UNKNOWN = "N/A"
DEVICE_PREFIX = "PS"


def coalesce_unknown(text: ColumnOrName) -> Column:
    """Replace null text with the ``UNKNOWN`` placeholder."""
    return coalesce(text, lit(UNKNOWN))


def tidy(text: ColumnOrName) -> Column:
    """Fill nulls with the placeholder, then trim spaces, so blank values stay distinct from missing ones."""
    return trim(coalesce_unknown(text))


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove one leading and one trailing double quote, then trim spaces."""
    return trim(regexp_replace(text, r'\A"|"\z', ""))


def device_name(platform: ColumnOrName) -> Column:
    """Return the platform if it starts with ``DEVICE_PREFIX``, such as ``PS4``, otherwise the placeholder."""
    platform = as_column(platform)
    return coalesce_unknown(when(platform.startswith(DEVICE_PREFIX), platform))


def match_key(text: ColumnOrName) -> Column:
    """Normalize text to lowercase alphanumerics, so names match regardless of spacing, case and punctuation."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def qualified_id(natural_id: ColumnOrName, console: ColumnOrName) -> Column:
    """Build ``<id>-<console>``, since ids aren't unique across consoles. A null id yields just the console."""
    return concat_ws("-", natural_id, console)


def composite_id(prefix: ColumnOrName, suffix: ColumnOrName) -> Column:
    """Build ``<prefix>_<suffix>``; a null part is omitted along with the separator."""
    return concat_ws("_", prefix, suffix)


def split_composite_id(composite_key: ColumnOrName) -> tuple[Column, Column]:
    """Split a composite id at the first underscore; both parts are null if there is none."""
    parts = split(composite_key, "_", 2)
    suffix = get(parts, 1)
    return when(suffix.isNotNull(), get(parts, 0)), suffix
