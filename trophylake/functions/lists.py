"""Parse list strings such as ``['Big Co', "Ann's"]`` or ``[10, 20]`` into arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    transform,
    translate,
    trim,
    when,
)

from trophylake.functions.parsing import ColumnOrName
from trophylake.functions.text import coalesce_unknown

# The characters that compact_members strips from each element.
_LIST_SYNTAX_CHARS = "[]'\" "

# Possessive quantifiers avoid regex stack overflows on long names or long lists.
_QUOTED_NAME = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_WELL_FORMED_LIST = (
    rf"^ *+\[ *+(?:{_QUOTED_NAME} *+(?:, *+{_QUOTED_NAME} *+)*+)?\] *+\z"
)
_QUOTES_AND_ESCAPES = r"(?s)\A.|.\z|\\(.)"
_INTEGER_ELEMENT = r"(?<![^,])[+-]?[0-9]++(?![^,])"


def split_elements(
    text: ColumnOrName, strip_chars: str, element_type: str = "string"
) -> Column:
    """Remove all ``strip_chars``, split on commas and cast; empty and uncastable elements are dropped."""
    elements = array_remove(split(translate(text, strip_chars, ""), ","), "")
    return (
        elements
        if element_type == "string"
        else array_compact(elements.try_cast(f"array<{element_type}>"))
    )


def compact_members(text: ColumnOrName) -> Column:
    """Split a list after removing all brackets, quotes and spaces: ``['Big Co, Inc']`` gives BigCo and Inc.

    Accepts any text, even if malformed. A null list yields the placeholder as its only element.
    """
    return split_elements(coalesce_unknown(text), _LIST_SYNTAX_CHARS)


def quoted_members(text: ColumnOrName) -> Column:
    """Parse a list of quoted names, preserving their inner spaces, commas and quotes.

    Text that isn't a well-formed list of quoted names falls back to :func:`compact_members`.
    """
    names = transform(
        regexp_extract_all(text, lit(_QUOTED_NAME), 0),
        lambda quoted: trim(regexp_replace(quoted, _QUOTES_AND_ESCAPES, "$1")),
    )
    is_well_formed = rlike(text, lit(_WELL_FORMED_LIST))
    return when(is_well_formed, array_remove(names, "")).otherwise(
        compact_members(text)
    )


def integer_members(text: ColumnOrName) -> Column:
    """Return the elements that parse as 64-bit integers, keeping order and duplicates. A null list stays null."""
    stripped = regexp_replace(text, r"[\[\] \t\r\n]+", "")
    return array_compact(
        regexp_extract_all(stripped, lit(_INTEGER_ELEMENT), 0).try_cast("array<bigint>")
    )
