"""Dimension and bridge tables for multi-valued attributes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode

from trophylake.operators.joins import lookup
from trophylake.operators.numbering import with_surrogate_key


def build_value_dimension(
    df: DataFrame, array_col: str, value_col: str, dimension_key: str
) -> DataFrame:
    """Build a dimension with one row per distinct array element and surrogate keys from 1 in value order."""
    values_df = df.select(explode(array_col).alias(value_col)).distinct()
    return with_surrogate_key(values_df, dimension_key, [value_col]).select(
        value_col, dimension_key
    )


def bridge(
    entities_df: DataFrame, entity_key: str, array_col: str, dimension_df: DataFrame
) -> DataFrame:
    """Link each already keyed entity to the :func:`build_value_dimension` rows for its array elements."""
    value_col, dimension_key = dimension_df.columns
    exploded_df = entities_df.select(
        entity_key, explode(array_distinct(array_col)).alias(value_col)
    )
    return lookup(exploded_df, dimension_df, [value_col]).select(
        entity_key, dimension_key
    )


def flatten_bridges(
    entities_df: DataFrame,
    bridge_dimension_pairs: Iterable[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Denormalise to one row per entity and value combination, given pairs of a :func:`bridge` and its dimension.

    An entity missing from a bridge gets a null value. Dimension values are looked up first, so the
    fan-out joins all share the entity key and the expanded rows are never shuffled.
    """
    flattened_df = entities_df
    for bridge_df, dimension_df in bridge_dimension_pairs:
        entity_key, dimension_key = bridge_df.columns
        flattened_df = flattened_df.join(
            lookup(bridge_df, dimension_df, [dimension_key]).drop(dimension_key),
            entity_key,
            "left",
        )
    return flattened_df
