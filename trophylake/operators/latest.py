"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from trophylake.operators.rows import quoted_name


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the greatest ``order_by`` per key; the remaining columns break ties deterministically.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    tie_breakers = [
        quoted_name(column) for column in df.columns if column not in (*keys, *order_by)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tie_breakers)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*map(quoted_name, df.columns))
