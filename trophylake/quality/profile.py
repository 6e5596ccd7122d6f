"""Column-level data profiling for all exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from trophylake.functions.parsing import (
    read_achievement_id,
    read_date,
    read_integer,
    read_price,
)
from trophylake.operators.rows import union_by_name
from trophylake.sources.exports import EXPORTS
from trophylake.sources.records import Records

# Columns with an expected format, grouped by parser.
_COLUMNS_BY_PARSER = {
    read_integer: ["gameid", "playerid"],
    read_date: ["release_date", "date_acquired"],
    read_price: ["usd", "eur", "jpy"],
    read_achievement_id: ["achievementid"],
}


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, blank, distinct and unparseable values per table, console and column.

    Each table is scanned once. Values are pre-aggregated, so each distinct value is measured and parsed only once.
    """
    reader = Records(spark, source_dir)
    group_cols = ["table_name", "console", "column_name"]
    unpivoted = union_by_name(
        reader.read(export)
        .selectExpr(
            f"'{export.landed_name}' AS table_name",
            "source_folder AS console",
            *export.columns,
        )
        .unpivot(
            ["table_name", "console"], list(export.columns), "column_name", "value"
        )
        for export in EXPORTS
    )
    is_unparseable = coalesce(
        *(
            when(col("column_name").isin(names), isnull(parser("value")))
            for parser, names in _COLUMNS_BY_PARSER.items()
        )
    )
    value_counts = (
        unpivoted.groupBy(*group_cols, "value")
        .agg(count("*").alias("n"))
        .withColumn("unreadable", is_unparseable)
    )
    return value_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(value IS NULL, n, 0)) AS n_null"),
        expr("sum(if(trim(value) = '', n, 0)) AS n_blank"),
        count("value").alias("n_distinct"),
        expr("bigint(max(length(value))) AS max_length"),
        expr("sum(bigint(unreadable) * if(value IS NULL, 0, n)) AS n_unreadable"),
    )
