"""Calendar months as integers such as 202403, used to partition large tables and for partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

MONTH_COLUMN = "month_no"


def month_sql(date_col: str) -> str:
    return f"year({date_col}) * 100 + month({date_col})"


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add the month of ``date_col``, which must be a non-null date or timestamp."""
    return df.selectExpr("*", f"{month_sql(date_col)} AS {MONTH_COLUMN}")


def collect_distinct_months(df: DataFrame) -> list[int]:
    """Collect the month column's distinct values. The list is bounded by the date range, not the row count."""
    return [month for (month,) in df.select(MONTH_COLUMN).distinct().collect()]


def filter_by_months(df: DataFrame, months: list[int]) -> DataFrame:
    """Filter to the given months. The predicate uses only literals, so it is pushed down to the scan."""
    return df.where(
        expr(f"{MONTH_COLUMN} IN ({', '.join(map(str, months))})")
        if months
        else lit(False)
    )
