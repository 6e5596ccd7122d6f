"""Helpers for building small test inputs and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trophylake.plain_sql import load_sql
from trophylake.sources.exports import EXPORTS

_DELIVERY_FIELDS = [("source_folder", pa.string()), ("delivered_on", pa.date32())]
LANDED_SCHEMAS = {
    **{
        export.landed_name: pa.schema(
            [(name, pa.string()) for name in export.columns] + _DELIVERY_FIELDS
        )
        for export in EXPORTS
    },
    "raw_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            ("content", pa.string()),
            *_DELIVERY_FIELDS,
        ]
    ),
    "erasure_requests": pa.schema(
        [("request_id", pa.int64()), ("playerid", pa.string()), *_DELIVERY_FIELDS]
    ),
}


def _to_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(to_arrow_schema(spark_schema), rows), spark_schema
    )


def write_records(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(LANDED_SCHEMAS[table], rows), path)


def write_landing(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a landing zone with the given rows and return its path. Unspecified tables are written empty."""
    for table in LANDED_SCHEMAS:
        write_records(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_filtered_landing(
    landing_dir: str, condition: pc.Expression, output_dir: Path
) -> str:
    """Copy a landing zone, keeping only rows that match ``condition``, and return the new path."""
    output_dir.mkdir()
    for name in (f"{table}.parquet" for table in LANDED_SCHEMAS):
        pq.write_table(
            pq.read_table(Path(landing_dir, name)).filter(condition), output_dir / name
        )
    return str(output_dir)


def write_csv(path: Path, *records: Sequence) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(records)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return _sort_rows(_to_tuples(df.toArrow()))


def _are_identical(left_rows: list[tuple], right_rows: list[tuple]) -> bool:
    """Compare rows as multisets, avoiding a sort. Return False for unhashable rows, such as those containing lists."""
    try:
        return Counter(left_rows) == Counter(right_rows)
    except TypeError:
        return False


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order and within float tolerance."""
    actual_rows = _to_tuples(df.toArrow())
    expected_rows = list(map(tuple, expected))
    if _are_identical(actual_rows, expected_rows):
        return
    actual_rows = _sort_rows(actual_rows)
    expected_rows = _sort_rows(expected_rows)
    if len(actual_rows) != len(expected_rows):
        actual_counts = Counter(map(repr, actual_rows))
        expected_counts = Counter(map(repr, expected_rows))
        pytest.fail(
            f"Unexpected: {list(actual_counts - expected_counts)[:5]}; missing: {list(expected_counts - actual_counts)[:5]}"
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


@cache
def database(landing_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for table in LANDED_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{landing_dir}/{table}.parquet'"
        )
    return connection


def run_reference_sql(landing_dir: str, query_name: str) -> pd.DataFrame:
    """Run one of the library's reference SQL queries in DuckDB and return the result."""
    return database(landing_dir).sql(load_sql(query_name)).df()


def assert_matches_query(df: DataFrame, landing_dir: str, query: str) -> None:
    expected = database(landing_dir).sql(query)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_rows(df, expected.fetchall())


def assert_matches_sql(df: DataFrame, landing_dir: str, query_name: str) -> None:
    assert_matches_query(df, landing_dir, load_sql(query_name))


def union_find_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for source, target in edges:
        low, high = sorted([find_root(source), find_root(target)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Collect ``df`` and sum ``metric`` over all nodes of class ``operator`` in its final plan."""

    def sum_metric(node: object) -> int:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        return node_value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    return plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")
