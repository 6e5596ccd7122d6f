import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_rows, create_df
from trophylake.operators.latest import get_latest_records
from trophylake.operators.numbering import (
    compute_percentiles,
    with_surrogate_key,
    with_row_number,
    with_rank,
)
from trophylake.operators.star import bridge, flatten_bridges, build_value_dimension

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_surrogate_keys_follow_sort_order_with_nulls_first(spark, n_rows):
    values = random.Random(1).choices(
        [None, "10", "9", "hot", "hot", "hot", "Z", "a", "Ａ", "🎮"], k=n_rows
    )
    keyed_df = with_surrogate_key(
        create_df(spark, "value string", [[value] for value in values]),
        "key",
        ["value"],
        start=5,
    )
    assert keyed_df.dtypes == [("key", "bigint"), ("value", "string")]
    assert_rows(
        keyed_df, enumerate(sorted(values, key=lambda value: value or ""), start=5)
    )


def test_surrogate_keys_support_values_beyond_32_bits(spark):
    keyed_df = with_surrogate_key(spark.range(10), "key", [desc("id")], start=2**40)
    assert_rows(keyed_df, [(2**40 + 9 - i, i) for i in range(10)])


def test_surrogate_keys_spread_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(6000, numPartitions=12).selectExpr("'same' AS value")
    keyed_df = with_surrogate_key(duplicates, "key", ["value"])
    assert_rows(keyed_df.select("key"), [[key] for key in range(1, 6001)])
    assert (
        keyed_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 3000
    )


def test_row_numbers_and_sizes_are_computed_per_group(spark):
    df = spark.range(300).selectExpr("if(id < 290, 'hot', 'cold') AS name", "id")
    assert_rows(
        with_row_number(df, "place", ["name"], [desc("id")], size="n").select(
            "id", "n", "place"
        ),
        [(i, 290, 290 - i) if i < 290 else (i, 10, 300 - i) for i in range(300)],
    )


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    expected = [("a", 5, 1), ("a", 5, 1), ("a", 7, 3), ("a", None, None), ("b", 9, 1)]
    df = create_df(spark, "name string, value int", [row[:2] for row in expected])
    assert_rows(with_rank(df, "rank", ["name"], "value"), expected)


def test_percentiles_use_nearest_rank_method(spark):
    histogram = create_df(
        spark,
        "name string, value int, n long",
        [("a", 1, 50), ("a", 2, 49), ("a", 3, 1), ("b", -4, 1)],
    )
    percentiles = {"p50": 50, "p51": 51, "p99": 99, "p100": 100}
    assert_rows(
        compute_percentiles(histogram, ["name"], "value", "n", percentiles),
        [("a", 1, 2, 2, 3), ("b", -4, -4, -4, -4)],
    )


def test_dimension_deduplicates_values_and_bridge_maps_parent_keys(spark):
    parent_df = create_df(
        spark,
        "owner long, tags array<string>",
        [(1, ["q", "p", "p"]), (2, ["p"]), (3, [])],
    )
    dimension_df = build_value_dimension(parent_df, "tags", "tag", "tag_key")
    assert_rows(dimension_df, [("p", 1), ("q", 2)])
    bridge_df = bridge(parent_df, "owner", "tags", dimension_df)
    assert_rows(bridge_df, [(1, 1), (1, 2), (2, 1)])
    assert_rows(
        flatten_bridges(parent_df.select("owner"), [(bridge_df, dimension_df)]),
        [(1, "p"), (1, "q"), (2, "p"), (3, None)],
    )


def test_keeps_latest_record_per_key_and_breaks_ties_on_other_columns(spark):
    df = create_df(
        spark,
        "`a.b` string, key int, day int",
        [("z", 1, 1), ("a", 1, 2), ("b", 1, 2), (None, None, None)],
    )
    assert_rows(
        get_latest_records(df, ["key"], ["day"]), [("b", 1, 2), (None, None, None)]
    )
