from datetime import date

import pytest

from tests.support import (
    assert_rows,
    create_df,
    largest_task_share,
    physical_plan,
    rows_of,
)
from trophylake.operators.joins import Salt, lookup, lookup_as_of


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("x", 1, "p"), ("x", 1, "q")]),
        ("left", [("x", 1, "p"), ("x", 1, "q"), ("y", 2, None), ("z", None, None)]),
        ("semi", [("x", 1)]),
        ("anti", [("y", 2), ("z", None)]),
    ],
)
def test_null_join_keys_never_match(spark, how, expected):
    df = create_df(spark, "name string, key long", [("x", 1), ("y", 2), ("z", None)])
    lookup_df = create_df(
        spark, "key long, tag string", [(1, "p"), (1, "q"), (None, "r")]
    )
    assert_rows(lookup(df, lookup_df, ["key"], how), expected)


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "xxhash64(id) AS noise"
    )
    result = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("noise", "count")
    )
    assert len(result.collect()) == 20_001
    assert "skew=true" in physical_plan(result)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark, "id long, key long", enumerate([1] * 40 + [None] * 20 + list(range(30)))
    )
    lookup_df = create_df(
        spark,
        "key long, tag string",
        [(1, "p"), (None, "q"), *((key, "r") for key in range(1, 30, 2))],
    )
    for sample in (df, df.limit(0)):
        salt = Salt.from_sample(sample, "id", ["key"])
        assert_rows(
            lookup(df, lookup_df, ["key"], how, salt=salt),
            rows_of(lookup(df, lookup_df, ["key"], how)),
        )


def test_salting_distributes_hot_key_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(8000).selectExpr("id", "1L AS key")
    joined = lookup(
        df,
        spark.range(3).toDF("key"),
        ["key"],
        salt=Salt.from_sample(df, "id", ["key"]),
    )
    assert largest_task_share(joined) <= 0.5


def test_as_of_lookup_includes_start_and_end_dates(spark):
    def to_date(day):
        return date(2024, 1, day) if day else None

    periods = [("first", 2, 4), ("replaced at once", 5, 4), ("open", 5, None)]
    versions = create_df(
        spark,
        "key int, name string, start_date date, end_date date",
        [(1, name, to_date(start), to_date(end)) for name, start, end in periods],
    )
    version_by_day = {
        1: None,
        2: "first",
        4: "first",
        5: "open",
        31: "open",
        None: None,
    }
    df = create_df(
        spark, "key int, day date", [(1, to_date(day)) for day in version_by_day]
    )
    assert_rows(
        lookup_as_of(df, versions, ["key"], "day"),
        [(1, to_date(day), name) for day, name in version_by_day.items()],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("salt", [None, Salt({1: 2}, "id")])
def test_join_key_hash_is_not_shuffled_as_a_column(spark, salt):
    df = spark.range(10).selectExpr("id", "id % 3 AS key")
    plan = physical_plan(lookup(df, spark.range(3).toDF("key"), ["key"], salt=salt))
    assert plan.count("Exchange hashpartitioning(xxhash64(") == 2
