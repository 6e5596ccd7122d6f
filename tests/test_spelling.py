"""Check single-edit fuzzy matching against a brute-force pairwise comparison."""

import random
from itertools import combinations

from tests.support import (
    assert_rows,
    create_df,
    physical_plan,
    rows_of,
    union_find_components,
)
from trophylake.operators.spelling import find_single_edit_edges


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    for i, char in enumerate(longer):
        replacement = shorter[i : i + 1] if len(shorter) == len(longer) else ""
        if (
            shorter == longer[:i] + replacement + longer[i + 1 :]
            and "1" not in char + replacement
        ):
            return True
    return False


def test_single_edit_edges_match_brute_force_connected_components(spark):
    rng = random.Random(12)
    names = sorted(
        {"".join(rng.choices("ab1𠀀", k=rng.randrange(8))) for _ in range(400)}
    )
    reference_edges = [
        (a, b)
        for a, b in combinations(range(len(names)), 2)
        if is_one_edit_apart(names[a], names[b])
    ]
    edges_df = find_single_edit_edges(
        create_df(spark, "id long, name string", enumerate(names)),
        "id",
        "name",
        fixed="1",
    )
    actual_edges = [
        (target, source) for source, target in rows_of(edges_df) if source != target
    ]
    assert set(actual_edges) <= set(reference_edges)
    assert union_find_components(actual_edges) == union_find_components(reference_edges)


def test_detects_single_edit_at_end_of_long_string(spark):
    long_name = "abc" * 30_000
    df = create_df(
        spark,
        "id long, name string",
        [(1, long_name), (2, long_name + "d"), (3, long_name + "efg")],
    )
    assert_rows(find_single_edit_edges(df, "id", "name").distinct(), [(1, 1), (2, 1)])


def test_exploded_patterns_of_small_table_are_not_broadcast(spark):
    df = spark.range(100).selectExpr("id", "'title number ' || id AS name")
    assert "Broadcast" not in physical_plan(find_single_edit_edges(df, "id", "name"))
