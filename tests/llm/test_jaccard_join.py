import math
import random
from fractions import Fraction
from itertools import permutations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    corpus,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows, union_find_components
from trophylake.llm import jaccard_join
from trophylake.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from trophylake.llm.prefix_tree import OrderedSets, build_tree, find_similar_pairs
from trophylake.llm.queries import near_duplicate_groups
from trophylake.llm.words import Lists
from trophylake.plain_sql import load_sql

TOKEN_SETS = st.lists(
    st.frozensets(st.sampled_from([0, 1, 2, 5, 63, 64, 65, 130]), min_size=1),
    min_size=1,
    max_size=12,
)


def build_ordered_sets(sets):
    tokens = Lists.of_arrays([np.array(sorted(token_set)) for token_set in sets])
    return OrderedSets(tokens, tokens.sizes)


def brute_force_components(docs, n_words, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + n_words])
            for start in range(max(len(words) - n_words + 1, bool(words)))
        }

    sets = {doc_id: get_shingles(text) for doc_id, text in docs}
    pairs = permutations(sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 0 < len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    components = union_find_components(edges)
    return [
        (key, len(shingles), components.get(key, key), sum(a == key for a, _ in edges))
        for key, shingles in sets.items()
    ]


@given(TOKEN_SETS, TOKEN_SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
@settings(max_examples=300, deadline=None, database=None)
def test_prefix_tree_pairs_match_brute_force(indexed, probes, threshold):
    expected = [[len(a & b) >= threshold * len(a | b) for b in probes] for a in indexed]
    assert (
        find_similar_pairs(
            build_ordered_sets(indexed), build_ordered_sets(probes), 131, threshold
        ).tolist()
        == expected
    )


def test_sets_with_common_prefix_share_tree_path():
    root = build_tree(build_ordered_sets([{1, 2, 3, 4}, {1, 2, 5}, {1, 2}]))
    assert (
        root.edge.tolist(),
        root.ending_sets,
        root.longest_rest,
        root.smallest_size,
    ) == ([1, 2], [2], 2, 2)
    assert sorted(child.edge.tolist() for child in root.children) == [[3, 4], [5]]


def generate_near_duplicate_corpus():
    rng = random.Random(5)
    chain_words = generate_words("chain", 200)
    boilerplate = generate_text("notice", 30)

    def generate_edited_text(seed, n_words, n_edits):
        words = generate_words(seed, n_words)
        for _ in range(n_edits):
            words[rng.randrange(n_words)] = rng.choice(["x", "y", f"z{rng.random()}"])
        return " ".join(words)

    texts = [
        *(generate_edited_text("crowd", 120, rng.randrange(4)) for _ in range(60)),
        *(generate_edited_text(seed // 3, 20 + seed, seed % 3) for seed in range(60)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)),
        *(f"{boilerplate} {generate_text(seed, seed % 8)}" for seed in range(30)),
        *(" ".join(generate_words("edge", 23)[:length]) for length in (19, 20, 23)),
        *(
            "One Two",
            "one\x0btwo ",
            "one\xa0two",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
            None,
            None,
            "",
            " \n",
        ),
        *(generate_edited_text("long", 20_000, 50) for _ in range(2)),
    ]
    return list(zip(rng.sample(range(-50, 5_000), len(texts)), texts))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("n_words", "threshold", "tile_sets"),
    [(4, "0.85", 7), (5, "0.8", 1_000), (2, "0.4", 20)],
)
def test_components_and_link_counts_match_brute_force(
    spark, n_words, threshold, tile_sets
):
    docs = generate_near_duplicate_corpus()
    df = with_conflicting_columns(
        corpus(spark, docs), "digest", "shingles", "text_hash"
    )
    result = near_duplicate_components(df, n_words, float(threshold), tile_sets)
    assert_rows(
        result.drop("doc", "group"),
        brute_force_components(docs, n_words, Fraction(threshold)),
    )


@pytest.mark.usefixtures("many_partitions")
def test_groups_large_near_duplicate_cluster_without_comparing_all_tile_pairs(
    spark, monkeypatch
):
    body = generate_text("crowd", 120)
    docs = [
        *generate_near_duplicate_corpus(),
        *((10_000 + i, f"{body} copy{i}") for i in range(600)),
    ]
    tile_pair_counts = []
    original_link_forests = jaccard_join._link_forests

    def count_and_link(tiled, tile_pairs, threshold):
        tile_pair_counts.append(tile_pairs.count())
        return original_link_forests(tiled, tile_pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_link_forests", count_and_link)
    result = near_duplicate_components(
        corpus(spark, docs), tile_sets=10, count_links=False
    )
    assert_rows(
        result.drop("doc", "group"),
        [row[:3] for row in brute_force_components(docs, 5, Fraction("0.8"))],
    )
    assert sum(tile_pair_counts) < math.comb(60, 2) / 4


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    retained = [
        (1, first),
        (3, second),
        (None, third),
        (4, None),
        (4, None),
        (5, ""),
        (2, "shares an id"),
    ]
    duplicates = [
        (1, first),
        (1, f"{first} too"),
        (2, first.upper()),
        (None, f"{second} more"),
        (None, third),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(corpus(spark, retained + duplicates), "doc", "n_links")
    )
    assert_rows(
        result.replace(f"{first} too", first),
        [(*row, "mine", "mine") for row in retained],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(corpus(spark, [])), [])


def test_corpus_groups_match_reference_sql(spark, medium_landing):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_landing}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(load_sql("near_duplicate_groups")).fetchall()
    assert_rows(near_duplicate_groups(spark, medium_landing), expected)
