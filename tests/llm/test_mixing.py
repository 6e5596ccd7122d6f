import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df, rows_of
from trophylake.llm.mixing import mix_sources, compute_source_targets, split_quotas
from trophylake.llm.queries import cycling_weight, compute_source_mix
from trophylake.llm.sampling import multivariate_hypergeometric, permute_index

SCHEMA = "doc_id long, source string, text string"


def generate_numbered_words(doc_id, n_words):
    return "".join(f"{doc_id}:{i}" + " \n\t"[i % 3] for i in range(n_words))


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_trials = [5, 0, 3, 2], 20_000
    sample = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), expr("10L"), expr("4L"), col("id")
    )
    observed = {
        tuple(draw): n
        for draw, n in rows_of(
            spark.range(n_trials).groupBy(sample.alias("drawn")).count()
        )
    }
    probabilities = {
        draw: math.prod(map(math.comb, counts, draw)) / math.comb(10, 4)
        for draw in observed
    }
    assert {sum(draw) for draw in observed} == {4}
    assert sum(probabilities.values()) == pytest.approx(1)
    assert (
        sum(
            (observed[draw] - n_trials * p) ** 2 / (n_trials * p)
            for draw, p in probabilities.items()
        )
        < 30
    )


def test_permute_index_is_bijective(spark):
    cases = create_df(
        spark,
        "size long, index long",
        [(size, index) for size in (1, 2, 97, 256) for index in range(size)],
    )
    permuted = cases.select(
        "size", "index", permute_index(col("index"), col("size"), lit(1)).alias("place")
    )
    assert_rows(permuted.select("size", "place"), rows_of(cases))
    assert permuted.where("place = index").count() < 12


def test_source_targets_redistribute_excess_from_capped_sources(spark):
    rows = [
        ("a", 10, 3.0),
        ("b", 100, 3.0),
        ("c", 890, 1.0),
        (None, 0, 2.0),
        ("d", 200, 2.0),
        ("e", 0, 0.0),
    ]
    sources = create_df(spark, "source string, source_size long, weight double", rows)
    expected = {"a": 30.0, "b": 300.0, "c": 290.0, None: 0.0, "d": 580.0, "e": 0.0}
    assert_rows(
        compute_source_targets(sources, 1, 3).select("source", "target"),
        expected.items(),
    )
    assert_rows(
        compute_source_targets(sources, 9, 3).select("source", "target"),
        [(source, 3.0 * n) for source, n, _ in rows],
    )


def test_split_quotas_assigns_exact_disjoint_ranges_to_balanced_shards(spark):
    quotas = [10**9, 0, 7, 5_000]
    allocations = rows_of(
        split_quotas(
            create_df(spark, "source_no int, quota long", enumerate(quotas)), 67, seed=1
        )
    )
    source_offsets, shard_sizes = Counter(), Counter()
    for shard, source_no, first_draw, n_draws in sorted(allocations):
        assert first_draw == source_offsets[source_no]
        source_offsets[source_no] += n_draws
        shard_sizes[shard] += n_draws
    assert [source_offsets[i] for i in range(4)] == quotas
    assert sorted(shard_sizes) == list(range(67))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert (
        len({n_draws for _, source_no, _, n_draws in allocations if source_no == 3})
        > 10
    )


@pytest.mark.usefixtures("many_partitions")
def test_mix_meets_targets_and_exhausts_source_before_repeating_words(spark):
    sources = ["hot"] * 60 + ["B"] * 2 + ["a"] * 12 + [None] * 25
    rows = [
        (doc_id, source, generate_numbered_words(doc_id, doc_id * 7 % 50))
        for doc_id, source in enumerate(sources)
    ]
    docs = create_df(spark, SCHEMA, rows)
    mixture = mix_sources(docs, cycling_weight, block_words=16, shard_blocks=10)
    usage = mixture.usage()
    segments = mixture.texts(docs).collect()
    targets = dict(rows_of(usage.select("source", "target")))

    word_counts = defaultdict(Counter)
    block_offsets = defaultdict(int)
    for segment in segments:
        assert segment.text.split() == [
            f"{segment.doc_id}:{segment.first_word + n}" for n in range(segment.n_words)
        ]
        assert (segment.shard, segment.offset) == (
            segment.position // 10,
            block_offsets[segment.position],
        )
        word_counts[segment.source].update(segment.text.split())
        block_offsets[segment.position] += segment.n_words
    for source, target in targets.items():
        counts = [
            word_counts[source][word]
            for _, doc_source, text in rows
            if doc_source == source
            for word in text.split()
        ]
        assert sum(counts) == round(target)
        assert max(counts) <= min(3, min(counts) + 1)
    expected_usage = [
        (doc_id, sum(word_counts[source][word] for word in text.split()))
        for doc_id, source, text in rows
    ]
    assert_rows(usage.select("doc_id", "taken"), expected_usage)
    assert len({segment.source for segment in segments if segment.shard == 3}) > 1

    reordered_mixture = mix_sources(
        create_df(spark, SCHEMA, rows[::-1]).repartition(5),
        cycling_weight,
        1,
        3,
        16,
        10,
    )
    assert_rows(reordered_mixture.usage(), rows_of(usage))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z\xa0z"),
        (2, "a", None),
        (3, "b", " "),
    ]
    rows.append((4, "a", "w " * 99_995))
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "size", "doc", "shard", "pieces"
    )
    mixture = mix_sources(docs, cycling_weight)
    assert_rows(
        mixture.usage().select("doc_id", "size", "taken"),
        [(1, 2, 2), (1, 2, 2), (None, 1, 1), (2, 0, 0), (3, 0, 0), (4, 99_995, 99_995)],
    )
    assert_rows(mixture.texts(docs).agg(F.sum("n_words")), [[100_000]])
    assert_rows(
        mix_sources(docs, lambda source: lit(None)).usage().agg(F.sum("taken")), [[0]]
    )
    assert_rows(mix_sources(create_df(spark, SCHEMA, []), cycling_weight).usage(), [])


def test_corpus_source_targets_follow_cycling_weights(spark, medium_landing):
    totals = (
        compute_source_mix(spark, medium_landing)
        .groupBy("source", "source_size", "target")
        .sum("size", "taken")
    )
    sources = sorted(rows_of(totals))
    words_per_weight = sum(size for _, size, *_ in sources) / sum(
        i % 3 + 1 for i in range(len(sources))
    )
    for i, (_, source_size, target, size, n_sampled) in enumerate(sources):
        assert (source_size, target, n_sampled) == (
            size,
            pytest.approx(words_per_weight * (i % 3 + 1)),
            round(target),
        )
