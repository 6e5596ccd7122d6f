import math
import random
import re
from itertools import product

import pytest

from tests.llm.support import (
    corpus,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows, create_df, rows_of
from trophylake.llm.decontamination import (
    drop_contaminated_docs,
    find_leaks,
    with_contamination_flags,
)
from trophylake.llm.frames import read_table
from trophylake.llm.queries import detect_benchmark_contamination
from trophylake.llm.simhash import HammingBlocks, with_simhash


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def items(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_simhash_is_bitwise_majority_of_window(spark):
    hashes = [signed(random.Random(seed).getrandbits(64)) for seed in range(40)]
    windows = [(start, width) for width in range(1, 32, 2) for start in (0, 9)]

    def bitwise_majority(values):
        return signed(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in values) > len(values)
            )
        )

    df = create_df(
        spark,
        "start int, width int, hashes array<long>",
        [(*window, hashes) for window in windows],
    )
    assert_rows(
        with_simhash(df, 31),
        [(i, width, bitwise_majority(hashes[i : i + width])) for i, width in windows],
    )


@pytest.mark.parametrize(
    ("radius", "n_blocks"), [(7, 4), (3, 4), (5, 3), (1, 2), (6, 7)]
)
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius, n_blocks):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        target ^ sum(1 << bit for bit in rng.sample(range(64), n % 10))
        for target in targets
        for n in range(50)
    ]
    joined = HammingBlocks(radius, n_blocks).join(
        create_df(spark, "probe int, fingerprint long", enumerate(map(signed, probes))),
        create_df(spark, "item int, fingerprint long", enumerate(map(signed, targets))),
        broadcast=radius % 2 == 1,
    )
    pairs = product(range(len(probes)), range(len(targets)))
    expected = [
        (a, b) for a, b in pairs if (probes[a] ^ targets[b]).bit_count() <= radius
    ]
    assert_rows(joined.distinct(), expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_broadcast_rows", [0, 2_000_000])
def test_finds_items_of_any_length_at_any_offset(spark, max_broadcast_rows):
    lengths = [*range(2, 45), 300]
    benchmark = {
        length: [f"{word}{length}" for word in generate_words(length, length - 1)]
        + ["of"]
        for length in lengths
    }
    reformatted = {
        length: ",\n".join(words).upper() for length, words in benchmark.items()
    }
    cases = [(length, offset) for length in lengths for offset in range(11)]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)} {reformatted[length]}! {generate_text(-doc_id, offset % 3)}",
        )
        for doc_id, (length, offset) in enumerate(cases)
    ]
    items_df = items(
        spark, [(length, " ".join(words)) for length, words in benchmark.items()]
    )
    leaks = find_leaks(
        corpus(spark, docs),
        items_df,
        threshold=1,
        min_words=2,
        max_broadcast_rows=max_broadcast_rows,
    )
    assert_rows(
        leaks.select("doc.doc_id", "item_id", "first_word", "n_words"),
        [
            (doc_id, length, offset, length)
            for doc_id, (length, offset) in enumerate(cases)
        ],
    )


def test_finds_edited_items_and_downweights_shared_templates(spark):
    template = generate_text("template", 44)
    benchmark = [
        *((key, generate_text(key, 60)) for key in range(20)),
        *((key, f"{template} q{key}") for key in range(20, 30)),
    ]
    benchmark = [
        (key, f"{text} {generate_text(-key, 5)}" if key >= 20 else text)
        for key, text in benchmark
    ]
    edited = [
        (
            key,
            " ".join(
                "swapped" if i == 3 * key else word
                for i, word in enumerate(generate_words(key, 60))
            ),
        )
        for key in range(20)
    ]
    docs = corpus(
        spark,
        [
            *edited,
            (50, f"{template} {generate_text('other', 6)}"),
            (51, " ".join(generate_words(1, 60)[::-1])),
        ],
    )
    similarities = dict(
        rows_of(
            find_leaks(docs, items(spark, benchmark), 0.5)
            .groupBy("doc.doc_id")
            .max("similarity")
        )
    )
    template_weight = 40 * math.log1p(30 / 10)
    unique_weight = 6 * math.log1p(30)
    assert similarities.pop(50) == pytest.approx(
        template_weight / (template_weight + unique_weight), abs=1e-5
    )
    assert template_weight / (template_weight + unique_weight) < 0.8 < 40 / 46
    assert len(similarities) >= 19
    assert 51 not in similarities
    assert min(similarities.values()) == pytest.approx(51 / 56)


@pytest.mark.parametrize("max_broadcast_rows", [0, 2_000_000])
def test_finds_all_edited_copies_meeting_threshold_at_any_offset(
    spark, max_broadcast_rows
):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    # The items and their edited copies are synthetic. No two items share a word, so all shingle weights are equal.
    benchmark = {
        length: [f"{word}{length}" for word in generate_words(length, length)]
        for length in range(29, 51)
    }
    benchmark[60] = generate_words("refrain", 20) * 3
    docs, expected = [], []
    for (length, item), offset in product(benchmark.items(), range(11)):
        mid, item_shingles = length // 2, get_shingles(item)
        variants = [[*item[:i], "swapped", *item[i + 1 :]] for i in range(length)]
        variants += [
            [*item[:mid], "added", *item[mid:]],
            item[:mid] + item[mid + 1 :],
            item[mid:] + item[:mid],
        ]
        for variant in [*variants, item[3:], item[:mid] * 2]:
            doc_words = [
                *generate_words(offset, offset),
                *variant,
                *generate_words(length, offset % 3),
            ]
            similarity = max(
                len(item_shingles & get_shingles(doc_words[i : i + length]))
                for i in range(offset + 4)
            ) / len(item_shingles)
            expected += [(len(docs), length, similarity)] if similarity >= 0.8 else []
            docs.append((len(docs), " ".join(doc_words)))
    items_df = items(
        spark, [(length, " ".join(words)) for length, words in benchmark.items()]
    )
    leaks = find_leaks(
        corpus(spark, docs), items_df, max_broadcast_rows=max_broadcast_rows
    )
    actual = rows_of(leaks.groupBy("doc.doc_id", "item_id").max("similarity"))
    assert len(actual) == len(expected) < len(docs)
    assert sorted(actual) == expected


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    long_text = generate_text("long", 100_000)
    item_rows = [(1, item), (1, item), (2, item), (None, item), (3, None), (4, "an")]
    benchmark = with_conflicting_columns(items(spark, item_rows), "item")
    contaminated = [(None, item), (1, f"{long_text} {item}"), (2, item), (2, item)]
    clean = [(1, long_text), (3, None), (4, ""), (5, "an")]
    docs = with_conflicting_columns(
        corpus(spark, contaminated + clean), "doc", "words", "similarity"
    )
    leaks = find_leaks(docs, benchmark)
    assert_rows(
        with_contamination_flags(docs, leaks).select(
            "doc_id", "is_contaminated", "item_ids", "similarity"
        ),
        [
            *((key, True, [1, 2], 1.0) for key, _ in contaminated),
            *((key, False, [], 0.0) for key, _ in clean),
        ],
    )
    assert_rows(
        drop_contaminated_docs(docs, leaks),
        [(*row, "mine", "mine", "mine") for row in clean],
    )
    assert_rows(find_leaks(docs, items(spark, [])), [])
    assert_rows(find_leaks(corpus(spark, []), benchmark), [])


def test_corpus_contamination_matches_substring_search(spark, medium_landing):
    def read_normalized(table, id_col):
        rows = rows_of(read_table(spark, medium_landing, table).select(id_col, "text"))
        return [
            (row_id, " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""]))
            for row_id, text in rows
        ]

    benchmark = sorted(read_normalized("benchmark", "item_id"))
    docs = read_normalized("documents", "doc_id")
    expected = [
        (doc_id, [item_id for item_id, item in benchmark if item in text])
        for doc_id, text in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        detect_benchmark_contamination(spark, medium_landing).select(
            "doc_id", "item_ids"
        ),
        expected,
    )
