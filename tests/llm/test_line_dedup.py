import random
from itertools import combinations

import pytest
from pyspark.sql.functions import length

from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import assert_rows, rows_of
from trophylake.llm import line_dedup
from trophylake.llm.line_dedup import split_line_chunks, remove_duplicate_chunks


def generate_lines(seed, n_lines):
    return [generate_text((seed, i), 8) for i in range(n_lines)]


def collect_chunks(docs):
    return sorted(
        rows_of(
            split_line_chunks(docs).select(
                "doc.doc_id", "first_line", "n_lines", "content"
            )
        )
    )


def brute_force_duplicate_lines(docs, chunks, min_bytes=40):
    """Return, per document, the line indices of previously seen passages and chunk runs of at least ``min_bytes``."""
    boundaries = {
        (doc_id, line)
        for doc_id, start, n_lines, _ in chunks
        for line in (start, start + n_lines)
    }
    seen = set()
    removed = {doc_id: set() for doc_id, _ in docs}
    for doc_id, lines in docs:
        for start, end in combinations(range(len(lines) + 1), 2):
            content = "\n".join(lines[start:end])
            non_blank = [bool(line.strip()) for line in lines[start:end]]
            is_long = len(content.split()) > 50
            is_chunk_run = {(doc_id, start), (doc_id, end)} <= boundaries and (
                sum(non_blank) > 1 or is_long
            )
            if len(content) >= min_bytes and (
                is_chunk_run or (is_long and non_blank[0] and non_blank[-1])
            ):
                if content in seen:
                    removed[doc_id].update(range(start, end))
                seen.add(content)
    return removed


def test_chunks_cover_text_and_are_stable_under_line_insertion(spark):
    texts = [
        "\n".join([*generate_lines(offset, offset), *generate_lines("shared", 90)])
        for offset in range(5)
    ]
    chunks = collect_chunks(corpus(spark, enumerate(texts)))
    contents = [
        [content for doc_id, *_, content in chunks if doc_id == i] for i in range(5)
    ]
    assert ["\n".join(doc_chunks) for doc_chunks in contents] == texts
    assert min(n_lines for _, _, n_lines, _ in chunks) == 2
    assert len(contents[0]) > 20
    assert all(set(contents[0][2:]) <= set(doc_chunks) for doc_chunks in contents)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_deduplication_matches_brute_force(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(line_dedup, "_digest", lambda: length("content") % 2)
    rng = random.Random(3)
    shared = [
        generate_lines("a", 12),
        generate_lines("b", 6),
        generate_lines("c", 1),
        [generate_text("passage", 51)],
        [""] * 3,
        ["again and " * 5] * 9,
    ]
    docs = [
        (
            doc_id,
            [
                line
                for part in range(3)
                for line in (*generate_lines((doc_id, part), part), *rng.choice(shared))
            ],
        )
        for doc_id in range(150)
    ]
    df = corpus(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in docs])

    removed = brute_force_duplicate_lines(docs, collect_chunks(df))
    retained = {
        doc_id: [line for i, line in enumerate(lines) if i not in removed[doc_id]]
        for doc_id, lines in docs
    }
    assert sum(map(len, removed.values())) > 500
    assert {line for lines in retained.values() for line in lines} == {
        line for _, lines in docs for line in lines
    }
    assert_rows(
        remove_duplicate_chunks(df),
        [(key, "\n".join(retained[key]), sorted(removed[key])) for key in retained],
    )


def test_handles_edge_case_rows(spark):
    crlf_text = "\r\n".join(generate_lines(1, 3))
    passage = generate_text(2, 51)
    long_text = "\n".join(generate_lines(3, 20_000))
    cases = [
        (None, crlf_text, crlf_text, []),
        *[(1, crlf_text, "", [0, 1, 2])] * 2,
        *[(2, f"Top\n{passage}", f"Top\n{passage}", [])] * 2,
        (3, f"Mine\n{passage}\n\nalone\n", "Mine\n\nalone\n", [1]),
        (3, long_text, long_text, []),
        *(
            (doc_id, text, text, [])
            for doc_id in (4, 5)
            for text in (None, "", "\n\n", "a\nb", generate_text(4, 50))
        ),
    ]
    df = with_conflicting_columns(
        corpus(spark, [case[:2] for case in cases]),
        "removed_lines",
        "doc",
        "lines",
        "content",
    )
    deduped_df = remove_duplicate_chunks(df).select(
        "doc_id", "text", "removed_lines", "doc", "lines", "content"
    )
    assert_rows(
        deduped_df,
        [(doc_id, *expected, "mine", "mine", "mine") for doc_id, _, *expected in cases],
    )
    assert_rows(remove_duplicate_chunks(corpus(spark, [])), [])


def test_keeps_long_single_lines_when_passage_dedup_is_disabled(spark):
    docs = [(doc_id, f"Number {doc_id}\n{generate_text(1, 80)}") for doc_id in (1, 2)]
    assert_rows(
        remove_duplicate_chunks(corpus(spark, docs), passage_words=None).drop(
            "removed_lines"
        ),
        docs,
    )


def test_fully_removes_duplicate_multiline_passages_at_any_offset(spark):
    layouts = [
        [26, 25],
        [1, 50],
        [30, 30, 2],
        [3, 70, 3],
        [20, 0, 20, 0, 0, 20],
        [8, 9, 8, 9, 8, 9],
        [12] * 15,
    ]
    docs, expected = [], []
    for i, word_counts in enumerate(layouts):
        passage = [
            generate_text((i, line), size).replace(" ", " \t"[line % 2])
            for line, size in enumerate(word_counts)
        ]
        for offset in range(8):
            doc_id = len(docs)
            before = generate_lines(("before", doc_id), offset)
            after = generate_lines(("after", doc_id), 7 - offset)
            docs.append((doc_id, "\n".join([*before, *passage, *after])))
            expected.append(
                (doc_id, "\n".join([*before, *after])) if offset else docs[-1]
            )
    assert_rows(
        remove_duplicate_chunks(corpus(spark, docs)).drop("removed_lines"), expected
    )


def test_fully_removes_duplicate_passages_and_documents_with_short_lines(spark):
    docs, expected = [], []
    for i, word_counts in enumerate(
        [[1] * 51, [1] * 60, [2] * 200, [8] * 7, [3, 0] * 20 + [3]]
    ):
        passage = [
            generate_text((i, line), size) for line, size in enumerate(word_counts)
        ]
        for offset in range(8):
            doc_id = len(docs)
            before = generate_lines(("before", doc_id), offset)
            after = generate_lines(("after", doc_id), 7 - offset)
            docs.append((doc_id, "\n".join([*before, *passage, *after])))
            expected.append(
                (doc_id, "\n".join([*before, *after])) if offset else docs[-1]
            )
    for i, separator in enumerate(["\n", "\n\n", "\n \n" * 9]):
        menu = separator.join(
            ["", *(generate_text(("menu", i, line), 1) for line in range(15)), ""]
        )
        docs += [(100 + i, menu), (200 + i, menu)]
        expected += [(100 + i, menu), (200 + i, "")]
    assert_rows(
        remove_duplicate_chunks(corpus(spark, docs)).drop("removed_lines"), expected
    )


@pytest.mark.parametrize("min_bytes", [40, 400])
def test_removes_small_chunks_when_duplicate_run_reaches_min_bytes(spark, min_bytes):
    rng = random.Random(5)
    shared = [generate_text(("list", line), 1) for line in range(90)]
    docs = [
        (doc_id, shared[rng.randrange(40) : rng.randrange(45, 90)])
        for doc_id in range(20)
    ]
    docs += [
        (doc_id, rng.choices(["yes", "no", "n/a"], k=60)) for doc_id in range(20, 40)
    ]
    df = corpus(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in docs])
    removed = brute_force_duplicate_lines(docs, collect_chunks(df), min_bytes)
    assert any(removed.values())
    deduped_df = remove_duplicate_chunks(df, min_bytes).drop("text")
    assert_rows(
        deduped_df,
        [(doc_id, sorted(line_indices)) for doc_id, line_indices in removed.items()],
    )
