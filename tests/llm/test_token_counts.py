from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import assert_rows, physical_plan, rows_of
from trophylake.llm.frames import read_table
from trophylake.llm.queries import TOKENIZER_FILE, token_counts
from trophylake.llm.token_counts import (
    TokenCounter,
    read_vocabulary,
    resolve_tokenizer_path,
    with_token_counts,
)

TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x1c\x85\xa0\u3000'sa7²é字🙂!",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<|end",
        "the",
    ]
)


@cache
def counter_and_tokenizer():
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    return TokenCounter(*read_vocabulary(path)), Tokenizer.from_file(path)


def encoded_length(text):
    return len(counter_and_tokenizer()[1].encode(text or "", add_special_tokens=False))


@given(st.text() | st.lists(TEXT_FRAGMENTS).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_token_count_matches_tokenizer(text):
    assert counter_and_tokenizer()[0].count(text) == encoded_length(text)


def test_counts_tokens_and_preserves_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b",
        "a" * 200_000,
        " " * 50_000,
        generate_text(1, 30_000),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    counts_df = with_token_counts(
        with_conflicting_columns(corpus(spark, rows), "n_tokens"),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    assert_rows(
        counts_df, [(doc_id, text, encoded_length(text)) for doc_id, text in rows]
    )
    assert_rows(
        with_token_counts(corpus(spark, []), resolve_tokenizer_path(TOKENIZER_FILE)), []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_counts_corpus_tokens_without_shuffle(spark, small_landing):
    docs = rows_of(
        read_table(spark, small_landing, "documents").select("doc_id", "text")
    )
    result = token_counts(spark, small_landing)
    assert_rows(
        result,
        [
            (doc_id, len(text.encode()), (n := encoded_length(text)), n > 512)
            for doc_id, text in docs
        ],
    )
    assert "Exchange" not in physical_plan(result)
