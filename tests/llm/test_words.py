import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from trophylake.llm.words import split_text_batches, hash_whitespace_tokens, hash_terms

TEXTS = st.lists(
    st.none() | st.text("aAbß É\t\n\x0b\x00\xa0-.7字", max_size=40),
    min_size=1,
    max_size=6,
)


def assert_same_words(hashes, expected):
    assert [len(doc_hashes) for doc_hashes in hashes] == [
        len(doc_words) for doc_words in expected
    ]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (word for doc_words in expected for word in doc_words),
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    assert_same_words(
        hash_whitespace_tokens(column),
        [(text or "").encode().lower().split() for text in texts],
    )
    assert_same_words(
        hash_terms(column),
        [regex.findall(r"[\pL\pN]+", (text or "").lower()) for text in texts],
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "x" * pos + "y" + "x" * (length - pos - 1)
        for length in range(1, 40)
        for pos in range(length)
    ]
    assert len(
        set(hash_whitespace_tokens(pa.array([" ".join(variants)])).values)
    ) == len(variants)


def test_split_text_batches_preserves_texts_and_order():
    texts = ["a" * 700_000, None, "b" * 3_000_000, "", "c" * 700_000]
    slices = list(
        split_text_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]]
        )
    )
    assert len(slices) == 3
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
