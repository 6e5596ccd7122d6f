"""Deduplicate repeated line spans across a corpus using only DataFrame functions.

Texts are split with content-defined chunking: a boundary falls where a rolling hash of the line hashes is a
local minimum. Boundaries depend only on nearby lines, so a passage is chunked the same way at any position in a
document, and its chunks can be counted across the corpus. Chunks below the minimum size are combined with their
neighbours. Long passages are also matched with a sliding window, so they are removed in full regardless of
chunk boundaries.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    nvl,
    octet_length,
    pmod,
    rank,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trophylake.llm.bloom import BloomFilter
from trophylake.llm.frames import attach, document_key, materialize, unique_column_name
from trophylake.operators.rows import select_once
from trophylake.runtime import get_shuffle_partitions

_ROLLING_WINDOW_LINES = 2
_PARTS_PER_TASK = 4


def _rolling_hash(hashes: Column, line_idx: Column) -> Column:
    """Return the cyclic polynomial hash of the window ending at ``line_idx``: rotate each hash by its lag, then XOR."""
    window = [
        nvl(get(hashes, line_idx - lag), lit(0)) for lag in range(_ROLLING_WINDOW_LINES)
    ]
    rotated = [
        shiftleft(h, lag).bitwiseOR(shiftrightunsigned(h, -lag % 64))
        for lag, h in enumerate(window)
    ]
    return reduce(lambda acc, h: acc.bitwiseXOR(h), rotated)


def _encode_span(first: Column, last: Column) -> Column:
    """Pack a line span into one long, because Spark takes quadratic time to deduplicate an array of structs."""
    return shiftleft(first.cast("long"), 32) + last


def _chunk_texts(docs: DataFrame) -> DataFrame:
    """Return each ``doc`` with its ``lines`` and its ``chunks``, given as ``first`` and ``last`` line indexes."""
    lines, rolling, starts = map(col, ("lines", "rolling", "starts"))
    line_indexes = sequence(lit(0), F.size(lines) - 1)

    def is_chunk_start(idx: Column) -> Column:
        is_local_min = get(rolling, idx) < least(
            get(rolling, idx - 1), get(rolling, idx + 1)
        )
        return (idx == 0) | (idx.between(2, F.size(lines) - 2) & is_local_min)

    def build_chunk(first: Column, idx: Column) -> Column:
        return struct(
            first.alias("first"),
            (nvl(get(starts, idx + 1), F.size(lines)) - 1).alias("last"),
        )

    texts = select_once(
        docs.where("text IS NOT NULL"), doc=document_key(), lines=split("text", "\n")
    )
    texts = select_once(
        texts, "*", hashes=transform(lines, lambda line: xxhash64(line))
    )
    texts = select_once(
        texts,
        "*",
        rolling=transform(line_indexes, lambda idx: _rolling_hash(col("hashes"), idx)),
    )
    texts = select_once(
        texts, "doc", "lines", starts=F.filter(line_indexes, is_chunk_start)
    )
    return select_once(texts, "doc", "lines", chunks=transform(starts, build_chunk))


def _extract_span_contents(texts: DataFrame, spans: Column) -> DataFrame:
    """Return ``(doc, first_line, n_lines, content)`` for each of the encoded ``spans`` of a text's ``lines``."""
    return (
        select_once(texts, "doc", "lines", spans=spans)
        .selectExpr("doc", "lines", "explode(spans) AS span")
        .withColumn("first_line", shiftright("span", 32).cast("int"))
        .withColumn(
            "n_lines",
            col("span").bitwiseAND(2**32 - 1).cast("int") - col("first_line") + 1,
        )
        .withColumn(
            "content", concat_ws("\n", expr("slice(lines, first_line + 1, n_lines)"))
        )
        .drop("lines", "span")
    )


def split_line_chunks(docs: DataFrame) -> DataFrame:
    """Return ``(doc, first_line, n_lines, content)`` for every chunk of every text. Line indexes are zero-based.

    A chunk starts where the rolling hash is lower than on both adjacent lines. Chunks therefore average three
    lines and have at least two, unless the text has only one.
    """
    return _extract_span_contents(
        _chunk_texts(docs),
        transform("chunks", lambda chunk: _encode_span(chunk["first"], chunk["last"])),
    )


def _with_window_bounds(
    texts: DataFrame, name: str, sizes: Column, floor: int
) -> DataFrame:
    """Add an array column ``name`` with the ``back`` and ``ahead`` window bounds for each element of ``sizes``.

    A bound is the index at which the running sum from that element exceeds ``floor``, or null if the text ends
    first. Spark has no linear-time prefix sum for arrays, so each size is expanded to one element per unit and
    sums are read as array positions. Capping sizes at ``floor + 1`` does not change the result.
    """
    capped_sizes, unit_to_index, unit_offsets = map(col, ("units", "owners", "marks"))

    def get_bounds(start_pos: Column, idx: Column) -> Column:
        prefix_sum = start_pos - idx
        back = get(unit_to_index, prefix_sum + capped_sizes[idx] - 1 - floor)
        ahead = get(unit_to_index, prefix_sum + floor)
        return struct(back.alias("back"), ahead.alias("ahead"))

    expanded = select_once(
        select_once(
            texts, "*", units=transform(sizes, lambda size: least(size, lit(floor + 1)))
        ),
        "*",
        owners=flatten(
            transform(capped_sizes, lambda size, idx: array_repeat(idx, size))
        ),
        marks=flatten(transform(capped_sizes, lambda size: sequence(lit(0), size))),
    )
    start_positions = F.filter(
        sequence(lit(0), F.size(unit_offsets) - 1),
        lambda pos: get(unit_offsets, pos) == 0,
    )
    return select_once(
        expanded, *texts.columns, **{name: transform(start_positions, get_bounds)}
    )


def _farthest_bound(bound_cols: list[str], idx: Column, direction: str) -> Column:
    """Return the bound in ``bound_cols`` farthest from ``idx`` in ``direction``, or null if any bound is null."""
    bounds = [col(name)[idx][direction] for name in bound_cols]
    farthest = greatest if direction == "ahead" else least
    return when(
        reduce(and_, (bound.isNotNull() for bound in bounds)), farthest(idx, *bounds)
    )


def _find_minimal_spans(
    docs: DataFrame, min_bytes: int, passage_words: int | None
) -> DataFrame:
    """Return the shortest spans starting or ending at each chunk that meet the size thresholds.

    Passage spans are built the same way for each line. Together, the spans cover any longer chunk sequence or
    passage without extending beyond it.
    """
    lines, chunks, sizes, chunk_weights = map(
        col, ("lines", "chunks", "sizes", "filled")
    )

    def sum_per_chunk(size_fn: Callable[[Column], Column]) -> Column:
        def sum_chunk(chunk: Column) -> Column:
            return aggregate(
                sequence(chunk["first"], chunk["last"]),
                lit(0),
                lambda acc, idx: acc + size_fn(idx),
            )

        return transform(chunks, sum_chunk)

    def get_line_weight(line_idx: Column) -> Column:
        """Return 2 for a line long enough to be a passage by itself, 0 for a blank line and 1 otherwise."""
        return when(sizes[line_idx] > lit(passage_words), 2).otherwise(
            least(sizes[line_idx], lit(1))
        )

    def build_chunk_spans(chunk: Column, idx: Column) -> Column:
        back, ahead = (
            get(chunks, _farthest_bound(["by_bytes", "by_lines"], idx, direction))
            for direction in ("back", "ahead")
        )
        # Treat adjacent blank chunks as one; otherwise each would produce a span across all the others.
        can_start, can_end = (
            chunk_weights[idx] + nvl(get(chunk_weights, idx + step), lit(1)) > 0
            for step in (-1, 1)
        )
        return array(
            when(can_start, _encode_span(chunk["first"], ahead["last"])),
            when(can_end, _encode_span(back["first"], chunk["last"])),
        )

    def build_passage_spans(n_words: Column, line_idx: Column) -> Column:
        back, ahead = (
            _farthest_bound(bound_cols, line_idx, direction)
            for direction in ("back", "ahead")
        )
        return when(
            n_words > 0,
            array(_encode_span(line_idx, ahead), _encode_span(back, line_idx)),
        ).otherwise(array())

    word_counts = transform(lines, lambda line: regexp_count(line, lit(r"\S+")))
    texts = select_once(
        select_once(_chunk_texts(docs), "*", sizes=word_counts),
        "*",
        filled=sum_per_chunk(get_line_weight),
    )
    texts = _with_window_bounds(
        texts,
        "by_bytes",
        sum_per_chunk(lambda idx: octet_length(lines[idx]) + 1),
        max(min_bytes, 0),
    )
    texts = _with_window_bounds(texts, "by_lines", chunk_weights, 1)
    spans = transform(chunks, build_chunk_spans)
    if passage_words is not None:
        texts, bound_cols = _with_window_bounds(
            texts, "by_words", sizes, passage_words
        ), ["by_words"]
        # Up to this threshold, even a passage of one-letter words meets min_bytes, so no byte check is needed.
        if min_bytes > 2 * passage_words + 1:
            line_bytes = transform(lines, lambda line: octet_length(line) + 1)
            texts, bound_cols = _with_window_bounds(
                texts, "by_length", line_bytes, min_bytes
            ), [*bound_cols, "by_length"]
        spans = concat(spans, transform(sizes, build_passage_spans))
    return _extract_span_contents(
        texts, array_distinct(F.filter(flatten(spans), lambda span: span.isNotNull()))
    )


def _digest() -> Column:
    return xxhash64("content")


def _salt_skewed_digests(chunks: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Salt each ``digest`` into ``n_parts`` buckets so that no ``part`` exceeds a fraction of one task's rows.

    Only digests that need multiple buckets are broadcast, and fewer than four per task can be that frequent.
    """
    row_fraction = col("count") / digest_counts.agg(F.sum("count")).scalar()
    n_buckets = ceil(
        row_fraction * _PARTS_PER_TASK * get_shuffle_partitions(chunks.sparkSession)
    )
    skewed_digests = digest_counts.select("digest", n_buckets.alias("n_parts")).where(
        "n_parts > 1"
    )
    with_bucket_counts = chunks.join(
        broadcast(skewed_digests), "digest", "left"
    ).fillna({"n_parts": 1})
    return with_bucket_counts.withColumn(
        "part", pmod(xxhash64("doc", "first_line", spark_partition_id()), "n_parts")
    )


def _is_duplicate(*partition_cols: str) -> Column:
    return (
        rank().over(
            Window.partitionBy(*partition_cols, "content").orderBy("doc", "first_line")
        )
        > 1
    )


def find_duplicate_chunks(
    docs: DataFrame, min_bytes: int = 40, passage_words: int | None = 50
) -> DataFrame:
    """Return ``(doc, first_line, n_lines)`` for line spans that are byte-identical to earlier ones.

    Spans are ordered by ``doc_id``, then by line, and may overlap. They cover every repeated sequence of adjacent
    chunks, regardless of chunk size, and every repeated passage (any number of whole lines with more than
    ``passage_words`` words in total). Repeats shorter than ``min_bytes`` overall are ignored as coincidental, as is
    a single line too short to be a passage, with or without surrounding blank lines.

    The first pass shuffles only chunk hashes. A second scan uses a Bloom filter to select chunks with a repeated
    hash, which are shuffled once by content. Very frequent chunks are salted: copies are compared within each
    salt bucket, then the first occurrences are compared across buckets.
    """
    chunks = _find_minimal_spans(docs, min_bytes, passage_words).withColumn(
        "digest", _digest()
    )
    duplicate_digests = materialize(chunks.groupBy("digest").count().where("count > 1"))
    candidates = BloomFilter.of(duplicate_digests, "digest").possible_hits(
        chunks, col("digest")
    )

    span_cols = ["doc", "first_line", "n_lines"]
    flagged = materialize(
        _salt_skewed_digests(candidates, duplicate_digests)
        .withColumn("is_copy", _is_duplicate("digest", "part"))
        .where("is_copy OR n_parts > 1")
        .selectExpr(*span_cols, "is_copy", "if(is_copy, NULL, content) AS content")
    )
    first_per_bucket = (
        flagged.where("NOT is_copy").distinct().withColumn("is_copy", _is_duplicate())
    )
    return flagged.union(first_per_bucket).where("is_copy").select(span_cols)


def remove_duplicate_chunks(
    docs: DataFrame,
    min_bytes: int = 40,
    passage_words: int | None = 50,
    name: str = "removed_lines",
) -> DataFrame:
    """Remove :func:`find_duplicate_chunks` spans from each ``text`` and add their line indexes as column ``name``.

    Lines are delimited by ``\\n``. The first occurrence of every line is kept, and kept lines retain their bytes and
    order. A null text stays null, and a fully duplicated text becomes empty. No rows are dropped. Null ids sort
    first; rows with the same id and text are treated as one document and get the same result. Other columns pass
    through, except that an existing ``name`` column is replaced.
    """
    line_indexes = sequence("first_line", expr("first_line + n_lines - 1"))
    removals = (
        find_duplicate_chunks(docs, min_bytes, passage_words)
        .groupBy("doc")
        .agg(sort_array(array_distinct(flatten(collect_set(line_indexes)))).alias(name))
    )
    joined = attach(docs, document_key(), materialize(removals), "doc")

    lines_col = unique_column_name(joined, "lines")
    cleaned_col = unique_column_name(joined, "cleaned")
    retained_lines = transform(
        array_except(sequence(lit(0), F.size(lines_col) - 1), name),
        lambda idx: col(lines_col)[idx],
    )
    joined = select_once(
        joined, "*", **{lines_col: when(col(name).isNotNull(), split("text", "\n"))}
    )
    joined = select_once(joined, "*", **{cleaned_col: array_join(retained_lines, "\n")})
    output_cols = {
        "text": nvl(cleaned_col, "text"),
        name: nvl(name, array().cast("array<int>")),
    }
    return joined.withColumns(output_cols).drop(lines_col, cleaned_col)
