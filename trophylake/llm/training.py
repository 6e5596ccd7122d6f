"""Shared helpers for text classifiers: fold assignment, bounded labelled samples and the logistic function."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from trophylake.llm.frames import materialize


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a fold that any system can reproduce: the CRC-32 of the id as a string, modulo ``n_folds``."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``max_rows`` full texts totalling at most ``max_bytes``, and whether ``label_col`` is 1 for each.

    Documents are sampled deterministically by id hash and returned in order of text hash.
    Null texts, null ids, labels other than 0 and 1, and texts larger than 1% of ``max_bytes`` are skipped.
    Texts are deduplicated, and labelled 1 if any duplicate is.
    """
    sampled_labels = (
        labels.where(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col) == 1).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .where(octet_length("text") <= max_bytes // 100)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
    within_byte_limit = (
        texts.select("draw", octet_length("text").alias("n_bytes"))
        .orderBy("draw")
        .limit(max_rows)
        .select("draw", F.sum("n_bytes").over(Window.orderBy("draw")).alias("spent"))
        .where(col("spent") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(within_byte_limit), "draw", "semi")
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), np.array(sample["label"].to_pylist(), bool)


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
