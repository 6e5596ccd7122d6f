"""Score text quality with a compression-based classifier.

One Zstandard dictionary is trained on good text and another on bad text. A text compresses better with the
dictionary of the class it resembles, and logistic regression converts the difference into a probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trophylake.llm.training import collect_labelled_sample, logistic
from trophylake.llm.words import split_text_batches

# A long text would soon serve as its own dictionary, so texts are compressed in segments of at most this size.
_SEGMENT_BYTES = 1024
_COMPRESSION_LEVEL = 3
_CALIBRATION_FOLDS = 4


def _split_segments(text: bytes) -> list[bytes]:
    n_segments = math.ceil(len(text) / _SEGMENT_BYTES)
    return [
        text[len(text) * i // n_segments : len(text) * (i + 1) // n_segments]
        for i in range(n_segments)
    ]


def _encode_texts(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _build_dictionary(texts: Sequence[bytes], n_bytes: int) -> bytes:
    segments = [segment for text in texts for segment in _split_segments(text)]
    try:
        return zstandard.train_dictionary(
            n_bytes, segments, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to the raw text as the dictionary.
        return b"".join(segments)[:n_bytes]


@dataclass(frozen=True)
class Dictionaries:
    good: bytes
    bad: bytes

    @classmethod
    def build(
        cls, texts: np.ndarray, is_good: np.ndarray, n_bytes: int
    ) -> "Dictionaries":
        return cls(
            _build_dictionary(texts[is_good], n_bytes),
            _build_dictionary(texts[~is_good], n_bytes),
        )

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return two compression features per text, both divided by its length in bytes.

        The first is the bytes saved by the good dictionary relative to the bad one. The second is the compressed
        size with the good dictionary, which distinguishes text that fits neither dictionary from text repetitive
        enough to compress well without one.
        """
        segments_by_text = [_split_segments(text) for text in texts]
        compressed_sizes = []
        for dictionary in (self.good, self.bad):
            compress = zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            frame_overhead = len(compress(b""))
            compressed_sizes.append(
                np.array(
                    [
                        sum(
                            [
                                len(compress(segment)) - frame_overhead
                                for segment in segments
                            ]
                        )
                        for segments in segments_by_text
                    ]
                )
            )
        good_ratio, bad_ratio = compressed_sizes / np.maximum(
            [len(text) for text in texts], 1
        )
        return np.column_stack([bad_ratio - good_ratio, good_ratio])


@dataclass(frozen=True)
class QualityModel:
    dictionaries: Dictionaries
    slopes: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good. Null, empty and blank texts score 0."""
        scores = [np.zeros(0)]
        for batch in split_text_batches([pa.record_batch({"text": texts})]):
            encoded = _encode_texts(batch["text"])
            logits = (self.dictionaries.evidence(encoded) * self.slopes).sum(
                axis=1
            ) + self.intercept
            scores.append(logistic(logits) * [bool(text.strip()) for text in encoded])
        return np.concatenate(scores)


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression slopes and intercept using Newton's method with step halving.

    Platt's smoothed targets, slightly above 0 and below 1, keep the coefficients finite for separable classes.
    """
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([features, np.ones(len(features))])

    def loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs, improvement = np.zeros(inputs.shape[1]), np.inf
    while improvement > 1e-9:
        probs = logistic(inputs @ coefs)
        step = np.linalg.lstsq(
            inputs.T * (probs * (1 - probs)) @ inputs, inputs.T @ (targets - probs)
        )[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs, improvement = coefs + step, loss(coefs) - loss(coefs + step)
    return coefs[:-1], float(coefs[-1])


def fit_quality_model(
    texts: pa.Array, is_good: np.ndarray, dictionary_bytes: int = 112_640
) -> QualityModel:
    """Train the dictionaries on all texts and calibrate the scores on out-of-fold features.

    With fewer than two classes, the model predicts the smoothed proportion of good texts.
    """
    encoded = np.array(_encode_texts(texts), object)
    features = np.zeros((len(encoded), 2))
    if is_good.any() and not is_good.all():
        folds = (
            np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
            % _CALIBRATION_FOLDS
        )
        for is_holdout in (folds == fold for fold in range(_CALIBRATION_FOLDS)):
            fold_dictionaries = Dictionaries.build(
                encoded[~is_holdout], is_good[~is_holdout], dictionary_bytes
            )
            features[is_holdout] = fold_dictionaries.evidence(encoded[is_holdout])
    return QualityModel(
        Dictionaries.build(encoded, is_good, dictionary_bytes),
        *_calibrate(features, is_good),
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_bytes: int = 32 << 20
) -> QualityModel:
    """Train a model from ``labels(doc_id, quality)`` on a sample capped at ``max_rows`` texts and ``max_bytes``."""
    return fit_quality_model(
        *collect_labelled_sample(docs, labels, "quality", max_rows, max_bytes)
    )


def with_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add column ``name`` with the probability that each document is good, based only on its full ``text``.

    Null, empty and blank texts score 0, and identical texts get the same score. All rows are kept, and an existing
    ``name`` column is replaced. No shuffle is needed; both dictionaries are sent to the tasks.
    """

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return docs.withColumn(name, score_quality("text"))
