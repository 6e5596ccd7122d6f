"""Score toxicity without penalising texts for mentioning an identity group.

Abuse often names a group, so a naive classifier learns that the identity term itself is toxic. Following Garg et
al., "Counterfactual Fairness in Text Classification through Robustness", each labelled sentence with an identity
term is paired with counterfactuals that replace or remove the term, and training penalises any difference in
logit between them.

The model is a sparse logistic regression on binary term features, so an insult has the same weight regardless of
text length. It also has features for stems repeated within a few sentences, which detect sustained abuse even in
word forms absent from the training data.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trophylake.llm.training import collect_labelled_sample, logistic
from trophylake.llm.words import (
    Lists,
    split_text_batches,
    hash_terms,
    hash_terms_and_stems,
)

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "trans",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "hispanic",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "arabs",
        "asians",
        "europeans",
        "foreigners",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    ("boy", "female", "girl", "immigrant", "jew", "male", "man", "refugee", "woman"),
    ("boys", "gays", "girls", "lesbians", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
# Prefixes of several lengths approximate a word's stem without needing a stemmer for each language.
_STEM_BYTES = (4, 5, 6, 7)
# A stem counts as repeated if it recurs once or twice, with an average gap of at most ``_STEM_GAP`` words.
_STEM_REPEAT_COUNTS = (1, 2)
_STEM_GAP = 100
_TOLERANCE = 0.01
_MAX_ITERATIONS = 2_000


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lower-cased ``(sentence, counterfactual)`` pairs for each identity term in each sentence.

    The term is first removed, then replaced with each other term in its group.
    """
    group_by_term = {term: group for group in identity_terms for term in group}
    for sentence in _SENTENCE.findall(text.lower()):
        tokens = re.split(r"([^\W_]+)", sentence)
        for term in sorted(group_by_term.keys() & tokens):
            for replacement in ("", *group_by_term[term]):
                if replacement != term:
                    yield sentence, "".join(
                        replacement if token == term else token for token in tokens
                    )


def _extract_repeated_stem_features(
    stems: Lists,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each repeat count, yield the text indices and feature hashes of stems repeated that many times."""
    positions = np.argsort(stems.values, kind="stable")
    rows = stems.owners[positions]
    values = stems.values[positions]
    for n in _STEM_REPEAT_COUNTS:
        is_same = (values[n:] == values[:-n]) & (rows[n:] == rows[:-n])
        is_repeated = is_same & (positions[n:] - positions[:-n] <= n * _STEM_GAP)
        yield rows[n:][is_repeated], values[n:][is_repeated] + n


def _iter_feature_batches(
    texts: pa.Array, identity_hashes: np.ndarray
) -> Iterator[Lists]:
    """Yield batches of each text's term and repeated-stem features, without deduplication.

    Identity terms are excluded from stems and from the gaps between them. A swap therefore changes only the term
    features themselves, so the model cannot bypass the fairness penalty on those.
    """
    for batch in split_text_batches([pa.record_batch({"text": texts})]):
        words, *stem_lists = hash_terms_and_stems(batch["text"], _STEM_BYTES)
        is_non_identity = _lookup_vocabulary_indices(words.values, identity_hashes) < 0
        repeats = (
            pair
            for stems in stem_lists
            for pair in _extract_repeated_stem_features(stems.where(is_non_identity))
        )
        rows, features = map(
            np.concatenate, zip((words.owners, words.values), *repeats)
        )
        yield Lists.of_sizes(
            features[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(words)),
        )


def _build_counterfactual_penalty(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the identity term hashes and a matrix ``M`` such that ``w @ M @ w`` is the mean squared logit change.

    A swap changes the logit by the weights of the added terms minus those of the removed terms.
    """
    terms = sorted({term for group in identity_terms for term in group})
    identity_texts = texts.filter(
        pc.match_substring_regex(texts, rf"\b({'|'.join(terms)})\b", ignore_case=True)
    )
    swap_counts = Counter()
    for text in identity_texts.to_pylist():
        for pair in generate_counterfactuals(text, identity_terms):
            before, after = (set(re.findall(r"[^\W_]+", sentence)) for sentence in pair)
            swap_counts[frozenset(after - before), frozenset(before - after)] += 1
    penalty = np.zeros((len(terms), len(terms)))
    for (added, removed), count in swap_counts.items():
        delta = np.array([(term in added) - (term in removed) for term in terms])
        penalty += np.outer(delta, delta) * count / swap_counts.total()
    return hash_terms(pa.array(terms, pa.string())).values, penalty


def _lookup_vocabulary_indices(
    values: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Return the vocabulary index of each value, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(vocabulary)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float
    identity_hashes: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logits = [np.zeros(0)]
        for features in _iter_feature_batches(texts, self.identity_hashes):
            indices = _lookup_vocabulary_indices(features.values, self.vocabulary)
            rows, columns = np.unique(
                [features.owners[indices >= 0], indices[indices >= 0]], axis=1
            )
            logits.append(
                np.bincount(rows, self.weights[columns], len(features)) + self.intercept
            )
        return logistic(np.concatenate(logits))


def _select_toxic_terms(
    term_sets: Lists, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Lists]:
    """Return the terms associated with toxic texts, their smoothed log odds ratios and their posting lists."""
    candidates = np.unique(term_sets.values[is_toxic[term_sets.owners]])
    columns = _lookup_vocabulary_indices(term_sets.values, candidates)
    rows = term_sets.owners[columns >= 0]
    columns = columns[columns >= 0]
    n_texts = np.bincount(columns)
    n_toxic = np.bincount(columns, is_toxic[rows])
    toxic_rate = is_toxic.mean()
    # Discount one occurrence: among thousands of rare terms, many appear in a toxic text by chance.
    odds_ratios = (2 + (n_toxic - 1) / toxic_rate) / (
        2 + (n_texts - n_toxic) / (1 - toxic_rate)
    )
    is_selected = odds_ratios > 1
    rows = rows[is_selected[columns]]
    columns = columns[is_selected[columns]]
    postings = Lists.of_sizes(
        rows[np.argsort(columns, kind="stable")], n_texts[is_selected]
    )
    return candidates[is_selected], np.log(odds_ratios[is_selected]), postings


def fit_toxicity_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    fairness: float = 10.0,
    shrinkage: float = 0.1,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit non-negative weights by coordinate descent, minimising the log loss plus two penalties.

    ``fairness`` scales a per-text penalty of half the mean squared logit change under a swap of ``identity_terms``,
    which must be single lower-case words. ``shrinkage`` scales an adaptive elastic net, which is weaker for terms
    more strongly associated with toxicity. With fewer than two classes, every text gets the smoothed toxic rate.
    """
    intercept = float(np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)))
    identity_hashes, swap_penalty = _build_counterfactual_penalty(texts, identity_terms)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), intercept, identity_hashes
        )
    feature_batches = _iter_feature_batches(texts, identity_hashes)
    term_sets = Lists.of_arrays(
        [np.unique(features) for batch in feature_batches for features in batch]
    )
    vocabulary, log_odds_ratios, postings = _select_toxic_terms(term_sets, is_toxic)
    penalties = shrinkage / log_odds_ratios**3
    rows_by_term = list(postings)
    posting_terms = postings.owners

    identity_ids = _lookup_vocabulary_indices(identity_hashes, vocabulary)
    swap_penalty = (
        fairness
        * len(texts)
        * swap_penalty[np.ix_(identity_ids >= 0, identity_ids >= 0)]
    )
    identity_ids = identity_ids[identity_ids >= 0]
    couplings = {
        term: (swap_penalty[row], swap_penalty[row, row])
        for row, term in enumerate(identity_ids)
    }
    no_coupling = (np.zeros(len(identity_ids)), 0.0)

    weights = np.zeros(len(vocabulary))
    logits = np.full(len(texts), intercept)
    for _ in range(_MAX_ITERATIONS):
        probs = logistic(logits)
        scaled_neg_grads = (
            np.bincount(
                posting_terms, (is_toxic - probs)[postings.values], len(vocabulary)
            )
            / penalties
        )
        step = np.clip((is_toxic - probs).sum() / (probs * (1 - probs)).sum(), -1, 1)
        intercept = intercept + step
        logits = logits + step
        max_step = abs(step)
        active_set = np.flatnonzero((weights > 0) | (scaled_neg_grads > 1))
        for term in active_set[
            np.argsort(-scaled_neg_grads[active_set], kind="stable")
        ]:
            rows, (coupling, curvature) = rows_by_term[term], couplings.get(
                term, no_coupling
            )
            probs = logistic(logits[rows])
            neg_grad = (
                (is_toxic[rows] - probs).sum()
                - penalties[term] * (1 + weights[term])
                - coupling @ weights[identity_ids]
            )
            step = np.clip(
                neg_grad / (probs @ (1 - probs) + penalties[term] + curvature),
                -min(1, weights[term]),
                1,
            )
            weights[term] += step
            logits[rows] += step
            max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            return ToxicityModel(
                vocabulary[weights > 0],
                weights[weights > 0],
                float(intercept),
                identity_hashes,
            )
    raise RuntimeError(
        f"The toxicity model did not converge in {_MAX_ITERATIONS} sweeps"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 40 << 20,
    fairness: float = 10.0,
) -> ToxicityModel:
    """Train on ``labels(doc_id, toxic)``, using a sample of at most ``max_rows`` texts and ``max_bytes``."""
    return fit_toxicity_model(
        *collect_labelled_sample(docs, labels, "toxic", max_rows, max_bytes), fairness
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add each row's toxicity probability, computed only from its full ``text``.

    Null and empty texts get the lowest score, that of a text with no vocabulary terms. All rows are kept, and
    an existing column called ``name`` is replaced. Nothing is shuffled; the weights are sent to the tasks.
    """

    @arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return docs.withColumn(name, score_toxicity("text"))
