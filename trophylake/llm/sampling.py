"""Deterministic random sampling as DataFrame expressions.

Randomness comes from hashing a seed rather than from ``rand()``, so retried tasks produce the same samples.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    floor,
    greatest,
    least,
    lit,
    log,
    nvl,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

_SHUFFLE_ROUNDS = 24


def _uniform(*seed: Column) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seed), 12) + 0.5) / 2.0**52


def hypergeometric(
    n_marked: Column, n_total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of marked items in ``n_draws`` draws without replacement from ``n_total`` items.

    Uses the Gumbel-max trick: iterate over the possible counts, updating the log probability by the ratio of
    consecutive probabilities, and select the count that maximizes it after adding Gumbel noise. Counts more than
    ten standard deviations from the mean are skipped.
    """
    mean = n_draws * (n_marked / greatest(n_total, lit(1)))
    max_deviation = 10 * sqrt(mean) + 10
    min_count = greatest(
        lit(0), n_draws - (n_total - n_marked), floor(mean - max_deviation)
    )
    max_count = least(n_marked, n_draws, ceil(mean + max_deviation))

    def make_state(log_odds: Column, best_score: Column, count: Column) -> Column:
        return struct(
            log_odds.alias("log_odds"),
            best_score.alias("best"),
            count.cast("long").alias("count"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        score = acc["log_odds"] - log(-log(_uniform(seed, count)))
        ratio = (
            (n_marked - count)
            / (count + 1)
            * (n_draws - count)
            / (n_total - n_marked - n_draws + count + 1)
        )
        best_count = when(score > acc["best"], count).otherwise(acc["count"])
        return make_state(
            acc["log_odds"] + log(ratio), greatest(score, acc["best"]), best_count
        )

    return aggregate(
        sequence(min_count, max_count),
        make_state(lit(0.0), lit(float("-inf")), min_count),
        update_state,
    )["count"]


def multivariate_hypergeometric(
    counts: Column, n_total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` draws without replacement. ``counts`` must sum to ``n_total``."""

    def make_state(
        samples: Column, remaining_items: Column, remaining_draws: Column
    ) -> Column:
        return struct(
            samples.alias("drawn"),
            remaining_items.alias("n_left"),
            remaining_draws.alias("n_wanted"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        # Read the previous sample back from the array and subtract it here, so it is evaluated only once.
        remaining_draws = acc["n_wanted"] - nvl(
            try_element_at(acc["drawn"], lit(-1)), lit(0)
        )
        sample = hypergeometric(
            count, acc["n_left"], remaining_draws, xxhash64(seed, F.size(acc["drawn"]))
        )
        return make_state(
            concat(acc["drawn"], array(sample)), acc["n_left"] - count, remaining_draws
        )

    return aggregate(
        counts,
        make_state(array().cast("array<long>"), n_total, n_draws),
        sample_category,
    )["drawn"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a random permutation of ``0 .. size - 1`` without materializing the permutation.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway: each round pairs up all indexes and swaps each pair
    with probability 1/2.
    """

    def swap_or_not(value: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_no), size) - value, size)
        return when(
            xxhash64(seed, round_no, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )
