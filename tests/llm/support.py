"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "an bel cor da em fi gol ha is jo ka lu men no or pa qui ra sel tu um vo wen".split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})
