"""Predict which recently active players will churn, meaning they have no unlocks in the next period."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from trophylake.analytics.engagement import active_days
from trophylake.entities import PLAYER_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.models import is_held_out
from trophylake.runtime import checkpoint

_RECENT_DAYS = (30, 90, 180)


@dataclass(frozen=True)
class ChurnPeriod:
    """Players active from ``recent_from`` until ``start`` count as churned if inactive from ``start`` through ``end``."""

    recent_from: date
    start: date
    end: date


LAST_QUARTER_2024 = ChurnPeriod(date(2024, 4, 1), date(2024, 10, 1), date(2024, 12, 31))


def build_churn_examples(unlocks: DataFrame, period: ChurnPeriod) -> DataFrame:
    """Build each recently active player's label and features. The ``inputs`` use only unlocks from before the period."""
    days_before_start = datediff(lit(period.start), "day")
    is_before_start = days_before_start > 0
    feature_aggs = {
        "idle_days": F.min(when(is_before_start, days_before_start)),
        "tenure_days": F.max(when(is_before_start, days_before_start)),
        "n_unlocks": F.sum(when(is_before_start, col("n_unlocks"))),
        "n_days": count_if(is_before_start),
        **{
            f"n_days_of_last_{days}": count_if(days_before_start.between(1, days))
            for days in _RECENT_DAYS
        },
    }
    is_retained = bool_or(col("day").between(period.start, period.end))
    features = array("idle_days", *(log1p(name) for name in feature_aggs))
    return (
        active_days(unlocks)
        .groupBy(*PLAYER_KEY_COLS)
        .agg(
            (~is_retained).alias("churned"),
            *(agg_expr.alias(name) for name, agg_expr in feature_aggs.items()),
        )
        .where(col("idle_days") <= (period.start - period.recent_from).days)
        .select(
            *PLAYER_KEY_COLS,
            "idle_days",
            "churned",
            features.alias("inputs"),
            is_held_out("playerid"),
        )
    )


def predict_churn(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training examples and predict ``churn_probability`` for every example.

    If the training set has only one class, that class is predicted. If it is empty, the probability is 0.5.
    """
    examples = checkpoint(examples.withColumn("features", array_to_vector("inputs")))
    train_df = examples.where("NOT is_test").selectExpr(
        "features", "double(churned) AS label"
    )
    churn_rate = train_df.agg(avg("label")).first()[0]
    if churn_rate in (None, 0.0, 1.0):
        probability = lit(0.5 if churn_rate is None else churn_rate)
    else:
        examples = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(examples)
        )
        probability = vector_to_array("probability")[1]
    return examples.select(
        *PLAYER_KEY_COLS,
        "idle_days",
        "churned",
        "is_test",
        probability.alias("churn_probability"),
    )


def player_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the Q4 2024 churn probability of each player active in the preceding six months."""
    return predict_churn(
        build_churn_examples(Entities(spark, source_dir).unlocks(), LAST_QUARTER_2024)
    )
