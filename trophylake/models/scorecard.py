"""Evaluate the predictive models on their held-out rows and compare each with a naive baseline.

All metrics are errors, so a model beats its baseline when ``error`` is below ``baseline_error``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    min_by,
    struct,
    try_divide,
    var_pop,
    when,
)

from trophylake.models.churn import player_churn_model
from trophylake.models.genres import genre_from_achievement_text
from trophylake.models.list_prices import list_price_model
from trophylake.operators.rows import union_by_name
from trophylake.runtime import run_concurrently


def evaluate_mse(
    predictions: DataFrame, label_col: Column, prediction_col: Column
) -> DataFrame:
    """Compute the test mean squared error of the model and of a baseline that predicts the training mean."""
    labeled_df = predictions.select(
        "is_test", label_col.alias("truth"), prediction_col.alias("guess")
    ).where("truth IS NOT NULL")
    test_label = when(col("is_test"), col("truth"))
    training_mean = avg(when(~col("is_test"), col("truth")))
    return labeled_df.agg(
        count(test_label).alias("n_test"),
        avg((test_label - col("guess")) ** 2).alias("error"),
        (var_pop(test_label) + (avg(test_label) - training_mean) ** 2).alias(
            "baseline_error"
        ),
    )


def evaluate_error_rate(
    predictions: DataFrame, label_col: Column, prediction_col: Column
) -> DataFrame:
    """Compute the test error rate of the model and of a baseline that predicts the most frequent training label."""
    label_counts = (
        predictions.where(label_col.isNotNull())
        .groupBy(label_col.alias("label"))
        .agg(
            count_if(~col("is_test")).alias("n_training"),
            count_if("is_test").alias("n"),
            count_if(col("is_test") & (prediction_col == label_col)).alias("n_right"),
        )
    )
    n_baseline_correct = min_by("n", struct(-col("n_training"), "label"))
    return label_counts.agg(
        F.sum("n").alias("n_test"),
        (1 - try_divide(F.sum("n_right"), F.sum("n"))).alias("error"),
        (1 - try_divide(n_baseline_correct, F.sum("n"))).alias("baseline_error"),
    )


def model_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the churn, genre and price models and report their errors to detect model degradation."""
    models = (player_churn_model, genre_from_achievement_text, list_price_model)
    churn, genres, prices = run_concurrently(
        spark, lambda model: model(spark, source_dir), models
    )
    scores = {
        ("churn", "brier_score"): evaluate_mse(
            churn, col("churned").cast("double"), col("churn_probability")
        ),
        ("genre", "error_rate"): evaluate_error_rate(
            genres, col("known_genre"), col("predicted_genre")
        ),
        ("list_price", "squared_log_error"): evaluate_mse(
            prices, ln("list_price"), ln("predicted_price")
        ),
    }
    return union_by_name(
        score.select(lit(model).alias("model"), lit(metric).alias("measure"), "*")
        for (model, metric), score in scores.items()
    ).where("n_test > 0")
