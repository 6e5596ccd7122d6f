"""Estimate a game's list price from its catalogue entry."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, exp, expr, lit, stddev_pop

from trophylake.entities import GAME_KEY_COLS
from trophylake.entities.prices import dollar_snapshots
from trophylake.entities.reader import Entities
from trophylake.models import is_held_out
from trophylake.operators.joins import lookup
from trophylake.runtime import checkpoint

N_FEATURES = 1024

# Regularization strength: shrinks each effect towards zero, as if this many extra games had shown no effect.
PRIOR_GAMES = 4

_FEATURES_SQL = """concat(
    array('console ' || console,
          'device ' || platform,
          concat_ws(' ', 'main genre', lower(get(genres, 0))),
          concat_ws(' ', 'year', year(release_date)),
          'languages ' || size(supported_languages)),
    transform(genres, genre -> 'genre ' || lower(genre)))"""


def infer_list_prices(prices: DataFrame) -> DataFrame:
    """Return each game's most frequent positive dollar price, breaking ties by the highest price."""
    counts = (
        dollar_snapshots(prices)
        .where("price > 0")
        .groupBy(*GAME_KEY_COLS, "price")
        .count()
    )
    return counts.groupBy(*GAME_KEY_COLS).agg(
        expr("max(struct(count, price)).price AS list_price")
    )


def predict_prices(games: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Return every game with its ``list_price``, if known, and a ``predicted_price``.

    A ridge regression predicts log price from low-cardinality features. Publisher cardinality grows with
    the catalogue, so publisher effects are kept in a lookup table of shrunken mean residuals instead.
    """
    examples = checkpoint(
        games.join(known_prices, list(GAME_KEY_COLS), "left").select(
            *GAME_KEY_COLS,
            "list_price",
            is_held_out("gameid"),
            expr("if(is_test, NULL, ln(list_price)) AS label"),
            expr("get(publishers, 0) AS publisher"),
            expr(_FEATURES_SQL).alias("traits"),
        )
    )
    output_cols = [*GAME_KEY_COLS, "list_price", "is_test"]
    n_training, label_mean, label_stddev = examples.agg(
        count("label"), avg("label"), stddev_pop("label")
    ).first()
    if not label_stddev:
        return examples.select(
            *output_cols, exp(lit(label_mean).cast("double")).alias("predicted_price")
        )

    features_df = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=N_FEATURES
    ).transform(examples)
    ridge = LinearRegression(
        solver="normal",
        standardization=False,
        regParam=PRIOR_GAMES * label_stddev / n_training,
    )
    predictions = ridge.fit(features_df.where("label IS NOT NULL")).transform(
        features_df
    )
    publisher_effects = predictions.groupBy("publisher").agg(
        expr(f"sum(label - prediction) / (count(label) + {PRIOR_GAMES}) AS premium")
    )
    return lookup(predictions, publisher_effects, ["publisher"], "left").selectExpr(
        *output_cols, "exp(prediction + coalesce(premium, 0)) AS predicted_price"
    )


def list_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a list price for every game, so that games without a known price can be valued."""
    entities = Entities(spark, source_dir)
    return predict_prices(
        entities.games(), infer_list_prices(entities.records.prices())
    )
