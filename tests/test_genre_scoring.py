"""All of a game's genre scores are aggregated in a single task and never shuffled."""

import re

import pytest

from tests.support import assert_rows, create_df, physical_plan, count_shuffled_rows
from trophylake.models import genres, scorecard

SCORE_SHUFFLE_PATTERN = r"Exchange hashpartitioning\([^)]*gameid[^)]* genre#"


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_broadcast", [0, 4, 1_000])
def test_predictions_are_independent_of_broadcast_limit(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(genres, "_BROADCAST_WEIGHTS", n_broadcast)
    texts = {
        1: "win lap",
        2: "win quest",
        3: "win lap drift",
        5: "win a quest",
        10: "unheard",
    }
    labels = {1: "racing", 2: "fantasy", 3: "racing", 5: "fantasy", 10: "racing"}
    games = create_df(
        spark,
        "console string, gameid long, genres array<string>",
        [("a", n, [labels[n]]) for n in labels],
    )
    definitions = create_df(
        spark,
        "console string, gameid long, title string, description string",
        [("a", n, texts[n], "") for n in texts],
    )
    result = genres.predict_genres(games, definitions)
    assert_rows(result.select("gameid", "predicted_genre"), labels.items())
    assert not re.search(SCORE_SHUFFLE_PATTERN, physical_plan(result))


def test_scorecard_does_not_shuffle_scores_by_genre(spark, small_landing):
    assert not re.search(
        SCORE_SHUFFLE_PATTERN,
        physical_plan(scorecard.model_scorecard(spark, small_landing)),
    )


@pytest.mark.usefixtures("many_partitions")
def test_rare_genres_do_not_cause_common_words_to_be_shuffled(spark, monkeypatch):
    monkeypatch.setattr(genres, "_BROADCAST_WEIGHTS", 400)
    # Synthetic data: 20 common genres that share ten words, and 150 misspelt genres with one game each.
    games = spark.range(550).selectExpr(
        "'a' AS console",
        "id AS gameid",
        "array(if(id < 400, 'usual ' || (id div 20), 'stray ' || id)) AS genres",
    )
    definitions = games.selectExpr(
        "console",
        "gameid",
        "if(gameid < 400, 'a b c d e f g h i j', '') AS title",
        "'' AS description",
    )
    assert (
        count_shuffled_rows(genres.predict_genres(games, definitions))
        < 2 * genres.extract_game_words(definitions).count()
    )
