"""Check that models outperform naive baselines on held-out data without label leakage."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    run_reference_sql,
    rows_of,
    write_landing,
)
from trophylake.entities.games import current_games
from trophylake.entities.unlocks import achievement_definitions, first_unlocks
from trophylake.models.account_links import cross_console_account_linking, link_accounts
from trophylake.models.churn import (
    LAST_QUARTER_2024,
    build_churn_examples,
    player_churn_model,
    predict_churn,
)
from trophylake.models.genres import genre_from_achievement_text, predict_genres
from trophylake.models.list_prices import (
    list_price_model,
    infer_list_prices,
    predict_prices,
)
from trophylake.models.recommendations import game_recommendations
from trophylake.models.scorecard import (
    evaluate_error_rate,
    model_scorecard,
    evaluate_mse,
)
from trophylake.models.segments import FEATURE_COLUMNS, player_segments, with_segments
from trophylake.sources.records import Records

PLAYER_KEY_COLS = ["console", "playerid"]
DELIVERY_DATE = date(2024, 6, 3)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (player_segments, "player_measures"),
        (player_churn_model, "churn_outcomes"),
        (genre_from_achievement_text, "known_genres"),
        (list_price_model, "known_list_prices"),
    ],
)
def test_every_example_gets_a_prediction(spark, odd_landing, job, statement):
    result = job(spark, odd_landing)
    prediction_col = result.columns[-1]
    assert_matches_sql(
        result.dropna(subset=[prediction_col]).drop(prediction_col),
        odd_landing,
        statement,
    )


def validate_and_score_recommendations(spark, landing_dir):
    """Validate each player's recommendations and return hit counts for the model and the popularity baseline."""
    ownership = run_reference_sql(landing_dir, "hidden_games")
    result = game_recommendations(spark, landing_dir).toPandas().sort_values("place")
    recs_by_player = dict(list(result.groupby(PLAYER_KEY_COLS)))
    owner_counts = (
        ownership[~ownership.is_hidden]
        .groupby(["console", "gameid"])
        .size()
        .sort_values(ascending=False, kind="stable")
    )
    popular_games = {
        console: list(owner_counts[console].index) for console in set(ownership.console)
    }
    baseline_hits = 0
    for player_key, games in ownership.groupby(PLAYER_KEY_COLS):
        holdout_ids, train_ids = set(games.gameid[games.is_hidden]), set(
            games.gameid[~games.is_hidden]
        )
        candidates = [
            game for game in popular_games[player_key[0]] if game not in train_ids
        ]
        baseline_hits += bool(holdout_ids & set(candidates[:10]))
        recs = recs_by_player.pop(player_key, result[:0])
        assert list(recs.place) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(recs.gameid) & set(candidates)) == len(recs)
        sort_keys = list(zip(-recs.score, recs.gameid, strict=True))
        assert sort_keys == sorted(sort_keys)
        assert list(recs.is_hidden) == [game in holdout_ids for game in recs.gameid]
    assert not recs_by_player
    return result.is_hidden.sum(), baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, medium_landing):
    hits, baseline_hits = validate_and_score_recommendations(spark, medium_landing)
    assert hits >= 1.25 * baseline_hits


def test_recommends_remaining_games_for_nearly_complete_libraries(spark, odd_landing):
    hits, baseline_hits = validate_and_score_recommendations(spark, odd_landing)
    assert hits == baseline_hits > 0


def test_segments_are_compact_and_assign_players_to_nearest_centroid(
    spark, medium_landing
):
    players = player_segments(spark, medium_landing).toPandas()
    features = np.log1p(players[list(FEATURE_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(players.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.sum(axis=1).is_monotonic_increasing
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(players)), players.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.35 * (features.to_numpy() ** 2).sum()


def test_players_with_identical_features_share_one_segment(spark):
    features = spark.range(3, numPartitions=1).selectExpr(
        "id", *(f"2L AS {name}" for name in FEATURE_COLUMNS)
    )
    assert_rows(with_segments(features).select("segment"), [[1]] * 3)


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_churn_model_is_calibrated_and_matches_idle_days_baseline_auc(
    spark, medium_landing
):
    players = player_churn_model(spark, medium_landing).toPandas()
    train = players[~players.is_test]
    test = players[players.is_test]
    assert players.churn_probability.between(0, 1).all()
    assert train.churn_probability.mean() == pytest.approx(
        train.churned.mean(), abs=0.01
    )
    baseline_auc = area_under_curve(test.idle_days, test.churned)
    assert area_under_curve(test.churn_probability, test.churned) >= baseline_auc - 0.03


def test_churn_model_does_not_leak_test_labels(spark, odd_landing):
    unlocks = first_unlocks(Records(spark, odd_landing).history())
    censored = unlocks.where("playerid % 5 != 0 OR unlocked_on < '2024-10-01'")
    full_preds, censored_preds = (
        predict_churn(build_churn_examples(df, LAST_QUARTER_2024))
        for df in (unlocks, censored)
    )
    assert rows_of(full_preds.select("churned")) != rows_of(
        censored_preds.select("churned")
    )
    assert_rows(full_preds.drop("churned"), rows_of(censored_preds.drop("churned")))


@pytest.mark.parametrize(("players", "probability"), [([1, 5], 1.0), ([5], 0.5)])
def test_churn_model_predicts_constant_with_fewer_than_two_classes(
    spark, players, probability
):
    unlocks = create_df(
        spark,
        "console string, playerid long, unlocked_on date",
        [("xbox", n, DELIVERY_DATE) for n in players],
    )
    predictions = predict_churn(build_churn_examples(unlocks, LAST_QUARTER_2024))
    assert_rows(predictions.select("churn_probability"), [[probability]] * len(players))


def test_genre_model_outperforms_majority_class_baseline(spark, medium_landing):
    games = genre_from_achievement_text(spark, medium_landing).toPandas()
    labelled = games.dropna(subset="known_genre")
    train = labelled[~labelled.is_test]
    test = labelled[labelled.is_test]
    assert set(games.predicted_genre) <= set(train.known_genre)
    baseline_accuracy = (test.known_genre == train.known_genre.mode()[0]).mean()
    assert (test.predicted_genre == test.known_genre).mean() >= baseline_accuracy + 0.25


def test_genre_model_does_not_leak_test_labels(spark, odd_landing):
    reader = Records(spark, odd_landing)
    test_games = current_games(reader.games()).where("gameid % 5 = 0")
    predictions = predict_genres(
        test_games, achievement_definitions(reader.achievements())
    )
    assert_rows(predictions.select("predicted_genre").distinct(), [[None]])


def test_price_model_outperforms_mean_baseline(spark, medium_landing):
    games = list_price_model(spark, medium_landing).toPandas()
    assert np.isfinite(np.log(games.predicted_price)).all()
    labelled = games.dropna(subset="list_price")
    log_prices = np.log(labelled.list_price.astype(float))
    baseline_mae = (
        (log_prices - log_prices[~labelled.is_test].mean())[labelled.is_test]
        .abs()
        .mean()
    )
    assert (log_prices - np.log(labelled.predicted_price))[
        labelled.is_test
    ].abs().mean() <= 0.8 * baseline_mae


def test_price_model_does_not_leak_test_labels(spark, odd_landing):
    reader = Records(spark, odd_landing)
    games = current_games(reader.games())
    labels = infer_list_prices(reader.prices())
    full_preds, censored_preds = (
        predict_prices(games, df).drop("list_price")
        for df in (labels, labels.where("gameid % 5 != 0"))
    )
    assert_rows(full_preds, rows_of(censored_preds))
    assert_rows(
        predict_prices(games, labels.where("gameid % 5 = 0")).agg(
            count("predicted_price")
        ),
        [[0]],
    )


def test_error_metrics_use_only_labelled_test_rows(spark):
    train = [(False, 1.0, 9.0), (False, 1.0, 9.0), (False, 4.0, 9.0)]
    test = [(True, 4.0, 4.0), (True, 0.0, 1.0)]
    predictions = create_df(
        spark,
        "is_test boolean, y double, guess double",
        [*train, *test, (True, None, 7.0)],
    )
    assert_rows(evaluate_mse(predictions, col("y"), col("guess")), [(2, 0.5, 4.0)])
    assert_rows(
        evaluate_error_rate(predictions, col("y"), col("guess")), [(2, 0.5, 1.0)]
    )


def test_every_scorecard_model_outperforms_its_baseline(spark, medium_landing):
    scores = model_scorecard(spark, medium_landing).where("error < baseline_error")
    assert_rows(scores.select("model"), [["churn"], ["genre"], ["list_price"]])


def test_links_matching_accounts_and_ignores_nickname_collisions(spark, tmp_path):
    # Synthetic accounts: (console, player ID, nickname, country, game IDs).
    accounts = [
        ("playstation", 1, "Feral_Fox", "Avenia", []),
        ("xbox", 1, "feralfox", None, []),
        ("playstation", 2, "ann", "Avenia", [1]),
        ("playstation", 3, "ann", "Avenia", [2]),
        ("xbox", 2, "ann", None, [2]),
        ("playstation", 4, "bo", "Brelia", [3, 4, 5, 6]),
        ("steam", 1, None, "Brelia", [3, 4, 5, 6]),
        ("steam", 2, None, "Avenia", [3, 4, 5, 6]),
        ("playstation", 5, "null", None, []),
        ("xbox", 3, "null", None, []),
        *(
            (console, playerid, "player", None, [1])
            for console in ("playstation", "xbox")
            for playerid in range(10, 40)
        ),
    ]
    offsets = {"playstation": 0, "steam": 100, "xbox": 200}
    landing_dir = write_landing(
        tmp_path,
        raw_players=[
            (str(playerid), name, country, console, DELIVERY_DATE)
            for console, playerid, name, country, _ in accounts
        ],
        raw_purchased_games=[
            (
                str(playerid),
                str([offsets[console] + game for game in games]),
                console,
                DELIVERY_DATE,
            )
            for console, playerid, _, _, games in accounts
        ],
        raw_games=[
            (str(offset + game), f"Work {game}", *[None] * 6, console, DELIVERY_DATE)
            for console, offset in offsets.items()
            for game in range(1, 7)
        ],
    )
    links = cross_console_account_linking(spark, landing_dir)
    assert_rows(
        links.select(
            "console_a", "playerid_a", "console_b", "playerid_b", "n_shared_titles"
        ),
        [
            ("playstation", 1, "xbox", 1, 0),
            ("playstation", 3, "xbox", 2, 1),
            ("playstation", 4, "steam", 1, 4),
        ],
    )


def get_account_links(spark, libraries):
    """Return linked player ID pairs for accounts with the given libraries, the same country and no nicknames."""
    players = [(*account, None, "Avenia") for account in libraries]
    titles = [
        (console, game, f"work {game}")
        for console in ("playstation", "steam")
        for game in range(400)
    ]
    links = link_accounts(
        create_df(
            spark,
            "console string, playerid long, nickname string, country string",
            players,
        ),
        create_df(
            spark,
            "console string, playerid long, gameid long",
            [(*a, g) for a in libraries for g in libraries[a]],
        ),
        create_df(spark, "console string, gameid long, title_key string", titles),
        create_df(spark, "console string, playerid long, second long", []),
    )
    return rows_of(links.select("playerid_a", "playerid_b"))


def test_similar_libraries_link_only_mutual_best_matches(spark):
    assert get_account_links(
        spark, {("playstation", 1): range(20), ("steam", 2): range(1, 21)}
    ) == [(1, 2)]
    # Similarity between adjacent accounts increases along the chain, so only the last two are a mutual best match.
    start_ids = {
        ("steam", 1): 0,
        ("playstation", 2): 6,
        ("steam", 3): 10,
        ("playstation", 4): 12,
    }
    assert get_account_links(
        spark,
        {account: range(start, start + 60) for account, start in start_ids.items()},
    ) == [(4, 3)]


def test_account_linking_has_high_precision_and_recall_on_noisy_libraries(spark):
    rng = random.Random(4)

    def sample_library(size):
        return set(
            rng.choices(range(400), [1 / (rank + 3) for rank in range(400)], k=size)
        )

    accounts = [
        (console, n) for console in ("playstation", "steam") for n in range(900)
    ]
    libraries = {account: sample_library(rng.randint(1, 30)) for account in accounts}
    for n in range(100):
        libraries["playstation", n] = sample_library(20)
        libraries["steam", n] = {
            game for game in libraries["playstation", n] if rng.random() < 0.85
        } | sample_library(3)
    links = get_account_links(spark, libraries)
    true_positives = sum(
        playerid_a == playerid_b < 100 for playerid_a, playerid_b in links
    )
    assert true_positives >= 90
    assert true_positives >= 0.95 * len(links)


def test_links_otherwise_identical_accounts_by_exact_time_of_day(spark):
    # Synthetic accounts that share the same library, country and six-hour activity window.
    consoles = ("playstation", "steam")
    games = range(20)
    accounts = [(console, n) for console in consoles for n in range(100)]
    players = [(*a, None, "Avenia") for a in accounts]
    ownership = [(*a, game) for a in accounts for game in games]
    titles = [(console, game, f"work {game}") for console in consoles for game in games]
    links = link_accounts(
        create_df(
            spark,
            "console string, playerid long, nickname string, country string",
            players,
        ),
        create_df(spark, "console string, playerid long, gameid long", ownership),
        create_df(spark, "console string, gameid long, title_key string", titles),
        create_df(
            spark,
            "console string, playerid long, second long",
            [(c, n, 200 * n + 100) for c, n in accounts],
        ),
    )
    assert_rows(links.select("playerid_a", "playerid_b"), [(n, n) for n in range(100)])


def test_account_has_at_most_one_link_per_other_console(spark, landing_dir):
    links = cross_console_account_linking(spark, landing_dir).toPandas()
    assert len(links) > 0
    assert (links.console_a < links.console_b).all()
    for id_col in ("playerid_a", "playerid_b"):
        assert not links.duplicated(["console_a", "console_b", id_col]).any()
