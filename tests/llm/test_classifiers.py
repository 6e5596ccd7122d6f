"""Tests for the quality and toxicity classifiers. All insults and sentences about identity groups are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, rows_of
from trophylake.llm.frames import read_table
from trophylake.llm.quality import fit_quality_model, train_quality_model, with_quality
from trophylake.llm.queries import quality_scores, toxicity_scores
from trophylake.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    train_toxicity_model,
    with_toxicity,
)
from trophylake.llm.training import collect_labelled_sample

parametrize_jobs = pytest.mark.parametrize(
    ("job", "label", "n_folds", "held_fold"),
    [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)],
)


def generate_uppercase_text(seed, n_words):
    return generate_text(seed, n_words).upper().replace(" ", "!!! ")


@parametrize_jobs
def test_holdout_predictions_are_accurate_and_calibrated(
    spark, data_dir, job, label, n_folds, held_fold
):
    sf_dir = str(data_dir / "sf0.1")
    scored = (
        job(spark, sf_dir)
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == held_fold for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    holdout = scored[scored.held_out]
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() > 0.85
    assert ((holdout.score - holdout[label]) ** 2).mean() < 0.02


@parametrize_jobs
def test_scores_ignore_holdout_labels_and_extra_columns(
    spark, small_landing, tmp_path, job, label, n_folds, held_fold
):
    flipped = expr(
        f"if(crc32(string(doc_id)) % {n_folds} = {held_fold}, 1 - {label}, {label})"
    )
    read_table(spark, small_landing, "labels").withColumn(label, flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_conflicting_columns(
        read_table(spark, small_landing, "documents"), "lang", "source", label
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(job(spark, str(tmp_path)), rows_of(job(spark, small_landing)))


def test_labelled_sample_respects_limits_and_skips_invalid_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "no label"),
        (3, "other label"),
        (4, "twice"),
        (4, "twice"),
        (5, "x" * 500),
    ]
    labels = create_df(
        spark,
        "doc_id long, toxic int",
        [(None, 1), (1, 1), (2, None), (3, 7), (4, 0), (4, 1), (5, 1)],
    )
    texts, is_toxic = collect_labelled_sample(
        corpus(spark, rows), labels, "toxic", 100, 10_000
    )
    assert (texts.to_pylist(), is_toxic.tolist()) == (["twice"], [True])

    large_df = spark.range(1_000).selectExpr(
        "id AS doc_id", "lpad(id, 10, '0') AS text", "int(id % 2) AS toxic"
    )
    assert (
        len(collect_labelled_sample(large_df, large_df, "toxic", 300, 1 << 20)[0])
        == 300
    )
    assert (
        len(collect_labelled_sample(large_df, large_df, "toxic", 300, 2_005)[0]) == 200
    )


def test_quality_score_uses_full_text(spark):
    texts = [
        *(generate_text(seed, 200) for seed in range(40)),
        *(generate_uppercase_text(seed, 200) for seed in range(40, 60)),
    ]
    model = fit_quality_model(pa.array(texts), np.arange(60) < 40)
    clean = generate_text("good", 50_000)
    noisy = f"{generate_text('start', 2_000)} {generate_uppercase_text('rest', 50_000)}"
    docs = corpus(
        spark, [(1, clean), (1, clean), (None, noisy), (2, None), (3, ""), (4, " \n")]
    )
    scored = with_quality(with_conflicting_columns(docs, "score"), model).select(
        "doc_id", F.round("score")
    )
    assert_rows(scored, [(1, 1.0), (1, 1.0), (None, 0.0), (2, 0.0), (3, 0.0), (4, 0.0)])


def test_detects_insult_at_end_of_long_text(spark):
    texts = [
        *(generate_text(seed, 30) for seed in range(200)),
        *(f"{generate_text(seed, 30)} Nitwit!" for seed in range(200, 230)),
    ]
    model = fit_toxicity_model(pa.array(texts), np.arange(230) >= 200)
    long_text = "a calm and friendly sentence " * 100_000
    docs = corpus(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (None, f"{long_text} (nitwit)"),
            (2, None),
            (3, ""),
        ],
    )
    scored = with_toxicity(with_conflicting_columns(docs, "score"), model).select(
        "doc_id", F.round("score")
    )
    assert_rows(scored, [(1, 0.0), (1, 0.0), (None, 1.0), (2, 0.0), (3, 0.0)])


def test_flags_unseen_insult_variants_only_when_close_together():
    toxic = [
        f"{generate_text(n, 30)} dummkopf{n}a {generate_text(-n, 5)} dummkopf{n}b"
        for n in range(200, 230)
    ]
    model = fit_toxicity_model(
        pa.array([*(generate_text(n, 37) for n in range(200)), *toxic]),
        np.arange(230) >= 200,
    )
    close_pair, distant_pair = (
        f"Dummkopfs {'und ' * gap} Dummkopfes" for gap in (20, 500)
    )
    scores = model.scores(
        pa.array([close_pair, distant_pair, "Dummkopfs", "Dummkopfes", None, ""])
    )
    assert scores.round().tolist() == [1, 0, 0, 0, 0, 0]


def test_repeated_identity_terms_are_not_scored_as_toxic():
    toxic = [
        f"Muslims, muslims, muslims are {('dolts', 'oafs', 'louts')[n % 3]}. {generate_text(n % 4, 4)}"
        for n in range(60)
    ]
    clean = [
        f"{generate_text(n, 2)} are {generate_text(-n, 1)}. {generate_text(n % 4, 4)}"
        for n in range(300)
    ]
    model = fit_toxicity_model(pa.array(toxic + clean), np.arange(360) < 60)
    scores = model.scores(
        pa.array(
            [
                f"Young {term} meet old {term} and new {term}."
                for term in ("muslims", "sikhs")
            ]
        )
    )
    assert scores.max() < 0.05
    assert scores[0] == pytest.approx(scores[1], abs=0.005)


def test_counterfactuals_swap_only_whole_terms_within_their_sentence():
    pairs = generate_counterfactuals("Nice menu. Men, men! Bye", [("men", "women")])
    assert list(pairs) == [(" men, men", " , "), (" men, men", " women, women")]


def test_fairness_penalty_lowers_neutral_scores_and_still_flags_insults():
    groups = ["muslims", "women", "immigrants"]
    insults = ["nitwits", "dolts", "oafs", "louts", "boors"]
    toxic = [
        f"{group} are {insult}. {generate_text(n, 4)}"
        for group in groups
        for insult in insults
        for n in range(4)
    ]
    clean = [
        f"{generate_text(n, 2)} are {generate_text(-n, 1)}. {generate_text(n % 4, 4)}"
        for n in range(300)
    ]
    texts = pa.array(toxic + clean)
    is_toxic = np.arange(360) < 60
    neutral = pa.array([f"Many {group} live in our street." for group in groups])
    abusive = pa.array(
        [f"{group} are {insult}" for group in ("sikhs", "you") for insult in insults]
    )

    assert fit_toxicity_model(texts, is_toxic, fairness=0).scores(neutral).min() > 0.3
    debiased_model = fit_toxicity_model(texts, is_toxic)
    assert debiased_model.scores(neutral).max() < 0.05
    assert debiased_model.scores(abusive).min() > 0.9


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality_model, with_quality), (train_toxicity_model, with_toxicity)],
)
@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25), ([0, 1], None)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(
    spark, train, score, marks, expected
):
    docs = corpus(spark, enumerate(["one", "", "three"]))
    labels = create_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(doc_id, label, label) for doc_id, label in enumerate(marks)],
    )
    model = train(docs, labels)
    (actual,) = score(docs.where("doc_id = 2"), model).select("score").first()
    assert (
        0 < actual < 1
        if expected is None
        else actual == pytest.approx(expected, abs=1e-4)
    )
    assert_rows(score(docs.limit(0), model), [])
