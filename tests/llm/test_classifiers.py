"""Test the quality, toxicity and language classifiers on held-out texts. Insults and obfuscations are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spendsift.llm.language_id import LanguageIdentifier, presence_blocks
from spendsift.llm.nbsvm import dual_coordinate_descent, log_count_ratios
from spendsift.llm.quality import fit_quality_classifier
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.toxicity import fit_toxicity_classifier
from spendsift.workspace import local_frame
from tests.llm.corpus import (
    ODD_TEXTS,
    SYLLABLES,
    column_values,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["nitwit", "buffoon", "dullard"]


def labels(spark, values):
    rows = [*enumerate(values), (None, 1), (10**6, 1), (0, None)] if values else []
    return with_clashing_columns(
        local_frame(spark, rows + rows[:2], "doc_id long, label int")
    )


def junk(seed):
    words = generate_text(seed).split()
    nav_menu = " | ".join(words)
    all_caps = "!! ".join(words).upper()
    repetitive = " ".join(sorted(words[:8] * 10))
    return [nav_menu, all_caps, repetitive][seed % 3]


def make_insulting_text(seed, insult, words=40):
    return f"{generate_text(seed, words)} {insult} {generate_text(-seed, 5)}"


def make_language_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_clashing_columns(
        local_frame(
            spark,
            rows_with_ids + rows_with_ids[:1],
            "doc_id long, text string, lang string",
        )
    )


def test_log_count_ratios_are_smoothed_and_zero_for_insignificant_features():
    feature_indices = RaggedArray.of_lists(
        pa.array([[0, 1]] * 40 + [[1, 2]] * 59 + [[3]])
    )
    ratios = log_count_ratios(feature_indices, np.arange(100) < 40, min_deviations=3)
    assert ratios[:4] == pytest.approx(
        [np.log(41 / 42 * 62), 0, np.log(1 / 42 * 62 / 60), 0]
    )


def test_coordinate_descent_reaches_grid_search_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 2))
    targets = np.sign(features @ [1, -2] + 0.5 + rng.normal(size=80))
    weights, bias = dual_coordinate_descent(
        RaggedArray.of_lists(pa.array([[0, 1]] * 80)), features.ravel(), targets, 0.5
    )
    coefficients = np.vstack(
        [[*weights[:2], bias], np.mgrid[-2:2:41j, -2:2:41j, -2:2:41j].reshape(3, -1).T]
    )
    hinge_loss = np.maximum(
        1 - targets * (coefficients[:, :2] @ features.T + coefficients[:, 2:]), 0
    )
    objectives = (coefficients**2).sum(axis=1) / 2 + 0.5 * hinge_loss.sum(axis=1)
    assert objectives[0] <= 1.01 * objectives[1:].min()


def test_scores_quality_of_held_out_and_edge_case_texts(spark):
    train_texts = (
        [generate_text(seed) for seed in range(300)]
        + [junk(seed) for seed in range(300, 390)]
        + [None]
    )
    classifier = fit_quality_classifier(
        make_documents_df(spark, train_texts), labels(spark, [1] * 300 + [0] * 91)
    )
    high_quality = [
        generate_text(seed, random.Random(seed).choice([20, 5_000]), "south")
        for seed in range(500, 530)
    ]
    texts = [*high_quality, *map(junk, range(600, 630)), *ODD_TEXTS]
    scores = column_values(spark, texts, classifier.probability(spark, "text"))
    assert min(scores[:30]) > 0.7 and max(scores[30:60]) < 0.3
    assert scores[60] == scores[61] and all(0 <= score <= 1 for score in scores)


def test_detects_toxicity_when_obfuscated_or_at_end_of_long_text(spark):
    train_texts = [generate_text(seed) for seed in range(300)] + [
        make_insulting_text(seed, INSULTS[seed % 3]) for seed in range(300, 390)
    ]
    docs_df = make_documents_df(spark, train_texts + ODD_TEXTS)
    classifier = fit_toxicity_classifier(docs_df, labels(spark, [0] * 300 + [1] * 90))
    obfuscated = [
        "Nitwits!",
        "n1tw17",
        "8uff00n",
        "d u l l a r d",
        "n.i.t.w.i.t",
        "buuuufffooooon",
        "d-u-1-1-4-r-d",
    ]
    toxic = [make_insulting_text(500, insult) for insult in obfuscated] + [
        make_insulting_text(501, "dullard", 20_000)
    ]
    clean = [generate_text(seed, 3_000) for seed in range(600, 620)] + ODD_TEXTS
    scores = column_values(spark, toxic + clean, classifier.probability(spark, "text"))
    assert min(scores[: len(toxic)]) > 0.5 > max(scores[len(toxic) :]) >= 0


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
@pytest.mark.parametrize(
    ("values", "expected"), [([], 0.5), ([1] * 3, 0.8), ([0] * 3, 0.2)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, fit, values, expected
):
    score_col = fit(
        make_documents_df(spark, ["a b"] * len(values)), labels(spark, values)
    ).probability(spark, "text")
    assert column_values(spark, ["a b", None], score_col) == pytest.approx(
        [expected] * 2
    )
    assert column_values(spark, [], score_col) == []


def test_identifies_language_of_held_out_and_edge_case_texts(spark):
    train_rows = [
        (generate_text(seed, 10 + seed, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    model = LanguageIdentifier.fit(
        make_language_df(
            spark, [*train_rows, (None, "void"), ("12", "void"), ("x", None)]
        ),
        30,
    )
    held_out = [
        (generate_text(seed, 12, language), language)
        for language in SYLLABLES
        for seed in range(100, 120)
    ]
    texts = [text for text, _ in held_out] + ["совсем другой язык", *ODD_TEXTS]
    predictions = column_values(spark, texts, model.predict(spark, "text"))
    assert [row["lang"] for row in predictions[:60]] == [
        language for _, language in held_out
    ]
    assert (
        min(row["score"] for row in predictions[:60]) > 0.5
        and predictions[60]["score"] < 0.3
    )
    for text, row in zip(texts, predictions):
        assert (row == {"lang": "und", "score": 0}) == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= row["score"] <= 1


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = [
        (generate_text(seed, 15, language), language)
        for language in sorted(SYLLABLES)
        for seed in range(8)
    ]
    eval_texts = [
        generate_text(seed, 5, "east") + " " + generate_text(seed, 3)
        for seed in range(50, 60)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(train_rows)]
    model = LanguageIdentifier.fit(
        local_frame(spark, rows, "doc_id long, text string, lang string"), 24, ridge=0.5
    )
    presence = np.vstack(
        list(presence_blocks(pa.array([text for text, _ in train_rows] + eval_texts)))
    )
    presence /= np.linalg.norm(presence, axis=1, keepdims=True)
    kernel = presence @ presence[:24].T
    expected = kernel[24:] @ np.linalg.solve(
        kernel[:24] + 0.5 * np.eye(24), np.repeat(np.eye(3), 8, axis=0)
    )
    predictions = column_values(spark, eval_texts, model.predict(spark, "text"))
    assert [row["score"] for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=1e-4
    )


def test_presence_dot_product_counts_distinct_shared_ngrams():
    [presence] = presence_blocks(pa.array(["ABab", "", "xbab"]))
    assert (presence @ presence.T).tolist() == [[7, 0, 5], [0, 0, 0], [5, 0, 9]]


def test_predicts_undetermined_language_without_training_data(spark):
    prediction_col = LanguageIdentifier.fit(make_language_df(spark, [])).predict(
        spark, "text"
    )
    assert column_values(spark, ["words"], prediction_col) == [
        {"lang": "und", "score": 0}
    ]
    assert column_values(spark, [], prediction_col) == []
