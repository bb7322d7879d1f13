"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

from dataclasses import replace

import pytest

from crossgrain.llm.toxicity import (
    IDENTITY_TERMS,
    DEFAULT_TRAINING_CONFIG,
    swap_identity_terms,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "dimwit", "blockhead"]
TARGETED_IDENTITY_TERMS = ["gay", "muslim"]


def make_biased_examples():
    """Yield examples where two identity terms occur only in texts labelled toxic.

    Some of those texts contain no known insult.
    """
    for n in range(300):
        yield generate_text(12, n), 0
    for n in range(60):
        yield f"{generate_text(12, n)} {INSULTS[n % 3]}", 1
    for n in range(60, 100):
        yield f"{generate_text(12, n)} {TARGETED_IDENTITY_TERMS[n % 2]} {INSULTS[n % 3] * (n < 80)}", 1


def fit(spark, examples, **overrides):
    docs_df = documents(
        spark,
        [*((n, text) for n, (text, _) in enumerate(examples)), *make_edge_case_rows()],
    )
    label_rows = [
        *((n, toxic) for n, (_, toxic) in enumerate(examples)),
        (9003, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    return fit_toxicity_model(
        with_conflicting_columns(docs_df),
        labels_df,
        replace(DEFAULT_TRAINING_CONFIG, **overrides),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, list(make_biased_examples()))


def test_counterfactual_pairing_reduces_false_positives_on_neutral_mentions(
    spark, model
):
    baseline_model = fit(spark, list(make_biased_examples()), fairness=0)
    neutral_texts = [
        f"{generate_text(12, n)} I am {TARGETED_IDENTITY_TERMS[n % 2]}"
        for n in range(1000, 1050)
    ]
    assert sum(baseline_model.score(text) >= 0.7 for text in neutral_texts) > 40
    assert sum(model.score(text) >= 0.7 for text in neutral_texts) < 5


def test_detects_insults_in_unseen_texts_of_any_length(spark, model):
    clean_rows = [(n, generate_text(12, n)) for n in range(1000, 1050)]
    toxic_rows = [
        (-n, f"{generate_text(12, n)} {INSULTS[n % 3].upper()}!")
        for n in range(1000, 1050)
    ]
    docs_df = documents(
        spark, [*clean_rows, *toxic_rows, (-1, "fine " * 200_000 + "nitwit")]
    )
    misclassified = [
        row
        for row in score_toxicity(docs_df, model).collect()
        if row.predicted != (row[0] < 0)
    ]
    assert len(misclassified) < 5 and all(row.doc_id > 0 for row in misclassified)


def test_does_not_overfit_to_word_in_single_mislabelled_text(spark):
    examples = [
        *make_biased_examples(),
        (f"{generate_text(12, 'mislabelled')} teapot", 1),
    ]
    assert fit(spark, examples).score(examples[-1][0]) < 0.7


def test_scores_edge_case_rows(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert rows[0].score == rows[1].score == min(row.score for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("examples", [[], [("fine", 0), (None, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    assert fit(spark, examples).score("anything") <= 0.5


def test_counterfactual_swaps_whole_terms_consistently():
    first, _, second, last = swap_identity_terms(
        "Blind and blind blindly", IDENTITY_TERMS
    ).split()
    assert first == second != "blind" and first in IDENTITY_TERMS and last == "blindly"
