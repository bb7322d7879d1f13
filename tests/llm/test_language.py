"""Tests for the byte-level network and language identification, using synthetic languages."""

import numpy as np
import pytest

from crossgrain.llm.byte_network import ByteNetwork, split_into_windows
from crossgrain.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED = [
    (n, generate_text(60, n, lang), lang) for n in range(40) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*LABELLED, *make_edge_case_rows()]), steps_per_language=40
    )


def test_gradients_match_finite_differences():
    texts = [generate_text(40, n).encode()[:128] for n in range(4)]
    targets = np.array([0, 1, 2, 0])
    fitted = ByteNetwork.fit(texts, targets, classes=3, steps=1, seed=0)
    parameters = (*fitted.filters, fitted.weights, fitted.bias)
    *filters, weights, bias = (param.astype(float) for param in parameters)
    network, (windows, _) = ByteNetwork(filters, weights, bias), split_into_windows(
        texts
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), targets]).mean()

    gradients = network.gradients(windows, targets)
    for param, gradient in zip([*filters, weights, bias], gradients, strict=True):
        loss_before = compute_loss()
        delta = np.random.default_rng(0).normal(0, 1e-8, param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_unseen_documents_from_full_text_without_a_shuffle(spark, model):
    unseen_rows = [
        (n, generate_text(3 + n % 40, n, lang), lang)
        for n in range(100, 160)
        for lang in SYLLABLES
    ]
    mixed_language_row = (
        0,
        f"{generate_text(500, 1, 'north')} {generate_text(30_000, 2, 'south')}",
        "south",
    )
    result_df = identify_language(
        documents(spark, [*unseen_rows, mixed_language_row]), model
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in result_df.collect()
    )


def test_boilerplate_shared_across_languages_does_not_cause_rejection(spark):
    def make_documents(doc_ids):
        boilerplate = "[cookie-consent-widget] " * 25
        rows = (
            (n, boilerplate + generate_text(25, n, lang), lang)
            for n in doc_ids
            for lang in SYLLABLES
        )
        return documents(spark, rows)

    model = fit_language_model(make_documents(range(40)), steps_per_language=60)
    assert filter_by_language_score(make_documents(range(40, 60)), model).count() == 60


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "12 + 34 = 46 ²😀")])
    )
    rows = identify_language(df, model).collect()
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(9000, 0), (9001, 0), (9002, 0), (1, 0)}
    filtered_df = filter_by_language_score(df, model, min_score=0)
    assert filtered_df.columns == df.columns and filtered_df.count() == len(rows) - 4
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_conflicting_columns_preserved(rows)


def test_training_is_independent_of_doc_ids_and_row_order(spark, model):
    rows = [(7, *row[1:]) for row in reversed([*LABELLED, *make_edge_case_rows()])]
    retrained_model = fit_language_model(
        documents(spark, rows).repartition(5), steps_per_language=40
    )
    assert np.array_equal(retrained_model.network.weights, model.network.weights)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    assert identify_language(empty_df, model).collect() == []
    row = identify_language(
        documents(spark, [(1, "text")]), fit_language_model(empty_df)
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
