import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crosswind.llm import gru, language, queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, stored_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, lang=lang), lang)
        for seed in range(100, 120)
        for lang in ("xx", "yy")
    ]
    invalid_rows = [(1, None, "zz"), (2, "", "zz"), (3, prose(3), None)]
    return language.fit_language_model(
        documents(spark, rows + invalid_rows + rows[:1] * 50), steps=40
    )


def test_backpropagation_through_time_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.initialize_weights(3, 2, rng))
    )
    windows = rng.integers(0, 4, (6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 0] = gru.PADDING

    def compute_loss():
        label_probs = gru.predict_position_probabilities(weights, windows)[
            :, labels, np.arange(3)
        ]
        return -np.log(label_probs[windows != gru.PADDING]).mean()

    for param, grad in zip(weights, gru.compute_gradients(weights, windows, labels)):
        perturbation = 1e-6 * rng.normal(size=param.shape)
        param += perturbation
        loss_plus = compute_loss()
        param -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (grad * perturbation).sum(), rel=1e-4
        )
        param += perturbation


def test_position_prediction_uses_bidirectional_context(model):
    windows = np.tile(np.frombuffer(b"kakikomu", np.uint8), (3, 1)).T.astype(np.int16)
    windows[1, 1] = windows[6, 2] = ord("z")
    baseline, left_changed, right_changed = gru.predict_position_probabilities(
        model.weights, windows
    )[4, 0]
    assert left_changed != baseline != right_changed


def test_pools_probabilities_over_entire_text(model):
    mixed_text = prose(1, 3000, "xx")[:10_000] + prose(2, 5000, "yy").encode()[
        :30_000
    ].decode(errors="ignore")
    assert model.languages == ("xx", "yy")
    assert model.probabilities(pa.array([mixed_text]))[0] == pytest.approx(
        [0.25, 0.75], abs=0.03
    )


def test_edge_case_rows_are_labelled_or_undetermined(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    actual = collect_sorted_rows(
        docs_df.select("doc_id", language.predict_language(col("text"), model))
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, (_, score) in actual
    )
    assert [doc_id for doc_id, prediction in actual if prediction == ("und", 0)] == [
        1,
        2,
        3,
        4,
    ]
    assert {lang for doc_id, (lang, _) in actual if doc_id in (None, 6, 8, 9)} == {"xx"}

    filtered_df = language.filter_by_language_confidence(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_filters_out_low_confidence_text(spark, model):
    rows = [(1, prose(1, 300)), (2, prose(2, 300) + prose(3, 200, "yy"))]
    assert collect_sorted_rows(
        language.filter_by_language_confidence(
            documents(spark, rows), model, min_score=0.8
        ),
        "doc_id",
    ) == [(1,)]


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_model = language.fit_language_model(documents(spark, []))
    assert untrained_model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert (
        language.filter_by_language_confidence(
            documents(spark, EDGE_CASE_ROWS), untrained_model
        ).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_by_id = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
