import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crosswind.llm import queries
from crosswind.llm.quality_neighbours import (
    NeighbourModel,
    _compute_singular_vectors,
    fit_neighbour_model,
    predict_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, stored_rows


def junk(seed):
    return prose(seed).upper().replace(" ", "$$$ ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'extra' AS text", "0 AS label"
    )


def test_vote_matches_brute_force_cosine_knn():
    rng = np.random.default_rng(0)
    examples, query_vectors = (
        rows / np.linalg.norm(rows, axis=1)[:, None]
        for rows in rng.normal(size=(2, 200, 6))
    )
    labels = rng.integers(0, 2, 200).astype(float)
    for vector, vote in zip(
        query_vectors,
        NeighbourModel(None, None, examples, labels, 5).vote(query_vectors),
    ):
        nearest = sorted(zip(examples @ vector, labels))[-5:]
        assert vote == pytest.approx(
            sum(cosine * label for cosine, label in nearest)
            / sum(c for c, _ in nearest)
        )


def test_vote_includes_ties_and_ignores_negative_similarity():
    model = NeighbourModel(
        None, None, np.array([[1.0], [1.0], [1.0], [1.0]]), np.array([1.0, 0, 0, 0]), 2
    )
    assert list(model.vote(np.array([[1.0], [-1.0]]))) == [0.25, 0.25]


def test_singular_vectors_match_exact_svd():
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(80, 40)) * 0.7 ** np.arange(40)).astype(np.float32)
    overlap = np.linalg.svd(matrix).Vh[:5] @ _compute_singular_vectors(matrix, 5, 0)
    assert np.abs(overlap) == pytest.approx(np.eye(5), abs=1e-3)


def test_handles_edge_case_rows_and_labels(spark):
    examples = [
        (doc_id, junk(doc_id) if doc_id % 2 else prose(doc_id))
        for doc_id in range(100, 180)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in examples] * 2
    labels += [(None, 0), (101, None), (999, 0), (1, 0), (2, 0)]
    text_with_junk_suffix = prose(1, 100) + " " + " ".join(map(junk, range(40)))
    docs = documents(
        spark, [*examples, *examples, *EDGE_CASE_ROWS, (50, text_with_junk_suffix)]
    )

    model = fit_neighbour_model(
        docs, make_labels_df(spark, labels), sample_rows=40, neighbours=5
    )

    assert 38 <= len(model.labels) <= 40
    scores = collect_sorted_rows(
        docs.select("doc_id", predict_quality(col("text"), model))
    )
    assert len(scores) == 161 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {score for doc_id, score in scores if doc_id in (1, 2, 3, 50)} == {0}
    assert all(
        score == pytest.approx(1)
        for doc_id, score in scores
        if doc_id in (None, 6, 8, 9)
    )


def test_empty_training_set_gives_default_scores(spark):
    model = fit_neighbour_model(documents(spark, []), make_labels_df(spark, []))
    assert model.score(pa.array(["words", ""])).to_pylist() == [0.5, 0]


def test_predicts_held_out_labels(spark, sample_dir):
    true_labels = dict(stored_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in predictions
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.8
        )
