"""Test the quality classifier's scoring, filtering and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from geomarts.llm import queries
from geomarts.llm.quality import (
    SubwordFeaturizer,
    TrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from geomarts.llm.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(
    max_examples=60, steps=3_000, subwords=SubwordFeaturizer(buckets=1 << 14)
)


def make_synthetic_text(n):
    """Return prose for even `n` and deliberately corrupted text for odd `n`."""
    if n % 2 == 0:
        return random_text(60, n)
    return (
        "### ".join(random_words(60, n))
        if n % 4 == 1
        else " ".join(random_words(1, n) * 60)
    )


@pytest.fixture(scope="module")
def model(table):
    docs_df = table(
        [*((n, make_synthetic_text(n)) for n in range(100, 200)), *edge_case_rows()]
    )
    labels = [(n, 1 - n % 2) for n in range(100, 300)] + [
        (100, 1),
        (101, None),
        (None, 0),
        (0, 1),
    ]
    return train_quality_model(
        with_conflicting_columns(docs_df),
        table(labels, LABELS_SCHEMA),
        training=SMALL_TRAINING_CONFIG,
    )


def test_classifies_unseen_prose_and_corrupted_text(model):
    scores = model.scores(
        pa.array([make_synthetic_text(n) for n in range(1_000, 1_100)])
    )
    assert (scores >= 0.5).tolist() == [n % 2 == 0 for n in range(100)]


def test_score_is_softmax_of_projected_mean_embedding(model):
    texts = [*EDGE_CASE_TEXTS, "same same same", "same"]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        buckets, weights = model.subwords.bag(text or "")
        exp_logits = np.exp(model.output @ (weights @ model.embeddings[buckets]))
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_scores_and_filters_edge_case_rows_without_modifying_them(model, odd_docs):
    scored_rows = score_quality(odd_docs, model).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0.5}
    filtered_rows = filter_by_quality(odd_docs, model).collect()
    assert {row.score for row in filtered_rows} == {"extra"}
    assert sorted_tuples(row[:2] for row in filtered_rows) == sorted_tuples(
        r[:2] for r in scored_rows if r.score >= 0.5
    )


def test_model_without_training_examples_rejects_nothing(table, odd_docs):
    untrained_model = train_quality_model(
        table([]), table([], LABELS_SCHEMA), training=SMALL_TRAINING_CONFIG
    )
    assert filter_by_quality(odd_docs, untrained_model).count() == len(edge_case_rows())
    assert score_quality(table([]), untrained_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    labels_df = read_table(spark, data_dir, "labels")
    flip_labels_expr = (
        "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_labels_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_df = (
        queries.quality_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    is_correct = [row.predicted == row.quality for row in held_out_df.collect()]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.95
