"""Tests for toxicity scoring. The toxic words are synthetic."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainloom.llm.kneser_ney import WORD_IDS, ClassModels, ClassCounts, extract_bigrams
from chainloom.llm.queries import toxicity_scores
from chainloom.llm.toxicity import ToxicityModel, _sample_training_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_to_arrow,
    documents,
    generate_text,
)
from tests.rows import values

LABELS = "doc_id bigint, toxic int"


def generate_comment(seed: int, suffix: str) -> str:
    return f"{generate_text(seed, 40, vocabulary=300)} {suffix}"


def test_class_model_probabilities_sum_to_one():
    texts = [
        generate_comment(seed, "grobnik" * (seed % 2)).encode() for seed in range(60)
    ]
    bigrams = extract_bigrams(texts)
    keys, key_indices, totals = np.unique(
        bigrams.values, return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(
        key_indices, np.repeat(np.arange(60) % 2, bigrams.counts)
    )
    counts = np.array([totals - toxic_counts, toxic_counts])
    words, word_indices = np.unique(np.divmod(keys, WORD_IDS), return_inverse=True)
    prev_idx, next_idx = word_indices.reshape(2, -1)
    models = ClassModels.fit(
        ClassCounts(keys[totals > 1], *counts[:, totals > 1]),
        ClassCounts(
            words, *(np.bincount(next_idx, row / totals, len(words)) for row in counts)
        ),
        ClassCounts(words, *(np.bincount(prev_idx, row, len(words)) for row in counts)),
        (counts / totals).sum(axis=1),
    )
    words_with_oov = np.append(words, 1)
    for context in words_with_oov[::-25]:
        probabilities = np.exp(
            models.log_probabilities(context * WORD_IDS + words_with_oov)
        )
        assert probabilities.sum(axis=1) == pytest.approx([1, 1], rel=1e-4)


def test_detects_toxic_words_word_order_and_unseen_variants(spark):
    suffixes = ["grobnik", "blue soup", "soup blue", "soup", "blue"]
    docs = documents(
        spark, [(n, generate_comment(n, suffixes[n % 5])) for n in range(400)]
    )
    labels = [(n, int(n % 5 < 2)) for n in range(400)] + [
        (None, 1),
        (2, None),
        (0, 0),
        (999, 1),
    ]
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS))
    toxic = [
        generate_comment(500, "GROBNIK!"),
        generate_comment(501, "blue soup"),
        "grobnik " * 20_000,
    ]
    non_toxic = [
        generate_comment(502, "soup blue"),
        generate_text(503, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    test_docs = documents(spark, list(enumerate(toxic + non_toxic)))
    scores = [score for _, score in values(test_docs, "doc_id", model.score("text"))]
    assert all(0.5 < score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.5 for score in scores[3:]) and scores[5:8] == [0, 0, 0]


def test_single_mislabelled_text_does_not_make_phrase_toxic(spark):
    rows = [
        (n, generate_comment(n, f"{'grobnik' * (n % 2)} {generate_text(-n, 9)} la di"))
        for n in range(200)
    ]
    rows.append((201, "la " * 500))
    labels = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABELS)
    model = ToxicityModel.fit(documents(spark, rows), labels)
    (margin,) = values(documents(spark, [(1, "la " * 50)]), model.margin("text"))
    assert margin <= 0


@pytest.mark.parametrize("per_class", [60, 200])
def test_scores_match_class_prior_regardless_of_sample_size(spark, per_class):
    docs = documents(spark, [(n, generate_comment(n, "")) for n in range(1200)])
    labels = spark.createDataFrame([(n, int(n % 10 == 0)) for n in range(1000)], LABELS)
    model = ToxicityModel.fit(docs, labels, documents_per_class=per_class)
    scores = values(docs.where("doc_id >= 1000"), model.score("text"))
    assert np.median(scores) == pytest.approx(0.1, abs=0.03)


def test_training_sample_drops_duplicates_but_keeps_partial_overlaps(spark):
    rows = [(n, f"{generate_text(0, 30)} {generate_text(n, 30)}") for n in range(1, 41)]
    rows += [(41, rows[0][1]), (42, f"{rows[1][1].upper()} !"), (43, " ? ")]
    labels = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABELS)
    texts, _ = _sample_training_texts(documents(spark, rows), labels, per_class=100)
    assert values(texts, "doc_id") == list(range(1, 41))


def test_scores_are_zero_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, None), (None, "c")])
    model = ToxicityModel.fit(docs, spark.createDataFrame([(1, 0), (2, 1)], LABELS))
    assert values(docs, model.score("text")) == [0.0] * 4


def test_held_out_labels_are_predicted_without_leakage(spark, tmp_path):
    def score_with_labels(toxic: list[int]) -> list[tuple]:
        labels = pa.table({"doc_id": range(200), "toxic": toxic})
        pq.write_table(labels, tmp_path / "labels.parquet")
        return sorted(toxicity_scores(spark, str(tmp_path)).collect())

    y_true = [int(n % 4 == 0) for n in range(200)]
    rows = [
        (n, generate_comment(n, "grobnik" * toxic)) for n, toxic in enumerate(y_true)
    ]
    pq.write_table(documents_to_arrow(rows), tmp_path / "documents.parquet")
    baseline = score_with_labels(y_true)
    assert [row.predicted for row in baseline] == y_true and any(
        row.held_out for row in baseline
    )
    flipped = score_with_labels(
        [toxic ^ row.held_out for toxic, row in zip(y_true, baseline)]
    )
    assert [row.score for row in flipped] == pytest.approx(
        [row.score for row in baseline]
    )


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    data_dir = samples.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    (_, fp_rate), (_, recall) = sorted(
        scored_df.groupBy("toxic").avg("predicted").collect()
    )
    assert recall > 0.85 and fp_rate < 0.02


def test_fit_peak_memory_is_bounded():
    size, rng = 200_000, np.random.default_rng(0)
    words = np.arange(size)
    bigrams = ClassCounts(
        words * WORD_IDS + rng.permutation(size), *rng.integers(1, 9, (2, size))
    )
    continuations, contexts = (
        ClassCounts(words, *rng.uniform(9, 99, (2, size))) for _ in range(2)
    )
    tracemalloc.start()
    try:
        ClassModels.fit(bigrams, continuations, contexts, np.full(2, 99.0 * size))
        assert tracemalloc.get_traced_memory()[1] < 200 * size
    finally:
        tracemalloc.stop()


def test_previous_models_are_released_before_next_fit(spark, monkeypatch):
    original_fit = ClassModels.fit
    model_refs = []
    live_counts = []

    def fit_spy(*counts):
        live_counts.append(sum(model_ref() is not None for model_ref in model_refs))
        model_refs.append(weakref.ref(models := original_fit(*counts)))
        return models

    monkeypatch.setattr(ClassModels, "fit", fit_spy)
    docs = documents(
        spark, [(n, generate_comment(n, "grobnik" * (n % 2))) for n in range(40)]
    )
    ToxicityModel.fit(
        docs, spark.createDataFrame([(n, n % 2) for n in range(40)], LABELS)
    )
    assert live_counts == [0, 0, 0]
