import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cytoweave.llm import word_vectors
from cytoweave.llm.documents import read_corpus_table
from cytoweave.llm.network import fit_network, fit_temperature
from cytoweave.llm.quality import train_quality_model
from cytoweave.llm.queries import (
    is_held_out,
    quality_scores,
    train_standard_quality_model,
)
from cytoweave.llm.word_vectors import learn_context_vectors
from cytoweave.llm.words import WHITESPACE_TABLE, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    count_rows_by,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").withColumns(
        {"text": F.lit(1), "label": F.lit(1)}
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = quality_scores(spark, data_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").toPandas()
    for label in (0, 1):
        assert (
            held_out.loc[held_out["quality"] == label, "predicted"] == label
        ).mean() >= 0.95

    flipped_labels = labels.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    retrained_scores = train_standard_quality_model(
        docs.repartition(3), flipped_labels
    ).score(docs)
    assert dict(retrained_scores.collect()) == pytest.approx(
        dict(scores.select("doc_id", "score").collect()), abs=1e-8
    )


def test_edge_case_scores_depend_only_on_full_text(spark):
    # The spam text is synthetic.
    rows = [
        (
            doc_id,
            make_random_text(60, doc_id) if doc_id % 2 else f"SPAM{doc_id}!!! " * 60,
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, make_random_text(60, 100) + " SPAM!!!" * 50_000),
        *make_edge_case_rows(),
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (5000, 0),
    ]
    docs = documents(spark, rows)
    model = train_quality_model(
        docs, make_labels_df(spark, label_rows), max_examples=50
    )

    scored_rows = model.score(docs).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[800] == scores[801] == scores[802] and scores[100] < 0.5 < scores[-5]
    filtered_df = model.filter(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.score >= 0.5 for row in scored_rows
    )


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert count_rows_by(
        train_quality_model(docs, make_labels_df(spark, [])).score(docs), "score"
    ) == {(0.5,): 2}
    empty_df = documents(spark, [])
    assert (
        train_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
        .filter(empty_df)
        .isEmpty()
    )


def test_words_with_same_context_get_same_vector(spark):
    vectors = learn_context_vectors(
        documents(spark, [(1, "a cat sat"), (2, "a dog sat"), (3, "alone")])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert len(nonzero_vectors) == 4 and len(np.unique(nonzero_vectors, axis=0)) == 2


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8000, 2))
    labels = (rng.random(8000) < 1 / (1 + np.exp(-4 * points.prod(axis=1)))).astype(
        float
    )
    probabilities = fit_network(points[:4000], labels[:4000]).probabilities(
        points[4000:]
    )
    assert np.mean((probabilities > 0.5) == labels[4000:]) > 0.75
    for bin_index in range(4):
        in_bin = np.floor(probabilities * 4) == bin_index
        assert labels[4000:][in_bin].mean() == pytest.approx(
            probabilities[in_bin].mean(), abs=0.06
        )
    assert fit_temperature(12 * points.prod(axis=1), labels) == pytest.approx(
        3, rel=0.1
    )


def test_scores_match_per_word_reference(spark):
    texts = [
        make_random_text(40, seed, 30 if seed % 2 else 3) for seed in range(20)
    ] + [make_random_text(5000, 20, 30), *EDGE_CASE_TEXTS]
    docs = documents(spark, list(enumerate(texts)))
    model = train_quality_model(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(20)])
    )

    vocabulary = sorted({word for text in texts for word in spaced_words(text)})
    words = split_words(pa.array(vocabulary), WHITESPACE_TABLE)
    basis = np.eye(word_vectors.N_DIMS)
    positive_dims, negative_dims = word_vectors._hash_to_index_dims(words.hashes())
    row_by_word = dict(zip(vocabulary, word_vectors._hash_to_row_index(words.hashes())))
    index_vectors = dict(zip(vocabulary, basis[positive_dims] - basis[negative_dims]))
    shape_vectors = dict(
        zip(
            vocabulary,
            word_vectors._build_shape_vectors()[
                word_vectors._word_shape_ids(words)
            ].astype(float),
        )
    )
    context_vectors = np.zeros_like(model.context_vectors, float)
    for text in texts:
        for left, right in pairwise(spaced_words(text)):
            context_vectors[row_by_word[left]] += index_vectors[right]
            context_vectors[row_by_word[right]] += index_vectors[left]
    context_vectors /= np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1
    )
    np.testing.assert_allclose(model.context_vectors, context_vectors, atol=1e-6)

    def pool_vectors(vectors):
        squared_diffs = [
            np.sum((current - previous) ** 2) for previous, current in pairwise(vectors)
        ] or [0]
        return [
            *np.mean(vectors, axis=0),
            *np.std(vectors, axis=0),
            np.var(vectors, axis=0).sum(),
            np.mean(squared_diffs),
        ]

    def compute_score(doc_words, network):
        features = np.zeros(word_vectors.N_FEATURES)
        if doc_words:
            features = pool_vectors(
                [context_vectors[row_by_word[word]] for word in doc_words]
            ) + pool_vectors([shape_vectors[word] for word in doc_words])
            features.append(len(doc_words) ** -0.5)
        hidden = np.maximum(
            (features - network.centre) / network.spread @ network.hidden_weights
            + network.hidden_bias,
            0,
        )
        return (
            1
            + np.tanh(
                (hidden @ network.output_weights + network.output_bias[0])
                / network.temperature
                / 2
            )
        ) / 2

    expected = {
        doc_id: compute_score(spaced_words(text), model.network)
        for doc_id, text in enumerate(texts)
    }
    assert dict(model.score(docs).collect()) == pytest.approx(expected, abs=1e-3)


def test_training_driver_memory_is_bounded_by_model_size(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "concat('word', id % 2, ' word', id) AS text"
    )
    labels = spark.range(8000).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert train_quality_model(docs, labels.limit(0)).score(docs).first().score == 0.5
    tracemalloc.start()
    model = train_quality_model(docs, labels)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 * model.context_vectors.nbytes
    assert model.filter(docs).agg(F.count("*"), F.min(F.col("doc_id") % 2)).first() == (
        4000,
        1,
    )
