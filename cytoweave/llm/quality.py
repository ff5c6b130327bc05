"""A quality classifier: pooled random-indexing word vectors, scored by a calibrated two-layer network."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.arrow import Columns, KernelOutput, TaskPlacement, map_groups
from cytoweave.functions.columns import long_zero
from cytoweave.llm.documents import (
    doc_id,
    select_keyed_texts,
    text_or_empty,
    drop_rows_by_key,
)
from cytoweave.llm.network import MlpClassifier, fit_network
from cytoweave.llm.word_vectors import N_FEATURES, learn_context_vectors, pool_documents
from cytoweave.llm.words import map_texts


@dataclass(frozen=True)
class QualityModel:
    """Context vectors (4 MB regardless of corpus size) and the classifier trained on them."""

    context_vectors: np.ndarray
    network: MlpClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on its full text.

        Null texts, empty texts and texts without words all get the same score. Duplicate rows and null ids are
        preserved. Empty input gives an empty result, and extra columns are ignored regardless of their names.
        """
        return self._keyed_scores(docs).select("row_key.doc_id", "score")

    def filter(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score at least `min_score`, preserving all columns."""
        return drop_rows_by_key(
            docs, self._keyed_scores(docs).filter(F.col("score") < min_score)
        )

    def _keyed_scores(self, docs: DataFrame) -> DataFrame:
        vectors_bc = docs.sparkSession.sparkContext.broadcast(self.context_vectors)
        network = self.network

        def score_batch(batch):
            # Round so that identical texts tie: a matrix product's low bits depend on the row's position in the batch.
            return {
                "score": network.probabilities(
                    pool_documents(batch["text"], vectors_bc.value)
                ).round(9)
            }

        return map_texts(select_keyed_texts(docs), score_batch, "score double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all `docs` and train the classifier on those labelled 0 or 1 in `labels[label]`.

    The network is fitted in a single task on a deterministic random sample of at most `max_examples` labelled
    documents. Other label values, null ids and labels with no matching document are ignored. An id with conflicting
    labels counts as 0, and an id with several texts uses one of them. If either class is missing, all scores are equal.
    """
    context_vectors = learn_context_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(context_vectors)
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    doc_labels = labels.select(
        doc_id().alias("doc_id"), F.col(label).try_cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)

    def extract_features(batch):
        return {"features": pool_documents(batch["text"], vectors_bc.value)}

    features = map_texts(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        extract_features,
        "features array<float>",
    )
    examples = features.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    return QualityModel(context_vectors, _fit_network_on_executor(examples, seed))


def _fit_network_on_executor(examples: DataFrame, seed: int) -> MlpClassifier:
    """Fit on an executor and collect only the weights, since the driver would not release the sample's memory."""
    sample = examples.withColumn("sample", long_zero())
    schema = "name string, shape array<int>, weights binary"
    params = map_groups(
        sample,
        ["sample"],
        partial(_fit_network_kernel, seed=seed),
        schema,
        TaskPlacement(1, F.col("sample")),
    ).collect()
    if not params:
        return fit_network(np.zeros((0, N_FEATURES), np.float32), np.zeros(0), seed)
    return MlpClassifier(
        **{
            param.name: np.frombuffer(param.weights).reshape(param.shape)[()]
            for param in params
        }
    )


def _fit_network_kernel(examples: Columns, seed: int) -> KernelOutput:
    order = np.argsort(examples.doc_id)
    for name, weights in vars(
        fit_network(examples.features[order], examples.label[order], seed)
    ).items():
        yield {"name": name, "shape": [list(np.shape(weights))], "weights": [weights]}
