"""Layouts must preserve local neighbourhoods and be deterministic."""

import numpy as np
from cytoweave.queries import neighborhoods
from tests import dense


def collect_positions(layout_df) -> np.ndarray:
    return (
        layout_df.toPandas().sort_values("cell_id")[["layout_1", "layout_2"]].to_numpy()
    )


def test_atlas_layout_meets_trustworthiness_threshold(spark, data_dir):
    _, vectors = dense.load_latent_vectors(data_dir, nonzero=True)
    score = dense.trustworthiness(
        vectors, collect_positions(neighborhoods.neighbor_layout(spark, data_dir))
    )
    assert score >= max(0.95, dense.trustworthiness(vectors, vectors[:, :2]))
