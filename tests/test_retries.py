"""Tasks that die and are run again, as on a lost executor, must neither lose nor double anything."""

from uuid import uuid4

import pytest
from pyspark import TaskContext

from cytoweave import arrow
from cytoweave.queries import neighborhoods, residuals
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "report",
    [residuals.spot_residual_pca, neighborhoods.modularity_clusters],
    ids=lambda report: report.__name__,
)
def test_results_are_the_same_when_every_kernel_dies_once(
    spark, awkward_dir, monkeypatch, tmp_path, report
):
    expected = report(spark, awkward_dir).toArrow()

    def die_once(output, schema, convert=arrow.to_batch):
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / uuid4().hex).touch()
            raise OSError("This failure is made up for the test.")
        return convert(output, schema)

    monkeypatch.setattr(arrow, "to_batch", die_once)
    assert_same_rows(report(spark, awkward_dir), expected)
    assert any(tmp_path.iterdir())
