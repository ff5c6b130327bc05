"""Test that retrying partially completed tasks, as after executor loss, neither drops nor duplicates data."""

from uuid import uuid4

import pytest
from pyspark import TaskContext

from cytoweave.llm import near_dedup, queries, sharding, substring_dedup, token_files
from tests.llm.corpora import count_rows_by

STEPS = [
    (queries.token_export, token_files, "_write_file"),
    (queries.near_copies, near_dedup, "link_tile"),
    (queries.repeated_passages, substring_dedup, "split_levels"),
    (queries.shuffled_shards, sharding, "draw_without_replacement"),
]


@pytest.mark.parametrize(
    "report, module, step", STEPS, ids=[step for *_, step in STEPS]
)
def test_task_retries_do_not_change_results(
    spark, tiny_dir, monkeypatch, tmp_path, report, module, step
):
    expected = count_rows_by(report(spark, tiny_dir))
    original_step = getattr(module, step)

    def run_and_fail_first_attempt(*args):
        result = original_step(*args)
        task_context = TaskContext.get()
        if task_context and task_context.attemptNumber() == 0:
            (tmp_path / uuid4().hex).touch()
            raise OSError("This failure is made up for the test.")
        return result

    monkeypatch.setattr(module, step, run_and_fail_first_attempt)
    assert count_rows_by(report(spark, tiny_dir)) == expected
    assert any(tmp_path.iterdir())
