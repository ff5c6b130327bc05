"""Tests that each block gets its own messages back, with values summed by key across its unit's blocks."""

import numpy as np

from cytoweave.pooling import run_supersteps
from tests.traffic import shuffled


def test_messages_are_summed_exactly_and_shuffled_in_batches(spark):
    def emit_messages(block, _):
        keys = np.append(
            np.arange(block.block[0], 3000) * 1024, [-(2**63), 2**63 - 1, 0]
        )
        topics = np.append(0 * keys[1:], 1)
        ones = np.ones(len(keys), int)
        yield {
            "topic": topics,
            "key": keys,
            "n": (2**55 + 1) * ones,
            "half": ones / 2,
            "own": block.block[0] * ones,
        }

    def resend_sums(_, messages):
        yield {
            **vars(messages),
            "n": messages.n * (messages.own == 0),
            "half": messages.half * (messages.own == 0),
        }

    blocks_df = spark.range(8).selectExpr("id div 7 AS unit", "id % 7 AS block")
    with shuffled(spark) as shuffle_metrics:
        messages = run_supersteps(
            blocks_df,
            None,
            [emit_messages, resend_sums],
            "n bigint, half double, own bigint",
            ["n", "half"],
        ).toPandas()
    n_blocks = messages.groupby(["unit", "topic", "key"])["block"].transform("size")
    assert (
        len(messages) == 8 * 3003 - 21 and (messages["own"] == messages["block"]).all()
    )
    assert (messages["n"] == (2**55 + 1) * n_blocks).all() and (
        messages["half"] == n_blocks / 2
    ).all()
    assert 0 < shuffle_metrics.n_rows < len(messages) / 50
