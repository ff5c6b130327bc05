import pytest

from cytoweave.llm import screens
from tests.llm.corpora import count_rows_by


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(screens, "FILTER_WORDS", 1 << 10)
    filtered_df = screens.bloom_prefilter(spark.range(105_000), spark.range(5000), "id")
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.filter("id >= 5000").count() < 2000


@pytest.mark.parametrize(
    "how, n_listed", [("inner", 300), ("left_semi", 300), ("inner", 0)]
)
def test_selective_join_matches_regular_join(
    spark, monkeypatch, without_broadcasts, how, n_listed
):
    monkeypatch.setattr(screens, "FILTER_WORDS", 4)
    left_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id, 7)) AS key"
    )
    right_df = spark.range(n_listed).selectExpr(
        "nullif(id div 2, 5) AS key", "id AS value"
    )
    assert count_rows_by(
        screens.selective_join(left_df, right_df, "key", how)
    ) == count_rows_by(left_df.join(right_df, "key", how))
