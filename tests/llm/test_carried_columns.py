from cytoweave.llm.exact_dedup import find_exact_duplicates
from cytoweave.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import documents


def test_exact_dedup_output_columns_override_passthrough_columns(spark):
    result = find_exact_duplicates(
        documents(spark, [(1, "a", "s"), (2, "a", "t")]),
        "doc_id",
        "KEPT",
        "`a.b`",
        "source",
    )
    assert result.columns == [
        "doc_id",
        "a.b",
        "source",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert sorted(result.collect()) == [
        (1, "extra", "s", 1, 2, True),
        (2, "extra", "t", 1, 2, False),
    ]


def test_remove_repeated_spans_passes_through_all_columns(spark):
    result = remove_repeated_spans(
        documents(spark, [(1, "a b", "s"), (2, "a b c", "t")]), "*", window=2
    )
    assert len(set(result.columns)) == len(result.columns)
    rows = result.select("source", "kept", "spans", "text").collect()
    assert sorted(rows) == [("s", "extra", [], "a b"), ("t", "extra", [(0, 2)], "c")]
