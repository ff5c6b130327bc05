"""Test the reports and the pipeline on the sample corpus."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cytoweave.llm import queries
from cytoweave.llm.__main__ import main
from cytoweave.llm.documents import read_corpus_table
from cytoweave.llm.queries_sql import EXACT_DUPLICATES_SQL, URL_VERDICTS_SQL
from cytoweave.llm.token_files import read_token_files
from cytoweave.runtime import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    count_rows_by,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.llm.test_token_files import encoders


def read_column_pairs(data_dir, name):
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{name}.parquet").columns[:2]
            )
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(data_dir):
    return read_column_pairs(data_dir, "documents")


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.exact_copies, EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, URL_VERDICTS_SQL),
    ],
    ids=["copies", "urls"],
)
def test_report_matches_reference_sql(spark, data_dir, report, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(report(spark, data_dir), pa.table(connection.sql(sql)))


def test_source_mix(spark, data_dir, rows):
    mix = queries.source_mix(spark, data_dir).toPandas()
    source_totals = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert dict(zip(mix["doc_id"], mix["size"])) == {
        doc_id: len(spaced_words(text)) for doc_id, text in rows
    }
    assert source_totals["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert source_totals.eval(
        "size == source_size and abs(taken - target) <= 0.5"
    ).all()
    assert mix.eval("taken <= 2 * size").all()


def test_near_duplicates(spark, data_dir, rows):
    assert count_rows_by(
        queries.near_copies(spark, data_dir)
    ) == brute_force_near_dedup(rows, queries.NEAR_DUPLICATE_SETTINGS)


def test_repeated_passages(spark, data_dir, rows):
    deduplicated = brute_force_substring_dedup(rows, 50)
    expected = [
        (doc_id, n_words, n_removed, sha256(" ".join(remaining_words)))
        for doc_id, n_words, _, n_removed, remaining_words in deduplicated
    ]
    assert count_rows_by(queries.repeated_passages(spark, data_dir)) == Counter(
        expected
    )


def test_benchmark_contamination(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, _, item_ids in brute_force_contamination(
            rows, read_column_pairs(data_dir, "benchmark"), 10
        )
    ]
    assert count_rows_by(queries.benchmark_leaks(spark, data_dir)) == Counter(expected)


def test_token_export(spark, data_dir, rows):
    reference_tokenizer = encoders(queries.TOKENIZER)[1]
    offset = 0
    expected = Counter()
    for doc_id, text in sorted(rows):
        token_ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes())] += 1
        offset += len(token_ids)
    assert count_rows_by(queries.token_export(spark, data_dir)) == expected


def test_license_findings(spark, data_dir, rows):
    license_phrases = {
        "cc-by": "CC BY",
        "gpl": "General Public License",
        "reserved": "All rights reserved",
    }
    text_by_id = dict(rows)
    for finding in queries.license_findings(spark, data_dir).collect():
        text = text_by_id[finding.doc_id]
        assert finding.n_base == sum(map(text.count, license_phrases.values()))
        assert finding.base_labels == ",".join(
            label for label, phrase in license_phrases.items() if phrase in text
        )
        assert set(finding.base_labels.split(",")) - {""} <= set(
            finding.labels.split(",")
        )
        assert "mit" in finding.labels or "Released under the MIT License" not in text
        assert (finding.first_word is None) == (finding.n_base == 0) and (
            finding.score > 0
        ) == bool(finding.labels)


def test_shuffled_shards_cli(spark, data_dir, rows, tmp_path):
    main(["shuffled-shards", data_dir, str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert count_rows_by(
        report_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(expected)
    assert set(count_rows_by(report_df, "shard", "slot")) == {
        (i % 8, i // 8) for i in range(len(rows))
    }


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus: clean (0-59), spam (100-129), near-duplicate (200), contaminated (201) and edge-case rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = make_random_text(20, 7000)
    rows = [
        (doc_id, make_random_text(200, doc_id), "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    rows += [(doc_id, f"JUNK{doc_id}!!! " * 80, "a") for doc_id in range(100, 130)]
    rows += [
        (200, replace_random_words(make_random_text(200, 0), 1, 0), "a"),
        (201, f"{make_random_text(180, 201)} {benchmark_text}", "a"),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(60), *range(100, 130))]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_takes_effect_and_cli_writes_output(spark, planted_dir, tmp_path):
    docs, id_counts_by_stage = read_corpus_table(spark, planted_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = materialize(stage(spark, docs, planted_dir)), docs.dtypes
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
        assert docs.dtypes == input_dtypes

    def get_retained_ids(name):
        return {doc_id for doc_id in id_counts_by_stage[name] if doc_id in range(300)}

    assert get_retained_ids("quality") == {*range(60), 200, 201}
    assert get_retained_ids("near_duplicates") == {*range(60), 201}
    assert get_retained_ids("decontamination") == set(range(60))
    assert (
        set(id_counts_by_stage["mixing"]) <= set(id_counts_by_stage["decontamination"])
        and id_counts_by_stage["mixing"][0] == 2
    )

    corpus_pipeline.main([planted_dir, str(tmp_path)])
    for output_df in (
        spark.read.parquet(f"{tmp_path}/index"),
        read_token_files(spark, f"{tmp_path}/tokens"),
    ):
        assert (
            Counter(row.doc_id for row in output_df.select("doc_id").collect())
            == id_counts_by_stage["mixing"]
        )


def test_pipeline_cleans_up_intermediate_results(
    spark, planted_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr("cytoweave.runtime.shared_folder", lambda _: str(tmp_path))
    passthrough_stage = ("tokens", lambda spark, docs, data_dir: docs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], passthrough_stage]
    )
    mixed_df = corpus_pipeline.run(spark, planted_dir)
    assert (
        len(list(tmp_path.iterdir())) == 1
        and count_rows_by(mixed_df, "doc_id")[0,] == 2
    )


def test_every_stage_handles_empty_input(spark, planted_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), planted_dir).isEmpty()
