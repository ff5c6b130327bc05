"""Convert raw documents to token files. Run ``python corpus_pipeline.py INPUT OUTPUT``, or use ``spark-submit``.

``INPUT`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the output of the
previous one, and all but the last preserve the input schema, including extra columns. Every stage treats null text as
empty, processes text of any length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cytoweave.llm import queries
from cytoweave.llm.decontamination import drop_contaminated
from cytoweave.llm.documents import read_corpus_table
from cytoweave.llm.mixing import interleave_documents
from cytoweave.llm.near_dedup import drop_near_duplicates
from cytoweave.runtime import materialize
from cytoweave.scratch import ScratchGroup
from cytoweave.session import get_job_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by a quality classifier trained on these documents and ``labels``.

    Predictions depend only on the text, so duplicate rows get the same result and ids may be null. If there are no
    labels, all rows are kept.
    """
    model = queries.train_standard_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return model.filter(docs, queries.MIN_QUALITY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id (nulls last) in each near-duplicate cluster.

    Documents are linked if they share 80% of their five-word shingles. Duplicate rows are reduced to one. Texts with
    no words never match another document.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a ``benchmark`` item, or an entire shorter item. Ids may be null."""
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        queries.CONTAMINATION_WINDOW_WORDS,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents according to the standard mixture, emitting each row zero, one or two times.

    A null source is treated as a separate source. Rows with null or duplicate ids are sampled like any other row.
    """
    return queries.plan_standard_mixture(docs).documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token files in mixing schedule order and return an index of their locations.

    A duplicate row is repeated only after all other rows from its source are written. Ids and sources may be null.
    """
    return queries.write_and_verify_tokens(
        interleave_documents(docs), folder, order="place"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing the output as Parquet between stages.

    Returns the last stage's report. Token files are written to `token_folder`, which defaults to a new directory in
    the shared folder. Once a stage's output is materialized, its intermediate data and the previous stage's output
    are released.
    """
    *filter_stages, (_, export_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = ScratchGroup(spark)
    for _, stage in filter_stages:
        with previous_scratch.collecting():
            stage_df = stage(spark, docs, sf_dir)
        with ScratchGroup(spark).collecting() as current_scratch:
            docs = materialize(stage_df)
        previous_scratch.release()
        previous_scratch = current_scratch
    return (
        export_stage(spark, docs, sf_dir, token_folder)
        if token_folder
        else export_stage(spark, docs, sf_dir)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "input",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="a new folder for the token files and the index of their documents",
    )
    args = parser.parse_args(argv)
    index_df = run(
        get_job_session("corpus-pipeline"), args.input, f"{args.output}/tokens"
    )
    index_df.write.parquet(f"{args.output}/index")


if __name__ == "__main__":
    main()
