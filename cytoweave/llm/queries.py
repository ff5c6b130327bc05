"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``, and their shared settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.llm.collocations import collocations
from cytoweave.llm.decontamination import compute_contamination
from cytoweave.llm.documents import read_corpus_table, whitespace_words, text_or_empty
from cytoweave.llm.exact_dedup import find_exact_duplicates
from cytoweave.llm.license_notices import Notice
from cytoweave.llm.licenses import scan_licenses
from cytoweave.llm.minhash import MinHashSettings
from cytoweave.llm.mixing import Mixture, plan_mixture
from cytoweave.llm.near_dedup import near_duplicates
from cytoweave.llm.quality import QualityModel, train_quality_model
from cytoweave.llm.sharding import shuffle_into_shards
from cytoweave.llm.substring_dedup import remove_repeated_spans
from cytoweave.llm.token_alignment import align_tokenizers
from cytoweave.llm.token_files import (
    TokenLayout,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from cytoweave.llm.url_filters import apply_url_rules, create_rules_df
from cytoweave.llm.vector_search import find_nearest_vectors
from cytoweave.runtime import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
N_LABEL_FOLDS = 5
MIN_QUALITY = 0.3
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
TOKEN_LAYOUT = TokenLayout(end_id=2)
NEAR_DUPLICATE_SETTINGS = MinHashSettings(shingle_words=3, threshold=0.85)
LICENSE_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
CONTAMINATION_WINDOW_WORDS = 10
REPEAT_WINDOW_WORDS = 50
N_SHARDS = 8
QUERY_ID_MODULUS = 20
N_NEAREST = 20
N_PHRASES = 2000
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plan_standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with a budget of `MIX_SHARE` times the corpus word count.

    `SOURCE_WEIGHTS` are assigned round-robin to the sources in code point order.
    """
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("source_no") % len(SOURCE_WEIGHTS)]
    return plan_mixture(docs, weight, MIX_SHARE, MAX_EPOCHS)


def is_held_out() -> Column:
    """Return whether a document's label is held out from training to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % N_LABEL_FOLDS == 0


def train_standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding held-out labels."""
    return train_quality_model(docs, labels.filter(~is_held_out()))


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, order: str = "doc_id"
) -> DataFrame:
    """Write token files, by default to shared scratch, and read back each document's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, tokenizer_path(TOKENIZER), TOKEN_LAYOUT, order=order
    )
    tokens = read_token_files(docs.sparkSession, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture takes from each document, with its source's size and target."""
    return plan_standard_mixture(_read_documents(spark, data_dir)).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether its true label was held out."""
    docs = _read_documents(spark, data_dir)
    scores = train_standard_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's location and the CRC-32 of its token ids."""
    return write_and_verify_tokens(_read_documents(spark, data_dir), output_dir)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text SHA-256. The largest id in each group is kept."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    groups = find_exact_duplicates(
        _read_documents(spark, data_dir), digest, keep="largest"
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents that share 85% of their three-word shingles. Keep the smallest id."""
    return near_duplicates(_read_documents(spark, data_dir), NEAR_DUPLICATE_SETTINGS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `LICENSE_PHRASES` positions and its labels, both without and with template matches.

    Overruled matches are excluded. ``score`` is 1 if a phrase is found, otherwise the highest containment of any
    template match, or 0 if there is none.
    """
    findings = scan_licenses(_read_documents(spark, data_dir), LICENSE_PHRASES)
    findings = findings.withColumn(
        "matches", F.filter("matches", lambda match: ~match["overruled"])
    )
    confidence = F.when(F.size("places") > 0, 1.0).otherwise(
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    )
    return findings.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _listed(F.col("places.label")).alias("base_labels"),
        _listed(F.concat("places.label", "matches.label")).alias("labels"),
        confidence.alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    contamination = compute_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        CONTAMINATION_WINDOW_WORDS,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_listed(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents' 50-word windows, and hash the rest."""
    deduplicated = remove_repeated_spans(
        _read_documents(spark, data_dir), window=REPEAT_WINDOW_WORDS
    )
    digest = F.sha2(F.concat_ws(" ", whitespace_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into eight row-balanced shards and return each one's position, size and CRC-32."""
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    checksum = F.crc32(text_or_empty())
    shuffled = shuffle_into_shards(
        _read_documents(spark, data_dir),
        N_SHARDS,
        "doc_id",
        size,
        checksum.alias("text_crc32"),
    )
    return shuffled.selectExpr(
        "row.*", "'rows' AS law", "shard", "slot", "CAST(NULL AS int) AS grown_shard"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        N_NEAREST,
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts at its weakest split, and ``n`` is the
    language's total word count.
    """
    phrases = collocations(_read_documents(spark, data_dir)).filter(
        F.col("rank") <= N_PHRASES
    )
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "n_words AS n"
    return phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the `ALIGNED_TOKENIZERS` on each document, report how typical its links are, and hash its token groups."""
    aligned = align_tokenizers(
        _read_documents(spark, data_dir), *map(tokenizer_path, ALIGNED_TOKENIZERS)
    ).documents()
    return aligned.withColumn(
        "groups_sha256", F.expr("if(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _listed(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")
