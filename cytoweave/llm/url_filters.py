"""Allow or block URLs by host and path rules, using only built-in DataFrame operations.

Each URL is expanded into the few lookup keys (host suffix plus folder) under which a matching rule could be indexed.
The keys are prefiltered by a semi-join on their four-byte hash prefixes. The rules' prefixes are broadcast, as a Bloom
filter for very large rule sets. Only the remaining candidates are joined to the rules on the full digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoweave.llm.documents import ascii_lower
from cytoweave.llm.screens import selective_join
from cytoweave.runtime import attach, materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path) tuples."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rules_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each of `pages` (``page_id``, ``url``).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to
    ``?`` or ``#``. A row of `rules` (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host and then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is `default`.

    A null or empty URL, or one without ``://``, has an empty host and path. Long URLs are expanded only to the depth of
    the deepest rule. Duplicate rows and rows with null ids are preserved. A rule without a host or a valid verdict is
    ignored, and a rule without a path matches all paths. Either DataFrame may be empty.
    """
    parsed = pages.select(_parse_page_url())
    with_rules = parsed.join(_select_best_rules(parsed, rules), "page", "left")
    return with_rules.select(
        "page.*", "rule", _verdict_or_default(default).alias("verdict")
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows of `pages` that `apply_url_rules` allows, keeping all columns."""
    parsed = pages.select(_parse_page_url(), F.struct("*").alias("row"))
    non_default_pages = (
        _select_best_rules(parsed.select("page"), rules)
        .filter(_verdict_or_default(default) != default)
        .select("page")
    )
    return attach(
        parsed,
        non_default_pages,
        ["page"],
        "left_anti" if default == "allow" else "left_semi",
    ).select("row.*")


def _verdict_or_default(default: str) -> Column:
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    return F.coalesce("verdict", F.lit(default))


def _parse_page_url() -> Column:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return F.struct(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    ).alias("page")


def _path_depth(path: Column) -> Column:
    return F.regexp_count(path, F.lit("/"))


def _folder(path: Column, depth: Column) -> Column:
    """Return the path prefix up to and including the `depth`-th slash."""
    return F.when(
        depth > 0,
        F.concat(
            F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")
        ),
    )


def _url_digest(host: Column, folder: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("", host, folder), 256))


def _select_best_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each distinct ``page`` that matches a rule."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter((host != "") & F.col("verdict").isin(*VERDICTS))
    digest = _url_digest(host, _folder(path, _path_depth(path))).alias("digest")
    indexed_rules = materialize(
        valid_rules.select(
            digest, host.alias("host"), path.alias("path"), "verdict"
        ).distinct()
    )
    max_labels, max_depth = indexed_rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(_path_depth(F.col("path")))
    ).first()

    prefix = F.substring("digest", 1, 4).alias("prefix")
    lookup_keys = _explode_url_digests(pages, max_labels or 1, max_depth or 0).select(
        "*", prefix
    )
    candidates = selective_join(
        lookup_keys, indexed_rules.select(prefix).distinct(), "prefix", "left_semi"
    )
    matches = attach(candidates, indexed_rules, ["digest"]).filter(
        F.col("page.path").startswith(F.col("path"))
    )

    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"), F.length("host"), "verdict", rule.alias("rule")
    )
    return (
        matches.groupBy("page")
        .agg(F.max(precedence).alias("best"))
        .select("page", "best.rule", "best.verdict")
    )


def _explode_url_digests(
    pages: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Explode each page into one ``digest`` per combination of host suffix and folder."""
    host = F.col("page.host")
    path = F.col("page.path")
    n_labels = F.sequence(
        F.lit(1), F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(max_labels))
    )
    n_folders = F.sequence(F.lit(0), F.least(_path_depth(path), F.lit(max_depth)))
    exploded = pages.withColumn("n_labels", F.explode(n_labels)).withColumn(
        "n_folders", F.explode(n_folders)
    )
    suffix = F.expr("substring_index(page.host, '.', -n_labels)")
    return exploded.select(
        "page", _url_digest(suffix, _folder(path, F.col("n_folders"))).alias("digest")
    )
