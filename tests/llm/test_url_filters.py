import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cytoweave.llm.queries import URL_RULES
from cytoweave.llm.url_filters import (
    filter_allowed_pages,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.corpora import ascii_lower, count_rows_by

# All URLs are synthetic.
HOSTS = (
    "net",
    "Example.NET",
    "a.b.example.net",
    "xexample.net",
    "example.com",
    "x.org",
    "x.org:80",
    "",
    "net.",
)
PATHS = (
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/en/a/b?/de/",
    "/de/x#/fr/",
    "?/fr/",
    "/fr/\n",
    "//en/",
    "/en/private.html",
)
LONG_URL = "h://" + "a." * 20_000 + "net" + "/en" * 20_000
EDGE_CASE_URLS = (
    None,
    "",
    "example.net/en/",
    "://",
    "h://.net/",
    "a://x.net/b://y.org/fr/",
    LONG_URL,
)
URLS = [
    f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)
] + list(EDGE_CASE_URLS)
PAGES = [*enumerate(URLS), (1, URLS[1]), (1, URLS[3]), (None, URLS[1])]
EXTRA_RULES = (
    ("block", "example.net", "/en/priv"),
    ("block", "x.org", ""),
    ("allow", "x.org", ""),
    ("allow", "net", "/e"),
)


def brute_force_url_filter(url, rules, default):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def pages(spark):
    extra_columns = {
        name: F.lit("extra")
        for name in ("host", "path", "rule", "verdict", "page", "row")
    }
    return spark.createDataFrame(PAGES, "page_id bigint, url string").withColumns(
        extra_columns
    )


@pytest.mark.parametrize(
    "rules, default",
    [(URL_RULES, "allow"), (URL_RULES + EXTRA_RULES, "block"), ((), "allow")],
)
def test_verdicts_match_brute_force(spark, pages, rules, default):
    expected = [
        (page_id, *brute_force_url_filter(url, rules, default))
        for page_id, url in PAGES
    ]
    assert count_rows_by(
        apply_url_rules(pages, create_rules_df(spark, rules), default)
    ) == Counter(expected)
    allowed_df = filter_allowed_pages(pages, create_rules_df(spark, rules), default)
    assert allowed_df.columns == pages.columns
    assert count_rows_by(allowed_df, "page_id") == Counter(
        (row[0],) for row in expected if row[-1] == "allow"
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_df = spark.range(200_000).select(F.concat(F.lit("h"), "id").alias("host"))
    hosts_by_prefix_df = hosts_df.groupBy(F.substring(F.sha2("host", 256), 1, 8)).agg(
        F.collect_list("host").alias("hosts")
    )
    blocked_host, colliding_host = (
        hosts_by_prefix_df.filter(F.size("hosts") == 2).first().hosts
    )
    pages = spark.createDataFrame(
        [(1, f"http://{blocked_host}/"), (2, f"http://{colliding_host}/")],
        "page_id int, url string",
    )
    verdicts_df = apply_url_rules(
        pages, create_rules_df(spark, [("block", blocked_host, "")])
    )
    assert set(count_rows_by(verdicts_df, "page_id", "verdict")) == {
        (1, "block"),
        (2, "allow"),
    }


def test_ignores_invalid_rules_and_handles_empty_input(spark, pages):
    rules = [
        ("block", None, "/"),
        (None, "net", "/"),
        ("maybe", "net", "/"),
        ("block", "example.com", None),
    ]
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    assert set(count_rows_by(apply_url_rules(pages, rules_df), "rule")) == {
        (None,),
        ("example.com",),
    }
    assert apply_url_rules(pages.limit(0), rules_df).isEmpty()
