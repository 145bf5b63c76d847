import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterworks.errors import MeterworksError
from meterworks.llm import bloom_cascade
from meterworks.llm.bloom_cascade import BloomCascade
from meterworks.llm.url_filter import (
    STANDARD_RULES,
    URL_VERDICTS_SQL,
    judge_page_urls,
    apply_url_rules,
)
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql, run_sql_on
from tests.llm.corpora import frame, pages, get_executed_plan

# Synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/a#b",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:8080/en/",
    "http://net/",
    "http://.net//",
    "http://İ.org/fr/é\nx?u=http://example.com/de/",
    "a?b://example.com/de/",
    "http://" + "a." * 5_000 + "example.com/de/" + "b/" * 50_000,
]


def create_rules_df(spark, rules):
    return frame(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string())


def keys(spark, *range_args):
    return spark.range(*range_args).select(F.col("id").cast("string").alias("key"))


def test_stored_pages_match_reference_sql_without_join_shuffle_or_udf(
    spark, medium_data
):
    verdicts_df = judge_page_urls(spark, medium_data)
    assert_same_rows(verdicts_df.toArrow(), run_sql(medium_data, URL_VERDICTS_SQL))
    assert not [
        node
        for node in ("Join", "Exchange", "Python", "Arrow")
        if node in get_executed_plan(verdicts_df)
    ]


def test_handles_edge_case_urls_duplicates_and_empty_inputs(spark):
    pages_df = pages(
        spark,
        [(page_id or None, url) for page_id, url in enumerate(EDGE_CASE_URLS)] * 2,
    )
    rules_df = create_rules_df(spark, STANDARD_RULES)
    assert_same_rows(
        apply_url_rules(pages_df, rules_df).toArrow(),
        run_sql_on(URL_VERDICTS_SQL, pages=pages_df),
    )
    assert apply_url_rules(pages(spark, []), rules_df).count() == 0
    assert set(
        collect_sorted_rows(
            apply_url_rules(pages_df, create_rules_df(spark, []), "block"),
            "rule",
            "verdict",
        )
    ) == {(None, "block")}


def test_handles_ties_and_incomplete_rules(spark):
    rules = [
        ("a.b", "/x/y", "allow"),
        ("c.a.b", "/x", "block"),
        ("D.e", None, "allow"),
        ("d.e", "", None),
        (None, "/", "block"),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "x://c.a.b/x/y"), (2, "x://d.e"), (3, "x:///")]),
        create_rules_df(spark, rules),
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (1, "c.a.b/x", "block"),
        (2, "d.e", "block"),
        (3, None, "allow"),
    ]


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(num_labels, path_length):
        return ".".join(
            f"h{rng.randrange(9)}" for _ in range(num_labels)
        ), "/" + "".join(rng.choices("ab/", k=path_length))

    rules = {
        random_host_and_path(rng.randint(2, 4), rng.randint(0, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(1_000)
    }
    urls = [
        random_host_and_path(rng.randint(1, 5), rng.randint(0, 5)) for _ in range(1_500)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    rules_df = create_rules_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    verdicts_df = apply_url_rules(
        pages(
            spark,
            [(page_id, "http://" + "".join(url)) for page_id, url in enumerate(urls)],
        ),
        rules_df,
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == expected


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = keys(spark, 60_000)
    cascade = BloomCascade.build(keys(spark, 0, 90_000, 7), universe_df)
    assert len(cascade.filters) > 3
    assert sorted(
        int(key) for key, in universe_df.where(cascade.contains(F.col("key"))).collect()
    ) == list(range(0, 60_000, 7))


def test_rejects_oversized_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_FILTER_BYTES", 64)
    with pytest.raises(MeterworksError):
        BloomCascade.build(keys(spark, 1_000), keys(spark, 10))
