"""URL allowlists and blocklists applied during the scan, without joins, page shuffles or Python UDFs.

A rule matches a URL if and only if it equals one of the URL's lookup keys, each a host suffix followed by a
path prefix. A Bloom cascade built with the keys of all pages as its universe identifies which keys are rules,
with no false positives. A second cascade, built over the rules only, separates allow rules from block rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.bloom_cascade import BloomCascade
from meterworks.llm.frames import (
    lower_ascii,
    materialize_and_release_shuffles,
    text_or_empty,
)
from meterworks.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Default rules as (host, path, verdict).
STANDARD_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Apply ``(host, path, verdict)`` rules and return ``(page_id, host, path, rule, verdict)`` for each page.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule
    takes precedence, with ties broken by the longer host. Unmatched URLs get ``default_verdict``.

    A null URL, or one without ``://``, has an empty host and path. Rules without a host are ignored, and rules
    without a path match every path. A rule blocks unless all of its entries are ``allow``. URLs may have any
    length and ids may be null. Duplicate rows are preserved, extra columns are ignored, and empty input
    returns no rows. ``pages_df`` must not change until the result has been read.
    """
    url = text_or_empty("url")
    parsed_df = pages_df.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    rule_keys_df = materialize_and_release_shuffles(_normalise_rules(rules_df)).frame
    # Only generate keys for the host label counts and path lengths that occur in the rules.
    depths, lengths = rule_keys_df.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()
    keys = _keys(sorted(depths), sorted(lengths))

    rule_filter = BloomCascade.build(
        rule_keys_df, parsed_df.select(F.explode(keys).alias("key"))
    )
    allow_filter = BloomCascade.build(rule_keys_df.where("allows"), rule_keys_df)

    def pick_longer(acc: Column, key: Column) -> Column:
        return F.when(F.length(acc) > F.length(key), acc).otherwise(key)

    rule = F.aggregate(
        F.filter(keys, lambda key: rule_filter.contains(key)),
        F.lit(None).cast("string"),
        pick_longer,
    )
    verdict = (
        F.when(F.col("rule").isNull(), default_verdict)
        .when(allow_filter.contains(F.col("rule")), ALLOW)
        .otherwise(BLOCK)
    )
    return parsed_df.withColumn("rule", rule).withColumn("verdict", verdict)


def _normalise_rules(rules_df: DataFrame) -> DataFrame:
    host = lower_ascii(text_or_empty("host"))
    path = F.regexp_replace(text_or_empty("path"), "^(?=[^/])", "/")
    size_cols = [
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
    ]
    return (
        rules_df.where(host != "")
        .groupBy(F.concat(host, path).alias("key"), *size_cols)
        .agg(F.bool_and(F.col("verdict").eqNullSafe(ALLOW)).alias("allows"))
    )


def _keys(depths: list[int], lengths: list[int]) -> Column:
    """Combine every ``host`` suffix (``depths`` labels) with every ``path`` prefix (``lengths`` characters)."""

    def build_keys_for_depth(depth: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -depth)
        return F.transform(
            F.lit(lengths).cast("array<int>"),
            lambda length: F.concat(suffix, F.left("path", length)),
        )

    return F.flatten(
        F.transform(F.lit(depths).cast("array<int>"), build_keys_for_depth)
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard rules and return each page's verdict and matching rule."""
    rule_rows = F.inline(
        F.array(*(F.struct(*map(F.lit, rule)) for rule in STANDARD_RULES))
    )
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(rule_rows)
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
