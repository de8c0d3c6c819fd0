"""Check sweep-based URL rule matching against a brute-force reference on synthetic URLs."""

import random
import re

from pyspark.sql import functions as F

from snapgrid.llm.url_rules import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tests.compare import assert_same_rows
from tests.llm.corpus import lower_ascii, table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://a",
    "x://A.B?/x",
    "x://a#/",
    "x://a.b:80/x",
    "x://.a/",
]


def brute_force_rule_match(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in (
            (lower_ascii(h), p or "", v) for h, p, v in rules if h and v
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, ALLOW))[2:]


def test_longest_matching_rule_takes_precedence(spark, at_scale):
    rng = random.Random(0)

    def random_host(max_labels):
        labels = ["a", "B", "ab", "a-b", "é", "😀"]
        return ".".join(rng.choices(labels, k=rng.randint(1, max_labels)))

    def random_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/X", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (random_host(3), random_path(2), rng.choice([ALLOW, BLOCK])) for _ in range(150)
    ]
    rules += [
        *rules[:5],
        (None, "/", BLOCK),
        ("", "", BLOCK),
        ("a", None, BLOCK),
        ("b", "/", None),
    ]
    urls = [
        f"https://{random_host(4)}{random_path(3)}?next=http://a/" for _ in range(2000)
    ]
    urls += [*EDGE_CASE_URLS, "x://a/" + "x" * 200_000]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    actual_df = apply_url_rules(table(spark, rows, PAGES), table(spark, rules, RULES))
    assert_same_rows(
        actual_df,
        [(page_id, *brute_force_rule_match(url, rules)) for page_id, url in rows],
    )


def test_skewed_url_is_split_across_partitions_with_its_rules(spark, at_scale):
    pages = spark.range(6000).selectExpr(
        "id AS page_id", "'http://www.big.example/a/' AS url"
    )
    rules = build_rule_table(
        spark, [(ALLOW, "example/"), (BLOCK, "big.example/a"), (ALLOW, "other/")]
    )
    partition_sizes = (
        apply_url_rules(pages, rules)
        .groupBy(F.spark_partition_id(), "rule")
        .count()
        .collect()
    )
    assert {row.rule for row in partition_sizes} == {"big.example/a"}
    assert max(row["count"] for row in partition_sizes) < 2000


def test_empty_tables(spark):
    pages = table(spark, [(1, "x://a/")], PAGES)
    empty_rules = build_rule_table(spark, [])
    assert_same_rows(
        apply_url_rules(pages, empty_rules, default=BLOCK), [(1, "a", "/", None, BLOCK)]
    )
    assert apply_url_rules(
        table(spark, [], PAGES), build_rule_table(spark, [(BLOCK, "a/")])
    ).isEmpty()
