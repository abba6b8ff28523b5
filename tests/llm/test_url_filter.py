"""Test URL filtering against a brute-force check of every rule on every URL."""

import random

from shelfloom.llm.queries import url_verdicts
from shelfloom.llm.url_filter import ALLOW, BLOCK, build_rule_table, with_url_verdicts
from tests.llm.support import assert_matches_sql, make_df
from tests.support.tables import assert_same_rows


def test_url_verdicts_match_reference_sql(spark, corpus):
    assert_matches_sql(spark, url_verdicts, corpus)


def test_full_digests_resolve_prefix_collisions_and_longest_rule_wins(
    spark, as_if_large
):
    rng = random.Random(2)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(rng.choice([ALLOW, BLOCK]), *generate_address()) for _ in range(400)]
    addresses = [generate_address() for _ in range(400)] + [generate_address()] * 200
    pages_df = make_df(
        spark, "pages", [(1, f"http://{host}{path}") for host, path in addresses]
    )
    verdicts_df = with_url_verdicts(
        pages_df, build_rule_table(spark, rules), default="ask", hash_prefix_bytes=1
    )

    def get_expected_row(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "ask", None))[2:]

    actual = verdicts_df.select("host", "path", "verdict", "rule").collect()
    assert_same_rows(actual, [get_expected_row(*address) for address in addresses])


def test_handles_edge_case_rules_and_empty_rule_table(spark):
    pages_df = make_df(
        spark, "pages", [(1, "http://a.net"), (2, None), (3, "http://b.org/")]
    )
    rules = [
        (BLOCK, "NET", None),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
        ("deny", "org", "/"),
    ]
    verdicts_df = with_url_verdicts(pages_df, build_rule_table(spark, rules)).orderBy(
        "page_id"
    )
    assert verdicts_df.select("rule", "verdict").collect() == [
        ("net", BLOCK),
        *[(None, ALLOW)] * 2,
    ]
    assert (
        with_url_verdicts(pages_df, build_rule_table(spark, []))
        .where("rule IS NULL")
        .count()
        == 3
    )
