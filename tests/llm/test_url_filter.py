"""Test token-indexed URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tapeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    build_literal_rules,
    build_pattern_rules,
    build_rule_index,
    build_site_rules,
    tokenize_urls,
)
from tests.llm.corpora import table, with_clashing_columns

SITE_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "Example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "example.org", None),
    (ALLOW, "example.net", "/a*("),
    (ALLOW, "tie.test", "/"),
    (BLOCK, "tie.test", "/"),
    (BLOCK, None, "/"),
    (None, "test", "/"),
]
EXPECTED_DECISIONS = {
    "https://WWW.Example.COM/en/1?a#b": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://badexample.com/en/ads/": ("badexample.com", "/en/ads/", "com/", ALLOW),
    "http://example.com?q=/en/": ("example.com", "", None, ALLOW),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "http://a.test/x.example.com/en/": ("a.test", "/x.example.com/en/", None, ALLOW),
    "x://É.example.org#://b.com/": ("É.example.org", "", "example.org", BLOCK),
    "http://example.organic/": ("example.organic", "/", None, ALLOW),
    "http://example.net/a*(b": ("example.net", "/a*(b", "example.net/a*(", ALLOW),
    "http://example.net/aa(": ("example.net", "/aa(", None, ALLOW),
    "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK),
    "http://a.test/\n/ads/": ("a.test", "/\n/ads/", "/ads/", BLOCK),
    "http://a.com/" + "x/" * 50_000: ("a.com", "/" + "x/" * 50_000, "com/", ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls):
    return table(spark, page_id=range(len(urls)), url=list(urls))


def make_block_rules(spark, patterns):
    rows = [(BLOCK, pattern) for pattern in patterns]
    return build_pattern_rules(
        spark.createDataFrame(rows, "action string, pattern string")
    )


def test_site_rules_handle_edge_case_urls_ties_and_duplicate_rows(spark):
    rules = build_site_rules(
        build_literal_rules(spark, ["action", "host", "path"], SITE_RULES)
    )
    pages_df = with_clashing_columns(make_pages_df(spark, EXPECTED_DECISIONS))
    verdicts_df = apply_url_rules(
        pages_df.union(pages_df), rules.union(make_block_rules(spark, ["/ads/", None]))
    )
    actual = (
        verdicts_df.orderBy("page_id")
        .select("host", "path", "rule", "verdict")
        .collect()
    )
    assert dict(zip(EXPECTED_DECISIONS, actual, strict=True)) == EXPECTED_DECISIONS


def matches_pattern(pattern: str, url: str) -> bool:
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern).groups()
    wildcards = {"*": ".*", "^": r"([^\w.%-]|$)"}
    regex = "".join(
        wildcards.get(character) or re.escape(character) for character in body
    )
    anchor = {"": "", "|": "^", "||": r"^([^/?]*\.)?"}[start]
    return bool(re.search(anchor + regex + "$" * len(end), url))


@pytest.mark.parametrize("seed", [0, 1])
def test_indexed_lookup_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def join_random_tokens(separators: str, count: int) -> str:
        parts = rng.choices(["ad", "ads", "bad", "x1", "news", "s"], k=count)
        return parts[0] + "".join(rng.choice(separators) + part for part in parts[1:])

    urls = [
        f"{join_random_tokens('.', 2)}.test/{join_random_tokens('/-.?=', rng.randint(1, 4))}"
        for _ in range(400)
    ]
    prefixes = ["", "|", "||", "/", "^", "*"]
    suffixes = ["", "|", "^", "/", "*"]
    patterns = {
        rng.choice(prefixes)
        + join_random_tokens("/.-*^=", rng.randint(2, 3))
        + rng.choice(suffixes)
        for _ in range(80)
    }
    matches_per_url = ([p for p in patterns if matches_pattern(p, url)] for url in urls)
    expected = [
        max(matches, key=lambda p: (len(p), p), default=None)
        for matches in matches_per_url
    ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [f"http://{url}" for url in urls]),
        make_block_rules(spark, patterns),
    )
    assert [row.rule for row in sorted(verdicts_df.collect())] == expected
    assert len(set(expected)) > 20 and None in expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    urls = ["http://www.test/common/a"] * 5 + ["http://www.test/rare/common"]
    rules = make_block_rules(
        spark, ["||www.test/rare/common/", "open/common/end", "/part*ial/"]
    )
    index = build_rule_index(rules, tokenize_urls(make_pages_df(spark, urls))).select(
        "rule", "token"
    )
    expected = {
        "||www.test/rare/common/": "rare",
        "open/common/end": "common",
        "/part*ial/": "",
    }
    assert dict(index.collect()) == expected


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), make_block_rules(spark, ["/ads/"])
        ).collect()
        == []
    )
    (row,) = apply_url_rules(
        make_pages_df(spark, ["a://b/c"]), make_block_rules(spark, []), otherwise=BLOCK
    ).collect()
    assert row == (0, "b", "/c", None, None, BLOCK)
