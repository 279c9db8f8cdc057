"""Allow or block URLs against any number of rules without a cross join.

A rule can only match a URL that contains all its literal tokens, so each rule is indexed by just
one: the token found in the fewest URLs. An equi-join on a URL's tokens retrieves a few candidate
rules, and only their regular expressions are evaluated. No UDFs are used.

Rules match against a URL's address: its ASCII-lowercased host, followed by its path and query.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.scaling.evaluation import with_pushdown_barrier
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
PATTERN_PRIORITY, SITE_PRIORITY = 0, 1

# URLs with no prose content: ad hosts, login and cart pages, session links and executables.
NON_CONTENT_PATTERNS = (
    "||ads.",
    "||adserver.",
    "/wp-login.php^",
    "/wp-admin/",
    "/login^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "^sessionid=",
    "^replytocom=",
    "/banners/*.gif^",
    ".exe|",
    ".apk|",
)

_TOKEN = "[A-Za-z0-9]++"
_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"
# Sentinel token added to every URL. Rules with no literal token are indexed under it.
_ANY_URL = ""


def build_literal_rules(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame from a few hard-coded rules. Read long lists from files instead."""
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in zip(columns, row)))
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``action``, ``host`` and ``path`` that take priority over pattern rules.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path is treated as empty. Rows with a null action or host are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    delimited_text = F.concat(F.lit("."), host, F.lit("/"), path)
    return _build_rules(
        sites, F.concat(host, path), SITE_PRIORITY, regex, delimited_text
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``action`` and ``pattern``, dropping rows where either is null.

    Patterns use Adblock filter syntax and match anywhere in the address. ``*`` matches any text,
    and ``^`` matches a separator or the end. A leading ``||`` anchors to the start of the host or
    a parent domain, a leading ``|`` to the start of the address, and a trailing ``|`` to its end.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\|?|\|\z", ""))
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", r"(?:[^\w.%-]|\z)")):
        body = F.replace(body, F.lit(wildcard), F.lit(replacement))
    start_anchor = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).when(
        pattern.startswith("|"), "^"
    )
    regex = F.concat_ws(
        "", F.lit("(?s)"), start_anchor, body, F.when(pattern.endswith("|"), r"\z")
    )
    return _build_rules(patterns, pattern, PATTERN_PRIORITY, regex, pattern)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW
) -> DataFrame:
    """Return each ``page_id`` with its URL's ``host`` and ``path`` and the best matching rule.

    ``rules`` comes from ``build_site_rules``, ``build_pattern_rules`` or a union of their outputs.
    The highest-priority match is selected, with ties going to the longest rule, then to a blocking
    rule. ``rule`` and ``priority`` describe that match, and ``verdict`` is its action, or
    ``otherwise`` if no rule matches.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty if ``url`` is null or has no ``://``. Duplicate rows are returned once.
    """
    tokens = tokenize_urls(pages)
    rule_index = materialize(build_rule_index(rules, tokens))
    precedence = F.struct(
        "priority", F.length("rule"), F.col("action") == BLOCK, "rule", "action"
    )
    candidates = tokens.join(broadcast_if_small(rule_index), "token", "left")
    evaluated = with_pushdown_barrier(
        candidates, "fit", F.when(F.regexp_like("address", F.col("regex")), precedence)
    )
    best_matches = (
        evaluated.filter(F.col("fit").isNotNull() | (F.col("token") == _ANY_URL))
        .groupBy("page_id", "host", "path", "address")
        .agg(F.max("fit").alias("fit"))
    )
    verdict = F.coalesce("fit.action", F.lit(otherwise)).alias("verdict")
    return best_matches.select(
        "page_id", "host", "path", "fit.rule", "fit.priority", verdict
    )


def tokenize_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and ``address`` once per distinct URL ``token``."""
    host, path, query = (
        F.regexp_extract(
            F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
        )
        for group in (1, 2, 3)
    )
    parts = pages.select("page_id", _ascii_lower(host), path, query)
    parts = parts.toDF("page_id", "host", "path", "query")
    tokens = F.array_union(
        F.regexp_extract_all("address", F.lit(_TOKEN), 0), F.lit([_ANY_URL])
    )
    addresses = parts.withColumn("address", F.concat("host", "path", "query")).drop(
        "query"
    )
    return addresses.withColumn("token", F.explode(tokens))


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in the output of ``tokenize_urls``."""
    rule_tokens = materialize(
        rules.withColumn("token", F.explode("tokens")).drop("tokens")
    )
    matched_tokens = tokens.join(
        broadcast_if_small(rule_tokens.select("token")), "token", "left_semi"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(
            materialize(matched_tokens.groupBy("token").count()), "token", "left"
        )
        .groupBy("rule", "action", "priority", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _build_rules(
    df: DataFrame, name: Column, priority: int, regex: Column, text: Column
) -> DataFrame:
    """Build rule rows, skipping tokens of ``text`` adjacent to a wildcard or an unanchored end."""
    tokens = F.regexp_extract_all(text, F.lit(f"(?<=[^A-Za-z0-9*]){_TOKEN}(?=[^*])"), 0)
    return df.select(
        name.alias("rule"),
        "action",
        F.lit(priority).alias("priority"),
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, tokens).otherwise(F.lit([_ANY_URL])).alias("tokens"),
    ).dropna(subset=["rule", "action"])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    """Escape ``text`` so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
