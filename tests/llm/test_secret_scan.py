"""Test secret detection and redaction. All keys, passwords and digests are fake test data."""

from __future__ import annotations

import base64
import hashlib
import random
import string

import pytest

from tapeline.llm.secret_scan import RANDOM, SecretScanner
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

FAKE_SECRET_KEY = "q7Zx2LmV9bT4kWp8RnY3cJd6"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0FORTEST00"


@pytest.fixture(scope="module")
def scanner(vocabulary) -> SecretScanner:
    return SecretScanner(vocabulary)


def find_secrets(scanner: SecretScanner, text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in scanner.find(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('x API_Key" : "correct.horse" y', [("assign", 'API_Key" : "correct.horse')]),
        ("password=elevenchars", []),
        ("token=token:abcdefghijklmnop", []),
        ("to\u212aen=twelve-chars-long", []),
        (f"({FAKE_AWS_ACCESS_KEY})", [("access", FAKE_AWS_ACCESS_KEY)]),
        (FAKE_AWS_ACCESS_KEY[:17].replace("0", "O"), []),
        ("x " + "c0ffee" * 3, [("hex", "c0ffee" * 3)]),
        ("c0ffeec0ffeec0f", []),
        ("secret=" + "ab" * 8, [("assign", "secret=" + "ab" * 8), ("hex", "ab" * 8)]),
    ],
)
def test_known_patterns(scanner, text, expected):
    assert find_secrets(scanner, text) == expected


@pytest.mark.parametrize(
    ("alphabet", "least"),
    [
        (string.ascii_letters + string.digits, 0.98),
        (string.ascii_uppercase + string.digits, 0.85),
        (string.ascii_letters + string.digits + "+/", 0.95),
    ],
)
def test_token_efficiency_detects_keys_without_known_pattern(scanner, alphabet, least):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=36)) for _ in range(300)]
    detected = [
        find_secrets(scanner, f"send {key} along") == [(RANDOM, key)] for key in keys
    ]
    assert sum(detected) >= least * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9a4d-4e7f-b6c5-1d0e8a7f9b23",
        hashlib.sha256(b"x").hexdigest().upper(),
        "build-" + hashlib.md5(b"x").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        "AbstractSingletonProxyFactoryBean",
        "parseHttp2FrameHeader",
        "MAX_RETRY_COUNT_PER_HOST",
        "usr/lib/x86_64-linux-gnu/libssl3",
        "2024-03-04T10-00-00Z",
        "tzpfschchtzpfschtzpf",
    ],
)
def test_digests_identifiers_and_long_words_are_not_flagged(scanner, harmless):
    assert find_secrets(scanner, f"see {harmless} here") == []


def test_chars_per_token_threshold_controls_detection(vocabulary):
    ratio = len(FAKE_SECRET_KEY) / vocabulary.count(FAKE_SECRET_KEY)
    assert SecretScanner(vocabulary, chars_per_token=ratio + 0.01).find(FAKE_SECRET_KEY)
    assert not SecretScanner(vocabulary, chars_per_token=ratio - 0.01).find(
        FAKE_SECRET_KEY
    )


def test_spans_use_code_point_offsets_and_long_texts_are_fully_scanned(spark, scanner):
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀é {FAKE_SECRET_KEY}",
        "word " * 400_000 + FAKE_AWS_ACCESS_KEY,
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts))
    spans = [row[0] for row in docs.union(docs).select(scanner.spans("text")).collect()]
    expected = [
        *[[]] * len(EDGE_CASE_TEXTS),
        [(RANDOM, 3, 27)],
        [("access", 2_000_000, 2_000_020)],
    ]
    assert spans == expected * 2


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(
    spark, scanner
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é passwd: {'0a' * 10} and {FAKE_SECRET_KEY}, {FAKE_AWS_ACCESS_KEY}",
    ]
    redacted = (
        make_documents_df(spark, texts).select(scanner.redacted("text")).collect()
    )
    masked = "é passwd: [SECRET] and [SECRET], [SECRET]"
    assert [text for (text,) in redacted] == [*EDGE_CASE_TEXTS, masked]


def test_empty_input_returns_no_findings(spark, scanner):
    assert (
        make_documents_df(spark, [])
        .select(scanner.spans("text"), scanner.redacted("text"))
        .isEmpty()
    )
