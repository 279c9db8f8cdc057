"""Find and redact credentials using known patterns and a token-efficiency test.

A BPE vocabulary is trained on prose and code, so these average three or four characters per token,
while random strings average one or two. This detects keys that match no known pattern. Digests and
identifiers also tokenize poorly but are not secrets, so they are excluded before the test. The scan
is a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.llm.bpe import Vocabulary
from tapeline.llm.words import decode_text

RANDOM = "random"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A finding, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


class KnownPattern(NamedTuple):
    """A secret detection rule. ``min_length`` applies to the value (last group, or whole match)."""

    kind: str
    regex: str
    min_length: int

    def find(self, text: str, values_only: bool = False) -> Iterator[Span]:
        for match in re.finditer(self.regex, text, re.ASCII):
            value_group = match.re.groups
            if len(match[value_group]) >= self.min_length:
                yield Span(self.kind, *match.span(value_group if values_only else 0))


KNOWN_PATTERNS = (
    KnownPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    KnownPattern("access", r"AKIA[A-Z0-9]+", 18),
    KnownPattern("hex", r"[0-9a-f]{16,}", 16),
)

# Matches UUIDs, integrity hashes such as "sha256-...", and hex of MD5, SHA-1 or SHA-2 length.
_DIGEST = re.compile(
    r"(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:md5|sha1|sha256|sha384|sha512)-[a-z0-9+/]+=*"
    r"|[0-9a-f]{32}(?:[0-9a-f]{8}|[0-9a-f]{24}|(?:[0-9a-f]{32}){0,3}))(?![a-z0-9])",
    re.ASCII | re.IGNORECASE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_SEPARATOR = re.compile(r"[^A-Za-z0-9]")
_NAME_PART_LENGTH = 3.5


def is_digest_or_identifier(candidate: str) -> bool:
    """Return whether every separator-delimited chunk is a digest, number, word or identifier.

    Identifiers like ``parseHttp2Frame`` change case or switch to digits only every few characters.
    """
    for chunk in _SEPARATOR.split(_DIGEST.sub("", candidate)):
        if len(_NAME_PART.findall(chunk)) > max(3, len(chunk) / _NAME_PART_LENGTH):
            return False
    return True


@dataclass(frozen=True)
class SecretScanner:
    """Scans full texts for ``KNOWN_PATTERNS`` and for random-looking strings (kind ``RANDOM``).

    A random string is a run of at least ``min_length`` base64 or URL-safe characters that has fewer
    than ``chars_per_token`` characters per token and is not already covered by a known pattern.
    """

    vocabulary: Vocabulary
    min_length: int = 16
    chars_per_token: float = 2.2

    def spans(self, text: Column | str) -> Column:
        """Return all findings as ``SPANS_TYPE``, sorted by start offset and then pattern order.

        A span covers the whole match, so an assignment's span starts at its key name. Spans of
        different kinds may overlap. Null and empty texts have no findings.
        """

        @F.arrow_udf(SPANS_TYPE)
        def secret_spans(texts: pa.Array) -> pa.Array:
            span_type = pa.struct(
                {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
            )
            return pa.array(self._scan(texts), pa.list_(span_type))

        return secret_spans(text)

    def redacted(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace each run of overlapping or adjacent findings with one ``mask``. Null stays null.

        An assignment's key name is preserved, since it is not a secret.
        """

        @F.arrow_udf("string")
        def changed_texts(texts: pa.Array) -> pa.Array:
            findings = zip(texts, self._scan(texts, values_only=True))
            masked = [
                _mask_spans(decode_text(t), spans, mask) if spans else None
                for t, spans in findings
            ]
            return pa.array(masked, pa.string())

        return F.coalesce(changed_texts(text), text)

    def find(self, text: str, values_only: bool = False) -> list[Span]:
        """Return the findings in one text. ``values_only`` excludes assignment key names."""
        known = [
            span
            for pattern in KNOWN_PATTERNS
            for span in pattern.find(text, values_only)
        ]
        findings, covered_end = [], 0
        for span in sorted(
            [*known, *self._random_strings(text)], key=lambda span: span.start
        ):
            if span.kind != RANDOM or span.end > covered_end:
                findings.append(span)
                covered_end = max(covered_end, span.end)
        return findings

    @property
    def _candidate(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def _random_strings(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self._candidate, text):
            if is_digest_or_identifier(match[0]):
                continue
            if len(match[0]) < self.chars_per_token * self.vocabulary.count(match[0]):
                yield Span(RANDOM, *match.span())

    def _scan(self, texts: pa.Array, values_only: bool = False) -> list[list[Span]]:
        """Scan texts, prefiltering in Arrow so only those with a match become Python strings."""
        regexes = [self._candidate, *(pattern.regex for pattern in KNOWN_PATTERNS)]
        has_match = pc.match_substring_regex(
            texts, "|".join(f"(?:{r})" for r in regexes)
        )
        hits = zip(texts, has_match.to_pylist())
        return [
            self.find(decode_text(t), values_only) if hit else [] for t, hit in hits
        ]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts = [text[: spans[0].start]]
    masked_end = spans[0].end
    for span in spans[1:]:
        if span.start > masked_end:
            unmasked_parts.append(text[masked_end : span.start])
        masked_end = max(masked_end, span.end)
    return mask.join([*unmasked_parts, text[masked_end:]])
