"""Regex detection of definite and candidate secrets in text. Offsets are in code points."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

_ANY_CASE = re.ASCII | re.IGNORECASE

# Secret kinds that are always reported, in order of precedence. Each maps to a pattern whose last
# group captures the secret, and the minimum length of that group.
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _ANY_CASE,
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
LEARNED = "learned"
KINDS = (*BASE_PATTERNS, LEARNED)

# The lookbehind anchors matches to the start of a run, avoiding quadratic time on a line of dots.
_LONG_TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}"
)
_NOT_PROSE = re.compile("[0-9]|[a-z][A-Z]")
_NAMED_VALUE = re.compile(
    r"""(?:key|pass|pwd|auth|cred|secret|token)\w{0,20}["']? *[:=] *["']?([^\s"',;]{6,})""",
    _ANY_CASE,
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/@]{4,})@")

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Finding(NamedTuple):
    """A candidate secret with its surrounding context."""

    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, span: Span) -> Finding:
        _, start, end = span
        before = text[max(start - CONTEXT_BEFORE, 0) : start]
        return cls(before, text[start:end], text[end : end + CONTEXT_AFTER])


def find_candidates(text: str) -> list[Span]:
    """Return all base pattern matches, plus heuristic matches not contained in an earlier candidate.

    Spans are sorted by start offset, then by kind.
    """
    has_separator = ":" in text or "=" in text
    spans = [
        Span(kind, *match.span(pattern.groups))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        if has_separator or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    heuristic_spans = [
        match.span()
        for match in _LONG_TOKEN.finditer(text)
        if _NOT_PROSE.search(match[0])
    ]
    for pattern in (_NAMED_VALUE, _URL_PASSWORD) if has_separator else ():
        heuristic_spans += [match.span(1) for match in pattern.finditer(text)]
    spans += [Span(LEARNED, *span) for span in sorted(heuristic_spans, reverse=True)]

    candidates, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != LEARNED or span.end > max_end:
            candidates.append(span)
            max_end = max(max_end, span.end)
    return candidates


def expand_to_full_matches(text: str, spans: Sequence[tuple]) -> Sequence[tuple]:
    """Expand each assignment span from its value to the full match, including the key name.

    Each span is a tuple beginning with ``(kind, start)``. Spans stay sorted by start, then by kind.
    """
    if all(kind != "assign" for kind, *_ in spans):
        return spans
    pattern, _ = BASE_PATTERNS["assign"]
    match_starts = {
        match.start(pattern.groups): match.start() for match in pattern.finditer(text)
    }
    expanded = [
        (kind, match_starts[start] if kind == "assign" else start, *rest)
        for kind, start, *rest in spans
    ]
    return sorted(expanded, key=lambda span: (span[1], KINDS.index(span[0])))
