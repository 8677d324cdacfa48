"""Regex rules whose matches are always reported as secrets, and broader patterns for candidate secrets."""

import re
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each rule is (pattern, minimum length). The full match is a finding if the captured value is long enough.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Any other long run of key-like characters is a candidate, unless it is a plain word.
CANDIDATE_KIND = "model"
KEY_LIKE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
PLAIN_WORD_PATTERN = r"[A-Z]?[a-z]+|[A-Z]+"
NON_PLAIN_WORD_PATTERN = r"[0-9+/_=-]|[a-z][A-Z]|[A-Z]{2}[a-z]"

# A value after a credential name or in URL userinfo is also a candidate, regardless of length or characters.
CREDENTIAL_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|phrase|code)?|pwd?|secret|token|key|credential|auth(?:orization)?)s?"
    r"""(?:[A-Z0-9_-][A-Za-z0-9_-]{0,63})?["']?\]?[\x20\t]*(?:=>|:=|[:=])[\x20\t]*(?:(?i:bearer|basic)\x20+)?"""
)
CREDENTIAL_VALUE_PATTERN = re.compile(
    r""""((?:\\.|[^"\\\n])*)"|'((?:\\.|[^'\\\n])*)'|(\S+)"""
)
URL_USERINFO_PATTERN = r"://\S*@"
# Captures the password, or the username if absent. A password may contain slashes unless it looks like port/path.
URL_CREDENTIAL_PATTERN = (
    r"://(?:[^\s/:]*:)?([^\s/]+)@|://[^\s/:]*:(?![0-9]+/)((?:(?!://)[^\s@])+)@"
)

# Ignored when checking whether a rule already covers a value, to avoid duplicate findings.
TRAILING_PUNCTUATION = ".,;)]}\"'"


class Span(NamedTuple):
    """An end-exclusive text span in code points. Any text before ``value_start`` is the assignment prefix."""

    kind: str
    start: int
    end: int
    value_start: int


def find_rule_matches(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, sorted by start offset and then by rule order."""
    spans = [
        Span(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span.start)


def find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each URL credential and each value that follows a credential name.

    A named value ends at its closing quote or at whitespace. A value nested in another ends at the
    next name, which keeps the runtime linear on text without whitespace.
    """
    name_matches = list(re.finditer(CREDENTIAL_NAME_PATTERN, text, re.ASCII))
    max_end = 0
    for name_match, next_match in zip_longest(name_matches, name_matches[1:]):
        search_end = (
            next_match.start()
            if next_match and next_match.start() < max_end
            else len(text)
        )
        if value_match := CREDENTIAL_VALUE_PATTERN.match(
            text, name_match.end(), search_end
        ):
            max_end = max(max_end, value_match.end())
            yield value_match.span(value_match.lastindex)
    yield from (
        match.span(match.lastindex)
        for match in re.finditer(URL_CREDENTIAL_PATTERN, text)
    )


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, spans) for each row with candidates, with spans sorted by start offset.

    Candidates are rule matches, plus any key-like strings and credential values that those do not
    already cover. A fast vectorized regex prefilter skips texts that cannot contain any.
    """

    def contains_pattern(pattern: str) -> np.ndarray:
        return (
            pc.match_substring_regex(texts, pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

    may_match_rule = contains_pattern(
        "|".join(pattern for pattern, _ in RULES.values())
    )
    may_have_key = contains_pattern(KEY_LIKE_PATTERN) & contains_pattern(
        NON_PLAIN_WORD_PATTERN
    )
    may_have_credential = contains_pattern(
        f"{CREDENTIAL_NAME_PATTERN}|{URL_USERINFO_PATTERN}"
    )
    for row in np.flatnonzero(
        may_match_rule | may_have_key | may_have_credential
    ).tolist():
        text = texts[row].as_py()
        spans = find_rule_matches(text) if may_match_rule[row] else []
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.value_start : span.end] = True
        spans += [
            Span(CANDIDATE_KIND, *match.span(), match.start())
            for match in re.finditer(KEY_LIKE_PATTERN, text)
            if not re.fullmatch(PLAIN_WORD_PATTERN, match[0])
            and not covered[match.start() : match.end()].all()
        ]
        if may_have_credential[row]:
            credential_spans = {
                Span(CANDIDATE_KIND, start, end, start)
                for start, end in find_credential_values(text)
                if not covered[
                    start : start + len(text[start:end].rstrip(TRAILING_PUNCTUATION))
                ].all()
            }
            spans += sorted(credential_spans.difference(spans))
        if spans:
            yield row, text, sorted(spans, key=lambda span: span.start)
