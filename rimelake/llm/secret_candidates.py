"""Regex detection of candidate secrets and feature extraction for the random forest classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

CREDENTIAL_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|key)"
)
# Published credential formats: cloud, code-hosting, chat and payment keys, and JSON Web Tokens.
ISSUED_TOKEN_PATTERN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|AIza[\w-]{35}|gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{30,}"
    r"|glpat-[\w-]{20,}|xox[abprs]-[\w-]{15,}|[sr]k[_-](?:live|test)[_-]\w{16,}|sk-[\w-]{20,}"
    r"|eyJ[\w-]{17,2000}\.[\w-]{8,}\.[\w-]{8,}"
)
# Match a private key block up to its END marker or, if it is truncated, its last base64 line.
LINE_BREAK_PATTERN = r"(?:\s|\\[nr])+"
PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{LINE_BREAK_PATTERN}(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]{{0,80}}(?=[\n\\]))*"
    r"(?:[\w\s+/=:,\\]*(?:-(?=\w)[\w\s+/=:,\\]*)*-----END [A-Z ]{0,40}-----"
    rf"|(?:{LINE_BREAK_PATTERN}(?:[A-Za-z0-9+/=]{{20,}}|[A-Za-z0-9+/=]+(?=[\r\n\\]|$)))*)"
)
ASSIGNMENT_PATTERN = rf"""{CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
# Match the text between an opening quote and the next unescaped closing quote on the same line.
QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.)+(?={quote})" for quote in "\"'"
)
# Group 1 captures the candidate. The rules favor recall; the forest filters out false positives.
DETECTION_RULES = {
    kind: re.compile(pattern.encode())
    for kind, pattern in {
        "private_key": f"({PRIVATE_KEY_PATTERN})",
        "issued_token": rf"\b({ISSUED_TOKEN_PATTERN})",
        "url_password": r"://[^\s/:@]*:([^\s/@]{4,})@",
        "assignment": rf"""{ASSIGNMENT_PATTERN}["']?([^\s"',;]+)""",
        # Use a lookahead so that an assignment nested inside the quotes also matches.
        "quoted_assignment": rf"""{ASSIGNMENT_PATTERN}["'](?=({QUOTED_VALUE_PATTERN}))""",
        "long_token": r"([\w+/-]{20,}={0,2})",
    }.items()
}
# Every rule requires one of these, and Arrow's RE2 finds them much faster than the full rules run.
PREFILTER_PATTERN = rf"""PRIVATE KEY|://[^\s/:@]*:|{CREDENTIAL_NAME_PATTERN}["']?[ \t]*[:=]|[\w+/-]{{20}}"""
KNOWN_FORMAT_PATTERN = re.compile(
    rf"-----BEGIN .*PRIVATE KEY|(?:{ISSUED_TOKEN_PATTERN})$"
)
CONTEXT_BYTES = 48
MIN_WORD, MAX_WORD = 3, 12

# Keywords to look for in a candidate's context or path, grouped by what they indicate.
CREDENTIAL_WORDS = frozenset(
    "password passwd passphrase pwd secret token credential credentials key apikey auth"
    " authorization bearer".split()
)
PASSWORD_WORDS = frozenset("password passwd passphrase pwd".split())
IDENTIFIER_WORDS = frozenset(
    "commit sha md hash digest checksum etag revision uuid id trace request build integrity"
    " public cache sort primary".split()
)
EXAMPLE_WORDS = frozenset(
    "example examples sample dummy fake placeholder your here insert replace changeme redacted"
    " test tests fixtures mock docs readme tutorial".split()
)
SETTINGS_WORDS = frozenset(
    "env config settings secrets credentials deploy prod production".split()
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Candidate(NamedTuple):
    """A potential secret in the text at index ``row``, with its UTF-8 byte span and context."""

    row: int
    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield a batch's candidates in order. The first rule to match a span sets its ``kind``."""
    texts = texts.cast(pa.large_binary())
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text, kind_by_span = texts[row].as_py(), {}
        for kind, rule in DETECTION_RULES.items():
            for match in rule.finditer(text):
                kind_by_span.setdefault(match.span(1), kind)
        for (start, end), kind in sorted(kind_by_span.items()):
            before = text[max(start - CONTEXT_BYTES, 0) : start]
            after = text[end : end + CONTEXT_BYTES]
            parts = (
                part.decode(errors="ignore")
                for part in (text[start:end], before, after)
            )
            yield Candidate(row, start, end, kind, *parts)


def features(
    value: str, before: str, after: str, path: str, dictionary: frozenset
) -> list[float]:
    """Compute length, character, transition, dictionary coverage, context and path features."""
    num_chars = max(len(value), 1)
    num_bigrams = max(len(value) - 1, 1)
    char_classes = [_char_class(character) for character in value]
    char_probs = [count / num_chars for count in Counter(value).values()]
    line_prefix = before.rpartition("\n")[2]
    words_before = _split_words(line_prefix)[-3:]
    words_after = _split_words(after.partition("\n")[0])[:3]
    is_password = not PASSWORD_WORDS.isdisjoint(words_before[-1:])
    return [
        len(value),
        -sum(prob * math.log2(prob) for prob in char_probs),
        *(char_classes.count(char_class) / num_chars for char_class in "aA0."),
        bool(re.fullmatch(r"[0-9a-fA-F]+", value)),
        bool(re.search(r"^[$<{\[%]|[(\[]$|\)$|\w\.[a-z]{3}", value)),
        bool(KNOWN_FORMAT_PATTERN.match(value)),
        sum(a != b for a, b in pairwise(char_classes)) / num_bigrams,
        sum(a + b in ("a0", "A0", "0a", "0A") for a, b in pairwise(char_classes))
        / num_bigrams,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / num_bigrams,
        _dictionary_coverage(value.lower(), dictionary) / num_chars,
        any(
            word in value.lower()
            for word in EXAMPLE_WORDS
            if word not in ("test", "tests")
        ),
        not CREDENTIAL_WORDS.isdisjoint(words_before[-1:]),
        not CREDENTIAL_WORDS.isdisjoint(words_before),
        not CREDENTIAL_WORDS.isdisjoint(_split_words(value)),
        is_password,
        is_password
        and line_prefix.endswith(('"', "'"))
        and after.startswith(line_prefix[-1]),
        not IDENTIFIER_WORDS.isdisjoint(words_before[-2:]),
        not EXAMPLE_WORDS.isdisjoint(words_before + words_after),
        bool(re.search(r"""[:=>]\s*["']?$""", line_prefix)),
        line_prefix.endswith(":") and after.startswith("@"),
        not EXAMPLE_WORDS.isdisjoint(_split_words(path)),
        not SETTINGS_WORDS.isdisjoint(_split_words(path)),
    ]


def _char_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "."


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in NAME_PART_PATTERN.findall(text)]


def _dictionary_coverage(value: str, dictionary: frozenset) -> int:
    """Count the characters covered by dictionary words, using greedy longest matching."""
    pos = covered = 0
    while pos < len(value):
        lengths = range(min(MAX_WORD, len(value) - pos), MIN_WORD - 1, -1)
        length = next((n for n in lengths if value[pos : pos + n] in dictionary), 0)
        pos, covered = pos + max(length, 1), covered + length
    return covered
