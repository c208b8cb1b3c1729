"""Secret detection and redaction using regex patterns and sensitive variable names."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import unique_column_name
from ledgerhouse.llm.assignments import (
    ASSIGNMENT_PREFILTER_PATTERN,
    Assignment,
    lex_assignments,
)
from ledgerhouse.llm.batches import with_text_columns

MIN_SCORE = 0.5
REPLACEMENT = "[REDACTED]"
LITERAL = "literal"

# Patterns reported regardless of score: (kind, regex capturing the secret, minimum secret length).
_SECRET_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    ("hex", re.compile(r"([0-9a-f]{16,})"), 16),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in _SECRET_PATTERNS)
# Any text with a secret pattern or an assignment matches this, so the rest can skip the full scan.
_PREFILTER_PATTERN = ASSIGNMENT_PREFILTER_PATTERN + "|AKIA|[0-9a-f]{16}"

# Confidence that a variable with the given name suffix holds a secret. The first match wins.
_SENSITIVE_NAMES = (
    (
        re.compile(
            r"\b(public|primary|foreign|sort|cache|page|next|pad|bos|eos) ?(key|token)$"
        ),
        0.0,
    ),
    (re.compile(r"(pass ?(word|wd|phrase)|\bpwd|\bpass|secret)s?$"), 1.0),
    (
        re.compile(
            r"(api|access|account|private|secret|signing|encryption|master|ssh) ?keys?$"
        ),
        1.0,
    ),
    (re.compile(r"(token|credential)s?$"), 0.9),
    (re.compile(r"\b(auth|authorization|bearer|cookie|salt|session ?id)$"), 0.7),
    (re.compile(r"\bkey$"), 0.55),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Trailing qualifiers ignored when scoring a name, such as PROD in PASSWORD_PROD.
_QUALIFIERS = set(
    "value str string text hex base raw prod production dev test old new".split()
)
_PLACEHOLDER = re.compile(
    r"(?is)<.*>|\[.*\]|\{.*\}|(your|my|insert|enter)[ _-].*|change.?me|example|placeholder|redacted"
    r"|password|secret|none|null|true|false|undefined|required"
)
# Entropy in bits at which a value is considered 50% likely to be a real credential.
_HALF_STRENGTH_BITS = 16
# Strength saturates by this length, so constant folding caps lengths here to keep sums small.
_SATURATED_LENGTH = 1024


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def with_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, name, score)`` findings in the full text.

    Spans are 0-based, end-exclusive code point offsets, sorted by start and then by kind. The
    ``assign``, ``access`` and ``hex`` kinds are detected by regex. A ``literal`` finding is a
    literal assigned to the sensitive ``name``, directly or through other constants, that scores at
    least ``min_score``. Null and empty texts have no findings. All rows and other columns are
    preserved; an existing ``secrets`` column is replaced.

    An ``assign`` span covers the assigned value, or starts at the keyword with ``whole_matches``.
    """
    schema = "secrets array<struct<kind string, start int, end int, name string, score double>>"
    scan = partial(_scan_batch, min_score=min_score, whole_matches=whole_matches)
    return with_text_columns(docs, scan, schema)


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, replacement: str = REPLACEMENT
) -> DataFrame:
    """Redact the spans found by :func:`with_secrets`, merging overlaps, and update ``n_chars``.

    All rows are preserved. Null texts, texts without findings and all other columns are unchanged.
    """
    redacted_col = unique_column_name("_redacted", docs)
    redact = partial(_redacted, min_score=min_score, replacement=replacement)
    updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return (
        with_text_columns(docs, redact, f"{redacted_col} string")
        .withColumns(updates)
        .drop(redacted_col)
    )


def find_secrets(
    text: str, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> list[Finding]:
    pattern_findings = [
        Finding(kind, *match.span(0 if whole_matches else 1))
        for kind, pattern, min_length in _SECRET_PATTERNS
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_findings, *_find_sensitive_literals(text, min_score)],
        key=lambda finding: finding.start,
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Score assignments using constant folding, then propagate scores back to their literals."""
    assignments = lex_assignments(text)
    value_stats: dict[Assignment, tuple[int, set[str]]] = {}
    scores: dict[Assignment, tuple[float, str]] = {}
    for assignment in assignments:
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        if _PLACEHOLDER.fullmatch(literal_text):
            literal_text = ""
        referenced_stats = [value_stats[constant] for constant in assignment.uses]
        length = min(
            len(literal_text) + sum(length for length, _ in referenced_stats),
            _SATURATED_LENGTH,
        )
        alphabet = set(literal_text).union(
            *(alphabet for _, alphabet in referenced_stats)
        )
        value_stats[assignment] = length, alphabet
        score = _score_name_sensitivity(assignment.name) * _score_value_strength(
            length, alphabet
        )
        scores[assignment] = score, assignment.name
    for assignment in reversed(assignments):
        score, name = scores[assignment]
        if score >= min_score:
            yield from (
                Finding(LITERAL, *span, name, score) for span in assignment.literals
            )
            for constant in assignment.uses:
                scores[constant] = max(scores[constant], (score, name))


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    suffix = " ".join(words[-2:])
    return next(
        (weight for pattern, weight in _SENSITIVE_NAMES if pattern.search(suffix)), 0.0
    )


def _score_value_strength(length: int, alphabet: set[str]) -> float:
    """Score how likely a value is to be a real credential, from 0 to 1."""
    entropy_bits = length * math.log2(len(alphabet) or 1)
    strength = 1 - 0.5 ** (entropy_bits / _HALF_STRENGTH_BITS)
    if any(map(str.isdigit, alphabet)):
        return strength
    return strength * (0.45 if " " in alphabet else 0.8)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if has_match else None
        for row, has_match in enumerate(match_mask)
    ]


def _scan_batch(texts: pa.Array, min_score: float, whole_matches: bool) -> list[list]:
    candidates = _prefilter_texts(texts)
    return [
        [
            find_secrets(text, min_score, whole_matches) if text else []
            for text in candidates
        ]
    ]


def _redacted(texts: pa.Array, min_score: float, replacement: str) -> list[list]:
    def redact(text: str) -> str | None:
        segments, position = [], 0
        for finding in find_secrets(text, min_score):
            if finding.start >= position:
                segments.append(text[position : finding.start])
            position = max(position, finding.end)
        return replacement.join([*segments, text[position:]]) if segments else None

    return [[text and redact(text) for text in _prefilter_texts(texts)]]
