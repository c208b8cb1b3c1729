"""License detection by hashing canonicalized text.

Two texts have the same canonical form if they differ only in case, punctuation, whitespace,
comment and list markers, copyright lines, spelling variants, or the copyright holder's name.
Any other change, such as an added clause, is treated as a different license.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import with_text_columns
from ledgerhouse.llm.documents import document_key
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

# Maps spelling variants that are equivalent in license text to their canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sharealike": "share alike",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "whilst": "while",
    "wilful": "willful",
}
# "All rights reserved" is treated as part of the copyright notice when more text follows it.
_PHRASE_REPLACEMENTS = {
    "all rights reserved ": "",
    "copyright owner": "copyright holder",
    "names of any contributors": "names of its contributors",
    "per cent": "percent",
    "the name of the author may not": (
        "neither the name of the author nor the names of its contributors may"
    ),
}
# Matches the clauses that name the copyright holder in licenses with a liability disclaimer.
_COPYRIGHT_HOLDER = re.compile(
    r"(neither the name of|software is provided by|in no event shall) (?:\w+ ){1,10}?"
    r"(nor the names|as is|be liable)"
)
# A copyright notice extends to the end of the line or to a rights or licensing statement.
_COPYRIGHT = re.compile(
    r"""
    ^ [^\w\n©(]*+ (?: copyright [ :]*+ (?: \(c\) | © | \d{4} | [\[<{] ) | \(c\) [ ]*+ \d{4} | © )
    .*? (?= all\ rights\ reserved | (?: licen[cs]ed | released | distributed )\ under | $ )
    """,
    re.VERBOSE | re.MULTILINE,
)
_LIST_MARKER = re.compile(
    r"^[^\w\n]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]", re.MULTILINE
)
_PUNCTUATION = re.compile(r"[^\w\s]+")


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return ``(doc_id, licenses, is_license_text, first_line, canonical_sha256)`` per document.

    The full text, each paragraph and each line are matched by digest against the
    ``(license, text)`` rows of ``known_licenses``. ``licenses`` holds the distinct matched names
    and ``first_line`` is 1-based. ``is_license_text`` is true when the full text matches, in which
    case paragraph and line matches are omitted.

    Null texts are treated as empty and never match. Known licenses with a null name or no words
    are skipped. Rows are deduplicated by id and text, and the id may be null. Other columns are
    ignored, and empty input returns an empty result.
    """
    license_digests = with_text_columns(
        known_licenses.select("license", "text").dropna(),
        lambda texts: [
            [_digest(canonicalize_text(text)) for text in texts.to_pylist()]
        ],
        "digest binary",
    )
    license_digests = materialize(
        license_digests.filter(F.col("digest") != _digest("")).drop("text").distinct()
    )
    parts = with_text_columns(
        docs.select(document_key().alias("key"), "text"),
        _parts,
        "parts array<struct<is_entire: boolean, line: int, digest: binary>>",
    ).select("key", F.inline("parts"))
    return (
        skew_safe_join(parts, license_digests, ["digest"], "left")
        .filter("is_entire OR license IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("collect_set(license) FILTER (WHERE is_entire) AS as_entire"),
            F.expr("collect_set(license) AS anywhere"),
            F.expr("min(line) FILTER (WHERE license IS NOT NULL) AS first_line"),
            F.expr("max(digest) FILTER (WHERE is_entire) AS digest"),
        )
        .selectExpr(
            "key.doc_id",
            "sort_array(if(size(as_entire) > 0, as_entire, anywhere)) AS licenses",
            "size(as_entire) > 0 AS is_license_text",
            "first_line",
            "lower(hex(digest)) AS canonical_sha256",
        )
    )


def canonicalize_text(text: str) -> str:
    return _join_canonical_lines(_canonicalize_lines(text))


def _canonicalize_lines(text: str) -> list[str]:
    text = unicodedata.normalize("NFKC", text).casefold()
    if "copyright" in text or "©" in text or "(c)" in text:
        text = _COPYRIGHT.sub("", text)
    text = _LIST_MARKER.sub("", text).replace(" & ", " and ").replace("_", " ")
    lines = map(str.split, _PUNCTUATION.sub(" ", text).split("\n"))
    return [" ".join(map(_SPELLING_VARIANTS.get, words, words)) for words in lines]


def _join_canonical_lines(lines: Iterable[str]) -> str:
    """Join canonicalized lines and apply the replacements that may span line breaks."""
    text = " ".join(filter(None, lines))
    for phrase, replacement in _PHRASE_REPLACEMENTS.items():
        text = text.replace(phrase, replacement)
    return (
        _COPYRIGHT_HOLDER.sub(r"\1 the holder \2", text)
        if "be liable" in text
        else text
    )


def _digest(canonical_text: str) -> bytes:
    return hashlib.sha256(canonical_text.encode()).digest()


def _parts(texts: pa.Array) -> list[list]:
    def hash_parts(text: str) -> list[tuple[bool, int, bytes]]:
        lines = _canonicalize_lines(text)
        parts = [(True, 1, _digest(_join_canonical_lines(lines)))]
        start_line = 1
        for has_words, paragraph in groupby(lines, bool):
            paragraph = list(paragraph)
            if has_words:
                parts.append(
                    (False, start_line, _digest(_join_canonical_lines(paragraph)))
                )
            if has_words and len(paragraph) > 1:
                numbered_lines = enumerate(paragraph, start_line)
                parts += (
                    (False, lineno, _digest(_join_canonical_lines([line])))
                    for lineno, line in numbered_lines
                )
            start_line += len(paragraph)
        return parts

    return [[hash_parts(text) for text in texts.to_pylist()]]
