"""Unicode script (writing system) statistics for text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode names of widely used scripts.
SCRIPTS = """
    Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul
    Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil Telugu
    Thai Tibetan
""".split()


def script_share(texts: pa.Array, scripts: Sequence[str]) -> np.ndarray:
    """Return the fraction of each text's letters in any of ``scripts``, or 0 with no letters."""
    ratios = np.zeros(len(texts))
    if not scripts:
        return ratios
    char_class = "".join(rf"\p{{{script}}}" for script in scripts)
    has_match = pc.match_substring_regex(texts, f"[{char_class}]").to_numpy(
        zero_copy_only=False
    )
    if has_match.any():
        letters = pc.replace_substring_regex(texts.filter(has_match), r"\P{L}+", "")
        script_letters = pc.replace_substring_regex(letters, f"[^{char_class}]+", "")
        ratios[has_match] = pc.utf8_length(script_letters).to_numpy() / np.maximum(
            pc.utf8_length(letters), 1
        )
    return ratios
