"""Word shingles of a text as sets of 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased
and every other character left alone.  A text's set holds its distinct
five-word shingles; a text of one to four words is a single shingle, and a
text without words (or a null) has the empty set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    rolled = np.zeros(count, np.uint64)
    for i in range(width):
        rolled = mix(rolled + _STEP) ^ words[i:i + count]
    return np.unique(mix(rolled + np.uint64(width)))
