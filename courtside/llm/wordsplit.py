"""Splitting batches of texts into words with array operations.

The words are those of byte-level subword tokenizers: a run of letters, of digits or of other signs, each
with the space before it; short English endings such as ``'s``; and white space that no word takes.  Each
word of a batch is encoded to its number in the batch's vocabulary, so callers work on different words only.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

SPACE, LETTER, DIGIT, SIGN = 0, 1, 2, 3
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(sys.maxunicode + 1, SIGN, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else DIGIT
    classes[WHITE_SPACE] = SPACE
    return classes


def text_chunks(texts: Sequence[str | None], characters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges (from, to) of texts with about ``characters`` characters each; a longer text stands alone."""
    start = size = 0
    for k, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > characters:
            yield start, k
            start, size = k, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: Sequence[str | None], whole: Sequence[str] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of ``texts`` in order, and the position of each text's first word (one more at the end).

    The words of a text join to the text again; a null text has none.  Strings in ``whole`` are never split
    and never joined with their surroundings.
    """
    pieces, owner, kept = [t or "" for t in texts], None, None
    if whole and any(w in t for w in whole for t in pieces):
        cut = re.compile("(" + "|".join(map(re.escape, whole)) + ")")
        parts = [cut.split(t) for t in pieces]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in parts])
        pieces = [x for p in parts for x in p]
        kept = np.array([x in whole for x in pieces])
    joined = "".join(pieces)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    firsts = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
    starts = _word_starts(codes, firsts)
    if kept is not None:
        for k in np.flatnonzero(kept):
            starts[firsts[k] + 1:firsts[k + 1]] = False
    at = np.flatnonzero(starts)
    width = np.ones(len(codes), dtype=np.uint8)
    for limit in (0x80, 0x800, 0x10000):
        width += codes >= limit
    ends = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    offsets = np.concatenate([ends[at], ends[-1:]]).astype(np.int32)
    data = joined.encode("utf-8", "replace")
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    if owner is not None:
        firsts = np.concatenate([firsts[np.searchsorted(owner, np.arange(len(texts)))], firsts[-1:]])
    return words, np.searchsorted(at, firsts)


def _word_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where words start.  ``firsts``: where texts start, and the end of the last."""
    size = len(codes)
    starts = np.zeros(size + 1, dtype=bool)
    if not size:
        return starts[:0]
    classes = character_classes()[codes]
    new_text = np.zeros(size + 1, dtype=bool)
    new_text[firsts] = True
    starts[1:size] = classes[1:] != classes[:-1]
    starts[firsts] = True
    after_space = 1 + np.flatnonzero((classes[1:] != SPACE) & (classes[:-1] == SPACE) & ~new_text[1:size])
    starts[after_space - 1] = True  # the last white space before a word goes with it, or stands alone
    starts[after_space[codes[after_space - 1] == 32]] = False
    quotes = np.flatnonzero(codes == 39)
    quotes = quotes[starts[quotes] & (quotes + 1 < size)]
    for k in quotes[(classes[np.minimum(quotes + 1, size - 1)] == LETTER) & ~new_text[quotes + 1]].tolist():
        for ending in ENDINGS:
            end = k + 1 + len(ending)
            if end <= size and not new_text[k + 1:end].any() and [*map(ord, ending)] == codes[k + 1:end].tolist():
                starts[k + 1], starts[end] = False, True
                break
    return starts[:size]
