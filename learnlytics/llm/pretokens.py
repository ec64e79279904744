"""Vectorised splitting of texts into the pre-tokens of byte-level BPE vocabularies.

The split rule is the one byte-level BPE vocabularies of 50k entries are used
with::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It only looks at runs of letters, digits, white space and other characters, so
a block of texts is split with a few passes over an array of code points.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from learnlytics.llm.words import buffers

SPACE, LETTER, DIGIT, OTHER, GAP = 0, 1, 2, 3, 4

#: Unicode's White_Space characters.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def classes() -> np.ndarray:
    """Class of every code point; one past the last is the gap between two texts."""
    table = np.full(0x110001, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for name, value in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT)):
        for run in regex.finditer(name, everything):
            shift = lambda at: at + 0x800 * (at >= 0xD800)  # surrogates aren't in the string
            table[shift(run.start()) : shift(run.end() - 1) + 1] = value
    table[WHITE_SPACE] = SPACE
    table[0x110000] = GAP
    return table


def pretokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block of texts. Nulls are empty texts.

    Returns the block's bytes (padded by eight), the byte bounds of all
    pre-tokens, and the first pre-token of each text (plus their number):
    pre-token ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """
    data, ends = buffers(texts)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    if not len(data):
        return padded, np.zeros(1, np.int64), np.zeros(len(ends), np.int64)
    chars = np.frombuffer(bytes(data).decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)  # byte position of every character
    text_at = np.searchsorted(lead, ends)  # first character of each text
    n = len(chars)

    kind = classes()[chars]
    start = np.empty(n + 1, bool)
    start[0] = start[n] = True
    start[1:n] = kind[1:] != kind[:-1]
    opens = np.zeros(n + 1, bool)
    opens[text_at] = True
    start |= opens

    # The last blank before a word: a token of its own, or the head of the word's token.
    run_start = np.flatnonzero(start)
    blank = np.flatnonzero((kind[run_start[:-1]] == SPACE) & ~opens[run_start[1:]])
    last = run_start[blank + 1] - 1
    start[last] = True
    start[last[chars[last] == 32] + 1] = False

    # English contractions split off the word that follows the apostrophe.
    mark = np.flatnonzero(chars == 0x27)
    mark = mark[start[mark] & (mark + 1 < n)]
    mark = mark[~opens[mark + 1]]
    one = np.isin(chars[mark + 1], [ord(c) for c in "stmd"])
    after = chars[np.minimum(mark + 2, n - 1)]
    more = (mark + 2 < n) & ~opens[np.minimum(mark + 2, n)]
    head = chars[mark + 1]
    two = more & (((head == ord("r")) | (head == ord("v"))) & (after == ord("e")) | (head == ord("l")) & (after == ord("l")))
    for found, size in ((mark[one], 2), (mark[two], 3)):
        start[found + 1] = False
        start[found + size] = True

    token = np.flatnonzero(start)
    bounds = np.append(lead, len(data))[token]
    return padded, bounds, np.searchsorted(token, text_at)
