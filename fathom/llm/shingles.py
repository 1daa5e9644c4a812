"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of bytes other than space and the control characters 9 to 13, with
A-Z lower-cased. A text's set holds its distinct shingles of ``width`` consecutive words; a
text with fewer words has its whole sequence as the only shingle, and a text without words,
or a null, has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
# Bytes hashed at once: bounds the working memory for long texts, which are cut between words.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_block(data: np.ndarray, breaks: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data``; no word goes across a position in ``breaks``."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    at_break = breaks[(breaks > 0) & (breaks < len(data))]
    starts[at_break] = inside[at_break]
    first = np.flatnonzero(starts)
    if not len(first):
        return first, np.empty(0, np.uint64)
    letters = np.flatnonzero(inside)
    begins = np.searchsorted(letters, first)
    lengths = np.diff(np.append(begins, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    read = data[letters]
    terms = ((_LOWER[read] if fold_case else read).astype(np.uint64) + np.uint64(1)) * powers[place]
    return first, mix(np.add.reduceat(terms, begins) + lengths.astype(np.uint64))


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each piece of ``data``, which is cut at ``starts``; the first start is 0."""
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, ends)``: the word hashes of all texts in order, and where each text's words end.

    With ``fold_case``, the letters A-Z count as a-z.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(value_buffer, np.uint8) if value_buffer is not None else np.empty(0, np.uint8)
    at, end, starts, hashes = int(offsets[0]), int(offsets[-1]), [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while at < end:
        stop = at + BLOCK_BYTES
        while stop < end and not (gap := np.flatnonzero(_SPACE[data[stop:stop + BLOCK_BYTES]])).size:
            stop += BLOCK_BYTES
        stop = end if stop >= end else stop + int(gap[0])
        breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        first, found = _hash_block(data[at:stop], breaks, fold_case)
        starts.append(first + at)
        hashes.append(found)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets[1:])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _STEP + words[i:i + n]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order of ``texts``."""
    words, ends = word_hashes(texts)
    windows = window_hashes(words, width)
    start = 0
    for end in ends.tolist():
        if end - start >= width:
            found = np.sort(windows[start:end - width + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield window_hashes(words[start:end], end - start) if end > start else np.empty(0, np.uint64)
        start = end
