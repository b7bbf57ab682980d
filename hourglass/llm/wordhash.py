"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are joined into one byte buffer and handled together, so the cost per
word is a few array operations.  Two different words or shingles share a hash
with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Arrays of eight bytes for each byte of text still fit a core's cache.
CHUNK_BYTES = 1 << 18
#: A space, which is never part of a word.
OUTSIDE = 0x20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _fold(word_bytes: np.ndarray) -> np.ndarray:
    """Table from byte to folded byte: A-Z become a-z, bytes outside words become ``OUTSIDE``."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[~word_bytes[table]] = OUTSIDE
    return table


def _all_but_white_space() -> np.ndarray:
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def _letters_and_digits() -> np.ndarray:
    """ASCII letters and digits, and every byte of a character beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[0x30:0x3A] = inside[0x61:0x7B] = inside[0x80:] = True
    return inside


SPACED = _fold(_all_but_white_space())
ALPHANUMERIC = _fold(_letters_and_digits())


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * _PLACE[0]
    x = (x ^ (x >> np.uint64(27))) * _PLACE[1]
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``CHUNK_BYTES`` together, with the index of the first; null texts are empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def word_hashes(texts: list[bytes], fold: np.ndarray = SPACED) -> Words:
    """Hash the words of UTF-8 texts, lower-casing A-Z; ``fold`` says which bytes make words."""
    data = fold[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    inside = data != OUTSIDE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), _ODD)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.cumsum(_BYTE[data] * powers)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    back = np.full(len(data), _ODD_INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = (sums[ends - 1] - sums[starts - 1]) * back[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def word_counts(texts: list[bytes], fold: np.ndarray = SPACED) -> np.ndarray:
    """The number of words of each text."""
    inside = fold[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)] != OUTSIDE
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths + 1)])))


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the index of the word each starts at."""
    total = len(words.hashes)
    if total < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = words.hashes[: total - n + 1] * _PLACE[0]
    for j in range(1, n):
        out = out + words.hashes[j : total - n + 1 + j] * _PLACE[j]
    whole = np.ones(len(out), bool)
    for end in words.first[1:]:
        whole[max(0, end - n + 1) : end] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes; sorting short arrays is several times faster than ``np.unique``, which fills a hash table."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct ``n``-word shingles of each text; a shorter text's words make one shingle."""
    words = word_hashes(texts)
    hashes, at = grams(words, n)
    bounds = np.searchsorted(at, words.first)
    out = []
    for i in range(len(texts)):
        count = words.first[i + 1] - words.first[i]
        if 0 < count < n:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            out.append(mix((own * _PLACE[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            out.append(distinct(hashes[bounds[i] : bounds[i + 1]]))
    return out
