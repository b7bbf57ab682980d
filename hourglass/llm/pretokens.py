"""Splitting text into the pieces that byte-pair vocabularies merge within."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import cache

import regex

#: Unicode's White_Space characters, as ranges of a character class.
WHITE_SPACE = r"\x09-\x0d\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEYOND_PLANE_0 = re.compile("[\U00010000-\U0010ffff]")


@cache
def _ranges(kind: str) -> str:
    """The 16-bit characters whose Unicode category starts with ``kind``, as ranges of a character class."""
    held = [unicodedata.category(chr(i)).startswith(kind) for i in range(0x10000)] + [False]
    edges = [i for i, inside in enumerate(held) if inside != (i > 0 and held[i - 1])]
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in zip(edges[::2], edges[1::2], strict=True))


def _spelled(pattern: str, ranges: dict[str, str]) -> str:
    r"""``pattern`` with each class of ``ranges`` written out, inside and outside brackets."""
    out, inside = [], False
    for part in re.findall(r"\\p\{\w\}|\\.|.", pattern):
        inside = (inside or part == "[") and part != "]"
        held = ranges.get(part)
        out.append(part if held is None else held if inside else f"[{held}]")
    return "".join(out)


def splitter(pattern: str) -> Callable[[str], list[str]]:
    r"""A function that lists a text's matches of ``pattern``, which may use ``\p{L}``, ``\p{N}``, ``\s`` and ``\S``.

    The standard library's expressions are twice as fast as those of ``regex``
    but know no Unicode categories, so these are written out for 16-bit
    characters; texts with other characters go the slower way.
    """
    space = {r"\s": WHITE_SPACE, r"\S": "^" + WHITE_SPACE}
    fast = re.compile(_spelled(pattern, space | {r"\p{L}": _ranges("L"), r"\p{N}": _ranges("N")})).findall
    slow = regex.compile(_spelled(pattern, space)).findall

    def split(text: str) -> list[str]:
        return slow(text) if not text.isascii() and _BEYOND_PLANE_0.search(text) else fast(text)

    return split


class Remembered(dict):
    """What ``make`` gives for each word; emptied when it holds ``limit`` words, to bound a worker's memory."""

    def __init__(self, make: Callable[[str], object], limit: int = 1 << 19):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word: str):
        made = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = made
        return made
