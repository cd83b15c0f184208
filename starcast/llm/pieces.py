"""Splitting text into the pieces that byte-level BPE encodes one by one, with a cache of their ids.

Words repeat, so a worker encodes each distinct word once and then only looks it up. The
cache is bounded; ids come out packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import regex

# The pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern in terms of the standard library, which is twice as fast. The two agree on
# the characters below; a text with any other one takes the full pattern.
_PLAIN = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_UNUSUAL = re.compile("[^\\x00-\\x1b\\x20-\\x84\\x86-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-\\u024f\\u2010-\\u2027\\u20ac]")
_FULL = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                      .replace(r"\S", r"\P{White_Space}"))
# A single space between two other characters always starts a piece, so a text may be cut before it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# White space other than the space and the line feed.
_RARE_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

SEGMENT_CHARS = 1 << 20
CACHED_WORDS = 400_000

Ids = tuple[np.ndarray, np.ndarray]  # ids of several strings end to end, and how many each has


def split(text: str) -> list[str]:
    """The pieces of ``text``; joined, they give it back."""
    return _PLAIN.findall(text) if _UNUSUAL.search(text) is None else _FULL.findall(text)


def cut_words(text: str) -> list[str]:
    """``text`` cut at every single space between two other characters."""
    plain = not (text[:1].isspace() or text[-1:].isspace() or "  " in text or " \n" in text or "\n " in text
                 or _RARE_SPACE.search(text))
    return text.split(" ") if plain else _CUT.split(text)


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where a piece starts."""
    at = 0
    while len(text) - at > size and (cut := _CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def take(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The parts of ``ids`` that begin at ``starts``, end to end."""
    ends = np.cumsum(counts)
    return ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


class _Known(dict):
    """Ids of the strings met so far, numbered in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)  # entry i + 1: where the ids of string i end
        self._uses = np.zeros(0, np.int64)

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def look_up(self, keys: Iterable[str], encode_new: Callable[[list[str]], Ids]) -> Ids:
        """Ids of each key; those not met before are encoded first, all at once."""
        known = len(self)
        at = np.fromiter(map(self.__getitem__, keys), np.int64)
        if self.new:
            new, self.new = self.new, []
            ids, counts = encode_new(new)
            ends = self._ends[known] + np.cumsum(counts)
            if len(self) >= len(self._ends):
                self._ends = np.concatenate([self._ends, np.zeros(len(self), np.int64)])
            if ends[-1] > len(self._ids):
                self._ids = np.concatenate([self._ids, np.empty(int(ends[-1]), np.uint32)])
            self._ids[self._ends[known]:ends[-1]] = ids
            self._ends[known + 1:len(self) + 1] = ends
        uses = np.bincount(at, minlength=len(self))
        uses[:len(self._uses)] += self._uses
        self._uses = uses
        counts = self._ends[at + 1] - self._ends[at]
        return take(self._ids, self._ends[at], counts), counts

    def forget_rare(self) -> None:
        """Keep the more used half at most; most strings of a corpus occur only once."""
        least = max(2, int(np.median(self._uses)) + 1)
        kept = np.flatnonzero(self._uses >= least)
        counts = self._ends[kept + 1] - self._ends[kept]
        self._ids, self._ends = take(self._ids, self._ends[kept], counts), np.r_[0, np.cumsum(counts)]
        self._uses = self._uses[kept] // 2
        keys = list(self)
        self.clear()
        self.update(zip((keys[i] for i in kept.tolist()), range(len(kept))))


class PieceEncoder:
    """Encodes texts with ``encode_new``, which gives the ids of a list of distinct pieces."""

    def __init__(self, encode_new: Callable[[list[str]], Ids]):
        self._encode_new = encode_new
        self._words, self._pieces = _Known(), _Known()

    def _encode_words(self, words: list[str]) -> Ids:
        """Ids of each word together with the space before it."""
        pieces = split(" " + " ".join(words))
        ids, counts = self._pieces.look_up(pieces, self._encode_new)
        # Every word ends where a piece ends.
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
        last = np.searchsorted(np.cumsum(np.fromiter(map(len, pieces), np.int64)), word_ends)
        return ids, np.diff(np.cumsum(counts)[last], prepend=0)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        for known in (self._words, self._pieces):
            if len(known) > CACHED_WORDS:
                known.forget_rare()
        words = [cut_words(t) for t in texts]
        first = [split(w.pop(0)) for w in words]
        parts = []
        for lists, known, encode_new in ((first, self._pieces, self._encode_new),
                                         (words, self._words, self._encode_words)):
            ids, counts = known.look_up(chain.from_iterable(lists), encode_new)
            ends = np.r_[0, np.cumsum(counts)][np.cumsum([0, *map(len, lists)])] * 4
            parts.append((ids.astype("<u4", copy=False).tobytes(), ends.tolist()))
        (a, a_ends), (b, b_ends) = parts
        for i in range(len(texts)):
            yield a[a_ends[i]:a_ends[i + 1]] + b[b_ends[i]:b_ends[i + 1]]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, in order; a null text gives no ids."""
        group: list[str] = []
        chars = 0
        for text in texts:
            text = text or ""
            if len(text) > SEGMENT_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
                yield b"".join(next(self._encode_group([part])) for part in segments(text))
                continue
            group.append(text)
            chars += len(text)
            if chars > SEGMENT_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)
