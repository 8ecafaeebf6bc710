"""Words of whole texts as arrays of 64-bit hashes, for use inside Spark tasks.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Texts are
handled in slices of bounded size, so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 4_000_000
SLICE_TEXTS = 4096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 21:
            _powers[name] = have
    return have[:n]


class Words:
    """The words of several texts: ``hashes`` in order, text ``i`` holding ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, tails: np.ndarray | None = None):
        self.hashes = hashes
        self.tails = np.zeros(len(hashes), np.uint16) if tails is None else tails  # the last two bytes of each word
        self.bounds = bounds
        self.counts = np.diff(bounds)
        self._prefix: np.ndarray | None = None

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spans(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """A hash of each word sequence ``start:start + length``, equal for equal sequences."""
        n = len(self.hashes)
        if self._prefix is None:
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(self.hashes * _power("up", _MULTIPLIER, n), out=self._prefix[1:])
        inside = self._prefix[start + length] - self._prefix[start]
        return mix(inside * _power("down", _INVERSE, n)[start] + np.asarray(length, np.uint64))


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of ``texts`` (null: no words); ``lower`` first lower-cases A-Z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    first[cuts] = inside[cuts]  # a text's first word is not joined to the text before it
    starts = np.nonzero(first)[0]
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data, inside, offsets, starts = data[starts[0] :], inside[starts[0] :], offsets - starts[0], starts - starts[0]
    room = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, room)
    values = _BYTE_VALUES[data] * _power("up", _MULTIPLIER, int(place.max()) + 1)[place]
    values[~inside] = 0
    hashes = mix(np.add.reduceat(values, starts))
    last = starts + np.add.reduceat(inside, starts, dtype=np.int64) - 1
    tails = data[last].astype(np.uint16) | (np.where(last > starts, data[last - 1], 0).astype(np.uint16) << 8)
    return Words(hashes, np.searchsorted(starts, offsets), tails)


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES, most_texts: int = SLICE_TEXTS) -> Iterator[tuple[int, int]]:
    """Ranges ``(from, to)`` of ``texts`` of bounded size; a longer single text has a range of its own."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and (held + size > most_bytes or i - start >= most_texts):
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def split_words(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").split()
