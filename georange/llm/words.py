"""Word hashes of whole texts, computed with numpy on Arrow batches.

Texts stay in their Arrow buffer: words are found by byte class and hashed by
prefix sums, so no Python object is made per word.  Every byte of a multi-byte
UTF-8 character lies above 0x7F, which makes byte classes exact for the word
patterns used here.  Two different words get equal 64-bit hashes with a chance
of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; temporaries take about 60 times as much at worst.
PIECE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but space and the controls 0x09 to 0x0D.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of digits, lower-cased ASCII letters and non-ASCII characters.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
#: Factors of the first, second and third word in the hash of an n-gram.
MULTIPLIERS = np.array([pow(_MULTIPLIER, 2 * i + 1, 1 << 64) for i in range(3)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CODES = mix((_BYTES + 1).astype(np.uint64) * np.uint64(_MULTIPLIER))
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]  # A-Z count as a-z
_UP = _powers(_MULTIPLIER, PIECE_BYTES)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), PIECE_BYTES)


@dataclass
class Words:
    """Words of a batch of texts in order.

    ``hashes``, ``starts`` and ``ends`` have one entry per word (byte positions
    count from the first text's first byte); text ``i`` has the words
    ``offsets[i]`` to ``offsets[i + 1]`` and begins at byte ``text_starts[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (one more entry than texts); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Hash every word of every text, with A-Z read as a-z."""
    data, bounds = text_bytes(texts)
    found: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        to = min(at + PIECE_BYTES, len(data))
        if to < len(data):  # end the piece after its last separator
            breaks = np.flatnonzero(~word_bytes[data[at:to]])
            inner = bounds[np.searchsorted(bounds, to, "right") - 1]
            cut = max(at + int(breaks[-1]) + 1 if len(breaks) else at, int(inner))
            if cut <= at:  # one word longer than a piece
                found.append(_long_word(data, bounds, at, word_bytes))
                at = int(found[-1][2][0])
                continue
            to = cut
        found.append(_piece(data, bounds, at, to, word_bytes))
        at = to
    hashes, starts, ends = (
        np.concatenate([f[i] for f in found]) if found else np.zeros(0, kind)
        for i, kind in enumerate((np.uint64, np.int64, np.int64))
    )
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), bounds)


def _piece(data, bounds, at, to, word_bytes):
    part = data[at:to]
    inside = np.zeros(len(part) + 2, bool)
    inside[1:-1] = word_bytes[part]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, to)] - at
    edges = edges[(edges > 0) & (edges < len(part))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_CODES[part] * _UP[: len(part)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _DOWN[starts])
    return hashes, starts + at, ends + at


def _long_word(data, bounds, at, word_bytes):
    """The word at ``at`` that is longer than a piece, hashed piece by piece."""
    stop = int(bounds[np.searchsorted(bounds, at, "right")])
    end, total, shift = at, 0, 1
    while end < stop:
        part = data[end : min(end + PIECE_BYTES, stop)]
        out = np.flatnonzero(~word_bytes[part])
        part = part[: out[0]] if len(out) else part
        total += int((_CODES[part] * _UP[: len(part)]).sum(dtype=np.uint64)) * shift
        shift = shift * pow(_MULTIPLIER, len(part), 1 << 64) % (1 << 64)
        end += len(part)
        if len(out):
            break
    return mix(np.array([total % (1 << 64)], np.uint64)), np.array([at]), np.array([end])


def grams_at(hashes: np.ndarray, at: np.ndarray | slice, n: int) -> np.ndarray:
    """Hashes of the ``n`` consecutive words that begin at each position of ``at``."""
    total = 0
    for i in range(n):  # an order-dependent sum
        words = hashes[at.start + i : at.stop + i] if isinstance(at, slice) else hashes[at + i]
        total = total + words * np.uint64(pow(_MULTIPLIER, 2 * i + 1, 1 << 64))
    return mix(total)


def ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words within one text, and the first word of each."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets))[:size] - np.arange(size)
    at = np.flatnonzero(left >= n)
    return grams_at(hashes, slice(0, size), n)[at], at


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` bytes each, or one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
