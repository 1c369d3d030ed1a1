"""Words of many texts at once, as arrays.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
A-Z are lower-cased. Word bytes are told apart byte by byte, which holds in
UTF-8, so whole batches are cut without a Python loop over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 0 for bytes that part words, else the byte in lower case.
_BYTES = np.array([0 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)


@dataclass
class Words:
    """``data`` holds the words' bytes without gaps; word i ends at ``ends[i]``; text k has words ``first[k]:first[k + 1]``."""

    data: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def strings(self) -> pa.Array:
        offsets = np.concatenate(([0], self.ends)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.ends), pa.py_buffer(offsets), pa.py_buffer(self.data))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes, the same in every batch and process."""
        if not len(self.ends):
            return np.zeros(0, np.uint64)
        starts = np.concatenate(([0], self.ends[:-1]))
        place = np.arange(len(self.data)) - np.repeat(starts, self.ends - starts)
        longest = int(place.max()) + 1
        powers = np.cumprod(np.full(longest, 0x9E3779B97F4A7C15, np.uint64))
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers[place]
        if prefix:
            terms[place >= prefix] = 0
        return mix(np.add.reduceat(terms, starts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def unmix(h: np.ndarray) -> np.ndarray:
    """What ``mix`` got."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    h = (h ^ (h >> np.uint64(33))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return h ^ (h >> np.uint64(33))


def cut(texts: pa.Array) -> Words:
    """Words of an Arrow string array; null texts have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    mapped = _BYTES[raw]
    inside = mapped > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # A text's first byte begins a word even if the text before ends with one.
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    kept = np.cumsum(inside)
    first_byte = kept[starts] - 1
    data = mapped[inside]
    ends = np.append(first_byte[1:], len(data)) if len(starts) else np.zeros(0, np.int64)
    return Words(data, ends, np.searchsorted(starts, offsets))
