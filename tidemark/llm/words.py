"""Words of many texts as 64-bit hashes, computed over whole blocks of bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 17  # bytes hashed at a time, which bounds the arrays in memory


def byte_table(apart: bytes) -> bytes:
    """Byte to byte: A-Z to a-z, the bytes in ``apart`` to NUL, which ends words."""
    table = bytearray(range(256))
    table[0] = 255  # a NUL in a text stands for a byte that UTF-8 never uses
    table[65:91] = range(97, 123)
    for c in apart:
        table[c] = 0
    return bytes(table)


# Words as runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\v\f\r")
# Words without ASCII punctuation.
BARE = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
# By number of bytes that belong to a word: the mask of its part of eight bytes.
MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes."""
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def _block(texts: list[bytes], table: bytes) -> list[np.ndarray]:
    data = (b" ".join(texts) + b" ").translate(table.replace(b" ", b"\0")) + bytes(8)
    inside = np.frombuffer(data, np.uint8) != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.concatenate([[0], edges]) if inside[0] else edges
    starts, stops = edges[::2], edges[1::2]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    left = stops - starts
    hashes = mix(left.astype(np.uint64) + (eights[starts] & MASKS[np.minimum(left, 8)]) * MIX)
    at = np.flatnonzero(left > 8)
    done = 8
    while len(at):  # longer words, eight more bytes at a time
        part = eights[starts[at] + done] & MASKS[np.minimum(left[at] - done, 8)]
        hashes[at] = mix(hashes[at] + part)
        done += 8
        at = at[left[at] > done]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def word_hashes(texts: Iterable[str | None], table: bytes = SPACED) -> Iterator[np.ndarray]:
    """For each text, in order, the hashes of its words; NULL has none."""
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "replace"))
        size += len(block[-1])
        if size >= BLOCK:
            yield from _block(block, table)
            block, size = [], 0
    if block:
        yield from _block(block, table)


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, which bounds the memory of what is made from each."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows].reset_index(drop=True)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if it is shorter; none without words."""
    length = min(length, len(words))
    if not length:
        return words
    code = words[:len(words) - length + 1]
    for i in range(1, length):
        code = mix(code) + words[i:len(words) - length + 1 + i]
    return mix(code + np.uint64(length))
