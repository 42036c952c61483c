"""Word shingles of many texts at once, as arrays of hashes.

Words are runs of letters, digits and non-ASCII characters in lower case. The
hashes come from running sums over the bytes of a whole batch, so that no
Python code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS_PER_SHINGLE = 5
BATCH_BYTES = 500_000
_rng = np.random.default_rng(7)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _rng.integers(1, 1 << 63, WORDS_PER_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of a 64-bit base."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def in_batches(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Groups of whole texts of about BATCH_BYTES, each with the index of its first text."""
    start, size, group = 0, 0, []
    for text in texts:
        group.append((text or "").lower().encode("utf-8", "replace"))
        size += len(group[-1])
        if size >= BATCH_BYTES:
            yield start, group
            start, size, group = start + len(group), 0, []
    if group:
        yield start, group


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit shingle hashes and the index of the text each comes from, sorted by text and hash.

    A text of fewer words than a shingle has one shingle of all its words; a
    text without words has none. Repeated shingles are repeated in the result.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    padded = np.concatenate([words, np.zeros(WORDS_PER_SHINGLE - 1, np.uint64)])
    owner = np.concatenate([text, np.full(WORDS_PER_SHINGLE - 1, -1)])
    n, joined = len(words), np.zeros(len(words), dtype=np.uint64)
    for j, place in enumerate(PLACES):
        joined += np.where(owner[j:n + j] == text, padded[j:n + j] * place, np.uint64(0))
    first = np.concatenate([[True], text[1:] != text[:-1]])
    whole = (owner[WORDS_PER_SHINGLE - 1:] == text) | (first & (owner[WORDS_PER_SHINGLE - 1:] != text))
    keys = np.sort((text[whole].astype(np.uint64) << np.uint64(32)) | (mix(joined[whole]) >> np.uint64(32)))
    return keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)
