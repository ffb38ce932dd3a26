"""Word shingles of texts as 64-bit hashes, and similarity sketches of their sets."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from vitrine.llm.common import encode

EMPTY = np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Unrelated odd multipliers, one for each place in a window.
PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive items, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return EMPTY
    total = hashes[:n] * PLACES[0]
    for k in range(1, size):
        total += hashes[k:k + n] * PLACES[k]
    return mix(total)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct shingles of the words, with A-Z in lower case.

    A text of fewer than ``size`` words has one shingle, of all its words; a text
    without words has none.
    """
    hashes = word_hashes(encode(text).lower().split())
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else EMPTY


def fast_similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes: ``size`` values, at most 128, all filled.

    In each round every item falls into a random bin with a random value, and a bin
    keeps the least value of the first round that reached it.  After ``size`` rounds,
    round ``size + k`` puts all items into bin ``k``, so no bin stays empty.  Two sets
    agree in each value with a probability equal to their Jaccard similarity, and the
    share of agreeing values concentrates like that of independent samples.

    The round's number leads each value, so the least value of several rounds at once
    is that of the first; enough rounds to fill all bins are usually one such batch.
    """
    sketch = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    done, batch = 0, 1 + int(size * (np.log(size) + 2) / len(items))
    while done < 2 * size:
        steps = np.arange(done, min(done + batch, 2 * size), dtype=np.uint64)
        drawn = mix(items[None, :] + ((steps + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))[:, None])
        bins = (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        if steps[-1] >= size:
            bins = np.where(steps[:, None] < size, bins, steps[:, None].astype(np.int64) - size)
        np.minimum.at(sketch, bins.ravel(), ((steps[:, None] << np.uint64(56)) | (drawn >> np.uint64(8))).ravel())
        done += len(steps)
        if sketch.max() >> np.uint64(56) < done:
            break
    return sketch


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union, in whole numbers."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    places = np.searchsorted(large, small)
    places[places == len(large)] = 0
    common = int((large[places] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
