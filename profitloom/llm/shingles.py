"""Hashes of word shingles and their DartMinHash signatures, for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
COORDINATES = 512  # a power of two
PIECE = 1 << 14
BANDS, BAND_ROWS = 26, 5
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A thorough 64-bit mixing step (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_cells(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, and how many each text has.

    A shingle is ``SHINGLE_WORDS`` consecutive words, or all words of a shorter text; words are runs of
    anything but ASCII white space.  The n-th repeat of a shingle in a text has a hash of its own, so
    sets of hashes compare like weighted sets.  A null text or one without words has none."""
    data = np.frombuffer("\n".join([x or "" for x in texts]).encode() + b"\n", np.uint8)
    lengths = np.fromiter((len((x or "").encode()) for x in texts), np.int64, len(texts))
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    ends = np.flatnonzero(white & np.concatenate([[False], ~white[:-1]]))
    powers = np.full(len(data), WORD_BASE, np.uint64)
    powers[:1] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    inverse = np.full(len(data), pow(WORD_BASE, -1, 1 << 64), np.uint64)
    inverse[:1] = 1
    inverse = np.multiply.accumulate(inverse)
    words = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    owner = np.searchsorted(np.cumsum(lengths + 1), starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    made = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), made)
    at = firsts[text] + np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    last = (firsts + counts)[text]
    shingles = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else shingles
        shingles = shingles * np.uint64(3) + np.where(at + k < last, word, np.uint64(0))
        shingles = (shingles << np.uint64(7)) ^ mix(shingles)
    order = np.lexsort([shingles, text])
    same = np.concatenate([[False], (np.diff(shingles[order]) == 0) & (np.diff(text[order]) == 0)])[: len(text)]
    run = np.arange(len(text)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(text))))
    return mix(shingles[order] + run.astype(np.uint64) * GOLDEN), made


def dart_signatures(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Earliest dart of each coordinate for each set of cells, (texts, COORDINATES); infinite for empty sets.

    Hashed darts hit every cell in a Poisson process of its own, each at a rank and on a coordinate.
    Only darts up to a rank are thrown, chosen so that a set's cells together catch enough
    for every coordinate; sets with a coordinate left empty get another go with twice the rank."""
    best = np.full((len(counts), COORDINATES), np.inf)
    ends = np.cumsum(counts)
    wanted = COORDINATES * (np.log(COORDINATES) + 2)
    todo, reach = np.flatnonzero(counts), np.zeros(len(counts))
    reach[todo] = wanted / 2.0 ** (np.floor(np.log2(counts[todo]) * 4) / 4)
    while len(todo):
        for limit in np.unique(reach[todo]):
            own = todo[reach[todo] == limit]
            text = np.repeat(own, counts[own])
            cell = cells[np.arange(len(text)) + np.repeat(ends[own] - np.cumsum(counts[own]), counts[own])]
            step = max(1, min(256, int(limit + limit**0.5)))
            rows = max(1, PIECE // step)
            for at in range(0, len(cell), rows):  # pieces that stay in the processor's cache
                _throw(best.reshape(-1), cell[at : at + rows], text[at : at + rows] * COORDINATES, limit, step)
        todo = todo[np.isinf(best[todo]).any(axis=1)]
        reach[todo] *= 2
    return best


def _throw(best: np.ndarray, cell: np.ndarray, place: np.ndarray, limit: float, step: int) -> None:
    """Throw all darts of rank ``limit`` or less at some cells, ``step`` at a time; ``place`` is where a cell's set starts in ``best``."""
    rank, thrown = np.zeros(len(cell)), 0
    while len(cell):
        h = mix(cell[:, None] + np.arange(thrown + 1, thrown + step + 1, dtype=np.uint64) * GOLDEN)
        # Gaps between a cell's darts are exponential: the logarithm of a uniform number.
        ranks = -np.log(((h >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        ranks[:, 0] += rank
        if step > 1:
            np.cumsum(ranks, axis=1, out=ranks)
        inside = ranks <= limit
        hits = np.flatnonzero(inside)
        coordinate = (h.reshape(-1)[hits] & np.uint64(COORDINATES - 1)).astype(np.int64)
        np.minimum.at(best, np.repeat(place, inside.sum(axis=1)) + coordinate, ranks.reshape(-1)[hits])
        more = inside[:, -1]
        cell, place, rank, thrown = cell[more], place[more], ranks[more, -1], thrown + step


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    bits = mix(np.ascontiguousarray(signatures[:, : BANDS * BAND_ROWS]).view(np.uint64)).reshape(-1, BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64) * GOLDEN + np.zeros((len(bits), 1), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + bits[:, :, k])
    return keys.view(np.int64)


def sketch_bytes(signatures: np.ndarray) -> np.ndarray:
    """One byte per coordinate: equal for equal darts, else equal once in 256 times."""
    return (mix(np.ascontiguousarray(signatures).view(np.uint64)) >> np.uint64(56)).astype(np.uint8)
