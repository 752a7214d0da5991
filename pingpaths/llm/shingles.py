"""Hashed word shingles and MinHash values of texts, computed in numpy over whole batches.

A word is a run of characters other than space and the controls tab to carriage return; A-Z count
as a-z. A shingle is five words in a row. A text of one to four words has one shingle, all of its
words; a text without words, and null, has none. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
SEGMENT_BYTES = 1 << 18  # the arrays of one segment stay in the processor's cache

_rng = np.random.default_rng(20_240_607)
_FACTOR = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    """A random value for each byte, the same for both cases of a letter, and 0 for white space."""
    values = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[[32, *range(9, 14)]] = 0
    return values


_VALUES = _byte_values()
_PLACES = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_LENGTHS = _rng.integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64)


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64, for at least n places."""
    if n <= SEGMENT_BYTES:
        n = SEGMENT_BYTES
        if n not in _power_tables:
            _power_tables[n] = _powers(_FACTOR, n), _powers(pow(_FACTOR, -1, 1 << 64), n)
        return _power_tables[n]
    return _powers(_FACTOR, n), _powers(pow(_FACTOR, -1, 1 << 64), n)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of every word of UTF-8 text."""
    codes = np.frombuffer(data, np.uint8)
    hashes, starts, begin = [], [], 0
    while begin < len(codes):
        end = min(begin + SEGMENT_BYTES, len(codes))
        if end < len(codes):  # cut after white space; a word longer than a segment stays whole
            blank = np.flatnonzero(_VALUES[codes[begin:end]] == 0)
            while not len(blank) and end < len(codes):
                more = min(end + SEGMENT_BYTES, len(codes))
                blank = np.flatnonzero(_VALUES[codes[end:more]] == 0) + (end - begin)
                end = more
            end = begin + int(blank[-1]) + 1 if len(blank) else len(codes)
        values = _VALUES[codes[begin:end]]
        inside = values != 0
        first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if inside[0]:
            first = np.concatenate([[0], first])
        if len(first):
            up, down = _power_table(len(values))
            sums = np.add.reduceat(values * up[:len(values)], first)
            hashes.append(mixed(sums * down[first]))
            starts.append(first + begin)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the texts in order, and where each text's shingles start (one more at the end)."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    text_starts = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    words, word_starts = word_hashes(b" ".join(encoded) + b" ")
    edges = np.searchsorted(word_starts, text_starts)
    counts = np.diff(edges)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for place in range(SHINGLE_WORDS):
        sums += padded[place:place + len(words)] * _PLACES[place]
    sums += _LENGTHS[SHINGLE_WORDS]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[edges[i]:edges[i + 1]]
        sums[edges[i]] = np.append(own * _PLACES[:len(own)], _LENGTHS[len(own)]).sum()
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    take = np.arange(starts[-1]) + np.repeat(edges[:-1] - starts[:-1], sizes)
    return mixed(sums[take]), starts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    hashes, starts = shingle_hashes(texts)
    return [_distinct(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def slices(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[slice]:
    """Parts of the list whose texts add up to about so many characters, to bound the memory of a step."""
    begin, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def minhashes(hashes: np.ndarray, starts: np.ndarray, functions: int, seed: int = 1) -> np.ndarray:
    """One row for each text with the least value of its shingles under every hash function.

    Texts without shingles get rows of the largest value.
    """
    draw = np.random.default_rng(seed)
    factors = draw.integers(1, 1 << 63, functions, dtype=np.uint64) | np.uint64(1)
    masks = draw.integers(1, 1 << 63, functions, dtype=np.uint64)
    out = np.full((len(starts) - 1, functions), np.iinfo(np.uint32).max, np.uint32)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        for k in range(functions):
            values = ((hashes ^ masks[k]) * factors[k] >> np.uint64(32)).astype(np.uint32)
            out[full, k] = np.minimum.reduceat(values, starts[:-1][full])
    return out
