"""Split batches of texts into words or segments, as positions and 64-bit hashes.

The texts of an Arrow column lie one after the other in one UTF-8 buffer, so a batch is
split and hashed with a few NumPy passes over its bytes, without a Python object per word.
The hash of a span joins two polynomials over its bytes, modulo two primes, taken from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes hashed in one pass; keeps the work arrays of a pass small.
CHUNK_BYTES = 1 << 20

# The two largest primes below 2^31, and a number whose powers weigh the bytes.
PRIMES = (2_147_483_647, 2_147_483_629)
_BASE = 1_640_531_527
_codes = np.random.default_rng(7).integers(1, PRIMES[1], (2, 256), np.uint64)
_lower_codes = _codes.copy()
_lower_codes[:, 65:91] = _codes[:, 97:123]
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _powers_of(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint32)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more].astype(np.uint64) * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out


def _grow_powers(n: int) -> None:
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[:] = [(_powers_of(_BASE, p, size), _powers_of(pow(_BASE, -1, p), p, size)) for p in PRIMES]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or one longer text alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes between white space, texts kept apart."""
    inside = np.append(~WHITE[raw], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    starts = np.flatnonzero(first)
    last = inside[:-1] & (~inside[1:] | first[1:])
    return starts, np.flatnonzero(last) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; ``lower`` takes A-Z as a-z."""
    _grow_powers(len(raw) + 1)
    found = np.zeros(len(starts), np.uint64)
    for code, prime, (up, down) in zip(_lower_codes if lower else _codes, PRIMES, _powers):
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(code[raw] * up[: len(raw)] % np.uint64(prime), out=sums[1:])
        part = (sums[ends] - sums[starts]) % np.uint64(prime) * down[starts] % np.uint64(prime)
        found = (found << np.uint64(32)) + part
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def flatten(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices first[i], first[i] + 1, ... of ``length[i]`` entries each, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(first - before, length) + np.arange(int(length.sum()))


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in order, and how many each list has."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(lengths.sum())), lengths


class SpanTable:
    """Remembers a list of numbers for each distinct span, so it is worked out once per worker.

    ``work`` takes the byte strings of new spans and returns one sequence of ints for each.
    Spans are known by their bytes. Beyond ``most_spans`` spans or ``most`` numbers, the table forgets
    those that only one batch held, or all if others fill half of it. This bounds its memory (about
    250 bytes a span, for words) whatever the texts hold.
    """

    def __init__(self, work, most_spans: int = 200_000, most: int = 4_000_000):
        self.work, self.most_spans, self.most = work, most_spans, most
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.first, self.length = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.flat, self.used = np.zeros(4096, np.int32), 0
        # Spans that were looked up again after they were learned.
        self.again = np.zeros(1024, bool)

    def _forget(self) -> None:
        kept = np.flatnonzero(self.again[: len(self.rows)])
        first, length = self.first[kept], self.length[kept]
        if 2 * len(kept) > self.most_spans or 2 * length.sum() > self.most:
            return self._clear()
        # Rows are numbered in the order in which the spans were learned.
        spans, flat = list(self.rows), self.flat[flatten(first, length)]
        self.rows = {spans[i]: n for n, i in enumerate(kept.tolist())}
        self.first[: len(kept)], self.length[: len(kept)] = np.cumsum(length) - length, length
        self.flat[: len(flat)], self.used = flat, len(flat)
        self.again[:] = False

    def learn(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of new spans in order, and how many each span has."""
        return joined(self.work(spans))

    def __call__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of the spans in order, and how many each span has."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if self.used > self.most or len(self.rows) > self.most_spans:
            self._forget()
        edges = np.zeros(len(raw) + 1, np.int8)
        edges[starts] += 1
        edges[ends] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
        # Arrow finds the distinct byte strings of the batch; only these are looked up.
        spans = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(raw[inside])]).dictionary_encode()
        distinct = spans.dictionary.to_pylist()
        known = np.fromiter(map(self.rows.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(known < 0)
        self.again[known[known >= 0]] = True
        if len(unknown):
            new = [distinct[i] for i in unknown.tolist()]
            numbers, lengths = self.learn(new)
            total, n = len(numbers), len(self.rows)
            while n + len(new) > len(self.first):
                self.first, self.length, self.again = (np.append(a, np.zeros_like(a)) for a in (self.first, self.length, self.again))
            if self.used + total > len(self.flat):
                self.flat = np.append(self.flat, np.zeros(max(len(self.flat), total), np.int32))
            self.flat[self.used : self.used + total] = numbers
            self.first[n : n + len(new)] = self.used + np.cumsum(lengths) - lengths
            self.length[n : n + len(new)] = lengths
            self.used += total
            self.rows.update(zip(new, range(n, n + len(new))))
            known[unknown] = np.arange(n, n + len(new))
        rows = known[spans.indices.to_numpy()]
        length = self.length[rows]
        return self.flat[flatten(self.first[rows], length)], length
