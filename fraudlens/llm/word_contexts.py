"""Predict the words of texts from the two words before them, by logistic mixing of bit predictors.

Common words are symbols with a binary code, short for frequent ones. Every other word is one
more symbol, whose spelling another model scores. Each bit of a code is predicted three times:
from the share of each side in the whole corpus, after the last word, and after the last two.
The last two predictors look up hashed contexts and fall back on the shorter context where they
have seen little. Their predictions are mixed in the logistic domain. How often both contexts were
seen selects the weights, which are learned online with a word's own occurrence left out. A last
table refines the mixed prediction by how often it came true.

The words of a corpus are dealt to tasks by the word before them, so that a context's counts meet
in one task, and the number of tasks and of contexts grows with the corpus. The followers of a
word too common for one task are split by the word before it, and those of a pair of two such
words by text; each part then learns from its own share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.llm.words import mix

# A word as a context takes 21 bits: a symbol, or a hash above all symbols.
SYMBOL_BITS = 20
CONTEXT_BITS = SYMBOL_BITS + 1
CONTEXT = (1 << CONTEXT_BITS) - 1
WORDS_PER_TASK = 1 << 20
# A word that occurs more often has its followers split.
WORDS_PER_CONTEXT = 1 << 18
# Occurrences that a longer context needs to weigh as much as the shorter one.
TRUST = 1.0
# Steps of how often a context was seen; each pair of steps has its own weights.
SEEN = (0.5, 1.5, 3.5, 12, 100)
LEVELS = np.digitize(np.arange(128), SEEN)
GATES = (len(SEEN) + 1) ** 2
BINS = 32
RATE = 0.2
GRAMS_PER_STEP = 4096
GRAMS_PER_BATCH = 1 << 15
GRAMS_PER_PIECE = 1 << 17


class CodeTree:
    """A Huffman code over symbols of given weights, as the way from each symbol up to the root."""

    def __init__(self, weights: np.ndarray):
        n = len(weights)
        order = np.argsort(weights, kind="stable")
        self.up, self.side = np.full(2 * n - 1, -1, np.int32), np.zeros(2 * n - 1, np.int8)
        leaves, joined, ones = weights[order].tolist(), [], []
        i = j = 0
        up, side, names = [-1] * (2 * n - 1), [0] * (2 * n - 1), order.tolist()
        for k in range(n - 1):
            pair = []
            for bit in (0, 1):
                if i < n and (j >= len(joined) or leaves[i] <= joined[j]):
                    at, weight, i = names[i], leaves[i], i + 1
                else:
                    at, weight, j = n + j, joined[j], j + 1
                up[at], side[at] = n + k, bit
                pair.append(weight)
            joined.append(pair[0] + pair[1])
            ones.append(pair[1] / joined[-1])
        self.up[:], self.side[:] = up, side
        # The share of side 1 at each inner node.
        self.ones = np.concatenate([np.zeros(n), ones]).astype(np.float32)

    def bits(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every bit of the symbols' codes: the symbol's row, the node and the side taken."""
        rows, at, found = np.arange(len(symbols)), symbols, []
        while len(rows):
            up = self.up[at]
            go = up >= 0
            rows, side, at = rows[go], self.side[at[go]], up[go]
            found.append((rows, at, side))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (rows, rows, rows)


def grams(symbols: np.ndarray, hashes: np.ndarray, rare: int, firsts: np.ndarray, end: int) -> np.ndarray:
    """Each word with the two before it in one number. ``symbols`` of texts one after the other are
    ``rare`` for words without one; ``firsts`` marks the texts' first words, which follow ``end``."""
    spelled = (1 << SYMBOL_BITS) | (mix(hashes.view(np.uint64)) & np.uint64((1 << SYMBOL_BITS) - 1)).astype(np.int64)
    context = np.where(symbols == rare, spelled, symbols)
    last = np.where(firsts, end, np.roll(context, 1))
    before = np.where(firsts, end, np.roll(last, 1))
    return (before << 2 * CONTEXT_BITS) | (last << CONTEXT_BITS) | symbols


def deal(found: np.ndarray, often: np.ndarray, salt: np.ndarray, tasks: int) -> np.ndarray:
    """The task of each gram; ``often`` is how often each symbol occurs in the corpus."""
    last, before = (found >> CONTEXT_BITS) & CONTEXT, found >> 2 * CONTEXT_BITS
    times = [np.where(c < len(often), often[np.minimum(c, len(often) - 1)], 1) for c in (last, before)]
    split, both = (np.maximum(-(-t // WORDS_PER_CONTEXT), 1).astype(np.uint64) for t in (times[0], np.minimum(*times)))
    part = mix(before.astype(np.uint64) | ((salt % both) << np.uint64(CONTEXT_BITS))) % split
    return (mix(last.astype(np.uint64) | (part << np.uint64(CONTEXT_BITS))) % np.uint64(tasks)).astype(np.int32)


class ContextMixer:
    """Counts of some contexts, the mixing weights and the refining table."""

    def __init__(self, tree: CodeTree):
        self.tree = tree
        self.weights = np.tile(np.array([0.0, 0.1, 0.9]), (GATES, 1))
        self.came_true = np.zeros((GATES, BINS, 2))

    def learn(self, found: np.ndarray, times: np.ndarray) -> None:
        """Count the contexts of distinct grams that occur so many times each in training texts,
        in place of those counted before, and go on learning how to mix them."""
        times = times.astype(np.float32)
        self.slot_bits = max(10, math.ceil(math.log2(8 * len(found) + 1)))
        self.counts = np.zeros((2, 2 << self.slot_bits), np.float32)
        for s in range(0, len(found), GRAMS_PER_BATCH):
            rows, _, side, slots = self._slots(found[s : s + GRAMS_PER_BATCH])
            for k in (0, 1):
                np.add.at(self.counts[k], slots[k] | side, times[s : s + GRAMS_PER_BATCH][rows])
        # In the order of a hash, so that every step sees all kinds of contexts.
        order = np.argsort(mix(found.astype(np.uint64)))
        for s in range(0, len(order), GRAMS_PER_STEP):
            self._step(found[order[s : s + GRAMS_PER_STEP]], times[order[s : s + GRAMS_PER_STEP]])

    def _slots(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Per bit its gram's row, its node, the side taken, and the place of side 0 in each context's counts."""
        rows, node, side = self.tree.bits(found & CONTEXT)
        at, shift = node.astype(np.uint64) << np.uint64(2 * CONTEXT_BITS), np.uint64(64 - self.slot_bits)
        places = [(mix(c.astype(np.uint64)[rows] ^ at) >> shift).astype(np.int64) << 1 for c in ((found >> CONTEXT_BITS) & CONTEXT, found >> CONTEXT_BITS)]
        return rows, node, side, places

    def _inputs(self, found: np.ndarray, left_out: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """Per bit its gram's row, the side taken, each predictor's stretched chance of side 1, and the gate."""
        rows, node, side, places = self._slots(found)
        p = np.clip(self.tree.ones[node], 1e-6, 1 - 1e-6)
        gate, inputs = 0, [np.log(p / (1 - p))]
        for counts, at in zip(self.counts, places):
            zeros, ones = counts[at], counts[at | 1]
            if left_out:
                zeros, ones = np.maximum(zeros - left_out * (1 - side), 0), np.maximum(ones - left_out * side, 0)
            seen = (zeros + ones).astype(np.float32)
            p = np.clip((ones.astype(np.float32) + TRUST * p) / (seen + TRUST), 1e-6, 1 - 1e-6)
            inputs.append(np.log(p / (1 - p)))
            gate = gate * (len(SEEN) + 1) + LEVELS[np.minimum(seen, len(LEVELS) - 1).astype(np.int16)]
        return rows, side, inputs, gate

    def _mix(self, inputs: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights.T.astype(np.float32)
        z = np.clip(sum(w[gate] * x for w, x in zip(weights, inputs)), -14, 14)
        return 1 / (1 + np.exp(-z.astype(np.float64))), np.clip((z + 8) * (BINS / 16), 0, BINS - 1).astype(np.int64)

    def _step(self, found: np.ndarray, times: np.ndarray) -> None:
        rows, side, inputs, gate = self._inputs(found, 1.0)
        share = times[rows]
        p, level = self._mix(inputs, gate)
        self.came_true += np.bincount((gate * BINS + level) * 2 + side, share, self.came_true.size).reshape(self.came_true.shape)
        error, total = (side - p) * share, np.bincount(gate, share, GATES)
        self.weights += RATE * np.stack([np.bincount(gate, error * x, GATES) for x in inputs], 1) / np.maximum(total, 100)[:, None]

    def log10(self, found: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last word after the two before it."""
        out, seen = np.zeros(len(found)), self.came_true.sum(2)
        # What came true has a quarter of the say where enough was seen to tell.
        trust = np.where(seen > 1000, 0.25, 0).ravel()
        true = ((self.came_true[:, :, 1] + 0.02) / (seen + 0.04)).ravel() * trust
        for s in range(0, len(found), GRAMS_PER_BATCH):
            part = found[s : s + GRAMS_PER_BATCH]
            rows, side, inputs, gate = self._inputs(part, 0.0)
            p, level = self._mix(inputs, gate)
            at = gate * BINS + level
            p = (1 - trust[at]) * p + true[at]
            out[s : s + len(part)] = np.bincount(rows, np.log10(np.where(side == 1, p, 1 - p)), len(part))
        return out


def score_distinct(tree: CodeTree, found: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The log10 probability of each distinct gram, which occurs so many times in training texts.

    Goes through the grams in pieces that hold whole contexts, so that the counts stay small."""
    mixer, scores = ContextMixer(tree), np.zeros(len(found))
    last = mix(((found >> CONTEXT_BITS) & CONTEXT).astype(np.uint64))
    order = np.argsort(last, kind="stable")
    last = last[order]
    start = 0
    while start < len(order):
        stop = len(order) if start + GRAMS_PER_PIECE >= len(order) else int(np.searchsorted(last, last[start + GRAMS_PER_PIECE], "right"))
        piece = order[start:stop]
        learned = piece[times[piece] > 0]
        mixer.learn(found[learned], times[learned])
        scores[piece] = mixer.log10(found[piece])
        start = stop
    return scores


def pack(key: np.ndarray, learned: np.ndarray, row: np.ndarray, found: np.ndarray, task: np.ndarray) -> pa.RecordBatch:
    """One row per task with its grams and, for each text among them, key, number and whether it trains."""
    order = np.argsort(task, kind="stable")
    task, row = task[order], row[order]
    runs = np.flatnonzero(np.append(True, (task[1:] != task[:-1]) | (row[1:] != row[:-1])))
    firsts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
    lists = lambda values, at: pa.ListArray.from_arrays(pa.array(np.append(at, len(values)).astype(np.int32)), pa.array(values))
    texts = np.searchsorted(runs, firsts)
    sizes = np.diff(np.append(runs, len(row))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(task[firsts]), lists(found[order], firsts), lists(key[row[runs]], texts), lists(sizes, texts), lists(learned[row[runs]], texts)],
        ["task", "grams", "keys", "sizes", "learned"])


PACKED = "task int, grams array<long>, keys array<long>, sizes array<int>, learned array<boolean>"


def score_grams(packed: DataFrame, tree: object, tasks: int) -> DataFrame:
    """Per text ``key`` and task the summed log10 probability (``score``) of its words, of rows made
    by ``pack``; ``tree`` is a broadcast ``CodeTree``. No rows give no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(k).flatten().to_numpy(zero_copy_only=False) for k in range(1, 5)] for b in batches]
        if not parts:
            return
        found, keys, sizes, learned = (np.concatenate(x) for x in zip(*parts))
        del parts
        found, at = np.unique(found, return_inverse=True)
        scores = score_distinct(tree.value, found, np.bincount(at, np.repeat(learned, sizes), len(found)))
        texts, text = np.unique(keys, return_inverse=True)
        sums = np.bincount(np.repeat(text, sizes), scores[at], len(texts))
        for s in range(0, len(texts), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(texts[s : s + (1 << 16)]), pa.array(sums[s : s + (1 << 16)])], ["key", "score"])

    return packed.repartitionById(tasks, "task").mapInArrow(run, "key long, score double")
