"""Score texts with a bit-level language model: logistic mixing of hashed contexts.

``word_contexts`` predicts each word from the two words before it. Words that training texts hold
less than twice, and in a large corpus all but the ``COMMON`` most common, are one symbol to it.
This module spells those words as their bytes and an end mark. Each bit is predicted from several
contexts (the last byte, the last three, the last five), each hashed to a slot
that counts zeros and ones. The predictions are mixed in the logistic domain. Which weights
mix them depends on the bit's place in its byte and on how often the longest context was
seen. Weights are learned online, over the training tokens in turn, with an occurrence's own
count left out so that unseen tokens are judged as they will be. A last table refines the
mixed prediction by how often it came true.

A spelled token that training texts hold also gets its share of all such tokens; the two are
weighted by how often new tokens turn up. Spelling does not depend on the neighbours, so every
distinct token is spelled once. Its slots have a fixed size, as they hold letter patterns; the
contexts of words grow with the corpus. Tokens that make up at least 1 / ``COMMON`` of the corpus
(so at most that many) are sent to all tasks; the others are joined, and none can be a hot key.

Null texts count as empty and hold only the end token. Every row gets a score, also rows with a
null id and repeated rows. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.store import stored
from fraudlens.llm.word_contexts import PACKED, SYMBOL_BITS, WORDS_PER_TASK, CodeTree, deal, grams, pack, score_grams
from fraudlens.llm.words import chunks, mix, span_hashes, utf8, word_spans

ORDERS = (1, 3, 5)
SLOT_BITS = 20
# Steps of how often the longest context was seen; each has its own weights.
SEEN = (0.5, 1.5, 4, 16, 64, 512, 8192)
GATES = 8 * (len(SEEN) + 1)
BINS = 32
COMMON = (1 << SYMBOL_BITS) - 1
END_MARK = 0x20
RATE = 0.3
# Weights before learning, per step of SEEN.
START = np.array([[0.3, 0.7, 0.0], *[[0.1, 0.4, 0.5]] * len(SEEN)])
# Tasks that count contexts side by side; each returns one table of fixed size.
TABLE_TASKS = 8
# Slots per row of a table on its way to be summed.
PART = 1 << 16
TOKENS_PER_BATCH = 20_000


def token_bits(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the tokens with their end marks: its token, its value, and the hash of
    each context before it."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    raw = np.frombuffer(bytes([END_MARK]).join([*tokens, b""]), np.uint8)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place, at = np.repeat(np.arange(len(tokens)), sizes), np.arange(len(raw))
    contexts = np.stack([span_hashes(raw, np.maximum(starts, at - n), at) + np.uint64(k) for k, n in enumerate(ORDERS)])
    return place, raw, contexts


def slots(contexts: np.ndarray, raw: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each context for a bit of each byte (0 is the highest), and the bits."""
    node = (raw.astype(np.int64) >> (8 - bit)) | (1 << bit)
    return (mix(contexts ^ (node.astype(np.uint64) << np.uint64(40))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (raw >> (7 - bit)) & 1


class BitMixer:
    """Counts per slot, mixing weights and the refining table."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, came_true: np.ndarray | None = None):
        self.counts = counts
        self.weights = np.tile(START, (8, 1)) if weights is None else weights
        self.came_true = np.zeros((GATES, BINS, 2)) if came_true is None else came_true

    def _inputs(self, contexts: np.ndarray, raw: np.ndarray, bit: int, left_out: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slot, ones = slots(contexts, raw, bit)
        n = np.stack([self.counts[k][slot[k]] for k in range(len(ORDERS))])
        if left_out:
            n[:, np.arange(len(raw)), ones] = np.maximum(n[:, np.arange(len(raw)), ones] - left_out, 0)
        stretched = np.log((n[:, :, 1] + 0.02) / (n[:, :, 0] + 0.02))
        gate = bit * (len(SEEN) + 1) + np.digitize(n[-1].sum(1), SEEN)
        return stretched, gate, ones

    @staticmethod
    def _bin(p: np.ndarray) -> np.ndarray:
        return np.clip(((np.log(p / (1 - p)) + 8) * (BINS / 16)).astype(int), 0, BINS - 1)

    def _mix(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(1 / (1 + np.exp(-np.clip((self.weights.astype(np.float32)[gate].T * x).sum(0), -30, 30))), 1e-6, 1 - 1e-6)

    def learn(self, tokens: list[bytes], times: np.ndarray) -> None:
        """One online step per bit over tokens that occur so many times each."""
        place, raw, contexts = token_bits(tokens)
        share = times[place]
        for bit in range(8):
            x, gate, ones = self._inputs(contexts, raw, bit, 1.0)
            p = self._mix(x, gate)
            np.add.at(self.came_true, (gate, self._bin(p), ones), share)
            error, total = (ones - p) * share, np.bincount(gate, share, GATES)
            step = np.stack([np.bincount(gate, error * x[k], GATES) for k in range(len(ORDERS))], 1)
            self.weights += RATE * step / np.maximum(total, 1e-9)[:, None]

    def log10(self, tokens: list[bytes]) -> np.ndarray:
        """The log10 probability of each token, its end mark included."""
        place, raw, contexts = token_bits(tokens)
        total = np.zeros(len(tokens))
        seen = self.came_true.sum(2)
        true = (self.came_true[:, :, 1] + 0.02) / (seen + 0.04)
        for bit in range(8):
            x, gate, ones = self._inputs(contexts, raw, bit, 0.0)
            p = self._mix(x, gate)
            b = self._bin(p)
            p = np.where(seen[gate, b] > 100, (3 * p + true[gate, b]) / 4, p)
            total += np.bincount(place, np.log10(np.where(ones == 1, p, 1 - p)), len(tokens))
        return total


def _token_counts(b: pa.RecordBatch, most: int = 4 << 20) -> Iterator[tuple]:
    """Per slice of a batch with columns key, text, ...: the slice's first and last row, and for
    each distinct token of a text its row, hash, count and bytes' place. The end token is empty."""
    raw, offsets = utf8(b.column(1))
    for i, j in chunks(offsets, most):
        part, at = raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        starts, ends = word_spans(part, at)
        row = np.repeat(np.arange(j - i), np.diff(np.searchsorted(starts, at)))
        yield i, j, part, starts, ends, row, span_hashes(part, starts, ends, lower=True).view(np.int64)


def vocabulary(docs: DataFrame) -> DataFrame:
    """``token`` (hash), its ``bytes``, and its ``times`` in training texts and ``all`` texts, of
    rows (key, text, training)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            training = b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for i, j, part, starts, ends, row, h in _token_counts(b):
                tokens, one, inverse = np.unique(h, return_index=True, return_inverse=True)
                data, learned = part.tobytes().lower(), training[i:j]
                times = np.bincount(inverse, learned[row], len(tokens)).astype(np.int64) if len(h) else np.zeros(0, np.int64)
                spelled = [data[s:e] for s, e in zip(starts[one].tolist(), ends[one].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(tokens, 0)), pa.array([*spelled, b""], pa.binary()), pa.array(np.append(times, learned.sum())), pa.array(np.append(np.bincount(inverse, minlength=len(tokens)), j - i))],
                    ["token", "bytes", "times", "all"])

    found = docs.mapInArrow(count, "token long, bytes binary, times long, all long")
    return found.groupBy("token").agg(F.min("bytes").alias("bytes"), F.sum("times").alias("times"), F.sum("all").alias("all"))


def train_mixer(words: DataFrame) -> BitMixer:
    """Count all contexts of a vocabulary, then learn how to mix them."""
    size = len(ORDERS) << SLOT_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(2 * size, np.float32)
        for b in batches:
            for s in range(0, len(b), TOKENS_PER_BATCH):
                part = b.iloc[s : s + TOKENS_PER_BATCH]
                place, raw, contexts = token_bits(part["bytes"].tolist())
                times = part["times"].to_numpy(np.float64)[place]
                for bit in range(8):
                    slot, ones = slots(contexts, raw, bit)
                    for k in range(len(ORDERS)):
                        at, inverse = np.unique(((k << SLOT_BITS) + slot[k]) * 2 + ones, return_inverse=True)
                        table[at] += np.bincount(inverse, times).astype(np.float32)
        for k in range(0, len(table), PART):
            if table[k : k + PART].any():
                yield pd.DataFrame({"part": [k // PART], "counts": [table[k : k + PART].tobytes()]})

    def total(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": b["part"][:1], "counts": [sum(np.frombuffer(c, np.float32).astype(np.float64) for c in b["counts"]).astype(np.float32).tobytes()]})

    learned = words.filter("times > 0").select("bytes", "times")
    parts = learned.coalesce(TABLE_TASKS).mapInPandas(count, "part int, counts binary").groupBy("part").applyInPandas(total, "part int, counts binary")
    table = np.zeros(2 * size, np.float32)
    for r in parts.toLocalIterator():
        table[r["part"] * PART : (r["part"] + 1) * PART] = np.frombuffer(r["counts"], np.float32)
    spark = words.sparkSession
    counts = spark.sparkContext.broadcast(table.reshape(len(ORDERS), 1 << SLOT_BITS, 2))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, n = BitMixer(counts.value), 0
        for b in batches:
            for s in range(0, len(b), 2000):
                mixer.learn(b["bytes"].iloc[s : s + 2000].tolist(), b["times"].iloc[s : s + 2000].to_numpy(np.float64))
            n += len(b)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [mixer.weights.ravel() * n], "came_true": [mixer.came_true.ravel()]})

    # Every task returns a few thousand numbers, summed here position by position.
    n, weights, came_true = 0, np.zeros(GATES * len(ORDERS)), np.zeros(GATES * BINS * 2)
    for r in learned.coalesce(4 * TABLE_TASKS).mapInPandas(learn, "n long, weights array<double>, came_true array<double>").collect():
        n, weights, came_true = n + r["n"], weights + np.array(r["weights"]), came_true + np.array(r["came_true"])
    mixer = BitMixer(counts.value, weights.reshape(GATES, -1) / n if n else None, came_true.reshape(GATES, BINS, 2))
    mixer.shared = counts
    return mixer


def spell_tokens(words: DataFrame, total: int, distinct: int) -> DataFrame:
    """Add to a vocabulary each token's ``base`` (log10 of its smoothed share) and ``score``: the
    log10 probability of its spelling among all tokens without a ``symbol``, 0 for those with one."""
    rare = words.filter("not symbol")
    sums = rare.agg(F.sum("times").alias("n"), F.count(F.when(F.col("times") == 1, 1)).alias("once")).first()
    # Tokens seen once are as common as new ones will be (Good and Turing).
    n = sums["n"] or 0
    new = (sums["once"] + 1) / (n + 2)
    mixer = train_mixer(rare)
    shared, weights, came_true = mixer.shared, mixer.weights, mixer.came_true
    below = math.log10(total + 0.5 * (distinct + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = BitMixer(shared.value, weights, came_true)
        for b in batches:
            for s in range(0, len(b), TOKENS_PER_BATCH):
                part = b.iloc[s : s + TOKENS_PER_BATCH]
                spelled, scores = ~part["symbol"].to_numpy(bool), np.zeros(len(part))
                with np.errstate(divide="ignore"):
                    known = np.log((1 - new) * part["times"].to_numpy()[spelled] / max(n, 1))
                # Added as logarithms: a long token's probability is too small for a float.
                unknown = math.log(new) + model.log10(part["bytes"][spelled].tolist()) * math.log(10)
                scores[spelled] = np.logaddexp(known, unknown) / math.log(10)
                yield part[["token", "times", "all", "symbol"]].assign(base=np.log10(part["times"] + 0.5) - below, score=scores)

    return words.mapInPandas(score, "token long, times long, all long, symbol boolean, base double, score double")


def score_texts(df: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10
    probability by smoothed token counts) and ``score`` (by the model)."""
    # Rows are known by a hash of id and text; what equal rows add up is shared among them.
    rows = df.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    docs = rows.select("key", "text", "training")
    words = stored(vocabulary(docs), "vocabulary")
    sums = words.agg(F.sum("times").alias("n"), F.sum("all").alias("all"), F.count(F.when(F.col("times") > 0, 1)).alias("v")).first()
    total, every = sums["n"] or 0, sums["all"] or 0
    often = every / COMMON
    scored = stored(spell_tokens(words.withColumn("symbol", (F.col("all") >= often) & (F.col("times") > 1)), total, sums["v"]), "token-scores")
    table = scored.filter(F.col("all") >= often).orderBy("token").toPandas()
    symbols = np.flatnonzero(table["symbol"])
    rare, tasks = len(symbols), max(1, -(-every // WORDS_PER_TASK))
    symbol = np.full(len(table) + 1, rare)
    symbol[symbols] = np.arange(rare)
    end = int(symbol[:-1][table["token"] == 0].min(initial=rare))
    often_seen = np.append(table["all"].to_numpy()[symbols], 1)
    learned = table["times"].to_numpy()[symbols]
    send = df.sparkSession.sparkContext.broadcast
    tree = send(CodeTree(np.append(learned, max(total - learned.sum(), 1)).astype(np.float64)))
    common = send((*(table[c].to_numpy() for c in ("token", "times", "base", "score")), symbol, often_seen))

    def find(h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(tokens, h), max(len(tokens) - 1, 0))
        return at, tokens[at] == h if len(tokens) else np.zeros(len(h), bool)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, times, base, scores, _, _ = common.value
        for b in batches:
            keys = b.column(0).to_numpy()
            for i, j, part, starts, ends, row, h in _token_counts(b):
                row, h = np.append(row, np.arange(j - i)), np.append(h, np.zeros(j - i, np.int64))
                at, hit = find(h, tokens)
                r, a, other = row[hit], at[hit], ~hit
                n, known, by_base, by_model = (np.bincount(r, w, j - i) for w in (np.ones(len(a)), times[a] > 0, base[a], scores[a]))
                fill = lambda x, kind: pa.concat_arrays([pa.array(x).cast(kind), pa.nulls(int(other.sum()), kind)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(keys[i:j], keys[i:j][row[other]])), pa.concat_arrays([pa.nulls(j - i, pa.int64()), pa.array(h[other])]),
                     fill(n, pa.int64()), fill(known, pa.int64()), fill(by_base, pa.float64()), fill(by_model, pa.float64())],
                    ["key", "token", "n", "known", "base", "score"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, _, _, _, symbol, often_seen = common.value
        for b in batches:
            keys, trains = b.column(0).to_numpy(), b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for i, j, part, starts, ends, row, h in _token_counts(b, 1 << 20):
                # The end token, whose hash is 0, follows the words of each text.
                ends_at = np.cumsum(np.bincount(row, minlength=j - i) + 1) - 1
                sequence, text = np.zeros(len(h) + j - i, np.int64), np.repeat(np.arange(j - i), np.diff(np.append(-1, ends_at)))
                sequence[np.arange(len(h)) + row] = h
                firsts = np.append(True, text[1:] != text[:-1])
                at, hit = find(sequence, tokens)
                found = grams(np.where(hit, symbol[at], rare), sequence, rare, firsts, end)
                salt = mix(keys[i:j].view(np.uint64))[text] + (np.arange(len(text)) >> 16).astype(np.uint64)
                yield pack(keys[i:j], trains[i:j], text, found, deal(found, often_seen, salt, tasks))

    found = stored(docs.mapInArrow(look_up, "key long, token long, n long, known long, base double, score double"), "text-tokens")
    spelled = found.filter("token is not null").select("key", "token").join(scored.filter(F.col("all") < often), "token")
    parts = found.filter("token is null").select("key", F.lit(1).alias("rows"), "n", "known", "base", "score").unionByName(
        spelled.select("key", F.lit(0).alias("rows"), F.lit(1).cast("long").alias("n"), (F.col("times") > 0).cast("long").alias("known"), "base", "score")
    ).unionByName(score_grams(docs.mapInArrow(follow, PACKED), tree, tasks).groupBy("key").agg(F.sum("score").alias("score")), allowMissingColumns=True)
    each = lambda c: F.sum(c) / F.sum("rows")
    summed = parts.groupBy("key").agg(each("n").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"), each("base").alias("base_score"), each("score").alias("score"))
    return rows.select("id", "key", (~F.col("training")).alias("held_out")).join(summed, "key").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
