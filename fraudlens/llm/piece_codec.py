"""SentencePiece BPE encoding and decoding of whole texts.

Encoding runs on a table over the prefixes of a word. The last token of a prefix's encoding
is unique, and a token ``t`` that ends a prefix is that last token exactly if it can stand
after the last token ``u`` of the rest, that is, if merging the text ``u + t`` gives
``[u, t]`` again. An Aho-Corasick automaton names the tokens that end at each place; one
pass over the word fills the table, and walking it backwards gives the ids. This takes time
in proportion to the text, however long a word is.

No piece of such a vocabulary has a space mark after another character, or a line break, so
texts are encoded word by word, and each distinct word is worked out once per worker. A
vocabulary that has such pieces is encoded by whole texts.

Null texts count as empty; an empty text has only the end id and decodes to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fraudlens.llm.words import SpanTable, chunks, flatten, utf8

SPACE = "▁"
# Pairs of tokens whose compatibility is remembered; beyond that the memory starts afresh.
MOST_PAIRS = 400_000
# Texts worked out together; their ids are handed on before the next ones are read.
BATCH_ROWS = 1000


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model file."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.end_id = sp.eos_id()
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.piece = {i: sp.id_to_piece(i) for i in plain}
        self.score = {self.piece[i]: sp.get_score(i) for i in plain}
        self.ids = {p: i for i, p in self.piece.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.score)
        # Per token the tokens before it (-1: none) that were tried, and whether it stays apart from them.
        self.follows: dict[int, dict[int, bool]] = {i: {} for i in self.piece}
        self.pairs = 0
        self.automaton = ahocorasick.Automaton()
        for i, p in self.piece.items():
            self.automaton.add_word(p, (i, len(p), self.follows[i]))
        self.automaton.make_automaton()
        self.encoded = SpanTable(self._encode_spans)
        self.surface = [self.piece[i].replace(SPACE, " ").encode() if i in self.piece else bytes([self.byte_of[i]]) if i in self.byte_of else b"" for i in range(size)]
        self.surface_length = np.array([len(s) for s in self.surface], np.int64)
        self.surface_first = np.cumsum(self.surface_length) - self.surface_length
        self.surface_bytes = np.frombuffer(b"".join(self.surface), np.uint8)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none is a piece."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` stays apart from ``before`` (-1: a text's start or a foreign character)."""
        known = self.follows[token].get(before)
        if known is None:
            if self.pairs >= MOST_PAIRS:
                for tried in self.follows.values():
                    tried.clear()
                self.pairs = 0
            parts = [self.piece[token]] if before < 0 else [self.piece[before], self.piece[token]]
            known = self.follows[token][before] = self.merge("".join(parts)) == parts
            self.pairs += 1
        return known

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already space marks."""
        # One more entry, read as last[-1], stands for what is before the text.
        last, length, found = [-1] * (len(text) + 1), [1] * len(text), -1
        for end, (token, n, tried) in self.automaton.iter(text):
            # Only one of the tokens that end at a place can be the last one.
            if end == found:
                continue
            before = last[end - n]
            ok = tried.get(before)
            if self.can_follow(before, token) if ok is None else ok:
                last[end], length[end], found = token, n, end
        out, end = [], len(text) - 1
        while end >= 0:
            if last[end] >= 0:
                out.append(last[end])
            else:
                out += [self.byte_ids[b] for b in reversed(text[end].encode())]
            end -= length[end]
        return out[::-1]

    def _encode_spans(self, spans: list[bytes]) -> list[list[int]]:
        return [self.encode_word(s.decode("utf-8", "replace").replace(" ", SPACE)) for s in spans]

    def _spans(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with the spaces before them, and line breaks; they cover every byte."""
        first = np.zeros(len(raw) + 1, bool)
        if self.by_word and len(raw):
            space, line = raw == 32, raw == 10
            first[:-1] = space | line
            first[1:-1] &= ~space[:-1] | line[1:]
            first[1:] |= line
        first[offsets] = True
        starts = np.flatnonzero(first)
        return starts[:-1], starts[1:]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, the end id last."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        raw, offsets = utf8(texts)
        ids, counts = [], []
        for i, j in chunks(offsets):
            part, at = raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            starts, ends = self._spans(part, at)
            flat, length = self.encoded(part, starts, ends)
            sums = np.append(0, np.cumsum(length))[np.searchsorted(starts, at)]
            ids.append(np.insert(flat, sums[1:], self.end_id))
            counts.append(np.diff(sums) + 1)
        bounds = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; the space that encoding puts in front is taken off."""
        out = []
        for row in ids:
            tokens = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)
            data = self.surface_bytes[flatten(self.surface_first[tokens], self.surface_length[tokens])].tobytes()
            out.append(data.removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(out, pa.string())


_codecs: dict[str, PieceCodec] = {}


def _codec(name: str) -> PieceCodec:
    if name not in _codecs:
        with open(SparkFiles.get(name), "rb") as f:
            _codecs[name] = PieceCodec(f.read())
    return _codecs[name]


def _apply(df: DataFrame, model_path: str, steps: list[tuple[str, str, str]]) -> DataFrame:
    """Add columns by (method, source, target), all in one pass of Python."""
    df.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]
    targets = [target for _, _, target in steps]
    kinds = {"encode": ArrayType(IntegerType()), "decode": StringType()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for b in batches:
            for start in range(0, b.num_rows, BATCH_ROWS):
                part = b.slice(start, BATCH_ROWS)
                columns = dict(zip(part.schema.names, part.columns))
                for method, source, target in steps:
                    columns[target] = getattr(codec, method)(columns[source])
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rest = [f for f in df.schema.fields if f.name not in targets]
    return df.select(*[F.col(f"`{f.name}`") for f in rest]).mapInArrow(run, StructType([*rest, *(StructField(t, kinds[m]) for m, _, t in steps)]))


def encode_texts(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: each text's ids with the end id last. A column of that name is replaced."""
    return _apply(df, model_path, [("encode", text, ids)])


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the text of each list of ids. A column of that name is replaced."""
    if text == ids:
        raise ValueError("the text needs a column of its own")
    return _apply(df, model_path, [("decode", ids, text)])


def encode_and_decode(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add each text's ``ids`` and the text that they decode to, with one codec per task."""
    return _apply(df, model_path, [("encode", text, ids), ("decode", ids, decoded)])
