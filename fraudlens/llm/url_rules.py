"""Allow and block rules for web addresses, all matched at once over each address.

Rules are globs over the canonical address: the lower-cased host with a dot before it, then the
path, without query or fragment. ``*`` stands for any characters but ``/``, ``**`` for any
characters at all and ``?`` for one character but ``/``.

The symbols of all globs lie one after the other in the bits of a few machine words. One
Shift-And step moves every glob on by one character: a shift takes the bits that the character
continues, and wildcards keep theirs. NumPy takes this step for all addresses of a batch
together, so the work grows with their characters and not with the number of rules.

A null address, or one without ``://``, has an empty host and path; it is blocked, as nothing
can be fetched from it. An empty table gives an empty table. Repeated rows are judged alike.
Columns named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fraudlens.llm.words import utf8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLASH = ord("/")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


# Pages that hold no article of their own, and hosts that no corpus wants. The longest glob wins.
HOUSE_GLOBS = {
    "block": [
        # link farms, advertising and tracking hosts
        "*.spam-*.*", "*.spam-*.*/**", "*.*-spam.*/**", "*.link-farm.*/**", "*.ads.*/**", "*.ad.*/**", "*.adserver.*/**", "*.doubleclick.*/**",
        "*.tracker.*/**", "*.tracking.*/**", "*.click.*/**", "*.analytics.*/**", "*.stats.*/**", "*.pixel.*/**", "*.banner*.*/**",
        # hosts that serve files or programs, not pages
        "*.cdn*.*/**", "*.static.*/**", "*.img.*/**", "*.images.*/**", "*.api.*/**", "*.localhost", "*.localhost/**", "*.local/**",
        # files that are no pages
        "**/*.jpg", "**/*.jpeg", "**/*.png", "**/*.gif", "**/*.webp", "**/*.svg", "**/*.ico", "**/*.css", "**/*.js", "**/*.json", "**/*.xml",
        "**/*.zip", "**/*.gz", "**/*.tar", "**/*.rar", "**/*.exe", "**/*.dmg", "**/*.apk", "**/*.mp3", "**/*.mp4", "**/*.avi", "**/*.woff*",
        # accounts, shops and searches
        "**/login*", "**/signin*", "**/signup*", "**/register*", "**/logout*", "**/account/**", "**/cart*", "**/checkout*", "**/basket*", "**/wishlist*",
        "**/search", "**/search/**", "**/wp-admin/**", "**/wp-login*", "**/cgi-bin/**", "**/admin/**",
        # lists and doubles of other pages
        "**/feed", "**/feed/", "**/rss*", "**/tag/**", "**/tags/**", "**/print/**", "**/share/**", "**/calendar/????/**", "**/page/*",
    ],
    "allow": ["*.*.*/**/article/**", "*.*.*/**/articles/**", "*.docs.*/**", "*.wiki.*/**", "*.blog.*/**"],
}


class GlobAutomaton:
    """All globs as one bit-parallel automaton; a glob fits when it covers the whole text."""

    def __init__(self, globs: Iterable[str]):
        move, stay, ends, at = [], [], [], 0
        starts = []
        for glob in globs:
            data, i = glob.encode(), 0
            starts.append(at)
            while i < len(data):
                if data[i : i + 2] == b"**":
                    stay.append((at, None))
                    i += 2
                elif data[i : i + 1] == b"*":
                    stay.append((at, SLASH))
                    i += 1
                else:
                    at += 1
                    move.append((at, None if data[i : i + 1] == b"?" else data[i]))
                    i += 1
            ends.append(at)
            at += 1
        self.width = max(1, -(-at // 64))
        bits = np.zeros((3, 256, self.width * 64), np.uint8)
        for place, char in move:
            if char is None:
                bits[0, np.arange(256) != SLASH, place] = 1
            else:
                bits[0, char, place] = 1
        for place, barred in stay:
            bits[1, np.arange(256) != (-1 if barred is None else barred), place] = 1
        bits[2, :, starts] = 1
        self.moves, self.stays, first = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.first = first[0]
        self.end_word, self.end_bit = np.array(ends, np.int64) // 64, np.array(ends, np.uint64) % np.uint64(64)

    def fits(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text (rows) whether each glob (columns) fits it."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, sizes = offsets[:-1][order], -length[order]
        state = np.tile(self.first, (len(order), 1))
        for i in range(int(length.max(initial=0))):
            active = int(np.searchsorted(sizes, -i, "left"))  # texts longer than i come first
            chars, now = raw[begin[:active] + i], state[:active]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (shifted & self.moves[chars]) | (now & self.stays[chars])
        out = np.empty((len(order), len(self.end_word)), bool)
        out[order] = (state[:, self.end_word] >> self.end_bit) & np.uint64(1) == 1
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(df: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``glob`` to each row.

    ``rule`` is the longest of ``rules`` that fits, and its verdict holds. Where none fits, the
    longest of ``HOUSE_GLOBS`` that fits decides, and ``allow`` holds where none does. ``glob`` is
    the pattern that decided, or null.
    """
    own = sorted(rules, key=lambda r: (-len(r.name), r.name))
    house = sorted(((g, v) for v, globs in HOUSE_GLOBS.items() for g in globs), key=lambda x: (-len(x[0]), x))
    # In the order in which they are asked; the last entry stands for no fit.
    globs = [r.glob for r in own] + [g for g, _ in house] + [None]
    names = [r.name for r in own] + [None] * (len(house) + 1)
    verdicts = [r.verdict for r in own] + [v for _, v in house] + ["allow"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs[:-1])
        answers = [pa.array(x, pa.string()) for x in (names, verdicts, globs)]
        for b in batches:
            fits = automaton.fits(*utf8(b.column("_address")))
            which = pa.array(np.append(fits, np.ones((len(fits), 1), bool), axis=1).argmax(axis=1))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *(a.take(which) for a in answers)], schema.names)

    host, path = url_parts(F.col(f"`{url}`"))
    added = ["host", "path", "rule", "verdict", "glob"]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in added]
    ready = df.select(*kept, host.alias("host"), path.alias("path")).withColumn("_address", F.concat(F.lit("."), "host", "path"))
    schema = StructType([*ready.schema.fields[:-1], *(StructField(c, StringType()) for c in added[2:])])
    judged = ready.mapInArrow(run, schema)
    return judged.withColumn("verdict", F.when(F.col("host") == "", F.coalesce(F.when(F.col("rule").isNotNull(), F.col("verdict")), F.lit("block"))).otherwise(F.col("verdict")))
