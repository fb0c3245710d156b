"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into its leaf blocks: runs of text that no block element interrupts. Each
block is described by the elements around it, by their class, id and role and the words in these,
and by a few traits of its text. The field labels the whole sequence of a page's blocks at once,
main text or not, by the Viterbi path; neighbours support each other through the transition
weights. It is trained on the pages of ``page_samples`` by gradient ascent on the likelihood.

Scripts, styles, comments in markup, the head and form controls never give blocks; a drawing
closed in its own tag (``<svg/>``) ends there. Character
references are decoded, white space within a block becomes one space, and kept blocks are
joined by line breaks. A null, empty or text-free page gives an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fraudlens.llm.page_samples import labelled_pages

TRAINING_PAGES = 600
PASSES = 25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|button)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)",
    re.S | re.I,
)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br label".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# Elements that cannot stand inside a paragraph and so end it.
ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
# Words that make a class name tell the state of a page or what it lacks: "no-sidebar", "ad-free".
STATES = set("no not non has have with without is are free less off on accepted closed open hidden shown show hide enabled disabled active loaded ready js".split())


def names_of(attributes: str) -> set[str]:
    """Class names, id and role of an element, and the words that they are made of.

    A name that tells a state gives no words, as they don't say what the element is.
    """
    found = set()
    for value in NAMED.findall(attributes):
        for name in "".join(value).lower().split():
            words = re.findall(r"[a-z]+", name)
            found |= {name} if STATES.intersection(words) else {name, *words}
    return found


def leaf_blocks(page: str | None) -> list[tuple[str, frozenset[str]]]:
    """Text and surroundings (``<tag>``, and class, id and role with their words) of each leaf block."""
    blocks: list[tuple[str, frozenset[str]]] = []
    stack: list[tuple[str, frozenset[str]]] = []
    text: list[str] = []
    links = 0

    def flush() -> None:
        nonlocal links
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            around = stack[-1][1] if stack else frozenset()
            blocks.append((joined, around | {"linked"} if links * 2 > len(joined) else around))
        text.clear()
        links = 0

    in_link = False
    for m in TOKEN.finditer(page or ""):
        if m[5] is not None:
            text.append(m[5])
            links += len(m[5]) if in_link else 0
            continue
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            in_link = (not m[2]) if tag == "a" else in_link
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        closes = ENDS.get(tag, {"p"} if tag in ENDS_P else set())
        if stack and (stack[-1][0] in closes):
            stack.pop()
        if tag in EMPTY or m[4].endswith("/") and tag not in ("p", "div"):
            continue
        # Themes note what a page shows anywhere in the classes of html and body.
        named = names_of(m[4]) if tag not in ("html", "body") else set()
        stack.append((tag, (stack[-1][1] if stack else frozenset()) | {f"<{tag}>"} | named))
    flush()
    return [b for b in blocks if "<head>" not in b[1]]


def traits(text: str, around: frozenset[str]) -> list[str]:
    """All features of a block."""
    n = len(text)
    return ["any", *around, f"length {min(int(math.log2(n + 1)), 9)}", "ends" if text[-1] in ".!?…\"'" else "open", *(["mark"] if "©" in text[:3] or "|" in text else [])]


class MainTextModel:
    """Weights of the features for main text, and of the four transitions."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def keep(self, blocks: list[tuple[str, frozenset[str]]]) -> list[bool]:
        """The best labelling of a page's blocks (Viterbi)."""
        (a, b), (c, d) = self.steps.tolist()
        w, zero, one, back = self.weights, 0.0, 0.0, []
        for k, (text, around) in enumerate(blocks):
            s = sum(w.get(f, 0.0) for f in traits(text, around))
            if k:
                from_zero, from_one = (zero + a < one + c), (zero + b < one + d)
                back.append((from_zero, from_one))
                zero, one = max(zero + a, one + c), max(zero + b, one + d) + s
            else:
                zero, one = 0.0, s
        labels = [one > zero]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1] if blocks else []

    def text(self, page: str | None) -> str:
        blocks = leaf_blocks(page)
        return "\n".join(t for (t, _), kept in zip(blocks, self.keep(blocks)) if kept)


def _likelihood_gradient(s: np.ndarray, steps: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of a sequence's log likelihood by its scores and by the transitions."""
    n = len(s)
    e = np.stack([np.zeros(n), s], 1)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = e[0]
    for k in range(1, n):
        ahead[k] = np.logaddexp(ahead[k - 1, 0] + steps[0], ahead[k - 1, 1] + steps[1]) + e[k]
    for k in range(n - 2, -1, -1):
        after = behind[k + 1] + e[k + 1]
        behind[k] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
    total = np.logaddexp(*ahead[-1])
    by_score = y - np.exp(ahead[:, 1] + behind[:, 1] - total)
    pairs = np.exp(ahead[:-1, :, None] + steps + (behind + e)[1:, None, :] - total).sum(0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1], y[1:]), 1)
    return by_score, seen - pairs


@lru_cache(maxsize=2)
def trained_model(pages: int = TRAINING_PAGES, passes: int = PASSES) -> MainTextModel:
    """The model fitted on that many labelled pages."""
    names: dict[str, int] = {}
    data = []
    for plain, marked in labelled_pages(pages):
        blocks, labels = leaf_blocks(plain), [t.startswith("\x01") for t, _ in leaf_blocks(marked)]
        if blocks:
            rows = [[names.setdefault(f, len(names)) for f in traits(*b)] for b in blocks]
            data.append((np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows), np.array(labels, int)))
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    sw, ss = np.full(len(names), 1e-2), np.full((2, 2), 1e-2)
    for _ in range(passes):
        for at, features, y in data:
            g, h = _likelihood_gradient(np.bincount(at, w[features], len(y)), steps, y)
            grad = np.bincount(features, g[at], len(w)) - 1e-4 * w
            sw += grad * grad
            ss += h * h
            w += 0.3 * grad / np.sqrt(sw)
            steps = steps + 0.3 * h / np.sqrt(ss)
    return MainTextModel({n: float(w[i]) for n, i in names.items()}, steps)


def extract_main_text(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Replace the column ``page`` by ``text``, the page's main text."""
    model, rest = trained_model(), [c for c in df.columns if c not in (page, text)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[rest].assign(**{text: [model.text(p) for p in b[page]]})

    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in rest)
    return df.select(*[f"`{c}`" for c in rest], f"`{page}`").mapInPandas(run, f"{kinds}, `{text}` string")
