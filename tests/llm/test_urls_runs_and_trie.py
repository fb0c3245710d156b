"""Address rules, periodic runs and the conversation trie against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fraudlens.llm.conversation_trie import conversation_trie, subtree_totals
from fraudlens.llm.periodic_runs import drop_repeats, find_runs
from fraudlens.llm.queries import SITE_RULES
from fraudlens.llm.url_rules import HOUSE_GLOBS, GlobAutomaton, judge_urls

URLS = [
    None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x=://net/es/", "https://example.com/en/9", "https://m.example.com/EN/9",
    "https://a.example.net/es/1", "https://a.example.net/de/1", "https://net/fr/", "https://xnet/fr/", "http://u.org/x.example.com/en/1", "http://Ünï.example.org/é\n/fr/",
    "http://spam-farm.example.org/en/1", "http://a.org/img/x.png", "http://a.org/x.png/y", "http://a.org/" + "y" * 5000, "http://a.example.net#/es/", "http://a.example.com/en/", "http://a.example.com/en/",
]


def glob_regex(glob: str) -> re.Pattern:
    parts = re.split(r"(\*\*|\*|\?)", glob)
    return re.compile("".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts), re.S)


def test_verdicts_follow_the_longest_rule(spark):
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rows = judge_urls(df, SITE_RULES).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", URLS[r["page_id"]] or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [x for x in SITE_RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.name), default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, best and best.name)
        if best:
            assert r["verdict"] == best.verdict
        else:
            house = [(len(g), v) for v, globs in HOUSE_GLOBS.items() for g in globs if glob_regex(g).fullmatch(f".{host}{path}")]
            assert r["verdict"] == ("block" if not host else max(house)[1] if house else "allow")
    assert judge_urls(df.filter("page_id < 0"), SITE_RULES).count() == 0


def test_automaton_equals_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "?"]) for _ in range(rng.randint(0, 9))).replace("***", "**") for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    raw, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))
    fits = GlobAutomaton(globs).fits(raw, offsets)
    assert fits.tolist() == [[bool(glob_regex(g).fullmatch(t)) for g in globs] for t in texts]


def brute_runs(w):
    found = {}
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(12, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a " * 11, "a\x0ba\ta " * 4, "ab " * 700 + "c " + "ab " * 40, "ab " * 12, "ab " * 12]
    for size in (1, 2, 3, 40):
        for _ in range(12):
            w = [f"w{rng.randrange(size)}" for _ in range(rng.randint(1, 200))]
            a, p = rng.randrange(len(w)), rng.randint(1, 60)
            texts.append(" ".join(w[i] if i < a else w[a + (i - a) % p] for i in range(len(w)) if i < a or a + (i - a) % p < len(w)))
    # The last two ids are repeated or missing.
    ids = [*range(len(texts) - 3), 7, None, None]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, collapsed string, period long").cache()
    rows = drop_repeats(df, find_runs(df)).collect()
    assert len(rows) == len(texts) and find_runs(df.filter("false")).count() == 0 == drop_repeats(df.filter("false"), find_runs(df)).count()
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = brute_runs(w)
        assert [(x["start"], x["length"], x["period"]) for x in r["runs"] or []] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r["collapsed"] == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_subtree_totals_equal_sums_from_the_leaves():
    rng = random.Random(7)
    for n in [*range(12), 300, 2000]:
        parent = [-1 if not i or rng.random() < 0.02 else i - 1 if rng.random() < 0.6 else rng.randrange(i) for i in range(n)]
        depth = []
        for p in parent:
            depth.append(0 if p < 0 else depth[p] + 1)
        members, values = [rng.randint(0, 2) for _ in parent], np.array([[rng.randint(0, 9), 1] for _ in parent], np.int64).reshape(-1, 2)
        want = values.copy()
        for i in reversed(range(n)):
            if parent[i] >= 0:
                members[parent[i]] += members[i]
                want[parent[i]] += want[i]
        assert (subtree_totals(np.array(parent, np.int64), np.array(depth, np.int64), np.array(members, np.int64), values) == want).all()


@pytest.mark.parametrize("subtree", [2, 4, 50_000])
def test_trie_totals(spark, subtree):
    """Made-up chats: shared openings, copies, one that ends early, repeated rows, nulls and one without turns."""
    chats = {1: "a b|c|d", 2: "a b|c|d", 3: "a b|c", 4: "a b|x y z|d", 5: "a b|x y z|e f|g", 6: "q", 7: "a b|x y z|e f|h", 8: "||", 9: "|"}
    rows = [(c, i or None, "user", t or None, 0) for c, text in chats.items() for i, t in enumerate(text.split("|"))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(1,), (20,)], "conv_id long"), subtree)
    members = {}
    for c, text in {**chats, 20: None}.items():
        path = [] if text is None else text.split("|")
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    def below(k):
        return [x for x in members if x[: len(k)] == k]
    want = {
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), sum(len(x) == len(k) + 1 for x in below(k)),
         sum(not any(y[:-1] == x and y for y in members) for x in below(k)), sum((len(members[x]) - 1) * len(x[-1].split()) for x in below(k) if x))
        for k, m in members.items()
    }
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    got = [tuple(r) for r in nodes.select(*columns).collect()]
    assert len(got) == len(want) and set(got) == want
    assert sorted(r["conv_id"] for r in ends.collect()) == [*range(1, 10), 20]
    assert conversation_trie(turns.filter("false")).nodes.count() == 0
