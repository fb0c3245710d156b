"""Corpus operators against brute force and library results, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm.exact_dedup import exact_duplicates, index_corpus, place_keys
from fraudlens.llm.licenses import FORMS, GENERAL, LICENSES, keyword_text, license_summary
from fraudlens.llm.main_text import extract_main_text, leaf_blocks, trained_model
from fraudlens.llm.mixing_model import score_texts
from fraudlens.llm.near_dedup import near_duplicates
from fraudlens.llm.packing import OpenSequences, pack_documents
from fraudlens.llm.page_samples import labelled_pages
from fraudlens.llm.piece_codec import decode_ids, encode_texts
from fraudlens.llm.quality import judge
from fraudlens.llm.sharding import best_fit_decreasing, shard_documents
from fraudlens.llm.top_k import top_products
from fraudlens.llm.word_contexts import CONTEXT_BITS, CodeTree, ContextMixer

# Made-up texts: null, empty, white space, copies, near copies, one long text, marks and licences.
WORDS = [f"w{i * 7919 % 1009}" for i in range(400)]
TEXTS = [
    None, "", " \n\t", "one", "One two", "one  two", " ".join(WORDS), " ".join(WORDS[:399] + ["changed"]), " ".join(WORDS).upper(), " ".join(WORDS),
    "x" * 20_000, "日本語 é\x00 ▁▁ a\n\n b ", "Released under the MIT License. MIT license", "GNU Lesser General Public License", "Licensed under CC BY-NC 4.0.", " ".join(WORDS * 12),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with extra columns named like those that operators add."""
    return spark.createDataFrame([(i, t, "en", None if i % 5 == 0 else "s", 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n long, digest string").cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("doc_id < 0")


def lower(t):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")


def test_pieces_match_the_library(docs, none):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in decode_ids(encode_texts(docs, path), path).collect():
        ids = lib.encode(r["text"] or "", add_eos=True)
        assert r["ids"] == ids and r["decoded"] == lib.decode(ids)
    assert encode_texts(none, path).count() == 0


def test_equal_texts_keep_the_longest_then_the_first(docs, none):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(none).count() == 0


def test_texts_of_an_earlier_corpus_are_repeats(spark, docs, none):
    # Made-up second corpus: two texts of the first, spaced anew, and new ones of which two are equal.
    later = spark.createDataFrame([(100, "o n e"), (101, "new"), (102, "n ew"), (103, None), (104, "other"), (105, "Onetwo")], "doc_id long, text string")
    first = {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(docs).collect()}
    found = {r["doc_id"]: r for r in exact_duplicates(later, earlier=index_corpus(docs)).collect()}
    assert {i: (r["known"], r["kept"]) for i, r in found.items()} == {100: (True, False), 101: (False, False), 102: (False, True), 103: (True, False), 104: (False, True), 105: (True, False)}
    assert all((found[i]["keep_id"], found[i]["group_size"]) == first[found[i]["text_sha256"]] for i in (100, 103, 105))
    assert (found[101]["keep_id"], found[101]["group_size"], found[104]["group_size"]) == (102, 2, 1)
    assert not any(r["known"] for r in exact_duplicates(later, earlier=index_corpus(none)).collect())
    assert exact_duplicates(none, earlier=index_corpus(docs)).count() == 0


def test_every_key_gets_a_slot_of_its_own():
    for n in range(1, 40):
        _, slots = place_keys([hashlib.sha256(f"{n} {i}".encode()).digest() for i in range(n)])
        assert sorted(slots) == list(range(n))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_copies_match_brute_force(docs, none, words, percent):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, words, percent).collect()} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates(none, words, percent).count() == 0


def test_every_edited_copy_is_linked_to_its_original(spark):
    # Made-up copies: three changed words keep a copy at 109 / 127 of the original, four make it 106 / 130;
    # two copies share less. Only the original, which is not the first text, holds them together.
    r, original = np.random.default_rng(1), WORDS[:120]
    rows = [(7000, " ".join(original))]
    for i in range(5600):
        copy = list(original)
        for k, at in enumerate(r.permutation(29)[: 4 if i % 56 == 0 else 3]):
            copy[4 * at + 2] = f"n{i}x{k}"
        rows.append((i, " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {x["doc_id"]: x["component_id"] for x in near_duplicates(df, 3, 85).collect()}
    assert found == {i: i if i % 56 == 0 else 1 for i, _ in rows[1:]} | {7000: 1}


def test_packing_leaves_no_gap_and_keeps_every_id(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lib, sequences, pieces = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, 512).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["ids_crc32"]))
    for s in sequences.values():
        s.sort()
        assert all(o == sum(n for _, n in s[:k]) for k, (o, _) in enumerate(s)) and sum(n for _, n in s) <= 512
    for i, t in enumerate(TEXTS):
        ids = np.array([*lib.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert [c for _, c in sorted(pieces[i])] == [zlib.crc32(ids[k : k + 512].tobytes()) for k in range(0, len(ids), 512)]
    assert pack_documents(none, path, 512).count() == 0


def test_no_capacity_is_exceeded():
    bins, used = OpenSequences((100, 3, 5000), (1, 1, 1)), defaultdict(list)
    for size in sorted((i * 37 % 60 + 1 for i in range(300)), reverse=True):
        used[bins.place(size)[0]].append(size)
    assert all(sum(s) <= 100 and len(s) <= 3 and sum(x * x for x in s) <= 5000 for s in used.values())


def test_shards_are_whole_and_numbered(docs, none):
    rows = shard_documents(docs, 3).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r["slot"])
        assert r["size"] == len((TEXTS[r["doc_id"]] or "").encode()) + 8
    assert len(rows) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in by.values())
    of = {r["doc_id"]: r["shard"] for r in rows}
    assert of[6] == of[9] and of[0] == of[1]
    assert shard_documents(none, 3).count() == 0
    assert best_fit_decreasing([5, 5, 4, 3, 2, 1], 10)[1] == 2


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (403, [1.0, 2.0]), (404, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in rows if v and None not in v and not math.isnan(v[0])}
    got = defaultdict(list)
    for x in top_products(df, df.filter("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[x["query_id"]].append((x["vec_id"], x["score"]))
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        assert got[q] == [(i, -s) for s, i in scores]


def test_license_places_and_labels(docs, none):
    rows = {r["doc_id"]: r for r in license_summary(docs).collect()}
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
        at = [k for p in ("mit license", "apache license", "general public license") for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert (rows[i]["n_words"], rows[i]["n_base"], rows[i]["first_word"], rows[i]["last_word"]) == (len(words), len(at), min(at, default=None), max(at, default=None))
    assert rows[12]["labels"] == "mit" and rows[14]["labels"] == "cc-by-nc" and rows[0]["score"] == 0
    assert rows[13]["base_labels"] == "gpl" and "lgpl" in rows[13]["labels"]
    assert license_summary(none).count() == 0


def spellings(pattern):
    """All texts that a rule's pattern matches, with one character for each class."""
    m = re.search(r"\(\?:([^()]*)\)(\??)|\[(.)[^\]]*\]|([^()\[\]|])\?", pattern)
    if not m:
        return {pattern}
    options = m[1].split("|") if m[1] is not None else [m[3] or m[4]]
    return set().union(*(spellings(pattern[: m.start()] + o + pattern[m.end() :]) for o in [*options, *([""] if m[2] or m[4] else [])]))


def test_every_citation_has_its_keyword_and_label(spark):
    for _, keyword, name in [*LICENSES, *(g[:3] for g in GENERAL)]:
        assert all(keyword_text(keyword) in f" {s} " for s in spellings(name)), name
    for form, always, _ in FORMS:
        assert all(always in f" {s} " for s in spellings(form.replace("{}", "x"))), form
    # Made-up citations: the shortest and the longest name of every rule, and common ones.
    cited = [(label, f"Licensed under the {s}.") for label, _, name in LICENSES for s in (min(spellings(name), key=len), max(spellings(name), key=len))]
    cited += [("gpl-3.0", "Licensed under the GPLv3"), ("lgpl-3.0", "under LGPLv3 license: the LGPLv3 license"), ("gpl-2.0", "released under GPL2"), ("gpl-3.0", "licensed under the GNU GPL v3"), ("gpl", "the GPL license"), ("bsd", "BSD license")]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cited)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"].split(",") for r in license_summary(df).collect()}
    assert [(c, found[i]) for i, c in enumerate(cited) if c[0] not in found[i]] == []


def test_a_longer_unknown_token_is_less_probable(spark):
    df = spark.createDataFrame([(0, "some words to learn from"), (1, "qz" * 1000), (2, "qz" * 2000)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(df, F.col("doc_id") == 0).collect()}
    assert score[2] < 1.8 * score[1] < 0


def test_words_in_their_usual_order_are_more_probable(spark):
    # Made-up sentences; the held-out texts hold the same words in and out of order.
    words, r = [WORDS[i : i + 8] for i in range(0, 160, 8)], np.random.default_rng(3)
    said = lambda: [w for k in r.integers(0, 20, 40) for w in words[k]]
    usual = said()
    rows = [(0, " ".join(usual)), (1, " ".join(r.permutation(usual))), *((i, " ".join(said())) for i in range(2, 200)), (None, " ".join(usual)), (0, " ".join(usual)), (0, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = score_texts(df, F.col("doc_id") > 1).collect()
    score = {r["doc_id"]: r for r in found if r["n_tokens"] > 1}
    assert score[0]["score"] > 0.5 * score[0]["base_score"] and score[1]["score"] < 2 * score[0]["score"]
    # Rows without an id and repeated rows keep their own, equal results.
    assert len(found) == len(rows) and len({round(r["score"], 6) for r in found if r["doc_id"] in (0, None) and r["n_tokens"] > 1}) == 1


def test_chances_of_all_next_words_sum_to_one():
    r = np.random.default_rng(5)
    tree = CodeTree(np.array([50.0, 20, 9, 9, 1, 1, 3]))
    before = r.integers(0, 7, 3000) << 2 * CONTEXT_BITS | r.integers(0, 7, 3000) << CONTEXT_BITS
    found, times = np.unique(before | r.integers(0, 7, 3000), return_counts=True)
    mixer = ContextMixer(tree)
    mixer.learn(found, times)
    assert (10 ** mixer.log10(before[:50, None].repeat(7, 1).ravel() | np.tile(np.arange(7), 50))).reshape(50, 7).sum(1) == pytest.approx(1)


def test_text_probability_counts_match(docs, none):
    training = {i for i in range(len(TEXTS)) if i % 3}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), ""] for i, t in enumerate(TEXTS)}
    count = Counter(w for i in training for w in tokens[i])
    total = sum(count.values())
    rows = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and -1e9 < r["score"] < 0
    assert len(rows) == len(TEXTS) and score_texts(none, F.lit(True)).count() == 0


def test_quality_finds_junk_on_unseen_rows(spark):
    # Made-up prose and made-up junk; every other row is labelled.
    texts = [" ".join(WORDS[i : i + 60]).capitalize() + "." if i % 2 else " | ".join(WORDS[i : i + 60]) for i in range(200)]
    df = spark.createDataFrame([(i, t, "a" if i % 3 else None, "en") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200) if i % 4 < 2], "doc_id long, quality int")
    found = {r["doc_id"]: r["kept"] for r in judge(df, labels, ["source", "lang"]).collect()}
    assert len(found) == 202 and all(found[i] == bool(i % 2) for i in range(200))
    assert judge(df.limit(0), labels, ["source", "lang"]).count() == 0


def test_main_text_on_held_out_pages(spark):
    model, wrong, total = trained_model(), 0, 0
    for plain, marked in labelled_pages(200, seed=5):
        expected = [t.startswith("\x01") for t, _ in leaf_blocks(marked)]
        wrong += sum(a != b for a, b in zip(model.keep(leaf_blocks(plain)), expected))
        total += len(expected)
    assert wrong < 0.01 * total
    page = "<html><body><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>Some\n  text<script>var t='</p>'</script> here.</article><footer>&copy; us</footer>"
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(df).collect()} == {1: "A & B\nSome text here.", 2: "", 3: ""}


def test_text_after_empty_drawings_and_custom_elements_stays():
    page = "<article><p>One <svg class='i' />two</p><button-group><p>three</p></button-group><title-bar>four</title-bar><svg><text>no</text></svg><p>five<button>no</button></p></article>"
    assert [t for t, _ in leaf_blocks(page)] == ["One two", "three", "four", "five"]


@pytest.mark.parametrize("opening, body", [
    ("<article class='post ad-free'>", "<body>"), ("<article class='has-comments'>", "<body>"), ("<article>", "<body class='no-sidebar'>"), ("<article>", "<body class='has-header'>"),
    ("<article>", "<body class='cookie-notice-accepted'>"), ("<article>", "<body class='sidebar header ad'>"), ("<div class='content without-menu'>", "<body>"),
])
def test_names_that_tell_a_state_keep_the_article(spark, opening, body):
    """Made-up page: a menu, an article of two paragraphs, an advert and reader comments."""
    page = (f"<html class='no-js has-menu'>{body}<nav class='menu'><a href=x>Home</a></nav>{opening}<h1>A heading</h1><p>First paragraph of the article, long enough to read.</p>"
            f"<div class='ad-banner'><p>Buy this now.</p></div><p>The second one.</p>{'</div>' if 'div' in opening else '</article>'}<div class='comments'><p>Nice article, thanks a lot.</p></div>")
    assert trained_model().text(page) == "A heading\nFirst paragraph of the article, long enough to read.\nThe second one."


def test_no_pages_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "<p>Some text of a page.</p>", "old", 5)], "page_id long, html string, text string, n_chars int")
    assert extract_main_text(df.filter("false")).count() == 0
    assert extract_main_text(df).columns == ["page_id", "n_chars", "text"]


def test_words_built_to_collide_stay_apart(spark):
    """The Thue-Morse word over a and b and its complement are equal under many polynomial hashes."""
    import sentencepiece
    from tokenizers import Tokenizer

    from fraudlens.llm import piece_codec

    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    df = spark.createDataFrame([(i, f"{w} x y z") for i, w in enumerate([one, other] * 3)], "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_codec.encode_and_decode(df, path).collect():
        assert r["ids"] == lib.encode(r["text"], add_eos=True) and r["decoded"] == r["text"]
    assert {r["component_id"] for r in near_duplicates(df, words=3, percent=85).collect()} == {0, 1}
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(words)
    want = {i: zlib.crc32(np.array([*tokenizer.encode(w + " x y z", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, w in enumerate([one, other] * 3)}
    assert {r["doc_id"]: r["ids_crc32"] for r in pack_documents(df, words, 4096).collect()} == want
    # Trained on the first word alone, the second one stays unknown.
    known = {r["doc_id"]: r["n_known"] for r in score_texts(df, F.col("doc_id") % 2 == 0).collect()}
    assert known[0] == 5 and known[1] == 4


def test_word_table_starts_afresh_and_stays_right():
    from fraudlens.llm.words import SpanTable, word_spans

    table = SpanTable(lambda words: [[len(w), w[0]] for w in words], most_spans=5)
    for text in (b"a bb ccc", b"a bb dddd eeeee ffffff g", b"a a bb", b""):
        raw = np.frombuffer(text, np.uint8)
        flat, length = table(raw, *word_spans(raw, np.array([0, len(raw)])))
        assert flat.tolist() == [x for w in text.split() for x in (len(w), w[0])] and set(length.tolist()) <= {2}


def test_full_word_table_keeps_the_words_that_came_again():
    from fraudlens.llm.words import SpanTable, word_spans

    learned = []
    table = SpanTable(lambda words: learned.extend(words) or [[len(w), w[0]] for w in words], most_spans=5)
    for text in (b"a bb ccc", b"a bb dddd eeeee ffffff g", b"bb a hhhhh", b"ccc bb a g"):
        raw = np.frombuffer(text, np.uint8)
        flat, _ = table(raw, *word_spans(raw, np.array([0, len(raw)])))
        assert flat.tolist() == [x for w in text.split() for x in (len(w), w[0])]
    assert learned.count(b"a") == learned.count(b"bb") == 1 and learned.count(b"ccc") == 2


def test_words_encoded_together_have_the_ids_of_each_word_alone():
    from tokenizers import Tokenizer

    from fraudlens.llm.packing import WORDS_A_LINE, word_ids
    from fraudlens.llm.queries import tokenizer_file

    tokenizer, calls = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []

    class Counting:
        encode = tokenizer.encode

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    # Made-up words: contractions, combining marks, Unicode spaces, special tokens and control characters.
    words = ["it's", "\u0301a", "\u00a0", "<|endoftext|>", "\u03a3\u03a3", "12&&", "\u1100", "\u1161", *(f"w{i}" for i in range(3 * WORDS_A_LINE))]
    for more, texts in (([], 4), (["a\x01", "\x01"], len(words) + 2)):
        ids, lengths = word_ids(Counting(), [w.encode() for w in words + more])
        alone = [tokenizer.encode(w, add_special_tokens=False).ids for w in words + more]
        assert ids.tolist() == [i for a in alone for i in a] and lengths.tolist() == [len(a) for a in alone]
        assert calls.pop() == texts
