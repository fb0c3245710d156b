"""Find licence statements with ordered signature rules, in SQL functions alone.

A rule is a regular expression over a text's lower-cased words, with the keyword it needs, a
priority and a label. Texts without any keyword are never searched, and a text is searched
only for the rules whose keyword, and the phrase around it, it has. Every match becomes a detection with its first word
and its length. A detection that lies inside another one of the same or a better priority is
suppressed, so "gnu lesser general public license" is no "general public license" as well.

The rules come from ``LICENSES``, names under which a licence is cited, and ``FORMS``, the
phrases that cite it, in the order of how much they say. ``PHRASES`` are counted wherever
they stand and are never suppressed.

Everything is row-local: no shuffle, and no row grows another. Null and empty texts have no
words and no detections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words hold digits, ASCII letters of either case and all characters beyond ASCII; these part them.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# Phrases counted at every place, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Keywords that a version may be joined to, as in "gplv3".
JOINED = {"apache", "gpl", "lgpl", "agpl"}

# Licence label: a keyword that every citation has, and the names it is cited by (a pattern over words).
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?(?:v2|2)(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|(?:4|four) clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "zero clause bsd"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-1.0", "gpl", "(?:gnu )?gpl(?: version| v)? ?(?:v1|1)(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version| v)? ?(?:v2|2)(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version| v)? ?(?:v3|3)(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version| v)? ?(?:v2|2)(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version| v)? ?(?:v3|3)(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?(?:v2|2)(?: 1)?"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?(?:v3|3)(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: version| v)? ?(?:v3|3)?(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public(?: license)?(?: version| v)? 2(?: 0)?"),
    ("mpl", "mpl", "mpl(?: [12] [01])?"),
    ("epl-1.0", "eclipse", "eclipse public(?: license)?(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public(?: license)?(?: version| v)? 2(?: 0)?"),
    ("eupl", "eupl", "eupl(?: 1 [012])?"),
    ("eupl", "european", "european union public"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cpl", "common", "common public"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib"),
    ("libpng", "libpng", "libpng"),
    ("boost", "boost", "boost software"),
    ("bsl", "business", "business source"),
    ("sspl", "server", "server side public"),
    ("elastic-2.0", "elastic", "elastic(?: license)?(?: 2(?: 0)?)?"),
    ("python", "python", "python software foundation"),
    ("php", "php", "php(?: 3 01)?"),
    ("ruby", "ruby", "ruby"),
    ("perl-artistic", "artistic", "artistic(?: license)?(?: 2 0)?"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "font", "(?:sil )?open font"),
    ("odbl", "database", "open database"),
    ("odc-by", "commons", "open data commons attribution"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by", "cc", "cc by(?: [1-4] 0)?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] 0)?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("llama-community", "llama", "llama(?: [234])?(?: [123])? community"),
    ("openrail", "openrail", "(?:bigscience |creativeml )?openrail(?: m)?"),
]

# Phrases around a licence name ({}), the most telling first, text that each always has, and how sure it makes us.
FORMS = [
    ("spdx license identifier {}(?: only| or later)?", " identifier ", 1.0),
    ("(?:is|are|was|be)? ?(?:dual )?(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?", " under ", 0.95),
    ("subject to (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?", " subject to ", 0.9),
    ("(?:governed|covered) by (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?", "ed by ", 0.9),
    ("(?:the )?{} licen[sc]e", " licen", 0.8),
]

# Rules for statements that name no licence: label, keyword and pattern.
GENERAL = [
    ("all-rights-reserved", "reserved", "all rights reserved", 0.6),
    ("public-domain", "domain", "(?:in|into|to) the public domain", 0.6),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)", 0.6),
    ("copyright-notice", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]", 0.5),
]


def default_rules() -> list[tuple[str, str, str, str, int, float]]:
    """(label, keyword, other text that a match always has, pattern, priority, confidence) of all built-in rules, best priority first."""
    named = [(label, keyword, always, form.format(name), priority, sure) for priority, (form, always, sure) in enumerate(FORMS) for label, keyword, name in LICENSES]
    return named + [(label, keyword, " ", pattern, len(FORMS), sure) for label, keyword, pattern, sure in GENERAL]


def keyword_text(keyword: str) -> str:
    """What a word line with that keyword contains."""
    return f" {keyword}" if keyword in JOINED else f" {keyword} "


def word_line(text: Column) -> Column:
    """The lower-cased words of a text with one space before, between and after them."""
    plain = F.translate(F.concat(F.lit(" "), text, F.lit(" ")), UPPER + BETWEEN, UPPER.lower() + " " * len(BETWEEN))
    return F.regexp_replace(plain, " {2,}", " ")


def _places(words: Column, pattern: Column) -> Column:
    """Start and length, in words, of each match of a pattern in words with a space on both sides."""
    count = lambda t: F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))
    between = F.split(words, pattern, -1)
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    none = F.array().cast("array<struct<start:int,length:int>>")
    # Each match with the text before it, so that neither search is repeated for every match.
    pairs = F.filter(F.zip_with(between, found, lambda b, m: F.struct(b.alias("before"), m.alias("match"))), lambda p: p["match"].isNotNull())

    def step(a: Column, p: Column) -> Column:
        start = a["at"] + count(p["before"])
        place = F.struct(start.cast("int").alias("start"), (count(p["match"]) + 1).cast("int").alias("length"))
        return F.struct(F.concat(a["out"], F.array(place)).alias("out"), (start + count(p["match"])).cast("int").alias("at"))

    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(pairs, F.struct(none.alias("out"), F.lit(-1).alias("at")), step, lambda a: a["out"]))


def _bounded(pattern: str) -> str:
    """A pattern that matches whole words only."""
    return f"(?<= )(?:{pattern})(?= )"


def find_licenses(df: DataFrame, text: str = "text", rules: list[tuple[str, str, str, str, int, float]] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Add to every row ``n_words``, ``phrases`` and ``detections``.

    ``phrases`` has a struct (start, length, label) for every place of a phrase, and
    ``detections`` one (start, length, label, priority, confidence) for every match that is
    left. Columns of these names are replaced.
    """
    rules, phrases = rules or default_rules(), phrases or PHRASES
    t = F.coalesce(F.col(text), F.lit(""))
    keywords = sorted({r[1] for r in rules})
    hint = f" (?:{'|'.join(sorted({keyword_text(k)[1:] for k in (*keywords, *(p.split()[-1] for p in phrases))}))})"
    entry = lambda a, x, p, n, c: F.struct(F.lit(a).alias("label"), F.lit(x).alias("always"), F.lit(_bounded(p)).alias("pattern"), F.lit(n).alias("priority"), F.lit(c).alias("confidence"))
    table = F.array(*[F.struct(F.lit(keyword_text(k)).alias("keyword"), F.array(*[entry(a, *rest) for a, own, *rest in rules if own == k]).alias("rules")) for k in keywords])
    w = F.col("_words")

    def matches(r: Column) -> Column:
        return F.transform(_places(w, r["pattern"]), lambda m: F.struct(m["start"].alias("start"), (-m["length"]).alias("less"), r["priority"].alias("priority"), r["label"].alias("label"), r["confidence"].alias("confidence")))

    line = F.col("_line")
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    kept = df.withColumn("_line", word_line(t))
    kept = kept.withColumn("n_words", (spaces - 1).cast("long")).withColumn("_words", F.when(line.rlike(hint), line)).drop("_line")

    def labelled(pattern: str, label: str) -> Column:
        return F.transform(_places(w, F.lit(_bounded(pattern))), lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"), F.lit(label).alias("label")))

    base = F.concat(*[labelled(p, a) for p, a in phrases.items()])
    kept = kept.withColumn("phrases", F.when(w.isNull(), F.array().cast("array<struct<start:int,length:int,label:string>>")).otherwise(base))
    named = F.flatten(F.transform(F.filter(table, lambda k: F.contains(w, k["keyword"])), lambda k: k["rules"]))
    # Sorted by start and then by length, what may hold a match stands close before it: no match
    # is longer than a few words, and only a few rules match at one place.
    found = F.array_sort(F.flatten(F.transform(F.filter(named, lambda r: F.contains(w, r["always"])), matches)))
    kept = kept.withColumn("_found", F.when(w.isNotNull(), found))
    near = lambda i: F.slice(F.col("_found"), F.greatest(i - 62, F.lit(1)), F.lit(127))
    holds = lambda e, d: (e["start"] <= d["start"]) & (e["start"] - e["less"] >= d["start"] - d["less"]) & (e["priority"] <= d["priority"]) & (
        (e["start"] < d["start"]) | (e["less"] < d["less"]) | (e["priority"] < d["priority"]))
    left = F.filter("_found", lambda d, i: ~F.exists(near(i), lambda e: holds(e, d)))
    shown = F.transform(left, lambda d: F.struct(d["start"].alias("start"), (-d["less"]).alias("length"), d["label"].alias("label"), d["priority"].alias("priority"), d["confidence"].alias("confidence")))
    empty = F.array().cast("array<struct<start:int,length:int,label:string,priority:int,confidence:double>>")
    return kept.withColumn("detections", F.when(F.size("_found") > 0, shown).otherwise(empty)).drop("_words", "_found")


def license_summary(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: word and phrase counts, first and last phrase, labels and the
    confidence of the surest statement (0 without any)."""
    found = find_licenses(df.select(id_col, text), text)
    p, d = F.col("phrases"), F.col("detections")
    labels = lambda *a: F.array_join(F.array_sort(F.array_distinct(F.concat(*a))), ",")
    surest = F.coalesce(F.array_max(d["confidence"]), F.lit(0.0))
    return found.select(
        id_col, "n_words", F.size(p).cast("long").alias("n_base"), F.array_min(p["start"]).cast("long").alias("first_word"), F.array_max(p["start"]).cast("long").alias("last_word"),
        labels(p["label"]).alias("base_labels"), labels(p["label"], d["label"]).alias("labels"), F.greatest(surest, F.when(F.size(p) > 0, 0.8).otherwise(0.0)).alias("score"),
    )
