"""Judge documents by their own text and by the record of the site they come from.

A logistic model over a few measures of the text gives each document its evidence: the log
odds that it is good. Sites and their sections then get a share of good documents by
empirical Bayes. A site's share starts from that of the whole corpus, and a section's from
that of its site; each moves away from it as its own documents add up, so small sites stay
near the prior. How strong a prior is follows from how much the groups of a level differ.

A document's quality is its evidence shifted by the record of its section, without the
document itself, so no text vouches for its own site.

Measures, groups and scores cover all rows; only the fit of the model uses a bounded sample
of ``FIT_ROWS`` labelled rows. Groups are summed before any shuffle. Null texts count as
empty, and null levels form a group of their own. Without labels of both kinds, evidence is 0
for every document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.store import stored

FIT_ROWS = 50_000
LARGEST_EVIDENCE = 12.0
# Bounds of a prior's strength, in documents.
WEAKEST, STRONGEST = 2.0, 1000.0


def text_measures(text: Column) -> dict[str, Column]:
    """Shares between 0 and 1, and the length, that tell prose from junk."""
    t = F.coalesce(text, F.lit(""))
    words = F.greatest(F.regexp_count(t, F.lit(r"\S+")), F.lit(1))
    chars = F.greatest(F.char_length(t), F.lit(1))
    share = lambda pattern, of: F.least(F.regexp_count(t, F.lit(pattern)) / of, F.lit(1.0))
    return {
        "marks": share(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", words),
        "shouted": share(r"\p{Lu}{2,}+", words),
        "exclaimed": share(r"!", words),
        "repeated": share(r"(?<!\S)(\S++)(?=\s\1(?!\S))", words),
        "digits": share(r"\p{N}", chars),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]", chars),
        "letters": share(r"\p{L}", chars),
        "sentences": share(r"[.!?](?=\s|$)", words),
        "length": F.least(F.log1p(chars) / 12, F.lit(1.0)),
    }


def fit_evidence(measured: DataFrame, labels: DataFrame, names: list[str], id_col: str, label: str, fit_rows: int = FIT_ROWS) -> Column:
    """The fitted model as a column over the measures."""
    known = measured.join(labels.filter(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("double").alias("_y")), id_col)
    rows = known.orderBy(F.xxhash64(id_col)).limit(fit_rows).select("_y", *names)
    rows = VectorAssembler(inputCols=names, outputCol="_x").transform(rows).select("_y", "_x").coalesce(1).cache()
    try:
        if rows.select("_y").distinct().count() < 2:
            return F.lit(0.0)
        model = LogisticRegression(labelCol="_y", featuresCol="_x", regParam=1e-4, maxIter=60).fit(rows)
    finally:
        rows.unpersist()
    total = reduce(lambda a, b: a + b, [F.col(n) * float(w) for n, w in zip(names, model.coefficients)])
    return F.greatest(F.least(total + float(model.intercept), F.lit(LARGEST_EVIDENCE)), F.lit(-LARGEST_EVIDENCE))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(df: DataFrame, labels: DataFrame, levels: list[str], id_col: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Per document: its id, ``evidence``, the record of each level, ``quality`` and ``kept``.

    ``levels`` names the columns of the hierarchy, the widest first, such as site and section.
    """
    measures = text_measures(F.col(text))
    sites = [f"_level{i}" for i in range(len(levels))]
    measured = stored(df.select(id_col, *[F.col(c).cast("string").alias(s) for c, s in zip(levels, sites)], *[c.alias(n) for n, c in measures.items()]), "text-measures")
    evidence = fit_evidence(measured, labels, list(measures), id_col, label)
    scored = measured.select(id_col, *sites, evidence.alias("evidence")).withColumn("_p", 1 / (1 + F.exp(-F.col("evidence"))))
    overall = scored.agg((F.coalesce(F.sum("_p"), F.lit(0.0)) + 1).alias("good"), (F.count(F.lit(1)) + 2).alias("n")).first()
    mean = overall["good"] / overall["n"]
    prior, above = F.lit(mean), []
    for i, site in enumerate(sites):
        keys = sites[: i + 1]
        sums = scored.groupBy(*keys).agg(F.sum("_p").alias("_s"), F.count(F.lit(1)).alias("_n"))
        # The spread between groups beyond chance sets the prior's strength.
        spread = sums.filter("_n > 1").agg(F.sum(F.pow(F.col("_s") / F.col("_n") - mean, 2) * F.col("_n")).alias("v"), F.count(F.lit(1)).alias("g"), F.sum("_n").alias("n")).first()
        noise = mean * (1 - mean)
        beyond = ((spread["v"] or 0.0) - (spread["g"] or 0) * noise) / max(spread["n"] or 0, 1)
        strength = min(max(noise / beyond - 1, WEAKEST), STRONGEST) if beyond > 0 else STRONGEST
        other = sums.select(*[F.col(k).alias(f"_o{k}") for k in keys], "_s", "_n")
        scored = scored.join(other, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys]), "left")
        record = F.greatest(F.least((prior * strength + F.col("_s") - F.col("_p")) / (strength + F.col("_n") - 1), F.lit(0.999)), F.lit(0.001))
        scored = scored.withColumn(f"record_{i}", record).drop("_s", "_n", *[f"_o{k}" for k in keys])
        prior = F.col(f"record_{i}")
        above.append(f"record_{i}")
    shifted = F.col("evidence") + _logit(prior) - _logit(F.lit(mean))
    quality = 1 / (1 + F.exp(-shifted))
    return scored.select(id_col, "evidence", *[F.col(r).alias(f"{c}_record") for r, c in zip(above, levels)], quality.alias("quality"), (quality >= 0.5).alias("kept"))
