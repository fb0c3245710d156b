"""Feature preparation fitted on training rows: imputers, scaler, one-hot encoder.

Each step is a small estimator: ``fit`` runs one aggregation over the training rows and
keeps only its statistics (medians, means, standard deviations, modes, sorted levels)
on the driver; ``transform`` applies them as column expressions, so fitted statistics
never depend on the rows being transformed. The assembled feature vector is the scaled
numeric block followed by the one-hot block, as an ``array<double>`` that MLlib takes
through ``array_to_vector``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.training import PURCHASE_CATEGORICAL, PURCHASE_NUMERIC
from fraudlens.session import stored

# Most levels of a dense one-hot block. ``level_slots`` and ``with_slots`` take any number.
MAX_LEVELS = 100_000


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated medians of several numeric columns in one two-pass job."""
    from fraudlens.operators.quantiles import exact_quantiles

    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_x")) for c in columns]))
    )
    found = {r["_col"]: r["m"] for r in exact_quantiles(long, ["_col"], "_x", [0.5], ["m"]).collect()}
    return {c: found.get(c) for c in columns}


@dataclass
class MedianImputer:
    columns: list[str]
    medians: dict[str, float] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "MedianImputer":
        """Interpolated median of the non-null values of each column (one distributed job)."""
        self.medians = column_medians(df, self.columns)
        return self

    def columns_out(self) -> dict[str, Column]:
        return {c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])) for c in self.columns}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns_out())


@dataclass
class StandardScaler:
    """``(x - mean) / std`` with the population std; a constant column divides by 1."""

    columns: list[str]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "StandardScaler":
        aggs = []
        for c in self.columns:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        self.means = {c: row[f"m_{c}"] for c in self.columns}
        self.stds = {c: (row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in self.columns}
        return self

    def scaled(self, c: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(c)).cast("double")
        return (x - F.lit(self.means[c])) / F.lit(self.stds[c])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled(c) for c in self.columns})


@dataclass
class ModeImputer:
    """Most frequent non-null value; ties go to the smallest in byte order."""

    columns: list[str]
    modes: dict[str, str | None] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "ModeImputer":
        # mode() keeps a count per distinct value and merges map-side; with
        # deterministic=True ties go to the smallest value.
        row = df.agg(*[F.mode(c, True).alias(c) for c in self.columns]).first()
        self.modes = {c: row[c] for c in self.columns}
        return self

    def columns_out(self) -> dict[str, Column]:
        return {c: F.coalesce(F.col(c), F.lit(self.modes[c])) for c in self.columns}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns_out())


def level_slots(df: DataFrame, columns: list[str]) -> DataFrame:
    """``position`` (of the column), ``level`` and ``slot`` of every non-null level, as a stored table.

    Slots are consecutive, by column and then by the bytes of the level. Levels of all columns come
    from one scan, and any number of them works: they are sorted and numbered by Spark.
    """
    found = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("level")) for i, c in enumerate(columns)])))
    ordered = found.filter(F.col("level").isNotNull()).distinct().orderBy("position", "level").withColumn("_seq", F.monotonically_increasing_id())
    # An id counts the rows of its partition in the lower 33 bits; partitions follow the order.
    ordered = stored(ordered.withColumn("_part", F.shiftright("_seq", 33)), "levels")
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row per partition
    parts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    return ordered.join(parts, "_part").select("position", "level", (F.col("_seq") + F.col("_shift")).cast("int").alias("slot"))


def with_slots(df: DataFrame, slots: DataFrame, columns: list[str], out: str = "slots") -> DataFrame:
    """Add the ascending slots of each row's values; an unseen or missing value has none."""
    joined = df
    for i, c in enumerate(columns):
        mine = slots.filter(F.col("position") == i).select(F.col("level").alias(f"_level{i}"), F.col("slot").alias(f"_slot{i}"))
        joined = joined.join(mine, F.col(c).cast("string") == F.col(f"_level{i}"), "left")
    each = F.array(*[F.col(f"_slot{i}") for i in range(len(columns))])
    return joined.select(*[df[c] for c in df.columns], F.array_sort(F.filter(each, lambda x: x.isNotNull())).alias(out))


@dataclass
class OneHotEncoder:
    """One slot per fitted level (sorted in byte order), consecutive across columns.

    An unseen level gives no slot (all zeros); nothing is dropped.
    """

    columns: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "OneHotEncoder":
        each = [F.struct(F.lit(i).alias("col"), F.col(c).cast("string").alias("level")) for i, c in enumerate(self.columns)]
        rows = df.select(F.inline(F.array(*each))).filter(F.col("level").isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()
        if len(rows) > MAX_LEVELS:
            raise ValueError(f"more than {MAX_LEVELS} levels; too many for a dense one-hot block")
        by_col: dict[int, list[bytes]] = {}
        for r in rows:
            by_col.setdefault(r["col"], []).append(r["level"])
        self.levels = {
            c: sorted(by_col.get(i, []), key=lambda s: s.encode("utf-8")) for i, c in enumerate(self.columns)
        }
        return self

    @property
    def size(self) -> int:
        return sum(len(v) for v in self.levels.values())

    def slot_of(self) -> dict[str, Column]:
        """Per column, an expression giving the row's slot (null if unseen or null)."""
        out, base = {}, 0
        for c in self.columns:
            lv = self.levels[c]
            if lv:
                m = F.create_map(*[x for i, v in enumerate(lv) for x in (F.lit(v), F.lit(base + i))])
                out[c] = m[F.col(c).cast("string")]
            else:
                out[c] = F.lit(None).cast("int")
            base += len(lv)
        return out

    def slots(self) -> Column:
        """Ascending slot numbers of a row's values."""
        return F.array_sort(F.filter(F.array(*self.slot_of().values()), lambda x: x.isNotNull()))

    def names(self, prefix: str = "categorical__") -> list[str]:
        return [f"{prefix}{c}_{v}" for c in self.columns for v in self.levels[c]]

    def dense(self) -> Column:
        """The one-hot block as an array of 0.0/1.0 of length ``size``.

        Each column's block is the zeros before its slot, a one and the zeros after it.
        """
        def zeros(n) -> Column:
            return F.array_repeat(F.lit(0.0), n)

        blocks, base = [], 0
        for c, slot in self.slot_of().items():
            n = len(self.levels[c])
            if n:
                before = slot - F.lit(base)
                one = F.concat(zeros(before), F.array(F.lit(1.0)), zeros(F.lit(n - 1) - before))
                blocks.append(F.when(slot.isNull(), zeros(F.lit(n))).otherwise(one))
            base += n
        return F.concat(*blocks) if blocks else F.array().cast("array<double>")


@dataclass
class PurchaseFeatures:
    """Imputed and scaled numeric block, then the imputed one-hot block."""

    numeric: list[str] = field(default_factory=lambda: list(PURCHASE_NUMERIC))
    categorical: list[str] = field(default_factory=lambda: list(PURCHASE_CATEGORICAL))
    median: MedianImputer | None = None
    scaler: StandardScaler | None = None
    mode: ModeImputer | None = None
    encoder: OneHotEncoder | None = None

    def fit(self, df: DataFrame) -> "PurchaseFeatures":
        """Three jobs: exact medians, one aggregate for moments and modes, the levels.

        The scaler is fitted on median-imputed values. A column without spread is divided by 1.
        """
        # A column without any value is filled with 0.
        medians = {c: 0.0 if m is None else m for c, m in column_medians(df, self.numeric).items()}
        aggs = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
            aggs += [F.avg(x).alias(f"mean_{c}"), F.stddev_pop(x).alias(f"std_{c}")]
        aggs += [F.mode(c, True).alias(f"mode_{c}") for c in self.categorical]
        row = df.agg(*aggs).first()
        self.median = MedianImputer(self.numeric, medians)
        self.scaler = StandardScaler(self.numeric)
        for c in self.numeric:
            self.scaler.means[c] = row[f"mean_{c}"]
            self.scaler.stds[c] = row[f"std_{c}"] or 1.0
        self.mode = ModeImputer(self.categorical, {c: row[f"mode_{c}"] for c in self.categorical})
        # Imputing with the mode adds no new level, so the levels are the non-null values.
        self.encoder = OneHotEncoder(self.categorical).fit(df)
        return self

    def vector(self) -> Column:
        """The assembled feature array of a row."""
        num = [self.scaler.scaled(c, self.median.columns_out()[c]) for c in self.numeric]
        return F.concat(F.array(*num), self.encoder.dense()) if num else self.encoder.dense()

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        imputed = self.mode.transform(df)
        return imputed.select(*(keep or []), self.vector().alias("features"))

    def names(self) -> list[str]:
        return [f"numeric__{c}" for c in self.numeric] + self.encoder.names()


def balanced_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """rows = n_c and weight = n / (k * n_c) for each of the k labels present."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()  # one row per label
    return counts.select(
        "label", "rows",
        (F.sum("rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("rows"))).alias("weight"),
    )


def class_weight_column(df: DataFrame, label_col: str) -> Column:
    """A column of balanced weights for ``label_col`` (class counts fetched once)."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    n, k = sum(counts.values()), len(counts)
    m = F.create_map(*[x for lab, c in counts.items() for x in (F.lit(lab), F.lit(n / (k * c)))])
    return m[F.col(label_col)]


def dummy_encode(df: DataFrame, columns: list[str] = ("source", "device_id", "browser")) -> F.Column:
    """Sorted names ``column_value`` of a row's levels, the first level of each column dropped.

    The dropped level is the smallest non-null value in byte order, found with one
    ``min`` aggregate, so no vocabulary is built even for device ids.
    """
    firsts = df.agg(*[F.min(c).alias(c) for c in columns]).first()
    names = [
        F.when(F.col(c).isNotNull() & (F.col(c) != F.lit(firsts[c])), F.concat(F.lit(f"{c}_"), F.col(c)))
        for c in columns
    ]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))
