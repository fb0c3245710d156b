"""Named queries over an input folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``. Every query pins
the session time zone to UTC, reads only the tables it needs with their declared
schemas, and returns a lazy DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import ip_to_int as ip_to_number
from fraudlens.functions import utc_date
from fraudlens.operators import (
    cleaning,
    encoding,
    forest,
    geo,
    metrics,
    profile,
    resampling,
    rings,
    sampling,
    thresholds,
    training,
    users,
)
from fraudlens.plans import modeling
from fraudlens.session import stored, use_utc
from fraudlens.sources import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), root, name)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_purchases(_read(spark, root, "purchases"))


def _addressed(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases with the number of their address, null when it is missing or malformed."""
    return _clean(spark, root).withColumn("ip_int", ip_to_number(F.col("ip_address")))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return geo.enrich_with_country(_clean(spark, root), _read(spark, root, "ip_ranges"))


# ---------------------------------------------------------------- cleaning


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, de-duplicated, normalised purchases with signup-lag and calendar columns."""
    return _clean(spark, root)


def parse_purchase_times(spark: SparkSession, root: str) -> DataFrame:
    """Both time texts of every purchase row as UTC timestamps."""
    raw = _read(spark, root, "purchases")
    return cleaning.parse_purchase_times(raw).select("purchase_id", "user_id", "signup_time", "purchase_time")


def drop_duplicate_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats removed after time parsing, before text normalisation."""
    raw = _read(spark, root, "purchases").select(*cleaning.PURCHASE_COLUMNS)
    return cleaning.drop_duplicate_rows(cleaning.parse_purchase_times(raw))


def normalize_purchase_strings(spark: SparkSession, root: str) -> DataFrame:
    """Category text trimmed and lower-cased; device ids lower-cased only."""
    raw = _read(spark, root, "purchases")
    return cleaning.normalize_purchase_strings(raw).select("purchase_id", "source", "browser", "sex", "device_id")


def time_since_signup(spark: SparkSession, root: str) -> DataFrame:
    """Hours between signup and purchase for every clean row."""
    return _clean(spark, root).select("purchase_id", "user_id", "time_since_signup_hours")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour, weekday name and date of every clean purchase."""
    return _clean(spark, root).select("purchase_id", "hour_of_day", "day_of_week", "purchase_day")


# ---------------------------------------------------------------- geolocation


def ip_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase's IP text with its 32-bit integer (null when malformed)."""
    raw = _read(spark, root, "purchases")
    return raw.select("purchase_id", "ip_address", ip_to_number(F.col("ip_address")).alias("ip_int"))


def prepare_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """IP ranges with integer bounds; ranges whose bounds do not convert are dropped."""
    return geo.prepare_ip_ranges(_read(spark, root, "ip_ranges"))


def asof_ip_join(spark: SparkSession, root: str) -> DataFrame:
    """Each clean purchase with the range of greatest lower bound not above its address."""
    keyed = geo.with_ip_key(_clean(spark, root))
    ranges = geo.prepare_ip_ranges(_read(spark, root, "ip_ranges"))
    joined = geo.asof_ip_join(keyed, ranges)
    return joined.select("purchase_id", "ip_int", "lower_bound_ip_int", "upper_bound_ip_int", "country")


def enrich_with_country(spark: SparkSession, root: str) -> DataFrame:
    """The enriched purchase table: clean purchases with their country."""
    return _enriched(spark, root)


# ---------------------------------------------------------------- profile


def fraud_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows and fraud rate per country text, Unknown included."""
    return profile.rate_by_group(_enriched(spark, root), "country")


def top_countries_by_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the highest fraud rate (ties by name)."""
    return profile.top_by_rate(profile.rate_by_group(_enriched(spark, root), "country"), "country", k=10)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label shares of the enriched purchases and of the card transactions."""
    purchases = profile.class_balance(_enriched(spark, root), "class", "purchases")
    cards = profile.class_balance(_read(spark, root, "card_transactions"), "Class", "cards")
    return purchases.unionByName(cards)


def median_signup_hours_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Exact median hours from signup to purchase per class."""
    return profile.median_by_class(_enriched(spark, root), "time_since_signup_hours")


def approx_median_signup_hours_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median hours from signup to purchase per class, in bounded memory."""
    return profile.approx_median_by_class(_enriched(spark, root), "time_since_signup_hours")


def missing_signup_hours_share(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of enriched rows without hours since signup."""
    return profile.missing_share(_enriched(spark, root), "time_since_signup_hours")


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the three processed tables.

    Geolocation adds columns but no rows, and the feature table has one row per user, so both are
    counted on the clean rows.
    """
    clean = stored(_clean(spark, root).select("user_id"), "clean-users")
    columns = {"enriched_purchases": _enriched(spark, root).columns, "user_features": users.USER_FEATURE_COLUMNS}
    rows = {"enriched_purchases": clean, "user_features": clean.distinct()}
    sized = {name: df.select(*[F.col(c) if c == "user_id" else F.lit(None).alias(c) for c in columns[name]]) for name, df in rows.items()}
    return profile.table_shapes({**sized, "card_transactions": _read(spark, root, "card_transactions")})


def density_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of hours since signup per class over all rows."""
    return profile.density_by_class(_enriched(spark, root), "time_since_signup_hours")


def sampled_density_by_class(spark: SparkSession, root: str, n: int = 50_000) -> DataFrame:
    """Kernel density of hours since signup per class on a repeatable sample of n rows."""
    sample = sampling.capped_sample(_enriched(spark, root), n, id_col="purchase_id", salt="density")
    return profile.density_by_class(sample, "time_since_signup_hours")


def box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Exact card-amount quartiles, whiskers and outlier counts per class."""
    return profile.box_stats_by_class(_read(spark, root, "card_transactions"))


def approx_box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Card-amount box statistics from approximate quartiles."""
    return profile.approx_box_stats_by_class(_read(spark, root, "card_transactions"))


# ---------------------------------------------------------------- users


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Earliest signup, first and last purchase and timed purchase count per user."""
    return users.user_activity(_clean(spark, root))


def user_value_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and total value, mean signup lag and mean hour per user."""
    return users.user_value_stats(stored(_clean(spark, root), "clean"))


def user_source_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of mobile, ads and seo purchases per user."""
    return users.user_source_shares(_clean(spark, root))


def user_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct devices and browsers per user."""
    return users.user_distinct_counts(_clean(spark, root))


def approx_user_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct devices and browsers per user."""
    return users.approx_user_distinct_counts(_clean(spark, root))


def user_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Active day span and purchases per active day per user."""
    return users.user_purchase_rate(_clean(spark, root))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same user's previous purchase, per clean row."""
    return users.with_purchase_gaps(_clean(spark, root)).select("purchase_id", "user_id", "purchase_time", "gap_seconds")


def velocity_24h(spark: SparkSession, root: str) -> DataFrame:
    """Share of each user's rows that follow the previous purchase within 24 hours."""
    return users.velocity_24h(_clean(spark, root))


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """The 18-column per-user feature table.

    Built from the clean rows: geolocation adds columns but changes no row and no
    feature, so the IP join is not needed here.
    """
    return users.user_features(stored(_clean(spark, root), "clean"))


# Purchases before this instant (or without a time) form the stored table; the rest is
# the batch merged into it.
MERGE_SPLIT = "2025-07-01 00:00:00"


def user_features_merge(spark: SparkSession, root: str) -> DataFrame:
    """Store user features of the purchases before July 2025, then merge the rest in."""
    from fraudlens.functions import parse_utc
    from fraudlens.operators.feature_store import UserFeatureStore
    from fraudlens.session import scratch_path

    raw = _read(spark, root, "purchases").select(*cleaning.PURCHASE_COLUMNS)
    t = parse_utc(F.col("purchase_time"))
    split = F.to_timestamp(F.lit(MERGE_SPLIT))
    store = UserFeatureStore(use_utc(spark), scratch_path(spark, "user-features-merge"))
    store.apply(raw.filter(t.isNull() | (t < split)), 0)
    store.apply(raw.filter(t >= split), 1)
    return store.features()


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Size and fraud of every ring of accounts that share devices or addresses.

    The table of members (user_id, ring_id) is kept under the shared folder.
    """
    clean = stored(_addressed(spark, root).select("purchase_id", "user_id", "device_id", "ip_int", "class"), "clean")
    return rings.ring_sizes(clean, stored(rings.ring_members(clean), "ring-members"))


# ---------------------------------------------------------------- sampling


def capped_sample(spark: SparkSession, root: str, n: int = 50_000) -> DataFrame:
    """Exactly min(n, rows) clean purchases, the same ones on every run."""
    return sampling.capped_sample(_clean(spark, root), n, id_col="purchase_id")


def _purchase_set(spark: SparkSession, root: str) -> DataFrame:
    """The purchase training set, persisted: fitting reads it several times."""
    return stored(training.purchase_training_set(_enriched(spark, root)), "training-set")


def _card_set(spark: SparkSession, root: str) -> DataFrame:
    return training.card_training_set(_read(spark, root, "card_transactions"))


def _labelled(dataset: str, df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), F.col(id_col).alias("row_id"), F.col(label_col).alias("label"))


def _capped_sets(spark: SparkSession, root: str, max_rows: int = 60_000) -> dict[str, DataFrame]:
    """Both training sets as (dataset, row_id, label), capped to the row budget."""
    p = _labelled("purchases", purchase_training_set(spark, root), "purchase_id", "class")
    c = _labelled("cards", _card_set(spark, root), "card_tx_id", "Class")
    return {
        "purchases": modeling.capped(p, max_rows),
        "cards": modeling.capped(c, max_rows),
    }


def stratified_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Both training sets capped to 60,000 rows with exact class proportions."""
    sets = _capped_sets(spark, root)
    return sets["purchases"].unionByName(sets["cards"])


def _splits(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {k: sampling.stratified_split(v, "label", "row_id") for k, v in _capped_sets(spark, root).items()}


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test split of both capped training sets with exact class counts."""
    s = _splits(spark, root)
    return s["purchases"].unionByName(s["cards"])


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five class-balanced folds over the train rows of both datasets."""
    s = _splits(spark, root)
    out = [
        sampling.stratified_folds(df.filter(F.col("split") == "train").drop("split"), "label", "row_id")
        for df in s.values()
    ]
    return out[0].unionByName(out[1])


def background_sample(spark: SparkSession, root: str, size: int = 2_000) -> DataFrame:
    """A fixed-size, repeatable background set of purchase train rows."""
    train = _splits(spark, root)["purchases"].filter(F.col("split") == "train")
    return sampling.capped_sample(train, size, id_col="row_id", salt="background").select("row_id", "label")


# ---------------------------------------------------------------- training sets


def purchase_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Purchase modelling columns, complete rows only."""
    return training.purchase_training_set(_enriched(spark, root))


def card_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Card rows complete in every column, features as an array."""
    return _card_set(spark, root)


# ---------------------------------------------------------------- metrics of scored rows


def _scores(spark: SparkSession, root: str) -> DataFrame:
    """Model scores with identical repeated rows counted once."""
    return _read(spark, root, "model_scores").dropDuplicates()


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and supports per model and fold (null fold = holdout)."""
    s = _scores(spark, root).filter(F.col("prediction").isNotNull())
    return metrics.confusion_counts(s, ["model", "fold"])


def f1_score(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class F1 per model and fold."""
    return confusion_matrix(spark, root).select("model", "fold", metrics.f1_column().alias("f1"))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision per model and fold, tied scores as one step."""
    s = _scores(spark, root).filter(F.col("probability").isNotNull())
    return metrics.average_precision(s, ["model", "fold"])


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of F1 and average precision over the CV folds."""
    f1 = f1_score(spark, root).filter(F.col("fold").isNotNull())
    ap = average_precision(spark, root).filter(F.col("fold").isNotNull())
    return metrics.cv_summary(f1.join(ap, ["model", "fold"]), ["model"])


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, supports, F1 and average precision on the holdout rows."""
    s = _scores(spark, root).filter(F.col("fold").isNull())
    cm = metrics.confusion_counts(s.filter(F.col("prediction").isNotNull()), ["model"]).withColumn(
        "f1", metrics.f1_column()
    )
    ap = metrics.average_precision(s.filter(F.col("probability").isNotNull()), ["model"])
    return cm.join(ap, "model", "full").select(
        "model", "tn", "fp", "fn", "tp", "positive_support", "negative_support", "f1", "average_precision"
    )


def _holdout_scored(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).filter(F.col("fold").isNull() & F.col("probability").isNotNull())


def pick_examples(spark: SparkSession, root: str) -> DataFrame:
    """One true positive, false positive and false negative holdout row per model."""
    return metrics.pick_examples(_holdout_scored(spark, root), "model", "purchase_id")


def explanation_sample(spark: SparkSession, root: str, size: int = 4_000) -> DataFrame:
    """Up to 4,000 holdout purchases per model to explain, the picks always included."""
    holdout = _scores(spark, root).filter(F.col("fold").isNull())
    picks = metrics.pick_examples(_holdout_scored(spark, root), "model", "purchase_id")
    return metrics.explanation_sample(holdout, picks, "model", "purchase_id", size)


def tune_alert_threshold(spark: SparkSession, root: str, alert_cost: float = 10.0) -> DataFrame:
    """Each model's alert threshold of lowest cost on out-of-fold scores, and its cost on the holdout.

    An alert on a genuine purchase costs ``alert_cost`` dollars, a missed fraud its amount.
    """
    amounts = _read(spark, root, "purchases").groupBy("purchase_id").agg(F.max(F.nanvl("purchase_value", F.lit(None))).alias("amount"))
    scores = _scores(spark, root).filter(F.col("probability").isNotNull()).join(amounts, "purchase_id", "left")
    scores = stored(scores.withColumn("amount", F.coalesce("amount", F.lit(0.0))), "priced-scores")
    best = thresholds.best_thresholds(scores.filter(F.col("fold").isNotNull()), alert_cost)
    holdout = scores.filter(F.col("fold").isNull())
    tuned = thresholds.cost_at(holdout.join(best, "model"), F.col("threshold"), alert_cost)
    usual = thresholds.cost_at(holdout, F.lit(0.5), alert_cost).select("model", F.col("cost").alias("default_cost"))
    return best.join(tuned, "model", "left").join(usual, "model", "left").fillna(0, ["tn", "fp", "fn", "tp", "f1", "cost", "default_cost"])


# ---------------------------------------------------------------- stored forest


def _forest(spark: SparkSession, root: str) -> forest.Forest:
    return forest.Forest.from_nodes(_read(spark, root, "forest_nodes"))


def _forest_wide(spark: SparkSession, root: str) -> DataFrame:
    rows = forest.scoring_rows(_clean(spark, root))
    return forest.attributions_wide(rows, _forest(spark, root))


def forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Forest probability and label of every purchase with all four features."""
    return forest.forest_scores(forest.scoring_rows(_clean(spark, root)), _forest(spark, root))


def tree_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Per scored purchase and feature, its path contribution averaged over trees."""
    long = forest.attributions_long(_forest_wide(spark, root))
    return long.select("purchase_id", "feature", "contribution")


def base_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean root value over the trees: where every explanation starts."""
    roots = _read(spark, root, "forest_nodes").filter(F.col("node") == 0).dropDuplicates(["tree"])
    return roots.agg(F.avg("value").alias("base_value"))


def background_base_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean forest probability over all scored purchases."""
    scores = forest.forest_scores(forest.scoring_rows(_clean(spark, root)), _forest(spark, root))
    return scores.agg(F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("base_value"))


def mean_abs_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute contribution."""
    return forest.mean_abs_attribution(forest.attributions_long(_forest_wide(spark, root)))


def top_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's five largest contributions with the feature values."""
    return forest.ranked_contributions(_forest_wide(spark, root), top_k=5)


def attribution_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Contributions and values of the top-20 features, one row per purchase."""
    long = forest.attributions_long(_forest_wide(spark, root))
    ranking = forest.mean_abs_attribution(long, top_k=20).select("feature", F.col("rank").alias("feature_rank"))
    # At most 20 rows.
    return long.join(F.broadcast(ranking), "feature").select(
        "feature", "feature_rank", "purchase_id", "value", "contribution"
    )


def force_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Signed steps from the base value to each purchase's probability."""
    f = _forest(spark, root)
    rows = forest.scoring_rows(_clean(spark, root))
    return forest.force_steps(forest.attributions_wide(rows, f), f.base_value())


def gini_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features of the stored forest ranked by normalised impurity decrease."""
    return forest.gini_importance(_read(spark, root, "forest_nodes"))


# ---------------------------------------------------------------- feature preparation


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Numeric purchase features with nulls replaced by medians fitted on all rows."""
    enriched = stored(_enriched(spark, root), "enriched")
    imputer = encoding.MedianImputer(list(training.PURCHASE_NUMERIC)).fit(enriched)
    return imputer.transform(enriched).select("purchase_id", *training.PURCHASE_NUMERIC)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric purchase features standardised with population statistics."""
    rows = _purchase_set(spark, root)
    scaler = encoding.StandardScaler(list(training.PURCHASE_NUMERIC)).fit(rows)
    return scaler.transform(rows).select("purchase_id", *training.PURCHASE_NUMERIC)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Categorical purchase features with nulls replaced by the fitted mode."""
    enriched = stored(_enriched(spark, root), "enriched")
    imputer = encoding.ModeImputer(list(training.PURCHASE_CATEGORICAL)).fit(enriched)
    return imputer.transform(enriched).select("purchase_id", *training.PURCHASE_CATEGORICAL)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Slots of the five categorical values over levels fitted on the training rows."""
    rows = _purchase_set(spark, root)
    columns = list(training.PURCHASE_CATEGORICAL)
    return encoding.with_slots(rows, encoding.level_slots(rows, columns), columns).select("purchase_id", "slots")


def _fitted_features(rows: DataFrame) -> encoding.PurchaseFeatures:
    return encoding.PurchaseFeatures().fit(rows)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The purchase model feature vector: scaled numerics then the one-hot block."""
    rows = _purchase_set(spark, root)
    return _fitted_features(rows).transform(rows, keep=["purchase_id", "class"])


def feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Name of every slot of the assembled purchase feature vector."""
    numeric, columns = training.PURCHASE_NUMERIC, list(training.PURCHASE_CATEGORICAL)
    first = spark.createDataFrame([(i, f"numeric__{c}") for i, c in enumerate(numeric)], "slot int, name string")
    levels = encoding.level_slots(purchase_training_set(spark, root), columns)
    column = F.element_at(F.array(*[F.lit(f"categorical__{c}_") for c in columns]), F.col("position") + 1)
    return first.unionByName(levels.select((F.col("slot") + len(numeric)).alias("slot"), F.concat(column, "level").alias("name")))


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of both training sets."""
    p = encoding.balanced_class_weights(_purchase_set(spark, root), "class")
    c = encoding.balanced_class_weights(_card_set(spark, root), "Class")
    return p.select(F.lit("purchases").alias("dataset"), "*").unionByName(c.select(F.lit("cards").alias("dataset"), "*"))


def dummy_encode(spark: SparkSession, root: str) -> DataFrame:
    """Three numerics and the dummy names of source, device and browser per purchase."""
    enriched = stored(_enriched(spark, root), "enriched")
    return enriched.select(
        "purchase_id", "class", "time_since_signup_hours", "hour_of_day", "purchase_value",
        encoding.dummy_encode(enriched).alias("dummies"),
    )


# ---------------------------------------------------------------- models


def _folded(spark: SparkSession, root: str, datasets: tuple[str, ...] = ("purchases", "cards")) -> dict[str, DataFrame]:
    """Capped, split and folded training sets, checkpointed once per call."""
    enriched = _enriched(spark, root) if "purchases" in datasets else None
    cards = _read(spark, root, "card_transactions") if "cards" in datasets else None
    rows = modeling.modelling_rows(enriched, cards)
    return {k: modeling.split_and_fold(v) for k, v in rows.items()}


# Purchases before this instant train the forests that are tested on later ones.
TRAINED_UNTIL = "2025-07-01 00:00:00"


def select_forest(spark: SparkSession, root: str) -> DataFrame:
    """Chosen forest settings per dataset by mean cross-validated average precision."""
    chosen, _ = modeling.select_forest(_folded(spark, root))
    return chosen


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Holdout metrics, CV summary and settings of both models on both datasets."""
    return modeling.model_comparison(_folded(spark, root))


# ---------------------------------------------------------------- oversampling


def smote(spark: SparkSession, root: str) -> DataFrame:
    """Card training rows plus synthetic rows that bring every class to the majority size."""
    rows = _card_set(spark, root)
    return resampling.smote(rows, "Class", "card_tx_id").select("card_tx_id", "Class", "synthetic", "features")


def approx_smote(spark: SparkSession, root: str) -> DataFrame:
    """SMOTE on card rows with neighbours from adjacent projection cells only."""
    rows = _card_set(spark, root)
    return resampling.smote(rows, "Class", "card_tx_id", exact=False).select("card_tx_id", "Class", "synthetic", "features")


SMOTE_SAMPLE_ROWS = 50_000


def _dummy_rows(spark: SparkSession, root: str) -> DataFrame:
    enriched = _enriched(spark, root)
    numeric = ["time_since_signup_hours", "hour_of_day", "purchase_value"]
    return enriched.select(
        "purchase_id", F.col("class").alias("label"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric]).alias("features"),
        encoding.dummy_encode(enriched).alias("dummies"),
    )


def smote_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label shares of a 50,000-row dummy-encoded purchase sample after SMOTE."""
    sample = sampling.capped_sample(_dummy_rows(spark, root), SMOTE_SAMPLE_ROWS, id_col="purchase_id", salt="smote_sample")
    resampled = resampling.smote(sample, "label", "purchase_id", dummies="dummies")
    return resampling.smote_class_balance(resampled)


# ---------------------------------------------------------------- jobs and reports


def load_raw_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Rows and declared columns of the three raw inputs; fails naming missing ones."""
    from fraudlens.sources import load_raw_inputs as load, raw_input_sizes

    return raw_input_sizes(load(use_utc(spark), root))


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """The prepare stage's profile report as (metric, key, value) rows, also written as one
    JSON document under the shared folder."""
    from fraudlens.plans import prepare
    from fraudlens.session import scratch_path
    from fraudlens.sources.sinks import write_text

    # Cleaned and geolocated once; every figure of the report reads these two tables.
    enriched = stored(_enriched(spark, root), "enriched")
    cards = _read(spark, root, "card_transactions")
    path = scratch_path(spark, "profile-summary")
    rows = prepare.profile_rows(enriched, users.user_features(enriched), cards, prepare.smote_balance(enriched)).checkpoint(eager=True)
    write_text(spark, f"{path}.json", prepare.profile_document(rows))
    return rows


def prepare_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the prepare stage into a fresh folder under the shared folder; the enriched table."""
    from fraudlens.plans import prepare
    from fraudlens.session import scratch_path

    out = scratch_path(spark, "prepare")
    return prepare.run(spark, root, f"{out}/processed", f"{out}/reports")


def modeling_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepare, then train and evaluate both models on both datasets; the comparison rows."""
    from fraudlens.plans import prepare
    from fraudlens.session import scratch_path

    out = scratch_path(spark, "modeling")
    prepare.run(spark, root, f"{out}/processed", f"{out}/reports")
    return modeling.run(spark, f"{out}/processed", f"{out}/reports")


def explanation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: forest quality, top features by importance and attribution, examples."""
    from fraudlens.plans import explain as explain_plan

    return explain_plan.explanation_report(_folded(spark, root))


def explain_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepare, then explain both forests and write the report; the report rows."""
    from fraudlens.plans import explain as explain_plan
    from fraudlens.plans import prepare
    from fraudlens.session import scratch_path

    out = scratch_path(spark, "explain")
    prepare.run(spark, root, f"{out}/processed", f"{out}/reports")
    return explain_plan.run(spark, f"{out}/processed", f"{out}/reports")


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from fraudlens.session import scratch_path

    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def streaming_enrich_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Stream the purchases through cleaning and geolocation into a sink; the sink table."""
    from fraudlens.streaming import purchases as sp
    from fraudlens.sources.tables import table_path

    sink, checkpoint = _stream_dirs(spark, "stream-enrich")
    stream = sp.purchase_stream(use_utc(spark), table_path(root, "purchases"))
    sp.enrich_stream(stream, _read(spark, root, "ip_ranges"), sink, checkpoint)
    return spark.read.parquet(sink)


def streaming_country_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """Stream the purchases into per-country fraud rates; the final rates."""
    from fraudlens.streaming import purchases as sp
    from fraudlens.sources.tables import table_path

    sink, checkpoint = _stream_dirs(spark, "stream-country")
    stream = sp.purchase_stream(use_utc(spark), table_path(root, "purchases"))
    sp.country_rate_stream(stream, _read(spark, root, "ip_ranges"), sink, checkpoint)
    return spark.read.parquet(sink)


def streaming_user_features(spark: SparkSession, root: str) -> DataFrame:
    """Stream the purchases into the upserted user feature table; its final version."""
    from fraudlens.streaming import purchases as sp
    from fraudlens.sources.tables import table_path

    table, checkpoint = _stream_dirs(spark, "stream-users")
    stream = sp.purchase_stream(use_utc(spark), table_path(root, "purchases"))
    sp.user_feature_stream(stream, table, checkpoint)
    return sp.latest_user_features(spark, table)


def streaming_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stream the purchases through the stored forest; each purchase scored once."""
    from fraudlens.streaming import purchases as sp
    from fraudlens.sources.tables import table_path

    sink, checkpoint = _stream_dirs(spark, "stream-scores")
    stream = sp.purchase_stream(use_utc(spark), table_path(root, "purchases"))
    sp.forest_score_stream(stream, _forest(spark, root), sink, checkpoint)
    return sp.current_forest_scores(spark, sink)
