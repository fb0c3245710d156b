"""Geolocation of purchases by IPv4 range: a backward as-of join without a cross join.

Spark has no public as-of join, and a plain ``BETWEEN`` join plans a nested loop. The
lookup is instead turned into non-overlapping spans ``[lower, next lower - 1]``, one per
distinct lower bound, and each span is listed under every 2^16-wide key bucket it
touches (at most 65,536 extra rows in total). A purchase then finds its span by an
equi-join on the bucket plus a containment test, so the join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import ip_to_int
from fraudlens.functions.ip import MAX_IPV4

BUCKET_BITS = 16
# The span table is broadcast up to this many rows; beyond it the join shuffles on the
# key bucket. The IP lookup is a fixed-size lookup table (about 140,000 ranges), so it normally
# stays far below.
BROADCAST_MAX_ROWS = 2_000_000


def prepare_ip_ranges(ranges: DataFrame, strict: bool = False) -> DataFrame:
    """Integer bounds for every range whose two bounds convert; nothing else is checked."""
    return (
        ranges.select(
            ip_to_int(F.col("lower_bound_ip_address"), strict).alias("lower_bound_ip_int"),
            ip_to_int(F.col("upper_bound_ip_address"), strict).alias("upper_bound_ip_int"),
            F.col("country"),
        )
        .dropna(subset=["lower_bound_ip_int", "upper_bound_ip_int"])
    )


def ip_spans(prepared: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One span per distinct lower bound, listed under each key bucket it covers.

    Among ranges sharing a lower bound, the one with the greatest upper bound counts,
    then the smallest country. The span of a lower bound ends just before the next
    greater lower bound. The successor is found within the lower bound's own bucket, or
    else as the smallest lower bound of the next non-empty bucket, so no step sorts the
    whole lookup in one task.
    """
    per_lower = prepared.groupBy("lower_bound_ip_int").agg(
        F.min(F.struct((-F.col("upper_bound_ip_int")).alias("neg_upper"), F.col("country"))).alias("best")
    ).select(
        F.col("lower_bound_ip_int"),
        (-F.col("best.neg_upper")).alias("upper_bound_ip_int"),
        F.col("best.country").alias("country"),
        F.shiftright("lower_bound_ip_int", bucket_bits).alias("lb"),
    )
    within = per_lower.withColumn(
        "next_in_bucket",
        F.lead("lower_bound_ip_int").over(Window.partitionBy("lb").orderBy("lower_bound_ip_int")),
    )
    # At most 2^bucket_bits rows: the key domain bounds it, not the data.
    bucket_first = per_lower.groupBy("lb").agg(F.min("lower_bound_ip_int").alias("first_lower"))
    bucket_next = bucket_first.select(
        "lb", F.lead("first_lower").over(Window.orderBy("lb")).alias("next_bucket_first")
    )
    spans = within.join(F.broadcast(bucket_next), "lb").select(
        "lower_bound_ip_int",
        "upper_bound_ip_int",
        "country",
        (F.coalesce("next_in_bucket", "next_bucket_first", F.lit(MAX_IPV4 + 1)) - 1).alias("span_end"),
    )
    return spans.withColumn(
        "kb",
        F.explode(
            F.sequence(
                F.shiftright("lower_bound_ip_int", bucket_bits),
                F.shiftright(F.greatest("span_end", "lower_bound_ip_int"), bucket_bits),
            )
        ),
    )


def asof_ip_join(
    left: DataFrame,
    prepared_ranges: DataFrame,
    key_col: str = "ip_int",
    bucket_bits: int = BUCKET_BITS,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    span_rows_bound: int | None = None,
) -> DataFrame:
    """Left outer backward as-of join of ``left[key_col]`` on the ranges' lower bound.

    Each left row takes the counted range with the greatest lower bound <= key; the
    range columns are null when there is none. Exactly one output row per left row.
    The span table is broadcast when its size is known to be at most
    ``broadcast_max_rows``: ``span_rows_bound`` (ranges + buckets) when the caller has
    it, else a count of the spans.
    """
    spans = ip_spans(prepared_ranges, bucket_bits)
    range_cols = ["lower_bound_ip_int", "upper_bound_ip_int", "country"]
    key = F.col(key_col)
    keyed = left.withColumn("_kb", F.when(key >= 0, F.shiftright(key, bucket_bits)))
    cond = (F.col("_kb") == F.col("kb")) & key.between(F.col("lower_bound_ip_int"), F.col("span_end"))

    bound = span_rows_bound if span_rows_bound is not None else spans.count()
    if bound <= broadcast_max_rows:
        joined = keyed.join(F.broadcast(spans), cond, "left")
    else:
        # Shuffled join: keep keys without a bucket out of it so they cannot form a hot
        # partition, then add them back with empty range columns.
        matchable = keyed.filter(F.col("_kb").isNotNull()).join(spans, cond, "left")
        unmatched = keyed.filter(F.col("_kb").isNull())
        for c, t in [("lower_bound_ip_int", "bigint"), ("upper_bound_ip_int", "bigint"),
                     ("country", "string"), ("span_end", "bigint"), ("kb", "bigint")]:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(t))
        joined = matchable.unionByName(unmatched)
    return joined.select(*left.columns, *range_cols)


def with_ip_key(df: DataFrame, ip_col: str = "ip_address", strict: bool = False) -> DataFrame:
    """Add ``ip_int``: the parsed address, or -1 when missing or malformed."""
    return df.withColumn("ip_int", F.coalesce(ip_to_int(F.col(ip_col), strict), F.lit(-1).cast("bigint")))


def enrich_with_country(clean: DataFrame, ranges: DataFrame, strict: bool = False, **join_options) -> DataFrame:
    """Geolocate clean purchases: country of the as-of candidate range, else 'Unknown'.

    Only the candidate (nearest lower bound) is tried, even when a wider range holds
    the address. Its bounds stay in the output even when the country is Unknown. With
    ``strict`` an address below the first range keeps a null country.
    """
    keyed = with_ip_key(clean, strict=strict)
    if "span_rows_bound" not in join_options:
        # Spans number at most one per range plus one per key bucket; counting the raw
        # range rows is a metadata read for Parquet.
        join_options["span_rows_bound"] = ranges.count() + (1 << join_options.get("bucket_bits", BUCKET_BITS))
    joined = asof_ip_join(keyed, prepare_ip_ranges(ranges, strict), **join_options)
    inside = (F.col("ip_int") >= 0) & (F.col("ip_int") <= F.col("upper_bound_ip_int"))
    country = F.when(inside, F.col("country")).otherwise(F.lit("Unknown"))
    if strict:
        country = F.when((F.col("ip_int") >= 0) & F.col("lower_bound_ip_int").isNull(), F.lit(None)).otherwise(country)
    return joined.withColumn("country", country)
