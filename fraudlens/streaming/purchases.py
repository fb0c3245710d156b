"""Purchases as a stream: enrichment, country fraud rates, user features, forest scores.

The purchase files are read as a file stream in arrival order; late rows are simply
later rows, so nothing is dropped by a watermark. Exact whole-row de-duplication across
the stream keeps every distinct row in the state store, on disk unless the session names
another store. Progress and state live in the checkpoint location, so a restart after a
stop neither loses nor repeats a row.

* ``enrich_stream``: clean + geolocate and append to a Parquet sink.
* ``country_rate_stream``: per-country counts, rewritten whole each micro-batch.
* ``user_feature_stream``: each micro-batch appends its new purchases and the rebuilt
  rows of the users it touched; re-running a batch after a failure rewrites its own
  folders, so the final table matches a full rebuild.
* ``forest_score_stream``: each purchase id scored once and appended.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import cleaning, forest, geo, profile
from fraudlens.operators.feature_store import UserFeatureStore
from fraudlens.sources.tables import PURCHASES_SCHEMA


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch: a folder as is, a single file as a
    glob naming exactly that file in its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    return path


# Bytes of files that one micro-batch takes. Each batch has a fixed cost (state commits, the address
# lookup, the users' history), so a backlog of many files is read in few batches.
BYTES_PER_TRIGGER = 1 << 30


def purchase_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                    bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Raw purchases read as a stream, oldest file first, with the declared schema.

    A micro-batch takes files up to ``bytes_per_trigger``, or ``files_per_trigger`` files if given.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(PURCHASES_SCHEMA)
        .option(*limit)
        .option("latestFirst", False)
        .parquet(stream_source_path(spark, path))
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows of the store, for progress reports alone, costs one more lookup for every row written.
COUNTED_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _started(spark: SparkSession, writer):
    """Start a stream with its state on disk, unless the session names another state store.

    A stream takes the session's settings when it starts; one that restarts keeps the store that
    its checkpoint was written with.
    """
    if spark.conf.get(STATE_STORE, None) is not None:
        return writer.start()
    settings = {STATE_STORE: ROCKSDB, COUNTED_ROWS: "false"}
    ours = {k: v for k, v in settings.items() if spark.conf.get(k, None) is None}
    for k, v in ours.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k in ours:
            spark.conf.unset(k)


def _run(spark: SparkSession, writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = _started(spark, writer)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def enrich_stream(stream: DataFrame, ranges: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append cleaned, geolocated purchases to a Parquet sink."""
    enriched = geo.enrich_with_country(cleaning.clean_purchases(stream), ranges)
    writer = (
        enriched.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(stream.sparkSession, writer, available_now)


def country_rate_stream(stream: DataFrame, ranges: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep rows and fraud rate per country; the small result is rewritten each batch."""
    enriched = geo.enrich_with_country(cleaning.clean_purchases(stream), ranges)
    rates = profile.rate_by_group(enriched, "country")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (
        rates.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    return _run(stream.sparkSession, writer, available_now)


def latest_user_features(spark: SparkSession, table: str) -> DataFrame:
    """The current user feature table kept by ``user_feature_stream``."""
    return UserFeatureStore(spark, table).features()


def user_feature_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert the users each micro-batch touches into the append-only store ``table``.

    Micro-batch ``b`` adds only its new purchases and the rebuilt rows of the users it
    touched (see ``UserFeatureStore``); a replayed batch overwrites its own folders.
    """
    store = UserFeatureStore(stream.sparkSession, table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(stream.sparkSession, writer, available_now)


def forest_score_stream(stream: DataFrame, model: forest.Forest, sink: str, checkpoint: str,
                        available_now: bool = True):
    """Score purchases as they arrive; one current score per purchase id.

    The scored row of an id is its lowest complete feature tuple, kept as a running
    minimum in the state store. Each micro-batch appends the scores of the ids whose
    minimum changed into its own ``batch=<id>`` folder (a replayed batch rewrites its
    folder), and ``current_forest_scores`` reads each id's latest score. Ids whose rows
    agree, the normal case, are written once.
    """
    clean = (
        stream.select(*cleaning.PURCHASE_COLUMNS)
        .transform(cleaning.parse_purchase_times)
        .transform(cleaning.add_time_since_signup)
        .transform(cleaning.add_calendar_features)
    )
    # A filter on the features would move below the parsing of the times and parse them once more for
    # each feature, so incomplete rows count as null and ids without a complete row are left out last.
    complete = reduce(and_, [F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double")) for f in forest.FOREST_FEATURES])
    features = F.struct(*[F.col(f).cast("double").alias(f) for f in forest.FOREST_FEATURES])
    best = clean.select("purchase_id", F.when(complete, features).alias("_f")).groupBy("purchase_id").agg(F.min("_f").alias("_f"))
    rows = best.filter(F.col("_f").isNotNull()).select("purchase_id", *[F.col(f"_f.{f}").alias(f) for f in forest.FOREST_FEATURES])

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = forest.forest_scores(batch, model).withColumn("batch", F.lit(batch_id))
        scored.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(stream.sparkSession, writer, available_now)


def current_forest_scores(spark: SparkSession, sink: str) -> DataFrame:
    """The latest score of every purchase id written by ``forest_score_stream``."""
    scores = spark.read.parquet(sink)
    latest = F.max_by(F.struct("probability", "prediction"), "batch")
    return scores.groupBy("purchase_id").agg(latest.alias("s")).select(
        "purchase_id", "s.probability", "s.prediction"
    )
