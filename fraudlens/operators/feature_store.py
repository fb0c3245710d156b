"""An append-only store for the user feature table and the purchase history behind it.

Batches never rewrite what earlier batches wrote. Batch ``b`` adds two folders:

* ``history/batch=b``: the batch's purchases (times parsed) that are not already stored
  (whole-row comparison, nulls equal), so a re-applied batch adds nothing;
* ``features/batch=b``: freshly computed rows of the users the batch touched, built from
  their whole stored history, so medians, distinct counts and gaps stay exact.

The current table is each user's row from the latest batch that touched it. A replayed
batch overwrites its own folders, so a restart after a stop gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import cleaning, users
from fraudlens.sources.tables import PURCHASES_SCHEMA


class UserFeatureStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def batches(self, kind: str) -> list[int]:
        """Batch ids with a completely written ``kind`` folder."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def history(self, upto: int | None = None) -> DataFrame:
        """Stored purchases (times parsed) of batches up to ``upto``."""
        done = [b for b in self.batches("history") if upto is None or b <= upto]
        if not done:
            return cleaning.parse_purchase_times(self.spark.createDataFrame([], PURCHASES_SCHEMA))
        parts = [self.spark.read.parquet(f"{self.path}/history/batch={b}") for b in done]
        return reduce(DataFrame.unionByName, parts).select(*cleaning.PURCHASE_COLUMNS)

    def features(self, upto: int | None = None) -> DataFrame:
        """The current user feature table: each user's row from its latest batch."""
        done = [b for b in self.batches("features") if upto is None or b <= upto]
        if not done:
            return users.user_features(self._clean(self.history(-1)))
        parts = [
            self.spark.read.parquet(f"{self.path}/features/batch={b}").withColumn("_batch", F.lit(b)) for b in done
        ]
        rows = reduce(DataFrame.unionByName, parts)
        cols = [c for c in users.USER_FEATURE_COLUMNS if c != "user_id"]
        latest = F.max_by(F.struct(*cols), "_batch").alias("_row")
        return rows.groupBy("user_id").agg(latest).select("user_id", *[F.col(f"_row.{c}").alias(c) for c in cols])

    @staticmethod
    def _clean(history: DataFrame) -> DataFrame:
        return (
            history.transform(cleaning.normalize_purchase_strings)
            .transform(cleaning.add_time_since_signup)
            .transform(cleaning.add_calendar_features)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of raw purchases and upsert the features of the users it touches."""
        parsed = cleaning.parse_purchase_times(batch.select(*cleaning.PURCHASE_COLUMNS)).dropDuplicates()
        first = not any(b < batch_id for b in self.batches("history"))
        if not first:
            prior = self.history(batch_id - 1)
            same = reduce(lambda a, b: a & b, [parsed[c].eqNullSafe(prior[c]) for c in cleaning.PURCHASE_COLUMNS])
            parsed = parsed.join(prior, same, "left_anti")
        parsed.write.mode("overwrite").parquet(f"{self.path}/history/batch={batch_id}")

        rows = self.history(batch_id)
        if not first:  # the first batch touches every user in the store
            rows = rows.join(batch.select("user_id").distinct(), "user_id", "left_semi")
        users.user_features(self._clean(rows)).write.mode("overwrite").parquet(
            f"{self.path}/features/batch={batch_id}"
        )
