"""Streaming jobs over several arriving files with a restart, and the batch jobs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from fraudlens import queries
from fraudlens.operators import cleaning, forest, geo, users
from fraudlens.operators.feature_store import UserFeatureStore
from fraudlens.plans import prepare
from fraudlens.sources import load_raw_inputs, read_table
from fraudlens.sources.sinks import read_text
from fraudlens.streaming import purchases as sp
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def arriving(spark, odd):
    """The odd purchases cut into four consecutive pieces, to arrive as four files."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    table = read_table(spark, odd, "purchases").toArrow()
    step = -(-table.num_rows // 4)
    return folder, [table.slice(i * step, step) for i in range(4)]


def _drop(spark, folder, chunks, upto):
    """Write the first ``upto`` chunks as files of the watched folder (oldest first)."""
    import time

    import pyarrow.parquet as pq

    for i, chunk in enumerate(chunks[:upto]):
        path = f"{folder}/part-{i}.parquet"
        if not os.path.exists(path):
            pq.write_table(chunk, path)
            time.sleep(0.05)


def _stream(spark, folder):
    return sp.purchase_stream(spark, folder, files_per_trigger=1)


def test_enrich_stream_with_restart_matches_batch(spark, odd, arriving):
    folder, chunks = arriving
    sink = tempfile.mkdtemp(prefix="sink-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    ranges = read_table(spark, odd, "ip_ranges")
    _drop(spark, folder, chunks, 2)
    sp.enrich_stream(_stream(spark, folder), ranges, sink, ckpt)
    _drop(spark, folder, chunks, 4)
    sp.enrich_stream(_stream(spark, folder), ranges, sink, ckpt)
    expected = queries.enrich_with_country(spark, odd)
    assert rows_of(spark.read.parquet(sink).collect()) == rows_of(expected.collect())


def _batches(checkpoint):
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])


def test_country_rates_of_many_files_take_few_batches(spark, odd, arriving):
    folder, chunks = arriving
    _drop(spark, folder, chunks, 4)
    ranges = read_table(spark, odd, "ip_ranges")
    expected = rows_of(queries.fraud_rate_by_country(spark, odd).collect())
    for options, batches in (({}, 1), ({"bytes_per_trigger": 1}, 4)):
        sink, ckpt = tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-")
        sp.country_rate_stream(sp.purchase_stream(spark, folder, **options), ranges, sink, ckpt)
        assert _batches(ckpt) == batches
        assert rows_of(spark.read.parquet(sink).collect()) == expected


def test_enrich_stream_keeps_its_rows_in_a_state_store_on_disk(spark, odd, arriving):
    folder, chunks = arriving
    _drop(spark, folder, chunks, 4)
    sink, ckpt = tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-")
    before = spark.conf.get(sp.STATE_STORE, None)
    sp.enrich_stream(sp.purchase_stream(spark, folder), read_table(spark, odd, "ip_ranges"), sink, ckpt)
    assert spark.conf.get(sp.STATE_STORE, None) == before
    assert "RocksDBStateStoreProvider" in read_text(spark, f"{ckpt}/offsets/0") and _batches(ckpt) == 1
    assert rows_of(spark.read.parquet(sink).collect()) == rows_of(queries.enrich_with_country(spark, odd).collect())


def test_user_feature_stream_with_restart_matches_batch(spark, odd, arriving):
    folder, chunks = arriving
    table = tempfile.mkdtemp(prefix="table-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    _drop(spark, folder, chunks, 2)
    sp.user_feature_stream(_stream(spark, folder), table, ckpt)
    _drop(spark, folder, chunks, 4)
    sp.user_feature_stream(_stream(spark, folder), table, ckpt)
    got = sp.latest_user_features(spark, table)
    assert rows_of(got.collect()) == rows_of(queries.user_features(spark, odd).collect())


def test_user_features_of_many_files_are_built_once(spark, odd, arriving):
    folder, chunks = arriving
    _drop(spark, folder, chunks, 4)
    table, ckpt = tempfile.mkdtemp(prefix="table-"), tempfile.mkdtemp(prefix="ckpt-")
    sp.user_feature_stream(sp.purchase_stream(spark, folder), table, ckpt)
    built = spark.read.parquet(f"{table}/features")
    assert _batches(ckpt) == 1 and built.count() == built.select("user_id").distinct().count()
    assert rows_of(sp.latest_user_features(spark, table).collect()) == rows_of(queries.user_features(spark, odd).collect())


def test_forest_score_stream_scores_each_purchase_once(spark, odd, arriving):
    folder, chunks = arriving
    _drop(spark, folder, chunks, 4)
    sink = tempfile.mkdtemp(prefix="sink-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    model = forest.Forest.from_nodes(read_table(spark, odd, "forest_nodes"))
    sp.forest_score_stream(_stream(spark, folder), model, sink, ckpt)
    got = sp.current_forest_scores(spark, sink)
    assert got.count() == got.select("purchase_id").distinct().count()
    assert rows_of(got.collect()) == rows_of(queries.forest_scores(spark, odd).collect())


def test_forest_scores_of_many_files_are_written_once(spark, odd, arriving):
    folder, chunks = arriving
    _drop(spark, folder, chunks, 4)
    sink, ckpt = tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-")
    model = forest.Forest.from_nodes(read_table(spark, odd, "forest_nodes"))
    sp.forest_score_stream(sp.purchase_stream(spark, folder), model, sink, ckpt)
    written = spark.read.parquet(sink)
    assert _batches(ckpt) == 1 and written.count() == written.select("purchase_id").distinct().count()
    assert rows_of(sp.current_forest_scores(spark, sink).collect()) == rows_of(queries.forest_scores(spark, odd).collect())


def test_merge_twice_changes_nothing(spark, odd):
    raw = read_table(spark, odd, "purchases").select(*cleaning.PURCHASE_COLUMNS)
    first, second = raw.filter("purchase_id % 2 = 0"), raw.filter("purchase_id % 2 = 1")
    history = cleaning.drop_duplicate_rows(cleaning.parse_purchase_times(first)).cache()
    feats = users.user_features(cleaning.normalize_purchase_strings(history)
                                .transform(cleaning.add_time_since_signup).transform(cleaning.add_calendar_features))
    once, hist1 = users.merge_user_features(feats, history, second)
    once, hist1 = once.cache(), hist1.cache()
    twice, _ = users.merge_user_features(once, hist1, second)
    assert rows_of(once.collect()) == rows_of(twice.collect())
    assert rows_of(once.collect()) == rows_of(queries.user_features(spark, odd).collect())


def test_missing_inputs_are_named_together(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(FileNotFoundError) as err:
        load_raw_inputs(spark, empty)
    for name in ("purchases", "ip_ranges", "card_transactions"):
        assert name in str(err.value)


def test_prepare_job_writes_every_output_and_reruns_cleanly(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="prepare-")
    for _ in range(2):
        enriched = prepare.run(spark, root, f"{out}/processed", f"{out}/reports")
    expected = geo.enrich_with_country(cleaning.clean_purchases(read_table(spark, root, "purchases")),
                                       read_table(spark, root, "ip_ranges"))
    assert rows_of(enriched.collect()) == rows_of(expected.collect())
    assert spark.read.parquet(f"{out}/processed/card_transactions").count() == read_table(spark, root, "card_transactions").count()
    assert spark.read.parquet(f"{out}/processed/user_features").count() == expected.select("user_id").distinct().count()
    doc = json.loads(read_text(spark, f"{out}/reports/profile_summary.json"))
    assert doc["smote_distribution"] == {"0": 0.5, "1": 0.5}
    shares = spark.read.option("header", True).csv(f"{out}/reports/fraud_class_distribution").collect()
    assert pytest.approx(sum(float(r["share"]) for r in shares)) == 1.0


def test_feature_store_reapplied_batch_changes_nothing(spark, odd):
    from fraudlens.operators.feature_store import UserFeatureStore

    raw = read_table(spark, odd, "purchases").select(*cleaning.PURCHASE_COLUMNS)
    store = UserFeatureStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.apply(raw.filter("purchase_id % 3 = 0"), 0)
    store.apply(raw.filter("purchase_id % 3 <> 0"), 1)
    once = rows_of(store.features().collect())
    store.apply(raw.filter("purchase_id % 3 <> 0"), 2)
    assert store.spark.read.parquet(f"{store.path}/history/batch=2").count() == 0
    assert rows_of(store.features().collect()) == once
    store.apply(raw.filter("purchase_id % 3 <> 0"), 1)
    assert rows_of(store.features().collect()) == once == rows_of(queries.user_features(spark, odd).collect())


def test_streams_start_without_counting_the_rows_of_their_state(spark):
    class Writer:
        def start(self):
            return spark.conf.get(sp.STATE_STORE), spark.conf.get(sp.COUNTED_ROWS)

    assert sp._started(spark, Writer()) == (sp.ROCKSDB, "false")
    assert spark.conf.get(sp.STATE_STORE, None) is None and spark.conf.get(sp.COUNTED_ROWS, None) is None


def test_the_first_batch_of_users_is_not_compared_with_an_empty_history(spark, odd, monkeypatch):
    read = []
    history = UserFeatureStore.history
    monkeypatch.setattr(UserFeatureStore, "history", lambda self, upto=None: read.append(upto) or history(self, upto))
    store = UserFeatureStore(spark, tempfile.mkdtemp(prefix="table-"))
    rows = read_table(spark, odd, "purchases")
    for batch in (0, 0, 1):  # the first one is replayed
        store.apply(rows, batch)
    assert read == [0, 0, 0, 1]
    assert rows_of(store.features().collect()) == rows_of(queries.user_features(spark, odd).collect())
