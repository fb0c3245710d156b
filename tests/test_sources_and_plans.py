"""CSV inputs, the model comparison and the explanation report on the smallest tables."""

from __future__ import annotations

import json
import tempfile

import pytest
from fraudlens.plans import explain, modeling
from fraudlens.sources import load_raw_inputs, raw_input_sizes, read_table
from tests.helpers import rows_of


def test_csv_inputs_read_like_parquet(spark, data_root):
    root = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in ("purchases", "ip_ranges", "card_transactions"):
        (read_table(spark, root, name).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", "\\N").csv(f"{folder}/{name}.csv"))
    from_csv = load_raw_inputs(spark, folder, fmt="csv", null_value="\\N")
    for name, df in from_csv.items():
        assert df.schema == read_table(spark, root, name).schema
        assert rows_of(df.collect()) == rows_of(read_table(spark, root, name).collect())
    sizes = {r["input_name"]: (r["rows"], r["columns"]) for r in raw_input_sizes(from_csv).collect()}
    assert sizes["purchases"][1] == 12 and sizes["ip_ranges"][1] == 3 and sizes["card_transactions"][1] == 32


@pytest.fixture(scope="module")
def folded(spark, data_root):
    root = f"{data_root}/sf0.001"
    from fraudlens import queries

    rows = modeling.modelling_rows(queries.enrich_with_country(spark, root), read_table(spark, root, "card_transactions"))
    return {k: modeling.split_and_fold(v) for k, v in rows.items()}


def test_split_counts_follow_the_class_shares(folded):
    for df in folded.values():
        n = df.count()
        test = df.filter("split = 'test'").count()
        assert test == -(-n * 2 // 10)
        assert df.filter("split = 'train' AND fold IS NULL").count() == 0


def test_csv_text_with_quotes_commas_and_line_breaks_survives(spark, tmp_path):
    """Made-up fields as a source system quotes them, in another column order."""
    (tmp_path / "ip_ranges.csv").write_bytes(
        b'country,lower_bound_ip_address,upper_bound_ip_address\n"Korea, ""South""",1,2\n"two\r\nlines\nlong", 3 ,4\n\\n "x",5,\n'
    )
    rows = read_table(spark, str(tmp_path), "ip_ranges", "csv").collect()
    assert [tuple(r) for r in rows] == [("1", "2", 'Korea, "South"'), (" 3 ", "4", "two\r\nlines\nlong"), ("5", None, '\\n "x"')]
