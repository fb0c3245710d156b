"""From raw documents to packed training sequences, one stored table after the other.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept. All but
the last return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.exact_dedup import exact_duplicates
from fraudlens.llm.near_dedup import near_duplicates
from fraudlens.llm.packing import pack_documents
from fraudlens.llm.quality import judge
from fraudlens.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from fraudlens.llm.store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS).join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return _kept(docs, judge(docs, spark.read.parquet(f"{folder}/labels.parquet"), ["source", "lang"]))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _kept(docs, exact_duplicates(docs))


def drop_near_equal_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked at 80 % of its five-word shingles."""
    return _kept(docs, near_duplicates(docs, words=5, percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_equal_documents),
    ("near dedup", drop_near_equal_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
