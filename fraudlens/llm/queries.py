"""The corpus jobs over the tables of an input folder, each a function of (spark, folder).

``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.exact_dedup import exact_duplicates
from fraudlens.llm.licenses import license_summary
from fraudlens.llm.main_text import extract_main_text
from fraudlens.llm.mixing_model import score_texts
from fraudlens.llm.near_dedup import near_duplicates
from fraudlens.llm.packing import pack_documents
from fraudlens.llm.piece_codec import encode_and_decode
from fraudlens.llm.quality import judge
from fraudlens.llm.sharding import shard_documents
from fraudlens.llm.top_k import top_products
from fraudlens.llm.url_rules import Rule, judge_urls

SEQUENCE_TOKENS = 2048
SHARDS = 24
# Sites and sections that editors let in or keep out.
SITE_RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    return license_summary(_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    both = encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its text and the record of its source and language."""
    return judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ["source", "lang"])


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def near_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked at 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2048 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(_table(spark, folder, "documents"), fold != 1)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return top_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    dealt = shard_documents(_table(spark, folder, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address may enter the corpus, and by which rule."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")
