"""Corpus operators applied to a folder of tables: each job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import languages, quality
from marketloom.llm.decontamination import find_benchmark_items
from marketloom.llm.exact_duplicates import exact_duplicates
from marketloom.llm.near_duplicates import near_duplicates
from marketloom.llm.packing import pack_documents
from marketloom.llm.secret_scan import scan_secrets
from marketloom.llm.shards import shard_documents
from marketloom.llm.token_counts import count_tokens, new_cache
from marketloom.llm.tokens import tokenizer_path
from marketloom.llm.url_rules import judge_urls, site_rule

TOKENIZER = "word_bpe_49k.json"
SITES = [
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(n: int) -> F.Column:
    """Splits documents into n parts that don't depend on the order or the number of rows."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the labels of the held-out third."""
    documents = _table(spark, folder, "documents")
    model = languages.fit_languages(documents.filter(_id_remainder(3) != 1))
    found = languages.identify_languages(documents, model)
    return found.select("doc_id", (_id_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its address."""
    return judge_urls(_table(spark, folder, "pages"), SITES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes: where each document goes."""
    placed = shard_documents(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted with a cache that starts empty."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_path(TOKENIZER), new_cache(spark))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(TOKENIZER))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the labels of the held-out fifth."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_quality(documents, labels.filter(_id_remainder(5) != 0))
    return quality.score_quality(documents, model).select("doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return scan_secrets(_table(spark, folder, "documents"))
