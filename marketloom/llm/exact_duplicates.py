"""Exact duplicates by skew-safe combining of digest groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.tables import each_salt, identified_texts, salted, salts_met

# A group of copies is first merged in so many parts, each by a task of its own; 63 at most.
SALTS = 32


def exact_duplicates(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the largest doc_id stays.  Texts are compared as they are;
    null counts as the empty text.  Rows that repeat a doc_id are counted
    each.  An empty table gives no rows.

    Copies are combined three times: within a task before anything is
    shuffled, then by digest and salt, then the winners of all salts.  Full texts are
    grouping keys each time, so equal digests alone never merge two texts.
    Documents then look up their winner by digest and salt, so a large group is spread over several tasks there too.
    Should two different texts ever share a digest, the job fails rather than mix them.
    """
    texts = identified_texts(documents).withColumn("sha", F.unhex(F.sha2("text", 256))).withColumn("salt", salted("doc_id", salts))
    parts = texts.groupBy("sha", "text", "salt").agg(F.max("doc_id").alias("top"), F.count("*").alias("n"))
    winners = parts.groupBy("sha", "text").agg(F.max("top").alias("top"), F.sum("n").alias("n"), salts_met().alias("met"))
    groups = winners.groupBy("sha").agg(F.max("top").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts"), F.bit_or("met").alias("met"))
    one_text = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("two texts have the same SHA-256 digest")).cast("long"))
    results = groups.select("sha", "keep_id", one_text.alias("group_size"), each_salt("met", salts).alias("salt"))
    found = texts.select("doc_id", "sha", "salt").join(results, ["sha", "salt"])
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
