"""Token counts of whole texts from a cache keyed by content and tokenizer version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import pieces
from marketloom.llm.tables import each_salt, identified_texts, prepare_workers, salted, salts_met
from marketloom.llm.tokens import vocabulary_digest, word_encoder
from marketloom.session import shared_folder

# Copies of one text find their count in so many tasks; 63 at most.
SALTS = 32
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def new_cache(spark) -> str:
    """The path of a cache that is still empty, in the cluster's shared folder."""
    path = f"{shared_folder(spark)}/marketloom/token-counts-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], CACHE_SCHEMA).write.parquet(path)
    return path


def _counter(path: str) -> Callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for piece in pieces(batches):
            _, starts = encoder.ids(piece["text"])
            yield pa.RecordBatch.from_arrays([piece["digest"], pa.array(np.diff(starts), pa.int64())], ["digest", "n_tokens"])

    return count


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``tokenizer`` is the path of a vocabulary file that drops white space, and
    ``cache`` a table of counts made by earlier runs.  Texts are looked up there by
    a digest of their content, with each run of white space as one blank, and the
    digest of the vocabulary file.  Only distinct texts that are not there yet are
    encoded, and their counts are added.  A null text is empty and has no tokens.
    Repeated rows are counted each; an empty table gives no rows.

    Two runs at once may add a text twice; reading takes one count of each.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    version = vocabulary_digest(tokenizer)
    texts = identified_texts(documents)
    normal = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.regexp_replace("text", "[ \t\n\r]+", " ").alias("text"))
    keyed = normal.withColumn("digest", F.unhex(F.sha2("text", 256)))

    def stored() -> DataFrame:
        of_version = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return of_version.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    missing = keyed.select("digest", "text").join(stored().select("digest"), "digest", "left_anti").dropDuplicates(["digest"])
    counted = missing.mapInArrow(_counter(tokenizer), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    rows = keyed.select("doc_id", "n_bytes", "digest", salted("doc_id", SALTS).alias("salt"))
    met = rows.groupBy("digest").agg(salts_met().alias("met"))
    counts = stored().join(met, "digest").select("digest", "n_tokens", each_salt("met", SALTS).alias("salt"))
    found = rows.join(counts, ["digest", "salt"])
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
