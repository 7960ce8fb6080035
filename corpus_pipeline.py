"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder).  It gets the documents that the
stage before it kept and returns those that it keeps, with all their columns; the
last one returns packed token pieces.  ``folder`` holds the tables beside the documents.

Each row is judged by its own text, whether its doc_id is null, shared or its own.
Null texts are empty, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.decontamination import find_benchmark_items
from marketloom.llm.exact_duplicates import exact_duplicates
from marketloom.llm.languages import fit_languages, identify_languages
from marketloom.llm.near_duplicates import near_duplicate_texts
from marketloom.llm.packing import pack_documents
from marketloom.llm.tables import checkpointed, sized, text_id
from marketloom.llm.tokens import tokenizer_path
from marketloom.session import shared_folder
from marketloom.sources import fs

TOKENIZER = "word_bpe_49k.json"


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each text as doc_id, for verdicts that hold for all rows of a text."""
    return docs.withColumn("doc_id", text_id())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text, and doc_id where it is given, are in ``dropped``."""
    dropped = sized(checkpointed(dropped.distinct()))
    same = text_id() == dropped["dropped_text"]
    if "dropped_doc" in dropped.columns:
        same &= docs["doc_id"].eqNullSafe(dropped["dropped_doc"])
    return docs.join(dropped, same, "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from the languages given in ``docs``."""
    judged = identify_languages(_by_text(docs), fit_languages(docs))
    return _without(docs, judged.filter("rejected").select(F.col("doc_id").alias("dropped_text")))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text: one with the largest doc_id."""
    copies = exact_duplicates(docs).filter("group_size > 1").select(F.col("text_sha256").alias("copied_text"), F.col("keep_id").alias("copied_doc"))
    copies = sized(checkpointed(copies.distinct()))
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = digest == copies["copied_text"]
    # The same text may have landed twice under one doc_id.  No column of the documents has this name.
    key = "text_sha256" + "_" * max(map(len, docs.columns))
    largest = docs.withColumn(key, digest).join(copies, (F.col(key) == copies["copied_text"]) & docs["doc_id"].eqNullSafe(copies["copied_doc"]), "left_semi")
    once = largest.dropDuplicates([key])
    return docs.join(copies, same, "left_anti").select(docs.columns).union(once.select(docs.columns))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id."""
    judged = near_duplicate_texts(docs)
    return _without(docs, judged.filter("not kept").select(F.col("text_id").alias("dropped_text"), F.col("doc_id").alias("dropped_doc")))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    found = find_benchmark_items(_by_text(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.select(F.col("doc_id").alias("dropped_text")))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each token piece of the documents lies in the training sequences."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("decontamination", free_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage is written before the next one reads it.

    What a stage wrote is removed once the next one has been written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{shared_folder(spark)}/marketloom/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        if number > 1:
            fs.delete_tree(spark, f"{root}/{number - 1}")
    return docs
