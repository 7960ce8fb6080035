"""Classes of linked rows: connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.tables import checkpointed


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: the larger neighbours (``large``), else the smaller ones and the node."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        both = both.union(edges.select("b", "a"))
    else:
        both = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    centre = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("centre"))
    joined = both.join(centre, "node")
    hung = joined.filter(F.col("near") > F.col("node")).select("near", "centre") if large else joined.select("near", "centre").union(centre)
    return hung.toDF("b", "a").filter("a <> b").select("a", "b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``class`` (the smallest node of its component) for every node of ``edges`` (``a``, ``b``).

    Each pass shortens all chains at once, so the number of passes grows
    with the logarithm of the longest chain.  No edges give no rows.
    """
    edges = checkpointed(edges.select("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        edges = checkpointed(_contract(_contract(edges, True), False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("class")).union(edges.select("a", "a").distinct())
