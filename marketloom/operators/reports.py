"""Report tables behind the comparison figures, and result files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from marketloom.functions.ordering import label_rank
from marketloom.sources.tables import Warehouse


class DuplicateReportRow(RuntimeError):
    """A (specification, model) pair appears more than once."""


def metric_matrix(metrics: DataFrame, metric: str, specifications: Sequence[str], models: Sequence[str], names: Sequence[str]) -> DataFrame:
    """rank, specification and one column per model holding ``metric``.

    One row per listed specification whether or not it is in the input
    (NULL where a pair is missing).  A pair listed twice fails the job.
    """
    repeats = metrics.groupBy("specification", "model").count().filter("count > 1").limit(1).count()
    if repeats:
        raise DuplicateReportRow("a (specification, model) pair appears more than once")
    spark = metrics.sparkSession
    listed = spark.createDataFrame([(i + 1, s) for i, s in enumerate(specifications)], "rank int, specification string")
    wide = metrics.filter(F.col("model").isin(list(models))).groupBy("specification").pivot("model", list(models)).agg(F.first(metric))
    for m, n in zip(models, names, strict=True):
        wide = wide.withColumnRenamed(m, n)
    return listed.join(wide, "specification", "left").select("rank", "specification", *names).orderBy("rank")


def error_by_model(metrics: DataFrame, specification: str) -> DataFrame:
    """model, RMSE, MAE of one specification."""
    return metrics.filter(F.col("specification") == specification).select("model", "RMSE", "MAE")


def actual_vs_predicted(predictions: DataFrame, spec_slug: str, model_slugs: Sequence[str]) -> DataFrame:
    """date, model, actual, predicted: one row per test date and model."""
    cols = {m: f"{spec_slug}_{m}_prediction" for m in model_slugs}
    stacked = predictions.select(
        "date",
        F.col("actual_return").alias("actual"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("predicted")) for m, c in cols.items()])).alias("p"),
    )
    return stacked.select("date", "p.model", "actual", "p.predicted")


def value_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """minimum, maximum over every non-NULL value of the listed columns."""
    return df.agg(
        F.min(F.least(*[F.col(c) for c in cols])).alias("minimum"),
        F.max(F.greatest(*[F.col(c) for c in cols])).alias("maximum"),
    )


def ordered_metric_report(metrics: DataFrame, specifications: Sequence[str], models: Sequence[str]) -> DataFrame:
    """Metrics with their label ranks, ordered by them, unlisted labels last."""
    ranked = metrics.select(
        "specification",
        "model",
        label_rank(F.col("specification"), specifications).alias("spec_rank"),
        label_rank(F.col("model"), models).alias("model_rank"),
        "RMSE",
        "MAE",
        "R2",
    )
    return ranked.orderBy(F.col("spec_rank").asc_nulls_last(), F.col("model_rank").asc_nulls_last(), "specification", "model")


METRICS_SCHEMA = StructType(
    [
        StructField("specification", StringType()),
        StructField("model", StringType()),
        StructField("RMSE", DoubleType()),
        StructField("MAE", DoubleType()),
        StructField("R2", DoubleType()),
    ]
)


def predictions_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [StructField("date", DateType()), StructField("actual_return", DoubleType())]
        + [StructField(c, DoubleType()) for c in columns if c not in ("date", "actual_return")]
    )


def publish_results_csv(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Commit ``df`` as the next version of a result table stored as header CSV.

    Results are report-sized, so each version is one file with a header
    row and no index column.  Readers of the table see the newest
    version; earlier publications are superseded, never overwritten.
    """
    return warehouse.write(name, df.coalesce(1), fmt="csv")["path"]


def read_results_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result CSV back with declared types (dates parsed as dates)."""
    return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
