"""JSON vendor answers: validation and flattening.

Each landed answer is parsed once into Spark's binary VARIANT form
(``try_parse_json``), which keeps numbers exact and lets the checks tell
a missing field from a JSON ``null``.  Validation and flattening are
column expressions evaluated JVM-side per row; no Python runs per body.

Rules, checked in this order, first failure wins:

``unparsable``      the body is not JSON (including truncated text)
``wrong_shape``     price body not an array; macro body not an object
                    with an array field named exactly ``observations``
``missing_field``   an element lacks a required field
``bad_value``       a macro value is neither ``"."`` nor a decimal number
``duplicate_date``  one body gives the same date twice
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import iso_date
from marketloom.functions.numeric import PRICE, is_decimal_text, to_volume

# Fields every element of a price answer must carry.
PRICE_FIELDS = ["date", "open", "high", "low", "close", "adjClose", "volume"]
# Fields every macro observation must carry.
MACRO_FIELDS = ["date", "value"]
# The vendor's marker for a missing macro value.
MISSING_MARKER = "."

REASONS = ["unparsable", "wrong_shape", "missing_field", "bad_value", "duplicate_date"]


def _field(e: Column, name: str, type_: str = "variant") -> Column:
    return F.try_variant_get(e, f"$.{name}", type_)


def _lacks_any(elements: Column, fields: list[str]) -> Column:
    def lacks(e: Column) -> Column:
        cond = _field(e, "date", "string").isNull()
        for name in fields:
            if name != "date":
                cond = cond | _field(e, name).isNull()
        return cond

    return F.exists(elements, lacks)


def _repeats_date(elements: Column) -> Column:
    dates = F.transform(elements, lambda e: F.substring(_field(e, "date", "string"), 1, 10))
    return F.size(F.array_distinct(dates)) < F.size(elements)


def drop_missing_marker(df: DataFrame, col: str, marker: str = MISSING_MARKER) -> DataFrame:
    """Drop placeholder observations; they are not kept as NULL values."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(marker)))


def _parsed_once(payloads: DataFrame, path: str) -> DataFrame:
    """Adds ``_parsed`` (the body as VARIANT) and ``_elements`` (its array at ``path``; NULL if there is none).

    As columns of their own, both are computed once per body, however many
    expressions read them.
    """
    parsed = payloads.withColumn("_parsed", F.try_parse_json("body"))
    return parsed.withColumn("_elements", F.try_variant_get("_parsed", path, "array<variant>"))


def price_reason(parsed: Column, elements: Column) -> Column:
    """First broken rule of a price answer, NULL when it is valid."""
    return (
        F.when(parsed.isNull(), F.lit("unparsable"))
        .when(elements.isNull(), F.lit("wrong_shape"))
        .when(_lacks_any(elements, PRICE_FIELDS), F.lit("missing_field"))
        .when(_repeats_date(elements), F.lit("duplicate_date"))
    )


def _bad_macro_value(elements: Column) -> Column:
    def bad(e: Column) -> Column:
        value = _field(e, "value", "string")
        return ~F.coalesce(value == F.lit(MISSING_MARKER), F.lit(False)) & ~F.coalesce(
            is_decimal_text(value), F.lit(False)
        )

    return F.exists(elements, bad)


def macro_reason(parsed: Column, elements: Column) -> Column:
    """First broken rule of a macro answer, NULL when it is valid."""
    return (
        F.when(parsed.isNull(), F.lit("unparsable"))
        .when(elements.isNull(), F.lit("wrong_shape"))
        .when(_lacks_any(elements, MACRO_FIELDS), F.lit("missing_field"))
        .when(_bad_macro_value(elements), F.lit("bad_value"))
        .when(_repeats_date(elements), F.lit("duplicate_date"))
    )


def price_bars(elements: Column) -> Column:
    """Flattenable bars: ARRAY<STRUCT<price_date, open, …, volume>>.

    Prices are DECIMAL(38,18) of the JSON number's text (JSON null gives
    NULL); ``adjClose`` becomes ``adjusted_close``; extra fields are
    ignored.  Each field is read on its own, so one odd value cannot
    blank the whole body.
    """

    def bar(e: Column) -> Column:
        return F.struct(
            iso_date(_field(e, "date", "string")).alias("price_date"),
            _field(e, "open", "decimal(38,18)").alias("open"),
            _field(e, "high", "decimal(38,18)").alias("high"),
            _field(e, "low", "decimal(38,18)").alias("low"),
            _field(e, "close", "decimal(38,18)").alias("close"),
            _field(e, "adjClose", "decimal(38,18)").alias("adjusted_close"),
            to_volume(_field(e, "volume", "decimal(38,6)")).alias("volume"),
        )

    return F.transform(elements, bar)


def macro_observations(elements: Column) -> Column:
    """Observations whose value is not the missing marker, as
    ARRAY<STRUCT<observation_date, value DECIMAL(38,18)>>."""

    def obs(e: Column) -> Column:
        value = _field(e, "value", "string")
        return F.struct(
            iso_date(_field(e, "date", "string")).alias("observation_date"),
            value.try_cast(PRICE).alias("value"),
            value.alias("raw"),
        )

    kept = F.filter(F.transform(elements, obs), lambda o: ~F.coalesce(o["raw"] == F.lit(MISSING_MARKER), F.lit(False)))
    return F.transform(kept, lambda o: F.struct(o["observation_date"].alias("observation_date"), o["value"].alias("value")))


def classify_price_payloads(payloads: DataFrame) -> DataFrame:
    """Per landed price answer: its verdict, element count and bars.

    Output: run_id, symbol, fetched_at, body, reason, valid, elements, bars.
    Copies of an answer are not removed here: deduplicating would move
    the (large) bodies through a shuffle, so callers deduplicate the
    small results instead.
    """
    return (
        _parsed_once(payloads, "$")
        .withColumn("reason", price_reason(F.col("_parsed"), F.col("_elements")))
        .select(
            "run_id",
            "symbol",
            "fetched_at",
            "body",
            "reason",
            F.col("reason").isNull().alias("valid"),
            F.when(F.col("reason").isin("unparsable", "wrong_shape"), F.lit(None)).otherwise(
                F.size("_elements").cast("long")
            ).alias("elements"),
            F.when(F.col("reason").isNull(), price_bars(F.col("_elements"))).alias("bars"),
        )
    )


def classify_macro_payloads(payloads: DataFrame) -> DataFrame:
    """Per landed macro answer: verdict, element count and observations.

    Output: run_id, series_id, fetched_at, body, reason, valid, elements,
    observations (non-marker values only).  Copies are kept, as above.
    """
    return (
        _parsed_once(payloads, "$.observations")
        .withColumn("reason", macro_reason(F.col("_parsed"), F.col("_elements")))
        .select(
            "run_id",
            "series_id",
            "fetched_at",
            "body",
            "reason",
            F.col("reason").isNull().alias("valid"),
            F.when(F.col("reason").isin("unparsable", "wrong_shape"), F.lit(None)).otherwise(
                F.size("_elements").cast("long")
            ).alias("elements"),
            F.when(F.col("reason").isNull(), macro_observations(F.col("_elements"))).alias("observations"),
        )
    )


def exploded(values: str) -> Column:
    """One row per value of an answer; invalid answers have none.

    An empty array stands in for NULL, so no filter on the verdict is needed:
    a filter would be evaluated below the parsing step and parse each body again.
    """
    return F.explode(F.coalesce(F.col(values), F.array()))


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """Daily bar rows of every valid landed price answer (no run replay).

    Copies of an answer give identical rows, removed after flattening.
    """
    classified = classify_price_payloads(payloads)
    return classified.select("run_id", "symbol", "fetched_at", exploded("bars").alias("b")).select(
        "run_id",
        "symbol",
        "fetched_at",
        "b.price_date",
        "b.open",
        "b.high",
        "b.low",
        "b.close",
        "b.adjusted_close",
        "b.volume",
    ).dropDuplicates()


def parse_macro_payloads(payloads: DataFrame) -> DataFrame:
    """Observation rows of every valid landed macro answer, markers dropped."""
    classified = classify_macro_payloads(payloads)
    return classified.select("run_id", "series_id", "fetched_at", exploded("observations").alias("o")).select(
        "run_id", "series_id", "fetched_at", "o.observation_date", "o.value"
    ).dropDuplicates()


def validate_landed_payloads(price_payloads: DataFrame, macro_payloads: DataFrame) -> DataFrame:
    """Verdict per distinct landed answer of both JSON feeds.

    Columns: feed, run_id, key, valid, reason, elements.  Copies of an
    answer (equal run and key) collapse to one row.  Use
    :func:`quarantine_rows` for the invalid answers with their bodies.
    """
    prices = classify_price_payloads(price_payloads).select(
        F.lit("price_payloads").alias("feed"),
        "run_id",
        F.col("symbol").alias("key"),
        "valid",
        "reason",
        "elements",
    )
    macro = classify_macro_payloads(macro_payloads).select(
        F.lit("macro_payloads").alias("feed"),
        "run_id",
        F.col("series_id").alias("key"),
        "valid",
        "reason",
        "elements",
    )
    return prices.unionByName(macro).dropDuplicates(["feed", "run_id", "key"])


def quarantine_rows(price_payloads: DataFrame, macro_payloads: DataFrame) -> DataFrame:
    """Invalid landed answers of both feeds with their bodies, one per (feed, run, key).

    Copies are removed before the filter, so that it cannot move below the
    parsing step; by then valid answers have given up their bodies.
    """
    body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    prices = classify_price_payloads(price_payloads).select(
        F.lit("price_payloads").alias("feed"), "run_id", F.col("symbol").alias("key"), "fetched_at", "reason", body
    )
    macro = classify_macro_payloads(macro_payloads).select(
        F.lit("macro_payloads").alias("feed"), "run_id", F.col("series_id").alias("key"), "fetched_at", "reason", body
    )
    return prices.unionByName(macro).dropDuplicates(["feed", "run_id", "key"]).filter(F.col("reason").isNotNull())
