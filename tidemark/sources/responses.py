"""Decoding of landed API responses.

Two feeds land raw response bodies:

* monetary series: a JSON object whose ``results[0].detalle`` holds the
  observations ``{"fecha": "yyyy-MM-dd", "valor": number}``;
* quote feeds: a JSON array of ``{"casa", "compra", "venta", "fecha"}``
  holding the feed's whole history.

Bodies are read with explicit schemas in layers: the outer level keeps nested
values as raw JSON text (``array<string>``), and each record is parsed on its
own.  A malformed record or an element of an unexpected type then costs that
record only, not the whole body, and numbers keep their original spelling in
the ``*_text`` columns.  Decoding is row-local: no shuffle moves a body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text_to_double

MONETARY_BODY_SCHEMA = "struct<results: array<string>>"
MONETARY_RESULT_SCHEMA = "struct<detalle: array<string>>"
MONETARY_RECORD_SCHEMA = "struct<fecha: string, valor: string>"
QUOTE_BODY_SCHEMA = "array<string>"
QUOTE_RECORD_SCHEMA = "struct<casa: string, compra: string, venta: string, fecha: string>"

DEFAULT_START = "2022-12-01"


#: A key that stands after the body when it is tested, and that no body has.
AFTER = "after-6f1c2e90-the-body"


def is_json(body: Column) -> Column:
    """True when the text is one JSON value, whatever its size and also if it repeats a key.

    It is put into an object as the first of two values, and the second must still be found. Text after
    the value or a stray bracket spoils that.
    """
    held = F.concat(F.lit('{"body":'), body, F.lit(f',"{AFTER}":1}}'))
    return F.coalesce(F.get_json_object(held, f"$.{AFTER}") == "1", F.lit(False))


def is_object(text: Column) -> Column:
    return F.startswith(F.ltrim(text), F.lit("{"))


MONETARY_NESTED_SCHEMA = (
    "struct<results: array<struct<detalle: array<struct<fecha: string, valor: string>>>>>"
)
QUOTE_NESTED_SCHEMA = "array<struct<casa: string, compra: string, venta: string, fecha: string>>"


def _monetary_record(p: Column) -> Column:
    return F.struct(
        p["fecha"].alias("fecha"), p["valor"].alias("valor_text"), text_to_double(p["valor"]).alias("value")
    )


def _quote_sides(p: Column) -> Column:
    return F.struct(
        p["fecha"].alias("fecha"),
        text_to_double(p["compra"]).alias("compra"),
        text_to_double(p["venta"]).alias("venta"),
    )


def _quote_record(q: Column) -> Column:
    return F.struct(
        q["fecha"].alias("fecha"),
        q["compra"].alias("compra"),
        q["venta"].alias("venta"),
        ((q["compra"] + q["venta"]) / F.lit(2.0)).alias("mid"),
    )


def monetary_payloads(responses: DataFrame) -> DataFrame:
    """Classify each monetary response and decode its observation records.

    Adds ``reason`` (``not_json``, ``no_results``, ``no_detalle`` or NULL when
    the payload is usable), ``n_results``, ``n_records`` (elements of the first
    result's ``detalle``) and ``records``: an array of
    ``struct<fecha, valor_text, value>``, one per element that is an object.

    Well-formed bodies take one pass with the full nested schema.  Bodies that
    pass fails on (not JSON, odd shapes, elements that are not objects) are
    decoded in layers instead: nested values are kept as JSON text and each
    record is parsed on its own, so the reason is exact and a stray element
    costs that element only.  The layered decode sits in the ``otherwise``
    branch of a conditional, so well-formed rows never pay for it.
    """
    staged = responses.select(
        "*",
        is_json(F.col("body")).alias("_json"),
        F.from_json("body", MONETARY_NESTED_SCHEMA)["results"].alias("_nres"),
    )
    first = F.get(F.col("_nres"), 0)
    fast_ok = F.coalesce(F.col("_json") & (F.size("_nres") > 0) & first["detalle"].isNotNull(), F.lit(False))
    staged = staged.select("*", fast_ok.alias("_fast"))

    results = F.from_json("body", MONETARY_BODY_SCHEMA)["results"]
    detalle = F.from_json(F.get(results, 0), MONETARY_RESULT_SCHEMA)["detalle"]
    slow_reason = (
        F.when(~F.col("_json"), F.lit("not_json"))
        .when(results.isNull() | (F.size(results) == 0), F.lit("no_results"))
        .when(detalle.isNull(), F.lit("no_detalle"))
    )
    staged = staged.select("*", F.when(F.col("_fast"), F.lit(None)).otherwise(slow_reason).alias("reason"))
    usable_slow = ~F.col("_fast") & F.col("reason").isNull()
    slow_records = F.transform(
        F.transform(F.filter(detalle, is_object), lambda r: F.from_json(r, MONETARY_RECORD_SCHEMA)),
        _monetary_record,
    )
    return staged.select(
        *responses.columns,
        "reason",
        F.when(F.col("_fast"), F.size("_nres")).otherwise(F.size(results)).alias("n_results"),
        F.when(F.col("_fast"), F.size(first["detalle"])).when(usable_slow, F.size(detalle)).alias("n_records"),
        F.when(F.col("_fast"), F.transform(F.filter(first["detalle"], F.isnotnull), _monetary_record))
        .when(usable_slow, slow_records)
        .alias("records"),
    )


def monetary_record_texts(responses: DataFrame) -> DataFrame:
    """Usable monetary payloads with every ``detalle`` element as JSON text.

    Columns: the response columns, ``n_results`` and ``raw_records``.  Used to
    study the shape of the records (extra keys, numbers sent as text).
    """
    results = F.from_json("body", MONETARY_BODY_SCHEMA)["results"]
    staged = responses.select("*", is_json(F.col("body")).alias("_json"), results.alias("_results"))
    first = F.from_json(F.get(F.col("_results"), 0), MONETARY_RESULT_SCHEMA)
    staged = staged.select("*", first["detalle"].alias("raw_records"))
    ok = F.col("_json") & (F.size("_results") > 0) & F.col("raw_records").isNotNull()
    return staged.where(F.coalesce(ok, F.lit(False))).select(
        *responses.columns, F.size("_results").alias("n_results"), "raw_records"
    )


def quote_payloads(responses: DataFrame) -> DataFrame:
    """Classify each quote response and decode its records.

    Adds ``reason`` (``not_json``, ``not_array`` or NULL when usable),
    ``n_records`` (array elements) and ``records``: an array of
    ``struct<fecha, compra, venta, mid>`` with one entry per element that is a
    JSON object.  Quoted numbers count as numbers; ``mid`` is NULL when either
    side is missing.  As for monetary payloads, well-formed arrays of objects
    take one pass and only the others the layered decode.
    """
    staged = responses.select(
        "*",
        is_json(F.col("body")).alias("_json"),
        F.from_json("body", QUOTE_NESTED_SCHEMA).alias("_narr"),
    )
    fast_ok = F.coalesce(
        F.col("_json") & F.startswith(F.ltrim("body"), F.lit("[")) & F.col("_narr").isNotNull(), F.lit(False)
    )
    staged = staged.select("*", fast_ok.alias("_fast"))
    arr = F.from_json("body", QUOTE_BODY_SCHEMA)
    slow_reason = F.when(~F.col("_json"), F.lit("not_json")).when(arr.isNull(), F.lit("not_array"))
    staged = staged.select("*", F.when(F.col("_fast"), F.lit(None)).otherwise(slow_reason).alias("reason"))
    usable_slow = ~F.col("_fast") & F.col("reason").isNull()
    slow_sides = F.transform(
        F.transform(F.filter(arr, is_object), lambda r: F.from_json(r, QUOTE_RECORD_SCHEMA)), _quote_sides
    )
    staged = staged.select(
        "*",
        F.when(F.col("_fast"), F.transform(F.filter("_narr", F.isnotnull), _quote_sides)).when(usable_slow, slow_sides).alias("_sides"),
        F.when(F.col("_fast"), F.size("_narr")).when(usable_slow, F.size(arr)).alias("n_records"),
    )
    return staged.select(
        *responses.columns, "reason", "n_records", F.transform("_sides", _quote_record).alias("records")
    )


def in_range(fecha: Column, start: str, run_date: Column) -> Column:
    """Record date text between ``start`` and the run day's text, both inclusive."""
    return (fecha >= F.lit(start)) & (fecha <= F.date_format(run_date, "yyyy-MM-dd"))


def count_in_range(records: Column, start: str, run_date: Column) -> Column:
    return F.size(F.filter(records, lambda r: in_range(r["fecha"], start, run_date)))
