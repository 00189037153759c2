"""Decoding fetched page bodies into activity records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridespark.functions.json import body_verdict, parsed_body, variant_elements
from stridespark.schemas import RAW_RECORD


class BadPageError(ValueError):
    """Raised when a page body is not a JSON array of records."""


def json_records_decode(pages: DataFrame, schema=RAW_RECORD, strict: bool = True) -> DataFrame:
    """``(account, page, body)`` pages -> one row per record: account, page, pos, record struct.

    Absent keys decode as null. Without a ``schema`` records stay VARIANT objects with all
    their fields. ``pos`` keeps each record's place in its page.
    With ``strict`` a body that is not a JSON array of objects (malformed
    text, an error object) fails the job; otherwise such pages are skipped.
    """
    status = F.col("status") if "status" in pages.columns else F.lit(200)
    checked = pages.select("account", "page", parsed_body("body").alias("json"), status.alias("status"))
    checked = checked.withColumn("verdict", body_verdict("status", "json"))
    if strict:
        bad = checked.where(F.col("verdict") != "ok").select("account", "page", "verdict").limit(5).collect()
        if bad:
            raise BadPageError("pages that are not arrays of records: " + ", ".join(f"{r.account}/{r.page}: {r.verdict}" for r in bad))
    return (
        checked.where(F.col("verdict") == "ok")
        .select("account", "page", F.posexplode(variant_elements("json")).alias("pos", "v"))
        .select(
            "account",
            "page",
            F.col("pos").cast("int").alias("pos"),
            (F.try_variant_get("v", "$", schema.simpleString()) if schema else F.col("v")).alias("record"),
        )
    )
