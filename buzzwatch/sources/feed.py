"""Parsing raw feed lines into typed status rows.

Each payload is parsed once into a VARIANT with ``try_parse_json``; the type
tests below read the variant's own type (``schema_of_variant``), so an integer
``id`` is told apart from ``"123"`` or ``1.0`` without a second parse and
without a Python UDF.  A line is either a status row or a quarantine row with
the first reason it fails, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# The feed's time format, e.g. ``Mon Mar 02 10:15:03 +0000 2026``.
CREATED_AT_FORM = rf"^(?:{_DAYS}) (?:{_MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}$"
# Spark cannot parse day-of-week names, so the weekday is checked by the
# pattern above and the rest is parsed from the fifth character on.
_CREATED_AT_PARSE = "MMM dd HH:mm:ss Z yyyy"

# Reasons, in the order they are tested.
UNPARSEABLE = "unparseable"
NOT_STATUS = "not_status"
BAD_ID = "bad_id"
MISSING_TEXT = "missing_text"
BAD_CREATED_AT = "bad_created_at"


def _field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the key is absent, variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def classify_feed(payloads: DataFrame) -> DataFrame:
    """Parse every line; add the typed status fields and ``reason`` (null when valid)."""
    v = F.try_parse_json(F.col("payload"))
    parsed = payloads.select("line_id", "received_at", "payload", v.alias("_v"))
    doc = F.col("_v")
    id_v = _field(doc, "$.id")
    text_v = _field(doc, "$.text")
    created_v = _field(doc, "$.created_at")
    lang_v = _field(doc, "$.lang")
    user_id_v = _field(doc, "$.user.id")

    created_text = F.when(_type_of(created_v) == "STRING", F.variant_get(created_v, "$", "string"))
    created_at = F.when(
        created_text.rlike(CREATED_AT_FORM),
        F.try_to_timestamp(F.substring(created_text, 5, 1 << 20), F.lit(_CREATED_AT_PARSE)),
    )
    is_object = _type_of(doc).startswith("OBJECT")
    reason = (
        F.when(doc.isNull() | ~is_object, F.lit(UNPARSEABLE))
        .when(id_v.isNull() & text_v.isNull(), F.lit(NOT_STATUS))
        .when(id_v.isNull() | (_type_of(id_v) != "BIGINT"), F.lit(BAD_ID))
        .when(text_v.isNull() | (_type_of(text_v) != "STRING"), F.lit(MISSING_TEXT))
        .when(created_at.isNull(), F.lit(BAD_CREATED_AT))
    )
    return parsed.select(
        "line_id",
        "received_at",
        "payload",
        reason.alias("reason"),
        F.when(_type_of(id_v) == "BIGINT", F.variant_get(id_v, "$", "bigint")).alias("status_id"),
        F.when(_type_of(user_id_v) == "BIGINT", F.variant_get(user_id_v, "$", "bigint")).alias("author_id"),
        created_at.alias("created_at"),
        F.when(_type_of(lang_v) == "STRING", F.variant_get(lang_v, "$", "string")).alias("lang"),
        F.when(_type_of(text_v) == "STRING", F.variant_get(text_v, "$", "string")).alias("text"),
    )


def valid_statuses(classified: DataFrame) -> DataFrame:
    """Rows of valid status documents, in the status-table layout."""
    return classified.where(F.col("reason").isNull()).select(
        "line_id", "status_id", "author_id", "created_at", "lang", "text", "received_at"
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first reason they fail."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "reason", "payload", "received_at")


def posts_from_json(payloads: DataFrame) -> DataFrame:
    return valid_statuses(classify_feed(payloads))


def feed_quarantine(payloads: DataFrame) -> DataFrame:
    return quarantined(classify_feed(payloads))
