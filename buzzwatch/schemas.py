"""Declared schemas of every input and output table; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STATUSES = _struct(
    ("status_id", LongType()),
    ("author_id", LongType()),
    ("created_at", TimestampType()),
    ("received_at", TimestampType()),
    ("lang", StringType()),
    ("text", StringType()),
)

FEED_PAYLOADS = _struct(
    ("line_id", LongType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

PRODUCT_CATALOG = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
)

ALERT_RULES = _struct(
    ("rule_id", StringType()),
    ("rule_type", StringType()),
    ("threshold", DoubleType()),
    ("product_id", StringType()),
)

RULE_EDITS = _struct(
    ("edit_id", LongType()),
    ("rule_id", StringType()),
    ("threshold", DoubleType()),
    ("edited_at", TimestampType()),
)

STOP_TERMS = _struct(("language", StringType()), ("word", StringType()))

BRAND_TERMS = _struct(("setting", StringType()), ("term", StringType()))

TREND_STATE = _struct(
    ("subject_key", StringType()),
    ("subject_type", StringType()),
    ("product_id", LongType()),
    ("mention_sum", LongType()),
    ("tick_count", LongType()),
    ("last_tick", LongType()),
    ("saved_at", TimestampType()),
)

INPUTS = {
    "statuses": STATUSES,
    "feed_payloads": FEED_PAYLOADS,
    "product_catalog": PRODUCT_CATALOG,
    "alert_rules": ALERT_RULES,
    "rule_edits": RULE_EDITS,
    "stop_terms": STOP_TERMS,
    "brand_terms": BRAND_TERMS,
    "trend_state": TREND_STATE,
}

# Parsed status rows of the raw feed.
FEED_STATUSES = _struct(
    ("line_id", LongType()),
    ("status_id", LongType()),
    ("author_id", LongType()),
    ("created_at", TimestampType()),
    ("lang", StringType()),
    ("text", StringType()),
    ("received_at", TimestampType()),
)

FEED_QUARANTINE = _struct(
    ("line_id", LongType()),
    ("reason", StringType()),
    ("payload", StringType()),
    ("received_at", TimestampType()),
)

BRAND_MENTIONS = _struct(
    ("post_id", LongType()),
    ("date", TimestampType()),
    ("description", StringType()),
)

PRODUCT_MENTIONS = _struct(
    ("post_id", LongType()),
    ("date", TimestampType()),
    ("description", StringType()),
    ("product_id", LongType()),
)

# Product mentions as lasting tables keep them, with all products of a name in one row.
NAMED_MENTIONS = _struct(
    ("batch_id", LongType()),
    ("post_id", LongType()),
    ("date", TimestampType()),
    ("description", StringType()),
    ("name", StringType()),
)

MENTIONED_NAMES = _struct(
    ("batch_id", LongType()),
    ("name", StringType()),
    ("product_ids", ArrayType(LongType())),
)

LISTED_MENTIONS = _struct(
    ("post_id", LongType()),
    ("date", TimestampType()),
    ("description", StringType()),
    ("product_ids", ArrayType(LongType())),
)

MENTIONS = _struct(
    ("kind", StringType()),
    ("post_id", LongType()),
    ("date", TimestampType()),
    ("description", StringType()),
    ("product_id", LongType()),
)

NOTIFICATIONS = _struct(
    ("type", StringType()),
    ("percentage_exceeded", DoubleType()),
    ("brand_rule_id", StringType()),
    ("product_rule_id", StringType()),
    ("moment", TimestampType()),
    ("tick", LongType()),
    ("product_id", LongType()),
)

TICK_COUNTS = _struct(
    ("tick", LongType()),
    ("tick_start", TimestampType()),
    ("statuses", LongType()),
    ("en_es", LongType()),
    ("brand", LongType()),
)

TOKENS = ArrayType(StringType())
