"""Strict parsing of raw JSON messages into typed facts, with a reason for every rejection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.schemas import SILVER_GAME_EVENTS, SILVER_PAYMENTS

FEEDS = {"payments": SILVER_PAYMENTS, "game_events": SILVER_GAME_EVENTS}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_LOCAL_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"

# Matches string field values that Spark may have reserialized from a number, array or object.
_RESERIALIZED_VALUE_PATTERN = (
    r"""\A(?:[\[{]|(?:0|-?\d+\.\d+(?:E-?\d+)?|"?-?Infinity"?)\z)"""
)
# Captures the text up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)"""


def validate_messages(
    records: DataFrame, feeds: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Parse landing records into the feeds' typed columns and add a `reason`, null if valid.

    The rejection reason is the first that applies: `unknown_feed`, `malformed` (not exactly one
    JSON object), `missing_field`, `bad_time`, `bad_amount` (not a JSON number). Keys are
    case-sensitive and unknown keys are ignored. Timestamps without a time zone are read as UTC.
    A non-string value in a string field becomes its JSON text, with numbers preserved as written.
    """
    field_names = list(
        dict.fromkeys(name for feed in feeds for name in FEEDS[feed].schema.names)
    )
    parsed = _with_parsed_message(records, field_names)
    message = F.col("message")
    string_fields = [name for name in field_names if name not in ("event_ts", "amount")]
    parsed = _with_quoted_numbers(parsed, string_fields)
    typed_cols = {name: _raw_field_text(name) for name in string_fields} | {
        "event_ts": _parse_timestamp(message["event_ts"])
    }

    reason = (
        F.when(F.col("feed").isNull() | ~F.col("feed").isin(*feeds), "unknown_feed")
        .when(message.isNull(), "malformed")
        .when(
            message["event_ts"].isNull() | message["user_id"].isNull(), "missing_field"
        )
        .when(F.col("event_ts").isNull(), "bad_time")
    )
    if "amount" in field_names:
        typed_cols["amount"] = F.try_variant_get(message["amount"], "$", "double")
        json_type = F.schema_of_variant(message["amount"])
        is_number_or_null = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)")
        reason = reason.when(
            (F.col("feed") == "payments") & ~is_number_or_null, "bad_amount"
        )
    return (
        parsed.withColumns(typed_cols)
        .withColumn("reason", reason)
        .drop("message", "quoted")
    )


def get_accepted_records(validated: DataFrame, feed: str) -> DataFrame:
    """Return the deduplicated valid records of one feed."""
    accepted = validated.filter(F.col("reason").isNull() & (F.col("feed") == feed))
    return accepted.select("record_id", *FEEDS[feed].schema.names).distinct()


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with their rejection reason and raw payload."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select("record_id", "feed", "reason", "payload").distinct()


def _with_parsed_message(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse the payload into a `message` struct, null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    payload is wrapped in an array and followed by a sentinel, which must parse as the second item.
    """
    sentinel = _sentinel()
    envelope = F.concat(
        F.lit('{"items":['), "payload", F.lit(',{"user_id":"'), sentinel, F.lit('"}]}')
    )
    fields_ddl = ", ".join(
        f"{name} {'variant' if name == 'amount' else 'string'}" for name in field_names
    )
    parsed = F.from_json(
        envelope,
        f"items array<struct<{fields_ddl}>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )
    # Use a generator so that predicate pushdown does not duplicate the parse in later filters.
    flattened = records.select("*", F.inline_outer(F.array(parsed)))
    is_single_object = F.col("unparsed").isNull() & (
        F.get("items", 1)["user_id"] == sentinel
    )
    return flattened.select(
        *records.columns, F.when(is_single_object, F.get("items", 0)).alias("message")
    )


def _with_quoted_numbers(parsed: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `quoted`, a second parse in which every number is a sentinel-delimited string.

    Spark would otherwise reserialize the version 3.10 as 3.1. Only messages that may be affected
    are reparsed; `quoted` is null for the rest.
    """
    needs_reparse = F.greatest(
        *(
            F.col("message")[name].rlike(_RESERIALIZED_VALUE_PATTERN)
            for name in field_names
        )
    )
    replacement = F.concat(
        F.lit('$1"'), _sentinel(), F.lit("$2"), _sentinel(), F.lit('"')
    )
    fields_ddl = ", ".join(f"{name} string" for name in field_names)
    quoted = F.from_json(
        F.regexp_replace("payload", F.lit(_NEXT_NUMBER_PATTERN), replacement),
        fields_ddl,
    )
    return parsed.withColumn(
        "quoted", F.explode(F.array(F.when(needs_reparse, quoted)))
    )


def _raw_field_text(name: str) -> Column:
    number_pattern = F.concat(
        F.lit('"?'), _sentinel(), F.lit("([^#]+)"), _sentinel(), F.lit('"?')
    )
    unquoted = F.regexp_replace(F.col("quoted")[name], number_pattern, F.lit("$1"))
    return F.coalesce(unquoted, F.col("message")[name])


def _sentinel() -> Column:
    """Return a marker built from the payload's hash, so the payload cannot contain it."""
    return F.concat(F.lit("#"), F.xxhash64("payload"), F.lit("#"))


def _parse_timestamp(text: Column) -> Column:
    zoned_text = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + _ZONE_OFFSET_PATTERN + r"\z"), text
    ).when(text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return zoned_text.try_cast("timestamp")
