"""Repairs for rejected messages, limited to unambiguous formatting errors."""

from __future__ import annotations

import json
import re
import string
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_WHITESPACE = " \t\r\n"
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"\[\]{},:]++|.'
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def repair_messages(records: DataFrame) -> DataFrame:
    """Normalize the `feed` and `payload` of each record. The result must be revalidated.

    The feed is lowercased. An array of exactly one object is unwrapped. Top-level keys are
    lowercased unless they would collide. An `event_ts` of ten unquoted digits is parsed as epoch
    seconds. A quoted amount such as "9,99" is converted to a number. Other values are unchanged.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def split_json_members(text: str) -> list[tuple[str, str]]:
        """Return the raw text of each top-level key and value of a valid JSON object."""
        parts, depth = [[]], 0
        for token in re.findall(_JSON_TOKEN_PATTERN, text[1:-1]):
            depth += (token in "[{") - (token in "]}")
            if depth == 0 and token in ",:":
                parts.append([])
            else:
                parts[-1].append(token)
        raw_items = ["".join(part).strip(_JSON_WHITESPACE) for part in parts]
        return list(zip(raw_items[::2], raw_items[1::2]))

    def repair_value(key: str, value: str) -> str:
        if key == "event_ts" and re.fullmatch("[0-9]{10}", value):
            return json.dumps(
                datetime.fromtimestamp(int(value), timezone.utc).isoformat()
            )
        if key == "amount" and value.startswith('"'):
            if re.fullmatch(
                "-?[0-9]+([.,][0-9]{1,2})?", amount_text := json.loads(value)
            ):
                return str(Decimal(amount_text.replace(",", ".")))
        return value

    def repair_payload(payload: str) -> str:
        try:
            parsed = json.loads(payload, parse_int=str)
        except (ValueError, RecursionError):
            return payload
        text = payload.strip(_JSON_WHITESPACE)
        if isinstance(parsed, list) and len(parsed) == 1:
            parsed, text = parsed[0], text[1:-1].strip(_JSON_WHITESPACE)
        if not isinstance(parsed, dict):
            return payload
        pairs = [
            (json.loads(key), raw_value) for key, raw_value in split_json_members(text)
        ]
        key_counts = Counter(key.translate(_LOWER_ASCII) for key, _ in pairs)
        fields = []
        for key, raw_value in pairs:
            if key_counts[lower_key := key.translate(_LOWER_ASCII)] == 1:
                key = lower_key
            fields.append(f"{json.dumps(key)}:{repair_value(key, raw_value)}")
        return f"{{{','.join(fields)}}}"

    @F.pandas_udf("string")
    def repair_payload_udf(payloads: pd.Series) -> pd.Series:
        return payloads.map(repair_payload, na_action="ignore")

    feed = F.translate("feed", string.ascii_uppercase, string.ascii_lowercase)
    return records.withColumns({"feed": feed, "payload": repair_payload_udf("payload")})
