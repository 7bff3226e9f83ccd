"""The tables that the jobs read and the tables that they keep."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DIMENSIONS = ("platform", "app_version", "region", "provider")

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def columns(*bases: StructType, **types: str) -> StructType:
    """A schema from the fields of `bases` and `name="type"` pairs; "type!" marks a required one."""
    added = [
        StructField(
            name, _TYPES[kind.removesuffix("!")], nullable=not kind.endswith("!")
        )
        for name, kind in types.items()
    ]
    return StructType([field for base in bases for field in base] + added)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, purpose and columns, and the last of them that name its folders, if any."""

    name: str
    comment: str
    schema: StructType
    split_by: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [field.name for field in self.schema if not field.nullable]


SILVER_GAME_EVENTS = TableSpec(
    "silver_game_events",
    "One row per player action, as reported by the game client",
    columns(
        event_ts="timestamp!",
        user_id="string!",
        region="string",
        platform="string",
        device_model="string",
        app_version="string",
        event_name="string",
    ),
)

SILVER_PAYMENTS = TableSpec(
    "silver_payments",
    "One row per payment attempt, with its outcome and the segment it came from",
    columns(
        event_ts="timestamp!",
        user_id="string!",
        amount="double",
        currency="string",
        provider="string",
        payment_status="string",
        error_code="string",
        platform="string",
        app_version="string",
        region="string",
    ),
)

KPI_CELL_KEY = columns(bucket_5m="timestamp!", **dict.fromkeys(DIMENSIONS, "string"))

GOLD_KPI = TableSpec(
    "gold_kpi_5m",
    "Payment KPIs per five minutes, platform, version, region and provider",
    columns(
        KPI_CELL_KEY,
        revenue="double",
        pay_attempts="bigint",
        pay_success="bigint",
        pay_success_rate="double",
        dau_5m="bigint",
    ),
)

GOLD_ANOMALY = TableSpec(
    "gold_anomaly",
    "Success rate and revenue of every bucket, scored against its time of day",
    columns(
        bucket_5m="timestamp!",
        metric="string!",
        actual="double",
        baseline="double",
        std="double",
        z_score="double",
        is_anomaly="boolean",
        impact_estimated="double",
    ),
)

CORE_TABLES = (SILVER_GAME_EVENTS, SILVER_PAYMENTS, GOLD_KPI, GOLD_ANOMALY)

_INCIDENT_SPAN = columns(window_start="timestamp!", window_end="timestamp!")

INCIDENTS = TableSpec(
    "incidents",
    "Runs of flagged buckets, with their cost and the players they reached",
    columns(
        _INCIDENT_SPAN,
        n_buckets="bigint",
        min_z="double",
        estimated_impact="double",
        payers="bigint",
        failed_payers="bigint",
        dau="bigint",
        share="double",
    ),
)

INCIDENT_CAUSES = TableSpec(
    "incident_causes",
    "Up to three ranked causes per incident, with the advice that applies to each",
    columns(
        window_start="timestamp!",
        rank="int!",
        family="string",
        segment="string",
        excess_failures="double",
        source_table="string",
        rule_id="bigint",
        mitigation="string",
        follow_up="string",
    ),
)

INCIDENT_REPORTS = TableSpec(
    "incident_reports",
    "A postmortem draft per incident",
    columns(
        _INCIDENT_SPAN,
        estimated_impact="double",
        affected_share="double",
        root_causes="string",
        mitigation="string",
        follow_up="string",
        report_ts="string",
        report="string",
    ),
)

INCIDENT_SUMMARY = TableSpec(
    "incident_summary",
    "One line per incident: its cost, its reach, its leading cause and what to do first",
    columns(
        _INCIDENT_SPAN,
        estimated_impact="double",
        payers="bigint",
        dau="bigint",
        family="string",
        segment="string",
        excess_failures="double",
        mitigation="string",
    ),
)

INCIDENT_HISTORY = TableSpec(
    "incident_history",
    "Every incident that the rolling baseline has shown, and whether it still stands",
    columns(
        columns(_INCIDENT_SPAN, status="string!", min_z="double"),
        INCIDENT_SUMMARY.schema[len(_INCIDENT_SPAN) :],
        found_in_run="bigint",
    ),
)

GAME_EVENTS = TableSpec(
    "game_events",
    "Player actions with the time at which each reached storage",
    columns(SILVER_GAME_EVENTS.schema, ingest_ts="timestamp!"),
)

PAYMENTS = TableSpec(
    "payments",
    "Payment attempts with the time at which each reached storage",
    columns(SILVER_PAYMENTS.schema, ingest_ts="timestamp!"),
)

LANDING_RECORDS = TableSpec(
    "landing_records",
    "Raw JSON messages; rows that share a record_id are copies of one message",
    columns(
        record_id="bigint!", received_ts="timestamp!", feed="string", payload="string"
    ),
)

GATEWAY_LOGS = TableSpec(
    "gateway_logs",
    "Free-text log entries of the payment service",
    columns(
        log_id="bigint!",
        log_ts="timestamp!",
        user_id="string",
        provider="string",
        error_code="string",
        message="string",
    ),
)

REVIEW_WINDOWS = TableSpec(
    "review_windows",
    "Time windows that someone asked to investigate; the end is excluded",
    columns(
        window_id="bigint!",
        window_start="timestamp!",
        window_end="timestamp!",
        asked_by="string",
    ),
)

APP_RELEASES = TableSpec(
    "app_releases",
    "Publications of a version on a platform; released_ts is null while only planned",
    columns(
        release_id="bigint!",
        platform="string!",
        app_version="string!",
        released_ts="timestamp",
        notes="string",
    ),
)

PLAYBOOK = TableSpec(
    "playbook",
    "Advice per family of causes; a higher rule_id is a newer revision",
    columns(
        rule_id="bigint!",
        cause_family="string",
        mitigation="string",
        follow_up="string",
    ),
)

INPUT_TABLES = (
    GAME_EVENTS,
    PAYMENTS,
    LANDING_RECORDS,
    GATEWAY_LOGS,
    REVIEW_WINDOWS,
    APP_RELEASES,
    PLAYBOOK,
)
