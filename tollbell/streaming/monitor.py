"""End-to-end streaming monitor, from both collectors to alerts on a rolling baseline."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import utc_date, expand_dates
from tollbell.functions.measures import sum_columns
from tollbell.functions.scoring import FLOAT_TOLERANCE, Z_THRESHOLD
from tollbell.operators.anomalies import compute_trailing_scores
from tollbell.operators.intervals import HISTORY_DAYS
from tollbell.operators.kpi import KPI_SUM_COLUMNS
from tollbell.operators.messages import validate_messages, get_rejected_records
from tollbell.schemas import GOLD_KPI, KPI_CELL_KEY, PAYMENTS, SILVER_PAYMENTS, columns
from tollbell.sources.change_log import BatchLog, numbered
from tollbell.sources.feeds import RECORD_KEY, get_quarantine_table
from tollbell.sources.scratch import materialize
from tollbell.streaming.base import MergedTable
from tollbell.streaming.closing import RetractedAlerts, update_running_cells

_MESSAGE_COLUMNS = ("record_id", "feed", "payload")

_ALERT_SCHEMA = columns(
    bucket_5m="timestamp!",
    metric="string!",
    **dict.fromkeys(
        ("actual", "baseline", "std", "z_score", "impact_estimated"), "double"
    ),
    pay_attempts="bigint",
    raw_attempts="bigint",
)


class RollingAlerts(MergedTable):
    """Alerts for buckets below the baseline for the same time of day over the previous seven days.

    Typed payments and valid raw messages are unioned, with no lateness limit. The latest bucket is
    still open and raises no alerts. Each batch rescores the days it affects and the week after
    each, using KPI cells rather than the fact table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = Z_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        facts_schema = numbered(columns(SILVER_PAYMENTS.schema, record_id="bigint"))
        self.facts = self.time_table(SILVER_PAYMENTS.name, facts_schema, "event_ts")
        self.quarantine = get_quarantine_table(spark, folder)
        self.kpi = self.time_table(
            GOLD_KPI.name, columns(GOLD_KPI.schema, raw_attempts="bigint")
        )
        self.table = self.time_table("alerts", _ALERT_SCHEMA)
        self.withdrawals = RetractedAlerts(self)

    def changes(self, payments: DataFrame, records: DataFrame) -> DataFrame:
        messages = records.filter(F.col("feed") == PAYMENTS.name).select(
            *_MESSAGE_COLUMNS
        )
        typed_payments = payments.select(*SILVER_PAYMENTS.schema.names)
        return typed_payments.unionByName(messages, allowMissingColumns=True)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        accepted = self._admit(
            batch.filter(F.isnotnull("feed")).select(*_MESSAGE_COLUMNS), batch_id
        )
        payments = batch.filter(F.isnull("feed")).unionByName(
            accepted.select(*batch.columns)
        )
        raw_attempts = F.count("record_id").alias("raw_attempts")
        cells = update_running_cells(
            BatchLog(self.facts), payments, batch_id, raw_attempts
        )
        if changed_days := self.kpi.partitions_of(cells):
            self.kpi.upsert(cells, KPI_CELL_KEY.names)
            self._rescore(changed_days, batch_id)

    def _admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine invalid messages and return valid ones, deduplicated against earlier batches."""
        validated = validate_messages(
            messages.dropDuplicates(RECORD_KEY.names), [PAYMENTS.name]
        )
        rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
        validated = materialize(validated.withColumn("payload", rejected_payload))
        self.quarantine.insert_new(get_rejected_records(validated), RECORD_KEY.names)
        valid_messages = validated.filter(F.isnull("reason"))
        self.facts.recover()
        if not self.facts.partitions():
            return valid_messages
        facts_in_range = self.facts.read_around(
            "event_ts", valid_messages.select("event_ts")
        )
        existing_facts = facts_in_range.filter(F.col("version") < batch_id)
        return materialize(
            valid_messages.join(existing_facts, RECORD_KEY.names, "left_anti")
        )

    def _rescore(self, changed_days: set[str], batch_id: int) -> None:
        stored_days = sorted(self.kpi.partitions())
        # The first payment of a new day closes the previous day's last bucket.
        days = {
            day
            for day, next_day in itertools.pairwise(stored_days)
            if next_day in changed_days
        }
        days |= expand_dates(changed_days, after=HISTORY_DAYS)
        cells = self.kpi.read(
            expand_dates(days, before=HISTORY_DAYS) | {stored_days[-1]}
        )
        totals = materialize(
            cells.groupBy("bucket_5m").agg(
                *sum_columns(*KPI_SUM_COLUMNS, "raw_attempts")
            )
        )

        is_closed = F.col("bucket_5m") < totals.agg(F.max("bucket_5m")).scalar()
        buckets_to_rescore = totals.filter(
            is_closed & utc_date("bucket_5m").cast("string").isin(days)
        )
        anomalies = compute_trailing_scores(
            totals, threshold=self.threshold + FLOAT_TOLERANCE
        ).filter("is_anomaly")
        alerts = materialize(anomalies.join(buckets_to_rescore, "bucket_5m"))
        self.table.recover()
        self.withdrawals.record(self.table.read(days), alerts, batch_id)
        self.table.replace_partitions(days, alerts)
