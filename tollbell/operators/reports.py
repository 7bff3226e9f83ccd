"""Markdown postmortem drafts, rendered as string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import NOW, Instant, parse_instant, format_to_second
from tollbell.functions.text import NO_LINES_TEXT, fill_template, concat_ordered_lines
from tollbell.operators.intervals import HISTORY_DAYS

PLACEHOLDER_TEXT = "_to be filled in_"

REPORT_TEMPLATE = """\
# Payment incident: postmortem draft

This draft was generated from monitoring data. Check it before you share it.

## What happened
{summary}

## Impact
- Estimated cost: {cost}
- Share of the day's players who tried to pay: {share}

## Root causes
{root_causes}

## Mitigation
{mitigation}

## Follow-up
{follow_up}

## Owner and timeline
| Item | Value |
| --- | --- |
| Owner | {open_item} |
| First flagged | {start} |
| Resolution time | {open_item} |
| Drafted | {report_ts} |
"""


def postmortem_draft(
    summary: DataFrame,
    root_causes: str = PLACEHOLDER_TEXT,
    mitigation: str = PLACEHOLDER_TEXT,
    follow_up: str = PLACEHOLDER_TEXT,
    drafted_at: Instant = NOW,
) -> DataFrame:
    """Add a postmortem draft to an impact summary, using findings supplied by the caller."""
    summary_text = fill_template(
        "Payment KPIs fell abnormally. The first flagged bucket starts at {start} and the last at "
        "{end}; the buckets between them need not all be flagged.",
        start=_format_utc("window_start"),
        end=_format_utc("window_end"),
    )
    report = _report(
        summary=F.coalesce(summary_text, F.lit("No bucket was flagged.")),
        share=F.lit(None),
        root_causes=F.lit(root_causes),
        mitigation=F.lit(mitigation),
        follow_up=F.lit(follow_up),
    )
    return summary.withColumn("report_ts", _timestamp_literal(drafted_at)).withColumn(
        "report", report
    )


def build_incident_reports(
    incidents: DataFrame,
    cause_cards: DataFrame,
    drafted_at: Instant = NOW,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build one postmortem draft per incident, with all findings derived from the data.

    `incidents` must include the affected `share`. `cause_cards` holds root causes with their
    recommended actions, keyed by the incident's `window_start`.
    """
    citation = F.format_string(
        "- Cause %d: %.1f more failures than expected. Source table: `%s`. "
        f"Compare window: the same clock time on each of the {history_days} days before.",
        "rank",
        "excess_failures",
        "source_table",
    )
    line_exprs = {
        "root_causes": F.format_string("%d. %s: %s", "rank", "family", "segment"),
        "mitigation": F.col("mitigation"),
        "follow_up": F.col("follow_up"),
        "citations": citation,
    }
    findings = cause_cards.groupBy("window_start").agg(
        *[
            concat_ordered_lines("rank", line).alias(name)
            for name, line in line_exprs.items()
        ]
    )
    text_cols = ["root_causes", "mitigation", "follow_up"]
    enriched = (
        incidents.join(findings, "window_start", "left")
        .fillna(NO_LINES_TEXT, text_cols)
        .withColumn("report_ts", _timestamp_literal(drafted_at))
    )
    report = _report(
        summary=fill_template(
            "The payment success rate or revenue was abnormally low from {start} to {end}.",
            start=_format_utc("window_start"),
            end=_format_utc("window_end"),
        ),
        share=_format_or_null("%.4f (%.2f%%)", F.col("share"), F.col("share") * 100),
        root_causes=F.concat_ws("\n\nEvidence:\n", "root_causes", "citations"),
        mitigation=F.col("mitigation"),
        follow_up=F.col("follow_up"),
    )
    return enriched.select(
        "window_start",
        "window_end",
        "estimated_impact",
        F.col("share").alias("affected_share"),
        *text_cols,
        "report_ts",
        report.alias("report"),
    )


def summarize_incidents(incidents: DataFrame, cause_cards: DataFrame) -> DataFrame:
    """Join each incident to its top-ranked cause card. The card columns are null if it has none."""
    return incidents.join(
        cause_cards.filter(F.col("rank") == 1), "window_start", "left"
    )


def _report(**fields: Column) -> Column:
    fields |= {
        "cost": _format_or_null("%.2f", F.col("estimated_impact")),
        "start": _format_utc("window_start"),
        "report_ts": F.col("report_ts"),
        "open_item": F.lit(PLACEHOLDER_TEXT),
    }
    non_null_fields = {
        name: F.coalesce(value, F.lit("not known")) for name, value in fields.items()
    }
    return fill_template(REPORT_TEMPLATE, **non_null_fields)


def _timestamp_literal(instant: Instant) -> Column:
    return F.lit(f"{parse_instant(instant):%Y-%m-%d %H:%M} UTC")


def _format_utc(ts: str) -> Column:
    return F.concat(format_to_second(ts), F.lit(" UTC"))


def _format_or_null(pattern: str, *values: Column) -> Column:
    return F.when(values[0].isNotNull(), F.format_string(pattern, *values))
