"""Payment monitoring for live games on Spark: KPIs, anomalies, root causes and reports."""

__version__ = "0.1.0"
