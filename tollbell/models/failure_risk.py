"""Baseline failure probability per payment, so a change in traffic mix is not taken for an incident.

The model starts from each provider's smoothed failure rate and adds a log-odds effect for every
value of each dimension and for the price band. Effects are estimated by backfitting: each feature
in turn is fitted to the residual of the others. They are shrunk towards zero, so the model deviates
from the provider's rate only as far as the data supports. Parameters are stored in DataFrames, so
feature cardinality is not limited.
"""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import Instant, timestamp_literal
from tollbell.functions.measures import failure_counts, sum_columns
from tollbell.operators.joins import null_safe_join
from tollbell.schemas import columns
from tollbell.sources.files import StoragePath, join_path
from tollbell.sources.scratch import materialize

FEATURES = ("provider", "platform", "app_version", "region", "amount")

# Standard deviation of the zero-mean prior on each effect, in log-odds.
PRIOR_STD = 0.2
MIN_PROBABILITY = 1e-9
FIT_ITERATIONS = 3

_TERMS = ("platform", "app_version", "region", "price_band", "provider")
_EFFECTS_SCHEMA = columns(term="string", value="string", effect="double")


def aggregate_by_features(payments: DataFrame, cutoff: Instant) -> DataFrame:
    """Count attempts and failures per feature combination, marked `held_out` from `cutoff` on."""
    is_holdout = (F.col("event_ts") >= timestamp_literal(cutoff)).alias("held_out")
    return payments.groupBy(is_holdout, *FEATURES).agg(*failure_counts())


@dataclass(frozen=True)
class FailureRiskModel:
    """Provider failure rates, a fallback for unseen providers, and an `effect` per `term` and `value`."""

    provider_shares: DataFrame
    overall_share: float
    effects: DataFrame

    @classmethod
    def fit(cls, feature_counts: DataFrame) -> FailureRiskModel:
        """Fit on counts per feature combination, so no iteration scans individual payments."""
        smoothed_rate = ((F.sum("failures") + 1) / (F.sum("attempts") + 2)).alias(
            "share"
        )
        provider_rates = feature_counts.groupBy("provider").agg(smoothed_rate)
        rate = F.col("failures") / F.col("attempts")
        overall_rate, rates_differ = feature_counts.agg(
            smoothed_rate, F.min(rate) < F.max(rate)
        ).first()
        if not rates_differ:
            return cls(
                provider_rates,
                overall_rate or 0.5,
                feature_counts.sparkSession.createDataFrame([], _EFFECTS_SCHEMA),
            )

        cells = (
            _with_price_band(feature_counts)
            .groupBy(*_TERMS)
            .agg(*sum_columns("attempts", "failures"))
        )
        cells = null_safe_join(cells, provider_rates, ["provider"]).withColumns(
            {f"{term}_effect": F.lit(0.0) for term in _TERMS}
        )
        effects = {}
        for term in _TERMS * FIT_ITERATIONS:
            cells = materialize(cells)
            effects[term] = _refit_term(cells, term)
            cells = null_safe_join(cells.drop(f"{term}_effect"), effects[term], [term])
        effect_dfs = [df.select(F.lit(term), "*") for term, df in effects.items()]
        return cls(
            provider_rates,
            overall_rate,
            functools.reduce(DataFrame.union, effect_dfs).toDF(*_EFFECTS_SCHEMA.names),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `p_fail`, which is strictly between 0 and 1 even for null and unseen values."""
        scored = null_safe_join(
            _with_price_band(df), self.provider_shares, ["provider"], "left"
        )
        for term in _TERMS:
            term_effects = self.effects.filter(F.col("term") == term).drop("term")
            scored = null_safe_join(
                scored, term_effects.toDF(term, f"{term}_effect"), [term], "left"
            )
        defaults = {"share": self.overall_share} | {
            f"{term}_effect": 0.0 for term in _TERMS
        }
        return scored.fillna(defaults).select(
            *df.columns, _failure_probability().alias("p_fail")
        )

    def save(self, path: str) -> None:
        """Write the model to a directory, overwriting any existing model."""
        self.provider_shares.write.parquet(
            join_path(path, "provider_shares"), "overwrite"
        )
        self.effects.write.parquet(join_path(path, "effects"), "overwrite")
        metadata = json.dumps({"overall_share": self.overall_share})
        StoragePath(self.effects.sparkSession, path, "model.json").write_text(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FailureRiskModel:
        """Load a model written by `save`."""
        metadata = json.loads(StoragePath(spark, path, "model.json").read_text())
        return cls(
            spark.read.parquet(join_path(path, "provider_shares")),
            metadata["overall_share"],
            spark.read.parquet(join_path(path, "effects")),
        )


def _refit_term(cells: DataFrame, term: str) -> DataFrame:
    """Estimate each value's effect: the log-odds ratio of its shrunk rate to the other terms' prediction."""
    attempts = F.sum("attempts")
    predicted = F.sum(F.col("attempts") * _failure_probability(without=term)) / attempts
    prior_attempts = 1 / (PRIOR_STD**2 * predicted * (1 - predicted))
    observed = (F.sum("failures") + prior_attempts * predicted) / (
        attempts + prior_attempts
    )
    effect = _log_odds(observed) - _log_odds(predicted)
    return cells.groupBy(term).agg(effect.alias(f"{term}_effect"))


def _failure_probability(without: str | None = None) -> Column:
    effects = [F.col(f"{term}_effect") for term in _TERMS if term != without]
    probability = 1 / (1 + F.exp(-sum(effects, _log_odds(F.col("share")))))
    return F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _with_price_band(df: DataFrame) -> DataFrame:
    """Add `price_band` by binning amounts on a log2 scale."""
    amount = F.col("amount")
    band = F.when(amount > 0, F.floor(F.log2(amount)).cast("string")).when(
        amount <= 0, "free"
    )
    return df.withColumn("price_band", band)
