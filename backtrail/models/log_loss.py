"""Estimate the risk that a database loses a log backup, which would break its log chain.

Each database has its own log discard rate. The rates across the fleet are modeled as a gamma
distribution, fitted by the method of moments, and each database's history updates that prior.
A short history without losses therefore carries less weight than a long one.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit

from backtrail.functions.labels import LOG
from backtrail.functions.times import (
    DAY_SECONDS,
    timestamp_literal,
    whole_seconds_between,
)
from backtrail.operators.catalog import Catalog, filter_backup_type, filter_copy_only

# Bounds on the weight of the prior, as a number of logs.
_PRIOR_LOGS_RANGE = (1.0, 1_000.0)


def count_logs_and_discards(catalog: Catalog, cutoff: datetime) -> DataFrame:
    """Count total and discarded non-copy-only logs started before `cutoff`, per database."""
    start = col("backup_start_date")
    days = whole_seconds_between(F.min(start), timestamp_literal(cutoff)) / DAY_SECONDS
    return (
        filter_backup_type(filter_copy_only(catalog.flagged), LOG)
        .filter(isnotnull("db") & (start < timestamp_literal(cutoff)))
        .groupBy("db")
        .agg(
            count("*").alias("past_logs"),
            count_if(~col("usable")).alias("past_discarded"),
            greatest(days, lit(1.0)).alias("past_days"),
        )
    )


@dataclass(frozen=True)
class LossModel:
    """The fleet-wide prior, equivalent to `prior_discarded` losses among `prior_logs` logs."""

    prior_discarded: float
    prior_logs: float

    @classmethod
    def train(cls, log_counts: DataFrame) -> "LossModel":
        """Fit on `count_logs_and_discards` output. Exact sums make the fit deterministic."""
        n, k = (
            col(name).cast("decimal(14,0)") for name in ("past_logs", "past_discarded")
        )
        sums = log_counts.agg(
            *(F.sum(term) for term in (n, k, n * n, n * k, k * k))
        ).first()
        total_logs, total_discarded, nn, nk, kk = (int(value or 0) for value in sums)
        rate = (total_discarded + 0.5) / (total_logs + 1)
        variance = (kk - 2 * rate * nk + rate * rate * nn - total_discarded) / max(
            nn, 1
        )
        min_weight, max_weight = _PRIOR_LOGS_RANGE
        weight = (
            min(max(rate / variance, min_weight), max_weight)
            if variance > 0
            else max_weight
        )
        return cls(rate * weight, weight)

    def risk(self, days_ahead: int) -> Column:
        """Return the probability of any loss in `days_ahead` per `count_logs_and_discards` row."""
        expected_logs = col("past_logs") / col("past_days") * days_ahead
        posterior_logs = col("past_logs") + self.prior_logs
        posterior_discarded = col("past_discarded") + self.prior_discarded
        return 1 - F.pow(
            posterior_logs / (posterior_logs + expected_logs), posterior_discarded
        )
