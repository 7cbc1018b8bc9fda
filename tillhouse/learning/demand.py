"""Forecast each product's unit sales for the period after a cutoff date.

Most products sell too rarely for their last period to be a good predictor, while total volume is
stable between periods. The forecast is therefore top-down: recent total volume is allocated to
products by their exponentially weighted share of historical sales. The decay factor is selected by
backtesting on the last period with sales, using only the periods before it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.sales import is_known, is_purchase
from tillhouse.operators.summaries import sum_or_zero
from tillhouse.sources.scratch import materialize

# Candidate decay factors for product shares: the weight of a period relative to the next one.
DECAYS = (0.6, 0.8, 0.9, 0.97)
# Decay factor for total volume, which has little noise and can track seasonality closely.
VOLUME_DECAY = 0.3


def forecast_product_demand(
    fact: DataFrame, cutoff: date, period_days: int = 28
) -> DataFrame:
    """Return next-period actual, naive and forecast units for each product sold by the cutoff."""
    # Period 0 ends on the cutoff, period 1 precedes it, and period -1 is the forecast period.
    period = F.col("period")
    period_index = F.floor(
        F.datediff(F.lit(cutoff), date_from_key(F.col("date_id"))) / period_days
    )
    period_sales = materialize(
        fact.filter(is_purchase() & is_known("product_id"))
        .groupBy("product_id", period_index.alias("period"))
        .agg(F.sum("quantity").alias("units"))
    )
    # Safe to collect: the date range bounds the number of periods.
    volumes = dict(
        period_sales.filter(period >= 0).groupBy(period).sum("units").collect()
    )
    return (
        period_sales.groupBy("product_id")
        .agg(
            (F.max(period) >= 0).alias("has_history"),
            _units_in_period(-1).alias("actual_units"),
            _units_in_period(0).alias("naive_units"),
            _forecast_units(volumes, _select_best_decay(period_sales, volumes)).alias(
                "forecast_units"
            ),
        )
        .filter("has_history")
        .drop("has_history")
    )


def _units_in_period(period: int) -> Column:
    return sum_or_zero(F.when(F.col("period") == period, F.col("units")))


def _select_best_decay(period_sales: DataFrame, volumes: Mapping[int, int]) -> float:
    holdout_period = min(volumes, default=0)
    train_volumes = {
        period: volume for period, volume in volumes.items() if period > holdout_period
    }
    abs_errors = F.array(
        *(
            F.abs(
                _forecast_units(train_volumes, decay) - _units_in_period(holdout_period)
            )
            for decay in DECAYS
        )
    )
    product_errors = period_sales.groupBy("product_id").agg(abs_errors.alias("misses"))
    total_errors = product_errors.agg(
        *(sum_or_zero(F.col("misses")[i]) for i in range(len(DECAYS)))
    )
    return min(zip(total_errors.first(), DECAYS))[1]


def _forecast_units(volumes: Mapping[int, int], decay: float) -> Column:
    """Build an aggregate of a product's decay-weighted share times the smoothed total volume."""
    if not volumes:
        return F.lit(0.0)
    latest_period = min(volumes)

    def sum_decayed_volumes(rate: float) -> float:
        return sum(
            rate ** (period - latest_period) * volume
            for period, volume in sorted(volumes.items())
        )

    smoothed_volume = sum_decayed_volumes(VOLUME_DECAY) / sum(
        VOLUME_DECAY ** (period - latest_period) for period in volumes
    )
    lag = F.col("period") - latest_period
    weighted_units = sum_or_zero(
        F.when(lag >= 0, F.pow(F.lit(decay), lag) * F.col("units"))
    )
    return weighted_units * (smoothed_volume / sum_decayed_volumes(decay))
