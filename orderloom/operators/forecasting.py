"""Top-down forecasting of units ordered per category and destination country.

Most series are too sparse to estimate their own trend or seasonality. Total demand is therefore
forecast from annual growth and monthly seasonality, then allocated to each series by its share of
historical demand, with recent months weighted more heavily.
"""

from __future__ import annotations

from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.runtime.workspace import checkpoint_to_parquet

SERIES_KEYS = ("category_name", "order_country")
HALF_LIFE_MONTHS = 24

_MONTHS_PER_YEAR = 12
_YEARS_OF_TREND = 3

# Annual change beyond this factor is treated as business starting or ending, not as a trend.
_MAX_GROWTH = 1.3


def demand_forecast(items: DataFrame) -> DataFrame:
    """Forecast each series for the latest twelve months and the twelve months after them.

    Demand is the sum of positive quantities. The first period is flagged ``is_backtest`` and
    includes ``actual_units`` for evaluating accuracy. Each period is forecast from earlier months
    only. A series with no prior demand gets 0. The items are scanned once.
    """
    month = (F.col("order_year") * _MONTHS_PER_YEAR + F.col("order_month") - 1).alias(
        "month"
    )
    units = F.sum(F.greatest("order_item_quantity", F.lit(0))).alias("units")
    demand = checkpoint_to_parquet(items.groupBy(*SERIES_KEYS, month).agg(units))
    # Collects only one row per calendar month, regardless of the number of items or series.
    monthly_totals = dict(demand.groupBy("month").sum("units").dropna().collect())
    forecast_start = max(monthly_totals, default=0) + 1
    backtest_start = forecast_start - _MONTHS_PER_YEAR

    def demand_share(start: int) -> Column:
        def decay_weight(month):
            return 0.5 ** ((start - month) / HALF_LIFE_MONTHS)

        weighted_total = sum(
            decay_weight(month) * total
            for month, total in monthly_totals.items()
            if month < start
        )
        weighted_units = F.when(
            F.col("month") < start, decay_weight(F.col("month")) * F.col("units")
        )
        return F.sum(weighted_units.otherwise(0)) / (weighted_total or 1)

    backtest_months = range(backtest_start, forecast_start)
    actuals = (
        F.sum(F.when(F.col("month") == m, F.col("units")).otherwise(0))
        for m in backtest_months
    )
    series = demand.groupBy(*SERIES_KEYS).agg(
        F.array(demand_share(backtest_start), demand_share(forecast_start)).alias(
            "shares"
        ),
        F.array(*actuals).alias("actual"),
    )
    forecast_totals = F.lit(
        _forecast_next_year(monthly_totals, backtest_start)
        + _forecast_next_year(monthly_totals, forecast_start)
    )
    step = F.col("step")
    is_backtest = F.col("step") < _MONTHS_PER_YEAR
    return series.select(
        "*", F.posexplode(forecast_totals).alias("step", "total")
    ).select(
        *SERIES_KEYS,
        F.floor((backtest_start + step) / _MONTHS_PER_YEAR)
        .cast("int")
        .alias("order_year"),
        ((backtest_start + step) % _MONTHS_PER_YEAR + 1).alias("order_month"),
        is_backtest.alias("is_backtest"),
        F.get("actual", step).alias("actual_units"),
        (F.col("total") * F.col("shares")[(~is_backtest).cast("int")]).alias(
            "forecast_units"
        ),
    )


def _forecast_next_year(monthly_totals: Mapping[int, int], start: int) -> list[float]:
    """Forecast total demand for each of the twelve months from ``start``, using earlier months."""
    history_months = range(
        max(
            min(monthly_totals, default=start),
            start - _YEARS_OF_TREND * _MONTHS_PER_YEAR,
        ),
        start,
    )
    history = [monthly_totals.get(month, 0) for month in history_months]
    years = [
        history[end - _MONTHS_PER_YEAR : end]
        for end in range(len(history), _MONTHS_PER_YEAR - 1, -_MONTHS_PER_YEAR)
    ]
    if not any(map(any, years)):
        return [fmean(history or [0])] * _MONTHS_PER_YEAR

    annual_totals = [sum(year) for year in years]
    growth = (
        (annual_totals[0] / annual_totals[-1]) ** (1 / (len(annual_totals) - 1))
        if annual_totals[1:] and annual_totals[-1]
        else 1
    )
    annual_forecast = annual_totals[0] * min(max(growth, 1 / _MAX_GROWTH), _MAX_GROWTH)
    return [
        annual_forecast * sum(month_history) / sum(annual_totals)
        for month_history in zip(*years)
    ]
