"""Forecast daily gross revenue per city.

Most cities have too few sales to estimate their own weekly seasonality. The forecast is therefore
top-down: the city's recent revenue share times a company-wide forecast with a level per weekday
and a constant growth rate. No training days are excluded and order totals are not capped. Shares,
levels and growth are recency-weighted medians, which are robust to promotions, outages and bulk
orders.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum, coalesce_zero
from tillbook.operators.shaping import filter_valid_dates
from tillbook.schemas import EXACT_MONEY
from tillbook.storage.scratch import stage

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 56

_GROWTH_LAG_WEEKS = 4


def forecast_city_revenue(
    orders: DataFrame,
    cutoff_date: dt.date,
    horizon: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``horizon`` days starting at ``cutoff_date``, training only on earlier orders.

    Daily weights decay exponentially with a half-life of ``half_life_days`` but never reach zero.
    For evaluation, each row also includes ``actual_eur`` and a seasonal naive ``baseline_eur``: the
    revenue on the same weekday in the last week before the forecast.
    """
    day = F.col("day")
    daily_revenue = stage(
        filter_valid_dates(orders)
        .dropna(subset="city")
        .groupBy("city", F.datediff("date", F.lit(cutoff_date)).alias("day"))
        .agg(exact_sum("total_amount").alias("gross"))
    )
    weight = F.ceil(1_000_000 * F.pow(F.lit(2.0), day / half_life_days))
    history = daily_revenue.filter(day < 0).withColumns(
        {"gross": F.col("gross").cast("double"), "weight": F.greatest(weight, F.lit(1))}
    )
    total_forecast = F.lit(_forecast_total_revenue(history, horizon))
    forecasts = _city_shares(history).select(
        "*", F.posexplode(total_forecast).alias("day", "company")
    )

    actuals = daily_revenue.filter(day >= 0).select(
        "city", day, F.col("gross").alias("actual")
    )
    last_week = daily_revenue.filter(day.between(-7, -1)).select(
        "city", (day + 7).alias("weekday"), F.col("gross").alias("baseline")
    )
    return (
        forecasts.withColumn("weekday", day % 7)
        .join(actuals, ["city", "day"], "left")
        .join(last_week, ["city", "weekday"], "left")
        .select(
            "city",
            F.date_add(F.lit(cutoff_date), day).alias("date"),
            coalesce_zero("actual").cast(EXACT_MONEY).alias("actual_eur"),
            coalesce_zero("baseline").cast(EXACT_MONEY).alias("baseline_eur"),
            (F.col("share") * F.col("company")).alias("forecast_eur"),
        )
    )


def _weighted_median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("weight"))


def _city_shares(history: DataFrame) -> DataFrame:
    """Return each city's weighted median weekly revenue share; weeks with no orders count as 0."""
    aggregations = F.sum("gross").alias("gross"), F.max("weight").alias("weight")
    city_weekly = history.groupBy("city", F.floor(F.col("day") / 7).alias("week")).agg(
        *aggregations
    )
    company_weekly = (
        city_weekly.groupBy("week")
        .agg(*aggregations)
        .withColumnRenamed("gross", "company")
    )
    shares = city_weekly.drop("weight").join(company_weekly, "week")
    shares = shares.select(
        "city", F.try_divide("gross", "company").alias("share"), "weight"
    )

    inactive_weight = company_weekly.agg(F.sum("weight")).scalar() - F.col("weight")
    active_weights = shares.groupBy("city").agg(F.sum("weight").alias("weight"))
    median = F.greatest(_weighted_median(F.col("share")), F.lit(0.0)).alias("share")
    return (
        shares.union(active_weights.select("city", F.lit(0.0), inactive_weight))
        .groupBy("city")
        .agg(median)
    )


def _forecast_total_revenue(history: DataFrame, horizon: int) -> list[float]:
    """Forecast total revenue across all cities for each day of the horizon."""
    day, level = F.col("day"), F.col("level")
    totals = (
        history.groupBy(day, F.pmod(day, 7).alias("weekday"), "weight")
        .agg(F.log(F.sum("gross")).alias("level"))
        .dropna()
    )
    weekday_window = Window.partitionBy("weekday").orderBy(day)
    level_delta = level - F.lag(level, _GROWTH_LAG_WEEKS).over(weekday_window)
    day_delta = day - F.lag(day, _GROWTH_LAG_WEEKS).over(weekday_window)
    slopes = totals.withColumn("slope", level_delta / day_delta)
    growth_rate = slopes.agg(_weighted_median(F.col("slope"))).first()[0] or 0.0
    intercepts = dict(
        totals.groupBy("weekday")
        .agg(_weighted_median(level - day * growth_rate))
        .collect()
    )
    return [
        (
            math.exp(intercepts[step % 7] + growth_rate * step)
            if step % 7 in intercepts
            else 0.0
        )
        for step in range(horizon)
    ]
