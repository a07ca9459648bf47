"""The weather to expect in each city in the coming week, from past responses.

A city's expected reading is the level of the last weeks over all cities, plus how
much the city usually differs from the others. That difference is trusted the more,
the more readings the city has and the less they scatter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key
from demandscore.functions.timefns import timestamp_literal
from demandscore.operators.shares import exact_sum
from demandscore.plans.weather import add_marks, distinct_responses
from demandscore.sources.catalog import store

_WEEK_US = 7 * 86_400_000_000
# What each measure can be; readings beyond count as the limit.
MEASURES = {"temperature": (-100.0, 100.0), "marks": (0.0, 100.0)}


def _bounded(value: Column, measure: str) -> Column:
    low, high = MEASURES[measure]
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def _week_levels(known: DataFrame) -> tuple[DataFrame, Column]:
    """The mean of each measure by week, and its level now, for which a week counts half as much as the next one."""
    sums = [exact_sum(m).alias(m) for m in MEASURES]
    weeks = known.groupBy("week").agg(F.count("*").alias("n"), *sums)
    weight = F.pow(F.lit(0.5), F.least("week", F.lit(50)))
    levels = [(exact_sum(F.col(m) * weight) / exact_sum(F.col("n") * weight)).alias(m) for m in MEASURES]
    means = weeks.select("week", *[(F.col(m) / F.col("n")).alias(f"{m}_mean") for m in MEASURES])
    return means, weeks.agg(F.struct(*levels)).scalar()


def _trust(measure: str) -> Column:
    """Variance between cities and within them, from each city's count, sum and sum of squares."""
    n, total, squares = F.col("n"), F.col(measure), F.col(f"{measure}_squares")
    within = exact_sum(squares - total * total / n) / F.greatest(F.sum(n - 1), F.lit(1))
    spread = exact_sum(total * total / n) - F.pow(exact_sum(total), 2) / F.sum(n) - (F.count("*") - 1) * within
    between = F.try_divide(spread, F.sum(n) - F.sum(n * n) / F.sum(n))
    return F.struct(within.alias("within"), F.greatest(F.coalesce(between, F.lit(0.0)), F.lit(0.0)).alias("between")).alias(measure)


def weather_forecast(weather_responses: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """(city, temperature, marks): the means to expect in the seven days from ``as_of``, per city key observed before.

    Only responses requested and received before ``as_of`` count, copies once. By
    default it is seven days before the latest observation, so that the forecast
    can be held against what came.
    """
    marked = add_marks(distinct_responses(weather_responses)).where("reason IS NULL")
    readings = {"temperature": F.col("temperature"), "marks": (F.col("temp_marks") + F.col("rain_marks")).cast("double")}
    seen = marked.select(city_key("city").alias("city"), "requested_at", "received_at", *[_bounded(c, m).alias(m) for m, c in readings.items()])
    seen = store(seen)
    if as_of is None:
        start = F.timestamp_micros(seen.agg(F.max(F.unix_micros("requested_at")) - _WEEK_US).scalar())
    else:
        start = timestamp_literal(as_of)
    known = seen.where((F.col("requested_at") < start) & (F.col("received_at") < start))
    known = known.withColumn("week", F.floor((F.unix_micros(start) - F.unix_micros("requested_at")) / _WEEK_US))

    means, level = _week_levels(known)
    apart = known.join(means, "week").select("city", *[(F.col(m) - F.col(f"{m}_mean")).alias(m) for m in MEASURES])
    sums = [f(m) for m in MEASURES for f in (lambda m: exact_sum(m).alias(m), lambda m: exact_sum(F.col(m) * F.col(m)).alias(f"{m}_squares"))]
    cities = store(apart.groupBy("city").agg(F.count("*").alias("n"), *sums))

    trust = cities.agg(F.struct(*map(_trust, MEASURES))).scalar()

    def expected(m: str) -> Column:
        between, within = trust[m]["between"], trust[m]["within"]
        own = F.try_divide(F.col(m) * between, F.col("n") * between + within)
        return _bounded(level[m] + F.coalesce(own, F.lit(0.0)), m).alias(m)

    return cities.select("city", *map(expected, MEASURES))
