"""Expected incidents per city and month from a Poisson model of trend and season.

A city has a level and a slope of its own; the effects of the twelve calendar months
are common to all cities.  Given the month effects, every city is fitted by itself,
so the cities stay in Spark tasks: each step sums up their part of the equations for
the month effects, and the driver solves twelve equations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import kernels
from blotter.session import materialize, single_threaded_workers

MONTHS_AHEAD = 6
# A fit takes about ten steps.  Where no maximum exists, the steps never get small.
MAX_STEPS = 25

FORECAST = "city string, year_month string, incidents bigint, expected double"


def _series(monthly: DataFrame, first: int, months: int) -> DataFrame:
    """(city, counts): reports per month from ``first`` on, for cities with reports in two months or more."""
    history = monthly.where(F.col("month").between(first, first + months - 1))
    found = history.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("found"))
    return found.where(F.size("found") >= 2).select("city", F.transform(
        F.sequence(F.lit(first), F.lit(first + months - 1)),
        lambda month: F.coalesce(F.try_element_at("found", month), F.lit(0).cast("long"))).alias("counts"))


def month_effects(series: DataFrame, times: np.ndarray, month: np.ndarray) -> np.ndarray | None:
    """The common month effects of the best fit, or None if no maximum exists."""
    totals = np.zeros(12)
    by_month = series.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    for row in by_month:
        totals[month[row.pos]] += row.n
    if not totals.all():
        return None
    season = np.log(totals / np.bincount(month, minlength=12))
    season -= season.mean()
    for _ in range(MAX_STEPS):
        def equations(batches, season=season):
            for pdf in batches:
                if len(pdf):
                    yield pd.DataFrame(kernels.season_equations(np.vstack(pdf["counts"]).astype(float), times, month, season),
                                       columns=["i", "j", "value"])

        sums = (series.select("counts").mapInPandas(equations, "i int, j int, value double")
                .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
        system = np.zeros((12, 13))
        for row in sums:
            system[row.i, row.j] = row.value
        # A common shift of all effects changes nothing; the added constant keeps their sum.
        matrix = system[:, :12] + np.trace(system[:, :12]) / 144
        step = np.linalg.solve(matrix, system[:, 12])
        season = season + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-9:
            return season
    return None


def city_month_forecast(conformed: DataFrame) -> DataFrame:
    """Expected incidents per city for the months on record and the next six.

    The first and the last month on record may be incomplete and aren't fitted.  No
    rows come back if the record doesn't fix the model: it takes 13 whole months to
    tell season from trend, and reports in every calendar month.
    """
    spark = conformed.sparkSession
    monthly = materialize(
        conformed.dropna(subset=["date", "city"])
        .groupBy("city", (F.year("date") * 12 + F.month("date") - 1).alias("month")).agg(F.count(F.lit(1)).alias("n")),
        "city-months")
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    months = 0 if ends.first is None else ends.last - ends.first - 1
    if months < 13:
        return spark.createDataFrame([], FORECAST)
    single_threaded_workers(spark)
    first = ends.first + 1
    series = materialize(_series(monthly, first, months), "city-series")
    month = (first + np.arange(months + MONTHS_AHEAD)) % 12
    times = np.linspace(-1, 1, months)
    season = month_effects(series, times, month[:months])
    if season is None:
        return spark.createDataFrame([], FORECAST)
    all_times = -1 + (times[1] - times[0]) * np.arange(months + MONTHS_AHEAD)

    def expected(batches):
        for pdf in batches:
            if len(pdf):
                level, slope = kernels.poisson_trends(np.vstack(pdf["counts"]).astype(float), times, season[month[:months]])
                values = np.exp(level[:, None] + slope[:, None] * all_times + season[month])
                yield pd.DataFrame({"city": pdf["city"], "counts": pdf["counts"], "expected": list(values)})

    fitted = series.mapInPandas(expected, "city string, counts array<bigint>, expected array<double>")
    at = F.col("pos") + first
    return (fitted.select("city", "counts", F.posexplode("expected").alias("pos", "expected"))
            .select("city", F.format_string("%04d-%02d", F.floor(at / 12), at % 12 + 1).alias("year_month"),
                    F.get("counts", F.col("pos")).alias("incidents"), "expected"))
