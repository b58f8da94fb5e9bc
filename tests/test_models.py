"""The city forecast, the peer benchmark and the stored segment model against plain versions on rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from blotter.operators import forecast, peers, scoring
from blotter.operators.features import FEATURES, Scaling

CONFORMED = "crime_id string, date date, city_id int, city string, crime_type string, arrest_made string"


def monthly_reports(spark, counts: dict[str, list[int]], first: int = 2022 * 12 + 10):
    """Conformed rows with the given number of reports per city and month, the first month and the last included."""
    rows = [(f"{city}-{at}-{i}", dt.date((first + at) // 12, (first + at) % 12 + 1, 1 + i % 28), 1, city, "Theft", None)
            for city, months in counts.items() for at, n in enumerate(months) for i in range(n)]
    return spark.createDataFrame(rows, CONFORMED)


def poisson_fit(counts: np.ndarray, first: int, ahead: int) -> np.ndarray:
    """Expected values of the whole model at once: one Newton system over all its parameters."""
    cities, months = counts.shape
    cells = [(c, t) for c in range(cities) for t in range(months + ahead)]
    design = np.zeros((len(cells), 2 * cities + 12))
    for row, (c, t) in enumerate(cells):
        design[row, [2 * c, 2 * cities + (first + t) % 12]] = 1
        design[row, 2 * c + 1] = (t - months / 2) / months
    known = np.array([t < months for _, t in cells])
    x, y = design[known], counts.ravel()
    beta = np.linalg.lstsq(x, np.log(y + 0.5), rcond=None)[0]
    for _ in range(50):
        mu = np.exp(x @ beta)
        beta += np.linalg.lstsq(x * np.sqrt(mu)[:, None], (y - mu) / np.sqrt(mu), rcond=None)[0]
    return np.exp(design @ beta).reshape(cities, months + ahead)


def test_forecast_is_the_most_likely_fit(spark):
    rng = np.random.default_rng(11)
    counts = {city: [2, *(int(n) for n in rng.poisson(level, 17)), 1] for city, level in [("a", 9), ("b", 3), ("c", 25)]}
    counts["late"] = [0] * 15 + [2, 0, 3, 0]
    counts["once"] = [4] + [0] * 16 + [3, 2]
    found = forecast.city_month_forecast(monthly_reports(spark, counts)).orderBy("city", "year_month").toPandas()
    fitted = ["a", "b", "c", "late"]
    history = np.array([counts[city][1:-1] for city in fitted])
    expected = poisson_fit(history, 2022 * 12 + 11, 6)
    assert found["city"].unique().tolist() == fitted
    assert np.allclose(found["expected"].to_numpy().reshape(expected.shape), expected, rtol=1e-7)
    assert found.loc[found["city"] == "b", "incidents"].tolist()[:17] == counts["b"][1:-1]
    assert found.groupby("city")["incidents"].apply(lambda n: n.isna().sum()).tolist() == [6] * 4
    assert found["year_month"].iloc[0] == "2022-12" and found["year_month"].iloc[22] == "2024-10"


@pytest.mark.parametrize("months", [[], [3], [5] * 14, [5] * 4 + [0] + [5] * 11])
def test_no_forecast_from_a_record_that_fixes_none(spark, months):
    """Empty, one month, twelve whole months, and a calendar month without any report."""
    assert forecast.city_month_forecast(monthly_reports(spark, {"a": months, "b": months})).count() == 0


def test_peers_are_the_other_cities_of_a_group(spark):
    mixes = {"a": (8, 2), "b": (7, 3), "c": (1, 9), "d": (2, 8), "e": (5, 5)}
    rows = [(f"{city}{kind}{i}", None, number, city, kind, "Arrest Made" if i % 3 == 0 else None)
            for number, (city, mix) in enumerate(mixes.items()) for kind, n in zip(("Theft", "Fraud"), mix) for i in range(n)]
    rows.append(("x", None, 0, "a", "Arson", "No Arrest"))
    rows.append(("y", None, None, None, "Arson", "No Arrest"))
    residents = {city: 1000 * (number + 1) for number, city in enumerate(mixes)} | {"e": 0}
    directory = spark.createDataFrame([(i, residents[city]) for i, city in enumerate(mixes)], "city_id int, population bigint")
    found = {(row.city, row.crime_type): row for row in
             peers.city_peer_benchmark(spark.createDataFrame(rows, CONFORMED), directory).collect()}
    groups = [{"a", "b"}, {"c", "d"}, {"e"}]
    expected = {(city, kind) for group in groups for city in group
                for kind in (("Theft", "Fraud", "Arson") if "a" in group else ("Theft", "Fraud"))}
    assert set(found) == expected
    for (city, kind), row in found.items():
        others = next(group for group in groups if city in group) - {city}
        own = [r for r in rows if r[3] == city and r[4] == kind]
        theirs = [r for r in rows if r[3] in others and r[4] == kind]

        def rates(reports, people):
            return (1e5 * len(reports) / people if people else None,
                    sum(r[5] == "Arrest Made" for r in reports) / len(reports) if reports else None)

        assert (row.peers, row.incidents) == (len(others), len(own))
        assert (row.per_100k, row.arrest_rate) == pytest.approx(rates(own, residents[city]))
        assert (row.peer_per_100k, row.peer_arrest_rate) == pytest.approx(rates(theirs, sum(residents[c] for c in others)))


def test_reports_go_to_the_nearest_stored_segment(spark, tmp_path):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 9, (60, 5)).astype(float)
    rows = spark.createDataFrame([tuple(map(float, row)) for row in values], FEATURES)
    z = (values - values.mean(axis=0)) / values.std(axis=0)
    labels = rng.integers(0, 3, 60)
    labelled = spark.createDataFrame([(int(n), *map(float, row)) for n, row in zip(labels, z)],
                                     ["cluster", *[f"z_{f}" for f in FEATURES]])
    scoring.store_model(rows, labelled, str(tmp_path / "model"))
    scale, centroids = scoring.load_model(spark, str(tmp_path / "model"))
    assert isinstance(scale, Scaling) and list(centroids) == [0, 1, 2]
    means = np.array([z[labels == n].mean(axis=0) for n in range(3)])
    new = rng.integers(0, 9, (20, 5)).astype(float)
    reports = spark.createDataFrame([(f"r{i:02d}", *map(float, row)) for i, row in enumerate(new)]
                                    + [("r99", None, 1.0, 1.0, 1.0, 1.0)], ["crime_id", *FEATURES])
    found = scoring.place_in_segments(reports, scale, centroids).orderBy("crime_id").collect()
    apart = np.linalg.norm(((new - values.mean(axis=0)) / values.std(axis=0))[:, None] - means[None], axis=2)
    assert [row.cluster for row in found[:-1]] == apart.argmin(axis=1).tolist()
    assert np.allclose([row.distance for row in found[:-1]], apart.min(axis=1))
    assert np.allclose([row.centroid for row in found[:-1]], means[apart.argmin(axis=1)])
    assert found[-1][1:] == (None, None, None)
    assert scoring.place_in_segments(reports, scale, {}).where("cluster IS NULL AND centroid IS NULL").count() == 21
