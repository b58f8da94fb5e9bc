"""K-means, Ward and report laws checked against brute-force versions on rows built here.

The incident rows are made up for the test: a few cities and types, with odd
rows (missing hour, bad date, unknown severity, exact copies) mixed in.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from blotter.operators import features, kmeans, segments, sweep, ward
from blotter.operators.enrich import enrich
from blotter.operators.silhouette import silhouettes
from blotter.schema import INCIDENTS

CITIES = {"Alder": (40.1, -90.2), "Birch": (35.5, -100.4), "Cedar": (45.9, -80.7),
          "Dunmore": (41.0, -91.0), "Elm Flats": (36.2, -99.8)}
TYPES = ["Theft", "Assault", "Fraud", "Burglary"]
SEVERITIES = ["Low", "Medium", "High"]


def made_up_rows(n: int = 240, seed: int = 7) -> list[tuple]:
    rng = np.random.default_rng(seed)
    names = sorted(CITIES)
    rows = []
    for i in range(n):
        city = names[int(rng.integers(len(names)))]
        lat, lon = CITIES[city]
        day = 1 + int(rng.integers(28))
        rows.append((f"CR-{i:010d}", f"2024-03-{day:02d}", f"{int(rng.integers(24)):02d}:{int(rng.integers(60)):02d}",
                     city, f"{i} Main St", lat, lon, TYPES[int(rng.integers(len(TYPES)))], 1,
                     int(rng.integers(3)), "Arrest Made" if rng.random() < 0.6 else "No Arrest",
                     SEVERITIES[int(rng.integers(3))]))
    rows.append(("CR-9000000001", "2024-03-05", "NA", "Alder", "x", 40.1, -90.2, "Theft", 1, 0, "No Arrest", "Low"))
    rows.append(("CR-9000000002", "31/31/2024", "10:00", "Birch", "y", 35.5, -100.4, "Fraud", 1, 0, "No Arrest", "High"))
    rows.append(("CR-9000000003", "2024-03-06", "11:00", "Cedar", "z", 45.9, -80.7, "Fraud", 1, 1, "Arrest Made", "high"))
    rows.extend(rows[:5])
    return rows


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich(spark.createDataFrame(made_up_rows(), INCIDENTS))


def brute_lloyd(z: np.ndarray, start: np.ndarray):
    centers = start.copy()
    labels = None
    for _ in range(300):
        d = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        centers = np.array([z[labels == c].mean(axis=0) if (labels == c).any() else centers[c]
                            for c in range(len(centers))])
    d = ((z - centers[labels]) ** 2).sum()
    return centers, labels, d


def test_severity_seeded_kmeans_matches_brute_force(enriched):
    rows = features.feature_rows(enriched)
    scale = features.scaling(rows)
    got = kmeans.kmeans_severity_seeded(rows, scale).orderBy("cluster").toPandas()
    raw = rows.toPandas()
    z = np.column_stack([(raw[f].astype(float) - scale.mean[i]) / scale.std_pop[i]
                         for i, f in enumerate(features.FEATURES)])
    start = np.array([z[raw["severity_ord"] == level].mean(axis=0) for level in (1, 2, 3)])
    centers, labels, inertia = brute_lloyd(z, start)
    assert got["size"].tolist() == [int((labels == c).sum()) for c in range(3)]
    assert got["inertia"].sum() == pytest.approx(inertia, rel=1e-9)
    means = np.column_stack([got[f"c_{f}"] for f in features.FEATURES])
    assert np.allclose(means, centers, rtol=1e-9, atol=1e-9)


def naive_ward(vectors: dict[str, np.ndarray]):
    groups = {(name,): (1, vec) for name, vec in vectors.items()}
    heights = []
    while len(groups) > 1:
        best = None
        for a, b in itertools.combinations(sorted(groups), 2):
            (na, va), (nb, vb) = groups[a], groups[b]
            h = np.sqrt(2.0 * na * nb / (na + nb)) * np.linalg.norm(va - vb)
            if best is None or h < best[0]:
                best = (h, a, b)
        h, a, b = best
        (na, va), (nb, vb) = groups.pop(a), groups.pop(b)
        groups[tuple(sorted(a + b))] = (na + nb, (na * va + nb * vb) / (na + nb))
        heights.append(h)
    return heights


def test_ward_linkage_matches_naive_merging(spark):
    rng = np.random.default_rng(3)
    vectors = {f"city-{i:02d}": rng.random(4) for i in range(14)}
    rows = [(name, [float(v) for v in vec]) for name, vec in vectors.items()]
    frame = spark.createDataFrame(rows, "id string, vector array<double>")
    got = ward.ward_linkage(frame).orderBy("step").toPandas()
    assert got["step"].tolist() == list(range(1, len(vectors)))
    assert np.allclose(got["height"].to_numpy(), naive_ward(vectors), rtol=1e-9)
    assert got["size"].iloc[-1] == len(vectors)


def test_ward_cut_gives_requested_groups(spark):
    rng = np.random.default_rng(5)
    vectors = {f"c{i}": rng.random(3) for i in range(9)}
    rows = [(name, [float(v) for v in vec]) for name, vec in vectors.items()]
    frame = spark.createDataFrame(rows, "id string, vector array<double>")
    cut = ward.cut_into(ward.ward_linkage(frame), frame, 3).toPandas()
    assert sorted(cut["city"]) == sorted(vectors)
    assert cut["cluster"].nunique() == 3
    sizes = cut.groupby("cluster").size()
    assert (sizes.to_numpy() == cut.groupby("cluster")["group_size"].first().to_numpy()).all()


def feature_matrix(rows):
    raw = rows.toPandas()[features.FEATURES].to_numpy(dtype=float)
    return (raw - raw.mean(axis=0)) / raw.std(axis=0)


def exact_silhouette(z, labels):
    """Mean silhouette over all rows; a row alone in its cluster counts 0."""
    distance = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2))
    values = []
    for i, own in enumerate(labels):
        size = (labels == own).sum()
        inside = distance[i, labels == own].sum() / max(size - 1, 1)
        outside = min(distance[i, labels == other].mean() for other in set(labels) - {own})
        values.append(0.0 if size == 1 else (outside - inside) / max(inside, outside, 1e-300))
    return np.mean(values)


def test_sweep_figures_belong_to_its_labels(enriched):
    rows = features.feature_rows(enriched)
    scale = features.scaling(rows)
    result = sweep.run_sweep(rows, scale, k_values=(2, 3, 4), restarts=3)
    z = feature_matrix(rows)
    table = {row.k: row for row in sweep.sweep_table(result).collect()}
    for k, run in result.best.items():
        distance = ((z[:, None, :] - run.centers[None, :, :]) ** 2).sum(axis=2)
        labels = distance.argmin(axis=1)
        assert np.allclose([z[labels == c].mean(axis=0) for c in range(k)], run.centers)
        assert table[k].inertia == pytest.approx(distance.min(axis=1).sum(), rel=1e-9)
        assert table[k].silhouette == pytest.approx(exact_silhouette(z, labels), rel=1e-6)
    assert [k for k, row in table.items() if row.chosen] == [max(table, key=lambda k: (table[k].silhouette, -k))]


def test_segments_describe_the_labelled_rows(enriched):
    rows = features.feature_rows(enriched)
    scale = features.scaling(rows)
    result = sweep.run_sweep(rows, scale, k_values=(3,), restarts=2)
    labelled = segments.labelled_incidents(enriched, scale, sweep.canonical_centroids(result.best[3]))
    assigned = segments.incident_cluster_assignments(labelled).toPandas()
    assert len(assigned) == rows.count()
    sizes = assigned.groupby("cluster").size()
    assert sizes.sort_index().tolist() == sorted(sizes, reverse=True)
    pdf = labelled.toPandas()
    for row in segments.cluster_profiles(labelled).collect():
        own = pdf[pdf["cluster"] == row.cluster]
        assert row["size"] == len(own) and row.avg_hour == pytest.approx(own["hour"].mean())
        assert row.arrest_rate == pytest.approx(own["arrest_flag"].mean())
        assert row.top_city == own["city"].value_counts().sort_index().idxmax()
    for row in segments.cluster_fingerprints(labelled, scale).collect():
        own = pdf[pdf["cluster"] == row.cluster]
        expected = (own[row.feature].mean() - pdf[row.feature].mean()) / pdf[row.feature].astype(float).std()
        assert row.fingerprint == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_principal_components_match_an_eigendecomposition(enriched, spark):
    rows = features.feature_rows(enriched)
    scale, covariance = features.fit_scaling_and_covariance(rows)
    model = features.pca(covariance)
    z = feature_matrix(rows)
    _, singular, directions = np.linalg.svd(z, full_matrices=False)
    ratios = [row.variance_ratio for row in features.pca_variance(model, spark).orderBy("component").collect()]
    assert np.allclose(ratios, (singular ** 2 / (singular ** 2).sum())[:2])
    loadings = np.array([row.loading for row in features.pca_loadings(model, spark).collect()]).reshape(2, -1)
    assert np.allclose(np.abs(loadings), np.abs(directions[:2]), atol=1e-8)
    scores = features.pca_scores(rows, scale, model).toPandas()[["pc1", "pc2"]].to_numpy()
    assert np.allclose(np.sort(scores, axis=0), np.sort(z @ loadings.T, axis=0), atol=1e-8)


@pytest.mark.parametrize("block_points", [7, 1024])
def test_silhouette_of_several_labelings_in_blocks(spark, block_points):
    rng = np.random.default_rng(5)
    z = rng.normal(size=(90, 5))
    z[:30] += 2
    labelings = [np.repeat(["a", "b", "c"], 30), rng.integers(0, 4, 90).astype(str), np.array(["same"] * 90)]
    rows = [(i, 1.0, *map(float, z[i]), *(str(labels[i]) for labels in labelings)) for i in range(90)]
    points = spark.createDataFrame(rows, ["pid", "w", *features.Z_COLUMNS, "one", "two", "three"])
    found = silhouettes(points, ["one", "two", "three"], block_points)
    assert found[:2] == pytest.approx([exact_silhouette(z, labels) for labels in labelings[:2]])
    assert found[2] is None
    assert silhouettes(points.limit(0), ["one"]) == [None]


def test_segments_are_described_from_stored_sums(spark, tmp_path):
    """Profiles, fingerprints and centroids read one small table, not the incidents once each."""
    rows = [(f"r{i}", "2025-01-02", f"{i % 3 + 8}:00", "Iver" if i % 3 else None, "x", 1.0 * (i % 2), 2.0, "Theft", 1,
             None if i % 2 else 2, "Arrest Made" if i % 4 == 0 else None, "Low") for i in range(60)]
    spark.createDataFrame(rows, INCIDENTS).write.parquet(str(tmp_path / "incidents"))
    enriched = enrich(spark.read.parquet(str(tmp_path / "incidents")))
    scale, covariance = features.fit_scaling_and_covariance(features.feature_rows(enriched))
    labelled = segments.labelled_incidents(enriched, scale, [(0.0, 0.0, 0.0, -1.0, 0.0), (0.0, 0.0, 0.0, 1.0, 0.0)])
    found = [segments.cluster_profiles(labelled), segments.cluster_fingerprints(labelled, scale),
             segments.pca_centroids(labelled, features.pca(covariance))]
    assert all("segment-sums" in file for frame in found for file in frame.inputFiles())
    profile = {row.cluster: row for row in found[0].collect()}
    assert [(profile[c].size, profile[c].avg_hour, profile[c].avg_arrests, profile[c].arrest_rate, profile[c].top_city)
            for c in (0, 1)] == [(30, 9.0, 2.0, 0.5, "Iver"), (30, 9.0, None, 0.0, "Iver")]
