"""Batched K-means sweep: every (k, restart) run advances together, one pass per step.

Instead of one Spark ML fit per (k, restart) - 90 fits of the reference's
k = 2..10 x 10 restarts, each a chain of jobs - all runs share each pass
over the weighted distinct points:

* seeding: k-means++ for all runs at once.  Each pass draws one more center
  per run with probability proportional to w * D^2, as the minimum of
  exponential keys -log(u) / (w * D^2); u comes from a hash of (point id,
  run, step, seed), so draws do not depend on partitioning.  Every task
  proposes its best point per run and a grouped ``min`` picks the winner.
* Lloyd: each pass broadcasts the centers of the runs still moving (at most
  runs x k x 5 numbers), every task computes labels and per-cluster partial
  sums in numpy, and a grouped sum per (run, cluster) gives the updates.  A
  run stops when a pass leaves every label unchanged (or after 300 passes).

Per k the run with the least inertia is kept; its labels are scored with
the exact silhouette, and the chosen k is the first with the highest
silhouette.  The driver only holds centers and per-run scalars.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import kernels
from blotter.operators.features import Z_COLUMNS, Scaling, weighted_points
from blotter.operators.kmeans import MAX_ITERATIONS, nearest
from blotter.operators.silhouette import silhouettes
from blotter.session import checkpoint_dir, single_threaded_workers

K_VALUES = tuple(range(2, 11))
RESTARTS = 10
SEED = 42
# Relative tolerance on the squared center shift, scaled by the mean feature variance.
TOLERANCE = 1e-4
POINTS_PER_TASK = 2_000


@dataclass
class Run:
    run: int
    k: int
    restart: int
    centers: np.ndarray = field(default_factory=lambda: np.zeros((0, len(Z_COLUMNS))))
    previous: np.ndarray | None = None
    iterations: int = 0
    inertia: float = float("inf")
    converged: bool = False
    done: bool = False
    sizes: np.ndarray | None = None


@dataclass
class SweepResult:
    runs: list[Run]
    best: dict[int, Run]
    silhouette: dict[int, float | None]
    chosen_k: int | None
    points: DataFrame


def prepared_points(rows: DataFrame, scale: Scaling) -> DataFrame:
    """Weighted distinct z-points, spread over the cluster and checkpointed for reuse."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    pts = weighted_points(rows, scale).select("pid", "w", *Z_COLUMNS).checkpoint()
    n = pts.count()
    parallel = max(spark.sparkContext.defaultParallelism, 1)
    parts = int(max(1, min(parallel, -(-n // POINTS_PER_TASK))))
    return pts.repartition(parts).checkpoint()


def _salt(seed: int, run: int, step: int) -> int:
    return (seed * 1_000_003 + run * 10_007 + step) & 0x7FFFFFFFFFFFFFFF


def _seed_centers(spark, points: DataFrame, runs: list[Run], seed: int) -> None:
    single_threaded_workers(spark)
    kmax = max(r.k for r in runs)
    for step in range(kmax):
        active = [r for r in runs if r.centers.shape[0] < r.k]
        if not active:
            break
        payload = spark.sparkContext.broadcast(
            [(r.run, r.centers, _salt(seed, r.run, step)) for r in active])

        def propose(batches, payload=payload):
            for pdf in batches:
                if pdf.empty:
                    continue
                rows = kernels.seeding_candidates(
                    pdf["pid"].to_numpy(), pdf[Z_COLUMNS].to_numpy(dtype=float),
                    pdf["w"].to_numpy(dtype=float), payload.value)
                yield pd.DataFrame(rows, columns=["run", "key", "pid", *Z_COLUMNS])

        schema = "run int, key double, pid long, " + ", ".join(f"{z} double" for z in Z_COLUMNS)
        proposals = points.mapInPandas(propose, schema).toPandas()
        chosen = {}
        if not proposals.empty:
            firsts = proposals.sort_values(["run", "key", "pid"]).groupby("run", sort=False).head(1)
            chosen = {int(r.run): firsts.loc[i, Z_COLUMNS].to_numpy(dtype=float)
                      for i, r in firsts.iterrows()}
        for r in active:
            if r.run in chosen:
                r.centers = np.vstack([r.centers, chosen[r.run][None, :]])
            elif r.centers.shape[0] > 0:
                r.centers = np.vstack([r.centers, r.centers[-1:]])
        payload.unpersist()


def _lloyd(spark, points: DataFrame, runs: list[Run], max_iterations: int,
           tolerance: float = 0.0, strict: bool = True) -> None:
    """Lloyd passes for all unfinished runs.

    Each task makes partial sums per (run, cluster), and a grouped aggregate adds
    them up, so the driver gets runs x k rows however many tasks there are.
    A run finishes when a pass leaves every center where it was (the
    labels repeat: partial sums are rounded to ten decimals and add up exactly in
    any order, so equal label sets give equal means) or, unless ``strict``,
    when its centers move by at most ``tolerance`` (squared).
    """
    single_threaded_workers(spark)
    while True:
        active = [r for r in runs if not r.done]
        if not active:
            break
        payload = spark.sparkContext.broadcast([(r.run, r.centers) for r in active])

        def partials(batches, payload=payload):
            for pdf in batches:
                if pdf.empty:
                    continue
                rows = kernels.lloyd_partials(pdf[Z_COLUMNS].to_numpy(dtype=float),
                                              pdf["w"].to_numpy(dtype=float), payload.value)
                yield pd.DataFrame(rows, columns=["run", "cluster", "w", *Z_COLUMNS, "sse"])

        schema = ("run int, cluster int, w double, " + ", ".join(f"{z} double" for z in Z_COLUMNS)
                  + ", sse double")
        exact = [F.sum(F.col(name).cast("decimal(28,10)")).cast("double").alias(name) for name in ("w", *Z_COLUMNS, "sse")]
        sums = (points.mapInPandas(partials, schema).groupBy("run", "cluster").agg(*exact).toPandas()
                .set_index(["run", "cluster"]).sort_index())
        payload.unpersist()
        runs_present = set(sums.index.get_level_values(0).tolist())
        for run in active:
            k = run.k
            size = np.zeros(k)
            total = np.zeros((k, len(Z_COLUMNS)))
            sse = 0.0
            if run.run in runs_present:
                part = sums.loc[run.run]
                idx = part.index.to_numpy(dtype=int)
                size[idx] = part["w"].to_numpy(dtype=float)
                total[idx] = part[Z_COLUMNS].to_numpy(dtype=float)
                sse = float(part["sse"].sum())
            run.iterations += 1
            run.inertia = sse
            run.sizes = size
            new = np.where(size[:, None] > 0, total / np.maximum(size, 1e-300)[:, None], run.centers)
            shift = float(((new - run.centers) ** 2).sum())
            if shift == 0.0:
                run.converged = True
                run.done = True
                continue
            run.previous, run.centers = run.centers, new
            if (not strict and shift <= tolerance) or run.iterations >= max_iterations:
                run.done = True


def run_sweep(rows: DataFrame, scale: Scaling, k_values=K_VALUES, restarts: int = RESTARTS,
              seed: int = SEED, max_iterations: int = MAX_ITERATIONS, tolerance: float = TOLERANCE,
              with_silhouette: bool = True) -> SweepResult:
    """Seed and iterate every (k, restart) run together; keep the best run per k.

    Runs stop on a relative center shift of ``tolerance`` (as common k-means
    implementations do).  The best run of every k is then iterated until its
    labels no longer change, so that every point is nearest its own cluster's
    mean, and inertia and silhouette describe the same labels.  Without points there
    are no runs.
    """
    spark = rows.sparkSession
    points = prepared_points(rows, scale)
    if points.isEmpty():
        return SweepResult(runs=[], best={}, silhouette={}, chosen_k=None, points=points)
    runs = [Run(run=i, k=k, restart=r) for i, (k, r) in
            enumerate((k, r) for k in k_values for r in range(restarts))]
    _seed_centers(spark, points, runs, seed)
    variance = sum(1.0 for sd in scale.std_pop if sd) / len(Z_COLUMNS)
    _lloyd(spark, points, runs, max_iterations, tolerance=tolerance * variance, strict=False)
    best: dict[int, Run] = {}
    for r in runs:
        if r.k not in best or r.inertia < best[r.k].inertia:
            best[r.k] = r
    for r in best.values():
        r.done = r.converged
    _lloyd(spark, points, list(best.values()), max_iterations + max((r.iterations for r in best.values()), default=0))
    sil: dict[int, float | None] = {k: None for k in best}
    chosen = None
    if with_silhouette and best:
        ks = sorted(best)
        labelled = points.select("pid", "w", *Z_COLUMNS, *[
            nearest([tuple(c) for c in best[k].centers]).alias(f"lab_{k}") for k in ks])
        values = silhouettes(labelled, [f"lab_{k}" for k in ks])
        sil = dict(zip(ks, values))
        scored = [(v, -k) for k, v in sil.items() if v is not None]
        if scored:
            chosen = -max(scored)[1]
    return SweepResult(runs=runs, best=best, silhouette=sil, chosen_k=chosen, points=points)


def sweep_table(result: SweepResult) -> DataFrame:
    """Per k: best inertia over restarts, its restart, exact silhouette, and the chosen k."""
    spark = result.points.sparkSession
    rows = [(k, float(r.inertia), result.silhouette.get(k), r.restart, r.iterations, k == result.chosen_k)
            for k, r in sorted(result.best.items())]
    return spark.createDataFrame(
        rows, "k int, inertia double, silhouette double, best_restart int, iterations int, chosen boolean")


def runs_table(result: SweepResult) -> DataFrame:
    """Every (k, restart) run of the batched sweep with its passes and inertia."""
    spark = result.points.sparkSession
    rows = [(r.k, r.restart, r.iterations, float(r.inertia), bool(r.converged)) for r in result.runs]
    return spark.createDataFrame(rows, "k int, restart int, iterations int, inertia double, converged boolean")


def canonical_centroids(run: Run) -> list[tuple[float, ...]]:
    """Centers renumbered by cluster size descending, equal sizes by centroid in lexicographic order."""
    order = sorted(range(run.k), key=lambda c: (-(run.sizes[c] if run.sizes is not None else 0),
                                                 tuple(run.centers[c])))
    return [tuple(float(v) for v in run.centers[c]) for c in order if run.sizes is None or run.sizes[c] > 0]


def chosen_centroids(result: SweepResult) -> list[tuple[float, ...]]:
    """Centroids at the chosen k; of the smallest k if no silhouette exists, none without points."""
    if not result.best:
        return []
    return canonical_centroids(result.best[result.chosen_k or min(result.best)])
