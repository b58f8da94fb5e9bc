"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with declared schemas, runs one operator
plan and returns the result DataFrame without collecting it.  Jobs that also
write tables say so in their docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import (approx, conform, counts, crosstab, features, forecast, kmeans, kpis, lookups, outcomes,
                               patterns, peers, quality, release, scoring, segments, silhouette, sweep, upsert, ward)
from blotter.operators.enrich import enrich
from blotter.plans import ingest, report
from blotter.session import materialize, output_dir
from blotter.sources.sinks import write_table
from blotter.sources.tables import read_feed, read_incidents, read_table, table_path
from blotter.streaming import feed


def enriched_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw incidents parsed and enriched (one row per raw row)."""
    return enrich(read_incidents(spark, tables_dir))


def crime_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.crime_type_counts(enriched_incidents(spark, tables_dir))


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.city_counts(enriched_incidents(spark, tables_dir))


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.severity_counts(enriched_incidents(spark, tables_dir))


def dow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.dow_counts(enriched_incidents(spark, tables_dir))


def hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.hour_counts(enriched_incidents(spark, tables_dir))


def time_block_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.time_block_share(enriched_incidents(spark, tables_dir))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.yearly_totals(enriched_incidents(spark, tables_dir))


def arrest_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.arrest_split(enriched_incidents(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.monthly_trend(enriched_incidents(spark, tables_dir))


def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.monthly_stats(enriched_incidents(spark, tables_dir))


def geo_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.geo_city_summary(enriched_incidents(spark, tables_dir))


def arrest_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.arrest_rate_by_type(enriched_incidents(spark, tables_dir))


def arrest_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.arrest_rate_by_city(enriched_incidents(spark, tables_dir))


def mode_type_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.mode_type_by_city(enriched_incidents(spark, tables_dir))


def city_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.city_month_trend(enriched_incidents(spark, tables_dir))


def arrest_rate_by_city_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.arrest_rate_by_city_type(enriched_incidents(spark, tables_dir))


def location_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.location_hotspots(enriched_incidents(spark, tables_dir))


def heatmap_dow_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.heatmap_dow_hour(enriched_incidents(spark, tables_dir))


def year_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.year_month_matrix(enriched_incidents(spark, tables_dir))


def type_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.type_share_by_year(enriched_incidents(spark, tables_dir))


def severity_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.severity_share_by_type(enriched_incidents(spark, tables_dir))


def city_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.city_type_profile(enriched_incidents(spark, tables_dir))


def latest_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.latest_incident(enriched_incidents(spark, tables_dir))


def live_feed_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.live_feed_kpis(enriched_incidents(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.headline_kpis(enriched_incidents(spark, tables_dir))


def peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.peak_periods(enriched_incidents(spark, tables_dir))


def rate_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.rate_extremes(enriched_incidents(spark, tables_dir))


def top3_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top3_types(enriched_incidents(spark, tables_dir))


def incidents_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.incidents_per_capita(enriched_incidents(spark, tables_dir),
                                        read_table(spark, tables_dir, "city_directory"))


def offense_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.offense_category_counts(enriched_incidents(spark, tables_dir),
                                           read_table(spark, tables_dir, "offense_codes"))


def severity_default_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.severity_default_mismatch(enriched_incidents(spark, tables_dir),
                                             read_table(spark, tables_dir, "offense_codes"))


def duplicate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_incidents(read_incidents(spark, tables_dir))


def incident_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incident_column_profile(read_incidents(spark, tables_dir))


def unknown_city_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_city_check(read_incidents(spark, tables_dir),
                                      read_table(spark, tables_dir, "city_directory"))


def quarantine_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_incidents(read_incidents(spark, tables_dir))


def feed_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.feed_delay_quantiles(read_feed(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_locations(read_incidents(spark, tables_dir))


def ingest_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes accepted and rejected rows, partitioned by outcome and year; returns the accepted ones."""
    return ingest.ingest(read_incidents(spark, tables_dir),
                         output_dir(spark, "ingest", feed.run_key(tables_dir))).accepted


def upsert_incident_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts the stored incident table from the base rows, merges the feed into it, returns it."""
    table = output_dir(spark, "incident_table", feed.run_key(tables_dir))
    upsert.write_versions(upsert.base_versions(read_incidents(spark, tables_dir)), table, upsert.BASE_BATCH)
    upsert.write_versions(upsert.feed_versions(read_feed(spark, tables_dir)), table, 0)
    return upsert.upsert_view(upsert.read_versions(spark, table))


def conform_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one clean row per report, and the values to review; returns the clean rows."""
    return conform.conform_incidents(
        read_incidents(spark, tables_dir), read_table(spark, tables_dir, "city_directory"),
        read_table(spark, tables_dir, "offense_codes"), output_dir(spark, "conformed", feed.run_key(tables_dir)))


def public_incident_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the incidents that may be published as CSV; returns them read back."""
    return write_table(release.public_incidents(conform_incidents(spark, tables_dir)),
                       output_dir(spark, "public_release", feed.run_key(tables_dir)), fmt="csv")


def city_peer_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.city_peer_benchmark(conform_incidents(spark, tables_dir), read_table(spark, tables_dir, "city_directory"))


def city_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.city_month_forecast(conform_incidents(spark, tables_dir))


def time_to_arrest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.time_to_arrest(read_feed(spark, tables_dir), read_incidents(spark, tables_dir))


def _feed_source(tables_dir: str) -> str:
    return table_path(tables_dir, "incident_feed")


def stream_feed_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.dedupe_feed_stream(spark, _feed_source(tables_dir))


def stream_incident_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.upsert_feed_stream(spark, read_incidents(spark, tables_dir), _feed_source(tables_dir))


def stream_daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.daily_type_counts_stream(spark, _feed_source(tables_dir))


def stream_hourly_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.hourly_city_counts_stream(spark, _feed_source(tables_dir))


def stream_latest_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.latest_by_city_stream(spark, _feed_source(tables_dir))


def stream_live_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.live_kpis_stream(spark, _feed_source(tables_dir))


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_rows(enriched_incidents(spark, tables_dir))


def standardized_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.moments_table(feature_rows(spark, tables_dir))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    return features.standardized_features(rows, features.scaling(rows))


def feature_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_covariance(feature_rows(spark, tables_dir))


def _pca_model(rows: DataFrame) -> features.Pca:
    return features.pca(features.covariance_matrix(rows))


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.pca_variance(_pca_model(feature_rows(spark, tables_dir)), spark)


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.pca_loadings(_pca_model(feature_rows(spark, tables_dir)), spark)


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    scale, cov = features.fit_scaling_and_covariance(rows)
    return features.pca_scores(rows, scale, features.pca(cov))


def lloyd_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    return kmeans.lloyd_step(rows, features.scaling(rows))


def kmeans_severity_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    return kmeans.kmeans_severity_seeded(rows, features.scaling(rows))


def label_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = features.feature_rows(enriched_incidents(spark, tables_dir), extra=["city"])
    return silhouette.label_silhouette(rows, features.scaling(rows), "city")


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    return sweep.sweep_table(sweep.run_sweep(rows, features.scaling(rows)))


def batched_kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    return sweep.runs_table(sweep.run_sweep(rows, features.scaling(rows), with_silhouette=False))


def _segmented(spark: SparkSession, tables_dir: str):
    """Enriched incidents labelled with the K-means segment at the chosen k."""
    enriched = enriched_incidents(spark, tables_dir)
    rows = features.feature_rows(enriched)
    scale = features.scaling(rows)
    result = sweep.run_sweep(rows, scale)
    centroids = sweep.chosen_centroids(result)
    return segments.labelled_incidents(enriched, scale, centroids), scale, rows, result


def incident_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels every feature row and writes the assignments as a table; returns it read back."""
    labelled, _, _, _ = _segmented(spark, tables_dir)
    path = output_dir(spark, "segmentation", feed.run_key(tables_dir), "incident_cluster_assignments")
    return write_table(segments.incident_cluster_assignments(labelled), path)


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, _, _, _ = _segmented(spark, tables_dir)
    return segments.cluster_profiles(labelled)


def cluster_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, scale, _, _ = _segmented(spark, tables_dir)
    return segments.cluster_fingerprints(labelled, scale)


def pca_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, _, rows, _ = _segmented(spark, tables_dir)
    return segments.pca_centroids(labelled, _pca_model(rows))


def score_feed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the segments and stores them as a model; returns the feed's reports placed by the stored model."""
    labelled, _, rows, _ = _segmented(spark, tables_dir)
    path = output_dir(spark, "segment_model", feed.run_key(tables_dir))
    scoring.store_model(rows, labelled, path)
    return scoring.place_in_segments(scoring.feed_features(read_feed(spark, tables_dir)), *scoring.load_model(spark, path))


def _city_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = crosstab.city_type_shares(enriched_incidents(spark, tables_dir))
    return ward.entity_vectors(shares, "city", "crime_type", "share")


def city_ward_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ward.ward_linkage(_city_vectors(spark, tables_dir))


def city_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = materialize(_city_vectors(spark, tables_dir), "city-vectors")
    return ward.cut_into(ward.ward_linkage(vectors), vectors, 3)


def city_clusters_by_height(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = materialize(_city_vectors(spark, tables_dir), "city-vectors")
    return ward.cut_at_fraction(ward.ward_linkage(vectors), vectors, 0.6)


def _report_dir(spark: SparkSession, tables_dir: str) -> str:
    return report.new_run_dir(output_dir(spark, "report", feed.run_key(tables_dir)))


def overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the overview tables into a fresh run folder; returns the headline row."""
    return report.overview_report(enriched_incidents(spark, tables_dir), _report_dir(spark, tables_dir))


def time_pattern_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the weekday, hour, block and heatmap tables; returns the headline row."""
    return report.time_pattern_report(enriched_incidents(spark, tables_dir), _report_dir(spark, tables_dir))


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the monthly, matrix, yearly and type-share tables; returns one row per year."""
    return report.trend_report(enriched_incidents(spark, tables_dir), _report_dir(spark, tables_dir))


def comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the arrest and severity comparison tables; returns the headline row."""
    return report.comparison_report(enriched_incidents(spark, tables_dir), _report_dir(spark, tables_dir))


def segmentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the segmentation tables; returns the segmentation headline row."""
    return report.segmentation_report(enriched_incidents(spark, tables_dir), _report_dir(spark, tables_dir))


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole report into a fresh run folder; returns its catalog."""
    return report.incident_report(read_incidents(spark, tables_dir), _report_dir(spark, tables_dir))


def feed_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the feed, writes the summary tables anew; returns the city-month figures that changed."""
    return report.feed_refresh_report(enriched_incidents(spark, tables_dir), upsert_incident_feed(spark, tables_dir),
                                      _report_dir(spark, tables_dir))


def city_type_mix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.city_type_mix_drift(enriched_incidents(spark, tables_dir))


def year_to_date_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.year_to_date_comparison(enriched_incidents(spark, tables_dir))


def repeat_incident_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.repeat_incident_series(enriched_incidents(spark, tables_dir))


def arrest_factor_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.arrest_factor_association(enriched_incidents(spark, tables_dir))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.incident_history(approx.dedupe_feed(read_feed(spark, tables_dir)))
