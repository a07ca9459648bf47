"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and the odd tables."""

import pytest
from helpers import assert_matches_sql, data_dir, duck

from demandscore import jobs
from demandscore.plans import quality, shortlist, signals, upserts, weather

CASES = [
    (jobs.revenue_score, signals.REVENUE_SCORE_SQL),
    (jobs.transport_score, signals.TRANSPORT_SCORE_SQL),
    (jobs.poi_score, signals.POI_SCORE_SQL),
    (jobs.safety_score, signals.SAFETY_SCORE_SQL),
    (jobs.transport_ingest, signals.TRANSPORT_VOLUME_SQL),
    (jobs.poi_ingest, signals.POI_ROWS_SQL),
    (jobs.signal_totals, signals.SIGNAL_TOTALS_SQL),
    (jobs.tourism_ingest, shortlist.TOURISM_INGEST_SQL),
    (jobs.tourism_top_k, shortlist.TOURISM_TOP_K_SQL),
    (jobs.weather_observations, weather.WEATHER_OBSERVATIONS_SQL),
    (jobs.weather_marks, weather.WEATHER_MARKS_SQL),
    (jobs.weather_rejects, weather.WEATHER_REJECTS_SQL),
    (jobs.weather_band_counts, weather.WEATHER_BAND_COUNTS_SQL),
    (jobs.weather_latest_per_city, weather.WEATHER_LATEST_PER_CITY_SQL),
    (jobs.weather_current_merge, weather.WEATHER_CURRENT_MERGE_SQL),
    (jobs.response_status_counts, weather.RESPONSE_STATUS_COUNTS_SQL),
    (jobs.late_response_report, weather.LATE_RESPONSE_REPORT_SQL),
    (jobs.key_variant_report, quality.KEY_VARIANT_REPORT_SQL),
    (jobs.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (jobs.signal_validation, quality.SIGNAL_VALIDATION_SQL),
    (jobs.approx_hot_cities, quality.APPROX_HOT_CITIES_SQL),
    (jobs.signal_csv_roundtrip, quality.SIGNAL_CSV_ROUNDTRIP_SQL),
    (jobs.tourism_upsert, upserts.TOURISM_UPSERT_SQL),
    (jobs.third_parties_upsert, upserts.THIRD_PARTIES_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql)
