"""Jobs against the reference SQL that states their result, on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from tessera.plans import evaluation_jobs, evaluation_sql, preparation_jobs, preparation_sql, scoring, scoring_sql

TABLES = ["heart_records", "intake_records", "model_predictions", "search_grid", "feature_roles"]

CASES = [
    (evaluation_jobs.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation_jobs.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation_jobs.precision, evaluation_sql.PRECISION_SQL),
    (evaluation_jobs.f1, evaluation_sql.F1_SQL),
    (evaluation_jobs.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation_jobs.calibration_by_decile, evaluation_sql.CALIBRATION_BY_DECILE_SQL),
    (evaluation_jobs.score_histogram, evaluation_sql.SCORE_HISTOGRAM_SQL),
    (evaluation_jobs.select_best, evaluation_sql.SELECT_BEST_SQL),
    (evaluation_jobs.model_leaderboard, evaluation_sql.MODEL_LEADERBOARD_SQL),
    (evaluation_jobs.metrics_by_site, evaluation_sql.METRICS_BY_SITE_SQL),
    (preparation_jobs.prepare_records, preparation_sql.PREPARE_RECORDS_SQL),
    (preparation_jobs.split_stratified, preparation_sql.SPLIT_STRATIFIED_SQL),
    (preparation_jobs.kfold_stratified, preparation_sql.KFOLD_STRATIFIED_SQL),
    (preparation_jobs.bin_edges_quantile, preparation_sql.BIN_EDGES_QUANTILE_SQL),
    (preparation_jobs.category_dictionary, preparation_sql.CATEGORY_DICTIONARY_SQL),
    (preparation_jobs.drift_by_month, preparation_sql.DRIFT_BY_MONTH_SQL),
    (scoring.intake_drift, scoring_sql.INTAKE_DRIFT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


# Jobs over the prediction log and the intake table, also checked on the copy with NULLs and repeated keys.
ODD_CASES = [
    (evaluation_jobs.f1, evaluation_sql.F1_SQL),
    (evaluation_jobs.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation_jobs.calibration_by_decile, evaluation_sql.CALIBRATION_BY_DECILE_SQL),
    (evaluation_jobs.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (scoring.intake_drift, scoring_sql.INTAKE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    _check(spark, os.path.join(data_dir, "sf0.01"), job, sql)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    tables = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd-rows copy of the tables")
    _check(spark, tables, job, sql)


def _check(spark, tables, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    df = job(spark, tables)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
