"""Jobs against their DuckDB reference SQL on the same Parquet tables."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from tablelearn.plans import cells, glyphs, houses, players

TABLES = ["houses", "cell_samples", "player_seasons", "glyph_images", "glyph_labels"]

CASES = [
    (houses.house_missing_profile, houses.MISSING_PROFILE_SQL),
    (houses.house_floor_rule_check, houses.FLOOR_RULE_SQL),
    (houses.house_region_summary, houses.REGION_SUMMARY_SQL),
    (houses.house_unit_audit, houses.UNIT_AUDIT_SQL),
    (houses.house_price_history, houses.PRICE_HISTORY_SQL),
    (houses.house_price_histogram, houses.PRICE_HISTOGRAM_SQL),
    (houses.house_prepared_features, houses.PREPARED_FEATURES_SQL),
    (cells.cell_missing_profile, cells.CELL_MISSING_PROFILE_SQL),
    (cells.cell_class_distribution, cells.CELL_CLASS_DISTRIBUTION_SQL),
    (cells.cell_binary_counts, cells.CELL_BINARY_COUNTS_SQL),
    (cells.cell_outlier_fences, cells.CELL_OUTLIER_FENCES_SQL),
    (cells.cell_complete_case, cells.CELL_COMPLETE_CASE_SQL),
    (cells.cell_correlation_pairs, cells.CELL_CORRELATION_PAIRS_SQL),
    (players.player_holdout_split, players.HOLDOUT_SPLIT_SQL),
    (players.player_fold_assignment, players.FOLD_ASSIGNMENT_SQL),
    (players.player_duplicate_count, players.DUPLICATE_COUNT_SQL),
    (players.player_standardize_self, players.STANDARDIZE_SELF_SQL),
    (players.player_rule_confusion, players.RULE_CONFUSION_SQL),
    (players.player_rule_metrics, players.RULE_METRICS_SQL),
    (players.player_threshold_curves, players.THRESHOLD_CURVES_SQL),
    (players.player_stat_summary, players.STAT_SUMMARY_SQL),
    (glyphs.glyph_label_coverage, glyphs.LABEL_COVERAGE_SQL),
    (glyphs.glyph_class_distribution, glyphs.CLASS_DISTRIBUTION_SQL),
    (glyphs.glyph_train_subsample, glyphs.TRAIN_SUBSAMPLE_SQL),
    (glyphs.glyph_shuffle_batches, glyphs.SHUFFLE_BATCHES_SQL),
]


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark, data_dir, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    df = job(spark, data_dir)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    compare(spark, sf01, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    compare(spark, odd_dir, job, sql)
