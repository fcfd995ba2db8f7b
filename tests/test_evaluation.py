"""Tests for the evaluation jobs' auxiliary tables and the plot sample."""

from collections import Counter

from cropledger.evaluation import jobs, sql
from cropledger.sources.store import Store
from tests.support import assert_matches_sql, collect_rows


def test_robust_evaluation_writes_detail_tables(spark, data_dir, out_dir, duck):
    jobs.robust_evaluation(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert_matches_sql(store.read("prediction_errors"), duck, sql.PREDICTION_ERRORS)
    assert_matches_sql(store.read("price_band_metrics"), duck, sql.PRICE_BAND_METRICS)
    assert ("edges", 1, 4, 4, 4) in collect_rows(store.read("hit_counts"))


def test_commodity_performance_writes_best_and_worst_tables(spark, data_dir, out_dir):
    ranked_rows = jobs.commodity_performance(spark, data_dir, out_dir, top=2).collect()
    assert [row.mae for row in ranked_rows] == sorted(row.mae for row in ranked_rows)
    for prefix in ("best", "worst"):
        stored_rows = Store(spark, out_dir).read(f"{prefix}_commodities").collect()
        assert set(stored_rows) == {
            row for row in ranked_rows if row[f"{prefix}_rank"] <= 2
        }


def test_plot_sample_caps_points_per_model(spark, data_dir, duck):
    sample_df = jobs.plot_sample(spark, data_dir, points=40)
    scored_rows = duck.sql(
        f"SELECT {', '.join(sample_df.columns)} FROM ({sql.PREDICTION_ERRORS})"
    ).fetchall()
    points = collect_rows(sample_df)
    assert set(points) <= set(scored_rows) and len(set(points)) == len(points)
    counts_by_model = Counter(row[1] for row in scored_rows)
    assert Counter(row[1] for row in points) == {
        model: min(40, n) for model, n in counts_by_model.items()
    }
