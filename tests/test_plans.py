"""Physical plan shape: pushdown, pruning, shared shuffles, no Python."""

import datetime as dt
import re

from failscope.plans import alerts, common, features, labels, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_projection_reach_the_scan(spark, sf_dir):
    df = alerts.top_changed_disks_daily(spark, sf_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    assert "smart_197raw" not in text, "unused attributes are read"
    p = plan(common.panel(spark, sf_dir, dt.date(2025, 6, 1), dt.date(2025, 6, 30), ["smart_5raw"]))
    assert "PushedFilters" in p or "pushedFilters" in p.lower() or "GreaterThanOrEqual(dt" in p


def test_trailing_table_windows_share_one_shuffle(spark, sf_dir):
    rows = features.history_rows(spark, sf_dir, dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    p = plan(rows)
    # One exchange collapses readings per disk-day, one orders each disk's days.
    assert p.count("Exchange hashpartitioning") <= 2


def test_no_python_evaluation_in_batch_jobs(spark, sf_dir):
    for df in (features.history_rows(spark, sf_dir, dt.date(2025, 6, 1), dt.date(2025, 6, 30)),
               features.delta_ratio(spark, sf_dir), reports.counter_regressions(spark, sf_dir)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_daily_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    df = alerts.top_changed_disks_daily(spark, sf_dir)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_training_rows_are_thinned_where_their_features_were_made(spark, sf_dir):
    p = plan(labels.change_rate_training_set(spark, sf_dir))
    # Disk-days, each disk's days and distinct faults: the wide rows themselves are not moved again.
    assert p.count("Exchange hashpartitioning") <= 3


def test_readings_are_sorted_once_for_all_features_and_labels(spark, sf_dir):
    text = plan(labels.change_rate_training_set(spark, sf_dir))
    # Two sorts find one reading per disk-day; the third serves every window.
    assert len(re.findall(r"\bSort \[", text.split("BroadcastExchange")[0])) <= 3


def test_code_of_the_wide_scan_can_be_compiled(spark, sf_dir, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        labels.change_rate_training_set(spark, sf_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java interprets longer methods for good.
    assert sizes and max(sizes) <= 8000
