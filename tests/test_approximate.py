"""Approximate jobs stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from conftest import duck
from failscope.plans import models, reports
from failscope.plans.reports import QUANTILE_METRICS


def test_distinct_disks_within_five_percent(spark, sf_dir):
    got = {(r.dt, r.model): r.approx_disks for r in reports.approx_daily_distinct_disks(spark, sf_dir).collect()}
    exact = duck(sf_dir).sql(reports.APPROX_DAILY_DISTINCT_DISKS_SQL).fetchall()
    assert len(got) == len(exact)
    for d, m, n in exact:
        assert abs(got[(d, m)] - n) <= max(1, 0.05 * n)


def test_quantiles_are_values_within_one_percent_rank(spark, sf_dir):
    from failscope.plans import common

    p = common.panel(spark, sf_dir, attributes=QUANTILE_METRICS)
    rows = reports.approx_metric_quantiles(spark, sf_dir).collect()
    assert rows
    for r in rows[:6]:
        vals = sorted(x[0] for x in p.where((F.col("model") == r.model) & (F.trunc("dt", "month") == r.month))
                      .select(r.metric).where(F.col(r.metric).isNotNull()).collect())
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            if not vals:
                assert v is None
                continue
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_binned_auc_close_to_exact(spark, sf_dir):
    exact = {(r.split, r.model): r for r in models.rule_score_auc(spark, sf_dir).collect()}
    for r in models.approx_binned_auc(spark, sf_dir).collect():
        e = exact[(r.split, r.model)]
        assert (r.n_pos, r.n_neg) == (e.n_pos, e.n_neg)
        assert (r.auc is None) == (e.auc is None)
        if r.auc is not None:
            assert abs(r.auc - e.auc) <= 0.01
