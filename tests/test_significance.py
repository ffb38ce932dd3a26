"""Significance tests: known values, invariants and brute-force re-computations."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.functions.distributions import normal_quantile, t_two_sided_p
from tests.oracle import assert_matches
from vitrine.operators import stats
from vitrine.plans import significance as sig


def _two_groups(spark, a, b, by=None):
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b]
    return spark.createDataFrame(rows, "grp STRING, value DOUBLE")


def t_tail_integral(t: float, df: int) -> float:
    """Two-sided Student t tail by Simpson integration of the density (brute force)."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0.0, abs(t), 200001)
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    h = x[1] - x[0]
    area = h / 3 * (dens[0] + dens[-1] + 4 * dens[1:-1:2].sum() + 2 * dens[2:-1:2].sum())
    return 1.0 - 2.0 * area


def test_textbook_two_groups(spark):
    df = _two_groups(spark, [1, 2, 3], [4, 5, 6])
    m = stats.cohens_d(stats.pooled_t(stats.group_moments(df))).first()
    assert m.t == pytest.approx(-3.6742346, rel=1e-6)
    assert m.p == pytest.approx(0.0213, abs=1e-4)
    assert m.cohens_d == pytest.approx(-3.0)
    assert m.label == "Large"
    f = stats.anova(df).first()
    assert f.f_stat == pytest.approx(13.5)
    assert f.f_stat == pytest.approx(m.t ** 2)
    assert f.p == pytest.approx(m.p, rel=1e-9)
    u = stats.mann_whitney(df).first()
    assert u.u == 0.0


def test_t_critical_value(spark):
    row = spark.range(1).select(t_two_sided_p(F.lit(2.228138852), F.lit(10)).alias("p")).first()
    assert row.p == pytest.approx(0.05, abs=1e-9)


@pytest.mark.parametrize("t,df", [(0.5, 3), (1.7, 17), (-2.9, 40), (3.3, 7)])
def test_t_tail_matches_integral(spark, t, df):
    row = spark.range(1).select(t_two_sided_p(F.lit(t), F.lit(df)).alias("p")).first()
    assert row.p == pytest.approx(t_tail_integral(t, df), abs=1e-7)


def test_normal_quantile_matches_python(spark):
    probs = [1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in probs], "p DOUBLE")
    got = [r.q for r in df.select(normal_quantile(F.col("p")).alias("q")).collect()]
    for p, q in zip(probs, got):
        assert q == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def swilk_bruteforce(x):
    """Royston's AS R94 written as a plain loop over sorted values."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    nd = statistics.NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float((m * m).sum())
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        u = 1 / math.sqrt(n)
        poly = lambda c, v: sum(ci * v ** k for k, ci in enumerate(c))
        an = poly(stats.SW_C1, u) + m[-1] / math.sqrt(mm)
        a = m.copy()
        if n > 5:
            an1 = poly(stats.SW_C2, u) + m[-2] / math.sqrt(mm)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = float((a * x).sum() ** 2 / ((x - x.mean()) ** 2).sum())
    if n == 3:
        return w, max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    y = math.log(1 - w)
    if n <= 11:
        gamma = stats.SW_GAMMA[0] + stats.SW_GAMMA[1] * n
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu = sum(c * n ** k for k, c in enumerate(stats.SW_C3))
        s = math.exp(sum(c * n ** k for k, c in enumerate(stats.SW_C4)))
    else:
        ln = math.log(n)
        mu = sum(c * ln ** k for k, c in enumerate(stats.SW_C5))
        s = math.exp(sum(c * ln ** k for k, c in enumerate(stats.SW_C6)))
    return w, 1 - nd.cdf((y - mu) / s)


@pytest.mark.parametrize("seed,n,kind", [(1, 3, "n"), (2, 4, "n"), (3, 5, "e"), (4, 9, "n"),
                                         (5, 25, "e"), (6, 120, "n"), (7, 400, "e")])
def test_shapiro_wilk_matches_bruteforce(spark, seed, n, kind):
    rng = np.random.default_rng(seed)
    x = rng.normal(100, 15, n) if kind == "n" else rng.exponential(10, n)
    x = np.round(x, 3)
    df = spark.createDataFrame([("g", float(v)) for v in x], "grp STRING, value DOUBLE")
    row = stats.shapiro_wilk(df, ["grp"]).first()
    w, p = swilk_bruteforce(x)
    assert row.n == n
    assert row.w == pytest.approx(w, rel=1e-9)
    assert row.p == pytest.approx(p, rel=1e-6, abs=1e-12)


def test_shapiro_wilk_degenerate(spark):
    df = spark.createDataFrame([("c", 5.0)] * 4 + [("s", 1.0), ("s", 2.0)],
                               "grp STRING, value DOUBLE")
    got = {r.grp: r for r in stats.shapiro_wilk(df, ["grp"]).collect()}
    assert got["c"].w is None and got["c"].p is None
    assert got["s"].w is None and got["s"].p is None


def test_levene_matches_bruteforce(spark):
    rng = np.random.default_rng(11)
    a, b = np.round(rng.normal(0, 1, 14), 3), np.round(rng.normal(0, 3, 31), 3)
    got = stats.levene_median(_two_groups(spark, a, b)).first()
    za, zb = np.abs(a - np.median(a)), np.abs(b - np.median(b))
    z = np.concatenate([za, zb])
    ssb = len(za) * (za.mean() - z.mean()) ** 2 + len(zb) * (zb.mean() - z.mean()) ** 2
    ssw = ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum()
    assert got.statistic == pytest.approx(ssb / (ssw / (len(z) - 2)), rel=1e-9)


def test_mann_whitney_ties_and_symmetry(spark):
    a = [1, 2, 2, 3, 5, 5, 5, 8]
    b = [2, 3, 3, 4, 6, 7, 9, 9, 10]
    ua = stats.mann_whitney(_two_groups(spark, a, b)).first()
    ub = stats.mann_whitney(_two_groups(spark, b, a)).first()
    assert ua.u + ub.u == len(a) * len(b)
    assert ua.p == pytest.approx(ub.p)
    pooled = sorted(a + b)
    ranks = {v: (pooled.index(v) + 1 + len(pooled) - pooled[::-1].index(v)) / 2 for v in pooled}
    assert ua.u == sum(ranks[v] for v in a) - len(a) * (len(a) + 1) / 2


def test_month_end_f_is_t_squared(spark, sf001):
    t = sig.month_end_ttest(spark, sf001).first()
    f = sig.month_end_anova(spark, sf001).first()
    assert f.f_stat == pytest.approx(t.t ** 2, rel=1e-9)
    assert f.p == pytest.approx(t.p, rel=1e-9)
    assert t.p == pytest.approx(t_tail_integral(t.t, t.df), abs=1e-7)


def test_month_end_moments_match_pandas(spark, sf001):
    import pandas as pd
    ds = sig.daily_summary_frame(spark, sf001).toPandas()
    s = ds[(ds.is_holiday == 0) & (ds.is_weekend == 0)]
    a, b = s[s.is_last_3_days == 1].daily_orders, s[s.is_last_3_days == 0].daily_orders
    row = sig.month_end_group_comparison(spark, sf001).first()
    assert (row.n_a, row.n_b) == (len(a), len(b))
    assert row.mean_a == pytest.approx(a.mean()) and row.sd_b == pytest.approx(b.std(ddof=1))
    d = sig.month_end_effect_size(spark, sf001).first()
    sp = math.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2))
    assert d.cohens_d == pytest.approx((a.mean() - b.mean()) / sp)
    assert isinstance(pd.Series(dtype=float), pd.Series)


def test_mid_month_jobs_agree(spark, sf001):
    gated = sig.mid_month_gated_test(spark, sf001).first()
    norm = {r.grp: r for r in sig.mid_month_normality(spark, sf001).collect()}
    lev = sig.mid_month_levene(spark, sf001).first()
    mw = sig.mid_month_mann_whitney(spark, sf001).first()
    violated = any(r.p is not None and r.p < 0.05 for r in norm.values())
    assert gated.normality == ("VIOLATED" if violated else "MET")
    assert gated.equal_variance == lev.equal_variance
    if gated.normality == "VIOLATED" or gated.equal_variance == "VIOLATED":
        assert gated.mw_p == pytest.approx(mw.p)
    else:
        assert gated.mw_p is None and gated.mw_significant is None
    assert gated.f_stat == pytest.approx(gated.t ** 2)


def test_focal_contrasts_and_flag_tests(spark, sf001):
    rows = {r.contrast: r for r in sig.focal_day_contrasts(spark, sf001).collect()}
    assert set(rows) <= {"dec24_vs_other24", "dec24_vs_december", "other24_vs_rest"}
    assert "other24_vs_rest" in rows and rows["other24_vs_rest"].method == "two_sample"
    flags = {r.flag: r for r in sig.calendar_flag_ttests(spark, sf001).collect()}
    assert set(flags) == set(sig.TESTED_FLAGS)
    t = sig.month_end_ttest(spark, sf001).first()
    assert flags["is_last_3_days"].t == pytest.approx(t.t)
    assert flags["is_last_3_days"].p == pytest.approx(t.p)


@pytest.mark.parametrize("job,sql", [
    (sig.month_end_group_comparison, sig.MONTH_END_GROUP_COMPARISON_SQL),
    (sig.month_end_effect_size, sig.MONTH_END_EFFECT_SIZE_SQL),
])
def test_month_end_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_report_sections_equal_single_jobs(spark, sf001):
    from vitrine.plans import calendar_study as cs
    rep = sig.calendar_effect_report(spark, sf001)
    lift = {(r.item, r.metric): r.value for r in rep.where("section = 'payday_lift'").collect()}
    for r in cs.payday_flag_lift(spark, sf001).collect():
        assert lift[(r.flag, "mean_per_day")] == pytest.approx(r.mean_per_day)
    prof = {int(r.item): r.value for r in rep.where("section = 'month_day_profile' AND metric = 'mean_orders'").collect()}
    for r in cs.month_day_profile(spark, sf001).collect():
        assert prof[r.day_of_month] == pytest.approx(r.mean_orders)
    t = sig.month_end_ttest(spark, sf001).first()
    got = {r.metric: r.value for r in rep.where("section = 'month_end_test'").collect()}
    assert got["t"] == pytest.approx(t.t) and got["p"] == pytest.approx(t.p)
