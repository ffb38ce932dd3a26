"""Two-group significance tests as aggregations over ``(slice..., grp, value)`` rows.

Every test reduces its sample to a few moments per slice with ordinary
grouped aggregations (partial aggregation before the shuffle), so one job
tests any number of slices at once; p-values are evaluated on the resulting
one-row-per-slice frames.  Groups are labelled 'a' and 'b'.  Tests that need
order (Shapiro-Wilk, ranks) window over one slice's values; the samples here
are daily series, bounded by the calendar span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.distributions import (
    f_upper_p, normal_upper_p, t_two_sided_p, with_normal_quantile,
)

ALPHA = 0.05


def _by(by: list[str] | None) -> list[str]:
    return list(by or [])


def group_moments(df: DataFrame, by: list[str] | None = None, grp: str = "grp",
                  value: str = "value") -> DataFrame:
    """Per slice: size, mean and sample variance of groups 'a' and 'b' (one pass)."""
    v = F.col(value).cast("double")
    aggs = []
    for g in ("a", "b"):
        x = F.when(F.col(grp) == g, v)
        aggs += [F.count(x).alias(f"n_{g}"), F.avg(x).alias(f"mean_{g}"),
                 F.var_samp(x).alias(f"var_{g}")]
    b = _by(by)
    return df.groupBy(*b).agg(*aggs) if b else df.agg(*aggs)


def pooled_variance() -> Column:
    na, nb = F.col("n_a"), F.col("n_b")
    return F.try_divide((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b"), na + nb - 2)


def enough() -> Column:
    return (F.col("n_a") >= 2) & (F.col("n_b") >= 2)


def pooled_t(moments: DataFrame) -> DataFrame:
    """Student's two-sample t with pooled variance: adds t, df, p and significant."""
    sp2 = pooled_variance()
    ok = enough() & (sp2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b"))
               / F.sqrt(sp2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))))
    return (moments.withColumn("t", t)
            .withColumn("df", (F.col("n_a") + F.col("n_b") - 2).cast("bigint"))
            .withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))
            .withColumn("significant", F.coalesce((F.col("p") < ALPHA).cast("int"), F.lit(0))))


def cohens_d(moments: DataFrame) -> DataFrame:
    """Mean difference over pooled deviation, with a Small/Medium/Large label."""
    sp = F.sqrt(pooled_variance())
    d = F.when(enough() & (sp > 0), (F.col("mean_a") - F.col("mean_b")) / sp)
    label = (F.when(d.isNull(), F.lit(None).cast("string"))
             .when(F.abs(d) > 0.8, "Large").when(F.abs(d) > 0.5, "Medium").otherwise("Small"))
    return moments.withColumn("cohens_d", d).withColumn("label", label)


def one_sample_t(n: Column, mean: Column, sd: Column, mu: Column) -> tuple[Column, Column, Column]:
    """(t, df, p) testing a sample mean against ``mu``."""
    t = F.when((n >= 2) & (sd > 0), (mean - mu) / (sd / F.sqrt(n.cast("double"))))
    df = (n - 1).cast("bigint")
    return t, df, t_two_sided_p(t, df)


def anova(df: DataFrame, by: list[str] | None = None, grp: str = "grp",
          value: str = "value", groups: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """One-way ANOVA across ``groups`` per slice: f_stat, df_between, df_within, p.

    NULL statistics when a group is empty or the within sum of squares is 0.
    """
    b = _by(by)
    v = F.col(value).cast("double")
    per = (df.where(F.col(grp).isin(*groups)).groupBy(*b, grp)
           .agg(F.count(v).alias("n"), F.avg(v).alias("m"),
                (F.var_pop(v) * F.count(v)).alias("ssw")))
    k = len(groups)
    slice_w = Window.partitionBy(*b)  # over the few per-group rows of one slice
    joined = (per.withColumn("n_total", F.sum("n").over(slice_w))
              .withColumn("gm", F.sum(F.col("n") * F.col("m")).over(slice_w) / F.col("n_total"))
              .withColumn("k_seen", F.count(F.lit(1)).over(slice_w))
              .withColumn("n_min", F.min("n").over(slice_w)))
    sums = joined.groupBy(*b, "n_total", "k_seen", "n_min").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("gm")) ** 2).alias("ssb"),
        F.sum("ssw").alias("ssw"))
    ok = (F.col("k_seen") == k) & (F.col("n_min") > 0) & (F.col("ssw") > 0)
    dfb = F.lit(k - 1).cast("bigint")
    dfw = (F.col("n_total") - k).cast("bigint")
    fstat = F.when(ok & (dfw > 0), (F.col("ssb") / dfb) / (F.col("ssw") / dfw))
    return sums.select(*b, fstat.alias("f_stat"), dfb.alias("df_between"), dfw.alias("df_within"),
                       f_upper_p(fstat, dfb, dfw).alias("p"))


# Royston (1995), algorithm AS R94: polynomial coefficients (lowest power first)
# for the two largest Shapiro-Wilk weights, and for the mean and log standard
# deviation of the normalising transformation of W (small n: 4-11; large n).
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_GAMMA = (-2.273, 0.459)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)
SW_MAX_N = 5000


def _poly(coefs: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(df: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Shapiro-Wilk W and its p-value per slice (Royston's AS R94 approximation).

    Repeated values count separately.  W is NULL below 3 values or when all
    values are equal; p is NULL outside 3 <= n <= 5000.
    """
    b = _by(by)
    x = F.col(value).cast("double")
    w_sorted = Window.partitionBy(*b).orderBy("x")
    ranked = (df.select(*b, x.alias("x"))
              .withColumn("i", F.row_number().over(w_sorted))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*b)))
              .withColumn("_pos", (F.col("i") - 0.375) / (F.col("n") + 0.25)))
    ranked = with_normal_quantile(ranked, "_pos", "m")
    i, n, m, xv = F.col("i"), F.col("n"), F.col("m"), F.col("x")
    middle = F.when(n > 5, (i >= 3) & (i <= n - 2)).otherwise((i >= 2) & (i <= n - 1))
    per = ranked.groupBy(*b).agg(
        F.first("n").alias("n"),
        F.sum(m * m).alias("mm"),
        F.coalesce(F.sum(F.when(middle, m * xv)), F.lit(0.0)).alias("s_mid"),
        F.max(F.when(i == n, m)).alias("mn"),
        F.max(F.when(i == n - 1, m)).alias("mn1"),
        F.max(F.when(i == 1, xv)).alias("x1"),
        F.max(F.when(i == 2, xv)).alias("x2"),
        F.max(F.when(i == n - 1, xv)).alias("xn1"),
        F.max(F.when(i == n, xv)).alias("xn"),
        (F.var_pop("x") * F.count("x")).alias("ss"),
    )
    c = F.col
    per = (per.withColumn("_rsn", 1.0 / F.sqrt(c("n").cast("double")))
           .withColumn("_an", _poly(SW_C1, c("_rsn")) + F.try_divide(c("mn"), F.sqrt(c("mm"))))
           .withColumn("_an1", _poly(SW_C2, c("_rsn")) + F.try_divide(c("mn1"), F.sqrt(c("mm"))))
           .withColumn("_phi", F.when(c("n") < 4, F.lit(None).cast("double")).when(
               c("n") > 5,
               F.try_divide(c("mm") - 2 * c("mn") * c("mn") - 2 * c("mn1") * c("mn1"),
                            1 - 2 * c("_an") * c("_an") - 2 * c("_an1") * c("_an1")))
               .otherwise(F.try_divide(c("mm") - 2 * c("mn") * c("mn"), 1 - 2 * c("_an") * c("_an"))))
           .withColumn("_num", F.when(c("n") == 3, math.sqrt(0.5) * (c("xn") - c("x1")))
                       .when(c("n") <= 5, c("_an") * (c("xn") - c("x1")) + c("s_mid") / F.sqrt(c("_phi")))
                       .otherwise(c("_an") * (c("xn") - c("x1")) + c("_an1") * (c("xn1") - c("x2"))
                                  + c("s_mid") / F.sqrt(c("_phi"))))
           .withColumn("w", F.when((c("n") >= 3) & (c("ss") > 0),
                                   F.least(c("_num") * c("_num") / c("ss"), F.lit(1.0)))))
    nd = c("n").cast("double")
    per = (per.withColumn("_y", F.log(1.0 - c("w")))
           .withColumn("_gamma", _poly(SW_GAMMA, nd))
           .withColumn("_ln", F.log(nd)))
    small_z = (-F.log(c("_gamma") - c("_y")) - _poly(SW_C3, nd)) / F.exp(_poly(SW_C4, nd))
    large_z = (c("_y") - _poly(SW_C5, c("_ln"))) / F.exp(_poly(SW_C6, c("_ln")))
    p3 = F.greatest(F.lit(0.0), (6.0 / math.pi) * (F.asin(F.sqrt(c("w"))) - math.pi / 3.0))
    p = (F.when(c("w").isNull() | (c("n") > SW_MAX_N), F.lit(None).cast("double"))
         .when(c("n") == 3, p3)
         .when(c("n") <= 11, F.when(c("_y") >= c("_gamma"), F.lit(1e-99))
               .otherwise(normal_upper_p(small_z)))
         .when(c("w") >= 1.0, F.lit(1.0))
         .otherwise(normal_upper_p(large_z)))
    return per.select(*b, "n", "w", p.alias("p"))


def levene_median(df: DataFrame, by: list[str] | None = None, grp: str = "grp",
                  value: str = "value") -> DataFrame:
    """Brown-Forsythe test: ANOVA of |value - group median| between groups 'a' and 'b'."""
    b = _by(by)
    med = df.groupBy(*b, grp).agg(F.median(F.col(value).cast("double")).alias("_med"))
    dev = (df.join(F.broadcast(med), b + [grp])
           .withColumn("_z", F.abs(F.col(value) - F.col("_med"))))
    return (anova(dev, b, grp, "_z")
            .select(*b, F.col("f_stat").alias("statistic"), "p"))


def mann_whitney(df: DataFrame, by: list[str] | None = None, grp: str = "grp",
                 value: str = "value") -> DataFrame:
    """Mann-Whitney U of group 'a' with mid-ranks, tie and continuity corrections.

    Values are first counted per distinct value, so the rank window runs over
    distinct values rather than rows.  p is the normal approximation, at most 1.
    """
    b = _by(by)
    counts = (df.groupBy(*b, F.col(value).alias("v"))
              .agg(F.count_if(F.col(grp) == "a").alias("ca"),
                   F.count_if(F.col(grp) == "b").alias("cb"))
              .withColumn("t", F.col("ca") + F.col("cb")))
    w = Window.partitionBy(*b).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("t").over(w), F.lit(0)))
    midrank = F.col("below") + (F.col("t") + 1) / 2.0
    agg_cols = [F.sum(F.col("ca") * midrank).alias("r_a"), F.sum("ca").alias("n_a"),
                F.sum("cb").alias("n_b"), F.sum(F.col("t") ** 3 - F.col("t")).alias("ties")]
    per = ranked.groupBy(*b).agg(*agg_cols) if b else ranked.agg(*agg_cols)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    u = F.col("r_a") - na * (na + 1) / 2.0
    s = F.sqrt(na * nb / 12.0 * ((big_n + 1) - F.try_divide(F.col("ties"), big_n * (big_n - 1))))
    z = (F.abs(u - na * nb / 2.0) - 0.5) / s
    p = F.when((na > 0) & (nb > 0) & (s > 0), F.least(F.lit(1.0), 2.0 * normal_upper_p(z)))
    return per.select(*b, u.alias("u"), p.alias("p"), "n_a", "n_b")
