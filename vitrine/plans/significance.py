"""Calendar-effect significance tests on daily order counts.

The sample is ``daily_summary``'s days that are neither holidays nor weekends
(days outside the calendar are excluded), one value per day; group 'a' holds
the days carrying the flag under test and group 'b' the rest.  Tests are
distributed aggregations over ``(slice, grp, value)`` rows, so testing many
flags at once is still a single job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import calendar as calfn
from vitrine.operators import stats
from vitrine.plans.calendar_study import (
    DAILY_SUMMARY_SQL, daily_summary_frame, materialized_study_days, study_days_frame,
)

# DuckDB statements for the parts of the study that need no tail probabilities.
MONTH_END_SAMPLE_SQL = f"""
SELECT CASE WHEN is_last_3_days = 1 THEN 'a' ELSE 'b' END AS grp, daily_orders AS value
FROM ({DAILY_SUMMARY_SQL}) WHERE is_holiday = 0 AND is_weekend = 0
"""

MONTH_END_GROUP_COMPARISON_SQL = f"""
WITH s AS ({MONTH_END_SAMPLE_SQL}),
m AS (SELECT count(value) FILTER (WHERE grp = 'a') AS n_a, avg(value) FILTER (WHERE grp = 'a') AS mean_a,
             stddev_samp(value) FILTER (WHERE grp = 'a') AS sd_a,
             count(value) FILTER (WHERE grp = 'b') AS n_b, avg(value) FILTER (WHERE grp = 'b') AS mean_b,
             stddev_samp(value) FILTER (WHERE grp = 'b') AS sd_b FROM s)
SELECT n_a, mean_a, sd_a, n_b, mean_b, sd_b, mean_a - mean_b AS difference,
       CASE WHEN mean_b <> 0 THEN 100.0 * (mean_a - mean_b) / mean_b END AS pct_difference
FROM m
"""

MONTH_END_EFFECT_SIZE_SQL = f"""
WITH s AS ({MONTH_END_SAMPLE_SQL}),
m AS (SELECT count(value) FILTER (WHERE grp = 'a') AS na, avg(value) FILTER (WHERE grp = 'a') AS ma,
             var_samp(value) FILTER (WHERE grp = 'a') AS va,
             count(value) FILTER (WHERE grp = 'b') AS nb, avg(value) FILTER (WHERE grp = 'b') AS mb,
             var_samp(value) FILTER (WHERE grp = 'b') AS vb FROM s),
d AS (SELECT CASE WHEN na >= 2 AND nb >= 2 AND ((na - 1) * va + (nb - 1) * vb) > 0
                  THEN (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)) END AS cohens_d FROM m)
SELECT cohens_d, CASE WHEN cohens_d IS NULL THEN NULL WHEN abs(cohens_d) > 0.8 THEN 'Large'
                      WHEN abs(cohens_d) > 0.5 THEN 'Medium' ELSE 'Small' END AS label
FROM d
"""

TESTED_FLAGS = ("is_first_3_days", "is_day_1", "is_mid_month", "is_last_3_days",
                "is_day_24_non_december", "is_friday", "christmas_season", "is_major_event",
                "is_shopping_holiday")


def weekday_sample(daily: DataFrame, flag: str) -> DataFrame:
    """Non-holiday weekdays as (grp, value): 'a' where ``flag`` is 1, else 'b'."""
    return (daily.where((F.col("is_holiday") == 0) & (F.col("is_weekend") == 0))
            .select(F.when(F.col(flag) == 1, "a").otherwise("b").alias("grp"),
                    F.col("daily_orders").alias("value")))


def _sample(spark: SparkSession, source_dir: str, flag: str,
            days: DataFrame | None = None) -> DataFrame:
    return weekday_sample(daily_summary_frame(spark, source_dir, days), flag)


def month_end_group_comparison(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Size, mean and deviation of month-end against other non-holiday weekdays."""
    m = stats.group_moments(_sample(spark, source_dir, "is_last_3_days", days))
    diff = F.col("mean_a") - F.col("mean_b")
    return m.select("n_a", "mean_a", F.sqrt("var_a").alias("sd_a"), "n_b", "mean_b",
                    F.sqrt("var_b").alias("sd_b"), diff.alias("difference"),
                    F.try_divide(100.0 * diff, F.col("mean_b")).alias("pct_difference"))


def month_end_ttest(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Pooled two-sample t-test of month-end against other non-holiday weekdays."""
    m = stats.pooled_t(stats.group_moments(_sample(spark, source_dir, "is_last_3_days", days)))
    return m.select("t", "df", "p", "significant")


def month_end_effect_size(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Cohen's d of month-end against other non-holiday weekdays."""
    m = stats.cohens_d(stats.group_moments(_sample(spark, source_dir, "is_last_3_days", days)))
    return m.select("cohens_d", "label")


def month_end_anova(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """One-way ANOVA of daily orders between month-end and other weekdays."""
    return stats.anova(_sample(spark, source_dir, "is_last_3_days", days))


def mid_month_normality(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Shapiro-Wilk normality of mid-month and other non-holiday weekdays."""
    sw = stats.shapiro_wilk(_sample(spark, source_dir, "is_mid_month", days), ["grp"])
    normal = F.when(F.col("p") < stats.ALPHA, "VIOLATED").when(F.col("p").isNotNull(), "MET")
    return sw.select("grp", "n", "w", "p", normal.alias("normal"))


def mid_month_levene(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Brown-Forsythe equal-variance test, mid-month against other weekdays."""
    lev = stats.levene_median(_sample(spark, source_dir, "is_mid_month", days))
    verdict = F.when(F.col("p") < stats.ALPHA, "VIOLATED").otherwise("MET")
    return lev.select("statistic", "p", verdict.alias("equal_variance"))


def mid_month_mann_whitney(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Mann-Whitney rank-sum test, mid-month against other weekdays."""
    return stats.mann_whitney(_sample(spark, source_dir, "is_mid_month", days)).select("u", "p")


def mid_month_gated_test(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """t-test and ANOVA with assumption checks; Mann-Whitney when an assumption fails.

    Five tests read the same daily sample, so the daily base is materialized
    once (unless the caller passes one) instead of being re-derived per test.
    """
    if days is None:
        days = materialized_study_days(spark, source_dir)
    sample = _sample(spark, source_dir, "is_mid_month", days)
    t = stats.pooled_t(stats.group_moments(sample)).select("t", F.col("p").alias("t_p"))
    f = stats.anova(sample).select("f_stat", F.col("p").alias("f_p"))
    sw = stats.shapiro_wilk(sample, ["grp"]).agg(
        F.when(F.max((F.col("p") < stats.ALPHA).cast("int")) == 1, "VIOLATED")
        .otherwise("MET").alias("normality"))
    lev = stats.levene_median(sample).select(
        F.when(F.col("p") < stats.ALPHA, "VIOLATED").otherwise("MET").alias("equal_variance"))
    mw = stats.mann_whitney(sample).select(F.col("p").alias("_mw_p"))
    f_row = f.select(F.struct("f_stat", "f_p")).scalar()
    row = t.select("t", "t_p", f_row["f_stat"].alias("f_stat"), f_row["f_p"].alias("f_p"),
                   sw.scalar().alias("normality"), lev.scalar().alias("equal_variance"),
                   mw.scalar().alias("_mw_p"))
    violated = (F.col("normality") == "VIOLATED") | (F.col("equal_variance") == "VIOLATED")
    mw_p = F.when(violated, F.col("_mw_p"))
    return row.select(
        "t", "t_p", "f_stat", "f_p", "normality", "equal_variance", mw_p.alias("mw_p"),
        F.coalesce((F.col("t_p") < stats.ALPHA).cast("int"), F.lit(0)).alias("significant"),
        F.when(mw_p.isNotNull(), (mw_p < stats.ALPHA).cast("int")).alias("mw_significant"))


def focal_day_contrasts(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Christmas Eve against other 24ths and other December days; other 24ths against the rest."""
    daily = daily_summary_frame(spark, source_dir, days)
    is24 = F.coalesce(F.col("day_of_month") == 24, F.lit(False))
    dec = F.coalesce(F.col("month") == 12, F.lit(False))
    cell = (F.when(is24 & dec, "A").when(is24, "B").when(dec, "C").otherwise("D"))
    v = F.col("daily_orders").cast("double")
    cells = daily.select(cell.alias("cell"), v.alias("value"))
    agg = []
    for c in ("A", "B", "C", "D"):
        x = F.when(F.col("cell") == c, F.col("value"))
        agg += [F.count(x).alias(f"n{c}"), F.avg(x).alias(f"m{c}"), F.var_samp(x).alias(f"v{c}")]
    mom = cells.agg(*agg)

    def two_sample(name: str, a: str, b: str) -> DataFrame:
        m = mom.select(F.col(f"n{a}").alias("n_a"), F.col(f"m{a}").alias("mean_a"),
                       F.col(f"v{a}").alias("var_a"), F.col(f"n{b}").alias("n_b"),
                       F.col(f"m{b}").alias("mean_b"), F.col(f"v{b}").alias("var_b"))
        return (stats.pooled_t(m).where(stats.enough())
                .select(F.lit(name).alias("contrast"), F.lit("two_sample").alias("method"),
                        "t", "df", "p"))

    one = mom.where((F.col("nA") == 1) & (F.col("nC") >= 2))
    t1, df1, p1 = stats.one_sample_t(F.col("nC"), F.col("mC"), F.sqrt("vC"), F.col("mA"))
    one_sample = one.select(F.lit("dec24_vs_december").alias("contrast"),
                            F.lit("one_sample").alias("method"), t1.alias("t"), df1.alias("df"),
                            p1.alias("p"))
    out = (two_sample("dec24_vs_other24", "A", "B")
           .unionByName(two_sample("dec24_vs_december", "A", "C"))
           .unionByName(one_sample)
           .unionByName(two_sample("other24_vs_rest", "B", "D")))
    return out.withColumn("significant", F.coalesce((F.col("p") < stats.ALPHA).cast("int"),
                                                    F.lit(0)))


def calendar_flag_ttests(spark: SparkSession, source_dir: str, days: DataFrame | None = None,
                         flags: tuple[str, ...] = TESTED_FLAGS) -> DataFrame:
    """t-test and effect size of daily orders with versus without each flag, in one job."""
    daily = days if days is not None else study_days_frame(spark, source_dir)
    daily = daily.withColumns({k: F.col(f"date_{k}") for k in calfn.PAYDAY_FLAG_NAMES
                               if k not in daily.columns})
    sample = daily.where((F.col("is_holiday") == 0) & (F.col("is_weekend") == 0)).select(
        F.col("daily_orders").alias("value"), *[F.col(f).cast("int").alias(f) for f in flags])
    long = (sample.unpivot(["value"], list(flags), "flag", "on")
            .withColumn("grp", F.when(F.col("on") == 1, "a").otherwise("b")))
    m = stats.cohens_d(stats.pooled_t(stats.group_moments(long, ["flag"])))
    return m.select("flag", F.col("n_a").alias("n_with"), F.col("n_b").alias("n_without"),
                    F.col("mean_a").alias("mean_with"), F.col("mean_b").alias("mean_without"),
                    "t", "p", "cohens_d", "significant")


def calendar_effect_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar-effect study in long form (section, item, metric, value).

    Sections: payday_lift and calendar_lift (mean orders per flagged day
    against all days), month_day_profile (mean orders per day of month),
    month_end_test (t, p, Cohen's d, F), mid_month_test (assumption-gated t,
    ANOVA and Mann-Whitney), flag_tests (one t-test per flag), focal_day
    (Christmas Eve premium) and focal_contrasts (the three 24th t-tests).
    """
    from vitrine.operators import reports
    from vitrine.plans import calendar_study as cs
    days = materialized_study_days(spark, source_dir)
    lift_metrics = ["orders", "days", "mean_per_day", "baseline", "pct_difference"]
    month_end = month_end_ttest(spark, source_dir, days).select(
        "*", month_end_effect_size(spark, source_dir, days).select("cohens_d").scalar().alias("cohens_d"),
        month_end_anova(spark, source_dir, days).select("f_stat").scalar().alias("f_stat"))
    mid = mid_month_gated_test(spark, source_dir, days)
    return reports.stack([
        reports.as_report(cs.payday_flag_lift(spark, source_dir, days), "payday_lift", "flag",
                          lift_metrics),
        reports.as_report(cs.calendar_flag_lift(spark, source_dir, days), "calendar_lift", "flag",
                          lift_metrics),
        reports.as_report(cs.month_day_profile(spark, source_dir, days), "month_day_profile",
                          "day_of_month", ["months", "total_orders", "mean_orders"]),
        reports.as_report(month_end, "month_end_test", F.lit("is_last_3_days"),
                          ["t", "df", "p", "significant", "cohens_d", "f_stat"]),
        reports.as_report(mid, "mid_month_test",
                          F.concat_ws("/", F.col("normality"), F.col("equal_variance")),
                          ["t", "t_p", "f_stat", "f_p", "mw_p", "significant", "mw_significant"]),
        reports.as_report(calendar_flag_ttests(spark, source_dir, days), "flag_tests", "flag",
                          ["n_with", "n_without", "mean_with", "mean_without", "t", "p", "cohens_d"]),
        reports.as_report(cs.focal_day_premium(spark, source_dir, days), "focal_day", F.col("strength"),
                          ["dec24_mean", "other24_mean", "pct_difference", "separate_feature"]),
        reports.as_report(focal_day_contrasts(spark, source_dir, days), "focal_contrasts",
                          F.concat_ws(":", "contrast", "method"), ["t", "df", "p", "significant"]),
    ])
