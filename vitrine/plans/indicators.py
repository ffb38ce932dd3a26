"""Economic indicator jobs: payload ingest, continuity checks and the daily
indicator dimension (exchange rate, interest rates and inflation).

All series are processed together in long form ``(series, date, value)``;
windows are partitioned by series, and the result is pivoted to one row per
day only at the end.  Its size is the calendar span times the series count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import timeseries as ts
from vitrine.operators.calendar import CALENDAR_END, CALENDAR_START
from vitrine.sources import series as payloads_io
from vitrine.sources.raw import read_raw
from vitrine.sources.store import TableStore

# Indicator series and how each is aligned to the daily spine.
SERIES = ("usd_brl_rate", "selic_rate", "selic_target", "ipca_inflation")
OBSERVED_DAILY = ("usd_brl_rate",)  # others carry their latest observation forward

INDICATOR_COLUMNS = (
    "date", "usd_brl_rate", "selic_rate", "selic_target", "ipca_inflation", "usd_brl_change",
    "usd_brl_volatility", "usd_brl_30day_avg", "usd_brl_high", "usd_brl_low", "selic_changed",
    "high_interest_period",
)

# DuckDB statements over the ``series_payloads`` view.
PAYLOAD_ELEMENTS_SQL = r"""
WITH e AS (SELECT series, unnest(from_json(payload, '[{"data":"VARCHAR","valor":"VARCHAR"}]')) AS e
           FROM series_payloads)
SELECT series,
       CASE WHEN regexp_full_match(e.data, '\d{2}/\d{2}/\d{4}') THEN try_strptime(e.data, '%d/%m/%Y')::DATE END AS date,
       CASE WHEN regexp_full_match(e.valor, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
            THEN TRY_CAST(trim(e.valor) AS DOUBLE) END AS value
FROM e
"""

SERIES_JSON_INGEST_SQL = f"""
WITH v AS ({PAYLOAD_ELEMENTS_SQL})
SELECT series, date, avg(value) AS value FROM v
WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY series, date
"""

SERIES_DATE_CONTINUITY_SQL = f"""
WITH v AS (SELECT * FROM ({PAYLOAD_ELEMENTS_SQL}) WHERE date IS NOT NULL AND value IS NOT NULL),
c AS (SELECT series, count(*) AS observations, count(*) - count(DISTINCT date) AS duplicate_dates
      FROM v GROUP BY series),
d AS (SELECT DISTINCT series, date FROM v),
s AS (SELECT series, date_diff('day', lag(date) OVER (PARTITION BY series ORDER BY date), date) AS step FROM d)
SELECT c.series, c.observations, c.duplicate_dates,
       (SELECT count(*) FROM s WHERE s.series = c.series AND step > 1) AS gaps,
       (SELECT max(step) FROM s WHERE s.series = c.series)::INT AS max_gap_days
FROM c
"""

INDICATOR_DIMENSION_SQL = f"""
WITH obs AS ({SERIES_JSON_INGEST_SQL}),
spine AS (SELECT CAST(d AS DATE) AS date
          FROM generate_series(TIMESTAMP '2016-09-04', TIMESTAMP '2018-10-17', INTERVAL 1 DAY) t(d)),
names AS (SELECT * FROM (VALUES ('usd_brl_rate'), ('selic_rate'), ('selic_target'), ('ipca_inflation')) t(series)),
grid AS (SELECT n.series, s.date, o.value FROM names n CROSS JOIN spine s
         LEFT JOIN obs o ON o.series = n.series AND o.date = s.date),
carried AS (SELECT series, date,
                   CASE WHEN series = 'usd_brl_rate' THEN value
                        ELSE last_value(value IGNORE NULLS) OVER (PARTITION BY series ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS value
            FROM grid),
k AS (SELECT *, CASE WHEN value IS NOT NULL THEN date END AS kd FROM carried),
nb AS (SELECT series, date, value,
              last_value(kd IGNORE NULLS) OVER fw AS pd, last_value(value IGNORE NULLS) OVER fw AS pv,
              first_value(kd IGNORE NULLS) OVER bw AS nd, first_value(value IGNORE NULLS) OVER bw AS nv
       FROM k
       WINDOW fw AS (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              bw AS (PARTITION BY series ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (SELECT series, date,
                  CASE WHEN value IS NOT NULL THEN value
                       WHEN pd IS NOT NULL AND nd IS NOT NULL
                         THEN pv + (nv - pv) * date_diff('day', pd, date) / date_diff('day', pd, nd)
                       WHEN pd IS NOT NULL THEN pv ELSE nv END AS value
           FROM nb),
w AS (SELECT date,
             max(value) FILTER (WHERE series = 'usd_brl_rate') AS usd_brl_rate,
             max(value) FILTER (WHERE series = 'selic_rate') AS selic_rate,
             max(value) FILTER (WHERE series = 'selic_target') AS selic_target,
             max(value) FILTER (WHERE series = 'ipca_inflation') AS ipca_inflation
      FROM filled GROUP BY date),
x AS (SELECT *, row_number() OVER (ORDER BY date) AS pos,
             lag(usd_brl_rate) OVER (ORDER BY date) AS prev_rate,
             stddev_samp(usd_brl_rate) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sd7,
             avg(usd_brl_rate) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS m30,
             lag(selic_target) OVER (ORDER BY date) AS prev_target
      FROM w),
med AS (SELECT median(selic_target) AS m FROM w)
SELECT date, usd_brl_rate, selic_rate, selic_target, ipca_inflation,
       CASE WHEN prev_rate <> 0 THEN usd_brl_rate / prev_rate - 1 END AS usd_brl_change,
       CASE WHEN pos >= 7 THEN sd7 END AS usd_brl_volatility,
       CASE WHEN pos >= 30 THEN m30 END AS usd_brl_30day_avg,
       CASE WHEN pos >= 30 AND usd_brl_rate > 1.05 * m30 THEN 1 ELSE 0 END AS usd_brl_high,
       CASE WHEN pos >= 30 AND usd_brl_rate < 0.95 * m30 THEN 1 ELSE 0 END AS usd_brl_low,
       CASE WHEN selic_target = prev_target THEN 0 ELSE 1 END AS selic_changed,
       CASE WHEN selic_target > m THEN 1 ELSE 0 END AS high_interest_period
FROM x, med
"""

INDICATOR_HEAD_TAIL_SQL = f"""
WITH d AS ({INDICATOR_DIMENSION_SQL})
(SELECT 'head' AS position, date, usd_brl_rate, selic_target, ipca_inflation FROM d ORDER BY date LIMIT 5)
UNION ALL
(SELECT 'tail', date, usd_brl_rate, selic_target, ipca_inflation FROM d ORDER BY date DESC LIMIT 5)
"""


def read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "series_payloads")


def indicator_frame(spark: SparkSession, payloads: DataFrame, start: str = CALENDAR_START,
                    end: str = CALENDAR_END) -> DataFrame:
    """The daily indicator dimension as a lazy plan."""
    obs = payloads_io.observations(payloads)
    grid = ts.align_to_spine(spark, obs, list(SERIES), start, end)
    carried = grid.withColumn(
        "value", F.when(F.col("series").isin(*OBSERVED_DAILY), F.col("value"))
        .otherwise(ts.forward_fill(grid)))
    filled = ts.interpolate_fill(carried)
    w = Window.partitionBy("series").orderBy("date")
    v = F.col("value")
    mean30 = ts.rolling_mean(v, w, 30)
    derived = (filled
               .withColumn("change", ts.pct_change(v, w))
               .withColumn("vol7", ts.rolling_std(v, w, 7))
               .withColumn("mean30", mean30))
    high, low = ts.band_flags(v, F.col("mean30"))
    derived = (derived.withColumn("high", high).withColumn("low", low)
               .withColumn("changed", ts.change_flag(v, w)))
    medians = filled.groupBy("series").agg(F.median("value").alias("median"))
    derived = (derived.join(F.broadcast(medians), "series")
               .withColumn("above_median", F.coalesce((v > F.col("median")).cast("int"), F.lit(0))))
    wide = (derived.groupBy("date").pivot("series", list(SERIES))
            .agg(F.first("value").alias("value"), F.first("change").alias("change"),
                 F.first("vol7").alias("vol7"), F.first("mean30").alias("mean30"),
                 F.first("high").alias("high"), F.first("low").alias("low"),
                 F.first("changed").alias("changed"), F.first("above_median").alias("above")))
    return wide.select(
        "date",
        *[F.col(f"{s}_value").alias(s) for s in SERIES],
        F.col("usd_brl_rate_change").alias("usd_brl_change"),
        F.col("usd_brl_rate_vol7").alias("usd_brl_volatility"),
        F.col("usd_brl_rate_mean30").alias("usd_brl_30day_avg"),
        F.col("usd_brl_rate_high").alias("usd_brl_high"),
        F.col("usd_brl_rate_low").alias("usd_brl_low"),
        F.col("selic_target_changed").alias("selic_changed"),
        F.col("selic_target_above").alias("high_interest_period"),
    )


def series_json_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses landed payloads into one observation per (series, date) and writes it.

    The number of invalid elements dropped is observed during the write and
    recorded in the load log.
    """
    store = TableStore.for_source(spark, source_dir)
    elems = payloads_io.payload_elements(read_payloads(spark, source_dir))
    obs = Observation()
    elems = elems.observe(obs, payloads_io.invalid_count().alias("dropped_invalid"))
    collapsed = (elems.where("valid").groupBy("series", "date")
                 .agg(F.avg("value").alias("value")))
    store.write("indicator_observations", collapsed)
    store.log("series_json_ingest", obs.get)
    return store.read("indicator_observations").select("series", "date", "value")


def series_date_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated observation dates and gaps over one day, per indicator series."""
    valid = payloads_io.valid_elements(read_payloads(spark, source_dir))
    return ts.date_continuity(valid)


def indicator_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the daily economic indicator dimension."""
    store = TableStore.for_source(spark, source_dir)
    table, _ = store.publish("dim_economic_indicators",
                             indicator_frame(spark, read_payloads(spark, source_dir)))
    return table.select(*INDICATOR_COLUMNS)


def indicator_head_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first and last five days of the indicator dimension."""
    dim = indicator_frame(spark, read_payloads(spark, source_dir))
    cols = ["date", "usd_brl_rate", "selic_target", "ipca_inflation"]
    head = dim.orderBy("date").limit(5).select(F.lit("head").alias("position"), *cols)
    tail = dim.orderBy(F.col("date").desc()).limit(5).select(F.lit("tail").alias("position"), *cols)
    return head.unionByName(tail)


def indicator_sample(spark: SparkSession, source_dir: str, n: int = 10, seed: int = 17) -> DataFrame:
    """Exactly ``n`` distinct indicator days drawn at random (repeatable by seed), by date.

    Each day's rank is a seeded hash of the date, so every day can be drawn
    and the same seed draws the same days on any cluster layout.
    """
    dim = indicator_frame(spark, read_payloads(spark, source_dir))
    cols = ["date", "usd_brl_rate", "selic_target", "ipca_inflation"]
    drawn = dim.orderBy(F.xxhash64(F.lit(seed), F.col("date")), "date").limit(n)
    return drawn.select(*cols).orderBy("date")
