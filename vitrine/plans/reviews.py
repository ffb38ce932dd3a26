"""Review texts: terms that complaints use more than other reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import nfd_base_table
from vitrine.plans.dimensions import review_frame
from vitrine.sources.raw import read_raw_ordered

#: A score up to this is a complaint.
BAD_SCORE = 2

REVIEW_COMPLAINT_TERMS_SQL = r"""
WITH n AS (SELECT *, row_number() OVER () AS place FROM order_reviews),
r AS (SELECT review_id, review_score, [review_comment_title, review_comment_message] AS texts FROM n
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY place) = 1),
w AS (SELECT review_id, review_score <= 2 AS bad,
             list_transform(texts, lambda t: regexp_extract_all(strip_accents(lower(coalesce(t, ''))), '[a-z]+')) AS words
      FROM r WHERE review_score BETWEEN 1 AND 5),
t AS (SELECT review_id, bad, list_distinct(flatten(list_transform(words, lambda w: list_concat(w,
             list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))))) AS terms
      FROM w WHERE len(flatten(words)) > 0),
x AS (SELECT unnest(terms) AS term, bad FROM t)
SELECT term, count(*) AS reviews, count(*) FILTER (bad) AS bad_reviews,
       count(*) FILTER (bad) / count(*) / nullif((SELECT avg(bad::INT) FROM t), 0) AS lift
FROM x GROUP BY term
"""


def plain_words(text: str) -> Column:
    """Runs of the letters a to z in a text in lower case without accents."""
    source, base = nfd_base_table()
    plain = F.regexp_replace(F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), source, base), r"\p{M}", "")
    return F.regexp_extract_all(plain, F.lit("([a-z]+)"))


def with_pairs(words: Column) -> Column:
    """The words and all pairs of neighbours."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def review_complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and bad reviews that use each word or pair of neighbouring words.

    ``lift`` compares the share of bad reviews among those that use the term with their
    share among all reviews that have words.
    """
    reviews = review_frame(read_raw_ordered(spark, source_dir, "order_reviews")).where("review_score BETWEEN 1 AND 5").select(
        (F.col("review_score") <= BAD_SCORE).alias("bad"), plain_words("review_comment_title").alias("title"),
        plain_words("review_comment_message").alias("message"))
    written = reviews.where((F.size("title") > 0) | (F.size("message") > 0))
    usual = written.agg(F.avg(F.col("bad").cast("int"))).scalar()
    terms = F.array_distinct(F.concat(with_pairs(F.col("title")), with_pairs(F.col("message"))))
    return (written.select("bad", F.explode(terms).alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("bad").alias("bad_reviews"))
            .select("*", F.try_divide(F.col("bad_reviews") / F.col("reviews"), usual).alias("lift")))
