"""Places of customers and sellers: agreed addresses, and how far away supply is."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import fold_text
from vitrine.plans.facts import FACT_ORDERS_SQL
from vitrine.plans.shipping import EARTH_RADIUS_KM, distance_km, one_per_key, places
from vitrine.plans.trends import sold_lines
from vitrine.sources.raw import read_raw
from vitrine.sources.store import TableStore

ADDRESS_REPAIR_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM zip_geo),
f AS (SELECT geolocation_zip_code_prefix AS zip, upper(trim(geolocation_state)) AS state, lower(trim(geolocation_city)) AS spelling,
             trim(regexp_replace(strip_accents(lower(geolocation_city)), '[^\x00-\x7F]', '', 'g')) AS city FROM v),
z AS (SELECT zip, city, state FROM f GROUP BY zip, city, state QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city, state) = 1),
s AS (SELECT city, state, spelling FROM f GROUP BY city, state, spelling QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY count(*) DESC, spelling) = 1),
p AS (SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip, customer_city AS own_city, customer_state AS own_state FROM shoppers
      UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM merchants),
r AS (SELECT p.*, coalesce(s.spelling, lower(trim(own_city))) AS city, coalesce(z.state, upper(trim(own_state))) AS state
      FROM p LEFT JOIN z ON p.zip = z.zip LEFT JOIN s ON z.city = s.city AND z.state = s.state)
SELECT party, party_id, city, state, city IS DISTINCT FROM own_city OR state IS DISTINCT FROM own_state AS repaired FROM r
"""


def address_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and state of every customer and seller, as most geolocation points spell them.

    Points vote, exact repeats once: first for the place of each zip prefix, accents and
    case aside, then for the spelling of each place.  Ties go to the smaller text.
    Parties without a known prefix keep their own address in plain form.
    """
    votes = read_raw(spark, source_dir, "zip_geo").distinct().groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.trim(fold_text("geolocation_city")).alias("folded"),
        F.upper(F.trim("geolocation_state")).alias("state"), F.lower(F.trim("geolocation_city")).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))

    def winner(keys: list[str], texts: list[str]) -> DataFrame:
        counts = votes.groupBy(*keys, *texts).agg(F.sum("n").alias("n"))
        return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), *texts)).alias("w")).select(*keys, *[f"w.{t}" for t in texts])

    agreed = winner(["zip"], ["folded", "state"]).join(winner(["folded", "state"], ["spelling"]), ["folded", "state"])
    party = lambda table, kind: read_raw(spark, source_dir, table).select(
        F.lit(kind).alias("party"), F.col(f"{kind}_id").alias("party_id"), F.col(f"{kind}_zip_code_prefix").alias("zip"),
        F.col(f"{kind}_city").alias("own_city"), F.col(f"{kind}_state").alias("own_state"))
    parties = party("shoppers", "customer").union(party("merchants", "seller"))
    city, state = F.coalesce("spelling", F.lower(F.trim("own_city"))), F.coalesce("state", F.upper(F.trim("own_state")))
    return parties.join(agreed, "zip", "left").select(
        "party", "party_id", city.alias("city"), state.alias("state"),
        (~city.eqNullSafe(F.col("own_city")) | ~state.eqNullSafe(F.col("own_state"))).alias("repaired"))


#: Cells around the globe, from fine to one for all; each count divides the one before.
GRIDS = (512, 128, 32, 8, 1)


def cell(degrees: Column, cells: int) -> Column:
    return F.floor((degrees + 180) * cells / 360).cast("int")


def nearest_points(asked: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Distance in km from every asked (key, lat, lng) to the closest point with the same key, as ``km``.

    Points are looked up in a grid: each asks its own cell and the eight around it.  What
    lies outside is farther than a cell's width, so a nearer point found inside is the
    closest.  Whoever found none that near asks a coarser grid, up to one cell for all.
    Asked points whose key has no point are left out.
    """
    store = TableStore.for_source(asked.sparkSession, key, area="grids")
    found = None
    for cells in GRIDS:
        width = math.radians(360 / cells)
        around = lambda c: F.array_distinct(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.pmod(cell(F.col(c), cells) + d, F.lit(cells))))
        there = points.select(key, F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"),
                              F.pmod(cell(F.col("lat"), cells), F.lit(cells)).alias("y"), F.pmod(cell(F.col("lng"), cells), F.lit(cells)).alias("x"))
        near = (asked.withColumn("y", F.explode(around("lat"))).withColumn("x", F.explode(around("lng"))).join(there, [key, "y", "x"])
                .groupBy(key, "lat", "lng").agg(F.min(distance_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))).alias("km")))
        # The closest point of the meridian one cell away; rounding must not let a farther point win.
        sure = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * math.sin(width)) * 0.999 if cells > 4 else F.lit(float("inf"))
        done = near.where(F.col("km") <= sure)
        found = done if found is None else found.union(done)
        if cells > 1:
            found, _ = store.publish("found", found)
            asked, _ = store.publish("asked", asked.join(found.select(key, "lat", "lng"), [key, "lat", "lng"], "left_anti"))
            if asked.isEmpty():
                break
    return found


LOCAL_SUPPLY_GAPS_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
           FROM (SELECT DISTINCT * FROM zip_geo) GROUP BY 1),
i AS (SELECT upper(trim(s.customer_state)) AS customer_state, upper(trim(m.seller_state)) AS seller_state, m.seller_id,
             coalesce(p.product_category_name, 'unknown') AS category, a.lat AS lat, a.lng AS lng, b.lat AS to_lat, b.lng AS to_lng
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN ({FACT_ORDERS_SQL}) f ON l.order_id = f.order_id
      JOIN shoppers s ON f.customer_id = s.customer_id JOIN merchants m ON l.seller_id = m.seller_id
      JOIN catalog_products p ON l.product_id = p.product_id
      JOIN g a ON a.zip = s.customer_zip_code_prefix JOIN g b ON b.zip = m.seller_zip_code_prefix),
km AS (SELECT a.category, a.lat, a.lng, b.to_lat, b.to_lng,
              2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(to_lat - lat) / 2), 2)
                  + cos(radians(lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - lng) / 2), 2)))) AS km
       FROM (SELECT DISTINCT category, lat, lng FROM i) a JOIN (SELECT DISTINCT category, to_lat, to_lng FROM i) b ON a.category = b.category),
n AS (SELECT category, lat, lng, min(km) AS km FROM km GROUP BY 1, 2, 3),
c AS (SELECT category, seller_state, count(DISTINCT seller_id) AS sellers FROM i GROUP BY 1, 2)
SELECT i.customer_state, i.category, count(*) AS items, coalesce(any_value(c.sellers), 0) AS local_sellers,
       avg(km.km) AS mean_shipped_km, avg(n.km) AS mean_nearest_km
FROM i JOIN km ON i.category = km.category AND i.lat = km.lat AND i.lng = km.lng AND i.to_lat = km.to_lat AND i.to_lng = km.to_lng
JOIN n ON i.category = n.category AND i.lat = n.lat AND i.lng = n.lng
LEFT JOIN c ON c.category = i.category AND c.seller_state = i.customer_state
GROUP BY 1, 2
"""


def local_supply_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far items travel to each state's customers, against the closest seller of the category.

    Items are counted per route and category before distances are taken.  Items whose
    customer, seller, product or place isn't known are left out.
    """
    party = lambda table, kind: one_per_key(
        read_raw(spark, source_dir, table), f"{kind}_id", F.col(f"{kind}_zip_code_prefix").alias(f"{kind}_zip"), F.upper(F.trim(f"{kind}_state")).alias(f"{kind}_state"))
    known = read_raw(spark, source_dir, "catalog_products").select("product_id")
    sold = (sold_lines(spark, source_dir).join(known, "product_id", "left_semi").groupBy("customer_id", "seller_id", "category")
            .agg(F.count(F.lit(1)).alias("items")).join(party("shoppers", "customer"), "customer_id").join(party("merchants", "seller"), "seller_id"))
    points = places(spark, source_dir)
    routes = (sold.groupBy("customer_zip", "customer_state", "seller_id", "seller_zip", "seller_state", "category").agg(F.sum("items").alias("items"))
              .join(points.toDF("customer_zip", "lat", "lng"), "customer_zip").join(points.toDF("seller_zip", "to_lat", "to_lng"), "seller_zip"))
    routes, _ = TableStore.for_source(spark, source_dir).publish("supply_routes", routes)
    offers = routes.select("category", F.col("to_lat").alias("lat"), F.col("to_lng").alias("lng")).distinct()
    nearest = nearest_points(routes.select("category", "lat", "lng").distinct(), offers, "category").withColumnRenamed("km", "nearest_km")
    local = routes.groupBy("category", F.col("seller_state").alias("customer_state")).agg(F.count_distinct("seller_id").alias("local_sellers"))
    mean = lambda km: F.sum(km * F.col("items")) / F.sum("items")
    shipped = distance_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))
    gaps = routes.join(nearest, ["category", "lat", "lng"]).groupBy("customer_state", "category").agg(
        F.sum("items").alias("items"), mean(shipped).alias("mean_shipped_km"), mean(F.col("nearest_km")).alias("mean_nearest_km"))
    return gaps.join(local, ["category", "customer_state"], "left").select(
        "customer_state", "category", "items", F.coalesce("local_sellers", F.lit(0)).alias("local_sellers"), "mean_shipped_km", "mean_nearest_km")
