"""What customers buy together, and what branches will sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.plans.unified import native_sales, unified_fact
from cuadra.sources.tables import Tables

LEAST_BASKETS = 5


# ---------------------------------------------------------------------------
# bought_together

def sale_baskets(t: Tables) -> DataFrame:
    """(skus): the sorted distinct products of every sale in both systems."""
    legacy = t.sales_mirror.filter((F.col("origen") == "VENTA") & F.col("pid").isNotNull()) \
        .select(F.lit("LEGACY").alias("system"), F.col("pid").cast("string").alias("sale"), "sku")
    variants = t.dim("sku_master").select(F.col("erp_variant_id").alias("variant_id"), "sku")
    erp = native_sales(t.erp_sales).select(F.col("id").alias("sale"), F.explode("lines").alias("line")) \
        .select("sale", "line.variant_id").join(variants, "variant_id").select(F.lit("ERP").alias("system"), "sale", "sku")
    return legacy.unionByName(erp).filter(F.col("sku").isNotNull()).groupBy("system", "sale") \
        .agg(F.array_sort(F.collect_set("sku")).alias("skus")).select("skus")


def pairs_in_baskets(baskets: DataFrame, least: int = LEAST_BASKETS) -> DataFrame:
    """(sku_a, sku_b, baskets, lift) of all pairs of products that share ``least`` baskets.

    ``lift`` says how many times more often the pair occurs than by chance. Pairs are formed
    within one sale's distinct products and counted before they are shuffled.
    """
    total = baskets.select(n_rows()).scalar()
    single = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(n_rows().alias("n")).filter(F.col("n") >= least)
    seconds = F.slice("skus", F.col("at") + 2, F.size("skus"))
    pairs = baskets.select("skus", F.posexplode("skus").alias("at", "sku_a")) \
        .select("sku_a", F.explode(seconds).alias("sku_b")) \
        .groupBy("sku_a", "sku_b").agg(n_rows().alias("baskets")).filter(F.col("baskets") >= least)
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("sku").alias(f"sku_{side}"), F.col("n").cast("double").alias(f"n_{side}")), f"sku_{side}")
    return pairs.select("sku_a", "sku_b", "baskets", (F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together more or less often than chance, over both sales systems, for
    shelf placement and offers."""
    return pairs_in_baskets(sale_baskets(Tables(spark, data_dir)).checkpoint())


BOUGHT_TOGETHER_SQL = """
WITH e AS (SELECT id, unnest(lines) AS l FROM erp_sales
           WHERE legacy_ref IS NULL AND status NOT IN ('DRAFT', 'CANCELLED')),
b AS (SELECT DISTINCT 'L' || pid AS sale, sku FROM sales_mirror WHERE origen = 'VENTA' AND pid IS NOT NULL AND sku IS NOT NULL
      UNION SELECT DISTINCT 'E' || e.id, k.sku FROM e JOIN sku_master k ON k.erp_variant_id = e.l.variant_id WHERE k.sku IS NOT NULL),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS baskets FROM b x JOIN b y ON x.sale = y.sale AND x.sku < y.sku
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT sku_a, sku_b, baskets, baskets * (SELECT count(DISTINCT sale) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.sku = sku_a JOIN n nb ON nb.sku = sku_b
"""


# ---------------------------------------------------------------------------
# sales_forecast

MONTHS_AHEAD = 3
# Each way to forecast is tried from this many past months.
TRIALS = 6


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _last(values: Column, n: int, skipped: int = 0) -> Column:
    end = F.size(values) - skipped
    start = F.greatest(end - n + 1, F.lit(1))
    return F.slice(values, start, F.greatest(end - start + 1, F.lit(0)))


def _ways(known: Column) -> dict[str, Column]:
    """The next months by each way to forecast, from the months ``known``; null where there
    are too few of them."""
    ahead = F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))

    def level(n: int) -> Column:
        mean = _total(_last(known, n)) / F.size(_last(known, n))
        return F.when(F.size(known) >= n, F.transform(ahead, lambda _: mean))

    before = _total(_last(known, 12, skipped=12))
    growth = F.when((F.size(known) >= 24) & (before > 0), _total(_last(known, 12)) / before)
    season = F.transform(ahead, lambda h: F.try_element_at(known, F.size(known) - 12 + h) * growth)
    return {"last month": level(1), "last quarter": level(3), "last year": level(12), "same month a year ago": F.when(growth.isNotNull(), season)}


def forecast(monthly: DataFrame, group: str) -> DataFrame:
    """(group, month, forecast, way, typical_error) for the months after the last whole one.

    ``monthly`` has (group, month, sales); its newest month is taken as unfinished. Months without
    sales count 0. Every group is forecast in the way that would have erred least over its own
    past months, by ``typical_error`` on average; the error is null where no past month can tell.
    """
    last = F.add_months(F.lit(monthly.select(F.max("month")).scalar()), -1)
    known = monthly.filter(F.col("month") <= last).groupBy(group).agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", F.col("sales").cast("double")))).alias("sales"))
    months = F.expr("sequence(first, last, interval 1 month)")
    series = known.withColumn("last", last).select(group, "last", F.transform(
        months, lambda m: F.coalesce(F.try_element_at("sales", m), F.lit(0.0))).alias("all"))
    back = F.explode(F.sequence(F.lit(0), F.least(F.lit(TRIALS), F.size("all") - 1))).alias("back")
    tried = series.select(group, "last", "all", back) \
        .withColumn("known", F.slice("all", 1, F.size("all") - F.col("back"))) \
        .withColumn("actual", F.slice("all", F.size("known") + 1, MONTHS_AHEAD))
    ways = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(name).alias("way"), values.alias("next"))
                               for i, (name, values) in enumerate(_ways(F.col("known")).items())])).alias("by")
    errors = F.zip_with("actual", F.slice("by.next", 1, F.size("actual")), lambda a, b: F.abs(a - b))
    past = F.col("back") > 0
    judged = tried.select(group, "last", "back", "actual", ways).groupBy(group, "last", "by.place", "by.way").agg(
        F.max(F.when(~past, F.col("by.next"))).alias("next"),
        F.when(F.count(F.when(past, F.col("by.next"))) == F.count(F.when(past, 1)),
               F.avg(F.when(past, _total(errors) / F.size("actual")))).alias("error"))
    best = judged.filter(F.col("next").isNotNull()).groupBy(group, "last") \
        .agg(F.min(F.struct(F.col("error").isNull().alias("untried"), "error", "place", "way", "next")).alias("best"))
    return best.select(group, "last", "best", F.posexplode("best.next").alias("at", "value")).select(
        group, F.add_months("last", F.col("at") + 1).alias("month"), F.round("value", 2).cast("decimal(38,2)").alias("forecast"),
        F.col("best.way").alias("way"), F.col("best.error").alias("typical_error"))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each branch in the next three months, over both systems."""
    facts = unified_fact(Tables(spark, data_dir)).filter(F.col("fecha").isNotNull())
    monthly = facts.groupBy("sucursal", F.trunc("fecha", "month").alias("month")).agg(F.sum("venta").alias("sales"))
    return forecast(monthly.checkpoint(), "sucursal")
