"""Stock movements: average cost replayed in order, and deliveries against what left stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.sources.tables import Tables

INCOMING = ["RECEIPT", "RETURN", "TRANSFER_IN", "ASSEMBLY_IN"]
OUTGOING = ["ISSUE", "PICK", "TRANSFER_OUT", "ASSEMBLY_OUT"]
UNSOLD = "-"


# ---------------------------------------------------------------------------
# cost_replay

def _after_move(state: Column, move: Column) -> Column:
    """One movement applied to ``state``.

    What a run of movements does to an average cost ``a`` that it starts with is always
    ``scale * a + shift``; ``fresh`` is the average it leaves when there was none before.
    """
    units, change = state["units"], move["change"]
    held, moved, cost = units.cast("double"), change.cast("double"), move["cost"]
    priced = move["incoming"] & (change > 0) & cost.isNotNull()
    restart, blend = priced & (units <= 0), priced & (units > 0)
    revalued = move["revaluation"] & (units > 0) & cost.isNotNull()

    def average(before: Column) -> Column:
        return F.when(restart, cost / moved).when(blend, (held * before + cost) / (held + moved)) \
            .when(revalued, before + cost / held).otherwise(before)

    return F.struct(
        (units + change).cast("decimal(38,4)").alias("units"),
        F.when(priced & state["fresh"].isNull(), cost / moved).otherwise(average(state["fresh"])).alias("fresh"),
        F.when(restart, F.lit(0.0)).when(blend, state["scale"] * held / (held + moved)).otherwise(state["scale"]).alias("scale"),
        average(state["shift"]).alias("shift"))


def replay_costs(moves: DataFrame) -> DataFrame:
    """(warehouse_id, variant_id, on_hand, avg_cost, inventory_value) after all ``moves``.

    The movements of a product in a warehouse are replayed day by day in parallel: a first
    pass sums the units before each day, then every day is reduced to what it does to an average
    cost, and the days are put together in order. No task needs more than one day of a series.
    """
    kind, size = F.col("type"), F.coalesce(F.abs("qty"), F.lit(0))
    incoming = kind.isin(INCOMING) | ((kind == "ADJUSTMENT") & (F.col("qty") > 0))
    outgoing = kind.isin(OUTGOING) | ((kind == "ADJUSTMENT") & (F.col("qty") < 0))
    series = ["warehouse_id", "variant_id"]
    steps = moves.select(
        *series, F.to_date("created_at").alias("day"), "created_at", "id",
        F.when(incoming, size).when(outgoing, -size).otherwise(0).cast("decimal(38,4)").alias("change"),
        F.coalesce(incoming, F.lit(False)).alias("incoming"), F.coalesce(kind == "REVALUATION", F.lit(False)).alias("revaluation"),
        F.col("total_cost").cast("double").alias("cost"))

    earlier = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = steps.groupBy(*series, "day").agg(F.sum("change").alias("change")) \
        .select(*series, "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).cast("decimal(38,4)").alias("opening"))
    # The opening balance travels as a row of its day, so that the movements are shuffled once.
    rows = steps.withColumn("opening", F.lit(None).cast("decimal(38,4)")).unionByName(opening, allowMissingColumns=True)
    move = F.struct("created_at", "id", "change", "incoming", "revaluation", "cost")
    days = rows.groupBy(*series, "day").agg(F.max("opening").alias("opening"), F.sort_array(
        F.collect_list(F.when(F.col("opening").isNull(), move))).alias("moves"))
    start = F.struct(F.col("opening").alias("units"), F.lit(None).cast("double").alias("fresh"),
                     F.lit(1.0).alias("scale"), F.lit(0.0).alias("shift"))
    effect = days.select(*series, "day", F.aggregate("moves", start, _after_move).alias("effect"))

    in_order = F.sort_array(F.collect_list(F.struct("day", "effect")))
    final = F.aggregate("days", F.lit(None).cast("double"), lambda a, d: F.when(a.isNull(), d["effect"]["fresh"])
                        .otherwise(d["effect"]["scale"] * a + d["effect"]["shift"]))
    return effect.groupBy(*series).agg(in_order.alias("days")) \
        .select(*series, F.element_at("days", -1)["effect"]["units"].alias("on_hand"), final.alias("avg_cost")) \
        .withColumn("inventory_value", F.col("on_hand").cast("double") * F.col("avg_cost"))


def cost_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost and value of every product in every warehouse, from all stock movements,
    to hold against the cost that the ERP keeps."""
    return replay_costs(Tables(spark, data_dir).stock_moves)


COST_REPLAY_SQL = """
WITH RECURSIVE m AS (
  SELECT warehouse_id, variant_id, type, abs(coalesce(qty, 0)) AS q, CAST(total_cost AS DOUBLE) AS c,
         CASE WHEN type IN ('RECEIPT', 'RETURN', 'TRANSFER_IN', 'ASSEMBLY_IN') OR type = 'ADJUSTMENT' AND qty > 0 THEN 1
              WHEN type IN ('ISSUE', 'PICK', 'TRANSFER_OUT', 'ASSEMBLY_OUT') OR type = 'ADJUSTMENT' AND qty < 0 THEN -1
              ELSE 0 END AS way,
         row_number() OVER (PARTITION BY warehouse_id, variant_id ORDER BY created_at, id) AS n FROM stock_moves),
r AS (
  SELECT DISTINCT warehouse_id, variant_id, CAST(0 AS BIGINT) AS n, CAST(0 AS DECIMAL(38,4)) AS u, CAST(NULL AS DOUBLE) AS a FROM m
  UNION ALL
  SELECT r.warehouse_id, r.variant_id, m.n, CAST(r.u + way * q AS DECIMAL(38,4)),
         CASE WHEN way = 1 AND q > 0 AND c IS NOT NULL
                THEN CASE WHEN r.u <= 0 OR r.a IS NULL THEN c / q ELSE (r.u * r.a + c) / (r.u + q) END
              WHEN type = 'REVALUATION' AND r.u > 0 AND c IS NOT NULL THEN r.a + c / r.u ELSE r.a END
  FROM r JOIN m ON m.warehouse_id IS NOT DISTINCT FROM r.warehouse_id
               AND m.variant_id IS NOT DISTINCT FROM r.variant_id AND m.n = r.n + 1)
SELECT warehouse_id, variant_id, u AS on_hand, a AS avg_cost, u * a AS inventory_value FROM r
QUALIFY row_number() OVER (PARTITION BY warehouse_id, variant_id ORDER BY n DESC) = 1
"""


# ---------------------------------------------------------------------------
# delivery_check

def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that each ERP sale says it delivered against those that left stock for it.

    Stock that left for a delivery of no sale is listed under sale ``-``. Movements are summed
    per delivery before they meet the sales, so a delivery with very many of them is one row.
    """
    t = Tables(spark, data_dir)
    nothing = F.lit(0).cast("decimal(38,4)")
    said = t.erp_sales.select(F.col("id").alias("sale_id"), F.explode("lines").alias("line")) \
        .select("sale_id", "line.variant_id", F.col("line.qty_delivered").cast("decimal(38,4)").alias("delivered"), nothing.alias("issued"))
    owner = t.erp_sales.select(F.col("id").alias("sale_id"), F.explode("delivery_ids").alias("ref_id")) \
        .groupBy("ref_id").agg(F.min("sale_id").alias("sale_id"))
    left = t.stock_moves.filter((F.col("type") == "ISSUE") & (F.col("ref_type") == "Delivery")) \
        .groupBy("ref_id", "variant_id").agg(F.sum(F.abs("qty")).cast("decimal(38,4)").alias("issued")) \
        .join(owner, "ref_id", "left") \
        .select(F.coalesce("sale_id", F.lit(UNSOLD)).alias("sale_id"), "variant_id", nothing.alias("delivered"), "issued")
    delivered, issued = F.col("delivered"), F.col("issued")
    status = F.when(F.col("sale_id") == UNSOLD, "unsold").when(issued == delivered, "equal") \
        .when(issued < delivered, "short").otherwise("over")
    return said.unionByName(left).filter(F.col("variant_id").isNotNull()).groupBy("sale_id", "variant_id") \
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("delivered", "issued")]) \
        .filter((delivered != 0) | (issued != 0)).withColumn("status", status)


DELIVERY_CHECK_SQL = """
WITH s AS (SELECT id AS sale_id, unnest(lines) AS l FROM erp_sales),
d AS (SELECT sale_id, l.variant_id AS variant_id, sum(coalesce(l.qty_delivered, 0)) AS delivered FROM s
      WHERE l.variant_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT ref_id, min(id) AS sale_id FROM (SELECT id, unnest(delivery_ids) AS ref_id FROM erp_sales) GROUP BY 1),
i AS (SELECT coalesce(o.sale_id, '-') AS sale_id, m.variant_id, sum(abs(coalesce(m.qty, 0))) AS issued
      FROM stock_moves m LEFT JOIN o ON o.ref_id = m.ref_id
      WHERE m.type = 'ISSUE' AND m.ref_type = 'Delivery' AND m.variant_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT sale_id, variant_id, CAST(coalesce(delivered, 0) AS DECIMAL(38,4)) AS delivered,
             CAST(coalesce(issued, 0) AS DECIMAL(38,4)) AS issued FROM d FULL JOIN i USING (sale_id, variant_id))
SELECT *, CASE WHEN sale_id = '-' THEN 'unsold' WHEN issued = delivered THEN 'equal'
               WHEN issued < delivered THEN 'short' ELSE 'over' END AS status
FROM j WHERE delivered <> 0 OR issued <> 0
"""
