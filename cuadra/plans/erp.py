"""The ERP side: sales with nested lines and receivables, stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.timeutil import in_working_hours, local_time
from cuadra.sources.tables import Tables




def delivery_issue_cost(t: Tables) -> DataFrame:
    """Cost per (sale, variant) from stock issues of the sale's deliveries.

    Deliveries are exploded from each sale (one row per delivery id) and joined to the
    issue moves on the delivery id; both sides shuffle on that id. Moves whose delivery
    belongs to no sale drop out in the inner join.
    """
    deliveries = t.erp_sales.select(F.col("id").alias("sale_id"),
                                    F.explode("delivery_ids").alias("ref_id"))
    issues = t.stock_moves.filter((F.col("type") == "ISSUE") & (F.col("ref_type") == "Delivery")) \
        .select("ref_id", "variant_id", "total_cost")
    return issues.join(deliveries, "ref_id", "inner").groupBy("sale_id", "variant_id").agg(
        F.sum(-F.col("total_cost")).cast("decimal(38,2)").alias("costo"), n_rows().alias("moves"))


def issue_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each ERP sale and variant from stock issue movements of its deliveries."""
    return delivery_issue_cost(Tables(spark, data_dir))


ISSUE_COST_SQL = """
WITH d AS (SELECT id AS sale_id, unnest(delivery_ids) AS ref_id FROM erp_sales)
SELECT d.sale_id, m.variant_id, CAST(sum(-m.total_cost) AS DECIMAL(38,2)) AS costo, count(*) AS moves
FROM stock_moves m JOIN d ON d.ref_id = m.ref_id
WHERE m.type = 'ISSUE' AND m.ref_type = 'Delivery' GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------

AGING_ANCHOR = "2027-01-01"


def receivables_aging(spark: SparkSession, data_dir: str, anchor: str = AGING_ANCHOR) -> DataFrame:
    """Open receivables by days past due at an anchor date."""
    s = Tables(spark, data_dir).erp_sales.select("receivable").filter(F.col("receivable").isNotNull())
    r = s.select("receivable.*").filter(
        F.coalesce(F.col("status") != "CANCELLED", F.lit(True)) & F.col("uncollectible_at").isNull())
    open_amt = F.coalesce(F.col("open_amount"),
                          F.coalesce(F.col("amount"), F.lit(0)) - F.coalesce(F.col("paid_amount"), F.lit(0)))
    days = F.datediff(F.to_date(F.lit(anchor)), F.to_date("due_date"))
    bucket = (F.when(F.col("due_date").isNull(), "no_due_date")
              .when(days <= 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60")
              .when(days <= 90, "61-90").otherwise("90+"))
    return r.select(open_amt.alias("open"), bucket.alias("bucket")).filter(F.col("open") > 0) \
        .groupBy("bucket").agg(n_rows().alias("receivables"),
                               F.sum("open").cast("decimal(38,2)").alias("open_amount"))


RECEIVABLES_AGING_SQL = """
WITH r AS (SELECT receivable.* FROM erp_sales WHERE receivable IS NOT NULL),
o AS (SELECT coalesce(open_amount, coalesce(amount, 0) - coalesce(paid_amount, 0)) AS open,
             date_diff('day', CAST(due_date AS DATE), DATE '2027-01-01') AS days, due_date
      FROM r WHERE coalesce(status <> 'CANCELLED', true) AND uncollectible_at IS NULL)
SELECT CASE WHEN due_date IS NULL THEN 'no_due_date' WHEN days <= 0 THEN 'current'
            WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            ELSE '90+' END AS bucket, count(*) AS receivables,
       CAST(sum(open) AS DECIMAL(38,2)) AS open_amount
FROM o WHERE open > 0 GROUP BY 1
"""


# ---------------------------------------------------------------------------

def valued_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand stock per warehouse at current average cost, against stored movement value."""
    t = Tables(spark, data_dir)
    moves = t.stock_moves
    per_variant = moves.groupBy("warehouse_id", "variant_id").agg(
        F.sum("qty").alias("on_hand"), F.sum("total_cost").alias("stored"))
    cost = t.dim("sku_master").select(F.col("erp_variant_id").alias("variant_id"), "costo_pmp")
    valued = per_variant.join(cost, "variant_id", "left")
    per_wh = valued.groupBy("warehouse_id").agg(
        F.sum("on_hand").cast("decimal(38,4)").alias("units"),
        F.sum("stored").cast("decimal(38,2)").alias("stored_value"),
        F.coalesce(F.sum(F.col("on_hand") * F.col("costo_pmp")), F.lit(0))
        .cast("decimal(38,2)").alias("cost_value"))
    branch = t.dim("branches").select("warehouse_id", F.col("name").alias("branch"))
    out = per_wh.join(branch, "warehouse_id", "left")
    return out.select("warehouse_id", "branch", "units", "stored_value", "cost_value",
                      (F.abs(F.col("cost_value") - F.coalesce("stored_value", F.lit(0))) > 1)
                      .alias("differs"))


VALUED_STOCK_SQL = """
WITH v AS (SELECT warehouse_id, variant_id, sum(qty) AS on_hand, sum(total_cost) AS stored
           FROM stock_moves GROUP BY 1, 2),
w AS (SELECT v.warehouse_id, CAST(sum(on_hand) AS DECIMAL(38,4)) AS units,
             CAST(sum(stored) AS DECIMAL(38,2)) AS stored_value,
             CAST(coalesce(sum(on_hand * s.costo_pmp), 0) AS DECIMAL(38,2)) AS cost_value
      FROM v LEFT JOIN sku_master s ON s.erp_variant_id = v.variant_id GROUP BY 1)
SELECT w.warehouse_id, b.name AS branch, units, stored_value, cost_value,
       abs(cost_value - coalesce(stored_value, 0)) > 1 AS differs
FROM w LEFT JOIN branches b ON b.warehouse_id = w.warehouse_id
"""

OPENING_CUT = "2026-09-01 00:00:00"


def opening_inventory(spark: SparkSession, data_dir: str, cut: str = OPENING_CUT) -> DataFrame:
    """Warehouse and product pairs with positive stock at a cut, with units and value."""
    t = Tables(spark, data_dir)
    units = t.stock_moves.filter(F.col("created_at") < F.lit(cut).cast("timestamp")) \
        .groupBy("warehouse_id", "variant_id").agg(F.sum("qty").cast("decimal(38,4)").alias("units")) \
        .filter(F.col("units") > 0)
    sku = t.dim("sku_master").select(F.col("erp_variant_id").alias("variant_id"), "sku", "costo_pmp")
    j = units.join(sku, "variant_id", "left")
    return j.select("warehouse_id", "variant_id", "sku", "units",
                    F.round(F.col("units") * F.col("costo_pmp"), 2).cast("decimal(38,2)").alias("value"))


OPENING_INVENTORY_SQL = """
WITH u AS (SELECT warehouse_id, variant_id, CAST(sum(qty) AS DECIMAL(38,4)) AS units FROM stock_moves
           WHERE created_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY 1, 2 HAVING sum(qty) > 0)
SELECT u.warehouse_id, u.variant_id, s.sku, u.units,
       CAST(round(u.units * s.costo_pmp, 2) AS DECIMAL(38,2)) AS value
FROM u LEFT JOIN sku_master s ON s.erp_variant_id = u.variant_id
"""


# ---------------------------------------------------------------------------

def status_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP sales per status and document type, nulls shown as 'NULL'."""
    s = Tables(spark, data_dir).erp_sales
    return s.groupBy(F.coalesce("status", F.lit("NULL")).alias("status"),
                     F.coalesce("doc_type", F.lit("NULL")).alias("doc_type")).agg(
        n_rows().alias("rows"), F.sum("total").cast("decimal(38,2)").alias("total"))


STATUS_CENSUS_SQL = """
SELECT coalesce(status, 'NULL') AS status, coalesce(doc_type, 'NULL') AS doc_type, count(*) AS rows,
       CAST(sum(total) AS DECIMAL(38,2)) AS total FROM erp_sales GROUP BY 1, 2
"""

# Declared label sets of the ERP's enumerated columns.
ENUM_DOMAINS = {
    "erp_sales.status": ["DRAFT", "PREPARING", "DELIVERED", "CANCELLED"],
    "erp_sales.doc_type": ["FACTURA", "BOLETA", "NOTA", "GUIA"],
    "receivable.status": ["OPEN", "PARTIAL", "PAID", "OVERDUE", "CANCELLED"],
    "receivable.kind": ["SALE", "MANUAL", "DEBIT_NOTE"],
    "stock_moves.type": ["RECEIPT", "ISSUE", "ADJUSTMENT", "TRANSFER_IN", "TRANSFER_OUT", "PICK",
                         "RETURN", "REVALUATION", "ASSEMBLY_OUT", "ASSEMBLY_IN"],
    "customers.kind": ["CUSTOMER", "SUPPLIER", "BOTH", "COLLABORATOR"],
}


def enum_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared label sets, with their row counts."""
    t = Tables(spark, data_dir)
    sources = {
        "erp_sales.status": t.erp_sales.select(F.col("status").alias("value")),
        "erp_sales.doc_type": t.erp_sales.select(F.col("doc_type").alias("value")),
        "receivable.status": t.erp_sales.select(F.col("receivable.status").alias("value")),
        "receivable.kind": t.erp_sales.select(F.col("receivable.kind").alias("value")),
        "stock_moves.type": t.stock_moves.select(F.col("type").alias("value")),
        "customers.kind": t.customers.select(F.col("kind").alias("value")),
    }
    out = None
    for name, df in sources.items():
        bad = df.filter(F.col("value").isNotNull() & ~F.col("value").isin(ENUM_DOMAINS[name])) \
            .groupBy("value").agg(n_rows().alias("rows")) \
            .select(F.lit(name).alias("column_name"), "value", "rows")
        out = bad if out is None else out.unionByName(bad)
    return out


def _enum_sql() -> str:
    exprs = {"erp_sales.status": ("status", "erp_sales"),
             "erp_sales.doc_type": ("doc_type", "erp_sales"),
             "receivable.status": ("receivable.status", "erp_sales"),
             "receivable.kind": ("receivable.kind", "erp_sales"),
             "stock_moves.type": ("type", "stock_moves"),
             "customers.kind": ("kind", "customers")}
    parts = []
    for name, (col, table) in exprs.items():
        labels = ", ".join(f"'{v}'" for v in ENUM_DOMAINS[name])
        parts.append(f"SELECT '{name}' AS column_name, {col} AS value, count(*) AS rows FROM {table} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN ({labels}) GROUP BY 2")
    return "\nUNION ALL\n".join(parts)


ENUM_DOMAIN_SQL = _enum_sql()


def business_hours_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP sales by local business date and whether they fell in working hours."""
    s = Tables(spark, data_dir).erp_sales
    local = local_time(F.col("sale_date"))
    return s.select(F.to_date(local).alias("business_date"), in_working_hours(local).alias("in_hours"),
                    "total").groupBy("business_date", "in_hours").agg(
        n_rows().alias("sales"), F.sum("total").cast("decimal(38,2)").alias("total"))


BUSINESS_HOURS_SALES_SQL = """
WITH l AS (SELECT timezone('America/Santiago', timezone('UTC', sale_date)) AS lt, total FROM erp_sales),
c AS (SELECT CAST(lt AS DATE) AS business_date,
             CASE WHEN isodow(lt) BETWEEN 1 AND 4 THEN hour(lt) * 60 + minute(lt) >= 420
                                                  AND hour(lt) * 60 + minute(lt) < 1110
                  WHEN isodow(lt) = 5 THEN hour(lt) * 60 + minute(lt) >= 420
                                       AND hour(lt) * 60 + minute(lt) < 1020
                  ELSE false END AS in_hours, total FROM l)
SELECT business_date, in_hours, count(*) AS sales, CAST(sum(total) AS DECIMAL(38,2)) AS total
FROM c GROUP BY 1, 2
"""
