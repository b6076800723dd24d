"""Legacy documents carried over: late changes into the warehouse copy, open orders into
the new system."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.numbers import int_or_null, is_plain_number
from cuadra.plans.legacy import current_docs
from cuadra.session import work_dir
from cuadra.sources.tables import Tables

log = logging.getLogger(__name__)

# Document kind at the source: (origin in the copy, sign of its amounts).
ORIGINS = {"PEDIDO": ("VENTA", 1), "NC": ("NOTA_CREDITO", -1), "ANEXO": ("ANEXO", 0)}
LOOKBACK_DAYS = 300
COPY_COLUMNS = ["origen", "pid", "linea", "sku", "facturado", "qty", "totaliza_vta"]


def _exact_number(text: Column) -> Column:
    """Digits with an optional sign and '.', as a decimal with 7 places; other text is 0."""
    plain = F.trim(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    return F.coalesce(F.when(plain, F.trim(text).try_cast("decimal(21,7)")), F.lit(0).cast("decimal(21,7)"))


def _exact_product(units: Column, price: Column) -> Column:
    """``units * price`` with all 14 places: in two parts, as the whole would be too wide for
    a decimal and lose places."""
    whole = F.floor(price).cast("decimal(15,0)")
    return (units * whole).cast("decimal(24,7)") + (units * (price - whole).cast("decimal(8,7)")).cast("decimal(31,14)")


def lookback_upsert(spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS, target: str | None = None) -> DataFrame:
    """The warehouse copy with every document changed in the last ``days`` loaded anew.

    All copy rows of a changed document give way to its present lines. Under ``target`` (a
    new folder by default) are written the replaced rows as a dated backup, the resulting
    copy, and a report of the rows replaced, added (documents new to the copy) and removed
    (documents without lines now). A second run gives the same copy.
    """
    t = Tables(spark, data_dir)
    root = target or work_dir(spark, "lookback")
    kind = lambda i: F.create_map(*[F.lit(x) for k, v in ORIGINS.items() for x in (k, v[i])])[F.col("doc_kind")]
    since = t.order_docs.select(F.max("updated_at") - F.make_dt_interval(days=F.lit(days))).scalar()
    current_docs(t.order_docs, ["dt_out"]).filter(F.col("doc_kind").isin(list(ORIGINS)) & (F.col("updated_at") > since)) \
        .select("doc_kind", "pid", kind(0).alias("origen"), kind(1).alias("sign"), F.to_date("dt_out").alias("facturado")) \
        .write.parquet(f"{root}/changed_documents")
    changed = spark.read.parquet(f"{root}/changed_documents")

    copy, document = t.sales_mirror.select(*COPY_COLUMNS), ["origen", "pid"]
    backup = f"{root}/replaced_{dt.date.today():%Y%m%d}"
    copy.join(changed, document, "left_semi").write.parquet(backup)
    units = _exact_number(F.col("entrega")) + _exact_number(F.col("picking"))
    amount = F.round(_exact_product(units, _exact_number(F.col("pu"))), 2)
    signed = F.when(F.col("sign") > 0, amount).when(F.col("sign") < 0, -amount).otherwise(F.lit(0))
    lines = t.order_lines.join(changed, ["doc_kind", "pid"]).select(
        "origen", "pid", "linea", "sku", "facturado", F.round(units, 4).cast("decimal(18,4)").alias("qty"),
        signed.cast("decimal(18,2)").alias("totaliza_vta"))
    copy.join(changed, document, "left_anti").withColumn("reloaded", F.lit(False)) \
        .unionByName(lines.withColumn("reloaded", F.lit(True))).write.parquet(f"{root}/sales_copy")
    result = spark.read.parquet(f"{root}/sales_copy")

    old = spark.read.parquet(backup).groupBy(*document).agg(n_rows().alias("old"))
    new = result.filter("reloaded").groupBy(*document).agg(n_rows().alias("new"))
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    old.join(new, document, "full").agg(
        total("old", F.col("new").isNotNull()).alias("replaced"), total("new", F.col("old").isNull()).alias("added"),
        total("old", F.col("new").isNull()).alias("removed")).write.parquet(f"{root}/report")
    log.info("look-back: %s", spark.read.parquet(f"{root}/report").first())
    return result.select(*COPY_COLUMNS)


LOOKBACK_UPSERT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_kind, pid
                          ORDER BY version DESC, updated_at DESC) AS rn FROM order_docs) WHERE rn = 1),
c AS (SELECT doc_kind, pid, CAST(dt_out AS DATE) AS facturado,
             CASE doc_kind WHEN 'PEDIDO' THEN 'VENTA' WHEN 'NC' THEN 'NOTA_CREDITO' ELSE 'ANEXO' END AS origen,
             CASE doc_kind WHEN 'PEDIDO' THEN 1 WHEN 'NC' THEN -1 ELSE 0 END AS sign
      FROM d WHERE doc_kind IN ('PEDIDO', 'NC', 'ANEXO')
        AND updated_at > (SELECT max(updated_at) - INTERVAL 300 DAY FROM order_docs)),
n AS (SELECT l.*, CASE WHEN regexp_full_match(trim(entrega), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                       THEN CAST(trim(entrega) AS DECIMAL(18,7)) ELSE 0 END
                + CASE WHEN regexp_full_match(trim(picking), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                       THEN CAST(trim(picking) AS DECIMAL(18,7)) ELSE 0 END AS units,
             CASE WHEN regexp_full_match(trim(pu), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                  THEN CAST(trim(pu) AS DECIMAL(18,7)) ELSE 0 END AS price FROM order_lines l)
SELECT origen, pid, linea, sku, facturado, qty, totaliza_vta FROM sales_mirror m
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.origen = m.origen AND c.pid = m.pid)
UNION ALL
SELECT origen, n.pid, linea, sku, facturado, CAST(units AS DECIMAL(18,4)), CAST(sign * round(units * price, 2) AS DECIMAL(18,2))
FROM n JOIN c ON c.doc_kind = n.doc_kind AND c.pid = n.pid
"""


def promote_orders(spark: SparkSession, data_dir: str, since: str = "2026-01-01", until: str = "2026-10-01",
                   target: str | None = None) -> DataFrame:
    """Legacy orders of a period as sales of the new system, or set aside with the reason.

    Under ``target`` (a new folder by default) are written ``orders`` partitioned by status,
    the ``lines`` of promoted orders, ``new_parties`` (their customers unknown to the new
    system) and ``log`` (orders read, promoted and rejected).
    """
    t = Tables(spark, data_dir)
    root = target or work_dir(spark, "promotion")
    orders = current_docs(t.order_docs.filter(F.col("doc_kind") == "PEDIDO"), ["dt_out", "cliente_id", "sucursal_id", "usr_in", "total"]) \
        .filter((F.col("dt_out") >= F.lit(since).cast("timestamp")) & (F.col("dt_out") < F.lit(until).cast("timestamp"))) \
        .select("pid", "total", int_or_null(F.col("cliente_id")).alias("customer"),
                int_or_null(F.col("sucursal_id")).alias("branch"), int_or_null(F.col("usr_in")).alias("user"))
    lines = t.order_lines.filter(F.col("doc_kind") == "PEDIDO")
    known = t.dim("sku_master").select("sku", F.lit(True).alias("known"))
    readable = is_plain_number(F.col("entrega")) & is_plain_number(F.col("pu"))
    per_order = lines.join(known, "sku", "left").groupBy("pid").agg(
        n_rows().alias("lines"), F.max(F.col("known").isNull()).alias("product"), F.max(~readable).alias("amount"))
    customers = t.customers.select(F.col("cliente_id").alias("customer"), F.col("cliente_id").alias("customer_id"), "erp_party_id")
    branches = t.dim("branches").select(F.col("bodega_id").cast("bigint").alias("branch"), F.col("erp_branch_id").alias("branch_id"))
    staff = t.dim("staff").select(F.col("user_id").alias("user"), F.col("erp_user_id").alias("salesperson_id"))
    reason = F.when(F.col("customer_id").isNull(), "customer").when(F.col("branch_id").isNull(), "branch") \
        .when(F.col("lines").isNull(), "lines").when(F.col("product"), "product").when(F.col("amount"), "amount")
    orders.join(customers, "customer", "left").join(branches, "branch", "left").join(staff, "user", "left") \
        .join(per_order, "pid", "left").withColumn("reason", reason) \
        .select("pid", F.when(F.col("reason").isNull(), "promoted").otherwise("rejected").alias("status"), "reason", "customer_id",
                "branch_id", "salesperson_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "total", "erp_party_id") \
        .write.partitionBy("status").parquet(f"{root}/orders")
    done = spark.read.parquet(f"{root}/orders")
    promoted = done.filter(F.col("status") == "promoted")
    lines.join(promoted.select("pid"), "pid", "left_semi").write.parquet(f"{root}/lines")
    promoted.filter(F.col("erp_party_id").isNull()).select("customer_id").distinct().write.parquet(f"{root}/new_parties")
    done.agg(n_rows().alias("read"), F.count(F.when(F.col("reason").isNull(), 1)).alias("promoted"), F.count("reason").alias("rejected")) \
        .write.parquet(f"{root}/log")
    return done.select("pid", "status", "reason", "customer_id", "branch_id", "salesperson_id", "lines", "total")


PROMOTE_ORDERS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY version DESC, updated_at DESC) AS rn
                          FROM order_docs WHERE doc_kind = 'PEDIDO')
           WHERE rn = 1 AND dt_out >= TIMESTAMP '2026-01-01' AND dt_out < TIMESTAMP '2026-10-01'),
l AS (SELECT pid, count(*) AS lines, bool_or(sku NOT IN (SELECT sku FROM sku_master)) AS product,
             bool_or(NOT coalesce(regexp_full_match(trim(entrega), '[0-9]+') AND regexp_full_match(trim(pu), '[0-9]+'), false)) AS amount
      FROM order_lines WHERE doc_kind = 'PEDIDO' GROUP BY pid),
j AS (SELECT d.pid, c.cliente_id AS customer_id, b.erp_branch_id AS branch_id, s.erp_user_id AS salesperson_id,
             coalesce(l.lines, 0) AS lines, d.total, product, amount
      FROM d LEFT JOIN customers c ON c.cliente_id = try_cast(trim(d.cliente_id) AS BIGINT)
      LEFT JOIN branches b ON b.bodega_id = try_cast(trim(d.sucursal_id) AS BIGINT)
      LEFT JOIN staff s ON s.user_id = try_cast(trim(d.usr_in) AS BIGINT) LEFT JOIN l ON l.pid = d.pid),
r AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'customer' WHEN branch_id IS NULL THEN 'branch' WHEN lines = 0 THEN 'lines'
                     WHEN product THEN 'product' WHEN amount THEN 'amount' END AS reason FROM j)
SELECT pid, CASE WHEN reason IS NULL THEN 'promoted' ELSE 'rejected' END AS status, reason, customer_id, branch_id,
       salesperson_id, lines, total FROM r
"""
