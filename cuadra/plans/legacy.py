"""The legacy order system: current documents, source sale lines, three-block fact.

The legacy system keeps document headers (``order_docs``, versioned, one source table
per document kind sharing one pid space) and lines (``order_lines``, amounts as text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.numbers import (int_or_null, is_plain_number, local_amount,
                                      naive_amount)
from cuadra.operators.latest import latest_version, pick_per_key
from cuadra.sources.tables import Tables

# Document kind of the legacy system -> origin label of the warehouse copy, and the
# sign its amounts carry in the fact (credit notes subtract, annexes carry no amount).
KIND_TO_ORIGIN = {"PEDIDO": "VENTA", "NC": "NOTA_CREDITO", "ANEXO": "ANEXO"}
ORIGIN_SIGN = {"VENTA": 1, "NOTA_CREDITO": -1, "ANEXO": 0}


def origin_of_kind(kind: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, o in KIND_TO_ORIGIN.items():
        expr = F.when(kind == k, o).otherwise(expr)
    return expr


def kind_of_origin(origin: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, o in KIND_TO_ORIGIN.items():
        expr = F.when(origin == o, k).otherwise(expr)
    return expr


def sign_of_origin(origin: Column) -> Column:
    expr = F.lit(None).cast("int")
    for o, s in ORIGIN_SIGN.items():
        expr = F.when(origin == o, F.lit(s)).otherwise(expr)
    return expr


DOC_ORDER = ["doc_kind", "pid", "version", "updated_at"]


def current_docs(order_docs: DataFrame, columns=None) -> DataFrame:
    """Newest version of each (doc_kind, pid); ties by latest updated_at.

    With ``columns``, only those (besides key and ordering columns) are carried
    through the per-key choice, so the scan reads no other column.
    """
    if columns is not None:
        order_docs = order_docs.select(*DOC_ORDER, *[c for c in columns if c not in DOC_ORDER])
    return latest_version(order_docs, ["doc_kind", "pid"], "version", tie=["updated_at"])


# ---------------------------------------------------------------------------
# latest_version / as_of_state

LATEST_VERSION_COLUMNS = ["pid", "doc_kind", "version", "factura", "total", "pagado",
                          "updated_at"]


def latest_version_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each legacy document: its highest stored version."""
    return current_docs(Tables(spark, data_dir).order_docs, LATEST_VERSION_COLUMNS) \
        .select(*LATEST_VERSION_COLUMNS)


LATEST_VERSION_SQL = """
SELECT pid, doc_kind, version, factura, total, pagado, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_kind, pid
                               ORDER BY version DESC, updated_at DESC) AS rn
  FROM order_docs) WHERE rn = 1
"""

DEFAULT_AS_OF = "2025-06-30 23:59:59"


def as_of_state(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each document as it stood at ``as_of``: newest version stored at or before it."""
    docs = Tables(spark, data_dir).order_docs \
        .filter(F.col("updated_at") <= F.lit(as_of).cast("timestamp"))
    return current_docs(docs, ["factura", "pagado"]).select("pid", "doc_kind", "version", "factura", "pagado",
                                     "updated_at")


AS_OF_STATE_SQL = """
SELECT pid, doc_kind, version, factura, pagado, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_kind, pid
                               ORDER BY version DESC, updated_at DESC) AS rn
  FROM order_docs WHERE updated_at <= TIMESTAMP '2025-06-30 23:59:59') WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# source_sales_lines

def source_sales_lines_df(t: Tables) -> DataFrame:
    """Legacy sale lines as the reconciliation reads them from the source system.

    Current order headers with an invoice and a real address, joined to their lines
    and to the masters through text ids read as integers. The master joins only test
    existence (their keys are unique), so they are semi-joins: no master column is
    carried, and small masters are broadcast behind a size check.
    """
    docs = current_docs(t.order_docs.filter(F.col("doc_kind") == "PEDIDO"),
                        ["cliente_id", "usr_in", "sucursal_id", "direccion_id", "factura", "dt_out"])
    heads = (docs
             .withColumn("cli", int_or_null(F.col("cliente_id")))
             .withColumn("usr", int_or_null(F.col("usr_in")))
             .withColumn("bod", int_or_null(F.col("sucursal_id")))
             .withColumn("dir", int_or_null(F.col("direccion_id")))
             .filter(F.col("factura").isNotNull() & F.col("dir").isNotNull()
                     & (F.col("dir") != 0))
             .select("pid", "doc_kind", "dt_out", "cli", "usr", "bod"))
    heads = (heads
             .join(t.dim("customers").select(F.col("cliente_id").alias("cli")), "cli", "left_semi")
             .join(t.dim("staff").select(F.col("user_id").alias("usr")), "usr", "left_semi")
             .join(t.dim("branches").select(F.col("bodega_id").cast("bigint").alias("bod")),
                   "bod", "left_semi"))
    lines = t.order_lines.join(t.dim("sku_master").select("sku"), "sku", "left_semi")
    joined = lines.join(heads, ["pid", "doc_kind"], "inner")
    unidades = naive_amount(F.col("entrega")) + naive_amount(F.col("picking"))
    return joined.select(
        "pid", "sku", "linea",
        F.to_date("dt_out").alias("facturado"),
        unidades.alias("unidades"),
        (unidades * naive_amount(F.col("pu"))).alias("venta"))


def source_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_sales_lines_df(Tables(spark, data_dir))


_CURRENT_DOCS_SQL = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_kind, pid
                               ORDER BY version DESC, updated_at DESC) AS rn
  FROM order_docs) WHERE rn = 1)"""

SOURCE_SALES_LINES_SQL = f"""
WITH h AS (
  SELECT pid, doc_kind, dt_out,
         try_cast(trim(cliente_id) AS BIGINT) AS cli,
         try_cast(trim(usr_in) AS BIGINT) AS usr,
         try_cast(trim(sucursal_id) AS BIGINT) AS bod,
         try_cast(trim(direccion_id) AS BIGINT) AS dir, factura
  FROM {_CURRENT_DOCS_SQL} d WHERE doc_kind = 'PEDIDO')
SELECT l.pid, l.sku, l.linea, CAST(h.dt_out AS DATE) AS facturado,
       coalesce(try_cast(trim(l.entrega) AS DOUBLE), 0)
         + coalesce(try_cast(trim(l.picking) AS DOUBLE), 0) AS unidades,
       (coalesce(try_cast(trim(l.entrega) AS DOUBLE), 0)
         + coalesce(try_cast(trim(l.picking) AS DOUBLE), 0))
         * coalesce(try_cast(trim(l.pu) AS DOUBLE), 0) AS venta
FROM h
JOIN order_lines l ON l.pid = h.pid AND l.doc_kind = h.doc_kind
JOIN sku_master s ON s.sku = l.sku
JOIN customers c ON c.cliente_id = h.cli
JOIN staff u ON u.user_id = h.usr
JOIN branches b ON b.bodega_id = h.bod
WHERE h.factura IS NOT NULL AND h.dir IS NOT NULL AND h.dir <> 0
"""


# ---------------------------------------------------------------------------
# three_block_fact

def source_lines_all_kinds(t: Tables) -> DataFrame:
    """Current headers of every kind joined to their lines, with the warehouse origin."""
    heads = current_docs(t.order_docs, ["dt_out"]).select("doc_kind", "pid", "dt_out")
    return (t.order_lines.join(heads, ["doc_kind", "pid"], "inner")
            .withColumn("origen", origin_of_kind(F.col("doc_kind"))))


def three_block_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy fact rebuilt from its three blocks: sales, credit notes negated, annexes at 0."""
    lines = source_lines_all_kinds(Tables(spark, data_dir))
    qty = naive_amount(F.col("entrega")) + naive_amount(F.col("picking"))
    return lines.select(
        "origen", "pid", "sku", "linea", F.to_date("dt_out").alias("fecha"),
        qty.alias("qty"),
        (sign_of_origin(F.col("origen")).cast("double") * qty * naive_amount(F.col("pu")))
        .alias("venta"))


THREE_BLOCK_FACT_SQL = f"""
SELECT CASE d.doc_kind WHEN 'PEDIDO' THEN 'VENTA' WHEN 'NC' THEN 'NOTA_CREDITO'
                       WHEN 'ANEXO' THEN 'ANEXO' END AS origen,
       l.pid, l.sku, l.linea, CAST(d.dt_out AS DATE) AS fecha,
       coalesce(try_cast(trim(l.entrega) AS DOUBLE), 0)
         + coalesce(try_cast(trim(l.picking) AS DOUBLE), 0) AS qty,
       (CASE d.doc_kind WHEN 'PEDIDO' THEN 1 WHEN 'NC' THEN -1 ELSE 0 END)
         * (coalesce(try_cast(trim(l.entrega) AS DOUBLE), 0)
            + coalesce(try_cast(trim(l.picking) AS DOUBLE), 0))
         * coalesce(try_cast(trim(l.pu) AS DOUBLE), 0) AS venta
FROM {_CURRENT_DOCS_SQL} d JOIN order_lines l ON l.doc_kind = d.doc_kind AND l.pid = d.pid
"""


# ---------------------------------------------------------------------------
# live_orders

LIVE_ORDERS_CUT = "2026-06-01"


def live_orders(spark: SparkSession, data_dir: str, cut: str = LIVE_ORDERS_CUT) -> DataFrame:
    """Orders still open at a migration cut: same year, before the cut, not invoiced, unpaid."""
    cut_ts = F.lit(cut).cast("timestamp")
    docs = current_docs(Tables(spark, data_dir).order_docs.filter(F.col("doc_kind") == "PEDIDO"),
                        ["dt_out", "factura", "pagado", "total", "cliente_id"])
    return (docs
            .filter((F.year("dt_out") == F.year(cut_ts)) & (F.col("dt_out") < cut_ts)
                    & (F.col("factura").isNull() | (F.trim("factura") == ""))
                    & (F.col("pagado") < F.col("total")))
            .select("pid", F.trim("cliente_id").alias("cliente_id"), "dt_out", "total",
                    "pagado"))


LIVE_ORDERS_SQL = f"""
SELECT pid, trim(cliente_id) AS cliente_id, dt_out, total, pagado
FROM {_CURRENT_DOCS_SQL} d
WHERE doc_kind = 'PEDIDO' AND year(dt_out) = 2026 AND dt_out < TIMESTAMP '2026-06-01'
  AND (factura IS NULL OR trim(factura) = '') AND pagado < total
"""


# ---------------------------------------------------------------------------
# key_collision

def key_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and credit-note documents share pid numbers, so (pid, sku) is not a key."""
    t = Tables(spark, data_dir)
    docs = t.order_docs.select("doc_kind", "pid").distinct()
    nc = docs.filter(F.col("doc_kind") == "NC").select("pid")
    ped = docs.filter(F.col("doc_kind") == "PEDIDO").select("pid")
    lines = t.order_lines.select("doc_kind", "pid", "sku")
    ped_pairs = lines.filter(F.col("doc_kind") == "PEDIDO").select("pid", "sku").distinct()
    nc_lines = lines.filter(F.col("doc_kind") == "NC").select("pid", "sku")
    lost = nc_lines.join(ped_pairs, ["pid", "sku"], "left_semi")
    count = F.count(F.lit(1))
    return t.spark.range(1).select(
        nc.select(count).scalar().alias("nc_pids"),
        nc.join(ped, "pid", "left_semi").select(count).scalar().alias("nc_pids_also_orders"),
        lost.distinct().select(count).scalar().alias("colliding_pairs"),
        lost.select(count).scalar().alias("rows_lost"))


KEY_COLLISION_SQL = """
SELECT
  (SELECT count(DISTINCT pid) FROM order_docs WHERE doc_kind = 'NC') AS nc_pids,
  (SELECT count(DISTINCT pid) FROM order_docs WHERE doc_kind = 'NC'
     AND pid IN (SELECT pid FROM order_docs WHERE doc_kind = 'PEDIDO')) AS nc_pids_also_orders,
  (SELECT count(*) FROM (SELECT DISTINCT pid, sku FROM order_lines WHERE doc_kind = 'NC'
     INTERSECT SELECT DISTINCT pid, sku FROM order_lines WHERE doc_kind = 'PEDIDO'))
     AS colliding_pairs,
  (SELECT count(*) FROM order_lines n WHERE doc_kind = 'NC' AND EXISTS (
     SELECT 1 FROM order_lines p WHERE p.doc_kind = 'PEDIDO' AND p.pid = n.pid
       AND p.sku = n.sku)) AS rows_lost
"""


# ---------------------------------------------------------------------------
# fk_orphans

def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential checks: lines without header, headers without lines, copy rows
    without a source document, current headers whose customer does not exist."""
    t = Tables(spark, data_dir)
    heads = t.order_docs.select("doc_kind", "pid").distinct()
    lines = t.order_lines.select("doc_kind", "pid")
    line_keys = lines.distinct()
    c1 = lines.join(heads, ["doc_kind", "pid"], "left_anti") \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check_name", F.lit("lines_without_header"))
    c2 = heads.join(line_keys, ["doc_kind", "pid"], "left_anti") \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check_name", F.lit("headers_without_lines"))
    copy = t.sales_mirror.select(kind_of_origin(F.col("origen")).alias("doc_kind"), "pid")
    c3 = copy.join(heads, ["doc_kind", "pid"], "left_anti") \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check_name", F.lit("copy_without_source"))
    cur = current_docs(t.order_docs, ["cliente_id"]) \
        .select(int_or_null(F.col("cliente_id")).alias("cliente_id"))
    c4 = cur.join(t.dim("customers").select("cliente_id"), "cliente_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check_name", F.lit("sales_without_customer"))
    return c1.unionByName(c2).unionByName(c3).unionByName(c4).select("check_name", "violations")


FK_ORPHANS_SQL = f"""
SELECT 'lines_without_header' AS check_name, count(*) AS violations FROM order_lines l
 WHERE NOT EXISTS (SELECT 1 FROM order_docs d WHERE d.doc_kind = l.doc_kind AND d.pid = l.pid)
UNION ALL
SELECT 'headers_without_lines', count(*) FROM (SELECT DISTINCT doc_kind, pid FROM order_docs) d
 WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE d.doc_kind = l.doc_kind AND d.pid = l.pid)
UNION ALL
SELECT 'copy_without_source', count(*) FROM sales_mirror m
 WHERE NOT EXISTS (SELECT 1 FROM order_docs d WHERE d.pid = m.pid AND d.doc_kind =
   CASE m.origen WHEN 'VENTA' THEN 'PEDIDO' WHEN 'NOTA_CREDITO' THEN 'NC'
                 WHEN 'ANEXO' THEN 'ANEXO' END)
UNION ALL
SELECT 'sales_without_customer', count(*) FROM {_CURRENT_DOCS_SQL} d
 WHERE NOT EXISTS (SELECT 1 FROM customers c
                   WHERE c.cliente_id = try_cast(trim(d.cliente_id) AS BIGINT))
"""


# ---------------------------------------------------------------------------
# amount_text_parse

AMOUNT_TEXT_COLUMNS = ["entrega", "picking", "pu"]


def amount_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount texts whose local reading (dot thousands, comma decimals) differs from the
    naive one, or that are not numbers at all."""
    lines = Tables(spark, data_dir).order_lines
    stacked = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text_value"))
        for c in AMOUNT_TEXT_COLUMNS])).alias("v")).select("v.*")
    counted = stacked.groupBy("column_name", "text_value").agg(F.count(F.lit(1)).alias("rows"))
    local = local_amount(F.col("text_value"))
    naive = naive_amount(F.col("text_value"))
    return (counted
            .select("column_name", "text_value", "rows", local.alias("local_value"),
                    naive.alias("naive_value"))
            .filter(F.col("local_value").isNull()
                    | (F.col("local_value").cast("double") != F.col("naive_value"))))


AMOUNT_TEXT_PARSE_SQL = """
WITH v AS (
  SELECT 'entrega' AS column_name, entrega AS text_value FROM order_lines
  UNION ALL SELECT 'picking', picking FROM order_lines
  UNION ALL SELECT 'pu', pu FROM order_lines),
c AS (SELECT column_name, text_value, count(*) AS rows FROM v GROUP BY ALL),
p AS (SELECT *, try_cast(replace(replace(trim(text_value), '.', ''), ',', '.') AS DECIMAL(18,4))
               AS local_value,
             coalesce(try_cast(trim(text_value) AS DOUBLE), 0) AS naive_value FROM c)
SELECT * FROM p WHERE local_value IS NULL OR CAST(local_value AS DOUBLE) <> naive_value
"""


# ---------------------------------------------------------------------------
# window_landing helpers (the job itself writes; see plans.mirror)

def landing_lines(t: Tables, cut: str | None = None, months: int = 12) -> DataFrame:
    """Lines of current documents dispatched in [cut - months, cut), each landed or
    rejected with the first failing column."""
    docs = current_docs(t.order_docs, ["dt_out"])
    if cut is None:
        cut_col = docs.select(F.date_add(F.to_date(F.max("dt_out")), 1)).scalar()
    else:
        cut_col = F.to_date(F.lit(cut))
    day = F.to_date("dt_out")
    kept = docs.filter((day >= F.add_months(cut_col, -months)) & (day < cut_col)) \
        .select("doc_kind", "pid")
    lines = t.order_lines.join(kept, ["doc_kind", "pid"], "inner")
    reason = F.when(~is_plain_number(F.col("entrega")), "entrega") \
        .when(~is_plain_number(F.col("pu")), "pu")
    return lines.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "landed").otherwise("rejected"))
