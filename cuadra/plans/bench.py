"""Benchmark query set over the warehouse copy: full scan, closed year, grouping,
lookup join, top-k, text filter and a grouped-count semi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.periods import period_calendar
from cuadra.sources.tables import Tables




def bench_top50_lines(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The fifty lines with the largest amounts (a top-k, not a global sort)."""
    m = Tables(spark, data_dir).sales_mirror
    return (m.orderBy(F.col("totaliza_vta").desc(), "origen", "pid", "sku", "linea",
                      F.col("ingested_at").desc())
            .limit(n)
            .select("origen", "pid", "sku", "linea", "facturado", "rut", "totaliza_vta"))


BENCH_TOP50_LINES_SQL = """
SELECT origen, pid, sku, linea, facturado, rut, totaliza_vta FROM sales_mirror
ORDER BY totaliza_vta DESC, origen, pid, sku, linea, ingested_at DESC LIMIT 50
"""


def bench_year_total(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Full aggregate of one closed year: rows, sales, units, exact distinct counts."""
    m = Tables(spark, data_dir).sales_mirror.filter(
        F.col("facturado").between(F.lit(f"{year}-01-01").cast("date"),
                                   F.lit(f"{year}-12-31").cast("date")))
    return m.agg(n_rows().alias("rows"),
                 F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"),
                 F.sum("qty").cast("decimal(38,4)").alias("units"),
                 F.countDistinct("rut").alias("customers"),
                 F.countDistinct("sku").alias("products"),
                 F.countDistinct("origen", "pid").alias("documents"))


BENCH_YEAR_TOTAL_SQL = """
SELECT count(*) AS rows, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales,
       CAST(sum(qty) AS DECIMAL(38,4)) AS units, count(DISTINCT rut) AS customers,
       count(DISTINCT sku) AS products, count(DISTINCT (origen, pid)) AS documents
FROM sales_mirror WHERE facturado BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def bench_high_card(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top customer and product pairs by sales (high-cardinality grouping)."""
    m = Tables(spark, data_dir).sales_mirror
    g = m.groupBy("rut", "sku").agg(F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"),
                                    n_rows().alias("rows"))
    return g.orderBy(F.col("sales").desc(), F.col("rut").asc_nulls_first(), "sku").limit(n)


BENCH_HIGH_CARD_SQL = """
SELECT rut, sku, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales, count(*) AS rows
FROM sales_mirror GROUP BY rut, sku ORDER BY sales DESC, rut NULLS FIRST, sku LIMIT 20
"""


def bench_having_join(spark: SparkSession, data_dir: str, min_rows: int = 1000) -> DataFrame:
    """Sales by branch for very frequent customers (grouped count, then a semi-join)."""
    m = Tables(spark, data_dir).sales_mirror
    frequent = m.filter(F.col("rut").isNotNull()).groupBy("rut").agg(n_rows().alias("n")) \
        .filter(F.col("n") > min_rows).select("rut")
    rows = m.join(frequent, "rut", "left_semi")
    return rows.groupBy("sucursal").agg(
        n_rows().alias("rows"), F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"),
        F.countDistinct("rut").alias("customers"))


BENCH_HAVING_JOIN_SQL = """
SELECT sucursal, count(*) AS rows, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales,
       count(DISTINCT rut) AS customers
FROM sales_mirror WHERE rut IN (SELECT rut FROM sales_mirror WHERE rut IS NOT NULL
                                GROUP BY rut HAVING count(*) > 1000)
GROUP BY sucursal
"""


def bench_sku_join(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Sales by product family looked up in the product master, top twenty."""
    t = Tables(spark, data_dir)
    fam = t.dim("sku_master").select("sku", F.col("familia").alias("fam"))
    rows = t.sales_mirror.select("sku", "totaliza_vta").join(fam, "sku", "left")
    g = rows.groupBy(F.col("fam").alias("familia")).agg(
        F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"), n_rows().alias("rows"))
    return g.orderBy(F.col("sales").desc(), F.col("familia").asc_nulls_first()).limit(n)


BENCH_SKU_JOIN_SQL = """
SELECT s.familia, CAST(sum(m.totaliza_vta) AS DECIMAL(38,2)) AS sales, count(*) AS rows
FROM sales_mirror m LEFT JOIN sku_master s ON s.sku = m.sku
GROUP BY s.familia ORDER BY sales DESC, s.familia NULLS FIRST LIMIT 20
"""


def bench_text_filter(spark: SparkSession, data_dir: str, word: str = "ltda") -> DataFrame:
    """Monthly sales to companies whose name contains a legal-form word, any case."""
    m = Tables(spark, data_dir).sales_mirror.filter(F.col("rso").ilike(f"%{word}%"))
    return m.groupBy(period_calendar(F.col("facturado")).alias("mes")).agg(
        n_rows().alias("rows"), F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"),
        F.countDistinct("rut").alias("customers"))


BENCH_TEXT_FILTER_SQL = """
SELECT strftime(facturado, '%Y-%m') AS mes, count(*) AS rows,
       CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales, count(DISTINCT rut) AS customers
FROM sales_mirror WHERE rso ILIKE '%ltda%' GROUP BY 1
"""


# ---------------------------------------------------------------------------
# The engine-comparison suite: the same questions over the base table and over the
# unified view (both systems), the way the boards ask them.

def _unified(spark: SparkSession, data_dir: str) -> DataFrame:
    from cuadra.plans.unified import unified_fact
    return unified_fact(Tables(spark, data_dir)).select(
        F.col("fecha").alias("facturado"), "sucursal", F.col("cliente_rut").alias("rut"), "sku",
        F.col("venta").alias("totaliza_vta"), "system", "documento_id")


def _total(df: DataFrame) -> DataFrame:
    return df.agg(n_rows().alias("rows"), F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"))


def _by_branch(df: DataFrame) -> DataFrame:
    return df.groupBy("sucursal").agg(F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"))


def _monthly(df: DataFrame) -> DataFrame:
    return df.groupBy(F.trunc("facturado", "MM").alias("mes")).agg(
        F.sum("totaliza_vta").cast("decimal(38,2)").alias("sales"))


def _customers(df: DataFrame) -> DataFrame:
    return df.agg(F.countDistinct("rut").alias("customers"))


def bench_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count over every row of the warehouse copy."""
    return _total(Tables(spark, data_dir).sales_mirror)


def bench_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by branch over the warehouse copy."""
    return _by_branch(Tables(spark, data_dir).sales_mirror)


def bench_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales series over the warehouse copy."""
    return _monthly(Tables(spark, data_dir).sales_mirror)


def bench_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers over the warehouse copy."""
    return _customers(Tables(spark, data_dir).sales_mirror)


def bench_total_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count through the unified view."""
    return _total(_unified(spark, data_dir))


def bench_branch_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by branch through the unified view."""
    return _by_branch(_unified(spark, data_dir))


def bench_monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales series through the unified view."""
    return _monthly(_unified(spark, data_dir))


def bench_top50_view(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The fifty largest line amounts through the unified view."""
    u = _unified(spark, data_dir)
    return u.orderBy(F.col("totaliza_vta").desc(), "system", "documento_id", "sku", "facturado") \
        .limit(n).select("system", "documento_id", "sku", "facturado", "totaliza_vta")


BENCH_TOTAL_SQL = "SELECT count(*) AS rows, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales FROM sales_mirror"
BENCH_BRANCH_SQL = ("SELECT sucursal, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales FROM sales_mirror "
                    "GROUP BY sucursal")
BENCH_MONTHLY_SQL = ("SELECT CAST(date_trunc('month', facturado) AS DATE) AS mes, "
                     "CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales FROM sales_mirror GROUP BY 1")
BENCH_CUSTOMERS_SQL = "SELECT count(DISTINCT rut) AS customers FROM sales_mirror"


def _view_sql(body: str) -> str:
    from cuadra.plans.unified import UNIFIED_FACT_SQL
    return body.replace("FROM sales_mirror", f"FROM (SELECT fecha AS facturado, sucursal, cliente_rut AS rut, "
                                             f"sku, venta AS totaliza_vta, system, documento_id "
                                             f"FROM {UNIFIED_FACT_SQL} u) v")


BENCH_TOTAL_VIEW_SQL = _view_sql(BENCH_TOTAL_SQL)
BENCH_BRANCH_VIEW_SQL = _view_sql(BENCH_BRANCH_SQL)
BENCH_MONTHLY_VIEW_SQL = _view_sql(BENCH_MONTHLY_SQL)
BENCH_TOP50_VIEW_SQL = _view_sql(
    "SELECT system, documento_id, sku, facturado, totaliza_vta FROM sales_mirror "
    "ORDER BY totaliza_vta DESC, system, documento_id, sku, facturado LIMIT 50")
