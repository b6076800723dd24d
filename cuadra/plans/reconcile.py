"""Reconciliation of the warehouse copy (``sales_mirror``) against the legacy source.

Comparisons aggregate each side before joining wherever the definition allows, so the
shuffles carry one row per key or period rather than per line, and keys that repeat
on both sides are matched as weighted groups instead of as every pair of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.numbers import local_amount, naive_amount, pct
from cuadra.functions.periods import CALENDAR, period_by_rule, period_calendar, period_day26
from cuadra.operators.joins import small_side
from cuadra.operators.latest import join_on_keys, pick_per_key
from cuadra.plans.legacy import (_CURRENT_DOCS_SQL, SOURCE_SALES_LINES_SQL, current_docs,
                                 sign_of_origin, source_lines_all_kinds, source_sales_lines_df)
from cuadra.session import work_dir
from cuadra.sources.tables import Tables




# ---------------------------------------------------------------------------
# reconcile_periods / settled_cut

def _copy_sales_of_orders(t: Tables) -> DataFrame:
    """Copy rows of kind VENTA whose pid is an order (PEDIDO) pid at the source."""
    order_pids = t.order_docs.filter(F.col("doc_kind") == "PEDIDO").select("pid")
    return t.sales_mirror.filter(F.col("origen") == "VENTA").join(order_pids, "pid", "left_semi")


def _period_compare(src: DataFrame, dst: DataFrame) -> DataFrame:
    s = src.groupBy("periodo").agg(
        n_rows().alias("lines_src"), F.countDistinct("pid").alias("docs_src"),
        F.round(F.sum("unidades")).cast("bigint").alias("units_src"),
        F.round(F.sum("venta")).cast("bigint").alias("sales_src"))
    d = dst.groupBy("periodo").agg(
        n_rows().alias("lines_dst"), F.countDistinct("pid").alias("docs_dst"),
        F.round(F.sum("qty")).cast("bigint").alias("units_dst"),
        F.round(F.sum("totaliza_vta")).cast("bigint").alias("sales_dst"))
    j = s.join(d, "periodo", "left")
    return j.select(
        "periodo", "lines_src", "lines_dst",
        (F.col("lines_dst") - F.col("lines_src")).alias("dif_lines"),
        "docs_src", "docs_dst", "units_src", "units_dst", "sales_src", "sales_dst",
        pct((F.col("sales_dst") - F.col("sales_src")).cast("double"),
            F.col("sales_src").cast("double")).alias("dif_sales_pct"))


def reconcile_periods(spark: SparkSession, data_dir: str, rule: str = CALENDAR) -> DataFrame:
    """Source vs copy per period: lines, documents, units, sales and their differences."""
    t = Tables(spark, data_dir)
    src = source_sales_lines_df(t).withColumn("periodo", period_by_rule(F.col("facturado"), rule))
    return _period_compare(src, _copy_sales_of_orders(t))


def settled_cut(spark: SparkSession, data_dir: str, rule: str = CALENDAR,
                settle_days: int = 2) -> DataFrame:
    """``reconcile_periods`` leaving out the last days the copy has not seen yet."""
    t = Tables(spark, data_dir)
    cut = t.sales_mirror.select(F.date_sub(F.max("facturado"), settle_days)).scalar()
    src = source_sales_lines_df(t).filter(F.col("facturado") <= cut) \
        .withColumn("periodo", period_by_rule(F.col("facturado"), rule))
    dst = _copy_sales_of_orders(t).filter(F.col("facturado") <= cut)
    return _period_compare(src, dst)


def _period_compare_sql(src_filter: str, dst_filter: str) -> str:
    return f"""
WITH o AS (SELECT *, strftime(facturado, '%Y-%m') AS periodo FROM ({SOURCE_SALES_LINES_SQL}) x
           WHERE {src_filter}),
s AS (SELECT periodo, count(*) AS lines_src, count(DISTINCT pid) AS docs_src,
             CAST(round(sum(unidades)) AS BIGINT) AS units_src,
             CAST(round(sum(venta)) AS BIGINT) AS sales_src FROM o GROUP BY periodo),
d AS (SELECT periodo, count(*) AS lines_dst, count(DISTINCT pid) AS docs_dst,
             CAST(round(sum(qty)) AS BIGINT) AS units_dst,
             CAST(round(sum(totaliza_vta)) AS BIGINT) AS sales_dst
      FROM sales_mirror WHERE origen = 'VENTA'
        AND pid IN (SELECT pid FROM order_docs WHERE doc_kind = 'PEDIDO') AND {dst_filter}
      GROUP BY periodo)
SELECT s.periodo, lines_src, lines_dst, lines_dst - lines_src AS dif_lines, docs_src, docs_dst,
       units_src, units_dst, sales_src, sales_dst,
       CASE WHEN sales_src <> 0 THEN round(100.0 * (sales_dst - sales_src) / sales_src, 3) END
         AS dif_sales_pct
FROM s LEFT JOIN d ON d.periodo = s.periodo
"""


RECONCILE_PERIODS_SQL = _period_compare_sql("TRUE", "TRUE")
SETTLED_CUT_SQL = _period_compare_sql(
    "facturado <= (SELECT max(facturado) - INTERVAL 2 DAY FROM sales_mirror)",
    "facturado <= (SELECT max(facturado) - INTERVAL 2 DAY FROM sales_mirror)")


# ---------------------------------------------------------------------------
# reconcile_rows

RECONCILE_SINCE = "2025-11-01"


def reconcile_rows(spark: SparkSession, data_dir: str, since: str = RECONCILE_SINCE,
                   rule: str = CALENDAR) -> DataFrame:
    """Row-level control report of copy against source since a date (one row per control).

    Both sides are first collapsed to (key, compared attributes, count); the join then
    pairs groups, and pair counts are products of group counts. Repeated keys never
    expand into every pair of rows.
    """
    t = Tables(spark, data_dir)
    since_d = F.to_date(F.lit(since))
    o = (source_sales_lines_df(t).filter(F.col("facturado") >= since_d)
         .select("pid", "sku", F.col("facturado").alias("f_o"),
                 period_by_rule(F.col("facturado"), rule).alias("p_o"),
                 F.col("venta").alias("v_o")))
    e = (t.sales_mirror
         .filter((F.col("origen") == "VENTA") & (F.col("facturado") >= since_d)
                 & (F.col("sku") != ""))
         .select("pid", "sku", F.col("facturado").alias("f_e"), F.col("periodo").alias("p_e"),
                 F.col("totaliza_vta").cast("double").alias("v_e")))
    # Rows are combined into groups before any shuffle, so a key with very many equal
    # rows is a few groups when it gets to the joins.
    og = o.groupBy("pid", "sku", "f_o", "p_o", "v_o").agg(n_rows().alias("n_o"))
    eg = e.groupBy("pid", "sku", "f_e", "p_e", "v_e").agg(n_rows().alias("n_e"))
    pairs = eg.join(og, ["pid", "sku"], "inner").withColumn("w", F.col("n_o") * F.col("n_e"))
    wsum = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("w"))), F.lit(0)).cast("bigint")
    joined = pairs.agg(
        wsum(F.lit(True)).alias("compared"),
        wsum(F.col("f_e") != F.col("f_o")).alias("date_differs"),
        wsum(F.col("p_e") != F.col("p_o")).alias("period_differs"),
        wsum(F.abs(F.col("v_e") - F.col("v_o")) > 0.5).alias("amount_differs"))
    def control(df: DataFrame, name: str, value) -> DataFrame:
        return df.select(F.lit(name).alias("control"), value.cast("string").alias("value"))

    joined_rows = joined.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("control"), F.col(n).cast("string").alias("value"))
        for n in ["compared", "date_differs", "period_differs", "amount_differs"]])).alias("c")) \
        .select("c.*")
    rows_of = lambda df, n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    keys = control(pairs.groupBy("pid", "sku").agg(F.lit(1).alias("k")).agg(n_rows().alias("n")),
                   "compared_keys", F.col("n"))
    missing = control(og.join(eg, ["pid", "sku"], "left_anti").agg(rows_of(og, "n_o").alias("n")),
                      "missing", F.col("n"))
    orphans = control(eg.join(og, ["pid", "sku"], "left_anti").agg(rows_of(eg, "n_e").alias("n")),
                      "orphans", F.col("n"))
    return joined_rows.unionByName(keys).unionByName(missing).unionByName(orphans)


RECONCILE_ROWS_SQL = f"""
WITH o AS (SELECT pid, sku, facturado, strftime(facturado, '%Y-%m') AS periodo, venta AS vta
           FROM ({SOURCE_SALES_LINES_SQL}) x WHERE facturado >= DATE '2025-11-01'),
e AS (SELECT pid, sku, facturado, periodo, CAST(totaliza_vta AS DOUBLE) AS vta FROM sales_mirror
      WHERE origen = 'VENTA' AND facturado >= DATE '2025-11-01' AND sku <> ''),
j AS (SELECT e.facturado AS fe, o.facturado AS fo, e.periodo AS pe, o.periodo AS po,
             e.vta AS ve, o.vta AS vo, e.pid, e.sku FROM e JOIN o ON e.pid = o.pid AND e.sku = o.sku)
SELECT 'compared' AS control, CAST(count(*) AS VARCHAR) AS value FROM j
UNION ALL SELECT 'compared_keys', CAST(count(*) AS VARCHAR) FROM (SELECT DISTINCT pid, sku FROM j)
UNION ALL SELECT 'missing', CAST(count(*) AS VARCHAR) FROM o
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.pid = o.pid AND e.sku = o.sku)
UNION ALL SELECT 'date_differs', CAST(count(*) AS VARCHAR) FROM j WHERE fe <> fo
UNION ALL SELECT 'period_differs', CAST(count(*) AS VARCHAR) FROM j WHERE pe <> po
UNION ALL SELECT 'amount_differs', CAST(count(*) AS VARCHAR) FROM j WHERE abs(ve - vo) > 0.5
UNION ALL SELECT 'orphans', CAST(count(*) AS VARCHAR) FROM e
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE e.pid = o.pid AND e.sku = o.sku)
"""


# ---------------------------------------------------------------------------
# drift_report

def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy rows whose date or quantity changed at the source after copying."""
    t = Tables(spark, data_dir)
    src = source_lines_all_kinds(t).select(
        "origen", "pid", "linea", F.to_date("dt_out").alias("src_date"),
        (naive_amount(F.col("entrega")) + naive_amount(F.col("picking"))).alias("src_qty"))
    copy = t.sales_mirror.select("origen", "pid", "linea", "facturado", "qty", "totaliza_vta")
    j = copy.join(src, ["origen", "pid", "linea"], "inner")
    other_month = period_calendar(F.col("facturado")) != period_calendar(F.col("src_date"))
    date_drift = F.col("facturado") != F.col("src_date")
    qty_drift = F.col("qty").cast("double") != F.col("src_qty")
    flagged = j.select(F.explode(F.array(
        F.struct(F.lit("date").alias("drift"), date_drift.alias("hit")),
        F.struct(F.lit("qty").alias("drift"), qty_drift.alias("hit")))).alias("d"),
        other_month.alias("om"), "totaliza_vta")
    return (flagged.groupBy(F.col("d.drift").alias("drift"))
            .agg(F.count(F.when(F.col("d.hit"), 1)).alias("rows"),
                 F.count(F.when(F.col("d.hit") & F.col("om"), 1)).alias("other_month"),
                 F.coalesce(F.sum(F.when(F.col("d.hit"), F.col("totaliza_vta"))),
                            F.lit(0)).cast("decimal(38,2)").alias("amount")))


DRIFT_REPORT_SQL = f"""
WITH s AS (
  SELECT CASE d.doc_kind WHEN 'PEDIDO' THEN 'VENTA' WHEN 'NC' THEN 'NOTA_CREDITO'
                         WHEN 'ANEXO' THEN 'ANEXO' END AS origen, l.pid, l.linea,
         CAST(d.dt_out AS DATE) AS src_date,
         coalesce(try_cast(trim(l.entrega) AS DOUBLE), 0)
           + coalesce(try_cast(trim(l.picking) AS DOUBLE), 0) AS src_qty
  FROM {_CURRENT_DOCS_SQL} d JOIN order_lines l ON l.doc_kind = d.doc_kind AND l.pid = d.pid),
j AS (SELECT m.facturado, m.qty, m.totaliza_vta, s.src_date, s.src_qty FROM sales_mirror m
      JOIN s ON s.origen = m.origen AND s.pid = m.pid AND s.linea = m.linea)
SELECT 'date' AS drift, count(*) FILTER (WHERE facturado <> src_date) AS rows,
       count(*) FILTER (WHERE facturado <> src_date
                          AND strftime(facturado, '%Y-%m') <> strftime(src_date, '%Y-%m'))
         AS other_month,
       CAST(coalesce(sum(totaliza_vta) FILTER (WHERE facturado <> src_date), 0)
            AS DECIMAL(38,2)) AS amount FROM j
UNION ALL
SELECT 'qty', count(*) FILTER (WHERE CAST(qty AS DOUBLE) <> src_qty),
       count(*) FILTER (WHERE CAST(qty AS DOUBLE) <> src_qty
                          AND strftime(facturado, '%Y-%m') <> strftime(src_date, '%Y-%m')),
       CAST(coalesce(sum(totaliza_vta) FILTER (WHERE CAST(qty AS DOUBLE) <> src_qty), 0)
            AS DECIMAL(38,2)) FROM j
"""


# ---------------------------------------------------------------------------
# repair_set

def repair_set_df(t: Tables) -> DataFrame:
    src = source_lines_all_kinds(t).select("origen", "pid", "sku",
                                           F.to_date("dt_out").alias("src_date"))
    src_keys = src.select("origen", "pid", "sku").distinct().withColumn("has_src", F.lit(True))
    src_dates = src.distinct().withColumn("date_ok", F.lit(True))
    copy = t.sales_mirror.groupBy("origen", "pid", "sku").agg(
        n_rows().alias("rows"), F.min("facturado").alias("facturado"))
    j = (copy.join(src_keys, ["origen", "pid", "sku"], "left")
         .join(src_dates, (copy.origen == src_dates.origen) & (copy.pid == src_dates.pid)
               & (copy.sku == src_dates.sku) & (copy.facturado == src_dates.src_date), "left")
         .select(copy.origen, copy.pid, copy.sku, copy.rows, "has_src", "date_ok"))
    reason = (F.when(F.col("has_src").isNull(), "orphan")
              .when(F.col("rows") > 1, "duplicate")
              .when(F.col("date_ok").isNull(), "drift"))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("origen", "pid", "sku", "reason", "rows")


def back_up_repair(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """(keys to repair, copy rows to be deleted), both computed once and written under
    ``root``, the rows as a dated backup."""
    t = Tables(spark, data_dir)
    repair_set_df(t).write.parquet(f"{root}/repair_keys")
    keys = spark.read.parquet(f"{root}/repair_keys")
    backup = f"{root}/backup_{dt.date.today():%Y%m%d}"
    join_on_keys(t.sales_mirror, keys.select("origen", "pid", "sku"), ["origen", "pid", "sku"], "left_semi").write.parquet(backup)
    return keys, spark.read.parquet(backup)


def repair_set(spark: SparkSession, data_dir: str, backup_dir: str | None = None) -> DataFrame:
    """Copy line keys to delete and reload: orphan, duplicate or drifted, first reason wins.

    The copy rows of these keys are backed up under ``backup_dir`` (a new folder by default).
    """
    return back_up_repair(spark, data_dir, backup_dir or work_dir(spark, "repair_set"))[0]


REPAIR_SET_SQL = f"""
WITH s AS (
  SELECT DISTINCT CASE d.doc_kind WHEN 'PEDIDO' THEN 'VENTA' WHEN 'NC' THEN 'NOTA_CREDITO'
                  WHEN 'ANEXO' THEN 'ANEXO' END AS origen, l.pid, l.sku,
         CAST(d.dt_out AS DATE) AS src_date
  FROM {_CURRENT_DOCS_SQL} d JOIN order_lines l ON l.doc_kind = d.doc_kind AND l.pid = d.pid),
c AS (SELECT origen, pid, sku, count(*) AS rows, min(facturado) AS facturado
      FROM sales_mirror GROUP BY ALL),
r AS (SELECT c.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.origen = c.origen AND s.pid = c.pid AND s.sku = c.sku)
          THEN 'orphan'
        WHEN rows > 1 THEN 'duplicate'
        WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.origen = c.origen AND s.pid = c.pid
                         AND s.sku = c.sku AND s.src_date = c.facturado) THEN 'drift' END AS reason
      FROM c)
SELECT origen, pid, sku, reason, rows FROM r WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------------------
# fidelity_closed_period

FIDELITY_YEAR = 2025


def fidelity_closed_period(spark: SparkSession, data_dir: str,
                           year: int = FIDELITY_YEAR) -> DataFrame:
    """Two copies agree to the cent on a closed year (copy B drops exact repeats)."""
    a = Tables(spark, data_dir).sales_mirror.filter(
        F.col("facturado").between(F.lit(f"{year}-01-01").cast("date"),
                                   F.lit(f"{year}-12-31").cast("date")))
    b = a.distinct()

    def measures(df: DataFrame, side: str) -> DataFrame:
        return df.agg(
            n_rows().cast("decimal(38,4)").alias("rows"),
            F.sum("totaliza_vta").cast("decimal(38,4)").alias("sales"),
            F.sum("qty").cast("decimal(38,4)").alias("units"),
            F.countDistinct("rut").cast("decimal(38,4)").alias("customers"),
            F.sum("margen").cast("decimal(38,4)").alias("margin")) \
            .select(F.explode(F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).alias(side))
                for m in ["rows", "sales", "units", "customers", "margin"]])).alias("x")) \
            .select("x.*")

    j = measures(a, "value_a").join(measures(b, "value_b"), "measure")
    return j.withColumn("equal", F.coalesce(F.col("value_a") == F.col("value_b"), F.lit(False)))


FIDELITY_CLOSED_PERIOD_SQL = """
WITH a AS (SELECT * FROM sales_mirror WHERE facturado BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
b AS (SELECT DISTINCT * FROM a),
ma AS (SELECT CAST(count(*) AS DECIMAL(38,4)) AS rows, CAST(sum(totaliza_vta) AS DECIMAL(38,4)) AS sales,
              CAST(sum(qty) AS DECIMAL(38,4)) AS units, CAST(count(DISTINCT rut) AS DECIMAL(38,4)) AS customers,
              CAST(sum(margen) AS DECIMAL(38,4)) AS margin FROM a),
mb AS (SELECT CAST(count(*) AS DECIMAL(38,4)) AS rows, CAST(sum(totaliza_vta) AS DECIMAL(38,4)) AS sales,
              CAST(sum(qty) AS DECIMAL(38,4)) AS units, CAST(count(DISTINCT rut) AS DECIMAL(38,4)) AS customers,
              CAST(sum(margen) AS DECIMAL(38,4)) AS margin FROM b),
ua AS (UNPIVOT ma ON rows, sales, units, customers, margin INTO NAME measure VALUE value_a),
ub AS (UNPIVOT mb ON rows, sales, units, customers, margin INTO NAME measure VALUE value_b)
SELECT measure, value_a, value_b, coalesce(value_a = value_b, false) AS equal
FROM ua JOIN ub USING (measure)
"""


# ---------------------------------------------------------------------------
# margin_restatement

def margin_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past margins restated with today's average cost, per month."""
    t = Tables(spark, data_dir)
    cost = t.dim("sku_master").filter(F.col("costo_pmp").isNotNull()).select("sku", "costo_pmp")
    rows = t.sales_mirror.join(cost, "sku", "inner")
    restated = F.round(F.col("totaliza_vta") - sign_of_origin(F.col("origen"))
                       * F.col("qty") * F.col("costo_pmp"), 2)
    g = rows.groupBy(period_calendar(F.col("facturado")).alias("month")).agg(
        F.sum("margen").cast("decimal(38,2)").alias("old_margin"),
        F.sum(restated).cast("decimal(38,2)").alias("new_margin"))
    diff = (F.col("new_margin") - F.col("old_margin")).cast("decimal(38,2)")
    return g.select("month", "old_margin", "new_margin", diff.alias("diff"),
                    F.try_divide(diff.cast("double") * 100,
                                 F.when(F.col("old_margin") != 0,
                                        F.col("old_margin").cast("double"))).alias("pct"))


MARGIN_RESTATEMENT_SQL = """
WITH r AS (
  SELECT strftime(m.facturado, '%Y-%m') AS month, m.margen,
         round(m.totaliza_vta - (CASE m.origen WHEN 'VENTA' THEN 1 WHEN 'NOTA_CREDITO' THEN -1
                                 WHEN 'ANEXO' THEN 0 END) * m.qty * s.costo_pmp, 2) AS restated
  FROM sales_mirror m JOIN sku_master s ON s.sku = m.sku WHERE s.costo_pmp IS NOT NULL),
g AS (SELECT month, CAST(sum(margen) AS DECIMAL(38,2)) AS old_margin,
             CAST(sum(restated) AS DECIMAL(38,2)) AS new_margin FROM r GROUP BY month)
SELECT month, old_margin, new_margin, new_margin - old_margin AS diff,
       CASE WHEN old_margin <> 0 THEN 100 * CAST(new_margin - old_margin AS DOUBLE)
            / CAST(old_margin AS DOUBLE) END AS pct FROM g
"""


# ---------------------------------------------------------------------------
# metrics_equal

def _monthly_rounded(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy(period_calendar(F.col("facturado")).alias("month")).agg(
        F.round(F.sum("totaliza_vta")).cast("bigint").alias(side))


def metrics_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same monthly sales metric on two inputs, compared month by month."""
    m = Tables(spark, data_dir).sales_mirror.select("origen", "pid", "sku", "ingested_at",
                                                  "linea", "facturado", "totaliza_vta")
    b = pick_per_key(m, ["origen", "pid", "sku"], ["ingested_at"])
    j = _monthly_rounded(m, "value_a").join(_monthly_rounded(b, "value_b"), "month", "full")
    return j.withColumn("equal", F.coalesce(F.col("value_a") == F.col("value_b"), F.lit(False)))


METRICS_EQUAL_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY origen, pid, sku
           ORDER BY ingested_at DESC, linea DESC, facturado DESC, totaliza_vta DESC) AS rn
           FROM sales_mirror) WHERE rn = 1),
a1 AS (SELECT strftime(facturado, '%Y-%m') AS month, CAST(round(sum(totaliza_vta)) AS BIGINT) AS value_a
       FROM sales_mirror GROUP BY 1),
b1 AS (SELECT strftime(facturado, '%Y-%m') AS month, CAST(round(sum(totaliza_vta)) AS BIGINT) AS value_b
       FROM b GROUP BY 1)
SELECT coalesce(a1.month, b1.month) AS month, value_a, value_b,
       coalesce(value_a = value_b, false) AS equal
FROM a1 FULL JOIN b1 ON a1.month = b1.month
"""


# ---------------------------------------------------------------------------
# period_consistency / period_rule_change

def period_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored periods that disagree with the calendar month of the invoice date."""
    m = Tables(spark, data_dir).sales_mirror
    bad = F.col("periodo") != period_calendar(F.col("facturado"))
    return (m.groupBy("periodo")
            .agg(F.count(F.when(bad, 1)).alias("mismatched"), n_rows().alias("rows"))
            .filter(F.col("mismatched") > 0))


PERIOD_CONSISTENCY_SQL = """
SELECT periodo, count(*) FILTER (WHERE periodo <> strftime(facturado, '%Y-%m')) AS mismatched,
       count(*) AS rows FROM sales_mirror GROUP BY periodo HAVING mismatched > 0
"""


def period_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per period under the old day-26 rule and the calendar rule, with a total row."""
    m = Tables(spark, data_dir).sales_mirror
    both = m.select(F.explode(F.array(
        F.struct(period_day26(F.col("facturado")).alias("periodo"), F.lit(26).alias("rule")),
        F.struct(period_calendar(F.col("facturado")).alias("periodo"), F.lit(0).alias("rule")),
    )).alias("p"), "totaliza_vta")
    zero = F.lit(0).cast("decimal(38,2)")
    g = both.groupBy(F.col("p.periodo").alias("periodo")).agg(
        F.coalesce(F.sum(F.when(F.col("p.rule") == 26, F.col("totaliza_vta"))), zero)
        .cast("decimal(38,2)").alias("sales_26"),
        F.coalesce(F.sum(F.when(F.col("p.rule") == 0, F.col("totaliza_vta"))), zero)
        .cast("decimal(38,2)").alias("sales_cal"))
    total = m.agg(F.lit("TOTAL").alias("periodo"),
                  F.coalesce(F.sum("totaliza_vta"), zero).cast("decimal(38,2)").alias("sales_26"),
                  F.coalesce(F.sum("totaliza_vta"), zero).cast("decimal(38,2)").alias("sales_cal"))
    return g.unionByName(total).withColumn(
        "pct_change", pct((F.col("sales_cal") - F.col("sales_26")).cast("double"),
                          F.col("sales_26").cast("double")))


PERIOD_RULE_CHANGE_SQL = """
WITH p AS (
  SELECT strftime(facturado + CASE WHEN day(facturado) >= 26 THEN INTERVAL 1 MONTH
                                   ELSE INTERVAL 0 MONTH END, '%Y-%m') AS periodo,
         26 AS rule, totaliza_vta FROM sales_mirror
  UNION ALL SELECT strftime(facturado, '%Y-%m'), 0, totaliza_vta FROM sales_mirror),
g AS (SELECT periodo, CAST(coalesce(sum(totaliza_vta) FILTER (WHERE rule = 26), 0) AS DECIMAL(38,2)) AS sales_26,
             CAST(coalesce(sum(totaliza_vta) FILTER (WHERE rule = 0), 0) AS DECIMAL(38,2)) AS sales_cal
      FROM p GROUP BY periodo
      UNION ALL SELECT 'TOTAL', CAST(sum(totaliza_vta) AS DECIMAL(38,2)),
             CAST(sum(totaliza_vta) AS DECIMAL(38,2)) FROM sales_mirror)
SELECT *, CASE WHEN sales_26 <> 0 THEN round(100 * CAST(sales_cal - sales_26 AS DOUBLE)
                                             / CAST(sales_26 AS DOUBLE), 3) END AS pct_change FROM g
"""


# ---------------------------------------------------------------------------
# dimension_coverage

COVERAGE_COLUMNS = ["familia", "marca", "tipo", "procedencia", "vendedor", "comuna", "sucursal"]


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows and of amount that carry a value, per board classification column."""
    m = Tables(spark, data_dir).sales_mirror
    has = lambda c: F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    aggs = [n_rows().alias("__all"), F.sum("totaliza_vta").alias("__amt")]
    for c in COVERAGE_COLUMNS:
        aggs.append(F.count(F.when(has(c), 1)).alias(f"n_{c}"))
        aggs.append(F.sum(F.when(has(c), F.col("totaliza_vta"))).alias(f"a_{c}"))
    one = m.agg(*aggs)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("rows_with"),
                 F.col(f"a_{c}").alias("amt"))
        for c in COVERAGE_COLUMNS])).alias("x"), "__all", "__amt")
    return rows.select(
        "x.column_name", "x.rows_with",
        F.try_divide(F.col("x.rows_with").cast("double"), F.col("__all").cast("double")).alias("row_share"),
        F.try_divide(F.coalesce(F.col("x.amt"), F.lit(0)).cast("double"),
                     F.when(F.col("__amt") != 0, F.col("__amt").cast("double"))).alias("amount_share"))


DIMENSION_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '') AS rows_with,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '') / count(*) AS row_share,
       CASE WHEN sum(totaliza_vta) <> 0 THEN
         CAST(coalesce(sum(totaliza_vta) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> ''), 0) AS DOUBLE)
         / CAST(sum(totaliza_vta) AS DOUBLE) END AS amount_share
FROM sales_mirror""" for c in COVERAGE_COLUMNS)


# ---------------------------------------------------------------------------
# duplicate_census / dedup_removed / fractional_qty

DUPLICATE_KEYS = {"pid_sku": ["pid", "sku"], "line": ["origen", "pid", "sku"]}


def duplicate_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated line keys under the (pid, sku) key and the (origen, pid, sku) key."""
    m = Tables(spark, data_dir).sales_mirror
    out = None
    for kind, keys in DUPLICATE_KEYS.items():
        g = m.groupBy(*keys).agg(
            n_rows().alias("n"), F.countDistinct("totaliza_vta").alias("amounts"),
            F.max(F.col("totaliza_vta") > 0).alias("pos"),
            F.max(F.col("totaliza_vta") < 0).alias("neg")).filter(F.col("n") > 1)
        r = g.agg(F.lit(kind).alias("key_kind"), n_rows().alias("dup_keys"),
                  F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
                  F.count(F.when(F.col("amounts") <= 1, 1)).alias("equal_amount_keys"),
                  F.count(F.when(F.col("pos") & F.col("neg"), 1)).alias("mixed_sign_keys"))
        out = r if out is None else out.unionByName(r)
    return out


DUPLICATE_CENSUS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{kind}' AS key_kind, count(*) AS dup_keys, coalesce(sum(n - 1), 0) AS extra_rows,
       count(*) FILTER (WHERE amounts <= 1) AS equal_amount_keys,
       count(*) FILTER (WHERE pos AND neg) AS mixed_sign_keys
FROM (SELECT count(*) AS n, count(DISTINCT totaliza_vta) AS amounts,
             bool_or(totaliza_vta > 0) AS pos, bool_or(totaliza_vta < 0) AS neg
      FROM sales_mirror GROUP BY {', '.join(keys)} HAVING count(*) > 1)"""
                                      for kind, keys in DUPLICATE_KEYS.items())


def dedup_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of duplicated line keys that keeping the newest copy would remove."""
    from cuadra.operators.latest import dropped_by_pick
    # Only the reported columns take part: copies equal on them are indistinguishable
    # in the report, and the narrow rows keep the per-key choice and its shuffle small.
    m = Tables(spark, data_dir).sales_mirror \
        .select("origen", "pid", "sku", "linea", "ingested_at", "totaliza_vta")
    return dropped_by_pick(m, ["origen", "pid", "sku"], ["ingested_at", "linea"], largest=True)


DEDUP_REMOVED_SQL = """
SELECT origen, pid, sku, linea, ingested_at, totaliza_vta FROM (
  SELECT *, row_number() OVER (PARTITION BY origen, pid, sku
                               ORDER BY ingested_at DESC, linea DESC, totaliza_vta DESC) AS rn
  FROM sales_mirror) WHERE rn > 1
"""


def fractional_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities that are not whole units, by origin."""
    m = Tables(spark, data_dir).sales_mirror
    frac = F.col("qty") != F.floor("qty")
    return m.groupBy("origen").agg(
        n_rows().alias("rows"), F.count(F.when(frac, 1)).alias("fractional_rows"),
        F.count(F.when(frac & (F.col("qty") > 1) & (F.col("qty") < 10), 1)).alias("fractional_1_10")
    ).withColumn("share", F.col("fractional_rows") / F.col("rows"))


FRACTIONAL_QTY_SQL = """
SELECT origen, count(*) AS rows, count(*) FILTER (WHERE qty <> floor(qty)) AS fractional_rows,
       count(*) FILTER (WHERE qty <> floor(qty) AND qty > 1 AND qty < 10) AS fractional_1_10,
       count(*) FILTER (WHERE qty <> floor(qty)) / count(*) AS share
FROM sales_mirror GROUP BY origen
"""


# ---------------------------------------------------------------------------
# period_join / period_join_check

SENTINEL_DATE = "1970-01-01"


def period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each copy row with its period start and end, joining text period to integer key."""
    from cuadra.functions.periods import period_key_text
    t = Tables(spark, data_dir)
    periods = t.dim("periods").select(period_key_text(F.col("periodo")).alias("periodo"),
                                      "start_date", "end_date")
    sentinel = F.to_date(F.lit(SENTINEL_DATE))
    return (t.sales_mirror.select("pid", "sku", "linea", "periodo")
            .join(periods, "periodo", "left")
            .select("pid", "sku", "linea", "periodo",
                    F.coalesce("start_date", sentinel).alias("start_date"),
                    F.coalesce("end_date", sentinel).alias("end_date")))


PERIOD_JOIN_SQL = """
SELECT m.pid, m.sku, m.linea, m.periodo,
       coalesce(p.start_date, DATE '1970-01-01') AS start_date,
       coalesce(p.end_date, DATE '1970-01-01') AS end_date
FROM sales_mirror m LEFT JOIN periods p
  ON strftime(strptime(CAST(p.periodo AS VARCHAR), '%Y%m'), '%Y-%m') = m.periodo
"""


def period_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rate of the period join with keys as stored versus formatted."""
    from cuadra.functions.periods import period_key_text
    t = Tables(spark, data_dir)
    periods = t.dim("periods")
    keys = periods.select(F.col("periodo").cast("string").alias("k_stored"),
                          period_key_text(F.col("periodo")).alias("k_fmt"))
    lines = t.sales_mirror.select("periodo")

    def marks(col: str, flag: str) -> DataFrame:
        # one row per key, so a period listed twice still matches a line once
        return small_side(keys.select(F.col(col).alias("periodo")).distinct()
                          .withColumn(flag, F.lit(1)))

    stored = lines.join(marks("k_stored", "m1"), "periodo", "left")
    both = stored.join(marks("k_fmt", "m2"), "periodo", "left")
    agg = both.agg(n_rows().alias("lines"), F.count("m1").alias("as_stored"),
                   F.count("m2").alias("formatted"))
    out = agg.select(F.explode(F.array(
        F.struct(F.lit("as_stored").alias("variant"), F.col("as_stored").alias("matched")),
        F.struct(F.lit("formatted").alias("variant"), F.col("formatted").alias("matched")),
    )).alias("x"), "lines").select("x.variant", "lines", "x.matched")
    rate = F.try_divide(F.col("matched").cast("double"), F.col("lines").cast("double"))
    return out.withColumn("match_rate", rate).withColumn("alarm", F.col("match_rate") < 1)


PERIOD_JOIN_CHECK_SQL = """
WITH k AS (SELECT CAST(periodo AS VARCHAR) AS k_stored,
                  strftime(strptime(CAST(periodo AS VARCHAR), '%Y%m'), '%Y-%m') AS k_fmt FROM periods),
a AS (SELECT count(*) AS lines,
             count(*) FILTER (WHERE periodo IN (SELECT k_stored FROM k)) AS as_stored,
             count(*) FILTER (WHERE periodo IN (SELECT k_fmt FROM k)) AS formatted FROM sales_mirror)
SELECT 'as_stored' AS variant, lines, as_stored AS matched, as_stored / lines AS match_rate,
       as_stored / lines < 1 AS alarm FROM a
UNION ALL SELECT 'formatted', lines, formatted, formatted / lines, formatted / lines < 1 FROM a
"""


# ---------------------------------------------------------------------------
# document_totals

def document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document measures summed once per document, beside the naive per-line sum."""
    m = Tables(spark, data_dir).sales_mirror
    per_doc = m.groupBy("origen", "pid").agg(
        F.max(F.struct("ingested_at", "neto", "iva", "total")).alias("d"),
        F.sum("total").alias("naive"))
    return per_doc.groupBy("origen").agg(
        n_rows().alias("documents"),
        F.sum("d.neto").cast("decimal(38,2)").alias("neto"),
        F.sum("d.iva").cast("decimal(38,2)").alias("iva"),
        F.sum("d.total").cast("decimal(38,2)").alias("total"),
        F.sum("naive").cast("decimal(38,2)").alias("naive_total"))


DOCUMENT_TOTALS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY origen, pid
                                        ORDER BY ingested_at DESC, neto DESC, iva DESC, total DESC) AS rn
           FROM sales_mirror),
n AS (SELECT origen, pid, sum(total) AS naive FROM sales_mirror GROUP BY 1, 2),
d AS (SELECT r.origen, r.pid, neto, iva, total, naive FROM r JOIN n USING (origen, pid) WHERE rn = 1)
SELECT origen, count(*) AS documents, CAST(sum(neto) AS DECIMAL(38,2)) AS neto,
       CAST(sum(iva) AS DECIMAL(38,2)) AS iva, CAST(sum(total) AS DECIMAL(38,2)) AS total,
       CAST(sum(naive) AS DECIMAL(38,2)) AS naive_total FROM d GROUP BY origen
"""


# ---------------------------------------------------------------------------
# cut_comparison

CUTS = ("2026-06-01", "2026-09-01")


def cut_comparison(spark: SparkSession, data_dir: str, cuts=CUTS, months: int = 12) -> DataFrame:
    """Per entity and cut: rows, date range and amount in the 12 months before the cut."""
    t = Tables(spark, data_dir)
    docs = current_docs(t.order_docs.select("doc_kind", "pid", "version", "updated_at",
                                            "dt_out", "total"))
    legacy = docs.select(F.col("doc_kind").alias("entity"), F.col("dt_out").alias("ts"), "total")
    erp = t.erp_sales.select(F.lit("ERP").alias("entity"), F.col("sale_date").alias("ts"), "total")
    rows = legacy.unionByName(erp)
    cut_array = F.array(*[F.to_date(F.lit(c)) for c in cuts])
    day = F.to_date("ts")
    tagged = rows.select("entity", "ts", "total", F.explode(F.filter(
        cut_array, lambda c: (day >= F.add_months(c, -months)) & (day < c))).alias("cut"))
    return tagged.groupBy("entity", "cut").agg(
        n_rows().alias("rows"), F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
        F.sum("total").cast("decimal(38,2)").alias("amount"))


CUT_COMPARISON_SQL = f"""
WITH r AS (SELECT doc_kind AS entity, dt_out AS ts, total FROM {_CURRENT_DOCS_SQL} d
           UNION ALL SELECT 'ERP', sale_date, total FROM erp_sales),
c AS (SELECT DATE '2026-06-01' AS cut UNION ALL SELECT DATE '2026-09-01')
SELECT entity, cut, count(*) AS rows, CAST(min(ts) AS DATE) AS first_date,
       CAST(max(ts) AS DATE) AS last_date, CAST(sum(total) AS DECIMAL(38,2)) AS amount
FROM r JOIN c ON CAST(ts AS DATE) >= cut - INTERVAL 12 MONTH AND CAST(ts AS DATE) < cut
GROUP BY entity, cut
"""


# ---------------------------------------------------------------------------
# partition_transplant helpers and history_by_year

TRANSPLANT_CUTOFF = "2024-03-10"


def rebuilt_history(t: Tables, cutoff: str = TRANSPLANT_CUTOFF) -> DataFrame:
    """Source lines dispatched before the cutoff, one row per line key (smallest linea)."""
    lines = source_lines_all_kinds(t).filter(F.to_date("dt_out") < F.to_date(F.lit(cutoff)))
    amount = (sign_of_origin(F.col("origen"))
              * (F.coalesce(local_amount(F.col("entrega")), F.lit(0))
                 + F.coalesce(local_amount(F.col("picking")), F.lit(0)))
              * F.coalesce(local_amount(F.col("pu")), F.lit(0)))
    shaped = lines.select("origen", "pid", "sku", "linea",
                          F.to_date("dt_out").alias("facturado"),
                          amount.cast("decimal(18,2)").alias("totaliza_vta"))
    return pick_per_key(shaped, ["origen", "pid", "sku"], ["linea"], largest=False)


def transplanted(t: Tables, cutoff: str = TRANSPLANT_CUTOFF) -> DataFrame:
    """Copy rows on or after the cutoff plus the rebuilt history before it."""
    kept = t.sales_mirror.filter(F.col("facturado") >= F.to_date(F.lit(cutoff))) \
        .select("origen", "pid", "sku", "linea", "facturado", "totaliza_vta")
    return kept.unionByName(rebuilt_history(t, cutoff))


def history_by_year(spark: SparkSession, data_dir: str, cutoff: str = TRANSPLANT_CUTOFF) -> DataFrame:
    """Rows and sales per year before and after the history transplant."""
    t = Tables(spark, data_dir)
    before = t.sales_mirror.groupBy(F.year("facturado").alias("year")).agg(
        n_rows().alias("rows_before"), F.sum("totaliza_vta").alias("sales_before"))
    after = transplanted(t, cutoff).groupBy(F.year("facturado").alias("year")).agg(
        n_rows().alias("rows_after"), F.sum("totaliza_vta").alias("sales_after"))
    j = before.join(after, "year", "full")
    return j.select(
        "year", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        F.col("sales_before").cast("decimal(38,2)").alias("sales_before"),
        F.col("sales_after").cast("decimal(38,2)").alias("sales_after"),
        (F.coalesce("rows_after", F.lit(0)) - F.coalesce("rows_before", F.lit(0))).alias("diff_rows"))
