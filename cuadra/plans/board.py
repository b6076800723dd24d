"""Board figures over the warehouse copy of legacy sales (``sales_mirror``).

Windows are anchored on the data (the newest invoice date), never on the clock, so a
rerun over the same tables gives the same figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.periods import month_start, period_calendar
from cuadra.operators.latest import pick_per_key
from cuadra.session import work_dir
from cuadra.sources.tables import Tables



# Distribution and internal-use sites that boards leave out (exact names as stored).
EXCLUDED_BRANCHES = ["BODEGA CENTRAL", "BODEGA TRÁNSITO", "USO INTERNO"]
_EXCLUDED_SQL = ", ".join(f"'{b}'" for b in EXCLUDED_BRANCHES)


def board_rows(m: DataFrame) -> DataFrame:
    """Rows boards count: a known branch that is not a distribution or internal site."""
    return m.filter(F.col("sucursal").isNotNull() & ~F.col("sucursal").isin(EXCLUDED_BRANCHES))


def trailing_months(m: DataFrame, months: int, date_col: str = "facturado") -> DataFrame:
    """Rows with date in (M - months, M], M the newest date of the whole table.

    M is a scalar subquery computed once; the filter keeps the date column bare so a
    partitioned or sorted layout can prune on it.
    """
    newest = m.select(F.max(date_col)).scalar()
    return m.filter((F.col(date_col) > F.add_months(newest, -months))
                    & (F.col(date_col) <= newest))


def _dec(c: Column, scale: int) -> Column:
    return c.cast(f"decimal(38,{scale})")


# ---------------------------------------------------------------------------
# dashboard_metrics / sales_by_branch_top / monthly_trend

def dashboard_metrics(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Headline figures over the trailing twelve months: net sales, units, customers, margin."""
    m = Tables(spark, data_dir).sales_mirror
    rows = trailing_months(board_rows(m), months)
    agg = rows.agg(
        _dec(F.round(F.sum("totaliza_vta"), 0), 0).alias("net_sales"),
        _dec(F.round(F.sum("qty"), 0), 0).alias("units"),
        _dec(F.countDistinct("rut"), 0).alias("customers"),
        _dec(F.round(F.sum("margen"), 0), 0).alias("margin"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
        for n in ["net_sales", "units", "customers", "margin"]])).alias("x")).select("x.*")


def _board_window_sql(months: int) -> str:
    return f"""(SELECT * FROM sales_mirror WHERE sucursal IS NOT NULL
  AND sucursal NOT IN ({_EXCLUDED_SQL})
  AND facturado > (SELECT max(facturado) FROM sales_mirror) - INTERVAL {months} MONTH
  AND facturado <= (SELECT max(facturado) FROM sales_mirror))"""


DASHBOARD_METRICS_SQL = f"""
WITH w AS {_board_window_sql(12)}
SELECT 'net_sales' AS metric, CAST(round(sum(totaliza_vta), 0) AS DECIMAL(38,0)) AS value FROM w
UNION ALL SELECT 'units', CAST(round(sum(qty), 0) AS DECIMAL(38,0)) FROM w
UNION ALL SELECT 'customers', CAST(count(DISTINCT rut) AS DECIMAL(38,0)) FROM w
UNION ALL SELECT 'margin', CAST(round(sum(margen), 0) AS DECIMAL(38,0)) FROM w
"""


def top_ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best n, one task merges
    them), so no global sort is done; the numbering then runs over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sales_by_branch_top(spark: SparkSession, data_dir: str, n: int = 12,
                        months: int = 12) -> DataFrame:
    """Top branches by sales over the trailing twelve months."""
    m = Tables(spark, data_dir).sales_mirror
    g = trailing_months(board_rows(m), months).groupBy("sucursal").agg(
        F.sum("totaliza_vta").alias("raw"))
    top = top_ranked(g, [F.col("raw").desc(), F.col("sucursal").asc()], n)
    return top.select("rank", "sucursal", _dec(F.round("raw", 0), 0).alias("ventas"))


SALES_BY_BRANCH_TOP_SQL = f"""
WITH w AS {_board_window_sql(12)},
g AS (SELECT sucursal, sum(totaliza_vta) AS raw FROM w GROUP BY sucursal)
SELECT CAST(row_number() OVER (ORDER BY raw DESC, sucursal) AS INTEGER) AS rank, sucursal,
       CAST(round(raw, 0) AS DECIMAL(38,0)) AS ventas
FROM g ORDER BY raw DESC, sucursal LIMIT 12
"""


def monthly_trend(spark: SparkSession, data_dir: str, months: int = 24) -> DataFrame:
    """Monthly sales, margin and units over the trailing twenty-four months."""
    m = Tables(spark, data_dir).sales_mirror
    rows = trailing_months(board_rows(m), months)
    return rows.groupBy(month_start(F.col("facturado")).alias("mes")).agg(
        _dec(F.round(F.sum("totaliza_vta"), 0), 0).alias("ventas"),
        _dec(F.round(F.sum("margen"), 0), 0).alias("margen"),
        _dec(F.round(F.sum("qty"), 0), 0).alias("unidades"))


MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', facturado) AS DATE) AS mes,
       CAST(round(sum(totaliza_vta), 0) AS DECIMAL(38,0)) AS ventas,
       CAST(round(sum(margen), 0) AS DECIMAL(38,0)) AS margen,
       CAST(round(sum(qty), 0) AS DECIMAL(38,0)) AS unidades
FROM {_board_window_sql(24)} w GROUP BY 1
"""


# ---------------------------------------------------------------------------
# month_over_month / year_over_year

def _shifted(df: DataFrame, month_col: str, months: int, rename: dict[str, str]) -> DataFrame:
    """Monthly aggregate keyed by the month ``months`` later, for a self-join."""
    key = F.date_format(F.add_months(F.to_date(F.concat(F.col(month_col), F.lit("-01"))),
                                     months), "yyyy-MM")
    return df.select(key.alias(month_col), *[F.col(a).alias(b) for a, b in rename.items()])


def _pct_dec(num: Column, den: Column) -> Column:
    return _dec(F.round(F.try_divide(num * 100, F.when(den != 0, den)), 3), 3)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales against the calendar month before it."""
    m = Tables(spark, data_dir).sales_mirror
    g = m.groupBy(period_calendar(F.col("facturado")).alias("mes")).agg(
        _dec(F.sum("totaliza_vta"), 2).alias("ventas"))
    prev = _shifted(g, "mes", 1, {"ventas": "prev_ventas"})
    j = g.join(prev, "mes", "left")
    diff = _dec(F.col("ventas") - F.col("prev_ventas"), 2)
    return j.select("mes", "ventas", "prev_ventas", diff.alias("diff"),
                    _pct_dec(diff, F.col("prev_ventas")).alias("pct"))


MONTH_OVER_MONTH_SQL = """
WITH g AS (SELECT strftime(facturado, '%Y-%m') AS mes, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS ventas
           FROM sales_mirror GROUP BY 1)
SELECT g.mes, g.ventas, p.ventas AS prev_ventas, g.ventas - p.ventas AS diff,
       CASE WHEN p.ventas <> 0 THEN round(100 * (g.ventas - p.ventas) / p.ventas, 3) END AS pct
FROM g LEFT JOIN g p
  ON p.mes = strftime(strptime(g.mes || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales and units against the same month one year earlier."""
    m = board_rows(Tables(spark, data_dir).sales_mirror)
    g = m.groupBy(period_calendar(F.col("facturado")).alias("mes")).agg(
        _dec(F.sum("totaliza_vta"), 2).alias("ventas"), _dec(F.sum("qty"), 4).alias("unidades"))
    ly = _shifted(g, "mes", 12, {"ventas": "ventas_ly", "unidades": "unidades_ly"})
    j = g.join(ly, "mes", "left")
    return j.select("mes", "ventas", "unidades", "ventas_ly", "unidades_ly",
                    _pct_dec(F.col("ventas") - F.col("ventas_ly"), F.col("ventas_ly")).alias("pct"))


YEAR_OVER_YEAR_SQL = f"""
WITH g AS (SELECT strftime(facturado, '%Y-%m') AS mes, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS ventas,
                  CAST(sum(qty) AS DECIMAL(38,4)) AS unidades
           FROM sales_mirror WHERE sucursal IS NOT NULL AND sucursal NOT IN ({_EXCLUDED_SQL})
           GROUP BY 1)
SELECT g.mes, g.ventas, g.unidades, p.ventas AS ventas_ly, p.unidades AS unidades_ly,
       CASE WHEN p.ventas <> 0 THEN round(100 * (g.ventas - p.ventas) / p.ventas, 3) END AS pct
FROM g LEFT JOIN g p
  ON p.mes = strftime(strptime(g.mes || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH, '%Y-%m')
"""


# ---------------------------------------------------------------------------
# period_summary / net_vs_gross / sign_rule_error

def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, documents, units and sales per stored period."""
    m = Tables(spark, data_dir).sales_mirror
    return m.groupBy("periodo").agg(
        n_rows().alias("lines"), F.countDistinct("origen", "pid").alias("documents"),
        _dec(F.sum("qty"), 4).alias("units"), _dec(F.sum("totaliza_vta"), 2).alias("sales"))


PERIOD_SUMMARY_SQL = """
SELECT periodo, count(*) AS lines, count(DISTINCT (origen, pid)) AS documents,
       CAST(sum(qty) AS DECIMAL(38,4)) AS units, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS sales
FROM sales_mirror GROUP BY periodo
"""


def net_vs_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by origin, then gross sales, credit notes and the net boards should show."""
    m = Tables(spark, data_dir).sales_mirror
    by_origin = m.groupBy("origen").agg(n_rows().alias("rows"),
                                        _dec(F.sum("totaliza_vta"), 2).alias("amount"))
    summary = by_origin.agg(
        F.sum(F.when(F.col("origen") == "VENTA", F.col("rows"))).alias("g_rows"),
        F.sum(F.when(F.col("origen") == "VENTA", F.col("amount"))).alias("g_amt"),
        F.sum(F.when(F.col("origen") == "NOTA_CREDITO", F.col("rows"))).alias("c_rows"),
        F.sum(F.when(F.col("origen") == "NOTA_CREDITO", F.col("amount"))).alias("c_amt"),
        F.sum("rows").alias("n_rows"), F.sum("amount").alias("n_amt"))
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("GROSS").alias("origen"), F.col("g_rows").alias("rows"), F.col("g_amt").alias("amount")),
        F.struct(F.lit("CREDITS").alias("origen"), F.col("c_rows").alias("rows"), F.col("c_amt").alias("amount")),
        F.struct(F.lit("NET").alias("origen"), F.col("n_rows").alias("rows"), F.col("n_amt").alias("amount")),
    )).alias("x")).select("x.origen", F.coalesce("x.rows", F.lit(0)).cast("bigint").alias("rows"),
                          _dec(F.col("x.amount"), 2).alias("amount"))
    return by_origin.unionByName(extra)


NET_VS_GROSS_SQL = """
SELECT origen, count(*) AS rows, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS amount
FROM sales_mirror GROUP BY origen
UNION ALL SELECT 'GROSS', count(*), CAST(sum(totaliza_vta) AS DECIMAL(38,2)) FROM sales_mirror WHERE origen = 'VENTA'
UNION ALL SELECT 'CREDITS', count(*), CAST(sum(totaliza_vta) AS DECIMAL(38,2)) FROM sales_mirror WHERE origen = 'NOTA_CREDITO'
UNION ALL SELECT 'NET', count(*), CAST(sum(totaliza_vta) AS DECIMAL(38,2)) FROM sales_mirror
"""

# Class each origin's amounts should have when read by sign.
EXPECTED_SIGN_CLASS = {"VENTA": "sale", "NOTA_CREDITO": "credit", "ANEXO": "zero"}


def sign_rule_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often classifying lines by amount sign misreads their real kind."""
    m = Tables(spark, data_dir).sales_mirror.filter(F.col("origen").isin(list(EXPECTED_SIGN_CLASS)))
    v = F.col("totaliza_vta")
    cls = F.when(v < 0, "credit").when(v == 0, "zero").when(v > 0, "sale")
    expected = F.lit(None).cast("string")
    for o, c in EXPECTED_SIGN_CLASS.items():
        expected = F.when(F.col("origen") == o, c).otherwise(expected)
    g = m.groupBy("origen").agg(
        n_rows().alias("rows"), F.count(F.when(v < 0, 1)).alias("negative"),
        F.count(F.when(v == 0, 1)).alias("zero"), F.count(F.when(v > 0, 1)).alias("positive"),
        F.count(F.when(~F.coalesce(cls == expected, F.lit(False)), 1)).alias("misread"))
    return g.withColumn("misread_pct", _dec(F.round(F.col("misread").cast("decimal(38,6)") * 100
                                                   / F.col("rows"), 3), 3))


SIGN_RULE_ERROR_SQL = """
WITH c AS (SELECT origen, totaliza_vta AS v,
                  CASE WHEN totaliza_vta < 0 THEN 'credit' WHEN totaliza_vta = 0 THEN 'zero'
                       WHEN totaliza_vta > 0 THEN 'sale' END AS cls,
                  CASE origen WHEN 'VENTA' THEN 'sale' WHEN 'NOTA_CREDITO' THEN 'credit'
                              WHEN 'ANEXO' THEN 'zero' END AS expected
           FROM sales_mirror WHERE origen IN ('VENTA', 'NOTA_CREDITO', 'ANEXO'))
SELECT origen, count(*) AS rows, count(*) FILTER (WHERE v < 0) AS negative,
       count(*) FILTER (WHERE v = 0) AS zero, count(*) FILTER (WHERE v > 0) AS positive,
       count(*) FILTER (WHERE NOT coalesce(cls = expected, false)) AS misread,
       CAST(round(100.0 * count(*) FILTER (WHERE NOT coalesce(cls = expected, false)) / count(*), 3)
            AS DECIMAL(38,3)) AS misread_pct
FROM c GROUP BY origen
"""


# ---------------------------------------------------------------------------
# pivot_branch_month / month_sales_scoped

def pivot_branch_month(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """One year of sales as a branch-by-month grid: one column per month, one pass."""
    m = Tables(spark, data_dir).sales_mirror.filter(
        F.col("facturado").between(F.lit(f"{year}-01-01").cast("date"),
                                   F.lit(f"{year}-12-31").cast("date")))
    mon = F.month("facturado")
    return m.groupBy("sucursal").agg(
        *[_dec(F.sum(F.when(mon == i, F.col("totaliza_vta"))), 2).alias(f"m{i:02d}")
          for i in range(1, 13)],
        _dec(F.sum("totaliza_vta"), 2).alias("total"))


PIVOT_BRANCH_MONTH_SQL = "SELECT sucursal, " + ", ".join(
    f"CAST(sum(totaliza_vta) FILTER (WHERE month(facturado) = {i}) AS DECIMAL(38,2)) AS m{i:02d}"
    for i in range(1, 13)) + """, CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS total
FROM sales_mirror WHERE year(facturado) = 2025 GROUP BY sucursal"""


def month_sales_scoped(spark: SparkSession, data_dir: str, branch: str | None = None,
                       seller: str | None = None) -> DataFrame:
    """Monthly sales; the branch and seller predicates exist only when their value is set."""
    m = Tables(spark, data_dir).sales_mirror
    if branch is not None:
        m = m.filter(F.col("sucursal") == branch)
    if seller is not None:
        m = m.filter(F.col("vendedor") == seller)
    return m.groupBy(period_calendar(F.col("facturado")).alias("mes")).agg(
        _dec(F.round(F.sum("totaliza_vta"), 0), 0).alias("ventas"))


MONTH_SALES_SCOPED_SQL = """
SELECT strftime(facturado, '%Y-%m') AS mes, CAST(round(sum(totaliza_vta), 0) AS DECIMAL(38,0)) AS ventas
FROM sales_mirror GROUP BY 1
"""


# ---------------------------------------------------------------------------
# approximate figures

def approx_distinct_customers(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per stored period.

    A DataSketches HLL sketch per period: partial sketches are built in every task and
    merged, so a period costs a bounded sketch however many rows it has. Small
    cardinalities are kept as exact coupon lists, so small periods come out exact and
    large ones within about 1 % (lg_k 14); repeated rows never change a sketch.
    """
    m = Tables(spark, data_dir).sales_mirror
    return m.groupBy("periodo").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rut", lg_k)).cast("double").alias("customers"))


def ticket_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and upper quantiles of document totals by document kind.

    Each document's total comes from its newest row; the quantiles use the mergeable
    summary of ``percentile_approx`` (rank error about 1/accuracy).
    """
    m = Tables(spark, data_dir).sales_mirror.select("origen", "pid", "ingested_at", "total")
    docs = m.groupBy("origen", "pid").agg(F.max(F.struct("ingested_at", "total")).alias("d"))
    q = docs.groupBy("origen").agg(
        n_rows().alias("documents"),
        F.percentile_approx("d.total", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("origen", "documents", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                              for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------------------
# filter_effect

def board_filters() -> dict[str, Column]:
    """Board filters whose effect is checked: name -> predicate on sales_mirror."""
    return {
        "branch": F.col("sucursal") == "CASA MATRIZ",
        "customer_text": F.col("rso").ilike("%ltda%"),
        "period": F.col("periodo") == "2025-06",
    }


def filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each optional filter, when set, changes the monthly sales result.

    One scan tags each row with the filters it passes; results with and without each
    filter are then compared month by month on content, not only on row counts.
    """
    m = Tables(spark, data_dir).sales_mirror
    month = period_calendar(F.col("facturado"))
    base = m.groupBy(month.alias("mes")).agg(F.sum("totaliza_vta").alias("v"))
    filters = board_filters()
    tags = F.filter(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n))
                              for n, p in filters.items()]), lambda x: x.isNotNull())
    filtered = m.select(F.explode(tags).alias("filter_name"), month.alias("mes"), "totaliza_vta") \
        .groupBy("filter_name", "mes").agg(F.sum("totaliza_vta").alias("w"))
    names = F.array(*[F.lit(n) for n in filters])
    base_x = base.select(F.explode(names).alias("filter_name"), "mes", "v")
    j = base_x.join(filtered, ["filter_name", "mes"], "full")
    out = j.groupBy("filter_name").agg(
        F.count("v").alias("rows_without"), F.count("w").alias("rows_with"),
        _dec(F.coalesce(F.sum("v"), F.lit(0)), 2).alias("total_without"),
        _dec(F.coalesce(F.sum("w"), F.lit(0)), 2).alias("total_with"),
        F.max(~F.col("v").eqNullSafe(F.col("w"))).alias("changed"))
    return out.select("filter_name", "rows_without", "rows_with", "total_without", "total_with",
                      "changed")


FILTER_EFFECT_SQL = """
WITH b AS (SELECT strftime(facturado, '%Y-%m') AS mes, sum(totaliza_vta) AS v FROM sales_mirror GROUP BY 1),
f AS (SELECT 'branch' AS filter_name, strftime(facturado, '%Y-%m') AS mes, sum(totaliza_vta) AS w
      FROM sales_mirror WHERE sucursal = 'CASA MATRIZ' GROUP BY 1, 2
      UNION ALL SELECT 'customer_text', strftime(facturado, '%Y-%m'), sum(totaliza_vta)
      FROM sales_mirror WHERE rso ILIKE '%ltda%' GROUP BY 1, 2
      UNION ALL SELECT 'period', strftime(facturado, '%Y-%m'), sum(totaliza_vta)
      FROM sales_mirror WHERE periodo = '2025-06' GROUP BY 1, 2),
n AS (SELECT unnest(['branch', 'customer_text', 'period']) AS filter_name),
bx AS (SELECT n.filter_name, b.mes, b.v FROM n, b),
j AS (SELECT coalesce(bx.filter_name, f.filter_name) AS filter_name, v, w
      FROM bx FULL JOIN f ON bx.filter_name = f.filter_name AND bx.mes = f.mes)
SELECT filter_name, count(v) AS rows_without, count(w) AS rows_with,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS total_without,
       CAST(coalesce(sum(w), 0) AS DECIMAL(38,2)) AS total_with,
       bool_or(v IS DISTINCT FROM w) AS changed
FROM j GROUP BY filter_name
"""


# ---------------------------------------------------------------------------
# bulk_load_days / late_rows

def bulk_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day a bulk import inflated, and the daily average with and without it."""
    m = Tables(spark, data_dir).sales_mirror
    days = m.groupBy(F.to_date("ingested_at").alias("day")).agg(n_rows().alias("n"))
    one = days.agg(n_rows().alias("days"), F.sum("n").alias("all_rows"),
                   F.min(F.struct((-F.col("n")).alias("neg"), F.col("day").alias("day"))).alias("b"))
    busiest = -F.col("b.neg")
    return one.select(
        "days", F.col("b.day").alias("busiest_day"), busiest.alias("busiest_rows"),
        F.round(busiest.cast("decimal(38,10)") / F.col("all_rows"), 4).cast("decimal(10,4)").alias("busiest_share"),
        F.round(F.col("all_rows").cast("decimal(38,10)") / F.col("days"), 2).cast("decimal(20,2)").alias("avg_all"),
        F.when(F.col("days") > 1, F.round((F.col("all_rows") - busiest).cast("decimal(38,10)")
                                          / (F.col("days") - 1), 2)).cast("decimal(20,2)").alias("avg_without"))


BULK_LOAD_DAYS_SQL = """
WITH d AS (SELECT CAST(ingested_at AS DATE) AS day, count(*) AS n FROM sales_mirror GROUP BY 1),
b AS (SELECT day, n FROM d ORDER BY n DESC, day LIMIT 1),
a AS (SELECT count(*) AS days, sum(n) AS all_rows FROM d)
SELECT days, b.day AS busiest_day, b.n AS busiest_rows,
       CAST(round(b.n / all_rows, 4) AS DECIMAL(10,4)) AS busiest_share,
       CAST(round(all_rows / days, 2) AS DECIMAL(20,2)) AS avg_all,
       CAST(CASE WHEN days > 1 THEN round((all_rows - b.n) / (days - 1), 2) END AS DECIMAL(20,2)) AS avg_without
FROM a, b
"""

# The one-time historical import: every row before it arrived on this day.
HISTORICAL_IMPORT_DAY = "2024-03-10"


def late_row_flags(m: DataFrame, lookback_days: int = 5) -> Column:
    """Ingested more than the look-back after the end of the invoice day (import day excepted)."""
    limit = F.to_timestamp(F.date_add(F.col("facturado"), 1 + lookback_days))
    return (F.col("ingested_at") > limit) & \
        (F.to_date("ingested_at") != F.to_date(F.lit(HISTORICAL_IMPORT_DAY)))


def late_rows_listing(spark: SparkSession, data_dir: str, lookback_days: int = 5) -> DataFrame:
    """Side output: the late rows themselves."""
    m = Tables(spark, data_dir).sales_mirror
    return m.filter(late_row_flags(m, lookback_days))


def late_rows(spark: SparkSession, data_dir: str, lookback_days: int = 5,
              listing_dir: str | None = None) -> DataFrame:
    """Rows ingested after the source look-back closed, per invoice month.

    The late rows themselves are written to ``listing_dir`` (a new folder by default).
    """
    listing_dir = listing_dir or f"{work_dir(spark, 'late_rows')}/listing"
    late_rows_listing(spark, data_dir, lookback_days).write.parquet(listing_dir)
    return spark.read.parquet(listing_dir).groupBy(period_calendar(F.col("facturado")).alias("periodo_calc")).agg(
        n_rows().alias("late_rows"), _dec(F.sum("totaliza_vta"), 2).alias("late_sales"))


LATE_ROWS_SQL = """
SELECT strftime(facturado, '%Y-%m') AS periodo_calc, count(*) AS late_rows,
       CAST(sum(totaliza_vta) AS DECIMAL(38,2)) AS late_sales
FROM sales_mirror
WHERE ingested_at > CAST(facturado + INTERVAL 6 DAY AS TIMESTAMP)
  AND CAST(ingested_at AS DATE) <> DATE '2024-03-10'
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# invoice_periods (batch form; the stream form lives in cuadra.streaming)

def invoiced_current_orders(order_docs: DataFrame) -> DataFrame:
    from cuadra.plans.legacy import current_docs
    cur = current_docs(order_docs.filter(F.col("doc_kind") == "PEDIDO"), ["factura", "dt_out", "total"])
    return cur.filter(F.col("factura").isNotNull() & (F.trim("factura") != ""))


def invoice_period_totals(invoiced: DataFrame) -> DataFrame:
    return invoiced.groupBy(period_calendar(F.col("dt_out")).alias("periodo")).agg(
        F.countDistinct(F.trim("factura")).alias("invoices"), n_rows().alias("documents"),
        _dec(F.sum("total"), 2).alias("total"))


def invoice_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced orders per month over the current version of each document."""
    return invoice_period_totals(invoiced_current_orders(Tables(spark, data_dir).order_docs))


INVOICE_PERIODS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_kind, pid
                                   ORDER BY version DESC, updated_at DESC) AS rn FROM order_docs)
           WHERE rn = 1 AND doc_kind = 'PEDIDO' AND factura IS NOT NULL AND trim(factura) <> '')
SELECT strftime(dt_out, '%Y-%m') AS periodo, count(DISTINCT trim(factura)) AS invoices,
       count(*) AS documents, CAST(sum(total) AS DECIMAL(38,2)) AS total FROM c GROUP BY 1
"""
