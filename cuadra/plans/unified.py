"""One line-grain sales fact over both systems, and the board tiles built on it.

Legacy rows come from the warehouse copy as stored; ERP rows are the lines of native
ERP sales (not imported from the legacy system, not draft or cancelled), costed from
the stock issues of their deliveries. The two halves are a ``unionByName``, so a
filter on ``system`` lets Catalyst drop the other half's scan entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.periods import period_calendar
from cuadra.plans.erp import delivery_issue_cost
from cuadra.sources.tables import Tables



UNIFIED_COLUMNS = ["system", "documento_id", "fecha", "periodo", "sucursal", "vendedor",
                   "cliente_rut", "sku", "qty", "venta", "costo", "margen", "doc_total",
                   "estado", "tipo_documento"]

# Statuses whose sales never count as sales on boards.
NOT_SALES = ["DRAFT", "CANCELLED"]


def native_sales(erp_sales: DataFrame) -> DataFrame:
    """ERP sales born in the ERP (no legacy reference) that are real sales."""
    return erp_sales.filter(F.col("legacy_ref").isNull() & ~F.col("status").isin(NOT_SALES))


def erp_lines(t: Tables) -> DataFrame:
    """Native ERP sale lines in the unified shape (plus ``kind`` = document type)."""
    sales = native_sales(t.erp_sales)
    lines = sales.select("id", "sale_date", "customer_id", "salesperson_id", "selling_branch_id",
                         "total", "status", "doc_type", F.explode("lines").alias("l"))
    variants = t.dim("sku_master").select(F.col("erp_variant_id").alias("variant_id"), "sku")
    parties = t.dim("customers").filter(F.col("erp_party_id").isNotNull()) \
        .select(F.col("erp_party_id").alias("customer_id"), F.col("rut").alias("cliente_rut"))
    branches = t.dim("branches").select(F.col("erp_branch_id").alias("selling_branch_id"),
                                        F.col("name").alias("sucursal"))
    staff = t.dim("staff").filter(F.col("erp_user_id").isNotNull()) \
        .select(F.col("erp_user_id").alias("salesperson_id"), F.col("display_name").alias("vendedor"))
    cost = delivery_issue_cost(t).select(F.col("sale_id").alias("id"), "variant_id", "costo")
    j = (lines.withColumn("variant_id", F.col("l.variant_id"))
         .join(variants, "variant_id", "inner")
         .join(parties, "customer_id", "inner")
         .join(branches, "selling_branch_id", "left")
         .join(staff, "salesperson_id", "left")
         .join(cost, ["id", "variant_id"], "left"))
    venta = F.col("l.total").cast("decimal(18,2)")
    costo = F.coalesce(F.col("costo"), F.lit(0)).cast("decimal(18,2)")
    return j.select(
        F.lit("ERP").alias("system"), F.col("id").alias("documento_id"),
        F.to_date("sale_date").alias("fecha"), period_calendar(F.col("sale_date")).alias("periodo"),
        "sucursal", "vendedor", "cliente_rut", "sku",
        F.round(F.col("l.qty"), 2).cast("decimal(18,2)").alias("qty"),
        venta.alias("venta"), costo.alias("costo"), (venta - costo).cast("decimal(18,2)").alias("margen"),
        F.col("total").cast("decimal(18,2)").alias("doc_total"),
        F.col("status").alias("estado"), F.col("doc_type").alias("tipo_documento"),
        F.col("doc_type").alias("kind"))


def legacy_lines(t: Tables) -> DataFrame:
    """Warehouse copy rows in the unified shape (plus ``kind`` = legacy origin)."""
    m = t.sales_mirror
    return m.select(
        F.lit("LEGACY").alias("system"), F.col("pid").cast("string").alias("documento_id"),
        F.col("facturado").alias("fecha"), "periodo", "sucursal", "vendedor",
        F.col("rut").alias("cliente_rut"), "sku", F.col("qty").cast("decimal(18,2)").alias("qty"),
        F.col("totaliza_vta").cast("decimal(18,2)").alias("venta"),
        F.col("totaliza_pmp").cast("decimal(18,2)").alias("costo"),
        F.col("margen").cast("decimal(18,2)").alias("margen"),
        F.col("total").cast("decimal(18,2)").alias("doc_total"),
        F.lit(None).cast("string").alias("estado"), F.lit(None).cast("string").alias("tipo_documento"),
        F.col("origen").alias("kind"))


def unified_fact(t: Tables) -> DataFrame:
    """Both halves with the extra ``kind`` column used by the origin tile."""
    return legacy_lines(t).unionByName(erp_lines(t))


def unified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified line-grain sales fact over both systems."""
    return unified_fact(Tables(spark, data_dir)).select(*UNIFIED_COLUMNS)


def unified_erp_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ERP half of the unified fact, as a board filtering system = 'ERP' sees it.

    Written as a filter over the whole fact on purpose: the optimizer removes the
    legacy branch of the union (its ``system`` is a constant that fails the filter),
    so the warehouse copy is never scanned.
    """
    u = unified_fact(Tables(spark, data_dir)).filter(F.col("system") == "ERP")
    return u.select("system", "documento_id", "fecha", "sku", "qty", "venta", "costo", "margen",
                    "estado")


_ERP_LINES_SQL = """
WITH s AS (SELECT id, sale_date, customer_id, salesperson_id, selling_branch_id, total, status,
                  doc_type, unnest(lines) AS l FROM erp_sales
           WHERE legacy_ref IS NULL AND status NOT IN ('DRAFT', 'CANCELLED')),
d AS (SELECT id AS sale_id, unnest(delivery_ids) AS ref_id FROM erp_sales),
c AS (SELECT d.sale_id, m.variant_id, sum(-m.total_cost) AS costo
      FROM stock_moves m JOIN d ON d.ref_id = m.ref_id
      WHERE m.type = 'ISSUE' AND m.ref_type = 'Delivery' GROUP BY 1, 2)
SELECT 'ERP' AS system, s.id AS documento_id, CAST(s.sale_date AS DATE) AS fecha,
       strftime(s.sale_date, '%Y-%m') AS periodo, b.name AS sucursal, u.display_name AS vendedor,
       p.rut AS cliente_rut, k.sku, CAST(round(s.l.qty, 2) AS DECIMAL(18,2)) AS qty,
       CAST(s.l.total AS DECIMAL(18,2)) AS venta, CAST(coalesce(c.costo, 0) AS DECIMAL(18,2)) AS costo,
       CAST(s.l.total - coalesce(c.costo, 0) AS DECIMAL(18,2)) AS margen,
       CAST(s.total AS DECIMAL(18,2)) AS doc_total, s.status AS estado, s.doc_type AS tipo_documento,
       s.doc_type AS kind
FROM s JOIN sku_master k ON k.erp_variant_id = s.l.variant_id
JOIN customers p ON p.erp_party_id = s.customer_id
LEFT JOIN branches b ON b.erp_branch_id = s.selling_branch_id
LEFT JOIN staff u ON u.erp_user_id = s.salesperson_id
LEFT JOIN c ON c.sale_id = s.id AND c.variant_id = s.l.variant_id
"""

_LEGACY_LINES_SQL = """
SELECT 'LEGACY' AS system, CAST(pid AS VARCHAR) AS documento_id, facturado AS fecha, periodo,
       sucursal, vendedor, rut AS cliente_rut, sku, CAST(qty AS DECIMAL(18,2)) AS qty,
       CAST(totaliza_vta AS DECIMAL(18,2)) AS venta, CAST(totaliza_pmp AS DECIMAL(18,2)) AS costo,
       CAST(margen AS DECIMAL(18,2)) AS margen, CAST(total AS DECIMAL(18,2)) AS doc_total,
       CAST(NULL AS VARCHAR) AS estado, CAST(NULL AS VARCHAR) AS tipo_documento, origen AS kind
FROM sales_mirror
"""

UNIFIED_FACT_SQL = f"({_LEGACY_LINES_SQL} UNION ALL ({_ERP_LINES_SQL}))"
UNIFIED_SALES_SQL = f"SELECT {', '.join(UNIFIED_COLUMNS)} FROM {UNIFIED_FACT_SQL} u"
UNIFIED_ERP_ONLY_SQL = f"""SELECT system, documento_id, fecha, sku, qty, venta, costo, margen, estado
FROM ({_ERP_LINES_SQL}) e"""


# ---------------------------------------------------------------------------
# tiles

def tile_month(spark: SparkSession, data_dir: str, months: int = 24) -> DataFrame:
    """Unified sales and margin by month over the trailing twenty-four months."""
    u = unified_fact(Tables(spark, data_dir))
    newest = u.select(F.max("fecha")).scalar()
    w = u.filter((F.col("fecha") > F.add_months(newest, -months)) & (F.col("fecha") <= newest))
    return w.groupBy("periodo").agg(F.sum("venta").cast("decimal(38,2)").alias("ventas"),
                                    F.sum("margen").cast("decimal(38,2)").alias("margen"),
                                    n_rows().alias("lines"))


TILE_MONTH_SQL = f"""
WITH u AS {UNIFIED_FACT_SQL}
SELECT periodo, CAST(sum(venta) AS DECIMAL(38,2)) AS ventas, CAST(sum(margen) AS DECIMAL(38,2)) AS margen,
       count(*) AS lines FROM u
WHERE fecha > (SELECT max(fecha) FROM u) - INTERVAL 24 MONTH AND fecha <= (SELECT max(fecha) FROM u)
GROUP BY periodo
"""


def tile_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified sales by branch over all history."""
    u = unified_fact(Tables(spark, data_dir))
    return u.groupBy("sucursal").agg(F.sum("venta").cast("decimal(38,2)").alias("ventas"),
                                     n_rows().alias("lines"))


TILE_BRANCH_SQL = f"""
SELECT sucursal, CAST(sum(venta) AS DECIMAL(38,2)) AS ventas, count(*) AS lines
FROM {UNIFIED_FACT_SQL} u GROUP BY sucursal
"""


def tile_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified sales and margin by product family of the master."""
    t = Tables(spark, data_dir)
    fam = t.dim("sku_master").select("sku", "familia")
    u = unified_fact(t).select("sku", "venta", "margen").join(fam, "sku", "left")
    g = u.groupBy("familia").agg(F.sum("venta").cast("decimal(38,2)").alias("ventas"),
                                 F.sum("margen").cast("decimal(38,2)").alias("margen"))
    return g.withColumn("margin_pct", F.round(
        F.try_divide(F.col("margen") * 100, F.when(F.col("ventas") != 0, F.col("ventas"))), 2)
        .cast("decimal(38,2)"))


TILE_FAMILY_SQL = f"""
WITH g AS (SELECT s.familia, CAST(sum(u.venta) AS DECIMAL(38,2)) AS ventas,
                  CAST(sum(u.margen) AS DECIMAL(38,2)) AS margen
           FROM {UNIFIED_FACT_SQL} u LEFT JOIN sku_master s ON s.sku = u.sku GROUP BY s.familia)
SELECT familia, ventas, margen,
       CAST(CASE WHEN ventas <> 0 THEN round(margen * 100 / ventas, 2) END AS DECIMAL(38,2)) AS margin_pct
FROM g
"""


def tile_top_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The customers with the largest unified sales, ranked."""
    from cuadra.plans.board import top_ranked
    u = unified_fact(Tables(spark, data_dir)).filter(F.col("cliente_rut").isNotNull())
    g = u.groupBy("cliente_rut").agg(F.sum("venta").cast("decimal(38,2)").alias("ventas"),
                                     F.countDistinct("system", "documento_id").alias("documents"))
    top = top_ranked(g, [F.col("ventas").desc(), F.col("cliente_rut").asc()], n)
    return top.select("rank", "cliente_rut", "ventas", "documents")


TILE_TOP_CUSTOMERS_SQL = f"""
WITH g AS (SELECT cliente_rut, CAST(sum(venta) AS DECIMAL(38,2)) AS ventas,
                  count(DISTINCT (system, documento_id)) AS documents
           FROM {UNIFIED_FACT_SQL} u WHERE cliente_rut IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ventas DESC, cliente_rut) AS INTEGER) AS rank, cliente_rut,
       ventas, documents FROM g ORDER BY ventas DESC, cliente_rut LIMIT 100
"""


def tile_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the unified fact by system and legacy document kind."""
    u = unified_fact(Tables(spark, data_dir))
    return u.groupBy("system", "kind").agg(n_rows().alias("rows"),
                                           F.sum("venta").cast("decimal(38,2)").alias("ventas"))


TILE_ORIGIN_SQL = f"""
SELECT system, kind, count(*) AS rows, CAST(sum(venta) AS DECIMAL(38,2)) AS ventas
FROM {UNIFIED_FACT_SQL} u GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# mtd_rankings

# Rankings of the end-of-month board: name -> (column ranked, how many ranks to keep).
MTD_RANKINGS = {"product": ("sku", 10), "customer": ("cliente_rut", 10),
                "seller": ("vendedor", 10), "branch": ("sucursal", 1)}


def mtd_rankings(spark: SparkSession, data_dir: str, anchor: str | None = None) -> DataFrame:
    """Month-to-date top products, customers, sellers and the best branch.

    The month is read once: each line counts for one name in every ranking, and these are
    summed together. Ties share a rank.
    """
    u = unified_fact(Tables(spark, data_dir))
    a = F.to_date(F.lit(anchor)) if anchor else u.select(F.max("fecha")).scalar()
    month = u.filter((F.col("fecha") >= F.trunc(a, "MM")) & (F.col("fecha") <= a))
    names = F.array(*[F.struct(F.lit(r).alias("ranking"), F.lit(n).alias("limit"), F.col(c).cast("string").alias("name"))
                      for r, (c, n) in MTD_RANKINGS.items()])
    summed = month.select(F.explode(names).alias("of"), "venta", "margen").select("of.*", "venta", "margen") \
        .filter(F.col("name").isNotNull()).groupBy("ranking", "limit", "name") \
        .agg(F.sum("venta").cast("decimal(38,2)").alias("ventas"), F.sum("margen").cast("decimal(38,2)").alias("margen"))
    rank = F.rank().over(Window.partitionBy("ranking").orderBy(F.desc("ventas")))
    # The constant bound lets every task drop names beyond it before they are brought together.
    longest = max(n for _, n in MTD_RANKINGS.values())
    return summed.withColumn("rank", rank).filter(F.col("rank") <= longest).filter(F.col("rank") <= F.col("limit")) \
        .select("ranking", F.col("rank").cast("int").alias("rank"), "name", "ventas", "margen")


def _mtd_sql() -> str:
    parts = []
    for ranking, (col, limit) in MTD_RANKINGS.items():
        parts.append(f"""SELECT * FROM (SELECT '{ranking}' AS ranking,
  CAST(rank() OVER (ORDER BY sum(venta) DESC) AS INTEGER) AS rank, {col} AS name,
  CAST(sum(venta) AS DECIMAL(38,2)) AS ventas, CAST(sum(margen) AS DECIMAL(38,2)) AS margen
  FROM w WHERE {col} IS NOT NULL GROUP BY {col}) WHERE rank <= {limit}""")
    return f"""WITH u AS {UNIFIED_FACT_SQL},
w AS (SELECT * FROM u WHERE fecha >= date_trunc('month', (SELECT max(fecha) FROM u))
      AND fecha <= (SELECT max(fecha) FROM u))
""" + "\nUNION ALL\n".join(parts)


MTD_RANKINGS_SQL = _mtd_sql()


# ---------------------------------------------------------------------------
# dashboard_levels / scope_filter

def dashboard_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ERP sales at three scopes: all lines, native lines, the unified fact."""
    t = Tables(spark, data_dir)
    s = t.erp_sales
    native = (s.legacy_ref.isNull() & ~s.status.isin(NOT_SALES))
    lines = s.select(period_calendar(F.col("sale_date")).alias("periodo"),
                     native.alias("native"), F.explode("lines").alias("l"))
    lv = lines.select(F.explode(F.when(F.col("native"), F.array(F.lit(1), F.lit(2)))
                                .otherwise(F.array(F.lit(2)))).alias("level"),
                      "periodo", F.col("l.total").alias("amount"))
    u = unified_fact(t).select(F.lit(3).alias("level"), "periodo", F.col("venta").alias("amount"))
    return lv.unionByName(u).groupBy("level", "periodo").agg(
        n_rows().alias("lines"), F.sum("amount").cast("decimal(38,2)").alias("ventas")) \
        .withColumn("level", F.col("level").cast("int"))


DASHBOARD_LEVELS_SQL = f"""
WITH l AS (SELECT strftime(sale_date, '%Y-%m') AS periodo,
                  legacy_ref IS NULL AND status NOT IN ('DRAFT', 'CANCELLED') AS native,
                  unnest(lines).total AS amount FROM erp_sales),
x AS (SELECT 2 AS level, periodo, amount FROM l
      UNION ALL SELECT 1, periodo, amount FROM l WHERE native
      UNION ALL SELECT 3, periodo, venta FROM {UNIFIED_FACT_SQL} u)
SELECT CAST(level AS INTEGER) AS level, periodo, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(38,2)) AS ventas FROM x GROUP BY 1, 2
"""

DEFAULT_SCOPE_BRANCHES = ("CASA MATRIZ",)


class ScopeError(ValueError):
    """A scope value names nothing in the data, so the scope would silently filter all."""


def scope_filter(spark: SparkSession, data_dir: str, branches=DEFAULT_SCOPE_BRANCHES,
                 sellers=()) -> DataFrame:
    """Unified sales restricted to branches (and sellers) by name; fails on unknown names.

    The check is one aggregate pass returning one boolean per scope value; only that
    single row reaches the driver.
    """
    u = unified_fact(Tables(spark, data_dir))
    branches, sellers = list(branches), list(sellers)
    checks = [F.max(F.coalesce(F.col("sucursal") == b, F.lit(False))).alias(f"b{i}")
              for i, b in enumerate(branches)]
    checks += [F.max(F.coalesce(F.col("vendedor") == s, F.lit(False))).alias(f"s{i}")
               for i, s in enumerate(sellers)]
    if checks:
        found = u.agg(*checks).first()
        missing = [b for i, b in enumerate(branches) if not found[f"b{i}"]]
        missing += [s for i, s in enumerate(sellers) if not found[f"s{i}"]]
        if missing:
            raise ScopeError(f"scope values match no sales row: {missing}")
    kept = u.filter(F.col("sucursal").isin(branches))
    if sellers:
        kept = kept.filter(F.col("vendedor").isin(sellers))
    return kept.select("system", "documento_id", "fecha", "sucursal", "vendedor", "sku", "venta")


SCOPE_FILTER_SQL = f"""
SELECT system, documento_id, fecha, sucursal, vendedor, sku, venta FROM {UNIFIED_FACT_SQL} u
WHERE sucursal IN ('CASA MATRIZ')
"""


# ---------------------------------------------------------------------------
# customer_accounts

def tax_id(rut: Column) -> Column:
    """Letters and digits of a tax number, in capitals; null when there are none."""
    return F.nullif(F.upper(F.regexp_replace(rut, "[^0-9A-Za-z]", "")), F.lit(""))


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account per tax number over both systems, with its sales in each.

    Each system is summed per customer first, so a customer with very many sales, such as
    the walk-in one, is one row when the systems meet.
    """
    t = Tables(spark, data_dir)
    people = t.customers.select(tax_id(F.col("rut")).alias("tax_id"), "cliente_id", "erp_party_id")
    counted = people.groupBy("tax_id").agg(n_rows().alias("customers"))
    old = t.sales_mirror.groupBy(tax_id(F.col("rut")).alias("tax_id")) \
        .agg(F.sum("totaliza_vta").alias("legacy_sales"), F.max("facturado").alias("last_sale"))
    owners = people.filter(F.col("erp_party_id").isNotNull()).groupBy(F.col("erp_party_id").alias("customer_id")) \
        .agg(F.min_by("tax_id", "cliente_id").alias("tax_id"))
    new = t.erp_sales.filter(F.col("legacy_ref").isNull() & ~F.col("status").isin("DRAFT", "CANCELLED")) \
        .groupBy("customer_id").agg(F.sum(F.col("total") - F.col("tax")).alias("erp_sales"), F.to_date(F.max("sale_date")).alias("last_sale")) \
        .join(owners, "customer_id").drop("customer_id")
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)
    return counted.unionByName(old, allowMissingColumns=True).unionByName(new, allowMissingColumns=True) \
        .filter(F.col("tax_id").isNotNull()).groupBy("tax_id") \
        .agg(total("customers", "bigint"), total("legacy_sales", "decimal(38,2)"), total("erp_sales", "decimal(38,2)"),
             F.max("last_sale").alias("last_sale"))


CUSTOMER_ACCOUNTS_SQL = """
WITH c AS (SELECT nullif(upper(regexp_replace(rut, '[^0-9A-Za-z]', '', 'g')), '') AS tax_id, cliente_id, erp_party_id FROM customers),
o AS (SELECT erp_party_id, tax_id FROM (SELECT *, row_number() OVER (PARTITION BY erp_party_id ORDER BY cliente_id) AS rn FROM c)
      WHERE rn = 1 AND erp_party_id IS NOT NULL),
u AS (SELECT tax_id, 1 AS customers, 0 AS legacy, 0 AS erp, NULL::DATE AS day FROM c
      UNION ALL SELECT nullif(upper(regexp_replace(rut, '[^0-9A-Za-z]', '', 'g')), ''), 0, totaliza_vta, 0, facturado FROM sales_mirror
      UNION ALL SELECT o.tax_id, 0, 0, total - tax, CAST(sale_date AS DATE) FROM erp_sales JOIN o ON o.erp_party_id = customer_id
                WHERE legacy_ref IS NULL AND status NOT IN ('DRAFT', 'CANCELLED'))
SELECT tax_id, CAST(sum(customers) AS BIGINT) AS customers, CAST(sum(legacy) AS DECIMAL(38,2)) AS legacy_sales,
       CAST(sum(erp) AS DECIMAL(38,2)) AS erp_sales, max(day) AS last_sale
FROM u WHERE tax_id IS NOT NULL GROUP BY tax_id
"""
