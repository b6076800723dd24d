"""Data-set health and catalogue checks: key uniqueness, table sizes and freshness,
declared column types, schema drift, staff roles, customer search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.functions.aggs import n_rows
from cuadra.functions.timeutil import hours_between
from cuadra.plans.legacy import current_docs
from cuadra.sources.tables import SALES_TABLES, Tables

# Lookup keys joins rely on: table -> columns that should hold each value once.
LOOKUP_KEYS = {
    "sku_master": ["sku", "erp_variant_id"],
    "customers": ["erp_party_id", "rut"],
    "branches": ["name"],
    "staff": ["display_name", "erp_user_id"],
}


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that occur more than once (joins on them would multiply rows)."""
    t = Tables(spark, data_dir)
    out = None
    for table, cols in LOOKUP_KEYS.items():
        df = t.get(table)
        for c in cols:
            g = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value")) \
                .agg(n_rows().alias("rows")).filter(F.col("rows") > 1) \
                .select(F.lit(f"{table}.{c}").alias("key_name"), "value", "rows")
            out = g if out is None else out.unionByName(g)
    return out


UNIQUE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS key_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in LOOKUP_KEYS.items() for c in cols)


def table_sizes(spark: SparkSession, data_dir: str, top: int = 8) -> DataFrame:
    """Row and column count of every table, with the eight largest ranked."""
    t = Tables(spark, data_dir)
    parts = [t.get(name).agg(n_rows().alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(t.get(name).columns)).alias("columns"))
        for name in SALES_TABLES]
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    # Twelve rows: ranking them in one partition is bounded by the table list.
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("table_name")))
    return sizes.withColumn("top_rank", F.when(rank <= top, rank).cast("int"))


def _table_sizes_sql(columns: dict[str, int]) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows, {columns[n]} AS columns FROM {n}"
        for n in SALES_TABLES)
    return f"""SELECT table_name, rows, CAST(columns AS INTEGER) AS columns,
  CAST(CASE WHEN row_number() OVER (ORDER BY rows DESC, table_name) <= 8
            THEN row_number() OVER (ORDER BY rows DESC, table_name) END AS INTEGER) AS top_rank
FROM ({parts})"""


# Column counts of the data set's tables (their published schema).
TABLE_COLUMN_COUNTS = {"periods": 3, "branches": 8, "staff": 6, "sku_master": 12, "customers": 7,
                       "order_docs": 14, "order_lines": 7, "sales_mirror": 27, "erp_sales": 16,
                       "stock_moves": 9, "file_objects": 7, "probe_samples": 7}
TABLE_SIZES_SQL = _table_sizes_sql(TABLE_COLUMN_COUNTS)

# Growing tables and the column that records when a row arrived.
ARRIVAL_COLUMNS = {"sales_mirror": "ingested_at", "order_docs": "updated_at", "erp_sales": "sale_date",
                   "stock_moves": "created_at", "customers": "created_at", "probe_samples": "received_at"}
FRESHNESS_ANCHOR = "2027-01-01 00:00:00"
STALE_HOURS = 26


def table_freshness(spark: SparkSession, data_dir: str, anchor: str = FRESHNESS_ANCHOR) -> DataFrame:
    """Newest arrival per growing table and its lag behind the anchor, in whole hours."""
    t = Tables(spark, data_dir)
    a = F.lit(anchor).cast("timestamp")
    out = None
    for name, col in ARRIVAL_COLUMNS.items():
        g = t.get(name).agg(F.max(col).alias("newest")).select(F.lit(name).alias("table_name"), "newest")
        out = g if out is None else out.unionByName(g)
    lag = ((F.unix_micros(a) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000)).cast("bigint")
    return out.select("table_name", "newest", lag.alias("lag_hours")) \
        .withColumn("stale", F.col("lag_hours") > STALE_HOURS)


TABLE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, max({c}) AS newest,
  CAST(trunc((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(max({c}))) / 3600000000) AS BIGINT) AS lag_hours,
  trunc((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(max({c}))) / 3600000000) > 26 AS stale
FROM {n}""" for n, c in ARRIVAL_COLUMNS.items())


# ---------------------------------------------------------------------------
# typed_columns_check / schema_drift

DECLARED_NUMERIC = {
    "order_lines": ["entrega", "picking", "pu"],
    "sales_mirror": ["qty", "picking", "pu", "totaliza_vta", "totaliza_pmp", "margen", "neto", "iva",
                     "total"],
}


def typed_columns_check(spark: SparkSession, data_dir: str,
                        declared: dict[str, list[str]] | None = None) -> DataFrame:
    """Every column declared numeric for a load exists (and is numeric).

    Only table schemas are read, so this runs on the driver with no job; the answer is
    a small DataFrame.
    """
    t = Tables(spark, data_dir)
    rows = []
    for table, names in (declared or DECLARED_NUMERIC).items():
        fields = {f.name: f.dataType for f in t.get(table).schema.fields}
        for name in names:
            exists = name in fields
            numeric = exists and isinstance(fields[name], T.NumericType)
            rows.append((table, name, exists, numeric))
    schema = "table_name string, declared string, exists boolean, numeric boolean"
    return spark.createDataFrame(rows, schema)


def schema_drift_of(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Ordered column names of two tables compared: same, moved, missing or extra."""
    spark = src.sparkSession
    a = {c: i + 1 for i, c in enumerate(src.columns)}
    b = {c: i + 1 for i, c in enumerate(dst.columns)}
    rows = []
    for name in list(src.columns) + [c for c in dst.columns if c not in a]:
        ps, pd_ = a.get(name), b.get(name)
        status = ("same" if ps == pd_ else "moved") if ps and pd_ else ("missing" if ps else "extra")
        rows.append((name, ps, pd_, status))
    return spark.createDataFrame(rows, "column_name string, pos_src int, pos_dst int, status string")


def schema_drift(spark: SparkSession, data_dir: str, source: str = "order_lines",
                 target: str = "sales_mirror") -> DataFrame:
    """Column-order comparison of a source table and its copy."""
    t = Tables(spark, data_dir)
    return schema_drift_of(t.get(source), t.get(target))


def copy_decision(drift: DataFrame, incremental: bool) -> str:
    """'reuse' when names and order agree; otherwise 'recreate' (full copy) or 'abort'."""
    changed = drift.filter(F.col("status") != "same").limit(1).count() > 0
    if not changed:
        return "reuse"
    return "abort" if incremental else "recreate"


# ---------------------------------------------------------------------------
# staff roles

NO_ROLE = "sin rol"


def staff_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per user with distinct roles sorted and joined; 'sin rol' when none."""
    s = Tables(spark, data_dir).staff
    present = F.filter(F.coalesce(F.col("roles"), F.array().cast("array<string>")),
                       lambda r: r.isNotNull())
    roles = F.array_sort(F.array_distinct(present))
    return s.select("user_id", "display_name",
                    F.when(F.size(roles) > 0, F.array_join(roles, ", ")).otherwise(F.lit(NO_ROLE))
                    .alias("roles_text"), F.size(roles).cast("int").alias("role_count"))


STAFF_ROLES_SQL = """
SELECT user_id, display_name,
       CASE WHEN len(list_distinct(coalesce(roles, []))) > 0
            THEN array_to_string(list_sort(list_distinct(roles)), ', ') ELSE 'sin rol' END AS roles_text,
       CAST(len(list_distinct(coalesce(roles, []))) AS INTEGER) AS role_count
FROM staff
"""

PRIVILEGED_ROLE = "Admin"
ALLOWED_ADMINS = (100, 101)


def role_exceptions(spark: SparkSession, data_dir: str, role: str = PRIVILEGED_ROLE,
                    allowed=ALLOWED_ADMINS) -> DataFrame:
    """Users holding the privileged role who are not on the allowed list."""
    s = Tables(spark, data_dir).staff
    return s.filter(F.coalesce(F.array_contains("roles", role), F.lit(False))
                    & ~F.col("user_id").isin(list(allowed))).select("user_id", "display_name", "active")


ROLE_EXCEPTIONS_SQL = """
SELECT user_id, display_name, active FROM staff
WHERE coalesce(list_contains(roles, 'Admin'), false) AND user_id NOT IN (100, 101)
"""

# Words in a role name that suggest write or edit rights (matched case-insensitively).
WRITE_WORDS = ["write", "edit", "add", "delete", "save", "dml", "sqllab"]


def write_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles whose names suggest write rights, with the users holding them."""
    s = Tables(spark, data_dir).staff
    pattern = "(?i)(" + "|".join(WRITE_WORDS) + ")"
    r = s.select("user_id", "display_name", F.explode(F.array_distinct("roles")).alias("role"))
    return r.filter(F.col("role").rlike(pattern))


WRITE_ROLES_SQL = f"""
SELECT DISTINCT user_id, display_name, role FROM (SELECT user_id, display_name, unnest(roles) AS role FROM staff)
WHERE regexp_matches(role, '(?i)({'|'.join(WRITE_WORDS)})')
"""


# ---------------------------------------------------------------------------
# prefix_search / sanitize_name

def prefix_search(spark: SparkSession, data_dir: str, prefix: str = "ferre", limit: int = 20) -> DataFrame:
    """Customer autocomplete: names starting with the typed letters (kind CUSTOMER)."""
    c = Tables(spark, data_dir).customers
    lowered = F.lower(F.regexp_replace("business_name", r"^\s+", ""))
    hits = c.filter((F.col("kind") == "CUSTOMER") & lowered.startswith(prefix.lower()))
    return hits.orderBy(lowered, "cliente_id").limit(limit).select("cliente_id", "business_name", "rut")


PREFIX_SEARCH_SQL = """
SELECT cliente_id, business_name, rut FROM customers
WHERE kind = 'CUSTOMER' AND starts_with(lower(ltrim(business_name)), 'ferre')
ORDER BY lower(ltrim(business_name)), cliente_id LIMIT 20
"""


def sanitize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe upload file name for each customer's business name."""
    from cuadra.functions.names import safe_file_name
    from cuadra.session import ship_package
    ship_package(spark)
    c = Tables(spark, data_dir).customers
    return c.select("cliente_id", safe_file_name(F.col("business_name")).alias("safe_name"))


# ---------------------------------------------------------------------------
# mirror_inventory / mirror_counts

# Tables the nightly refresh copies, and which of them are read newest-version-only.
MIRRORED_TABLES = ["periods", "branches", "staff", "sku_master", "customers", "order_docs",
                   "order_lines", "sales_mirror"]
VERSIONED_KEYS = {"order_docs": ["doc_kind", "pid"]}


def current_rows(t: Tables, name: str) -> DataFrame:
    """Rows a copy of ``name`` must hold: newest version per key for versioned tables."""
    df = t.get(name)
    if name in VERSIONED_KEYS:
        return current_docs(df)
    return df


def mirror_inventory(spark: SparkSession, data_dir: str, tables=tuple(MIRRORED_TABLES)) -> DataFrame:
    """Dry run of the refresh: rows, current rows, columns, whether latest-only applies."""
    t = Tables(spark, data_dir)
    out = None
    for name in tables:
        df = t.get(name)
        rows = df.agg(n_rows().alias("rows"))
        if name in VERSIONED_KEYS:
            cur = df.select(*VERSIONED_KEYS[name]).distinct().agg(n_rows().alias("distinct_current"))
        else:
            cur = rows.select(F.col("rows").alias("distinct_current"))
        r = spark.range(1).select(
            F.lit(name).alias("table_name"), rows.scalar().alias("rows"), cur.scalar().alias("distinct_current"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(name in VERSIONED_KEYS).alias("latest_only"))
        out = r if out is None else out.unionByName(r)
    return out


MIRROR_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, "
    + ("(SELECT count(*) FROM (SELECT DISTINCT doc_kind, pid FROM order_docs))" if n in VERSIONED_KEYS
       else "count(*)")
    + f" AS distinct_current, CAST({TABLE_COLUMN_COUNTS[n]} AS INTEGER) AS column_count, "
    + f"{'true' if n in VERSIONED_KEYS else 'false'} AS latest_only FROM {n}"
    for n in MIRRORED_TABLES)


def mirror_counts(spark: SparkSession, data_dir: str,
                  tables=("order_docs", "sales_mirror", "order_lines")) -> DataFrame:
    """Current rows at the source against rows in the copy, per table, plus a total row."""
    t = Tables(spark, data_dir)
    out = None
    for name in tables:
        df = t.get(name)
        if name in VERSIONED_KEYS:
            src = df.select(*VERSIONED_KEYS[name]).distinct()
        else:
            src = df
        tgt = current_rows(t, name)
        r = spark.range(1).select(F.lit(name).alias("table_name"),
                                  src.select(n_rows()).scalar().alias("source_rows"),
                                  tgt.select(n_rows()).scalar().alias("target_rows"))
        out = r if out is None else out.unionByName(r)
    out = out.withColumn("ok", F.col("source_rows") == F.col("target_rows"))
    total = out.agg(F.lit("ALL").alias("table_name"), F.sum("source_rows").cast("bigint").alias("source_rows"),
                    F.sum("target_rows").cast("bigint").alias("target_rows"), F.min("ok").alias("ok"))
    return out.unionByName(total)


MIRROR_COUNTS_SQL = """
WITH c AS (
  SELECT 'order_docs' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT doc_kind, pid FROM order_docs)) AS source_rows,
         (SELECT count(*) FROM (SELECT DISTINCT doc_kind, pid FROM order_docs)) AS target_rows
  UNION ALL SELECT 'sales_mirror', (SELECT count(*) FROM sales_mirror), (SELECT count(*) FROM sales_mirror)
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines))
SELECT table_name, source_rows, target_rows, source_rows = target_rows AS ok FROM c
UNION ALL SELECT 'ALL', sum(source_rows), sum(target_rows), bool_and(source_rows = target_rows) FROM c
"""


# ---------------------------------------------------------------------------
# variant_labels

def variant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board label of each product variant (colour / size, missing parts skipped)."""
    from cuadra.functions.ops import variant_label
    m = Tables(spark, data_dir).sku_master
    return m.select("sku", "erp_variant_id", "nombre",
                    variant_label(F.col("color"), F.col("talla")).alias("label"))


VARIANT_LABELS_SQL = "SELECT sku, erp_variant_id, nombre, concat_ws(' / ', color, talla) AS label FROM sku_master"


# ---------------------------------------------------------------------------
# catalogue_select

# Name rules of the nightly refresh ('%' any text, '\_' an underscore).
REFRESHED_NAMES = [r"order\_%", r"sales\_%", r"sku\_%", "branches", "customers", "periods", "staff"]
SKIPPED_NAMES = [r"%\_test", r"%\_tmp", r"%\_old"]


def catalogue_select(spark: SparkSession, data_dir: str, include: tuple = tuple(REFRESHED_NAMES),
                     exclude: tuple = tuple(SKIPPED_NAMES)) -> DataFrame:
    """Tables of the warehouse that the nightly refresh copies by its name rules, so that a
    new table is copied without being listed, with their files and stored bytes.

    Spark lists the files; their contents are not read.
    """
    from cuadra.functions.ops import select_tables
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir).select("path", "length")
    tables = files.groupBy(F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1).alias("table_name")) \
        .agg(n_rows().alias("files"), F.sum("length").alias("size_bytes"))
    return select_tables(tables, list(include), list(exclude))
