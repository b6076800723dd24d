"""The boards' stored queries: a smoke run that executes each as a count, and bulk edits
that keep a change only if the query still gives the same result.

Stored queries are Spark SQL over the data set's tables (registered as temporary views
under their table names). Queries holding optional-filter placeholders of the board
tool ('[[ ... ]]', '{{ ... }}') are templates: they cannot run as written and are
reported as such.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.operators.fingerprint import fingerprint
from cuadra.sources.store import VersionedTable
from cuadra.sources.tables import SALES_TABLES, read_table

_EXCLUDED = "('BODEGA CENTRAL', 'BODEGA TRÁNSITO', 'USO INTERNO')"
_WINDOW_12 = ("facturado > add_months((SELECT max(facturado) FROM sales_mirror), -12) "
              "AND facturado <= (SELECT max(facturado) FROM sales_mirror)")

# (id, name, SQL) of each stored board query.
BOARD_QUERIES = [
    (1, "Net sales, 12 months",
     f"SELECT round(sum(totaliza_vta), 0) AS v FROM sales_mirror WHERE sucursal NOT IN {_EXCLUDED} AND {_WINDOW_12}"),
    (2, "Units, 12 months",
     f"SELECT round(sum(qty), 0) AS v FROM sales_mirror WHERE sucursal NOT IN {_EXCLUDED} AND {_WINDOW_12}"),
    (3, "Distinct customers, 12 months",
     f"SELECT count(DISTINCT rut) AS v FROM sales_mirror WHERE sucursal NOT IN {_EXCLUDED} AND {_WINDOW_12}"),
    (4, "Gross margin, 12 months",
     f"SELECT round(sum(margen), 0) AS v FROM sales_mirror WHERE sucursal NOT IN {_EXCLUDED} AND {_WINDOW_12}"),
    (5, "Sales by branch, top 12",
     f"SELECT sucursal, round(sum(totaliza_vta), 0) AS v FROM sales_mirror WHERE sucursal NOT IN {_EXCLUDED} "
     f"AND {_WINDOW_12} GROUP BY sucursal ORDER BY v DESC LIMIT 12"),
    (6, "Monthly trend, 24 months",
     "SELECT trunc(facturado, 'MM') AS mes, round(sum(totaliza_vta), 0) AS v FROM sales_mirror "
     "WHERE facturado > add_months((SELECT max(facturado) FROM sales_mirror), -24) GROUP BY 1"),
    (7, "Month sales by period key",
     "SELECT p.periodo, sum(m.totaliza_vta) AS v FROM sales_mirror m JOIN periods p "
     "ON date_format(to_date(CAST(p.periodo AS STRING), 'yyyyMM'), 'yyyy-MM') = m.periodo GROUP BY p.periodo"),
    (8, "Month sales with optional scope",
     "SELECT date_format(facturado, 'yyyy-MM') AS mes, round(sum(totaliza_vta), 0) AS v FROM sales_mirror "
     "WHERE 1 = 1 [[AND sucursal = {{branch}}]] [[AND vendedor = {{seller}}]] GROUP BY 1"),
    (9, "ERP sales by status",
     "SELECT status, doc_type, count(*) AS n, sum(total) AS v FROM erp_sales GROUP BY 1, 2"),
    (10, "Open receivables",
     "SELECT receivable.status AS s, sum(receivable.open_amount) AS v FROM erp_sales "
     "WHERE receivable IS NOT NULL GROUP BY 1"),
    (11, "Archive files by folder",
     "SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS n FROM file_objects "
     "WHERE listing = 'source' GROUP BY 1"),
    (12, "Latest monitor values",
     "SELECT host, metric, max_by(value, ts) AS v FROM probe_samples GROUP BY 1, 2"),
]

TEMPLATE_MARK = re.compile(r"\[\[|\{\{")


def register_views(spark: SparkSession, data_dir: str) -> None:
    for name in SALES_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def smoke_run(spark: SparkSession, catalogue: list[tuple[int, str, str]]) -> DataFrame:
    """Run each stored query as ``SELECT count(*) FROM (query)``; list the outcome.

    One Spark job per stored query (the catalogue is configuration, a few hundred
    entries at most); each count runs distributed, only the count comes back.
    """
    out = []
    for qid, name, sql in catalogue:
        if TEMPLATE_MARK.search(sql):
            out.append((qid, name, "template", None, "optional-filter placeholders"))
            continue
        try:
            n = spark.sql(f"SELECT count(*) AS n FROM ({sql.rstrip().rstrip(';')}) q").first()["n"]
            out.append((qid, name, "ok", n, None))
        except Exception as exc:
            out.append((qid, name, "failed", None, str(exc)))
    return spark.createDataFrame(out, "query_id int, name string, status string, rows bigint, error string")


def query_smoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored board query run as a count over the data set; failures listed."""
    register_views(spark, data_dir)
    return smoke_run(spark, BOARD_QUERIES)


# Queries whose results are compared in one Spark job.
COMPARED_AT_ONCE = 12


def _by_value(column: Column, kind: T.DataType) -> Column:
    """Numbers as text that depends on their value alone; other types as they are."""
    if isinstance(kind, T.MapType):
        return F.sort_array(F.map_entries(column))
    if not isinstance(kind, T.NumericType):
        return column
    text = column.cast("string")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        text = F.coalesce(column.try_cast("decimal(38,15)").cast("string"), text)
    plain = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.concat(F.lit("#"), F.when(plain == "-0", "0").otherwise(plain))


def result_of(spark: SparkSession, sql: str) -> DataFrame:
    """Number of rows and content of a query's result, whatever its order, its column names
    and the types of its numbers. A text that isn't a query isn't run."""
    found = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n) q")
    fields = [f"c{i}" for i in range(len(found.columns))]
    kinds = [f.dataType for f in found.schema.fields]
    return fingerprint(found.toDF(*fields).select(*[_by_value(F.col(c), k).alias(c) for c, k in zip(fields, kinds)]))


def run_queries(spark: SparkSession, texts: dict) -> tuple[dict, dict]:
    """({key: (rows, fingerprint)}, {key: whole error text}) of the queries in ``texts``.

    Most faults show when a query is analysed, before it costs anything. The others run
    several to a job, and one by one if a job fails, so that the failing one is found.
    """
    ready, results, errors = {}, {}, {}

    def run(keys: list) -> None:
        tagged = [ready[k].select(F.lit(i).alias("i"), "rows", "fingerprint") for i, k in enumerate(keys)]
        together = tagged[0]
        for one in tagged[1:]:
            together = together.union(one)
        results.update((keys[r.i], (r.rows, r.fingerprint)) for r in together.collect())

    for key, text in texts.items():
        try:
            ready[key] = result_of(spark, text)
        except PySparkException as error:
            errors[key] = str(error)
    keys = list(ready)
    for at in range(0, len(keys), COMPARED_AT_ONCE):
        some = keys[at:at + COMPARED_AT_ONCE]
        try:
            run(some)
        except Exception:
            for key in some:
                try:
                    run([key])
                except Exception as error:
                    errors[key] = str(error)
    return results, errors


EDITED = "query_id long, name string, outcome string, ran_before boolean, ran_after boolean, sql_text string"


def edit_queries(spark: SparkSession, store: VersionedTable, proposed: dict[int, str], errors_path: str) -> DataFrame:
    """Change the stored queries (query_id, name, sql_text) in ``store`` to the ``proposed``
    texts where the result stays the same; returns the new table with each outcome.

    'kept': both texts give the same result, or the stored one did not run anyway;
    'restored': the stored text ran and the new one fails or differs; 'none': nothing
    proposed. Both texts run against the same data while readers still have the stored
    version, which stays as the backup; only the settled table is published. Failing
    queries go to ``errors_path`` with their whole error text.
    """
    stored = store.read().select("query_id", "name", "sql_text").collect()
    texts = {(q.query_id, "stored"): q.sql_text for q in stored}
    texts |= {(q.query_id, "proposed"): proposed[q.query_id] for q in stored if proposed.get(q.query_id) is not None}
    results, errors = run_queries(spark, texts)
    rows = []
    for q in stored:
        old, new = (q.query_id, "stored"), (q.query_id, "proposed")
        if new not in texts:
            rows.append((q.query_id, q.name, "none", old in results, None, q.sql_text))
        else:
            keep = old not in results or results.get(new) == results[old]
            rows.append((q.query_id, q.name, "kept" if keep else "restored", old in results, new in results, texts[new if keep else old]))
    spark.createDataFrame([(*key, text) for key, text in errors.items()], "query_id long, text string, error string") \
        .write.mode("errorifexists").parquet(errors_path)
    store.publish(store.write_version(spark.createDataFrame(rows, EDITED)))
    return store.read()
