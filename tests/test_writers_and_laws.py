"""Writers, transports, fingerprints, approximations and small column functions."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from cuadra.operators.fingerprint import fingerprint
from cuadra.plans import board, unified


def test_fingerprint_laws(spark, small):
    df = spark.read.parquet(f"{small}/customers.parquet")
    base = fingerprint(df).first()
    assert fingerprint(df.repartition(7).orderBy(F.rand(1))).first() == base
    assert fingerprint(df.unionByName(df.limit(1))).first()["fingerprint"] != base["fingerprint"]
    changed = df.withColumn("kind", F.when(F.col("cliente_id") == 1, "X").otherwise(F.col("kind")))
    assert fingerprint(changed).first()["fingerprint"] != base["fingerprint"]
    filled = df.withColumn("comuna", F.coalesce("comuna", F.lit("")))
    if df.filter(F.col("comuna").isNull()).limit(1).count():
        assert fingerprint(filled).first()["fingerprint"] != base["fingerprint"]
    # Swapping a null between two columns of one row must change the digest too.
    a = spark.createDataFrame([(None, "x")], "p string, q string")
    b = spark.createDataFrame([("x", None)], "p string, q string")
    assert fingerprint(a).first()["fingerprint"] != fingerprint(b).first()["fingerprint"]


def test_approx_distinct_within_ten_percent(spark, small):
    got = {r.periodo: r.customers for r in board.approx_distinct_customers(spark, small).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"SELECT periodo, count(DISTINCT rut) FROM read_parquet('{small}/sales_mirror.parquet') "
                             "GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.1 * n


def test_ticket_quantiles_rank_error(spark, small):
    con = duckdb.connect()
    totals = con.execute(f"""SELECT origen, total FROM (SELECT *, row_number() OVER (PARTITION BY origen, pid
        ORDER BY ingested_at DESC) rn FROM read_parquet('{small}/sales_mirror.parquet')) WHERE rn = 1""").fetchall()
    by = {}
    for o, t in totals:
        by.setdefault(o, []).append(float(t))
    for r in board.ticket_quantiles(spark, small).collect():
        vals = sorted(by[r.origen])
        n = len(vals)
        assert r.documents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            v = float(v)
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_scope_filter_fails_on_unknown_name(spark, small):
    with pytest.raises(unified.ScopeError):
        unified.scope_filter(spark, small, branches=["NO EXISTE"]).count()


def test_safe_names(spark):
    from cuadra.functions.names import safe_file_name
    from cuadra.session import ship_package
    ship_package(spark)
    # Made up for the test: names with accents, leading dots, symbols, and nothing usable.
    rows = [("Ñandú Café Ltda.",), ("..._hidden",), ("a/b\\c:d",), ("ééé",), (None,), ("x" * 300,), ("···",)]
    got = [r.s for r in spark.createDataFrame(rows, "n string").select(safe_file_name("n").alias("s")).collect()]
    assert got[0] == "N_andu_Cafe_Ltda."
    assert got[1] == "hidden"
    assert got[2] == "a_b_c_d"
    assert got[3] == "e_e_e_"
    assert got[4] == "archivo"
    assert len(got[5]) == 120
    assert got[6] == "archivo"
