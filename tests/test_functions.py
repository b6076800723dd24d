"""Column functions."""

from pyspark.sql import functions as F

from cuadra.functions import ops
from cuadra.functions.names import  name_valid, object_key


def test_select_tables_like_semantics(spark):
    names = ["old_items", "sales_old", "sales_old_prueba", "periodos", "old_x_test", "otra"]
    df = spark.createDataFrame([(n,) for n in names], "table_name string")
    got = [r.table_name for r in ops.select_tables(df, ["old_%", "sales_old%", "periodos"],
                                                   ["%_test"]).collect()]
    assert got == ["old_items", "periodos", "sales_old", "sales_old_prueba"]


def test_names_and_keys_with_missing_parts(spark):
    df = spark.createDataFrame([("33_123.pdf\n", None)], "name string, hash string")
    key = object_key(F.lit("repo"), F.lit("2026-12-01").cast("timestamp"), F.lit(7), F.col("hash"), F.lit("a.pdf"))
    assert tuple(df.select(name_valid(F.col("name")), key).first()) == (False, "repo/2026/12/7/nohash-a.pdf")
