"""Jobs that copy, rebuild and compare tables, and the log of changes that streams keep."""

import pyarrow.parquet as pq
import pytest

from cuadra.plans import catalog
from cuadra.sources.store import ChangeLog


def test_change_log_is_compacted_while_it_is_read(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), ["k"])

    def change(batch, *rows):
        log.append(spark.createDataFrame(rows, "k string, v int"), batch)

    def found(df):
        return {r.k: r.v for r in df.collect()}

    change(0, ("a", 1), ("b", 1))
    change(1, ("a", 2), (None, 5))
    reader = log.newest()
    log.compact()
    change(2, ("b", 3))
    assert found(reader) == {"a": 2, "b": 1, None: 5}
    assert found(log.newest()) == {"a": 2, "b": 3, None: 5}
    # Batches before the compaction are no longer read: a row added to one isn't seen.
    change(0, ("c", 9))
    assert found(log.newest()) == {"a": 2, "b": 3, None: 5}
    log.compact()
    change(2, ("b", 3))
    assert found(log.newest()) == {"a": 2, "b": 3, None: 5}


SOURCE_LINES = """WITH d AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY doc_kind, pid ORDER BY version DESC, updated_at DESC) = 1)
SELECT strftime(dt_out, '%Y-%m'), count(*) FROM d JOIN order_lines l ON l.doc_kind = d.doc_kind AND l.pid = d.pid GROUP BY 1"""


def test_declared_columns_and_column_order(spark, small):
    assert all(r.exists for r in catalog.typed_columns_check(spark, small).collect())
    found = catalog.typed_columns_check(spark, small, {"sales_mirror": ["qty", "sku", "qty picking", "QTY"]}).collect()
    assert [(r.declared, r.exists, r.numeric) for r in found] == [("qty", True, True), ("sku", True, False), ("qty picking", False, False), ("QTY", False, False)]
    source, copy = (pq.read_schema(f"{small}/{t}.parquet").names for t in ("order_lines", "sales_mirror"))
    rows = {r.column_name: (r.pos_src, r.pos_dst, r.status) for r in catalog.schema_drift(spark, small).collect()}
    assert set(rows) == set(source) | set(copy)
    for name, (a, b, status) in rows.items():
        assert a == (source.index(name) + 1 if name in source else None) and b == (copy.index(name) + 1 if name in copy else None)
        assert status == ("extra" if a is None else "missing" if b is None else "same" if a == b else "moved")


def test_manifest_reads_every_file_once(spark, tmp_path):
    from cuadra.plans.corpus import manifest
    for i in range(50):
        folder = tmp_path / f"year {i % 3}"
        folder.mkdir(exist_ok=True)
        (folder / f"{i}.txt").write_text("x" * (i + 1))
    found = manifest(spark, str(tmp_path))
    # Rows and count come from one scan, so what happens to the archive later doesn't mix in.
    (tmp_path / "year 0" / "0.txt").unlink()
    rows = found.collect()
    assert [r.path for r in rows] == sorted(r.path for r in rows)
    assert sorted(r.size_bytes for r in rows) == list(range(1, 51)) and {r.files for r in rows} == {50}
