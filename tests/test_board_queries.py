"""Bulk edits of stored queries: what is kept, what is put back, and what readers see."""

from cuadra.plans import board_queries
from cuadra.sources.store import VersionedTable


def test_only_edits_with_the_same_result_are_kept(spark, tmp_path, monkeypatch):
    spark.sql("SELECT * FROM VALUES ('a', 1.50), ('a', 1.50), ('b', 2.00), (NULL, 3.00) AS t(k, v)").createOrReplaceTempView("sold")
    good = "SELECT k, sum(v) FROM sold GROUP BY k"
    # (stored text, proposed text, outcome, whether each ran)
    cases = [(good, "SELECT k AS other, CAST(sum(v) AS DOUBLE) FROM sold GROUP BY k ORDER BY 2 DESC;", "kept", True, True),
             (good, "SELECT k, sum(v) FROM sold WHERE k IS NOT NULL GROUP BY k", "restored", True, True),
             (good, "SELECT k, sum(w) FROM sold GROUP BY k", "restored", True, False),
             (good, None, "none", True, None),
             ("SELECT w FROM sold", good, "kept", False, True),
             ("SELECT w FROM sold", "SELECT", "kept", False, False),
             ("SELECT k FROM sold", "SELECT DISTINCT k FROM sold", "restored", True, True),
             ("SELECT '1'", "SELECT 1", "restored", True, True),
             ("SELECT 1", "SELECT CAST(k AS INT) FROM sold", "restored", True, False),     # fails only when it runs
             (good, "DROP VIEW sold", "restored", True, False)]
    store = VersionedTable(spark, f"{tmp_path}/queries")
    stored = spark.createDataFrame([(i, f"q{i}", c[0]) for i, c in enumerate(cases)], "query_id long, name string, sql_text string")
    store.publish(backup := store.write_version(stored))
    seen = []
    run = board_queries.run_queries
    monkeypatch.setattr(board_queries, "run_queries", lambda *a: (run(*a), seen.append(store.current_version()))[0])
    found = board_queries.edit_queries(spark, store, {i: c[1] for i, c in enumerate(cases)}, f"{tmp_path}/errors").orderBy("query_id").collect()
    assert [(r.outcome, r.ran_before, r.ran_after) for r in found] == [c[2:] for c in cases]
    assert [r.sql_text for r in found] == [c[1] if c[2] == "kept" else c[0] for c in cases]
    assert seen == [backup] and spark.read.parquet(store.path_of(backup)).count() == len(cases)
    errors = {(r.query_id, r.text): r.error for r in spark.read.parquet(f"{tmp_path}/errors").collect()}
    assert set(errors) == {(2, "proposed"), (4, "stored"), (5, "stored"), (5, "proposed"), (8, "proposed"), (9, "proposed")}
    assert "\n" in errors[4, "stored"]


def test_smoke_run_lists_failing_queries_with_their_whole_error(spark, small):
    board_queries.register_views(spark, small)
    catalogue = [(1, "fine", "SELECT * FROM periods"), (2, "broken", "SELECT nothing FROM periods"), (3, "template", "SELECT 1 [[AND {{x}}]]")]
    found = {r.query_id: r for r in board_queries.smoke_run(spark, catalogue).collect()}
    assert [found[i].status for i in (1, 2, 3)] == ["ok", "failed", "template"]
    assert found[1].rows == spark.table("periods").count() and "\n" in found[2].error
    assert {r.status for r in board_queries.query_smoke(spark, small).collect()} == {"ok", "template"}
