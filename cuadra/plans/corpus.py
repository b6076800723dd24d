"""The document archive: listings at origin ('source'), at the copy ('mirror') and the
names the database refers to ('catalog').

Listings are matched by name with joins on name (both sides shuffle on it); per-name
choices use map-side combined aggregates, and no job collects a listing anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.names import (content_type, loose_doc_type, name_doc_type, name_ext,
                                    name_folio, name_valid, object_key as key_expr,
                                    safe_file_name)
from cuadra.operators.latest import pick_per_key
from cuadra.session import work_dir
from cuadra.sources.tables import Tables




def listing(t: Tables, which: str) -> DataFrame:
    return t.file_objects.filter(F.col("listing") == which)


def folder_of(path) -> F.Column:
    """Path up to its last '/' (empty when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


# ---------------------------------------------------------------------------
# corpus_check_hash / corpus_check_size

def _one_way_check(t: Tables, attr: str, with_bytes: bool) -> DataFrame:
    src = listing(t, "source")
    mir = listing(t, "mirror")
    if attr == "md5":
        src = src.withColumn("cmp", F.lower("md5"))
        mir = mir.withColumn("cmp", F.lower("md5"))
    else:
        src = src.withColumn("cmp", F.col(attr))
        mir = mir.withColumn("cmp", F.col(attr))
    names = mir.select("name").distinct().withColumn("present", F.lit(True))
    equal = mir.filter(F.col("cmp").isNotNull()).select("name", "cmp").distinct() \
        .withColumn("same", F.lit(True))
    j = (src.select("name", "path", "size_bytes", "cmp")
         .join(names, "name", "left").join(equal, ["name", "cmp"], "left"))
    status = F.when(F.col("present").isNull(), "missing").when(F.col("same").isNull(), "differs") \
        .otherwise("ok")
    g = j.withColumn("status", status).groupBy(folder_of(F.col("path")).alias("folder"))
    aggs = [n_rows().alias("files")]
    if with_bytes:
        aggs.append(F.sum("size_bytes").cast("bigint").alias("bytes"))
    aggs += [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("missing", "differs", "ok")]
    out = g.agg(*aggs)
    return out.withColumn("verdict", F.when((F.col("missing") == 0) & (F.col("differs") == 0), "OK")
                          .otherwise("FAIL"))


def corpus_check_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive file reached the copy with identical content: totals per folder."""
    return _one_way_check(Tables(spark, data_dir), "md5", True)


def corpus_check_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheaper check on sizes only (a content-only change passes)."""
    return _one_way_check(Tables(spark, data_dir), "size_bytes", False)


def _check_sql(cmp_src: str, cmp_mir: str, with_bytes: bool) -> str:
    b = "sum(size_bytes) AS bytes," if with_bytes else ""
    return f"""
WITH s AS (SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM file_objects WHERE listing = 'source'),
m AS (SELECT * FROM file_objects WHERE listing = 'mirror'),
c AS (SELECT s.*, CASE WHEN NOT EXISTS (SELECT 1 FROM m WHERE m.name = s.name) THEN 'missing'
                       WHEN NOT EXISTS (SELECT 1 FROM m WHERE m.name = s.name AND {cmp_mir} = {cmp_src})
                         THEN 'differs' ELSE 'ok' END AS status FROM s)
SELECT folder, count(*) AS files, {b}
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'differs') AS differs,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       CASE WHEN count(*) FILTER (WHERE status <> 'ok') = 0 THEN 'OK' ELSE 'FAIL' END AS verdict
FROM c GROUP BY folder
"""


CORPUS_CHECK_HASH_SQL = _check_sql("lower(s.md5)", "lower(m.md5)", True)
CORPUS_CHECK_SIZE_SQL = _check_sql("s.size_bytes", "m.size_bytes", False)


# ---------------------------------------------------------------------------
# count_guard

def count_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy never holds fewer objects than the source, per document type."""
    t = Tables(spark, data_dir)
    f = t.file_objects.filter(F.col("listing").isin("source", "mirror"))
    g = f.groupBy(loose_doc_type(F.col("name")).alias("doc_type")).agg(
        F.count(F.when(F.col("listing") == "source", 1)).alias("source_files"),
        F.count(F.when(F.col("listing") == "mirror", 1)).alias("mirror_files"))
    return g.withColumn("verdict", F.when(F.col("mirror_files") >= F.col("source_files"), "OK")
                        .otherwise("FEWER"))


_VALID_SQL = "regexp_full_match(name, '([0-9]{1,4})_([0-9]{1,12})\\.(pdf|PNG|png|xml)')"

COUNT_GUARD_SQL = f"""
SELECT CASE WHEN {_VALID_SQL} THEN split_part(name, '_', 1) ELSE 'other' END AS doc_type,
       count(*) FILTER (WHERE listing = 'source') AS source_files,
       count(*) FILTER (WHERE listing = 'mirror') AS mirror_files,
       CASE WHEN count(*) FILTER (WHERE listing = 'mirror') >= count(*) FILTER (WHERE listing = 'source')
            THEN 'OK' ELSE 'FEWER' END AS verdict
FROM file_objects WHERE listing IN ('source', 'mirror') GROUP BY 1
"""


# ---------------------------------------------------------------------------
# tree_drift / copy_vs_sync_plan

def _newest_per_name(t: Tables, which: str, prefix: str) -> DataFrame:
    rows = listing(t, which).select("name", "modified_at", "md5", "size_bytes")
    picked = pick_per_key(rows, ["name"], ["modified_at"])
    return picked.select("name", F.col("md5").alias(f"{prefix}_md5"),
                         F.col("size_bytes").alias(f"{prefix}_size"),
                         F.lit(True).alias(f"{prefix}_in"))


def _both_sides(t: Tables) -> DataFrame:
    j = _newest_per_name(t, "source", "source").join(_newest_per_name(t, "mirror", "mirror"),
                                                     "name", "full")
    differ = ~(F.lower("source_md5").eqNullSafe(F.lower("mirror_md5"))
               & F.col("source_size").eqNullSafe(F.col("mirror_size")))
    return j.withColumn("differ", differ)


def tree_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive against copy by content: missing, new, modified or same, per name."""
    j = _both_sides(Tables(spark, data_dir))
    status = (F.when(F.col("mirror_in").isNull(), "missing").when(F.col("source_in").isNull(), "new")
              .when(F.col("differ"), "modified").otherwise("same"))
    return j.select("name", status.alias("status"), "source_md5", "mirror_md5")


def _newest_sql(which: str) -> str:
    return f"""(SELECT name, md5, size_bytes FROM (SELECT *, row_number() OVER (PARTITION BY name
   ORDER BY modified_at DESC NULLS LAST, md5 DESC, size_bytes DESC) AS rn
   FROM file_objects WHERE listing = '{which}') WHERE rn = 1)"""


TREE_DRIFT_SQL = f"""
SELECT coalesce(s.name, m.name) AS name,
       CASE WHEN m.name IS NULL THEN 'missing' WHEN s.name IS NULL THEN 'new'
            WHEN lower(s.md5) IS DISTINCT FROM lower(m.md5) OR s.size_bytes IS DISTINCT FROM m.size_bytes
              THEN 'modified' ELSE 'same' END AS status,
       s.md5 AS source_md5, m.md5 AS mirror_md5
FROM {_newest_sql('source')} s FULL JOIN {_newest_sql('mirror')} m ON s.name = m.name
"""


def copy_vs_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """File actions to align the copy: add-only copy mode versus full sync mode."""
    j = _both_sides(Tables(spark, data_dir))
    copy = (F.when(F.col("mirror_in").isNull(), "add").when(F.col("source_in").isNull(), "keep")
            .when(F.col("differ"), "update").otherwise("keep"))
    sync = F.when(F.col("source_in").isNull(), "delete").otherwise(copy)
    return j.select("name", copy.alias("copy_action"), sync.alias("sync_action"))


COPY_VS_SYNC_PLAN_SQL = f"""
WITH j AS (SELECT coalesce(s.name, m.name) AS name, s.name IS NOT NULL AS in_s, m.name IS NOT NULL AS in_m,
                  lower(s.md5) IS DISTINCT FROM lower(m.md5) OR s.size_bytes IS DISTINCT FROM m.size_bytes AS differ
           FROM {_newest_sql('source')} s FULL JOIN {_newest_sql('mirror')} m ON s.name = m.name)
SELECT name, CASE WHEN NOT in_m THEN 'add' WHEN NOT in_s THEN 'keep' WHEN differ THEN 'update' ELSE 'keep' END
         AS copy_action,
       CASE WHEN NOT in_m THEN 'add' WHEN NOT in_s THEN 'delete' WHEN differ THEN 'update' ELSE 'keep' END
         AS sync_action
FROM j
"""


# ---------------------------------------------------------------------------
# doc_name_parse / corpus_stats / duplicate_contents

def doc_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive names split into type, folio and extension, with validity and content type."""
    names = Tables(spark, data_dir).file_objects.select("name").distinct()
    n = F.col("name")
    return names.select("name", name_valid(n).alias("valid"), name_doc_type(n).alias("doc_type"),
                        name_folio(n).alias("folio"), name_ext(n).alias("ext"),
                        content_type(n).alias("content_type"))


DOC_NAME_PARSE_SQL = f"""
SELECT name, {_VALID_SQL} AS valid,
       CASE WHEN {_VALID_SQL} THEN CAST(regexp_extract(name, '^([0-9]+)_', 1) AS INTEGER) END AS doc_type,
       CASE WHEN {_VALID_SQL} THEN CAST(regexp_extract(name, '_([0-9]+)\\.', 1) AS BIGINT) END AS folio,
       CASE WHEN {_VALID_SQL} THEN regexp_extract(name, '\\.([^.]*)$', 1) END AS ext,
       CASE lower(regexp_extract(name, '\\.([^.]*)$', 1)) WHEN 'pdf' THEN 'application/pdf'
            WHEN 'png' THEN 'image/png' WHEN 'xml' THEN 'application/xml'
            ELSE 'application/octet-stream' END AS content_type
FROM (SELECT DISTINCT name FROM file_objects)
"""


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and mean size by document type and extension of the source listing."""
    src = listing(Tables(spark, data_dir), "source")
    n = F.col("name")
    g = src.groupBy(name_doc_type(n).alias("doc_type"), name_ext(n).alias("ext")).agg(
        n_rows().alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("zero_byte"))
    return g.select("doc_type", "ext", "files", "bytes",
                    (F.col("bytes") / F.col("files")).alias("mean_bytes"), "zero_byte")


CORPUS_STATS_SQL = f"""
SELECT CASE WHEN {_VALID_SQL} THEN CAST(regexp_extract(name, '^([0-9]+)_', 1) AS INTEGER) END AS doc_type,
       CASE WHEN {_VALID_SQL} THEN regexp_extract(name, '\\.([^.]*)$', 1) END AS ext,
       count(*) AS files, sum(size_bytes) AS bytes, sum(size_bytes) / count(*) AS mean_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS zero_byte
FROM file_objects WHERE listing = 'source' GROUP BY 1, 2
"""


def duplicate_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents stored more than once, with the names sharing them."""
    src = listing(Tables(spark, data_dir), "source").filter(F.col("md5").isNotNull())
    g = src.groupBy(F.lower("md5").alias("md5")).agg(
        n_rows().alias("files"), F.max("size_bytes").alias("bytes"),
        F.array_sort(F.collect_set("name")).alias("names")).filter(F.col("files") > 1)
    return g.select("md5", "files", "bytes", ((F.col("files") - 1) * F.col("bytes")).alias("wasted"),
                    "names")


DUPLICATE_CONTENTS_SQL = """
SELECT lower(md5) AS md5, count(*) AS files, max(size_bytes) AS bytes,
       (count(*) - 1) * max(size_bytes) AS wasted, list_sort(list_distinct(list(name))) AS names
FROM file_objects WHERE listing = 'source' AND md5 IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


# ---------------------------------------------------------------------------
# latest_files

def latest_files(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The newest ``n`` files of the source listing, to probe that recent uploads open.

    Newest by document date, then modification time, files without a date last, path
    breaking ties. ``orderBy().limit()`` plans as a top-k: each task keeps its best
    ``n`` and one task merges those, so nothing is sorted globally.
    """
    src = listing(Tables(spark, data_dir), "source")
    return src.orderBy(F.col("doc_date").desc_nulls_last(), F.col("modified_at").desc_nulls_last(),
                       F.col("path").asc_nulls_last()).limit(n) \
        .select("path", "name", "doc_date", "modified_at", "size_bytes")


LATEST_FILES_SQL = """
SELECT path, name, doc_date, modified_at, size_bytes FROM file_objects WHERE listing = 'source'
ORDER BY doc_date DESC NULLS LAST, modified_at DESC NULLS LAST, path ASC NULLS LAST LIMIT 2
"""

# ---------------------------------------------------------------------------
# corpus_by_year / document_reference_gaps / only_copy_documents

CORPUS_ANCHOR = "2027-01-01"


def _largest_source_size(t: Tables) -> DataFrame:
    return listing(t, "source").groupBy("name").agg(F.max("size_bytes").alias("size"))


def _catalog_dates(t: Tables) -> DataFrame:
    return listing(t, "catalog").groupBy("name").agg(F.min("doc_date").alias("doc_date"))


def corpus_by_year(spark: SparkSession, data_dir: str, anchor: str = CORPUS_ANCHOR) -> DataFrame:
    """Stored documents per true document year, and the share older than two years."""
    t = Tables(spark, data_dir)
    j = _catalog_dates(t).filter(F.col("doc_date").isNotNull()).join(_largest_source_size(t), "name")
    old = F.col("doc_date") < F.add_months(F.to_date(F.lit(anchor)), -24)
    g = j.groupBy(F.year("doc_date").alias("year")).agg(
        n_rows().alias("documents"), F.sum("size").cast("bigint").alias("bytes"),
        F.count(F.when(old, 1)).alias("old"))
    return g.withColumn("old_share", F.round(F.col("old").cast("decimal(20,0)") / F.col("documents"), 4)
                        .cast("decimal(10,4)"))


CORPUS_BY_YEAR_SQL = """
WITH c AS (SELECT name, min(doc_date) AS doc_date FROM file_objects WHERE listing = 'catalog' GROUP BY 1),
s AS (SELECT name, max(size_bytes) AS size FROM file_objects WHERE listing = 'source' GROUP BY 1)
SELECT CAST(year(doc_date) AS INTEGER) AS year, count(*) AS documents, sum(size) AS bytes,
       count(*) FILTER (WHERE doc_date < DATE '2025-01-01') AS old,
       CAST(round(count(*) FILTER (WHERE doc_date < DATE '2025-01-01') / count(*), 4) AS DECIMAL(10,4)) AS old_share
FROM c JOIN s USING (name) WHERE doc_date IS NOT NULL GROUP BY 1
"""


def document_reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referenced but not stored, and stored but unreferenced documents."""
    t = Tables(spark, data_dir)
    ref = _catalog_dates(t).withColumn("r", F.lit(True))
    stored = listing(t, "source").select("name").distinct().withColumn("s", F.lit(True))
    j = ref.join(stored, "name", "full").filter(F.col("r").isNull() | F.col("s").isNull())
    return j.select("name", F.when(F.col("s").isNull(), "referenced_missing")
                    .otherwise("stored_unreferenced").alias("gap"), "doc_date")


DOCUMENT_REFERENCE_GAPS_SQL = """
WITH r AS (SELECT name, min(doc_date) AS doc_date FROM file_objects WHERE listing = 'catalog' GROUP BY 1),
s AS (SELECT DISTINCT name FROM file_objects WHERE listing = 'source')
SELECT coalesce(r.name, s.name) AS name,
       CASE WHEN s.name IS NULL THEN 'referenced_missing' ELSE 'stored_unreferenced' END AS gap, r.doc_date
FROM r FULL JOIN s ON r.name = s.name WHERE r.name IS NULL OR s.name IS NULL
"""


def only_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source documents with no identical copy (same name and content) in the mirror."""
    t = Tables(spark, data_dir)
    src = listing(t, "source").select("name", F.lower("md5").alias("m"))
    mir = listing(t, "mirror").select("name", F.lower("md5").alias("m")).distinct()
    copied = src.join(mir, ["name", "m"], "left_semi").select("name").distinct() \
        .withColumn("copied", F.lit(True))
    per_name = _largest_source_size(t).join(copied, "name", "left")
    only = F.col("copied").isNull()
    g = per_name.agg(n_rows().alias("documents"), F.count(F.when(only, 1)).alias("only_copy"),
                     F.coalesce(F.sum(F.when(only, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"))
    return g.select("documents", "only_copy",
                    F.round(F.col("only_copy").cast("decimal(20,0)") / F.col("documents"), 4)
                    .cast("decimal(10,4)").alias("share"), "bytes")


ONLY_COPY_DOCUMENTS_SQL = """
WITH s AS (SELECT name, max(size_bytes) AS size FROM file_objects WHERE listing = 'source' GROUP BY 1),
o AS (SELECT s.*, NOT EXISTS (SELECT 1 FROM file_objects x JOIN file_objects m ON m.name = x.name
                              AND lower(m.md5) = lower(x.md5)
                              WHERE x.listing = 'source' AND m.listing = 'mirror' AND x.name = s.name) AS only_c
      FROM s)
SELECT count(*) AS documents, count(*) FILTER (WHERE only_c) AS only_copy,
       CAST(round(count(*) FILTER (WHERE only_c) / count(*), 4) AS DECIMAL(10,4)) AS share,
       coalesce(sum(size) FILTER (WHERE only_c), 0) AS bytes FROM o
"""


# ---------------------------------------------------------------------------
# insert_ignore / retention_plan / object_key

REGISTRY_BEFORE = "2026-01-01"


def insert_ignore(spark: SparkSession, data_dir: str, registered_before: str = REGISTRY_BEFORE) -> DataFrame:
    """Registry after adding incoming catalogue names, ignoring names already registered."""
    cat = listing(Tables(spark, data_dir), "catalog")
    registry = cat.filter(F.col("doc_date") < F.to_date(F.lit(registered_before))) \
        .groupBy("name").agg(F.min("doc_date").alias("doc_date"))
    incoming = cat.groupBy("name").agg(F.min("doc_date").alias("doc_date"))
    added = incoming.join(registry.select("name"), "name", "left_anti")
    return registry.unionByName(added)


INSERT_IGNORE_SQL = """
WITH r AS (SELECT name, min(doc_date) AS doc_date FROM file_objects
           WHERE listing = 'catalog' AND doc_date < DATE '2026-01-01' GROUP BY 1),
i AS (SELECT name, min(doc_date) AS doc_date FROM file_objects WHERE listing = 'catalog' GROUP BY 1)
SELECT * FROM r UNION ALL SELECT * FROM i WHERE name NOT IN (SELECT name FROM r)
"""


def retention_plan(spark: SparkSession, data_dir: str, keep_days: int = 14) -> DataFrame:
    """Snapshot generations to delete: older than the retention, never the newest."""
    f = Tables(spark, data_dir).file_objects.filter(F.col("listing").isin("source", "mirror")
                                                    & F.col("modified_at").isNotNull())
    gens = f.select(F.to_date("modified_at").alias("d")).distinct()
    anchor = gens.select(F.max("d")).scalar()
    age = F.datediff(anchor, F.col("d"))
    return gens.select(F.date_format("d", "yyyy-MM-dd").alias("generation"), age.cast("int").alias("age_days"),
                       F.when((age > keep_days) & (F.col("d") != anchor), "delete").otherwise("keep")
                       .alias("action"))


RETENTION_PLAN_SQL = """
WITH g AS (SELECT DISTINCT CAST(modified_at AS DATE) AS d FROM file_objects
           WHERE listing IN ('source', 'mirror') AND modified_at IS NOT NULL),
a AS (SELECT max(d) AS anchor FROM g)
SELECT strftime(d, '%Y-%m-%d') AS generation, CAST(anchor - d AS INTEGER) AS age_days,
       CASE WHEN anchor - d > 14 AND d <> anchor THEN 'delete' ELSE 'keep' END AS action FROM g, a
"""


def object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage key scope/yyyy/MM/id/hash8-name for each archived document.

    scope = first folder of the source path, yyyy/MM from the document date the
    catalogue gives (file time when it gives none), id = folio of a valid name (the
    sanitised name otherwise), hash8 = first 8 hex digits of the content hash.
    """
    from cuadra.session import ship_package
    ship_package(spark)
    t = Tables(spark, data_dir)
    src = listing(t, "source").select("path", "name", "md5", "modified_at") \
        .join(_catalog_dates(t), "name", "left")
    when = F.coalesce(F.col("doc_date").cast("timestamp"), F.col("modified_at"))
    safe = safe_file_name(F.col("name"))
    doc_id = F.coalesce(name_folio(F.col("name")).cast("string"), safe)
    scope = F.regexp_extract(F.col("path"), r"^([^/]*)/", 1)
    return src.select("path", "name", key_expr(scope, when, doc_id, F.lower("md5"), safe).alias("object_key"))


# ---------------------------------------------------------------------------
# corpus_manifest

# What opening a file counts for, in bytes, when files are dealt out to tasks: archives hold
# very many small files, of which Spark's own 4 MB would give a task no more than 32.
FILE_OPEN_BYTES = 1 << 16


def manifest(spark: SparkSession, root: str, with_content_hash: bool = True) -> DataFrame:
    """Scan an archive folder (recursively) into path, size and content hashes, sorted
    by path, each row carrying the file count.

    Every file is read once: the scan is written to the work folder, and counting and
    sorting read it from there. Without content hashes only metadata is read (the content
    column is pruned), which is the cheap size-only manifest.
    """
    scan = spark.newSession()       # settings of its own, so that other reads keep theirs
    scan.conf.set("spark.sql.files.openCostInBytes", str(FILE_OPEN_BYTES))
    files = (scan.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root))
    cols = [F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")]
    if with_content_hash:
        cols += [F.md5("content").alias("md5"), F.sha2("content", 256).alias("sha256")]
    scanned = f"{work_dir(spark, 'manifest')}/files"
    files.select(*cols).write.parquet(scanned)
    m = spark.read.parquet(scanned)
    return m.withColumn("files", m.select(n_rows()).scalar()).orderBy("path")
