"""Archive file names: parsing, content types, safe upload names, storage keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A valid archive name: document type (1-4 digits), '_', folio (1-12 digits), and one
# of the extensions the archive stores, case as written.
DOC_NAME_PATTERN = r"^([0-9]{1,4})_([0-9]{1,12})\.(pdf|PNG|png|xml)\z"

# Content type by lower-cased extension; anything else is application/octet-stream.
CONTENT_TYPES = {
    "pdf": "application/pdf",
    "png": "image/png",
    "xml": "application/xml",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"


def name_valid(name: Column) -> Column:
    return F.coalesce(name.rlike(DOC_NAME_PATTERN), F.lit(False))


def name_doc_type(name: Column) -> Column:
    return F.when(name_valid(name),
                  F.regexp_extract(name, DOC_NAME_PATTERN, 1).cast("int"))


def name_folio(name: Column) -> Column:
    return F.when(name_valid(name),
                  F.regexp_extract(name, DOC_NAME_PATTERN, 2).cast("bigint"))


def name_ext(name: Column) -> Column:
    return F.when(name_valid(name), F.regexp_extract(name, DOC_NAME_PATTERN, 3))


def loose_doc_type(name: Column) -> Column:
    """Digits before the first '_' for valid names, else 'other'."""
    return F.when(name_valid(name), F.regexp_extract(name, DOC_NAME_PATTERN, 1)) \
        .otherwise(F.lit("other"))


def content_type(name: Column) -> Column:
    """Content type from the lower-cased last extension of any name."""
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    expr = F.lit(DEFAULT_CONTENT_TYPE)
    for key, mime in CONTENT_TYPES.items():
        expr = F.when(ext == key, mime).otherwise(expr)
    return expr


SAFE_NAME_MAX = 120
SAFE_NAME_DEFAULT = "archivo"


@pandas_udf(StringType())
def decomposed(texts: pd.Series) -> pd.Series:
    """Unicode NFD form, for which Spark has no function."""
    return texts.astype("string").str.normalize("NFD")


def safe_file_name(name: Column) -> Column:
    """Name for an upload: letters, digits, '.', '-' and single '_' for anything else, not
    starting with a mark, at most 120 characters; 'archivo' when nothing is left."""
    marked = F.regexp_replace(decomposed(name), "[^a-zA-Z0-9.-]+", "_")
    short = F.substring(F.regexp_replace(marked, "^[._-]+", ""), 1, SAFE_NAME_MAX)
    return F.coalesce(F.nullif(short, F.lit("")), F.lit(SAFE_NAME_DEFAULT))


def object_key(scope: Column, ts: Column, doc_id: Column, content_hash: Column,
               safe_name: Column) -> Column:
    """Storage key scope/yyyy/MM/id/hash8-name; 'nohash' where there is no content hash."""
    return F.concat_ws(
        "/", scope, F.date_format(ts, "yyyy"), F.date_format(ts, "MM"),
        doc_id.cast("string"),
        F.concat(F.coalesce(F.substring(content_hash, 1, 8), F.lit("nohash")), F.lit("-"), safe_name))
