"""Reading the warehouse tables.

Timestamps are stored without a zone but are UTC instants; they are read as Spark
``timestamp`` (session zone UTC) so event-time operators such as watermarks accept them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of the sales data set, in the order reports list them.
SALES_TABLES = [
    "periods", "branches", "staff", "sku_master", "customers", "order_docs",
    "order_lines", "sales_mirror", "erp_sales", "stock_moves", "file_objects",
    "probe_samples",
]


def _zoned(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.TimestampNTZType):
        return T.TimestampType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _zoned(f.dataType), f.nullable)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_zoned(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(_zoned(dtype.keyType), _zoned(dtype.valueType),
                         dtype.valueContainsNull)
    return dtype


def with_utc_timestamps(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Cast every zone-less timestamp (also inside structs and arrays) to ``timestamp``."""
    cols = []
    changed = False
    for field in (schema or df.schema).fields:
        target = _zoned(field.dataType)
        if target != field.dataType:
            changed = True
            cols.append(F.col(field.name).cast(target).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data set as a DataFrame (a lazy Parquet scan)."""
    return with_utc_timestamps(spark.read.parquet(table_path(data_dir, name)))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).sales_mirror`` is a Parquet scan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def dim(self, name: str) -> DataFrame:
        """A lookup table. It has no hint: each time it is joined, Spark broadcasts it only if its
        files are small at that moment (``spark.sql.autoBroadcastJoinThreshold``)."""
        return read_table(self.spark, self.data_dir, name)
