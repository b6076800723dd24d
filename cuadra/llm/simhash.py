"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; texts are linked when theirs differ in few bits. Fingerprints with
no other one near are sorted out by tables whose keys are the fingerprint under structured masks: every bit position
carries a non-zero vector of radius + 1 bits, and the mask of table v takes the positions
whose vector has an odd product with v. Any ``radius`` positions leave some v with even
products for all of them, so two fingerprints within the radius agree on the key of that
table. No pair can be missed.

The links between the rest are drawn over values one bit away, not over the tables, so large
groups never become pairs: fingerprints within two bits of each other have a value in common at
one bit's distance or less, and at most 65 fingerprints share such a value.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from cuadra.llm.components import connected_components
from cuadra.llm.texts import add_text_columns
from cuadra.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Words hashed at once, which bounds the memory that a very long text needs.
WORDS_AT_ONCE = 1 << 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's ``size``-word shingles, repeats included.

    A-Z are lowered and words split at ASCII white space. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for at in range(0, total, WORDS_AT_ONCE):
        some = words[at:at + WORDS_AT_ONCE + size - 1]
        joined = map(b" ".join, zip(*(some[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def add_fingerprint(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS,
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (a signed 64-bit integer); null texts count as empty."""
    def prepare():
        return lambda texts: [np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64)]

    return add_text_columns(docs, text, [T.StructField("fingerprint", T.LongType())], prepare, keep)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of the 2^(radius + 1) - 1 tables, as signed integers."""
    vectors = (1 << (radius + 1)) - 1
    return [signed(sum(1 << i for i in range(BITS) if (v & (i % vectors + 1)).bit_count() % 2))
            for v in range(1, vectors + 1)]


def links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Every two such values are connected, directly or over one value close to both. Values
    alone in all tables drop out; the others meet at the values one bit away from them.
    """
    if radius != 2:
        raise ValueError("links are drawn over values one bit away, which is right for a radius of 2")
    masks = covering_masks(radius)
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                               for k, m in enumerate(masks)])).alias("place")
    alone = fingerprints.select("fingerprint", keys).groupBy("place") \
        .agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n")).filter("n = 1") \
        .groupBy("fingerprint").agg(F.count("*").alias("tables")).filter(F.col("tables") == len(masks))
    near = F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in [0] + [signed(1 << i) for i in range(BITS)]])
    meet = fingerprints.join(alone, "fingerprint", "left_anti") \
        .select("fingerprint", F.explode(near).alias("between")) \
        .groupBy("between").agg(F.sort_array(F.collect_list("fingerprint")).alias("group")) \
        .filter(F.size("group") > 1)
    return meet.select(F.col("group")[0].alias("a"), F.explode(F.expr("slice(group, 2, 64)")).alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every row: ``component_id`` is the smallest key
    that can be reached over links, the row's own included.

    Rows with a null key take part in no choice of the smallest key; a group of such rows
    alone has component null.
    """
    marked = add_fingerprint(docs.select(key, text), text, keep=[key]).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(links(distinct.select("fingerprint")))
    member = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(member.join(groups, "root").select("fingerprint", "component_id"), "fingerprint") \
        .select(key, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of every group of near-duplicates.

    Null keys count as the largest. Of rows with equal key and text any one stays.
    """
    row = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    rows = docs.withColumn("__row", row)
    first = near_duplicates(rows, "__row", text).filter("__row = component_id").select("__row").distinct()
    # Repeated rows are reduced before the shuffle; the join then finds them in place.
    return rows.dropDuplicates(["__row"]).join(first, "__row", "left_semi").select(*docs.columns)


def hex_digits(value: str) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", hex_digits("fingerprint"))
