"""Mixing text sources to target weights with a temperature.

The weight of a source is its share of all tokens to the power of an exponent between 0
(every source alike) and 1 (as they are), normalised. The exponent is found by bisection,
so that the weights reach a given entropy or no source's documents are repeated too often.
The weights are then realised: each source's blocks of documents are put in a new pseudo-
random order for every pass over it, until the source has filled its token budget, and the
result is laid out so that every stretch of it holds the sources in their weights.

Everything here is DataFrame operations. A source may hold most of all rows: its documents
are spread over blocks by a hash, and running totals are made within and over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.sources.tables import read_table

# How often a document of the most repeated source occurs for one of the least repeated.
MAX_REPEATS = 2.0
# Documents in a block, about.
BLOCK_ROWS = 2_000
# Tokens in a stretch of the result that holds all sources in their weights.
STRETCH_TOKENS = 1_000_000


def mixing_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS,
                    cuts: int = 32, rounds: int = 4) -> float:
    """Exponent for ``shares`` (column ``share``, positive, sum 1).

    With ``entropy`` (in nats) the largest exponent whose weights reach it, 0 if none does.
    Otherwise the smallest exponent at which the most repeated source is repeated at most
    ``max_repeats`` times as often as the least repeated. Entropy and repetition both fall
    as the exponent grows, so each round tests ``cuts`` exponents in one aggregation and
    goes on between the two neighbours where the answer changes.
    """
    low, high = 0.0, 1.0
    log, a = F.ln("share"), F.col("exponent")
    for _ in range(rounds):
        tested = [low + (high - low) * i / cuts for i in range(cuts + 1)]
        figures = shares.select("share", F.explode(F.array(*map(F.lit, tested))).alias("exponent")) \
            .groupBy("exponent").agg(F.sum(F.exp(a * log)).alias("z"), F.sum(F.exp(a * log) * log).alias("m"),
                                     ((1 - a) * (F.max(log) - F.min(log))).alias("spread")) \
            .select("exponent", (F.ln("z") - a * F.col("m") / F.col("z")).alias("entropy"), F.exp("spread").alias("repeats"))
        rows = sorted(figures.collect())
        if entropy is None:
            passing = [r.exponent for r in rows if r.repeats <= max_repeats * (1 + 1e-12)]
            high = min(passing, default=1.0)
            low = max([x for x in tested if x < high], default=high)
        else:
            passing = [r.exponent for r in rows if r.entropy >= entropy - 1e-12]
            low = max(passing, default=0.0)
            high = min([x for x in tested if x > low], default=low)
    return high if entropy is None else low


def token_count(text: str) -> Column:
    """Words of the text, 1 at least."""
    return F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(1)), F.lit(1)).cast("long")


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text",
                entropy: float | None = None, max_repeats: float = MAX_REPEATS,
                budget_tokens: int | None = None, seed: int = 7) -> DataFrame:
    """``docs`` repeated and arranged so that the sources come in their target weights.

    Added columns: ``tokens`` (words of the text, 1 at least), ``weight`` of the source,
    ``pass`` (0 for a document's first occurrence), ``stretch`` and ``place`` (0 to 1 within
    the whole); sorting by (stretch, place) gives the mixture. Columns of these names in
    ``docs`` are replaced. Without ``budget_tokens`` the result is as large as it must be
    for every document to occur at least once. Rows without a source form a source of
    their own; repeated rows count as often as they occur.
    """
    added = ["tokens", "weight", "pass", "stretch", "place"]
    parts = max(1, -(-docs.count() // BLOCK_ROWS))
    mark = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.drop(*added).withColumns({
        "tokens": token_count(text),
        "__source": F.coalesce(F.col(source).cast("string"), F.lit("")), "__mark": mark, "__part": F.pmod(mark, F.lit(parts))})
    blocks = rows.groupBy("__source", "__part").agg(F.sum("tokens").alias("block_tokens")).checkpoint()
    total = blocks.agg(F.sum("block_tokens")).first()[0]
    if total is None:
        return rows.withColumns({"weight": F.lit(0.0), "pass": F.lit(0), "stretch": F.lit(0).cast("long"), "place": F.lit(0.0)}) \
            .select(*[c for c in docs.columns if c not in added], *added)
    shares = blocks.groupBy("__source").agg((F.sum("block_tokens") / total).alias("share"))
    exponent = mixing_exponent(shares, entropy, max_repeats)
    raw = F.pow("share", F.lit(exponent))
    norm, rarest = shares.agg(F.sum(raw), F.max(F.col("share") / raw)).first()
    budget = budget_tokens or total * norm * rarest
    stretches = max(1, round(budget / STRETCH_TOKENS))
    targets = shares.select("__source", (raw / norm).alias("weight"), (raw / norm * budget).alias("__target"),
                            (raw / norm * budget / (F.col("share") * total)).alias("passes"))

    # A whole number of passes must not become one more through rounding.
    repeats = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("passes") - 1e-9).cast("int") - 1, F.lit(0)))).alias("pass")
    # Without a budget the first pass is whole, however little its last documents add to it.
    whole = F.lit(not budget_tokens) & (F.col("pass") == 0)
    shuffled = Window.partitionBy("__source").orderBy("pass", F.xxhash64(F.lit(seed), "__part", "pass"), "__part")
    ordered = blocks.join(targets, "__source").select("*", repeats) \
        .withColumn("__before", _total_before("block_tokens", shuffled)) \
        .filter(whole | (F.col("__before") < F.col("__target"))).select("__source", "__part", "pass", "__before", "__target", "weight")
    within = Window.partitionBy("__source", "__part", "pass").orderBy(F.xxhash64("__mark", "pass"), key)
    placed = rows.join(ordered, ["__source", "__part"]) \
        .withColumn("place", (F.col("__before") + _total_before("tokens", within)) / F.col("__target")) \
        .filter(whole | (F.col("place") < 1 - 1e-9))
    return placed.withColumn("stretch", F.floor(F.col("place") * stretches)) \
        .select(*[c for c in docs.columns if c not in added], *added)


def _total_before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and how often each document occurs in the mixture of all sources."""
    return mix_sources(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "source", "tokens", "weight", "pass", "stretch", "place")
