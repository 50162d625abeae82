"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies.  Documents stand in order
of size; the running sum of expected copies, moved by one offset, crosses a whole number
as often as the document is emitted.  As neighbours have like sizes, the words taken
from a source differ from its target by no more than about its longest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.tables import ROW, keyed, row_column, row_key, store, word_count

#: Most copies of a document's words, and the strata whose rows are ranked together.
MOST_COPIES, STRATA = 3, 1024
#: Weights of the sources in order of their names, repeated.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)``: shares of all words by weight.

    A target stops at three times the words of its source.  The excess is shared out by
    weight until none is above: sources fill up in the order of limit by weight.  Windows
    here run over one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    filled = W.orderBy("fills", F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    limit = MOST_COPIES * F.col("source_size")
    zero = F.lit(0)
    return (
        total.withColumn("weight", F.array(*map(F.lit, WEIGHTS))[place])
        .withColumn("fills", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), zero))
        .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("level", F.col("left") / F.col("weights"))
        # The first source that does not fill up sets the level for all after it.
        .withColumn("level", F.min(F.when(F.col("fills") >= F.col("level"), F.struct("fills", "source", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"))
    )


def _stratum(place: Column, bounds: Column) -> Column:
    """How many of the sorted bounds lie below ``place``, looked up in two steps."""
    step = 32
    coarse = F.size(F.filter(F.transform(F.sequence(F.lit(step), F.lit(STRATA - 1), F.lit(step)), lambda i: F.get(bounds, i - 1)), lambda b: b < place)) * step
    return coarse + F.size(F.filter(F.slice(bounds, coarse + 1, F.lit(step)), lambda b: b < place))


def copies_per_document(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` per document; equal inputs give equal results.

    A missing text has size 0.  Documents without a source form one source, the last.
    Repeated rows are documents of their own; their row keys come back if they have any.
    """
    keys = [ROW] if row_column(docs) else []
    sizes = store(docs.select(*[row_key(docs).alias(key) for key in keys], "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    # A fraction from the hash of the id orders documents of one size, so no size is a hot key.
    place = F.col("size") + (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) / F.lit(float(1 << 52)))
    placed = sizes.withColumn("place", place)
    cuts = [i / STRATA for i in range(1, STRATA)]
    bounds = placed.groupBy("source").agg(F.percentile_approx("place", cuts, 10 * STRATA).alias("bounds"))
    sources = store(
        source_targets(sizes).alias("t").join(bounds.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")))
        .select("t.*", "bounds", F.xxhash64("t.source", F.lit(seed)).alias("offset")), "sources",
    ).select(F.col("source").alias("_source"), "source_size", "target", "bounds", "offset")
    rows = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("stratum", _stratum(F.col("place"), F.col("bounds"))).drop("bounds", "_source")
    strata = rows.groupBy("source", "stratum").agg(F.count("*").alias("rows"))
    earlier = W.partitionBy("source").orderBy("stratum").rowsBetween(W.unboundedPreceding, -1)
    strata = strata.select(
        F.col("source").alias("_source"), F.col("stratum").alias("_stratum"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier")
    )
    rank = F.row_number().over(W.partitionBy("source", "stratum").orderBy("place", "doc_id"))
    ranked = rows.withColumn("rank", rank).join(
        strata, F.col("source").eqNullSafe(F.col("_source")) & (F.col("stratum") == F.col("_stratum"))
    ).withColumn("rank", F.col("rank") + F.col("earlier"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.shiftrightunsigned("offset", 12) / F.lit(float(1 << 52))
    crossed = F.floor(F.col("rank") * rate + offset) - F.floor((F.col("rank") - 1) * rate + offset)
    return ranked.select(*keys, "doc_id", "size", "source_size", "target", F.least(crossed, F.lit(MOST_COPIES)).alias("copies"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """One row per document with the words that the mixture takes from it, repeats counted."""
    return copies_per_document(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mixture itself: each document as often as it is taken, without row keys, as copies would share them."""
    rows = keyed(docs)
    taken = copies_per_document(rows).select(F.col(ROW).alias("_row"), F.col("copies").cast("int").alias("_copies")).where("_copies > 0")
    joined = rows.join(taken, row_key(rows) == taken["_row"])
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[rows[c] for c in docs.columns if c != row_column(docs)])
