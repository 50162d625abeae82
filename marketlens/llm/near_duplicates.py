"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive prefixes.

Shingles have one global order.  If two sets are similar, they share at least L shingles
among the first ``size - overlap + L`` of each, where ``overlap`` is the least possible
intersection.  A longer prefix costs more to read but asks for more shared shingles, so
each document takes the L that its posting lists make cheapest.

Steps:

1. Documents with equal shingle sets form one class; only classes are compared.
2. Shingles that very many documents hold go last in the global order.
3. Prefix shingles held by a single class are dropped.  Short posting lists give pairs,
   which need enough shared prefix shingles before their whole sets are compared.
4. Long posting lists come from large groups of near copies.  Their classes are gathered
   into groups and compared in blocks inside tasks, which return only a spanning forest.
5. Links are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from marketlens.llm import texthash
from marketlens.llm.components import connected_components
from marketlens.llm.tables import keyed, row_key, store

#: Words of a shingle, and the percentage of shared shingles from which documents are near duplicates.
SHINGLE_WORDS, PERCENT = 5, 80
#: Longest posting list whose pairs are listed, and most shared prefix shingles asked for.
LONG_LIST, MOST_MATCHES = 64, 4
#: Most frequent shingles that the global order knows about (8 bytes each in every task).
FREQUENT_SHINGLES = 500_000
#: Classes per block when a large group is compared.
BLOCK = 1_000
#: Size of the filter for classes whose whole sets are compared.
BITMAP_BITS = 1 << 26


def _sets(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: index of the first, sorted distinct shingles one text after another, and their bounds."""
    for part in texthash.words(texts, lower=True):
        starts, hashes = part.windows(SHINGLE_WORDS)
        owners = part.texts_of(starts)
        counts = np.diff(part.bounds)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        whole = np.zeros(len(short), np.uint64)
        for j in range(SHINGLE_WORDS - 1):  # a text too short for a shingle counts as one
            more = counts[short] > j
            at = part.bounds[:-1][short[more]] + j
            whole[more] = texthash.mix(whole[more] + np.uint64(j + 1)) + part.hashes[at]
        owners, hashes = np.concatenate((owners, short)), np.concatenate((hashes, texthash.mix(whole)))
        order = np.lexsort((hashes, owners))
        owners, hashes = owners[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
        owners, hashes = owners[new], hashes[new]
        yield part.first, hashes, np.searchsorted(owners, np.arange(len(counts) + 1))


def _class_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(texthash.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return texthash.mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _bitmap(classes: DataFrame) -> np.ndarray:
    """Bits that classes map to.  Its size is fixed: with very many classes it lets more through, but never fewer."""
    bit = F.pmod("class_id", F.lit(BITMAP_BITS))
    rows = classes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toPandas()
    bitmap = np.zeros((BITMAP_BITS // 32_768 + 2, 4_096), np.uint8)
    for part, bits in zip(rows["part"], rows["bits"]):
        bitmap[part] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap.reshape(-1)


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each class is set; buckets count from 1 and their first one holds bit 0 too."""
    bit = keys % BITMAP_BITS
    part, place = np.where(bit > 0, 1 + (bit - 1) // 32_768, 0), np.where(bit > 0, (bit - 1) % 32_768, 0)
    return bitmap[part * 4_096 + place // 8] >> (place % 8).astype(np.uint8) & 1 == 1


def _per_set(emit: Callable, schema: pa.Schema, chosen: Callable | None = None) -> Callable:
    """A task function that calls ``emit(class_id, shingles)`` for each class the task meets first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, hashes, bounds in _sets(texthash.strings(batch.column(0))):
                found, keys = [], _class_ids(hashes, bounds)
                some = chosen(keys) if chosen else np.ones(len(keys), bool)
                for i, key in enumerate(keys.tolist()):
                    if some[i] and bounds[i] < bounds[i + 1] and key not in seen:
                        seen.add(key)
                        found.append(emit(key, hashes[bounds[i] : bounds[i + 1]]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) if isinstance(c[0], np.ndarray) else pa.array(c) for c in zip(*found)],
                        schema=schema,
                    )

    return run


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, class_id)`` per document; documents with equal sets share a class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _sets(texthash.strings(batch.column(1))):
                ids = batch.column(0).slice(first, len(bounds) - 1)
                keys = _class_ids(hashes, bounds)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), pa.array(keys)], ["doc_id", "n_shingles", "class_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, class_id long")


def _prefix_size(size, matches):
    """Shingles in which two similar sets share at least ``matches``."""
    return size - (PERCENT * size + 99) // 100 + matches


def _frequent(texts: DataFrame) -> np.ndarray:
    """The most frequent shingles that can stand in a prefix, sorted."""

    def emit(key: int, shingles: np.ndarray) -> tuple:
        return (shingles[: _prefix_size(len(shingles), MOST_MATCHES) + len(shingles) // 10].view(np.int64),)

    counts = store(
        texts.mapInArrow(_per_set(emit, pa.schema([("shingle", pa.int64())])), "shingle long")
        .groupBy("shingle").count().where(F.col("count") > LONG_LIST), "shingle_counts"
    )
    top = counts.where(_most_frequent(counts, FREQUENT_SHINGLES)).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _most_frequent(counts: DataFrame, limit: int) -> Column:
    """A condition that about ``limit`` shingles with the highest counts meet.

    It comes from the number of shingles per count, so no partition sends its own highest
    ones.  Of the shingles with the last count that fits in part, a share chosen by hash is taken.
    """
    room = limit
    for row in counts.groupBy("count").agg(F.count("*").alias("shingles")).orderBy(F.desc("count")).toPandas().itertuples():
        if row.shingles > room:
            chosen = F.pmod(F.xxhash64("shingle"), F.lit(1 << 20)) < F.lit((room << 20) // row.shingles)
            return (F.col("count") > row[1]) | ((F.col("count") == row[1]) & chosen)
        room -= row.shingles
    return F.lit(True)


def _postings(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Prefix shingles that several classes hold, with the length and the first class of their lists."""

    def emit(key: int, shingles: np.ndarray) -> tuple:
        late = np.isin(shingles, frequent, assume_unique=True)
        prefix = np.concatenate((shingles[~late], shingles[late]))[: _prefix_size(len(shingles), MOST_MATCHES)]
        n = len(prefix)
        return prefix.view(np.int64), np.full(n, key), np.full(n, len(shingles), np.int32), np.arange(n, dtype=np.int32)

    schema = pa.schema([("shingle", pa.int64()), ("class_id", pa.int64()), ("size", pa.int32()), ("place", pa.int32())])
    rows = texts.mapInArrow(_per_set(emit, schema), "shingle long, class_id long, size int, place int")
    same = W.partitionBy("shingle")
    return (
        rows.repartition("shingle").dropDuplicates(["shingle", "class_id"])
        .withColumns({"listed": F.count("*").over(same), "head": F.min("class_id").over(same)})
        .where("listed > 1")
    )


def _candidates(postings: DataFrame) -> DataFrame:
    """Pairs from short posting lists that share enough prefix shingles."""
    short = postings.where(F.col("listed") <= LONG_LIST)
    overlap = F.expr(f"int(({PERCENT} * size + 99) div 100)")
    # A pair needs L matches, so the L-prefix gives at most 1/L of its list entries as candidates.
    costs = F.array(*[
        F.struct(
            (F.sum(F.when(F.col("place") < F.col("size") - overlap + n, F.col("listed") - 1).otherwise(0)) / n).alias("cost"),
            F.lit(n).alias("matches"),
        )
        for n in range(1, MOST_MATCHES + 1)
    ])
    chosen = short.groupBy("class_id", "size").agg(costs.alias("costs")).select(
        "class_id", F.array_min(F.filter("costs", lambda c: c["matches"] <= F.greatest(overlap, F.lit(1))))["matches"].alias("matches")
    )
    rows = short.join(chosen, "class_id").where(F.col("place") < F.col("size") - overlap + F.col("matches"))
    a, b = (rows.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("class_id", "size", "matches")]) for x in "ab")
    return (
        a.join(b, "shingle")
        .where((F.col("class_id_a") < F.col("class_id_b")) & (100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b")))
        .groupBy(F.col("class_id_a").alias("a"), F.col("class_id_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("matches_a", "matches_b")).alias("needed"))
        .where("shared >= needed").select("a", "b")
    )


def _similar(shared, size_a, size_b):
    return 100 * shared >= PERCENT * (size_a + size_b - shared)


def _forest(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the similar sets of one or two blocks; sets already joined are not linked again."""
    rows = rows.sort_values(["block", "class_id"]).reset_index(drop=True)
    sets = [np.asarray(s) for s in rows["shingles"]]
    sizes, keys = np.array([len(s) for s in sets]), rows["class_id"].to_numpy()
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    order = np.argsort(codes, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    lists = np.searchsorted(codes[order], np.arange(codes.max() + 2))
    root, out = np.arange(len(sets)), []
    other = rows["block"].to_numpy() != rows["block"].iloc[0]
    first = 1 if not other.any() else int(np.argmax(other))
    for i in range(first, len(sets)):
        mine = codes[ends[i] - sizes[i] : ends[i]]
        shared = np.bincount(np.concatenate([owners[lists[c] : lists[c + 1]] for c in mine]), minlength=len(sets))
        below = i if first == 1 else first
        for j in np.flatnonzero(_similar(shared[:below], sizes[i], sizes[:below])):
            if root[j] != root[i]:
                root[root == root[i]] = root[j]
                out.append((keys[i], keys[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _group_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links inside large groups, found by comparing each two blocks of a group in one task."""
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = groups.join(blocks, "component").withColumn("block", F.expr("int(pmod(xxhash64(class_id), blocks))")).join(sets, "class_id")
    pairs = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "class_id", "shingles"
    )
    return pairs.groupBy("component", "low", "high").applyInPandas(_forest, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when they share at least 80% of the union of their distinct
    five-word shingles (A-Z lower-cased).  A text of one to four words counts as one
    shingle.  A missing or empty text has none and is linked with nothing, so it is its
    own component.  ``component_id`` is the smallest ``doc_id`` reachable by links.
    Repeated rows come back as often as they came.  Other columns are ignored.
    """
    members = store(fingerprints(docs), "fingerprints")
    texts = docs.select("text").where("text is not null")
    postings = store(_postings(texts, _frequent(texts)), "postings")
    pairs = store(_candidates(postings), "candidates")
    groups = connected_components(
        postings.where(F.col("listed") > LONG_LIST).select(F.col("class_id").alias("a"), F.col("head").alias("b"))
    ).withColumnRenamed("id", "class_id")

    schema = pa.schema([("class_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("class_id")).union(groups.select("class_id")).distinct(), "wanted")
    likely = _bitmap(wanted)
    all_sets = texts.mapInArrow(
        _per_set(lambda key, s: (key, s.view(np.int64).tolist()), schema, lambda keys: _in_bitmap(likely, keys)), "class_id long, shingles array<long>"
    )
    sets = store(all_sets.join(wanted, "class_id", "left_semi").dropDuplicates(["class_id"]), "sets")

    a, b = (sets.select(F.col("class_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    checked = pairs.join(a, "a").join(b, "b").where(_similar(shared, F.size("set_a"), F.size("set_b"))).select("a", "b")
    classes = connected_components(checked.unionByName(_group_links(groups, sets))).withColumnRenamed("id", "class_id")

    joined = members.where("n_shingles > 0").join(classes, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    lowest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(lowest, "component").select("doc_id", "n_shingles", "component_id").unionByName(
        members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: one row with the smallest ``doc_id`` of each group stays.

    Missing ids come last.  Documents without words are in no group, so all of them stay.
    """
    rows = keyed(docs)
    groups = near_duplicates(rows.select(row_key(rows).alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    ids = rows.select(row_key(rows).alias("_row"), F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row_key(rows).alias("row")).alias("id"))
    first = groups.join(ids, "_row").groupBy("component_id").agg(F.min("id")["row"].alias("_kept"))
    return rows.join(first, row_key(rows) == first["_kept"], "left_semi").select(*docs.columns)
