"""Ranked lexical search by scanning the documents with an automaton of the search terms.

The terms of all items form one Aho-Corasick automaton, which every task receives.  Each
term carries a boundary on both sides, so that it matches whole terms only.  One scan of
the texts counts how many documents hold each term; a second one scores every document
against every item that shares a term with it.  There is no index of the documents.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z equal a-z.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Documents returned for each item.
TOP = 50
#: Characters of item texts whose terms share an automaton.  More items are searched block by block.
BLOCK_CHARS = 20_000_000
#: Scores computed at once in a task.
AT_ONCE = 1_000_000
#: Groups in which the best documents of an item are ranked before they meet.
GROUPS = 32

_TERM = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_PLAIN = bytes(c if c in _TERM else 32 for c in bytes(range(256)).lower())


def plain(text: str | None) -> bytes:
    """The text in lower case, with a space for each character that stands in no term."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)


@dataclass
class Queries:
    """Items with their terms: the items that hold term ``t`` are ``items[bounds[t]:bounds[t + 1]]``."""

    ids: list[int | None]
    automaton: ahocorasick.Automaton
    bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: dict[int | None, set[bytes]]) -> Queries:
        holders: dict[bytes, list[int]] = {}
        for item, terms in enumerate(texts.values()):
            for term in terms:
                holders.setdefault(term, []).append(item)
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(holders):
            automaton.add_word(f" {term.decode('latin-1')} ", number)  # one character per byte
        automaton.make_automaton()
        bounds = np.cumsum([0, *map(len, holders.values())])
        return cls(list(texts), automaton, bounds, np.array([i for items in holders.values() for i in items], np.int64))

    def counted(self, text: bytes) -> Counter:
        """How often each term stands in a plain text.  Matches may share the space between them."""
        return Counter([term for _, term in self.automaton.iter(f" {text.decode('latin-1')} ")])


def _item_blocks(items: DataFrame, item: str) -> Iterator[Queries]:
    """The items as automata of bounded size.  Rows with one id are one item with the terms of all of them."""
    rows = items.where("text is not null").select(F.col(item).cast("long").alias("item"), "text")
    blocks = math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        texts: dict[int | None, set[bytes]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["item"], set()).update(plain(row["text"]).split())
        texts = {key: terms for key, terms in texts.items() if terms}
        if texts:
            yield Queries.of(texts)


def _statistics(docs: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each search term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        held, documents, length = np.zeros(len(queries.bounds) - 1, np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                text = plain(text)
                terms = len(text.split())
                documents, length = documents + (terms > 0), length + terms
                held[list(queries.counted(text))] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(([-2, -1], used))), pa.array(np.concatenate(([documents, length], held[used])))], ["term", "n"]
        )

    rows = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = dict(zip(rows["term"].tolist(), rows["n"].tolist()))
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(t, 0) for t in range(len(shared.value.bounds) - 1)], np.int64)


class _Best:
    """The best documents of each item met so far."""

    def __init__(self, items: int) -> None:
        self.least = np.ones(items, np.int64)  # scores below can't be among the best
        self.item, self.score, self.doc, self.missing = (np.empty(0, t) for t in (np.int64, np.int64, np.int64, bool))

    def add(self, scores: np.ndarray, docs: np.ndarray, missing: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        item, score = np.concatenate((self.item, item)), np.concatenate((self.score, scores[row, item]))
        doc, gone = np.concatenate((self.doc, docs[row])), np.concatenate((self.missing, missing[row]))
        order = np.lexsort((doc, gone, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        last = order[place == TOP - 1]
        self.least[item[last]] = score[last]
        order = order[place < TOP]
        self.item, self.score, self.doc, self.missing = item[order], score[order], doc[order], gone[order]


def _scores(queries: Queries, weights: np.ndarray, counts: list[Counter], norms: np.ndarray) -> np.ndarray:
    """Score of each document (its term counts and its length norm) for each item.  Sums stay exact below 2**53."""
    sizes = [len(c) for c in counts]
    term = np.array([t for c in counts for t in c], np.int64)
    tf = np.array([n for c in counts for n in c.values()], np.int64)
    doc = np.repeat(np.arange(len(counts)), sizes)
    part = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norms[doc]))
    holders = queries.bounds[term + 1] - queries.bounds[term]
    first = np.cumsum(holders) - holders
    at = np.arange(holders.sum()) + np.repeat(queries.bounds[term] - first, holders)
    key = np.repeat(doc, holders) * len(queries.ids) + queries.items[at]
    sums = np.bincount(key, np.repeat(part, holders), len(counts) * len(queries.ids))
    return sums.astype(np.int64).reshape(len(counts), len(queries.ids))


def _best(docs: DataFrame, shared) -> DataFrame:
    """The best documents of each item in each task."""
    documents, length, held = _statistics(docs, shared)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = _Best(len(queries.ids))
        holders = np.diff(queries.bounds).tolist()
        for batch in batches:
            ids, missing = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            rows, counts, norms, work = [], [], [], 0
            for i, text in enumerate(batch.column(1).to_pylist()):
                text = plain(text)
                found = queries.counted(text)
                if found:
                    rows.append(i)
                    counts.append(found)
                    norms.append(50 + 50 * len(text.split()) * documents // length)
                    work += len(queries.ids) + sum(holders[t] for t in found)
                if counts and (work > AT_ONCE or i + 1 == len(ids)):
                    best.add(_scores(queries, weights, counts, np.array(norms, np.int64)), ids[rows], missing[rows])
                    rows, counts, norms, work = [], [], [], 0
        items = pa.array(queries.ids, pa.int64()).take(pa.array(best.item))
        yield pa.RecordBatch.from_arrays([items, pa.array(best.doc, mask=best.missing), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, item: str = "item_id") -> DataFrame:
    """``item_id, rank, doc_id, score``: the 50 documents that fit each item's text best.

    The score rewards rare terms, and terms that are frequent for the document's length.
    Documents that share no term with an item are not returned for it, so an item without
    terms has no rows.  Equal scores are ranked by ``doc_id``, missing ones last; repeated
    documents are ranked each.  Missing and empty texts have no terms.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in _item_blocks(items, item):
        found = found.union(_best(docs, spark.sparkContext.broadcast(queries)))
    order = (F.desc("score"), F.asc_nulls_last("doc_id"))
    # Each task has its own best documents, so an item's rows are reduced in groups before they meet.
    grouped = found.withColumn("part", F.spark_partition_id() % GROUPS)
    few = grouped.withColumn("rank", F.row_number().over(W.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= TOP)
    placed = few.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= TOP)
    return placed.select("item_id", "rank", "doc_id", "score")
