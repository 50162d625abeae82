"""Removal of long passages that occur more than once in a corpus.

A passage of 35 or more repeated words consists of windows of 35 words that all recur.
Every window has an anchor: the four-word phrase in it with the smallest hash.  Equal
windows have equal anchors, so only windows around recurring phrases can recur.

1. Phrases that serve as anchors at two or more places are counted over the corpus.
2. Documents are dealt into blocks of bounded size.  Each block compiles its recurring
   phrases into one Aho-Corasick automaton, and its documents stream through it.
3. Windows around the phrases found are counted over the corpus.
4. Words covered by a window that occurs twice or more are removed.

All groups are blocks of documents, so a passage that every document holds costs each
block one row.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm import texthash

WINDOW, PHRASE = 35, 4
#: Characters of text in a block.
BLOCK_CHARS = 4_000_000


def _anchored(part: texthash.Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows and the positions of their anchors; the first of equal hashes counts."""
    phrases = part.rolling(PHRASE)
    ends = np.repeat(part.bounds[1:], np.diff(part.bounds))
    starts = np.flatnonzero(ends - np.arange(len(ends)) >= WINDOW)
    if not len(starts):
        return starts, starts
    bits = np.uint64(max(22, len(phrases).bit_length()))
    lowest = (phrases >> bits << bits) | np.arange(len(phrases), dtype=np.uint64)
    reach, width = 1, WINDOW - PHRASE + 1
    while reach < width:  # minima over 2, 4, 8 ... phrases
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return starts, (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _words(text: str | None) -> list[str]:
    return [w.decode("utf-8", "surrogatepass") for w in (text or "").encode("utf-8", "surrogatepass").split()]


def _anchor_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, texts = (c.to_pylist() for c in batch.columns)
        for part in texthash.words(texts):
            found: dict[tuple[int, str], int] = {}
            places = np.unique(_anchored(part)[1])
            owners = part.texts_of(places)
            last, words = -1, []
            for place, owner in zip(places.tolist(), owners.tolist()):
                if owner != last:
                    last, words = owner, _words(texts[part.first + owner])
                at = place - int(part.bounds[owner])
                key = blocks[part.first + owner], " ".join(words[at : at + PHRASE])
                found[key] = found.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.string()), pa.array(found.values(), pa.int64())],
                names=["block", "item", "places"],
            )


def _recurring(items: DataFrame) -> DataFrame:
    """``(block, item)`` for items with two or more places in the corpus; an item has a row per block."""
    places = F.sum("places").over(W.partitionBy("item"))
    return items.withColumn("all_places", places).where("all_places > 1").select("block", "item")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a batch, compressed by block, as texts are moved twice."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        by_block: dict[int, list[tuple[int, str]]] = {}
        for block, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            by_block.setdefault(block, []).append((doc, text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(by_block, pa.int64()), pa.array([pack.compress(pickle.dumps(rows)) for rows in by_block.values()], pa.binary())], ["block", "packed"]
        )


def _unpacked(packs: pd.DataFrame) -> pd.DataFrame:
    unpack = zstandard.ZstdDecompressor()
    return pd.DataFrame([row for pack in packs["packed"] for row in pickle.loads(unpack.decompress(pack))], columns=["doc_id", "text"], dtype=object)


def _candidate_windows(packs: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
    """Windows of a block whose anchors are recurring phrases, found by the block's automaton."""
    if packs.empty or phrases.empty:
        return pd.DataFrame({"block": [], "item": [], "places": []}, dtype="int64")
    docs = _unpacked(packs)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases["item"]:
        automaton.add_word(f" {phrase} ")
    automaton.make_automaton()
    texts, found = docs["text"].tolist(), []
    for part in texthash.words(texts):
        hit = np.zeros(len(part.hashes) + 1, bool)
        for i in range(len(part.bounds) - 1):
            words = _words(texts[part.first + i])
            if len(words) < WINDOW:
                continue
            nexts = np.cumsum([1] + [len(w) + 1 for w in words])  # where each word starts, after a leading space
            ends = np.fromiter((end + 1 for end, _ in automaton.iter(f" {' '.join(words)} ")), np.int64)
            hit[part.bounds[i] + np.searchsorted(nexts, ends) - PHRASE] = True
        starts, anchors = _anchored(part)
        found.append(part.rolling(WINDOW)[starts[hit[anchors]]])
    windows, places = np.unique(np.concatenate(found), return_counts=True)
    return pd.DataFrame({"block": packs["block"].iloc[0], "item": windows.view(np.int64), "places": places})


def _without(packs: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
    """The words of each document that no recurring window covers."""
    docs = _unpacked(packs)
    recurring = windows["item"].to_numpy(np.int64).view(np.uint64)
    texts, out = docs["text"].tolist(), []
    for part in texthash.words(texts):
        starts, hashes = part.windows(WINDOW)
        edges = np.zeros(len(part.hashes) + 1, np.int64)
        found = starts[np.isin(hashes, recurring)]
        np.add.at(edges, found, 1)
        np.add.at(edges, found + WINDOW, -1)
        covered = np.cumsum(edges)[:-1] > 0
        for i in range(len(part.bounds) - 1):
            words, gone = _words(texts[part.first + i]), covered[part.bounds[i] : part.bounds[i + 1]]
            out.append((len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
    result = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])
    result.insert(0, "doc_id", docs["doc_id"].astype("Int64"))
    return result


def _digested(packs: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
    result = _without(packs, windows)
    result["kept_sha256"] = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in result.pop("kept_text")]
    return result


def _removed(docs: DataFrame, finish, schema: str) -> DataFrame:
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long"), "text")
    by_block = dealt.mapInArrow(_packed, "block long, packed binary").groupBy("block")
    phrases = _recurring(dealt.select("block", "text").mapInArrow(_anchor_phrases, "block long, item string, places long"))
    windows = _recurring(by_block.cogroup(phrases.groupBy("block")).applyInPandas(_candidate_windows, "block long, item long, places long"))
    return by_block.cogroup(windows.groupBy("block")).applyInPandas(finish, schema)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` per document.

    Every occurrence of a repeated window goes, the first included; windows are judged on
    the texts as given.  Words stay as they are and are joined by one space.  Missing
    and empty texts have no words.  Repeated rows are documents of their own.
    """
    return _removed(docs, _without, "doc_id long, n_words long, n_removed long, kept_text string")


def passage_digests(docs: DataFrame) -> DataFrame:
    """As ``without_repeated_passages``, with the SHA-256 of the kept text in place of the text."""
    return _removed(docs, _digested, "doc_id long, n_words long, n_removed long, kept_sha256 string")
