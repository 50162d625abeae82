"""Byte-level BPE encoding and decoding.

Texts are split by the tokenizer's pattern.  Each distinct word is an array of bytes, whose
neighbouring pieces of lowest rank are merged until no pair has a rank.  Words repeat, so a
Python worker keeps what it has encoded and looks it up the next time.  Decoding
concatenates the bytes of the tokens.

The rank table travels with the tasks; nothing is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces of text that are encoded on their own.  White space is Unicode's, as in the tokenizer.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded stretches of text that a worker keeps at most (about 130 bytes each).
KEPT = 1_000_000

_WORDS = regex.compile(SPLIT)
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it.  No piece reaches across the start of white space.
_STRETCHES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return _parsed(lines.read())


def _parsed(table: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in table.splitlines() if line.strip())}


class ByteBpe(dict):
    """Encoder and decoder for one rank table; as a dictionary, it holds the ids of stretches already met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.codes = {rank: rank.to_bytes(4, "little") for rank in self.tokens}

    def __missing__(self, stretch: str) -> bytes:
        words = _WORDS.findall(stretch)
        if len(words) > 1:
            found = b"".join(map(self.__getitem__, words))
        else:
            found = b"".join(map(self.codes.__getitem__, self.merged(stretch.encode())))
        if len(self) >= KEPT:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = found
        return found

    def merged(self, word: bytes) -> list[int]:
        """Ids of one word: the pair of lowest rank is merged first, the leftmost of equal ones."""
        if word in self.ranks:
            return [self.ranks[word]]
        rank_of, size = self.ranks.get, len(word)
        ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the piece that starts at a place
        pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(word[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:  # one of the two has been merged since
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            if end < size and (rank := rank_of(word[start : ends[end]])) is not None:
                heappush(pairs, (rank, start, ends[end]))
            if start and (rank := rank_of(word[before[start] : end])) is not None:
                heappush(pairs, (rank, before[start], end))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[word[start : ends[start]]])
            start = ends[start]
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; a missing text has none."""
        return b"".join(map(self.__getitem__, _STRETCHES.findall(text or "")))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, concatenated."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(table: bytes) -> ByteBpe:
    """One coder per Python worker, so that later tasks find its words."""
    return ByteBpe(_parsed(table))


def _table(path: str) -> bytes:
    with open(path, "rb") as lines:
        return lines.read()


def token_ids(text: Column, ranks_path: str) -> Column:
    """Token ids of a text as an array of integers; a missing text has none."""
    table = _table(ranks_path)

    def encoded(texts: pa.Array) -> pa.Array:
        rows = [_coder(table).encode(text) for text in texts.to_pylist()]
        ends = np.cumsum([0] + [len(row) // 4 for row in rows], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return F.arrow_udf(encoded, "array<int>")(text)


def token_bytes(ids: Column, ranks_path: str) -> Column:
    """The text of token ids as binary; missing ids give a missing text."""
    table = _table(ranks_path)

    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([None if row is None else _coder(table).decode(row) for row in rows.to_pylist()], pa.binary())

    return F.arrow_udf(decoded, "binary")(ids)


def tokenised(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The documents with their token ids in ``ids``; other columns stay (an old ``ids`` is replaced)."""
    return docs.withColumn("ids", token_ids(F.col("text"), ranks_path))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` per document.

    A missing or empty text has no tokens and the digests of nothing.
    """
    table = _table(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(table)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids = coder.encode(text)
                text_again = coder.decode(np.frombuffer(ids, "<u4").tolist())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text_again).hexdigest()))
            counts, *digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *[pa.array(d, pa.string()) for d in digests]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranks_file(folder: str | None = None) -> str:
    """The 50k rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
