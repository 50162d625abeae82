"""Token ids of a corpus in compressed files that can be searched: one wavelet matrix per shard.

A wavelet matrix stores the ids bit by bit.  Each plane holds one bit of every id, the
highest first, and sorts the ids for the next plane by that bit.  Counting the ones before
a place (rank) and finding the k-th one (select) are enough to read the id at any place,
to count an id in any range and to find all its places, without unpacking the shard.

A shard is one row, and one Parquet file, with consecutive documents in ascending order
of their ids.  Each document ends with the id 0; since texts may hold that id too, shards
list the sizes of their documents.  The number of ids before a document follows from the
shards before it, so any tokens of the corpus can be addressed by position.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlens.llm.tables import store

#: Ids of a shard, at least; a shard ends with the document that reaches this number.
SHARD_IDS = 8_000_000
END = 0
#: Bytes of text in which each different stretch is encoded once.
BLOCK_BYTES = 40 << 20
#: Bytes of text that are split into stretches at once; a worker takes many times as much memory for them.
SLICE_BYTES = 2 << 20
#: Stretches that the library encodes at once; what it returns is large.
AT_ONCE = 10_000

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_WORD = np.array([byte < 128 and chr(byte).isalnum() for byte in range(256)])
_IS_SIGN = np.array([32 < byte < 127 and not chr(byte).isalnum() for byte in range(256)])
#: White space beyond ASCII in UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

SHARD_SCHEMA = "part int, first long, n long, doc_ids array<long>, sizes array<int>, zeros array<int>, planes array<binary>"


@dataclass
class WaveletMatrix:
    """Ids below 2**32 as bit planes; ``zeros`` has the number of zero bits of each plane."""

    size: int
    zeros: list[int]
    planes: list[np.ndarray]

    def __post_init__(self) -> None:
        #: Ones before each 64-bit word, and in all.
        self.before = [np.concatenate(([0], np.cumsum(np.bitwise_count(plane), dtype=np.int64))) for plane in self.planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        for level in range(int(ids.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) == 1
            bits = np.packbits(ones, bitorder="little")
            planes.append(np.pad(bits, (0, -len(bits) % 8)).view("<u8"))
            rest = ids.compress(~ones)
            zeros.append(len(rest))
            ids = np.concatenate((rest, ids.compress(ones)))
        return cls(len(ids), zeros, planes)

    def _rank(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones before each place of a plane."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        padded = np.append(self.planes[level], np.uint64(0))
        return self.before[level][word] + np.bitwise_count(padded[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _select(self, level: int, bit: int, order: np.ndarray) -> np.ndarray:
        """Places of the ones (or zeros) with these numbers, counted from 0."""
        before = self.before[level] if bit else np.arange(len(self.before[level])) * 64 - self.before[level]
        word = np.searchsorted(before, order, side="right") - 1
        words = self.planes[level][word] if bit else ~self.planes[level][word]
        places = np.empty(len(order), np.int64)
        for i in range(0, len(order), 1 << 16):  # 64 counters per place
            part = slice(i, i + (1 << 16))
            counted = np.cumsum(np.unpackbits(words[part, None].view(np.uint8), axis=1, bitorder="little"), axis=1, dtype=np.int8)
            places[part] = (counted > (order[part] - before[word[part]])[:, None]).argmax(1)
        return word * 64 + places

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        places, ids = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, places)
            bit = self._rank(level, places + 1) - ones
            ids, places = ids * 2 + bit, np.where(bit == 1, zeros + ones, places - ones)
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where an id's occurrences within a range stand after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        ends = np.array([start, end], np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, ends)
            ends = zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id stands in a range of places."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def places(self, token: int) -> np.ndarray:
        """All places of an id in ascending order."""
        found = np.arange(*self._range(token, 0, self.size))
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            found = self._select(level, bit, found - self.zeros[level] if bit else found)
        return found

    def all(self) -> np.ndarray:
        """All ids, from the last plane back to the first."""
        ids = np.zeros(self.size, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            sorted_ids, ids = ids, np.empty(self.size, np.uint32)
            ids[np.flatnonzero(~ones)] = sorted_ids[: self.zeros[level]]
            ids[np.flatnonzero(ones)] = sorted_ids[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
        return ids


class _Encoder:
    """Ids of texts (little-endian).  Stretches of text repeat, and those already encoded are kept."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.library.get_vocab()
        #: Bytes of an id: 2 if the vocabulary allows, else 4.
        self.width = 2 if len(vocabulary) <= 1 << 16 else 4
        split = self.library.pre_tokenizer
        #: Whether the tokenizer splits words from signs and keeps every byte of a text as one character of a token.
        self.bytewise = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and self.library.normalizer is None
        #: Characters of each token.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        """Start without kept stretches."""
        self.stretches, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _looked_up(self, stretches: pa.StringArray) -> pa.BinaryArray:
        """The ids of some stretches.

        The library takes half the time for one text of many stretches as for many texts, so
        a new text starts only where it would join a stretch to the one before.
        """
        data, ends = _bytes_of(stretches)
        starts = ends[:-1][~_breaks(data, True)[ends[:-1]]] if self.bytewise else ends[:-1]
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts, [*starts[1:], len(data)])]
        encoded = [encoding.ids for encoding in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), f"<u{self.width}")
        if self.bytewise:
            bounds = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right")
        else:
            bounds = np.cumsum([0, *map(len, encoded)])
        return _rows(bounds * self.width, ids)

    def encode(self, texts: pa.StringArray) -> Iterator[pa.BinaryArray]:
        """The ids of each text and the end id, a few megabytes of text at a time."""
        end = pa.array([np.array([END], f"<u{self.width}").tobytes()], pa.binary())
        for block in _slices(texts, BLOCK_BYTES):
            if self.stretches.nbytes + self.ids.nbytes > block.nbytes:  # each block takes time for all that are kept
                self._forget()
            split = [_stretches(part, self.bytewise) for part in _slices(block, SLICE_BYTES)]
            first = len(self.stretches)
            coded = pa.chunked_array([self.stretches, *(stretches for stretches, _ in split)]).dictionary_encode().combine_chunks()
            different = coded.dictionary
            new = [self._looked_up(different.slice(i, AT_ONCE)) for i in range(first, len(different), AT_ONCE)]
            self.stretches, self.ids = different, pa.concat_arrays([self.ids, *new])
            known = pa.concat_arrays([self.ids, end])
            for stretches, ends in split:
                # Each text is a row of stretches and the end id, the last one known.
                pieces = np.insert(coded.indices.to_numpy()[first : first + len(stretches)], ends, len(known) - 1)
                data, bounds = _bytes_of(known.take(pa.array(pieces)))
                yield _rows(bounds[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))], data)
                first += len(stretches)


def _bytes_of(values: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after another, and their bounds."""
    bounds = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _rows(bounds: np.ndarray, data: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """The values between these bounds."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _breaks(data: np.ndarray, signs: bool) -> np.ndarray:
    """For each place in a text (UTF-8) and its end, whether white space follows something else there.

    With ``signs``, also whether a sign follows a letter or digit, all of ASCII.  The
    tokenizer never joins text across such a place.  Rare white space beyond ASCII makes
    no such place, but counts as white space before others.
    """
    space = _IS_SPACE[data]
    found = np.zeros(len(data) + 1, bool)
    found[1:-1] = space[1:] & ~space[:-1]
    for wide in _WIDE_SPACES:
        if wide[0] in data:
            at = np.ones(max(0, len(data) - len(wide) + 1), bool)
            for i, byte in enumerate(wide):
                at &= data[i : len(at) + i] == byte
            found[np.flatnonzero(at) + len(wide)] = False
    if signs:
        found[1:-1] |= _IS_SIGN[data[1:]] & _IS_WORD[data[:-1]]
    return found


def _stretches(texts: pa.StringArray, signs: bool) -> tuple[pa.StringArray, np.ndarray]:
    """The stretches of all texts, and how many there are up to the end of each text."""
    data, ends = _bytes_of(texts)
    first = _breaks(data, signs)
    first[ends] = True
    starts = np.flatnonzero(first[:-1])
    return _rows(np.append(starts, len(data)), data, pa.string()), np.searchsorted(starts, ends[1:])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _Encoder:
    """One encoder per Python worker, so that later tasks need not read the tokenizer again."""
    return _Encoder(tokenizer)


def _slices(texts: pa.StringArray, size: int) -> Iterator[pa.StringArray]:
    """Slices of about ``size`` bytes; a single text is never cut."""
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size)))
        yield texts.slice(first, last - first)
        first = last


def _encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, width)``: the token ids of each document and the end id, 16 bits each if the vocabulary allows."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            first = 0
            for rows in encoder.encode(batch.column(1).fill_null("")):
                widths = pa.array([encoder.width] * len(rows), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), rows, widths], ["doc_id", "ids", "width"])
                first += len(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, width int")


def _shards_of(shard_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that returns one row per shard of the sorted documents of a partition."""
    schema = pa.schema([
        ("part", pa.int32()), ("first", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
        ("zeros", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())),
    ])

    def shard(first: int, doc_ids: list[int | None], rows: list[np.ndarray]) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(rows))
        columns = [
            TaskContext.get().partitionId(), first, matrix.size, doc_ids, [len(row) for row in rows],
            matrix.zeros, [plane.tobytes() for plane in matrix.planes],
        ]
        return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, rows, first, n = [], [], 0, 0
        for batch in batches:
            for doc_id, ids, width in zip(*[batch.column(name).to_pylist() for name in ("doc_id", "ids", "width")]):
                doc_ids.append(doc_id)
                rows.append(np.frombuffer(ids, f"<u{width}"))
                n += len(rows[-1])
                if n >= shard_ids:
                    yield shard(first, doc_ids, rows)
                    doc_ids, rows, first, n = [], [], first + n, 0
        if rows:
            yield shard(first, doc_ids, rows)

    return run


def write_shards(docs: DataFrame, tokenizer_path: str, path: str, shard_ids: int = SHARD_IDS) -> None:
    """Encode all texts and write them as shards to the new folder ``path``.

    A missing or empty text is its end id alone.  Missing ``doc_id`` come first; documents
    with one id stay together, each on its own.  Without documents there are no shards.
    """
    encoded = store(_encoded(docs, tokenizer_path).withColumn("row", F.monotonically_increasing_id()), "encoded_texts")
    # The row number splits documents with one id, too.
    dealt = encoded.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    # A file per shard: readers then never hold more than one of them.
    dealt.mapInArrow(_shards_of(shard_ids), SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of ``path`` with ``start``, the number of ids in all shards before them."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = sorted(shards.groupBy("part").agg(F.sum("n")).collect())  # one row per partition written
    ends = np.cumsum([0] + [row[1] for row in parts]).tolist()
    before = spark.createDataFrame([(row[0], end) for row, end in zip(parts, ends)], "part int, before long")
    return shards.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def _of_shards(shards: DataFrame, made: Callable[[WaveletMatrix, int, np.ndarray, np.ndarray], list], schema: str) -> DataFrame:
    """What ``made(matrix, start, doc_ids, first places)`` returns for each shard, as columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                planes = [np.frombuffer(plane.as_buffer(), "<u8") for plane in row["planes"]]
                matrix = WaveletMatrix(row["n"].as_py(), row["zeros"].as_py(), planes)
                bounds = np.concatenate(([0], np.cumsum(row["sizes"].values.to_numpy(), dtype=np.int64)))
                columns = made(matrix, row["start"].as_py(), row["doc_ids"].values, bounds)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return shards.select("n", "start", "doc_ids", "sizes", "zeros", "planes").mapInArrow(run, schema)


def documents(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of each document, with its end id; ``start`` counts the ids before it."""

    def made(matrix: WaveletMatrix, start: int, doc_ids: pa.Array, bounds: np.ndarray) -> list:
        ids = matrix.all().astype(np.int32)
        return [doc_ids, bounds[:-1] + start, pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]

    return _of_shards(shards, made, "doc_id long, start long, ids array<int>")


def document_checksums(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document; the checksum covers its ids as little-endian 32-bit integers."""

    def made(matrix: WaveletMatrix, start: int, doc_ids: pa.Array, bounds: np.ndarray) -> list:
        data = memoryview(matrix.all().astype("<u4", copy=False)).cast("B")
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        return [doc_ids, bounds[:-1] + start, np.diff(bounds), np.array(sums, np.int64)]

    return _of_shards(shards, made, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_counts(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """``(token, n)``: how often each of the ids stands in the corpus, end ids included."""

    def made(matrix: WaveletMatrix, start: int, doc_ids: pa.Array, bounds: np.ndarray) -> list:
        return [np.array(tokens, np.int64), np.array([matrix.count(token) for token in tokens], np.int64)]

    return _of_shards(shards, made, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def occurrences(shards: DataFrame, token: int) -> DataFrame:
    """``(doc_id, place)`` of every occurrence of an id; places count from 0 in each document."""

    def made(matrix: WaveletMatrix, start: int, doc_ids: pa.Array, bounds: np.ndarray) -> list:
        found = matrix.places(token)
        owner = np.searchsorted(bounds, found, side="right") - 1
        return [doc_ids.take(pa.array(owner)), found - bounds[owner]]

    return _of_shards(shards, made, "doc_id long, place long")


def tokenizer_file(folder: str | None = None) -> str:
    """The 50k tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
