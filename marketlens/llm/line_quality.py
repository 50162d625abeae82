"""Quality rules with cross-document line frequency.

Lines that many unrelated documents of a host carry (menus, notices, footers) are
removed.  Documents from which too little remains are rejected, as are documents that
are too short or repeat themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm import texthash
from marketlens.llm.tables import ROW, keyed, row_key, store, with_text

#: A line is boilerplate if more than this many unrelated texts of a host have it.  Nobody writes a line
#: anew so often, however large the host is, so the limit is no share of its texts.
MOST_TEXTS = 10
#: Texts are related if all least hashes of a band agree: nearly always at 80% shared shingles, rarely at 20%.
BANDS, BAND_HASHES, SHINGLE_WORDS = 8, 3, 5
#: Documents keep at least this share of their words.
LEAST_LEFT = 0.5
LEAST_WORDS = 50

_SPACE = " \t\n\x0b\x0c\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ORDERS = texthash.mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("at", pa.int32())]))


def _repeated(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def _bands(texts: list[str | None]) -> Iterator[list[int]]:
    """Per text, one number for each band of least shingle hashes; none for texts too short for a shingle."""
    for part in texthash.words(texts, lower=True):
        starts, shingles = part.windows(SHINGLE_WORDS)
        bounds = np.searchsorted(starts, part.bounds)
        some = np.flatnonzero(np.diff(bounds))
        bands = np.zeros((BANDS, len(some)), np.uint64)
        for i in range(BANDS * BAND_HASHES if len(some) else 0):
            # Products with odd numbers put the shingles in another order each time.
            least = np.minimum.reduceat(shingles * _ORDERS[i], bounds[:-1][some])
            bands[i // BAND_HASHES] = texthash.mix(bands[i // BAND_HASHES] + least + np.uint64(i))
        rows = iter(bands.T.view(np.int64).tolist())
        yield from (next(rows) if n else [] for n in np.diff(bounds).tolist())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each text, a hash of the text, and the normalised hash and the words of each line."""
    spaces, symbols = str.maketrans("", "", _SPACE), str.maketrans("", "", "#*$%&|<>")
    digits = str.maketrans("123456789", "000000000")
    for batch in batches:
        counts, copies, all_lines = [], [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            words = text.encode().split()  # bytes are split at ASCII white space alone
            places = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip(_SPACE)]
            lines = [line for _, line in places]
            counts.append((
                len(words), len(text.translate(spaces)), len(text) - len(text.translate(symbols)),
                len(lines) - len(set(lines)), _repeated(words),
            ))
            copies.append(_hash(text.encode()))
            split = [line.lower().translate(digits).encode().split() for line in lines]
            all_lines.append([{"line": _hash(b" ".join(line)), "words": len(line), "at": i} for (i, _), line in zip(places, split)])
        columns = list(zip(*counts)) if counts else [()] * len(_COUNTS)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in (ROW, "doc_id", "host")], *[pa.array(c, pa.int64()) for c in columns], pa.array(copies, pa.int64()),
             pa.array(list(_bands(batch.column("text").to_pylist())), pa.list_(pa.int64())), pa.array(all_lines, _LINES)],
            names=[ROW, "doc_id", "host", *_COUNTS, "copy", "bands", "lines"],
        )


def _kin(rows: DataFrame) -> DataFrame:
    """``(host, copy, kin)`` of the texts that have related ones; ``kin`` is the least text they share a band with."""
    bands = rows.select("host", "copy", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("host", "band").agg(F.min("copy").alias("kin"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    return bands.join(shared, ["host", "band"]).groupBy("host", "copy").agg(F.min("kin").alias("kin"))


def _decided(docs: DataFrame, host: str) -> DataFrame:
    """The columns of ``judged`` by row key, with the places of the boilerplate lines in ``dropped``."""
    schema = f"{ROW} long, doc_id long, host string, " + "".join(f"{c} long, " for c in _COUNTS) + "copy long, bands array<long>, lines array<struct<line:long,words:long,at:int>>"
    rows = store(
        docs.select(row_key(docs).alias(ROW), F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
        .mapInArrow(_counted, schema), "document_lines",
    )
    lines = rows.select(ROW, "host", "copy", F.inline("lines"))
    # Distinct rows come first, so that a line found everywhere is reduced before it is gathered.
    held = lines.select("host", "line", "copy").distinct()
    often = held.groupBy("host", "line").agg(F.count("*").alias("held")).where(F.col("held") > MOST_TEXTS).select("host", "line")
    frequent = (
        held.join(often, ["host", "line"]).join(_kin(rows), ["host", "copy"], "left")
        .select("host", "line", F.coalesce("kin", "copy").alias("kin")).distinct()
        .groupBy("host", "line").agg(F.count("*").alias("held")).where(F.col("held") > MOST_TEXTS).select("host", "line")
    )
    removed = lines.join(frequent, ["host", "line"]).groupBy(ROW).agg(F.sum("words").alias("n_removed"), F.collect_list("at").alias("dropped"))
    return (
        rows.select(ROW, "doc_id", *_COUNTS).join(removed, ROW, "left").fillna(0, ["n_removed"])
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_removed") >= LEAST_LEFT * F.col("n_words")))
    )


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: its counts, ``n_removed`` (words in boilerplate lines), ``base_failed`` and ``kept``.

    Lines are compared in lower case, with single spaces and all digits alike.  A host's
    documents are counted once per group of like texts, so copies and near copies of a
    document do not turn its lines into boilerplate.  A missing or empty text has no words and fails.  Documents
    without a host share one.  Repeated rows are judged each.
    """
    return _decided(docs, host).drop(ROW, "dropped")


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the lines at the given places."""
    out = []
    for text, places in zip(texts.to_pylist(), dropped.to_pylist()):
        gone = set(places or ())
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
    return pa.array(out, pa.string())


def cleaned(docs: DataFrame, host: str = "source") -> DataFrame:
    """All documents without their boilerplate lines, and whether they pass in ``kept``.

    The other lines stay as they are, blank ones too.  A missing text stays missing, an
    empty one empty; a text of nothing but boilerplate becomes empty.
    """
    rows = keyed(docs)
    decided = _decided(rows, host).select(F.col(ROW).alias("_row"), F.col("dropped").alias("_dropped"), F.col("kept").alias("_kept"))
    joined = rows.join(decided, row_key(rows) == decided["_row"])
    return with_text(joined, _without("text", "_dropped")).select(*docs.columns, F.col("_kept").alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines."""
    return cleaned(docs).where("kept").select(*docs.columns)
