"""Secret scan with corpus-wide ownership of each candidate value.

A credential that many owners publish is an example copied from documentation; one that
only a single owner holds looks live.  Fixed patterns find the usual forms.  Other long
random-looking strings count as secrets only when their value belongs to few owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from marketlens.llm import spans
from marketlens.llm.tables import ROW, keyed, row_key, store, with_text

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
#: Other candidates: 24 or more characters that mix digits, small and capital letters.
_RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
#: A value held by more owners than this is a widely copied example.
MOST_OWNERS = 2

MASK = "[SECRET]"


def _secret(order: int, span: Column) -> Column:
    """The secret itself: the assigned value, or the whole match."""
    return F.regexp_extract(span["value"], _ASSIGN, 2) if order == 0 else span["value"]


def _of_kind(text: Column, order: int, pattern: str) -> Column:
    all_spans = spans.found(text, pattern)
    if order == 0:
        all_spans = F.filter(all_spans, lambda s: F.length(_secret(order, s)) >= 8)
    return F.transform(all_spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"), F.xxhash64(_secret(order, s)).alias("value")
    ))


def _candidates(text: Column) -> Column:
    """All spans of a text with the order of their kind and a hash of the secret value."""
    return F.array_sort(F.concat(*[_of_kind(text, i, p) for i, p in enumerate((_ASSIGN, _ACCESS, _HEX, _RANDOM))]))


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan(docs: DataFrame, owner: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` and ``found`` (its spans).

    ``found`` holds structs of ``start``, ``kind`` (index in ``KINDS``), ``end``, ``value``
    (a hash) and ``live``.  Pattern matches always stay; random-looking strings are kept
    only outside of them and only if live.  Each different text counts for one owner, so
    copies of a document do not turn its secrets into examples.  A missing text is empty,
    a missing owner is not counted as one.
    """
    scanned = store(docs.select(
        row_key(docs).alias("row"), F.col("doc_id"), F.col(owner).cast("string").alias("owner"),
        F.xxhash64("text").alias("copy"), _candidates(F.coalesce("text", F.lit(""))).alias("found"),
    ), "secret_candidates")
    each = scanned.select("row", "owner", "copy", F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
    # Distinct rows come first, so that a value copied everywhere is reduced before it is gathered.
    owners = each.groupBy("value", "copy").agg(F.min("owner").alias("owner")).groupBy("value", "owner").agg(F.lit(1).alias("one"))
    live = owners.groupBy("value").agg((F.count("owner") <= MOST_OWNERS).alias("live"))
    found_spans = each.select("row", "value", "span.start", "span.kind", "span.end").join(live, "value")
    # A random-looking string must not reach into a pattern match before or after it.
    forth, back = W.partitionBy("row").orderBy("start", "kind"), W.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    base = lambda column: F.when(F.col("kind") < 3, F.col(column))
    before = F.coalesce(F.max(base("end")).over(forth.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    after = F.min(base("start")).over(back.rowsBetween(W.unboundedPreceding, -1))
    judged = (
        found_spans.withColumns({"before": before, "after": after})
        .where((F.col("kind") < 3) | (F.col("live") & (F.col("before") <= F.col("start")) & (F.coalesce("after", "end") >= F.col("end"))))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "live"))).alias("judged"))
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint,live:boolean>>")
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.col("row").alias(ROW), F.coalesce("judged", none).alias("found")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document with counts per kind, all spans as text, and live and copied secrets.

    Spans are written ``kind:start:end`` by start and kind, in code points.  ``base_sha256``
    covers the fixed patterns alone.  Documents without secrets have zeros and empty spans.
    """
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return scan(docs).select(
        "doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("found", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with live secrets masked in their texts; widely copied examples stay."""
    rows = keyed(docs)
    live = scan(rows).select(F.col(ROW).alias("_row"), F.filter("found", lambda s: s["live"]).alias("_spans")).where(F.size("_spans") > 0)
    joined = rows.join(live, row_key(rows) == live["_row"], "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(spans.masked(F.col("text"), F.col("_spans"), MASK))
    return with_text(joined, text).select(*docs.columns)
