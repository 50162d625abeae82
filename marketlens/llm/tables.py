"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_run_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Column with a key of its own for each row; ids may be missing or repeated.
ROW = "row_key"
#: Field metadata that tells such a column from an input column of the same name.  It is stored with the table.
_MARK = "marketlens.row"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, and jobs
    that use the result several times do not compute it again.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_column(docs: DataFrame) -> str | None:
    """Name of the column with the row keys that ``keyed`` gave, if any."""
    return next((field.name for field in docs.schema if field.metadata.get(_MARK)), None)


def keyed(docs: DataFrame) -> DataFrame:
    """The rows with a column of row keys; rows that have one already stay as they are.

    The keys are written with the rows, because a plan that runs twice may number them
    differently.  An input column named like them stays, and the keys get a longer name.
    """
    if row_column(docs):
        return docs
    name = ROW
    while name in map(str.lower, docs.columns):
        name += "_"
    return store(docs.select("*", F.monotonically_increasing_id().alias(name, metadata={_MARK: True})), "keyed_rows")


def row_key(docs: DataFrame) -> Column:
    """The row keys, or new ones for a plan that reads the rows once."""
    name = row_column(docs)
    return docs[name] if name else F.monotonically_increasing_id()


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The rows with another text, and with its length in ``n_chars`` if they have that column."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def word_count(text: Column) -> Column:
    """Number of words of a text as long; a missing text has none."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))).cast("long")
