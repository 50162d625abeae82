"""Small file-system operations through Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, which is what the
commit markers of :mod:`marketlens.sources.refresh` rely on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder with all that it holds."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def create_text(spark: SparkSession, path: str, content: str) -> bool:
    """Create ``path`` holding ``content``; False if it already exists (never overwrites)."""
    fs, p = _path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        if fs.exists(p):
            return False
        raise
    _fill(out, content)
    return True


def replace_text(spark: SparkSession, path: str, content: str) -> None:
    """Write ``content`` to ``path``, whatever it holds."""
    fs, p = _path(spark, path)
    _fill(fs.create(p, True), content)


def _fill(out, content: str) -> None:
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of a file, or of the files in a folder; empty if there is none."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted((str(s.getPath().getName()), int(s.getLen()), int(s.getModificationTime())) for s in fs.listStatus(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
