"""Small file-system helpers over the Hadoop FileSystem API.

Warehouse tables live on whatever file system the cluster shares (HDFS,
an object store, or a local disk in tests).  Spark already ships the
Hadoop client, so these helpers reach it through the session instead of
assuming a local path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _path(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of the entries directly under ``path``, or of the file itself."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((str(s.getPath().getName()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` so that readers see all of it or nothing.

    The bytes go to a hidden sibling first and are renamed into place;
    rename is atomic on HDFS and POSIX file systems.  The target must
    not exist yet, which also stops a second writer from committing the
    same name.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), "." + target.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small binary file (parents created), replacing nothing."""
    fs, target = _fs(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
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


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself (never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
