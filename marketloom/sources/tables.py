"""Versioned Parquet tables with all-or-nothing commits.

Plain Parquet has no transactions: overwriting a folder deletes the old
files before the new ones exist, and a job that dies half way leaves a
half-written table.  Each table here is a folder of immutable versions::

    <root>/<table>/v0000000001/part-*.parquet
    <root>/<table>/_commits/0000000001.json

A version is written in full, read back and checked, and only then made
visible by creating its commit file (an atomic rename).

Keyed tables (raw tables replaced key by key) are bucketed: rows are
hash-bucketed by key and a version's commit lists one folder per bucket.
A write that replaces some keys rewrites only the buckets holding them
and lists the other buckets' folders from the previous version, so the
cost of a commit follows the keys it touches, not the table size.

Versions that follow each other can be written in one go: each row then says from
which version on it belongs to the table and from which it no longer does, and a
version becomes visible by its commit file alone.  Readers always
open the newest committed version, so they never see a partial write; a
failed check leaves the previous version current.  Commit files carry
small properties (for example how far a replay got), which is what lets
an interrupted job resume.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketloom.sources import fs

COMMITS = "_commits"
# First version that holds a row and first one that no longer does; NULL sets no limit.
SINCE, UNTIL = "_since", "_until"


class Warehouse:
    """A root folder holding named tables such as ``raw.yahoo_prices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Called as hook(table, version_path) right before any commit; a
        # hook that raises simulates a crash between writing and committing.
        self.before_commit_hook: Callable[[str, str], None] | None = None
        # Version folders this object wrote, per table: the only ones it may remove.
        self._written: dict[str, list[str]] = {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self.table_path(name)}/{COMMITS}"

    def commits(self, name: str) -> list[dict]:
        """All commits of a table, oldest first."""
        out = []
        for entry in fs.list_names(self.spark, self._commit_dir(name)):
            if entry.endswith(".json") and not entry.startswith("."):
                out.append(json.loads(fs.read_text(self.spark, f"{self._commit_dir(name)}/{entry}")))
        return sorted(out, key=lambda c: c["version"])

    def current(self, name: str) -> dict | None:
        """The newest committed version's commit record, or None."""
        names = [n for n in fs.list_names(self.spark, self._commit_dir(name)) if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return None
        newest = max(names, key=lambda n: int(n.split(".")[0]))
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir(name)}/{newest}"))

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The current version of a table.

        With ``schema``, a table that was never written reads as an empty
        DataFrame of that schema; without it, as None.
        """
        commit = self.current(name)
        if commit is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if "buckets" in commit:
            return self.read_buckets(name, None, schema, commit)
        if commit.get("format") == "csv":
            return reader.option("header", True).csv(commit["path"])
        if commit.get("spans_to"):
            return self._rows_of_version(commit, schema or StructType.fromJson(json.loads(commit["schema"])), [commit["path"]])
        return reader.parquet(commit["path"])

    def _rows_of_version(self, commit: dict, schema: StructType, paths: Iterable[str]) -> DataFrame:
        """Rows of the files that belong to the commit's version."""
        limits = [StructField(SINCE, LongType()), StructField(UNTIL, LongType())]
        rows = self.spark.read.schema(StructType([*schema.fields, *limits])).parquet(*paths)
        begun = F.col(SINCE).isNull() | (F.col(SINCE) <= commit["version"])
        lasts = F.col(UNTIL).isNull() | (F.col(UNTIL) > commit["version"])
        return rows.filter(begun & lasts).select(schema.fieldNames())

    def read_buckets(
        self, name: str, buckets: Iterable[int] | None, schema: StructType | None = None, commit: dict | None = None
    ) -> DataFrame:
        """Rows of the listed buckets of a bucketed table (all buckets for None)."""
        commit = commit or self.current(name)
        manifest = (commit or {}).get("buckets", {})
        wanted = manifest if buckets is None else {str(b): manifest[str(b)] for b in buckets if str(b) in manifest}
        table_schema = schema or (StructType.fromJson(json.loads(commit["schema"])) if commit and "schema" in commit else None)
        if not wanted:
            return self.spark.createDataFrame([], table_schema)
        if commit.get("spans_to"):
            return self._rows_of_version(commit, table_schema, wanted.values())
        return self.spark.read.schema(table_schema).parquet(*wanted.values())

    def _next_version(self, name: str) -> int:
        taken = [0]
        for entry in fs.list_names(self.spark, self.table_path(name)):
            if entry.startswith("v") and entry[1:].isdigit():
                taken.append(int(entry[1:]))
        for entry in fs.list_names(self.spark, self._commit_dir(name)):
            stem = entry.split(".")[0]
            if stem.isdigit():
                taken.append(int(stem))
        return max(taken) + 1

    def release_superseded(self, name: str) -> None:
        """Remove folders of versions this object wrote that the current version no longer uses.

        Only versions written through this object (in this run) are
        touched; bucket folders still listed by the current version stay.
        Call it once no DataFrame of this run reads an older version.
        """
        current = self.current(name)
        if current is None:
            return
        in_use = set(current.get("buckets", {}).values()) or {current["path"]}
        remaining = []
        for path in self._written.get(name, []):
            if path == current["path"]:
                remaining.append(path)
                continue
            used = [p for p in in_use if p.startswith(path + "/")]
            if not used:
                fs.delete_tree(self.spark, path)
                continue
            for entry in fs.list_names(self.spark, path):
                if entry.startswith("_bucket=") and f"{path}/{entry}" not in in_use:
                    fs.delete_tree(self.spark, f"{path}/{entry}")
            remaining.append(path)
        self._written[name] = remaining

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        check: Callable[[DataFrame], None] | None = None,
        properties: dict | None = None,
        sort_within: list[str] | None = None,
        before_commit: Callable[[str], None] | None = None,
        fmt: str = "parquet",
    ) -> dict:
        """Write ``df`` as the table's next version and commit it.

        ``check`` receives the written data read back from storage and
        raises to refuse the commit; the uncommitted files are then
        removed and the previous version stays current.  ``sort_within``
        orders rows inside each file so Parquet statistics prune scans on
        those columns.  ``before_commit`` is called with the version path
        just before the commit becomes visible (used to simulate a crash
        between writing and committing).
        """
        version = self._next_version(name)
        path = f"{self.table_path(name)}/v{version:010d}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        if fmt == "csv":
            out.write.mode("errorifexists").option("header", True).csv(path)
            written = self.spark.read.schema(df.schema).option("header", True).csv(path)
        else:
            out.write.mode("errorifexists").parquet(path)
            written = self.spark.read.schema(df.schema).parquet(path)
        if check is not None:
            try:
                check(written)
            except Exception:
                fs.delete_tree(self.spark, path)
                raise
        if before_commit is not None:
            before_commit(path)
        if self.before_commit_hook is not None:
            self.before_commit_hook(name, path)
        record = {"version": version, "path": path, "table": name, "format": fmt}
        record.update(properties or {})
        return self._commit(name, version, record)

    def _commit(self, name: str, version: int, record: dict) -> dict:
        self._note_written(name, record["path"])
        fs.mkdirs(self.spark, self._commit_dir(name))
        fs.write_text(self.spark, f"{self._commit_dir(name)}/{version:010d}.json", json.dumps(record, default=str))
        return record

    def _note_written(self, name: str, path: str) -> None:
        written = self._written.setdefault(name, [])
        if path not in written[-1:]:
            written.append(path)

    def write_steps(
        self,
        name: str,
        df: DataFrame,
        steps: int,
        *,
        bucket: Column | None = None,
        replaced: Iterable[int] | None = None,
        properties: dict | None = None,
        sort_within: list[str] | None = None,
        distinct: list[str] | None = None,
    ) -> Callable[[int], dict]:
        """Write the rows of the table's next ``steps`` versions at once; the function returned commits them one by one.

        Steps count from 1.  ``_since`` and ``_until`` of ``df`` are the
        step that adds a row and the one that removes it, NULL for none.  ``commit(step)`` only
        writes a commit file; call it for every step in order.  With ``bucket``, the
        ``replaced`` buckets are written, as in :meth:`write_buckets`.
        """
        first = self._next_version(name)
        path = f"{self.table_path(name)}/v{first:010d}"
        self._note_written(name, path)
        stored = df.drop(SINCE, UNTIL).schema
        rows = df.withColumns({c: (F.col(c) + (first - 1)).cast("long") for c in (SINCE, UNTIL)})
        record = {"path": path, "table": name, "format": "parquet", "schema": stored.json(), "spans_to": first + steps - 1, **(properties or {})}
        if bucket is None:
            rows.write.mode("errorifexists").parquet(path)
        else:
            self._write_bucket_files(path, rows, bucket, rows.columns, sort_within, distinct)
            record["buckets"] = self._kept_buckets(name, replaced) | self._bucket_folders(path)

        def commit(step: int) -> dict:
            if self.before_commit_hook is not None:
                self.before_commit_hook(name, path)
            version = first + step - 1
            return self._commit(name, version, record | {"version": version})

        return commit

    def unfinished_buckets(self, name: str) -> list[int]:
        """Buckets that hold rows of steps which were never committed; the table's next write must replace them."""
        current = self.current(name) or {}
        if (current.get("spans_to") or 0) <= current.get("version", 0):
            return []
        return [int(b) for b, path in current.get("buckets", {}).items() if path.startswith(current["path"] + "/")]

    def _kept_buckets(self, name: str, replaced: Iterable[int] | None) -> dict[str, str]:
        """Folders of the current version's buckets that are not replaced."""
        gone = None if replaced is None else {str(b) for b in replaced}
        return {} if gone is None else {b: p for b, p in (self.current(name) or {}).get("buckets", {}).items() if b not in gone}

    def _bucket_folders(self, path: str) -> dict[str, str]:
        return {e.split("=", 1)[1]: f"{path}/{e}" for e in fs.list_names(self.spark, path) if e.startswith("_bucket=")}

    @staticmethod
    def _write_bucket_files(
        path: str, df: DataFrame, bucket: Column, columns: list[str], sort_within: list[str] | None, distinct: list[str] | None, placed: bool = False
    ) -> None:
        out = df.withColumn("_bucket", bucket)
        if not placed:
            # A bucket is written by as many tasks as its keys need, not by one.
            out = out.repartition("_bucket", *(sort_within or [])[:1])
        if distinct:
            # Copies of a row are in the same task by now: removing them here takes no shuffle of its own.
            out = out.dropDuplicates(["_bucket", *distinct])
        if sort_within:
            out = out.sortWithinPartitions("_bucket", *sort_within)
        out.select(*columns, "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(path)

    def write_buckets(
        self,
        name: str,
        df: DataFrame,
        bucket: Column,
        replaced: Iterable[int] | None,
        *,
        columns: list[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        properties: dict | None = None,
        sort_within: list[str] | None = None,
        distinct: list[str] | None = None,
        placed: bool = False,
        before_commit: Callable[[str], None] | None = None,
    ) -> dict:
        """Commit ``df`` as the new content of the ``replaced`` buckets.

        ``bucket`` computes each row's bucket; ``df`` must hold every row
        of the replaced buckets (and only those).  Buckets not replaced
        keep their folders from the current version; ``None`` replaces
        all of them.  A replaced bucket left without rows disappears.
        Only ``columns`` are stored (all by default), so ``bucket`` may use
        others.  ``check`` receives the new rows read back, as in :meth:`write`.
        Of rows that agree in the ``distinct`` columns, which include the first of ``sort_within``, one is stored.
        Rows read from a table with the same buckets are ``placed``: each task then writes
        those it has read, without a shuffle and in no more files than there were.
        """
        kept = self._kept_buckets(name, replaced)
        # Kept buckets may hold rows of several versions.
        spans = self.current(name).get("spans_to") if kept else None
        version = self._next_version(name)
        path = f"{self.table_path(name)}/v{version:010d}"
        stored = df.select(columns or df.columns).schema
        self._write_bucket_files(path, df, bucket, stored.fieldNames(), sort_within, distinct, placed)
        if check is not None:
            try:
                check(self.spark.read.schema(stored).parquet(path))
            except Exception:
                fs.delete_tree(self.spark, path)
                raise
        manifest = kept | self._bucket_folders(path)
        if before_commit is not None:
            before_commit(path)
        if self.before_commit_hook is not None:
            self.before_commit_hook(name, path)
        record = {"version": version, "path": path, "table": name, "buckets": manifest, "schema": stored.json(), "spans_to": spans}
        record.update(properties or {})
        return self._commit(name, version, record)
