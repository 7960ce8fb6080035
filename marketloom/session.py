"""Where jobs keep their tables, and the session settings they expect."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, from ``spark.checkpoint.dir``.

    Written tables and reliable checkpoints go there so that a lost
    executor never takes data with it.  The setting belongs to the
    cluster; this library only reads it.  A session that runs in one
    process on this machine gets a temporary folder if it has none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="marketloom-")
        spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_warehouse_root(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named warehouse folder under the shared folder."""
    return f"{shared_folder(spark)}/marketloom/{label}-{uuid.uuid4().hex[:12]}"


# Settings the plans are tuned for.  Adaptive execution re-plans joins at
# run time (broadcasting a side only once its real size is known to be
# small), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Grouped pandas functions run in executor-side Python workers, which
    must import this package.  When it is not installed on the cluster,
    a zip of it is written to the shared folder and added with
    ``addPyFile``, which hands it to every executor.
    """
    import io
    import os
    import zipfile

    from marketloom.sources import fs

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("marketloom", os.path.relpath(full, root)))
    archive = f"{shared_folder(spark)}/marketloom/pyfiles-{uuid.uuid4().hex[:12]}/marketloom.zip"
    fs.write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
