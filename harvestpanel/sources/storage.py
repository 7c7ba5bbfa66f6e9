"""Where jobs keep the tables they write, and how they write them.

Jobs never delete data. A table that is "replaced" gets a new numbered
version folder next to the old ones, and readers take the newest complete
version (the one whose ``_SUCCESS`` marker exists). Tables that grow batch
by batch are folders of per-batch parts, so an interrupted load resumes from
the first batch without a marker and re-applying a batch changes nothing.

The shared folder is taken from the session: ``spark.checkpoint.dir`` (the
same folder Spark uses for ``checkpoint()``). Only a local session without
that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")
_BATCH = re.compile(r"^batch=(\d+)\.(\w+)$")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, making the folder it goes to."""
    fs, old = _jvm_path(spark, source)
    _, new = _jvm_path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is absent)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which
    also becomes its checkpoint folder. A cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that all "
                "executors share"
            )
        root = tempfile.mkdtemp(prefix="harvestpanel-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, under the shared root."""
    return f"{shared_root(spark)}/harvestpanel/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder.

    Used where later steps read the same rows twice and must see identical
    values (for example positions that depend on physical order). The rows
    are cached while the checkpoint is written, so they are computed once
    rather than once for the eager count and again for the write.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def open_store(spark: SparkSession, job: str, root: str | None = None) -> TableStore:
    """The tables under ``root``, which a later run replaces or continues, or else new ones."""
    return TableStore(spark, root or new_run_folder(spark, job))


class TableStore:
    """Versioned and batched tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Versioned tables ---------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        out = []
        for child in list_children(self.spark, self.table_path(name)):
            m = _VERSION.match(child)
            if m and is_complete(self.spark, f"{self.table_path(name)}/{child}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version")
        return f"{self.table_path(name)}/v={versions[-1]:06d}"

    def replace(
        self, name: str, df: DataFrame, schema=None, partition_by=None
    ) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and read it back.

        With ``schema`` the columns are cast to it first, so the stored
        table is typed the same way however the rows were computed.
        """
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])
        # Number after every folder present, committed or left by a failed
        # write, so no existing folder is ever written into again.
        taken = [
            int(m.group(1))
            for m in map(_VERSION.match, list_children(self.spark, self.table_path(name)))
            if m
        ]
        target = f"{self.table_path(name)}/v={max(taken, default=0) + 1:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        """The current version; ``schema`` is needed only where it may have no rows."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.current_path(name))

    # Batched tables -----------------------------------------------------
    def _committed_parts(self, name: str, batch: int | None = None) -> dict[int, str]:
        """Paths of the committed parts, or of that of one ``batch`` only."""
        parts = {}
        for child in sorted(list_children(self.spark, self.table_path(name))):
            m = _BATCH.match(child)
            path = f"{self.table_path(name)}/{child}"
            if not m or batch not in (None, int(m.group(1))):
                continue
            if int(m.group(1)) not in parts and is_complete(self.spark, path):
                parts[int(m.group(1))] = path
        return parts

    def applied_batches(self, name: str) -> list[int]:
        """Batches whose part has been committed, in order."""
        return sorted(self._committed_parts(name))

    def append_batch(self, name: str, batch: int, df: DataFrame) -> bool:
        """Commit ``df`` as part ``batch``; a committed part is left alone.

        Each attempt writes its own folder, so a part left unfinished by a
        stopped run is ignored rather than overwritten. Returns True when
        the part was written now.
        """
        if self._committed_parts(name, batch):
            return False
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(
            f"{self.table_path(name)}/batch={batch:06d}.{attempt}"
        )
        return True

    def read_batch(self, name: str, batch: int, schema) -> DataFrame:
        """One committed part of a batched table."""
        return self.spark.read.schema(schema).parquet(self._committed_parts(name, batch)[batch])

    def read_batches(self, name: str, schema) -> DataFrame:
        """All committed parts of a batched table (empty if none)."""
        paths = [p for _, p in sorted(self._committed_parts(name).items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
