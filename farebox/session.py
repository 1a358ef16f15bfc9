"""Session-level helpers: the shared scratch folder and file-system checks.

Scratch data (staged batches, lineage cuts) goes under the folder the cluster
names in ``spark.checkpoint.dir``; it is never a machine-local temporary
folder, so any executor can read what another wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local
    session without one gets a fresh folder, since there every task runs on
    this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that does not exist yet."""
    fs, from_path = _fs_path(spark, source)
    _, to_path = _fs_path(spark, target)
    fs.mkdirs(to_path.getParent())
    if not fs.rename(from_path, to_path):
        raise OSError(f"cannot move {source} to {target}")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file with ASCII text; it appears only when it is complete."""
    fs, hpath = _fs_path(spark, path)
    _, unfinished = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(unfinished, True)
    out.writeBytes(text)
    out.close()
    if not fs.rename(unfinished, hpath):
        raise OSError(f"cannot create {path}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (sorted)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """All Parquet files at or below ``path``, hidden ones left out (sorted)."""
    fs, hpath = _fs_path(spark, path)
    found, folders = [], [fs.getFileStatus(hpath)] if fs.exists(hpath) else []
    while folders:
        entry = folders.pop()
        if entry.isDirectory():
            folders += [s for s in fs.listStatus(entry.getPath()) if s.getPath().getName()[0] not in "._"]
        elif entry.getPath().getName().endswith(".parquet"):
            found.append(entry.getPath().toString())
    return sorted(found)


def total_file_bytes(spark: SparkSession, files) -> int:
    """Summed on-disk size of the given files."""
    total = 0
    for f in files:
        fs, hpath = _fs_path(spark, f)
        total += int(fs.getFileStatus(hpath).getLen())
    return total
