"""Where jobs keep intermediate and output tables, and small file-system helpers.

Jobs write intermediate tables (levels of a fit, stream sinks, exports) under
the shared folder named by ``spark.checkpoint.dir``.  The setting is read from
the session.  Only when it is unset and Spark runs in local mode is a fresh
private folder created and registered; on a cluster an unset setting is an
error, because a machine-local folder would not survive the loss of an
executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/nextitem/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the plain files directly inside ``folder`` (subfolders skipped), sorted."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        raise FileNotFoundError(folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isFile())


def has_file(spark: SparkSession, folder: str, ending: str = "") -> bool:
    """Whether a plain file directly inside ``folder`` ends in ``ending``; stops at the first one."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        raise FileNotFoundError(folder)
    found = fs.listStatusIterator(hpath)
    while found.hasNext():
        status = found.next()
        if status.isFile() and status.getPath().getName().endswith(ending):
            return True
    return False


def folder_depth(spark: SparkSession, folder: str) -> int:
    """How many names the full path of ``folder`` has, with the host if there is one (see ``path_depth``)."""
    fs, hpath = _fs_and_path(spark, folder)
    return len(re.sub(PATH_START, "", fs.makeQualified(hpath).toString()).split("/"))


# What comes before the first name of a full path.
PATH_START = "^[^/:]+:/+"


def path_depth(path: Column) -> Column:
    """How many names a full path has, as ``folder_depth`` counts them."""
    return F.size(F.split(F.regexp_replace(path, PATH_START, ""), "/"))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders directly inside ``folder``, sorted; empty if it is missing."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a table folder was fully written (its commit marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a parquet table, replacing the folder, and return the table read back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the checkpoint folder and return it read back.

    Cuts the lineage and computes the plan exactly once, for tables that
    several later steps read.
    """
    return write_table(df, new_run_dir(df.sparkSession, name))


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Lets ``write`` fill a new folder and puts it at ``path`` once it is complete.

    Until then, and if ``write`` fails, the folder that was at ``path`` stays as it is. Afterwards it
    lies beside the new one as ``<path>.before-<id>``, until its owner removes it.
    """
    path, tag = path.rstrip("/"), uuid.uuid4().hex[:12]
    fresh, former = f"{path}.new-{tag}", f"{path}.before-{tag}"
    write(fresh)
    fs, target = _fs_and_path(spark, path)
    at = lambda name: _fs_and_path(spark, name)[1]
    replaces = bool(fs.exists(target))
    if replaces and not fs.rename(target, at(former)):
        raise OSError(f"could not set {path} aside; the new files are in {fresh}")
    if not fs.rename(at(fresh), target):
        if replaces:
            fs.rename(at(former), target)
        raise OSError(f"could not put the new files from {fresh} at {path}")
