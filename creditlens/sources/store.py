"""Output folders owned by the library.

Jobs that write tables (cleaned tables, quarantines, report runs, incremental loads)
write under one shared folder: the cluster's ``spark.checkpoint.dir``, read from the
session.  Each job gets its own namespace below ``<checkpoint dir>/creditlens/``; the
library only ever replaces folders inside that namespace, never a path it was given.

A table counts as complete only once Spark's commit protocol has written its
``_SUCCESS`` marker, so a job that stops part way leaves a folder that the next run
recognises as partial and replaces.
"""

from __future__ import annotations

import hashlib
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMESPACE = "creditlens"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully committed."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _commits(spark: SparkSession, path: str) -> list[str]:
    """Finished writes of a small text file, oldest first: ``<name>.<number>`` beside ``path``."""
    folder, _, name = path.rpartition("/")
    found = (x.rpartition(".") for x in list_names(spark, folder))
    return sorted(f"{folder}/{stem}.{number}" for stem, _, number in found if stem == name and number.isdigit())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder written by the library its final place, in one step on file systems that rename folders so."""
    old, fs = _hadoop_path(spark, source)
    new, _ = _hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise RuntimeError(f"{source} can't be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Commit the content of a small text file.

    Each write gets the next number and appears by one rename to a new name; nothing is
    deleted, so a stop at any point leaves the last finished write readable.
    """
    done = _commits(spark, path)
    number = int(done[-1].rpartition(".")[2]) + 1 if done else 1
    draft, fs = _hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, _hadoop_path(spark, f"{path}.{number:012d}")[0]):
        raise RuntimeError(f"another job committed {path} at the same time")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The last committed content of a small text file, None before the first."""
    done = _commits(spark, path)
    if not done:
        return None
    p, fs = _hadoop_path(spark, done[-1])
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def content_tag(table: DataFrame) -> str:
    """A name for the state of a table's files: it changes when files are added, removed or rewritten.

    Reads no column, only each file's path, size, time and number of rows.
    """
    facts = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = table.select(*facts).groupBy("file_path", "file_size", "file_modification_time").count()
    n, mixed = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{n}-{mixed or 0}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh local folder is taken
    and registered as the checkpoint folder; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="creditlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Used where one intermediate feeds several actions: each action reads the written
    copy instead of recomputing its shuffles, and a lost executor costs a re-read.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder of ``job`` for the given input locations."""
    tag = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{NAMESPACE}/{job}/{tag}"


def replace_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    """Write ``df`` as the complete content of an owned table folder, replacing it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def stored(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to an owned table and return the table read back.

    Reading back cuts the lineage: later actions start from the written files, so a
    lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    replace_table(df, path, partition_by)
    return read_table(spark, path)


def measured(df: DataFrame) -> DataFrame:
    """``df`` written once to a new table below the shared folder and read from there.

    Spark knows the size of a table, but not that of a checkpoint or a filter's result. So it joins a small ``df``
    without shuffling the other side, and shuffles both once ``df`` has grown too large for that.
    """
    return stored(df, f"{shared_dir(df.sparkSession)}/{NAMESPACE}/measured/{uuid4().hex}")
