"""Session helpers: a configured SparkSession, the shared work folder and a few
file-system checks on it.

Durable state (finished ranking rounds, stream sinks, merged tables) lives in
the folder that ``spark.checkpoint.dir`` names.  It must be shared by the driver
and all executors, so there is no default: a cluster sets it, or the session is
built with it.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "linkgraph", checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``checkpoint_dir`` is the shared folder for job state, where the cluster's
    own settings do not name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state; "
                           "set it for the cluster or pass checkpoint_dir to build_session")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the state and output of one run."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/linkgraph/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its scheme and host, as Spark's readers name it."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the entries of a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def finished_folders(spark: SparkSession, parent: str, prefix: str = "") -> list[str]:
    """Completely written folders below ``parent`` whose names start with ``prefix``, in the order of their names."""
    return [f"{parent}/{name}" for name in list_names(spark, parent)
            if name.startswith(prefix) and path_exists(spark, f"{parent}/{name}/_SUCCESS")]


def finished_folder(spark: SparkSession, parent: str, name: str) -> str | None:
    """The first completely written folder of a step that each attempt writes as ``name-<attempt>``."""
    return next(iter(finished_folders(spark, parent, f"{name}-")), None)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file that records that a step has finished.

    The text is written under another name first, so a reader finds the old
    record or the whole new one, also after a stop in between.
    """
    fs, final = _path(spark, path)
    _, draft = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, final, options)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, inputs: list[str], **parameters) -> None:
    """Tie a run's folder to its parameters and to the files of its inputs; fail if it belongs to others.

    A folder that is used again would otherwise return what it holds from the
    earlier run.  Files are told by name, size and time.
    """
    seen = hashlib.sha256()
    for path in inputs:
        fs, p = _path(spark, path)
        files = fs.listFiles(p, True) if fs.exists(p) else None
        found = []
        while files is not None and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}\n")
        seen.update("".join([path, "\n", *sorted(found)]).encode())
    claim = json.dumps({"parameters": parameters, "inputs": seen.hexdigest()}, sort_keys=True)
    marker = f"{folder}/_CLAIM"
    if not path_exists(spark, marker) or not read_marker(spark, marker):
        write_marker(spark, marker, claim)
    elif read_marker(spark, marker) != claim:
        raise ValueError(f"{folder} holds a run with other parameters or other input")


def publish_folder(spark: SparkSession, draft: str, final: str) -> None:
    """Give a finished folder its name; fails if that exists.  Both must lie on one file system."""
    _, source = _path(spark, draft)
    fs, target = _path(spark, final)
    if target.getParent() is not None:
        fs.mkdirs(target.getParent())
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, options)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Bytes of stored input per partition of a loop invariant.
PARTITION_BYTES = 64 * 1024 * 1024


def partitions_for_bytes(spark: SparkSession, size: int | None) -> int:
    """Partitions for data kept across rounds: about 64 MiB each, at least one per core.

    Cached and checkpointed data keep their partitioning for every round, so
    the count follows the data rather than the session's shuffle setting.  An
    unknown size falls back to ``spark.sql.shuffle.partitions``.
    """
    if size is None:
        return shuffle_partitions(spark)
    return max(spark.sparkContext.defaultParallelism, -(-int(size) // PARTITION_BYTES))


def stored_size(spark: SparkSession, path: str) -> int:
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def plan_size(df) -> int | None:
    """Spark's size estimate of a DataFrame's optimized plan in bytes, or None when Spark has none."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return None if size >= 1 << 62 else size
