"""Session settings and the shared work folder used for lineage cuts and job outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this package is written for. AQE re-plans joins from runtime
# sizes (turning a shuffle join into a broadcast only when the measured side is small)
# and splits skewed join partitions, which the graph tables need: one node is the source
# of about a tenth of all edges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


# Rows that a shuffled part should hold at most, and the bytes that this many take on disk.
PART_ROWS = 1_000_000
PART_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "32m"}


@contextmanager
def parts_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside deal ``rows`` rows to as many tasks as it takes to keep each small.

    With a fixed number of parts, the memory of a task that groups or joins them grows with
    the table. The former settings hold again afterwards.
    """
    parts = "spark.sql.shuffle.partitions"
    wanted = {parts: str(max(int(spark.conf.get(parts)), -(-rows // PART_ROWS))), **PART_SIZES}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write per-round state, lineage cuts and their outputs below it, so it must be
    reachable from every executor (HDFS, object store or a shared mount).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # Local mode only: the one machine is the whole cluster, so a fresh local folder
        # is shared by every task.
        import tempfile

        folder = tempfile.mkdtemp(prefix="quarry-checkpoint-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint folder.

    Without ``run_id`` every call gets a fresh folder, so outputs of different runs never
    mix and nothing has to be deleted. Pass a stable ``run_id`` to let a stopped run resume.
    """
    return f"{checkpoint_folder(spark)}/quarry/{job}/{run_id or uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record that a step completed)."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
