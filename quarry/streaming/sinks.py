"""Tables maintained from micro-batches, without a transactional table format.

Each micro-batch writes a new version ``v=<batch id>``, computed from the latest version
committed before it: a small listing as a whole, a keyed table only where the batch
changes it. A replayed batch (after a failure between the write and the stream's own
commit) rewrites the same version from the same base, so every batch is applied exactly
once. Readers take the newest version with a marker that it is complete. Old versions are
kept, which also makes every earlier state readable.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import list_folders, path_exists, read_marker, write_marker


class VersionedTable:
    """Versions of one small listing under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def versions(self) -> list[int]:
        found = []
        for name in list_folders(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` when given), or None."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))


class KeyedTable:
    """Rows by key, dealt to ``parts`` by a hash of it; a batch rewrites only the parts it touches.

    A version's folder holds the parts that its batch changed, and a list of the version in
    which each part was last written. Choose ``parts`` so that one part fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = 64):
        self.spark, self.path, self.key, self.parts = spark, path.rstrip("/"), key, parts

    def _folder(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def places(self, before: int | None = None) -> dict[int, int]:
        """The version that holds each part, as of the newest batch (older than ``before``)."""
        found = [int(name[2:]) for name in list_folders(self.spark, self.path) if name.startswith("v=")]
        for version in sorted((v for v in found if before is None or v < before), reverse=True):
            listed = read_marker(self.spark, f"{self._folder(version)}/places.json")
            if listed is not None:
                return {int(part): at for part, at in json.loads(listed).items()}
        return {}

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        paths = [f"{self._folder(version)}/part={part}" for part, version in sorted(places.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All rows as of the newest batch, or None before the first."""
        return self._read(self.places())

    def upsert(self, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        """A ``foreachBatch`` function that replaces touched parts by ``merge(their rows, batch)``."""
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

        def apply(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched = [row[0] for row in batch.select(part).distinct().collect()]
                places = self.places(before=batch_id)
                merged = merge(self._read({p: v for p, v in places.items() if p in touched}), batch)
                (merged.withColumn("part", part).repartition("part")
                 .write.mode("overwrite").partitionBy("part").parquet(self._folder(batch_id)))
                write_marker(self.spark, f"{self._folder(batch_id)}/places.json",
                             json.dumps(places | dict.fromkeys(touched, batch_id)))
            finally:
                batch.unpersist()

        return apply


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; re-raise failures."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
