"""A lasting index of long passages that grows by batches of documents.

The index is a family of levels in a shared folder. A new batch gets sorted runs of its own
(see ``repeated_spans``), which are compared with the runs of all levels that have the same
anchors, and then becomes the smallest level. While the two smallest levels are of about
equal size they are merged, so there are only logarithmically many, and each run is
rewritten logarithmically often. Merged levels are bucketed by anchor: a later batch is
joined to them where they lie, and only runs that it shares an anchor with are moved.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeated_spans import RUNS, cut_spans, found_spans, index_batch, scan_batch
from quarry.session import list_folders, read_marker, write_marker


class RepeatIndex:
    """Finds passages of 200 bytes that recur within or between batches of documents.

    ``folder`` must be reachable from every executor; an index that is there already is
    continued. A batch counts once it is complete: after a failure, add it again. Levels that
    a merge has replaced stay in the folder. One program at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _state(self) -> dict:
        """Folders of all batches and, largest first, the levels as of the last complete batch."""
        for name in sorted(list_folders(self.spark, self.folder), reverse=True):
            state = read_marker(self.spark, f"{self.folder}/{name}/state.json")
            if state is not None:
                return json.loads(state)
        return {"batches": [], "levels": []}

    def levels(self) -> list[dict]:
        """The path, number of runs and number of buckets (0: not merged yet) of each level."""
        return self._state()["levels"]

    def _read(self, level: dict) -> DataFrame:
        if not level["buckets"]:
            return self.spark.read.schema(RUNS).parquet(level["path"]).filter(F.col("anchor").isNotNull())
        name = "repeat_level_" + hashlib.sha1(level["path"].encode()).hexdigest()
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE TABLE {name} ({RUNS}) USING parquet CLUSTERED BY (anchor) "
                           f"INTO {level['buckets']} BUCKETS LOCATION '{level['path']}'")
        return self.spark.table(name)

    def _merge(self, levels: list[dict], path: str) -> dict:
        """One level of two. Of equal runs it keeps one, as both have been reported."""
        both = self._read(levels[0]).unionByName(self._read(levels[1]))
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        kept = ("doc_id", "first", "last", "before", "after")
        merged = both.groupBy("anchor", "content").agg(
            F.sum("copies").cast("int").alias("copies"), F.min(F.struct(*kept)).alias("kept"))
        (merged.select("anchor", "content", "copies", *(f"kept.{c}" for c in kept)).repartition(buckets, "anchor")
         .write.option("path", path).bucketBy(buckets, "anchor").sortBy("anchor", "content")
         .saveAsTable("repeat_level_" + hashlib.sha1(path.encode()).hexdigest()))
        level = {"path": path, "buckets": buckets}
        return level | {"runs": self._read(level).count()}

    def add(self, docs: DataFrame, corpus: DataFrame | None = None) -> None:
        """Compare ``docs`` (doc_id, text) with each other and with all earlier batches.

        Ids must be unique over all batches; rows without an id are left out. ``corpus`` has
        the documents of all batches, these included, and may be left out for the first. Only
        texts at the border of a repeat are used from it; bucketed by doc_id, it is not shuffled.
        """
        state = self._state()
        if state["batches"] and corpus is None:
            raise ValueError("corpus is needed to compare a batch with earlier ones")
        folder = f"{self.folder}/batch-{len(state['batches']) + 1:08d}-{uuid.uuid4().hex}"
        own = index_batch(docs, folder)
        runs, anchors = own, own.select("anchor").distinct()
        for level in state["levels"]:
            runs = runs.unionByName(self._read(level).join(anchors, "anchor", "left_semi"))
        scan_batch(runs, docs if corpus is None else corpus, folder)
        levels = [*state["levels"], {"path": f"{folder}/runs", "buckets": 0, "runs": own.count()}]
        while len(levels) > 1 and levels[-2]["runs"] <= 2 * levels[-1]["runs"]:
            levels[-2:] = [self._merge(levels[-2:], f"{folder}/level-{len(levels) - 1}")]
        write_marker(self.spark, f"{folder}/state.json",
                     json.dumps({"batches": [*state["batches"], folder], "levels": levels}))

    def spans(self) -> DataFrame:
        """Where documents of any batch repeat: doc_id and spans, as ``found_spans`` returns them."""
        folders = self._state()["batches"]
        if not folders:
            raise ValueError("nothing has been added to the index")
        return found_spans(self.spark, folders)

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """``docs``, of any batches, without the passages that recur in the index; see ``cut_spans``."""
        return cut_spans(docs, self.spans())
