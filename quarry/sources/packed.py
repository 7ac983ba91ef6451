"""Fixed-width little-endian binary records as a Spark data source (``format("packed_records")``).

A layout is a struct-style format: ``<`` then one letter per field, ``i`` for a signed
32-bit and ``q`` for a signed 64-bit integer, packed without padding (``<qq`` is 16 bytes,
``<ii`` 8, ``<iq`` 12). Column names come from the ``columns`` option.

* Writing: every task writes its partition as one file of whole records, converting each
  Arrow batch with one NumPy call; the job commits only when every task succeeded.
* Reading: files are cut into record-aligned byte ranges (``recordsPerSplit`` records
  each, by default about ``spark.sql.files.maxPartitionBytes``), so every task reads
  whole records only, and a file whose size is not a multiple
  of the record size fails the job. Files are opened through ``pyarrow.fs``, so the path
  may be local, HDFS or an object store, as long as every executor can reach it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)

_FIELD_TYPES = {"i": ("<i4", "int"), "q": ("<i8", "bigint")}
FORMAT_NAME = "packed_records"


def record_dtype(layout: str, names: list[str]):
    """NumPy dtype of one packed record."""
    import numpy as np

    if not layout.startswith("<") or any(c not in _FIELD_TYPES for c in layout[1:]):
        raise ValueError(f"unsupported layout {layout!r}: use '<' followed by 'i' or 'q' fields")
    if len(names) != len(layout) - 1:
        raise ValueError("one column name is needed per layout field")
    return np.dtype([(n, _FIELD_TYPES[c][0]) for n, c in zip(names, layout[1:])])


def _filesystem(path: str):
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://"):]
    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem, inner


@dataclass
class _Range(InputPartition):
    path: str
    offset: int
    length: int


@dataclass
class _Written(WriterCommitMessage):
    path: str
    records: int


class PackedRecordsDataSource(DataSource):
    """Spark data source for packed fixed-width integer records."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def _names(self) -> list[str]:
        return [c.strip() for c in self.options.get("columns", "").split(",") if c.strip()]

    def schema(self) -> str:
        layout = self.options.get("layout", "<qq")
        names = self._names()
        record_dtype(layout, names)
        return ", ".join(f"{n} {_FIELD_TYPES[c][1]}" for n, c in zip(names, layout[1:]))

    def reader(self, schema):
        return _PackedReader(self.options, self._names())

    def writer(self, schema, overwrite: bool):
        return _PackedWriter(self.options, [f.name for f in schema.fields])


class _PackedReader(DataSourceReader):
    def __init__(self, options, names):
        self.path = options["path"]
        self.layout = options.get("layout", "<qq")
        self.names = names
        self.per_split = int(options.get("recordsPerSplit", 1 << 20))

    def partitions(self):
        from pyarrow import fs

        filesystem, root = _filesystem(self.path)
        size = record_dtype(self.layout, self.names).itemsize
        infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        # Writes list their files, so leftovers of failed tasks are never read; folders
        # filled by other programs have no such lists.
        listed: set[str] = set()
        for info in infos:
            if info.path.rsplit("/", 1)[-1].startswith("_files-"):
                with filesystem.open_input_file(info.path) as file:
                    listed.update(["", *file.read().decode().split("\n")])
        parts = []
        for info in sorted(infos, key=lambda i: i.path):
            name = info.path.rsplit("/", 1)[-1]
            if info.type != fs.FileType.File or name.startswith(("_", ".")) or listed and name not in listed:
                continue
            if info.size % size:
                raise ValueError(f"{info.path}: {info.size} bytes is not a whole number of "
                                 f"{size}-byte records")
            step = self.per_split * size
            for offset in range(0, info.size, step):
                parts.append(_Range(info.path, offset, min(step, info.size - offset)))
        return parts or [_Range("", 0, 0)]

    def read(self, partition):
        import numpy as np
        import pyarrow as pa

        if not partition.length:
            return
        dtype = record_dtype(self.layout, self.names)
        filesystem, _ = _filesystem(self.path)
        with filesystem.open_input_file(partition.path) as handle:
            handle.seek(partition.offset)
            data = handle.read(partition.length)
        if len(data) != partition.length:
            raise ValueError(f"{partition.path}: short read at offset {partition.offset}")
        records = np.frombuffer(data, dtype=dtype)
        yield pa.RecordBatch.from_arrays([pa.array(records[n].astype(dtype[n].newbyteorder("="))) for n in self.names],
                                         names=self.names)


class _PackedWriter(DataSourceArrowWriter):
    def __init__(self, options, names):
        self.path = options["path"]
        self.layout = options.get("layout", "<qq")
        self.names = names
        self.job = uuid.uuid4().hex[:12]

    def write(self, iterator):
        import numpy as np
        from pyspark import TaskContext

        dtype = record_dtype(self.layout, self.names)
        filesystem, root = _filesystem(self.path)
        filesystem.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        target = f"{root}/part-{part:05d}-{self.job}-{uuid.uuid4().hex[:12]}.bin"
        records = 0
        with filesystem.open_output_stream(target) as out:
            for batch in iterator:
                packed = np.empty(batch.num_rows, dtype=dtype)
                for n in self.names:
                    column = batch.column(n)
                    if column.null_count:
                        raise ValueError(f"column {n} has nulls; packed records cannot hold them")
                    values = column.to_numpy()
                    bounds = np.iinfo(dtype[n])
                    if len(values) and (values.min() < bounds.min or values.max() > bounds.max):
                        raise ValueError(f"column {n} has values outside the {dtype[n]} range")
                    packed[n] = values
                out.write(packed.tobytes())
                records += batch.num_rows
        return _Written(target, records)

    def commit(self, messages):
        filesystem, root = _filesystem(self.path)
        written = [m for m in messages if m is not None]
        with filesystem.open_output_stream(f"{root}/_files-{self.job}") as out:
            out.write("\n".join(m.path.rpartition("/")[2] for m in written).encode())
        with filesystem.open_output_stream(f"{root}/_SUCCESS") as out:
            out.write(str(sum(m.records for m in written)).encode())

    def abort(self, messages):
        filesystem, _ = _filesystem(self.path)
        for message in messages:
            if message is not None:
                filesystem.delete_file(message.path)


def register(spark) -> None:
    """Make ``format("packed_records")`` available in this session.

    The module is shipped to the Python workers by value, so executors need not have
    this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PackedRecordsDataSource)


def _bytes(text: str) -> int:
    """A Spark size setting (``134217728``, ``128m``, ``1g``, ``64k``, ``128MB``) in bytes."""
    value = str(text).strip().lower().rstrip("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if value and value[-1] in units:
        return int(float(value[:-1]) * units[value[-1]])
    return int(value)


def write_packed(df, path: str, layout: str = "<qq") -> None:
    """Write integer columns as packed records, one file per partition."""
    register(df.sparkSession)
    (df.write.format(FORMAT_NAME).mode("append").option("layout", layout)
       .option("columns", ",".join(df.columns)).save(path))


def read_packed(spark, path: str, columns: list[str], layout: str = "<qq",
                records_per_split: int | None = None):
    """Read packed records back as a DataFrame with the given column names.

    By default a split holds as many whole records as fit in the session's
    ``spark.sql.files.maxPartitionBytes`` (128 MB unless set), the split size Spark's
    own file sources aim for, whatever the record width.
    """
    register(spark)
    if records_per_split is None:
        limit = spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728")
        size = record_dtype(layout, list(columns)).itemsize
        records_per_split = max(1, _bytes(limit) // size)
    return (spark.read.format(FORMAT_NAME).option("layout", layout)
            .option("columns", ",".join(columns)).option("recordsPerSplit", str(records_per_split))
            .load(path))
