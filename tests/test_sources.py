"""Raw edge text parsing, packed binary records and delimited text round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from table_checks import assert_matches_sql, assert_same_rows
from quarry.plans import edge_text, graph
from quarry.session import job_folder, read_marker
from quarry.sources import edge_text as et
from quarry.sources.packed import read_packed, write_packed


def test_edge_line_rules(spark):
    lines = [("f", 1, "1\t2\t3"), ("f", 2, ""), ("f", 3, "   "), ("f", 4, "1\t2"),
             ("f", 5, "1\t2\t3\t4"), ("f", 6, "12x\t1\t1"), ("f", 7, "7.5\t1\t1"),
             ("f", 8, "1\t\t3"), ("f", 9, "4294967296\t1\t1"), ("f", 10, "-5\t6\t-7\r"),
             ("f", 11, "1\t2\t3\r\r"), ("f", 12, "+1\t2\t3"), ("f", 13, "1\t2\t3")]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    classified = et.classify_edge_lines(df)
    good = sorted(map(tuple, et.good_edges(classified).collect()))
    assert good == [("f", 1, 1, 2, 3), ("f", 10, -5, 6, -7), ("f", 13, 1, 2, 3)]
    bad = {r.line_no: r.reason for r in et.quarantined_lines(classified).collect()}
    assert bad == {4: "field_count", 5: "field_count", 6: "not_integer", 7: "not_integer",
                   8: "not_integer", 9: "out_of_range", 11: "not_integer", 12: "not_integer"}
    assert classified.where("status = 'blank'").count() == 2


def test_parse_edge_lines_matches_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        out = job_folder(spark, "test_parse_edges")
        edges = edge_text.parse_edge_lines(spark, base, out)
        assert_matches_sql(edges, base, edge_text.PARSED_EDGES_SQL)
        total = spark.read.parquet(f"{base}/edge_lines.parquet").count()
        quarantined = spark.read.parquet(f"{out}/quarantine").count()
        assert edges.count() + quarantined + int(read_marker(spark, f"{out}/blank_lines")) == total


def test_packed_pairs_example(spark):
    out = job_folder(spark, "test_packed_pairs")
    odd = [(n, n * n) for n in range(1, 42, 2)]
    df = spark.createDataFrame(odd, "n int, square long").coalesce(1)
    write_packed(df, out, "<iq")
    files = [f for f in os.listdir(out.replace("file:", "")) if f.endswith(".bin")]
    assert sum(os.path.getsize(os.path.join(out.replace("file:", ""), f)) for f in files) == 252
    back = read_packed(spark, out, ["n", "square"], "<iq", records_per_split=4)
    assert back.rdd.getNumPartitions() == 6
    assert sorted(map(tuple, back.collect())) == odd


def test_packed_partial_record_fails(spark):
    out = job_folder(spark, "test_packed_partial").replace("file:", "")
    os.makedirs(out)
    with open(os.path.join(out, "part-0.bin"), "wb") as f:
        f.write(b"\x01" * 20)
    with pytest.raises(Exception, match="whole number"):
        read_packed(spark, out, ["node", "out_degree"]).collect()


def test_packed_degree_roundtrip(spark, small_dir):
    back = graph.packed_degree_roundtrip(spark, small_dir)
    assert_same_rows([tuple(r) for r in back.collect()],
                     [tuple(r) for r in graph.out_degree(spark, small_dir).collect()])


def test_packed_writer_refuses_values_beyond_the_layout(spark, tmp_path):
    from quarry.sources.packed import write_packed

    wide = spark.createDataFrame([(1, 2), (2**31, 3)], "src long, dst long")
    with pytest.raises(Exception, match="outside"):
        write_packed(wide, str(tmp_path / "wide"), "<ii")


NESTED = StructType([StructField("city", StringType()), StructField("population_2012", LongType()),
                     StructField("growth", MapType(StringType(), LongType()))])


def test_packed_split_size_follows_partition_bytes(spark):
    from quarry.sources.packed import _bytes

    assert _bytes("134217728") == 128 << 20
    assert _bytes("128m") == _bytes("128MB") == 128 << 20
    assert _bytes("1g") == 1 << 30
    out = job_folder(spark, "test_packed_splits")
    write_packed(spark.range(1000).selectExpr("id AS a", "id * 2 AS b").coalesce(1), out, "<qq")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 100))
    try:
        back = read_packed(spark, out, ["a", "b"], "<qq")
        assert back.rdd.getNumPartitions() == 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.a for r in back.collect()) == list(range(1000))
