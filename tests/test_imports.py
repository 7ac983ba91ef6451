"""Text exports load back unchanged, and malformed text stops a strict load."""

from __future__ import annotations

import pytest

from quarry.plans import imports
from quarry.session import job_folder
from quarry.operators.cleaning import type_columns
from quarry.sources.result_pages import page_document
from table_checks import assert_matches_sql, assert_same_rows

# Made-up texts that look like the marks of the file formats.
HARD = ["a,b", 'say "hi"', '"', "back\\slash", "\\", "it's", "line\nbreak", "cr\rlf\r\n", "\r", "\n", " padded ", "", "null",
        "{x: 1},", "', y: '", ",}", ",]", "Zürich 東京", "e\u0301", "#note", "\ttab\t", "\u2028", "007", "1e3", "NaN"]

JOBS = [
    (imports.import_edge_files, imports.EDGE_FILE_SQL), (imports.import_ngram_files, imports.NGRAM_FILE_SQL),
    (imports.import_title_list, imports.TITLE_FILE_SQL), (imports.import_training_file, imports.TRAINING_FILE_SQL),
    (imports.import_city_records, imports.CITY_RECORDS_SQL), (imports.import_inferred_purchases, imports.TYPED_PURCHASES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_import_equals_table(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql, rel=0)


def _lines(spark, *lines: str) -> str:
    path = job_folder(spark, "test_lines")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def test_types_follow_all_cells(spark):
    # Made-up cells: one column for each rule of the types.
    cells = {"whole": [" 7\t", "+08", "", None], "wide": ["9223372036854775808", "1", None, " "], "decimal": ["1", "2.5e3", "-1", None],
             "text": ["1", "n/a", "", None], "blank": [None, " ", "", "\n"]}
    df = spark.createDataFrame(list(zip(*cells.values())), ", ".join(f"{c} string" for c in cells)).repartition(4)
    typed, types = type_columns(df, list(cells))
    assert types == {"whole": "integer", "wide": "double", "decimal": "double", "text": "string", "blank": "string"}
    key = lambda v: (v is None, v or 0)
    assert sorted((r.whole for r in typed.collect()), key=key) == [7, 8, None, None]
    assert sorted((r.wide for r in typed.collect()), key=key) == [1.0, 2.0 ** 63, None, None]
    assert {r.text for r in typed.collect()} == set(cells["text"]) and {r.blank for r in typed.collect()} == set(cells["blank"])


def test_broken_pages_are_set_aside(spark):
    # Pages made up for the test, with titles that look like the marks of the format.
    titles = [(i, t) for i, t in enumerate(HARD)] + [(None, None)]
    page = "struct<id: long, original_title: string>"
    rows = [(1, 1, 30, titles, "2024-01-01 00:00:00.000001"), (1, 1, 20, titles[:1], "2024-01-01 00:00:00"), (1, 2, 0, [], "2024-01-01 00:00:00")]
    pages = spark.createDataFrame(rows, f"source_id long, page int, total_results int, results array<{page}>, fetched_at string")
    good = [r[0] for r in pages.withColumn("fetched_at", pages.fetched_at.cast("timestamp")).select(page_document(*pages.columns)).collect()]
    bad = [good[0][:-1], '{"error": "over limit"}', "<html>", "[]", '{"source_id": 1, "page": 3, "results": "none"}', "null"]
    out = job_folder(spark, "test_pages")
    found = imports.load_result_pages(spark, _lines(spark, *good, "", *bad), out)
    assert_same_rows(found.collect(), [(1, 1, 30, i, *title) for i, title in enumerate(titles, 1)])
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == sorted(bad)
