"""Raw tab-separated edge text into typed edges, with malformed lines quarantined.

A line is ``src<TAB>dst<TAB>weight``: three base-10 integers that fit 32 bits. One trailing
carriage return is dropped, blank lines are skipped, and every other line that is not
exactly that goes to the quarantine with a reason. Everything is a per-row Column
expression, so parsing runs in whole-stage code with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import INTEGER_PATTERN

STATUS_GOOD = "good"
STATUS_BLANK = "blank"
STATUS_BAD = "quarantine"


def classify_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``reason`` and the parsed ``src``, ``dst``, ``weight`` to each line."""
    text = F.regexp_replace(F.col(line_col), "\r\\z", "")
    fields = F.split(text, "\t", -1)
    parts = [F.get(fields, i) for i in range(3)]
    shaped = F.forall(fields, lambda f: f.rlike(INTEGER_PATTERN))
    values = [p.try_cast("int") for p in parts]
    fits = values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull()
    blank = F.trim(F.regexp_replace(text, r"\s", " ")) == ""
    reason = (F.when(blank, F.lit(None))
              .when(F.size(fields) != 3, F.lit("field_count"))
              .when(~shaped, F.lit("not_integer"))
              .when(~fits, F.lit("out_of_range")))
    status = (F.when(blank, F.lit(STATUS_BLANK))
              .when(reason.isNull(), F.lit(STATUS_GOOD))
              .otherwise(F.lit(STATUS_BAD)))
    good = status == STATUS_GOOD
    return lines.select(
        "*",
        status.alias("status"),
        reason.alias("reason"),
        F.when(good, values[0]).alias("src"),
        F.when(good, values[1]).alias("dst"),
        F.when(good, values[2]).alias("weight"),
    )


def good_edges(classified: DataFrame, key_cols=("source_file", "line_no")) -> DataFrame:
    """The parsed edges of good lines, keyed by file and line number."""
    return (classified.where(F.col("status") == STATUS_GOOD)
            .select(*key_cols, "src", "dst", "weight"))


def quarantined_lines(classified: DataFrame, key_cols=("source_file", "line_no"),
                      line_col: str = "line") -> DataFrame:
    """Malformed, non-blank lines with the raw text and the reason."""
    return (classified.where(F.col("status") == STATUS_BAD)
            .select(*key_cols, line_col, "reason"))
