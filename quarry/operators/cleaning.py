"""Table cleaning steps for loosely typed cells, and a recipe that applies them in order.

Each step is a Column expression applied with ``withColumn`` (no shuffle). A recipe is a
list of steps, each a function from DataFrame to DataFrame, applied with ``transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import (DECIMAL_PATTERN, SIGNED_INTEGER_PATTERN, parse_decimal, trim_space,
                                      parse_integer)

Step = Callable[[DataFrame], DataFrame]


def recode_binary(df: DataFrame, col: str, zero_value: str, out: str | None = None) -> DataFrame:
    """0 where ``col`` is exactly ``zero_value``, 1 for anything else, null included."""
    code = F.when(F.col(col) == F.lit(zero_value), F.lit(0)).otherwise(F.lit(1)).cast("int")
    return df.withColumn(out or col, code)


def fill_nulls(df: DataFrame, cols: Sequence[str], value: int = 0,
               type_name: str = "int") -> DataFrame:
    """Read ``cols`` as integers; null becomes ``value``, non-integer text becomes null."""
    return df.withColumns({
        c: F.when(F.col(c).isNull(), F.lit(value).cast(type_name))
           .otherwise(parse_integer(F.col(c).cast("string"), type_name))
        for c in cols
    })


def replace_value(df: DataFrame, col: str, old: str, new: str) -> DataFrame:
    """Whole-cell replacement of ``old`` by ``new``; not a pattern match."""
    return df.withColumn(col, F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(F.col(col)))


def add_threshold_flag(df: DataFrame, col: str, limit: float, name: str,
                       after: str | None = None) -> DataFrame:
    """``name`` = 1 when the number read from ``col`` is above ``limit``, 0 when not, and
    null when the text does not read as a number. Placed after column ``after`` if given."""
    flag = (parse_decimal(F.col(col)) > F.lit(float(limit))).cast("int")
    out = df.withColumn(name, flag)
    if after is None:
        return out
    cols = [c for c in df.columns if c != name]
    at = cols.index(after) + 1
    return out.select(*cols[:at], name, *cols[at:])


def coerce_numeric(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """Lenient number from text: a decimal number after trimming, otherwise null."""
    return df.withColumn(out, parse_decimal(F.col(col)))


def cell_transform(df: DataFrame, col: str, transform: Callable, on_error: str = "keep-original",
                   out: str | None = None) -> DataFrame:
    """Apply a cell expression to ``col`` with an error policy for cells it cannot handle.

    ``transform`` maps the column to a new Column that is null where the cell could not
    be transformed (write it with ``try_cast`` / ``try_divide`` and similar). With
    ``keep-original`` such a cell keeps its old value (cast to the result type), with
    ``set-to-blank`` it becomes null. A null cell stays null either way.
    """
    if on_error not in ("keep-original", "set-to-blank"):
        raise ValueError("on_error must be 'keep-original' or 'set-to-blank'")
    original = F.col(col)
    result = transform(original)
    if on_error == "keep-original":
        result = F.when(original.isNull(), F.lit(None)).otherwise(
            F.coalesce(result, original.try_cast(df.select(result.alias("_r")).schema["_r"].dataType)))
    return df.withColumn(out or col, result)


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply cleaning steps in order."""
    for step in steps:
        df = df.transform(step)
    return df


def purchase_recipe() -> list[Step]:
    """The four purchase cleaning steps, in order."""
    return [
        lambda d: recode_binary(d, "gender", "M"),
        lambda d: fill_nulls(d, ["product_category_2", "product_category_3"], 0),
        lambda d: replace_value(d, "age", "55+", "56-100"),
        lambda d: add_threshold_flag(d, "purchase", 1000, "purchase_over_1000", after="purchase"),
    ]


def clean_purchases(df: DataFrame) -> DataFrame:
    """Purchase rows after the four-step recipe; other columns unchanged."""
    return apply_steps(df, purchase_recipe())


def facet_counts(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Rows per distinct value of ``col`` (exact match)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def _cell_kinds(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cells of each kind per column, with the type that holds them all.

    Equal cells are counted first, so each distinct value is classified once. ``beyond_long``
    tells whether a whole number needs more than 64 bits.
    """
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    text = F.regexp_replace("value", r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    kind = (F.when(F.col("value").isNull() | (text == ""), "blanks")
            .when(text.rlike(SIGNED_INTEGER_PATTERN), "integers")
            .when(text.rlike(DECIMAL_PATTERN), "decimals")
            .otherwise("texts"))
    kinds = ["blanks", "integers", "decimals", "texts"]
    found = values.withColumn("kind", kind).withColumn("long", text.try_cast("long")).groupBy("column_name").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in kinds],
        F.count("value").alias("distinct_values"),
        F.max((F.col("kind") == "integers") & F.col("long").isNull()).alias("beyond_long"))
    only_blanks = F.col("integers") + F.col("decimals") == 0
    inferred = (F.when((F.col("texts") > 0) | only_blanks, "string")
                .when(F.col("decimals") > 0, "double").otherwise("integer"))
    return found.select("column_name", inferred.alias("inferred_type"), *kinds, "distinct_values", "beyond_long")


def infer_column_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """What each text column holds: cells that are blank, integers, decimals or other text.

    A column is ``string`` when it holds other text or only blanks, ``double`` when it holds
    decimals, else ``integer``.
    """
    return _cell_kinds(df, columns).drop("beyond_long")


def type_columns(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with each text column in the type that its cells really hold, and these types.

    Types are ``integer`` (a long column), ``double`` (also for whole numbers beyond 64 bits)
    or ``string``. Blank cells of number columns become null; texts stay as they are.
    """
    found = {r.column_name: "double" if r.inferred_type == "integer" and r.beyond_long else r.inferred_type
             for r in _cell_kinds(df, columns).collect()}
    types = {c: found.get(c, "string") for c in columns}
    read = {"integer": "long", "double": "double"}
    return df.withColumns({c: trim_space(F.col(c)).try_cast(read[t]) for c, t in types.items() if t in read}), types
