"""Portable seeded hashing, so sampled jobs give the same rows on any partitioning.

``h(parts)`` is the integer value of the first 13 hex digits of the MD5 of the parts
written in decimal and joined by ``:``; it is below 2**52, so ``u = h / 2**52`` is a
uniform number in [0, 1). The same value is easy to state in SQL, which gives sampled
operators exact tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _as_col(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hash_key(*parts) -> Column:
    """The text ``'p1:p2:...'`` that ``h`` hashes; literals and Columns may be mixed."""
    return F.concat_ws(":", *[_as_col(p) for p in parts])


def md5_prefix(text: Column) -> Column:
    """Integer value of the first 13 hex digits of ``md5(text)`` (a BIGINT below 2**52)."""
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def h(*parts) -> Column:
    """Seeded hash of the parts, as a non-negative BIGINT."""
    return md5_prefix(hash_key(*parts))


def u(*parts) -> Column:
    """Seeded uniform number in [0, 1) from the parts."""
    return h(*parts) / F.lit(TWO_POW_52)


def md5_prefix_py(text: str) -> int:
    """Python twin of :func:`md5_prefix`, for the driver-side model parameters."""
    import hashlib

    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:13], 16)
