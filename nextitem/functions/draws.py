"""Reproducible pseudo-random draws computed from data, independent of partitioning.

``rand(seed)`` depends on how rows are split into partitions, so exploration
uses a hash instead: ``h(t)`` is the first 8 hex digits of the lower-case MD5 of
the UTF-8 text ``t``, read as an unsigned 32-bit integer.  For a slot ``s`` of
request ``r`` under seed ``k``, attempt ``a`` uses ``t = "k|r|s|a"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def md5_prefix(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def slot_text(seed: int, request_id: Column, slot: Column, attempt: Column) -> Column:
    """The text ``seed|request|slot|attempt`` with every part in plain decimal."""
    return F.concat_ws(
        "|",
        F.lit(str(seed)),
        request_id.cast("string"),
        slot.cast("string"),
        attempt.cast("string"),
    )


def slot_hash(seed: int, request_id: Column, slot: Column, attempt: Column) -> Column:
    """``h(seed|request|slot|attempt)``."""
    return md5_prefix(slot_text(seed, request_id, slot, attempt))


def explores(seed: int, epsilon: float, request_id: Column, slot: Column) -> Column:
    """True when a slot explores: attempt 0's hash, scaled to [0, 1), is below epsilon."""
    return (slot_hash(seed, request_id, slot, F.lit(0)) / F.lit(TWO_POW_32)) < F.lit(float(epsilon))
