"""SimHash near-duplicates: fingerprints that differ in at most two of 64 bits, and their groups.

Two fingerprints within two bits agree in at least six of their eight bytes. The index therefore
holds every fingerprint under each choice of six byte positions with their values, and only pairs
that reach these six shared positional bytes ever meet. Fingerprints under one such entry can differ
only in the other 16 bits: there are at most 65,536 of them, however many documents have them. Within
an entry a pair is verified by flipping one or two of the 16 bits and looking the result up, so the
work grows with the entry's size, not its square, and a chain of links stands for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import free_name, row_key, stored
from nextitem.llm.components import smallest_reachable

# The pairs of byte positions left out of an index entry, from the lowest byte.
LEFT_OUT = list(combinations(range(8), 2))
FLIPS = [1 << i for i in range(16)] + [1 << i | 1 << j for i, j in combinations(range(16), 2)]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The majority bits of the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    digests = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(width)))])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        set_bits += np.unpackbits(hashes[i : i + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a bigint with the same 64 bits; null texts count as empty."""

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t.encode(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(prints.view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")))


def _mask(positions: tuple[int, int]) -> int:
    kept = (1 << 64) - 1
    for p in positions:
        kept &= ~(0xFF << 8 * p)
    return kept - (1 << 64) if kept >> 63 else kept


def entry_links(free: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links among distinct 16-bit values: each value with the values within ``max_bits`` above it."""
    there = np.zeros(1 << 16, dtype=bool)
    there[free] = True
    links = []
    for flip in FLIPS if max_bits == 2 else FLIPS[:16] if max_bits == 1 else []:
        other = free ^ flip
        found = (other > free) & there[other]
        links += zip(free[found].tolist(), other[found].tolist())
    return links


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct ``fingerprint`` values that connect all within ``max_bits`` (0 to 2)."""
    if max_bits not in (0, 1, 2):
        raise ValueError("six shared bytes are guaranteed up to two differing bits")
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("left_out"), F.col("fingerprint").bitwiseAND(F.lit(_mask(p))).alias("shared"),
                 (F.shiftrightunsigned("fingerprint", 8 * p[0]).bitwiseAND(F.lit(0xFF)) + F.shiftrightunsigned("fingerprint", 8 * p[1]).bitwiseAND(F.lit(0xFF)) * 256).cast("int").alias("free"))
        for i, p in enumerate(LEFT_OUT)
    ])).alias("e")
    groups = prints.select(entries).select("e.*").groupBy("left_out", "shared").agg(F.collect_list("free").alias("free")).where(F.size("free") > 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for left_out, shared, free in batch.itertuples(index=False):
                low, high = (8 * p for p in LEFT_OUT[left_out])
                base = shared & (1 << 64) - 1
                for x, y in entry_links(np.asarray(free), max_bits):
                    a.append(base | (x & 0xFF) << low | x >> 8 << high)
                    b.append(base | (y & 0xFF) << low | y >> 8 << high)
            yield pd.DataFrame({"a": np.array(a, dtype=np.uint64).view(np.int64), "b": np.array(b, dtype=np.uint64).view(np.int64)})

    return groups.mapInPandas(link, "a bigint, b bigint").distinct()


def fingerprint_groups(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, row ``key``, ``fingerprint``, its ``group`` (a fingerprint) and the group's smallest id."""
    rows = stored(docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), fingerprint_column(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    links = stored(near_links(prints, max_bits), "fingerprint-links")
    roots = prints.join(smallest_reachable(links), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("group"), "smallest")
    roots = stored(roots, "fingerprint-groups")
    least = roots.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return rows.join(roots.drop("smallest").join(least, "group"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that is reachable over links between fingerprints at most
    ``max_bits`` apart. Texts without words have the fingerprint 0 and are linked like others. Rows
    with a null id take part in links; a component of null ids only is null. Copies share a
    fingerprint and meet only as one row. Other columns of ``docs`` are not read.
    """
    groups = fingerprint_groups(docs, shingle, max_bits, id_col, text_col)
    return groups.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id (null last). Extra columns may have any name."""
    name = free_name(docs, "_kept")
    groups = fingerprint_groups(docs, shingle, max_bits, id_col, text_col)
    rows = groups.groupBy("group", "id", "key").agg(F.count(F.lit(1)).alias("n"))
    kept = stored(rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key", "n")).alias("one")).select(F.col("one.key").alias("_kept"), F.col("one.n").alias("_times")), "fingerprint-kept")
    once = lambda found: docs.join(found.select(F.col("_kept").alias(name)), row_key(id_col, text_col) == F.col(name), "left_semi")
    repeated = kept.where("_times > 1")
    # Rows that are repeated whole share a key, so one of them is picked by dropping repeats.
    return once(kept) if repeated.isEmpty() else once(kept.where("_times = 1")).union(once(repeated).dropDuplicates([id_col, text_col]))
