"""Removal of long strings that occur more than once anywhere in a corpus, by prefix doubling.

A string of ``length`` bytes is a repeat if it also starts at another place, in the same text or
another one. As in a suffix array built by prefix doubling, every position gets a rank for the string
of 1, 2, 4, ... 64 bytes that starts there, made from the pair of ranks at the growing offset; here a
rank is a 64-bit name, equal for equal strings, so the texts are ranked where they lie. Spark then
sorts positions by their ranks at growing lengths, and what is unique drops out:

1. Most neighbouring strings share a position: the one with the smallest 16-byte rank in the
   string's first half. Only these positions are sorted, about one in ``length / 4`` bytes, by the
   rank of half the length. Where that is unique, no string over it repeats.
2. The strings that share a position form a run. Runs that are repeated as a whole are settled.
3. At the edges of repeats, where runs differ, every string is sorted by its rank at full length.

Equal ranks are counted before the shuffle, so a passage that stands in a third of all texts is no
burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import free_name, next_step, row_key, stored

GRAM = 16
SPAN = 64
# Longer texts are ranked in overlapping pieces of this many bytes, which fit a processor's cache.
PIECE = 1 << 14
_POSITION = np.uint64((1 << 16) - 1)
# A random name for each byte, and an odd factor for each offset at which names are paired.
_BYTES, _FACTORS = (np.random.default_rng(seed).integers(0, 1 << 64, n, dtype=np.uint64) for seed, n in ((1, 256), (2, 6)))
_FACTORS |= np.uint64(3)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 16-byte and the 64-byte strings that start at each position."""
    name = _BYTES[data]
    size, grams = 1, name
    for factor in _FACTORS:
        name = name[:-size] * factor + name[size:]
        size *= 2
        if size == GRAM:
            grams = name
    return grams, name


def name_of(spans: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Names of the strings of ``size`` (at least 64) bytes from ``start``, by the 64-byte names that cover them."""
    name = _pair(spans[start], size.astype(np.uint64))
    for at in range(SPAN, int(size.max(initial=0)), SPAN):
        inside = size > at
        name[inside] = _pair(name[inside], spans[start[inside] + np.minimum(at, size[inside] - SPAN)])
    return name


def packed(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The joined texts in overlapping pieces: (offset, bytes, starts of the strings of ``length`` bytes inside one text)."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    inside = np.ones(len(data), dtype=bool)
    for end in np.cumsum([len(t) for t in texts], dtype=np.int64).tolist():
        inside[max(0, end - length + 1) : end] = False
    for at in range(0, len(data), PIECE):
        starts = np.flatnonzero(inside[at : at + PIECE])
        if len(starts):
            yield at, data[at : at + PIECE + length - 1], starts


def runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of strings that share a position: first and last start, rank of the shared half, rank of the run."""
    grams, spans = ranks(data)
    half = length // 2
    least = grams & ~_POSITION | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < half:
        step = min(size, half - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least[starts] & _POSITION).astype(np.int64)
    change = np.flatnonzero(np.diff(place, prepend=-1))
    first, last = starts[change], starts[np.append(change[1:], len(starts)) - 1]
    return first, last, name_of(spans, place[change], np.full(len(first), length - half + 1)), name_of(spans, first, last - first + length)


def _in_texts(frame: pd.DataFrame, texts: list[bytes], keys: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
    """Turns starts in the joined texts (``first``) into starts in each text, and adds the text's key."""
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    owner = np.searchsorted(ends, frame["first"], side="right")
    begins = ends - np.array([len(t) for t in texts], dtype=np.int64)
    return frame.assign(key=keys[owner], first=frame["first"] - begins[owner] + offsets[owner])


def _batches(batches: Iterator[pd.DataFrame], size: int = 1 << 22) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows with their texts as bytes, in groups of about ``size`` bytes."""
    for batch in batches:
        texts = [bytes(t) for t in batch["text"]]
        begin = total = 0
        for i, text in enumerate(texts, 1):
            total += len(text)
            if total >= size or i == len(texts):
                yield batch.iloc[begin:i], texts[begin:i]
                begin, total = i, 0


def _run_rows(length: int):
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts in _batches(batches):
            found = []
            for at, data, starts in packed(texts, length):
                first, last, shared, run = runs(data, starts, length)
                found.append(pd.DataFrame({"first": first + at, "more": last - first, "shared": shared.view(np.int64), "run": run.view(np.int64)}))
            if found:
                yield _in_texts(pd.concat(found), texts, batch["key"].to_numpy(), np.zeros(len(texts), dtype=np.int64))

    return rank


def _string_rows(length: int):
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts in _batches(batches):
            found = []
            for at, data, starts in packed(texts, length):
                names = name_of(ranks(data)[1], starts, np.full(len(starts), length))
                found.append(pd.DataFrame({"first": starts + at, "name": names.view(np.int64)}))
            if found:
                yield _in_texts(pd.concat(found), texts, batch["key"].to_numpy(), batch["first"].to_numpy())

    return rank


def _cut(length: int):
    """The stretch of text under each run of a row's ``runs``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["key"], batch["text"], batch["runs"]):
                data = bytes(text)
                rows += [(key, r["first"], data[r["first"] : r["first"] + r["more"] + length]) for r in wanted]
            yield pd.DataFrame(rows, columns=["key", "first", "text"])

    return cut


def repeated_strings(texts: DataFrame, length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes repeat in ``texts`` (key, text): key, ``first`` start and how many ``more`` follow."""
    if length < 2 * SPAN:
        raise ValueError(f"length must be at least {2 * SPAN}")
    ranked = texts.mapInPandas(_run_rows(length), "key bigint, first int, more int, shared bigint, run bigint")
    several = lambda rows: rows.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    left = next_step(ranked, "repeats-left", lambda rows: rows.join(several(rows), "shared", "left_semi"))
    # One run stands for all that are equal.
    distinct = stored(left.groupBy("shared", "run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "more")).alias("one")), "repeats-distinct")
    whole = left.join(distinct.where("n > 1"), ["shared", "run"], "left_semi").select("key", "first", "more")
    # Where different runs share a position, single strings decide.
    differing = distinct.groupBy("shared").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    edges = distinct.join(differing, "shared", "left_semi").select("one.*").groupBy("key").agg(F.collect_set(F.struct("first", "more")).alias("runs"))
    cuts = stored(texts.dropDuplicates(["key"]).join(edges, "key").mapInPandas(_cut(length), "key bigint, first int, text binary"), "repeats-edges")
    strings = cuts.mapInPandas(_string_rows(length), "key bigint, first int, name bigint")
    twice = strings.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single = strings.join(twice, "name", "left_semi").select("key", "first", F.lit(0).alias("more"))
    return whole.union(single)


def kept_parts(data: bytes, starts: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """``data`` without the strings at ``starts`` (first, more), and the number of removed stretches."""
    parts, spans, at, end = [], 0, 0, -1
    for first, more in sorted(starts):
        if first > end:
            parts.append(data[at:first])
            spans += 1
        end = max(end, first + more + length)
        at = end
    return b"".join([*parts, data[at:]]), spans


def with_repeats(docs: DataFrame, length: int, id_col: str, text_col: str, name: str = "_repeats") -> DataFrame:
    """``docs`` with the column ``name``: where strings that occur elsewhere start in the text (null: nowhere)."""
    key = free_name(docs, "_key")
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") >= length)
    found = repeated_strings(texts, length).groupBy(F.col("key").alias(key)).agg(F.collect_set(F.struct("first", "more")).alias(name))
    found = stored(found, "repeats-found")
    return docs.join(found, row_key(id_col, text_col) == F.col(key), "left").drop(key)


def _kept(texts: pd.Series, repeats: pd.Series, length: int) -> Iterator[tuple[bytes, bytes, int]]:
    for text, found in zip(texts, repeats):
        data = text or b""
        yield data, *kept_parts(data, [(r["first"], r["more"]) for r in found] if found is not None else [], length)


def repeat_report(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept_sha256`` of what stays.

    Every byte under a string of ``length`` bytes that also starts elsewhere is removed, all copies
    alike; strings never cross texts. Null texts count as empty. Rows equal in id and text are
    copies of each other. Other columns of ``docs`` are not read.
    """

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeats in batches:
            rows = [(len(data), len(data) - len(kept), spans, sha256(kept).hexdigest()) for data, kept, spans in _kept(texts, repeats, length)]
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(docs.select(id_col, text_col), length, id_col, text_col)
    return found.select(id_col, measure(F.col(text_col).cast("binary"), "_repeats").alias("_cut")).select(id_col, "_cut.*")


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated strings cut from the texts, as ``repeat_report`` counts them.

    Characters that a cut leaves incomplete go too. Rows that lose their whole text are dropped;
    texts that were empty before stay. Extra columns may have any name.
    """

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, repeats in batches:
            yield pd.Series([kept.decode(errors="ignore") for _, kept, _ in _kept(texts, repeats, length)], dtype=object)

    repeats = free_name(docs, "_repeats")
    found = with_repeats(docs, length, id_col, text_col, repeats)
    shorter = F.when(F.col(repeats).isNull(), F.col(text_col)).otherwise(cut(F.col(text_col).cast("binary"), repeats))
    return found.withColumn(text_col, shorter).where(F.col(repeats).isNull() | (F.col(text_col) != "")).select(*docs.columns)
