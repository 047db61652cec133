"""Periodic runs of words: stretches that repeat the same words at a fixed distance.

A run is a stretch of words with smallest period q (words q apart are equal) that is at least
``max(6, 4 * q)`` words long and that no neighbouring word extends. Loops of a text generator,
repeated menu lines and copied table rows look like this.

Comparing all words at every distance takes quadratic time. Only periods below ``SHORT`` are looked
for like that. Longer ones are found scale by scale, for periods from L to 2L at a time: every
window of L/8 word groups selects its smallest hash, and as windows one period apart hold the same
words, they select the same group one period apart. Such pairs of equal minima seed the runs, which
are then extended word by word, so a hash never decides a result:

* Minima that repeat within L/16 words stem from a shorter period inside; only the first counts. An
  equal one is then over L/16 words away, so each has at most 32 partners in reach of a scale.
* Four periods always hold two such pairs that follow on each other. Chance pairs rarely do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import text_blocks

# Shortest period that is found through minimizers; a power of two, 16 at least.
SHORT = 32
# Bytes of text whose words are compared together.
BLOCK = 1 << 22

_MIX = np.uint64(0x9E3779B97F4A7C15)


def least_length(period):
    """Words that a run of this period has at least."""
    return np.maximum(6, 4 * period)


def _over_windows(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every window of ``width`` values (a power of two)."""
    span = 1
    while span < width:
        values = join(values[:-span], values[span:])
        span *= 2
    return values


def _joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ left >> np.uint64(31)) * _MIX + right
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _equal_stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of all runs with this period, smallest or not, by a direct scan."""
    equal = np.flatnonzero(words[period:] == words[:-period])
    if not len(equal):
        return equal, equal
    cuts = np.flatnonzero(np.diff(equal) != 1)
    first, last = equal[np.concatenate([[0], cuts + 1])], equal[np.concatenate([cuts, [len(equal) - 1]])]
    length = last - first + 1 + period
    long_enough = length >= least_length(period)
    return first[long_enough], length[long_enough]


def _seeds(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of equal minimizers ``scale`` to ``2 * scale - 1`` words apart that another such pair follows."""
    group = scale // 8
    hashes = _over_windows(_joined_hash(words.astype(np.uint64), np.uint64(0)), group, _joined_hash)
    minima = _over_windows(hashes, group, np.minimum)
    around = np.concatenate([np.zeros(group - 1, np.uint64), minima, np.zeros(group - 1, np.uint64)])
    selected = np.flatnonzero(_over_windows(around, group, np.maximum) == hashes)
    selected = selected[np.lexsort((selected, hashes[selected]))]
    value = hashes[selected]
    follows = (value[1:] == value[:-1]) & (np.diff(selected) <= group // 2)
    first = np.concatenate([[True], ~follows])
    selected, value = selected[first], value[first]
    positions, distances = [], []
    for step in range(1, len(selected)):
        apart = selected[step:] - selected[:-step]
        near = (value[step:] == value[:-step]) & (apart < 2 * scale)
        if not near.any():
            break
        found = near & (apart >= scale)
        positions.append(selected[:-step][found])
        distances.append(apart[found])
    if not positions:
        return selected[:0], selected[:0]
    position, distance = np.concatenate(positions), np.concatenate(distances)
    size = len(words)
    again = np.isin(distance * size + position + distance, distance * size + position)
    return position[again], distance[again]


def _extended(words: np.ndarray, position: int, period: int) -> tuple[int, int]:
    """The stretch around ``position`` in which words ``period`` apart are equal, as (start, end)."""
    end, step = position, 64
    while True:
        ahead = words[end + period : end + period + step]
        differs = np.flatnonzero(words[end : end + len(ahead)] != ahead)
        if len(differs):
            end += int(differs[0])
            break
        end, step = end + len(ahead), step * 2
    start, step = position, 64
    while True:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differs):
            return low + int(differs[-1]) + 1, end + period
        start, step = low, step * 2


def find_runs(words: np.ndarray, sizes: np.ndarray, short: int = SHORT) -> pd.DataFrame:
    """``text, start, length, period`` of all runs in texts of ``sizes`` words, given one after the other as codes from 0.

    Runs are ordered by text, start and period; ``start`` counts from the text's first word.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    texts = np.arange(len(sizes))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(starts: np.ndarray, begin: np.ndarray, length: np.ndarray, period: np.ndarray) -> None:
        text = np.searchsorted(starts, begin, side="right") - 1
        found.append((texts[text], begin - starts[text], length, period))

    # Every text stands between marks that equal no word and no other mark, so no run leaves its text.
    marks = (int(words.max()) + 1 if len(words) else 0) + np.arange(len(sizes) + 1)
    line = np.insert(words.astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]), marks)
    starts = np.cumsum(sizes + 1) - sizes
    for period in range(1, short):
        if len(line) > period:
            begin, length = _equal_stretches(line, period)
            keep(starts, begin, length, np.full(len(begin), period))
    scale = short
    while True:
        fits = sizes >= 4 * scale
        if not fits.any():
            break
        if not fits.all():
            inside = np.repeat(fits, sizes + 1)
            line = np.concatenate([line[:1], line[1:][inside]])
            texts, sizes = texts[fits], sizes[fits]
            starts = np.cumsum(sizes + 1) - sizes
        position, distance = _seeds(line, scale)
        order = np.lexsort((position, distance))
        runs, last, reached = [], 0, 0
        for at, period in zip(position[order].tolist(), distance[order].tolist()):
            if period == last and at < reached:
                continue
            begin, end = _extended(line, at, period)
            last, reached = period, end - period
            if end - begin >= least_length(period):
                runs.append((begin, end - begin, period))
        if runs:
            keep(starts, *np.array(runs, dtype=np.int64).T)
        scale *= 2
    text, start, length, period = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    runs = pd.DataFrame({"text": text, "start": start, "length": length, "period": period}).sort_values(["text", "start", "length", "period"])
    # A run is also equal to itself at multiples of its period.
    return runs.drop_duplicates(["text", "start", "length"]).sort_values(["text", "start", "period"], ignore_index=True)


def _runs_and_rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in text_blocks(batches, BLOCK):
        split = [text.split() for text in block["text"]]
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        every = np.array([word for words in split for word in words], dtype=object)
        codes, _ = pd.factorize(every)
        runs = find_runs(codes, sizes)
        begins = np.cumsum(sizes) - sizes
        at = begins[runs["text"]] + runs["start"].to_numpy()
        dropped = np.zeros(len(every) + 1, dtype=np.int64)
        np.add.at(dropped, at + runs["period"].to_numpy(), 1)
        np.add.at(dropped, at + runs["length"].to_numpy(), -1)
        kept = np.cumsum(dropped)[:-1] == 0
        spans: list[list[dict]] = [[] for _ in split]
        for text, start, length, period in runs.itertuples(index=False):
            spans[text].append({"start": start, "length": length, "period": period})
        rest = [
            b" ".join(compress(words, kept[a : a + n].tolist()) if found else words)
            for words, found, a, n in zip(split, spans, begins.tolist(), sizes.tolist())
        ]
        yield pd.DataFrame({"id": block["id"], "n_words": sizes, "runs": spans, "rest": rest})


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` of every run by start
    and period. ``collapsed`` is the text with single spaces and only the first period of each run;
    a word goes if any run repeats it. Null and empty texts have no words, no runs and an empty
    rest. Repeated rows and null ids each get a row; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, rest binary"
    found = rows.mapInPandas(_runs_and_rest, schema)
    return found.select("id", "n_words", "runs", F.col("rest").cast("string").alias("collapsed"))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, number of runs, the run with most repetitions, and digests of all runs and of the collapsed text.

    Most repetitions means the greatest exact ``length / period``; ties go to the smallest start, then
    period. Without a run, its four columns are null.
    """
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    in_order = lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")
    found = periodic_runs(docs, id_col, text_col).withColumn("_best", F.try_element_at(F.array_sort("runs", in_order), F.lit(1)))
    line = lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n"))
    return found.select(
        F.col("id").alias(id_col),
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_best.start").alias("start"),
        F.col("_best.length").alias("length"),
        F.col("_best.period").alias("period"),
        F.floor(F.lit(1000) * F.col("_best.length") / F.col("_best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
