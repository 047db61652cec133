"""Quality rules: plain text measures and how well a public vocabulary fits the text.

A text that resembles the language a vocabulary was made for needs few tokens for many characters,
rarely falls back to single bytes and uses its tokens evenly. Each of these three measures is held
against a band of its own language (or script): the middle half of all texts of that language,
widened on both sides. Averages over few words scatter more, so a short text may stray further from
its language's median than a long one. The bands come from all texts, so they follow the corpus, and each
distinct text counts once, so that a text with very many copies does not draw a band around itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import row_key, stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, chars_per_token double, byte_share double, entropy double"
# Bands reach this many times the middle half's width beyond it; a width counts as at least LEAST.
REACH = 3.5
LEAST = {"chars_per_token": 0.2, "byte_share": 0.1, "entropy": 0.03}
# Measures that are averages over words: their distance from the median is taken times sqrt(words).
AVERAGES = ("chars_per_token", "byte_share")


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any ``window``-word sequence that occurs at least twice in ``words``."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    name = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    size = 1
    while size < window:
        step = min(size, window - size)
        name = name[:-step] * np.uint64(0x9E3779B97F4A7C15) + (name[step:] ^ (name[step:] >> np.uint64(29)))
        name ^= name >> np.uint64(32)
        size += step
    order = np.argsort(name, kind="stable")
    same = name[order][1:] == name[order][:-1]
    starts = np.zeros(n, dtype=bool)
    starts[order[1:][same]] = True
    starts[order[:-1][same]] = True
    edges = np.zeros(n + window, dtype=np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int((np.cumsum(edges) > 0).sum())


def token_fit(ids: np.ndarray, is_byte: np.ndarray) -> tuple[float, float]:
    """Share of single-byte tokens, and the tokens' entropy over the most that so many tokens allow."""
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    most = np.log2(min(len(ids), len(is_byte)))
    return float(is_byte[ids].mean()), float(-(counts * np.log2(counts)).sum() / most) if most > 0 else 1.0


def measures(text: str, ids: list[int], is_byte: np.ndarray) -> tuple:
    """The columns of MEASURES for one text with its token ids; the last three are null without words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    chars = len(b"".join(words).decode())
    fit = (chars / len(ids), *token_fit(np.array(ids), is_byte)) if words and ids else (None, None, None)
    return len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_window_words(words), *fit


def measure_column(text, model: bytes):
    """A struct column of MEASURES for a text column; null counts as empty. ``model`` is a sentencepiece model."""

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([tokenizer.is_byte(i) for i in range(tokenizer.vocab_size())])
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measures(t, tokenizer.encode(t, num_threads=1), is_byte) for t in texts], columns=names)

    return measure(F.coalesce(text, F.lit("")))


def distance(measure: str) -> Column:
    """How far a row's measure lies from ``<measure>_mid``, in units that do not depend on its length."""
    away = F.col(measure) - F.col(f"{measure}_mid")
    return away * F.sqrt("n_words") if measure in AVERAGES else away


def bands(measured: DataFrame) -> DataFrame:
    """Per ``band_key``, from all its distinct texts: each measure's median and the accepted distances from it."""
    texts = measured.groupBy("band_key", "text_key").agg(*[F.first(m).alias(m) for m in ("n_words", *LEAST)])
    texts = stored(texts, "quality-texts")
    middle = texts.groupBy(F.col("band_key").alias("_band")).agg(*[F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_mid") for m in LEAST])
    middle = stored(middle, "quality-medians")
    near = texts.join(middle, F.col("band_key").eqNullSafe(F.col("_band")))
    quarters = near.groupBy("_band").agg(
        *[F.first(f"{m}_mid").alias(f"{m}_mid") for m in LEAST],
        *[F.percentile_approx(distance(m), [0.25, 0.75], 10_000).alias(m) for m in LEAST],
    )
    width = lambda m: REACH * F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(LEAST[m]))
    return quarters.select(
        "_band", *[F.col(f"{m}_mid") for m in LEAST],
        *[(F.col(m)[0] - width(m)).alias(f"{m}_low") for m in LEAST], *[(F.col(m)[1] + width(m)).alias(f"{m}_high") for m in LEAST],
    )


def quality_rules(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", band_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: id, row key, the measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30% of the words in 8-word sequences that repeat.
    ``kept``: not base_failed, and every measure within the band of the row's language. Null texts
    count as empty and fail; rows with a null language share a band. Extra columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    measured = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(band_col).cast("string").alias("band_key"),
        F.xxhash64(F.col(text_col)).alias("text_key"), measure_column(F.col(text_col), model).alias("m"),
    ).select("id", "key", "band_key", "text_key", "m.*")
    measured = stored(measured, "quality-measures")
    limits = stored(bands(measured), "quality-bands")
    fits = F.lit(True)
    for m in LEAST:
        fits = fits & F.coalesce(distance(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.join(limits, F.col("band_key").eqNullSafe(F.col("_band")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & fits)
        .select("id", "key", *[f.split()[0] for f in MEASURES.split(", ")], "base_failed", "kept")
    )
