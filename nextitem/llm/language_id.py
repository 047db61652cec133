"""The language of a text from averaged embeddings of hashed subwords and a linear softmax.

A text becomes lower-case letters with single spaces between words. Its subwords, the strings of one
to four characters inside words, with the spaces at their ends, are hashed into a table of
embeddings; their mean goes through a linear layer and a softmax.

Training takes a bounded sample (``PER_LANGUAGE`` texts of each language, ``SUBWORDS`` subwords drawn
from all over each text) to the driver and runs stochastic gradient descent in numpy. A fifth of the
sample is kept from training and calibrates the model: it sets the softmax's temperature, and the
least score at which a prediction is right often enough; predictions below are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import text_blocks

# Texts of each language in the training sample, and in the whole sample.
PER_LANGUAGE, SAMPLE = 2_000, 40_000
# The most frequent labels are learned, up to this many.
MAX_LANGUAGES = 400
# Subwords that stand for one text of the sample.
SUBWORDS = 400
# Rows of the embedding table (a power of two) and numbers in a row.
BUCKETS, WIDTH = 1 << 16, 16
EPOCHS, RATE = 5, 0.5
# Share of right predictions wanted among those that are not rejected.
PRECISION = 0.99
# Label of texts without a letter.
UNKNOWN = "und"
# Bytes of text classified together, and characters whose subwords are held at once.
BLOCK, PART = 1 << 21, 1 << 18


def letters(text: Column) -> Column:
    """``text`` in lower case with one space for everything between letters; empty without letters."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the text, bucket) of every subword of texts made by ``letters``, in parts of bounded size."""
    spaced = [f" {text} " for text in texts]
    line = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(text) for text in spaced])
    for low in range(0, len(line), PART):
        part = line[low : low + PART + 3]
        letter = part != ord(" ")
        hashed = np.zeros(len(part), np.uint32)
        for size in range(1, min(4, len(part)) + 1):
            n = len(part) - size + 1
            hashed = (hashed[:n] ^ part[size - 1 :]) * np.uint32(0x01000193) + np.uint32(size)
            # Spaces stand at the ends only, and not alone.
            whole = letter[:n] | letter[size - 1 :] if size < 3 else np.logical_and.reduce([letter[k : k + n] for k in range(1, size - 1)])
            place = np.flatnonzero(whole[:PART])
            yield np.searchsorted(ends, place + low, side="right"), (hashed[place] ^ hashed[place] >> np.uint32(15)) & np.uint32(BUCKETS - 1)


@dataclass
class Classifier:
    """A trained model: ``languages``, embeddings, softmax weights and bias, and the least score that is not rejected."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    least_score: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """The probability of each language for each text (made by ``letters``, not empty)."""
        total, count = np.zeros((len(texts), WIDTH)), np.zeros((len(texts), 1))
        for text, bucket in subwords(texts):
            if len(text):
                first = np.concatenate([[0], np.flatnonzero(np.diff(text)) + 1])
                total[text[first]] += np.add.reduceat(self.embeddings[bucket], first, axis=0)
                count[text[first], 0] += np.diff(np.concatenate([first, [len(text)]]))
        return softmax(total / count @ self.weights + self.bias)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(examples: list[np.ndarray], labels: np.ndarray, languages: list[str]) -> Classifier:
    """A calibrated classifier from the buckets of each example and the number of its language."""
    draw = np.random.default_rng(1)
    embeddings = draw.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    weights, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    counted = [np.unique(buckets, return_counts=True) for buckets in examples]
    shares = [(ids, (counts / counts.sum()).astype(np.float32)) for ids, counts in counted]
    order = draw.permutation(len(examples))
    calibration, training = order[: len(order) // 5], order[len(order) // 5 :]
    steps = EPOCHS * len(training)
    for step, i in enumerate(np.concatenate([draw.permutation(training) for _ in range(EPOCHS)]) if steps else []):
        ids, share = shares[i]
        mean = share @ embeddings[ids]
        loss = softmax(mean @ weights + bias)
        loss[labels[i]] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        back = weights @ loss
        weights -= rate * np.outer(mean, loss)
        bias -= rate * loss
        embeddings[ids] -= rate * np.outer(share * len(share), back) / np.float32(np.sqrt(len(share)))
    return _calibrated(Classifier(languages, embeddings, weights, bias), [shares[i] for i in calibration], labels[calibration])


def _calibrated(model: Classifier, shares: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Classifier:
    """``model`` with the temperature that suits examples it has not seen best, and the least score for ``PRECISION``."""
    if not shares:
        return model
    values = np.array([share @ model.embeddings[ids] @ model.weights + model.bias for ids, share in shares])
    of_label = np.arange(len(labels)), labels
    heat = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(values / t)[of_label] + 1e-12).mean())
    found = softmax(values / heat)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum(found.argmax(axis=1)[order] == labels[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    least = 1.0 if not len(enough) else 0.0 if enough[-1] == len(order) - 1 else float(found.max(axis=1)[order[enough[-1]]])
    return Classifier(model.languages, model.embeddings, (model.weights / heat).astype(np.float32), (model.bias / heat).astype(np.float32), least)


def _drawn_subwords(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        features = []
        for text in batch["text"]:
            buckets = np.concatenate([bucket for _, bucket in subwords([text])])
            drawn = np.random.default_rng(len(buckets)).integers(0, len(buckets), SUBWORDS) if len(buckets) > SUBWORDS else slice(None)
            features.append(buckets[drawn].astype(np.uint32).tobytes())
        yield pd.DataFrame({"lang": batch["lang"], "buckets": features})


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Classifier | None:
    """A classifier of the languages in ``labelled``, or None when no row has a language and a letter.

    Copies of a text count once in the sample, so that a text with very many copies does not fill it.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).orderBy(F.col("n").desc(), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return None
    wanted = min(PER_LANGUAGE, SAMPLE // len(sizes))
    share = F.create_map(*[F.lit(v) for row in sizes for v in (row["lang"], min(1.0, wanted / max(1, row["n"])))])
    drawn = known.where(place <= share[F.col("lang")]).select("lang", letters(F.col("text")).alias("text")).distinct()
    sample = sorted(map(tuple, drawn.mapInPandas(_drawn_subwords, "lang string, buckets binary").collect()))
    languages = sorted({lang for lang, _ in sample})
    return train([np.frombuffer(b, np.uint32) for _, b in sample], np.array([languages.index(lang) for lang, _ in sample]), languages)


def predict(docs: DataFrame, model: Classifier | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred``, ``score`` (the calibrated probability) and ``rejected``.

    The whole text is read. Null texts and texts without a letter get the language ``und``, score 0 and
    are rejected; so do all texts when nothing could be learned. Columns of ``docs`` with these three
    names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            found = [pd.DataFrame({"lang": [], "score": []})]
            for block in text_blocks(iter([batch.to_frame("text")]), BLOCK):
                lang, score = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
                some = np.flatnonzero(block["text"].str.len() > 0)
                if model is not None and len(some):
                    chances = model.probabilities(block["text"].iloc[some].tolist())
                    lang[some], score[some] = np.array(model.languages, object)[chances.argmax(axis=1)], chances.max(axis=1)
                found.append(pd.DataFrame({"lang": lang, "score": score}))
            yield pd.concat(found[1:] or found, ignore_index=True)

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    least = 0.0 if model is None else model.least_score
    best = docs.select(*rest, classified(letters(F.col(text_col))).alias("_language"))
    score = F.least(F.col("_language.score"), F.lit(1.0))
    return best.select(*rest, F.col("_language.lang").alias("lang_pred"), score.alias("score"), ((F.col("_language.lang") == UNKNOWN) | (score < least)).alias("rejected"))
