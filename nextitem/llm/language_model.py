"""Scoring texts with a smoothed bigram model, run as a weighted backoff automaton.

The states are words. An arc stands for a pair of words seen in training and carries the smoothed
log-probability of the second after the first; where a state has no arc for the next word, its
failure arc leads to the state without history and carries the backoff weight. A text is scored in
one pass from left to right that holds the state and adds up the weights.

The smoothing is a Dirichlet prior on the single-word model, so all weights follow from counts:

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | h) = (c(h w) + PRIOR * p(w)) / (c(h) + PRIOR)

The automaton of a whole corpus fits no machine. Texts are therefore handled in blocks: a block sends
its words and pairs to be counted over the corpus and gets back their totals, in its own order. These
are all arcs that its texts can reach. Words and pairs are dealt out by their hash, already counted
within each block, so a frequent word adds one number per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import stored

PRIOR = 30.0
# Bytes of text in a block, and words counted together in one group.
BLOCK = 1 << 22
GROUP = 1 << 20
# Bytes of blocks that a Python task gets at once.
BATCH = 1 << 24
# The code of the end token, and of the start in a history.
END = 0
_END_KEY = np.uint64(1)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        begin = total = 0
        for i, text in enumerate(batch["text"], 1):
            total += len(text)
            if total >= BLOCK or i == len(batch):
                yield batch.iloc[begin:i]
                begin, total = i, 0


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block: its rows' ids, sizes and training flags, its vocabulary's keys and all tokens as codes."""
    for block in _blocks(batches):
        codes: dict[bytes, int] = {}
        tokens: list[int] = []
        sizes = []
        for text in block["text"]:
            words = text.lower().split()
            tokens += [codes.setdefault(w, len(codes) + 1) for w in words]
            tokens.append(END)
            sizes.append(len(words) + 1)
        keys = np.array([_END_KEY, *map(xxhash.xxh3_64_intdigest, codes)], dtype=np.uint64)
        yield pd.DataFrame({
            "block": [int(block["row"].iloc[0])], "ids": [block["id"].tolist()], "sizes": [np.array(sizes, dtype=np.int64).tobytes()],
            "training": [block["training"].to_numpy(bool).tobytes()], "keys": [keys.tobytes()], "tokens": [np.array(tokens, dtype=np.int32).tobytes()],
            "n_tokens": [len(tokens)], "n_training": [int(np.array(sizes)[block["training"].to_numpy(bool)].sum())], "n_texts": [int(block["training"].sum())],
        })


def histories(tokens: np.ndarray) -> np.ndarray:
    """The code before each token; the start of a text has the end's code."""
    return np.concatenate([[END], tokens[:-1]])


def grams(row, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct words or pairs: (keys in ascending order, codes in the same order, counts in training texts)."""
    tokens, keys = np.frombuffer(row.tokens, np.int32).astype(np.int64), np.frombuffer(row.keys, np.uint64)
    training = np.repeat(np.frombuffer(row.training, bool), np.frombuffer(row.sizes, np.int64))
    codes = tokens if kind == "word" else histories(tokens) << 32 | tokens
    distinct, place = np.unique(codes, return_inverse=True)
    counts = np.bincount(place[training], minlength=len(distinct))
    if kind == "word":
        hashes = keys[distinct]
    else:
        hashes = (keys[distinct >> 32] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x94D049BB133111EB) + keys[distinct & 0xFFFFFFFF]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(hashes)
    return hashes[order], distinct[order], counts[order]


def _requests(kind: str, groups: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, _, counts = grams(row, kind)
                group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
                yield pd.DataFrame(
                    [(row.block, int(group[a]), keys[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes()) for a, b in zip(cuts, cuts[1:])],
                    columns=["block", "group", "keys", "counts"],
                )

    return ask


def _total(asked: pd.DataFrame) -> pd.DataFrame:
    """The corpus totals of one group's keys, for each block in the order in which it asked."""
    keys = [np.frombuffer(k, np.uint64) for k in asked["keys"]]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([np.frombuffer(c, np.int32) for c in asked["counts"]])).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({"block": asked["block"], "group": asked["group"], "totals": [a.tobytes() for a in answers], "n_known": int((totals > 0).sum())})


def counted(blocks: DataFrame, kind: str, groups: int) -> DataFrame:
    """(block, group, totals, n_known): the training counts of every block's words or pairs over all blocks."""
    asked = blocks.select("block", "sizes", "training", "keys", "tokens").mapInPandas(_requests(kind, groups), "block bigint, group bigint, keys binary, counts binary")
    return stored(asked.groupBy("group").applyInPandas(_total, "block bigint, group bigint, totals binary, n_known bigint"), f"model-{kind}s", BATCH)


class Automaton:
    """The part of the model that one block can reach, over the block's own word codes."""

    def __init__(self, row, n_training: int, n_texts: int, n_words: int):
        _, words, _ = grams(row, "word")
        _, pairs, _ = grams(row, "pair")
        self.seen = np.zeros(len(row.keys) // 8, dtype=np.int64)
        self.seen[words] = np.concatenate([np.frombuffer(t["totals"], np.int64) for t in sorted(row.words, key=lambda t: t["group"])])
        p_word = (self.seen + 1) / (n_training + n_words + 1)
        history = self.seen.copy()
        history[END] = n_texts  # as a history, this code is the start of a text
        together = np.concatenate([np.frombuffer(t["totals"], np.int64) for t in sorted(row.pairs, key=lambda t: t["group"])])
        arcs = together > 0
        pairs, together = pairs[arcs], together[arcs]
        weight = np.log10((together + PRIOR * p_word[pairs & 0xFFFFFFFF]) / (history[pairs >> 32] + PRIOR))
        # The last arc leads nowhere; it ends the search for missing ones.
        order = np.argsort(pairs)
        self.arcs, self.weights = np.append(pairs[order], np.iinfo(np.int64).max), np.append(weight[order], 0.0)
        self.failure = np.log10(PRIOR / (history + PRIOR))
        self.alone = np.log10(p_word)

    def steps(self, tokens: np.ndarray) -> np.ndarray:
        """The weight of each step through texts that stand one after the other, read from left to right.

        A step starts in the state that the last one led to. Where that has no arc for the token, it goes
        over the failure arc.
        """
        state = histories(tokens)
        arc = state << 32 | tokens
        at = np.searchsorted(self.arcs, arc)
        return np.where(self.arcs[at] == arc, self.weights[at], self.failure[state] + self.alone[tokens])


def _score(n_training: int, n_texts: int, n_words: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                model = Automaton(row, n_training, n_texts, n_words)
                tokens, sizes = np.frombuffer(row.tokens, np.int32).astype(np.int64), np.frombuffer(row.sizes, np.int64)
                starts = np.cumsum(sizes) - sizes
                yield pd.DataFrame({
                    "id": row.ids, "held_out": ~np.frombuffer(row.training, bool), "n_tokens": sizes,
                    "n_known": np.add.reduceat((model.seen > 0)[tokens].astype(np.int64), starts),
                    "base_score": np.add.reduceat(model.alone[tokens], starts),
                    "score": np.add.reduceat(model.steps(tokens), starts),
                })

    return score


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where the condition ``held_out`` is not true, and scores all.
    Null texts count as empty: one end token. ``base_score`` is the single-word model's, ``n_known``
    the tokens that occur in training. Other columns of ``docs`` are not read.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), (~F.coalesce(held_out, F.lit(False))).alias("training"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    id_type = dict(rows.dtypes)["id"]
    schema = f"block bigint, ids array<{id_type}>, sizes binary, training binary, keys binary, tokens binary, n_tokens bigint, n_training bigint, n_texts bigint"
    blocks = stored(rows.mapInPandas(_encode, schema), "model-blocks")
    size = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_tokens", "n_training", "n_texts")]).first()
    groups = math.ceil(max(1, size["n_tokens"]) / GROUP)
    words, pairs = counted(blocks, "word", groups), counted(blocks, "pair", groups)
    n_words = words.groupBy("group").agg(F.max("n_known").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    totals = [t.groupBy("block").agg(F.collect_list(F.struct("group", "totals")).alias(name)) for t, name in ((words, "words"), (pairs, "pairs"))]
    scored = blocks.drop("n_tokens", "n_training", "n_texts").join(totals[0], "block").join(totals[1], "block").mapInPandas(
        _score(size["n_training"], size["n_texts"], n_words), f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return stored(scored, "model-scores", BATCH).select("id", "held_out", "n_tokens", "n_known", F.lit(size["n_training"]).cast("bigint").alias("train_tokens"), "base_score", "score")
