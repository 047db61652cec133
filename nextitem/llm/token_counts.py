"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Most space-separated pieces of a text are single tokens of the vocabulary. Which ones are is found
once, by encoding every vocabulary string alone: a string that comes back as one token is a whole
token. Such pieces count as one without running any merges; every other piece goes through the
tokenizer once per task and is then remembered.

Cutting a text at a space is exact where the space stands between two characters that are not white
space: the vocabulary's split rule always attaches such a space to what follows. Texts with other
spaces, or with the text of a special token, are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces remembered by one task before it starts anew.
REMEMBERED = 1_000_000


def whole_tokens(tokenizer) -> set[str]:
    """The vocabulary strings that are encoded as exactly one token when they stand alone."""
    strings = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in strings if s and "�" not in s]
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return {s for s, e in zip(strings, found) if len(e.ids) == 1}


def _counter(tokenizer_json: str) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    bound_space = re.compile("|".join([r"^ ", r" $", r"\s ", r" \s", *map(re.escape, special)]))
    # A piece is looked up without the space in front of it.
    whole = {s[1:]: 1 for s in whole_tokens(tokenizer) if s[0] == " " and len(s) > 1 and not re.search(r"\s", s[1:])}
    known: dict[str, int] = dict(whole)

    def merged(strings: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch(strings, add_special_tokens=False)]

    def count(texts: list[str]) -> list[int]:
        nonlocal known
        if len(known) > REMEMBERED:
            known = dict(whole)
        pieces: list[list[str] | None] = [None if bound_space.search(t) else t.split(" ") for t in texts]
        rest = [w for w in set().union(*(p[1:] for p in pieces if p)) if w not in known]
        known.update(zip(rest, merged([" " + p for p in rest])))
        # The first piece has no space in front; a text that can't be cut is its own first piece.
        first = merged([t if p is None else p[0] for t, p in zip(texts, pieces)])
        return [n + (sum(map(known.__getitem__, p[1:])) if p else 0) for n, p in zip(first, pieces)]

    return count


def n_tokens(text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of ``text`` without added begin or end tokens; 0 for null or empty text.

    ``tokenizer_json`` is the content of a ``tokenizers`` file with byte-level BPE.
    """

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(tokenizer_json)
        for texts in batches:
            counts: list[int] = []
            for i in range(0, len(texts), 500):
                counts += count(texts.iloc[i : i + 500].tolist())
            yield pd.Series(counts, dtype="int64")

    return tokens(F.coalesce(text, F.lit("")))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, UTF-8 bytes, tokens and whether the tokens exceed ``limit``.

    Null texts count as empty (0 bytes, 0 tokens). Repeated rows each get a row; other columns of
    ``docs`` are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("bigint").alias("n_bytes"), n_tokens(text, tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
