"""How the tokens of two vocabularies lie over each other: byte-level BPE (A) and sentencepiece BPE (B).

Both encode the same bytes, a space and the text. Where a token of each ends at the same byte, a group
ends; inside a group, tokens are linked if they share bytes. Every shared end before a token that starts
with a space is an anchor, and the anchors cut a text into windows, mostly single words. The alignment
inside a window depends on its token ids alone, so each task aligns equal windows once and remembers
them by their ids.

Neither vocabulary has tokens that reach over the start of a word, so a task also encodes each word only
once. Texts with white space that this doesn't hold for, or with very long words, are encoded whole.

``count_links`` adds up over the corpus how often two ids are linked, and says for each text how
usual its links are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import stored, text_blocks
from nextitem.operators.indexing import broadcast_if_small

# Bytes of text encoded together, and words and windows remembered by one task before it starts anew.
BLOCK, REMEMBERED = 1 << 20, 400_000
# The split rule of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The rank encoder takes quadratic time on long unbroken strings; texts with one go to the other library.
LONG = 1000
_UNBROKEN = re.compile(rf"\S{{{LONG}}}|\s{{{LONG}}}")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def byte_level_encoder(tokenizer_json: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """(text -> ids, bytes of each id) of a byte-level BPE vocabulary; special strings are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(tokenizer_json)
    slow.encode_special_tokens = True
    slow.no_padding()
    slow.no_truncation()
    letters = byte_letters()
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    special = {t.content for t in slow.get_added_tokens_decoder().values()}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    of_id = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        of_id[i] = token
    return lambda text: slow.encode(text, add_special_tokens=False).ids if _UNBROKEN.search(text) else fast.encode_ordinary(text), of_id


def piece_encoder(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes], bool]:
    """(texts -> ids, bytes of each id, whether no piece has a space behind another character) of a
    sentencepiece vocabulary with byte fallback."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    of_id = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return lambda texts: pieces.encode(texts, num_threads=1), of_id, not any("▁" in name.lstrip("▁") for name in names)


def align_windows(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, decimals: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    """The groups and links of two lists of ids that stand for the same bytes.

    Returns the links as ``a << 32 | b``, the byte where each link's overlap ends, the groups as text with
    a semicolon after each, and the length of that text up to each token's end in ``a``. ``decimals`` holds
    the digits of each id, with zero bytes to fill up.
    """
    a_ends, b_ends = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    ends_a, ends_b = np.zeros(a_ends[-1] + 1, bool), np.zeros(a_ends[-1] + 1, bool)
    ends_a[a_ends], ends_b[b_ends] = True, True
    # Between two ends there is one token of each.
    ends = np.flatnonzero(ends_a | ends_b)
    place = [np.cumsum(of[ends]) - of[ends] for of in (ends_a, ends_b)]
    links = a[place[0]] << 32 | b[place[1]]
    a_last, b_last = ends_b[a_ends], ends_a[b_ends]
    a_groups, b_groups = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
    order = np.empty(len(a) + len(b), np.int64)
    a_place = np.arange(len(a)) + np.append(0, b_groups)[np.cumsum(a_last) - a_last]
    b_place = np.arange(len(b)) + a_groups[np.cumsum(b_last) - b_last]
    order[a_place], order[b_place] = a, b
    marks = np.full(len(order), ord(","), np.uint8)
    marks[a_place[a_last]], marks[b_place[b_last]] = ord("|"), ord(";")
    letters = np.concatenate([decimals[order], marks[:, None]], axis=1)
    lengths = np.cumsum(np.count_nonzero(letters, axis=1))
    # Where an A token ends a group, the text goes on to the end of the group's B tokens.
    until = np.zeros(len(a), np.int64)
    until[a_last] = lengths[b_place[b_last]]
    return links, ends, letters[letters > 0].tobytes(), until


class WindowAligner:
    """Aligns texts window by window and remembers the windows by their ids."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.encode_a, a_bytes = byte_level_encoder(tokenizer_json)
        self.encode_b, b_bytes, self.cuts_words = piece_encoder(model)
        self.sizes = np.array([len(t) for t in a_bytes]), np.array([len(t) for t in b_bytes])
        self.spaced = np.array([t[:1] == b" " for t in a_bytes]), np.array([t[:1] == b" " for t in b_bytes])
        self.bytes = [np.frombuffer(b"".join(of_id), np.uint8) for of_id in (a_bytes, b_bytes)]
        self.first = [np.cumsum(size) - size for size in self.sizes]
        names = np.arange(max(map(len, self.sizes))).astype("S")
        self.decimals = names.view(np.uint8).reshape(len(names), -1)
        self._forget()

    def _forget(self) -> None:
        # Windows by their ids, and by the word they stand for; None where a word can't stand alone.
        self.number: dict[bytes, int] = {}
        self.words: dict[str, int | None] = {}
        self.groups: list[bytes] = []
        self.links: list[bytes] = []
        # Tokens of A and B in each window, as ``a << 32 | b``.
        self.counts: list[int] = []

    def _stands_for(self, side: int, ids: np.ndarray, whole: bytes) -> bool:
        size = self.sizes[side][ids]
        if size.sum() != len(whole):
            return False
        at = np.repeat(self.first[side][ids] - (np.cumsum(size) - size), size) + np.arange(len(whole))
        return self.bytes[side][at].tobytes() == whole

    def _encoded(self, text: str, parts: list[str]) -> list[int]:
        """The windows of ``text``, whose ``parts`` B encodes alone; none where the tokens' bytes are not a space and the text."""
        whole = f" {text}".encode("utf-8", "replace")
        a = np.array(self.encode_a(f" {text}"), np.int64)
        b = np.array(list(chain.from_iterable(self.encode_b(parts))), np.int64)
        if not (self._stands_for(0, a, whole) and self._stands_for(1, b, whole)):
            return []
        keys = self._windows(a, b)
        new = list(set(keys).difference(self.number))
        if new:
            self._align_new(new)
        return list(map(self.number.__getitem__, keys))

    def _learn(self, words: set[str]) -> None:
        self.words.update(dict.fromkeys(words))
        if self.cuts_words:
            alone = [w for w in words if 0 < len(w) < LONG and "▁" not in w and not (w[0].isspace() or w[-1].isspace())]
            numbers = self._encoded(" ".join(alone), alone) if alone else []
            if len(numbers) == len(alone):
                self.words.update(zip(alone, numbers))

    def _windows(self, a: np.ndarray, b: np.ndarray) -> list[bytes]:
        """The ids of each window as a key: the number of ids from A, these ids, and those from B."""
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b))]
        cuts = []
        for ids, own, other, spaced in zip((a, b), ends, ends[::-1], self.spaced):
            shared = np.zeros(own[-1] + 1, bool)
            shared[other] = True
            cuts.append(np.flatnonzero(shared[own] & np.append(spaced[ids[1:]], True)) + 1)
        sizes = [np.diff(cut, prepend=0) for cut in cuts]
        stops = np.cumsum(1 + sizes[0] + sizes[1])
        starts = stops - 1 - sizes[0] - sizes[1]
        line = np.empty(stops[-1], np.uint32)
        line[starts] = sizes[0]
        for ids, cut, size, offset in zip((a, b), cuts, sizes, (starts + 1, starts + 1 + sizes[0])):
            line[np.arange(len(ids)) + np.repeat(offset - (cut - size), size)] = ids
        raw = line.tobytes()
        return [raw[s:e] for s, e in zip((4 * starts).tolist(), (4 * stops).tolist())]

    def _align_new(self, keys: list[bytes]) -> None:
        line = np.frombuffer(b"".join(keys), np.uint32).astype(np.int64)
        sizes = np.array([len(key) // 4 for key in keys])
        starts = np.cumsum(sizes) - sizes
        within = np.arange(len(line)) - np.repeat(starts, sizes)
        from_a = within <= np.repeat(line[starts], sizes)
        a = line[from_a & (within > 0)]
        links, ends, groups, until = align_windows(a, line[~from_a], *self.sizes, self.decimals)
        last = np.cumsum(line[starts]) - 1
        link_ends = np.searchsorted(ends, np.cumsum(self.sizes[0][a])[last], side="right")
        for found, text, stops in ((self.links, links.tobytes(), 8 * link_ends), (self.groups, groups, until[last])):
            stops = stops.tolist()
            found += [text[s:e] for s, e in zip([0, *stops], stops)]
        self.counts += (line[starts] << 32 | sizes - 1 - line[starts]).tolist()
        self.number.update(zip(keys, range(len(self.number), len(self.number) + len(keys))))

    def __call__(self, texts: list[str]) -> pd.DataFrame:
        if len(self.words) + len(self.number) > REMEMBERED:
            self._forget()
        split = [text.split(" ") if text else [] for text in texts]
        self._learn(set().union(*split).difference(self.words))
        rows = []
        for text, words in zip(texts, split):
            windows = list(map(self.words.__getitem__, words))
            if None in windows:
                windows = self._encoded(text, [text])
            groups = b"".join(map(self.groups.__getitem__, windows))
            links, times = np.unique(np.frombuffer(b"".join(map(self.links.__getitem__, windows)), np.int64), return_counts=True)
            tokens = sum(map(self.counts.__getitem__, windows))
            rows.append((tokens >> 32, tokens & 0xFFFFFFFF, groups.count(b";"), int(times.sum()), groups[:-1], links, times))
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])


def align_tokens(docs: DataFrame, tokenizer_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``links`` and ``times``.

    ``groups`` writes the ids of each group as ``a1,a2|b1`` with semicolons between groups. ``links`` holds
    each linked pair of ids once, as ``a << 32 | b``, and ``times`` how often it occurs in the text. Null and
    empty texts, and texts that a vocabulary does not give back byte for byte, have no tokens: zeros and
    empty lists. Other columns of ``docs`` are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(pieces_path, "rb") as f:
        model = f.read()

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = WindowAligner(tokenizer_json, model)
        for block in text_blocks(batches, BLOCK):
            yield pd.concat([block[["id"]], aligner(block["text"].tolist())], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups binary, links array<bigint>, times array<bigint>"
    return rows.mapInPandas(aligned, schema).withColumn("groups", F.col("groups").cast("string"))


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links`` and ``times``.

    A pair's count is the number of links that hold it in all of ``aligned``. ``n_best`` counts a text's
    links whose pair has the highest count of all pairs with the same B id, ties included; ``count_sum``
    adds up the counts of all its links. ``aligned`` is stored first, so texts are encoded once.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    each = aligned.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_link")).select("_row", "_link.*")
    counts = stored(each.groupBy("links").agg(F.sum("times").alias("count")), "link-counts")
    b_id = F.col("links").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest"))
    usual = counts.join(highest, b_id == F.col("b")).select("links", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = each.join(broadcast_if_small(stored(usual, "usual-links")), "links").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return aligned.drop("links", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
