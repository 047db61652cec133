"""Benchmark decontamination: training texts that contain test items.

Every document is cut into overlapping passages, and each passage is a BM25 query against an inverted
index of the test items. An item matters only if at least 80% of its five-word shingles stand in the
passage. That bounds the score from below: at most a fifth of the shingles may be missing, hence at
most as many words, at worst those that score highest. Each item has its own such threshold, so
retrieval loses no match.

The postings of an item lie in two blocks with known maxima. The first holds its highest impacts, up
to where the rest alone stays below the threshold; a passage without any of these words is passed
over. A passage is scored in full only if what it has of the first block plus the second block's sum
can reach the threshold. Candidates above it are verified shingle by shingle, and their answers, if
the items have any, must stand in the passage too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import row_key
from nextitem.llm.licenses import words_of

SHINGLE = 5
K1, B = 1.2, 0.75
# Test items in one index; more items are searched in several indices of about this size.
ITEMS_PER_INDEX = 50_000


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """All runs of five words; a shorter text is one run."""
    width = min(SHINGLE, len(words))
    return set(zip(*(words[i:] for i in range(width)))) if width else set()


class ItemIndex:
    """Inverted index of test items (id, question, answer) with BM25 impacts in two blocks per item."""

    def __init__(self, items: list[tuple], overlap: float):
        self.ids, self.shingles, self.answers = [], [], []
        terms = []
        for item_id, question, answer in items:
            words = words_of(question or "")
            if words:
                self.ids.append(item_id)
                self.shingles.append(shingles(words))
                self.answers.append(words_of(answer or ""))
                terms.append(Counter(words))
        self.longest = max((sum(t.values()) for t in terms), default=1)
        average = sum(sum(t.values()) for t in terms) / max(1, len(terms))
        holding = Counter(w for t in terms for w in t)
        self.impacts, self.threshold, self.rest = [], [], []
        self.first_block: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.needed = [math.ceil(overlap * len(s) - 1e-9) for s in self.shingles]
        for number, t in enumerate(terms):
            norm = K1 * (1 - B + B * sum(t.values()) / average)
            impact = {w: math.log(1 + (len(terms) - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in t.items()}
            ordered = sorted(impact.items(), key=lambda x: (-x[1], x[0]))
            missing = len(self.shingles[number]) - self.needed[number]
            threshold = sum(v for _, v in ordered[missing:]) - 1e-9
            rest = sum(impact.values())
            for w, v in ordered:
                if rest < threshold:
                    break
                self.first_block[w].append((number, v))
                rest -= v
            self.impacts.append(impact)
            self.threshold.append(threshold)
            self.rest.append(rest + 1e-9)

    def matches(self, words: list[bytes]) -> dict[int, tuple[float, float]]:
        """Item number -> (BM25 score, share of its shingles) of its best passage in a text."""
        step = self.longest + self.longest // 4 + 1
        seen: dict[tuple[int, int], dict[bytes, float]] = {}
        first_block = self.first_block
        for at, word in [(i, w) for i, w in enumerate(words) if w in first_block]:
            # Passages are two steps long and start every step, so a word stands in two of them.
            for passage in {max(0, at // step - 1), at // step}:
                for number, value in first_block[word]:
                    seen.setdefault((passage, number), {})[word] = value
        found: dict[int, tuple[float, float]] = {}
        for (passage, number), part in seen.items():
            if sum(part.values()) + self.rest[number] < self.threshold[number]:
                continue
            text = words[passage * step : (passage + 2) * step]
            there = set(text)
            score = sum(v for w, v in self.impacts[number].items() if w in there)
            if score < self.threshold[number]:
                continue
            shared = len(self.shingles[number] & (shingles(text) if len(self.shingles[number]) > 1 else _runs(text, self.shingles[number])))
            answer = self.answers[number]
            if shared >= self.needed[number] and (not answer or b" %b " % b" ".join(answer) in b" %b " % b" ".join(text)):
                found[number] = max(found.get(number, (0.0, 0.0)), (score, shared / len(self.shingles[number])))
        return found


def _runs(text: list[bytes], single: set[tuple[bytes, ...]]) -> set[tuple[bytes, ...]]:
    """Runs of a text as long as an item's only shingle, which may have fewer than five words."""
    width = len(next(iter(single)))
    return set(zip(*(text[i:] for i in range(width))))


def contaminated(docs: DataFrame, items: DataFrame, overlap: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """One row per document row and test item found in it: id, row key, item id, score and overlap.

    Words are compared without case and punctuation. Null or empty texts and items match nothing; an
    item of fewer than five words must occur whole. Items are handled in indices of bounded size,
    each searched with all passages of all documents, so any number of items works.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    listed = items.select(F.col(item_id_col).alias("item_id"), F.col(question_col).alias("question"), answer.alias("answer"))
    item_type = dict(listed.dtypes)["item_id"]
    parts = max(1, math.ceil(listed.count() / ITEMS_PER_INDEX))
    passages = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {dict(passages.dtypes)['id']}, key bigint, item_id {item_type}, score double, overlap double"
    found = None
    for part in range(parts):
        block = listed.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part)
        matches = passages.mapInPandas(_search([tuple(r) for r in block.collect()], overlap), schema)
        found = matches if found is None else found.union(matches)
    return found


def _search(items: list[tuple], overlap: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(items, overlap)
        for batch in batches:
            rows = [
                (i, key, index.ids[number], score, share)
                for i, key, text in zip(batch["id"], batch["key"], batch["text"])
                for number, (score, share) in sorted(index.matches(words_of(text)).items())
            ]
            yield pd.DataFrame(rows, columns=["id", "key", "item_id", "score", "overlap"])

    return search
