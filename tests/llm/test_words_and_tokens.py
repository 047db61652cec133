"""Periodic runs, languages and linked tokens against brute-force versions on small rows, odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextitem.llm import jobs, language_id, periodic_runs, token_alignment
from tests.llm.test_corpus_operators import made

# A text that only repeats one word is a loop, and so is one with a long period.
DRAW = random.Random(11)
LONG_LOOP = [f"w{DRAW.randint(0, 9)}" for _ in range(70)]


def brute_runs(words):
    """All runs by comparing words at every distance."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("short", [16, 32])
def test_runs_match_brute_force(short):
    draw = random.Random(short)
    texts = []
    for _ in range(400):
        text = []
        for _ in range(draw.randint(0, 4)):
            period = [draw.randrange(draw.choice([2, 3, 40])) for _ in range(draw.choice([1, 2, 5, 16, 31, 33, 64, 71]))]
            if len(period) > 30 and draw.random() < 0.4:
                period[5:20] = [period[5]] * 15  # a shorter run inside each period
            text += (period * draw.choice([1, 3, 4, 6]))[: draw.choice([None, -1, -3])]
        texts.append(text)
    found = periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int64), [len(t) for t in texts], short)
    runs = [[] for _ in texts]
    for text, *run in found.itertuples(index=False):
        runs[text].append(tuple(map(int, run)))
    assert runs == [brute_runs(t) for t in texts]
    assert sum(map(len, runs)) > 300


def test_run_report(spark):
    texts = [None, "", " \n\t", "a", "a a a a a", "b a\na\ta a  a a c", "x y x y x y x z " + "q " * 9, " ".join(LONG_LOOP * 5 + ["end"]), "no\xa0no " * 7, "k " * 50_000]
    docs = made(spark, texts)
    expected = []
    for row in docs.collect():
        words = (row.text or "").encode().split()
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, length, p in runs for i in range(s + p, s + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        digest = sha256("".join(f"{s},{length},{p}\n" for s, length, p in runs).encode()).hexdigest()
        rest = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((row.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, digest, sha256(rest).hexdigest()))
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


# Made-up words with the endings and letters of four invented languages.
ENDINGS = {"aa": ["ung", "heit", "sch"], "bb": ["tion", "the", "ing"], "cc": ["ción", "os", "ñar"], "dd": ["eaux", "ère", "oui"]}


def invented(lang, draw, n):
    return " ".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") + draw.choice(ENDINGS[lang]) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    draw = random.Random(4)
    rows = [(i, invented(lang, draw, draw.randint(3, 60)), lang, "s", 0.5) for i, lang in enumerate(list(ENDINGS) * 150)]
    docs = spark.createDataFrame([*rows, *[rows[0]] * 300], "doc_id bigint, text string, lang string, source string, score double")
    model = language_id.fit(docs.where("doc_id % 5 != 0"))
    assert model.languages == list(ENDINGS)
    unseen = language_id.predict(docs.where("doc_id % 5 = 0 and doc_id > 0"), model)
    assert unseen.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score", "rejected"]
    result = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert result[0] > 0.97 and 0 <= result[1] <= result[2] <= 1


def test_texts_without_letters_have_no_language(spark):
    model = language_id.Classifier(["aa", "bb"], np.ones((language_id.BUCKETS, language_id.WIDTH), np.float32), np.eye(16, 2, dtype=np.float32), np.zeros(2, np.float32))
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "12 ²! _"), (None, "é"), (5, "x" * 1_000_000)], "doc_id bigint, text string")
    found = [(r.doc_id, r.lang_pred, r.rejected) for r in language_id.predict(docs, model).collect()]
    assert found == [(1, "und", True), (1, "und", True), (2, "und", True), (3, "und", True), (None, "aa", False), (5, "aa", False)]
    assert language_id.fit(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}


def test_parts_of_a_long_text_add_up(monkeypatch):
    text = invented("aa", random.Random(1), 50)
    whole = Counter(int(b) for _, part in language_id.subwords([text, "é"]) for b in part)
    monkeypatch.setattr(language_id, "PART", 7)
    assert Counter(int(b) for _, part in language_id.subwords([text, "é"]) for b in part) == whole


@pytest.fixture(scope="module")
def vocabularies():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))


def placed_tokens(text, vocabularies):
    """(start, end, id) of each token under both vocabularies, encoded whole; none where the bytes differ from the text's."""
    a, b = vocabularies
    letters, both = token_alignment.byte_letters(), []
    ids = a.encode(" " + text, add_special_tokens=False).ids
    both.append([(bytes(letters[c] for c in a.id_to_token(i)), i) for i in ids])
    both.append([(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode(), i) for i in b.encode(text)])
    if not text or any(b"".join(t for t, _ in side) != (" " + text).encode() for side in both):
        return [], []
    placed = []
    for side in both:
        ends = np.cumsum([len(t) for t, _ in side]).tolist()
        placed.append([(e - len(t), e, i) for (t, i), e in zip(side, ends)])
    return placed


def test_linked_tokens_match_brute_force(spark, vocabularies):
    draw = random.Random(8)
    parts = ["the", " ", "  ", "\n", "über", "<|endoftext|>", "<s>", "日本語", "　", "a1b2", "...", "😀", " x ", "\xa0", "don't", "ing", "Zusammenhang", "\x00", "<0x0A>"]
    texts = [None, "", " ", "a ", "▁x", "a ▁b", "y" * 3000, " " * 2500] + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 20))) for _ in range(120)]
    docs = made(spark, texts)
    expected, links = [], []
    for row in docs.collect():
        a, b = placed_tokens(row.text or "", vocabularies)
        links.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        ends, groups, low = sorted({x[1] for x in a} & {y[1] for y in b}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for _, e, i in side if low < e <= end) for side in (a, b)))
            low = end
        expected.append([row.doc_id, len(a), len(b), len(ends), len(links[-1]), ";".join(groups)])
    counts = Counter(pair for row in links for pair in row)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    for row, found in zip(expected, links):
        row += [sum(counts[pair] == highest[pair[1]] for pair in found), sum(counts[pair] for pair in found)]
    aligned = token_alignment.align_tokens(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model"))
    got = token_alignment.count_links(aligned).select("id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted((list(r) for r in got.collect()), key=str) == sorted(expected, key=str)
    assert sum(row[4] for row in expected) > 2000


def test_jobs_read_whole_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    linked = jobs.document_token_links(spark, tables)
    assert linked.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert linked.count() == n == jobs.document_languages(spark, tables).count()
