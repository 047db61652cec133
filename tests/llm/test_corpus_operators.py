"""Text operators against brute-force versions on small rows, with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from nextitem.llm import jobs, language_model, licenses, mixture, quality, simhash, substrings, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, key string, n int"


def made(spark, texts, sources=("a",)):
    """Documents with a null id, a repeated row and extra columns whose names the operators use inside."""
    rows = [(i, t, "en", sources[i % len(sources)], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "only this one has no id", None, None, None, None)], DOCS).repartition(3)


def test_repeated_strings_match_brute_force(spark):
    draw = random.Random(5)
    passages = ["".join(draw.choice("ab é\n") for _ in range(400)) for _ in range(4)]
    texts = ["a" * 900, "a" * 199, "a" * 200, "xy" * 20_000, None, "", "q".join(passages)]
    for i in range(30):
        start = draw.randint(0, 150)
        texts.append("".join(draw.choice("abcdefgh ß") for _ in range(draw.randint(0, 500))) + (draw.choice(passages)[start : start + draw.randint(100, 250)] if i % 3 else "") + "end")
    docs = made(spark, texts)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(data[p : p + 200] for _, data in rows for p in range(len(data) - 199))
    expected = []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for p in range(len(data) - 199):
            if seen[data[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), sha256(kept).hexdigest()))
    assert sorted(map(tuple, substrings.repeat_report(docs).collect()), key=str) == sorted(expected, key=str)
    assert sum(e[2] for e in expected) > 0


def test_cut_texts_keep_their_columns(spark):
    passage = "".join(random.Random(1).choice("abcdefgh ") for _ in range(300))
    docs = made(spark, ["first " + passage, passage + " second", passage, "", None, "alone"])
    cut = substrings.remove_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted(r.text for r in cut.where("text is not null and doc_id is not null").collect()) == ["", " second", "alone", "alone", "first "]


def test_fingerprints_and_groups_match_brute_force(spark):
    words = "one two three four five six seven eight nine ten".split()
    draw = random.Random(2)
    base = [draw.choice(words) + str(draw.randint(0, 50)) for _ in range(400)]
    texts = ["", None, "A", "a", "a b", "\xa0x y z w"]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 10)]
    docs = made(spark, texts)

    def fingerprint(text):
        tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        width = min(3, len(tokens))
        hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i : i + width]), 42) for i in range(len(tokens) - width + 1)] if tokens else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    component = {f: {f} for _, f in rows}
    for a in list(component):
        for b in list(component):
            if (a ^ b).bit_count() <= 2 and component[a] is not component[b]:
                component[a] |= component[b]
                for x in component[b]:
                    component[x] = component[a]
    least = lambda f: min((i for i, g in rows if g in component[f] and i is not None), default=None)
    expected = sorted(((i, f"{f:016x}", least(f)) for i, f in rows), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({frozenset(c) for c in component.values()})


def test_links_cover_two_bits_anywhere(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(20)}
    prints |= {p ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for p in prints}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    got = {frozenset((r.a, r.b)) for r in simhash.near_links(frame).collect()}
    assert got == {frozenset((signed(a), signed(b))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_scores_match_a_plain_count(spark):
    docs = made(spark, ["a b c", "A b", "b c é", "", "x y x y x y", None, "a b c a", "zz a b"] * 3)
    hold = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    rows = [(r.doc_id, [*(r.text or "").lower().split(), None]) for r in docs.collect()]
    single, history, pairs = Counter(), Counter(), Counter()
    for i, tokens in rows:
        if not hold(i):
            single.update(tokens)
            history.update(["", *tokens[:-1]])
            pairs.update(zip(["", *tokens[:-1]], tokens))
    n, prior = sum(single.values()), language_model.PRIOR
    p = lambda w: (single[w] + 1) / (n + len(single) + 1)
    expected = {}
    for i, tokens in rows:
        smooth = sum(math.log10((pairs[h, w] + prior * p(w)) / (history[h] + prior)) for h, w in zip(["", *tokens[:-1]], tokens))
        expected[i] = (hold(i), len(tokens), sum(single[w] > 0 for w in tokens), n, sum(math.log10(p(w)) for w in tokens), smooth)
    got = language_model.score_texts(docs, jobs.held_out()).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(expected[r.id])


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello world", " two  spaces ", "tab\t x\n\n y", "", None, "é ßü 日本 語", "it's <|endoftext|> here", "word " * 3000, "\xa0 a　b", "a b's 12 34!?"]
    docs = made(spark, texts)
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(((r.doc_id, len((r.text or "").encode()), n := len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), n > 512) for r in docs.collect()), key=str)
    assert sorted(map(tuple, token_counts.token_counts(docs, path).collect()), key=str) == expected


def test_mixture_reaches_its_targets(spark):
    docs = made(spark, ["w " * (i % 7 + 1) for i in range(3000)], sources=("b", "a", "a", "a", "c", None))
    taken = mixture.copies_to_take(docs)
    assert taken.count() == docs.count()
    for r in taken.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.1) and r.most <= 3
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == taken.agg(F.sum("copies")).first()[0]


def test_targets_above_the_cap_are_shared_out(spark):
    sizes = spark.createDataFrame([("a", 1000, 1.0), ("b", 10, 2.0), ("c", 100, 3.0)], "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 780.0, "b": 30.0, "c": 300.0})


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["bsd"][0]
    texts = ["Under the MIT license, cc-by-nc; under THE mit License", "plain text", "", None, notice.replace("Redistribution", "Copying") + " more", "Apache License, Version 2"]
    got = {r.doc_id: r for r in licenses.license_scan(made(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels, got[0].score) == (3, 0, 7, "cc-by-nc,mit", 1.0)
    assert (got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (0, None, "", 0.0)
    assert got[3].n_words == 0 and got[4].labels == "bsd" and 0.8 <= got[4].score < 1
    assert got[5].base_labels == "apache-2"


def test_phrase_places_match_a_plain_search():
    draw = random.Random(1)
    words = [draw.choice(["cc", "by", "nc", "under", "the", "mit", "license"]).encode() for _ in range(3000)]
    plain = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.encode().split()]
    assert licenses.phrase_places(words, licenses.PHRASES) == plain and len(plain) > 5
    start = time.process_time()
    assert len(licenses.phrase_places([b"cc", b"by", b"nc"] * 300_000, licenses.PHRASES)) == 300_000
    assert time.process_time() - start < 20


def test_identifiers_declare_and_negations_do_not():
    names = {label: re.compile(f"(?<= ){name}(?= )".encode()) for label, name in licenses.DECLARATIONS.items()}
    cases = {
        "SPDX-License-Identifier: GPL-2.0-only": {"gpl-2"}, "SPDX-License-Identifier: MIT": {"mit"}, "SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "This is not licensed under the MIT License.": set(), "It was never released under the BSD license": set(), "licensed under the MIT License, not a toy": {"mit"},
    }
    assert {text: licenses.declared(licenses.words_of(text), names) for text in cases} == cases


def test_licenses_are_told_apart(spark):
    warranty = licenses.license_text("mit").split("\n\n")[-1]
    cases = {
        "Released under the BSD License": "bsd", "Released under the MIT License.": "mit", "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "licensed under the GNU General Public License, version 2": "gpl-2", "licensed under the GNU General Public License, version 3": "gpl-3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3": "lgpl-3",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc", "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        warranty: "mit", licenses.license_text("bsd").split("\n\n")[-1]: "bsd",
        **{licenses.license_text(label): label for label in ("mit", "bsd", "cc-by", "mpl-2", "apache-2", "gpl-2", "gpl-3")},
    }
    got = {r.doc_id: r.labels for r in licenses.license_scan(made(spark, list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_quality_measures_and_verdict(spark):
    draw = random.Random(4)
    words = "the of and house river under green light market paper window summer people after little".split()
    plain = [" ".join(draw.choice(words) for _ in range(120)) for _ in range(60)]
    repeated = "a b c d e f g h " * 6
    texts = [*plain, repeated, "too short", "", None, "x # y\nx # y\n\n" + plain[0], "二ꀁ" * 300 + " q" * 30]
    got = {r.id: r for r in quality.quality_rules(made(spark, texts), jobs.tokenizer_file("piece_bpe_32k.model")).collect()}
    assert all(got[i].kept for i in range(60))
    assert got[60].base_failed and got[60].n_repeat_words == 48
    assert got[61].base_failed and got[62].base_failed and got[63].base_failed and not got[63].kept
    assert (got[64].n_symbols, got[64].n_dup_lines) == (2, 1)
    assert not got[65].kept


def test_copies_of_one_text_leave_the_verdicts_alone(spark):
    # Texts made up for the test: from plain words to mostly rare ones.
    draw = random.Random(5)
    plain = "the of and house river under green light market paper window summer people after little".split()
    rare = "zyxomma qoph kvass tmesis crwth phlox sphynx gneiss vozhd pschent fjeld mzungu".split()
    text = lambda share: " ".join(draw.choice(rare if draw.random() < share else plain) for _ in range(150))
    rows = [(i, text(i % 20 / 20), "de" if i < 40 else "en") for i in range(240)]
    copies = [(1000 + i, rows[0][1], "de") for i in range(120)]
    kept = lambda table: {r.id for r in quality.quality_rules(spark.createDataFrame(table, "doc_id bigint, text string, lang string"), jobs.tokenizer_file("piece_bpe_32k.model")).where("kept and id < 1000").collect()}
    assert kept(rows + copies) == kept(rows) == set(range(240))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        substrings.repeat_report(docs), substrings.remove_repeats(docs), simhash.near_duplicates(docs), simhash.one_of_each_group(docs),
        language_model.score_texts(docs, jobs.held_out()), token_counts.token_counts(docs, path), mixture.copies_to_take(docs), mixture.mix(docs),
        licenses.license_scan(docs), quality.quality_rules(docs, jobs.tokenizer_file("piece_bpe_32k.model")),
    ):
        assert result.count() == 0
