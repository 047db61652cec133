"""License scans: license phrases, declarations by name, and text blocks that contain a known notice.

The notices are the paragraphs of whole license texts. One is found where a stretch of text holds at least a given share of the notice's distinct
words (containment). The join is exact and looks at few places:

* the words of all notices are ordered by how often they occur in the whole corpus, rarest first;
* prefix filter: of n words at least m must be there, so one of the n - m + 1 rarest must be;
* length filter: a text with fewer than m words can't hold the notice;
* positional filter: a stretch that lacks the r - 1 rarest words can hold at most n - r + 1.

Only stretches around such a rare word are compared. A stretch is half as long again as the notice,
so reflowed or slightly edited notices are found and long texts don't qualify by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that stand in words: digits, lower-case letters and everything beyond ASCII.
# All others become spaces, upper-case letters their lower case.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

# Phrase -> label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label -> names of the license as patterns over words with single spaces. A name that closely follows
# one of LEADS declares the license; every word of it has to be there.
LEADS = frozenset([b"under", b"licensed", b"terms", b"spdx"])
# A lead that one of these words stands shortly before declares nothing.
NEGATIONS = frozenset([b"not", b"never", b"neither", b"without"])


def _version(number: int) -> str:
    """The version after a name. A bare number needs its decimal, or the heading of a next section would count."""
    return f"(?: l?gpl| mpl)?(?: as published by the free software foundation)?(?: either)? ?(?:(?:version |v ?){number}(?: [01])?|{number} [01])"


DECLARATIONS = {
    "mit": "(?:mit license|(?<=identifier )mit)",
    "apache-2": f"apache(?: license)?{_version(2)}",
    "gpl-2": f"(?:gnu general public license|gnu gpl|gpl){_version(2)}",
    "gpl-3": f"(?:gnu general public license|gnu gpl|gpl){_version(3)}",
    "lgpl-2": f"(?:lesser general public license|library general public license|lgpl){_version(2)}",
    "lgpl-3": f"(?:lesser general public license|lgpl){_version(3)}",
    "agpl-3": f"(?:affero general public license|agpl){_version(3)}",
    "bsd": "(?:bsd license|(?<=identifier )bsd(?: [0-4] clause)?)",
    "mpl-1": f"(?:mozilla public license|mpl){_version(1)}",
    "mpl-2": f"(?:mozilla public license|mpl){_version(2)}",
    "cc-by-nc": "(?:cc by nc|creative commons attribution non ?commercial)",
    "cc-by": "(?:cc by|creative commons attribution)(?! nc| nd| sa| non| no| share)",
}

# Label -> the file with the license's whole text. The non-commercial variant shares most of its text.
_TEXTS = {
    "mit": "mit", "apache-2": "apache-2.0", "gpl-2": "gpl-2.0", "gpl-3": "gpl-3.0", "lgpl-2": "lgpl-2.1", "lgpl-3": "lgpl-3.0",
    "bsd": "bsd-3", "mpl-1": "mpl-1.1", "mpl-2": "mpl-2.0", "cc-by": "cc-by-4.0", "cc-by-nc": "cc-by-4.0",
}
# Label -> sentences that are often quoted without the rest of their paragraph.
_SENTENCES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "apache-2": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "gpl-3": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "agpl-3": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
}


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def paragraphs(text: str, least: int = 20) -> list[str]:
    """The paragraphs of ``text``; those of fewer than ``least`` distinct words are joined to the next one."""
    found = [""]
    for part in re.split(r"\n\s*\n", text):
        found[-1] = f"{found[-1]}\n{part}".strip()
        if len(set(words_of(found[-1]))) >= least:
            found.append("")
    return [*found[:-2], "\n".join(found[-2:]).strip()] if len(found) > 1 else found


def license_text(label: str) -> str:
    return resources.files("nextitem.llm").joinpath("license_texts", f"{_TEXTS[label]}.txt").read_text("utf-8")


# Label -> notices: each paragraph of the license, so that a part of it is found as well.
NOTICES = {label: [*_SENTENCES.get(label, []), *(paragraphs(license_text(label)) if label in _TEXTS else [])] for label in {**_TEXTS, **_SENTENCES}}


def declared(words: list[bytes], declarations: dict[str, re.Pattern]) -> set[str]:
    """Labels of the licenses that the text declares by name."""
    joined = b" %b " % b" ".join(words)

    def leads(m: re.Match) -> bool:
        near = joined[max(0, m.start() - 80) : m.start()].split()
        return any(word in LEADS and NEGATIONS.isdisjoint(near[max(0, i - 3) : i]) for i, word in enumerate(near))

    return {label for label, name in declarations.items() if any(map(leads, name.finditer(joined)))}


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(index of the first word, label) of every place where a phrase's words stand in a row."""
    joined = b" %b " % b" ".join(words)
    places = []
    for phrase, label in phrases.items():
        needle = f" {phrase} ".encode()
        at, counted, word = joined.find(needle), 0, 0
        while at >= 0:
            word += joined.count(b" ", counted, at)
            places.append((word, label))
            counted, at = at, joined.find(needle, at + 1)
    return places


class NoticeIndex:
    """The notices with their words in corpus frequency order, and the prefix words that lead to them.

    A notice that other licenses hold as well belongs to all of them.
    """

    def __init__(self, notices: dict[str, list[str]], frequency: dict[bytes, int], containment: float):
        self.notices, self.by_word = [], {}
        whole = {label: words_of("\n".join(texts)) for label, texts in notices.items()}
        held = {label: set(words) for label, words in whole.items()}
        for label, texts in notices.items():
            for text in texts:
                words = words_of(text)
                ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
                least = math.ceil(containment * len(ordered) - 1e-9)
                for rank, word in enumerate(ordered[: len(ordered) - least + 1]):
                    self.by_word.setdefault(word, []).append((len(self.notices), rank))
                wanted, stretch = frozenset(ordered), math.ceil(1.5 * len(words))
                owners = tuple(o for o in notices if o == label or len(wanted & held[o]) >= least and self._most(whole[o], wanted, stretch) >= least)
                self.notices.append((owners, wanted, least, stretch))

    def find(self, words: list[bytes], known: Iterable[str] = ()) -> dict[str, float]:
        """Label -> the highest containment of one of its notices, where it reaches the threshold.

        A notice of several licenses counts for all of them, unless one is in ``known`` or has a
        notice of its own in the text.
        """
        found: dict[tuple[str, ...], float] = {}
        places: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            for number, rank in self.by_word.get(word, ()):
                if len(self.notices[number][1]) - rank >= self.notices[number][2]:
                    places.setdefault(number, []).append(at)
        held = set(words) if places else set()
        for number, around in places.items():
            owners, wanted, least, stretch = self.notices[number]
            if len(wanted & held) < least or found.get(owners) == 1.0:
                continue
            start = 0
            for i, at in enumerate(around):
                # Places whose stretches overlap are looked at together.
                if i + 1 == len(around) or around[i + 1] - at >= 2 * stretch:
                    share = self._most(words[max(0, around[start] - stretch + 1) : at + stretch], wanted, stretch) / len(wanted)
                    if share * len(wanted) >= least:
                        found[owners] = max(share, found.get(owners, 0.0))
                    start = i + 1
        sure = {*known, *(owners[0] for owners in found if len(owners) == 1)}
        labels: dict[str, float] = {}
        for owners, share in found.items():
            for label in sure.intersection(owners) or owners:
                labels[label] = max(share, labels.get(label, 0.0))
        return labels

    @staticmethod
    def _most(words: list[bytes], wanted: frozenset, stretch: int) -> int:
        """The most distinct ``wanted`` words in any ``stretch`` consecutive words."""
        inside: Counter = Counter()
        most = 0
        for i, word in enumerate(words):
            if word in wanted:
                inside[word] += 1
            if i >= stretch and words[i - stretch] in wanted:
                gone = words[i - stretch]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
            most = max(most, len(inside))
        return most


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each word of a small ``vocabulary`` occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(w for w in words_of(text) if w in vocabulary)
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    counts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def license_scan(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text", declarations: dict[str, str] = DECLARATIONS) -> DataFrame:
    """Per row: id, number of words, places of ``phrases``, labels and a score.

    ``n_base``: all places of phrases; ``first_word`` and ``last_word``: their smallest and largest
    start (null without any); ``base_labels``: their labels; ``labels``: these and the labels of all
    ``declarations`` and notices found. ``score``: 1 with a phrase or declaration, else the highest containment found, else 0. Null
    texts count as empty. The notices are a parameter, so what every task gets does not grow with
    the documents.
    """
    vocabulary = {w for texts in notices.values() for t in texts for w in words_of(t)}
    index = NoticeIndex(notices, word_frequencies(docs, vocabulary, text_col), containment)
    names = {label: re.compile(f"(?<= ){name}(?= )".encode()) for label, name in declarations.items()}

    @F.pandas_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                places = phrase_places(words, phrases)
                starts, base = [p for p, _ in places], {label for _, label in places}
                named = declared(words, names)
                found = index.find(words, base | named)
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | named | found.keys())), 1.0 if base | named else max(found.values(), default=0.0)))
            frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("s")).select(id_col, "s.*")
