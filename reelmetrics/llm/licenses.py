"""Licence scan with a positional index of rare words.

Notices of known licences are filed under their rarest words, by inverse
document frequency over the scanned documents. A document is looked up by the
rare words it holds: each gives the place where a notice would start, and
a notice whose words agree on one start may stand there. It is reported when its mandatory
phrases stand at their places too. Phrases are filed and found in the same way, but word for word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.license_texts import BASE_PHRASES, NAMES, NOTICES
from reelmetrics.llm.tables import documents, unused
from reelmetrics.llm.words import plain_words

#: Rarest words under which a notice is filed; half of them must agree on its start.
RARE_WORDS = 8


class Posting(NamedTuple):
    """A phrase filed under its rarest word, and that word's place in it."""

    phrase: str
    words: tuple[bytes, ...]
    place: int


class Notice(NamedTuple):
    """A licence notice, with the places of its mandatory phrases."""

    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[int, str], ...]

    @property
    def drift(self) -> int:
        """How many words may have come or gone between two places of the notice."""
        return 4 + len(self.words) // 16


def _notice(label: str, text: str) -> Notice:
    words, needed = [], []
    for i, part in enumerate(re.split(r"[\[\]]", text)):
        own = plain_words(part)
        if i % 2:
            needed.append((len(words), b" ".join(own).decode()))
        words += own
    return Notice(label, tuple(words), tuple(needed))


ALL_NOTICES = tuple(_notice(label, text) for label, text in NOTICES.items())


def phrases() -> list[str]:
    return sorted({*BASE_PHRASES, *(p for names in NAMES.values() for p in names), *(p for n in ALL_NOTICES for _, p in n.phrases)})


class LicenseIndex:
    """``idf``: inverse document frequency of licence words; a word without one counts as the rarest."""

    def __init__(self, idf: dict[bytes, float]):
        self.phrases: dict[bytes, list[Posting]] = {}
        for phrase in phrases():
            words = tuple(phrase.encode().split())
            place = max(range(len(words)), key=lambda i: idf.get(words[i], math.inf))
            self.phrases.setdefault(words[place], []).append(Posting(phrase, words, place))
        self.notices: dict[bytes, list[tuple[Notice, int]]] = {}
        for notice in ALL_NOTICES:
            rarest = sorted(set(notice.words), key=lambda w: (-idf.get(w, math.inf), w))[:RARE_WORDS]
            for place, word in enumerate(notice.words):
                if word in rarest:
                    self.notices.setdefault(word, []).append((notice, place))

    def places(self, words: list[bytes]) -> dict[str, list[int]]:
        """Where each phrase starts in ``words``, in ascending order."""
        rare = self.phrases.keys() & set(words)
        found: dict[str, list[int]] = {}
        for at, word in enumerate(words) if rare else ():
            if word in rare:
                for phrase, wanted, place in self.phrases[word]:
                    start = at - place
                    if start >= 0 and tuple(words[start : start + len(wanted)]) == wanted:
                        found.setdefault(phrase, []).append(start)
        return found

    def _starts(self, words: list[bytes]) -> Iterator[tuple[Notice, int]]:
        """Notices, and where half of their rare words say that they start."""
        rare = self.notices.keys() & set(words)
        told: dict[Notice, list[tuple[int, bytes]]] = {}
        for at, word in enumerate(words) if rare else ():
            if word in rare:
                for notice, place in self.notices[word]:
                    told.setdefault(notice, []).append((at - place, word))
        for notice, starts in told.items():
            starts.sort()
            near, first = Counter(), 0
            for start, word in starts:
                near[word] += 1
                while starts[first][0] < start - notice.drift:
                    near[starts[first][1]] -= 1
                    first += 1
                if sum(n > 0 for n in near.values()) * 2 >= RARE_WORDS:
                    yield notice, start

    def granted(self, words: list[bytes], found: dict[str, list[int]]) -> set[tuple[Notice, int]]:
        """Notices in ``words`` and where they start, given the places of phrases.

        Notices that begin with the same phrase are versions of one licence. Of
        those that claim the same phrase, the one whose other phrases stand closest to their places holds.
        """
        claims: dict[tuple[str, int], set[tuple[int, Notice, int]]] = {}
        for notice, start in self._starts(words):
            (place, opening), *others = notice.phrases
            opened = _nearest(found.get(opening, []), start + place, notice.drift)
            if opened is None:
                continue
            start = opened - place
            stands = [_nearest(found.get(phrase, []), start + at, notice.drift) for at, phrase in others]
            if None not in stands:
                off = sum(abs(s - start - at) for s, (at, _) in zip(stands, others))
                claims.setdefault((opening, opened), set()).add((off, notice, start))
        return {(notice, start) for claim in claims.values() for off, notice, start in claim if off == min(claim)[0]}


def _nearest(places: list[int], wanted: int, drift: int) -> int | None:
    """The place closest to ``wanted``, at most ``drift`` away."""
    near = places[bisect_left(places, wanted - drift) : bisect_right(places, wanted + drift)]
    return min(near, key=lambda p: abs(p - wanted), default=None)


def scan(text: str | None, index: LicenseIndex) -> dict:
    """Licences of one text: counts and places of base phrases, labels, and the share of words in licence phrases and notices."""
    words = plain_words(text)
    found = index.places(words)
    granted = index.granted(words, found)
    base = sorted(at for phrase in BASE_PHRASES for at in found.get(phrase, ()))
    base_labels = {label for phrase, label in BASE_PHRASES.items() if phrase in found}
    named = {phrase: label for label, names in NAMES.items() for phrase in names if phrase in found}
    covered = {start + i for phrase in {*BASE_PHRASES, *named} for start in found.get(phrase, ()) for i in range(len(phrase.split()))}
    for notice, start in granted:
        covered.update(range(max(start, 0), min(start + len(notice.words), len(words))))
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": base[0] if base else None,
        "last_word": base[-1] if base else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {*named.values()} | {notice.label for notice, _ in granted})),
        "score": len(covered) / len(words) if words else 0.0,
    }


_SCANNED = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def rarity(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of every licence word over all rows of ``docs``."""
    wanted = {w for phrase in phrases() for w in phrase.encode().split()} | {w for notice in ALL_NOTICES for w in notice.words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = Counter(), 0
        for batch in batches:
            rows += len(batch)
            for t in batch["text"]:
                seen.update(wanted & set(plain_words(t)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in seen)], "n": [rows, *seen.values()]})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n = {r["word"]: r["n"] for r in counted}
    total = n.pop("", 0)
    return {word.encode(): math.log(total / docs_with) for word, docs_with in n.items()}


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``scan``; columns of these names are replaced.

    Null and empty texts have no words and no labels. ``score`` is the share of
    a text's words that stand in licence phrases and notices.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(rarity(docs, text)))

    @F.pandas_udf(_SCANNED)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t, index.value) for t in texts])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    names = [part.split()[0] for part in _SCANNED.split(", ")]
    (own,) = unused(docs, "found")
    return docs.withColumn(own, scanned(F.col(text))).drop(*names).select("*", f"{own}.*").drop(own)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and labels of every row of ``documents``."""
    return find_licenses(documents(spark, source_dir).select("doc_id", "text")).drop("text")
