"""Phrases whose words stand together more often than chance, counted in tries of hash containers.

Every task counts phrases in a shallow trie over word ids. Its leaves are hash
containers, which burst into containers one word deeper when they grow too
large. When the trie is full, its largest subtrees are written out as sorted
runs. The runs are dealt out by ranges of phrases, so that each task merges what begins
alike, and a beginning of many phrases spreads over several tasks.

A phrase is never more frequent than a part of it. So words are counted first, then
pairs of frequent words, then longer phrases that consist of frequent pairs. A
bitmap of fixed size tells tasks what is frequent; where it errs, a phrase is
counted for nothing, and the counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.tables import documents, interim, written

#: Occurrences and words that a phrase needs, and phrases reported for a language.
MIN_COUNT = 100
LONGEST = 5
TOP = 2000
#: Phrases in a container before it bursts, and in a trie before it is written out.
BURST = 20_000
MAX_PHRASES = 1_000_000
#: Bits that tell what is frequent, and bytes of text that are counted at once.
FILTER_BITS = 1 << 26
COUNTED_TOGETHER = 4_000_000

_BREAK = 0xFF  # never part of UTF-8
_FOLDED = bytes(_BREAK if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in range(256)).lower()
_HASH_SEED = 42


class Branch(dict):
    """Containers and branches by the id of the next word."""


class PhraseTrie:
    """Counts of phrases of one length; a phrase is the bytes of its 32-bit word ids."""

    def __init__(self, burst: int = BURST):
        self.burst, self.top, self.size = burst, {}, 0

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        for phrase, count in zip(phrases, counts):
            above, box, rest = None, self.top, phrase
            while type(box) is Branch:
                word, rest = rest[:4], rest[4:]
                above, box = box, box.get(word)
                if box is None:
                    box = above[word] = {}
            if rest in box:
                box[rest] += count
                continue
            box[rest] = count
            self.size += 1
            if len(box) > self.burst and len(rest) > 4:
                parts = Branch()
                for key, n in box.items():
                    parts.setdefault(key[:4], {})[key[4:]] = n
                if above is None:
                    self.top = parts
                else:
                    above[word] = parts

    def spill(self, keep: int) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out whole subtrees, the largest first, until ``keep`` phrases are left."""
        if type(self.top) is Branch:
            subtrees = sorted(((_size(box), word) for word, box in self.top.items()), reverse=True)
        else:
            subtrees, self.top = [(self.size, b"")], Branch({b"": self.top})
        for size, word in subtrees:
            if self.size <= keep:
                return
            found = list(_phrases(word, self.top.pop(word)))
            self.size -= size
            yield [p for p, _ in found], [n for _, n in found]
        self.top = {}


def _size(box: dict) -> int:
    return sum(map(_size, box.values())) if type(box) is Branch else len(box)


def _phrases(path: bytes, box: dict) -> Iterator[tuple[bytes, int]]:
    for key, value in box.items():
        if type(box) is Branch:
            yield from _phrases(path + key, value)
        else:
            yield path + key, value


def split_words(data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of folded text, and the number of breaks before each."""
    inside = (data != 0x20) & (data != _BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words.dictionary_encode(), np.cumsum(data == _BREAK, dtype=np.int32)[starts]


def _joined(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of all words but the last, and the last."""
    return (hashes << np.uint64(1) | hashes >> np.uint64(63)) ^ more


def _is_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(8 * len(bits))
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different rows of some columns of 32-bit numbers, and how often each stands there."""
    key = columns[0].astype(np.int64)
    for n, column in enumerate(columns[1:]):
        if n:
            key = np.unique(key, return_inverse=True)[1]
        key = key << 32 | column
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return np.column_stack([c[first] for c in columns]).astype("<u4"), counts


class PhraseCounter:
    """Counts phrases of the given lengths in one task; ``words`` and ``pairs`` say what is frequent, if known."""

    def __init__(self, lengths: tuple[int, ...], words: np.ndarray | None = None, pairs: np.ndarray | None = None, max_phrases: int = MAX_PHRASES, burst: int = BURST):
        self.words, self.pairs, self.max_phrases = words, pairs, max_phrases
        self.tries = {k: PhraseTrie(burst) for k in lengths}
        self.ids: dict[tuple[str, bytes], int] = {}

    def count_all(self, batches: Iterator[pa.RecordBatch], together: int = COUNTED_TOGETHER) -> Iterator[pa.RecordBatch]:
        """Runs for batches of ``(lang, text)``, written out whenever the tries are full."""
        for batch in batches:
            langs, text = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).cast(pa.binary())
            for lang in sorted(set(langs)):
                data = b"\n".join(text.filter(pa.array(langs == lang)).to_numpy(zero_copy_only=False)).translate(_FOLDED)
                at = 0
                while at < len(data):
                    end = data.find(_BREAK, at + together)
                    end = len(data) if end < 0 else end
                    self.count(lang, np.frombuffer(data, np.uint8, end - at, at))
                    at = end
                    if sum(t.size for t in self.tries.values()) > self.max_phrases:
                        yield from self.runs(self.max_phrases // 4 // len(self.tries))
                    if len(self.ids) > 2 * self.max_phrases:
                        yield from self.runs()
        yield from self.runs()

    def count(self, lang: str, data: np.ndarray) -> None:
        coded, piece = split_words(data)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        seed = xxhash.xxh64_intdigest(lang.encode(), _HASH_SEED)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))
        known = np.ones(len(distinct), bool) if self.words is None else _is_in(self.words, hashes)
        ids = np.zeros(len(distinct), np.int64)
        ids[known] = [self.ids.setdefault((lang, w), len(self.ids)) for w in distinct[known]]
        code = coded.indices.to_numpy()
        ids, hashes, whole = ids[code], hashes[code], known[code]
        for length in range(1, max(self.tries) + 1):
            # ``whole[i]``: the phrase of this length that starts at word i stays in its piece and may be frequent.
            if length > 1:
                last = len(whole) - 1
                if length == 2:
                    whole = whole[:last] & whole[1:] & (piece[:last] == piece[1:])
                    pairs = whole = whole if self.pairs is None else whole & _is_in(self.pairs, _joined(hashes[:last], hashes[1:]))
                else:
                    whole = whole[:last] & pairs[length - 2 :]
            if length in self.tries and whole.any():
                at = np.flatnonzero(whole)
                rows, counts = _distinct([ids[at + i] for i in range(length)])
                self.tries[length].add(rows.view(f"V{4 * length}").ravel().tolist(), counts.tolist())

    def runs(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Sorted runs of ``(lang, phrase, n)``, until ``keep`` phrases of each length are left."""
        langs, words = (pa.array(map(itemgetter(i), self.ids), t) for i, t in enumerate((pa.string(), pa.binary())))
        for length, trie in self.tries.items():
            # Small subtrees that follow each other make one run.
            phrases, counts = [], []
            for some, n in trie.spill(keep):
                phrases += some
                counts += n
                if len(phrases) > BURST:
                    yield _run(phrases, counts, length, langs, words)
                    phrases, counts = [], []
            if phrases:
                yield _run(phrases, counts, length, langs, words)
        if not keep:
            self.ids = {}


def _run(phrases: list[bytes], counts: list[int], length: int, langs: pa.Array, words: pa.Array) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(phrases), "<u4").reshape(-1, length)
    text = pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in ids.T), b" ").cast(pa.string())
    run = pa.RecordBatch.from_arrays([langs.take(pa.array(ids[:, 0])), text, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])
    return run.sort_by([("lang", "ascending"), ("phrase", "ascending")])


def _runs(docs: DataFrame, lengths: tuple[int, ...], words: np.ndarray | None = None, pairs: np.ndarray | None = None) -> DataFrame:
    """Counts of phrases in ``docs`` (lang, text), added up within each run only."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))
    return docs.mapInArrow(lambda batches: PhraseCounter(lengths, *shared.value).count_all(batches), "lang string, phrase string, n long")


def _merged(runs: DataFrame, min_count: int) -> DataFrame:
    """Phrases of at least ``min_count`` occurrences in all runs; each task merges a range of phrases."""
    return written(runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count))


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, set at the hashes of the phrases."""
    hashed = F.expr("aggregate(split(phrase, ' '), 0L, (h, w) -> (shiftleft(h, 1) | shiftrightunsigned(h, 63)) ^ xxhash64(lang, w))")
    place = F.pmod(hashed, F.lit(FILTER_BITS)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in parts.collect():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, f)`` of all phrases of up to ``longest`` words with ``min_count`` occurrences, and ``(lang, n)``, all words of each language.

    A-Z count as a-z, and phrases do not reach across ``.,;:!?`` or line breaks.
    A null language is ``und``; a null text has no words.
    """
    rows = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    with interim(_runs(rows, (1,))) as runs:
        totals = written(runs.groupBy("lang").agg(F.sum("n").alias("n")))
        found = _merged(runs, min_count)
    words = _bitmap(found)
    if longest > 1:
        with interim(_runs(rows, (2,), words)) as runs:
            pairs = _merged(runs, min_count)
        found = found.union(pairs)
    if longest > 2:
        with interim(_runs(rows, tuple(range(3, longest + 1)), words, _bitmap(pairs))) as runs:
            found = found.union(_merged(runs, min_count))
    return found, totals


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of two or more words of each language, by how much oftener they stand than their parts suggest.

    Cut in two anywhere, a phrase of ``a`` occurrences has parts of ``l`` and ``r``
    occurrences, and 1000 a n / (l r), rounded down, compares it with chance in a language of
    ``n`` words. The cut with the lowest score counts, the first of several. Phrases that never
    stand outside one longer phrase are left out. Ties go to the more frequent
    phrase, then to the first in byte order. See ``frequent_phrases`` for nulls.
    """
    found, totals = frequent_phrases(docs, min_count, longest, lang, text)
    phrases = found.select("lang", "phrase", "f", F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = phrases.select("lang", "phrase", "f", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        F.expr(part.format("1", "k")).alias("left"), F.expr(part.format("k + 1", "size(words) - k")).alias("right"),
    )
    lefts, rights = (found.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alrn"}
    scored = (
        cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
        .withColumn("score", F.expr(f"({wide['a']} * {wide['n']} * 1000) DIV ({wide['l']} * {wide['r']})"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("least"))
        .select("lang", "phrase", "least.*")
    )
    # Every part of a phrase, but for single words and the phrase itself, with the phrase's count.
    inner = phrases.select(
        "lang", "f",
        F.explode(F.expr("flatten(transform(sequence(2, size(words)), n -> transform(sequence(1, size(words) - n + 1), i -> IF(n < size(words), array_join(slice(words, i, n), ' '), NULL))))")).alias("phrase"),
    )
    longer = inner.where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("f").alias("most"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where("most IS NULL OR most < a")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of every language in ``documents``."""
    return collocations(documents(spark, source_dir))
