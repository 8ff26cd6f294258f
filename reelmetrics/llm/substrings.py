"""Removal of long substrings that already stand earlier in the corpus.

Suffix sorting finds repeats by sampling suffixes whose places form a difference
cover, so that two equal strings always have sampled suffixes at one distance.
Here the sample depends on the content instead (a string synchronizing set), and
is much thinner. In every string of ``length`` bytes the gram with the smallest
hash is its anchor, so equal strings have their anchor at the same place.

1. Neighbouring strings with the same anchor form one longer string. These are
   named by hash and sorted by anchor gram, name and place. One whose name stands
   earlier is cut whole. One that stands alone, around a gram that stands nowhere
   else, holds no repeat and drops out.
2. Where one gram stands in different surroundings, a repeat begins or ends.
   There, the single strings of ``length`` bytes are named and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.llm.tables import documents, written

LENGTH = 100
#: Bytes in a gram. Shorter grams make fewer anchors, but more that repeat by chance.
GRAM = 24
#: Bytes of text that are hashed at once; a longer document is hashed alone.
CHUNK = 1 << 19
#: Rows of one gram up to which the single strings around it are compared in one task.
MAX_TOGETHER = 10_000

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class _Powers:
    """Powers of the hash base and of its inverse, kept between chunks."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, b, np.uint64))]) for b in (_BASE, _UNBASE))
        return cls.up[:n], cls.down[:n]


class Strings(NamedTuple):
    """Long strings of one chunk: anchor gram, name, document, first and last start of a string of ``length`` bytes."""

    gram: np.ndarray
    name: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Chunk:
    """Texts hashed together; no string crosses from one to the next."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        up, self.down = _Powers.first(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:-1])])

    def hashes(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the bytes from each place on."""
        return _mixed((self.sums[first + size] - self.sums[first]) * self.down[first] + np.uint64(1) * np.asarray(size, np.uint64))

    def strings(self) -> Strings:
        n, window = len(self.sums) - 1, self.length - GRAM + 1
        if n < self.length:
            none = np.zeros(0, np.int64)
            return Strings(none, none, none, none, none)
        grams = self.hashes(np.arange(n - GRAM + 1), GRAM)
        place_bits = np.uint64(int(n).bit_length())
        # Hash above, place below: the smallest number is the smallest hash, the leftmost of equal ones.
        least = grams >> place_bits << place_bits | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= window:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < window:
            least = np.minimum(least[: -(window - span)], least[window - span :])
        anchor = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        doc_of_start = np.repeat(np.arange(len(self.sizes)), self.sizes)[: len(anchor)]
        inside = np.flatnonzero(np.arange(len(anchor)) + self.length <= (self.starts + self.sizes)[doc_of_start])
        if not len(inside):
            return Strings(inside, inside, inside, inside, inside)
        anchor = anchor[inside]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1] + 1)]))
        first, last = inside[new], inside[np.concatenate([new[1:], [len(inside)]]) - 1]
        anchor = anchor[new]
        name = _mixed(self.hashes(first, last - first + self.length) + (anchor - first).astype(np.uint64))
        return Strings(grams[anchor].view(np.int64), name.view(np.int64), doc_of_start[first], first, last)


def _chunks(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[np.ndarray, Chunk]]:
    """``(doc_id, version)`` and texts of documents in that order."""
    for batch in batches:
        batch = batch.sort_values(["doc_id", "version"])
        ids, texts, size = [], [], 0
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
            data = text.encode()
            if len(data) < length:
                continue
            if texts and size + len(data) > CHUNK:
                yield np.array(ids, np.int64), Chunk(texts, length)
                ids, texts, size = [], [], 0
            ids.append((doc_id, version))
            texts.append(data)
            size += len(data)
        if texts:
            yield np.array(ids, np.int64), Chunk(texts, length)


#: What tells documents apart, in their order.
_DOC = ["doc_id", "version"]
_NAMED = "gram bigint, name bigint, doc_id bigint, version bigint, first int, after int, again boolean"


def _named(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Long strings of every document; ``again`` if the name stands earlier in the chunk.

    Such rows need no comparison, so they get a gram of their own. However often
    a string repeats, each chunk sends it to be compared once.
    """
    for ids, chunk in _chunks(batches, length):
        s = chunk.strings()
        again = np.ones(len(s.name), bool)
        again[np.unique(s.name, return_index=True)[1]] = False
        first = s.first - chunk.starts[s.doc]
        doc_id, version = ids[s.doc].T
        own = _mixed(doc_id.astype(np.uint64) * np.uint64(_BASE) + first.astype(np.uint64)).view(np.int64)
        yield pd.DataFrame(
            {
                "gram": np.where(again, own, s.gram),
                "name": s.name,
                "doc_id": doc_id,
                "version": version,
                "first": first,
                "after": first + s.last - s.first + length,
                "again": again,
            }
        )


def _compared(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans of single strings that stand earlier; rows come sorted by ``gram``, document and place."""
    gram, seen = None, np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        size = batch["names"].map(len).to_numpy()
        name = np.concatenate(batch["names"].to_numpy())
        row = np.repeat(np.arange(len(batch)), size)
        at = batch["first"].to_numpy()[row] + np.arange(len(name)) - np.repeat(np.cumsum(size) - size, size)
        known = np.ones(len(name), bool)
        known[np.unique(name, return_index=True)[1]] = False
        known |= np.isin(name, seen)
        last = batch["gram"].iloc[-1]
        of_last = name[(batch["gram"].to_numpy() == last)[row]]
        seen = np.union1d(seen, of_last) if last == gram else np.unique(of_last)
        gram = last
        # Neighbouring strings of one row make one span.
        hit = np.flatnonzero(known)
        if len(hit):
            new = np.flatnonzero(np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])]))
            end = np.concatenate([new[1:], [len(hit)]]) - 1
            found = batch[["doc_id", "version"]].iloc[row[hit[new]]]
            yield found.assign(first=at[hit[new]], after=at[hit[end]] + length)


def repeated_spans(docs: DataFrame, length: int = LENGTH, max_together: int | None = None) -> DataFrame:
    """``(doc_id, version, first, after)`` of strings of at least ``length`` bytes that also start earlier.

    ``docs`` holds ``doc_id``, ``version`` and ``text`` without nulls, and one
    row for each ``doc_id`` and ``version``. Spans may overlap, and
    together cover exactly the bytes that such strings cover. Around a gram with
    more than ``max_together`` rows (``MAX_TOGETHER``), each single string is sent on by its own name.
    """
    by_gram = Window.partitionBy("gram")
    strings = written(
        docs.mapInPandas(lambda batches: _named(batches, length), _NAMED)
        .withColumn("again", F.col("again") | (F.row_number().over(Window.partitionBy("gram", "name").orderBy(*_DOC, "first")) > 1))
        .withColumn("edge", ~F.col("again") & (F.min("name").over(by_gram) != F.max("name").over(by_gram)))
        .withColumn("crowded", F.count("*").over(by_gram) > (max_together or MAX_TOGETHER))
        .where("again OR edge")
        .drop("name")
    )
    edges = strings.where("edge").groupBy(*_DOC).agg(F.collect_list(F.struct("gram", "first", "after", "crowded")).alias("edge"))

    @F.pandas_udf("array<struct<gram:bigint,first:int,names:array<bigint>>>")
    def single(texts: pd.Series, grams: pd.Series, firsts: pd.Series, afters: pd.Series, crowded: pd.Series) -> pd.Series:
        out = []
        for text, *columns in zip(texts, grams, firsts, afters, crowded):
            chunk, rows = Chunk([text.encode()], length), []
            for gram, first, after, alone in zip(*columns):
                names = chunk.hashes(np.arange(first, min(after, chunk.sizes[0]) - length + 1), length).view(np.int64)
                if alone:
                    rows += [{"gram": n, "first": first + i, "names": [n]} for i, n in enumerate(names.tolist())]
                else:
                    rows.append({"gram": gram, "first": first, "names": names})
            out.append(rows)
        return pd.Series(out)

    found = (
        docs.join(edges, _DOC)
        .select(*_DOC, F.inline(single("text", *(F.col(f"edge.{c}") for c in ("gram", "first", "after", "crowded")))))
        .repartition("gram")
        .sortWithinPartitions("gram", *_DOC, "first")
        .mapInPandas(lambda batches: _compared(batches, length), "doc_id bigint, version bigint, first int, after int")
    )
    return strings.where("again").select(*_DOC, "first", "after").union(written(found))


def _versions(texts: DataFrame) -> DataFrame:
    """``texts`` with a ``version``: a hash of the text where rows share an id, otherwise 0."""
    shared = written(texts.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared")))
    return texts.join(shared, "doc_id", "left").withColumn("version", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("bigint")))


def cut_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text goes if a string of ``length`` bytes around it also
    starts earlier: in a document with a smaller id, or earlier in the same one.
    Strings are judged on the input, not on what is left, so characters may be
    cut; ``n_spans`` counts the runs removed. A null text has no bytes. Copies of
    a row, id included, count as one document and keep the same bytes. Different
    texts with one id are different documents, ordered by a hash. Nothing is cut
    from rows without id. Other columns are ignored.
    """
    texts = _versions(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")))
    # Only rows that share an id can be copies, so only these are shuffled to merge them.
    alone, merged = texts.where("doc_id IS NOT NULL AND shared IS NULL"), texts.where("shared").dropDuplicates(_DOC)
    spans = repeated_spans(alone.union(merged).select(*_DOC, "text"), length).groupBy(*_DOC).agg(F.collect_list(F.struct("first", "after")).alias("spans"))

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(texts: pd.Series, first: pd.Series, after: pd.Series) -> pd.DataFrame:
        rows = []
        for words, starts, ends in zip(texts, first, after):
            data = words.encode()
            if starts is None:
                rows.append((len(data), 0, 0, data))
                continue
            n = len(data) + 1
            gone = np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), len(data) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (
        texts.join(spans, _DOC, "left")
        .select(F.col("doc_id").alias(doc_id), cut("text", F.col("spans.first"), F.col("spans.after")).alias("cut"))
        .select(doc_id, "cut.*")
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeats of 100 bytes."""
    cut = cut_repeats(documents(spark, source_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
