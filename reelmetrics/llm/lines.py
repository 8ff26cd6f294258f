"""Removal of lines that repeat, exactly or nearly, across a corpus.

Near-equal lines are found by a segment-partition join. A line is cut into one
segment more than edits are allowed, so at least one segment of it stands
unchanged in any line that close, moved by a few places at most. Segments are
hashed together with their number and the line's length. Other lines look up
their substrings at the places where a segment may have moved to. Candidates
are verified with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.tables import documents, unused, written

#: Edits between lines that count as one, and the shortest line that near matches are sought for.
MAX_EDITS = 2
MIN_CHARS = 30
#: Characters of lines that are cut into segments at once.
KEYED_TOGETHER = 1_000_000
HASH_SEED = 42

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether ``limit`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Bit ``d + limit`` of ``reached[e]`` says that the first ``i`` characters of
    ``a`` become the first ``i + d`` of ``b`` with ``e`` edits.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    band = (1 << (2 * limit + 1)) - 1
    places: dict[str, int] = {}
    for j, char in enumerate(b):
        places[char] = places.get(char, 0) | 1 << (j + limit)
    reached = [((1 << (e + 1)) - 1) << limit & band for e in range(limit + 1)]
    for i, char in enumerate(a):
        same, before = places.get(char, 0) >> i & band, 0
        for e, old in enumerate(reached):
            now = old & same
            if e:
                now |= before | before >> 1 | reached[e - 1] << 1 & band
            reached[e], before = now, old
        if not reached[limit]:
            return False
    return bool(reached[limit] >> (len(b) - len(a) + limit) & 1)


def _trimmed(a: str, b: str) -> tuple[str, str]:
    """Both lines without the beginning and end that they share."""
    for step in (1 << k for k in range(min(len(a), len(b)).bit_length(), -1, -1)):
        if min(len(a), len(b)) >= step and a[:step] == b[:step]:
            a, b = a[step:], b[step:]
        if min(len(a), len(b)) >= step and a[-step:] == b[-step:]:
            a, b = a[:-step], b[:-step]
    return a, b


def _segments(length: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, start and size of each of ``count`` near-equal segments."""
    short = count - length % count
    for i in range(count):
        size = length // count + (i >= short)
        yield i, i * (length // count) + np.maximum(0, i - short), size


def segment_keys(lines: list[str], max_edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line: hashes of its own segments, hashes to look up, and a letter signature.

    A missing substring has hash zero. In the signature, each bit is the parity
    of a class of characters, so an edit changes two bits at most.
    """
    length = np.array([len(x) for x in lines], np.int64)
    start = np.cumsum(length) - length
    chars = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = (chars + np.uint64(1)) * np.uint64(_BASE)
    mixed ^= mixed >> np.uint64(29)
    powers = np.cumprod(np.full(len(chars) + 1, _BASE, np.uint64))
    back = np.cumprod(np.full(len(chars) + 1, _UNBASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:-1])])
    signature = np.bitwise_xor.reduceat(np.uint64(1) << (mixed >> np.uint64(58)), start)

    def key(segment: int, of_length: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        there = (at >= 0) & (at + size <= length) & (size > 0)
        first = np.where(there, start + at, 0)
        hashed = (sums[first + np.where(there, size, 0)] - sums[first]) * back[first]
        hashed ^= (of_length * (max_edits + 1) + segment).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(_BASE)
        return np.where(there, hashed ^ hashed >> np.uint64(29), np.uint64(0))

    own = [key(i, length, at, size) for i, at, size in _segments(length, max_edits + 1)]
    sought = []
    for shorter in range(max_edits + 1):
        for i, at, size in _segments(length - shorter, max_edits + 1):
            # Edits before the segment move it by their number, those behind it by what is left of the difference.
            low = max(-i, shorter - (max_edits - i))
            high = min(i, shorter + (max_edits - i))
            sought += [key(i, length - shorter, at + move, size) for move in range(low, high + 1)]
    return np.column_stack(own).view(np.int64), np.column_stack(sought).view(np.int64), signature.view(np.int64)


def _line_sets(texts: Iterable[str | None], min_chars: int) -> Iterator[list[str]]:
    """Different lines of at least ``min_chars`` characters, in lists of a bounded size."""
    found, size = set(), 0
    for text in texts:
        for line in (text or "").split("\n"):
            if len(line) >= min_chars and line not in found:
                found.add(line)
                size += len(line)
                if size >= KEYED_TOGETHER:
                    yield list(found)
                    found, size = set(), 0
    if found:
        yield list(found)


def _keys(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``(key, line, signature, own)``: segments of lines, and substrings to look up among them."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lines in _line_sets(batch["text"], min_chars):
                ids = np.array([xxhash.xxh64_intdigest(x.encode(), HASH_SEED) for x in lines], np.uint64).view(np.int64)
                own, sought, signature = segment_keys(lines, max_edits)
                for keys, is_own in ((own, True), (sought, False)):
                    found = pd.DataFrame(
                        {"key": keys.ravel(), "line": np.repeat(ids, keys.shape[1]), "signature": np.repeat(signature, keys.shape[1]), "own": is_own}
                    )
                    yield found[found["key"] != 0]

    return docs.select("text").mapInPandas(keyed, "key bigint, line bigint, signature bigint, own boolean")


def near_lines(docs: DataFrame, lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``line`` of every line that is at most ``max_edits`` from a different one that stands earlier.

    ``lines`` holds ``line`` and ``first``, the place where it first stands.
    """
    # One shuffle serves both the removal of repeats and the join.
    keys = _keys(docs, max_edits, min_chars).repartition("key").distinct()
    own = keys.where("own").select("key", F.col("line").alias("a"), F.col("signature").alias("signature_a"))
    sought = keys.where("NOT own").select("key", F.col("line").alias("b"), F.col("signature").alias("signature_b"))
    alike = F.bit_count(F.col("signature_a").bitwiseXOR(F.col("signature_b"))) <= 2 * max_edits
    pairs = written(
        own.join(sought, "key").where((F.col("a") != F.col("b")) & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )

    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(lines, "line"))
    holders = docs.join(wanted.select(F.col("first.doc_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = written(
        holders.select(F.explode(F.split("text", "\n")).alias("words"))
        .select(F.xxhash64("words").alias("line"), "words")
        .join(wanted, "line")
        .dropDuplicates(["line"])
    )

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_edits(*_trimmed(x, y), max_edits) for x, y in zip(a, b)], dtype=bool)

    one, other = (texts.select(*(F.col(c).alias(f"{c}_{side}") for c in texts.columns)) for side in "ab")
    return (
        pairs.join(one, F.col("a") == F.col("line_a"))
        .join(other, F.col("b") == F.col("line_b"))
        .where(close("words_a", "words_b"))
        .select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("line"))
        .distinct()
    )


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, at, line, n_chars)`` of every line that repeats an earlier one, exactly or within ``max_edits``.

    ``at`` counts the lines of a document from 0, ``line`` is a hash of the
    text. Lines are judged on the input: one that resembles an earlier line goes
    even if that line goes too. Earlier means a smaller id, or an earlier line
    of the same document. Lines of fewer than ``min_chars`` characters are
    compared exactly; headings, list marks and one-word answers among them recur for good
    reasons, so callers may wish to keep them. Blank lines stay, as do all lines of documents without id. Copies of a
    whole row, id included, count as one document.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    stand = (
        texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "words"))
        .where(F.trim("words") != "")
        .select("doc_id", "at", F.xxhash64("words").alias("line"), F.length("words").alias("n_chars"))
    )
    lines = written(stand.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first")))
    near = near_lines(texts, lines, max_edits, min_chars).withColumn("near", F.lit(True))
    judged = written(lines.join(near, "line", "left"))
    return stand.join(judged, "line").where((F.struct("doc_id", "at") != F.col("first")) | F.col("near")).select("doc_id", "at", "line", "n_chars").distinct()


def drop_lines(docs: DataFrame, repeated: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines in ``repeated``; documents of which nothing is left go."""
    same_id, gone = unused(docs, "id", "gone")
    lost = repeated.groupBy(F.col("doc_id").alias(same_id)).agg(F.collect_set(F.struct("at", "line")).alias(gone))
    kept = F.expr(
        f"array_join(filter(split(`{text}`, '\\n'), (x, i) -> NOT array_contains({gone}, named_struct('at', i, 'line', xxhash64(x)))), '\\n')"
    )
    return (
        docs.join(lost, F.col(f"`{doc_id}`") == F.col(same_id), "left")
        .withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(kept))
        .where(F.col(gone).isNull() | (F.trim(text) != ""))
        .select(*(f"`{c}`" for c in docs.columns))
    )


def document_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of ``documents`` with its number of lines and the lines that repeat earlier ones."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    repeated = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("repeated_lines"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(repeated, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeated_lines"), F.lit(0)).alias("n_repeated"), F.coalesce("repeated_lines", F.expr("array()")).alias("repeated_lines")
    )
