"""Packing tokenised documents into training sequences of fixed length.

Only the number of pieces of each length matters for the packing, and lengths
are bounded by the sequence length. So the plan is made from a histogram whose
size does not depend on the corpus, and pieces then take their places by rank.

The plan starts from best-fit decreasing. If that needs more sequences than the
total length does, bin completion looks for a better one: it takes the longest
piece left, enumerates undominated fillings of the space around it, and gives up
a branch when its waste rules out an improvement.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelmetrics.llm.tables import documents, written

#: One kind of sequence: how many are alike, and ``(length, copies)`` of the pieces in each.
Pattern = tuple[int, tuple[tuple[int, int], ...]]

#: Steps that the search for a better plan takes in all unless told otherwise, and fillings compared for each sequence.
MAX_TRIED = 100_000
MAX_FILLINGS = 16
#: Characters of text that are encoded at once.
ENCODED_TOGETHER = 250_000
#: Tokens in pieces of one length that are ranked together.
RANKED_TOGETHER = 4_000_000


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best-fit decreasing: each piece goes where it leaves the least space.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is
    the length of a sequence. Equal sequences are handled together.
    """
    size = len(counts) - 1
    open_bins: dict[int, list[Pattern]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for space in [*sorted(s for s in open_bins if s >= length), size]:
            bins = open_bins.pop(space, []) if space < size else []
            while left and (bins or space == size):
                alike, pieces = bins.pop() if bins else (left, ())
                copies = min(space // length, left)
                used = min(alike, left // copies)
                left -= used * copies
                open_bins.setdefault(space - copies * length, []).append((used, (*pieces, (length, copies))))
                if bins is not None and space < size and alike > used:
                    bins.append((alike - used, pieces))
            if bins:
                open_bins.setdefault(space, []).extend(bins)
            if not left:
                break
    return [pattern for patterns in open_bins.values() for pattern in patterns]


def fillings(counts: np.ndarray, space: int, waste: int, tries: Iterator[int]) -> Iterator[tuple[tuple[int, int], ...]]:
    """``(length, copies)`` that fill ``space`` but for ``waste`` at most, longest first, until ``tries`` end.

    Dominated fillings are left out: none leaves room for a further piece of a
    length that it uses. The search goes one level deeper for each length, so
    thousands of equal pieces are one step.
    """
    lengths = np.flatnonzero(counts[: space + 1])
    if not len(lengths) and space <= waste:
        yield ()
    for length in map(int, lengths[::-1]):
        for copies in range(int(min(space // length, counts[length])), 0, -1):
            if next(tries, None) is None:
                return
            for more in fillings(counts[:length], space - copies * length, waste, tries):
                left = space - copies * length - sum(n * c for n, c in more)
                if left < length or copies == counts[length]:
                    yield ((length, copies), *more)


def complete(counts: np.ndarray, sequences: int, tries: Iterator[int]) -> list[Pattern] | None:
    """A plan of at most ``sequences`` sequences, or none if the search finds no such plan."""
    size = len(counts) - 1
    slack = sequences * size - int(np.arange(size + 1) @ counts)
    if slack < 0:
        return None

    left = counts.copy()

    def options() -> Iterator[tuple[Pattern, int]]:
        """Kinds of sequences around the longest piece left, fullest first, and what they waste in all."""
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        found = []
        for filling in set(islice(fillings(others, size - longest, slack, tries), MAX_FILLINGS)):
            pieces = dict(filling)
            pieces[longest] = pieces.get(longest, 0) + 1
            waste = size - sum(n * c for n, c in pieces.items())
            alike = min(int(left[n]) // c for n, c in pieces.items())
            alike = min(alike, slack // waste) if waste else alike
            found.append(((alike, tuple(sorted(pieces.items()))), alike * waste))
        return iter(sorted(found, key=lambda x: (x[1] // x[0][0], x[0])))

    if not counts.any():
        return []
    # Pieces are taken out and put back in one table, so a long path of decisions stays small.
    path, chosen = [options()], []
    while path and next(tries, None) is not None:
        step = next(path[-1], None)
        if step is None:
            path.pop()
            if chosen:
                (alike, pieces), waste = chosen.pop()
                slack += waste
                for length, copies in pieces:
                    left[length] += alike * copies
            continue
        (alike, pieces), waste = step
        slack -= waste
        for length, copies in pieces:
            left[length] -= alike * copies
        chosen.append(step)
        if not left.any():
            return [pattern for pattern, _ in chosen]
        path.append(options())
    return None


def plan(counts: np.ndarray, max_tried: int | None = MAX_TRIED) -> list[Pattern]:
    """As few sequences as best fit and bin completion find for these lengths.

    The search ends after ``max_tried`` steps, or with None only when no better plan is left to try.
    """
    size = len(counts) - 1
    best = best_fit(counts)
    used = sum(alike for alike, _ in best)
    fewest = -(-int(np.arange(size + 1) @ counts) // size)
    tries = iter(range(max_tried)) if max_tried is not None else count()
    while used > fewest and (better := complete(counts, used - 1, tries)) is not None:
        best, used = better, sum(alike for alike, _ in better)
    return best


class Places:
    """Where the pieces of each length go, looked up by rank."""

    def __init__(self, patterns: list[Pattern]):
        rows, first, taken = [], 0, {}
        for alike, pieces in patterns:
            offset = 0
            for length, copies in pieces:
                rows.append((length, taken.get(length, 0), first, offset, copies))
                taken[length] = taken.get(length, 0) + alike * copies
                offset += length * copies
            first += alike
        self.table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0)."""
        key = self.table[:, 0] << 48 | self.table[:, 1]
        _, before, first, offset, copies = self.table[np.searchsorted(key, length << 48 | rank, "right") - 1].T
        return first + (rank - before) // copies, offset + (rank - before) % copies * length


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class SpacedEncoder:
    """Token ids of texts, for tokenizers that drop case and white space and end tokens where letters end.

    Such a tokenizer gives a text the ids of its parts, one after the other, so
    each distinct part is encoded once and remembered.
    """

    #: Characters of parts that are remembered, each part counted with what it takes besides.
    MAX_CHARACTERS = 6_000_000
    BYTES = str.maketrans(dict(enumerate(_byte_letters())))

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.byte_level = self._word_ids("é") == tokenizer.encode("é", add_special_tokens=False).ids
        self.control = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def _word_ids(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.BYTES))]

    def _is_word(self, part: str) -> bool:
        """Whether the tokenizer hands the part to its model as it is."""
        return part.isalpha() and part.islower() and max(part) < ("\u0250" if self.byte_level else "\x80")

    def _part_ids(self, part: str) -> bytes:
        # Nothing comes between a Latin word and the model, which is much faster on its own.
        ids = self._word_ids(part) if self._is_word(part) else self.tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _parts(self, texts: list[str]) -> pa.Array:
        """Texts cut at spaces and behind words; case is kept where a control string may stand."""
        whole = pa.array(texts, pa.large_string())
        cut = pc.replace_substring_regex(pc.ascii_lower(whole), r"([a-z])([!-/:-@\[-`{-~])", r"\1 \2")
        for control in self.control:
            cut = pc.if_else(pc.match_substring(whole, control), whole, cut)
        return pc.split_pattern(pc.replace_substring(cut, "\n", " "), " ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts = self._parts(texts)
        coded = parts.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if self.characters > self.MAX_CHARACTERS:
            self.known, self.characters = {}, 0
        ids = list(map(self.known.get, distinct))
        for i in [i for i, found in enumerate(ids) if found is None]:
            ids[i] = self.known[distinct[i]] = self._part_ids(distinct[i])
            self.characters += len(distinct[i]) + 20
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        part = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[part])])
        place = np.repeat((np.cumsum(size) - size)[part] - ends[:-1], size[part]) + np.arange(ends[-1])
        return np.split(np.frombuffer(b"".join(ids), "<u4")[place], ends[parts.offsets.to_numpy()[1:-1]])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> SpacedEncoder:
    """One encoder per Python worker, whose tasks share what it knows."""
    return SpacedEncoder(Tokenizer.from_str(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_json: str, max_length: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as token ids with ``end_id`` behind, cut into pieces of ``max_length``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            block = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64) // ENCODED_TOGETHER
            ends = (np.flatnonzero(np.diff(block, append=-1)) + 1).tolist()
            for first, end in zip([0, *ends], ends):
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts[first:end].to_pylist())]
                cut = [(row, i, at, x[at : at + max_length]) for row, x in enumerate(ids, first) for i, at in enumerate(range(0, len(x), max_length))]
                row, piece, start, parts = zip(*cut)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(map(len, parts), pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in parts], pa.binary()),
                    ],
                    names=[doc_id, "piece", "start", "length", "ids"],
                )

    wanted = docs.select(F.col(doc_id).alias(doc_id), F.col(text).alias("_text"))
    schema = StructType([wanted.schema[0]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return wanted.mapInArrow(pieces, schema)


def pack(
    docs: DataFrame, tokenizer_json: str, max_length: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text", max_tried: int | None = MAX_TRIED
) -> DataFrame:
    """One row per piece: its token ``ids``, its ``sequence_id`` and the ``offset`` there.

    ``ids`` holds little-endian 32-bit numbers. Those of a sequence's pieces,
    joined by ``offset``, are the sequence: it is filled from offset 0 without
    gaps. Also returns ``piece``, and ``start`` and ``length`` in tokens of the
    document. A null or empty text is a piece of one token. The tokenizer must
    drop case and white space.
    """
    pieces = written(token_pieces(docs, tokenizer_json, max_length, end_id, doc_id, text))
    counts = np.zeros(max_length + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(Places(plan(counts, max_tried)))

    # A length that many pieces share is ranked in groups, each behind those before it.
    groups = 1 + int((counts * np.arange(max_length + 1)).max()) // RANKED_TOGETHER
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(doc_id, "piece"), F.lit(groups)))
    within = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(within), F.lit(0)).alias("before"))
    ranked = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy(doc_id, "piece")) - 1)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        ranked.join(before, ["length", "group"])
        .withColumn("place", placed("length", F.col("before") + F.col("rank")))
        .select(doc_id, "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``pack`` with the tokenizer at ``path``, read on the driver."""
    with open(path or tokenizer_file(), encoding="utf-8") as f:
        return pack(docs, f.read())


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all rows of ``documents`` stand in sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(documents(spark, source_dir))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
