"""Token ids of documents in Arrow files of equal-length sequences.

All documents, each with an end token behind it, form one stream of tokens, cut
into sequences of the same length. A file holds a part of the stream: each
record batch has the ids and the mask of many sequences as fixed-size lists, so
a training job maps the file into memory and reads any sequence as a view of
it, without copying or decoding. The last sequence of a file is filled up, and
the mask says where. ``ends`` tells which documents end in a sequence, and where.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelmetrics.llm.packing import SpacedEncoder
from reelmetrics.llm.tables import documents, written
from reelmetrics.sources.sinks import shared_dir

#: Tokens in a sequence, and sequences in a record batch.
LENGTH = 4096
TOGETHER = 256
#: Characters of text that are encoded at once.
ENCODED_TOGETHER = 1_000_000

#: White space of any script beyond ASCII, by its first bytes in UTF-8 (two or three).
_SPACES = np.array([int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x10000)) if c.isspace() or c == "\u180e"])


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells which bytes lie in these ranges."""
    return np.array([any(low <= b <= high for low, high in ranges) for b in range(256)])


#: Bytes that begin a character other than white space, and those that begin one or white space beyond ASCII.
_SOLID = _bytes_in((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
_UNSURE = _bytes_in((0xC2, 0xC2), (0xE1, 0xE3))
#: Letters of one byte, first bytes of letters of two (U+0100 to U+023F, U+0400 to U+047F), and marks that may follow a word.
_LETTER = _bytes_in((0x41, 0x5A), (0x61, 0x7A))
_LETTER_OF_TWO = _bytes_in((0xC4, 0xC8), (0xD0, 0xD1))
_MARK = np.isin(np.arange(256), list(b'.,;:!?)"'))


class ByteLevelEncoder(SpacedEncoder):
    """Token ids of texts, for byte-level tokenizers that keep a space with the word behind it.

    No token of theirs reaches across a space that a word follows, or from a
    letter to a punctuation mark, so texts are cut there and each distinct part
    is encoded once.
    """

    MAX_CHARACTERS = 12_000_000

    def _is_word(self, part: str) -> bool:
        word = part.removeprefix(" ")
        return word.isalpha() and max(word) < "\u0250"

    def _parts(self, texts: list[str]) -> pa.Array:
        """Texts cut before spaces that a word follows, between words and marks, and around single line ends."""
        whole = pa.array(texts, pa.large_string())
        _, offsets, data = whole.buffers()
        ends = np.frombuffer(offsets, np.int64, len(texts) + 1)
        # What stands beside a text only ever adds a cut where one is allowed.
        b = np.zeros(ends[-1] + 5, np.uint8)
        b[2:-3] = np.frombuffer(data, np.uint8, ends[-1]) if ends[-1] else 0
        cut = np.zeros(ends[-1] + 2, bool)
        cut[ends] = True

        space = np.flatnonzero(b == 0x20)
        space = space[(space >= 2) & (space < len(b) - 3)]
        after = b[space + 1]
        cut[space[_SOLID[after]] - 2] = True
        unsure = space[_UNSURE[after]]
        first = b[unsure + 1].astype(np.int64) << 8 | b[np.minimum(unsure + 2, len(b) - 1)]
        char = np.where(first < 0xE000, first, first << 8 | b[np.minimum(unsure + 3, len(b) - 1)])
        cut[unsure[~np.isin(char, _SPACES)] - 2] = True

        mark = np.flatnonzero(_MARK[b])
        before, lead = b[mark - 1], b[mark - 2]
        latin = (lead == 0xC3) & (before != 0x97) & (before != 0xB7)
        cut[mark[_LETTER[before] | (before >= 0x80) & (latin | _LETTER_OF_TWO[lead])] - 2] = True

        line = np.flatnonzero(b == 0x0A)
        line = line[(b[line - 1] > 0x20) & (b[line - 1] < 0x7F) & _SOLID[b[line + 1]]]
        cut[line - 2] = cut[line - 1] = True

        at = np.flatnonzero(cut[: ends[-1] + 1])
        parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), data)
        return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(at, ends)), parts)


def slices(text: str, size: int = ENCODED_TOGETHER) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut before spaces that a word follows."""
    at = 0
    while len(text) - at > size and (cut := re.compile(r" \S").search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class TokenFileWriter:
    """Writes documents one after the other; ``add`` may be called several times before ``end``."""

    def __init__(self, sink, length: int, dtype: np.dtype, key_type: pa.DataType):
        self.length = length
        ends = pa.list_(pa.struct({"document": key_type, "end": pa.int32()}))
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length), "ends": ends})
        self.dtype, self.file = dtype, ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.waiting, self.keys, self.ends = 0, [], []

    def add(self, ids: np.ndarray) -> None:
        # Written before new tokens come, so that the end of a document is known by then.
        if self.waiting >= TOGETHER * self.length:
            self._write(self.waiting // (TOGETHER * self.length) * TOGETHER)
        self.ids.append(ids.astype(self.dtype))
        self.waiting += len(ids)

    def end(self, document: object) -> None:
        """``document`` ends behind the last token added."""
        self.keys.append(document)
        self.ends.append(self.waiting)

    def _write(self, sequences: int) -> None:
        ids, size = np.concatenate(self.ids), sequences * self.length
        filled = np.zeros(size, self.dtype)
        filled[: len(ids)] = ids[:size]
        ends = np.array(self.ends, np.int64)
        done = int(np.searchsorted(ends, size, "right"))
        firsts = np.searchsorted(ends[:done], np.arange(sequences + 1) * self.length, "right")
        ids_type, mask_type, ends_type = self.schema.types
        told = [pa.array(self.keys[:done], ends_type.value_type[0].type), pa.array((ends[:done] - 1) % self.length + 1, pa.int32())]
        batch = pa.RecordBatch.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(filled), type=ids_type),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), type=mask_type),
                pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.StructArray.from_arrays(told, fields=list(ends_type.value_type)), type=ends_type),
            ],
            schema=self.schema,
        )
        for part in range(0, sequences, TOGETHER):
            self.file.write_batch(batch.slice(part, TOGETHER))
        self.ids, self.waiting = [ids[size:]], max(0, len(ids) - size)
        self.keys, self.ends = self.keys[done:], (ends[done:] - size).tolist()

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()


class TokenFile:
    """Sequences of a file by number, and its documents.

    ``source`` is a memory map or any other Arrow input. From a memory map,
    ``file[i]`` gives ids and mask as views of the file.
    """

    def __init__(self, source):
        self.file = ipc.open_file(source)
        self.batches = self.file.num_record_batches
        self.length = self.file.schema.field("ids").type.list_size
        self.together = self._batch(0).num_rows if self.batches else 1

    @lru_cache(maxsize=2)
    def _batch(self, number: int) -> pa.RecordBatch:
        return self.file.get_batch(number)

    def __len__(self) -> int:
        return (self.batches - 1) * self.together + self._batch(self.batches - 1).num_rows if self.batches else 0

    def __getitem__(self, sequence: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= sequence < len(self):
            raise IndexError(sequence)
        batch, row = self._batch(sequence // self.together), sequence % self.together
        ids, mask = (batch.column(c).values.slice(row * self.length, self.length) for c in (0, 1))
        return ids.to_numpy(), mask

    def documents(self) -> Iterator[tuple[object, list[np.ndarray]]]:
        """Every document in order: its key, and its ids in one or more parts."""
        parts: list[np.ndarray] = []
        for number in range(self.batches):
            batch = self.file.get_batch(number)
            ids, ends = batch.column(0).values.to_numpy(), batch.column(2)
            sequence = np.repeat(np.arange(len(ends)), ends.value_lengths().to_numpy())
            told, at = ends.flatten(), 0
            for key, end in zip(told.field(0).to_pylist(), (sequence * self.length + told.field(1).to_numpy()).tolist()):
                yield key, [*parts, ids[at:end]]
                parts, at = [], end
            parts.append(ids[at:])


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Spark writes it; ``file:/a`` is ``file:///a``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """One encoder per Python worker, whose tasks share what it knows."""
    return ByteLevelEncoder(Tokenizer.from_str(tokenizer_json))


def _encoded(batch: pa.RecordBatch, encoder: ByteLevelEncoder) -> Iterator[tuple[np.ndarray, object, bool]]:
    """Ids of every text in order, long ones in several parts; with the document's key, and whether it ends."""
    waiting, size = [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        parts = list(slices(text.as_py() or ""))
        for part in parts:
            waiting.append((part, key, part is parts[-1]))
            size += len(part)
            if size >= ENCODED_TOGETHER:
                yield from _encode_all(waiting, encoder)
                waiting, size = [], 0
    if waiting:
        yield from _encode_all(waiting, encoder)


def _encode_all(waiting: list[tuple[str, object, bool]], encoder: ByteLevelEncoder) -> Iterator[tuple[np.ndarray, object, bool]]:
    texts, keys, ended = zip(*waiting)
    return zip(encoder.encode(list(texts)), keys, ended)


def write_token_files(
    docs: DataFrame, tokenizer_json: str, folder: str | None = None, length: int = LENGTH, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write all documents in ascending order of id; returns ``(part, path, n_documents, n_tokens)`` of every file.

    Files go to ``folder``, which all executors must reach, or to a new one in
    the shared folder of the session. Only the files that are returned count: a task
    that was lost may have left others. The order of ``part`` is that of the
    documents. Rows with the same id stand together, ordered by a hash of their text;
    those with a null id come first. A null or empty text is an end token
    alone. Other columns are ignored. The tokenizer must be byte-level.
    """
    spark = docs.sparkSession
    folder = folder or f"{shared_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = _encoder(shared.value)
        dtype = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        system, path = _opened(f"{folder}/{uuid.uuid4().hex}.arrow")
        system.create_dir(os.path.dirname(path), recursive=True)
        n_documents = n_tokens = 0
        with system.open_output_stream(path) as sink:
            writer = TokenFileWriter(sink, length, dtype, first.schema.types[0])
            for batch in (b for some in ([first], batches) for b in some):
                for ids, key, ended in _encoded(batch, encoder):
                    writer.add(np.append(ids, np.uint32(end_id)) if ended else ids)
                    n_tokens += len(ids) + ended
                    if ended:
                        writer.end(key)
                        n_documents += 1
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{os.path.basename(path)}"], "n_documents": [n_documents], "n_tokens": [n_tokens]})

    ordered = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    return written(ordered.mapInArrow(save, "part long, path string, n_documents long, n_tokens long"))


def read_documents(files: DataFrame, key_type: str = "long") -> DataFrame:
    """Every document in the ``files`` that ``write_token_files`` returned, read back from them.

    ``doc_id`` has the type ``key_type``; ``start`` counts the tokens of all documents
    before it, ``n_tokens`` its own with the end token, and ``ids_crc32`` is the checksum of its ids
    as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                system, path = _opened(file["path"])
                local = isinstance(system, fs.LocalFileSystem)
                with pa.memory_map(path) if local else system.open_input_file(path) as source:
                    found, start = [], 0
                    for key, parts in TokenFile(source).documents():
                        size, check = 0, 0
                        for ids in parts:
                            size, check = size + len(ids), crc32(ids.astype("<u4"), check)
                        found.append((key, start, size, check, file["part"]))
                        start += size
                        if len(found) == 10_000:
                            yield rows(found)
                            found = []
                    if found:
                        yield rows(found)

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "part"]
    schema = StructType.fromDDL(f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long, part long")
    arrow_type = to_arrow_type(schema[0].dataType)

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i else arrow_type) for i, c in enumerate(zip(*found))], names=names)

    before = files.select("part", F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    apart = files.select("part", "path").repartitionByRange(max(1, files.count()), "part")
    return apart.mapInArrow(read, schema).join(before, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where all rows of ``documents`` stand in the token files written from them, and a checksum of their ids."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return read_documents(write_token_files(documents(spark, source_dir), f.read()))
