"""Token files against the tokenizer itself. All texts are made up for the tests."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelmetrics.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_parts_give_the_ids_of_whole_texts(tokenizer_json):
    r = random.Random(1)
    pieces = ["a", "Word", "don't", "'s", "7", "42x", "é", "日本", "🎉", ".", "--", " ", "  ", "   ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x85", "\x1c", "\x00", "<|endoftext|>", "Ġ"]
    texts = ["".join(r.choices(pieces, k=r.randrange(12))) for _ in range(4000)] + ["\x00\x01\x02\x03 a b", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for some in (texts[:2000], texts[2000:4000], texts[4000:]):
        got = token_files.ByteLevelEncoder(tokenizer).encode(some)
        assert [x.tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
    for text in texts[:200]:
        assert "".join(token_files.slices(text, 5)) == text
        assert sum((tokenizer.encode(p).ids for p in token_files.slices(text, 5)), []) == tokenizer.encode(text).ids


def test_each_word_and_mark_is_encoded_once(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = token_files.ByteLevelEncoder(tokenizer)
    encoder.encode(["Été, là.\nOn", "là. là, Été.\nÉté", "“où” “où”"])
    assert set(encoder.known) == {"Été", ",", " là", ".", "\n", "On", "là", " Été", "“où”", " “où”"}
    around = [f"a{c}, {c} b{c}\n{c}.{c}  {c}\n\n{c}" for c in map(chr, [*range(0x600), *range(0x1680, 0x1690), *range(0x2000, 0x2070), *range(0x3000, 0x3050)])]
    assert [x.tolist() for x in encoder.encode(around)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in around]


@pytest.mark.parametrize("sizes", [[1], [4, 4, 8], [3, 5000, 1, 1, 1], [1] * 3000, [1024, 1024, 7]])
def test_sequences_and_documents_come_back(tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(token_files, "TOGETHER", 8)
    path, r = str(tmp_path / "t.arrow"), np.random.default_rng(2)
    docs = [r.integers(0, 50000, n, dtype=np.uint32) for n in sizes]
    with pa.OSFile(path, "wb") as sink:
        writer = token_files.TokenFileWriter(sink, 4, np.dtype("<u2"), pa.string())
        for i, ids in enumerate(docs):
            for part in np.array_split(ids, min(3, len(ids))):
                writer.add(part)
            writer.end(str(i))
        writer.close()
    before = pa.total_allocated_bytes()
    file = token_files.TokenFile(pa.memory_map(path))
    stream = np.concatenate(docs)
    assert len(file) == -(-len(stream) // 4)
    for i in r.permutation(len(file))[:50]:
        ids, mask = file[int(i)]
        own = stream[4 * i : 4 * i + 4]
        assert ids[: len(own)].tolist() == own.tolist() and mask.to_pylist() == [True] * len(own) + [False] * (4 - len(own))
        assert not ids.flags.owndata
    assert pa.total_allocated_bytes() - before < 1000, "sequences are read in place"
    assert [(k, np.concatenate(p).tolist()) for k, p in file.documents()] == [(str(i), d.tolist()) for i, d in enumerate(docs)]
    with pytest.raises(IndexError):
        file[len(file)]


def test_files_of_documents(spark, tokenizer_json, monkeypatch):
    tokenizer, r = Tokenizer.from_str(tokenizer_json), random.Random(3)
    texts = ["", None, "word " * 3000, "one two", "one two", "  Odd\n\n text <|endoftext|> é"] + [" ".join(r.choices(["ab", "C.", "é"], k=r.randrange(40))) for _ in range(200)]
    rows = [(i * 7 % 1000, t, "x") for i, t in enumerate(texts)] + [(7, None, "y"), (None, "lost", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_token_files(docs, tokenizer_json, length=16)
    got = sorted(token_files.read_documents(files).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in got] == sorted((x[0] for x in rows), key=lambda i: -1 if i is None else i)
    start, want = 0, {}
    for key, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.setdefault(key, []).append((len(ids), crc32(np.array(ids, "<u4").tobytes())))
    for x in got:
        assert x.start == start
        want[x.doc_id].remove((x.n_tokens, x.ids_crc32))
        start += x.n_tokens
    assert not any(want.values())
    assert files.agg({"n_tokens": "sum"}).first()[0] == start
    empty = token_files.write_token_files(docs.limit(0), tokenizer_json)
    assert token_files.read_documents(empty).count() == 0
