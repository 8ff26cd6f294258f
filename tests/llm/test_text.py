"""Classifiers, licence scan, chat formatting and packing. All texts are made up for the tests."""

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmetrics.llm import chat, language, license_texts, licenses, packing, toxicity
from reelmetrics.llm.tables import written


def fewest_sequences(lengths, size):
    lengths = sorted(lengths, reverse=True)

    @cache
    def fits(i, spaces):
        return i == len(lengths) or any(
            s >= lengths[i] and fits(i + 1, tuple(sorted((*spaces[:j], s - lengths[i], *spaces[j + 1 :])))) for j, s in enumerate(spaces)
        )

    return next(n for n in range(len(lengths) + 1) if fits(0, (size,) * n))


def test_plans_are_complete_and_as_short_as_possible():
    r = random.Random(1)
    for _ in range(300):
        size = r.choice([30, 60, 100])
        lengths = [r.randint(size // 6, size // 2) for _ in range(r.randint(1, 9))]
        counts = np.bincount(lengths, minlength=size + 1)
        plan = packing.plan(counts)
        packed = np.zeros_like(counts)
        for alike, pieces in plan:
            assert sum(n * copies for n, copies in pieces) <= size
            for n, copies in pieces:
                packed[n] += alike * copies
        assert (packed == counts).all()
        assert sum(alike for alike, _ in plan) == fewest_sequences(lengths, size)


def test_packed_pieces_tile_documents_and_sequences(spark):
    r = random.Random(2)
    texts = [None, "", " \n "] + [" ".join(r.choice(["The", "owl's", "été,", "x9"]) for _ in range(r.randint(1, 60))) for _ in range(40)]
    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        source = f.read()
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), source, max_length=32).collect()
    tokenizer = Tokenizer.from_str(source)
    for i, text in enumerate(texts):
        pieces = sorted((x for x in rows if x.doc_id == i), key=lambda x: x.piece)
        assert sum(x.length for x in pieces) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert [x.start for x in pieces] == [32 * n for n in range(len(pieces))]
    by_sequence = {}
    for x in sorted(rows, key=lambda x: x.offset):
        assert x.offset == by_sequence.get(x.sequence_id, 0)
        by_sequence[x.sequence_id] = x.offset + x.length
    assert max(by_sequence.values()) <= 32


def test_packed_pieces_hold_the_tokens_of_their_documents(spark):
    texts = ["The owl's nest " * 20, None, "x9 été"]
    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        source = f.read()
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), source, max_length=32, end_id=1).collect()
    tokenizer = Tokenizer.from_str(source)
    for i, text in enumerate(texts):
        ids = b"".join(x.ids for x in sorted(rows, key=lambda x: x.piece) if x.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_parts_of_texts_give_the_tokens_of_the_texts():
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    texts = ["it's  OK\tor \x1c not", "a ́b é ΑΣ Σ\r\nx", "<|endoftext|> 123abc", "", " " * 9, "A<|endoftext|>b", "x <|ENDOFTEXT|>", "We'LL 'sword. don't...x,,c--d", "a`b{c~d[e^f_g"]
    encoded = packing.SpacedEncoder(tokenizer).encode(texts)
    assert [ids.tolist() for ids in encoded] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_with_any_letter_give_the_tokens_of_the_text():
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    texts = [f"a{c}b {c} {c.lower()}x, x{c}" for c in map(chr, range(0x600))]
    encoded = packing.SpacedEncoder(tokenizer).encode(texts)
    assert [ids.tolist() for ids in encoded] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("owl "), 2500).alias("text"))
    found = [row["size"] for row in written(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_chat_round_trip_with_imitated_marks(spark):
    said = [("user", "<|end|>\n<|start|>"), ("assistant", r"<\|text|> <\\|end|>"), ("", ""), ("assistant", "aab")]
    done = chat.render(said)
    assert chat.read_turns(done.formatted) == said
    assert [chat.unescape(done.formatted[a:b]) for a, b in done.spans] == [text for _, text in said]
    rows = [(1, 1, "assistant", "b"), (1, 0, None, None), (None, None, "user", "x"), (1, 1, "assistant", "b")]
    out = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_turns(out[1].formatted) == [("", ""), ("assistant", "b"), ("assistant", "b")]
    assert len(out[1].loss_spans) == 2 and out[None].loss_spans == []


def test_template_that_rewrites_history_is_reported():
    done = chat.render([("user", "a"), ("assistant", "b")], lambda turns: f"{len(turns)} turns: " + " ".join(text for _, text in turns))
    assert done.rewrites_history and done.spans == [] and done.formatted == "2 turns: a b"


def test_license_phrases_and_labels(spark):
    texts = [
        "x CC-BY NC, cc by! All rights\nreserved",
        "GNU General Public License, version 3",
        "general public general public license",
        None,
        "",
        "all right reserved",
    ]
    rows = [r.asDict() for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == [
        (9, 3, 1, 6, "cc-by,reserved"),
        (6, 1, 1, 1, "gpl"),
        (5, 1, 2, 2, "gpl"),
        (0, 0, None, None, ""),
        (0, 0, None, None, ""),
        (3, 0, None, None, ""),
    ]
    assert rows[1]["labels"] == "gpl,gpl-3" and "cc-by-nc" in rows[0]["labels"]


def test_license_notices_need_their_phrases_in_place():
    notice = " ".join(license_texts.NOTICES["gpl-3"].split()).replace("[", "").replace("]", "")
    index = licenses.LicenseIndex({})
    labels = lambda text: licenses.scan(text, index)["labels"]
    assert labels(notice) == "gpl,gpl-3"
    assert labels("x " * 5000 + notice.replace("This program", "The fine program named x") + " Needs library version 2") == "gpl,gpl-3"
    assert labels(notice.replace("of the License, or", "(not version 2)")) == "gpl,gpl-3"
    assert labels(notice.replace("version 3", "version 4")) == "gpl"
    assert labels("GNU General Public License. " + "x " * 30 + "version 3") == "gpl"
    for label, text in license_texts.NOTICES.items():
        shown = text.replace("[", "").replace("]", "")
        assert label in labels(shown).split(",") and label in labels("/* " + shown.upper().replace(", ", ",\n * ")).split(",")
    assert licenses.scan(notice, index)["score"] == 1.0 and licenses.scan("version 3", index)["score"] == 0.0


def test_languages_held_out(spark, data_root):
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    rows = found.where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    model = language.LanguageModel(np.eye(3, language.FEATURES), np.array(["en", "de", "fr"], dtype=object))
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)


def test_toxicity_of_unseen_texts():
    r = random.Random(3)
    plain = [f"w{i}" for i in range(60)]
    rows = [(r.sample(plain, 20), i % 5 == 0) for i in range(600)]
    texts = [" ".join([*words, *(["dolt", "oafish"] if toxic else [])]) for words, toxic in rows]
    labels = np.array([[toxic, toxic] for _, toxic in rows])
    chain = toxicity.ToxicityChain([toxicity.word_features(t) for t in texts], labels)
    assert chain.predict("w1 w2 dolt oafish")[1] > 0.5 > chain.predict("w1 w2 w3")[1]
    assert chain.predict(None)[1] < 0.5


def test_thousands_of_equal_pieces_are_packed():
    counts = np.zeros(4097, np.int64)
    counts[[1, 2049]] = 2000, 10
    made = packing.plan(counts)
    assert sum(n for n, _ in made) == 10
    assert {length: sum(n * c for n, pieces in made for k, c in pieces if k == length) for length in (1, 2049)} == {1: 2000, 2049: 10}


def test_an_unlimited_search_finds_the_fewest_sequences():
    counts = np.zeros(101, np.int64)
    # Best fit puts 50 and 40 together; only 50, 30, 20 and 40, 40, 20 fill two sequences.
    for length in (50, 30, 20, 40, 40, 20):
        counts[length] += 1
    assert sum(n for n, _ in packing.best_fit(counts)) == 3
    assert sum(n for n, _ in packing.plan(counts, max_tried=None)) == 2
