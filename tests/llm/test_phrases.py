"""Phrase counts and scores against plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa

from reelmetrics.llm import phrases


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def brute_force(docs, min_count, longest, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    rows = []
    for (lang, *words), a in frequent.items():
        if any(b >= a and len(q) > len(words) + 1 and q[0] == lang and any(list(q[i : i + len(words)]) == words for i in range(1, len(q))) for q, b in frequent.items()):
            continue
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k in range(1, len(words)) for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])])
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


def made_up_documents():
    r = random.Random(5)
    words = ["the", "The", "of", "é", "É", "new", "york", "new york", "New York City hall now", "x\ty", "a\x01b", "a\x1cb", "日本", "b.", "c,d", "\r\n", "  ", "to be or not to be"]
    docs = [(r.choice(["en", "fr", None]), " ".join(r.choices(words, k=r.randrange(60)))) for _ in range(300)]
    return docs + [("en", None), ("en", ""), (None, None), ("de", "one"), ("fr", "new york " * 2000)] + [("en", "same text here")] * 30


def test_collocations_match_brute_force(spark):
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, phrase int").repartition(4)
    got = phrases.collocations(table, min_count=12, longest=5, top=40)
    assert sorted(tuple(x) for x in got.collect()) == sorted(brute_force(docs, 12, 5, 40))


def test_counts_stay_whole_when_tries_are_written_out_all_the_time():
    docs = [(lang or "und", text or "") for lang, text in made_up_documents()]
    batches = [pa.record_batch([pa.array(c) for c in zip(*docs[i : i + 50])], ["lang", "text"]) for i in range(0, len(docs), 50)]
    got = Counter()
    for run in phrases.PhraseCounter((1, 2, 3), max_phrases=40, burst=3).count_all(iter(batches), together=100):
        rows = list(zip(*run.to_pydict().values()))
        assert [x[:2] for x in rows] == sorted({x[:2] for x in rows}, key=lambda x: (x[0], x[1].encode()))
        for lang, phrase, n in rows:
            got[lang, phrase] += n
    want = Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            want.update((lang, " ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert got == want


def test_trie_spills_whole_subtrees():
    r = random.Random(6)
    trie, want, got = phrases.PhraseTrie(burst=5), Counter(), Counter()
    for _ in range(30):
        some = [bytes([r.randrange(4), 0, 0, 0, r.randrange(9), 0, 0, 0, r.randrange(9), 0, 0, 0]) for _ in range(20)]
        trie.add(some, [2] * 20)
        want.update(some * 2)
        for found, counts in trie.spill(keep=60):
            assert len({p[:4] for p in found}) == 1 or trie.size == 0
            assert not any(p[:4] == found[0][:4] for p, _ in phrases._phrases(b"", trie.top))
            got.update(dict(zip(found, counts)))
        assert trie.size <= 60
    for found, counts in trie.spill(keep=0):
        got.update(dict(zip(found, counts)))
    assert got == want and trie.size == 0 and not trie.top


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
