"""Duplicate and overlap operators against brute force. All texts are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from reelmetrics.llm import components, decontaminate, embeddings, lines, simhash, substrings
from reelmetrics.llm.words import plain_words, spaced_words

LETTERS = "abcdé "


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        now = [i + 1]
        for j, y in enumerate(b):
            now.append(min(row[j + 1] + 1, now[j] + 1, row[j] + (x != y)))
        row = now
    return row[-1]


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_words_keep_non_ascii_letters():
    assert plain_words("Été, L'Été x2 y") == ["Été".encode(), b"l", "Été".encode(), "x2 y".encode()]
    assert spaced_words("A\tb,\nC") == [b"a", b"b,", b"c"]
    assert plain_words(None) == spaced_words("") == []


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, 6), (None, 3), (300, 200)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 300: 200, 200: 200}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_link_through_crowded_blocks(spark):
    r = random.Random(4)
    centers = [r.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << i for i in r.sample(range(64), r.choice([0, 1, 1, 2]))) for c in centers for _ in range(60)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = components.components(simhash.close_fingerprints(spark.createDataFrame(rows, "id long, bits long")))
    links = [(i, j) for i, p in enumerate(prints) for j in range(i) if (p ^ prints[j]).bit_count() <= 2]
    want = smallest_reachable(range(len(prints)), links)
    assert {x.node: x.component for x in got.collect()} == {i: c for i, c in want.items() if any(i in link for link in links)}


def test_simhash_groups_odd_rows(spark):
    docs = table(spark, [(3, "One two three four"), (1, None), (2, ""), (5, "one  two\nthree FOUR"), (5, "one two three four"), (9, "other words stand here")])
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert [(i, c) for i, _, c in got] == [(1, 1), (2, 1), (3, 3), (5, 3), (5, 3), (9, 9)]
    assert got[0][1] == "0" * 16


def test_edit_distance_in_a_band():
    r = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(r.choice("ab") for _ in range(r.randint(0, 8))) for _ in range(2))
        limit = r.randint(0, 3)
        assert lines.within_edits(*lines._trimmed(a, b), limit) == (edits(a, b) <= limit)


def test_repeated_lines_match_all_pairs(spark):
    r = random.Random(2)
    base = ["".join(r.choice(LETTERS) for _ in range(r.randint(28, 50))) for _ in range(25)]

    def changed(line):
        for _ in range(r.choice([0, 0, 1, 2, 3])):
            at = r.randrange(len(line))
            line = line[:at] + r.choice(["", "x", "yz"]) + line[at + r.choice([0, 1]) :]
        return line

    base += ["Notes", "Note", " "]
    rows = [(i, "\n".join(changed(r.choice(base)) if r.random() < 0.8 else "Notes" for _ in range(r.randint(0, 4)))) for i in range(70)] + [(200, None), (201, "")]
    stand = [(i, at, line) for i, text in rows if text for at, line in enumerate(text.split("\n")) if line.strip(" ")]
    first = {line: (i, at) for i, at, line in reversed(stand)}
    long = {y: p for y, p in first.items() if len(y) >= lines.MIN_CHARS}
    want = {(i, at) for i, at, x in stand if first[x] != (i, at) or x in long and any(p < first[x] and edits(x, y) <= 2 for y, p in long.items())}
    docs = table(spark, rows)
    repeated = lines.repeated_lines(docs)
    assert {(x.doc_id, x.at) for x in repeated.collect()} == want
    left = {x.doc_id: x.text for x in lines.drop_lines(docs, repeated).collect()}
    for i, text in rows:
        kept = None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (i, at) not in want)
        assert left.get(i) == kept or (i not in left and not kept.strip())


@pytest.mark.parametrize("together", [2, 10_000])
def test_repeated_substrings_match_every_window(spark, monkeypatch, together):
    monkeypatch.setattr(substrings, "MAX_TOGETHER", together)
    r = random.Random(3)
    parts = ["".join(r.choice(LETTERS) for _ in range(r.randint(60, 300))) for _ in range(8)]
    rows = [(i * 7 - 50, "".join(r.choice(parts)[r.randint(0, 60) :] + r.choice(LETTERS) for _ in range(r.randint(0, 5)))) for i in range(50)]
    rows += [(900, None), (901, "a" * 250 + "ab" * 90), (902, "a" * 120)]
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in substrings.cut_repeats(table(spark, rows)).collect()}
    assert got == want


def test_copies_of_a_row_keep_their_text(spark):
    r = random.Random(8)
    a, b, c, d = ("".join(r.choice(LETTERS) for _ in range(200)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + b), (2, a + b), (3, c), (3, d + c), (None, a), (None, a)]
    got = [(x.doc_id, x.n_bytes, bytes(x.kept)) for x in substrings.cut_repeats(table(spark, rows)).collect()]
    assert sorted(kept for i, _, kept in got if i in (1, None)) == [a.encode()] * 4
    assert [kept for i, _, kept in got if i == 2] == [b.encode()] * 2
    # Of two texts with one id, either may count as the earlier one.
    assert {n: kept for i, n, kept in got if i == 3} in (
        {len(c.encode()): c.encode(), len((d + c).encode()): d.encode()},
        {len(c.encode()): b"", len((d + c).encode()): (d + c).encode()},
    )


def test_contamination_matches_every_window(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(r.choice(words) for _ in range(n))) for i, n in enumerate([13, 14, 30, 40, 5, 3, 1])] + [(7, None), (8, ""), (None, "w1 w2"), (0, "W3 w3")]
    rows = [(9000, None), (9001, ""), (9002, "w1")]
    for i in range(60):
        text = []
        for _ in range(r.randint(0, 6)):
            item = r.choice(items[:6])[1].split()
            at = r.randint(0, len(item))
            text += item[at : at + r.randint(1, 20)] if r.random() < 0.6 else [r.choice(words) for _ in range(r.randint(1, 20))]
        rows.append((i, ", ".join(text).upper()))
    got = {x.doc_id: x for x in decontaminate.contamination(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        said, hit, found = plain_words(text), set(), set()
        for item, item_text in items:
            own = plain_words(item_text)
            size = min(13, len(own))
            windows = {tuple(own[j : j + size]) for j in range(len(own) - size + 1)} if own and item is not None else set()
            for j in range(len(said) - size + 1):
                if tuple(said[j : j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(said), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(said))


def test_embeddings_match_exact_search(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_SIZE", 60)
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(30, 16))
    x = centers[rng.integers(0, 30, 300)] + rng.normal(size=(300, 16)) * 0.05
    x[50:60] = x[40]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 0), (503, x[0].tolist(), None), (504, [1.0, None], 1), (505, [], 1)]
    got = {r.vec_id: r for r in embeddings.near_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    least = smallest_reachable(range(300), np.argwhere(linked).tolist())
    assert sum(got[i].n_links for i in range(300)) >= 0.9 * linked.sum()
    assert np.mean([got[i].component_id == least[i] for i in range(300)]) > 0.9
    assert all(got[i].n_links <= linked[i].sum() for i in range(300))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
