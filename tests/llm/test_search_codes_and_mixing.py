"""Ranked search, vector codes and source mixing against plain Python over small invented tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import lexical_search, mixing, vector_codes

DOCS = "doc_id long, text string, source string, score int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = ["stone", "Éclair", "river", "the", "a1", "of", "moss", "tin", "kelp", "quartz", "naïve", "lamp"]


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    terms = {i: Counter(_terms(t)) for i, t in docs}
    n, length = sum(1 for c in terms.values() if c), sum(c.total() for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, own in terms.items():
            norm = 75 + 25 * own.total() * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * norm))
                for t in _terms(text) if own[t]
            )
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("cells", [1 << 24, 200])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, cells):
    """Many small shards and blocks, and several blocks of items, give the same ranks as one of each."""
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK", 128 if cells > 200 else 3)
    monkeypatch.setattr(lexical_search, "MOST_TERMS", 8192 if cells > 200 else 9)
    pick = random.Random(4)
    docs = [(i, " ".join(pick.choices(WORDS, range(12, 0, -1), k=pick.randint(1, 30)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " -!\n"), (403, docs[0][1]), (404, docs[0][1].upper()), (405, "moss " * 9000)]
    items = [(i, " ".join(pick.choices(WORDS, k=6)) + ", Moss.") for i in range(8)] + [(20, None), (21, ""), (22, "unheard")]
    df = spark.createDataFrame([(i, t, "made up", 1) for i, t in docs], DOCS)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.ranked(df, asked, 20).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _ranked(docs, items, 20)


def test_ranked_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "stone")], "doc_id long, text string"), spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert lexical_search.ranked(docs.limit(0), items).count() == lexical_search.ranked(docs, items.limit(0)).count() == 0


def test_search_skips_blocks_by_their_summaries():
    """A question about a few documents scores only a small part of a long posting list."""
    docs, partners = 2000, [np.arange(40)] * 40
    pairs = sorted({(d, t) for d in range(docs) for t in (0, 1 + d * 30 // docs)} | {(7, 35), (9, 35), (1999, 35)})
    rows, terms = np.array(pairs).T
    index = lexical_search._shard(np.arange(docs), rows, terms, np.full(len(rows), 500_000), partners)
    shard, read = lexical_search.Shard(index, 0, partners), []

    class Watched:
        def __getitem__(self, at):
            read.append(len(at[0]))
            return values[at]

    values, shard.values = shard.values, Watched()
    none = np.zeros(0, dtype=np.int64)
    ids, _ = shard.search(np.array([0, 1, 35]), np.array([1, 50, 900]), 2, none, none)
    assert ids.tolist() == [7, 9] and sum(read) < 500


def _codes(vectors, parts, entries, rounds):
    ids = sorted(vectors)
    points = np.array([vectors[i] for i in ids]).reshape(len(ids), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        away = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        best = away.argmin(axis=2)
        for p in range(parts if not last else 0):
            for e in set(best[:, p].tolist()):
                own = points[best[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    return {i: (bytes(best[n].tolist()), int(away[n].min(axis=1).sum())) for n, i in enumerate(ids)}, books


def test_vector_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_VALUES", 3000)
    pick = np.random.RandomState(5)
    vectors = {i: (pick.standard_normal(12) * 20 + 9 * (i % 3)).astype(int).tolist() for i in range(900)}
    vectors |= {i: vectors[3] for i in range(2000, 2300)}
    odd = [(None, [1] * 12), (3000, None), (3001, []), (3002, [None] * 12), (3003, [1] * 11), (3004, [1 << 40] * 12)]
    rows = [(i, v, "kept", "clash") for i, v in [*vectors.items(), *odd]]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, label string, error string").repartition(5)
    coded, books = vector_codes.encode(df, parts=4, entries=16, rounds=2)
    expected, expected_books = _codes(vectors, 4, 16, 2)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert (books == expected_books).all()
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected


def test_vector_codes_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(2, [5, 5, 5]), (2, [5, 5, 5]), (1, [0, 0, 9])], "vec_id long, vector array<long>")
    coded, books = vector_codes.encode(df, parts=2, entries=64)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == [(1, b"\0\0", 0), (2, b"\1\1", 0), (2, b"\1\1", 0)]
    assert books.shape == (2, 3, 2)
    assert vector_codes.encode(df.limit(0))[0].count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def _targets(sizes, weights, wanted, most):
    """Clamp one source after the other."""
    target, free, left = {}, set(sizes), wanted
    while free:
        level = left / sum(weights[s] for s in free)
        over = [s for s in free if weights[s] * level >= most * sizes[s]]
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= set(over)
        if not over:
            return target | {s: weights[s] * level for s in free}
    return target


def test_sources_meet_their_targets_however_unequal_their_documents(spark):
    pick = random.Random(9)
    rows = [(i, "word " * pick.choice([0, 1, 5, 40, 3000]), pick.choice(["a", "a", "a", "b", "c", "É", None]), 7) for i in range(800)]
    rows += [(900, None, "a", 7), (901, "x", "unweighted", 7), (902, "", "empty", 7)]
    weights = {"a": 1.0, "b": 8.0, "c": 2.5, "É": 1.0, None: 3.0, "empty": 5.0}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    wanted = spark.createDataFrame([*weights.items()], "source string, weight double")
    found = mixing.mix(docs, wanted, epochs=1.5, most_epochs=2.0)
    assert found.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    got = found.collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    held = {s: n for s, n in sizes.items() if n and s in weights}
    targets = _targets(held, weights, 1.5 * sum(sizes.values()), 2.0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets.get(r.source, 0.0))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2
    again = mixing.mix(docs.repartition(7), wanted, epochs=1.5, most_epochs=2.0).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}


def test_mixed_texts_repeat_whole_and_in_part(spark):
    mixed = spark.createDataFrame(
        [(1, " a  b c d", 4, 6), (2, "x y", 2, 2), (3, "p q", 2, 1), (4, None, 0, 0), (5, "z", 1, 0)],
        "doc_id long, text string, size long, taken long",
    )
    found = sorted((r.doc_id, r.copy, r.text) for r in mixing.repeated(mixed).collect())
    assert found == [(1, 1, " a  b c d"), (1, 2, " a  b"), (2, 1, "x y"), (3, 1, "p")]


def test_a_mix_of_no_documents_or_no_weights(spark):
    docs = spark.createDataFrame([(1, "a b", "s")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    assert mixing.mix(docs.limit(0), weights).count() == 0
    assert [(r.target, r.taken) for r in mixing.mix(docs, weights.limit(0)).collect()] == [(0.0, 0)]
