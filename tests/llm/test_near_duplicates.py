"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import near_duplicates


def brute_force(rows: list[tuple], width: int) -> dict:
    """doc_id -> (set size, smallest doc_id in reach), from every pair of full shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc_id: low if g == high else g for doc_id, g in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def copies(seed: int) -> list[tuple]:
    """Made-up texts: originals, chains of edited copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(30):
        text = rng.choices(words, k=rng.choice([3, 30, 120]))
        for _ in range(rng.choice([1, 2, 6])):
            rows.append(" ".join(text))
            text = [rng.choice(words) if rng.random() < 0.03 else w for w in text]
    rows += [None, "", " \t\n", "one", "ONE", "one two", "\u00c9t\u00e9 one", "\u00e9t\u00e9 one", "a b " * 5000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_same_groups_as_all_pairs(spark):
    for width in (2, 5):
        rows = copies(width)
        docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id bigint, text string, component_id int")
        found = near_duplicates(docs, width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, width)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(1000), 60)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(2000, 2001)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(order, min(order)), 2000: 2000, 2001: 2000}


def test_many_texts_of_one_template(spark):
    rng = random.Random(9)
    template = [f"t{i}" for i in range(60)]
    rows = [(i, " ".join(f"x{rng.randrange(10**6)}" if rng.random() < rng.choice([0.02, 0.05]) else w for w in template)) for i in range(700)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 2)


def test_known_components_are_not_searched_again(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    rows = [(k, " ".join([*words[:k], "new", *words[k:]])) for k in range(8)]
    calls = []

    def recorded(links):
        found = connected_components(links)
        calls.append(({tuple(r) for r in links.collect()}, {tuple(r) for r in found.collect()}))
        return found

    monkeypatch.setattr("quarry.llm.near_duplicates.connected_components", recorded)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=2).collect()
    assert {r.component_id for r in found} == {0}
    assert calls[0][1] and all(before[1] <= after[0] for before, after in zip(calls, calls[1:]))
