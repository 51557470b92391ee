"""Groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from beatlab.llm import near_duplicates as near


def plain_groups(rows: list[tuple[int, str | None]], similarity: int) -> dict[int, tuple[int, int]]:
    def shingles(text: str | None) -> frozenset:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()

    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words made up for the test: an original with many copies that differ from each other, chains, and odd texts."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    texts: list[str | None] = [None, "", " \n", "One two", "one TWO", "one two three", "x"]
    original = [word() for _ in range(200)]
    texts.append(" ".join(original))
    for _ in range(70):
        copy = list(original)
        for at in rng.sample(range(0, 200, 8), 3):
            copy[at] = word()
        texts.append(" ".join(copy))
    for _ in range(10):
        chain = [word() for _ in range(rng.randrange(20, 300))]
        for _ in range(5):
            texts.append(" ".join(chain))
            chain[rng.randrange(len(chain))] = word()
    texts += [texts[7]] * 5 + [" ".join(word() for _ in range(50)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("similarity", [80, 85])
def test_groups_equal_all_pairs(spark, similarity):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_near_duplicates(docs, similarity).collect()}
    assert out == plain_groups(rows, similarity)


def test_crowded_regions(spark, monkeypatch):
    """Copies far from their original in every order are still found, through the region's best-linked set."""
    monkeypatch.setattr(near, "NEIGHBOURS", 3)
    rows = made_up_texts()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert out == plain_groups(rows, 85)


def test_links_far_apart_in_a_crowded_region(spark, monkeypatch):
    """Pages of one template are almost similar enough; each page and its only partner are."""
    monkeypatch.setattr(near, "NEIGHBOURS", 1)
    # Pages made up for the test.
    rows = []
    for page in range(400):
        words = [f"t{i}" for i in range(200)]
        for slot in range(5):
            words[20 + 40 * slot] = f"pair{page // 2}-{slot}" if slot < 2 else f"page{page}-{slot}"
        rows.append((page, " ".join(words)))
    random.Random(1).shuffle(rows)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert out == plain_groups(rows, 85)
    assert len({component for _, component in out.values()}) == 200


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near.group_near_duplicates(docs).collect())
    assert out == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near.group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 180)] + [(99, 179)]
    loop = [(200, 201), (202, 201), (200, 202), (200, 201), (203, 203)]
    links = spark.createDataFrame(chain + star + loop, "a long, b long").repartition(5)
    want = {i: 1 for i in range(2, 41)} | {i: 99 for i in range(100, 180)} | {201: 200, 202: 200}
    found = near.components(links).collect()
    assert {r.node: r.root for r in found} == want and len(found) == len(want)
    assert near.components(links.limit(0)).count() == 0
