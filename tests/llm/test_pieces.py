"""Encoding finds the best segmentation, and decoding restores every text."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatlab.llm import pieces as sp


@pytest.fixture(scope="module")
def vocabulary():
    return sp.read_vocabulary()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_round_trip(vocabulary, text):
    codec = sp.Codec(vocabulary)
    assert codec.decode(codec.encode(text)) == text


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(alphabet="ab▁é", min_size=1, max_size=4), st.floats(-9, -0.1), min_size=1, max_size=12), st.text(alphabet="ab▁éx", min_size=1, max_size=9))
def test_search_finds_the_highest_score(found, text):
    names = [f"<0x{b:02X}>" for b in range(256)] + list(found)
    small = sp.Vocabulary(names, [0.0] * 256 + list(found.values()), list(range(256)), set())

    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            score = found.get(text[start:end], small.unknown if end == start + 1 else -np.inf)
            best[end] = max(best[end], best[start] + score)
    ids, total, at = small.search(text), 0.0, 0
    while at < len(ids):
        if ids[at] >= 256:
            total, at = total + small.scores[ids[at]], at + 1
        else:
            lead = ids[at]
            total, at = total + small.unknown, at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
    assert total == pytest.approx(best[-1])


def test_table(spark, vocabulary):
    # Texts made up for the test.
    texts = [None, "", " ", "the cat  sat", "▁ literal", "\x00\n日本 \U0001f600", "x" * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    encoded = sp.encode_texts(docs, vocabulary)
    assert all(r.restored and r.n_pieces == len(r.pieces or []) for r in encoded.collect())
    assert {r.doc_id: r.text for r in sp.decode_texts(encoded, vocabulary).collect()} == dict(enumerate(texts))
    assert sp.encode_texts(docs.limit(0), vocabulary).count() == 0
