"""Packing keeps every token once, leaves little padding and gives the ids of the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatlab.llm import packing

# Texts made up for the test.
TEXTS = [
    "Plain words, in a row.", "", None, " ", "  two  spaces ", "tab\tand\nline\r\n\n end \n", "no<|endoftext|>break <|endoftext|> x",
    "it's we'll I'D 123 4five", " odd spaces　here\x85\x1c x", "éè 中文 \U0001f600 ok", "a" * 5000, "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encode():
    return packing.byte_bpe_encoder(packing.read_tokenizer())


def test_ids_equal_those_of_the_library(tokenizer, encode):
    for text in TEXTS:
        assert encode(text or "").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'st1. \t\n\r  \x1dé!<|>"), max_size=40))
def test_ids_equal_on_odd_white_space(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3000), min_size=1, max_size=60))
def test_every_token_is_packed_once(lengths):
    pieces, sizes = packing.pack_lengths(np.array(lengths))
    seen = defaultdict(list)
    filled = defaultdict(list)
    for doc, start, length, sequence, offset in pieces.tolist():
        assert length > 0
        seen[doc].append((start, length))
        filled[sequence].append((offset, length))
    for doc, length in enumerate(lengths):
        at = 0
        for start, n in sorted(seen[doc]):
            assert start == at
            at += n
        assert at == length
    for sequence, size in enumerate(sizes.tolist()):
        at = 0
        for offset, n in sorted(filled[sequence]):
            assert offset == at
            at += n
        assert at == size or (sequence == len(sizes) - 1 and at < size)


def test_step_groups_are_balanced():
    sizes = np.array([1024] * 130 + [512] * 7 + [256] * 3)
    totals = np.bincount(packing.step_groups(sizes, 16 * 1024), weights=sizes)
    assert totals.max() - totals.min() <= 1024


def test_pieces_rebuild_the_documents(spark, tokenizer):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    out = packing.pack_documents(docs, packing.read_tokenizer(), block_tokens=2000).collect()
    by_doc = defaultdict(list)
    for r in out:
        by_doc[r.doc_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for r in by_doc[i]:
            assert r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert sum(r.length for r in by_doc[i]) == len(ids) * (2 if i == 0 else 1)
    assert by_doc[None]


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), packing.read_tokenizer()).count() == 0
