"""Token alignments equal those of a plain pairwise comparison of whole texts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatlab.llm import token_alignment as ta
from beatlab.llm.packing import _byte_of_character, read_tokenizer

# Texts made up for the test.
TEXTS = [
    "Plain words, in a row.", "", None, " ", "  two  spaces ", "tab\tand\nline\r\n\n end \n", "no<|endoftext|>break <s> x</s>",
    "it's 123 4five", "odd spaces　here\x85\x1c x", "éè 中文 \U0001f600 ok", "a▁b stays out", "a" * 3000, "word, " * 2000,
    "Plain words, in a row.", "<0x41> \x00 null",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), file.read()


@pytest.fixture(scope="module")
def by_pairs(files):
    """Groups and links of a text, from the libraries' ids of the whole text and all pairs of a group."""
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    back = _byte_of_character()

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def ranges(ids, data):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(data(i))))
            at = out[-1][2]
        return out

    def align(text):
        if not text:
            return "", []
        def a_bytes(i):
            return bytes(back[c] for c in a.id_to_token(i))

        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if not b"".join(map(a_bytes, a_ids)) == b"".join(map(piece, b_ids)) == (" " + text).encode():
            return "", []
        left, right = ranges(a_ids, a_bytes), ranges(b_ids, piece)
        groups, links, start = [], [], 0
        for end in sorted({x[2] for x in left} & {x[2] for x in right}):
            mine, other = ([x for x in side if start <= x[1] < end] for side in (left, right))
            groups.append(f"{','.join(str(x[0]) for x in mine)}|{','.join(str(x[0]) for x in other)}")
            links += [(x[0], y[0]) for x in mine for y in other if x[1] < y[2] and y[1] < x[2]]
            start = end
            left, right = left[len(mine):], right[len(other):]
        return ";".join(groups), links

    return align


def test_texts_align_as_by_pairs(files, by_pairs):
    aligner = ta.Aligner(*files)
    assert not aligner.whole

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("ab'st1. \t\n\r  \x1dé!<|>中"), max_size=40))
    def same(text):
        n_a, n_b, n_groups, groups, links = aligner.align(["first words " + text, text])[1]
        expected, pairs = by_pairs(text)
        assert groups == expected
        assert Counter((int(x) & 0xFFFFFFFF, int(x) >> 32) for x in links) == Counter(pairs)
        assert n_groups == len(expected.split(";")) * bool(expected)

    same()


@pytest.mark.parametrize("fan_in, block_links", [(256, 1 << 21), (2, 500)])
def test_counts_equal_those_over_all_pairs(spark, files, by_pairs, fan_in, block_links):
    docs = spark.createDataFrame([(i if i != 3 else None, t, "kept", 1.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, n_a double")
    rows = ta.align_tokenizers(docs.repartition(5), *files, fan_in=fan_in, block_links=block_links).collect()
    expected = {i if i != 3 else None: by_pairs(t) for i, t in enumerate(TEXTS)}
    counts = Counter(pair for _, links in expected.values() for pair in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(rows) == len(TEXTS)
    for r in rows:
        groups, links = expected[r.doc_id]
        assert r.groups == groups and r.n_links == len(links) and r.block == "kept" and isinstance(r.n_a, int)
        assert r.count_sum == sum(counts[pair] for pair in links)
        assert r.n_best == sum(counts[pair] == highest[pair[1]] for pair in links)


def test_empty_table_and_digest(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokenizers(docs, *files).collect() == []
    texts = spark.createDataFrame([(1, None), (2, "x")], "doc_id long, text string")
    out = ta.align_tokenizers(texts, *files, derived={"size": F.length("groups")})
    assert "groups" not in out.columns
    assert {r.doc_id: r.size > 0 for r in out.collect()} == {1: False, 2: True}
