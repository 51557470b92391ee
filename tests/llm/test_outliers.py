"""Word statistics equal a word-by-word count; the forest finds planted outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatlab.llm import outliers


def plain_counts(text: str | None) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)]


texts = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from("aA#é \n\t\x0b \U0001f600"), max_size=60)), min_size=1, max_size=8)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_counts_equal_a_plain_count(column):
    assert outliers.measure(pa.array(column, pa.string())).counts.tolist() == [plain_counts(t) for t in column]


def test_forest_scores_outliers_higher():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, len(outliers.FEATURES)))
    rows[:20] += 6
    scores = outliers.IsolationForest(rows).score(rows)
    assert scores[:20].min() > np.quantile(scores[20:], 0.98)


def test_threshold_spares_good_texts():
    scores, good, bad = np.array([0.4, 0.9]), np.array([950, 5]), np.array([0, 45])
    assert outliers.threshold(scores, good, bad) == 0.9
    assert outliers.threshold(scores, good + bad, 0 * bad) > 1


def test_threshold_is_the_best_over_all_labelled_texts(spark):
    # Texts made up for the test.
    rng = np.random.default_rng(4)
    words = np.array("river stone green walk morning paper window seven quiet bread".split())
    rows = [(i, " ".join(f"{w}{n}" for w, n in zip(rng.choice(words, 40), rng.integers(0, 99, 40)))) for i in range(900)]
    rows += [(i, " ".join("$$%#|" * int(n) for n in rng.integers(1, 30, 15 + i % 9))) for i in range(900, 940)]
    quality = {i: int(i < 900) for i, _ in rows if i % 3}
    model = outliers.fit_quality(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*quality.items()], "doc_id long, quality int"))
    found = outliers.measure(pa.array([text for i, text in rows if i in quality]))
    good = np.array([*quality.values()])[~outliers.base_failed(found.counts)] == 1
    scores = model.forest.score(found.features)[~outliers.base_failed(found.counts)]

    def worth(limit: float) -> float:
        rejected = scores >= limit
        return rejected[~good].mean() - rejected[good].mean() if rejected[good].mean() <= outliers.GOOD_REJECTED else 0

    assert worth(model.threshold) > 0.5
    assert worth(model.threshold) == max(worth(np.floor(s * outliers.SCORES) / outliers.SCORES) for s in scores)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "one two three four five six seven eight nine ten eleven", 5), (2, "a " * 50, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(2, 0), (2, 1), (9, None)], "doc_id long, quality int")
    out = outliers.judge_quality(docs, outliers.fit_quality(docs, labels)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed) for r in out) == [(0, 11, False), (1, 0, True), (2, 0, True), (2, 50, True)]
    empty = docs.limit(0)
    assert outliers.judge_quality(empty, outliers.fit_quality(empty, labels.limit(0))).count() == 0
