"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest

from shoplens.llm.lexical_search import search_documents

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id int, text string, rank string"


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    words = [(d, terms_of(text)) for d, text, _ in docs]
    n_docs, n_words = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    wanted = {}
    for i, text, _ in items:
        wanted.setdefault(i, set()).update(terms_of(text))
    rows = set()
    for i, terms in wanted.items():
        scored = []
        for d, w in words:
            score = 0
            for t in terms & set(w):
                df = sum(t in other for _, other in words)
                m = 50 + 50 * len(w) * n_docs // n_words
                tf = w.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (
                    1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scored.append((-score, d is not None, d or 0, d))
        for rank, (score, _, _, d) in enumerate(sorted(scored)[:top], 1):
            rows.add((i, rank, d, -score))
    return rows


@pytest.fixture(scope="module")
def tables() -> tuple[list, list]:
    pick = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdeé漢" for b in ["", "x", "7", "Ö"]]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]

    def text(n: int) -> str:
        return " ".join(pick.choices(vocabulary, weights, k=n)).title()

    docs = [(d, text(pick.randint(1, 40)), "x") for d in range(-20, 150)]
    docs += [(d, "one passage, in_MANY places; ax a7", None) for d in range(200, 260)]
    docs += [(300, None, None), (301, "", None), (302, " .,-", None), (303, text(3000), None),
             (None, "ax a7 without an id", None), (7, docs[27][1], None)]
    pick.shuffle(docs)
    items = [(i, text(12), None) for i in range(15)]
    items += [(20, "PASSAGE places", None), (21, None, None), (22, "...", None), (23, "unheard", None),
              (3, "passage", None), (None, "no item id, a7", None), (5, items[5][1], None)]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"pairs": 40, "postings": 150}])
@pytest.mark.parametrize("top", [1, 10])
def test_search_equals_scoring_all_documents(spark, tables, top, limits):
    docs, items = tables
    got = search_documents(spark.createDataFrame(docs, DOCS).repartition(3),
                           spark.createDataFrame(items, ITEMS).repartition(2), top, **limits)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == score_all(docs, items, top)


def test_search_of_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, s) for rows, s in zip(tables, (DOCS, ITEMS)))
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
