"""Recall of the neighbour graph, copies and odd vectors."""

from __future__ import annotations

import numpy as np

from shoplens.llm.neighbors import nearest_neighbors


def test_recall_against_all_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[100:400] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbors(table, table.where("vec_id % 20 = 0"), top=10, shard_rows=800).collect()
    by_query: dict[int, list] = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(row["query_id"], []).append(row)
    assert sorted(by_query) == list(range(0, 1500, 20))
    hits = 0
    for query, near in by_query.items():
        scores = vectors @ vectors[query]
        wanted = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:10]
        hits += len({r["vec_id"] for r in near} & set(wanted))
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in near)
    assert hits >= 0.95 * 10 * len(by_query)
