"""Text operators against brute-force versions on small made-up rows: nulls,
empty and long texts, repeated rows, ties, clashing column names."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.llm.language import fit_language_model, identify_languages
from shoplens.llm.likelihood import Pieces, fit_unit_model, score_texts, units
from shoplens.llm.lines import remove_repeated_lines
from shoplens.llm.merges import encode_decode
from shoplens.llm.overlap import find_overlaps
from shoplens.llm.repeats import remove_repeated_strings
from shoplens.llm.set_join import drop_near_duplicates, near_duplicates
from shoplens.llm.sharding import byte_shards
from shoplens.llm.token_counts import token_counts
from shoplens.session import checkpoint_root

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = words(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    passage = words(2, 45)
    return [
        (5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base)), (9, " ".join(base)),
        (4, " ".join(words(3, 20) + passage)), (2, " ".join(passage + words(4, 30))),
        (7, None), (8, ""), (10, " \n\t "), (11, "two words"), (12, "two words"), (None, "no id at all here ok"),
        (13, "x" * 5000 + " end"), (14, "<|endoftext|> it's  're 12 ½ ΣΑΣ́ 漢字\n\n"),
        (15, "\n".join([" ".join(words(6, 9)), "Short one", " ".join(words(6, 9)).upper()]))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower_words(text: str | None, pattern: str = r"[^ \t\n\v\f\r]+") -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_equal_brute_force(docs, rows, empty):
    sets = []
    for _, text in rows:
        own = lower_words(text)
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    wanted = sorted(((r[0], len(s), low[g]) for r, s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == wanted
    assert near_duplicates(empty).count() == 0
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] in (3, 5, 9, 11, 12)) == [3, 11]
    assert {7, 8, 10} <= {r["doc_id"] for r in kept}


def test_near_duplicates_store_little_of_different_texts(spark):
    table = spark.createDataFrame([(i, " ".join(words(i, 500))) for i in range(300)], DOCS)
    before = set(Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    assert near_duplicates(table).where("component_id = doc_id").count() == 300
    stored = sum(f.stat().st_size for f in set(Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet")) - before if f.is_file())
    assert stored < sum(len(r["text"]) for r in table.collect()) / 4


def test_repeated_strings_equal_brute_force(docs, rows, empty):
    seen, wanted = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        wanted[key, text or ""] = bytes(b for b, g in zip(data, gone) if not g)
    found = remove_repeated_strings(docs).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["text"] or ""): bytes(r["kept"]) for r in found} == wanted
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in found)
    assert remove_repeated_strings(empty).count() == 0


def test_later_copies_of_lines_go(docs, rows, empty):
    found = {(r["doc_id"], r["n_lines"], r["n_removed"]): r["text"] for r in remove_repeated_lines(docs).collect()}
    first = next(t for k, t in rows if k == 15).split("\n")
    assert found[15, 3, 1] == "\n".join(first[:2])  # the third line repeats the first in capitals
    assert found[7, 0, 0] is None and found[11, 1, 0] == "two words" and found[12, 1, 1] == ""
    assert found[9, 1, 1] == "" and found[5, 1, 1] == ""  # document 3 holds a line nearly like theirs
    assert remove_repeated_lines(empty).count() == 0


def test_line_removal_keeps_no_shingles_of_all_lines(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("shoplens.sources.storage.work_path", lambda _, *parts: f"{tmp_path}/{uuid4()}-{parts[-1]}")
    texts = [f"made up line number {i} with words of its own {i * i}" for i in range(40)]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts + texts[:1])), DOCS))
    assert [r["doc_id"] for r in found.where("n_removed > 0").collect()] == [40]
    tables = [spark.read.parquet(str(path)) for path in tmp_path.iterdir() if any(path.glob("*.parquet"))]
    assert tables and not any("early" in table.columns for table in tables)


def test_later_copies_of_short_lines_go(spark):
    texts = ["Contents\n\none two three four", "contents\n\n \nOne  two three four\none two three", "two\ncontents"]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], "\n \none two three", "two"]


def test_similar_lines_equal_brute_force(spark):
    pick, lines = random.Random(7), []
    for seed in range(12):  # lines with edits at either end, in the middle, and repeated words
        base = words(seed, pick.randint(5, 60)) + ["again"] * (seed % 3 * 4)
        lines += [base, base[1:], base[:-2] + ["end"], base[:len(base) // 2] + ["new"] + base[len(base) // 2 + 1:]]
    pick.shuffle(lines)
    for seed in range(20, 26):  # chains: the last line is like the others, which are not all like each other
        base = words(seed, 60)
        lines += [base[5:] + ["x"], base[:-5] + ["y"], base[8:], base[:-8], base]
    sets = [{tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} for own in lines]
    later = {a for a in range(len(lines)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    table = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(lines)], DOCS)
    found = {r["doc_id"] for r in remove_repeated_lines(table).where("n_removed > 0").collect()}
    assert found == later and found


def test_overlap_spans_equal_brute_force(spark, docs, rows, empty):
    items = [("b", " ".join(words(2, 45)[10:25])), ("a", "TWO, words!"), ("c", None), ("d", "..."), ("b", "no id at")]
    table = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for block in (250_000, 3):  # one block of windows, and several
        found = find_overlaps(docs, table, block_windows=block).collect()
        assert len(found) == len(rows)
        for row in found:
            own, hit, ids = lower_words(row["text"], pattern), set(), set()
            for item, text in items:
                part = lower_words(text, pattern)
                size = min(10, len(part))
                for i in range(len(part) - size + 1 if part else 0):
                    for at in range(len(own) - size + 1):
                        if own[at:at + size] == part[i:i + size]:
                            hit |= set(range(at, at + size))
                            ids.add(item)
            spans = {i for s in row["overlap"]["spans"] for i in range(s["start"], s["end"])}
            assert (row["overlap"]["n_words"], spans, row["overlap"]["items"]) == (len(own), hit, sorted(ids))
    assert find_overlaps(docs, table.limit(0)).where("size(overlap.items) > 0").count() == 0
    assert find_overlaps(empty, table).count() == 0


def test_short_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "b"), (3, "d c")], DOCS)
    items = spark.createDataFrame([("one", "B"), ("two", "c d"), ("three", "d e f"), ("none", "f a")], "item_id string, text string")
    found = {r["doc_id"]: ([tuple(s) for s in r["overlap"]["spans"]], r["overlap"]["items"])
             for r in find_overlaps(docs, items).collect()}
    assert found == {1: ([(1, 6)], ["one", "three", "two"]), 2: ([(0, 1)], ["one"]), 3: ([], [])}


def test_tokens_equal_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    clash = docs.selectExpr("*", "'old' AS n_tokens", "1 AS token_ids")
    for row in token_counts(clash, vocabulary("byte_bpe_50k.json")).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for row in encode_decode(clash, vocabulary("word_bpe_49k.json")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_decode(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_shards_are_contiguous_and_balanced(spark, empty):
    rows = spark.range(0, 1000, 1, 7).selectExpr("id", "IF(id = 5, NULL, id % 50) AS size", "0 AS shard")
    found = byte_shards(rows, 8, "size", "id").orderBy("id").collect()
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert len(found) == 1000 and max(sizes) - min(sizes) <= 100
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    for shard in range(8):
        own = [r["slot"] for r in found if r["shard"] == shard]
        assert own == list(range(len(own)))
    assert byte_shards(empty.selectExpr("doc_id", "0 AS size"), 8, "size", "doc_id").count() == 0


def test_likelihood_is_a_probability_and_prefers_real_text(spark, docs, rows, empty):
    model = fit_unit_model(docs, vocabulary("piece_bpe_32k.model"))
    assert model.tokens == sum(len(lower_words(t)) + 1 for _, t in rows)
    scored = score_texts(docs, model).collect()
    assert len(scored) == len(rows) and all(r["score"] < 0 for r in scored)
    tokens = [[*lower_words(t), None] for _, t in rows]  # None ends a text
    counts = Counter(chain(*tokens))
    base = [sum(math.log10((counts[t] + 1) / (model.tokens + len(counts) + 1)) for t in own) for own in tokens]
    assert np.allclose(sorted(base), sorted(r["base_score"] for r in scored))
    new = spark.createDataFrame([(1, "the weather report"), (2, "eht rehtaew troper")], DOCS)
    real, turned = score_texts(new, model).orderBy("doc_id").collect()
    assert real["score"] > turned["score"] and real["n_known"] == 1
    blank = fit_unit_model(empty, vocabulary("piece_bpe_32k.model"))
    assert score_texts(new, blank).where("score < 0 AND base_score = 0").count() == 2


def test_long_words_count_all_their_readings():
    table = Pieces(vocabulary("piece_bpe_32k.model"))
    texts = ["https://example.org/" + "information-about-weather/" * 9, "天気予報によると明日は晴れです" * 8, "short", "x" * 5000]
    data = " ".join(texts).encode()
    own = units(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
    counts = [(np.zeros(len(table.keys)), np.zeros(len(table.keys))) for _ in range(2)]
    found = table.words(own.sums, own.starts, own.ends, counts[0])
    assert np.allclose(found, table.lattice(own.sums, own.starts, own.ends, counts[1]), rtol=1e-9)
    assert np.allclose(counts[0], counts[1], rtol=1e-6) and np.isclose(counts[0][0].sum(), len(texts))


def test_languages_are_told_apart_on_held_out_rows(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = fit_language_model(table.where("doc_id % 4 != 2"))
    found = identify_languages(table.where("doc_id % 4 = 2"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], DOCS)
    assert {(r["lang_pred"], r["lang_score"]) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert fit_language_model(table.limit(0)) is None
