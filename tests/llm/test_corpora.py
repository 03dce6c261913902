"""Operators that compare documents with each other, against brute force on small rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sellerscope.llm import contamination, near_duplicates, quality, repeats

SCHEMA = "doc_id long, text string, window string"
WORDS = [f"w{k}" for k in range(500)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and short texts, and a repeated row."""
    base = prose(1, 200).split()
    texts = [" ".join(base), " ".join(base), " ".join([*base[:100], "new", *base[100:]]), prose(2, 200), None, "", "w1 w2"]
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(3, 30), None)], SCHEMA)


def test_near_duplicate_classes(docs):
    found = {(row.doc_id, row.class_id) for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 4), (6, 6), (None, None)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id if row.doc_id is not None else -1 for row in kept.collect()) == [-1, 0, 3, 4, 6]


def test_one_row_is_left_of_near_duplicates_without_ids(spark):
    base = prose(1, 200)
    texts = [base, base, f"{base} new", prose(2, 200), prose(2, 200), prose(3, 200)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string"))
    assert sorted(row.text.split()[:5] for row in kept.collect()) == sorted(prose(k, 200).split()[:5] for k in (1, 2, 3))


def test_contamination(spark, docs):
    passage = " ".join(prose(2, 200).upper().split()[50:70])
    items = [("a", f"start, {passage}! end"), ("b", "w1 W2"), ("c", None), ("d", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {row.doc_id: row for row in contamination.find_contamination(docs, benchmark).collect()}
    assert len(found) == 8 and (found[3].n_words, found[3].n_hit) == (200, 20) and "a" in found[3].item_ids
    assert (found[6].n_hit, found[6].item_ids) == (2, ["b"]) and found[4].n_words == found[5].n_words == 0
    kept = [row.doc_id for row in contamination.drop_contaminated(docs, benchmark).collect()]
    assert 3 not in kept and 6 not in kept and {0, 1, 2, 4, 5, None} <= set(kept)


def test_quality_rules_tell_symbols_from_prose(spark):
    texts = [prose(k, 60) if k % 3 else " ".join(f"{w}###" for w in prose(k, 60).split()) for k in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, None)], "doc_id long, quality int")
    kept = {row.doc_id for row in quality.drop_bad(docs, labels).collect()}
    assert kept == {k for k in range(300) if k % 3}
    assert quality.drop_bad(docs, labels.limit(0)).count() == 300


def test_repeated_words_are_counted_with_the_first(spark):
    text = "a b c d e f a b c d e x\nline\nline"
    row = spark.createDataFrame([(text,)], "text string").select(quality.text_counts("text").alias("c")).first().c
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (14, 10, 1)


def brute_force_repeats(texts: list[str]) -> list[bytes]:
    """What is left of each text if every byte under an earlier 100-byte string goes."""
    seen, left = set(), []
    for data in (text.encode() for text in texts):
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        left.append(bytes(b for k, b in enumerate(data) if k not in gone))
    return left


@pytest.mark.parametrize("block", [8192, 4])
def test_repeated_passages(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)  # with 4, groups of segments are cut into parts
    shared = prose(9, 60)
    texts = [f"{prose(k, 10 * k)} {shared[k : 300 - 7 * k]} é{prose(k + 50, 30)}" for k in range(12)]
    texts += [texts[3], "ab" * 300, "", "short", shared]
    rows = list(enumerate(texts))
    found = repeats.without_repeats(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")).collect()
    kept = {row.doc_id: bytes(row.kept) for row in found}
    assert [kept[k] for k, _ in rows] == brute_force_repeats(texts) and kept[99] == b""


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeated_passages_of_texts_with_one_id(spark, doc_id):
    shared = prose(9, 60)
    texts = [f"{prose(k, 40)} {shared} {prose(k + 50, 30 + k)}" for k in range(4)] + [prose(80, 70), f"{prose(81, 40)} {shared[:150]}"]
    rows = spark.createDataFrame([(doc_id, text) for text in texts], "doc_id long, text string")
    order = [row.text for row in rows.orderBy(F.xxhash64("text")).collect()]
    found = sorted(bytes(row.kept) for row in repeats.without_repeats(rows).collect())
    assert found == sorted(brute_force_repeats(order))


def test_empty_tables(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert contamination.drop_contaminated(docs, benchmark).count() == docs.count()


def test_columns_with_names_that_operators_use_inside(spark, docs):
    names = ["bad", "bad_id", "bad_key", "kept_id", "kept_key", "n", "doc", "class", "spans", "of_id", "found", "node", "words"]
    wide = docs.select("*", *[F.lit("x").alias(name) for name in names])
    labels = spark.createDataFrame([(0, 1), (6, 0)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("b", "w1 W2")], "item_id string, text string")
    for kept in (
        quality.drop_bad(wide, labels),
        contamination.drop_contaminated(wide, benchmark),
        near_duplicates.drop_near_duplicates(wide),
    ):
        assert kept.columns == wide.columns
        assert {row.kept_id for row in kept.collect()} == {"x"}
    assert repeats.without_repeats(wide).count() == wide.count()
