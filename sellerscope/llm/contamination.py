"""Benchmark passages inside training documents.

Texts are compared by words: runs of ASCII letters and digits and of all characters past ASCII, with A-Z in lower case.  A
benchmark item is covered by windows of WINDOW words; an item of fewer words is one window.  Each document word
inside any occurrence of any window is hit.

The windows' first words are hashed into a bit table of bounded size, which every task holds.  Documents are scanned
against it without leaving their row, and only the few windows that pass are compared in full with the benchmark's.

Defined results for odd input: a null or empty text has no words and no hits, an item without words is no item, equal
rows of documents are reported once, and texts of any length are scanned whole.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.columns import let, starts

WINDOW = 13
#: Words at the start of a window that are looked up in the bit table.
KEY_WORDS = 5
#: The bit table has 64 bits a window, between these powers of two.  Past the upper bound (2 MB) more windows pass it
#: and are compared in full; the result stays the same.
LEAST_BITS, MOST_BITS = 20, 24
#: Benchmark windows that may be sent to every task; with more of them both sides are shuffled.
BROADCAST_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def key_at(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at`` (from 0)."""
    return F.xxhash64(*[words[at + k] for k in range(size)])


def window_at(words: Column, at: Column, size: Column | int) -> Column:
    """The window of ``size`` words from position ``at`` as one string."""
    return F.array_join(F.slice(words, at + 1, size), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, window, key) of every window of every item, once each."""
    items = benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    words, size = F.col("words"), F.col("size")
    windows = F.transform(
        starts(F.size(words), size),
        lambda at: F.struct(
            window_at(words, at, size).alias("window"),
            F.slice(words, at + 1, F.least(size, F.lit(KEY_WORDS))).alias("first"),
        ),
    )
    return items.select("item_id", "size", F.inline(windows)).select(
        "item_id", "size", "window", F.xxhash64("first").alias("key")
    ).distinct()


def bit_table(windows: DataFrame, n_windows: int) -> tuple[Column, int]:
    """The hash set of the windows' keys as an array of 64-bit words, of 2 MB at most, and the mask for its slots."""
    bits = min(max(LEAST_BITS, (64 * n_windows).bit_length()), MOST_BITS)
    slot = F.col("key").bitwiseAND((1 << bits) - 1)
    words = windows.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    table = [0] * (1 << bits - 6)
    for word, bit in words.groupBy("word").agg(F.bit_or("bit")).collect():
        table[word] = bit
    return F.from_json(F.lit(json.dumps(table)), "array<bigint>"), len(table) * 64 - 1


def scan(text: Column, sizes: list[int], table: Column, mask: int) -> Column:
    """(n_words, passed) of a text: its words, and the windows (at, size, window) whose first words are in the table."""

    def listed(key: Column) -> Column:
        slot = key.bitwiseAND(mask)
        return F.getbit(table[F.shiftright(slot, 6).cast("int")], slot.bitwiseAND(63).cast("int")) == 1

    def passed(words: Column, first: int) -> Column:
        """Windows whose key has ``first`` words."""
        at_key = F.filter(starts(F.size(words), first), lambda at: listed(key_at(words, at, first)))

        def of_size(found: Column, size: int) -> Column:
            return F.transform(
                F.filter(found, lambda at: at + size <= F.size(words)),
                lambda at: F.struct(at.alias("at"), F.lit(size).alias("size"), window_at(words, at, size).alias("window")),
            )

        chosen = [size for size in sizes if min(size, KEY_WORDS) == first]
        return let(at_key, lambda found: F.concat(*[of_size(found, size) for size in chosen]))

    firsts = sorted({min(size, KEY_WORDS) for size in sizes})
    none = F.array().cast("array<struct<at:int,size:int,window:string>>")
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).alias("n_words"), F.concat(none, *[passed(words, first) for first in firsts]).alias("passed")
        ),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, item_ids) of every document: words hit, and the items whose windows occur.

    ``text_key`` is a hash of the text, which tells documents of one id apart.
    """
    windows = benchmark_windows(benchmark)
    n_of_size = dict(windows.groupBy("size").count().collect())  # WINDOW sizes at most
    n_windows = sum(n_of_size.values())
    table, mask = bit_table(windows, n_windows)
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_key"), scan(F.col("text"), sorted(n_of_size), table, mask).alias("s"))
    passed = scanned.select("doc_id", "text_key", "s.n_words", F.inline_outer("s.passed"))
    known = windows.select("item_id", "size", "window")
    hits = passed.join(F.broadcast(known) if n_windows <= BROADCAST_WINDOWS else known, ["size", "window"], "left")
    hit = F.when(F.col("item_id").isNotNull(), F.struct("at", (F.col("at") + F.col("size")).alias("end")))
    by_doc = hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(hit)).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda sofar, h: F.struct(
            (sofar["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["at"], sofar["upto"]))).alias("n"),
            F.greatest(sofar["upto"], h["end"]).alias("upto"),
        ),
        lambda sofar: sofar["n"],
    )
    return by_doc.select("doc_id", "text_key", "n_words", covered.alias("n_hit"), "item_ids")


def is_contaminated() -> Column:
    """Whether a twentieth or more of a document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; all others stay as they are."""
    bad = find_contamination(docs, benchmark).where(is_contaminated())
    bad = bad.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("doc.text") == F.col("bad_key"))
    return docs.select(F.struct("*").alias("doc")).join(bad, same, "left_anti").select("doc.*")
