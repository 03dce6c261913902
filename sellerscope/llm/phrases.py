"""Collocations: phrases whose words occur together far more often than apart.

A phrase of two to LONGEST words that occurs LEAST times or more is scored at each cut into a first and a last part, by how often
it occurs against how often the parts would meet by chance.  The weakest cut counts.  Everything is counted per language.

Counts are made by length.  A phrase can only be frequent if the phrase without its last word and the one without its first
word are, so texts are read once for each length, and only occurrences that pass this test are counted.  The test asks a bit
table of bounded size; what passes it by chance is counted too and then dropped.  The count stream of each length is then
sorted by prefix and by suffix and merge-joined with the stream of the next shorter phrases.  That gives a phrase the counts of
all its first and last parts, and tells a phrase how often its most frequent extension occurs.

Words and phrases are told apart by 64-bit hashes while they are counted.

Defined results for odd input: a null text has no words; texts without a language are ``und``; texts of any length count in
full; rows that repeat another one count again; an empty table has no phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.bit_tables import in_bits, share_bits
from sellerscope.llm.near_duplicates import mixed, written
from sellerscope.session import run_dir

LONGEST = 5
#: Phrases that occur less often are no candidates.
LEAST = 100
#: Bytes of text that are counted at once.  It bounds memory; results do not depend on it.
AT_ONCE = 2_000_000

LOWER = np.arange(256, dtype="uint8")
LOWER[ord("A") : ord("Z") + 1] += 32
#: What a byte is: part of a word (0), a blank (1), or the end of a piece that no phrase crosses (2).
ROLE = np.zeros(256, "uint8")
ROLE[[0x20, 0x09]] = 1
ROLE[list(b".,;:!?\n\x0b\x0c\r")] = 2
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")


def pair_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases, from the key of all words but the last and the key of the last word."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + last)


def word_keys(data: np.ndarray, lang: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words of a text in lower case, 0 where a piece ends between them; and where each word starts and ends."""
    role = ROLE[data]
    edges = np.flatnonzero(np.diff(role == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64"), starts, ends
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(firsts[-1] + sizes[-1]) - np.repeat(firsts, sizes)
    bytes_in_place = data[role == 0].astype("uint64") + (place.astype("uint64") << np.uint64(8)) + np.uint64(1)
    keys = mixed(np.add.reduceat(mixed(bytes_in_place), firsts) + lang) | np.uint64(1)
    stops = np.flatnonzero(role == 2)
    row = np.zeros(len(starts) + len(stops), "uint64")
    row[np.arange(len(starts)) + np.searchsorted(stops, starts)] = keys
    return row, starts, ends


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, np.ndarray]]:
    """(lang, its key, bytes in lower case) of whole pieces of the texts in each batch of (lang, text)."""
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            key = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()))
            data = "\n".join(texts).encode()
            begin = 0
            while begin < len(data):
                stop = PIECE_END.search(data, begin + AT_ONCE)
                end = stop.end() if stop else len(data)
                yield lang, key, LOWER[np.frombuffer(data[begin:end], "uint8")]
                begin = end


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, key, n) of every word in (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, lang_key, data in texts_by_language(batches):
            row, starts, ends = word_keys(data, lang_key)
            keys, first, n = np.unique(row[row > 0], return_index=True, return_counts=True)
            whole = data.tobytes()
            words = [whole[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            columns = [pa.array([lang] * len(keys), pa.string()), pa.array(words, pa.string()), pa.array(keys.view("int64")), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, size: int, shorter: DataFrame) -> DataFrame:
    """(prefix, last, n) of the phrases of ``size`` words whose parts are among the ``shorter`` phrases, by key.

    ``prefix`` is the key of all words but the last.
    """
    frequent = share_bits(shorter.select("key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lang_key, data in texts_by_language(batches):
            row = word_keys(data, lang_key)[0]
            keys, inside = row, row > 0
            for k in range(1, size - 1):
                keys = pair_keys(keys[:-1], row[k:])
                inside = inside[:-1] & (row[k:] > 0)
            known = inside & in_bits(frequent.value, keys)
            at = np.flatnonzero(known[:-1] & known[1:])
            prefix, last = keys[at], row[at + size - 1]
            _, first, n = np.unique(pair_keys(prefix, last), return_index=True, return_counts=True)
            columns = [pa.array(prefix[first].view("int64")), pa.array(last[first].view("int64")), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", "last", "n"])

    counted = texts.mapInArrow(count, "prefix long, last long, n long")
    return counted.groupBy("prefix", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def key_of(prefix: Column, last: Column) -> Column:
    """``pair_keys`` of two columns."""

    def keys(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(pair_keys(*[part.to_numpy().view("uint64") for part in (first, second)]).view("int64"))

    return F.arrow_udf(keys, "long")(prefix, last)


def with_parts(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """The count stream of one length with the counts of all first and last parts, from the stream of the next shorter phrases.

    Columns: lang, phrase, first (its first word), key, prefix, suffix, n, firsts (counts of its first 1, 2, ... words) and
    rests (counts of what follows them).
    """
    by_prefix = shorter.select(
        F.col("key").alias("prefix"), "lang", "first", F.col("suffix").alias("middle"), F.array_append("firsts", F.col("n")).alias("firsts")
    )
    found = counted.join(by_prefix.hint("merge"), "prefix")
    longer = key_of(F.coalesce("middle", F.lit(0)), F.col("last"))
    found = found.withColumn("suffix", F.when(F.col("middle").isNull(), F.col("last")).otherwise(longer))
    by_suffix = shorter.select(F.col("key").alias("suffix"), F.col("phrase").alias("rest"), F.array_prepend("rests", F.col("n")).alias("rests"))
    found = found.join(by_suffix.hint("merge"), "suffix")
    phrase = F.concat_ws(" ", "first", "rest").alias("phrase")
    return found.select("lang", phrase, "first", key_of(F.col("prefix"), F.col("last")).alias("key"), "prefix", "suffix", "n", "firsts", "rests")


def unextended(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases that also occur outside each of the ``longer`` ones, which have one word more."""
    for side in ("prefix", "suffix"):
        most = longer.groupBy(F.col(side).alias("key")).agg(F.max("n").alias("extended"))
        phrases = phrases.join(most.hint("merge"), "key", "left").where(F.coalesce("extended", F.lit(0)) < F.col("n")).drop("extended")
    return phrases


def score_of(a: Column, total: Column, first: Column, rest: Column) -> Column:
    """1000 a total / (first rest), rounded down.  The products pass 64 bits."""
    wide = lambda column: column.cast("decimal(38,0)")
    return F.call_function("div", wide(F.lit(1000)) * a * total, wide(first) * rest)


def collocations(docs: DataFrame, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words.  The score is 1000 a n / (l r), rounded
    down.  A phrase that occurs only inside one longer phrase is left out.
    """
    folder = run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    words = written(count_words(texts), folder, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    none, no_counts = F.lit(None).cast("long"), F.array().cast("array<long>")
    phrases = words.where(F.col("n") >= LEAST).select(
        "lang", F.col("word").alias("phrase"), F.col("word").alias("first"), "key", none.alias("prefix"), none.alias("suffix"), "n",
        no_counts.alias("firsts"), no_counts.alias("rests"),
    )
    streams = [phrases]
    for size in range(2, LONGEST + 1):
        counted = written(count_phrases(texts, size, streams[-1]), folder, f"counts-{size}")
        streams.append(written(with_parts(counted, streams[-1]), folder, f"phrases-{size}"))
    kept = [unextended(phrases, longer) for phrases, longer in zip(streams[1:], streams[2:])]
    found = reduce(DataFrame.unionByName, [*kept, streams[-1]]).join(totals, "lang")

    cuts = F.transform(
        F.arrays_zip("firsts", "rests"),
        lambda cut, k: F.struct(
            score_of(F.col("n"), F.col("total"), cut["firsts"], cut["rests"]).alias("score"),
            k.alias("k"),
            cut["firsts"].alias("l"),
            cut["rests"].alias("r"),
        ),
    )
    scored = found.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut"), "total")
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
