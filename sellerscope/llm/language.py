"""Language of texts by rank-order profiles of character n-grams.

A language's profile lists its PROFILE_SIZE most frequent n-grams of one to three letters, from most to least frequent,
counted over all training texts.  A text is compared with each profile by out-of-place distance: how far each of
its own most frequent n-grams is from its place in the profile.  The nearest language wins.

N-grams are taken inside words, with a space standing for a word's edge.  Case is ignored.

Defined results for odd input: a text that is null or has no letter is ``und`` with score 0, as is every text if there was
nothing to learn from.  Ties go to the n-gram, or language, that comes first in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.tokens import in_groups

PROFILE_SIZE = 400
#: Characters of whole texts that are counted together.  It bounds memory; results do not depend on it.
CHARACTERS_AT_ONCE = 500_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), "bool", 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, packed 21 bits a letter into one integer, and their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype("int64")
    letter = letters()[points]
    points = np.where(letter, points, 32)
    kept = letter | np.concatenate(([True], letter[:-1]))  # one space between words
    points, letter = points[kept], letter[kept]
    pairs = points[:-1] << 21 | points[1:]
    found = np.sort(np.concatenate((points[letter], pairs, (pairs[:-1] << 21 | points[2:])[letter[1:-1]])))
    first = np.flatnonzero(np.concatenate((found[:1] > 0, found[1:] != found[:-1])))
    return found[first], np.diff(np.append(first, len(found)))


def most_frequent(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE_SIZE n-grams with the highest counts, from most to least frequent."""
    return found[np.lexsort((found, -counts))[:PROFILE_SIZE]]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(lang, ngram, n) over all rows of (lang, text); texts that are counted together add up their counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, of_lang in by_lang.items():
                for together in in_groups(of_lang, CHARACTERS_AT_ONCE):
                    found, counts = ngrams(" ".join(together))
                    columns = [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "ngram", "n"])

    counted = texts.mapInArrow(count, "lang string, ngram long, n long")
    return counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """Profile of each language in ``labelled``; rows with a null text or language teach nothing.

    The result has at most PROFILE_SIZE n-grams for each language, whatever the number of texts.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    profiles: dict[str, list[int]] = {}
    top = count_ngrams(rows).withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
    for row in sorted(top.select("lang", "place", "ngram").collect()):
        profiles.setdefault(row.lang, []).append(row.ngram)
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """(lang, score) of each whole text.  The score is 1 if the text's n-grams rank as in the profile, 0 if none is there."""
    names = sorted(profiles)
    known = np.array(sorted({ngram for profile in profiles.values() for ngram in profile}), "int64")
    places = np.full((len(known) + 1, len(names)), PROFILE_SIZE, "int64")  # the last row is for unknown n-grams
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def guess(content: str | None) -> tuple[str, float]:
        found, counts = ngrams(content or "")
        if not names or not len(found):
            return UNKNOWN, 0.0
        top = most_frequent(found, counts)
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        apart = np.abs(places[np.where(known[at] == top, at, -1)] - np.arange(len(top))[:, None])
        distance = np.minimum(apart, PROFILE_SIZE).sum(0)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(top))

    def guess_all(texts: pa.Array) -> pa.Array:
        guessed = [guess(content.as_py()) for content in texts]
        columns = [pa.array([g[0] for g in guessed], pa.string()), pa.array([g[1] for g in guessed], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return F.arrow_udf(guess_all, "struct<lang:string,score:double>")(text)
