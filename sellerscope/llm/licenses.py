"""Licence notices in texts, with how much of each is there and where.

Each template is cut into runs of RUN words, and winnowing keeps the least hash of every few neighbouring runs: its
fingerprints.  A template under SHORT words has too few of them, so all its runs of SHORT_RUN words are fingerprints.  An
inverted index from fingerprint to (template, place) turns a text's runs into candidates.  Around the diagonals of each
group of candidates, a banded alignment finds the best matching stretch, so changed, missing or extra words don't hide a
notice.  The text before and after a match is aligned again, so notices that repeat close together are all found.

Words are runs of letters and digits; case and punctuation don't count.  Defined results for odd input: a null or empty text
has no notice, texts of any length are searched whole, and of notices that overlap the one with the most matching words
is reported, at ties the one with the higher coverage, then the first by name.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.license_texts import LICENSE_TEXTS

WORD = re.compile(r"[^\W_]+")
RUN = 3
#: Of this many neighbouring runs of a template, at least one is a fingerprint.
WINNOW = 4
SHORT, SHORT_RUN = 20, 2
#: Words by which a text may be ahead of or behind its template.
BAND = 6
LEAST_COVERAGE = 0.75
NOTICES = "array<struct<license:string,start:int,end:int,coverage:double>>"


@dataclass
class Index:
    """Templates as word numbers, and where their fingerprints are."""

    names: list[str]
    templates: list[list[int]]
    numbers: dict[str, int]
    places: dict[int, dict[int, list[tuple[int, int]]]]  # by length of the run, then its key
    fingerprints: dict[int, np.ndarray]


def run_keys(words: np.ndarray, base: int, size: int) -> np.ndarray:
    """One number for each run of ``size`` words; runs with a word that no template has are -1."""
    n = max(len(words) - size + 1, 0)
    keys, known = np.zeros(n, "int64"), np.ones(n, "bool")
    for k in range(size):
        keys = keys * base + words[k : k + n]
        known &= words[k : k + n] >= 0
    return np.where(known, keys, -1)


def build_index(texts: dict[str, str]) -> Index:
    """The inverted index of the templates' fingerprints."""
    split = {name: WORD.findall(text.lower()) for name, text in sorted(texts.items())}
    vocabulary = sorted({word for words in split.values() for word in words})
    numbers = {word: k for k, word in enumerate(vocabulary)}
    templates = [[numbers[word] for word in words] for words in split.values()]
    places: dict[int, dict[int, list[tuple[int, int]]]] = {RUN: {}, SHORT_RUN: {}}
    for t, template in enumerate(templates):
        size = SHORT_RUN if len(template) < SHORT else RUN
        keys = run_keys(np.array(template, "int64"), len(vocabulary), size)
        chosen = set(range(len(keys)))
        if size == RUN:
            order = (keys * 0x9E3779B1) % 0xFFFFFFFB  # spreads the choice over all words
            chosen = {at + int(order[at : at + WINNOW].argmin()) for at in range(len(keys) - WINNOW + 1)}
        for at in sorted(chosen):
            places[size].setdefault(int(keys[at]), []).append((t, at))
    fingerprints = {size: np.array(sorted(found), "int64") for size, found in places.items()}
    return Index(list(split), templates, numbers, places, fingerprints)


def align(template: list[int], words: list[int], first: int, last: int, low: int, high: int) -> tuple[int, int, int]:
    """Best local alignment with the words from ``low`` to before ``high``.

    Its diagonals (text place minus template place) lie between ``first`` and ``last``.

    Returns the number of matching words and the part of the text they span.  A match scores 2; a change, or a word that
    only one side has, costs 1.
    """
    nothing = (0, 0, -1, -1)  # score, matches, start, end
    best = nothing
    above: dict[int, tuple[int, int, int, int]] = {}
    for i, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(low, i + first), min(high, i + last + 1)):
            score, matches, start, end = above.get(j - 1, nothing)
            if wanted == words[j]:
                cell = (score + 2, matches + 1, start if score else j, j + 1)
            else:
                cell = (score - 1, matches, start, end)
            for score, matches, start, end in (above.get(j, nothing), row.get(j - 1, nothing)):
                if score - 1 > cell[0]:
                    cell = (score - 1, matches, start, end)
            row[j] = cell if cell[0] > 0 else nothing
            if cell[0] > best[0]:
                best = cell
        above = row
    return best[1], best[2], best[3]


def stretches(template: list[int], first: int, last: int, n: int) -> Iterator[tuple[int, int]]:
    """Parts of a text of ``n`` words such that each alignment between two diagonals lies in one of them.

    An alignment has at most two extra words for each that matches, so it is never longer than three templates.
    """
    low, high, most = max(0, first), min(n, last + len(template)), 3 * len(template)
    while high - low > 2 * most:
        yield low, low + 2 * most
        low += most
    yield low, high


def find_licenses(text: str, index: Index) -> list[dict]:
    """Every notice in one text."""
    words = [index.numbers.get(word.lower(), -1) for word in WORD.findall(text)]
    diagonals = set()
    for size, fingerprints in index.fingerprints.items():
        keys = run_keys(np.array(words, "int64"), len(index.numbers), size)
        for at in np.flatnonzero(np.isin(keys, fingerprints)) if (keys >= 0).any() else ():
            diagonals.update((t, int(at) - place) for t, place in index.places[size][int(keys[at])])
    groups: list[list[int]] = []
    for t, diagonal in sorted(diagonals):
        if groups and groups[-1][0] == t and diagonal - groups[-1][2] <= BAND:
            groups[-1][2] = diagonal
        else:
            groups.append([t, diagonal, diagonal])

    found: list[tuple] = []  # a heap with the best match of each part of the text that is still searched

    def search(t: int, first: int, last: int, *parts: tuple[int, int]) -> None:
        template, rest = index.templates[t], list(parts)
        while rest:
            low, high = rest.pop()
            there = set(words[low:high])
            if high - low < LEAST_COVERAGE * len(template) or sum(w in there for w in template) < LEAST_COVERAGE * len(template):
                continue
            matches, start, end = align(template, words, first, last, low, high)
            coverage = matches / len(template)
            if coverage >= LEAST_COVERAGE:
                heappush(found, (-matches, -coverage, index.names[t], start, end, t, first, last, low, high))
            elif matches:
                rest += [(low, start), (end, high)]

    for t, first, last in groups:
        first, last = first - BAND, last + BAND
        search(t, first, last, *stretches(index.templates[t], first, last, len(words)))
    places = [word.span() for word in WORD.finditer(text)] if found else []
    taken: list[tuple[int, int]] = []
    notices = []
    while found:
        _, coverage, name, start, end, t, first, last, low, high = heappop(found)
        at = bisect(taken, (start, end))
        over = next((span for span in taken[max(0, at - 1) : at + 1] if span[0] < end and span[1] > start), None)
        if over is None:
            over = (start, end)
            taken.insert(at, over)
            notices.append({"license": name, "start": places[start][0], "end": places[end - 1][1], "coverage": -coverage})
        search(t, first, last, (low, over[0]), (over[1], high))
    return sorted(notices, key=lambda notice: notice["start"])


def with_licenses(
    docs: DataFrame, texts: dict[str, str] | None = None, text: str = "text", to: str = "licenses"
) -> DataFrame:
    """``docs`` with the licence notices of each whole text in a new column ``to``.

    ``texts`` maps names to template texts and defaults to LICENSE_TEXTS.
    """
    index = build_index(LICENSE_TEXTS if texts is None else texts)
    kind = pa.list_(
        pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])
    )

    def find(contents: pa.Array) -> pa.Array:
        return pa.array([find_licenses(content.as_py() or "", index) for content in contents], kind)

    return docs.withColumn(to, F.arrow_udf(find, NOTICES)(F.col(text)))
