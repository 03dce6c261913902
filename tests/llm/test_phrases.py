"""Collocations, against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sellerscope.llm import phrases


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [word for word in re.split("[ \t]", piece) if word]
            totals[lang] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at : at + size])] += 1
    found = []
    for lang, of in counts.items():
        scored, n = [], totals[lang]
        for phrase, a in of.items():
            if len(phrase) == 1 or a < least:
                continue
            inside = lambda q: any(q[k : k + len(phrase)] == phrase for k in range(len(q) - len(phrase) + 1))
            if any(len(q) > len(phrase) and b >= a and inside(q) for q, b in of.items() if b >= least):
                continue
            cuts = [(of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * n // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


@pytest.mark.parametrize("at_once", [2_000_000, 40])
def test_collocations_equal_plain_counts(spark, monkeypatch, at_once):
    monkeypatch.setattr(phrases, "LEAST", 4)
    monkeypatch.setattr(phrases, "AT_ONCE", at_once)  # with 40, texts are counted in parts
    draw = random.Random(3)
    words = ["the", "The", "a", "of", "New", "york", "é", "漢字", "x\x00", "don't", "-", "in\x1cside"]
    ends = [" "] * 8 + ["\t", "  ", ", ", "!", "\n", "\r\n", ";"]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(90)))) for _ in range(60)]
    rows += [("en", None), ("de", ""), ("en", rows[0][1]), ("en", rows[0][1]), ("en", "one long phrase of many words " * 3000)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.collocations(docs, top=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_past_64_bits(spark):
    huge = 3_000_000_000_019
    score = spark.range(1).select(phrases.score_of(*[F.lit(v) for v in (huge, 7 * huge, 2 * huge + 1, huge + 2)])).first()[0]
    assert score == 1000 * huge * 7 * huge // ((2 * huge + 1) * (huge + 2))
