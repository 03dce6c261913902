"""Quality rules learned from labelled documents: an ordered list of threshold conditions on text statistics.

Each rule is a conjunction such as ``symbol_share >= 0.3 and upper_share >= 0.2`` that marks a document as bad.  Rules
are learned one after another by sequential covering.  A rule grows condition by condition on two thirds of the
labelled rows, is pruned on the other third, and joins the list only if it is precise on both; the rows it covers are
then set aside.  A document that no rule covers is kept.

Defined results for odd input: a null or empty text has no words and statistics of 0.  Without labels of both kinds no
rule is learned and every document is kept.  Texts of any length are measured whole.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.columns import let, starts

SPACE = r"\x20\x09-\x0D"
#: Words in a repeated passage.
PASSAGE = 5
#: Labelled rows to learn from.  More labels do not make such short rules better.
LEARN_FROM = 8_000
#: Steps between the thresholds that are tried for one statistic.
STEPS = 24
MOST_RULES, MOST_CONDITIONS = 12, 4
#: Share of truly bad documents among those that a rule covers.
LEAST_PRECISION = 0.9
#: Statistics that rules may use.
STATISTICS = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "upper_share")


def repeated_words(words: Column) -> Column:
    """Number of words in PASSAGE-word windows that occur twice or more in the text.  Windows are compared by hash."""
    hashes = F.transform(starts(F.size(words), PASSAGE), lambda at: F.xxhash64(*[words[at + k] for k in range(PASSAGE)]))

    def count(sorted_windows: Column) -> Column:
        """From (hash, position) in order: positions whose hash has a neighbour, then the words that they cover."""
        last = F.size(sorted_windows) - 1
        twice = F.filter(
            F.sequence(F.lit(0), last),
            lambda k: (
                (k > 0) & (sorted_windows[F.greatest(k - 1, F.lit(0))]["hash"] == sorted_windows[k]["hash"])
            ) | ((k < last) & (sorted_windows[F.least(k + 1, last)]["hash"] == sorted_windows[k]["hash"])),
        )
        places = F.sort_array(F.transform(twice, lambda k: sorted_windows[k]["at"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-PASSAGE).alias("last")),
            lambda sofar, at: F.struct(
                (sofar["n"] + F.least(F.lit(PASSAGE), at - sofar["last"])).alias("n"), at.alias("last")
            ),
            lambda sofar: sofar["n"],
        )

    def in_order(windows: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))

    return let(
        hashes,
        lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(in_order(windows), count)
        ),
    )


def text_counts(text: Column) -> Column:
    """Counts of one text: words, their characters, symbols, capitals, repeated lines, distinct and repeated words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def number_of(characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))

    return let(
        F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            number_of("[#*$%&|<>]").alias("n_symbols"),
            number_of(r"\p{Lu}").alias("n_upper"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
            F.size(F.array_distinct(words)).alias("n_distinct"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def statistics() -> dict[str, Column]:
    """The statistics that rules use, from columns that ``text_counts`` names."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct") / words,
        "upper_share": F.col("n_upper") / chars,
    }


@dataclass(frozen=True)
class Condition:
    """A statistic at or above a threshold, or below it."""

    name: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.name] >= self.threshold) == self.above

    def column(self) -> Column:
        value = F.col(self.name)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: list[dict]) -> tuple[list[dict], int]:
    """The rows for which all conditions hold, and how many of them are bad."""
    found = [row for row in rows if all(c.holds(row) for c in rule)]
    return found, sum(row["bad"] for row in found)


def candidates(rows: list[dict]) -> list[Condition]:
    """Conditions at evenly spread values of each statistic."""
    found = []
    for name in STATISTICS:
        values = sorted(row[name] for row in rows)
        steps = {values[k * (len(values) - 1) // STEPS] for k in range(STEPS + 1)}
        steps |= {values[k] for v in steps if (k := bisect_right(values, v)) < len(values)}  # right above a common value
        for threshold in sorted(steps):
            found += [Condition(name, True, threshold), Condition(name, False, threshold)]
    return found


def grow(rows: list[dict]) -> Rule:
    """Add the condition with the most information gained on bad rows, until only bad rows are covered."""
    rule: Rule = ()
    bad = sum(row["bad"] for row in rows)
    while bad < len(rows) and len(rule) < MOST_CONDITIONS:
        before, best = log2(bad / len(rows)), (0.0, None, None, 0)
        for condition in candidates(rows):
            kept = [row for row in rows if condition.holds(row)]
            hit = sum(row["bad"] for row in kept)
            if hit and (gain := hit * (log2(hit / len(kept)) - before)) > best[0]:
                best = (gain, condition, kept, hit)
        if best[1] is None:
            break
        rule, rows, bad = (*rule, best[1]), best[2], best[3]
    return rule


def precise(rule: Rule, rows: list[dict]) -> float:
    """Share of bad rows among those covered, counting one good row more than there is."""
    found, bad = covered(rule, rows)
    return bad / (len(found) + 1)


def learn_rules(rows: list[dict]) -> list[Rule]:
    """Ordered rules for bad rows.  Every third row is held back to prune the rules and judge them."""
    growing, judging = [r for k, r in enumerate(rows) if k % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and any(row["bad"] for row in growing):
        grown = grow(growing)
        shorter = [grown[:k] for k in range(1, len(grown) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (precise(r, judging), -len(r)))
        if min(precise(rule, judging), precise(rule, growing)) < LEAST_PRECISION:
            break
        rules.append(rule)
        growing, judging = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (growing, judging))
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> list[dict]:
    """Statistics and label of at most LEARN_FROM labelled documents, chosen by a hash of their id."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(LEARN_FROM)
    counts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "bad", text_counts(F.col("text")).alias("c"))
    rows = counts.select(F.xxhash64("doc_id").alias("order"), "bad", "c.*")
    rows = rows.select("order", "bad", *[c.alias(n) for n, c in statistics().items()])
    return [row.asDict() for row in sorted(rows.collect())]  # in an order that has nothing to do with ids


def rule_column(rules: list[Rule]) -> Column:
    """Whether a document is kept: the rules as one conditional expression, in order."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document as a struct ``doc``, with its counts, statistics, ``base_failed`` and ``kept``.

    A text fails at once if it has fewer than ten words or more than a fifth of them in repeated passages.
    """
    rules = learn_rules(labelled_statistics(docs, labels))
    counted = docs.select(F.struct("*").alias("doc"), text_counts(F.col("text")).alias("c")).select("doc", "c.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counted.withColumns({**statistics(), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & rule_column(rules))


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are not kept; all others stay as they are."""
    return judge(docs, labels).where("kept").select("doc.*")
