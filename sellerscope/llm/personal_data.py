"""Personal data in texts: addresses, numbers and account identifiers, found from short anchors.

One pass of an Aho-Corasick automaton over each text finds the anchors: at-signs, plus-signs, scheme separators,
joined digits and identifier words.  From each anchor a small parser expands to the whole item and validates it.

Defined results for odd input: a null or empty text has no spans, texts of any length are searched whole, and an item
that fails its validation is dropped without a second try inside it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.spans import Span, find_spans

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "login_url", "account")

DIGITS = frozenset("0123456789")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
SCHEME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@[^\s\"'<>]+")
#: Words that announce an identifier.
CUES = ("iban", "account", "passport", "ssn")
#: Words between a cue and its identifier count in any case, but capitals joined to the identifier are part of it, as in
#: Norwegian account numbers (NO93...).
IDENTIFIER = re.compile(
    r"(?: ?(?!(?:NO|NUMBER|ID)[A-Z0-9])(?ai:no\.?|number|id))? ?[:#=]? ?"
    r"([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])"
)


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor carries its sort and length."""
    found = {"@": "email", "+": "phone", "://": "login_url"}
    for a in DIGITS:
        for b in DIGITS:
            found |= {f"{a}.{b}": "ip"} | {f"{a}{gap}{b}": "card" for gap in ("", " ", "-")}
    for cue in CUES:
        found |= dict.fromkeys((cue, cue.upper(), cue.capitalize()), "account")
    automaton = ahocorasick.Automaton()
    for anchor, sort in found.items():
        automaton.add_word(anchor, (sort, len(anchor)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(int(d) for c in digits[-2::-2] for d in str(2 * int(c)))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def back(text: str, at: int, allowed: frozenset[str], floor: int) -> int:
    """The first position of the run of allowed characters that ends before ``at``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def octet(part: str) -> bool:
    """Whether a run of digits is at most 255."""
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and int(part) <= 255


def find_personal_data(text: str) -> list[Span]:
    """Every item of personal data in one text."""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # per kind, where the part already read ends
    for last, (sort, length) in anchors().iter(text):
        at = last - length + 1
        if at < done[sort]:
            continue
        if sort == "email":
            start = back(text, at, LOCAL_PART, done[sort])
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                done[sort] = domain.end()
                spans.append((sort, start, domain.end()))
        elif sort == "ip":
            start = back(text, at, DIGITS, done[sort])
            parts = (chain := DOTTED.match(text, start))[0].split(".")
            done[sort] = chain.end()
            for k in range(0, len(parts) - 3, 4):
                end = start + sum(map(len, parts[k : k + 4])) + 3
                if all(map(octet, parts[k : k + 4])):
                    spans.append((sort, start, end))
                start = end + 1
        elif sort == "card":
            run = GROUPED.match(text, at)
            done[sort] = run.end()
            digits = run[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((sort, at, run.end()))
        elif sort == "phone":
            if number := PHONE.match(text, at):
                done[sort] = number.end()
                if 9 <= sum(c in DIGITS for c in number[0]) <= 15:
                    spans.append((sort, at, number.end()))
        elif sort == "login_url":
            start = back(text, at, SCHEME, done[sort])
            if start < at and (rest := LOGIN.match(text, at)):
                done[sort] = rest.end()
                spans.append((sort, start, rest.end()))
        elif (at == 0 or not text[at - 1].isalnum()) and (value := IDENTIFIER.match(text, last + 1)):
            done[sort] = value.end()
            if sum(c in DIGITS for c in value[1]) >= 6:
                spans.append((sort, value.start(1), value.end()))
    return spans


def with_personal_data(docs: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """``docs`` with the personal data of each whole text as an array of spans in a new column ``to``."""
    return docs.withColumn(to, find_spans(find_personal_data, KINDS, F.col(text)))
