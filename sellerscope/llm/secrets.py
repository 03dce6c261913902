"""Secrets in texts: assigned passwords and keys, access key ids, hex keys and other random strings.

Known forms are found by their patterns.  Other keys have no fixed form, but a tokenizer gives them away: words cost few
tokens for their length, random characters many.  A long unbroken string with fewer characters per token than
RANDOM_BELOW is taken for a secret, unless it has the form of a digest, UUID, host name or number, or is joined from
words, as file paths and names in code are.  In a path or name that is readable as a whole, the stretches between its words
are tested.  The parts of a dotted string are tested one by one, and the parts beside a
random one belong to the same secret unless they are plain words.

Defined results for odd input: a null or empty text has no spans, texts of any length are searched whole, and a match
of a known form that is too short is dropped without a second try inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.spans import Span, find_spans, mask_spans
from sellerscope.llm.tokens import SPLIT_PATTERN, read_ranks, share_ranks

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Name, pattern, group whose length counts, and its least length.  Letters of names match in either case, ASCII only.
FORMS = (
    (
        "assign",
        re.compile(
            r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
LEAST_RANDOM = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_RANDOM},}}={{0,2}}")
#: Strings that look random but are public: hex digests, UUIDs and numbers.
PUBLIC = re.compile(r"[0-9a-fA-F]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+")
#: What paths and names in code are joined from: words of one case with a number before or after them, and short digests.
JOINT = re.compile(r"[+/_=-]+")
WORD = re.compile(r"[0-9]{0,4}(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}|[0-9]+|[0-9a-f]{1,15}")
#: The name of a host with a common ending, and the ending of any host before a path.
HOST = re.compile(r"/*(?:[a-z0-9-]+\.)+(?:com|net|org|edu|gov|io|dev|app|cloud)(?![A-Za-z0-9_-])")
HOST_END = re.compile(r"[a-z]{2,24}/")
KEY_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-")
NEXT_PART = re.compile(r"\.([A-Za-z0-9+/_-]+={0,2})")
PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+")
#: What lies between the joints of a path or name, and the length from which a word there ends a key.
BETWEEN_JOINTS = re.compile(r"[A-Za-z0-9]+")
LEAST_WORD = 4
#: Fewer characters per token than this mark a random string.  Prose has about four, and random base64 about 1.4.
RANDOM_BELOW = 1.9


@lru_cache(maxsize=4)
def vocabulary(content: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, made once per process."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})


def looks_random(part: str, tokenizer: tiktoken.Encoding) -> bool:
    """Whether a string without dots costs as many tokens as random characters do and is not public."""
    if PUBLIC.fullmatch(part) or all(WORD.fullmatch(word) for word in JOINT.split(part) if word):
        return False
    return len(part) < RANDOM_BELOW * len(tokenizer.encode_ordinary(part))


def random_stretches(text: str, start: int, end: int, tokenizer: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """The string without dots from ``start`` to ``end`` if it looks random, or else the stretches between its words that do."""
    if looks_random(text[start:end], tokenizer):
        yield start, end
        return
    stretches: list[list[int]] = [[]]  # first and last place of what is no word
    for part in BETWEEN_JOINTS.finditer(text, start, end):
        if not WORD.fullmatch(part[0]):
            stretches[-1] = [stretches[-1][0] if stretches[-1] else part.start(), part.end()]
        elif len(part[0]) >= LEAST_WORD and stretches[-1]:
            stretches.append([])
    for begin, stop in filter(None, stretches):
        if stop - begin >= LEAST_RANDOM and looks_random(text[begin:stop], tokenizer):
            yield begin, stop


def with_neighbours(text: str, start: int, end: int, floor: int, ceiling: int) -> tuple[int, int]:
    """A random part with the parts that dots join to it, up to the first plain word on each side."""
    while start - 1 > floor and text[start - 1] == ".":
        before = start - 1
        while before > floor and text[before - 1] in KEY_PART:
            before -= 1
        if before == start - 1 or PLAIN_WORD.fullmatch(text, before, start - 1):
            break
        start = before
    while (part := NEXT_PART.match(text, end, ceiling)) and not PLAIN_WORD.fullmatch(part[1]):
        end = part.end()
    return start, end


def find_secrets(text: str, tokenizer: tiktoken.Encoding) -> list[Span]:
    """Every secret in one text.  A random string that overlaps a secret of known form is not listed again."""
    spans = [
        (kind, found.start(), found.end())
        for kind, pattern, group, least in FORMS
        for found in pattern.finditer(text)
        if len(found[group]) >= least
    ]
    known = sorted((start, end) for _, start, end in spans)
    at = floor = 0  # the next known secret, and where the last one before the candidate ends
    for found in CANDIDATE.finditer(text):
        start, end = found.span()
        while at < len(known) and known[at][1] <= start:
            floor = max(floor, known[at][1])
            at += 1
        if start < floor or any(a < end and b > start for a, b in known[at : at + len(FORMS)]):
            continue
        if text[start - 1 : start] == "." and (host := HOST_END.match(text, start)):
            start = host.end()
        if end - start < LEAST_RANDOM or HOST.match(text, start):
            continue
        for a, b in random_stretches(text, start, end, tokenizer):
            a, b = with_neighbours(text, a, b, floor, known[at][0] if at < len(known) else len(text))
            spans.append(("random", a, b))
            floor = b
    return spans


def with_secrets(docs: DataFrame, rank_file: str | None = None, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each whole text as an array of spans in a new column ``to``."""
    ranks = share_ranks(docs.sparkSession, rank_file)
    return docs.withColumn(to, find_spans(lambda t: find_secrets(t, vocabulary(ranks.value)), KINDS, F.col(text)))


def without_secrets(text: Column, ranks: Broadcast) -> Column:
    """The text with each secret replaced by its kind in brackets, given the shared content of a rank file."""
    return mask_spans(lambda t: find_secrets(t, vocabulary(ranks.value)), KINDS, text)
