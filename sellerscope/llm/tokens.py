"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

The text is cut into pieces by a split pattern and each piece is encoded on its own.  Pieces repeat a lot, so a
batch of texts is encoded through its *distinct* pieces.  These are laid side by side in one row of symbols, and
an inverted index maps each possible merge to the positions where it applies.  The merges are then replayed in rank
order over the whole row at once; a merge only looks at the two neighbours of each place that it changes.

Defined results for odd input: a null text has the ids of an empty text (none), and null ids decode to no bytes.
Texts of any length are encoded whole.  Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split into pieces before merging: the pattern published with the 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def basic_code_points(category: str) -> str:
    """The characters of a Unicode category or property up to U+FFFF, written as ranges for a character class."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    runs = regex.findall(rf"\p{{{category}}}+", characters)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


@lru_cache(maxsize=1)
def splitter() -> Callable[[str], list[str]]:
    """Cuts a text by SPLIT_PATTERN.

    The standard matcher is twice as fast as one that knows Unicode categories.  It serves texts without characters
    beyond U+FFFF, with the categories spelled out.
    """
    letters, numbers, spaces = map(basic_code_points, ("L", "N", "White_Space"))
    any_text = regex.compile(SPLIT_PATTERN).findall
    basic = re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    ).findall

    def split(text: str) -> list[str]:
        return (basic if len(text.encode("utf-16-le")) == 2 * len(text) else any_text)(text)

    return split


#: Encoded pieces that a worker remembers from one group of texts to the next.  Only speed depends on it.
REMEMBERED_PIECES = 600_000
#: Characters of whole texts that are encoded together, and pieces whose ids are laid out together.  They bound memory;
#: results do not depend on them.
CHARACTERS_AT_ONCE = 20_000_000
PIECES_AT_ONCE = 250_000


def default_rank_file() -> str:
    """The 50k rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file: one ``base64(token) rank`` pair per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Merges:
    """Every pair of tokens that a vocabulary can merge, as sorted keys with the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), "int64")
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()] + [-1], "int64")
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], "int64")
        bytes_first, bytes_last = np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256)
        self.of_bytes = self.rank(bytes_first, bytes_last)  # what each two neighbouring bytes merge to
        #: Merges after which the new token can take part in a merge of lower rank.
        self.reopening = {part for key, rank in pairs.items() for part in (key >> 32, key & 0xFFFFFFFF) if rank < part}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to, or -1."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] == keys[found]
        return np.where(found, self.ranks[np.where(found, at, -1)], -1)


def replay_merges(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in one row, and how many each piece has.

    ``places`` is the inverted index: rank of a merge to the positions of the pairs it joins.  Ranks are taken from
    low to high.  Within a piece, a merge applies from left to right, as if the piece were alone.
    """
    sizes = np.array([len(piece) for piece in pieces], "int64")
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(pieces), "uint8")
    symbols = merges.of_byte[data]
    n = len(symbols)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[ends[sizes > 0] - 1] = -1
    before[(ends - sizes)[sizes > 0]] = -1
    joins = np.full(n, -1, "int64")  # rank of the pair that starts here
    alive = np.ones(n, "bool")
    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def look_at(starts: np.ndarray) -> None:
        """Find the merges of the pairs that start at these positions."""
        starts = starts[starts >= 0]
        following = after[starts]
        enter(starts, np.where(following >= 0, merges.rank(symbols[starts], symbols[following]), -1))

    def enter(starts: np.ndarray, ranks: np.ndarray) -> None:
        """Enter pairs and the ranks they merge to into the index."""
        joins[starts] = ranks
        starts, ranks = starts[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        starts, ranks = starts[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, begin, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank not in places:
                places[rank] = []
                heappush(waiting, rank)
            places[rank].append(starts[begin:end])

    beside = np.append(data[1:], np.uint8(0)).astype("int32")
    enter(np.arange(n), np.where(after >= 0, merges.of_bytes[data.astype("int32") << 8 | beside], -1))
    while waiting:
        rank = heappop(waiting)
        found = places.pop(rank)
        where = np.sort(np.concatenate(found))
        where = where[(joins[where] == rank) & alive[where]]
        if len(where) > 1:
            where = where[np.diff(where, prepend=-1) > 0]
            if rank in merges.reopening:
                first = np.diff(np.searchsorted(ends, where, "right"), prepend=-1) > 0
                if not first.all():
                    places[rank] = [where[~first]]
                    heappush(waiting, rank)
                    where = where[first]
            chained = np.concatenate(([False], after[where[:-1]] == where[1:]))
            if chained.any():  # of overlapping pairs such as those in "aaa", every second one
                at = np.arange(len(where))
                where = where[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        if not len(where):
            continue
        taken = after[where]
        following = after[taken]
        symbols[where] = rank
        alive[taken] = False
        after[where] = following
        before[following[following >= 0]] = where[following >= 0]
        look_at(np.concatenate((where, before[where])))
    counts = np.diff(np.concatenate(([0], np.cumsum(alive)))[np.concatenate(([0], ends))])
    return symbols[alive].astype("int32"), counts


def ragged_take(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def in_groups(texts: Iterable[str | None], characters: int) -> Iterator[list[str | None]]:
    """Consecutive whole texts in lists that reach this many characters, the last one excepted."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


class Numbered(dict):
    """Numbers new keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts with one vocabulary; remembers the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merges = Merges(ranks)
        self.split = splitter()
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), "uint8")
        self.token_sizes = np.array([len(token) for token in tokens], "int64")
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.forget()

    def forget(self) -> None:
        self.known = Numbered()
        self.values, self.starts, self.sizes = (np.zeros(0, kind) for kind in ("int32", "int64", "int64"))

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and keep their ids under the next numbers."""
        raw = [piece.encode() for piece in pieces]
        whole = [self.ranks.get(piece, -1) for piece in raw]  # a piece that is a token needs no merging
        values, sizes = replay_merges([b"" if w >= 0 else piece for piece, w in zip(raw, whole)], self.merges)
        single = np.array(whole, "int64")
        starts = np.where(single >= 0, len(values) + np.cumsum(single >= 0) - 1, np.cumsum(sizes) - sizes)
        self.starts = np.concatenate((self.starts, starts + len(self.values)))
        self.sizes = np.concatenate((self.sizes, np.where(single >= 0, 1, sizes)))
        self.values = np.concatenate((self.values, values, single[single >= 0].astype("int32")))

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row (int32), and how many each text has."""
        ids, sizes = [np.zeros(0, "int32")], [np.zeros(0, "int64")]
        for group in in_groups(texts, CHARACTERS_AT_ONCE):
            more, counts = self.encode_group(group)
            ids.append(more)
            sizes.append(counts)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode_group(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for texts that are worked on together."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        old, number, split = len(self.known), self.known.__getitem__, self.split
        numbers = [np.array([number(piece) for piece in split(text)] if text else [], "int32") for text in texts]
        if len(self.known) > old:
            self.learn(list(islice(self.known, old, None)))
        pieces = np.concatenate(numbers)
        ends = np.concatenate(([0], np.cumsum(self.sizes[pieces])))[np.cumsum([0, *map(len, numbers)])]
        parts = [pieces[at : at + PIECES_AT_ONCE] for at in range(0, len(pieces), PIECES_AT_ONCE)]
        ids = [ragged_take(self.values, self.starts[part], self.sizes[part]) for part in parts]
        return np.concatenate([np.zeros(0, "int32"), *ids]), np.diff(ends)

    def ids(self, text: str | None) -> list[int]:
        """Token ids of one text."""
        return self.encode([text])[0].tolist()

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that the ids stand for."""
        parts = [ids[at : at + PIECES_AT_ONCE] for at in range(0, len(ids), PIECES_AT_ONCE)]
        return b"".join([ragged_take(self.token_bytes, self.token_starts[p], self.token_sizes[p]).tobytes() for p in parts])


@lru_cache(maxsize=4)
def encoder_of(content: bytes) -> Encoder:
    """The encoder of a rank file's content, made once per process."""
    return Encoder(read_ranks(content))


def share_ranks(spark: SparkSession, rank_file: str | None = None) -> Broadcast:
    """Content of the rank file as a broadcast value.  Its size is that of the vocabulary, whatever the data."""
    with open(rank_file or default_rank_file(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_udf(ranks: Broadcast) -> Callable[[Column], Column]:
    """A column function: text to token ids (array<int>)."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = encoder_of(ranks.value).encode(text.as_py() for text in texts)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids))

    return F.arrow_udf(encode, "array<int>")


def decode_udf(ranks: Broadcast) -> Callable[[Column], Column]:
    """A column function: token ids to the bytes they stand for (binary)."""

    def decode(ids: pa.Array) -> pa.Array:
        encoder = encoder_of(ranks.value)
        return pa.array([encoder.decode(row.values.to_numpy()) if row.is_valid else b"" for row in ids], pa.binary())

    return F.arrow_udf(decode, "binary")


def encode_texts(docs: DataFrame, rank_file: str | None = None, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``to``, in place of any of that name; all others stay as they are."""
    return docs.withColumn(to, encode_udf(share_ranks(docs.sparkSession, rank_file))(F.col(text)))


def decode_ids(docs: DataFrame, rank_file: str | None = None, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for in a new binary column ``to``."""
    return docs.withColumn(to, decode_udf(share_ranks(docs.sparkSession, rank_file))(F.col(ids)))


def ids_digest(ids: Column) -> Column:
    """Lowercase SHA-256 of the ids as little-endian unsigned 32-bit integers."""

    def digest(column: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4", copy=False)).hexdigest() for row in column])

    return F.arrow_udf(digest, "string")(ids)
