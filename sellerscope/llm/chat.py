"""Chat conversations as token sequences for training, with a loss mask.

A turn is laid out as ``TURN role SAYS text END``.  The three marks are reserved ids past the vocabulary, so no text
can encode to them.  As text they read ``<turn>``, ``<says>`` and ``</turn>``; where a role or text contains one of these
strings, a backslash is put before it (and before backslashes that already stand there), which ``unescaped`` takes away.
Every role and text is encoded on its own.  The loss mask covers the texts of one role and nothing else.

Defined results for odd input: null roles and texts are empty; equal rows are turns of their own; turns of one number
are ordered by role, then text; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.tokens import encode_udf, encoder_of, read_ranks, share_ranks

MARKS = ("<turn>", "\n<says>", "\n</turn>\n")
CONTROL = r"(\\*(?:</?turn>|<says>))"
ESCAPED = re.compile(r"\\" + CONTROL)


def escaped(text: Column) -> Column:
    """The text with one more backslash before each control string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"\\$1")


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return ESCAPED.sub(r"\1", text)


def assemble(turns: pa.Array, first_mark: int) -> pa.Array:
    """Token ids and loss mask of each conversation, given its turns as (turn, role, text, learned, text ids...)."""
    sequences, masks = [], []
    for conversation in turns:
        rows = conversation.values
        parts, steps = [], []
        size = 0
        for role, text, learned in zip(rows.field("role"), rows.field("text"), rows.field("learned").to_pylist()):
            role, text = role.values.to_numpy(), text.values.to_numpy()
            parts += [[first_mark], role, [first_mark + 1], text, [first_mark + 2]]
            begin = size + len(role) + 2
            size = begin + len(text) + 1
            if learned:
                steps.append((begin, begin + len(text)))
        change = np.zeros(size + 1, "int64")  # +1 where a learned text begins, -1 after it
        for begin, end in steps:
            change[begin] += 1
            change[end] -= 1
        sequences.append(np.concatenate(parts).astype("int32"))
        masks.append(np.cumsum(change)[:-1].astype("bool"))
    columns = [pa.array(sequences, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
    return pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])


def format_chats(rows: DataFrame, rank_file: str | None = None, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, token_ids, loss_mask) of each conversation in rows of (conv_id, turn, role, text).

    Turns are encoded before they are gathered, so a long conversation is spread over many tasks until its ids meet in
    its one row.
    """
    ranks = share_ranks(rows.sparkSession, rank_file)
    encode, first_mark = encode_udf(ranks), len(read_ranks(ranks.value))

    def join_turns(turns: pa.Array) -> pa.Array:
        return assemble(turns, first_mark)

    turn = F.struct(
        "turn",
        F.col("role").alias("name"),
        encode(escaped(F.col("text"))).alias("text"),
        encode(escaped(F.col("role"))).alias("role"),
        (F.coalesce(F.col("role"), F.lit("")) == learn_from).alias("learned"),
    )
    turns = F.sort_array(F.collect_list("turn")).alias("turns")
    chats = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(turns)
    join = F.arrow_udf(join_turns, "struct<token_ids:array<int>,loss_mask:array<boolean>>")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), join("turns").alias("chat")).select(
        "conv_id", "n_turns", "chat.*"
    )


READ_BACK = "struct<turns:array<struct<role:string,text:string>>,learned:string,formatted:string>"


def read_back(chats: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``chats`` with what its token ids and loss mask say.

    ``turns`` are the roles and texts, ``learned`` all text under the mask, ``formatted`` the sequence as one text.
    """
    ranks = share_ranks(chats.sparkSession, rank_file)

    def read(sequences: pa.Array, masks: pa.Array) -> pa.Array:
        encoder = encoder_of(ranks.value)
        first_mark = len(encoder.ranks)
        found = []
        for ids, mask in zip(sequences, masks):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            marks = np.flatnonzero(ids >= first_mark)
            between = [encoder.decode(ids[: marks[0]] if len(marks) else ids).decode()]
            between += [encoder.decode(ids[a + 1 : b]).decode() for a, b in zip(marks, [*marks[1:], len(ids)])]
            learned = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
            found.append(
                {
                    "turns": [
                        {"role": unescaped(role), "text": unescaped(text)}
                        for role, text in zip(between[1::3], between[2::3])
                    ],
                    "learned": "".join(unescaped(encoder.decode(ids[a:b]).decode()) for a, b in learned),
                    "formatted": between[0]
                    + "".join(MARKS[ids[m] - first_mark] + part for m, part in zip(marks, between[1:])),
                }
            )
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        kind = pa.struct([("turns", pa.list_(turn)), ("learned", pa.string()), ("formatted", pa.string())])
        return pa.array(found, kind)

    said = F.arrow_udf(read, READ_BACK)("token_ids", "loss_mask").alias("said")
    return chats.select("*", said).select("*", "said.*").drop("said", "n_turns")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and report sizes and digests of what was read."""
    said = read_back(format_chats(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
