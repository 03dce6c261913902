"""Repeated passages: bytes that are covered by a string of LENGTH bytes which also starts earlier in the corpus.

Every LENGTH-byte window belongs to an anchor: the GRAM-byte string in it with the least hash.  Equal windows have equal
anchors, so only texts around anchors that occur twice or more are compared.  Neighbouring windows with one anchor are a
segment.  Of segments with equal bytes, all but the first are repeated as a whole.  The segments that differ are searched
for common windows block by block: their suffixes are sorted, and backward extension on the Burrows-Wheeler transform
derives the common prefixes of neighbours by increasing length.  It stops at LENGTH, since whatever is still joined then
is a repeated window.

Positions are ordered by doc_id, then text_key, then place in the text; text_key is a hash of the text, which tells documents
of one id or without an id apart.  Windows never cross documents, and all are judged on the input as it is.  Defined results for odd input: a null or empty text has no bytes; a text under LENGTH bytes is kept whole; rows that
repeat an id and its text count as one document; documents without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.bit_tables import may_be_in, share_bits
from sellerscope.llm.near_duplicates import mixed, written
from sellerscope.session import run_dir

LENGTH = 100
GRAM = 24
#: Segments that are searched together, about a megabyte.
BLOCK = 8192
#: Bytes that are cut into segments at once: their hashes fit into a processor's cache.
CHUNK = 100_000


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from their hashes."""
    return (left * np.uint64(0x9E3779B97F4A7C15)) ^ ((right >> np.uint64(29)) + right * np.uint64(0xBF58476D1CE4E5B9))


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of GRAM and of LENGTH bytes."""
    powers = {1: mixed(np.arange(256, dtype="uint64"))[data]}
    for size in (1, 2, 4, 8, 16, 32):
        powers[2 * size] = joined(powers[size][:-size], powers[size][size:])
    of_gram = joined(powers[16][: len(data) - GRAM + 1], powers[8][16 : len(data) - 7])
    n = len(data) - LENGTH + 1
    return of_gram, joined(joined(powers[64][:n], powers[32][64 : 64 + n]), powers[4][96 : 96 + n])


def segments_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of texts that lie side by side: (anchor, content hash, start, number of windows)."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, "int64") for _ in range(4))
    grams, windows = window_hashes(data)
    order = (mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="uint64")
    span, width = LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    least = np.minimum(order[: len(windows)], order[span - width : span - width + len(windows)])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype("int64")
    inside = np.zeros(len(windows), "bool")
    new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    for begin, end in zip([0, *ends.tolist()], ends.tolist()):  # windows stay inside their text
        inside[begin : max(begin, end - LENGTH + 1)] = True
        new[[k for k in (begin, end - LENGTH + 1) if begin <= k < len(new)]] = True
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(windows)))
    first, sizes = first[inside[first]], sizes[inside[first]]
    content = joined(joined(windows[first], windows[first + sizes - 1]), sizes.astype("uint64"))
    return grams[anchor[first]].view("int64"), content.view("int64"), first, sizes


def find_segments(docs: DataFrame) -> DataFrame:
    """(anchor, content, doc_id, text_key, at, n) of every segment of every document (doc_id, text_key, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = batch.column(0), batch.column(1), [(t.as_py() or "").encode() for t in batch.column(2)]
            sizes = np.cumsum([len(t) for t in texts])
            begin = 0
            while begin < len(texts):  # texts of about CHUNK bytes together, or one longer text
                base = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, base + CHUNK, "right")))
                ends = sizes[begin:end] - base
                anchor, content, first, n = segments_of(np.frombuffer(b"".join(texts[begin:end]), "uint8"), ends)
                doc = np.searchsorted(ends, first, "right")
                at = first - np.concatenate(([0], ends))[doc]
                of = pa.array(doc + begin)
                places = [pa.array(part.astype("int32")) for part in (at, n)]
                columns = [pa.array(anchor), pa.array(content), ids.take(of), keys.take(of), *places]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "doc_id", "text_key", "at", "n"])
                begin = end

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        scan, "anchor long, content long, doc_id long, text_key long, at int, n int"
    )


def sorted_suffixes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order of their first 128 bytes or more, and the place of each start in that order."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, "uint8"))).astype("uint64")
    keys = np.zeros(n, "uint64")
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + n]
    width = 8
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        rank = np.empty(n, "int32")
        rank[order] = np.cumsum(np.concatenate(([False], sorted_keys[1:] != sorted_keys[:-1])), dtype="int32")
        if width >= 128:
            place = np.empty(n, "int32")
            place[order] = np.arange(n, dtype="int32")
            return order, place
        after = np.zeros(n, "int32")
        after[: max(n - width, 0)] = rank[width:] + 1
        keys = (rank.astype("uint64") << np.uint64(32)) | after.astype("uint64")
        width *= 2


def common_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order, and for each whether it shares LENGTH bytes or more with the one before.

    If two neighbours begin with the same byte c, the strings after it lie in one interval of the order as long as their
    common prefix is not exceeded.  Extending an interval backward by c therefore gives the neighbours' common prefix one
    byte later than that of the interval, and each round settles the prefixes that are one byte longer.
    """
    order, place = sorted_suffixes(data)
    n = len(data)
    follows = np.append(place, np.int32(-1))[order + 1]  # where the rest of each suffix lies, after its first byte
    first = data[order]
    open_rows = np.flatnonzero(first[1:] == first[:-1]) + 1
    settled = np.ones(n, "bool")
    settled[open_rows] = False
    after, before = follows[open_rows], follows[open_rows - 1]
    for _ in range(1, LENGTH):
        interval = np.append(np.cumsum(settled, dtype="int32"), np.int32(-1))  # the last entry is for the end of the data
        apart = interval[after] != interval[before]
        settled[open_rows[apart]] = True
        open_rows, after, before = open_rows[~apart], after[~apart], before[~apart]
        if not len(open_rows):
            break
    return order, ~settled


def repeats_in_block(block: pa.Table) -> pa.Table:
    """(doc_id, text_key, start, end) of the stretches whose windows start earlier in the same block."""
    block = block.sort_by([(name, "ascending") for name in ("doc_id", "text_key", "at")], null_placement="at_start")
    at, n = block["at"].to_numpy(), block["n"].to_numpy()
    content = [c.as_py() for c in block["bytes"]]
    ends = np.cumsum([len(c) for c in content])
    starts = ends - [len(c) for c in content]
    order, shared = common_windows(np.frombuffer(b"".join(content), "uint8"))
    segment = np.searchsorted(ends, order, "right")
    window = order - starts[segment] < n[segment]
    groups = np.flatnonzero(~shared)
    earliest = np.minimum.reduceat(np.where(window, order, len(order)), groups)
    repeated = np.zeros(len(order) + 1, "bool")
    repeated[order] = window & (order > np.repeat(earliest, np.diff(np.append(groups, len(order)))))
    edges = np.flatnonzero(np.diff(repeated, prepend=False))
    first, last = edges[::2], edges[1::2]  # a segment ends in bytes where no window starts, so no run crosses it
    of = np.searchsorted(ends, first, "right")
    begin = at[of] + first - starts[of]
    names = [block[name].take(pa.array(of)) for name in ("doc_id", "text_key")]
    columns = [*names, pa.array(begin), pa.array(begin + last - first - 1 + LENGTH)]
    return pa.Table.from_arrays(columns, ["doc_id", "text_key", "start", "end"])


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, text_key, start, end) of repeated stretches in bytes; stretches of one document may overlap.

    The result reads tables that are written under ``folder``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    find_segments(docs).write.option("compression", "zstd").parquet(f"{folder}/segments")  # the largest table here
    segments = docs.sparkSession.read.parquet(f"{folder}/segments")
    twice = share_bits(segments.groupBy("anchor").count().where("count > 1").select("anchor"))
    segments = segments.where(may_be_in(twice, F.col("anchor")))

    where = F.struct("doc_id", "text_key", "at")
    first = segments.groupBy("anchor", "content").agg(F.min(where).alias("first"), F.first("n").alias("n"), F.count("*").alias("copies"))
    first = written(first, folder, "first")
    copies = segments.join(first.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    whole = copies.where(~where.eqNullSafe(F.col("first")))
    start = F.col("at").cast("long")
    whole = whole.select("doc_id", "text_key", start.alias("start"), (start + F.col("n") - 1 + LENGTH).alias("end"))

    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    n_blocks = max(1, (kinds.agg(F.sum("kinds")).first()[0] or 0) // BLOCK)
    parts = F.ceil(F.col("kinds") / BLOCK).cast("int")
    mixed_up = first.join(kinds, "anchor").select("anchor", "first.*", "n", parts.alias("parts"))
    # The first of equal segments all lie in the first of equal texts, so a text key has one row here.
    cuts = mixed_up.groupBy("text_key").agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.struct("anchor", "at", "n", "parts")).alias("cuts"))
    cuts = written(cuts, folder, "cuts")
    needed = docs.where(may_be_in(share_bits(cuts.select("text_key")), F.col("text_key")))
    data = needed.groupBy("text_key").agg(F.first(F.encode("text", "UTF-8")).alias("data"))
    pieces = cuts.join(data, "text_key").select(
        "doc_id",
        "text_key",
        F.inline(
            F.transform(
                "cuts",
                lambda c: F.struct(
                    c["anchor"].alias("anchor"),
                    c["at"].alias("at"),
                    c["n"].alias("n"),
                    c["parts"].alias("parts"),
                    F.substring("data", (c["at"] + 1).cast("int"), (c["n"] - 1 + LENGTH).cast("int")).alias("bytes"),
                ),
            )
        ),
    )
    # Small groups of segments share a block.  A group over BLOCK is cut into parts, and each two parts meet in a block.
    part = F.pmod(F.xxhash64("doc_id", "text_key", "at"), "parts").cast("int")
    pieces = pieces.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pieces = pieces.select(
        "doc_id",
        "text_key",
        "at",
        "n",
        "bytes",
        F.when(F.col("parts") > 1, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(n_blocks))).alias("group"),
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
    )
    found_in = pieces.groupBy("group", "low", "high")
    partly = found_in.applyInArrow(repeats_in_block, "doc_id long, text_key long, start long, end long")
    return whole.union(partly)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` are the bytes that are left."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data, kept, at, n_spans, end = (text.as_py() or "").encode(), [], 0, 0, -1
            for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                if span[0] > end:
                    kept.append(data[at : span[0]])
                    n_spans += 1
                at = end = max(end, span[1])
            kept = b"".join([*kept, data[at:]])
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n_spans, "kept": kept})
        sizes = [(name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")]
        return pa.array(rows, pa.struct([*sizes, ("kept", pa.binary())]))

    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    spans = repeated_spans(docs, folder).groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("found"))
    spans = written(spans, run_dir(spark, "repeats"), "spans")
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)  # from this run; only the spans are still needed
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    # Only texts that may have repeats meet their spans in a shuffle.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    docs = docs.withColumn("repeats", may_be_in(share_bits(spans.select("of_key")), F.col("text_key")))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    joined_docs = docs.where("repeats").join(spans, same, "left").select("doc_id", "text", "found")
    others = docs.where("not repeats").select("doc_id", "text", F.lit(None).cast(spans.schema["found"].dataType).alias("found"))
    result = F.arrow_udf(cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")("text", "found")
    return joined_docs.union(others).select("doc_id", result.alias("r")).select("doc_id", "r.*")
