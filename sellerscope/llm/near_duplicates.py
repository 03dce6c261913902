"""Near duplicates: classes of documents whose weighted Jaccard similarity is SIMILAR or more.

A text is a weighted set of SHINGLE-word shingles.  A shingle weighs its count in the text times the mean inverse document
frequency of its words.  Consistent weighted sampling draws N_BANDS x BAND_SIZE shingles from each text such that two texts
draw the same one with a probability equal to their similarity.  Texts with an equal band of draws meet in a bucket,
where pairs are verified by their exact similarity.  A class is all that is linked directly or through others.

Copies with equal words are one text from the start.  In the first rounds every text is compared with one leader from
its buckets, which links most of a large group at once.  Buckets that still hold several classes are then searched whole,
in blocks: the samples give an estimate for each pair of classes' texts, and likely pairs are verified until their
classes are linked.  Only links leave a block.

Defined results for odd input: texts with fewer than SHINGLE words are one shingle; a null text or one without words is in a
class of its own with all others like it; rows with equal text are in one class, whatever their ids.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.contamination import words_of
from sellerscope.session import run_dir

SHINGLE = 5
SIMILAR = 0.8
#: Two texts of similarity 0.8 miss each other in all bands once in 5000 times.
N_BANDS, BAND_SIZE = 16, 4
#: Words are counted in this many slots; words that share a slot share a document frequency.
SLOTS = 1 << 18
#: Texts in shared buckets that may be sent to every task as keys (40 MB); with more of them both sides are shuffled.
BROADCAST_TEXTS = 500_000
#: Rounds in which each text is compared with one leader.
STAR_ROUNDS = 3
#: Texts of a bucket that are searched together.
BLOCK = 4096
#: Pairs whose samples agree less often than this are not verified.  It is six standard deviations below SIMILAR, so this
#: loses less than one in a million pairs.
LIKELY = 0.5


def mixed(values: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of each integer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def weighted_shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, sorted, and their weights."""
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1
    hashes, means = np.zeros(n, "uint64"), np.zeros(n)
    of_word = weights[words & (SLOTS - 1)]
    for k in range(size):
        hashes = mixed(hashes + words[k : k + n].astype("uint64") + np.uint64(0x9E3779B97F4A7C15))
        means += of_word[k : k + n] / size
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], means[order][first] * np.diff(np.append(first, n))


def gamma_table(seed: int, size: int = 1 << 12) -> np.ndarray:
    """Evenly spread draws of a Gamma(2, 1) variable, in random order."""
    grid = np.linspace(0, 30, 300_001)
    quantiles = np.interp((np.arange(size) + 0.5) / size, 1 - np.exp(-grid) * (1 + grid), grid)
    return np.random.default_rng(seed).permutation(quantiles).astype("float32")


RATES, LOG_COSTS = gamma_table(1), np.log(gamma_table(2))
SEEDS = mixed(np.arange(1, N_BANDS * BAND_SIZE + 1, dtype="uint64"))[:, None]


def samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of a text, as hashes."""
    log_weights = np.log(weights).astype("float32")
    lowest = np.full(len(SEEDS), np.inf, "float32")
    drawn = np.zeros(len(SEEDS), "uint64")
    rows = np.arange(len(SEEDS))
    for begin in range(0, len(shingles), 512):  # parts that fit the processor's cache
        part, logs = shingles[begin : begin + 512], log_weights[begin : begin + 512]
        bits = (part ^ SEEDS) * np.uint64(0x9E3779B97F4A7C15)
        bits ^= bits >> np.uint64(32)
        rate = RATES[(bits & np.uint64(0xFFF)).astype("int32")]
        cost = LOG_COSTS[((bits >> np.uint64(12)) & np.uint64(0xFFF)).astype("int32")]
        shift = ((bits >> np.uint64(24)) & np.uint64(0xFFFFFF)).astype("float32") / np.float32(1 << 24)
        steps = np.floor(logs / rate + shift)
        cost = cost - rate * (steps - shift + 1)
        at = cost.argmin(1)
        value = cost[rows, at]
        better = value < lowest
        lowest = np.where(better, value, lowest)
        drawn = np.where(better, mixed(part[at] + steps[rows, at].astype("int64").astype("uint64")), drawn)
    return drawn


def band_keys(drawn: np.ndarray) -> np.ndarray:
    """One key for each band of samples."""
    keys = np.arange(N_BANDS, dtype="uint64")
    for column in drawn.reshape(N_BANDS, BAND_SIZE).T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.view("int64")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, given as weighted shingles."""
    (in_a, of_a), (in_b, of_b) = a, b
    at = np.minimum(np.searchsorted(in_b, in_a), len(in_b) - 1)
    both = in_b[at] == in_a
    shared = np.minimum(of_a[both], of_b[at[both]]).sum()
    return float(shared / (of_a.sum() + of_b.sum() - shared))


def links_in_block(block: pa.Table, weights: np.ndarray) -> pa.Table:
    """Links (a, b) between the classes in one block of a bucket, enough to connect all that belong together."""
    key, (low, high) = block["key"][0].as_py(), (block["low"][0].as_py(), block["high"][0].as_py())
    names, part = block["node"].to_pylist(), block["part"].to_numpy()
    drawn = np.frombuffer(b"".join(block["drawn"].to_pylist()), "<u2").reshape(len(names), -1)
    bands = np.array(block["bands"].to_pylist(), "int64")
    numbers = {name: k for k, name in enumerate(dict.fromkeys(block["class"].to_pylist()))}
    group = np.array([numbers[name] for name in block["class"].to_pylist()])
    shingles: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def shingles_of(k: int) -> tuple[np.ndarray, np.ndarray]:
        if k not in shingles:
            shingles[k] = weighted_shingles(block["words"][k].values.to_numpy(), weights)
        return shingles[k]

    likely = []
    for a in range(len(names)):
        rest = slice(a + 1, None)
        alike = (drawn[rest] == drawn[a]).mean(1)
        wanted = (alike >= LIKELY) & (group[rest] != group[a]) & ((low == high) | (part[rest] != part[a]))
        for b in (np.flatnonzero(wanted) + a + 1).tolist():
            if bands[a][(bands[a] == bands[b]).argmax()] == key:  # a pair is compared in the first bucket that it shares
                likely.append((-alike[b - a - 1], a, b))
    found = []
    for _, a, b in sorted(likely):
        if group[a] != group[b] and similarity(shingles_of(a), shingles_of(b)) >= SIMILAR:
            group[group == group[b]] = group[a]
            found.append((names[a], names[b]))
    columns = [pa.array([pair[k] for pair in found], pa.binary()) for k in (0, 1)]
    return pa.Table.from_arrays(columns, ["a", "b"])


def written(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """``frame`` as a table in the run's shared folder, so that no later step computes it again."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def texts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, words) of each document: a digest of its words and their hashes."""
    words = F.col("words")
    hashed = F.transform(words, lambda w: F.hash(w))
    return docs.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", F.unhex(F.md5(F.array_join(words, " "))).alias("text_key"), hashed.alias("words")
    )


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each slot, from 1 for words in all documents to 2 for the rarest.

    Counted over all documents; what reaches the driver is one number for each of SLOTS slots.
    """
    words = words_of(F.col("text"))
    slots = F.array_distinct(F.transform(words, lambda w: F.hash(w).bitwiseAND(SLOTS - 1)))
    counted = docs.select(F.explode(slots).alias("slot")).groupBy("slot").count().collect()
    counts = np.zeros(SLOTS)
    for slot, n in counted:
        counts[slot] = n
    most = max(counts.max(), 1) + 1
    return 1 + np.log(most / (1 + counts)) / np.log(most)


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, class) of every node in the links (a, b): the class is the least node that is connected with it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("class")).withColumnRenamed("a", "node"), folder, "0")
    step = 0
    while True:
        step += 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("class").alias("near"))
        moved = labels.join(near.withColumnRenamed("a", "node"), "node")
        moved = moved.select("node", F.col("class").alias("old"), F.least("class", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("class").alias("beyond"))
        found = moved.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("class"))
        found = written(found, folder, str(step))
        labels = found.select("node", "class")
        if found.where("class != old").isEmpty():
            return labels


def open_buckets(buckets: DataFrame, classes: DataFrame | None) -> DataFrame:
    """(key, node, class, size) of the buckets that still hold more than one class."""
    if classes is not None:
        buckets = buckets.select("key", "node").join(classes, "node", "left")
        buckets = buckets.withColumn("class", F.coalesce("class", "node"))
    else:
        buckets = buckets.withColumn("class", F.col("node"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("lo"), F.max("class").alias("hi"))
    return buckets.select("key", "node", "class").join(sizes.where("lo < hi").select("key", "size"), "key")


def leader_pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """(a, b) for each text that has a leader of another class in one of its buckets; the order of leaders changes by turn."""
    order = F.xxhash64("node", F.lit(turn)).alias("order")
    leaders = buckets.groupBy("key").agg(F.min(F.struct(order, "node", "class")).alias("leader"))
    met = buckets.join(leaders, "key").where("class != leader.class")
    return met.groupBy(F.col("node").alias("a")).agg(F.min("leader").alias("leader")).select("a", F.col("leader.node").alias("b"))


def search_blocks(buckets: DataFrame, texts: DataFrame, weights: Broadcast) -> DataFrame:
    """Links (a, b) between classes that share a bucket.

    A bucket of more than BLOCK texts is cut into parts, and each two parts are searched together, so no task holds more
    than two parts.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    members = buckets.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    members = members.select("key", "node", "class", "part", other)
    members = members.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    blocks = members.join(texts.withColumnRenamed("text_key", "node"), "node").groupBy("key", "low", "high")
    return blocks.applyInArrow(lambda block: links_in_block(block, weights.value), "a binary, b binary")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_id, class) of every document; the class id is the least doc_id of the class.

    ``class`` is the least text_key that is linked with it, which also tells classes without ids apart.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    weights = spark.sparkContext.broadcast(word_weights(docs))

    def draw(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            drawn = samples(*weighted_shingles(words, weights.value)) if len(words := text.values.to_numpy()) else None
            found.append(
                {"bands": None, "drawn": None}
                if drawn is None
                else {"bands": band_keys(drawn), "drawn": drawn.astype("<u2").tobytes()}
            )
        return pa.array(found, pa.struct([("bands", pa.list_(pa.int64())), ("drawn", pa.binary())]))

    def compare(first: pa.Array, second: pa.Array) -> pa.Array:
        pairs = ([weighted_shingles(t.values.to_numpy(), weights.value) for t in pair] for pair in zip(first, second))
        return pa.array([similarity(a, b) for a, b in pairs], pa.float64())

    sketch = F.arrow_udf(draw, "struct<bands:array<bigint>,drawn:binary>")("words").alias("sketch")
    sketches = written(texts_of(docs).select("*", sketch).select("doc_id", "text_key", "words", "sketch.*"), folder, "sketches")
    nodes = sketches.where("bands is not null").groupBy(F.col("text_key").alias("node")).agg(F.first("bands").alias("bands"))
    buckets = written(open_buckets(nodes.select("node", F.explode("bands").alias("key")), None), folder, "buckets-0")

    candidates = written(buckets.select(F.col("node").alias("text_key")).distinct(), folder, "candidates")
    few = candidates.count() <= BROADCAST_TEXTS
    texts = sketches.join(F.broadcast(candidates) if few else candidates, "text_key", "left_semi").groupBy("text_key")
    texts = written(texts.agg(*[F.first(c).alias(c) for c in ("words", "bands", "drawn")]), folder, "texts")

    links, classes = [], None
    for turn in range(STAR_ROUNDS + 1):
        if turn < STAR_ROUNDS:
            pairs = leader_pairs(buckets, turn)
            for side in ("a", "b"):
                pairs = pairs.join(texts.select(F.col("text_key").alias(side), F.col("words").alias(f"words_{side}")), side)
            alike = F.arrow_udf(compare, "double")("words_a", "words_b")
            found = pairs.select("a", "b", alike.alias("alike")).where(F.col("alike") >= SIMILAR).select("a", "b")
        else:
            found = search_blocks(buckets, texts, weights)
        links.append(written(found, folder, f"links-{turn}"))
        classes = components(reduce(DataFrame.union, links), f"{folder}/classes-{turn}")
        if turn < STAR_ROUNDS:
            buckets = written(open_buckets(buckets, classes), folder, f"buckets-{turn + 1}")

    labelled = sketches.select("doc_id", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    labelled = labelled.withColumn("class", F.coalesce("class", "text_key"))
    ids = labelled.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(ids, "class").select("doc_id", "text_key", "class_id", "class")


def text_key(text: Column) -> Column:
    """The key that texts with equal words share."""
    return F.unhex(F.md5(F.array_join(words_of(text), " ")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: one with the least id, or any if no document of the class has an id."""
    first = near_duplicate_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    first = first.groupBy("class", "doc_id", "text_key").agg(F.count("*").alias("n"))
    first = first.groupBy("class").agg(F.min(F.struct("text_key", "doc_id", "n")).alias("kept"))
    first = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key"), "kept.n")
    first = written(first, run_dir(docs.sparkSession, "kept_documents"), "first")
    same = F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) & (text_key(F.col("doc.text")) == F.col("kept_key"))
    rows = docs.select(F.struct("*").alias("doc"))
    once = rows.join(first.where("n = 1"), same, "left_semi").select("doc.*")
    repeated = first.where("n > 1")
    if repeated.isEmpty():
        return once
    # Rows that repeat an id and its words: each task leaves one of them before they are shuffled.
    rows = rows.join(repeated, same, "left_semi").groupBy(F.col("doc.doc_id"), text_key(F.col("doc.text"))).agg(F.first("doc").alias("doc"))
    return once.union(rows.select("doc.*"))
