"""Near-duplicate documents by MinHash bands, sequential Bayesian comparison and an exact check of the survivors.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least the threshold.

1. Each document gets its set size, a digest of the set and a signature of one byte of each of 520 minima. Equal sets
   form one class and only one document of a class goes on.
2. The first half of a signature is cut into 52 bands of 5. A pair at similarity 0.75 misses all bands with
   probability 1e-6.
3. Within a band value, documents are compared with one pivot, not with each other. The first document as pivot of a
   few bands already joins most of a group. From then on only band values that hold several components count: first with
   another pivot in each, then in blocks of bounded size, where everything still apart is compared across.
4. Signatures of a pair are compared 20 values at a time. The pair goes as soon as the posterior probability that it
   reaches the threshold falls below `MISS`; survivors are checked on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.blocks import facing_blocks
from sensorcast.llm.components import connected_components
from sensorcast.llm.storage import drop_stored, stored, table
from sensorcast.llm.words import NOT_SPACE, Words, mix, pieces, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 52, 5
#: Minima in a signature: those of the bands, and as many again to tell apart pairs just below the threshold.
HASHES = 2 * BANDS * BAND_ROWS
#: Bands whose pivots are compared first. A document gets as many partners at most, however large its group is.
FIRST_BANDS = 6
BATCH = 20
MISS = 1e-5
#: Documents of one band value that are compared with as many others at once.
BLOCK = 256

_random = np.random.default_rng(7)
_XOR = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_MULTIPLY = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text of fewer words is one shingle, none without words."""
    words = Words(texts, NOT_SPACE)
    windows = window_hashes(words.hashes, SHINGLE_WORDS)
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        n = end - begin
        if n >= SHINGLE_WORDS:
            yield np.unique(windows[begin : end - SHINGLE_WORDS + 1])
        else:
            yield window_hashes(words.hashes[begin:end], n) if n else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte of the minimum of each hash function over the set; different minima share it once in 256 times."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 8192):
        np.minimum(out, ((short[None, i : i + 8192] ^ _XOR) * _MULTIPLY).min(axis=1), out=out)
    return (out * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column("text")):
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(texts):
                sizes.append(len(shingles))
                digests.append(np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes())
                signatures.append(signature(shingles).tobytes())
            yield pa.record_batch(
                [batch.column("doc_id").slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"],
            )


def fewest_matches(n: int, threshold: float) -> int:
    """Matches among n comparisons that keep the posterior chance of reaching the threshold at `MISS` or more.

    With a uniform prior, m matches of n give a Beta(m + 1, n - m + 1) posterior, whose upper tail at the threshold
    is the chance of at most m successes in n + 1 trials.
    """
    tail, m = 0.0, -1
    while tail < MISS:
        m += 1
        tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
    return m


def similar_rows(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signatures left[a], right[b] may belong to similar sets, and their number of matches."""
    rows, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for begin, least in zip(range(0, HASHES, BATCH), _NEEDED, strict=True):
        part = slice(begin, begin + BATCH)
        matches[rows] += (left[a[rows], part] == right[b[rows], part]).sum(axis=1)
        rows = rows[matches[rows] >= least]
    return rows, matches[rows]


_NEEDED = [fewest_matches(n, SIMILAR_PERCENT / 100) for n in range(BATCH, HASHES + 1, BATCH)]


def _signatures(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures may belong to similar sets, with the number of matches."""
    for batch in batches:
        each = np.arange(batch.num_rows)
        rows, matches = similar_rows(_signatures(batch.column("sig_a").to_pylist()), _signatures(batch.column("sig_b").to_pylist()), each, each)
        yield pa.record_batch([batch.column("a").take(pa.array(rows)), batch.column("b").take(pa.array(rows)), pa.array(matches)], ["a", "b", "matches"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar pairs between two blocks of a band value, of documents that are in different components."""
    for batch in batches:
        for left, right, same in zip(batch.column("left"), batch.column("right"), batch.column("same").to_pylist(), strict=True):
            left = left.values
            right = left if same else right.values
            (x, nx, cx), (y, ny, cy) = ([side.field(f).to_numpy() for f in ("rep", "n_shingles", "component")] for side in (left, right))
            apart = (cx[:, None] != cy) & (100 * np.minimum(nx[:, None], ny) >= SIMILAR_PERCENT * np.maximum(nx[:, None], ny))
            if same:
                apart &= x[:, None] < y
            a, b = np.nonzero(apart)
            if len(a):
                one, two = (_signatures(side.field("signature").to_pylist()) for side in (left, right))
                rows, _ = similar_rows(one, two, a, b)
                # A pair that shares several bands is reported by the first.
                equal = (one[a[rows], : BANDS * BAND_ROWS] == two[b[rows], : BANDS * BAND_ROWS]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
                rows = rows[equal.argmax(axis=1) == left.field("band")[0].as_py()] if len(rows) else rows
                x, y = x[a[rows]], y[b[rows]]
                yield pa.record_batch([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole shingle sets reach the threshold."""
    for batch in batches:
        a, b = batch.column("a"), batch.column("b")
        linked, known = [], {}
        for row, (x, y) in enumerate(zip(batch.column("text_a"), batch.column("text_b"), strict=True)):
            x, y = x.as_py(), y.as_py()
            if y not in known:
                known = {y: next(shingle_sets([y.encode()]))}
            one, two = next(shingle_sets([x.encode()])), known[y]
            both = np.intersect1d(one, two, assume_unique=True).size
            if 100 * both >= SIMILAR_PERCENT * (len(one) + len(two) - both):
                linked.append(row)
        yield pa.record_batch([a.take(pa.array(linked, pa.int64())), b.take(pa.array(linked, pa.int64()))], ["a", "b"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are near copies of each other.

    documents: doc_id (bigint) and text (string); other columns are ignored.
    Returns one row per input row: doc_id, n_shingles, component_id (smallest doc_id reachable by links, itself
    included) and kept (doc_id = component_id).

    A null, empty or blank text has no shingles and is linked with nothing. Rows that repeat a doc_id share its
    component. A null doc_id is linked with nothing, has a null component and is kept. An empty table gives none.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = stored(docs.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, digest binary, signature binary"), "near_duplicates")
    with_words = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(with_words.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "near_duplicates")
    copies = with_words.join(classes.select("digest", "n_shingles", "rep"), ["digest", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("rep").alias("b")).where("a <> b")

    # One row per document and band, for bands that at least two classes share.
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * BAND_ROWS + 1, F.lit(BAND_ROWS))))
    bucketed = classes.select("rep", "n_shingles", F.posexplode(bands).alias("band", "bucket"))
    pivots = bucketed.groupBy("bucket").agg(F.min(F.struct("rep", "n_shingles")).alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(bucketed.join(pivots, "bucket"), "near_duplicates")

    # Texts of the documents that can still be linked, so that later joins don't move the whole corpus.
    in_question = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = stored(docs.join(in_question, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text")), "near_duplicates")

    # The likeliest partner of each document joins most of a group.
    likely = stored(_likely_pairs(_with_pivot(members.where(F.col("band") < FIRST_BANDS)), classes), "near_duplicates")
    links = [stored(_confirmed(likely.groupBy("a").agg(F.max_by("b", "matches").alias("b")), texts), "near_duplicates")]

    # Then all pivots of band values whose documents are not yet in one component.
    apart_first = stored(_mixed(members, connected_components(links[0])), "near_duplicates")
    pivots = apart_first.groupBy("bucket").agg(F.min_by(F.struct("rep", "n_shingles", "component"), F.xxhash64("rep", "bucket")).alias("pivot"))
    stars = _with_pivot(apart_first.drop("pivot").join(pivots, "bucket").where("component <> pivot.component"))
    links.append(stored(_confirmed(_likely_pairs(stars, classes), texts), "near_duplicates"))

    # What pivots left apart within a band value is compared block by block.
    apart = _mixed(members, connected_components(reduce(DataFrame.unionByName, links))).join(classes.select("rep", "signature"), "rep")
    facing = facing_blocks(apart, "bucket", "rep", ["rep", "n_shingles", "band", "component", "signature"], BLOCK)
    across = facing.select("left", "right", "same").mapInArrow(_compare_blocks, "a bigint, b bigint").distinct().join(stars, ["a", "b"], "left_anti")
    links.append(stored(_confirmed(across, texts), "near_duplicates"))

    component = connected_components(reduce(DataFrame.unionByName, [copies, *links]))
    for used in (classes, members, likely, apart_first, texts, *links):
        drop_stored(used)
    return (
        described.select("doc_id", "n_shingles")
        .join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _with_pivot(members: DataFrame) -> DataFrame:
    """Each member with its pivot as a pair (a, b), each pair once, if their set sizes allow a link."""
    pairs = members.selectExpr("rep AS x", "pivot.rep AS y", "n_shingles AS nx", "pivot.n_shingles AS ny")
    pairs = pairs.where("x <> y").where(f"100 * least(nx, ny) >= {SIMILAR_PERCENT} * greatest(nx, ny)")
    return pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def _mixed(members: DataFrame, component: DataFrame) -> DataFrame:
    """Members of the band values that hold several components, with their component and the size of the band value (n)."""
    placed = members.join(component.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mixed = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
    return placed.join(mixed.select("bucket", "n"), "bucket")


def _likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) that survive the comparison of their signatures."""
    a = classes.select(F.col("rep").alias("a"), F.col("signature").alias("sig_a"))
    b = classes.select(F.col("rep").alias("b"), F.col("signature").alias("sig_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "sig_a", "sig_b").mapInArrow(_compare, "a bigint, b bigint, matches bigint")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose texts are similar when their whole sets are compared."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a bigint, b bigint")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(table(spark, tables_dir, "documents"))
