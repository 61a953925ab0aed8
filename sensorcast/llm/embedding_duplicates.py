"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their inner product exceeds a threshold. Directions are structured: each
is the pair of a codeword for the first and one for the second half of the rotated vector. The inner products of the
halves add up, so the few filters that a vector passes are listed without trying the millions of others. Similar
vectors share a filter almost surely, unrelated ones hardly ever.

Vectors that meet in a filter are first compared by 256 signs of random projections. Those that may be similar form
clusters, and within a cluster all vectors are compared exactly, in blocks of bounded size. A block gives each of its
vectors the number of its links and the smallest vector that it reaches, not the pairs, so the output stays in
proportion to the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.blocks import facing_blocks
from sensorcast.llm.components import connected_components
from sensorcast.llm.storage import stored, table

SIMILAR = 0.9
#: Independent codes, codewords for each half, and the inner product that a filter asks for.
CODES, CODEWORDS, CAP = 12, 1024, 0.5
#: Shorter vectors are filled up with zeros, which changes no inner product.
LEAST_DIMENSIONS = 64
BLOCK = 512
#: Signs that may differ. At the similarity asked for 37 of the 256 do on average; more than 68 once in 10 million pairs.
SIGNS, UNLIKE = 256, 68
#: Pairs compared at once within a task.
PAIRS = 1 << 20


def _directions(dimensions: int, code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotation and codewords of one code; the same in every task."""
    random = np.random.default_rng([dimensions, code])
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    halves = []
    for size in (dimensions // 2, dimensions - dimensions // 2):
        words = random.normal(size=(CODEWORDS, size))
        halves.append(words / np.linalg.norm(words, axis=1, keepdims=True) / np.sqrt(2))
    return rotation, halves[0], halves[1]


def passed_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """Numbers of the filters that each unit vector passes."""
    if vectors.shape[1] < LEAST_DIMENSIONS:
        vectors = np.pad(vectors, ((0, 0), (0, LEAST_DIMENSIONS - vectors.shape[1])))
    # An inner product with a random direction shrinks with the root of the dimensions.
    cap = CAP * np.sqrt(LEAST_DIMENSIONS / vectors.shape[1])
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for code in range(CODES):
        rotation, first, second = _directions(vectors.shape[1], code)
        turned = vectors @ rotation
        half = first.shape[1]
        a, b = turned[:, :half] @ first.T, turned[:, half:] @ second.T
        order = np.argsort(b, axis=1)
        for row, (x, y, by) in enumerate(zip(a, b, order, strict=True)):
            begin = np.searchsorted(y[by], cap - x)
            counts = CODEWORDS - begin
            left = np.repeat(np.arange(CODEWORDS), counts)
            right = by[np.arange(len(left)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)]
            found[row].append((code * CODEWORDS + left) * CODEWORDS + right)
    return [np.concatenate(f) for f in found]


def signs(vectors: np.ndarray) -> np.ndarray:
    """Signs of random projections of each vector, as whole numbers."""
    projections = np.random.default_rng([vectors.shape[1], CODES]).normal(size=(vectors.shape[1], SIGNS))
    return np.packbits(vectors @ projections > 0, axis=1).view(np.int64)


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision, with their filters; vectors without a direction are left out."""
    for batch in batches:
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for row, values in enumerate(batch.column("embedding").to_pylist()):
            vector = np.array([np.nan if v is None else v for v in values or []], np.float64)
            if len(vector) and np.isfinite(vector).all() and vector.any():
                vector = vector / np.abs(vector).max()
                by_length.setdefault(len(vector), []).append((row, vector / np.linalg.norm(vector)))
        for length, found in by_length.items():
            for i in range(0, len(found), 1000):
                rows, vectors = zip(*found[i : i + 1000], strict=True)
                # Vectors of different lengths never meet.
                filters = [f + length * CODES * CODEWORDS**2 for f in passed_filters(np.array(vectors))]
                yield pa.record_batch(
                    [*(batch.column(c).take(pa.array(rows)) for c in ("id", "copies")), pa.array([v.tobytes() for v in vectors]), pa.array(signs(np.array(vectors)).tolist(), pa.list_(pa.int64())), pa.array(filters, pa.list_(pa.int64()))],
                    ["id", "copies", "unit", "signs", "filters"],
                )


def _members(column: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """The members of all blocks of a batch in a row, and where those of each block begin and the last ones end."""
    return column.flatten(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))


def _similar_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie vectors that meet in a filter and may be similar to the smallest one that they reach within the blocks."""
    for batch in batches:
        (left, begins), (right, others) = _members(batch.column("left")), _members(batch.column("right"))
        same = np.array(batch.column("same").to_pylist(), bool)
        # Members of the right blocks follow those of the left ones.
        begin_x, n_x = begins[:-1], np.diff(begins)
        begin_y, n_y = np.where(same, begin_x, len(left) + others[:-1]), np.where(same, n_x, np.diff(others))
        ids = np.concatenate([left.field("id").to_numpy(), right.field("id").to_numpy()])
        bits = np.concatenate([m.field("signs").flatten().to_numpy() for m in (left, right)]).view(np.uint64).reshape(-1, SIGNS // 64)
        root, n_pairs = ids.copy(), n_x * n_y
        for rows in np.split(np.arange(len(same)), np.flatnonzero(np.diff(np.cumsum(n_pairs) // PAIRS)) + 1):
            n = n_pairs[rows]
            row = np.repeat(rows, n)
            pair = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            x, y = begin_x[row] + pair // n_y[row], begin_y[row] + pair % n_y[row]
            alike = np.flatnonzero(np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1) <= UNLIKE)
            x, y, last = x[alike], y[alike], None
            while last is None or (last != root).any():
                last = root.copy()
                np.minimum.at(root, x, root[y])
                np.minimum.at(root, y, root[x])
        ties = np.unique(np.stack([ids, root], axis=1)[ids != root], axis=0)
        yield pa.record_batch([pa.array(ties[:, 0]), pa.array(ties[:, 1])], ["a", "b"])


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links between the facing blocks of a cluster."""
    for batch in batches:
        for left, right, same in zip(batch.column("left"), batch.column("right"), batch.column("same").to_pylist(), strict=True):
            left = left.values
            right = left if same else right.values
            (ids_x, copies_x, x), (ids_y, copies_y, y) = ((m.field("id").to_numpy(), m.field("copies").to_numpy(), m.field("unit").to_pylist()) for m in (left, right))
            if not len(x) or not len(y):
                continue
            links = np.frombuffer(b"".join(x), np.float64).reshape(len(x), -1) @ np.frombuffer(b"".join(y), np.float64).reshape(len(y), -1).T >= SIMILAR
            if same:
                np.fill_diagonal(links, False)
            root_x, root_y = _roots(links, ids_x, ids_y)
            yield pa.record_batch([pa.array(ids_x), pa.array(links @ copies_y), pa.array(root_x)], ["id", "n_links", "root"])
            if not same:
                yield pa.record_batch([pa.array(ids_y), pa.array(copies_x @ links), pa.array(root_y)], ["id", "n_links", "root"])


def _roots(links: np.ndarray, ids_x: np.ndarray, ids_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column reaches by the links."""
    x, y, last = ids_x.copy(), ids_y.copy(), None
    most = np.iinfo(np.int64).max
    while last is None or (last != x).any():
        last = x
        y = np.minimum(y, np.where(links, x[:, None], most).min(axis=0))
        x = np.minimum(x, np.where(links, y, most).min(axis=1))
    return x, y


def near_duplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Link vectors whose cosine similarity is SIMILAR or more.

    embeddings: vec_id (bigint) and embedding (array of numbers); other columns are ignored. Returns one row per input
    row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable by links, itself
    included) and kept (vec_id = component_id).

    Vectors that are null, empty, zero or hold a null or non-finite number link with nothing, nor do vectors of
    different lengths. Copies of a vector are compared once and counted as links of each other. Rows without an id link
    with nothing and are kept.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).withColumn("digest", F.sha2(F.to_json(F.struct("embedding")), 256))
    classes = vectors.where("vec_id IS NOT NULL").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    passed = stored(
        classes.select("id", "copies", "embedding").mapInArrow(_normalised, "id bigint, copies bigint, unit binary, signs array<bigint>, filters array<bigint>"), "embedding_duplicates"
    )

    # Only filters where several vectors meet matter.
    entries = passed.select("id", "signs", F.explode("filters").alias("filter"))
    meeting = entries.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    ties = facing_blocks(entries.join(meeting, "filter"), "filter", "id", ["id", "signs"], BLOCK).mapInArrow(_similar_signs, "a bigint, b bigint").distinct()

    clusters = stored(connected_components(ties), "embedding_duplicates")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = clusters.join(sizes, "component").withColumnRenamed("node", "id").join(passed.select("id", "copies", "unit"), "id")
    linked = stored(facing_blocks(members, "component", "id", ["id", "copies", "unit"], BLOCK).mapInArrow(_link_blocks, "id bigint, n_links bigint, root bigint"), "embedding_duplicates")

    component = connected_components(linked.selectExpr("id AS a", "root AS b"))
    counts = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    # Copies of a vector are linked if it has a direction at all.
    found = (
        classes.select("digest", "id", "copies")
        .join(passed.select("id"), "id")
        .join(counts, "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left")
        .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    of_row = F.when(F.col("vec_id").isNotNull(), F.col("digest"))
    return (
        vectors.select("vec_id", of_row.alias("digest"))
        .join(found, "digest", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicate_embeddings(table(spark, tables_dir, "embeddings"))
