"""Near-duplicate embeddings: all pairs of a label whose cosine reaches a threshold.

Vectors are turned to their principal axes, so the first few dimensions carry most of a product.
Tiles of vectors are compared with each other: products are summed axis by axis in blocks, the rest
of a product is bounded by the norms of what is left, and pairs that can't reach the threshold any
more are dropped. Tiles that lie too far apart along the first axis are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.components import components
from peakreel.llm.tables import read

THRESHOLD = 0.93
TILE = 2048
BLOCKS = (4, 12, 32)
SLACK = 1e-9  # rounding of rotated products; survivors are decided on the original vectors


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Orthonormal axes by falling variance of the unit vectors, for each dimension that occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for d in np.unique(sizes).tolist():
                x = _matrix(batch.column(0).filter(pa.array(sizes == d)))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                sums[d] = sums.get(d, 0) + x.T @ x
        for d, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d * d, d, np.int32)), pa.array(np.arange(d * d, dtype=np.int32)), pa.array(total.ravel())], ["d", "i", "x"])

    cells = vectors.select("embedding").mapInArrow(run, "d int, i int, x double").groupBy("d", "i").agg(F.sum("x").alias("x")).collect()
    spread = {d: np.zeros(d * d) for d in {c.d for c in cells}}
    for c in cells:
        spread[c.d][c.i] = c.x
    return {d: np.linalg.eigh(x.reshape(d, d))[1][:, ::-1] for d, x in spread.items()}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of ``a`` and ``b`` with a cosine of at least ``threshold``."""
    norms = [np.linalg.norm(x, axis=1) for x in (a, b)]
    turned = [x / n[:, None] @ axes for x, n in zip((a, b), norms, strict=True)]
    tails = [np.sqrt(np.cumsum((x * x)[:, ::-1], 1)[:, ::-1]) for x in turned]
    first, d = BLOCKS[0], axes.shape[1]
    sums = turned[0][:, :first] @ turned[1][:, :first].T
    bound = np.outer(tails[0][:, first], tails[1][:, first]) if first < d else 0.0
    i, j = np.nonzero(sums + bound >= threshold - SLACK)
    sums = sums[i, j]
    for begin, end in zip(BLOCKS, (*BLOCKS[1:], d), strict=True):
        if begin < d:
            end = min(end, d)
            sums = sums + np.einsum("ij,ij->i", turned[0][i, begin:end], turned[1][j, begin:end])
            rest = tails[0][i, end] * tails[1][j, end] if end < d else 0.0
            on = sums + rest >= threshold - SLACK
            i, j, sums = i[on], j[on], sums[on]
    exact = np.einsum("ij,ij->i", a[i], b[j]) / (norms[0][i] * norms[1][j])
    return i[exact >= threshold], j[exact >= threshold]


def compare_tiles(table: pa.Table, axes: dict[int, np.ndarray], threshold: float) -> pa.Table:
    """Links within one tile, or between two: per vector, copies linked to and the smallest id it hangs together with."""
    ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
    x, own = _matrix(table.column("embedding")), table.column("side").to_numpy()
    one_tile = table.column("a")[0] == table.column("b")[0]
    sides = [np.flatnonzero(own == s) for s in ((0, 0) if one_tile else (0, 1))]
    found = [[], []]
    for k in range(0, len(sides[0]), 512):
        i, j = close_pairs(x[sides[0][k:k + 512]], x[sides[1]], axes[x.shape[1]], threshold) if len(sides[1]) else (np.zeros(0, int),) * 2
        found[0].append(sides[0][k:k + 512][i])
        found[1].append(sides[1][j])
    i, j = (np.concatenate(f) if f else np.zeros(0, int) for f in found)
    i, j = (i[i != j], j[i != j])
    if not one_tile:
        i, j = np.concatenate((i, j)), np.concatenate((j, i))
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    linked, heads = np.unique(i, return_index=True)
    low, before = ids.copy(), None
    while len(linked) and (before is None or (low != before).any()):
        before = low.copy()
        low[linked] = np.minimum(low[linked], np.minimum.reduceat(low[j], heads))
    n = np.bincount(i, copies[j], len(ids)).astype(np.int64)
    return pa.table({"id": ids[linked], "n": n[linked], "low": low[linked]})


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Count each vector's links and find its group.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of float or double) and ``label``. Vectors
    link if their labels are equal and their cosine reaches ``threshold`` (above 0). Returns ``vec_id``,
    ``n_links``, ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that is its own),
    one row per input row. Equal vectors are compared once and counted as often as they occur. Vectors
    that are null, empty, zero, or hold null or non-finite components, have a null label or a null id
    link with nothing.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = F.coalesce((size > 0) & (size < float("inf")), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.col("embedding"), "label", usable.alias("usable"))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    axes = principal_axes(distinct)
    width = float(np.sqrt(2 - 2 * threshold)) + SLACK

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [float(np.dot(v, axes[len(v)][:, 0]) / np.linalg.norm(v)) for v in (np.array(e, float) for e in batch.column("embedding").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.floor(np.array(first) / width).astype(np.int32))], [*batch.schema.names, "band"])

    # Only neighbouring bands along the first axis can hold close vectors. A full band is split into tiles.
    banded = distinct.mapInArrow(along, distinct.withColumn("band", F.lit(0)).schema).withColumn("d", F.size("embedding"))
    place = ["label", "d", "band"]
    tiles = banded.groupBy(place).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).checkpoint()
    tiled = banded.join(tiles, place).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")).drop("tiles")
    near = tiled.select("*", F.explode(F.expr("sequence(band - 1, band + 1)")).alias("other_band")).join(
        tiles.withColumnRenamed("band", "other_band"), ["label", "d", "other_band"])
    mine, other = F.struct("band", "tile"), F.struct(F.col("other_band").alias("band"), F.col("other_tile").alias("tile"))
    pairs = near.withColumn("other_tile", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        "id", "copies", "embedding", "label", "d", F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b"), (mine > other).cast("int").alias("side"))
    found = pairs.groupBy("label", "d", "a", "b").applyInArrow(lambda t: compare_tiles(t, axes, threshold), "id long, n long, low long").checkpoint()

    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("id").alias("u"), F.col("low").alias("v"))).withColumnRenamed("node", "id")
    groups = distinct.join(links, "id", "left").join(roots, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings``."""
    return link_vectors(read(spark, root, "embeddings"))
