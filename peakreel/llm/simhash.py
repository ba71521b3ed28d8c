"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

A fingerprint sets each of its 64 bits to the majority over the hashes of a text's word shingles.
Two fingerprints that differ in at most two bits differ in at most one bit in one of their two
32-bit halves. Every fingerprint is therefore indexed under each half as it is and under each half
with one bit left out; fingerprints that share a key are compared. Keys shared by more than two
fingerprints are not expanded into pairs: their fingerprints are matched through the values one bit
away from each, which any two within two bits have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.components import components
from peakreel.llm.tables import read

SHINGLE = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        counts += np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle: int = SHINGLE, text: str = "text") -> DataFrame:
    """The columns named in ``keep`` as the struct ``row``, with each text's ``fp`` (long)."""
    kept = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            fps = pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), fps], ["row", "fp"])

    return kept.mapInArrow(run, kept.select("row", F.lit(0).cast("long").alias("fp")).schema)


def close_links(fps: DataFrame) -> DataFrame:
    """Links (``u``, ``v``) that join exactly the values of ``fp`` reachable in steps of at most two bits.

    ``fps`` holds distinct values. Work and output grow with their number, not with the number of close pairs.
    """
    keys = []
    for half in (0, 1):
        part = F.shiftrightunsigned("fp", 32 * half).bitwiseAND((1 << 32) - 1)
        tag = half << 40
        keys.append(part.bitwiseOR(F.lit(tag).cast("long")))
        keys += [part.bitwiseAND(((1 << 32) - 1) ^ (1 << j)).bitwiseOR(F.lit(tag | (j + 1) << 33).cast("long")) for j in range(32)]
    index = fps.select("fp", F.explode(F.array(*keys)).alias("key"))
    buckets = index.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("u"), F.max("fp").alias("v")).where("n > 1").checkpoint()
    pairs = buckets.where("n = 2").where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_BITS).select("u", "v")
    crowded = index.join(buckets.where("n > 2").select("key"), "key", "left_semi").select("fp").distinct()
    near = F.array("fp", *(F.col("fp").bitwiseXOR(F.lit(1 << j if j < 63 else -(1 << 63)).cast("long")) for j in range(64)))
    around = crowded.select("fp", F.explode(near).alias("near"))
    lowest = around.groupBy("near").agg(F.min("fp").alias("v"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionByName(around.join(lowest, "near").where("fp != v").select(F.col("fp").alias("u"), "v")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every document and group those linked by chains of close fingerprints.

    Returns ``doc_id``, ``fp``, ``root`` (the group's smallest fingerprint) and ``component_id`` (its
    smallest ``doc_id``; null if all are null), one row per input row. Null and blank texts have
    fingerprint 0 and group together. The index is built for two bits, so ``max_bits`` must be 2.
    """
    if max_bits != MAX_BITS:
        raise ValueError("the fingerprint index is built for max_bits = 2")
    marked = fingerprints(docs, ["doc_id"], shingle).select("row.doc_id", "fp").checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("low")).checkpoint()
    roots = components(close_links(distinct.select("fp"))).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    lows = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return marked.join(rooted.join(lows, "root").select("fp", "root", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group, that of its smallest ``doc_id``; columns unchanged.

    If that id repeats within the group, the row with the smallest fingerprint stays, once.
    """
    grouped = near_duplicates(docs, shingle, max_bits).where("doc_id <=> component_id")
    chosen = grouped.groupBy("root").agg(F.min("fp").alias("fp"), F.first("component_id").alias("id")).select("fp", "id")
    rows = fingerprints(docs, docs.columns, shingle).withColumn("doc_id", F.col("row.doc_id"))
    kept = rows.join(chosen.withColumnRenamed("fp", "chosen_fp"), (F.col("fp") == F.col("chosen_fp")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return kept.dropDuplicates(["fp", "doc_id"]).select("row.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document of ``documents``."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
