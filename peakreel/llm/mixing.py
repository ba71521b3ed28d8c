"""Mix overlapping sources so that each supplies a target number of words.

A document may belong to several sources. Documents with the same memberships are interchangeable,
so their words are summed per membership pattern and routed to the sources' targets by a
minimum-cost flow in which every further repetition of a pattern's words costs more than the last.
The flow fixes how many whole copies of a pattern are taken; the remainder is filled with documents
in a seeded order.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.tables import broadcast_if_small, read

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 17
BUCKET_BITS = 12


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: dict, max_copies: int = MAX_COPIES) -> dict:
    """Split the sum of all sizes by weight, none above ``max_copies`` times its size; the excess goes to the others."""
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > max_copies * sizes[s]}
        for s in full or free:
            targets[s] = float(max_copies * sizes[s]) if full else weights[s] * unit
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def route(patterns: dict[tuple, int], targets: dict, max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words to take of each membership pattern, by successive cheapest augmenting paths.

    The n-th copy of a pattern costs n - 1 per word, so words are repeated only where a target
    cannot be met otherwise, and repetition is spread evenly.
    """
    arcs, out = [], defaultdict(list)

    def arc(a, b, room, cost):
        out[a].append(len(arcs))
        arcs.append([b, room, cost])
        out[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    for pattern, size in patterns.items():
        for copy in range(max_copies):
            arc("from", ("pattern", pattern), size, copy)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), max_copies * size, 0)
    for source, target in targets.items():
        arc(("source", source), "to", round(target), 0)
    while True:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in out[node]:
                to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    queue.append(to)
        if "to" not in via:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    return {p: sum(arcs[i ^ 1][1] for i in out["from"] if arcs[i][0] == ("pattern", p)) for p in patterns}


def copies(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """Decide for each membership pattern how often its documents are taken.

    ``sized`` has ``pattern`` (JSON array of source names), ``size`` (words) and ``draw`` (the
    document's seeded hash). Sources in code point order, null last, get ``weights`` in turn.
    Returns one row per pattern: ``pattern``, ``whole`` (copies of every document), ``last_draw``
    (documents up to this draw are taken once more), and for single-source patterns
    ``source_size`` and ``target``. Patterns and sources are a table of the mix's settings, small
    enough for the driver; documents are not collected.
    """
    totals = {r.pattern: r.size for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    members = {p: tuple(dict.fromkeys(json.loads(p))) for p in totals}
    sizes = defaultdict(int)
    for p, size in totals.items():
        for source in members[p]:
            sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weighed = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = share_targets(sizes, weighed, max_copies)
    merged = defaultdict(int)
    for p, size in totals.items():
        merged[members[p]] += size
    taken = route(dict(merged), targets, max_copies)
    rows = []
    for p, size in totals.items():
        words = taken[members[p]] * size // merged[members[p]] if size else 0
        alone = members[p][0] if len(members[p]) == 1 else None
        known = len(members[p]) == 1
        rows.append((p, words // size if size else 0, words % size if size else 0,
                     sizes[alone] if known else None, targets[alone] if known else None))
    spark = sized.sparkSession
    plan = spark.createDataFrame(rows, "pattern string, whole long, rest long, source_size long, target double")

    # The rest is cut in two steps: whole hash buckets first, then documents of the one bucket it ends in.
    bucket = F.shiftrightunsigned("draw", 63 - BUCKET_BITS)
    sums = sized.groupBy("pattern", bucket.alias("bucket")).agg(F.sum("size").alias("size")).join(broadcast_if_small(plan), "pattern")
    running = F.expr("sum(size) over (partition by pattern order by bucket)")
    ends = sums.withColumn("until", running).where("rest > 0 AND until > rest AND until - size <= rest").select("pattern", "bucket", (F.col("rest") - F.col("until") + F.col("size")).alias("open"))
    inside = sized.withColumn("bucket", bucket).join(broadcast_if_small(ends.checkpoint()), ["pattern", "bucket"])
    inside = inside.withColumn("until", F.expr("sum(size) over (partition by pattern, bucket order by draw)"))
    draws = inside.groupBy("pattern", "bucket").agg(F.max(F.when(F.expr("2 * until - size <= 2 * open"), F.col("draw"))).alias("draw"))
    before = F.shiftleft(F.col("bucket").cast("long"), 63 - BUCKET_BITS) - 1
    last = draws.select("pattern", F.coalesce("draw", before).alias("last_draw"))
    return plan.join(last, "pattern", "left").drop("rest").checkpoint()


def draw(key: Column, seed: int = SEED) -> Column:
    """A document's place in the seeded order: 63 random bits fixed by its key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def _taken() -> Column:
    return F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def mix(docs: DataFrame, members: Column | None = None, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
        seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged.

    ``members`` is an array of source names (default: the single ``source``). Documents are drawn by
    ``doc_id``, so rows that repeat an id are taken together; null texts have no words.
    """
    pattern = F.to_json(F.array("source") if members is None else F.array_sort(members))
    rows = docs.select(F.struct(*docs.columns).alias("row"), pattern.alias("pattern"), draw(F.col("doc_id"), seed).alias("draw"))
    sized = docs.select(pattern.alias("pattern"), n_words().alias("size"), draw(F.col("doc_id"), seed).alias("draw")).checkpoint()
    plan = broadcast_if_small(copies(sized, weights, max_copies, seed))
    taken = rows.join(plan, "pattern").withColumn("n", _taken()).where("n > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, n)")).alias("n")).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes."""
    docs = read(spark, root, "documents")
    sized = docs.select("doc_id", F.to_json(F.array("source")).alias("pattern"), n_words().alias("size"), draw(F.col("doc_id")).alias("draw")).checkpoint()
    plan = broadcast_if_small(copies(sized))
    return sized.join(plan, "pattern").select("doc_id", "size", "source_size", "target", (F.col("size") * _taken()).alias("taken"))
