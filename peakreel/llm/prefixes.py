"""Build the trie of all conversation prefixes, with totals for every subtree.

The trie is built by the recursion of van Emde Boas layouts. Sequences are cut at half of their greatest
depth. Each cut prefix gets a name; the upper halves form one trie, and the lower halves form a forest
under each name. All of them are cut again at once, until every piece is a single turn, that is, a node.
Equal pieces are merged at every cut, so a conversation that occurs a million times is cut up once.

Totals are grafted upward along the same cuts: what hangs under a cut prefix is summed up from small to
large pieces, and then handed to all nodes on the way up, from large to small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT = ""
ID_BLOCK = 1 << 16  # ids handed on as one text


def _name(text: Column) -> Column:
    return F.left(F.sha2(text, 256), F.lit(32))


def _cut(pieces: DataFrame, height: int) -> DataFrame:
    """Cut pieces of up to twice ``height`` turns into upper and lower halves, and merge equal ones.

    ``below`` names the prefix that a piece of full height ends with; ``ending`` names the whole
    conversation if the piece holds its last turn.
    """
    size = F.size("turns")
    upper = F.slice("turns", F.lit(1), F.lit(height))
    prefix = F.when(size >= height, _name(F.concat_ws(",", "top", F.transform(upper, lambda t: t["name"]))))
    halves = F.array(
        F.struct("top", "depth", upper.alias("turns"), prefix.alias("below"), F.when(size <= height, F.col("ending")).alias("ending")),
        F.struct(prefix.alias("top"), (F.col("depth") + height).alias("depth"), F.slice("turns", F.lit(height + 1), F.lit(height)).alias("turns"),
                 "below", "ending"))
    return (pieces.select("n_convs", "conv_id", F.explode(F.filter(halves, lambda h: F.size(h["turns"]) > 0)).alias("half"))
            .select("half.*", "n_convs", "conv_id").groupBy("top", "depth", "turns", "below")
            .agg(F.max("ending").alias("ending"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))


def _ids_sha256(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (ascending) of each ``ending``; no task holds more than some blocks of ids."""
    blocks = members.groupBy("ending", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["ending"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key == ending:
                    state.update(b",")
                else:
                    if state:
                        done.append((ending, state.hexdigest()))
                    ending, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"ending": [k for k, _ in done], "ends_sha256": [h for _, h in done]}, schema)
        if state:
            yield pa.RecordBatch.from_pydict({"ending": [ending], "ends_sha256": [state.hexdigest()]}, schema)

    schema = pa.schema([("ending", pa.string()), ("ends_sha256", pa.string())])
    return blocks.repartition("ending").sortWithinPartitions("ending", "block").mapInArrow(digest, "ending string, ends_sha256 string")


def _subtree_totals(nodes: DataFrame, links: list[DataFrame], totals: list[str]) -> DataFrame:
    """Sum the columns ``totals`` over each node's descendants, itself left out; nodes without any may be missing.

    ``links[k]`` leads from every node whose depth is a multiple of 2^k to its ancestor 2^k turns above.
    """
    def sums(df: DataFrame) -> DataFrame:
        return df.groupBy("name", "depth").agg(*(F.sum(c).alias(c) for c in totals))

    # Under each node at a multiple of 2^k: the sum over the next 2^k levels.
    under = [sums(nodes.where("depth > 0").select(F.col("parent").alias("name"), (F.col("depth") - 1).alias("depth"), *totals)).checkpoint()]
    for k, link in enumerate(links):
        lower = F.col("depth") % (2 << k) != 0
        moved = under[-1].join(link, "name", "left").select(
            F.when(lower, F.col("top")).otherwise(F.col("name")).alias("name"), F.when(lower, F.col("depth") - (1 << k)).otherwise(F.col("depth")).alias("depth"), *totals)
        under.append(sums(moved).checkpoint())
    # Hand each sum to the nodes from the cut up to the top of the upper piece, halving the way each time.
    whole = under.pop()
    given = whole.where("depth > 0")
    for k in reversed(range(len(links))):
        halfway = given.join(links[k], "name").select(
            F.explode(F.array(F.struct("name", "depth"), F.struct(F.col("top").alias("name"), (F.col("depth") - (1 << k)).alias("depth")))).alias("at"), *totals)
        given = sums(halfway.select("at.*", *totals).unionByName(under[k].where(F.col("depth") % (2 << k) != 0)))
    return given.unionByName(whole.where("depth = 0")).select("name", *totals)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, from the empty one at depth 0.

    ``conversations`` has ``conv_id`` (long, one row each) and ``turns``, an array of (role, text). Returns

    - ``conv_id`` and ``n_convs``: smallest id and number of the conversations that start with the prefix;
    - ``depth``, and ``parent_conv_id``: the ``conv_id`` of the prefix without its last turn;
    - ``n_children``, and ``n_leaves``: prefixes in the subtree that nothing continues;
    - ``saved_tokens``: bytes of text that need no second pass if every prefix of the subtree is computed once;
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending, joined by commas.

    Null roles and texts count as empty, null turns as none; rows without an id are left out. An empty table
    gives no rows. Each conversation's turns are held in one row, as 32 letters a turn.
    """
    turn = F.transform("turns", lambda t: F.struct(
        _name(F.concat(F.octet_length(F.coalesce(t["role"], F.lit(""))), F.lit(":"), F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))).alias("name"),
        F.coalesce(F.octet_length(t["text"]), F.lit(0)).alias("bytes")))
    empty = F.array().cast("array<struct<name:string,bytes:int>>")
    members = conversations.where("conv_id is not null").select("conv_id", F.coalesce(turn, empty).alias("turns"))
    members = members.withColumn("ending", _name(F.array_join(F.transform("turns", lambda t: t["name"]), ","))).checkpoint()

    pieces = members.groupBy("turns", "ending").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
        F.lit(ROOT).alias("top"), F.lit(0).alias("depth"), "turns", F.lit(None).cast("string").alias("below"), "ending", "n_convs", "conv_id")
    height = 1 << (members.agg(F.max(F.size("turns"))).first()[0] or 0).bit_length()
    links = []
    while height > 1:
        height //= 2
        pieces = _cut(pieces, height).checkpoint()
        links.insert(0, pieces.where("below is not null").select(F.col("below").alias("name"), "top"))

    top = members.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max(F.when(F.size("turns") == 0, F.col("ending"))).alias("ending")).where("n_convs > 0")
    nodes = top.select(F.lit(ROOT).alias("name"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("bytes"), "ending", "n_convs", "conv_id")
    if links:
        nodes = nodes.unionByName(pieces.select(F.col("below").alias("name"), F.col("top").alias("parent"), (F.col("depth") + 1).alias("depth"),
                                                F.col("turns")[0]["bytes"].alias("bytes"), "ending", "n_convs", "conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").fillna(0, "n_children").withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}).checkpoint()

    below = _subtree_totals(nodes, links, ["n_leaves", "saved_tokens"]).select("name", F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "name", "left").join(parents, "parent", "left").join(_ids_sha256(members), "ending", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
