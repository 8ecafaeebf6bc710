"""The trie of conversations that begin alike, by hashes of blocks of turns.

A node is a distinct sequence of first turns.  Its key is the exclusive or of hashes of (place, role,
text) over these turns, 128 bits wide, so keys of any part of a conversation can be put together.

1. Each conversation is cut into blocks of a few turns, and conversations are grouped by the keys at
   successive block ends.
2. Where all conversations of a group go on with the same block, its inner turns have the same members
   and become nodes at once.  Only where siblings diverge are the turns inside their blocks grouped.
3. The smallest member of a node is also the smallest of one child at most.  Following it, the trie
   falls into paths, one per conversation.  A path's sums are added to all nodes above it by walking
   that conversation's own blocks, first whole blocks and then turns, so no step repeats per level.

Copies and common beginnings are counted before rows are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.skew import join_unique
from paytally.llm.storage import stored

BLOCK_TURNS = 4
KEY = ["a", "b"]
ABOVE = ["above_a", "above_b"]
PIECE_BITS = 10  # ids that share all higher bits are listed together


def _turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place, the key of the node that it ends, and the key above."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    filled = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    own = {f"own_{k}": F.xxhash64(F.lit(k), "place", "role", "text") for k in KEY}
    return (
        filled.withColumn("place", F.row_number().over(order))
        .withColumns({**own, "bytes": F.octet_length("text").cast("long")})
        .withColumns({k: F.bit_xor(f"own_{k}").over(Window.partitionBy("conv_id").orderBy("place")) for k in KEY})
        .withColumns({above: F.col(k).bitwiseXOR(F.col(f"own_{k}")) for k, above in zip(KEY, ABOVE)})
        .select("conv_id", "place", "bytes", *KEY, *ABOVE)
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of successive turns with the keys before and after them."""
    turn = F.struct("place", *KEY, *ABOVE, "bytes")
    grouped = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    first, last = F.col("turns")[0], F.element_at("turns", -1)
    return grouped.select("conv_id", "block", "turns", *(last[k].alias(k) for k in KEY), *(first[k].alias(k) for k in ABOVE))


def _nodes(blocks: DataFrame) -> DataFrame:
    """A row per node below the root: its keys, ``depth``, ``bytes``, smallest member and ``n_convs``."""
    groups = stored(
        blocks.groupBy(*ABOVE, *KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns")),
        "turn-blocks",
    )
    going_on = groups.groupBy(*ABOVE).agg(F.count("*").alias("ways"), F.first(F.struct("conv_id", "n_convs", "turns")).alias("only"))
    alike = going_on.filter("ways = 1").select("only.conv_id", "only.n_convs", F.explode("only.turns").alias("turn"))
    diverging = join_unique(groups, going_on.filter("ways > 1").select(*ABOVE, "ways"), ABOVE, "ways")
    inner = diverging.select("conv_id", "n_convs", F.explode("turns").alias("turn")).groupBy("turn").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    return alike.unionByName(inner).select(
        *(f"turn.{c}" for c in (*KEY, *ABOVE, "bytes")), F.col("turn.place").alias("depth"), "conv_id", "n_convs"
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each key, in ascending order and joined by commas.

    Ids are put together in pieces; one task reads the pieces of a key in order, one at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if own == key:
                    digest.update(b",")
                else:
                    done += [(*key, digest.hexdigest())] if key else []
                    key, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield as_batch(done)
        yield as_batch([(*key, digest.hexdigest())] if key else [])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        types = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
        return pa.record_batch({c: pa.array([r[i] for r in done], t) for i, (c, t) in enumerate(types.items())})

    pieces = ends.groupBy(*KEY, F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    listed = pieces.select(*KEY, "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return listed.repartition(*KEY).sortWithinPartitions(*KEY, "piece").mapInArrow(rows, "a long, b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), from the empty one on.

    Members of a node are the conversations that begin with its turns.  Returns ``conv_id`` (the
    smallest member; with ``depth``, the number of turns, it names the node), ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or
    below it), ``saved_bytes`` (UTF-8 bytes of text that need not be stored again if every node at or
    below it is stored once) and ``ends_sha256`` (SHA-256 of the ids of members that have no more
    turns, ascending and joined by commas).

    Turns are ordered by ``turn``, nulls first, then by role and text; repeated rows are repeated turns.
    A null role or text is empty.  Rows without ``conv_id`` are left out.  ``conv_ids`` may name more
    conversations, which have no turns unless ``conversations`` has some.  Without any conversation there
    is no node.  Other columns are ignored.
    """
    blocks = stored(_blocks(_turns(conversations)), "conversation-blocks")
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "block").alias("end"))
    ends = last.select("conv_id", "end.*")
    if conv_ids is not None:
        silent = conv_ids.filter("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *(F.lit(0).cast("long").alias(k) for k in KEY)))
    zero = [F.lit(0).cast("long").alias(c) for c in (*KEY, "bytes")]
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.select(*zero, *(F.lit(None).cast("long").alias(c) for c in ABOVE), F.lit(0).alias("depth"), "conv_id", "n_convs")
    nodes = stored(_nodes(blocks).unionByName(root), "trie-nodes")

    children = nodes.filter("depth > 0").groupBy(*(F.col(above).alias(k) for k, above in zip(KEY, ABOVE))).agg(F.count("*").alias("n_children"))
    path = Window.partitionBy("conv_id")
    downwards = path.orderBy(F.desc("depth"))
    saved, leaf = (F.col("n_convs") - 1) * F.col("bytes"), F.when(F.col("n_children") == 0, 1).otherwise(0)
    nodes = stored(
        nodes.join(children, KEY, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumns({"top": F.min("depth").over(path), "path_saved": F.sum(saved).over(downwards), "path_leaves": F.sum(leaf).over(downwards)}),
        "trie-paths",
    )
    tops = nodes.filter("depth = top and depth > 0")

    # What each path adds to the nodes above it: whole blocks of its conversation first, then their turns.
    paths = tops.select("conv_id", "top", "path_saved", "path_leaves")
    sums = [F.sum(c).alias(c) for c in ("path_saved", "path_leaves")]
    above = (
        blocks.join(paths, "conv_id")
        .withColumn("shared", F.least(F.size("turns"), F.col("top") - 1 - F.col("block") * BLOCK_TURNS).cast("int"))
        .filter("shared > 0")
        .withColumn("turn", F.expr("turns[shared - 1]"))
        .groupBy("turn.a", "turn.b", "shared")
        .agg(F.first(F.expr("transform(slice(turns, 1, shared), t -> struct(t.a, t.b))")).alias("turns"), *sums)
        .select(F.explode("turns").alias("turn"), "path_saved", "path_leaves")
        .select("turn.*", "path_saved", "path_leaves")
        .unionByName(paths.select(*zero[:2], "path_saved", "path_leaves"))
        .groupBy(*KEY)
        .agg(*(F.sum(c).alias(f"more_{c}") for c in ("path_saved", "path_leaves")))
    )
    parents = nodes.filter("n_children > 0").select(
        *(F.col(k).alias(above_k) for k, above_k in zip(KEY, ABOVE)), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    parent_of_top = join_unique(tops.select(*KEY, *ABOVE), parents, ABOVE, "n_children").select(*KEY, "parent_conv_id")
    nothing = hashlib.sha256().hexdigest()
    return (
        nodes.join(above, KEY, "left")
        .join(parent_of_top, KEY, "left")
        .join(_id_digests(ends), KEY, "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            (F.col("path_leaves") + F.coalesce("more_path_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("path_saved") + F.coalesce("more_path_saved", F.lit(0))).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )
