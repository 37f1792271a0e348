"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by
their path (a digest for each turn) and dealt into shards by sampled
splitters, so each task builds its part of the trie in one pass over its sorted
rows.  Only nodes on the path of a splitter can have conversations in several
shards.  These few form the skeleton: tasks know them by a broadcast, send
partial sums for them, and the sums are added up afterwards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fix
from tidemark.sources.tables import read_table

WIDTH = 16  # bytes of a turn's digest in a path
CHUNK = 1 << 16  # conversation ids that are joined at a time
BATCH = 1 << 13  # rows that a task passes on at a time
LONG, TEXT = pa.int64(), pa.string()
NODE = {"conv_id": LONG, "depth": LONG, "parent_conv_id": LONG, "n_convs": LONG, "n_children": LONG, "n_leaves": LONG,
        "saved_tokens": LONG, "ends_sha256": TEXT}
# What tasks return: whole nodes; partial sums of skeleton nodes, with ``skeleton`` (the node's number) and ``size``; and
# ids that end at a skeleton node, with ``ids``.  A whole node with a parent in the skeleton has that one's number in ``parent``.
PART = NODE | {"skeleton": LONG, "parent": LONG, "size": LONG, "shard": LONG, "chunk": LONG, "ids": TEXT}


def digest_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``turns``: a digest of each turn's role and text, and its text's UTF-8 bytes.

    Turns are in order of ``turn``, NULL first, ties by role and text.  A NULL role or
    text is empty.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn"), F.xxhash64(role, text).alias("tie"), digest.alias("digest"),
                            F.octet_length(text).cast("long").alias("bytes")).alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(ordered.alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["digest"], t["bytes"])).alias("turns"))


def shared(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common, by binary search."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        half = (low + high + 1) // 2 * WIDTH
        low, high = (half // WIDTH, high) if a[:half] == b[:half] else (low, half // WIDTH - 1)
    return low


class Skeleton:
    """The trie of the splitters' paths.  ``left`` and ``right`` hold, for each shard, a path and its nodes' numbers by depth."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.parents: list[int | None] = [None]
        self.depths = [0]
        lines, before, nodes = [], b"", [0]
        for path, _ in splitters:  # in order, so a path shares most with the one before it
            nodes = nodes[:shared(before, path) + 1]
            while len(nodes) <= len(path) // WIDTH:
                self.parents.append(nodes[-1])
                self.depths.append(len(nodes))
                nodes = [*nodes, len(self.parents) - 1]
            lines.append((path, nodes))
            before = path
        self.left, self.right = [(b"", [0]), *lines], [*lines, (b"", [0])]

    def on_path(self, shard: int, path: bytes) -> list[int]:
        """Numbers of the skeleton nodes on ``path`` in ``shard``, from the root down."""
        return max((nodes[:shared(path, edge) + 1] for edge, nodes in (self.left[shard], self.right[shard])), key=len)


class Open:
    """A node that may still get members."""

    __slots__ = ("size", "skeleton", "first", "members", "children", "leaves", "saved", "ends", "ids", "chunks", "waiting")

    def __init__(self, size: int, skeleton: int | None):
        self.size, self.skeleton = size, skeleton
        self.first = self.ends = None  # smallest member; digest of the ids passed on
        self.members = self.children = self.leaves = self.saved = self.chunks = 0
        self.ids, self.waiting = [], []  # ids to pass on; finished children, which lack this node's smallest member


def row(**values) -> dict:
    return dict.fromkeys(PART) | values


def shard_nodes(rows: Iterator[tuple[int, int, bytes, list[int]]], skeleton: Skeleton) -> Iterator[dict]:
    """Nodes and partial sums of whole shards, from their sorted rows (shard, conv_id, path, bytes of each turn's text)."""
    stack: list[Open] = []
    shard, before = None, b""

    def pass_ids(node: Open) -> Iterator[dict]:
        """Ids of conversations that end at a node go to its digest; at a skeleton node, to the other shards' ids."""
        text = ",".join(map(str, node.ids))
        if node.skeleton is not None:
            yield row(skeleton=node.skeleton, shard=shard, chunk=node.chunks, ids=text)
        else:
            node.ends = node.ends or sha256()
            node.ends.update(("," * (node.chunks > 0) + text).encode())
        node.ids, node.chunks = [], node.chunks + 1

    def close(depth: int) -> Iterator[dict]:
        """Finish all open nodes deeper than ``depth``."""
        while len(stack) > depth + 1:
            node = stack.pop()
            if node.ids:
                yield from pass_ids(node)
            above = stack[-1] if stack else None
            if above:
                above.members += node.members
                above.first = node.first if above.first is None else min(above.first, node.first)
            found = row(conv_id=node.first, depth=len(stack), n_convs=node.members)
            if node.skeleton is not None:
                yield found | {"n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved,
                               "skeleton": node.skeleton, "size": node.size}
                continue
            found |= {"n_children": node.children, "n_leaves": node.leaves or 1, "ends_sha256": (node.ends or sha256()).hexdigest(),
                      "saved_tokens": node.saved + (node.members - 1) * node.size}
            above.children += 1
            above.leaves += found["n_leaves"]
            above.saved += found["saved_tokens"]
            for child in node.waiting:
                yield child | {"parent_conv_id": node.first}
            if above.skeleton is None:
                above.waiting.append(found)
            else:
                yield found | {"parent": above.skeleton}

    for at, conv_id, path, sizes in rows:
        if at != shard:
            yield from close(-1)
            shard, before = at, b""
        yield from close(shared(before, path))
        if len(stack) <= len(sizes):
            known = skeleton.on_path(shard, path)
            for depth in range(len(stack), len(sizes) + 1):
                stack.append(Open(sizes[depth - 1] if depth else 0, known[depth] if depth < len(known) else None))
        end = stack[-1]
        end.members += 1
        end.first = conv_id if end.first is None else min(end.first, conv_id)
        end.ids.append(conv_id)
        if len(end.ids) == CHUNK:
            yield from pass_ids(end)
        before = path
    yield from close(-1)


def in_batches(rows: Iterator[dict], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(types.items()))
    while block := [r for r, _ in zip(rows, range(BATCH))]:
        yield pa.RecordBatch.from_pylist(block, schema)


def ddl(types: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'string' if t == TEXT else 'long'}" for name, t in types.items())


def sampled_splitters(paths: DataFrame, shards: int, per_shard: int = 32) -> list[tuple[bytes, int]]:
    """Ascending (path, conv_id) that cut the conversations into ``shards`` with about equally many turns.

    About ``shards * per_shard`` conversations are drawn, by a hash and the more turns the likelier.
    """
    weight = F.size("sizes") + 1
    total = paths.agg(F.sum(weight).alias("n")).first()["n"] or 1
    draw = F.pmod(F.xxhash64("conv_id", F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = sorted((bytes(r["path"]), r["conv_id"]) for r in
                   paths.where(draw < weight * F.lit(shards * per_shard / total)).select("path", "conv_id").collect())
    return sorted({drawn[i * len(drawn) // shards] for i in range(1, shards)}) if drawn else []


def finish_skeleton(sums: list[dict], parents: list[int | None], ends: dict[int, str]) -> list[dict]:
    """Add up the skeleton from its leaves to the root."""
    nodes = {r["skeleton"]: r for r in sums}
    for r in sorted(sums, key=lambda r: -r["depth"]):
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
        r["ends_sha256"] = ends.get(r["skeleton"], sha256().hexdigest())
        above = nodes.get(parents[r["skeleton"]])
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    return sums


def build_trie(chats: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``chats`` (distinct ``conv_id``, ``turns`` as from ``digest_turns``).

    ``conv_id`` is a node's smallest member, ``parent_conv_id`` that of its
    parent (NULL for the root, which every conversation shares), ``n_convs`` its
    members, ``n_children`` its children and ``n_leaves`` the childless nodes in
    its subtree.  ``saved_tokens`` adds up, over the subtree, the bytes that a
    prefix cache saves: each node's last text for all members but one.
    ``ends_sha256`` is the digest of the comma-joined ids, ascending, of the
    conversations that end there.  A conversation without turns (NULL or empty) ends at the
    root; without conversations there is no node.  A conversation must fit a task.  Other columns are dropped.
    """
    spark = chats.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array())
    paths = fix(chats.select("conv_id", F.unhex(F.array_join(turns["digest"], "")).alias("path"), turns["bytes"].alias("sizes")))
    splitters = sampled_splitters(paths, shards)
    skeleton = Skeleton(splitters)
    sent = spark.sparkContext.broadcast((splitters, skeleton))

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(sent.value[0], key) for key in zip(path, conv_id)], dtype="int32")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "sizes"))))
        yield from in_batches(shard_nodes(rows, sent.value[1]), PART)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            node, ends = None, None
            for batch in batches:
                for at, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ids").to_pylist()):
                    if at != node and ends:
                        yield {"skeleton": node, "ends_sha256": ends.hexdigest()}
                    ends = sha256() if at != node else ends
                    ends.update(("," * (at == node) + ids).encode())
                    node = at
            if ends:
                yield {"skeleton": node, "ends_sha256": ends.hexdigest()}
        yield from in_batches(digests(), {"skeleton": LONG, "ends_sha256": TEXT})

    dealt = (paths.withColumn("shard", shard_of("path", "conv_id")).repartitionById(len(splitters) + 1, F.col("shard"))
                  .sortWithinPartitions("shard", "path", "conv_id"))
    parts = fix(dealt.mapInArrow(build, ddl(PART)))
    sums = parts.where("size is not null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    ends = (parts.where("ids is not null").select("skeleton", "shard", "chunk", "ids").repartition("skeleton")
                 .sortWithinPartitions("skeleton", "shard", "chunk").mapInArrow(join_ids, "skeleton long, ends_sha256 string")).collect()
    top = finish_skeleton([r.asDict() for r in sums], skeleton.parents, {r["skeleton"]: r["ends_sha256"] for r in ends})
    top = spark.createDataFrame([tuple(r[c] for c in ("skeleton", *NODE)) for r in top], "skeleton long, " + ddl(NODE))
    above = F.broadcast(top.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("__above")))
    rest = parts.where("skeleton is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__above"))
    return rest.select(*NODE).unionByName(top.select(*NODE))


def run_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations of the table."""
    return build_trie(digest_turns(read_table(spark, folder, "conversations")))
