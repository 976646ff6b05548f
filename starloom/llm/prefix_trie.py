"""Prefix trie of conversations: every shared opening becomes one node with its members and the text it saves.

A conversation is written as a path, one fixed-width code for each turn. Distinct
paths are sorted, so that the members of a node stand together. Blocks of them are
then peeled from the greatest depth up: conversations that end at a depth join the
nodes that reach it from below, the last turn is stripped, and what has become
equal is regrouped. Each node is found and counted in this one pass. Nodes that
reach beyond a block leave it with partial counts, which are added up by key.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

CODE_BYTES = 20  # length of the text in 4 bytes, then the MD5 digest of role and text
_ROWS_OF_A_PARTITION = 1 << 33  # step of monotonically_increasing_id() between partitions
_NODE = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
         "parent_conv_id long, key binary, parent_key binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in ascending order of ``turn``, null first; turns with equal
    numbers have a fixed order that follows from their role and text. Null role and
    text count as empty. Repeated rows are repeated turns. ``conversations`` may
    name further ones (conv_id), which have no turn. Rows without ``conv_id`` are
    left out, other columns ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.lpad(F.hex(F.length(text)), 8, "0"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))["code"]
    return coded.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, conv_id, n_convs) of every distinct path: the smallest conversation that has it, and how many do."""
    return paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths share."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return (int(differ.argmax()) if differ.any() else n) // CODE_BYTES


def _compare_neighbours(batches):
    """Adds the turns ``shared`` with the previous path of the partition and whether the path ``extends`` it; null for the first."""
    before = None
    for rows in batches:
        shared, extends = [], []
        for path in rows["path"]:
            same = None if before is None else _shared_turns(before, path)
            shared.append(same)
            extends.append(None if same is None else same * CODE_BYTES == len(before))
            before = path
        yield rows.assign(shared=pd.array(shared, "Int64"), extends=pd.array(extends, "boolean"))


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0 .. ``depth`` turns of a path."""
    digest, keys = hashlib.md5(), []
    for end in range(0, (depth + 1) * CODE_BYTES, CODE_BYTES):
        digest.update(path[max(0, end - CODE_BYTES) : end])
        keys.append(digest.digest())
    return keys


def peel(paths: list[bytes], conv_id: np.ndarray, n_convs: np.ndarray, shared: np.ndarray, extends: np.ndarray) -> pd.DataFrame:
    """Nodes of a block of consecutive sorted paths, deepest first; ``row`` is the path that ends in a node, -1 if none does.

    ``shared`` and ``extends`` relate each path to the one before it, also before
    the block (-1 if there is none). Nodes that other blocks may hold too have a
    ``key``, and their counts are parts that add up.
    """
    length = np.array([len(p) // CODE_BYTES for p in paths])
    chars = np.frombuffer(b"".join(paths), ">u4").reshape(-1, CODE_BYTES // 4)[:, 0].astype(np.int64)
    offset, last = np.cumsum(length) - length, len(paths) - 1
    head_keys, tail_keys = _prefix_keys(paths[0], int(shared[0])), _prefix_keys(paths[last], int(length[last]))
    by_length = np.argsort(length, kind="stable")
    ends = np.searchsorted(length[by_length], np.arange(length.max() + 2))
    none = np.zeros(0, np.int64)
    first, n, conv, leaves, saved, below, found = none, none, none, none, none, None, []
    for depth in range(int(length.max()), -1, -1):
        ended = by_length[ends[depth] : ends[depth + 1]]  # these conversations join what was stripped to this depth
        alive = np.r_[first, ended]
        order = np.argsort(alive, kind="stable")
        stripped, alive = order < len(first), alive[order]
        starts = np.flatnonzero(np.r_[True, shared[alive[1:]] < depth])
        total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        n_children = total(stripped & (shared[alive] <= depth))
        no_leaf = total(stripped & (shared[alive] == depth) & extends[alive])
        leaves = total(np.r_[leaves, np.ones(len(ended), np.int64)][order]) - no_leaf
        n, conv = total(np.r_[n, n_convs[ended]][order]), np.minimum.reduceat(np.r_[conv, conv_id[ended]][order], starts)
        first = alive[starts]
        text = chars[offset[first] + depth - 1] if depth else 0
        saved = total(np.r_[saved, np.zeros(len(ended), np.int64)][order]) + (n - (shared[first] < depth)) * text
        key = np.full(len(first), None, object)
        if length[last] >= depth:
            key[-1] = tail_keys[depth]
        if length[0] >= depth and shared[0] >= depth:
            key[0] = head_keys[depth]
        group = np.cumsum(np.bincount(starts, minlength=len(alive))) - 1
        if below is not None:
            up = group[stripped]
            below["parent_conv_id"] = pd.array(conv[up], "Int64")
            below["parent_key"] = key[up]
            below.loc[below["parent_key"].notna(), "parent_conv_id"] = pd.NA
        row = np.full(len(first), -1)
        row[group[~stripped]] = alive[~stripped]
        below = pd.DataFrame({"depth": depth, "conv_id": conv, "n_convs": n, "n_children": n_children, "n_leaves": leaves,
                              "saved_chars": saved, "parent_conv_id": pd.array([pd.NA] * len(first), "Int64"), "key": key,
                              "parent_key": None, "row": row})
        found.append(below)
    return pd.concat(found, ignore_index=True)


def _peel_blocks(carried: list[str]):
    def nodes(batches):
        for batch in batches:
            for _, rows in batch.groupby(np.cumsum(np.r_[0, np.diff(batch["id"]) != 1]) if len(batch) else []):
                paths, before = list(rows["path"]), rows["before"].iat[0]
                shared, extends = rows["shared"].to_numpy(copy=True), rows["extends"].to_numpy(copy=True)
                if before is not None:
                    shared[0] = _shared_turns(before, paths[0])
                    extends[0] = shared[0] * CODE_BYTES == len(before)
                found = peel(paths, rows["conv_id"].to_numpy(), rows["n_convs"].to_numpy(), shared, extends)
                ended = rows[carried].reset_index(drop=True).reindex(found.pop("row"))
                yield pd.concat([found, ended.reset_index(drop=True)], axis=1)

    return nodes


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Nodes of the trie of distinct ``paths`` (path, conv_id, n_convs), from the root without a turn (depth 0) on.

    A node is a distinct sequence of first turns. ``conv_id`` is its smallest
    member, which together with ``depth`` identifies it, ``parent_conv_id`` that of
    its parent (null for the root), ``n_convs`` counts its members, ``n_children`` its
    children, and ``n_leaves`` the childless nodes below it, itself included.
    ``saved_chars`` is the text that storing each node of its subtree once saves:
    the length of a node's last text, times its members but one. Further columns of
    ``paths`` come back with the node in which the path ends, null in all others. An
    empty table has no node.
    """
    carried = [f for f in paths.schema.fields if f.name not in ("path", "conv_id", "n_convs")]
    names, extra = [f.name for f in carried], "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in carried)
    ordered = paths.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(
        _compare_neighbours, f"path binary, conv_id long, n_convs long{extra}, shared long, extends boolean")
    ordered = cut_lineage(ordered.fillna({"shared": -1, "extends": False}).withColumn("id", F.monotonically_increasing_id()))
    part = F.floor(F.col("id") / _ROWS_OF_A_PARTITION)
    lasts = ordered.groupBy(part.alias("part")).agg(F.max("path").alias("path"))  # one row a partition
    before = cut_lineage(lasts.select(
        (F.col("part") * _ROWS_OF_A_PARTITION).alias("id"), F.lag("path").over(Window.orderBy("part")).alias("before")))
    nodes = cut_lineage(ordered.join(F.broadcast(before), "id", "left").mapInPandas(_peel_blocks(names), _NODE + extra))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    merged = cut_lineage(nodes.where("key is not null").groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.first("parent_key").alias("parent_key"),
        *(F.first(c, ignorenulls=True).alias(c) for c in names)))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", *names]
    below_merged = nodes.where("key is null and parent_key is not null").drop("parent_conv_id").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.where("key is null and parent_key is null").select(columns).union(
        below_merged.join(parents, "parent_key", "left").select(columns))
