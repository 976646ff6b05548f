"""Fixity audit of two replicas of an archive with Merkle trees.

Records are hashed as stored. Ordered runs of records form the leaves' parents,
runs of those the next level, up to one root a file. The audit compares roots
and descends only below nodes that differ, so intact files end at their root.
"""

from __future__ import annotations

import hashlib
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shared_files import open_folder
from starloom.session import cut_lineage

FAN_OUT = 32


def record_hashes(ranges: DataFrame, folder: str) -> DataFrame:
    """(file, node, leaves): hashes of the records of every range as ``folder`` holds them.

    A record that the file no longer reaches in full gets an empty hash, as do
    all records of a missing file.
    """

    def read(batches):
        source = open_folder(folder)
        for batch in batches:
            for file, part in batch.groupby("file", sort=False):
                try:
                    handle = source.open_input_file(file)
                except FileNotFoundError:
                    handle = None
                leaves = []
                for spans in part["spans"]:
                    start, end = spans[0]["offset"], spans[-1]["offset"] + spans[-1]["size"]
                    data = handle.read_at(max(0, min(end, handle.size()) - start), start) if handle and start < handle.size() else b""
                    cut = (data[s["offset"] - start : s["offset"] - start + s["size"]] for s in spans)
                    leaves.append([hashlib.sha256(d).hexdigest() if len(d) == s["size"] else "" for s, d in zip(spans, cut)])
                if handle:
                    handle.close()
                yield pd.DataFrame({"file": part["file"].to_numpy(), "node": part["node"].to_numpy(), "leaves": leaves})

    return ranges.mapInPandas(read, "file string, node long, leaves array<string>")


def tree_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """(file, node, hash) of every level above the records, the lowest first, one root a file at the end."""
    levels = [leaves.select("file", "node", F.sha2(F.concat_ws(",", "leaves"), 256).alias("hash"))]
    for _ in range(height):
        below = F.array_sort(F.collect_list(F.struct("node", "hash")))  # at most FAN_OUT nodes
        levels.append(levels[-1].groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("parent"))
                      .agg(F.sha2(F.concat_ws(",", F.transform(below, lambda n: n["hash"])), 256).alias("hash"))
                      .withColumnRenamed("parent", "node"))
    return levels


def audit_replicas(index: DataFrame, original: str, replica: str) -> DataFrame:
    """Records in which two folders of the same files differ.

    ``index`` has file, record (from 0 in each file), page_id, offset and size.
    The result adds the state of the record: ``altered``, ``missing`` from the
    replica or ``missing_original``. Identical archives and an empty index give
    no row.
    """
    spans = F.array_sort(F.collect_list(F.struct("record", "page_id", "offset", "size")))  # at most FAN_OUT records
    ranges = cut_lineage(index.groupBy("file", F.floor(F.col("record") / FAN_OUT).alias("node")).agg(spans.alias("spans"))
                         .repartition("file", "node"))
    last, height = ranges.agg(F.max("node")).first()[0] or 0, 0
    while last:
        last, height = last // FAN_OUT, height + 1
    left, right = (cut_lineage(record_hashes(ranges, folder)) for folder in (original, replica))
    levels = list(zip(tree_levels(left, height), tree_levels(right, height)))
    suspects = None
    for a, b in reversed(levels):
        if suspects is not None:  # only children of nodes that differ
            parents = suspects.select("file", F.col("node").alias("parent"))
            a = a.join(parents, (a["file"] == parents["file"]) & (F.floor(a["node"] / FAN_OUT) == parents["parent"]), "left_semi")
        suspects = a.join(b.withColumnRenamed("hash", "other"), ["file", "node"]).where("hash <> other").select("file", "node")
    key = ["file", "node"]
    pairs = F.explode(F.arrays_zip("spans", "leaves", "others")).alias("r")
    differ = (ranges.join(suspects, key).join(left, key).join(right.withColumnRenamed("leaves", "others"), key)
              .select("file", pairs).where("r.leaves <> r.others"))
    state = F.when(F.col("r.others") == "", "missing").when(F.col("r.leaves") == "", "missing_original").otherwise("altered")
    return differ.select("file", "r.spans.*", state.alias("state"))
