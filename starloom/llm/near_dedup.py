"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets decide.

A document is its set of distinct word shingles. Documents are linked when the
Jaccard similarity of their sets reaches a threshold, and links chain into
components.

1. Every text gets a SetSketch: per register, the smallest of the shingles'
   exponentially distributed hashes on a truncated exponential scale. Equal
   sets collapse into one class.
2. Bands of registers put classes into buckets. A likelihood estimate from the
   sketches of two classes tells pairs far below the threshold, and all others
   that share a bucket form families. In each bucket every class first meets
   two representatives. Where that leaves more than one family in a bucket,
   all its classes meet, block against block, inside the tasks.
3. Within a family all full sets are compared, block against block, inside the
   tasks. Only a spanning forest of the confirmed links leaves a task, so the
   work inside a large group never becomes rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bloom import probably_in
from starloom.operators.components import connected_components
from starloom.llm.hashing import mix, shingles, word_hashes
from starloom.session import cut_lineage

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 4
REGISTERS = BANDS * BAND_ROWS
BASE, RATE, TOP = 1.001, 20.0, 65_534
ESTIMATE_SLACK = 0.2
BLOCK, SKETCH_BLOCK = 512, 2048
_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, REGISTERS, np.uint32)


def set_sketch(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; the element-wise maximum of two sketches is that of the union.

    Register i holds floor(1 - log_b(x)), x being the smallest of the elements'
    exponentially distributed i-th hashes, cut off to 0 .. ``TOP`` + 1.
    """
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    half = (elements >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(half), 2048):
        hashes = np.multiply.outer(_FACTORS, half[start : start + 2048]) + _SHIFTS[:, None]
        low = np.minimum(low, hashes.min(1))
    smallest = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def likely_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the maximum-likelihood Jaccard similarity of sketch pairs is at least ``least``.

    The set sizes are known, so the similarity is the only unknown of the joint
    likelihood. That is concave, hence its maximum lies at or above ``least``
    where it does not fall there.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    possible = np.minimum(u, v) > least * np.maximum(u, v)
    slope = same / least - more * v / np.where(possible, u - v * least, 1) - less * u / np.where(possible, v - u * least, 1)
    return possible & (slope >= 0)


def _features(size: int):
    @F.pandas_udf("n_shingles long, digest binary, sketch binary, bands array<long>")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            elements = shingles(word_hashes(text)[0], size)
            if len(elements):
                sketch = set_sketch(elements)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in sketch.reshape(BANDS, BAND_ROWS).T:
                    keys = mix(keys * np.uint64(0x10001) + column)
                rows.append((len(elements), hashlib.blake2b(elements.tobytes(), digest_size=16).digest(),
                             sketch.tobytes(), keys.view(np.int64)))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch", "bands"])

    return features.asNondeterministic()  # evaluated once, however often its fields are used


def _likely_pairs(least: float):
    def keep(batches):
        for p in batches:
            if len(p):
                a, b = (np.frombuffer(b"".join(p[c]), np.uint16).reshape(len(p), -1) for c in ("sketch_a", "sketch_b"))
                yield p.loc[likely_similar(a, b, p["n_a"].to_numpy(), p["n_b"].to_numpy(), least), ["a", "b"]]

    return keep


def likely_forest(groups: np.ndarray, trees: np.ndarray, sketches: np.ndarray, sizes: np.ndarray,
                  least: float) -> list[tuple[int, int]]:
    """Pairs of positions that join the ``trees`` as all likely pairs within the groups would.

    Rows of a group stand together. Each row meets the next one, then the one
    after that and so on, in all groups at once, unless both are in one tree.
    """
    tree = np.unique(trees, return_inverse=True)[1]
    rows, links, step = np.arange(len(groups)), [], 0
    while len(rows):
        step += 1
        rows = rows[rows < len(groups) - step]
        rows = rows[groups[rows] == groups[rows + step]]
        a = rows[tree[rows] != tree[rows + step]]
        for i in a[likely_similar(sketches[a], sketches[a + step], sizes[a], sizes[a + step], least)]:
            if tree[i] != tree[i + step]:
                tree[tree == tree[i + step]] = tree[i]
                links.append((int(i), int(i) + step))
    return links


def _whole_groups(batches, key: list[str]):
    """The rows in batches that split no group; the rows of a group arrive one after the other."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rest[key] == rest[key].iloc[-1]).all(axis=1) if len(rest) else None
        if last is None or last.all():
            continue
        yield rest[~last]
        rest = rest[last]
    if rest is not None and len(rest):
        yield rest


def _join_trees(least: float):
    """Likely links between the trees of each (band, bucket, low, high) group; the rows arrive sorted by these columns."""
    key = ["band", "bucket", "low", "high"]

    def join(batches):
        for p in _whole_groups(batches, key):
            sketches = np.frombuffer(b"".join(p["sketch"]), np.uint16).reshape(len(p), -1)
            groups = p.groupby(key, sort=False).ngroup().to_numpy()
            found = likely_forest(groups, p["tree"].to_numpy(), sketches, p["n"].to_numpy(), least)
            ids = p["doc"].to_numpy()
            yield pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    return join


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Rows of every pair (low, high) of the ``blocks`` that their group is dealt out to; a single block meets itself."""
    return (rows.withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("if(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), block))")))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "block", "other"))


def _crowded_links(classes: DataFrame, families: DataFrame, least: float) -> DataFrame:
    """Likely links (a, b) between families that share a bucket of more than three classes."""
    members = (classes.join(families.withColumnRenamed("node", "doc"), "doc", "left")
               .select("doc", F.coalesce("component", "doc").alias("tree"), F.posexplode("bands").alias("band", "bucket")))
    mixed = (members.groupBy("band", "bucket")
             .agg(F.count("*").alias("members"), F.min("tree").alias("x"), F.max("tree").alias("y"))
             .where("members > 3 and x <> y")
             .select("band", "bucket", F.ceil(F.col("members") / SKETCH_BLOCK).cast("int").alias("blocks")))
    met = _block_pairs(members.join(mixed, ["band", "bucket"])).join(classes.select("doc", "n", "sketch"), "doc")
    key = ["band", "bucket", "low", "high"]
    return met.repartition(*key).sortWithinPartitions(*key).mapInPandas(_join_trees(least), "a long, b long")


def likely_families(classes: DataFrame, least: float) -> DataFrame:
    """(node, component) of the classes that chains of likely pairs join, each pair within a common bucket.

    ``classes`` has the columns doc, n (set size), sketch and bands.
    """
    members = classes.select("doc", F.posexplode("bands").alias("band", "bucket"))
    turn = F.struct(F.xxhash64("doc"), "doc")
    buckets = (members.groupBy("band", "bucket").agg(F.min(turn)["doc"].alias("x"), F.max(turn)["doc"].alias("y"))
               .where("x <> y"))
    pairs = (members.join(buckets, ["band", "bucket"]).select("doc", F.explode(F.array("x", "y")).alias("b"))
             .where("doc <> b").select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct())
    side = lambda c: classes.select(F.col("doc").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_likely_pairs(least), "a long, b long")
    stars = connected_components(likely)
    return connected_components(
        stars.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_crowded_links(classes, stars, least)))


def linked_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning forest, as pairs of positions, of all pairs of sets whose similarity reaches ``percent``.

    A set is counted against all others at once through the positions at which
    its elements occur, and only while sets outside its own tree remain.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    ordered = elements[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    lengths = np.diff(np.r_[starts, len(ordered)])
    group = np.empty(len(elements), np.int64)
    group[order] = np.repeat(np.arange(len(starts)), lengths)
    holders, offsets = owner[order], np.r_[0, np.cumsum(sizes)]
    tree, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        if (tree == tree[i]).all():
            continue
        groups = group[offsets[i] : offsets[i + 1]]
        groups = groups[lengths[groups] > 1]
        n = lengths[groups]
        places = np.repeat(starts[groups] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum()) if len(n) else n
        common = np.bincount(holders[places], minlength=len(sets))
        linked = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (tree != tree[i]))
        joined, first = np.unique(tree[linked], return_index=True)
        links += [(i, int(j)) for j in linked[first]]
        tree[np.isin(tree, joined)] = tree[i]
    return links


def _confirm(size: int, percent: int):
    """Links of each (family, low, high) group; the rows arrive sorted by these columns."""
    key = ["family", "low", "high"]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = linked_forest([shingles(word_hashes(t)[0], size) for t in rows["text"]], percent)
        ids = rows["doc"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    def confirm(batches):
        for rows in _whole_groups(batches, key):
            yield pd.concat([link(g) for _, g in rows.groupby(key, sort=False)])

    return confirm


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs``: (key, n_shingles, component_id, kept).

    Words are runs of anything but ASCII white space, A-Z lower-cased.
    ``component_id`` is the smallest key that links reach, the row's own
    included, and ``kept`` marks the row that has it. Texts without a word are
    linked with nothing. Rows that share a key count as one document. Keys are
    whole numbers; further columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), "text")
    seen = cut_lineage(docs.select("doc", _features(shingle_words)("text").alias("f")).select("doc", "f.*"))
    classes = cut_lineage(
        seen.where("digest is not null").groupBy("digest")
        .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
             F.first("bands").alias("bands")))
    families = likely_families(classes, percent / 100 - ESTIMATE_SLACK)
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = cut_lineage(
        families.join(blocks, "component").select(F.col("node").alias("doc"), F.col("component").alias("family"), "blocks"))
    met = _block_pairs(
        placed.join(probably_in(docs, "doc", placed, "doc"), "doc"))  # most texts stay out of the shuffle
    links = (met.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "doc")
             .mapInPandas(_confirm(shingle_words, percent), "a long, b long"))
    groups = classes.select("digest", "doc").join(
        connected_components(links).withColumnRenamed("node", "doc"), "doc").select("digest", "component")
    first = classes.select("digest", "doc").join(groups, "digest", "left").select(
        "digest", F.coalesce("component", "doc").alias("component"))
    found = F.coalesce("component", "doc")
    return seen.join(first, "digest", "left").select(
        F.col("doc").alias(key), "n_shingles", found.alias("component_id"), (F.col("doc") == found).alias("kept"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document, linked at 80 % of common two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row of every near-duplicate group (five-word shingles), all columns kept: the one with the smallest key.

    Rows are told apart by their place, so null and repeated keys lose nothing;
    null keys come last. Every text without a word stays.
    """
    place = "_" + "_".join(docs.columns)  # longer than any column's name, so it clashes with none
    placed = cut_lineage(docs.withColumn(place, F.monotonically_increasing_id()))
    groups = near_duplicates(placed.select(F.col(place).alias("place"), "text"), "place").select("place", "component_id")
    first = F.min(F.struct(F.col("key").isNull(), "key", "place"))["place"]
    kept = (groups.join(placed.select(F.col(place).alias("place"), F.col(key).alias("key")), "place")
            .groupBy("component_id").agg(first.alias(place)).select(place))
    return placed.join(kept, place, "left_semi").select(*(f"`{c}`" for c in docs.columns))
