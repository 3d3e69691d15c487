"""Near-duplicate documents by an LSH forest, confirmed on their full shingle sets.

Documents with the same set of five-word shingles form one class.  Each class
gets a MinHash signature, of which every tree of the forest uses its own part.
Sorted by that part, classes that share its first hashes stand side by side,
and each is a candidate neighbour of the first in its run.  Candidates joined
over all trees make regions; two documents of similarity 0.75 miss each other in
all 24 trees about once in 10,000 times, and nearly never from 0.8 on.

Texts that only share boilerplate can make a large region, so there the forest
goes deeper.  Longer signatures are sorted in further orders, the more the larger
the region, and each class meets those next to it: the ones with the longest
common prefix, however long that is where the region is dense.  Only neighbours
whose signatures are nearly as alike as near duplicates stay together.

Inside a region the full sets decide.  A region that fits a task is compared
there completely.  A larger one is cut into blocks in three different ways,
which joins all but its outliers, and those are then compared with the whole
region, block by block.  No pairs are written out, only what joins with what.
Very long texts count as many, so that a block's sets fit a task.

A text without words is linked with nothing.  The document with the smallest
id stands for its group (a null id comes last, and of repeated rows one
stays).  Extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.components import components, merge_components
from formshift.llm.shingles import mix, shingle_set
from formshift.llm.tables import ROW, keep, keep_numbered, passing_tables, read

SIMILARITY = 75  # per cent
TREES, DEPTH = 24, 4
BLOCK = 512
BLOCK_SHINGLES = 1 << 23
WAYS = 3
#: In large regions: hashes of a long signature, how many must agree, and how many of them an order sorts by.
HASHES, ALIKE, PREFIX = 256, 160, 24
NEIGHBOURS = 3

_seeds = mix(np.arange(1, 2 * (TREES * DEPTH + HASHES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS, _OFFSETS = _seeds[::2] | np.uint64(1), _seeds[1::2]


def least_hashes(shingles: np.ndarray, functions: slice) -> np.ndarray:
    factors, offsets = _FACTORS[functions], _OFFSETS[functions]
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1024):
        hashed = (shingles[at:at + 1024, None] * factors + offsets) >> np.uint64(32)
        least = np.minimum(least, hashed.min(0).astype(np.uint32))
    return least


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a set, two 32-bit hashes to a long; each tree owns ``DEPTH / 2`` longs."""
    return least_hashes(shingles, slice(TREES * DEPTH)).view(np.int64)


SIGNED = f"{ROW} long, doc_id long, n_shingles long, set_key binary, signature array<long>"


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        yield pd.DataFrame({
            ROW: batch[ROW], "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
            "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "signature": [signature(s) if len(s) else None for s in sets]})


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each row of a sorted partition to the first of its run.

    The partition's first and last run may go on next door, so their first rows are given with their keys.
    """
    key, head, opened = None, 0, []
    for batch in batches:
        keys, nodes = batch[["tree", "high", "low"]].to_numpy(), batch["node"].to_numpy()
        starts = np.ones(len(batch), bool)
        starts[1:] = (keys[1:] != keys[:-1]).any(1)
        starts[0] = key is None or (keys[0] != key).any()
        run = np.maximum.accumulate(np.where(starts, np.arange(len(batch)), -1))
        heads = np.where(run < 0, head, nodes[run])
        if key is None:
            opened.append((*keys[0], nodes[0]))
        key, head = keys[-1], heads[-1]
        linked = ~starts
        yield pd.DataFrame({"a": nodes[linked], "b": heads[linked]}).assign(tree=-1, high=0, low=0)
    if key is not None:
        opened.append((*key, head))
        yield pd.DataFrame(opened, columns=["tree", "high", "low", "a"]).assign(b=lambda f: f["a"])


def neighbours(classes: DataFrame) -> DataFrame:
    """Links (a, b) between classes (node, signature) that share a run in one of the sorted orders."""
    own = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.get("signature", t * 2).alias("high"), F.get("signature", t * 2 + 1).alias("low")))
    order = ["tree", "high", "low", "node"]
    found = keep(classes.select("node", F.inline(own)).select(*order).repartitionByRange(*order)
                 .sortWithinPartitions(*order).mapInPandas(_runs, "a long, b long, tree int, high long, low long"), "runs")
    key = ["tree", "high", "low"]
    opened = found.where("tree >= 0")  # two rows a partition
    across = opened.join(opened.groupBy(*key).agg(F.min("a").alias("first")), key).select("a", F.col("first").alias("b"))
    return found.where("tree < 0").select("a", "b").unionByName(across).where("a != b").distinct()


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left with each right set."""
    everything = [*left, *right]
    owner = np.repeat(np.arange(len(everything)), [len(s) for s in everything])
    _, place, count = np.unique(np.concatenate(everything), return_inverse=True, return_counts=True)
    common = count[place] > 1
    owner, place = owner[common], np.unique(place[common], return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    sizes = np.zeros((len(left), len(right)), np.float64)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        lo, hi = np.searchsorted(place, (at, at + 4096))
        holds = np.zeros((len(everything), 4096), np.float32)
        holds[owner[lo:hi], place[lo:hi] - at] = 1
        sizes += holds[:len(left)] @ holds[len(left):].T
    return sizes


def similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Whether each left and each right set are near duplicates."""
    both = _shared(left, right)
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - both
    return 100 * both >= SIMILARITY * total


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Link each class of a block to the first of those it is joined with."""
    nodes = rows["node"].to_numpy()
    sets = [shingle_set(text) for text in rows["text"]]
    near = similar(sets, sets)
    group = np.full(len(nodes), -1)
    for first in range(len(nodes)):
        if group[first] < 0:
            reached = np.zeros(len(nodes), bool)
            fresh = np.arange(len(nodes)) == first
            while fresh.any():
                reached |= fresh
                fresh = near[fresh].any(0) & ~reached
            group[reached] = first
    return pd.DataFrame({"a": nodes, "b": nodes[group]})


def _compare_outliers(rows: pd.DataFrame) -> pd.DataFrame:
    """Link outliers of a region to one member of each other component that they belong to."""
    outlier, other = rows[rows["outlier"]], rows[~rows["outlier"]]
    if outlier.empty or other.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = {node: shingle_set(text) for node, text in zip(rows["node"], rows["text"], strict=True)}
    near = similar([sets[n] for n in outlier["node"]], [sets[n] for n in other["node"]])
    i, j = np.nonzero(near & (outlier["component"].to_numpy()[:, None] != other["component"].to_numpy()))
    return pd.DataFrame({"a": outlier["component"].to_numpy()[i], "b": other["component"].to_numpy()[j]}).drop_duplicates()


def orders_of(size: int) -> int:
    """Sorted orders for a region of ``size`` classes.

    A pair of similarity 0.75 among classes of similarity 0.44 stands side by side in about size ** -0.35 of the orders.
    """
    return int(np.ceil(4 * size ** 0.35))


@cache
def picked(order: int) -> np.ndarray:
    """Which hashes of a long signature the order sorts by."""
    return np.random.default_rng(order).permutation(HASHES)[:PREFIX]


SORTED_COLUMNS = ["region", "order", "prefix", "node", "hashes"]


def _long_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each class once for every order of its region, with the hashes that the order sorts by."""
    for batch in batches:
        rows = []
        for node, region, size, text in batch[["node", "region", "size", "text"]].itertuples(index=False):
            hashes = least_hashes(shingle_set(text), slice(TREES * DEPTH, None)).astype(np.uint8)
            for order in range(orders_of(size)):
                rows.append((region, order, hashes[picked(order)].tobytes(), node, hashes.tobytes()))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=SORTED_COLUMNS)
                rows = []
        yield pd.DataFrame(rows, columns=SORTED_COLUMNS)


def _side_by_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link sorted rows to those few places before them, where their long signatures are alike."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint8).reshape(-1, HASHES)
        place, nodes = rows[["region", "order"]].to_numpy(), rows["node"].to_numpy()
        for gap in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            near = ((hashes[gap:] == hashes[:-gap]).sum(1) >= ALIKE) & (place[gap:] == place[:-gap]).all(1)
            yield pd.DataFrame({"a": nodes[gap:][near], "b": nodes[:-gap][near]})
        held = rows.iloc[-NEIGHBOURS:]


def _go_deeper(crowded: DataFrame) -> DataFrame:
    """(node, region) for the classes of large regions that have near neighbours in the deeper forest."""
    order = ["region", "order", "prefix", "node"]
    ranged = (crowded.mapInPandas(_long_signatures, "region long, order int, prefix binary, node long, hashes binary")
              .repartitionByRange(*order).sortWithinPartitions(*order))
    links = keep(ranged.mapInPandas(_side_by_side, "a long, b long").distinct(), "neighbours")
    return components(links).withColumnRenamed("component", "region")


def _sized(regions: DataFrame, classes: DataFrame) -> DataFrame:
    """``regions`` (node, region) with the region's number of classes and of blocks that it is compared in."""
    weighed = keep(regions.join(classes.select(F.col("node").alias("of"), "n_shingles"), F.col("node") == F.col("of"))
                   .select("node", "region", "n_shingles"), "regions")
    # Written before it is joined, so that Spark can split a large region.
    sizes = keep(weighed.groupBy(F.col("region").alias("of")).agg(F.count(F.lit(1)).alias("size"), F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")), "region-sizes")
    return weighed.join(sizes, F.col("region") == F.col("of")).select("node", "region", "size", "blocks")


def _confirm(regions: DataFrame, rows: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, component) for ``regions`` (node, region), joined where the full sets are near duplicates.

    ``rows`` holds the texts by __row.  Where a class goes is settled before its
    text is fetched, so the text of a large region is never in one place.
    """
    # All texts are shuffled once, by the same plan for every size of corpus.
    texts = keep(rows.select(F.col(ROW).alias("node"), "text").hint("merge").join(_sized(regions, classes), "node"),
                 "region-texts")
    crowded = texts.where("blocks > 1")
    if not crowded.isEmpty():
        deeper = _sized(_go_deeper(crowded), classes)
        texts = texts.where("blocks = 1").unionByName(keep(crowded.select("node", "text").join(deeper, "node"), "deeper-texts"))
    ways, blocks = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(WAYS - 1))), F.col("blocks")
    # Comparing costs time, not bytes, so the number of tasks is given.
    tasks, block = max(1, -(-texts.count() // BLOCK)), ["region", "way", "block"]
    links = keep(texts.withColumn("way", F.explode(ways))
                 .withColumn("block", F.pmod(F.xxhash64("node", "way"), blocks))
                 .repartition(tasks, *block).groupBy(*block)
                 .applyInPandas(_compare_block, "a long, b long"), "confirmed")
    joined = components(links)
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return joined
    placed = keep(large.drop("text").join(joined.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
                  .drop("n").withColumn("component", F.coalesce("component", "node")), "large-regions")
    counts = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy(F.col("region").alias("of")).agg(F.max(F.struct("n", "component"))["component"].alias("main"))
    rest = counts.join(main, F.col("region") == F.col("of")).where("component != main")
    parts = keep(rest.groupBy("of", "main").agg(F.ceil(F.sum("n") / BLOCK).alias("parts")), "outliers")
    # Outliers of one part meet each block of their region, in a task of its own.
    known = placed.join(parts, F.col("region") == F.col("of")).drop("of")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    outliers = (known.where("component != main").withColumn("part", part).withColumn("outlier", F.lit(True))
                .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    others = (known.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("outlier", F.lit(False))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    columns = ["region", "part", "block", "outlier", "node", "component"]
    more = (outliers.select(*columns).unionByName(others.select(*columns)).join(large.select("node", "text"), "node")
            .groupBy("region", "part", "block").applyInPandas(_compare_outliers, "a long, b long"))
    return merge_components(joined, more)


def find_near_duplicates(rows: DataFrame) -> DataFrame:
    """Group ``rows`` (__row, doc_id, text): __row, doc_id, n_shingles, component_id and kept for each.

    Only this result stays in the scratch folder.
    """
    with passing_tables(rows.sparkSession):
        return keep(_grouped(rows), "near-duplicates", lasting=True)


def _grouped(rows: DataFrame) -> DataFrame:
    signed = keep(rows.select(ROW, F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(_sign, SIGNED),
                  "signatures")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    classes = keep(signed.where("set_key IS NOT NULL").groupBy("set_key")
                   .agg(F.min(order).alias("first"), F.first("signature").alias("signature"),
                        F.first("n_shingles").alias("n_shingles"))
                   .select("set_key", "first", F.col(f"first.{ROW}").alias("node"), "signature", "n_shingles"), "classes")
    regions = components(neighbours(classes)).withColumnRenamed("component", "region")
    found = _confirm(regions, rows, classes).select(F.col("node").alias("member"), "component")
    placed = keep(classes.join(found, F.col("node") == F.col("member"), "left")
                  .select("set_key", "first", F.coalesce("component", "node").alias("component")), "class-components")
    firsts = keep(placed.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("stays")), "firsts")
    groups = keep(placed.join(firsts, F.col("component") == F.col("of"))
                  .select(F.col("set_key").alias("key"), "stays"), "groups")
    alone = F.col("set_key").isNull()
    return signed.join(groups, F.col("set_key") == F.col("key"), "left").select(
        ROW, "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
        (alone | (F.col(ROW) == F.col(f"stays.{ROW}"))).alias("kept"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    rows = keep_numbered(read(spark, folder, "documents").select("doc_id", "text"), "documents")
    return find_near_duplicates(rows).drop(ROW)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat another one nearly or exactly."""
    rows = keep_numbered(docs, "near-documents")
    kept = find_near_duplicates(rows.select(ROW, "doc_id", "text")).where("kept").select(ROW)
    # The rows that stay grow with the corpus, so they are merged with it however few they are.
    return rows.hint("merge").join(kept, ROW, "left_semi").select(*docs.columns)
