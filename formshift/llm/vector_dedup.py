"""Near-duplicate embeddings, compared inside the cells of a spherical k-means.

Only vectors with the same label and length are compared.  Equal ones are one
from the start.  Where a label has many, k-means centres fitted on a sample cut
its directions into cells, and cosines are computed inside each cell, block by block.

No link is lost at the border of two cells.  Similar vectors are at most as far
apart as the threshold allows, so if they lie in different cells, one of them is
within half that distance of the plane between the two centres.  A vector that
near to a border visits the cell beyond, and is compared there as well.

A vector without label or components, with a null or non-finite component, or
of zeros only is linked with nothing.  The smallest vec_id stands for a group (a
null one comes last, and of repeated rows one stays).  Extra columns are
ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.components import components
from formshift.llm.tables import ROW, keep, keep_numbered, passing_tables, read

SIMILARITY = 0.98
CELL = 2048  # vectors that a cell should hold
MAX_CELLS = 4096  # of all labels together: their centres are sent to every task
SAMPLE = 32  # vectors a cell that k-means is fitted on
ROUNDS = 8
BLOCK = 2048
NOBODY = np.iinfo(np.int64).max


def directions(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int) -> np.ndarray:
    """Up to ``cells`` centres of length one, each the mean direction of the rows closest to it."""
    pick = np.random.default_rng(0)
    centres = rows[pick.permutation(len(rows))[:cells]]
    for _ in range(ROUNDS):
        cell = (rows @ centres.T).argmax(1)
        order = np.argsort(cell, kind="stable")
        filled, starts = np.unique(cell[order], return_index=True)
        means = np.add.reduceat(rows[order], starts)
        length = np.linalg.norm(means, axis=1, keepdims=True)
        centres = (means / np.where(length > 0, length, 1))[length[:, 0] > 0]
    return centres


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    centres = spherical_kmeans(directions(rows.sort_values("node")["embedding"]), int(rows["cells"].iloc[0]))
    return pd.DataFrame({"label": rows["label"].iloc[0], "dims": rows["dims"].iloc[0], "centre": list(centres)})


def cells_of(rows: np.ndarray, centres: np.ndarray, similarity: float) -> list[np.ndarray]:
    """Each row's own cell, then those that it visits because a border is near."""
    closeness = rows @ centres.T
    own = closeness.argmax(1)
    apart = np.linalg.norm(centres[:, None] - centres, axis=2) if len(centres) <= 256 else None
    half = np.sqrt((1 - similarity) / 2) + 1e-9
    found = []
    for near, cell in zip(closeness, own, strict=True):
        distance = apart[cell] if apart is not None else np.linalg.norm(centres - centres[cell], axis=1)
        visited = np.flatnonzero(near[cell] - near <= half * distance)
        found.append(np.concatenate(([cell], visited[visited != cell])).astype(np.int32))
    return found


def _placer(centres: dict[tuple[str, int], np.ndarray], similarity: float):
    @F.pandas_udf("array<int>")
    def place(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        placed = pd.Series([np.zeros(1, np.int32)] * len(labels))
        for key, rows in vectors.groupby([labels, vectors.map(len)]):
            if key in centres:
                placed[rows.index] = pd.Series(cells_of(directions(rows), centres[key], similarity), rows.index)
        return placed
    return place


def _place(classes: DataFrame, similarity: float) -> DataFrame:
    """``classes`` with ``cells``, the vector's own cell first."""
    groups = classes.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))
    total = groups.agg(F.sum("n")).first()[0] or 0
    size = max(CELL, total / MAX_CELLS)
    cut = groups.where(F.col("n") > size).select(
        F.col("label").alias("of"), F.col("dims").alias("of_dims"), "n", F.ceil(F.col("n") / size).alias("cells"))
    sample = (classes.join(cut, (F.col("label") == F.col("of")) & (F.col("dims") == F.col("of_dims")))
              .where(F.pmod(F.xxhash64("node"), "n") < SAMPLE * F.col("cells")))
    found = (sample.select("label", "dims", "node", "embedding", "cells").groupBy("label", "dims")
             .applyInPandas(_fit, "label string, dims int, centre array<double>").toPandas())
    centres = {key: np.stack(rows.to_numpy()) for key, rows in found.groupby(["label", "dims"])["centre"]}
    return classes.withColumn("cells", _placer(centres, similarity)("label", "embedding"))


def _comparer(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the vectors at home in one block of a cell to all in another block.

        A link across a border is met in both cells if both vectors visit each other,
        and then counts for the one at home.  Otherwise it counts for both here.
        """
        home, others = rows[rows["left"]], rows[rows["right"]]
        near = np.zeros((len(home), len(others)), bool)
        if near.size:
            ours, theirs = directions(home["embedding"]), directions(others["embedding"])
            for at in range(0, len(ours), 512):
                near[at:at + 512] = ours[at:at + 512] @ theirs.T >= similarity
        near |= home["node"].to_numpy()[:, None] == others["node"].to_numpy()
        linked = near.sum(1) > home["node"].isin(others["node"]).to_numpy()  # with more than itself
        home, near = home[linked], near[linked]
        others, near = others[near.any(0)], near[:, near.any(0)]
        if not near.size:
            return pd.DataFrame({"node": [], "n": [], "head": []}, dtype="int64")
        nodes, met = home["node"].to_numpy(), others["node"].to_numpy()
        heads = met
        while True:
            own = np.where(near, heads, NOBODY).min(1)
            least = np.minimum(heads, np.where(near, own[:, None], NOBODY).min(0))
            if (least == heads).all():
                break
            heads = least
        near &= nodes[:, None] != met
        abroad = np.array([cells[0] for cells in others["cells"]])
        visits = np.zeros((len(home), max(abroad.max(), *(cells.max() for cells in home["cells"])) + 1), bool)
        visits[np.repeat(np.arange(len(home)), home["cells"].map(len)), np.concatenate(home["cells"].to_numpy())] = True
        only_here = near & ~visits[:, abroad]
        return pd.DataFrame({
            "node": np.concatenate((nodes, met)), "head": np.concatenate((own, heads)),
            "n": np.concatenate((near @ others["copies"].to_numpy(), home["copies"].to_numpy() @ only_here))})
    return compare


def _links(placed: DataFrame, similarity: float) -> DataFrame:
    """(node, n, head): parts of each vector's number of links, and a vector that it is joined with."""
    cell = ["label", "dims", "cell"]
    copies = placed.withColumn("cell", F.explode("cells"))
    sizes = keep(copies.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
                 .select(*(F.col(c).alias(f"of_{c}") for c in cell), "blocks"), "cell-blocks")
    tasks = sizes.agg(F.sum(F.col("blocks") * F.col("blocks"))).first()[0] or 1
    same = [F.col(c) == F.col(f"of_{c}") for c in cell]
    pairs = F.expr("""array_union(transform(sequence(0, blocks - 1), i -> struct(i AS a, own AS b)),
                                  if(home, transform(sequence(0, blocks - 1), i -> struct(own AS a, i AS b)), array()))""")
    dealt = (copies.join(sizes, same[0] & same[1] & same[2])
             .withColumns({"own": F.pmod(F.xxhash64("node"), "blocks"), "home": F.col("cell") == F.col("cells")[0]})
             .withColumn("pair", F.explode(pairs))
             .select(*cell, "pair.a", "pair.b", "node", "copies", "cells", "embedding",
                     (F.col("home") & (F.col("pair.a") == F.col("own"))).alias("left"),
                     (F.col("pair.b") == F.col("own")).alias("right")))
    # Small in bytes but not in work, so the number of tasks is given.
    spread = max(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tasks // 8))
    key = [*cell, "a", "b"]
    return dealt.repartition(spread, *key).groupBy(*key).applyInPandas(_comparer(similarity), "node long, n long, head long")


def find_near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept for each of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the other vectors within ``similarity``; groups are what links join.
    """
    with passing_tables(vectors.sparkSession):
        return keep(_grouped(vectors, similarity), "near-vectors", lasting=True)


def _grouped(vectors: DataFrame, similarity: float) -> DataFrame:
    usable = F.expr("label IS NOT NULL AND exists(embedding, x -> x != 0) AND "
                    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    same = F.md5(F.concat(F.col("label").cast("string"), F.lit(":"), F.col("embedding").cast("string")))
    rows = keep_numbered(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label",
                                        F.when(usable, same).alias("same")), "vectors")
    order = F.struct(F.col("vec_id").isNull(), "vec_id", ROW)
    classes = keep(rows.where("same IS NOT NULL").groupBy("same")
                   .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"),
                        F.first("label").cast("string").alias("label"))
                   .withColumns({"node": F.col(f"first.{ROW}"), "dims": F.size("embedding")}), "vector-classes")
    placed = keep(_place(classes, similarity).select("node", "label", "dims", "copies", "embedding", "cells"), "cells")
    links = keep(_links(placed, similarity), "vector-links")
    counts = links.groupBy(F.col("node").alias("of")).agg(F.sum("n").alias("others"))
    joined = components(links.select(F.col("node").alias("a"), F.col("head").alias("b")))
    groups = keep(classes.select("same", "first", "copies", "node").join(counts, F.col("node") == F.col("of"), "left").drop("of")
                  .join(joined.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
                  .select(F.col("same").alias("key"), "first", F.coalesce("component", "node").alias("component"),
                          (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "vector-groups")
    firsts = keep(groups.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("stays")), "vector-firsts")
    known = groups.join(firsts, F.col("component") == F.col("of")).select("key", "n_links", "stays")
    alone = F.col("key").isNull()
    return rows.select(ROW, "vec_id", "same").join(known, F.col("same") == F.col("key"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("stays.vec_id")).alias("component_id"),
        (alone | (F.col(ROW) == F.col(f"stays.{ROW}"))).alias("kept"))


def group_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return find_near_vectors(read(spark, folder, "embeddings"))
