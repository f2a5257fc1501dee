"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors at cosine c are sqrt(2 - 2c) apart.  After a rotation their squared distance is the
sum over blocks of dimensions, so in at least one block two linked vectors differ by no more than
that block's share of it.

1. Each block is joined on a grid as wide as its budget.  This keeps the points that have any
   partner within the budget, not the pairs.
2. Only those points fetch their whole vectors and meet again.  A pair is left to the first block
   that finds it and verified by the exact cosine.  Each task sends on how many links a vector has
   and just enough links to connect its linked vectors, so a large group costs rows in line with its size.

Rotated vectors are held in whole steps, whose squared distances are exact: every task agrees on
which block finds a pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from citeweave.operators.components import connected_components
from citeweave.llm.frames import sorted_runs
from citeweave.operators.frames import RoundStore
from citeweave.operators.joins import heavy_keys, join_heavy

BLOCK_DIMS = 16        # dimensions of one block
CELL_ROWS = 1000       # rows of either side of a grid cell that meet in one task
STEPS = 2**23          # steps per unit of length; sums of their squares stay exact in doubles
HOME, GUEST, NEIGHBOUR = 0, 1, 2    # a point in its cell, visiting its own cell, visiting a cell beside it
_POINT = "cell long, side int, node long, block int"


def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _budget(threshold: float, dims: int) -> int:
    """The squared distance in steps that linked vectors keep to in at least one block, rounding included."""
    apart = STEPS * np.sqrt(2 - 2 * threshold) + np.sqrt(dims) + 1
    return int(apart**2 / -(-dims // BLOCK_DIMS)) + 1


def _turn(dims: int):
    """Add each vector's direction, rotated and in whole steps."""

    def run(batches):
        for batch in batches:
            if len(batch):
                x = np.array(batch["vector"].tolist(), np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                turned = x / np.linalg.norm(x, axis=1, keepdims=True) @ _rotation(dims)
                yield batch.assign(turned=list(np.rint(turned * STEPS).astype(np.int32)))

    return run


def _place(turned: DataFrame, dims: int, budget: int) -> DataFrame:
    """Each vector's points: at home in their cell, and visiting it and half of the cells around it."""
    width = int(np.sqrt(budget)) + 1
    blocks = F.array(*[F.slice("turned", at + 1, BLOCK_DIMS) for at in range(0, dims, BLOCK_DIMS)])
    visits = ((0, 0, HOME), (0, 0, GUEST), (0, 1, NEIGHBOUR), (1, -1, NEIGHBOUR), (1, 0, NEIGHBOUR), (1, 1, NEIGHBOUR))

    def line(axis: int) -> Column:
        return F.floor(F.coalesce(F.get("point", F.lit(axis)), F.lit(0)) / width)

    stay = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(side).alias("side")) for x, y, side in visits])
    return (turned.select("node", "label", F.posexplode(blocks).alias("block", "point"))
            .select("*", F.explode(stay).alias("to"))
            .select(F.xxhash64("label", F.lit(dims), "block", line(0) + F.col("to.x"), line(1) + F.col("to.y")).alias("cell"),
                    F.col("to.side").alias("side"), "node", "block", "point"))


def _split(points: DataFrame) -> DataFrame:
    """Cut crowded cells into parts such that every home row meets every visitor in one of them."""
    guest = F.col("side") != HOME
    counts = points.groupBy("cell").agg(F.count_if(guest).alias("guests"), F.count_if(~guest).alias("homes"))
    counts = counts.where("guests > 0 and homes > 0").select(
        "cell", F.ceil(F.col("guests") / CELL_ROWS).alias("g"), F.ceil(F.col("homes") / CELL_ROWS).alias("h"))
    own = F.xxhash64("node")
    parts = F.when(guest, F.transform(F.sequence(F.lit(0).cast("long"), F.col("h") - 1),
                                      lambda k: F.xxhash64("cell", k, F.pmod(own, "g")))) \
        .otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col("g") - 1), lambda k: F.xxhash64("cell", F.pmod(own, "h"), k)))
    return (join_heavy(points, counts, "cell", heavy_keys(points, ["cell"]))
            .select(F.explode(parts).alias("cell"), "side", "node", "block", "point"))


def _sides(cell: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """The home rows, the visitors, and which of their pairs count: each pair of vectors once."""
    at_home = cell["side"].to_numpy() == HOME
    home, guests = cell[at_home], cell[~at_home]
    a, b = home["node"].to_numpy()[:, None], guests["node"].to_numpy()
    return home, guests, np.where(guests["side"].to_numpy() == NEIGHBOUR, a != b, a < b)


def _near(a: np.ndarray, b: np.ndarray, budget: int) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T <= budget


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def _partnered(budget: int):
    """The points of a cell that have a partner on the other side within the block's budget."""

    def run(batches):
        for cell in sorted_runs(batches, "cell"):
            home, guests, pairs = _sides(cell)
            if pairs.any():
                pairs &= _near(_rows(home["point"]), _rows(guests["point"]), budget)
                if pairs.any():
                    yield pd.concat([home[pairs.any(axis=1)], guests[pairs.any(axis=0)]])[["cell", "side", "node", "block"]]

    return run


def _reach(x: np.ndarray, y: np.ndarray, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """The pairs whose cosine is at least ``threshold``; those close to it are computed one by one."""
    long_x, long_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    cosine = (x / long_x[:, None]) @ (y / long_y[:, None]).T
    linked = pairs & (cosine >= threshold)
    i, j = np.nonzero(pairs & (np.abs(cosine - threshold) < 1e-9))
    linked[i, j] = (x[i] * y[j]).sum(axis=1) / (long_x[i] * long_y[j]) >= threshold
    return linked


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of links that connect whatever ``linked`` connects, fewer than its rows and columns."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    found = [np.empty((2, 0), np.int64)]
    while rows.any():
        front = np.array([rows.argmax()])
        rows[front] = False
        while len(front):
            reached = linked[front] & columns
            j = np.flatnonzero(reached.any(axis=0))
            found.append(np.stack([front[reached[:, j].argmax(axis=0)], j]))
            columns[j] = False
            back = linked[:, j] & rows[:, None]
            front = np.flatnonzero(back.any(axis=1))
            if len(front):
                found.append(np.stack([front, j[back[front].argmax(axis=1)]]))
            rows[front] = False
    i, j = np.concatenate(found, axis=1)
    return i, j


def _link(threshold: float, budget: int):
    """Verify the pairs of a cell that no earlier block finds.

    Returns connecting links (a, b) with n = 0, and for each linked vector a = b with n, the rows it is linked to.
    """

    def run(batches):
        for cell in sorted_runs(batches, "cell"):
            home, guests, pairs = _sides(cell)
            if not pairs.any():
                continue
            at = int(cell["block"].iloc[0]) * BLOCK_DIMS
            a, b = _rows(home["turned"]), _rows(guests["turned"])
            pairs &= _near(a[:, at: at + BLOCK_DIMS], b[:, at: at + BLOCK_DIMS], budget)
            for k in range(0, at, BLOCK_DIMS):
                pairs &= ~_near(a[:, k: k + BLOCK_DIMS], b[:, k: k + BLOCK_DIMS], budget)
            linked = _reach(_rows(home["vector"]), _rows(guests["vector"]), pairs, threshold)
            i, j = _spanning(linked)
            x, y = home["node"].to_numpy(), guests["node"].to_numpy()
            nodes = np.concatenate([x, y])
            others = np.concatenate([linked @ guests["copies"].to_numpy(), home["copies"].to_numpy() @ linked])
            yield pd.DataFrame({"a": np.concatenate([x[i], nodes[others > 0]]), "b": np.concatenate([y[j], nodes[others > 0]]),
                                "n": np.concatenate([np.zeros(len(i), np.int64), others[others > 0]])})

    return run


def _by_cell(points: DataFrame) -> DataFrame:
    return points.repartition("cell").sortWithinPartitions("cell")


def link_embeddings(spark: SparkSession, vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, embedding and label.  Returns one row per input row: vec_id, n_links
    (other rows linked directly), component_id (smallest vec_id reachable) and kept.  Rows with a
    null label, and vectors that are null, empty, all zeros or hold a null or non-finite value,
    link with nothing.  Vectors of different lengths never link.  Equal vectors of a label are
    compared once and counted each.  An empty table gives an empty result, and other columns are ignored.
    """
    store = RoundStore(spark, "embedding-links", keep=3)
    sound = (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull()
    rows = store.put(vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
                     .withColumn("node", F.when(sound, F.xxhash64("label", "vector"))), pin=True)
    distinct = store.put(rows.where("node is not null").groupBy("node")
                         .agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                              F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")), pin=True)
    links = spark.createDataFrame([], "a long, b long, n long")
    for (dims,) in distinct.select(F.size("vector")).distinct().collect():      # one or a few lengths
        budget = _budget(threshold, dims)
        same = distinct.where(F.size("vector") == dims).select("node", "label", "vector", "copies")
        turned = store.put(same.mapInPandas(_turn(dims), StructType([*same.schema, StructField("turned", ArrayType(IntegerType()))])), pin=True)
        points = store.put(_place(turned, dims, budget), pin=True)
        open_ = store.put(_by_cell(_split(points)).mapInPandas(_partnered(budget), _POINT), pin=True)
        links = links.unionByName(_by_cell(open_.join(turned.drop("label"), "node"))
                                  .mapInPandas(_link(threshold, budget), "a long, b long, n long"))
    links = store.put(links, pin=True)
    others = links.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = store.put(distinct.select("node", "copies", "first_id").join(others, "node", "left")
                      .join(connected_components(links.where("n = 0"), store), "node", "left")
                      .withColumn("component", F.coalesce("component", "node")), pin=True)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    answers = (join_heavy(named, smallest, "component", heavy_keys(named, ["component"]))
               .select("node", "smallest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n")))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return store.finish(rows.join(answers, "node", "left")
                        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
                        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label of the embeddings table."""
    return link_embeddings(spark, spark.read.parquet(f"{tables}/embeddings.parquet"))
