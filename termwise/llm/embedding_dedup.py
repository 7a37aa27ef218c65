"""Near-duplicate embeddings, found block by block.

Unit vectors with a cosine of at least c are at most 2 - 2c apart, squared. If a
rotated vector is split into blocks, at least one block of such a pair keeps to
its proportional part of that distance. So each block is joined by range on its
own, through a grid over its coordinates: a vector lives in one cell and visits
those that the block's part of the distance reaches. What meets in a cell and
keeps to that part is checked exactly, on the whole vectors.

The more vectors a label has, the finer its grid: cells are halved until they
hold about as many vectors as one task compares at once. The rotation and the
places of the cuts are fitted on a bounded sample. They decide how evenly the
cells are filled, never which links are found.

Equal vectors are one row with a weight. A crowded cell is cut into tiles that
separate tasks compare; a tile returns counts and a link to one member of each
group it finds, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.shared import read_table
from termwise.operators.components import connected_components
from termwise.operators.relational import bounded_broadcast
from termwise.sources.sinks import checkpointed

#: Blocks of a vector, members of a tile's side, and vectors in the sample.
_BLOCKS, _TILE, _SAMPLE = 8, 2000, 4096
#: How often one coordinate can be halved.
_HALVINGS = 6
_SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _edges(size: int) -> list[int]:
    blocks = min(_BLOCKS, size)
    return [0, *np.cumsum([len(range(k, size, blocks)) for k in range(blocks)]).tolist()]


def _budget(least: float, blocks: int) -> float:
    """A block's part of the squared distance, with room for rounding."""
    return (2 - 2 * least) / blocks + _SLACK


def _fit(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rotation to the sample's main axes, and the quantiles of each turned coordinate.

    The axes are dealt to the blocks in turn, so that no block holds most of the distance."""
    unit, blocks = _unit(sample), min(_BLOCKS, sample.shape[1])
    axes = np.linalg.eigh(np.atleast_2d(np.cov(unit.T, bias=True)))[1][:, ::-1]
    turn = np.hstack([axes[:, k::blocks] for k in range(blocks)])
    return turn, np.quantile(unit @ turn, np.arange(1, 1 << _HALVINGS) / (1 << _HALVINGS), axis=0)


def _turn(model: dict, size: int) -> np.ndarray:
    """The rotation for vectors of a length; those that the sample lacks stay as they are."""
    return model[size][0] if size in model else np.eye(size)


def _cuts(quantiles: np.ndarray, halvings: int) -> list[np.ndarray]:
    """Where to cut each coordinate of a block, the widest first, to halve its cells so many times."""
    width, taken = quantiles[-1] - quantiles[0], np.zeros(quantiles.shape[1], int)
    for _ in range(min(halvings, _HALVINGS * len(taken))):
        taken[np.argmax(np.where(taken < _HALVINGS, width / 2.0 ** taken, -1))] += 1
    return [places[(1 << _HALVINGS - n) - 1:: 1 << _HALVINGS - n] for places, n in zip(quantiles.T, taken)]


def _reached(part: np.ndarray, cuts: list[np.ndarray], limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``part`` with each cell at most ``limit`` away, squared, and whether they live there."""
    rows, cell, spent, own = np.arange(len(part)), np.zeros(len(part), np.int64), np.zeros(len(part)), np.zeros(len(part), np.int64)
    for x, places in zip(part.T, cuts):
        if len(places):
            away = np.maximum(0, np.maximum(np.append(-np.inf, places) - x[:, None], x[:, None] - np.append(places, np.inf))) ** 2
            total = spent[:, None] + away[rows]
            at, side = np.nonzero(total <= limit)
            rows, cell, spent = rows[at], cell[at] * (len(places) + 1) + side, total[at, side]
            own = own * (len(places) + 1) + np.searchsorted(places, x, "right")
    return rows, cell, cell == own[rows]


def _cells(vectors: pd.Series, halvings: pd.Series, least: float, model: dict) -> pd.Series:
    """For each vector, the cells that it reaches in all blocks, as (cell * blocks + block) * 2, plus 1 where it lives."""
    out = np.empty(len(vectors), object)
    kinds = pd.DataFrame({"size": vectors.map(len).to_numpy(), "halvings": halvings.to_numpy()})
    for (size, times), places in kinds.groupby(["size", "halvings"]).indices.items():
        turned, edges = _unit(np.stack(vectors.iloc[places]).astype(float)) @ _turn(model, size), _edges(size)
        # What keeps to the block's part in a tile must have met in a cell, whatever was rounded.
        limit, rows, codes = _budget(least, len(edges) - 1) + _SLACK, [], []
        for block, (start, end) in enumerate(zip(edges, edges[1:])):
            cuts = _cuts(model[size][1][:, start:end], times) if size in model else []
            row, cell, home = _reached(turned[:, start:end], cuts, limit)
            rows.append(row)
            codes.append((cell * _BLOCKS + block) * 2 + home)
        row, code = np.concatenate(rows), np.concatenate(codes)
        for place, found in zip(places, np.split(code[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row))[:-1])):
            out[place] = found
    return pd.Series(out)


def _compare(least: float, model: Broadcast):
    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the visitors and the residents of one tile. A pair counts
        in the first block that it keeps to, where its later vector lives."""
        block = int(rows["cell"].iloc[0]) % _BLOCKS
        vectors = np.stack(rows["vector"]).astype(float)
        nodes, weights = rows["node"].to_numpy(), rows["weight"].to_numpy()
        home, guest = (np.flatnonzero(rows[side]) for side in ("as_home", "as_guest"))
        turned, edges = _unit(vectors) @ _turn(model.value, vectors.shape[1]), _edges(vectors.shape[1])
        limit, norms = _budget(least, len(edges) - 1), np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

        def near(k: int) -> np.ndarray:
            a, b = turned[home, edges[k]: edges[k + 1]], turned[guest, edges[k]: edges[k + 1]]
            return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T <= limit

        left, right = np.nonzero(near(block) & (nodes[home][:, None] > nodes[guest]))
        left, right = home[left], guest[right]
        for at in range(0, len(left), 1 << 18):
            a, b = left[at: at + (1 << 18)], right[at: at + (1 << 18)]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= least
            for k in range(block):
                part = slice(edges[k], edges[k + 1])
                linked &= ((turned[a, part] - turned[b, part]) ** 2).sum(1) > limit
            left[at: at + (1 << 18)] = np.where(linked, a, -1)
        left, right = left[left >= 0], right[left >= 0]
        links = np.bincount(left, weights[right], len(rows)) + np.bincount(right, weights[left], len(rows))
        hub = nodes.copy()
        while True:
            least_hub = hub.copy()
            np.minimum.at(least_hub, left, hub[right])
            np.minimum.at(least_hub, right, hub[left])
            if (least_hub == hub).all():
                break
            hub = least_hub
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "hub": hub[found], "links": links[found].astype("int64")})

    return tile


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.98) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other rows with the same label and
    a cosine of ``least`` or more) and ``component_id``, the smallest id that
    links lead to.

    Vectors without a label, null, empty or zero ones, and ones with a null or
    non-finite component are linked to nothing, not even to equal ones, and are
    components of their own. Vectors of different lengths are never linked.
    Repeated ids and rows count as so many vectors. Other columns are left out.
    """
    values = F.col(vector_col)
    sound = (F.col(label_col).isNotNull() & values.isNotNull() & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(sound, F.struct(F.col(label_col).alias("label"), values.alias("vector"))).alias("key"))
    distinct = checkpointed(rows.where("key is not null").groupBy("key").agg(F.count("*").alias("weight"), F.min("id").alias("least"))
                            .withColumn("node", F.monotonically_increasing_id()))

    size = F.size("key.vector").alias("size")
    sample = distinct.orderBy(F.xxhash64("node")).limit(_SAMPLE).select("key.vector", size).toPandas()
    model = vectors.sparkSession.sparkContext.broadcast({n: _fit(np.stack(some).astype(float)) for n, some in sample.groupby("size")["vector"]})

    @F.pandas_udf("array<long>")
    def cells(batch: pd.Series, halvings: pd.Series) -> pd.Series:
        return _cells(batch, halvings, least, model.value)

    large = (distinct.groupBy("key.label", size).agg(F.count("*").alias("n")).where(F.col("n") > _TILE)
             .select("label", "size", F.ceil(F.log2(F.col("n") / _TILE)).cast("int").alias("halvings")))
    members = (distinct.select("node", "weight", "key.label", "key.vector", size).join(bounded_broadcast(large), ["label", "size"], "left")
               .withColumn("at", F.explode(cells("vector", F.coalesce("halvings", F.lit(0)))))
               .select("node", "weight", "label", "size", "vector", F.shiftright("at", 1).alias("cell"), (F.col("at") % 2 == 1).alias("home")))
    place = ["label", "size", "cell"]
    crowd = (members.groupBy(*place).agg(F.ceil(F.count_if("home") / _TILE).cast("int").alias("homes"), F.ceil(F.count("*") / _TILE).cast("int").alias("guests"))
             .where("homes > 0"))
    dealt = members.join(crowd, place).withColumns({"h": F.pmod(F.xxhash64("node"), "homes").cast("int"), "g": F.pmod(F.xxhash64("node"), "guests").cast("int")})
    # Tile (h, g) compares the residents of part h with the visitors of part g, residents included.
    visits = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda h: F.struct(h.alias("h"), F.col("g").alias("g")))
    stays = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda g: F.struct(F.col("h").alias("h"), g.alias("g")))
    found = checkpointed(dealt.withColumn("tile", F.explode(F.when(F.col("home"), F.array_union(visits, stays)).otherwise(visits)))
                         .withColumn("as_home", F.col("home") & (F.col("tile.h") == F.col("h"))).withColumn("as_guest", F.col("tile.g") == F.col("g"))
                         .groupBy(*place, "tile").applyInPandas(_compare(least, model), "node long, hub long, links long")
                         .groupBy("node", "hub").agg(F.sum("links").alias("links")))
    parts = connected_components(found.select("node", "hub"))
    linked = distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(parts, "node", "left").select(
        "key", "least", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    least_id = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = linked.join(least_id, "component").select(F.col("key").alias("of"), "n_links", "component_id")
    return rows.join(labels, F.col("key") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def run_embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, and which one of each component stays."""
    found = embedding_links(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
