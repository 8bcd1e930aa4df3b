"""Exact search for the vectors with the highest inner products, as a Voronoi join.

Pivots split vectors into cells. The size and radius of each cell bound every inner
product between its vectors and a group of queries, so whole cells that cannot hold one
of a group's best are never sent to it. What remains meets the group in blocks of
bounded size, each solved on its own, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Cells, most queries in a group and most data vectors in a block.
PIVOTS = 128
GROUP_QUERIES = 8192
BLOCK_VECTORS = 32768
_AT_ONCE = 128


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _needed_cells(pivots: np.ndarray, cells: pd.DataFrame, k: int, own: int = 1) -> dict[int, np.ndarray]:
    """For each cell with queries, the cells that may hold one of their k best.

    For a query within R of pivot p and a vector within r of pivot c, the inner product
    differs from p.c by at most |p| r + |c| R + R r. Up to ``own`` rows have a query's own id.
    """
    c, size = pivots[cells["cell"]], cells["size"].to_numpy()
    radius, queries = cells["radius"].to_numpy(), cells["query_radius"].to_numpy()
    norm = np.linalg.norm(c, axis=1)
    needed = {}
    for i in np.flatnonzero(~np.isnan(queries)):
        middle = c @ c[i]
        slack = norm[i] * radius + norm * queries[i] + queries[i] * radius
        slack += 1e-9 * (1 + np.abs(middle) + slack)
        order = np.argsort(slack - middle)
        # More than k, as a query's own rows do not count.
        enough = np.searchsorted(np.cumsum(size[order]), k + own)
        floor = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        needed[int(cells["cell"].iloc[i])] = cells["cell"].to_numpy()[middle + slack >= floor]
    return needed


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The k best of one block for each query, ties to the smaller id."""
    data = data.sort_values("id")
    ids, vectors, asked = data["id"].to_numpy(), _matrix(data["vector"], width), queries["query_id"].to_numpy()
    found = []
    for start in range(0, len(queries), _AT_ONCE):
        own = asked[start : start + _AT_ONCE]
        scores = _matrix(queries["query_vector"].iloc[start : start + _AT_ONCE], width) @ vectors.T
        scores[own[:, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            better = scores > least[:, None]
            # Of those that tie for the last places, the first in id order fill them.
            level = scores == least[:, None]
            better |= level & (np.cumsum(level, axis=1) <= (k - better.sum(axis=1))[:, None])
        else:
            better = np.ones_like(scores, dtype=bool)
        row, column = np.nonzero(better & (scores > -np.inf))
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_inner_products(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row marked as a query.

    ``vectors`` has ``id`` (long), ``vector`` (array of double) and ``is_query``. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a row is no answer to a
    query of its own id, and ties go to the smaller id. Rows with a null id or vector, or
    with null or non-finite components, take no part; shorter vectors count as filled up
    with zeros. Repeated rows are answers each, but
    ask once: of several query rows with one id, the smallest vector asks. Without queries the result is empty.

    The pivots are ``PIVOTS`` vectors in the order of a hash of their ids; they decide how
    much is sent where, never which rows are found.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).select("id", "vector", F.coalesce("is_query", F.lit(False)).alias("is_query"))
    result = "query_id long, vec_id long, score double"
    chosen = rows.select("vector", F.xxhash64("id").alias("draw")).orderBy("draw").limit(PIVOTS).toPandas()["vector"]
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = _matrix(chosen, width)

    @F.pandas_udf("cell int, distance double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch, width)
            cell = np.argmin((pivots**2).sum(axis=1) - 2 * points @ pivots.T, axis=1)
            yield pd.DataFrame({"cell": cell, "distance": np.linalg.norm(points - pivots[cell], axis=1)})

    placed = rows.withColumn("at", nearest("vector")).select("id", "vector", "is_query", "at.*").checkpoint()
    copies = placed.groupBy("id").agg(F.count("*").alias("rows"), F.max("is_query").alias("asks")).where("asks")
    own = copies.agg(F.max("rows")).first()[0] or 1
    of_queries = F.when(F.col("is_query"), F.col("distance"))
    cells = placed.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius"), F.count(of_queries).alias("queries"), F.max(of_queries).alias("query_radius")
    ).toPandas()  # at most PIVOTS rows
    cells["query_radius"] = cells["query_radius"].astype(float)

    # Neighbouring cells' queries share a group up to its size; a larger cell gets several.
    needed, groups, spread, filled = _needed_cells(pivots, cells, k, own), [], [], GROUP_QUERIES
    for cell in sorted(needed, key=lambda c: tuple(pivots[c])):
        count = int(cells.loc[cells["cell"] == cell, "queries"].iloc[0])
        if filled + count > GROUP_QUERIES:
            first, several = len(groups), -(-count // GROUP_QUERIES)
            groups += [set() for _ in range(several)]
            filled = 0 if several == 1 else GROUP_QUERIES
        filled += count
        spread.append((cell, first, several))
        for group in groups[first : first + several]:
            group.update(needed[cell].tolist())
    spark = vectors.sparkSession
    blocks = max(1, -(-int(cells["size"].sum()) // BLOCK_VECTORS))
    routes = spark.createDataFrame([(int(c), g) for g, cells_ in enumerate(groups) for c in cells_], "cell int, group int")
    starts = spark.createDataFrame(spread, "cell int, first int, several int")
    data = placed.join(F.broadcast(routes), "cell").select("group", F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long")).alias("block"), "id", "vector")
    queries = placed.where("is_query").groupBy("id").agg(F.min(F.struct("vector", "cell")).alias("row")).select("id", "row.*")
    asked = queries.join(F.broadcast(starts), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("id", F.lit("group")), F.col("several"))).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.col("id").alias("query_id"), F.col("vector").alias("query_vector"),
    )
    partial = (
        asked.groupBy("group", "block")
        .cogroup(data.groupBy("group", "block"))
        .applyInPandas(lambda q, d: _best(q, d, k, width), result)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
