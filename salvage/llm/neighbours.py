"""Nearest neighbours by cosine, through balanced posting lists.

Clustering a sample gives centroids of about equally many vectors. Each vector
is stored in the lists of all centroids that are nearly as close as its
closest one, so vectors near a boundary are found from both sides. A graph
that links each centroid to its nearest ones leads to the lists worth reading:
those not much farther from the query than the closest, by a ratio and a
number that are tried out on the sample. Queries that find too few vectors
there read more lists. Lists of neighbouring centroids lie in one cell, which a
query visits once, however many of its lists it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors clustered at most; every vector is indexed.
SAMPLE = 40_000
#: Distinct vectors per list aimed at, and centroids at most (they are sent to all executors).
LIST_SIZE, MOST_LISTS = 160, 4096
#: Clusters of less than one part in so many of the size aimed at are merged.
SMALLEST = 4
#: Queries with too few neighbours look at so many times more lists.
WIDER = 4
#: A vector is stored with all centroids at most this much farther than its closest one, up to a number.
STORE_RATIO, STORE_VIEW = 1.15, 4
#: Links of each centroid, and centroids that a walk keeps in view at least: fewer would end it too early.
LINKS, LEAST_VIEW = 24, 16
#: Share of the sample's own neighbours that the search must be wide enough to find, and vectors to try it with.
AIM, TRIALS = 0.97, 400
#: Vectors that a cell holds about at most, and cells at least. Lists longer than a cell are dealt out over several.
CELL_SIZE, FEWEST_CELLS = 40_000, 16
FOUND = "query_group long, vec_group long, score double"


@dataclass
class Centroids:
    """Unit centroids, each linked to its nearest ones."""

    points: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``view`` closest centroids that a best-first walk meets, and their distances, closest first.

        All vectors walk at once: each follows the links of the closest
        centroid it has not left yet, until none of those in view is new.
        """
        wanted, view = min(view, len(self.points)), min(max(view, LEAST_VIEW), len(self.points))
        rows = np.arange(len(vectors))
        entry = np.arange(0, len(self.points), max(1, len(self.points) // view))[:view]
        at = np.repeat(entry[None], len(vectors), 0)
        near = vectors @ self.points[entry].T
        met = np.zeros((len(vectors), len(self.points)), bool)
        left = np.zeros_like(met)
        met[:, entry] = True
        active = rows
        while len(active):
            open_near = np.where(left[active[:, None], at[active]], -np.inf, near[active])
            best = open_near.argmax(1)
            active = active[open_near.max(1) > -np.inf]
            if not len(active):
                break
            here = at[active, best[open_near.max(1) > -np.inf]]
            left[active, here] = True
            links = self.links[here]
            new = np.where(met[active[:, None], links], -np.inf, np.einsum("ijk,ik->ij", self.points[links], vectors[active]))
            met[active[:, None], links] = True
            both_at, both = np.concatenate([at[active], links], 1), np.concatenate([near[active], new], 1)
            kept = np.argpartition(-both, view - 1, 1)[:, :view]
            at[active], near[active] = np.take_along_axis(both_at, kept, 1), np.take_along_axis(both, kept, 1)
        order = np.argsort(-near, 1, kind="stable")[:, :wanted]
        near = np.take_along_axis(near, order, 1)
        return np.take_along_axis(at, order, 1), np.sqrt(np.maximum(0, 2 - 2 * near))


def cluster(sample: np.ndarray, lists: int) -> Centroids:
    """About ``lists`` centroids with about equal shares of the unit vectors in ``sample``."""
    rng, limit = np.random.default_rng(11), max(1, len(sample) // max(1, lists))
    open_parts, sums, sizes = [np.arange(len(sample))], [], []
    while open_parts:
        part = open_parts.pop()
        vectors, branches = sample[part], min(16, -(-len(part) // limit))
        if branches > 1:
            means = vectors[rng.choice(len(part), branches, replace=False)]
            for _ in range(8):
                nearest = (vectors @ means.T).argmax(1)
                totals = np.stack([np.bincount(nearest, vectors[:, d], branches) for d in range(vectors.shape[1])], 1)
                means = np.where(np.bincount(nearest, minlength=branches)[:, None] > 0, totals, means)
                means = unit(means)
            parts = [part[nearest == b] for b in range(branches) if (nearest == b).any()]
            if len(parts) > 1:
                open_parts += parts
                continue
        sums.append(vectors.sum(0))
        sizes.append(len(part))
    sums, sizes = np.array(sums).reshape(len(sums), sample.shape[1]), np.array(sizes)
    while len(sizes) > 1 and sizes.min() * SMALLEST < limit:  # the smallest joins its nearest
        i, points = sizes.argmin(), unit(sums)
        near = points @ points[i]
        near[i] = -np.inf
        j = near.argmax()
        sums[j], sizes[j] = sums[j] + sums[i], sizes[j] + sizes[i]
        sums, sizes = np.delete(sums, i, 0), np.delete(sizes, i)
    points = unit(sums)
    links = np.stack([np.argsort(-(points @ p), kind="stable")[:LINKS + 1] for p in points]) if len(points) else np.zeros((0, 1), int)
    return Centroids(points, links)


def search_width(centroids: Centroids, sample: np.ndarray, k: int) -> tuple[int, float]:
    """How many centroids to keep in view and how much farther than the closest they may be, tried on the sample.

    The whole data are denser than the sample, so their neighbours are closer
    and at least as easy to find.
    """
    tried = np.random.default_rng(13).permutation(len(sample))[:TRIALS]
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -np.inf
    near = np.argsort(-scores, 1)[:, :min(k, len(sample) - 1)]
    if not near.size:
        return STORE_VIEW, 1.0
    at, distance = centroids.nearest(sample[near.ravel()], STORE_VIEW)
    stored = distance <= np.maximum(distance[:, :1] * STORE_RATIO, 1e-9)
    every = np.sqrt(np.maximum(0, 2 - 2 * sample[tried] @ centroids.points.T))
    ratios = every / np.maximum(every.min(1, keepdims=True), 1e-9)
    places = every.argsort(1, kind="stable").argsort(1)

    def needed(measure: np.ndarray) -> float:
        """The least value up to which lists must be read to meet the aimed share of neighbours."""
        of_lists = np.take_along_axis(np.repeat(measure, near.shape[1], 0), at, 1)
        return float(np.quantile(np.where(stored, of_lists, np.inf).min(1), AIM, method="higher"))

    return min(len(centroids.points), max(STORE_VIEW, int(needed(places)) + 1)), needed(ratios)


def by_list(lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """The rows that name each list."""
    lists = lists.combine_chunks()
    rows, named = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    order = np.argsort(named, kind="stable")
    found, begins = np.unique(named[order], return_index=True)
    return dict(zip(found.tolist(), np.split(rows[order], begins[1:])))


def best_in_cell(queries: np.ndarray, asked: dict[int, np.ndarray], ids: np.ndarray, points: np.ndarray, held: dict[int, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the places of the ``k`` best points in the lists it asks for, and their cosines (-inf: no more).

    ``ids`` ascend; ties go to the smaller. A point in several lists counts once.
    """
    best, score = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    for name in asked.keys() & held.keys():
        members = held[name]
        for rows in (asked[name][i:i + 1000] for i in range(0, len(asked[name]), 1000)):
            scores = queries[rows] @ points[members].T
            top = np.argsort(-scores, 1, kind="stable")[:, :k]
            new, scores = members[top], np.take_along_axis(scores, top, 1)
            scores[(new[:, :, None] == best[rows][:, None, :]).any(2)] = -np.inf
            both, both_scores = np.concatenate([best[rows], new], 1), np.concatenate([score[rows], scores], 1)
            order = np.lexsort((both, -both_scores), axis=-1)[:, :k]
            best[rows], score[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(both_scores, order, 1)
    for i in range(0, len(queries), 1000):  # a matrix product's last bits depend on its shape, these do not
        exact = (queries[i:i + 1000, None] * points[best[i:i + 1000]]).sum(2) if len(points) else score[i:i + 1000]
        score[i:i + 1000] = np.where(score[i:i + 1000] > -np.inf, exact, -np.inf)
    return best, score


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(column), -1)


def usable(vector: str) -> Column:
    """True for vectors without null and non-finite components that are not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors(vec_id, embedding)`` for which ``is_query`` holds.

    One row per neighbour: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine in double precision; ties go to the smaller id. A
    vector is not its own neighbour. Fewer than ``k`` are found only if there
    are no more. Null, zero and non-finite vectors, null
    ids and vectors of another length than most take no part.

    Equal vectors are searched once. Of each such group only the ``k + 1``
    smallest ids can be among anyone's nearest, so no more are carried along.
    """
    spark = vectors.sparkSession
    given = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", is_query.alias("is_query"))
    sizes = given.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    given = given.where(F.size("embedding") == (sizes.n if sizes else 0)).dropDuplicates(["vec_id"])
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    first = given.withColumn("nth", F.row_number().over(by_vector)).where(F.col("nth") <= k + 1)
    groups = first.groupBy("embedding").agg(F.min("vec_id").alias("vec_group"), F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    n = groups.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = groups.where(F.pmod(F.xxhash64("vec_group"), F.lit(1 << 20)) <= int(min(1.0, SAMPLE / n) * (1 << 20))).select("embedding", "vec_group")
    sample = chosen.toArrow().sort_by("vec_group")
    points = unit(matrix(sample["embedding"]))
    found = cluster(points, min(MOST_LISTS, -(-n // LIST_SIZE)))
    view, ratio = search_width(found, points, k)
    centroids = spark.sparkContext.broadcast(found)

    # Neighbouring centroids have neighbouring numbers, as clustering splits one part after the other.
    n_lists, parts = len(found.points), max(FEWEST_CELLS, -(-STORE_VIEW * n // CELL_SIZE))
    cells = min(n_lists, parts)
    shards = -(-parts // cells) if parts > FEWEST_CELLS else 1

    def assign(view: int, ratio: float):
        """Rows of an id and a vector, once for each cell with lists nearly as close as the closest one."""
        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                    at, distance = centroids.value.nearest(unit(matrix(part.column("embedding"))), view)
                    near = distance <= np.maximum(distance[:, :1] * ratio, 1e-9) if ratio < np.inf else np.ones(distance.shape, bool)
                    row, column = np.nonzero(near)
                    lists = at[row, column]
                    order = np.lexsort((lists, row))
                    row, lists = row[order], lists[order]
                    cell = lists * cells // n_lists
                    begins = np.flatnonzero(np.diff(row * cells + cell, prepend=-1))
                    of_cell = pa.ListArray.from_arrays(pa.array([*begins, len(row)], pa.int32()), pa.array(lists.astype("int32")))
                    yield pa.RecordBatch.from_arrays([pa.array(cell[begins].astype("int32")), of_cell, *part.take(pa.array(row[begins])).columns], ["cell", "lists", *part.schema.names])
        return assign

    query_groups = given.where("is_query").select("vec_id", "embedding").join(groups.select("embedding", "vec_group"), "embedding").select(F.col("vec_id").alias("query_id"), F.col("vec_group").alias("query_group"), "embedding").checkpoint()
    stored = groups.select("vec_group", "embedding").mapInArrow(assign(STORE_VIEW, STORE_RATIO), "cell int, lists array<int>, vec_group long, embedding array<float>")
    stored = stored.withColumn("shard", F.pmod(F.xxhash64("vec_group"), F.lit(shards)).cast("int"))

    def compare(probes: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(probes) or not len(stored):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_group", "vec_group", "score"])
        stored = stored.sort_by("vec_group")
        ids = stored["vec_group"].to_numpy()
        best, score = best_in_cell(unit(matrix(probes["embedding"])), by_list(probes["lists"]), ids, unit(matrix(stored["embedding"])), by_list(stored["lists"]), k + 1)
        row, column = np.nonzero(score > -np.inf)
        return pa.table([pa.array(probes["query_group"].to_numpy()[row]), pa.array(ids[best[row, column]]), pa.array(score[row, column])], ["query_group", "vec_group", "score"])

    def search(queries: DataFrame, view: int, ratio: float) -> DataFrame:
        # The walk to the lists is long for the few bytes of a query, so Spark would join all queries in one task.
        spread = queries.repartition(max(spark.sparkContext.defaultParallelism, n // 1_000_000), "query_group").dropDuplicates(["query_group"])
        probes = spread.select("query_group", "embedding").mapInArrow(assign(view, ratio), "cell int, lists array<int>, query_group long, embedding array<float>")
        probes = probes.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        near = probes.groupBy("cell", "shard").cogroup(stored.groupBy("cell", "shard")).applyInArrow(compare, FOUND)
        near = near.groupBy("query_group", "vec_group").agg(F.max("score").alias("score"))  # a pair can meet in several cells
        ranked = near.withColumn("nth", F.row_number().over(Window.partitionBy("query_group").orderBy(F.desc("score"), "vec_group"))).where(F.col("nth") <= k + 1)
        ids = ranked.join(groups.select("vec_group", "ids"), "vec_group").select("query_group", "score", F.explode("ids").alias("vec_id"))
        pairs = queries.select("query_id", "query_group").join(ids, "query_group").where("query_id <> vec_id")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").checkpoint()

    result = search(query_groups, view, ratio)
    while view < len(found.points) or ratio < np.inf:
        full = result.where(F.col("rank") == k).select("query_id")
        short = query_groups.join(full, "query_id", "left_anti").checkpoint()
        if short.isEmpty():
            break
        view, ratio = min(len(found.points), view * WIDER), np.inf
        result = result.join(full, "query_id", "left_semi").unionByName(search(short, view, ratio))
    return result
