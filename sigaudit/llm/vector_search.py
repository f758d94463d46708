"""Exact top-k search by inner product with M-trees.

The vectors are dealt over several M-trees.  A tree is a table of pages: each has a
pivot, the covering radius around it and the pivot's distance to its parent's, and a
leaf page also holds its vectors with their distances to the pivot.  For a query
``q`` no vector within ``r`` of a pivot ``p`` scores more than ``q.p + |q| r``.  The
search opens the most promising page first and skips a page when it cannot beat the
k-th best score so far.  Parent distances bound a child's score before its own pivot
is compared at all.

Each vector is sent once, to the task that builds its tree.  The queries follow it
there and go down the tree in blocks, each only into the pages that its own bounds
leave open.  A tree gives its k best for each query, and a ranking over these few
rows gives the answer.  Larger trees mean fewer copies of the queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.llm.storage import stored

TOP = 20
#: Vectors of a tree, of a leaf page, and queries of a block.
TREE_VECTORS, LEAF_VECTORS, QUERY_BLOCK = 10_000, 512, 500
#: Tasks that trees are dealt over; beyond as many trees, a task takes several, one after another.
MOST_TASKS = 10_000
#: Pages under one inner page.
FANOUT = 12
#: Room for rounding when bounds are compared with scores, as a share of the largest possible score.
SLACK = 1e-12
#: The lowest score; below it stands the mark of an empty place.
LOWEST = -(2 ** 63 - 1)
EMPTY = LOWEST - 1


@dataclass
class Page:
    """A node of the tree; ``distances`` are those of its children's pivots or of its vectors to its pivot.

    ``places`` are the rows of a leaf's vectors in the tree's table.
    """

    pivot: np.ndarray
    radius: float
    distances: np.ndarray
    children: list[Page] | None
    places: np.ndarray | None


def build_page(places: np.ndarray, vectors: np.ndarray, pivot: np.ndarray) -> Page:
    """The page around ``pivot`` that covers all the vectors, with the pages below it."""
    distances = np.sqrt(((vectors - pivot) ** 2).sum(axis=1))
    radius = float(distances.max())
    if len(places) <= LEAF_VECTORS:
        return Page(pivot, radius, distances, None, places)
    # Pivots far from each other: the next is the vector farthest from all before.
    pivots, nearest = [vectors[int(distances.argmin())]], np.full(len(places), np.inf)
    for _ in range(FANOUT - 1):
        nearest = np.minimum(nearest, ((vectors - pivots[-1]) ** 2).sum(axis=1))
        if nearest.max() == 0:
            break
        pivots.append(vectors[int(nearest.argmax())])
    gaps = np.stack([((vectors - p) ** 2).sum(axis=1) for p in pivots])
    side = gaps.argmin(axis=0)
    if len(pivots) == 1 or np.bincount(side).max() > 0.9 * len(places):
        # Mostly equal vectors: any even cut is as good.
        side = np.argsort(np.argsort(distances, kind="stable"), kind="stable") * FANOUT // len(places)
    parts = [np.flatnonzero(side == i) for i in np.unique(side)]
    children = [build_page(places[part], vectors[part], vectors[part[int(gaps[min(i, len(pivots) - 1)][part].argmin())]])
                for i, part in enumerate(parts)]
    below = np.stack([child.pivot for child in children])
    return Page(pivot, radius, np.sqrt(((below - pivot) ** 2).sum(axis=1)), children, None)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices; one beyond the range of a long is given as its end."""
    reach = 1.0
    for matrix in (left, right):
        reach *= np.sqrt((matrix.astype(float) ** 2).sum(axis=1).max(initial=0))
    # No partial sum exceeds the product of the lengths, so each way is exact within its limit.
    if reach < 2 ** 53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    if reach < 2 ** 62:
        return left @ right.T
    return np.clip(left.astype(object) @ right.T.astype(object), LOWEST, -LOWEST).astype(np.int64)


def search(root: Page, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own_ids: np.ndarray,
           top: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and places of the ``top`` best vectors for each query, best first; ``EMPTY`` scores fill short lists.

    ``vectors`` is the tree's table, in the order of ``ids``, so that ties go to the
    smaller place.  Vectors with a query's own id are left out for it.
    """
    points = queries.astype(float)
    lengths = np.sqrt((points ** 2).sum(axis=1))
    slack = SLACK * lengths * (np.sqrt((root.pivot ** 2).sum()) + root.radius)
    best, found = np.full((len(queries), top), EMPTY), np.zeros((len(queries), top), np.int64)
    least = np.full(len(queries), -np.inf)
    heap = [(0.0, 0, root, np.arange(len(queries)), points @ root.pivot)]
    number = 0
    while heap:
        _, _, page, asking, scores = heapq.heappop(heap)
        open_for = scores + lengths[asking] * page.radius + slack[asking] >= least[asking]
        asking, scores = asking[open_for], scores[open_for]
        reach = page.distances if page.children is None else page.distances + np.array([c.radius for c in page.children])
        hopeful = scores[:, None] + lengths[asking, None] * reach + slack[asking, None] >= least[asking, None]
        some = np.flatnonzero(hopeful.any(axis=0))
        if page.children is None and len(some):
            _take_best(best, found, asking, page.places[some], vectors, ids, queries, own_ids)
            last = best[asking, -1]
            least[asking] = np.where(last <= LOWEST, -np.inf, last)
        elif page.children is not None:
            for i in some:
                child, those = page.children[i], asking[hopeful[:, i]]
                products = points[those] @ child.pivot
                number += 1
                heapq.heappush(heap, (-float((products + lengths[those] * child.radius).max()), number, child, those, products))
    return best, found


def _take_best(best, found, asking, places, vectors, ids, queries, own_ids) -> None:
    """Merge the vectors at ``places`` into the lists of the queries ``asking``."""
    top = best.shape[1]
    products = exact_products(queries[asking], vectors[places])
    products[ids[places] == own_ids[asking, None]] = EMPTY
    bar = np.maximum(best[asking, -1], LOWEST)
    if len(places) > top:
        bar = np.maximum(bar, np.partition(products, -top, axis=1)[:, -top])
    new, column = np.nonzero(products >= bar[:, None])
    old, slot = np.nonzero(best[asking] != EMPTY)
    row = np.concatenate([old, new])
    scores = np.concatenate([best[asking[old], slot], products[new, column]])
    spots = np.concatenate([found[asking[old], slot], places[column]])
    order = np.lexsort((spots, -scores, row))
    row, scores, spots = row[order], scores[order], spots[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    kept = rank < top
    best[asking[row[kept]], rank[kept]] = scores[kept]
    found[asking[row[kept]], rank[kept]] = spots[kept]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """The lists as rows of ``width`` numbers, cut or filled up with zeros."""
    lengths, values = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    row, column = np.repeat(np.arange(len(lists)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix, inside = np.zeros((len(lists), width), np.int64), column < width
    matrix[row[inside], column[inside]] = values[inside]
    return matrix


def _search_trees(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Build each tree from its vectors, then send the queries that follow them down it."""
    number, shelf, tree = None, [], None
    for batch in batches:
        kind = batch["tree"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]):
            part = batch.slice(start, end - start)
            if start == end:
                continue
            if kind[start] // 2 != number:
                number, shelf, tree = kind[start] // 2, [], None
            if kind[start] % 2 == 0:
                shelf.append(part)
                continue
            if shelf:
                rows = pa.Table.from_batches(shelf).combine_chunks()
                lists = rows["vector"].chunk(0)
                width = int(lists.value_lengths().to_numpy(zero_copy_only=False).max())
                vectors, ids, shelf = _matrix(lists, width), rows["vec_id"].to_numpy(), []
                points = vectors.astype(float)
                tree = build_page(np.arange(len(ids)), points, points.mean(axis=0))
            for first in range(0, len(part) if tree else 0, QUERY_BLOCK):
                block = part.slice(first, QUERY_BLOCK)
                asked = block["vec_id"].to_numpy()
                best, found = search(tree, vectors, ids, _matrix(block["vector"], width), asked, top)
                row, rank = np.nonzero(best != EMPTY)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": asked[row], "vec_id": ids[found[row, rank]], "score": best[row, rank]})


def quantised(embedding: Column, steps: int = 64) -> Column:
    """Each component times ``steps``, rounded down; null where the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of each query with the other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers; a shorter vector counts as
    filled up with zeros).  Rows without an id or a vector, or with a null component, take
    no part.  Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  Rows with the query's own id are never its candidates.  A repeated
    row is a candidate each time, and a repeated query is asked once.
    """
    whole = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    points = stored(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("asks"),
                                   F.rand(1).alias("draw")).filter(whole), "search-vectors")
    trees = max(-(-points.count() // TREE_VECTORS), 1)
    shelves = points.select((F.col("draw") * trees).cast("long").alias("tree"), F.lit(False).alias("asks"), "vec_id", "vector")
    questions = points.filter("asks").dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree"), "asks", "vec_id", "vector")
    found = (shelves.unionByName(questions).repartitionById(min(trees, MOST_TASKS), F.col("tree").cast("int") % min(trees, MOST_TASKS))
             .sortWithinPartitions("tree", "asks", "vec_id")
             .mapInArrow(lambda batches: _search_trees(batches, top), "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
