"""Mine hard negatives for contrastive training from labelled embeddings.

For an anchor and one of its positives, a hard negative is a vector of another
label that is nearly, but not quite, as similar to the anchor as the positive.
Vectors are searched through an inverted multi-index: each half of a vector has
a codebook of its own, and a pair of half centroids is a cell.  An anchor visits
the cells in the order of the best score that a member can have, taken from a
heap over both sorted halves, and stops when no cell left can change its result.

Every task indexes the vectors it reads and searches them for all anchors of a
chunk, so vectors are never shuffled for the search; only each task's best rows
are, to be merged.  Anchors are broadcast in chunks of a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.storage import stage
from wxlake.plans.context import shared_work_dir

#: Vectors that the codebooks are fitted on, those with the smallest hashes of their ids.
SAMPLE = 8192
#: Centroids of each half.
CENTROIDS = 12
#: Vectors that are indexed together, and anchors that are searched in one pass.
BLOCK, ANCHORS = 8192, 8192
#: Vectors scored at least at a time, if the cells left can still matter.
STEP = 512

FOUND = pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
FOUND_DDL = "anchor_id long, vec_id long, score double"
RESULT_DDL = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, shorter ones ending in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def fit_codebook(points: np.ndarray, centroids: int, rounds: int = 8) -> np.ndarray:
    """The centroids of ``points`` by k-means, started from evenly spaced points."""
    found = points[np.linspace(0, len(points) - 1, min(centroids, len(points))).astype(int)]
    for _ in range(rounds):
        own = _nearest(points, found)
        counts = np.bincount(own, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, own, points)
        found = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found)
    return found


class Cells:
    """The vectors of a block, ordered by the cells of a multi-index."""

    def __init__(self, matrix: np.ndarray, ids: np.ndarray, labels: np.ndarray, books: list[np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        halves = matrix[:, : self.half], matrix[:, self.half :]
        own = [_nearest(points, book) for points, book in zip(halves, books)]
        self.radii = []
        for points, book, nearest in zip(halves, books, own):
            radii = np.full(len(book), -np.inf)
            np.maximum.at(radii, nearest, np.linalg.norm(points - book[nearest], axis=1))
            self.radii.append(radii)
        cells = own[0] * len(books[1]) + own[1]
        order = np.argsort(cells, kind="stable")
        self.matrix, self.ids, self.labels = matrix[order], ids[order], labels[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.longest = np.linalg.norm(matrix, axis=1).max(initial=0.0)

    def visit(self, anchors: np.ndarray) -> Iterator[Iterator[tuple[float, np.ndarray | None]]]:
        """For each anchor its walk: the best score still possible, then the
        places of the next vectors (None when all have been visited)."""
        sides = []
        for points, book, radii in zip((anchors[:, : self.half], anchors[:, self.half :]), self.books, self.radii):
            best = points @ book.T + np.where(radii < 0, -np.inf, np.linalg.norm(points, axis=1)[:, None] * np.abs(radii))
            order = np.argsort(-best, axis=1)
            sides.append((np.take_along_axis(best, order, axis=1).tolist(), order.tolist()))
        # Rounding must not end a walk early.
        margins = (1e-9 * (1 + np.linalg.norm(anchors, axis=1) * self.longest)).tolist()
        for left, right, lefts, rights, margin in zip(sides[0][0], sides[1][0], sides[0][1], sides[1][1], margins):
            yield self._walk(left, right, lefts, rights, margin)

    def _walk(self, left, right, lefts, rights, margin) -> Iterator[tuple[float, np.ndarray | None]]:
        width, starts = len(right), self.starts
        heap, places, held = [(-left[0] - right[0], 0, 0)], [], 0
        while heap and heap[0][0] < np.inf:
            if not places:
                bound = margin - heap[0][0]
            _, i, j = heappop(heap)
            if j + 1 < width:
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = lefts[i] * width + rights[j]
            if starts[cell] < starts[cell + 1]:
                places.append(np.arange(starts[cell], starts[cell + 1]))
                held += len(places[-1])
            if held >= STEP:
                yield bound, np.concatenate(places)
                places, held = [], 0
        if places:
            yield bound, np.concatenate(places)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            room = BLOCK - sum(x.num_rows for x in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(x.num_rows for x in held) == BLOCK:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


class Best:
    """The best rows of one anchor: for each window of scores, ends included,
    the ``most`` highest ones, ties by the smaller id."""

    def __init__(self, windows: list[tuple[float, float]], most: int):
        self.windows, self.most = windows, most
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)
        #: A lower score changes nothing.
        self.least = min((low for low, _ in windows), default=np.inf)
        self.highest = max((high for _, high in windows), default=-np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.least) & (scores <= self.highest)
        if not fit.any():
            return
        scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        kept, needs = np.zeros(len(ids), bool), []
        for low, high in self.windows:
            first = int(np.searchsorted(-scores, -high))
            last = min(first + self.most, int(np.searchsorted(-scores, -low, side="right")))
            kept[first:last] = True
            needs.append(scores[last - 1] if last - first == self.most else low)
        self.scores, self.ids, self.least = scores[kept], ids[kept], min(needs)


def _searcher(anchors, books: list[np.ndarray], width: int, most: int, same_label: bool) -> Callable:
    """Finds the best rows of every anchor among the rows of one task."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, windows = anchors.value
        best = [Best(own, most) for own in windows]
        for block in _blocks(batches):
            block = block.combine_chunks()
            columns = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
            vectors = to_matrix(block.column("vector").combine_chunks(), width)
            for label in np.unique(labels) if same_label else [None]:
                rows = columns[1] == label if same_label else slice(None)
                seekers = np.flatnonzero(labels == label) if same_label else np.arange(len(ids))
                if not len(columns[0][rows]):
                    continue
                cells = Cells(vectors[rows], columns[0][rows], columns[1][rows], books)
                for k, walk in zip(seekers.tolist(), cells.visit(matrix[seekers])):
                    for bound, places in walk:
                        if bound < best[k].least:
                            break
                        fit = cells.ids[places] != ids[k] if same_label else cells.labels[places] != labels[k]
                        places = places[fit]
                        best[k].add(cells.matrix[places] @ matrix[k], cells.ids[places])
        for start in range(0, len(ids), 1024):
            part = list(zip(ids[start : start + 1024].tolist(), best[start : start + 1024]))
            owners = np.repeat([k for k, _ in part], [len(b.ids) for _, b in part]).astype(np.int64)
            found = [np.concatenate([getattr(b, name) for _, b in part]) for name in ("ids", "scores")]
            yield pa.RecordBatch.from_arrays([pa.array(owners), *map(pa.array, found)], schema=FOUND)

    return search


def _first(rows: DataFrame, most: int, keys: list[str], score: str, other: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` tells from its
    columns which rows are anchors.  A score is the inner product with the
    anchor in double precision, exact for whole numbers whose sums stay below
    2 ** 53.  Higher scores come first, ties by the smaller ``vec_id``.

    An anchor's positives are its ``positives`` best other vectors of the same
    label.  The negatives of a positive are the ``negatives`` best vectors of
    other labels whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's, ends included; there may be none.

    Rows without id, label or vector, and those with a null or non-finite
    component, take no part.  A shorter vector counts as ending in zeros.
    Repeated rows each count, but none is a positive of an anchor with its id;
    of anchors that share an id, the first by label and vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = stage(rows, "vectors")
    width, total = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    rows = rows.repartition(1 + total // BLOCK, "vec_id") if total else rows
    rows = stage(rows, "vector-blocks")
    anchors = rows.filter("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    anchors = stage(anchors, "anchors")
    chunks = -(-anchors.count() // ANCHORS)
    spark = vectors.sparkSession
    if not chunks:
        return spark.createDataFrame([], RESULT_DDL)

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    points = to_matrix(sample.column("vector").combine_chunks(), width)
    books = [fit_codebook(half, CENTROIDS) for half in (points[:, : width // 2], points[:, width // 2 :])]
    work = shared_work_dir(spark, "hard-negatives")
    for chunk in range(chunks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).toArrow()
        ids, labels = (own.column(c).to_numpy() for c in ("vec_id", "label"))
        matrix = to_matrix(own.column("vector").combine_chunks(), width)

        def search(windows: list, most: int, same_label: bool) -> DataFrame:
            shared = spark.sparkContext.broadcast((ids, labels, matrix, windows))
            return rows.mapInArrow(_searcher(shared, books, width, most, same_label), FOUND_DDL)

        near = search([[(-np.inf, np.inf)]] * len(ids), positives, same_label=True)
        near = stage(_first(near, positives, ["anchor_id"], "score", "vec_id"), "positives")
        windows: dict[int, set] = {anchor: set() for anchor in ids.tolist()}
        for anchor, score in near.select("anchor_id", "score").collect():
            if least_percent * score <= most_percent * score:
                windows[anchor].add((least_percent * score / 100, most_percent * score / 100))
        far = search([sorted(own) for own in windows.values()], negatives, same_label=False)

        near = near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        far = far.select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        fits = (100 * F.col("negative_score")).between(
            least_percent * F.col("positive_score"), most_percent * F.col("positive_score")
        )
        pairs = near.join(far, "anchor_id").filter(fits)
        pairs = _first(pairs, negatives, ["anchor_id", "place"], "negative_score", "negative_id")
        columns = [x.split()[0] for x in RESULT_DDL.split(", ")]
        pairs.select(columns).write.parquet(f"{work}/chunk={chunk}")
    return spark.read.schema(RESULT_DDL).parquet(f"{work}/chunk=*")
