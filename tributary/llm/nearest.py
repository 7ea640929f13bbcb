"""Approximate nearest neighbours with a permutation index.

Near vectors see the same landmarks in nearly the same order. A vector is represented by the order of its nearest pivots and posted, with
its place in that order, in the inverted file of each. A search adds up, over the query's own pivots, how far places differ (Spearman's footrule),
takes the vectors with the smallest sums and ranks them by true distance. Equal vectors are posted once, so copies of one never crowd out others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.session import materialize

PIVOTS = 256
POSTED = 128  # nearest pivots that a vector is posted to
RERANKED = 0.08  # share of a segment's different vectors whose true distance is taken, more if sums tie
SEGMENT = 8192  # vectors whose inverted files are stored together
QUERIES = 4096  # queries that a task holds at once

_INDEX = "ids binary, copies binary, vectors binary, first binary, members binary, places binary"


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors that take part: those with an id, and with finite components only that aren't all zero."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return rows.filter(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots from the nearest on, of each vector."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :POSTED]


def build_index(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Index ``rows`` (``id``, ``vector``), all of them. The pivots are 256 of them, chosen by a hash of their id.

    Each row of the index is a segment of up to 8192 vectors with its inverted files: the different vectors, their ids in order, and where each
    one's ids begin. Only vectors of the most frequent length take part, as others have no distance to them; of lengths that are as frequent, the greatest counts.
    """
    lengths = rows.groupBy(F.size("vector").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    rows = rows.filter(F.size("vector") == width)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in chosen]).reshape(-1, width)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segment(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
            rows = (vectors + 0.0).view(np.dtype((np.void, vectors.itemsize * width))).ravel()  # -0.0 becomes 0.0
            _, at, same = np.unique(rows, return_index=True, return_inverse=True)
            by_vector = np.lexsort((ids, same))
            ids, copies, vectors = ids[by_vector], np.searchsorted(same[by_vector], np.arange(len(at) + 1)), vectors[at]
            order = _places(vectors, pivots)
            by_pivot = np.argsort(order.ravel(), kind="stable")
            first = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
            members, places = by_pivot // order.shape[1], by_pivot % order.shape[1]
            held = [ids, copies, vectors, first, members.astype(np.int32), places.astype(np.int16)]
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in held], names=["ids", "copies", "vectors", "first", "members", "places"])

        ids, vectors = np.zeros(0, np.int64), np.zeros((0, width))
        for batch in batches:
            if batch.num_rows:
                ids = np.append(ids, batch.column("id").to_numpy())
                vectors = np.append(vectors, batch.column("vector").flatten().to_numpy().reshape(-1, width), axis=0)
            while len(ids) >= SEGMENT:
                yield segment(ids[:SEGMENT], vectors[:SEGMENT])
                ids, vectors = ids[SEGMENT:], vectors[SEGMENT:]
        if len(ids):
            yield segment(ids, vectors)

    index = rows.mapInArrow(post, _INDEX)
    return materialize(spark, index, "index"), pivots


def search(spark: SparkSession, index: DataFrame, pivots: np.ndarray, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest indexed vectors of each query (``id``, ``vector``), by Euclidean distance: ``query_id``, ``rank``, ``id``, ``distance``.

    A vector with the query's own id doesn't count; ties go to the smaller id. Queries are sent to the segments in blocks of about 4096.
    """
    fields = "query_id long, id long, distance double"
    queries = queries.filter(F.size("vector") == pivots.shape[1]).dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERIES))
    found = spark.createDataFrame([], fields)
    for k in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).collect()
        if not rows:
            continue
        asked = np.array([r["vector"] for r in rows])
        block = spark.sparkContext.broadcast(([r["id"] for r in rows], asked, _places(asked, pivots)))

        def look(batches: Iterable[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, copies, first, members, places = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("copies", np.int64), ("first", np.int64), ("members", np.int32), ("places", np.int16)))
                    n = len(copies) - 1
                    vectors = np.frombuffer(row["vectors"]).reshape(n, -1)
                    take = min(n, max(20 * count, int(RERANKED * n)))
                    near = []
                    for query_id, vector, order in zip(*block.value, strict=True):
                        footrule = np.zeros(n, np.int32)
                        for place, pivot in enumerate(order):
                            held = slice(first[pivot], first[pivot + 1])
                            footrule[members[held]] += np.abs(places[held] - np.int16(place)) - np.int16(POSTED)
                        best = np.flatnonzero(footrule <= np.partition(footrule, take - 1)[take - 1])
                        distance = np.sqrt(((vectors[best] - vector) ** 2).sum(axis=1))
                        # Of each vector its smallest ids, one more than asked for, as the query's own may be among them.
                        held = np.minimum(copies[best + 1] - copies[best], count + 1)
                        found_ids = ids[np.repeat(copies[best] - np.cumsum(held) + held, held) + np.arange(held.sum())]
                        distance = np.repeat(distance, held)
                        other = found_ids != query_id
                        found_ids, distance = found_ids[other], distance[other]
                        top = np.lexsort((found_ids, distance))[:count]
                        near.append((np.full(len(top), query_id), found_ids[top], distance[top]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*near, strict=True)], names=["query_id", "id", "distance"])

        found = found.unionAll(materialize(spark, index.mapInArrow(look, fields), "neighbours"))
        block.unpersist()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "id", "distance")
