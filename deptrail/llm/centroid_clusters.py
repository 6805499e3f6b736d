"""K-means clusters of embeddings in exact integer arithmetic on bit planes.

Each component becomes an integer in two's complement. Bit number b of all 64
components of a vector is packed into one 64-bit word, its plane b. The dot
product of two vectors is then the sum, over all pairs of their planes, of the
number of bits set in both, times the weights of the two planes. It is exact,
so equal distances are equal and a run gives the same clusters on any cluster
of machines. Vectors are packed once; a round reads only their planes and sends
one sum for each centroid from every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deptrail.llm.scratch import stored

COMPONENTS = 64
#: Squared distances of vectors whose integer components are smaller fit into 64 bits.
LARGEST = 1 << 27
#: Vectors compared with all centroids at once.
BLOCK = 4096


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane stands for; the last one holds the sign."""
    each = np.int64(1) << np.arange(planes, dtype=np.int64)
    each[-1] *= -1
    return each


def to_planes(values: np.ndarray) -> np.ndarray:
    """The planes (rows of words) of integer vectors (rows of 64)."""
    bits = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    planes = [np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")
              for b in range(bits)]
    return np.hstack(planes).astype(np.uint64)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors of these planes."""
    values = np.zeros((len(planes), COMPONENTS), np.int64)
    for plane, weight in zip(planes.T, weights(planes.shape[1])):
        octets = np.ascontiguousarray(plane, "<u8").view(np.uint8).reshape(-1, COMPONENTS // 8)
        values += weight * np.unpackbits(octets, axis=1, bitorder="little")
    return values


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of every vector on the left with every one on the right, both as planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for mine, weight in zip(left.T, weights(left.shape[1])):
        for other, factor in zip(right.T, weights(right.shape[1])):
            total += weight * factor * np.bitwise_count(mine[:, None] & other).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    values = from_planes(planes)
    own = from_planes(centroids)
    distances = ((values ** 2).sum(1)[:, None] + (own ** 2).sum(1) - 2 * dot_products(planes, centroids))
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch of packed vectors whose `planes` are equally many, with these planes."""
    for start in range(0, batch.num_rows, BLOCK):
        part = batch.slice(start, BLOCK)
        sizes = part["planes"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = part.filter(pa.array(sizes == size))
            yield rows, rows["planes"].flatten().to_numpy().view(np.uint64).reshape(-1, size)


def packed_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """id and `planes` of each vector of 64 finite components, as integers floor(scale * x).

    Vectors with more or fewer components, a null, infinite or undefined one,
    or one too large for exact distances (2**27 / scale and more) are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = (vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .filter((F.size("vector") == COMPONENTS) & F.forall("vector", lambda x: F.abs(x * scale) < LARGEST))
            .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = to_planes(batch["vector"].flatten().to_numpy().reshape(-1, COMPONENTS))
            ends = np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(planes.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "planes"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"id {kind}, planes array<long>")


def first_centroids(packed: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose `seed:id` has the smallest SHA-256, in that order."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chosen = packed.orderBy(F.sha2(name, 256), "planes").limit(k).select("planes").collect()
    values = [from_planes(np.array([row.planes], np.int64).view(np.uint64)) for row in chosen]
    return np.vstack(values) if values else np.empty((0, COMPONENTS), np.int64)


def moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean, rounded down, of the vectors nearest to it.

    One without vectors stays. Only sums reach the driver, 64 for each centroid.
    """
    own = to_planes(centroids)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, planes in _blocks(batch):
                cluster, _ = nearest(planes, own)
                values = from_planes(planes)
                for c in np.unique(cluster):
                    sums[c] += values[cluster == c].sum(0)
                counts += np.bincount(cluster, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(found, pa.int32()), "members": counts[found],
                                          "sums": pa.array(list(sums[found]), pa.list_(pa.int64()))})

    parts = packed.mapInArrow(add, "cluster int, members long, sums array<long>")
    totals = (parts.select("cluster", "members", F.posexplode("sums").alias("place", "sum"))
              .groupBy("cluster", "place")
              .agg(F.sum("members").alias("members"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")))
    result = centroids.copy()
    for row in totals.collect():
        result[row.cluster, row.place] = int(row["sum"]) // row.members
    return result


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector after `rounds` rounds of k-means.

    Returns id, `cluster`, `distance` (squared, of the scaled integers),
    `cluster_inertia` and `inertia` (its sum over the cluster and over all
    vectors) and `centroid_sha256`, the digest of the centroid's integers
    joined by commas. Vectors that `packed_vectors` leaves out have no row;
    repeated rows and ids are clustered like others. With fewer than k
    vectors each starts a cluster. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    packed = stored(packed_vectors(vectors, scale, id_col, vector_col), "packed-vectors")
    centroids = first_centroids(packed, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(packed, centroids)
    own = to_planes(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, planes in _blocks(batch):
                cluster, distance = nearest(planes, own)
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    kind = packed.schema["id"].dataType.simpleString()
    assigned = stored(packed.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "vector-clusters")
    sums = {row.cluster: row.inertia for row in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most k rows.
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
