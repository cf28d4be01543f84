"""Approximate nearest neighbours by Euclidean distance in an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of long hashes, with one bit per random hyperplane. A search finds the
longest prefix match in each tree, then shortens the prefix one bit at a time across all trees
until it has enough candidates. Candidates are ranked by exact distance.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so
duplicate vectors and dense regions do not cause task skew. Queries run against shards in blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketmine.execution import Lookup, materialize, get_shuffle_partitions
from basketmine.llm.sampling import bounded_sample
from basketmine.llm.tasks import Batches, expand_ranges
from basketmine.operators.ordering import top_per_group

# The tree index is stored in the bits above the hash, so one sorted array holds a whole forest.
_STRING_BITS = 48
_BLOCK_QUERIES = 4096
# Approximate cap on values per shard or query block; high-dimensional groups get fewer vectors.
_GROUP_NUMBERS = 1 << 22
_SHARD_ARRAYS = {
    "ids": "i8",
    "vectors": "f8",
    "offsets": "f8",
    "strings": "u8",
    "owners": "i4",
}


@dataclass(frozen=True)
class _Shard:
    """Vectors sorted by id, hyperplane offsets, and sorted hashes with their vector indices."""

    ids: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray
    strings: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, n_trees: int) -> "_Shard":
        # Anchor each hyperplane at the mean of a few vectors so it also splits uncentred data.
        normals = _random_normals(n_trees * _STRING_BITS, vectors.shape[1])
        anchors = np.random.default_rng(1).integers(
            len(vectors), size=(8, len(normals))
        )
        offsets = np.mean(
            [np.einsum("ij,ij->i", normals, vectors[rows]) for rows in anchors], 0
        )
        hashes = _hash_vectors(vectors, offsets).ravel()
        order = hashes.argsort(kind="stable")
        return cls(
            ids, vectors, offsets, hashes[order], (order // n_trees).astype(np.int32)
        )

    @classmethod
    def read(cls, row: dict) -> "_Shard":
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAYS.items()
        }
        return cls(
            **arrays | {"vectors": arrays["vectors"].reshape(len(arrays["ids"]), -1)}
        )

    def ascend(self, strings: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative candidate mask per prefix length, from the longest match to zero."""
        low = high = self.strings.searchsorted(strings)
        # The longest prefix match in a tree is adjacent to the query hash's insertion point.
        adjacent_hashes = self.strings.take([low - 1, low], mode="clip")
        min_shift = min(
            int((adjacent_hashes ^ strings).min()).bit_length(), _STRING_BITS
        )
        is_candidate = np.zeros(len(self.ids), bool)
        for shift in range(min_shift, _STRING_BITS + 1):
            start = self.strings.searchsorted(strings >> shift << shift)
            end = self.strings.searchsorted((strings >> shift) + 1 << shift)
            is_candidate[
                self.owners[expand_ranges(np.append(start, high), np.append(low, end))]
            ] = True
            low, high = start, end
            yield is_candidate

    def nearest(
        self, query_id: int, vector: np.ndarray, is_candidate: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the ``k`` nearest candidates."""
        rows = np.flatnonzero(is_candidate & (self.ids != query_id))
        distances = np.sqrt(np.square(self.vectors[rows] - vector).sum(axis=1))
        top_k = distances.argsort(kind="stable")[:k]
        return self.ids[rows[top_k]], distances[top_k]


def _random_normals(count: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((count, dimensions))


def _hash_vectors(vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the LSH hash of each vector (row) in each tree (column)."""
    normals = _random_normals(len(offsets), vectors.shape[1])
    n_trees = len(offsets) // _STRING_BITS
    packed = np.zeros((len(vectors), n_trees, 8), np.uint8)
    for tree, (planes, thresholds) in enumerate(
        zip(*(np.split(a, n_trees) for a in (normals, offsets)))
    ):
        packed[:, tree, : _STRING_BITS // 8] = np.packbits(
            vectors @ planes.T > thresholds, axis=1
        )
    return (
        packed.view("<u8")[:, :, 0]
        | np.arange(n_trees, dtype=np.uint64) << _STRING_BITS
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (cast to doubles) for rows that are valid for search.

    Drops null ids, and vectors that are null, empty or all zero or contain a null, NaN or infinity.
    """
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>)"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _group_vectors(vectors: DataFrame, size: int) -> tuple[DataFrame, Lookup]:
    """Hash-partition distinct valid rows into groups of about ``size`` vectors of equal dimension.

    Returns the groups with their ``members``, and a lookup of ``n_groups`` by ``dimensions``.
    """
    valid_df = filter_valid_vectors(vectors).selectExpr(
        "*", "size(embedding) AS dimensions"
    )
    n_groups_expr = (
        f"ceil(count(*) / least({size}, {_GROUP_NUMBERS} / dimensions)) AS n_groups"
    )
    group_counts = Lookup.of(valid_df.groupBy("dimensions").agg(expr(n_groups_expr)))
    assigned_df = group_counts.join_to(valid_df, ["dimensions"]).selectExpr(
        "dimensions",
        "pmod(xxhash64(vec_id), n_groups) AS group",
        "struct(vec_id, embedding) AS row",
    )
    assigned_df = assigned_df.repartition(
        get_shuffle_partitions(assigned_df), "dimensions", "group"
    )
    members = expr("sort_array(collect_set(row)) AS members")
    return assigned_df.groupBy("dimensions", "group").agg(members), group_counts


def _unpack(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)


@dataclass(frozen=True)
class HashForest:
    """A vector index, materialized in shared storage as a table with one row per shard.

    Indexed rows and queries have ``vec_id`` and ``embedding``. Both are filtered with
    :func:`filter_valid_vectors` and deduplicated. A query never matches its own id and is only
    compared with vectors of the same dimension. The result is empty if either input is empty.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_trees: int = 64, shard_size: int = 8192
    ) -> "HashForest":
        """Index all valid vectors. Each vector uses 12 bytes per tree plus 8 per dimension."""

        def build_shards(batches: Batches) -> Batches:
            for batch in batches:
                for dimensions, members in zip(batch["dimensions"], batch["members"]):
                    shard = _Shard.build(*_unpack(members), n_trees)
                    arrays = {
                        name: [getattr(shard, name).tobytes()] for name in _SHARD_ARRAYS
                    }
                    yield pa.record_batch({"dimensions": [dimensions], **arrays})

        schema = ", ".join(
            ["dimensions int", *(f"{name} binary" for name in _SHARD_ARRAYS)]
        )
        return cls(
            materialize(
                _group_vectors(vectors, shard_size)[0].mapInArrow(build_shards, schema)
            )
        )

    def search(self, queries: DataFrame, k: int, effort: float) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance. Ties
        are broken by the smaller id. Each shard's candidate set grows until its size exceeds both
        ``k`` and the fraction ``effort`` of the shard.
        """

        def search_shard(shard, query_id, vector, strings):
            candidate_threshold = max(k, effort * len(shard.ids))
            for is_candidate in shard.ascend(strings):
                if np.count_nonzero(is_candidate) > candidate_threshold:
                    break
            return shard.nearest(query_id, vector, is_candidate, k)

        return self._ask(queries, k, search_shard, [])

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Search by brute force, adding the minimum ``effort`` :meth:`search` needs per result."""

        def search_shard(shard, query_id, vector, strings):
            ids, distances = shard.nearest(
                query_id, vector, np.ones(len(shard.ids), bool), k
            )
            rows = shard.ids.searchsorted(ids)
            efforts = np.zeros(len(ids))
            for is_candidate in shard.ascend(strings):
                if is_candidate[rows].all():
                    break
                efforts[~is_candidate[rows]] = (
                    np.count_nonzero(is_candidate) + 0.5
                ) / len(shard.ids)
            return ids, distances, efforts

        return self._ask(queries, k, search_shard, ["effort"])

    def effort_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 100
    ) -> float:
        """Estimate the minimum effort that reaches ``recall``, using a brute-force search of the
        whole index for ``sample_size`` random queries as ground truth."""
        sample_df = bounded_sample(filter_valid_vectors(queries), "vec_id", sample_size)
        exact_df = self.exact_search(materialize(sample_df), k)
        effort_df = exact_df.agg(
            expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY effort)")
        )
        return effort_df.first()[0] or 0.0

    def _ask(
        self, queries: DataFrame, k: int, search_fn: Callable, extra_cols: list[str]
    ) -> DataFrame:
        """Call ``search_fn`` for each query and shard, and keep the top ``k`` rows per query."""
        output_cols = ["query_id", "vec_id", "score", *extra_cols]

        def search_partition(batches: Batches) -> Batches:
            for batch in batches:
                for row, members in enumerate(batch["members"]):
                    shard = _Shard.read(
                        {n: batch[n][row].as_buffer() for n in _SHARD_ARRAYS}
                    )
                    ids, vectors = _unpack(members)
                    hashed_queries = zip(
                        ids, vectors, _hash_vectors(vectors, shard.offsets)
                    )
                    results = [search_fn(shard, *query) for query in hashed_queries]
                    query_ids = np.repeat(ids, [len(columns[0]) for columns in results])
                    yield pa.record_batch(
                        [query_ids, *map(np.concatenate, zip(*results))], output_cols
                    )

        query_blocks_df, group_counts = _group_vectors(queries, _BLOCK_QUERIES)
        pairs_df = group_counts.join_to(self.shards, ["dimensions"])
        pairs_df = pairs_df.withColumn(
            "group", expr("explode(sequence(0L, n_groups - 1))")
        )
        pairs_df = Lookup.of(query_blocks_df).join_to(pairs_df, ["dimensions", "group"])
        schema = ", ".join(
            f"{n} {'bigint' if n.endswith('_id') else 'double'}" for n in output_cols
        )
        top_k_df = top_per_group(
            pairs_df.mapInArrow(search_partition, schema),
            "query_id",
            "score, vec_id",
            k,
        )
        return top_k_df.select("query_id", col("place").alias("rank"), *output_cols[1:])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and search them with the effort calibrated to reach ``recall``."""
    forest = HashForest.build(vectors)
    return forest.search(queries, k, forest.effort_for(queries, k, recall))
