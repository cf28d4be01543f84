"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Two fingerprints within Hamming distance r match in at least one of r + 1 bands. Each distinct
fingerprint is therefore assigned to one shard per band, keyed by the band's value, and is only
searched for in those shards' trees. Exact duplicates share a fingerprint and are never paired.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)

from basketmine.execution import (
    Lookup,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from basketmine.llm.bktree import BKTree
from basketmine.llm.tasks import Batches, map_texts
from basketmine.operators.components import connected_components

_SEED = 42
# Batch sizes for counting hash bits and for probing a BK-tree.
_HASHES_AT_ONCE, _PROBES_AT_ONCE = 1 << 15, 1024


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    Words are split on ASCII whitespace with A-Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half of the shingles, including duplicates. A text shorter than ``shingle_size``
    words forms a single shingle; null texts and texts without words have fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_text(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_size, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint_text, texts.to_pylist()), pa.int64())

    return map_texts(fingerprint_batch, "bigint", text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 2, tree_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values that yield the same
    connected components as all pairs within Hamming distance ``radius``.

    Each search emits at most one edge per fingerprint. Trees have about ``tree_size`` nodes and at
    most about four times that: a shard skewed by near duplicates is split into parts, and each part
    searches its own tree and those of earlier parts. Trees are broadcast if they pass the size
    check, and are joined to their shards with a shuffle otherwise.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    n_shards = fingerprints.count() // tree_size + 1
    # Bands are interleaved and exclude the sign bit so that each mask fits in a bigint.
    masks = [
        sum(1 << bit for bit in range(band, 63, radius + 1))
        for band in range(radius + 1)
    ]
    shard_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), n_shards) + band * n_shards
        for band, mask in enumerate(masks)
    ]
    sharded = fingerprints.select(
        "fingerprint", explode(array(shard_ids)).alias("shard")
    )
    part_counts = sharded.groupBy("shard").agg(
        expr(f"ceil(count(*) / {4 * tree_size}) AS n_parts")
    )
    sharded = Lookup.of(part_counts.filter("n_parts > 1")).join_to(
        sharded, ["shard"], "left"
    )
    sharded = sharded.withColumn(
        "part", expr("pmod(xxhash64(fingerprint), nvl(n_parts, 1))")
    )
    parts = sharded.repartition(get_shuffle_partitions(sharded), "shard", "part")
    parts = parts.groupBy("shard", "part").agg(
        collect_list("fingerprint").alias("values")
    )

    def build_trees(batches: Batches) -> Batches:
        for batch in batches:
            trees = [
                BKTree.build(np.sort(_to_uint64(values))) for values in batch["values"]
            ]
            nodes = pa.array(
                [tree.values.view(np.int64) for tree in trees], pa.list_(pa.int64())
            )
            edges = pa.array([tree.edges for tree in trees], pa.list_(pa.int64()))
            yield batch.set_column(2, "values", nodes).append_column("edges", edges)

    def search_trees(batches: Batches) -> Batches:
        for batch in batches:
            for probes, values, edges in zip(
                batch["probes"], batch["values"], batch["edges"]
            ):
                tree = BKTree(_to_uint64(values), edges.values.to_numpy())
                probes = _to_uint64(probes)
                star_edges = np.empty((2, 0), np.uint64)
                for start in range(0, len(probes), _PROBES_AT_ONCE):
                    matches = tree.search(
                        probes[start : start + _PROBES_AT_ONCE], radius
                    )
                    star_edges = _to_star_edges(
                        np.concatenate([star_edges, matches], axis=1)
                    )
                yield pa.record_batch(list(star_edges.view(np.int64)), names=["a", "b"])

    schema = "shard bigint, part bigint, values array<bigint>, edges array<bigint>"
    trees = Lookup.of(parts.mapInArrow(build_trees, schema))
    probes = trees.rows.selectExpr(
        "shard", "explode(sequence(0L, part)) AS part", "values AS probes"
    )
    return trees.join_to(probes, ["shard", "part"]).mapInArrow(
        search_trees, "a bigint, b bigint"
    )


def _to_uint64(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each non-root value to its component's minimum."""
    values, endpoints = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    (a, b), root = endpoints.reshape(2, -1), np.arange(len(values))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(values))
    return np.stack([values[is_leaf], values[root[is_leaf]]])


def _with_representatives(df: DataFrame, key_col: str, radius: int) -> DataFrame:
    """Add ``leader``, the minimum ``key_col`` in the component of each row's ``fingerprint``."""
    aggregations = [F.min(key_col).alias("leader"), count("*").alias("n_rows")]
    distinct = materialize(df.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), radius)
    )
    with_roots = distinct.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    duplicates = with_roots.filter("n_rows > 1 OR root IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = Lookup.of(
        duplicates.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    lookup = Lookup.of(
        representatives.join_to(
            duplicates.select("fingerprint", "root"), ["root"]
        ).drop("root")
    )
    joined = lookup.join_to(df, ["fingerprint"], "left")
    return joined.withColumn("leader", coalesce("leader", key_col))


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and a component's ID is its
    minimum ``doc_id``. Texts without words are matched normally, and duplicate rows are preserved.
    A component's ID is null only if all its document IDs are null. Empty input gives empty output.
    """
    df = materialize(
        docs.select("doc_id", simhash("text", shingle_size).alias("fingerprint"))
    )
    return _with_representatives(df, "doc_id", radius).withColumnRenamed(
        "leader", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` component.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then arbitrarily.
    """
    key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS key"
    )
    df = docs.select(key, simhash("text", shingle_size).alias("fingerprint"))
    df, metrics = materialize_with_metrics(
        df.groupBy("key", "fingerprint").count(), most="nvl(max(count), 0)"
    )
    duplicate_keys = _with_representatives(df, "key", radius).filter(
        "key != leader OR count > 1"
    )
    duplicate_keys = Lookup.of(
        duplicate_keys.selectExpr("key", "key = leader AS stays")
    )
    keyed_docs = docs.select(key, struct("*").alias("row"))
    deduplicated = duplicate_keys.join_to(keyed_docs, ["key"], "left_anti")
    if metrics["most"] > 1:
        tied_representatives = duplicate_keys.join_to(
            keyed_docs, ["key"], "left_semi", "stays"
        )
        deduplicated = deduplicated.unionByName(
            tied_representatives.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
