"""Find near-duplicates in dense clusters (*crowds*) of templated texts with no rare shingles.

A join on individual shingles would produce each pair in such a cluster several times. Instead, the
cluster's shingle sets are written once, in blocks of bounded size, and a task uses a matrix product
to bound all overlaps between two blocks. It emits only edges that merge components, so dissimilar
pairs are never materialised as rows. The computation is still quadratic in the cluster size.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, max_by

from assayer.batches import batch_slices
from assayer.llm.corpus import map_rows, with_join_hint, write_intermediate
from assayer.operators.joins import lookup_join
from assayer.operators.ordering import running_totals
from assayer.runtime import get_shuffle_partitions
from assayer.sizes import row_count, store_compact
from assayer.sources.files import resolve_arrow_uri

VOTING_ROUNDS = 3
# Target number of shingles per block, and the minimum that each node counts towards that target.
BLOCK_SHINGLES, MIN_NODE_SHINGLES = 1 << 20, 256
MATRIX_CELLS = 1 << 23
ROUNDING_TOLERANCE = 1e-6


def _most_common_cluster(df: DataFrame, by: str) -> DataFrame:
    votes = df.groupBy(by, "crowd").count().groupBy(by)
    return store_compact(votes.agg(expr("max(struct(count, crowd)).crowd as crowd")))


def _count_unresolved_pairs(df: DataFrame, *by: str) -> DataFrame:
    """Find each group's largest component, ``main``, and count ``pairs`` with a node outside it."""
    per_root = df.groupBy(*by, "root").count().groupBy(*by)
    pair_count = expr("double(sum(count)) * (sum(count) - max(count)) as pairs")
    return per_root.agg(max_by("root", "count").alias("main"), pair_count)


def find_dense_clusters(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes in dense clusters, with cluster id ``crowd`` and largest component ``main``.

    ``nodes`` must be materialised. ``postings`` has ``(node, root, shingle)`` rows for shingles
    that are too frequent to join on. Label propagation alternates between shingles and nodes, each
    taking its neighbours' most common label. A cluster is dense only if the join would produce each
    of its pairs at least once on average. Cluster ids are negative to avoid colliding with roots.
    """
    shingles = collect_list("shingle").alias("own")
    shingle = explode("own").alias("shingle")
    node_shingles = store_compact(postings.groupBy("node", "root").agg(shingles))
    postings = node_shingles.select("node", "root", shingle)
    labelled = postings.withColumn("crowd", -1 - col("root"))
    for _ in range(VOTING_ROUNDS):
        shingle_labels = _most_common_cluster(labelled, "shingle")
        candidate_labels = lookup_join(
            postings, shingle_labels, ["shingle"], ["node"], "inner"
        )
        node_labels = with_join_hint(_most_common_cluster(candidate_labels, "node"))
        labelled = node_shingles.join(node_labels, "node").select(
            "node", "root", "crowd", shingle
        )
    members = nodes.select("node", "root", "size").join(node_labels, "node")
    per_shingle = _count_unresolved_pairs(labelled, "crowd", "shingle")
    join_sizes = per_shingle.groupBy("crowd").agg(F.sum("pairs").alias("meetings"))
    costs = _count_unresolved_pairs(members, "crowd").join(
        join_sizes.hint("merge"), "crowd"
    )
    dense = store_compact(
        costs.filter("pairs > 0 and meetings >= pairs").select("crowd", "main")
    )
    return store_compact(lookup_join(members, dense, ["crowd"], ["node"], "inner"))


def _parity_sketches(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a parity bit vector and a slack term for each shingle set.

    The overlap of two sets is at most the dot product of their vectors plus both slack terms.
    Shingles that occur in all sets or in only one need no column. The bound is exact when every
    other shingle has its own column.
    """
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sets.value_lengths())
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(shingle_ids)
    needs_column = (doc_freq > 1) & (doc_freq < len(sets))
    width = max(min(int(needs_column.sum()), MATRIX_CELLS // len(sets)), 1)
    columns = np.cumsum(needs_column) % width
    mask = needs_column[shingle_ids]
    bits = np.zeros((len(sets), width), np.uint8)
    np.bitwise_xor.at(
        bits.ravel(), set_ids[mask] * width + columns[shingle_ids[mask]], np.uint8(1)
    )
    shared_counts = np.bincount(
        set_ids[(doc_freq > 1)[shingle_ids]], minlength=len(sets)
    )
    return bits.astype(np.float32), (shared_counts - np.count_nonzero(bits, axis=1)) / 2


def spanning_edges(
    blocks: Sequence[pa.Table], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting similar nodes within one block or between two.

    Blocks have the columns ``node``, ``root`` and ``shingles``.
    """
    table = pa.concat_tables(blocks)
    sets = table["shingles"].combine_chunks()
    nodes = table["node"].to_pylist()
    roots, (bits, slack) = table["root"].to_numpy().copy(), _parity_sketches(sets)
    # Two sets meet the Jaccard threshold if their overlap is at least the sum of their cutoffs.
    cutoffs = (
        sets.value_lengths().to_numpy() * float(threshold / (1 + threshold))
        - ROUNDING_TOLERANCE
    )
    sketch_cutoffs = cutoffs - slack

    def is_similar(a: int, b: int) -> bool:
        set_pair = (sets[i].values.to_numpy() for i in (a, b))
        return (
            len(np.intersect1d(*set_pair, assume_unique=True))
            >= cutoffs[a] + cutoffs[b]
        )

    for batch in batch_slices(len(blocks[0])):
        start = max(batch.start, len(table) - len(blocks[-1]))
        mask = (
            bits[batch] @ bits[start:].T
            >= sketch_cutoffs[batch, None] + sketch_cutoffs[start:]
        )
        for a in batch.start + np.flatnonzero(mask.any(axis=1)):
            for b in start + np.flatnonzero(
                mask[a - batch.start] & (roots[start:] != roots[a])
            ):
                if roots[a] != roots[b] and is_similar(a, b):
                    roots[roots == roots[b]] = roots[a]
                    yield nodes[a], nodes[b]


def link_crowds(clusters: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges ``(a, b)`` between similar nodes in each ``find_dense_clusters`` cluster.

    ``sets`` has the hashed ``shingles`` of every ``node``. Small clusters share a block. Each
    cluster's largest component is sorted last, and blocks containing only that component are not
    compared with each other.
    """
    weighted = clusters.selectExpr(
        "*", "root = main as is_main", f"greatest(size, {MIN_NODE_SHINGLES}) as places"
    )
    assigned = running_totals(weighted, ["places"], ["crowd", "is_main", "node"])
    block_expr = f"(places_so_far - places) div {BLOCK_SHINGLES} as block"
    assigned = store_compact(
        assigned.selectExpr("crowd", "is_main", "node", "root", block_expr)
    )
    data = sets.join(with_join_hint(assigned), "node").select(
        "block", "node", "root", "shingles"
    )
    uri = resolve_arrow_uri(
        sets.sparkSession,
        write_intermediate(data.repartition("block"), "crowds", "block"),
    )

    def compare_blocks(pairs: Iterable[dict]) -> Iterator[tuple[int, int]]:
        arrow_fs, base_dir = fs.FileSystem.from_uri(uri)
        for pair in pairs:
            paths = [
                f"{base_dir}/block={block_id}" for block_id in sorted({*pair.values()})
            ]
            blocks = [
                pq.read_table(path, filesystem=arrow_fs, use_threads=False)
                for path in paths
            ]
            yield from spanning_edges(blocks, threshold)

    cluster_ranges = assigned.groupBy("crowd").agg(
        expr("sequence(min(block), max(block) filter (where not is_main)) as open"),
        F.max("block").alias("last"),
    )
    by_first_block = cluster_ranges.selectExpr(
        "explode(open) as first", "last"
    ).groupBy("first")
    ranges = by_first_block.agg(F.max("last").alias("last"))
    block_pairs = store_compact(
        ranges.selectExpr("first", "explode(sequence(first, last)) as second")
    )
    n_partitions = max(
        min(row_count(block_pairs), get_shuffle_partitions(sets.sparkSession)), 1
    )
    return map_rows(
        block_pairs.repartition(n_partitions), compare_blocks, "a bigint, b bigint"
    )
