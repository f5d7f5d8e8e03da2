"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

Documents with identical shingle sets collapse into one *node*. Each pair of a node's half-bands is
its key in one hash table. Bucket members are compared only with the most representative member
(the *pivot*), which resolves a cluster of near duplicates in linear time. If a pivot's members
still span several components, they are matched exactly by prefix filtering on their rarest
shingles, so bucket sizes are never capped. Texts generated from one template have no rare shingles;
``assayer.llm.crowds`` handles these dense clusters outside that join.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    inline,
    least,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from assayer.functions.randomness import uniform
from assayer.llm.components import connected_components
from assayer.llm.corpus import (
    doc_id,
    select_kept_rows,
    map_texts,
    with_join_hint,
    row_key,
    text_bytes,
    text_hash,
    checkpoint_to_parquet,
)
from assayer.llm.crowds import find_dense_clusters, link_crowds
from assayer.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig
from assayer.operators.joins import HotKeys, lookup_join
from assayer.sizes import is_broadcastable, row_count, store_compact

# A shingle in more nodes than this outside its largest component may indicate a dense cluster.
COMMON_SHINGLE = 64


def _nodes(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with the key of a row that contains its text."""
    by_digest = signatures.filter("size > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min(row_key()).alias("row_key"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in ("size", "halves", "parity")],
    )
    return checkpoint_to_parquet(
        nodes.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    )


def _filter_shared_half_bands(nodes: DataFrame) -> DataFrame:
    """Keep the nodes that can collide in a hash table, with only their shared half-bands.

    ``typical`` is highest for the node whose half-bands are most widely shared.
    """
    half_bands = nodes.select("node", explode("halves").alias("half"))
    shared = store_compact(half_bands.groupBy("half").count().filter("count > 1"))
    pivot_score = F.sum(log("count")) + uniform("typical", "node", high=1e-6)
    by_node = lookup_join(half_bands, shared, ["half"], ["node"], "inner").groupBy(
        "node"
    )
    sorted_halves = sort_array(collect_list("half"))
    candidates = by_node.agg(
        sorted_halves.alias("halves"), pivot_score.alias("typical")
    ).filter("size(halves) > 1")
    return store_compact(
        candidates.join(nodes.select("node", "size", "parity"), "node")
    )


def _lsh_bucket_entries(candidate_nodes: DataFrame) -> DataFrame:
    """Return one LSH bucket entry per node and pair of its half-bands."""
    first_halves = candidate_nodes.select(
        "*", posexplode("halves").alias("at", "first")
    )
    second_half = explode(expr("slice(halves, at + 2, size(halves))")).alias("second")
    pairs = first_halves.select("node", "typical", "first", second_half)
    return pairs.select("node", "typical", xxhash64("first", "second").alias("bucket"))


def _pivot_candidate_pairs(candidate_nodes: DataFrame) -> DataFrame:
    """Pair each bucket's pivot ``b`` with its other members ``a``, deduplicated across buckets.

    A pair is ``crowded`` if any of those buckets has more than two members.
    """
    entries = _lsh_bucket_entries(candidate_nodes)
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"),
        max_by("node", "typical").alias("pivot"),
        bit_xor("node").alias("both"),
    )
    # Most buckets have only two nodes. Derive their pair from the aggregate to avoid a join.
    collisions = buckets.filter("members > 1").selectExpr(
        "if(members > 2, bucket, null) as bucket",
        "pivot",
        "if(members = 2, both ^ pivot, null) as node",
    )
    collisions = store_compact(collisions.distinct())
    large_buckets = collisions.filter("bucket is not null").drop("node")
    members = lookup_join(
        entries,
        large_buckets,
        ["bucket"],
        ["node"],
        "inner",
        small=is_broadcastable(collisions),
    )
    members = members.filter("node != pivot").drop("typical")
    pairs = collisions.filter("node is not null").unionByName(members)
    pairs = pairs.groupBy(col("node").alias("a"), col("pivot").alias("b"))
    return store_compact(pairs.agg(expr("bool_or(bucket is not null) as crowded")))


def _join_pair_columns(
    pairs: DataFrame, node_table: DataFrame, small: bool
) -> DataFrame:
    """Join a node table to both sides of each pair, suffixing its columns ``_a`` and ``_b``."""
    joined = pairs
    for side, other_side in ("ab", "ba"):
        column_mapping = {
            name: side if name == "node" else f"{name}_{side}"
            for name in node_table.columns
        }
        renamed = node_table.withColumnsRenamed(column_mapping)
        hot_keys = None if small else HotKeys.find(pairs, [side])
        joined = lookup_join(
            joined, renamed, [side], [other_side], "inner", small=small, hot=hot_keys
        )
    return joined


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text_a"], batch["text_b"])
            is_match = [
                similarity.are_linked(text_a.as_py(), text_b.as_py())
                for text_a, text_b in text_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    with_texts = _join_pair_columns(
        store_compact(pairs.select("a", "b")), texts, small=False
    )
    return store_compact(with_texts.mapInArrow(verify_batches, "a bigint, b bigint"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(with_join_hint(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _unresolved_members(
    summaries: DataFrame, pairs: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of each pivot's ``crowded`` buckets if they still span several components.

    Near duplicates collide in hundreds of buckets but share few pivots, so a pivot's buckets are
    checked together. The result is a superset of what checking each bucket separately would return.
    """
    members = pairs.filter("crowded").selectExpr("a as node", "b as pivot")
    by_pivot = _with_roots(members, roots).groupBy("pivot")
    split_pivots = by_pivot.agg(expr("min(root) < max(root) as divided")).filter(
        "divided"
    )
    unresolved = lookup_join(
        members, store_compact(split_pivots), ["pivot"], ["node"], "left_semi"
    )
    return store_compact(
        _with_roots(summaries.join(unresolved.select("node").distinct(), "node"), roots)
    )


def _shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the hashed ``shingles`` of each node."""

    def hash_shingles(batch: pa.Array) -> list[list]:
        return [
            [similarity.hashes(text)[:, 0].view("i8") for text in batch.to_pylist()]
        ]

    return checkpoint_to_parquet(
        map_texts(texts, hash_shingles, "shingles array<bigint>"), "shingles"
    )


def _prefix_filter_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select just enough of each node's ``rarest`` shingles that matching nodes must share one.

    ``rest`` is the length of the node's suffix starting at this shingle, ordered rare to common.
    It bounds the overlap with any node for which this is the first shared shingle.
    """
    shingles = shingle_sets.selectExpr(
        "node", "size(shingles) as size", "explode(shingles) as shingle"
    )
    shared = store_compact(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = lookup_join(shingles, shared, ["shingle"], ["node"], "inner").withColumn(
        "rest", row_number().over(frequency_window).cast("bigint")
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    prefix_by_node = ranked.filter(
        f"rest * {denominator} >= size * {numerator}L"
    ).groupBy("node")
    return prefix_by_node.agg(collect_list(struct("shingle", "rest")).alias("rarest"))


def _cross_component_shingles(prefix_entries: DataFrame) -> DataFrame:
    """Find shingles that also occur outside their largest (``main``) component or dense cluster."""
    groups = prefix_entries.selectExpr(
        "shingle", "explode(array_distinct(array(root, crowd))) as group"
    )
    group_sizes = groups.groupBy("shingle", "group").count().groupBy("shingle")
    outside_count = expr(
        "sum(count) filter (where group >= 0) - max(count) as outsiders"
    )
    shingle_stats = group_sizes.agg(
        max_by("group", "count").alias("main"), outside_count
    )
    return store_compact(shingle_stats.filter("outsiders > 0"))


def _meetings(
    prefix_entries: DataFrame, cross_shingles: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Self-join nodes on prefix shingles, skipping pairs within a shingle's ``main`` group."""
    entries = lookup_join(
        prefix_entries, cross_shingles, ["shingle"], ["node"], "inner"
    )
    entries = entries.join(with_join_hint(nodes), ["node", "root"])
    entries = entries.withColumn("main", expr("main in (root, crowd)"))

    def alias_join_side(df: DataFrame, side: str) -> DataFrame:
        columns = "main", "root", "crowd", "rest", "size", "parity"
        aliased = [f"{column} as {column}_{side}" for column in columns]
        return df.selectExpr("shingle", f"node as {side}", *aliased)

    non_main_entries = store_compact(alias_join_side(entries.filter("not main"), "b"))
    return lookup_join(
        alias_join_side(entries, "a"), non_main_entries, ["shingle"], ["a"], "inner"
    )


def _remaining_pairs(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate enough candidate pairs to connect all components that have matching nodes."""
    shingle_sets = _shingle_sets(
        texts.join(with_join_hint(nodes), "node", "left_semi"), similarity
    )
    prefixes = _prefix_filter_shingles(shingle_sets, similarity)
    prefixes = store_compact(
        prefixes.join(with_join_hint(nodes).select("node", "root"), "node")
    )

    def find_candidate_pairs(
        entries: DataFrame, cross_shingles: DataFrame
    ) -> DataFrame:
        is_new_pair = expr(
            "root_a != root_b and crowd_a != crowd_b and (main_a or a < b)"
        )
        is_candidate = is_new_pair & similarity.may_be_linked("rest_a", "rest_b")
        return (
            _meetings(entries, cross_shingles, nodes)
            .filter(is_candidate)
            .select("a", "b")
            .distinct()
        )

    def explode_prefixes(df: DataFrame, *cluster_cols: str) -> DataFrame:
        # Fall back to the component root for nodes that are not in a dense cluster.
        cluster_id = coalesce(*cluster_cols, "root").alias("crowd")
        return df.select("node", "root", cluster_id, inline("rarest"))

    entries = explode_prefixes(prefixes)
    cross_shingles = _cross_component_shingles(entries)
    common_shingles = store_compact(
        cross_shingles.filter(col("outsiders") > COMMON_SHINGLE)
    )
    if not row_count(common_shingles):
        return find_candidate_pairs(entries, cross_shingles)
    clusters = find_dense_clusters(
        lookup_join(entries, common_shingles, ["shingle"], ["node"], "left_semi"), nodes
    )
    with_clusters = prefixes.join(
        with_join_hint(clusters).select("node", "crowd"), "node", "left"
    )
    entries = store_compact(explode_prefixes(with_clusters, "crowd"))
    cross_cluster_pairs = find_candidate_pairs(
        entries, _cross_component_shingles(entries)
    )
    return cross_cluster_pairs.union(
        link_crowds(clusters, shingle_sets, similarity.ratio)
    )


def _candidate_texts(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one text for each node that appears in a candidate pair."""
    paired_nodes = pairs.select(explode(array("a", "b")).alias("node"))
    paired_nodes = (
        broadcast(paired_nodes) if is_broadcastable(pairs) else paired_nodes.distinct()
    )
    node_keys = store_compact(
        nodes.join(paired_nodes, "node", "left_semi").select("node", "row_key")
    )
    keyed_docs = docs.select(
        struct(doc_id(), text_hash()).alias("row_key"), text_bytes()
    )
    texts = checkpoint_to_parquet(
        keyed_docs.join(with_join_hint(node_keys), "row_key").drop("row_key"), "texts"
    )
    if texts.count() == row_count(node_keys):
        return texts
    return checkpoint_to_parquet(texts.dropDuplicates(["node"]), "texts")


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the ``root`` of every node connected, directly or transitively, to a smaller node id."""
    candidate_nodes = _filter_shared_half_bands(nodes)
    pairs = _pivot_candidate_pairs(candidate_nodes)
    summaries = candidate_nodes.select("node", "size", "parity")
    texts = _candidate_texts(docs, nodes, pairs)
    prefiltered = _join_pair_columns(
        pairs, summaries, is_broadcastable(candidate_nodes)
    ).filter(similarity.may_be_linked())
    roots = connected_components(_verify_pairs(prefiltered, texts, similarity))
    unresolved = _unresolved_members(summaries, pairs, roots)
    if not row_count(unresolved):
        return roots
    edges = _verify_pairs(
        _remaining_pairs(unresolved, texts, similarity), texts, similarity
    )
    return connected_components(edges.union(roots)) if row_count(edges) else roots


def _component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each shingle set to its component's smallest ``doc_id``, omitting one-row components."""
    with_roots = _with_roots(
        nodes.select("node", "digest", "first_id", "copies"), roots
    )
    child_min_ids = (
        with_roots.filter("node != root")
        .groupBy("root")
        .agg(F.min("first_id").alias("below"))
    )
    root_nodes = child_min_ids.join(
        nodes.selectExpr("node as root", "first_id"), "root"
    )
    min_ids = store_compact(
        root_nodes.select("root", least("below", "first_id").alias("lowest"))
    )
    with_min_ids = lookup_join(with_roots, min_ids, ["root"], ["node"])
    duplicates = with_min_ids.filter("copies > 1 or lowest is not null")
    return store_compact(
        duplicates.selectExpr("digest", "least(lowest, first_id) as component_id")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates into connected components, keeping the smallest ``doc_id`` of each.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    smallest id in the component) and ``kept``. Every match is verified on the full shingle sets.

    Null texts and texts without words never match. Rows that share an id are evaluated separately
    by their text, and identical rows get the same result. A null id is kept only if its component
    has no other id. Each text is shingled by a single task, however long it is. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(doc_id(), text_hash(), text_bytes())
    signatures = checkpoint_to_parquet(
        map_texts(texts, similarity.signatures, SIGNATURE_SCHEMA), "signatures"
    )
    nodes = _nodes(signatures)
    components = _component_ids(nodes, _find_component_roots(docs, nodes, similarity))
    doc_digests = signatures.select(
        "doc_id", "text_hash", "digest", col("size").alias("n_shingles")
    )
    with_components = lookup_join(doc_digests, components, ["digest"], ["doc_id"]).drop(
        "digest"
    )
    with_components = with_components.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    return with_components.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one copy of each row of ``docs`` that ``find_near_duplicates`` keeps."""
    return select_kept_rows(docs, find_near_duplicates(docs, similarity))
