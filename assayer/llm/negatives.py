"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every question is a *window*: an anchor asks for its best rows with scores between two limits. Zone
maps prune twice. An anchor is sent only to the shelves of a ``BlockIndex`` whose box leaves room
for a score inside one of its windows. There a task reads only the blocks whose box does, and a
window narrows as it fills. The result is exact; the more clustered the vectors, the more is spared.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    forall,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.batches import to_matrix
from assayer.llm.corpus import with_join_hint
from assayer.llm.vector_blocks import (
    SCORE_LIMIT,
    VectorBlock,
    BlockIndex,
    Shard,
    inner_products,
    score_bounds,
    shard_zone_maps,
)
from assayer.operators.joins import lookup_join
from assayer.operators.ordering import top_k, with_row_number
from assayer.runtime import get_shuffle_partitions
from assayer.sizes import row_count, store

# A task takes a *lane* of so many anchors, and either one shelf or the maps of a *rack* of so many.
TILE_ANCHORS, RACK_SHELVES = 1024, 1024
SENTINEL_SCORE = np.iinfo(np.int64).min + 1
HITS_SCHEMA = "anchor_id bigint, window bigint, id bigint, score bigint"


class TopKWindows:
    """The windows of some anchors, and the ``k`` best rows that each has seen so far.

    A window takes other rows of the anchor's label if ``same_label``, or else rows of other labels.
    """

    def __init__(self, anchors: pa.Table, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.vectors = to_matrix(anchors["vector"], np.int64)
        self.anchor_ids = anchors["anchor_id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        windows = anchors["windows"].combine_chunks()
        self.owner = np.repeat(np.arange(len(anchors)), windows.value_lengths())
        fields = (
            windows.flatten().field(name).to_numpy() for name in ("name", "low", "high")
        )
        self.names, self.low, self.high = fields
        self.ids, self.scores = np.full((2, len(self.owner), k), SENTINEL_SCORE)

    def needing(
        self, zone: dict, least: np.ndarray, greatest: np.ndarray
    ) -> np.ndarray:
        """The windows that a block could add to, given the bounds of each anchor's scores."""
        first = zone["least_label"]
        last = zone["greatest_label"]
        may_hold = (first <= self.labels) & (self.labels <= last)
        fits = (may_hold if self.same_label else ~may_hold | (first != last))[
            self.owner
        ]
        best = np.minimum(greatest[self.owner], self.high)
        worst_kept = self.scores[:, -1]
        improves = (best > worst_kept) | (best == worst_kept) & (
            zone["least_id"] < self.ids[:, -1]
        )
        overlaps = (best >= self.low) & (least[self.owner] <= self.high)
        return np.flatnonzero(fits & overlaps & improves)

    def offer(self, block: VectorBlock, windows: np.ndarray) -> None:
        """Let some of the windows take what they want of a block."""
        anchors, anchor = np.unique(self.owner[windows], return_inverse=True)
        is_eligible = (block.labels == self.labels[anchors, None]) == self.same_label
        is_eligible &= block.ids != self.anchor_ids[anchors, None]
        scores = np.where(
            is_eligible,
            inner_products(self.vectors[anchors], block.vectors),
            SENTINEL_SCORE,
        )
        floor = np.maximum(self.low[windows], self.scores[windows, -1])
        hopeful = scores.max(axis=1)[anchor] >= floor
        windows = windows[hopeful]
        scores = scores[anchor[hopeful]]
        floor = floor[hopeful, None]
        row, column = np.nonzero(
            (scores >= floor) & (scores <= self.high[windows, None])
        )
        changed = np.unique(windows[row])
        pooled_window = np.append(np.repeat(changed, self.k), windows[row])
        pooled_ids = np.append(self.ids[changed], block.ids[column])
        pooled_scores = np.append(self.scores[changed], scores[row, column])
        order = np.lexsort((pooled_ids, -pooled_scores, pooled_window))
        kept = order[
            np.searchsorted(pooled_window[order], changed)[:, None] + np.arange(self.k)
        ]
        self.ids[changed], self.scores[changed] = pooled_ids[kept], pooled_scores[kept]

    def hits(self) -> list[np.ndarray]:
        """The ``HITS`` columns."""
        window, place = np.nonzero(self.scores != SENTINEL_SCORE)
        found = self.ids[window, place], self.scores[window, place]
        return [self.anchor_ids[self.owner[window]], self.names[window], *found]


def _zone_score_bounds(zone_maps: pa.Table, windows: TopKWindows) -> list[tuple]:
    """Each zone with the least and the greatest score that every anchor can have in it."""
    boxes = (to_matrix(zone_maps[corner], np.int64) for corner in ("lows", "highs"))
    least, greatest = score_bounds(windows.vectors, *boxes)
    return [
        *zip(zone_maps.drop_columns(["lows", "highs"]).to_pylist(), least.T, greatest.T)
    ]


def search_shard(shelf: Shard, zone_maps: pa.Table, windows: TopKWindows) -> int:
    """Fill the windows from a shelf, the most promising blocks first. Returns how many it read."""
    blocks_read = 0
    for zone, *bounds in sorted(
        _zone_score_bounds(zone_maps, windows), key=lambda z: -z[2].mean()
    ):
        if len(needing := windows.needing(zone, *bounds)):
            windows.offer(shelf.read(zone["block"]), needing)
            blocks_read += 1
    return blocks_read


def _candidate_shards(rack: pa.Table, windows: TopKWindows) -> pa.Array:
    """For each anchor, the ``shelf_no`` of every shelf that could add to one of its windows."""
    needed = np.zeros((len(windows.vectors), len(rack)), bool)
    for at, bounded in enumerate(_zone_score_bounds(rack, windows)):
        needed[windows.owner[windows.needing(*bounded)], at] = True
    numbers = rack["shelf_no"].to_numpy()
    return pa.array([numbers[row] for row in needed], pa.list_(pa.int64()))


def _map_tiles(
    zone_maps: DataFrame,
    anchors: DataFrame,
    place: str,
    tiles: int,
    work: Callable[[pa.Table, pa.Table], list],
    schema: StructType,
) -> DataFrame:
    """Let ``work`` turn the zone maps of a ``place`` and a lane of anchors there into columns."""
    layout = to_arrow_schema(schema)

    def run(maps: pa.Table, lane: pa.Table) -> pa.Table:
        return pa.table(work(maps, lane), schema=layout)

    anchors = anchors.withColumn("lane", expr(f"position div {TILE_ANCHORS}"))
    asked = zone_maps.join(
        anchors.select(place, "lane").distinct().hint("merge"), place
    )
    tasks = max(min(tiles, get_shuffle_partitions(anchors.sparkSession)), 1)
    columns = f"* except (lane, {place})", f"shiftleft(lane, 32) + {place} as tile"
    maps, lanes = (
        side.selectExpr(*columns).repartition(tasks, "tile").groupBy("tile")
        for side in (asked, anchors)
    )
    return maps.cogroup(lanes).applyInArrow(run, schema)


class DistributedSearcher:
    """Deals anchors and the zone maps of an index out to tasks."""

    def __init__(self, index: BlockIndex):
        zone_maps = store(index.zone_maps())
        numbered = with_row_number(
            shard_zone_maps(zone_maps), ["shelf"], name="shelf_no", start=0
        )
        self._shelves = store(
            numbered.withColumn("shelf_no", col("shelf_no").cast("bigint"))
        )
        shelves = store(self._shelves.select("shelf", "shelf_no"))
        self._uri = index.uri
        self._zone_maps = zone_maps.join(with_join_hint(shelves), "shelf")
        homes = lookup_join(index.marked_rows(), shelves, ["shelf"], ["id"], "inner")
        once = homes.groupBy("id").agg(
            F.min(struct("label", "vector", "shelf_no")).alias("row")
        )
        anchors = once.selectExpr(
            "id as anchor_id", "row.label", "row.vector", "row.shelf_no home"
        )
        # Anchors of the same shelves share a task, so that they want the same blocks.
        self.anchors = store(with_row_number(anchors, ["home", "anchor_id"], start=0))
        self._lanes = math.ceil(row_count(self.anchors) / TILE_ANCHORS)

    def route(self, asking: DataFrame, same_label: bool) -> DataFrame:
        """Anchors with ``windows``, once for each ``shelf_no`` that could add to one of them."""
        racks = max(math.ceil(row_count(self._shelves) / RACK_SHELVES), 1)
        columns = asking.columns

        def choose(rack: pa.Table, lane: pa.Table) -> list:
            needed = _candidate_shards(rack, TopKWindows(lane, 1, same_label))
            return [*lane.select(columns).columns, needed]

        maps = self._shelves.withColumn("rack", expr(f"shelf_no div {RACK_SHELVES}"))
        anchors = asking.withColumn(
            "rack", expr(f"explode(sequence(0L, {racks - 1}L))")
        )
        schema = StructType(
            [*asking.schema, *StructType.fromDDL("needed array<bigint>")]
        )
        routes = store(
            _map_tiles(maps, anchors, "rack", racks * self._lanes, choose, schema)
        )
        return routes.select(*columns, explode("needed").alias("shelf_no"))

    def search(
        self, asking: DataFrame, k: int, same_label: bool, at_home: bool = False
    ) -> DataFrame:
        """The ``k`` best ``HITS`` of anchors with ``windows``, and their ``position``.

        With ``at_home`` an anchor searches only its own shelf.
        """
        uri, shelves = self._uri, row_count(self._shelves)

        def search_tile(zone_maps: pa.Table, lane: pa.Table) -> list:
            windows = TopKWindows(lane, k, same_label)
            search_shard(Shard(uri, zone_maps["shelf"][0].as_py()), zone_maps, windows)
            return windows.hits()

        if at_home:
            sent = asking.withColumn("shelf_no", col("home"))
            tiles = shelves + self._lanes
        else:
            sent = self.route(asking, same_label)
            tiles = shelves * self._lanes
        schema = StructType.fromDDL(HITS_SCHEMA)
        hits = _map_tiles(self._zone_maps, sent, "shelf_no", tiles, search_tile, schema)
        return top_k(hits, "score", "id", k, ["anchor_id", "window"])


def _window_struct(name: Column, low: Column, high: Column) -> Column:
    return struct(name, low, high).cast(
        "struct<name: bigint, low: bigint, high: bigint>"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: float = 256.0,
    block_rows: int = 256,
) -> DataFrame:
    """Mine triplets from rows ``(vec_id, label, embedding)`` with integer ids and labels.

    Each component x becomes floor(``scale``·x), and a row's score is its inner product with the
    anchor. Every row that ``is_anchor`` takes its best other rows of the same label as
    ``positives``. For each of them it takes as ``negatives`` the best rows of other labels whose
    score lies within ``percent`` of the positive's, limits included.

    Returns ``anchor_id``, ``positive_id``, the negative's ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Ties go to the smaller id. Rows with a null id, label or vector, or a null or non-finite
    component, take no part. Shorter vectors count as filled up with zeros, and scores that could
    overflow 64 bits are an error. Equal vectors are separate rows, but a row that is repeated with
    its id counts once. Other columns are ignored, and no rows give no rows.
    """
    vector = transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias(
        "vector"
    )
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    rows = embeddings.where(is_finite).select(
        col("vec_id").cast("bigint").alias("id"),
        col("label").cast("bigint"),
        vector,
        coalesce(is_anchor, lit(False)).alias("marked"),
    )
    searcher = DistributedSearcher(BlockIndex.build(rows.dropna(), block_rows))
    anchors = searcher.anchors
    find_positives = partial(searcher.search, k=positives, same_label=True)

    def from_score(low: Column) -> Column:
        return array(_window_struct(lit(0), low, lit(SCORE_LIMIT))).alias("windows")

    # What an anchor finds on its own shelf is the score to beat on all the others.
    nearby = find_positives(
        anchors.select("*", from_score(lit(-SCORE_LIMIT))), at_home=True
    )
    floors = nearby.where(col("position") == positives).select("anchor_id", "score")
    floor = coalesce("score", lit(-SCORE_LIMIT))
    bounded = store(
        anchors.join(floors, "anchor_id", "left").select("*", from_score(floor))
    )
    pairs = store(
        find_positives(bounded).selectExpr(
            "anchor_id", "id as window", "score as positive_score"
        )
    )

    hundredth = col("positive_score").cast("decimal(22, 2)") / 100
    limits = ceil(hundredth * percent[0]), F.floor(hundredth * percent[1])
    window = _window_struct(col("window"), *limits)
    windows = pairs.groupBy("anchor_id").agg(collect_list(window).alias("windows"))
    found = searcher.search(
        store(anchors.join(windows, "anchor_id")), negatives, same_label=False
    )
    return found.join(with_join_hint(pairs), ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "window as positive_id",
        "int(position) as rank",
        "id as negative_id",
        "positive_score",
        "score as negative_score",
    )
