"""End-to-end misleading-video study: writes the graph, all result tables and an overview."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from assayer.functions.randomness import Seed
from assayer.plans.videos import influence
from assayer.plans.videos.influence import RECENT_SINCE
from assayer.runtime import run_concurrently
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import table_path


def rank_stored_graph(
    spark: SparkSession,
    graph: str,
    output: str | None = None,
    *,
    since: str = RECENT_SINCE,
    seed: Seed = 0,
) -> DataFrame:
    """Compute all rankings using only a stored video graph.

    Writes ``central_videos`` and ``reach_per_video``, sorted by descending score. Also writes and
    returns ``scores``: each recent video's ``centrality`` and ``reach`` from all misleading videos.
    """
    writer = OutputWriter(spark, output, "rank_stored_graph")
    video_graph = influence.read_graph(spark, graph)

    def compute_global_scores() -> list[DataFrame]:
        tiled = video_graph.tiled()
        return run_concurrently(
            lambda: influence.centrality(tiled), lambda: influence.total_reach(tiled)
        )

    (centrality, reach), _ = run_concurrently(
        compute_global_scores,
        lambda: writer.table(
            "reach_per_video", influence.reach_per_video(video_graph, since, seed=seed)
        ),
    )
    recent_videos = video_graph.nodes.filter(influence.is_recent(since))
    scores = (
        recent_videos.selectExpr(
            "node_id", "title", "is_known_misleading as misleading"
        )
        .join(centrality.withColumnRenamed("score", "centrality"), "node_id")
        .join(reach.withColumnRenamed("score", "reach"), "node_id", "left")
        .fillna(0.0, ["reach"])
    )
    central_videos = influence.rank_misleading_videos(video_graph, centrality, since)
    return writer.tables(scores=scores, central_videos=central_videos)[0]


def study_influence(
    spark: SparkSession,
    nodes: str,
    edges: str,
    output: str | None = None,
    *,
    name: str = "videos",
    since: str = RECENT_SINCE,
    seed: Seed = 0,
) -> DataFrame:
    """Run the misleading-video study on a node table and an edge table.

    Writes the video graph under ``name`` and its rankings under ``rankings``. Also writes the
    ``recommendations``, ``search_results`` and ``overview`` tables. The overview lists each recent
    video with its scores and counts of the misleading videos and searches that link to it.
    """
    writer = OutputWriter(spark, output, "study_influence")
    tables = spark.read.parquet(nodes), spark.read.parquet(edges)
    influence.write_graph(writer, name, influence.build_video_graph(*tables))
    scores, recommendations, search_results = run_concurrently(
        lambda: rank_stored_graph(
            spark, writer.path(name), writer.reserve("rankings"), since=since, seed=seed
        ),
        lambda: writer.table(
            "recommendations", influence.get_recommendation_edges(*tables, since)
        ),
        lambda: writer.table(
            "search_results", influence.get_search_result_edges(*tables, since)
        ),
    )
    incoming_edges = recommendations.selectExpr(
        "dst as node_id", "true as recommends"
    ).union(search_results.selectExpr("video_id", "false"))
    counts = incoming_edges.groupBy("node_id").agg(
        count_if("recommends").alias("recommended_by"),
        count_if(~col("recommends")).alias("found_by"),
    )
    overview = scores.join(counts, "node_id", "left").fillna(
        0, ["recommended_by", "found_by"]
    )
    columns = (
        "node_id",
        "title",
        "misleading",
        "recommended_by",
        "found_by",
        "centrality",
        "reach",
    )
    return writer.table("overview", overview.select(*columns))


def misleading_influence_study(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    since: str = RECENT_SINCE,
) -> DataFrame:
    """Run the misleading-video study on the graph tables in a data directory."""
    table_paths = [table_path(data, name) for name in ("graph_nodes", "graph_edges")]
    return study_influence(spark, *table_paths, output, since=since)
