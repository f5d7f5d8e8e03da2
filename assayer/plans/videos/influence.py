"""Jobs on the graph of videos, searches and recommendations.

Rankings always run on the full video graph; dates and flags only filter the reported videos.
A ranking job either builds that graph or reads the one stored at ``graph``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from assayer.functions.randomness import Seed
from assayer.operators.graph import (
    Graph,
    match_edges,
    pagerank,
    personalized_pagerank,
    project_graph,
)
from assayer.operators.joins import lookup_join
from assayer.runtime import checkpoint
from assayer.sizes import mark_stored
from assayer.sources.delivery import OutputWriter
from assayer.sources.files import join_path
from assayer.sources.tables import read_table

RECENT_SINCE = "2019-01-01"


def _read_graph_tables(spark: SparkSession, data: str) -> list[DataFrame]:
    return [read_table(spark, data, name) for name in ("graph_nodes", "graph_edges")]


def is_recent(since: str) -> Column:
    """Return a predicate matching videos uploaded on or after ``since``."""
    return col("upload_date") >= lit(since).cast("date")


def _recent_titles(videos: DataFrame, since: str, misleading: bool) -> DataFrame:
    condition = is_recent(since) & (col("is_known_misleading") == misleading)
    return videos.filter(condition).select("node_id", "title")


def _sort_by_score(df: DataFrame, *tiebreakers: str) -> DataFrame:
    return df.orderBy(desc("score"), asc_nulls_last("title"), *tiebreakers)


def build_video_graph(nodes: DataFrame, edges: DataFrame) -> Graph:
    """Build the graph of all videos and the recommendation edges between them."""
    return project_graph(
        nodes.filter("kind = 'VIDEO'"), edges.filter("rel = 'RECOMMENDS'")
    )


def write_graph(writer: OutputWriter, name: str, graph: Graph) -> Graph:
    """Write a graph under ``name`` and return a graph backed by the written tables."""
    return Graph(
        *writer.tables(**{f"{name}/nodes": graph.nodes, f"{name}/edges": graph.edges})
    )


def read_graph(spark: SparkSession, path: str) -> Graph:
    """Read a graph written by ``write_graph``."""
    nodes, edges = (
        spark.read.parquet(join_path(path, table)) for table in ("nodes", "edges")
    )
    return Graph(nodes, mark_stored(edges))


def load_or_build_graph(
    spark: SparkSession, data: str, path: str | None = None
) -> Graph:
    """Read the graph at ``path`` if given, otherwise build it from the data directory."""
    return (
        read_graph(spark, path)
        if path
        else build_video_graph(*_read_graph_tables(spark, data))
    )


def get_recommendation_edges(
    nodes: DataFrame, edges: DataFrame, since: str
) -> DataFrame:
    """Return the recommendation edges from recent misleading videos to recent videos."""
    videos = nodes.filter("kind = 'VIDEO'")
    targets = videos.filter(is_recent(since)).select(
        "node_id", "title", col("is_known_misleading").alias("misleading")
    )
    sources = _recent_titles(videos, since, misleading=True)
    return match_edges(edges.filter("rel = 'RECOMMENDS'"), sources, targets).select(
        "src", "dst", "links", "src_title", "dst_title", "dst_misleading"
    )


def get_search_result_edges(
    nodes: DataFrame, edges: DataFrame, since: str
) -> DataFrame:
    """Return the edges from misleading search queries to recent misleading videos."""
    queries = nodes.filter("kind = 'QUERY' and is_misleading").select(
        "node_id", "title"
    )
    videos = nodes.filter("kind = 'VIDEO' and is_known_misleading").filter(
        is_recent(since)
    )
    targets = videos.select("node_id", "title", "upload_date")
    return match_edges(edges.filter("rel = 'RESULTS'"), queries, targets).selectExpr(
        "src as query_id",
        "dst as video_id",
        "links",
        "src_title as query_text",
        "dst_title as video_title",
        "dst_upload_date as upload_date",
    )


def centrality(video_graph: Graph) -> DataFrame:
    """Compute the PageRank of every video."""
    return pagerank(video_graph, tolerance=1e-7)


def rank_misleading_videos(
    video_graph: Graph, scores: DataFrame, since: str
) -> DataFrame:
    """Return recent misleading videos with their scores, sorted by descending score, then title."""
    misleading_videos = _recent_titles(video_graph.nodes, since, misleading=True)
    return _sort_by_score(misleading_videos.join(scores, "node_id"), "node_id")


def total_reach(video_graph: Graph) -> DataFrame:
    """Compute PageRank with all misleading videos as sources, returning only positive scores."""
    return pagerank(video_graph, video_graph.nodes.filter("is_known_misleading"))


def reach_per_video(
    video_graph: Graph, since: str, min_score: float = 0.0, **options
) -> DataFrame:
    """Compute personalized PageRank from each misleading video.

    Returns the scores of recent non-misleading videos in descending order.
    """
    scores = personalized_pagerank(
        video_graph, video_graph.nodes.filter("is_known_misleading"), **options
    )
    scores = scores.filter(col("score") >= min_score)
    non_misleading = _recent_titles(video_graph.nodes, since, misleading=False)
    pairs = lookup_join(scores, non_misleading, ["node_id"], ["source_id"], "inner")
    return _sort_by_score(
        pairs.select("source_id", "node_id", "title", "score"), "source_id", "node_id"
    )


def video_graph_projection(
    spark: SparkSession, data: str, output: str | None = None, *, name: str = "videos"
) -> DataFrame:
    """Write the video-to-video graph under ``name``, report its size and return node degrees."""
    writer = OutputWriter(spark, output, "video_graph_projection")
    degrees = checkpoint(
        write_graph(writer, name, load_or_build_graph(spark, data)).degrees()
    )
    node_count, edge_count = degrees.agg(count("*"), F.sum("out_degree")).first()
    writer.report(f"{name}/size", {"nodes": node_count, "edges": edge_count or 0})
    return degrees


def misleading_recommendations(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    since: str = RECENT_SINCE,
    preview: int = 50,
) -> DataFrame:
    """List recent videos recommended by recent misleading videos and write a CSV preview."""
    matches = checkpoint(
        get_recommendation_edges(*_read_graph_tables(spark, data), since)
    )
    preview_df = matches.orderBy("src", "dst").limit(preview)
    OutputWriter(spark, output, "misleading_recommendations").csv("preview", preview_df)
    return matches


def misleading_search_results(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    since: str = RECENT_SINCE,
    preview: int = 100,
) -> DataFrame:
    """List recent misleading videos returned by misleading searches and write a CSV preview."""
    matches = checkpoint(
        get_search_result_edges(*_read_graph_tables(spark, data), since)
    )
    preview_df = matches.orderBy("query_id", "video_id").limit(preview)
    OutputWriter(spark, output, "misleading_search_results").csv("preview", preview_df)
    return matches


def misleading_video_pagerank(
    spark: SparkSession,
    data: str,
    *,
    graph: str | None = None,
    since: str = RECENT_SINCE,
) -> DataFrame:
    """Rank recent misleading videos by descending PageRank, breaking ties by title."""
    video_graph = load_or_build_graph(spark, data, graph)
    return rank_misleading_videos(video_graph, centrality(video_graph), since)


def misleading_reach_total(
    spark: SparkSession,
    data: str,
    *,
    graph: str | None = None,
    since: str = RECENT_SINCE,
) -> DataFrame:
    """Score each recent non-misleading video by PageRank with all misleading videos as sources."""
    video_graph = load_or_build_graph(spark, data, graph)
    non_misleading = _recent_titles(video_graph.nodes, since, misleading=False)
    return non_misleading.join(total_reach(video_graph), "node_id", "left").fillna(
        0.0, ["score"]
    )


def misleading_reach_per_video(
    spark: SparkSession,
    data: str,
    *,
    graph: str | None = None,
    since: str = RECENT_SINCE,
    grain: float = 2e-5,
    min_score: float = 0.0,
    seed: Seed = 0,
) -> DataFrame:
    """Score the recent non-misleading videos reached from each misleading video, highest first.

    Scores are unbiased estimates whose error shrinks with ``grain``; 0 gives exact scores.
    Every reached source-target pair is returned unless it scores below ``min_score``.
    """
    video_graph = load_or_build_graph(spark, data, graph)
    return reach_per_video(video_graph, since, min_score, grain=grain, seed=seed)
