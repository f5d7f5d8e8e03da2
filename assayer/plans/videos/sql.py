"""Independent DuckDB reference queries used to test the exact graph jobs."""

VIDEO_GRAPH_CTE = """videos AS (
    SELECT *, upload_date >= DATE '2019-01-01' AS recent FROM graph_nodes WHERE kind = 'VIDEO'),
links AS (
    SELECT src, dst, 0.85 / count(*) OVER (PARTITION BY src) AS share FROM graph_edges
    WHERE rel = 'RECOMMENDS' AND src IN (SELECT node_id FROM videos)
        AND dst IN (SELECT node_id FROM videos))"""


def _pagerank_cte(sources_query: str) -> str:
    """Build CTEs for 20 PageRank iterations, expressed as a sum over walk lengths.

    ``sources_query`` must return the starting ``(source_id, node_id)`` rows.
    """
    return f"""RECURSIVE {VIDEO_GRAPH_CTE},
walks AS (
    SELECT 0 AS step, *, 0.15::DOUBLE AS score FROM ({sources_query})
    UNION ALL
    SELECT step + 1, source_id, dst, sum(score * share)
    FROM walks JOIN links ON src = node_id WHERE step < 20 GROUP BY ALL),
scores AS (SELECT source_id, node_id, sum(score) AS score FROM walks GROUP BY ALL)"""


VIDEO_GRAPH_PROJECTION_SQL = f"""
WITH {VIDEO_GRAPH_CTE}
SELECT node_id, (SELECT count(*) FROM links WHERE src = node_id) AS out_degree,
    (SELECT count(*) FROM links WHERE dst = node_id) AS in_degree
FROM videos
"""

MISLEADING_RECOMMENDATIONS_SQL = f"""
WITH {VIDEO_GRAPH_CTE}
SELECT src, dst, count(*) AS links, a.title AS src_title, b.title AS dst_title,
    b.is_known_misleading AS dst_misleading
FROM links JOIN videos a ON a.node_id = src JOIN videos b ON b.node_id = dst
WHERE a.recent AND b.recent AND a.is_known_misleading GROUP BY ALL
"""

MISLEADING_SEARCH_RESULTS_SQL = f"""
WITH {VIDEO_GRAPH_CTE}
SELECT src AS query_id, dst AS video_id, count(*) AS links, q.title AS query_text,
    v.title AS video_title, v.upload_date
FROM graph_edges JOIN graph_nodes q ON q.node_id = src JOIN videos v ON v.node_id = dst
WHERE rel = 'RESULTS' AND q.kind = 'QUERY' AND q.is_misleading
    AND v.is_known_misleading AND v.recent
GROUP BY ALL
"""

MISLEADING_VIDEO_PAGERANK_SQL = f"""
WITH {_pagerank_cte("SELECT 0 AS source_id, node_id FROM videos")}
SELECT node_id, title, score FROM videos JOIN scores USING (node_id)
WHERE recent AND is_known_misleading
"""

MISLEADING_REACH_TOTAL_SQL = f"""
WITH {_pagerank_cte("SELECT 0 AS source_id, node_id FROM videos WHERE is_known_misleading")}
SELECT node_id, title, coalesce(score, 0) AS score FROM videos LEFT JOIN scores USING (node_id)
WHERE recent AND NOT is_known_misleading
"""

# Exact per-source scores, which the job approximates.
EXACT_REACH_PER_VIDEO_SQL = f"""
WITH {_pagerank_cte("SELECT node_id AS source_id, node_id FROM videos WHERE is_known_misleading")}
SELECT source_id, node_id, title, score FROM videos JOIN scores USING (node_id)
WHERE recent AND NOT is_known_misleading
"""

RANKING_SOURCES_QUERY = """SELECT 'centrality' AS source_id, node_id FROM videos
    UNION ALL SELECT 'reach', node_id FROM videos WHERE is_known_misleading"""

MISLEADING_INFLUENCE_STUDY_SQL = f"""
WITH {_pagerank_cte(RANKING_SOURCES_QUERY)},
recommended AS ({MISLEADING_RECOMMENDATIONS_SQL}),
found AS ({MISLEADING_SEARCH_RESULTS_SQL}),
ranked AS (
    SELECT node_id, sum(score) FILTER (source_id = 'centrality') AS centrality,
        coalesce(sum(score) FILTER (source_id = 'reach'), 0) AS reach
    FROM scores GROUP BY node_id)
SELECT node_id, title, is_known_misleading AS misleading,
    (SELECT count(*) FROM recommended WHERE dst = node_id) AS recommended_by,
    (SELECT count(*) FROM found WHERE video_id = node_id) AS found_by, centrality, reach
FROM videos JOIN ranked USING (node_id) WHERE recent
"""
