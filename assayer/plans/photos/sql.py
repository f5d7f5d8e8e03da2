"""Independent DuckDB reference queries used to test the deterministic tag jobs."""

PHOTO_TAGS_CTE = """photo_tags AS (
    SELECT DISTINCT photo_id, tag FROM recipes UNPIVOT (flag FOR tag IN (COLUMNS('^tag_')))
    WHERE flag = 1 AND photo_id IS NOT NULL),
tag_sizes AS (
    SELECT tag, count(photo_id) AS photos
    FROM (SELECT column_name AS tag FROM (DESCRIBE recipes) WHERE starts_with(column_name, 'tag_'))
    LEFT JOIN photo_tags USING (tag) GROUP BY 1)"""

TAG_GROUP_MERGE_SQL = f"""
WITH {PHOTO_TAGS_CTE},
photos AS (
    SELECT DISTINCT unnest(['broad', 'dish']) AS scheme, photo_id
    FROM recipes WHERE photo_id IS NOT NULL)
SELECT scheme, photo_id,
    list_sort(list_distinct(list(coalesce(group_name, if(scheme = 'broad', tag, NULL))))) AS tags,
    len(tags) = 0 AS untagged
FROM photos LEFT JOIN photo_tags USING (photo_id) LEFT JOIN tag_groups USING (scheme, tag)
GROUP BY 1, 2
"""

TAG_SHARES_SQL = f"""
WITH {PHOTO_TAGS_CTE},
shares AS (
    SELECT *, coalesce(photos / (SELECT nullif(count(DISTINCT photo_id), 0) FROM photo_tags), 0)
        AS share
    FROM tag_sizes)
SELECT *, share >= 0.00995 AS kept,
    (row_number() OVER (ORDER BY photos DESC, tag DESC))::INT AS position
FROM shares
"""

TAG_JACCARD_SQL = f"""
WITH {PHOTO_TAGS_CTE},
met AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
    FROM photo_tags a JOIN photo_tags b USING (photo_id) GROUP BY ALL)
SELECT a.tag AS tag_a, b.tag AS tag_b, coalesce(n, 0) AS both_count,
    a.photos + b.photos - both_count AS either_count,
    coalesce(both_count / nullif(either_count, 0), 0) AS jaccard
FROM tag_sizes a JOIN tag_sizes b ON a.tag < b.tag
LEFT JOIN met ON met.tag_a = a.tag AND met.tag_b = b.tag
"""

# DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
SIMILAR_TAG_SPELLINGS_SQL = """
WITH names AS (
    SELECT DISTINCT translate(piece[2:], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS name
    FROM (SELECT unnest(string_split(hashtags, ' ')) AS piece FROM recipes)
    WHERE starts_with(piece, '#') AND length(piece) > 1),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, greatest(length(a.name), length(b.name)) AS longer,
        regexp_replace(a.name || b.name, '[ -~]', '', 'g') AS wide,
        levenshtein(translate(a.name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(b.name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS edits
    FROM names a JOIN names b ON a.name < b.name
    WHERE 5 * abs(length(a.name) - length(b.name)) <= greatest(length(a.name), length(b.name)))
SELECT name_a, name_b, edits, 1 - edits / longer AS similarity FROM pairs WHERE 5 * edits <= longer
"""
