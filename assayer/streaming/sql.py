"""DuckDB reference queries for testing each stream's output after all input is processed."""

from assayer.plans.fraud.claims import NUMERIC_FEATURES
from assayer.plans.fraud.sql import SCORED_CLAIMS_CTE
from assayer.plans.tweets.sql import INGESTED_CTE, TOPIC_SCORES_CTE

CLAIMS_SCORE_STREAM_SQL = f"""
WITH {SCORED_CLAIMS_CTE}
SELECT claim_id, score, score >= 0.5 AS suspect,
    (7 - len(list_filter([{", ".join(NUMERIC_FEATURES)}], lambda v: isfinite(v))))::INT AS missing_measures
FROM scored JOIN new_claims USING (claim_id) WHERE source = 'test'
"""

CLAIMS_REVIEW_QUEUE_STREAM_SQL = f"""
WITH {SCORED_CLAIMS_CTE}
SELECT claim_id, (row_number() OVER (ORDER BY score DESC, claim_id))::INT AS position, score
FROM scored WHERE source = 'test' QUALIFY position <= 100
"""

TWEET_LABEL_STREAM_SQL = f"""
WITH {TOPIC_SCORES_CTE},
judged AS (
    SELECT row_no, topic, prob,
        CASE WHEN words IS NULL THEN 'missing_text'
            WHEN row_no IN (FROM blocked) THEN 'off_topic'
            WHEN topic IS NULL THEN 'no_known_word' ELSE 'ok' END AS status
    FROM (SELECT row_no, words FROM ingested) LEFT JOIN (FROM chances WHERE best) USING (row_no))
SELECT row_no, status, if(status = 'ok', topic, NULL) AS topic,
    if(status = 'ok', prob, NULL) AS prob
FROM judged
"""

TWEET_LABEL_COUNTS_STREAM_SQL = f"""
WITH {INGESTED_CTE}
SELECT label, count(*) AS n_rows, count(DISTINCT tweet_text) AS distinct_texts
FROM ingested WHERE status = 'ok' GROUP BY 1
"""
