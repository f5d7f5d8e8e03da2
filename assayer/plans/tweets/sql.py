"""Independent DuckDB reference queries for testing the tweet jobs that have exact results."""

from assayer.plans.tweets.corpus import TOPICS

INGESTED_CTE = f"""ingested AS (
    SELECT row_no, tweet_text,
        CASE WHEN coalesce(tweet_id, '') IN ('', 'None') THEN 'missing_id'
            WHEN coalesce(tweet_text, '') IN ('', 'None') THEN 'missing_text'
            WHEN coalesce(t.label, '') IN ('', 'None') THEN 'missing_label'
            WHEN t.label NOT IN {TOPICS} THEN 'other_label' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN t.label END AS label,
        CASE WHEN tweet_text NOT IN ('', 'None') THEN coalesce(
            lower(array_to_string(regexp_extract_all(tweet_text, '[A-Za-z'']+'), ' ')), '')
        END AS words
    FROM tweets t)"""

TERM_COUNTS_CTE = f"""{INGESTED_CTE},
plain AS (
    SELECT row_no, label, term, count(*) AS n
    FROM (SELECT row_no, label, unnest(string_split(words, ' ')) AS term FROM ingested)
    WHERE term <> '' AND term NOT IN (SELECT word FROM lexicon WHERE role = 'stop') GROUP BY ALL),
classes AS (SELECT label, count(*) AS docs FROM ingested WHERE status = 'ok' GROUP BY 1)"""

LEMMAS_CTE = rf"""{INGESTED_CTE},
cleaned AS (
    SELECT row_no, regexp_extract_all(regexp_replace(
        regexp_replace(lower(replace(tweet_text, chr(304), 'i ')), '[/(){{}}\[\]|@#+,;]', ' ', 'g'),
        '[[:punct:]]', '', 'g'), '[a-z]+') AS ws
    FROM tweets),
placed AS (SELECT row_no, generate_subscripts(ws, 1) AS place, unnest(ws) AS word FROM cleaned),
blocked AS (SELECT row_no FROM placed JOIN lexicon USING (word) WHERE role = 'blocked'),
lemmas AS (
    SELECT row_no, place, coalesce(own.lemma, placed.word) AS token
    FROM placed LEFT JOIN lexicon own USING (word) LEFT JOIN lexicon base ON base.word = own.lemma
    WHERE length(placed.word) >= 3 AND coalesce(own.role, '') NOT IN ('stop', 'rejected')
        AND coalesce(base.role, '') <> 'rejected'),
corpus AS (
    FROM (
        SELECT min(row_no) AS row_no, arg_min(label, row_no) AS label
        FROM ingested WHERE status = 'ok' GROUP BY tweet_text)
    ANTI JOIN blocked USING (row_no)),
size AS (SELECT count(*) FROM corpus)"""

NGRAM_WEIGHTS_CTE = f"""{LEMMAS_CTE},
runs AS (
    SELECT row_no, token AS one, token || ' ' || lead(token) OVER onward AS two,
        two || ' ' || lead(token, 2) OVER onward AS three
    FROM lemmas WINDOW onward AS (PARTITION BY row_no ORDER BY place)),
grams AS (
    SELECT row_no, term, count(*) AS term_count
    FROM (SELECT row_no, unnest([one, two, three]) AS term FROM runs)
    WHERE term IS NOT NULL GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS documents FROM grams JOIN corpus USING (row_no)
    GROUP BY 1 HAVING documents >= 5 AND 10 * documents <= 9 * (FROM size)),
unscaled AS (
    SELECT *, term_count * (ln((1 + (FROM size)) / (1 + documents)) + 1) AS w
    FROM grams JOIN corpus USING (row_no) JOIN vocabulary USING (term)),
weights AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY row_no)) AS tfidf FROM unscaled)"""

TOPIC_SCORES_CTE = f"""{LEMMAS_CTE},
means AS (
    SELECT row_no, list(mean ORDER BY i) AS vector FROM (
        SELECT row_no, i, avg(x) AS mean FROM (
            SELECT row_no, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x
            FROM lemmas JOIN word_vectors ON word = token)
        GROUP BY ALL)
    GROUP BY ALL),
margins AS (
    SELECT row_no, unit AS topic, bias + list_dot_product(weights, vector) AS margin
    FROM means JOIN saved_models ON model = 'topic'),
chances AS (
    SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY row_no) AS prob,
        row_number() OVER (PARTITION BY row_no ORDER BY margin DESC, topic) = 1 AS best
    FROM margins)"""

TWEET_DEDUPE_SQL = """
SELECT row_no, tweet_id, label, count(*) OVER (PARTITION BY tweet_text) - 1 AS removed
FROM tweets QUALIFY row_no = min(row_no) OVER (PARTITION BY tweet_text)
"""


def _replace_suffixes_sql(expr: str, rules: list[tuple[str, str, str]]) -> str:
    """Build a SQL expression that applies ``(lookbehind, suffix, replacement)`` rules in order.

    DuckDB has no regex lookbehind, so a marker inserted after each match anchors the suffix.
    """
    for lookbehind, suffix, replacement in rules:
        marked = rf"regexp_replace({expr}, '({lookbehind})', '\1_', 'g')"
        replaced = f"regexp_replace({marked}, '_{suffix}', '{replacement}', 'g')"
        expr = f"replace({replaced}, '_', '')"
    return expr


_EXPANDED_TEXT_EXPR = _replace_suffixes_sql(
    "lower(regexp_replace(tweet_text, '[^A-Za-z'']', ' ', 'g'))",
    [
        ("here|it|he|that|this", "''s", " is"),
        ("[a-z]", "''s", ""),
        ("s", "''s?", ""),
        ("[a-z]", "n_''t", " not"),
        ("[a-z]", "''d", " would"),
        ("[a-z]", "''l_l", " will"),
        ("i", "''m", " am"),
        ("[a-z]", "''r_e", " are"),
        ("[a-z]", "''v_e", " have"),
    ],
)
TWEET_EXPAND_CONTRACTIONS_SQL = f"""
SELECT row_no, trim(regexp_replace({_EXPANDED_TEXT_EXPR}, '['' ]+', ' ', 'g')) AS expanded FROM tweets
"""

TWEET_CORPUS_PREPARE_SQL = f"""
WITH {LEMMAS_CTE}
SELECT row_no, label, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens
FROM corpus LEFT JOIN lemmas USING (row_no) GROUP BY ALL
"""

TWEET_NGRAM_TFIDF_SQL = (
    f"WITH {NGRAM_WEIGHTS_CTE} SELECT row_no, term, term_count, tfidf FROM weights"
)

TWEET_TERM_RANKING_SQL = f"""
WITH {NGRAM_WEIGHTS_CTE}
SELECT term, documents, sum(term_count)::BIGINT AS total_count, sum(tfidf) AS total_tfidf
FROM weights GROUP BY ALL
"""

TWEET_POOLED_VECTORS_SQL = f"""
WITH {LEMMAS_CTE},
counts AS (SELECT row_no, token, count(*) AS n FROM lemmas JOIN corpus USING (row_no) GROUP BY ALL),
unscaled AS (
    SELECT *, n * (ln((1 + (FROM size)) / (1 + count(*) OVER (PARTITION BY token))) + 1) AS w
    FROM counts),
unit AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY row_no)) AS u FROM unscaled),
weighted AS (SELECT row_no, token, n, sum(u) OVER (PARTITION BY token) AS weight FROM unit),
pooled AS (
    SELECT row_no, i, sum(n) AS known, sum(n * x) / sum(n) AS plain,
        sum(n * weight * x) / sum(n * weight) AS heavy
    FROM (
        SELECT row_no, n, weight, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x
        FROM weighted JOIN word_vectors ON word = token)
    GROUP BY ALL)
SELECT row_no, known::INT AS known_tokens, list(plain ORDER BY i) AS mean_vector,
    list(heavy ORDER BY i) AS weighted_vector
FROM pooled GROUP BY ALL
"""

# Computes only the test statistics for feature selection; DuckDB has no chi-square distribution.
TERM_CHI2_STATISTICS_SQL = f"""
WITH {TERM_COUNTS_CTE},
seen AS (SELECT term, n, label, count(*) AS o FROM plain WHERE label IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT term, n, label, docs,
        if(n > 0, coalesce(o, 0), docs - coalesce(sum(o) OVER (PARTITION BY term, label), 0))
            AS cell
    FROM (SELECT term, n FROM seen UNION SELECT term, 0 FROM seen) JOIN classes ON true
    LEFT JOIN seen USING (term, n, label)),
expected AS (
    SELECT *, docs * sum(cell) OVER line / sum(docs) OVER line AS e
    FROM grid WINDOW line AS (PARTITION BY term, n))
SELECT term, sum(pow(cell - e, 2) / e) AS chi2,
    ((count(DISTINCT n) - 1) * (count(DISTINCT label) - 1))::INT AS degrees
FROM expected WHERE e > 0 GROUP BY 1
"""

TWEET_NAIVE_BAYES_SQL = f"""
WITH {TERM_COUNTS_CTE},
learned AS (SELECT label, term, sum(n) AS uses FROM plain WHERE label IS NOT NULL GROUP BY ALL),
likelihoods AS (
    SELECT label, term,
        ln((coalesce(uses, 0) + 1) / sum(coalesce(uses, 0) + 1) OVER (PARTITION BY label)) AS l
    FROM (SELECT DISTINCT term FROM learned) JOIN classes ON true
    LEFT JOIN learned USING (label, term)),
evidence AS (
    SELECT row_no, likelihoods.label, sum(n * l) AS l
    FROM plain JOIN likelihoods USING (term) GROUP BY ALL),
joint AS (
    SELECT row_no, label, ln(docs) + coalesce(l, 0) AS j
    FROM (SELECT row_no FROM ingested WHERE words IS NOT NULL) JOIN classes ON true
    LEFT JOIN evidence USING (row_no, label)),
odds AS (SELECT *, exp(j - max(j) OVER (PARTITION BY row_no)) AS o FROM joint)
SELECT row_no, label AS topic, o / sum(o) OVER (PARTITION BY row_no) AS prob FROM odds
"""

TWEET_SEQUENCE_ENCODE_SQL = f"""
WITH RECURSIVE {LEMMAS_CTE},
pieces AS (SELECT word, token_id FROM lexicon WHERE token_id IS NOT NULL),
tokens AS (SELECT DISTINCT token FROM lemmas WHERE length(token) <= 100),
longest AS (
    SELECT token, start, max(stop) AS stop, arg_max(token_id, stop) AS token_id
    FROM (
        SELECT *, unnest(range(start + 1, length(token) + 1)) AS stop
        FROM (SELECT token, unnest(range(length(token))) AS start FROM tokens))
    JOIN pieces ON word = if(start > 0, '##', '') || token[start + 1:stop] GROUP BY ALL),
walk AS (
    SELECT token, 0::BIGINT AS start, []::BIGINT[] AS ids FROM tokens
    UNION ALL SELECT token, stop, ids || [token_id] FROM walk JOIN longest USING (token, start)),
marks AS (SELECT map(list(word), list(token_id)) FROM pieces WHERE word LIKE '[%'),
bodies AS (
    SELECT row_no, flatten(list(coalesce(ids, [(FROM marks)['[UNK]']]) ORDER BY place)) AS body
    FROM lemmas LEFT JOIN (FROM walk WHERE start = length(token)) USING (token) GROUP BY 1),
framed AS (
    SELECT row_no,
        [(FROM marks)['[CLS]']] || coalesce(body, [])[:254] || [(FROM marks)['[SEP]']] AS ids
    FROM corpus LEFT JOIN bodies USING (row_no))
SELECT row_no, len(ids)::INT AS n_ids, list_resize(ids, 256, (FROM marks)['[PAD]']) AS input_ids,
    list_transform(range(256), lambda i: (i < len(ids))::INT) AS attention_mask
FROM framed
"""

TWEET_NEAREST_NEIGHBOUR_LABELS_SQL = f"""
WITH {NGRAM_WEIGHTS_CTE},
kept AS (SELECT row_no, term, term_count AS n FROM grams SEMI JOIN vocabulary USING (term)),
norms AS (SELECT row_no, sum(n * n) AS norm FROM kept GROUP BY 1),
asking AS (
    SELECT row_no AS q, coalesce(norm, 0) AS own
    FROM ingested ANTI JOIN blocked USING (row_no) LEFT JOIN norms USING (row_no)
    WHERE status = 'missing_label'),
products AS (
    SELECT q, b.row_no, sum(a.n * b.n) AS product
    FROM asking JOIN kept a ON a.row_no = q JOIN kept b USING (term) GROUP BY ALL),
nearest AS (
    SELECT q, row_no, label, (own + coalesce(norm, 0) - 2 * coalesce(product, 0))::BIGINT AS d
    FROM (FROM corpus LEFT JOIN norms USING (row_no)) JOIN asking ON true
    LEFT JOIN products USING (q, row_no)
    QUALIFY row_number() OVER (PARTITION BY q ORDER BY d, row_no) <= 5),
voted AS (SELECT *, count(*) OVER (PARTITION BY q, label) AS votes FROM nearest)
SELECT q AS row_no, list(voted.row_no ORDER BY d, voted.row_no) AS neighbours,
    list(d ORDER BY d) AS squared_distances, first(label ORDER BY votes DESC, label) AS predicted,
    max(votes) / count(*) AS vote_share
FROM voted GROUP BY q
"""

TWEET_CLASSIFICATION_REPORT_SQL = f"""
WITH {TOPIC_SCORES_CTE},
answers AS (SELECT label, topic FROM corpus JOIN chances USING (row_no) WHERE best),
topics AS (
    SELECT scope, count(*) FILTER (label = scope) AS support,
        count(*) FILTER (topic = scope) AS predicted, count(*) FILTER (label = topic) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall, 2 * hits / (support + predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([label, topic])) AS scope FROM answers) GROUP BY 1),
totals AS (
    SELECT sum(support)::BIGINT AS n, sum(hits)::BIGINT AS h, avg(precision) AS p,
        avg(recall) AS r, avg(f1) AS f, sum(precision * support) / n AS wp,
        sum(recall * support) / n AS wr, sum(f1 * support) / n AS wf, h / n AS accuracy
    FROM topics),
filled AS (SELECT coalesce(COLUMNS(*), 0) FROM totals)
FROM topics
UNION ALL SELECT 'micro', n, n, h, accuracy, accuracy, accuracy FROM filled
UNION ALL SELECT 'macro', n, n, h, p, r, f FROM filled
UNION ALL SELECT 'weighted', n, n, h, wp, wr, wf FROM filled
"""

TWEET_MULTICLASS_AUC_SQL = f"""
WITH {TOPIC_SCORES_CTE},
labels AS (SELECT DISTINCT label AS other FROM corpus),
ranked AS (
    SELECT topic, other, label, rank() OVER duel + (count(*) OVER tied - 1) / 2 AS r
    FROM (SELECT label, topic, round(prob, 6) AS p FROM corpus JOIN chances USING (row_no))
    JOIN labels ON other <> topic AND label IN (topic, other)
    WINDOW duel AS (PARTITION BY topic, other ORDER BY p), tied AS (PARTITION BY topic, other, p)),
duels AS (
    SELECT topic, other, count(*) AS n, count(*) FILTER (label = topic) AS own,
        (sum(r) FILTER (label = topic) - own * (own + 1) / 2) / (own * (n - own)) AS auc
    FROM ranked GROUP BY 1, 2 HAVING own > 0)
SELECT a.topic AS topic_a, a.other AS topic_b, a.n AS n_tweets, a.auc AS auc_a, b.auc AS auc_b,
    (a.auc + b.auc) / 2 AS pair_auc, avg(pair_auc) OVER () AS macro_auc,
    sum(pair_auc * a.n) OVER () / sum(a.n) OVER () AS weighted_auc
FROM duels a JOIN duels b ON a.topic = b.other AND a.other = b.topic WHERE a.topic < a.other
"""
