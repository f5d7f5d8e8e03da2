"""Independent DuckDB reference queries used to test the deterministic fraud jobs."""

from assayer.plans.fraud.claims import NUMERIC_FEATURES

LABEL_EXPR = "CASE fraud WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END"
AMOUNT_EXPR = """CASE WHEN regexp_full_match(claim_amount, '[0-9]{1,16}(,[0-9]{1,2})?')
    THEN replace(claim_amount, ',', '.')::DECIMAL(18, 2) END"""

ALL_CLAIMS_CTE = """stacked AS (
    SELECT 'train' AS source, 2017 AS year, * FROM claims
    UNION ALL BY NAME SELECT 'test' AS source, 2018 AS year, * FROM new_claims)"""

TRAINING_CLAIMS_CTE = f"""{ALL_CLAIMS_CTE},
fitted AS (SELECT *, {LABEL_EXPR} AS label FROM claims WHERE fraud IN ('Y', 'N')),
usable AS (SELECT * FROM stacked WHERE source = 'test' OR fraud IN ('Y', 'N')),
prior AS (SELECT avg(label) AS p FROM fitted)"""

_NUMERIC_FEATURES_EXPR = (
    "["
    + ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END" for c in NUMERIC_FEATURES)
    + "]"
)

SCALED_FEATURES_CTE = f"""{ALL_CLAIMS_CTE},
cells AS (
    SELECT source, claim_id, fraud, unnest({list(NUMERIC_FEATURES)}) AS measure,
        unnest({_NUMERIC_FEATURES_EXPR}) AS value
    FROM stacked),
ranges AS (
    SELECT measure, median(value) AS middle, min(value) AS low, max(value) AS high
    FROM cells WHERE source = 'train' GROUP BY 1),
scaled AS (
    SELECT source, claim_id, fraud, measure, value IS NULL AS was_missing,
        coalesce(value, middle, 0) AS filled,
        CASE WHEN high > low THEN (filled - low) / (high - low) ELSE 0 END AS scaled
    FROM cells LEFT JOIN ranges USING (measure))"""

SCORED_CLAIMS_CTE = f"""{ALL_CLAIMS_CTE},
ensemble AS (SELECT list({{'b': bias, 'w': weights}}) FROM saved_models WHERE model = 'fraud'),
inputs AS (
    SELECT *, list_transform({_NUMERIC_FEATURES_EXPR}, lambda v: coalesce(v, 0)) AS x,
        (FROM ensemble) AS units
    FROM stacked),
scored AS (
    SELECT source, claim_id, {LABEL_EXPR} AS label, coalesce({AMOUNT_EXPR}, 0) AS amount,
        list_transform(units, lambda u: 1 / (1 + exp(-u.b - list_dot_product(u.w, x)))) AS probs,
        round(list_median(probs), 4) AS score, list_avg(probs) AS mean_score
    FROM inputs),
known AS (SELECT * FROM scored WHERE label IS NOT NULL)"""


def _parse_date_sql(column: str) -> str:
    parsed = f"try_strptime({column}::VARCHAR, '%Y%m%d')::DATE"
    return f"CASE WHEN {column} BETWEEN 10000000 AND 99999999 THEN {parsed} END"


def _month_index_sql(column: str) -> str:
    return f"({column} // 100 * 12 + {column} % 100)"


def _binary_encode_sql(column: str, positive: str = "Y", negative: str = "N") -> str:
    return f"CASE {column} WHEN '{positive}' THEN 1 WHEN '{negative}' THEN 0 END"


def _region_sql(party: str) -> str:
    country_offset = f"CASE {party}_country WHEN 'B' THEN 10 WHEN 'N' THEN 20 END"
    return f"{party}_postal_code // 1000 + {country_offset}"


def _encode_level_sql(table: str, column: str, encoding_expr: str) -> str:
    """Build a subquery that evaluates ``encoding_expr`` for the category of outer row ``r``.

    The expression can use the category's row count ``n``, its fraud count ``s`` and the prior ``p``.
    """
    return f"""(SELECT {encoding_expr} FROM (
        SELECT {column} AS level, count(*) AS n, sum((fraud = 'Y')::INT) AS s, (FROM prior) AS p
        FROM {table} GROUP BY 1) WHERE level IS NOT DISTINCT FROM r.{column})"""


def _target_encode_sql(column: str) -> str:
    encoding_expr = "if(n = 1, p, (s / n - p) / (1 + exp(1 - n)) + p)"
    return (
        f"coalesce({_encode_level_sql('fitted', column, encoding_expr)}, (FROM prior))"
    )


def _m_estimate_sql(column: str) -> str:
    return _encode_level_sql("fitted", column, "if(n = 1, p, (s + p) / (n + 1))")


def _one_hot_sql(table: str, column: str) -> str:
    return f"""(SELECT list((level IS NOT DISTINCT FROM r.{column})::INT ORDER BY level NULLS FIRST)
        FROM (SELECT DISTINCT {column} AS level FROM {table}))"""


def _column_difference_sql(left_table: str, right_table: str) -> str:
    return f"""(SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
        FROM (DESCRIBE {left_table})
        WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE {right_table})))"""


CLAIMS_AUDIT_SQL = f"""
SELECT count(*) AS train_rows, (SELECT count(*) FROM new_claims) AS test_rows,
    count(*) FILTER (fraud = 'Y') AS frauds, count(*) FILTER (fraud = 'N') AS non_frauds,
    train_rows - frauds - non_frauds AS bad_labels, bad_labels = 0 AS labels_complete,
    {_column_difference_sql("claims", "new_claims")} AS only_train,
    {_column_difference_sql("new_claims", "claims")} AS only_test
FROM claims
"""

CLAIMS_PREPARE_SQL = f"""
WITH {ALL_CLAIMS_CTE}
SELECT source, claim_id,
    abs({_parse_date_sql("claim_date_registered")} - {_parse_date_sql("claim_date_occured")})::INT AS report_days,
    abs(year - claim_vehicle_date_inuse // 100) AS vehicle_age,
    abs(year - policy_holder_year_birth) AS holder_age,
    abs(year - driver_year_birth) AS driver_age,
    {_month_index_sql("policy_date_next_expiry")} - {_month_index_sql("policy_date_start")} AS policy_months,
    CASE WHEN claim_vehicle_id IS NOT NULL
        THEN count(claim_cause) OVER (PARTITION BY source, claim_vehicle_id) END AS vehicle_claims,
    CASE WHEN policy_holder_id IS NOT NULL
        THEN count(claim_cause) OVER (PARTITION BY source, policy_holder_id) END AS holder_claims,
    coalesce(policy_holder_id = driver_id, false) AS holder_is_driver,
    policy_holder_expert_id IS NOT NULL AS holder_expert,
    driver_expert_id IS NOT NULL AS driver_expert,
    claim_postal_code // 1000 AS claim_region,
    {_region_sql("policy_holder")} AS holder_region, {_region_sql("driver")} AS driver_region,
    coalesce(claim_vehicle_brand, 'others') AS brand,
    list_transform(range(2, length(policy_coverage_type) + 1),
        lambda i: (nullif(strpos('0123456789', policy_coverage_type[i]), 0) - 1)::INT) AS coverage,
    {_binary_encode_sql("claim_liable")} AS liable, {_binary_encode_sql("claim_police")} AS police,
    {_binary_encode_sql("driver_injured")} AS injured, {_binary_encode_sql("repair_sla")} AS sla,
    {_binary_encode_sql("policy_holder_form", "M", "F")} AS holder_form,
    {_binary_encode_sql("driver_form", "M", "F")} AS driver_form,
    {_binary_encode_sql("coalesce(claim_alcohol, 'N')", "P")} AS alcohol
FROM stacked
"""

CLAIMS_INTERVAL_FEATURES_SQL = f"""
WITH {ALL_CLAIMS_CTE},
dated AS (
    SELECT *, {_parse_date_sql("claim_date_occured")} AS day, (12 * year(day) + month(day))::INT AS months
    FROM stacked)
SELECT source, claim_id, ({_parse_date_sql("claim_date_registered")} - day)::INT AS report_days,
    months - {_month_index_sql("claim_vehicle_date_inuse")} AS vehicle_months,
    months - {_month_index_sql("policy_date_start")} AS policy_months,
    {_month_index_sql("policy_date_next_expiry")} - months AS expiry_months,
    {_month_index_sql("policy_date_last_renewed")} - months AS renewal_months,
    year(day)::INT AS occurred_year, month(day)::INT AS occurred_month,
    claim_time_occured // 100 % 24 AS occurred_hour,
    year - policy_holder_year_birth AS holder_age, year - driver_year_birth AS driver_age,
    left(claim_postal_code::VARCHAR, 2)::INT AS claim_area,
    left(policy_holder_postal_code::VARCHAR, 2)::INT AS holder_area,
    coalesce(claim_police = 'Y', false)::INT AS police,
    coalesce(claim_liable = 'Y', false)::INT AS liable,
    CASE WHEN claim_num_third_parties >= 3
        THEN (third_party_3_id IS NOT NULL)::INT END AS third_party_3_info
FROM dated
"""

CLAIMS_FEATURE_MATRIX_SQL = f"""
WITH {TRAINING_CLAIMS_CTE},
raw AS (
    SELECT source, claim_id, {_NUMERIC_FEATURES_EXPR}
        || [{_m_estimate_sql("claim_cause")}, {_m_estimate_sql("claim_vehicle_brand")},
            {_m_estimate_sql("policy_coverage_type")}, {_m_estimate_sql("repair_id")}]
        || {_one_hot_sql("fitted", "policy_holder_form")}
        || {_one_hot_sql("fitted", "third_party_1_form")} AS xs
    FROM usable r),
cells AS (SELECT source, claim_id, generate_subscripts(xs, 1) AS place, unnest(xs) AS x FROM raw),
ranges AS (
    SELECT place, median(x) AS middle, min(x) AS low, max(x) AS high
    FROM cells WHERE source = 'train' GROUP BY 1)
SELECT source, claim_id,
    list(if(high > low, (coalesce(x, middle) - low) / (high - low), 0) ORDER BY place) AS features
FROM cells JOIN ranges USING (place) GROUP BY ALL
"""

ID_OVERLAP_SCREEN_SQL = """
WITH known AS (
    SELECT DISTINCT *, true AS seen
    FROM (SELECT COLUMNS(lambda c: c LIKE '%!_id%' ESCAPE '!' AND c <> 'claim_id') FROM claims)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))),
asked AS (
    FROM (SELECT COLUMNS(lambda c: c LIKE '%!_id%' ESCAPE '!' AND c <> 'claim_id') FROM new_claims)
    UNPIVOT (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(value) AS test_values, count(seen) AS seen_values,
    seen_values / nullif(test_values, 0) AS share,
    test_values = 0 OR 5 * seen_values > test_values AS dropped
FROM (SELECT column_name, column_type FROM (DESCRIBE new_claims))
LEFT JOIN asked USING (column_name) LEFT JOIN known USING (column_name, value)
WHERE contains(column_name, '_id') AND column_type = 'VARCHAR' GROUP BY 1
"""

TARGET_ENCODE_SQL = f"""
WITH {TRAINING_CLAIMS_CTE}
SELECT source, claim_id, {_target_encode_sql("claim_postal_code")} AS claim_postal,
    {_target_encode_sql("policy_holder_postal_code")} AS holder_postal,
    {_target_encode_sql("driver_postal_code")} AS driver_postal, {_target_encode_sql("policy_holder_id")} AS holder
FROM usable r
"""

M_ESTIMATE_ENCODE_SQL = f"""
WITH {TRAINING_CLAIMS_CTE}
SELECT source, claim_id, {_m_estimate_sql("claim_vehicle_id")} AS vehicle,
    {_m_estimate_sql("policy_holder_id")} AS holder, {_m_estimate_sql("driver_id")} AS driver,
    {_m_estimate_sql("policy_holder_expert_id")} AS expert, {_m_estimate_sql("repair_id")} AS repairer,
    {_m_estimate_sql("claim_vehicle_brand")} AS brand
FROM usable r
"""

COUNT_ENCODE_SQL = f"""
WITH {TRAINING_CLAIMS_CTE}
SELECT source, claim_id,
    coalesce({_encode_level_sql("claims", "claim_vehicle_brand", "n")}, 0) AS brand_count,
    coalesce({_encode_level_sql("claims", "policy_holder_id", "n")}, 0) AS holder_count,
    coalesce({_encode_level_sql("claims", "repair_id", "n")}, 0) AS repairer_count
FROM stacked r
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {ALL_CLAIMS_CTE}
SELECT source, claim_id, {_one_hot_sql("stacked", "claim_cause")} AS cause,
    {_one_hot_sql("stacked", "claim_vehicle_type")} AS vehicle_type,
    {_one_hot_sql("stacked", "claim_language")} AS language
FROM stacked r
"""

INDEX_LEVELS_SQL = f"""
WITH {ALL_CLAIMS_CTE},
levels AS (
    SELECT column_name, level, count(*) AS n_rows, min(claim_id) AS first_id
    FROM stacked UNPIVOT (level FOR column_name IN (claim_cause, claim_vehicle_brand,
        policy_coverage_type, claim_vehicle_id, policy_holder_id, driver_id, repair_id))
    GROUP BY ALL)
SELECT column_name, level, n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS by_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, level) - 1 AS by_frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY first_id, level) - 1 AS by_first_seen
FROM levels
"""

IMPUTE_AND_SCALE_SQL = (
    f"WITH {SCALED_FEATURES_CTE} SELECT * EXCLUDE (fraud) FROM scaled"
)

# Exact (unbinned) kernel density estimates. The job matches this query to within 0.02.
EXACT_DENSITY_RATIOS_SQL = f"""
WITH {SCALED_FEATURES_CTE},
classes AS (
    SELECT measure, fraud, count(*) AS n,
        if(max(scaled) > min(scaled), stddev_samp(scaled), 0.1) * pow(0.75 * n, -0.2) AS h
    FROM scaled WHERE fraud IN ('Y', 'N') GROUP BY 1, 2),
points AS (SELECT measure, fraud, scaled AS x, count(*) AS copies FROM scaled GROUP BY ALL),
densities AS (
    SELECT measure, scaled, fraud,
        sum(copies * exp(-0.5 * pow((scaled - x) / h, 2)) / (n * h * sqrt(2 * pi()))) AS density
    FROM (SELECT DISTINCT measure, scaled FROM scaled WHERE source = 'test')
    JOIN points USING (measure) JOIN classes USING (measure, fraud) GROUP BY ALL)
SELECT claim_id, measure, ln(greatest(max(density) FILTER (d.fraud = 'Y'), 0.005)
    / greatest(max(density) FILTER (d.fraud = 'N'), 0.005)) AS log_ratio
FROM scaled LEFT JOIN densities d USING (measure, scaled) WHERE source = 'test' GROUP BY ALL
"""

FRAUD_AMOUNT_WEIGHTS_SQL = f"""
SELECT claim_id, amount, ln(nullif(amount, 0)) AS log_amount,
    coalesce(amount, 0)::DOUBLE / nullif(sum(amount) OVER (), 0) AS share
FROM (SELECT claim_id, {AMOUNT_EXPR} AS amount FROM claims WHERE fraud = 'Y')
"""

FRAUD_ENSEMBLE_SCORES_SQL = f"""
WITH {SCORED_CLAIMS_CTE},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, claim_id) AS place
    FROM scored WHERE source = 'test')
SELECT claim_id, score AS median_score, mean_score,
    CASE WHEN place <= 100 THEN place::INT END AS review_position
FROM ranked
"""

FRAUD_SCORE_SUMMARY_SQL = f"""
WITH {SCORED_CLAIMS_CTE}
SELECT source, count(score) AS n_scores, avg(score) AS mean_score, stddev_samp(score) AS std_score,
    min(score) AS min_score, quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50,
    quantile_cont(score, 0.75) AS q75, max(score) AS max_score
FROM (VALUES ('train'), ('test')) sources(source) LEFT JOIN scored USING (source) GROUP BY 1
"""

FRAUD_AMOUNT_CAPTURE_SQL = f"""
WITH {SCORED_CLAIMS_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, claim_id) <= 100 AS top FROM known)
SELECT count(*) FILTER (top) AS top_claims, count(*) FILTER (top AND label = 1) AS top_frauds,
    coalesce(sum(amount) FILTER (top), 0)::DECIMAL(28, 2) AS top_amount,
    coalesce(sum(amount) FILTER (top AND label = 1), 0)::DECIMAL(28, 2) AS captured_amount,
    coalesce(sum(amount) FILTER (label = 1), 0)::DECIMAL(28, 2) AS fraud_amount,
    captured_amount::DOUBLE / nullif(fraud_amount, 0) AS amount_recall,
    captured_amount::DOUBLE / nullif(top_amount, 0) AS amount_precision
FROM ranked
"""

FRAUD_ROC_CURVE_SQL = f"""
WITH {SCORED_CLAIMS_CTE},
steps AS (SELECT score, sum(label) AS p, sum(1 - label) AS n FROM known GROUP BY 1),
curve AS (
    SELECT *, sum(p) OVER down AS tp, sum(n) OVER down AS fp,
        nullif(sum(p) OVER (), 0) AS ps, nullif(sum(n) OVER (), 0) AS ns
    FROM steps WINDOW down AS (ORDER BY score DESC))
SELECT score AS threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
    tp / ps AS tpr, fp / ns AS fpr, sum(p * (ns - fp + n / 2)) OVER () / (ps * ns) AS auc,
    ps * ns IS NOT NULL
        AND row_number() OVER (ORDER BY abs(tp * ns - fp * ps) DESC, score DESC) = 1 AS is_best
FROM curve
"""

FRAUD_CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CLAIMS_CTE}
SELECT actual, predicted, count(claim_id) AS n_claims
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN known ON label = actual AND (score >= 0.5)::INT = predicted GROUP BY ALL
"""
