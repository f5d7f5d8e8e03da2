"""Jobs that encode categorical, ID and numeric claim columns as model features.

All transformers are fitted on the training claims, unless a job states that it uses both tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, transform

from assayer.batches import score_batches
from assayer.functions.numbers import double_array_literal, finite, string_array_literal
from assayer.functions.randomness import Seed
from assayer.models import density
from assayer.models.embeddings import pca_project
from assayer.operators import encoders, scalers
from assayer.operators.features import (
    FeatureMatrix,
    FeatureSpec,
    encode_ids_balanced,
    prepare_features,
)
from assayer.operators.relational import (
    align_features,
    cells,
    check_id_overlap,
    union_splits,
    union_all,
)
from assayer.operators.sampling import replicate_by_plan, replicate_and_downsample
from assayer.operators.splits import assign_folds
from assayer.operators.statistics import approximate_quartiles
from assayer.plans.fraud.claims import (
    KEY,
    NUMERIC_FEATURES,
    union_sources,
    fraud_label,
    id_columns,
    labelled,
    filter_by_source,
    read_claims,
    filter_valid_claims,
)
from assayer.plans.fraud.preparation import CATEGORIES
from assayer.runtime import checkpoint, map_concurrently, ensure_parallelism
from assayer.sources.delivery import OutputWriter

MATRIX_SPEC = FeatureSpec(
    numeric=NUMERIC_FEATURES,
    m_estimate=(
        "claim_cause",
        "claim_vehicle_brand",
        "policy_coverage_type",
        "repair_id",
    ),
    one_hot=("policy_holder_form", "third_party_1_form"),
)
INDEXED_COLUMNS = (
    "claim_cause",
    "claim_vehicle_brand",
    "policy_coverage_type",
    "claim_vehicle_id",
    "policy_holder_id",
    "driver_id",
    "repair_id",
)


def _encoded(
    encoder: encoders.LevelEncoder,
    train: DataFrame,
    test: DataFrame,
    names: Mapping[str, str],
) -> DataFrame:
    combined = union_sources(train.select(KEY, *names), test.select(KEY, *names))
    encoded = encoder.transform(combined, KEY)
    return encoded.select("source", KEY, *names).withColumnsRenamed(dict(names))


def id_overlap_screen(
    spark: SparkSession, data: str, output: str | None = None, *, limit: float = 0.2
) -> DataFrame:
    """Flag ID columns whose values overlap too much between the training and new claims.

    Writes both claim tables without those columns.
    """
    writer = OutputWriter(spark, output, "id_overlap_screen")
    train, test = read_claims(spark, data)
    overlap = checkpoint(check_id_overlap(train, test, id_columns(test), limit))
    dropped_cols = [row.column_name for row in overlap.filter("dropped").collect()]
    writer.tables(train=train.drop(*dropped_cols), test=test.drop(*dropped_cols))
    return overlap


def target_encode(spark: SparkSession, data: str) -> DataFrame:
    """Encode postal codes and policyholder IDs as their fraud rate, smoothed for rare levels."""
    names = {
        "claim_postal_code": "claim_postal",
        "policy_holder_postal_code": "holder_postal",
        "driver_postal_code": "driver_postal",
        "policy_holder_id": "holder",
    }
    claims, test = read_claims(spark, data)
    train = labelled(claims)
    return _encoded(
        encoders.target_encode(train, list(names), "label"), train, test, names
    )


def m_estimate_encode(spark: SparkSession, data: str) -> DataFrame:
    """Encode IDs and vehicle brand as the m-estimate of their fraud rate, with m = 1."""
    names = {
        "claim_vehicle_id": "vehicle",
        "policy_holder_id": "holder",
        "driver_id": "driver",
        "policy_holder_expert_id": "expert",
        "repair_id": "repairer",
        "claim_vehicle_brand": "brand",
    }
    claims, test = read_claims(spark, data)
    train = labelled(claims)
    return _encoded(
        encoders.m_estimate_encode(train, list(names), "label"), train, test, names
    )


def count_encode(spark: SparkSession, data: str) -> DataFrame:
    """Encode vehicle brand, policyholder and repairer as their number of training claims."""
    names = {
        "claim_vehicle_brand": "brand_count",
        "policy_holder_id": "holder_count",
        "repair_id": "repairer_count",
    }
    train, test = read_claims(spark, data)
    return _encoded(encoders.count_encode(train, list(names)), train, test, names)


def balanced_id_encode(
    spark: SparkSession, data: str, output: str | None = None, *, seed: Seed = 0
) -> DataFrame:
    """Target-encode all IDs, fitting on all fraudulent claims and twice as many legitimate ones.

    Reports the fraction of new claims with an unseen value in each column. Columns where this
    exceeds 20% are left null.
    """
    writer = OutputWriter(spark, output, "balanced_id_encode")
    claims, new_claims = read_claims(spark, data)
    id_cols = id_columns(claims)
    sample = replicate_and_downsample(
        labelled(claims), KEY, "label", seed, extra=0, negatives_per_positive=2
    )
    train = sample.select(
        KEY, (col("copies") > 0).alias("in_sample"), "label", *id_cols
    )
    test = new_claims.select(KEY, lit(False).alias("in_sample"), *id_cols)
    encoder = encode_ids_balanced(train, test, id_cols, KEY, "label", "in_sample")
    writer.report(
        "columns",
        {
            name: {"unseen_share": share, "dropped": name in encoder.dropped}
            for name, share in encoder.unseen_shares.items()
        },
    )
    return encoder.transform(union_sources(train, test)).select(
        "source", KEY, "in_sample", "encoded"
    )


def one_hot_encode(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """One-hot encode cause, vehicle type and language using the levels from both tables.

    Also writes ``train`` and ``test`` with one named 0/1 column per level.
    """
    writer = OutputWriter(spark, output, "one_hot_encode")
    names = {
        "claim_cause": "cause",
        "claim_vehicle_type": "vehicle_type",
        "claim_language": "language",
    }
    train, test = (claims.select(KEY, *names) for claims in read_claims(spark, data))
    combined = union_sources(train, test)
    encoder = encoders.one_hot(combined, list(names))
    writer.tables(train=encoder.transform(train), test=encoder.transform(test))
    writer.report(
        "levels", {c: dict(zip(encoder.names(c), encoder.levels[c])) for c in names}
    )
    return combined.select(
        "source", KEY, *[encoder.indicators(c).alias(n) for c, n in names.items()]
    )


def claims_aligned_features(spark: SparkSession, data: str) -> DataFrame:
    """One-hot encode each table independently, then align their schemas.

    Missing numeric values are imputed with the training median, and indicators for levels absent
    from a table are set to 0. Returns one row per claim and ``feature``.
    """
    tables = read_claims(spark, data)
    numeric_cols = [
        name for name, dtype in tables[0].dtypes if dtype in ("int", "double")
    ]
    imputer = scalers.impute_median(tables[0], numeric_cols)

    def impute_and_encode(claims: DataFrame) -> DataFrame:
        encoder = encoders.one_hot(claims, CATEGORIES)
        return encoder.transform(
            imputer.transform(claims.select(KEY, *numeric_cols, *CATEGORIES))
        )

    train, test = map_concurrently(impute_and_encode, tables)
    aligned = union_sources(**align_features({"train": train, "test": test}))
    unpivoted = cells(
        aligned, aligned.drop("source", KEY).columns, "double", keep=["source", KEY]
    )
    return unpivoted.withColumnRenamed("column_name", "feature")


def index_levels(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    order: str = "by_frequency",
    listed: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Index the levels of categorical and ID columns across both tables, in three sort orders.

    Writes both tables with each level replaced by its index under ``order``. Columns with an
    entry in ``listed`` are encoded by each level's position in that list instead.
    """
    if order not in encoders.LEVEL_ORDERS:
        raise ValueError(f"order must be one of {', '.join(encoders.LEVEL_ORDERS)}")
    writer = OutputWriter(spark, output, "index_levels")
    train, test = read_claims(spark, data)
    index = writer.table(
        "levels",
        encoders.index_levels(union_sources(train, test), INDEXED_COLUMNS, KEY),
    )
    stages = [
        encoders.index_encoder(
            index, [c for c in INDEXED_COLUMNS if c not in (listed or {})], order
        )
    ]
    if listed:
        stages.append(encoders.encoder_from_levels(spark, listed))
    for stage in stages:
        train = stage.transform(train, KEY, wide=True)
        test = stage.transform(test, KEY, wide=True)
    writer.tables(train=train, test=test)
    return index


def impute_and_scale(spark: SparkSession, data: str) -> DataFrame:
    """Impute numeric features with the exact training median and scale by the training range."""
    train, test = (
        claims.select(KEY, *NUMERIC_FEATURES) for claims in read_claims(spark, data)
    )
    imputer, scaler = scalers.impute_and_scale(train, NUMERIC_FEATURES)
    values = scalers.as_array(NUMERIC_FEATURES)
    feature_structs = arrays_zip(
        string_array_literal(NUMERIC_FEATURES).alias("measure"),
        transform(values, lambda value: finite(value).isNull()).alias("was_missing"),
        imputer.over(values).alias("filled"),
        scaler.over(imputer.over(values)).alias("scaled"),
    )
    return union_sources(train, test).select("source", KEY, inline(feature_structs))


def scale_numeric_features(train: DataFrame, df: DataFrame, *keep: str) -> DataFrame:
    """Build and checkpoint numeric ``features`` for ``df``, imputed and scaled using ``train``."""
    matrix = prepare_features(train, FeatureSpec(numeric=NUMERIC_FEATURES), KEY)
    return checkpoint(
        matrix.transform(
            ensure_parallelism(df.select(KEY, *keep, *NUMERIC_FEATURES), KEY)
        )
    )


def measure_quartiles_approximate(
    spark: SparkSession, data: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each numeric feature's quartiles in one pass per table, without shuffling rows."""
    quartiles = [
        approximate_quartiles(df, NUMERIC_FEATURES, rank_error)
        for df in read_claims(spark, data)
    ]
    return union_sources(*quartiles).withColumnRenamed("column_name", "measure")


def claims_feature_matrix(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Encode, impute and scale the training and new claims into fixed-length feature arrays.

    The fitted transformer is saved with its feature names, then reloaded to transform the claims.
    """
    writer = OutputWriter(spark, output, "claims_feature_matrix")
    claims, test = read_claims(spark, data)
    train = labelled(claims)
    matrix = writer.model("matrix", prepare_features(train, MATRIX_SPEC, KEY))
    return matrix.transform(
        union_sources(train, test).select("source", KEY, *MATRIX_SPEC.inputs)
    )


def fit_weighted_matrix(rebalanced: DataFrame, spec: FeatureSpec) -> FeatureMatrix:
    """Fit a feature matrix on labelled claims, weighting each by its ``copies`` count."""
    claims = rebalanced.select(KEY, "label", *spec.inputs)
    return prepare_features(
        checkpoint(replicate_by_plan(claims, rebalanced, KEY)), spec, KEY
    )


def claims_fold_features(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    folds: int = 10,
    spec: FeatureSpec = MATRIX_SPEC,
    seed: Seed = 0,
) -> DataFrame:
    """Build features for each cross-validation fold, fitted on its rebalanced training rows.

    Every fold has a row for each claim, whose ``role`` is ``fit``, ``validation`` or ``test``.
    The fitted transformers are saved with their feature names under ``folds``.
    """
    writer = OutputWriter(spark, output, "claims_fold_features")
    claims, new_claims = read_claims(spark, data)
    train = checkpoint(filter_valid_claims(claims).select(KEY, "label", *spec.inputs))
    train = assign_folds(train, KEY, folds, seed, "label", name="stratified_fold")

    def encode_fold(fold: int) -> DataFrame:
        is_validation = col("stratified_fold") == fold
        rebalanced = replicate_and_downsample(
            train.filter(~is_validation), KEY, "label", f"{seed}:{fold}"
        )
        matrix = writer.model(f"folds/{fold}", fit_weighted_matrix(rebalanced, spec))
        validation = train.filter(is_validation)
        test = new_claims.select(KEY, *spec.inputs)
        combined = union_splits(
            {"fit": rebalanced, "validation": validation, "test": test}, "role"
        )
        source = expr("if(role = 'test', 'test', 'train') as source")
        columns = lit(fold).alias("fold"), source, KEY, "role", "copies", "features"
        return matrix.transform(combined).select(*columns)

    return union_all(map_concurrently(encode_fold, range(folds)))


def claims_principal_components(
    spark: SparkSession, data: str, *, components: int = 8
) -> DataFrame:
    """Project the feature matrix onto the leading principal components of its training rows."""
    claims, test = read_claims(spark, data)
    train = labelled(claims)
    matrix = prepare_features(train, MATRIX_SPEC, KEY)
    inputs = union_sources(train, test).select("source", KEY, *MATRIX_SPEC.inputs)
    features = checkpoint(matrix.transform(inputs))
    model = pca_project(
        filter_by_source(features, "train"), len(matrix.names), components
    )
    cumulative_variance = double_array_literal(model.cumulative_share).alias(
        "cumulative_share"
    )
    return model.transform(features).select(
        "source", KEY, "projection", cumulative_variance
    )


def density_ratio_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute the fraud-to-legitimate log density ratio per new claim and numeric feature."""
    train, test = read_claims(spark, data)
    claims = union_sources(train, test).withColumn("label", fraud_label())
    scaled = scale_numeric_features(train, claims, "source", "label")
    model = density.density_ratio_features(
        scaled.filter("label is not null"), len(NUMERIC_FEATURES)
    )
    scored = score_batches(
        filter_by_source(scaled, "test"), "features", model, "log_ratio"
    )
    return scored.select(
        KEY,
        inline(
            arrays_zip(
                string_array_literal(NUMERIC_FEATURES).alias("measure"), "log_ratio"
            )
        ),
    )
