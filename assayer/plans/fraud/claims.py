"""Claim table schemas and helpers for parsing the fraud label and claim amount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from assayer.functions.fields import map_codes, parse_amount
from assayer.operators.relational import exclude_keys, union_splits
from assayer.sources.tables import read_table

KEY = "claim_id"
YES_NO = {"Y": 1, "N": 0}

# Claims whose records are known to be incorrect.
KNOWN_BAD_CLAIMS = (45622,)

# Claim registration year for each source.
SOURCE_YEARS = {"train": 2017, "test": 2018}

# Numeric features, in the order that saved models expect.
NUMERIC_FEATURES = (
    "claim_vehicle_cyl",
    "claim_vehicle_load",
    "claim_vehicle_power",
    "policy_num_changes",
    "policy_num_claims",
    "policy_premium_100",
    "policy_coverage_1000",
)

# Column types by prefix. All parties to a claim (people and companies) share a base schema.
_PARTY_SCHEMA = (
    "id string, postal_code int, form string, year_birth int, country string"
)
_THIRD_PARTY_SCHEMA = f"{_PARTY_SCHEMA}, injured string, vehicle_type string, vehicle_id string, expert_id string"
_FIELDS_BY_PREFIX = {
    "claim": "date_registered int, date_occured int, time_occured int, postal_code int, "
    "cause string, liable string, num_third_parties int, police string, alcohol string, "
    "language string",
    "claim_vehicle": "id string, brand string, type string, date_inuse int, cyl double, "
    "load double, fuel_type string, power double",
    "policy_holder": f"{_PARTY_SCHEMA}, expert_id string",
    "driver": f"{_PARTY_SCHEMA}, expert_id string, injured string, vehicle_id string",
    "third_party_1": _THIRD_PARTY_SCHEMA,
    "third_party_2": _THIRD_PARTY_SCHEMA,
    "third_party_3": _THIRD_PARTY_SCHEMA,
    "repair": f"{_PARTY_SCHEMA}, sla string",
    "policy": "date_start int, date_next_expiry int, date_last_renewed int, num_changes double, "
    "num_claims double, premium_100 double, coverage_1000 double, coverage_type string",
}
_DETAILS_SCHEMA = ", ".join(
    f"{p}_{f}" for p, fields in _FIELDS_BY_PREFIX.items() for f in fields.split(", ")
)
NEW_CLAIM_SCHEMA = f"{KEY} bigint, {_DETAILS_SCHEMA}"
CLAIM_SCHEMA = f"{KEY} bigint, fraud string, claim_amount string, {_DETAILS_SCHEMA}"


def fraud_label() -> Column:
    """Return 1 for a fraudulent claim, 0 for a legitimate one and null for any other code."""
    return map_codes("fraud", YES_NO)


def read_claims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training claims and the new claims."""
    return read_table(spark, data_dir, "claims"), read_table(
        spark, data_dir, "new_claims"
    )


def labelled(claims: DataFrame) -> DataFrame:
    """Filter to claims with a valid label and add ``label`` and ``amount`` (0 if unparseable)."""
    amount = coalesce(parse_amount("claim_amount"), lit(0).cast("decimal(18,2)"))
    valid_claims = claims.filter(col("fraud").isin(*YES_NO))
    return valid_claims.withColumns({"label": fraud_label(), "amount": amount})


def filter_valid_claims(claims: DataFrame) -> DataFrame:
    """Return the ``labelled`` claims, excluding known bad records."""
    return exclude_keys(labelled(claims), KNOWN_BAD_CLAIMS, KEY)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training claims and apply ``labelled``."""
    return labelled(read_table(spark, data_dir, "claims"))


def union_sources(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and new claims, tagging each row with its ``source``."""
    return union_splits({"train": train, "test": test})


def filter_by_source(df: DataFrame, source: str) -> DataFrame:
    """Filter to one source and drop the ``source`` column."""
    return df.filter(col("source") == source).drop("source")


def id_columns(claims: DataFrame) -> list[str]:
    """Return the sorted names of string columns that identify a person, company or vehicle."""
    return sorted(
        name for name, dtype in claims.dtypes if dtype == "string" and "_id" in name
    )


def format_score_output(scored: DataFrame, score_col: str) -> DataFrame:
    """Project scores to the ``ID``, ``PROB`` output schema."""
    return scored.select(col(KEY).alias("ID"), col(score_col).alias("PROB"))
