"""Pipelines of encoders, imputers and scalers that produce one numeric feature vector per row."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import islice, repeat
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit

from assayer.functions.numbers import quoted
from assayer.operators import encoders, scalers
from assayer.runtime import run_concurrently

Scaling = Literal["none", "range", "standard"]


@dataclass(frozen=True)
class FeatureSpec:
    """Input columns grouped by encoding. Features follow the order of these fields.

    ``none`` and ``range`` scaling use median imputation; ``standard`` uses mean imputation.
    """

    numeric: Sequence[str] = ()
    m_estimate: Sequence[str] = ()
    target: Sequence[str] = ()
    count: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    scaling: Scaling = "range"

    @property
    def inputs(self) -> list[str]:
        """The required input columns."""
        return [
            *self.numeric,
            *self.m_estimate,
            *self.target,
            *self.count,
            *self.one_hot,
        ]


@dataclass(frozen=True)
class FeatureMatrix:
    """A fitted pipeline that produces the same feature layout for every DataFrame.

    ``level_encoders`` encode the categorical ``columns``, ``one_hot`` appends its indicators,
    and the imputers and scalers in ``finishers`` are applied to the resulting array.
    """

    key: str
    columns: list[str]
    level_encoders: list[encoders.LevelEncoder]
    one_hot: encoders.OneHotEncoder = encoders.OneHotEncoder({})
    finishers: Sequence[scalers.Imputer | scalers.Scaler] = ()

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        indicators = [
            name
            for column in self.one_hot.levels
            for name in self.one_hot.names(column)
        ]
        return self.columns + indicators

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with ``features``, an array of doubles."""
        input_cols = [*self.columns, *self.one_hot.levels]
        require_columns(df, input_cols)
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in input_cols
        ]
        for encoder in self.level_encoders:
            df = encoder.transform(df, self.key)
        arrays = [
            self._finish(
                self.columns, [f"double({quoted(name)})" for name in self.columns]
            )
        ]
        for column in self.one_hot.levels:
            names = self.one_hot.names(column)
            on_values, off_values = (
                self._finish(names, repeat(flag)) for flag in ("1D", "0D")
            )
            arrays.append(self.one_hot.choices(column, on_values, off_values))
        return df.select(*passthrough_cols, concat(*arrays).alias("features"))

    def _finish(self, names: Sequence[str], exprs: Iterable[str]) -> Column:
        """Apply all imputers and scalers to the named features' SQL ``exprs`` and return an array.

        Spark compiles or constant-folds these expressions, whereas a lambda would be interpreted.
        """
        for stage in self.finishers:
            exprs = map(stage.sql, names, exprs)
        return expr(
            f"cast(array({', '.join(islice(exprs, len(names)))}) as array<double>)"
        )

    def finished(self, train: DataFrame, scaling: Scaling) -> "FeatureMatrix":
        """Return a copy with imputation and scaling fitted on the training rows."""
        features = col("features")
        if scaling == "standard":
            stages = scalers.standardise(self.transform(train), self.names, features)
            return replace(self, finishers=list(stages))
        # Indicators are never null, and range from 0 to 1 unless their column has a single level.
        encoded_df = FeatureMatrix(
            self.key, self.columns, self.level_encoders
        ).transform(train)
        imputer, scaler = scalers.impute_and_scale(encoded_df, self.columns, features)
        indicator_ranges = {
            name: float(len(levels) > 1)
            for column, levels in self.one_hot.levels.items()
            for name in self.one_hot.names(column)
        }
        zeros = dict.fromkeys(indicator_ranges, 0.0)
        imputer = scalers.Imputer(imputer.fills | zeros)
        scaler = scalers.Scaler(scaler.origins | zeros, scaler.spans | indicator_ranges)
        return replace(
            self, finishers=[imputer] if scaling == "none" else [imputer, scaler]
        )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any feature columns that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks the feature columns {', '.join(missing)}")


def prepare_features(
    train: DataFrame, spec: FeatureSpec, key: str, label: str = "label"
) -> FeatureMatrix:
    """Fit every stage of ``spec`` on the training rows. Output features have no missing values."""
    *fitted, one_hot = run_concurrently(
        lambda: spec.m_estimate
        and encoders.m_estimate_encode(train, spec.m_estimate, label),
        lambda: spec.target and encoders.target_encode(train, spec.target, label),
        lambda: spec.count and encoders.count_encode(train, spec.count),
        lambda: encoders.one_hot(train, spec.one_hot),
    )
    columns = [name for name in spec.inputs if name not in spec.one_hot]
    matrix = FeatureMatrix(
        key, columns, [encoder for encoder in fitted if encoder], one_hot
    )
    return matrix.finished(train, spec.scaling)


@dataclass(frozen=True)
class BalancedIdEncoder:
    """A scaled target encoder for identifier columns with an acceptable rate of unseen levels."""

    matrix: FeatureMatrix
    unseen_shares: dict[str, float]

    @property
    def dropped(self) -> list[str]:
        """The columns dropped because too many rows have an unseen level."""
        return [name for name in self.unseen_shares if name not in self.matrix.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the identifiers with an ``encoded`` array, using null for dropped columns."""
        features = {
            name: col("features")[i] for i, name in enumerate(self.matrix.columns)
        }
        elements = [
            features.get(name, lit(None).cast("double")) for name in self.unseen_shares
        ]
        features_df = self.matrix.transform(df.drop(*self.dropped))
        return features_df.withColumn("encoded", array(*elements)).drop("features")


def encode_ids_balanced(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    key: str,
    label: str,
    in_sample: str,
    max_unseen_rate: float = 0.2,
) -> BalancedIdEncoder:
    """Fit target encoding on ``in_sample`` rows, then imputation and scaling on all training rows.

    A column is dropped if the fraction of test rows with a level missing from the sample exceeds
    ``max_unseen_rate``.
    """
    encoder = encoders.target_encode(
        train.filter(in_sample), columns, label, unseen="null"
    )
    counts = encoders.count_unseen_rows(encoder, test)
    threshold = Fraction(str(max_unseen_rate))
    selected_cols = [
        name for name, (unseen, total) in counts.items() if unseen <= threshold * total
    ]
    matrix = FeatureMatrix(key, selected_cols, [encoder.only(selected_cols)]).finished(
        train, "range"
    )
    unseen_rates = {
        name: unseen / max(total, 1) for name, (unseen, total) in counts.items()
    }
    return BalancedIdEncoder(matrix, unseen_rates)
