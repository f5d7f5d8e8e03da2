"""Comparison of results, and small brute-force calculations that several tests share."""

import contextlib
import io
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(statement: str, data: str | Path) -> pa.Table:
    """Run DuckDB SQL with the tables of a data folder as views."""
    with duckdb.connect() as connection:
        for path in Path(data).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _is_close(first, second, tolerance: float) -> bool:
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(
            _is_close(a, b, tolerance) for a, b in zip(first, second)
        )
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=tolerance)
    return first == second


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def order(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float | list)]
        return exact, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=order)


def _format_type(kind: pa.DataType) -> str:
    return (
        f"list of {_format_type(kind.value_type)}"
        if pa.types.is_list(kind)
        else str(kind)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-12,
) -> None:
    """Fail unless both have the same columns, types and rows, in any row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    layouts = [
        [(f.name, _format_type(f.type)) for f in t.schema] for t in (actual, expected)
    ]
    assert layouts[0] == layouts[1], layouts
    assert len(actual) == len(expected), (len(actual), len(expected))
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _is_close(list(got), list(wanted), tolerance), (
            got,
            wanted,
        )


def to_sorted_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """A result as a pandas table, sorted by the given columns."""
    table = df.toArrow().to_pandas()
    return table.sort_values(list(order), ignore_index=True) if order else table


def table(data: str | Path, name: str) -> pd.DataFrame:
    """An input table."""
    return pq.read_table(Path(data) / f"{name}.parquet").to_pandas()


def report(output: Path, name: str):
    """A report that a job wrote."""
    return json.loads((output / f"{name}.json").read_text())


def read_csv_rows(folder: Path) -> pd.DataFrame:
    """The CSV files of a folder, in order."""
    parts = [pd.read_csv(part) for part in sorted(folder.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_json_rows(folder: Path) -> list[dict]:
    """The JSON lines of a folder."""
    texts = (part.read_text() for part in sorted(folder.glob("*.json")))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def rank_auc(scores, truth) -> float:
    """The chance that a true row outscores a false one, ties counting half."""
    truth = np.asarray(truth, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives, negatives = truth.sum(), (~truth).sum()
    return (ranks[truth].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def find_nearest_neighbours(matrix: np.ndarray, k: int) -> np.ndarray:
    """The numbers of each row's ``k`` nearest other rows, the nearest first."""
    norms, found = (matrix**2).sum(axis=1), []
    for rows in np.array_split(np.arange(len(matrix)), len(matrix) // 512 + 1):
        squares = norms - 2 * matrix[rows] @ matrix.T
        squares[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(squares, k, axis=1)[:, :k]
        found.append(
            np.take_along_axis(near, np.take_along_axis(squares, near, 1).argsort(), 1)
        )
    return np.concatenate(found)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """A small result as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """The formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        df.explain("formatted")
    return printed.getvalue()
