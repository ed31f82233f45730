"""Helpers for selecting columns and rendering identifiers and literals as SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote a column name for safe use in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quote_identifier, names))


def sql_literal(value: float | str | None) -> str:
    """Render a double, string or None as a SQL literal."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if value.isidentifier()
            else f"string(X'{value.encode().hex()}')"
        )
    return "NULL" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Iterable[float | str | None]) -> str:
    return f"array({', '.join(map(sql_literal, values))})"


def double_array(names: Iterable[str]) -> str:
    """Return a SQL expression that combines the named columns into an array of doubles."""
    return f"cast(array({', '.join(f'double({quote_identifier(name)})' for name in names)}) AS array<double>)"


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names present in ``df``. Configured columns missing from the input are skipped everywhere."""
    available = set(df.columns)
    return [name for name in names if name in available]


def get_columns_of_type(
    df: DataFrame, data_type: type[DataType] | tuple[type[DataType], ...]
) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def aggregate(
    df: DataFrame, group_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*map(quote_identifier, group_cols)).agg(
        *(
            F.expr(f"{expr} AS {quote_identifier(name)}")
            for name, expr in expressions.items()
        )
    )


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since Spark sorts NaN last and propagates it through averages."""
    float_cols = get_columns_of_type(df, (DoubleType, FloatType))
    return with_sql_columns(
        df,
        {
            name: f"if(abs({quote_identifier(name)}) < double('Infinity'), {quote_identifier(name)}, NULL)"
            for name in float_cols
        },
    )


def round_for_comparison(expression: str) -> str:
    """Scale and round a score to nine decimals of precision, so that floating-point noise doesn't break ties."""
    return f"rint(({expression}) * 1e9)"
