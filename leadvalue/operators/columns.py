"""Operations on the columns of wide tables, chosen by name or type. None of them reads any data."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from leadvalue.functions.numbers import cast_decimal, finite
from leadvalue.functions.text import MISSING_TEXT


def quote(name: str) -> str:
    """Quote a column name, so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column with exactly this name."""
    return F.col(quote(name))


def string_array_sql(values: Iterable[str]) -> str:
    """SQL for an array of any texts. They are spelled in hexadecimal, so nothing in them needs escaping."""
    literals = (f"string(X'{value.encode().hex()}')" for value in values)
    return f"CAST(array({', '.join(literals)}) AS ARRAY<STRING>)"


def apply_sql_template(names: Iterable[str], template: str) -> dict[str, Column]:
    """Apply one SQL expression to many columns; ``{0}`` stands for the column.

    Each expression crosses to the JVM once, where the same chain of ``Column`` calls would cross dozens
    of times. On a hundred columns that saves most of the time spent building a plan.
    """
    return {name: F.expr(template.format(quote(name))) for name in names}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Turn a mapping of names to expressions into arguments for ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def select_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return rows.selectExpr(*map(quote, names))


def require_columns(
    rows: DataFrame, names: Iterable[str], table: str = "The table"
) -> None:
    """Fail unless all the named columns exist."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}.")


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on an unknown name: a typo must not let personal data through."""
    require_columns(rows, names)
    return rows.drop(*names)


def find_columns_containing(rows: DataFrame, *fragments: str) -> list[str]:
    """Names that contain any of the fragments, in any case."""
    return [
        name
        for name in rows.columns
        if any(part.lower() in name.lower() for part in fragments)
    ]


def find_single_column(rows: DataFrame, fragment: str) -> str:
    """The one name that contains ``fragment``; none or several are an error."""
    names = find_columns_containing(rows, fragment)
    if len(names) != 1:
        raise ValueError(
            f"Exactly one column name must contain '{fragment}', but found {names}."
        )
    return names[0]


def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Mark every column with the feed it came from."""
    return rows.toDF(*(prefix + name for name in rows.columns))


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lower-case every column name; names that differ only in case are an error."""
    names = [name.lower() for name in rows.columns]
    clashes = [name for name, count in Counter(names).items() if count > 1]
    if clashes:
        raise ValueError(f"Column names differ only in case: {', '.join(clashes)}.")
    return rows if names == rows.columns else rows.toDF(*names)


def cast_columns(rows: DataFrame, names: Iterable[str], data_type: str) -> DataFrame:
    """Cast several columns to one type, in place."""
    return rows.withColumns(apply_sql_template(names, f"CAST({{0}} AS {data_type})"))


def categorical_columns(rows: DataFrame, forced: Sequence[str] = ()) -> list[str]:
    """Text and boolean columns, and those whose name contains one of the ``forced`` fragments."""
    by_name = set(find_columns_containing(rows, *forced))
    return [
        field.name
        for field in rows.schema
        if field.name in by_name
        or isinstance(field.dataType, (StringType, BooleanType))
    ]


def numeric_columns(
    rows: DataFrame, forced_categorical: Sequence[str] = ()
) -> list[str]:
    """Number columns, except codes such as ZIPs that are named in ``forced_categorical``."""
    by_name = set(find_columns_containing(rows, *forced_categorical))
    return [
        field.name
        for field in rows.schema
        if field.name not in by_name and isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(
    rows: DataFrame, among: Sequence[str] | None = None
) -> DataFrame:
    """Turn NaN and the infinities into null in every floating-point column, or those ``among`` some."""
    floats = [
        name
        for name, kind in rows.dtypes
        if kind in ("double", "float") and (among is None or name in among)
    ]
    return (
        rows.withColumns(
            apply_sql_template(floats, "IF(abs({0}) < double('inf'), {0}, NULL)")
        )
        if floats
        else rows
    )


def parse_decimal_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read text columns as finite decimal numbers, in place; anything else becomes null.

    One lambda parses them all. A copy of the parser per column is more code than the JVM will compile.
    """
    texts = F.array(*map(quote, names)).cast("array<string>")
    parsed = rows.withColumn(
        "_parsed", F.transform(F.transform(texts, cast_decimal), finite)
    )
    return parsed.withColumns(
        {name: F.expr(f"_parsed[{index}]") for index, name in enumerate(names)}
    ).drop("_parsed")


def fill_nulls(
    rows: DataFrame,
    numeric: Iterable[str] = (),
    categorical: Iterable[str] = (),
    number: float = 0.0,
) -> DataFrame:
    """Make ``numeric`` columns doubles with ``number`` for null, ``categorical`` ones text with ``N/A``."""
    return rows.withColumns(
        apply_sql_template(
            numeric, f"coalesce(CAST({{0}} AS DOUBLE), {float(number)!r}D)"
        )
        | apply_sql_template(
            categorical, f"coalesce(CAST({{0}} AS STRING), '{MISSING_TEXT}')"
        )
    )


def mask_columns(
    rows: DataFrame, names: Iterable[str], where: Column | None = None
) -> DataFrame:
    """Blank columns in all rows, or only ``where`` a condition holds; they keep their types."""
    keep = F.lit(False) if where is None else ~F.coalesce(where, F.lit(False))
    return (
        rows.withColumn("_keep", keep)
        .withColumns(apply_sql_template(names, "IF(_keep, {0}, NULL)"))
        .drop("_keep")
    )


def pack_columns(rows: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of columns by one array, ordered by name, where its first member stood."""
    group_of = {name: group for group, names in groups.items() for name in names}
    arrays = {
        group: f"array({', '.join(map(quote, sorted(names)))}) AS {quote(group)}"
        for group, names in groups.items()
    }
    layout = dict.fromkeys(
        arrays[group_of[name]] if name in group_of else quote(name)
        for name in rows.columns
    )
    return rows.selectExpr(*layout)


def coalesce_columns(
    rows: DataFrame,
    tokens: Sequence[str],
    *,
    placeholders: Sequence[str] = (),
    exclude: Sequence[str] = (),
    traced: Sequence[str] = (),
) -> DataFrame:
    """Merge the columns that several feeds give for one fact into a single upper-cased column.

    A token's sources are the columns with a word that starts with it, so ``city`` finds ``tu_city`` but
    not ``ethnicity``. The leftmost usable source wins. The sources are dropped, and the united column is
    appended under the token's name.

    Args:
        placeholders: Words, in any case, that make a source unusable as null does.
        exclude: Columns that are never a source.
        traced: Tokens that also get ``<token>_source``, the name of the column that won.
    """
    for token in tokens:
        word = re.compile(rf"(?<![a-z]){re.escape(token)}", re.IGNORECASE)
        sources = [
            name for name in rows.columns if word.search(name) and name not in exclude
        ]
        if not sources:
            raise ValueError(f"No column is named after '{token}'.")
        all_numeric = set(sources) <= set(numeric_columns(rows))
        usable = {
            name: column(name) if all_numeric else _normalize_text(name, placeholders)
            for name in sources
        }
        united = {token: F.coalesce(*usable.values())}
        if token in traced:
            origins = (
                F.when(value.isNotNull(), name) for name, value in usable.items()
            )
            united[f"{token}_source"] = F.coalesce(*origins)
        provisional = {f"_united_{name}": name for name in united}
        rows = rows.withColumns(dict(zip(provisional, united.values())))
        rows = rows.drop(*sources).withColumnsRenamed(provisional)
    return rows


def _normalize_text(name: str, placeholders: Sequence[str]) -> Column:
    text = F.upper(column(name).cast("string"))
    return (
        F.when(~text.isin([word.upper() for word in placeholders]), text)
        if placeholders
        else text
    )
