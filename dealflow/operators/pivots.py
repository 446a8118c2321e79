"""Cross-tabulations in long format, for a schema independent of the data, or wide format, for readability.

Pivot values are labels such as stages and years, and they are the only values ever collected. The row
dimensions may have any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.keys import composite_key
from dealflow.sources.scratch import materialize


def tabulate(
    df: DataFrame, dimensions: Sequence[str], pivot_column: str, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` over the grid of observed ``dimensions`` and observed values of ``pivot_column``.

    Rows with a null dimension or pivot value are dropped, and empty cells are 0 in every measure.
    """
    non_null = df.dropna(subset=[*dimensions, pivot_column])
    cells = non_null.groupBy(*dimensions, pivot_column).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    cells = materialize(cells)
    return fill_grid(
        cells, dimensions, pivot_column, cells.agg(F.collect_set(pivot_column)).scalar()
    )


def pivot_table(
    df: DataFrame, dimensions: Sequence[str], columns: Sequence[str], measure: Column
) -> DataFrame:
    """Return ``tabulate`` in wide format, with one column per observed pivot value, sorted by ``dimensions``.

    Multiple ``columns`` produce names such as ``VC_2016``. Only the last is zero-filled: a cell is null if its
    group has no input rows for those values of the leading columns.
    """
    *leading_columns, last_column = columns
    cells = materialize(
        tabulate(df, [*dimensions, *leading_columns], last_column, _value=measure)
    )
    with_headings = cells.withColumn("_heading", composite_key(*columns, separator="_"))
    return (
        with_headings.groupBy(*dimensions)
        .pivot("_heading")
        .agg(F.first("_value"))
        .orderBy(*dimensions)
    )


def fill_grid(
    cells: DataFrame, lines: Sequence[str], pivot_column: str, pivot_values: Column
) -> DataFrame:
    """Zero-fill missing cells so each ``lines`` group has every ``pivot_column`` value in the ``pivot_values`` array."""
    measures = [name for name in cells.columns if name not in (*lines, pivot_column)]
    grouped = (
        cells.withColumn("_headings", pivot_values)
        .groupBy(*lines)
        .agg(
            F.first("_headings").alias("_headings"),
            F.map_from_entries(
                F.collect_list(F.struct(pivot_column, F.struct(*measures)))
            ).alias("_cells"),
        )
    )
    grid = grouped.select(*lines, F.explode("_headings").alias(pivot_column), "_cells")
    cell = F.try_element_at("_cells", F.col(pivot_column))
    zero_filled = [
        F.when(cell.isNull(), 0).otherwise(cell[name]).alias(name) for name in measures
    ]
    return grid.select(*lines, pivot_column, *zero_filled)


def pivot_wider(
    cells: DataFrame,
    dimensions: Sequence[str],
    pivot_column: str,
    value: str,
    headings: Mapping[object, str],
) -> DataFrame:
    """Pivot from long to wide, with one column per entry of ``headings``, which maps pivot values to column names.

    Missing cells become 0, while existing null cells stay null.
    """
    aggregates = [
        F.first(
            F.when(F.col(pivot_column) == key, F.struct(value)), ignorenulls=True
        ).alias(name)
        for key, name in headings.items()
    ]
    zero_filled = [
        F.when(F.col(name).isNull(), 0).otherwise(F.col(name)[value]).alias(name)
        for name in headings.values()
    ]
    return cells.groupBy(*dimensions).agg(*aggregates).select(*dimensions, *zero_filled)
