"""Top-N selection over a whole DataFrame or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    position: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``position`` column.

    Spark applies the limit to each input partition before the shuffle, so a group shuffles at most
    ``n`` rows per partition regardless of its size. Null keys form one group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(F.col(position) <= n)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, position="_position").drop(
        "_position"
    )


def top_n_rows(
    df: DataFrame, sort_column: str, n: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` for the first ``n`` rows by ``sort_column``, which need not be selected.

    Ties are broken by the selected columns, so the result is deterministic. Each partition keeps
    its own top ``n`` rows, which avoids a global sort.
    """
    columns = list(columns or df.columns)
    return df.orderBy(sort_column, *columns).limit(n).select(columns)
