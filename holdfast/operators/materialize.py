"""A projection boundary for costly per-row expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Selects keep plus the named expressions through a one-row generator.

    The generator is a boundary that the optimizer does not merge projections
    across, so a costly expression (a decode, a regex split of a whole report)
    is computed once per row even when later steps use its result many times,
    and later filters are not copied back into it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
