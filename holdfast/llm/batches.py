"""Adding columns that Python computes from a table's texts."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    added: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """df's columns (or those in keep) and the columns that compute makes from
    each batch of texts.  An added column replaces an older one of its name."""
    new = T.StructType.fromDDL(added)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([df.schema[c] for c in keep] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in keep] + compute(batch.column(text))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])]).mapInArrow(run, schema)
