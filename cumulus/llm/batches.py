"""Adding columns that are computed from whole Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cumulus.llm.tokens import pieces


def add_columns(frame: DataFrame, text: str, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Every row with the columns ``added`` (a DDL schema) behind its own.

    ``compute`` gets bounded pieces of the batches and returns one array for
    each added column. Added columns replace input columns of the same name.
    """
    new = StructType.fromDDL(added)
    taken = {field.name.lower() for field in new}
    keep = [c for c in frame.columns if c.lower() not in taken or c == text]
    rows = frame.select(*keep)
    shown = [i for i, c in enumerate(keep) if c.lower() not in taken]
    schema = StructType([rows.schema[i] for i in shown] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            columns = [batch.column(i) for i in shown] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in schema])

    return rows.mapInArrow(run, schema)
