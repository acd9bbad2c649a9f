"""Columns computed from texts in Python, in parts whose memory is bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

CHARACTERS = 1 << 20


def parts_by_length(texts: Sequence[str | None], most: int = CHARACTERS) -> Iterator[slice]:
    """Consecutive texts that hold about ``most`` characters together; a longer text closes its part."""
    total = np.cumsum([len(t or "") + 1 for t in texts], dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(total)) + 1).tolist(), len(total)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def with_computed(df: DataFrame, keep: Sequence[str], inputs: Sequence[Column], added: str, compute: Callable[..., Sequence]) -> DataFrame:
    """The columns ``keep`` as they are, and beside them those that ``compute`` returns for the ``inputs``.

    The first input is the text, by whose length rows are taken together.
    ``added`` names the new columns with their types.
    """
    schema = StructType([*(df.schema[name] for name in keep), *StructType.fromDDL(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [column.to_pylist() for column in batch.columns[len(keep):]]
            for rows in parts_by_length(values[0]):
                kept = batch.slice(rows.start, rows.stop - rows.start).columns[: len(keep)]
                new = [pa.array(column) for column in compute(*[v[rows] for v in values])]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=schema.names)

    return df.select(*keep, *[c.alias(f"_input{i}") for i, c in enumerate(inputs)]).mapInArrow(run, schema)
