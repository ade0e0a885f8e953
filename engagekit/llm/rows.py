"""Run a plain function over one column inside tasks, a bounded Arrow batch at a time; and
join texts with few ids without moving the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from engagekit.session import reliable_checkpoint

SLICE_ROWS = 256
#: Rows of a few numbers that are broadcast at most, about 40 bytes each.
MAX_BROADCAST = 2_000_000


def few_or_stored(keys: DataFrame, purpose: str) -> DataFrame:
    """``keys``, stored and counted; up to ``MAX_BROADCAST`` of them go to all tasks in a join."""
    stored = reliable_checkpoint(keys, purpose)
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST else stored


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few hundred rows, so that long texts don't pile up."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def values_of(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def with_results(df: DataFrame, column: str, function: Callable[[bytes | None], tuple],
                 added: str | StructType, keep: Iterable[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``df`` (all by default) and those that ``function`` gives.

    ``function`` takes one value of ``column`` as UTF-8 bytes (or None) and returns
    one value for each field of ``added``. A kept column that bears the name of an
    added one gives way to it.
    """
    fields = StructType.fromDDL(added) if isinstance(added, str) else added
    kept = [f for f in df.schema.fields
            if f.name not in fields.names and (keep is None or f.name in set(keep))]
    out = StructType(kept + fields.fields)
    types = to_arrow_schema(fields).types
    names, kept_names = out.names, [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = [function(value) for value in values_of(batch.column(column))]
            new = zip(*results, strict=True) if results else ((),) * len(types)
            arrays = [batch.column(name) for name in kept_names]
            arrays += [pa.array(list(v), t) for v, t in zip(new, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    needed = [f.name for f in df.schema.fields if f.name == column or f in kept]
    return df.select(*[f"`{name}`" for name in needed]).mapInArrow(run, out)
