"""Running array code over a table's rows, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velotally.llm.ragged import slices_by_weight
from velotally.session import ship_package

# Array code makes several eight-byte temporaries per byte of text.
CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def named(name: str) -> Column:
    """The column with exactly this name, even if it has dots in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(keep: Iterable[str], results: Iterable[str]) -> list[Column]:
    """The columns to keep, without those that a result column replaces."""
    taken = {name.lower() for name in results}
    return [named(name) for name in keep if name.lower() not in taken]


def unique_column_name(frame: DataFrame, stem: str) -> str:
    taken = {name.lower() for name in frame.columns}
    while stem in taken:
        stem += "_"
    return stem


def split_batches_by_bytes(
    batches: Batches, column: int | str, limit: int = CHUNK_BYTES
) -> Batches:
    """Cut batches between rows so that a string or binary column has about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for rows in slices_by_weight(sizes, limit):
            yield batch[rows]


def rebatch_by_key(batches: Batches, key: str, n_rows: int) -> Batches:
    """Regroup batches that are sorted by a non-null key to about ``n_rows``, between two keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group and sum(map(len, held)) + last_group >= n_rows:
            yield pa.concat_batches([*held, batch[:last_group]])
            held, batch = [], batch[last_group:]
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def map_batches(
    frame: DataFrame,
    function: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields columns as Arrow arrays, NumPy arrays or lists."""
    ship_package(frame.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=target)

    # ``mapInArrow`` cannot take columns whose names need quoting; these go by position.
    names = [
        name if name.isidentifier() else f"{n}th"
        for n, name in enumerate(frame.columns)
    ]
    return frame.toDF(*names).mapInArrow(run, struct)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The kept columns, then those that ``function`` computes from an array of non-null texts."""
    results = StructType.fromDDL(schema)
    text = F.col("text").cast("string").alias(unique_column_name(docs, "text"))
    inputs = docs.select(text, *passthrough_columns(keep, results.names))

    def run(batches: Batches) -> Iterator[Sequence]:
        for chunk in split_batches_by_bytes(batches, 0, chunk_bytes):
            texts, *kept = chunk.columns
            yield *kept, *function(texts.fill_null(""))

    return map_batches(
        inputs, run, StructType(inputs.schema.fields[1:] + results.fields)
    )
