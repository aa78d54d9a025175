"""Apply Python functions to Arrow batches in small chunks to bound worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from salesmart.llm.corpus import utf8_bytes

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_CHUNK_BYTES = 2 * 1024 * 1024


def split_batches(
    batches: Iterable[Batch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[Batch]:
    """Split ``batches`` into zero-copy slices of ``chunk_bytes`` bytes on average."""
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * chunk_bytes // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_chunk):
            yield batch.slice(start, rows_per_chunk)


def map_arrow_scalars(
    func: Callable[[pa.Scalar], object], return_type: DataType, values: Column
) -> Column:
    """Apply ``func`` to each Arrow scalar in ``values`` using an Arrow UDF."""
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(batches):
            yield pa.array([func(value) for value in chunk], arrow_type)

    return apply(values)


def map_text_bytes(
    func: Callable[[bytes], object], return_type: DataType, text_col: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each full text. Null text is treated as empty."""
    return map_arrow_scalars(
        lambda value: func(value.as_py()), return_type, utf8_bytes(text_col)
    )
