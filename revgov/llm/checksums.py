"""CRC-32 of token ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType


def with_ids_crc32(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace the ids of each row by ``ids_crc32``.

    It is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit
    integers; that of no ids is 0.
    """
    kept = [name for name in rows.columns if name != ids]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            ends = np.asarray(lists.offsets)
            data = memoryview(np.asarray(lists.values).astype("<u4")).cast("B")
            found = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.int64())], names=[*kept, "ids_crc32"])

    schema = StructType([rows.schema[name] for name in kept]).add("ids_crc32", LongType())
    return rows.mapInArrow(sums, schema)
