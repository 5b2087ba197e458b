"""Leave out most rows whose id isn't wanted before a join has to move them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffload.llm.arrays import scramble

#: The filter has 2 ** BITS bits, whatever the number of ids; far beyond that many ids it lets most rows pass.
BITS = 26


def _places(ids: pa.Array) -> np.ndarray:
    return scramble(ids.fill_null(0).to_numpy(False).astype(np.int64).view(np.uint64)) >> np.uint64(64 - BITS)


def likely_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose first column, a long, is in the one column of ``wanted``, and a few others.

    The wanted ids set bits in a table of fixed size, which every task gets.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS - 6, np.uint64)
        for batch in batches:
            place = _places(batch.column(0))
            np.bitwise_or.at(table, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        some = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(table[some].view(np.int64))], ["at", "bits"])

    found = wanted.mapInArrow(mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << BITS - 6, np.uint64)
    table[found["at"]] = found["bits"].to_numpy(np.int64).view(np.uint64)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _places(batch.column(0))
            bits = shared.value[(place >> np.uint64(6)).astype(np.int64)]
            yield batch.filter(pa.array((bits >> (place & np.uint64(63))) & np.uint64(1) > 0))

    return rows.mapInArrow(keep, rows.schema)
