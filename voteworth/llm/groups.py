"""Finding the few rows that share a key among very many that do not."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_with_company(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose integer ``key`` another row has too.

    Rows are shuffled once and sorted on disk if need be; a task then reads them
    in order and holds one batch, however many rows share a key.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met = None, False
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows > 1:
                keys = batch.column(key).to_numpy()
                same = keys[1:] == keys[:-1]
                yield batch.slice(0, len(same)).filter(pa.array(same | np.append(met, same[:-1])))
                batch, met = batch.slice(len(same)), bool(same[-1])
            held = batch if batch.num_rows else None
        if met:
            yield held

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(scan, rows.schema)
