"""A small filter that lets a set of ids pass, to leave out most other rows before a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most 2^28 slots: 32 MB in each task.
MOST_SLOTS = 28


class IdFilter:
    """One bit for each slot that ids are hashed to, set if one of ``ids`` falls there.

    There are 16 to 32 slots per id up to the bound; beyond it, more of the other ids pass.
    The ids themselves always do, so a join after the filter gives the same rows."""

    def __init__(self, ids: DataFrame) -> None:
        self.column = ids.columns[0]
        self.slots = 1 << min(max((16 * ids.count()).bit_length(), 6), MOST_SLOTS)
        slot = F.pmod(F.xxhash64(self.column), F.lit(self.slots))
        word = F.shiftright("slot", 6).alias("word")
        words = ids.select(slot.alias("slot")).groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits")).toArrow()
        bits = np.zeros(self.slots >> 6, np.int64)
        bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self.shared = ids.sparkSession.sparkContext.broadcast(bits)

    def split(self, df: DataFrame, passing: bool = True) -> DataFrame:
        """The rows of ``df`` that pass, or those that don't. Both read the same columns."""
        shared = self.shared

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch.column("_slot").to_numpy()
                here = (shared.value[slots >> 6] >> (slots & 63)) & 1 == 1
                yield batch.drop_columns(["_slot"]).filter(pa.array(here == passing))

        return df.select("*", F.pmod(F.xxhash64(self.column), F.lit(self.slots)).alias("_slot")).mapInArrow(run, df.schema)
