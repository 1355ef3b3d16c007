"""Each message of a stream once, remembered as one bit per offset.

Offsets count up within a topic's partition, so those seen form long unbroken stretches. The
state holds a compressed bitmap for each block of offsets: a few dozen bytes once the block is
complete, and never more than a bit for each offset.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.schemas import MESSAGE_COORDINATES

#: Offsets of a block, as a power of two. All new messages of a block pass through one task.
BLOCK_BITS = 12
_PLACE = "_place"

# Stream jobs send this code along, so executors need no copy of the library.
register_pickle_by_value(sys.modules[__name__])


def new_places(places: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Whether each place is met for the first time; marks all of them as ``seen``."""
    first = np.zeros(len(places), bool)
    first[np.unique(places, return_index=True)[1]] = True
    first &= ~seen[places]
    seen[places] = True
    return first


def _passing(columns: Sequence[str]):
    def pass_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << BLOCK_BITS, bool)
        if state.exists:
            seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
        for rows in batches:
            yield rows.loc[new_places(rows[_PLACE].to_numpy(np.int64), seen), list(columns)]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    return pass_new


def _carried(field: T.StructField) -> Column:
    """A column in a form that pandas holds without loss, nulls and far dates included."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        return column
    return (F.unix_micros(column) if isinstance(field.dataType, T.TimestampType) else column).cast("string").alias(field.name)


def _restored(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        column = F.timestamp_micros(column.cast("bigint"))
    return column.cast(field.dataType).alias(field.name)


def first_deliveries(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each message's first delivery; later ones, in any batch, are left out.

    ``stream`` holds the message coordinates, which are never null, and columns of strings, numbers, timestamps
    or arrays of strings. Messages are told apart by their coordinates alone.
    """
    fields = [stream.schema[name] for name in columns]
    block = F.shiftright("msg_offset", BLOCK_BITS)
    topic, partition, _ = MESSAGE_COORDINATES
    keyed = stream.select(*(_carried(f) for f in fields), F.col(topic).alias("_topic"), F.col(partition).alias("_partition"), block.alias("_block"),
                          F.col("msg_offset").bitwiseAND((1 << BLOCK_BITS) - 1).alias(_PLACE))
    carried = T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, T.ArrayType) else T.StringType()) for f in fields])
    passed = keyed.groupBy("_topic", "_partition", "_block").applyInPandasWithState(
        _passing(columns), carried, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return passed.select(*(_restored(f) for f in fields))
