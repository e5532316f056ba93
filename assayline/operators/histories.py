"""Run sequential algorithms on timelines, for the few cases that window functions cannot express."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.operators.timeline import Timeline


def map_histories(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_schema: str,
    **options: object,
) -> DataFrame:
    """Call ``func`` on the executors once per entity, passing one time-ordered NumPy array per column.

    ``func`` yields tuples matching ``result_schema`` (DDL), and the entity's keys are prepended to each. Numeric nulls
    are passed as NaN. Timeline length is bounded by the calendar, so each input is small and many fit in one Arrow
    batch. The function is pickled by value, so this package does not need to be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    keys = list(timeline.keys)
    result_fields = StructType.fromDDL(result_schema)
    arrow_schema = to_arrow_schema(result_fields)

    def process_batch(batch: pa.RecordBatch, offsets: list[int]) -> pa.RecordBatch:
        arrays = [batch[name].to_numpy(zero_copy_only=False) for name in columns]
        histories = [
            [array[start:stop] for array in arrays] for start, stop in pairwise(offsets)
        ]
        results = [list(func(*history, **options)) for history in histories]
        entity_keys = batch.select(keys).take(
            np.repeat(offsets[:-1], [len(rows) for rows in results])
        )
        values = pa.array(
            [row for rows in results for row in rows], pa.struct(arrow_schema)
        )
        return pa.record_batch(
            [*entity_keys.columns, *values.flatten()],
            names=[*keys, *arrow_schema.names],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remainder = []
        for input_batch in batches:
            batch = pa.concat_batches([*remainder, input_batch])
            offsets = [0, *(np.flatnonzero(batch["_is_last"]) + 1).tolist()]
            remainder = [batch.slice(offsets[-1])]
            if len(offsets) > 1:
                yield process_batch(batch, offsets)

    return (
        df.select(*dict.fromkeys([*keys, timeline.step, *columns]))
        .withColumn("_is_last", F.isnull(F.lead(timeline.step).over(timeline.ordered)))
        .sortWithinPartitions(*keys, timeline.step)
        .mapInArrow(
            process_partition,
            StructType([*[df.schema[key] for key in keys], *result_fields]),
        )
    )
