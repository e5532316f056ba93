"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.operators.skew import get_shuffle_partitions

_SALTS_PER_TASK = 4


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column. The struct is evaluated once, regardless of how its fields are used later."""
    inlined = F.inline(F.array(struct_col))
    passthrough_cols = df.drop(*df.select(inlined).columns).columns
    return df.select(
        *["`" + name.replace("`", "``") + "`" for name in passthrough_cols], inlined
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one per element. Values must not contain commas."""
    elements = (
        F.split(F.lit(",".join(map(str, values))), ",") if len(values) else F.array()
    )
    return elements.cast(f"array<{element_type}>")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Building it from a plain list would require Python on executors."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: Column,
    aggregates: Sequence[Column],
    refine: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, like a window function but without moving a whole group to one task.

    Rows are salted on ``salt_by``, groups are pre-aggregated before the shuffle, and each group's aggregates are
    replicated only to its own salts. Small groups cost no more than a plain join, while skewed ones span all tasks.
    ``refine`` may add columns to the groups, or filter out groups along with their rows. The key must not be null.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(salt_by), _SALTS_PER_TASK * get_shuffle_partitions(df)),
    )
    groups_df = refine(
        salted_df.groupBy(key).agg(*aggregates, F.collect_set(salt_col).alias(salt_col))
    )
    return salted_df.join(
        groups_df.withColumn(salt_col, F.explode(salt_col)), [key, salt_col]
    ).drop(salt_col)
