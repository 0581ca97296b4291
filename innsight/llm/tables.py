"""Small helpers shared by the operators: reading tables, intermediate tables, packed rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.storage import checkpoint_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread of the files, not a recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/innsight/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_ids(docs: DataFrame, id_col: str) -> DataFrame:
    """``id``: the ids that stand on several rows."""
    return docs.groupBy(column(id_col).alias("id")).agg(F.count("*").alias("n")).where("n > 1").select("id")


def column(name: str) -> Column:
    """The column of exactly that name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that an operator's own columns can't clash with them."""
    return F.struct(*[column(c) for c in df.columns])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` refers to it.

    An expression that a lambda refers to is otherwise computed again for every element.
    """
    return F.transform(F.array(value), use)[0]
