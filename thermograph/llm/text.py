"""Word splitting, table access and column naming shared by the text operators.

A word is a run of characters other than ASCII white space, in every operator
here. A null text has no words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import session

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: Column) -> Column:
    """The words of a text in order, as an array (empty for null)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table; works for any path that Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a result once to the cluster's shared folder and read it back.

    Later uses read the files, so a lost executor never repeats the work.
    """
    path = session.scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, stem: str) -> str:
    """A column name that ``frame`` does not have."""
    taken = {c.lower() for c in frame.columns}
    while stem in taken:
        stem += "_"
    return stem
