"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revgov.plans.storage import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under the shared folder."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Later steps then read the stored rows instead of computing them again, and
    losing an executor costs no earlier step.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_document(decisions: DataFrame) -> DataFrame:
    """Mark one side of a join with whole documents.

    Decisions about documents grow with them, so they are never broadcast: both
    sides are shuffled at every size, and Spark can split a frequent key.
    """
    return decisions.hint("merge")
