"""The feed's info documents (site catalogs) as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog_documents(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Read info documents, each one multi-line JSON object per file.

    Without ``schema`` the schema is inferred from the files (one extra pass);
    folder partition columns such as ``snapshot_id=`` become columns.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(folder)
