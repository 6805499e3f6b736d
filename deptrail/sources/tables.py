"""Read the landed input tables of a folder under their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deptrail import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (`<root>/<name>.parquet`) with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def manifest_files(spark, root):
    return read_table(spark, root, "manifest_files")


def commit_listings(spark, root):
    return read_table(spark, root, "commit_listings")


def repositories(spark, root):
    return read_table(spark, root, "repositories")


def repository_fetches(spark, root):
    return read_table(spark, root, "repository_fetches")


def crawl_requests(spark, root):
    return read_table(spark, root, "crawl_requests")


def history_files(spark, root):
    return read_table(spark, root, "history_files")


def usage_store(spark, root):
    return read_table(spark, root, "usage_store")


def activity_lines(spark, root):
    return read_table(spark, root, "activity_lines")
