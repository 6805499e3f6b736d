"""Explicit schemas for every input table and for history documents."""

from pyspark.sql import types as T

MANIFEST_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

COMMIT_LISTINGS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("sha", T.StringType()),
    T.StructField("commit", T.StructType([
        T.StructField("committer", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("date", T.StringType()),
        ])),
        T.StructField("message", T.StringType()),
    ])),
])

OWNER = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
])

META = T.StructType([
    T.StructField("etag", T.StringType()),
    T.StructField("status", T.StringType()),
])

REPOSITORY_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("owner", OWNER),
    T.StructField("private", T.BooleanType()),
    T.StructField("fork", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("default_branch", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("pushed_at", T.TimestampNTZType()),
    T.StructField("size", T.LongType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
    T.StructField("open_issues_count", T.LongType()),
    T.StructField("meta", META),
]

REPOSITORIES = T.StructType([T.StructField("path", T.StringType()), *REPOSITORY_FIELDS])

REPOSITORY_FETCHES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    *REPOSITORY_FIELDS,
])

CRAWL_REQUESTS = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

HISTORY_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

USAGE = T.StructType([
    T.StructField("package_id", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_count", T.IntegerType()),
])

ACTIVITY_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

EVENT = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("commit", T.StringType()),
])

DEPENDENCY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("usage", T.ArrayType(EVENT)),
])

HISTORY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("dependencies", T.ArrayType(DEPENDENCY)),
])

TABLES = {
    "manifest_files": MANIFEST_FILES,
    "commit_listings": COMMIT_LISTINGS,
    "repositories": REPOSITORIES,
    "repository_fetches": REPOSITORY_FETCHES,
    "crawl_requests": CRAWL_REQUESTS,
    "history_files": HISTORY_FILES,
    "usage_store": USAGE,
    "activity_lines": ACTIVITY_LINES,
}
