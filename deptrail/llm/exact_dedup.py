"""Exact deduplication with keyed stream state that never expires.

Every text is reduced to a digest row (digest, stable identifier, content
locator). A Structured Streaming query folds the digest rows into state kept
on disk by RocksDB: one entry per digest with the smallest identifier seen,
where that row's content lies, and how many rows share it. Rows that hit an
existing entry are then compared byte for byte with the text at the entry's
locator, so a digest collision never merges two different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deptrail.llm.scratch import stored
from deptrail.session import work_dir

#: Keep the state on disk, without reserving space ahead for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
AT = "__content_at"


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def located(docs: DataFrame) -> DataFrame:
    """docs with AT, the file and row where each record lies.

    Rows that do not come straight from files are first written to some.
    """
    def locate(df: DataFrame) -> DataFrame:
        file = df.metadataColumn("_metadata")
        return df.withColumn(AT, F.struct(file["file_path"].alias("file"),
                                          file["row_index"].alias("row")))

    try:
        return locate(docs)
    except AnalysisException:
        return locate(stored(docs, "dedup-content"))


def fold_digests(digests: DataFrame) -> DataFrame:
    """Stream digest rows into keyed state and return it: `_digest`, `_first`, `_count`."""
    spark = digests.sparkSession
    landed, state = work_dir(spark, "dedup-digests"), work_dir(spark, "dedup-state")
    digests.write.parquet(landed)
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (spark.readStream.schema(digests.schema).parquet(landed)
         .groupBy("_digest").agg(F.min("_who").alias("first"), F.count("*").alias("count"))
         .writeStream.format("noop").outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", state).start().awaitTermination())
        entries = spark.read.format("statestore").load(state)
        first, count = [F.col("value").getField(f.name) for f in entries.schema["value"].dataType]
        return stored(entries.select(F.col("key._digest").alias("_digest"), first.alias("_first"),
                                     count.alias("_count")), "dedup-entries")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per row of docs: id, `keep_id`, `group_size`, `kept`, `text_sha256`, AT.

    Texts are equal when their normalised forms are; of equal texts the row
    with the smallest id is kept. Null texts count as empty, null ids come
    after all others, and of rows repeated with one id the first stored is
    kept. An empty table gives an empty result. `digest` makes the state's key
    from the normalised text (by default its SHA-256).
    """
    if AT not in docs.columns:
        docs = located(docs)
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.col(AT).alias("_at"))
    text = normalised(F.col("_text"))
    who = F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"),
                   F.col("_at.file").alias("file"), F.col("_at.row").alias("row"))
    sha = F.sha2(text, 256)
    key = sha if digest is None else digest(text)
    digests = stored(docs.select(key.alias("_digest"), who.alias("_who"), sha.alias("_sha")),
                     "dedup-rows")
    entries = fold_digests(digests.select("_digest", "_who"))
    repeated = entries.filter("_count > 1")
    rows = digests.join(repeated, "_digest", "left")

    # Only texts whose digest occurs again are compared; each travels once to its entry's text.
    hits = (docs.select(key.alias("_digest"), who.alias("_who"), text.alias("_text"))
            .join(repeated, "_digest"))
    firsts = hits.filter("_who = _first").select("_first", F.col("_text").alias("_first_text"))
    differing = stored(hits.filter("_who != _first").join(firsts, "_first")
                       .filter("_text != _first_text")
                       .select("_digest", "_who", F.sha2(F.col("_text"), 512).alias("_other")),
                       "dedup-collisions")
    if not differing.isEmpty():
        rows = _separate(rows, differing)
    keeper = F.coalesce("_first", "_who")
    return rows.select(F.col("_who.id").alias(id_col), keeper["id"].alias("keep_id"),
                       F.coalesce("_count", F.lit(1)).cast("long").alias("group_size"),
                       (F.col("_who") == keeper).alias("kept"), F.col("_sha").alias("text_sha256"),
                       F.struct("_who.file", "_who.row").alias(AT))


def _separate(rows: DataFrame, differing: DataFrame) -> DataFrame:
    """Give rows that share a digest but not the text an entry for each text of their own."""
    own = differing.groupBy("_digest", "_other").agg(F.min("_who").alias("_own_first"),
                                                     F.count("*").alias("_own_count"))
    moved = differing.join(own, ["_digest", "_other"]).drop("_other", "_digest")
    left = differing.groupBy("_digest").agg(F.count("*").alias("_gone"))
    return (rows.join(moved, "_who", "left").join(left, "_digest", "left")
            .withColumn("_count", F.coalesce("_own_count", F.col("_count") - F.col("_gone"), "_count"))
            .withColumn("_first", F.coalesce("_own_first", "_first")))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that deduplication keeps, with all their columns."""
    docs = located(docs)
    kept = deduplicate(docs).filter("kept")
    return docs.join(kept.select(AT), AT, "left_semi").drop(AT)
