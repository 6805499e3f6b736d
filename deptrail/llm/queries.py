"""Corpus queries over the landed tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deptrail.llm import (centroid_clusters, chat_format, exact_dedup, jaccard_join, language_id, license_scan,
                          packing, page_text, pii, piece_tokenizer, quality_ledger, warc_bundles)
from deptrail.session import work_dir

#: The newest policy for web text.
POLICY = quality_ledger.POLICIES[-1]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in WARC bundles and list the records read back from them."""
    index = warc_bundles.write_bundles(_table(spark, root, "pages"), work_dir(spark, "warc"))
    return warc_bundles.read_bundles(index).drop("payload", "url")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger with the verdicts of the base rules and of the web policy."""
    ledger = quality_ledger.build_ledger(_table(spark, root, "documents"))
    base_failed = quality_ledger.rejected(quality_ledger.BASE)
    return ledger.withColumns({"base_failed": base_failed,
                               "kept": ~base_failed & ~quality_ledger.rejected(POLICY)})


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_dedup.deduplicate(_table(spark, root, "documents")).drop(exact_dedup.AT)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word",
                        "last_word", F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """How many pieces every document has, their digest, and whether they decode to its text."""
    docs = _table(spark, root, "documents")
    coded = piece_tokenizer.encode_documents(docs, model or tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                        F.crc32("ids").alias("ids_crc32"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what their training text gives back.

    `turns` has a row per turn: conv_id, turn, role, text.
    """
    chats = chat_format.format_chats(turns.select(
        "conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("content")))
    read = chats.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                        chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, root, "documents"),
                                          jaccard_join.Similarity(width=4, percent=85))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, root, "documents").withColumn("held_out", held_out)
    profiles = language_id.learn_profiles(docs.filter("not held_out"))
    found = language_id.identify_languages(docs, profiles)
    return found.withColumn("held_out", held_out)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("pii", lambda s: s["kind"].isin(*kinds))

    base = of(*pii.BASE_KINDS)
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("pii").alias("spans"))


def packed_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document and its place in the training sequences."""
    pieces = packing.pack(_table(spark, root, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding after five rounds with 40 centroids."""
    return centroid_clusters.cluster_vectors(_table(spark, root, "embeddings"), k=40, rounds=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
