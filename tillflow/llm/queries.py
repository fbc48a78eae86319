"""Runs the corpus operators with production settings on a folder of `documents`, `benchmark` and `pages` tables.

Each query covers every row of its input table. Texts, spans and ids are reduced to digests, so that two runs can be
compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_contamination
from tillflow.llm.host_quality import evaluate_document_quality
from tillflow.llm.near_duplicates import cluster_near_duplicates
from tillflow.llm.packing import pack_pieces
from tillflow.llm.pieces import tokenize_into_pieces
from tillflow.llm.pii import PII_KINDS, detect_pii
from tillflow.llm.runtime import get_tokenizer_path, to_utf8_bytes
from tillflow.llm.sharding import assign_hilbert_shards
from tillflow.llm.substrings import remove_repeated_passages
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")
DOC_ID_BYTES = 8
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot using a Hilbert curve over language, source and size."""
    size = (F.length(to_utf8_bytes("text")).cast("long") + DOC_ID_BYTES).alias("size")
    checksum = F.crc32(to_utf8_bytes("text")).alias("text_crc32")
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", size, checksum
    )
    return assign_hilbert_shards(metadata_df, SHARD_DIMENSIONS, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's plain PII spans, plus all its `spans`, obfuscated or not."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences and return each piece's position with a checksum of its token ids."""
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and report word counts and a digest of the result."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the context length."""
    token_counts_df = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(COUNTING_MODEL)
    )
    size = F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes")
    return token_counts_df.select(
        "doc_id",
        size,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the canonical document of each cluster as `kept`."""
    clusters_df = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters_df.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained on the rule-labeled URLs."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept, based on its text and its source's quality."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_document_quality(read_table(spark, folder, "documents"))
    return quality_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )
