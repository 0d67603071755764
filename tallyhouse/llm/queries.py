"""Queries that run the corpus operators on an input folder with production settings.

Each query returns one narrow row per document, page or chunk, with counts and digests in place of large results, so
that runs can be audited and compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    fertility,
    packing,
    pii,
    ppm,
    settings,
    sharding,
    simhash,
    substrings,
)
from tallyhouse.llm.pii_patterns import PATTERN_KINDS
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.llm.url_templates import classify_urls
from tallyhouse.sources.scratch import materialize, new_scratch_path


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and summarize the matching items."""
    docs = _read_documents(spark, folder)
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's validated PII counts by kind, and all detected spans as ``kind:start:end``."""
    docs = _read_documents(spark, folder)
    detections = pii.detect_pii(docs, pii.fit_tagger_to_corpus(docs))
    validated_spans = F.filter("spans", lambda span: span["validated"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(validated_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def compressed_token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    vocabulary_folder: str | None = None,
) -> DataFrame:
    """Write all token IDs using a shared compression dictionary, and summarize the stored data per document."""
    tokenizer_config = settings.storage_tokenization(vocabulary_folder)
    token_files = write_token_files(
        _read_documents(spark, folder),
        output or new_scratch_path(spark, "tokens"),
        tokenizer_config,
    )
    return token_files.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def packed_sequences(
    spark: SparkSession, folder: str, vocabulary_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    tokenizer_config = settings.packing_tokenization(vocabulary_folder)
    return packing.pack_documents(
        _read_documents(spark, folder), tokenizer_config, keep_ids=False
    )


def fertility_quality(
    spark: SparkSession, folder: str, vocabulary_folder: str | None = None
) -> DataFrame:
    """Return each document's word counts and tokenizer metrics, and whether it passes the quality filters."""
    evaluated = fertility.evaluate_quality(
        _read_documents(spark, folder), settings.quality_vocabularies(vocabulary_folder)
    )
    return evaluated.withColumn("out_of_band", F.array_join("out_of_band", ","))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier 20-word passages, and hash the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    deduplicated = substrings.remove_repeated_passages(_read_documents(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def partial_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model trained on about 6/7 of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = _read_documents(spark, folder).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    return ppm.score_documents(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document ID in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.near_duplicate_groups(_read_documents(spark, folder)).select(
        "doc_id", fingerprint, "component_id"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by a static rule or its path template, using spam terms in the URL as the label."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(
        pages, F.col("url").rlike(settings.SPAM_TERMS), settings.URL_RULES
    ).drop("url")


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = settings.NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, with shards ordered by document ID and balanced by byte size."""
    size = sharding.record_size()
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    # Range partitioning needs an extra pass to pick boundaries, which is cheap once the text column is dropped.
    doc_stats = materialize(
        _read_documents(spark, folder).select(
            "doc_id", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    # Balancing by bytes gives no guarantee about a row's assignment when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(
        doc_stats, shards, F.col("size"), order=doc_stats.columns
    )
    return sharded.select(*doc_stats.columns, strategy, "shard", "slot", grown_shard)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")
