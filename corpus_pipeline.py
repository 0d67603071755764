"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last return the same columns. Every stage is
checkpointed to Parquet and read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, fertility, packing, pii, settings, simhash
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import publish_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or tokenize atypically for their language."""
    return fertility.drop_low_quality(docs, settings.quality_vocabularies())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row (the smallest id) per group of fingerprints within Hamming distance 2."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table by 5% or more. Null and empty documents are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null and gets a null ``n_chars``."""
    return pii.redact_pii(docs, pii.fit_tagger_to_corpus(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences. Null or empty text yields only the end-of-text token."""
    return packing.pack_documents(docs, settings.packing_tokenization())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks with their token ids.

    Each stage writes its result to ``<output>/<stage>``, where ``output`` defaults to a new scratch directory. All
    stages accept an empty table.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output.rstrip('/')}/{name}")
    return docs
