"""Bounded corpus sampling for fitting the compression dictionary and the PII tagger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_passages(docs: DataFrame, max_passages: int, max_chars: int) -> DataFrame:
    """Sample up to ``max_passages`` distinct passages of at most ``max_chars`` characters, as a ``text`` column.

    Passages can come from anywhere in a document and end at whitespace where possible. Sampling is hash-based, so the
    result is independent of row order and partitioning, and a large group of duplicates counts once.
    """
    sampling_modulus = max(1, docs.count() // (2 * max_passages))
    sampled_docs = docs.select("text").filter(
        F.pmod(F.xxhash64("text"), F.lit(sampling_modulus)) == 0
    )
    passage_pattern = rf"(?s).{{1,{max_chars}}}(?=\s|\z)|.{{{max_chars}}}"
    passages = sampled_docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(passage_pattern), 0)).alias("text")
    )
    return passages.distinct().orderBy(F.xxhash64("text"), "text").limit(max_passages)
