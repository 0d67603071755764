"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import vocabulary_path

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    "ÉCOLE İ ß e\u0301 ΟΔΟΣ \u0301x no\u00a0break line\u2028separator next\u0085line unit\x1fseparator nul\x00byte",
    "😀 astral 𝔘𝔫𝔦 日本語のテキスト it's WE'LL <|endoftext|> a<|startoftext|>b",
    "x" * 3000,
]

_SYLLABLES = "ka lo mi ra then sto ver un il pa que or an es ti".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random pseudo-words, grouped into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    text = "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()
    return re.sub(r"(?:^|\.\s)[a-z]", lambda match: match[0].upper(), text)


def with_edge_case_rows(texts: Iterable[str]) -> list[Doc]:
    """Assign IDs from 0, add edge-case texts, a duplicate row and duplicate, null and minimum IDs, then shuffle."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    docs += [
        docs[0],
        (1, generate_text(-1, 40)),
        (None, generate_text(-2, 40)),
        (None, None),
        (-(2**63), generate_text(-3, 30)),
    ]
    random.Random(0).shuffle(docs)
    return docs


def make_docs_df(
    spark: SparkSession,
    docs: Sequence[Doc],
    extra_columns: str = "",
    key: str = "doc_id",
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    Each of the space-separated ``extra_columns`` holds its own name, for testing column name collisions.
    """
    df = spark.createDataFrame(_to_arrow_table(docs, key, "text")).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in extra_columns.split()))


def write_corpus(
    folder: Path,
    docs: Sequence[Doc] = (),
    items: Sequence[Doc] = (),
    urls: Sequence[Doc] = (),
) -> str:
    """Write an input folder. Documents are split across three files and have no language, source or length columns."""
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            _to_arrow_table(docs[part::3], "doc_id", "text"),
            folder / f"documents.parquet/{part}.parquet",
        )
    pq.write_table(
        _to_arrow_table(items, "item_id", "text"), folder / "benchmark.parquet"
    )
    pq.write_table(_to_arrow_table(urls, "page_id", "url"), folder / "pages.parquet")
    return str(folder)


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in an input folder as row tuples."""
    table = pq.read_table(os.path.join(folder, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_token_ids(
    text: str | None, eos_id: int, vocabulary: str = "word_bpe_49k.json"
) -> list[int]:
    """Encode the full text directly with the tokenizer and append ``eos_id``."""
    return [
        *_load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def ids_crc32(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@cache
def _load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocabulary))


def _to_arrow_table(rows: Sequence[Doc], key: str, text_column: str) -> pa.Table:
    schema = pa.schema({key: pa.int64(), text_column: pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
