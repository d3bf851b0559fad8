"""Reading the corpus tables and small helpers that the corpus operators share."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.session import stored  # other modules of this package take it from here

TOKENIZER_FILE = "word_bpe_49k.json"

# What a step that handles every row alone gets at a time.
BATCH_BYTES = 2 << 20


def stored_row_by_row(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for steps whose functions need no large batches, so that tasks hold little text."""
    return stored(df, name, BATCH_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


# Size of the tables of bits that tell tasks which rows a later join can use (2 MB).
TABLE_BITS = 24


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """A table with one bit set for the leading TABLE_BITS of every 64-bit hash.

    Its size is fixed.  It only saves work: rows that hit it by chance are left to the join.
    """
    bits = hashes.select(F.shiftrightunsigned(column, 64 - TABLE_BITS).alias("bit")).distinct()
    bits = bits.toArrow()["bit"].to_numpy()
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    np.bitwise_or.at(table, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    return table


def hits(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def remainder(column: str, modulus: int):
    """crc32 of an id written as text, modulo ``modulus``: a split that any tool can repeat."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
