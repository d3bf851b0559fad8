"""Fill-in-the-middle training texts: a document is cut in three and its middle moves to the end.

A model trained on such texts learns to write what belongs between a prefix and a suffix.
Cuts fall between units (words and single other characters, or characters), so no word is
torn.  Every byte of a text belongs to one class; a wavelet matrix over the classes counts
the units before any position, and bisection on these counts finds the position of a cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents
from climalytics.llm.text import text_pieces
from climalytics.llm.wavelet import WaveletMatrix

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle

# Classes of bytes.  Only the last byte classes begin a unit.
CONTINUED, INSIDE_WORD, WORD_START, OTHER = range(4)
NOT_A_START = {"word": (CONTINUED, INSIDE_WORD), "character": (CONTINUED,)}

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of some UTF-8 texts; words end with their text."""
    letter = _LETTER[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = letter
    follows[offsets] = False
    classes = np.where(letter, np.where(follows[:-1], INSIDE_WORD, WORD_START), OTHER).astype(np.uint8)
    classes[(data & 0xC0) == 0x80] = CONTINUED
    return classes


def _cuts(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray], unit: str) -> list[np.ndarray]:
    """Units of every text, and the characters before its two drawn cuts in ascending order."""
    matrix = WaveletMatrix(byte_classes(data, offsets), 2)

    def starts(position: np.ndarray) -> np.ndarray:
        return position - sum(matrix.rank(c, position) for c in NOT_A_START[unit])

    first, last = offsets[:-1], offsets[1:]
    before = starts(first)
    n = starts(last) - before
    characters = lambda position: position - matrix.rank(CONTINUED, position)
    out = [n]
    for units in np.sort(np.stack([d % (n + 1) for d in draws]), axis=0):
        # The furthest position with no more than ``units`` begun units before it.
        low, high = first.copy(), last.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = starts(middle) - before <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        out.append(characters(low) - characters(first))
    return out


def cut_points(text: Column, draws: list[Column], unit: str = "word") -> Column:
    """Struct of a text's units ``n`` and the characters before its cuts, ``first`` and ``second``.

    A cut stands after ``draw mod (n + 1)`` units; ``draws`` holds two columns of integers.
    """
    fields = ["n", "first", "second"]

    @F.arrow_udf("n long, first long, second long")
    def cuts(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        drawn = [x.to_numpy(zero_copy_only=False) for x in (a, b)]
        pieces = [_cuts(data, offsets, [d[row:row + len(offsets) - 1] for d in drawn], unit)
                  for row, data, offsets in text_pieces(texts)]
        columns = [np.concatenate(c) for c in zip(*pieces)] if pieces else [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields)

    return cuts(text, *draws)


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must be told apart from any text beside them, or texts could not be rebuilt."""
    ends = any(a.endswith(b[:i]) for a in markers for b in markers for i in range(1, len(b)))
    if ends or any(a in b for a in markers for b in markers if a is not b) or not all(markers):
        raise ValueError("no marker may be empty, lie in another, or begin as one ends")


def fill_in_middle(docs: DataFrame, unit: str = "word", markers: tuple[str, str, str] = MARKERS,
                   moved_percent: int = 90, suffix_first_percent: int = 20, seed: str = "1") -> DataFrame:
    """``doc_id, output, n, form, prefix_chars, middle_chars`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: empty
    texts, texts that hold a marker, and ``100 - moved_percent`` percent of the others stay as
    they are and have null lengths.  All draws come from a hash of ``seed`` and doc_id, so rows
    that repeat are cut alike.  A null text counts as empty, a null doc_id as an empty one;
    other columns are ignored.
    """
    _check_markers(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       *(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}")
                         for i in range(4)))
    p, s, m = (F.lit(x) for x in markers)
    plain = (F.col("text") == "") | (F.col("draw2") % 100 >= moved_percent)
    for marker in (p, s, m):
        plain = plain | F.contains("text", marker)
    rows = rows.withColumn("cut", cut_points(F.col("text"), [F.col("draw0"), F.col("draw1")], unit)).withColumn(
        "form", F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.expr("substring(text, 1, int(cut.first))")
    middle = F.expr("substring(text, int(cut.first) + 1, int(cut.second - cut.first))")
    suffix = F.expr("substring(text, int(cut.second) + 1)")
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(F.col("text"))
        .alias("output"),
        F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(re.escape(x) for x in markers), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text and of the text rebuilt from it."""
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
