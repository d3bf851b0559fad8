"""Token ids as flat binary files that training jobs map into memory.

A corpus is a folder of shards.  ``<shard>.ids`` holds the ids of its documents one after
another, as unsigned 16-bit integers when the vocabulary fits and 32-bit ones otherwise,
little-endian.  ``<shard>.docs`` holds 64-bit integers: the number of documents n, n doc_ids
in ascending order and n + 1 offsets into the ids.  Shards cover ascending ranges of doc_id;
prefix sums of their token counts give each shard's base, so a document's position in the
whole corpus is base plus offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, stored, tokenizer_path
from climalytics.llm.tokens import shared_encoder
from climalytics.session import scratch_path

END_ID = 1
NO_ID = -(1 << 63)  # stands for a null doc_id


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("/") else (
        fs.FileSystem.from_uri("file:///" + folder.removeprefix("file:").lstrip("/")))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write every document's ids to ``folder`` and return the shards with their bases.

    ``folder`` must be storage that all executors share.  Each attempt of a task writes
    files of its own name and only those of the attempt that succeeds are listed, so a lost
    executor leaves no half-written shard in the corpus.  Null and empty texts have
    ``end_id`` alone; null doc_ids come first; rows that repeat a doc_id are all written.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names, ends, base = shared_encoder(vocabulary), [], [np.zeros(1, np.int64)], 0
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        shard = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        with system.open_output_stream(f"{path}/{shard}.ids") as out:
            for batch in batches:
                for i in range(0, batch.num_rows, 512):
                    some = batch.slice(i, 512)
                    ids, offsets = encoder.encode(some.column(1), end_id)
                    out.write(ids.astype(kind).tobytes())
                    names.append(some.column(0).fill_null(NO_ID).to_numpy())
                    ends.append(base + offsets[1:])
                    base += len(ids)
        if not names:
            system.delete_file(f"{path}/{shard}.ids")
            return
        names, ends = np.concatenate(names), np.concatenate(ends)
        with system.open_output_stream(f"{path}/{shard}.docs") as out:
            out.write(np.concatenate([[len(names)], names, ends]).astype("<i8").tobytes())
        yield pa.record_batch([[shard], [int(names[0])], [len(names)], [base], [kind]],
                              ["shard", "first_id", "n_docs", "n_tokens", "id_type"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    listed = stored(ordered.mapInArrow(
        shards, "shard string, first_id long, n_docs long, n_tokens long, id_type string"), "shards")
    # One row per shard: the prefix sums run over the short list of files, not over documents.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document, read from the mapped files of ``shards``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        local = system.type_name == "local"
        for row in (r for b in batches for r in b.to_pylist()):
            bytes_of = lambda end: (pa.memory_map(f"{path}/{row['shard']}.{end}").read_buffer() if local else
                                    system.open_input_file(f"{path}/{row['shard']}.{end}").read_buffer())
            docs, ids = np.frombuffer(bytes_of("docs"), "<i8"), np.frombuffer(bytes_of("ids"), row["id_type"])
            n = int(docs[0])
            names, offsets = docs[1:n + 1], docs[n + 1:]
            for i in range(0, n, 1024):
                own = offsets[i:i + 1025]
                yield pa.record_batch([
                    pa.array(names[i:i + 1024], mask=names[i:i + 1024] == NO_ID), pa.array(own[:-1] + row["base"]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(own[:-1], own[1:])], pa.binary())],
                    ["doc_id", "start", "ids"])

    # The list is short and each row stands for a large file, so the number of tasks is set by hand.
    return shards.repartition(max(shards.count(), 1), "shard").mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole document table as token files and report each document as read back."""
    folder = scratch_path(spark, "tokens")
    shards = write_token_files(documents(spark, data_dir), folder, tokenizer_path())
    return read_token_files(shards, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
