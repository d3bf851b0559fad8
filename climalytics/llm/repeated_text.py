"""Removing long passages that an earlier document already holds.

A byte goes if a 50-byte string that covers it also starts in a document with a smaller
doc_id.  Matches are exact, at any byte, and never cross documents.

Every 50-byte string has an anchor, the smallest hash among its 20-byte strings; equal
strings have equal anchors.  Anchors that two documents share mark the stretches that can
repeat, and bring equal strings to the same task.  There Burrows-Wheeler transforms of text
shards are merged (``bwt_merge``) and the merged order shows, for every 50-byte string, the
smallest doc_id that holds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.bwt_merge import MAX_TEXT, smallest_owner
from climalytics.llm.corpus import documents, stored
from climalytics.llm.text import Hasher, mix, text_pieces

REPEAT_BYTES = 50
ANCHOR_BYTES = 20
# Text that one task indexes at a time, in bytes; the index takes about forty times as much.
TASK_BYTES = 4 << 20
PIECE_BYTES = 66  # of text around an anchor, on average


STRETCH = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """(anchor of the 50-byte string at each byte, whether it lies within one document)."""
    n = max(len(data) - REPEAT_BYTES + 1, 0)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, bool)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    least = hasher.ranges(hasher.running(data, lower=False), at, at + ANCHOR_BYTES)
    width, span = 1, REPEAT_BYTES - ANCHOR_BYTES + 1
    while 2 * width <= span:  # minima of 1, 2, 4, ... neighbours
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    least = np.minimum(least[:n], least[rest:rest + n])
    left = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
    return least, left >= REPEAT_BYTES


def _shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, anchors): per document, packed anchors that another document has.

    Anchors travel packed in arrays, to their buckets with one row per batch and bucket and back
    with one per bucket and part of the documents.  Those that repeat inside a batch are settled
    there and travel once, so a passage in every document is no hot key.
    """

    def packed(found: np.ndarray, ids: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, ids, bucket = found[order], ids[order], bucket[order]
        cut = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = [(b, x, y) for b, (x, y) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())) if y > x]
        yield pa.record_batch([
            pa.array([r[0] for r in rows], pa.int32()), pa.array([settled] * len(rows), pa.bool_()),
            pa.array([(found[x:y] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                      for _, x, y in rows], pa.binary()),
            pa.array([ids[x:y].tobytes() for _, x, y in rows], pa.binary())], ["bucket", "settled", "found", "ids"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            names, found, ids = batch.column(0).to_numpy(), [], []
            for row, data, offsets in text_pieces(batch.column(1)):
                own, whole = anchors(data, offsets, hasher)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(own)]
                fresh = whole.copy()
                fresh[1:] &= (own[1:] != own[:-1]) | (doc[1:] != doc[:-1]) | ~whole[:-1]
                found.append(own[fresh])
                ids.append(names[row + doc[fresh]])
            if not found:
                continue
            found, ids = np.concatenate(found), np.concatenate(ids)
            order = np.lexsort((ids, found))
            found, ids = found[order], ids[order]
            keep = np.append(True, (found[1:] != found[:-1]) | (ids[1:] != ids[:-1]))[:len(found)]
            found, ids = found[keep], ids[keep]
            first = np.append(True, found[1:] != found[:-1])[:len(found)]
            twice = ~first
            twice[:-1] |= ~first[1:]
            yield from packed(found[first], ids[first], False)
            yield from packed(found[twice], ids[twice], True)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, ids, settled = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
        for batch in batches:
            for row in batch.to_pylist():
                raw = np.zeros((len(row["found"]) // 5, 8), np.uint8)
                raw[:, :5] = np.frombuffer(row["found"], np.uint8).reshape(-1, 5)
                found.append(raw.view("<u8").ravel() | np.uint64(row["bucket"]) << np.uint64(40))
                ids.append(np.frombuffer(row["ids"], np.int64))
                settled.append(np.full(len(raw), row["settled"]))
        found, ids, settled = np.concatenate(found), np.concatenate(ids), np.concatenate(settled)
        order = np.argsort(found)
        found, ids, settled = found[order], ids[order], settled[order]
        same = found[1:] == found[:-1]
        shared = settled.copy()
        shared[1:] |= same
        shared[:-1] |= same
        found, ids = found[shared], ids[shared]
        part = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        found, ids, part = found[order], ids[order], part[order]
        begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
        for a, b in zip(begin.tolist(), np.append(begin[1:], len(part)).tolist()):
            yield pa.record_batch([pa.array(part[a:a + 1]), pa.array([found[a:b].tobytes()], pa.binary()),
                                   pa.array([ids[a:b].tobytes()], pa.binary())], ["part", "found", "ids"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(f.as_py(), np.uint64), np.frombuffer(i.as_py(), np.int64))
                for batch in batches for f, i in zip(batch.column(1), batch.column(2))]
        if not rows:
            return
        found, ids = (np.concatenate(x) for x in zip(*rows))
        order = np.argsort(ids, kind="stable")
        found, ids = found[order], ids[order]
        cut = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)]), len(ids))
        for i in range(0, len(cut) - 1, 4096):
            own = cut[i:i + 4097]
            yield pa.record_batch([pa.array(ids[own[:-1]]), pa.array(
                [found[a:b].tobytes() for a, b in zip(own[:-1].tolist(), own[1:].tolist())], pa.binary())],
                ["doc_id", "anchors"])

    return (docs.select("doc_id", "text")
            .mapInArrow(send, "bucket int, settled boolean, found binary, ids binary")
            .repartition(buckets, "bucket").mapInArrow(match, "part int, found binary, ids binary")
            .repartition(buckets, "part").mapInArrow(gather, "doc_id long, anchors binary"))


def _stretches(candidates: DataFrame, buckets: int, parts: int) -> DataFrame:
    """(part, packed): the text around runs of strings with one shared anchor.

    ``packed`` is a compressed Arrow stream of (anchor, doc_id, start, piece); an anchor's
    pieces all go to one part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            table = pa.Table.from_batches(list(cut([batch])), STRETCH)
            part = (mix(table["anchor"].to_numpy().view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            table, part = table.take(pa.array(order)).combine_chunks(), part[order]
            begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
            for a, b in zip(begin.tolist(), np.append(begin[1:], len(part)).tolist()):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, STRETCH, options=options) as out:
                    out.write_table(table.slice(a, b - a))
                yield pa.record_batch([pa.array(part[a:a + 1]), pa.array([sink.getvalue().to_pybytes()])],
                                      ["part", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        longest = MAX_TEXT - REPEAT_BYTES
        for batch in batches:
            names, lists = batch.column(0), batch.column(2).to_pylist()
            for row, data, offsets in text_pieces(batch.column(1)):
                own, whole = anchors(data, offsets, hasher)
                key = (own >> np.uint64(24)) | (own % np.uint64(buckets)) << np.uint64(40)
                starts, ends, docs = [], [], []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    b -= REPEAT_BYTES - 1
                    if b <= a:
                        continue
                    mine = key[a:b]
                    hit = np.isin(mine, np.frombuffer(lists[row + i], np.uint64))
                    new = np.append(True, mine[1:] != mine[:-1])
                    begin = np.flatnonzero(new)
                    stop = np.append(begin[1:], len(mine))
                    keep = hit[begin]
                    begin, stop = begin[keep], stop[keep]
                    parts = -(-(stop - begin) // longest)  # periodic text can keep an anchor for long
                    if len(parts) and parts.max() > 1:
                        step = np.concatenate([np.arange(p) for p in parts.tolist()]) * longest
                        begin, stop = np.repeat(begin, parts) + step, np.repeat(stop, parts)
                        stop = np.minimum(stop, begin + longest)
                    starts.append(begin + a)
                    ends.append(stop + a)
                    docs.append(np.full(len(begin), i))
                if not starts:
                    continue
                starts, ends, docs = np.concatenate(starts), np.concatenate(ends), np.concatenate(docs)
                raw = data.tobytes()
                yield pa.record_batch([
                    pa.array(key[starts].view(np.int64)), names.take(pa.array(row + docs)),
                    pa.array(starts - offsets[docs]),
                    pa.array([raw[a:b + REPEAT_BYTES - 1] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["anchor", "doc_id", "start", "piece"])

    return candidates.select("doc_id", "text", "anchors").mapInArrow(pack, "part int, packed binary")


def _repeated_ranges(stretches: DataFrame, tasks: int) -> DataFrame:
    """(doc_id, start, stop): bytes covered by a string that a smaller doc_id holds.

    Equal pieces enter the index once, under their smallest doc_id.  A piece that is the only
    text of its anchor stays out of it: no other text can hold any of its strings.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = {}
        text, ids, starts, anchor = [], [], [], []
        for batch in (b for rows in batches for packed in rows.column(1) for b in pa.ipc.open_stream(packed.as_buffer())):
            anchor.append(batch.column(0).to_numpy())
            text.append(np.array([number.setdefault(p, len(number)) for p in batch.column(3).to_pylist()], np.int64))
            ids.append(batch.column(1).to_numpy())
            starts.append(batch.column(2).to_numpy())
        if not number:
            return
        text, ids, starts = np.concatenate(text), np.concatenate(ids), np.concatenate(starts)
        owner = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(owner, text, ids)
        pieces, of = list(number), np.empty(len(number), np.int64)
        of[text] = np.concatenate(anchor)
        _, same, texts = np.unique(of, return_inverse=True, return_counts=True)
        least = [np.full(len(p) - REPEAT_BYTES + 1, o) for p, o in zip(pieces, owner.tolist())]
        several = np.flatnonzero(texts[same] > 1)
        for i, found in zip(several.tolist(), smallest_owner(
                [pieces[i] for i in several.tolist()], owner[several], REPEAT_BYTES)):
            least[i] = found
        size = np.array([len(x) for x in least], np.int64)
        begin = np.concatenate([[0], np.cumsum(size)])
        flat = np.concatenate(least)
        for i in range(0, len(text), 1 << 16):
            t, doc, start = text[i:i + (1 << 16)], ids[i:i + (1 << 16)], starts[i:i + (1 << 16)]
            row = np.repeat(np.arange(len(t)), size[t])
            place = np.arange(len(row)) - np.repeat(np.cumsum(size[t]) - size[t], size[t])
            gone = flat[begin[t][row] + place] < doc[row]
            before = np.append(False, gone[:-1] & (row[1:] == row[:-1]))[:len(row)]
            after = np.append(gone[1:] & (row[1:] == row[:-1]), False)[:len(row)]
            a, b = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
            yield pa.record_batch([pa.array(doc[row[a]]), pa.array(start[row[a]] + place[a]),
                                   pa.array(start[row[b]] + place[b] + REPEAT_BYTES)], ["doc_id", "start", "stop"])

    return stretches.repartition(tasks, "part").mapInArrow(
        index, "doc_id long, start long, stop long")


def changed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) of the documents that lose something.

    ``docs`` has doc_id and text; ``kept`` holds the UTF-8 bytes that stay and may split a
    character.  Texts under 50 bytes, null ones too, lose nothing.  Of equal texts the
    smallest doc_id stays whole unless others hold parts of it.  Rows with a null doc_id take
    no part, and rows that repeat a doc_id do not count as repeats of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    long = docs.where(f"doc_id is not null and octet_length(text) >= {REPEAT_BYTES}")
    # Equal texts: all but the first repeat it whole, and only the first is searched.
    prints = stored(long.select("doc_id", F.sha2("text", 256).alias("print"),
                                F.octet_length("text").cast("long").alias("n_bytes")), "prints")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    copies = prints.join(firsts, "print").where("doc_id > first_id").select("doc_id", "n_bytes").dropDuplicates(["doc_id"])
    copies = stored(copies, "copies")
    lists = _shared_anchors(long, buckets).join(copies, "doc_id", "left_anti")
    candidates = stored(long.join(lists, "doc_id"), "candidates")
    pieces = candidates.agg(F.coalesce(F.sum(F.length("anchors")), F.lit(0))).first()[0] / 8
    tasks = int(pieces * PIECE_BYTES // TASK_BYTES) + 1
    ranges = _repeated_ranges(_stretches(candidates, buckets, 4 * tasks), tasks)
    spans = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                flat = spans.values
                text, at, parts, n = text.encode(), 0, [], 0
                stop = -1
                for a, b in zip(flat.field(0).to_pylist(), flat.field(1).to_pylist()):
                    if a > stop:
                        parts.append(text[at:a])
                        n += 1
                    stop = at = max(stop, b)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                count.append(n)
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                   pa.array(count, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])

    cut = stored(candidates.select("doc_id", "text").join(spans, "doc_id").mapInArrow(
        remove, "doc_id long, kept binary, n_removed long, n_spans long"), "cut")
    whole = copies.select(
        "doc_id", F.lit(b"").alias("kept"), F.col("n_bytes").alias("n_removed"),
        F.lit(1).cast("long").alias("n_spans"))
    return cut.unionAll(whole).dropDuplicates(["doc_id"])


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats across documents is removed from each, reported with a digest of the rest."""
    docs = documents(spark, data_dir)
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("own"))
    changed = changed_texts(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("rest", "own").alias("kept_sha256"))
