"""Remove passages of words that appeared before: every window of 20 words is hashed and compared."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import by_partition, documents
from spendlens.llm.windows import RollingHash, anchor_runs, kept_parts, later, spans_by_document, stretches

#: Bits of a window's hash that are compared, beside all 64 of its anchor's: a multiple of 16.
COMPARED = 48
#: Words whose hash picks a window's anchor.
ANCHOR_WORDS = 5


def window_runs(docs: DataFrame, window: int) -> DataFrame:
    """The Rabin-Karp hashes of all windows, one row per run of windows with one anchor.

    anchor, doc_id, start and count of the run, shift (distance of its first window to the anchor)
    and ``hashes``, 6 bytes per window, which tell the windows around one anchor apart.  A run that
    repeats an earlier one of the same batch of documents needs no comparison: it has no hashes
    and is dealt out by its document.  So a passage found everywhere sends one row per batch to
    the task that compares it.
    """
    import pyarrow as pa

    short = min(ANCHOR_WORDS, window)

    def run(batches):
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = (text or b"").split()
                if len(words) < window:
                    continue
                rolling = RollingHash(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                at = rolling.windows(short)
                start, count, anchor = anchor_runs(at, window - short + 1)
                parts.append((at[anchor].view(np.int64), np.full(len(start), doc_id), start, count, anchor - start,
                              rolling.spans(start, start + count + window - 1),
                              rolling.windows(window)[:, None].view(np.uint16)[:, -COMPARED // 16:]))
            if parts:
                anchor, doc, start, count, shift, whole, hashes = map(np.concatenate, zip(*parts))
                known = later([anchor, whole, count, shift], doc, start)
                ends = np.r_[0, np.cumsum(np.where(known, 0, count * COMPARED // 8))].astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(
                    hashes[np.repeat(~known, count)].tobytes())])
                yield from pa.table({"anchor": np.where(known, doc, anchor), "doc_id": doc, "start": start, "count": count,
                                     "shift": shift, "hashes": packed}).to_batches(max_chunksize=50_000)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "anchor long, doc_id long, start long, count long, shift long, hashes binary")


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Where documents repeat ``window`` words that start earlier: doc_id, spans.

    "Earlier" is in a document with a smaller ``doc_id`` or further up in the same one.  Spans are
    structs (first, last) of word numbers, last exclusive, and may overlap.  Documents without
    repeats, or without an id, have no row.
    """
    def compare(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        known = np.array([not h for h in rows["hashes"]])
        single = later([rows["anchor"], known], np.arange(len(known)), rows["start"])  # all but an anchor's first row
        shared = ~known & np.isin(rows["anchor"], rows["anchor"][single & ~known])
        runs = {c: v[shared] for c, v in rows.items()}
        row = np.repeat(np.arange(len(runs["count"])), runs["count"])
        step = np.arange(len(row)) - np.repeat(np.cumsum(runs["count"]) - runs["count"], runs["count"])
        parts = np.frombuffer(b"".join(runs["hashes"]), np.uint16).reshape(-1, COMPARED // 16).astype(np.int64)
        hashes = sum(parts[:, i] << 16 * i for i in range(COMPARED // 16))
        at = runs["start"][row] + step
        again = later([hashes, runs["shift"][row] - step, runs["anchor"][row]], runs["doc_id"][row], at)
        on, size = stretches(again, row)
        first = np.r_[rows["start"][known], at[on]]
        return {"doc_id": np.r_[rows["doc_id"][known], runs["doc_id"][row[on]]], "first": first,
                "last": first + np.r_[rows["count"][known], size] + window - 1}

    runs = window_runs(docs, window).repartition("anchor")
    return spans_by_document(runs.mapInArrow(by_partition(compare), "doc_id long, first long, last long"))


def cut_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the text that is left (kept words, joined by one space)."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            out = []
            for text, cut in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = (text or b"").split()
                removed, kept = kept_parts(cut, len(words))
                out.append((len(words), sum(b - a for a, b in removed), b" ".join(w for a, b in kept for w in words[a:b])))
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                zip(*out) if out else ([], [], []), (pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "n_words", "n_removed", "kept"])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept binary")


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept text of every document, repeated passages removed.

    Windows are judged on the input, not on what is left.  Null and empty texts have no words;
    rows that repeat id and text are one document and stay alike; other columns are ignored.
    """
    return cut_passages(docs, repeated_passages(docs, window))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that start earlier."""
    out = without_repeated_passages(documents(spark, folder))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
