"""Remove byte strings that appeared before, by induced suffix sorting.

Documents are cut into runs of windows that share an anchor (see ``windows``).  Spark first names
equal runs, as induced sorting names equal substrings: of runs with one name all but the first
are repeats as a whole.  Where runs around one anchor differ, their suffixes are sorted: those
that start at the anchor first, with the lengths of the prefixes that neighbours share; the
order of each suffix further left is induced from its first byte and the rank of its successor.
Spark's shuffle keeps the tuples on disk, so a corpus of any size is sorted in bounded parts.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import by_partition, documents, group_ids, saved, unused
from spendlens.llm.windows import RollingHash, anchor_runs, kept_parts, later, spans_by_document

#: Bytes whose hash picks a window's anchor.
ANCHOR_BYTES = 16
#: Runs whose texts a task hands on together.
RUNS_AT_ONCE = 20_000


def runs_of_windows(docs: DataFrame, window: int) -> DataFrame:
    """One row per run of byte windows with one anchor: anchor, doc_id, start, count, shift and hashes.

    ``shift`` is the distance of the first window to the anchor, ``whole`` the hash of all bytes of
    the run, ``left`` and ``right`` those of the bytes beside the anchor.  A window holds the
    anchor and at least half of its other bytes on one side, so equal windows have ``left`` or ``right`` in common.  A run that repeats an earlier one of the same batch of documents has the
    shift -1 and is dealt out by its document, so common strings don't pile up in one task.
    """
    import pyarrow as pa

    short = min(ANCHOR_BYTES, window)
    half = (window - short + 1) // 2
    top = lambda h: (h >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def run(batches):
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if len(text or b"") >= window:
                    rolling = RollingHash(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1))
                    at = rolling.windows(short)
                    start, count, anchor = anchor_runs(at, window - short + 1)
                    parts.append((at[anchor].view(np.int64), np.full(len(start), doc_id), start, count, anchor - start,
                                  top(rolling.spans(start, start + count + window - 1)),
                                  top(rolling.spans(np.maximum(anchor - half, 0), anchor)),
                                  top(rolling.spans(anchor + short, np.minimum(anchor + short + half, len(text))))))
            if parts:
                anchor, doc, start, count, shift, whole, left, right = map(np.concatenate, zip(*parts))
                known = later([anchor, whole, left, right, count, shift], doc, start)
                yield from pa.table({"anchor": np.where(known, doc, anchor), "doc_id": doc, "start": start, "count": count,
                                     "shift": np.where(known, -1, shift),
                                     **{c: np.where(known, 0, v) for c, v in (("whole", whole), ("left", left), ("right", right))}}).to_batches(max_chunksize=50_000)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "anchor long, doc_id long, start long, count long, shift long, whole int, left int, right int")


def name_runs(rows: dict[str, np.ndarray], window: int) -> dict[str, np.ndarray]:
    """The runs that repeat an earlier one (``open`` false), and those that may share windows with others."""
    known = rows["shift"] < 0
    name = [rows[c] for c in ("whole", "left", "right", "count", "shift", "anchor")]
    again = known | later(name, rows["doc_id"], rows["start"])
    first = {c: v[~again] for c, v in rows.items()}
    sides = [group_ids(first["anchor"], first[c]) for c in ("left", "right")]
    shared = np.logical_or.reduce([np.bincount(g)[g] > 1 for g in sides])
    out = {c: np.r_[rows[c][again], first[c][shared]] for c in ("anchor", "doc_id", "start", "count", "shift")}
    return {"anchor": out["anchor"], "doc_id": out["doc_id"], "first": out["start"],
            "last": out["start"] + out["count"] + window - 1, "shift": out["shift"],
            "open": np.r_[np.zeros(again.sum(), bool), np.ones(shared.sum(), bool)]}


def sorted_repeats(rows: dict[str, np.ndarray], window: int) -> dict[str, np.ndarray]:
    """Windows that start earlier in another run with the same anchor, from the order of suffixes.

    A window that starts d bytes before the anchor is equal to another if the d bytes are and the
    ``window`` - d bytes from the anchor on.
    """
    # Suffixes at the anchors: sorted, with the prefix that each shares with the one before.
    right = np.array([t[s:s + window] for t, s in zip(rows["text"], rows["shift"])], f"S{window}")
    order = np.lexsort((right, rows["anchor"]))
    rows, right = {c: v[order] for c, v in rows.items()}, right[order].view(np.uint8).reshape(-1, window)
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
    # Suffixes further left, one byte at a time for all runs at once.
    ends = np.cumsum([len(t) for t in rows["text"]])
    line = np.frombuffer(b"".join(rows["text"]), np.uint8)
    at_anchor = ends - [len(t) for t in rows["text"]] + rows["shift"]
    rank = group_ids(rows["anchor"])
    found_row, found_step = [], []
    for d in range(int(rows["shift"].max()) + 1):
        if d:
            reach = np.flatnonzero(rows["shift"] >= d)
            byte = line[at_anchor[reach] - d].astype(np.int64)
            rank[reach] = np.unique(byte * len(rank) + rank[reach], return_inverse=True)[1]
        on = np.flatnonzero((rows["shift"] >= d) & (rows["shift"] - rows["count"] < d))
        same_right = np.r_[0, np.cumsum(common < window - d)]
        again = later([same_right[on], rank[on], rows["anchor"][on]], rows["doc_id"][on], rows["first"][on] + rows["shift"][on] - d)
        found_row.append(on[again])
        found_step.append(rows["shift"][on[again]] - d)
    row, step = np.concatenate(found_row), np.concatenate(found_step)
    order = np.lexsort((step, row))
    row, step = row[order], step[order]
    new = np.flatnonzero(np.r_[len(row) > 0, (np.diff(row) != 0) | (np.diff(step) != 1)][:len(row)])
    first = rows["first"][row[new]] + step[new]
    return {"doc_id": rows["doc_id"][row[new]], "first": first, "last": first + np.diff(np.r_[new, len(row)]) + window - 1}


def repeated_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Where documents repeat ``window`` bytes that start earlier: doc_id, spans.

    "Earlier" is in a document with a smaller ``doc_id`` or further up in the same one.  Spans are
    structs (first, last) of byte offsets, last exclusive, and may overlap.  Documents without
    repeats, or without an id, have no row.
    """
    import pyarrow as pa

    runs = runs_of_windows(docs, window).repartition("anchor").mapInArrow(
        by_partition(lambda rows: name_runs(rows, window)), "anchor long, doc_id long, first long, last long, shift long, open boolean")
    runs = saved(runs, "named-runs")
    spans = runs.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "shift")).alias("runs"))

    def texts_of(batches):
        names = ["anchor", "doc_id", "first", "count", "shift", "text"]
        for b in batches:
            every = ((r["anchor"], d.as_py(), r["first"], r["last"] - r["first"] - window + 1, r["shift"], text[r["first"]:r["last"]])
                     for d, t, runs in zip(b["doc_id"], b["text"], b["runs"]) for text in [t.as_py()] for r in runs.as_py())
            while rows := list(islice(every, RUNS_AT_ONCE)):  # runs overlap, so their texts take several times the batch
                yield pa.record_batch([*map(pa.array, zip(*rows))], names)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("text is not null")
    opened = (texts.join(spans, "doc_id").select("doc_id", "text", "runs")
              .mapInArrow(texts_of, "anchor long, doc_id long, first long, count long, shift long, text binary"))
    found = opened.repartition("anchor").mapInArrow(by_partition(lambda rows: sorted_repeats(rows, window)),
                                                    "doc_id long, first long, last long")
    return spans_by_document(found.unionByName(runs.where("not open").select("doc_id", "first", "last")))


def cut_strings(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed intervals) and the bytes ``kept``."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            out = []
            for text, cut in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                text = text or b""
                removed, kept = kept_parts(cut, len(text))
                out.append((len(text), sum(b - a for a, b in removed), len(removed), b"".join(text[a:b] for a, b in kept)))
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                zip(*out) if out else ([],) * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept bytes of every document, repeats removed.

    Strings are judged on the input, not on what is left, and never cross documents.  Null and
    empty texts have no bytes; rows that repeat id and text are one document and stay alike;
    other columns are ignored.
    """
    return cut_strings(docs, repeated_strings(docs, window))


def cut_documents(docs: DataFrame, window: int = 100) -> DataFrame:
    """``docs`` with repeated strings cut from their texts; a character is cut whole or not at all.

    Every row stays, with its other columns whatever their names.  Null texts and rows without an id stay as they are;
    rows that repeat id and text are one document and are cut alike.
    """
    import pyarrow as pa

    names = docs.columns

    def whole(text: bytes, at: int) -> bool:
        return at >= len(text) or text[at] & 0xC0 != 0x80

    def cut(text: str | None, spans: list[dict] | None) -> str | None:
        if not spans or text is None:
            return text
        data = text.encode()
        removed, _ = kept_parts(spans, len(data))
        out, at = [], 0
        for a, b in removed:
            while not whole(data, a):
                a += 1
            while not whole(data, b):
                b -= 1
            out.append(data[at:a])
            at = b
        return b"".join([*out, data[at:]]).decode()

    def run(batches):
        for b in batches:
            texts = pa.array(map(cut, b["text"].to_pylist(), b[mark].to_pylist()), pa.string())
            yield pa.record_batch([texts if c == "text" else b[c] for c in names], names)
    key, mark = unused(docs, "cut_id"), unused(docs, "strings_to_cut")
    spans = repeated_strings(docs, window).select(F.col("doc_id").alias(key), F.col("spans").alias(mark))
    return docs.join(spans, docs["doc_id"] == F.col(key), "left").drop(key).mapInArrow(run, docs.schema)


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    out = without_repeated_strings(documents(spark, folder))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
