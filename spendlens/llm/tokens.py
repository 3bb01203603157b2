"""Count, encode and decode tokens of whole documents with the compiled token automaton."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bpe import FRAGMENT, TokenAutomaton, automaton, done
from spendlens.llm.common import documents, hand_back_memory, slices

#: Characters in one chunk of a text.
CHUNK = 1 << 12
#: Rows whose texts are turned into Python strings at once.
ROWS = 500


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    The driver reads it and ships it with the job, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def chunk_maps(model: TokenAutomaton, chunks: list[str]) -> list[tuple[str, int | None, str]]:
    """What each chunk does to the transducer, whatever came before it: (head, count, tail).

    The transducer is back in its start state wherever white space follows something else.  The
    head up to the first such place still belongs to the word that the last chunk left open, the
    tail after the last one is left open in turn, and ``count`` tokens are emitted between them.
    A chunk without such a place is all head, with no count.
    """
    parts = [FRAGMENT.findall(c) or [""] for c in chunks]
    model.measure(f for p in parts for f in p[1:-1])
    return [(p[0], sum(map(model.sizes.__getitem__, p[1:-1])), p[-1]) if len(p) > 1 else (p[0], None, "") for p in parts]


def size(model: TokenAutomaton, text: str) -> int:
    """Tokens of a text between two places where the transducer starts afresh."""
    parts = FRAGMENT.findall(text)
    if any(p not in model.sizes for p in parts):
        model.measure(parts)
    return sum(map(model.sizes.__getitem__, parts))


def compose(model: TokenAutomaton, a: tuple, b: tuple) -> tuple:
    """The map of two neighbouring chunks from their maps; associative."""
    if a[1] is None:
        return (a[0] + b[0], *b[1:])
    if b[1] is None:
        return a[0], a[1], a[2] + b[0]
    return a[0], a[1] + size(model, a[2] + b[0]) + b[1], b[2]


def counts(model: TokenAutomaton, texts: list[str], chunk: int = CHUNK) -> list[int]:
    """Tokens of whole texts: the maps of their chunks, composed in pairs until one is left of each text."""
    cut = [[t[i:i + chunk] for i in range(0, len(t), chunk)] or [""] for t in texts]
    found = iter(chunk_maps(model, [c for chunks in cut for c in chunks]))
    maps = [[next(found) for _ in chunks] for chunks in cut]
    while any(len(m) > 1 for m in maps):
        # All words that a cut ran through are counted at once.
        model.measure(f for m in maps for a, b in zip(m[::2], m[1::2]) for f in FRAGMENT.findall(a[2] + b[0]))
        maps = [[compose(model, *m[i:i + 2]) if i + 1 < len(m) else m[i] for i in range(0, len(m), 2)] for m in maps]
    model.measure(f for (head, _, tail), in maps for x in (head, tail) for f in FRAGMENT.findall(x))
    return [size(model, head) + (inner or 0) + size(model, tail) for (head, inner, tail), in maps]


def per_text(docs: DataFrame, content: str, schema: str, rows: Callable[[TokenAutomaton, list[str]], list[tuple]]) -> DataFrame:
    """``rows`` of the texts beside their doc_ids; a null text is empty."""
    import pyarrow as pa
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(content)
        for part in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            at = 0
            for texts in slices(part["text"].to_pylist()):
                # The compiled tables hold many objects and no garbage: keep the collector off them.
                gc.disable()
                found = rows(model, texts)
                gc.freeze()
                gc.enable()
                yield pa.record_batch([part["doc_id"].slice(at, len(texts)), *map(pa.array, zip(*found))], ["doc_id", *names])
                at += len(texts)
                del found
                hand_back_memory()
        done()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def token_counts(docs: DataFrame, content: str, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Null and empty texts have no tokens; every row gives one row, repeated rows included; other
    columns are ignored.  ``content`` is a byte-level vocabulary (see ``vocabulary``).
    """
    counted = per_text(docs, content, "n_bytes long, n_tokens long",
                       lambda model, texts: [(len(t.encode()), n) for t, n in zip(texts, counts(model, texts))])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encoded(docs: DataFrame, content: str) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, ids (array of int) and intact.

    ``intact`` tells whether the ids decode to the same text.  Null texts have no ids; every row gives one row,
    repeated rows included; other columns are ignored.
    """
    def rows(model: TokenAutomaton, texts: list[str]) -> list[tuple]:
        return [(len(ids), np.array(ids, np.int32), model.decode(ids) == text.encode()) for ids, text in zip(model.encode_all(texts), texts)]
    return per_text(docs, content, "n_tokens long, ids array<int>, intact boolean", rows)


def decoded(ids: DataFrame, content: str) -> DataFrame:
    """Texts of encoded documents: doc_id, text.  Bytes that aren't UTF-8 become U+FFFD; null ids, ''."""
    import pyarrow as pa

    def run(batches):
        model = automaton(content)
        for batch in batches:
            texts = [model.decode(i or []).decode(errors="replace") for i in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})
        done()
    return ids.select("doc_id", "ids").mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, text string")


def digests(model: TokenAutomaton, ids: list[int]) -> tuple[int, str, str]:
    """Token count, and SHA-256 of the ids (decimal, joined by commas) and of the decoded text."""
    listed = ",".join(map(model.labels.__getitem__, ids))
    back = model.decode(ids).decode(errors="replace")
    return len(ids), sha256(listed.encode()).hexdigest(), sha256(back.encode()).hexdigest()


def round_trip(docs: DataFrame, content: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Null texts are empty; every row gives one row, repeated rows included; other columns are ignored.
    """
    return per_text(docs, content, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda model, texts: [digests(model, ids) for ids in model.encode_all(texts)])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with those over 1,024 tokens marked."""
    return token_counts(documents(spark, folder), vocabulary())


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents encoded and decoded again."""
    return round_trip(documents(spark, folder), vocabulary())
