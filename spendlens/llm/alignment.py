"""Align the tokens of two vocabularies over the same texts.

Every token is an interval of bytes.  The intervals of both tokenizers are sorted by start, and a new group
begins where a start reaches the furthest end so far: there, both tokenizers had finished a token.  A token
of one and a token of the other are linked where their intervals overlap; how often a pair of ids is linked in the
whole corpus tells which tokens stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.bpe import byte_letters
from spendlens.llm.common import documents, saved, slices

#: How the byte-level vocabulary splits text (the published pattern, written so that it never backtracks far).
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read on the driver; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Lists:
    """Short lists by number, in one array, so that those of many numbers are joined in one step."""

    def __init__(self, size: list[int] | np.ndarray, flat: np.ndarray):
        self.size, self.flat = np.asarray(size, np.int64), flat
        self.start = np.cumsum(self.size) - self.size

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        place = np.cumsum(size) - size
        return self.flat[np.repeat(self.start[numbers] - place, size) + np.arange(size.sum())]


def spelling(entries: list[bytes]) -> Lists:
    return Lists([len(e) for e in entries], np.frombuffer(b"".join(entries), np.uint8))


def flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists behind each other, and how long each is."""
    size = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, size.sum()), size


class ByteLevel:
    """A byte-level vocabulary (JSON); texts get a space in front, special strings are plain text."""

    def __init__(self, content: bytes):
        import json

        import tiktoken
        spec, letters = json.loads(content), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        entries = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            entries[i] = token
        self.spelling = spelling(entries)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has."""
        return flat([self.model.encode_ordinary(" " + t) for t in texts])


class Pieces:
    """A sentence-piece vocabulary; the model itself puts a space in front."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=content)
        self.spelling = spelling([
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat(self.model.encode(texts, num_threads=1))


def align(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of every A and of every B token, and the linked tokens (positions in A and in B).

    The sizes are those of two splits of the same bytes.  An overlap begins where the later of its two tokens does,
    so every start gives one link: the tokens last begun on both sides.
    """
    end = np.concatenate([np.cumsum(size_a), np.cumsum(size_b)])
    start = end - np.concatenate([size_a, size_b])
    from_b = np.arange(len(end)) >= len(size_a)
    order = np.lexsort((from_b, start))
    start, reach = start[order], np.maximum.accumulate(end[order])
    group = np.empty(len(end), np.int64)
    group[order] = np.cumsum(np.concatenate([[0], start[1:] >= reach[:-1]])) if len(end) else 0
    both = np.flatnonzero(np.append(start[1:] != start[:-1], True)) if len(end) else order
    begun_b = np.cumsum(from_b[order])[both]
    return group[:len(size_a)], group[len(size_a):], both - begun_b, begun_b - 1


def aligned_texts(texts: list[str], a: ByteLevel, b: Pieces, labels: Lists) -> dict[str, np.ndarray | list]:
    """Tokens, groups and links of some texts, as columns with one entry a text; links of one id pair are counted together."""
    n = len(texts)
    ids, sizes, owner = [], [], []
    for side in (a, b):
        found, many = side.encode(texts)
        ids.append(found)
        sizes.append(side.spelling.size[ids[-1]])
        owner.append(np.repeat(np.arange(n), many))
    # A text counts if both lists of tokens spell it, with the space in front.
    plain = [(" " + t).encode() if t else b"" for t in texts]
    size = np.fromiter(map(len, plain), np.int64, n)
    good = (size > 0) & np.logical_and(*(np.bincount(o, s, n) == size for o, s in zip(owner, sizes)))
    for _ in range(2):  # first drop texts of another length, then those with other bytes
        mine = [good[o] for o in owner]
        ids, sizes, owner = ([x[m] for x, m in zip(c, mine)] for c in (ids, sizes, owner))
        size = np.where(good, size, 0)
        given = np.frombuffer(b"".join(p for p, g in zip(plain, good) if g), np.uint8)
        wrong = (a.spelling(ids[0]) != given) | (b.spelling(ids[1]) != given)
        if not wrong.any():
            break
        good &= np.bincount(np.repeat(np.arange(n), size), wrong, n) == 0
    group_a, group_b, at_a, at_b = align(*sizes)
    # Tokens in the order of their groups, A before B, each with the sign that follows it.
    group, side, text = np.concatenate([group_a, group_b]), np.repeat([0, 1], [len(ids[0]), len(ids[1])]), np.concatenate(owner)
    order = np.argsort(group * 2 + side, kind="stable")
    group, side, text = group[order], side[order], text[order]
    same = lambda x: np.append(x[1:] == x[:-1], False)[:len(x)]
    sign = np.select([~same(text), ~same(group), ~same(side)], [3, 2, 1], 0)
    numbers = sign * (len(labels.size) // 4) + np.concatenate(ids)[order]
    written = labels(numbers).tobytes()
    cut = np.concatenate([[0], np.cumsum(np.bincount(text, labels.size[numbers], n).astype(np.int64))])
    pair, times = np.unique((owner[0][at_a] << 40) | (ids[0][at_a] << 20) | ids[1][at_b], return_counts=True)
    return {"n_a": np.bincount(owner[0], minlength=n), "n_b": np.bincount(owner[1], minlength=n),
            "n_groups": np.bincount(text[~same(group)], minlength=n), "n_links": np.bincount(owner[0][at_a], minlength=n),
            "groups": [written[i:j] for i, j in zip(cut, cut[1:])],
            "pairs": np.bincount(pair >> 40, minlength=n), "a": pair >> 20 & 0xFFFFF, "b": pair & 0xFFFFF, "times": times}


_models: dict[int, tuple] = {}


def models(a: bytes, b: bytes) -> tuple[ByteLevel, Pieces, Lists]:
    """Both vocabularies, built once by a Python worker, and all ids in decimal with the signs that may follow them."""
    key = hash((a, b))
    if key not in _models:
        _models.clear()
        sides = ByteLevel(a), Pieces(b)
        most = max(len(s.spelling.size) for s in sides)
        _models[key] = *sides, spelling([f"{i}{sign}".encode() for sign in (",", "|", ";", "") for i in range(most)])
    return _models[key]


def alignments(docs: DataFrame, a: bytes, b: bytes, groups: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Every whole text encoded by both vocabularies: doc_id, n_a, n_b, n_groups, n_links, groups, pairs.

    ``groups`` lists the ids, A before B, as ``a1,a2|b1;a3|b2``, passed through the given function; ``pairs`` has
    the linked ids and how often the text links them (array of a, b, times).  Texts that are null or empty, or
    that a vocabulary can't spell exactly, have no tokens; every row gives one row, repeated rows included, and other columns are
    ignored.  ``a`` is a byte-level vocabulary's content, ``b`` a sentence-piece model's.
    """
    import pyarrow as pa
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = models(a, b)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"].to_pylist()):
                c = aligned_texts(texts, *both)
                ends = np.concatenate([[0], np.cumsum(c["pairs"])]).astype(np.int32)
                linked = pa.StructArray.from_arrays([pa.array(c[k].astype(np.int32)) for k in ("a", "b", "times")], fields=list(pair))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(at, len(texts)),
                    **{k: pa.array(c[k].astype(np.int64)) for k in ("n_a", "n_b", "n_groups", "n_links")},
                    "groups": pa.array([groups(g) if g else "" for g in c["groups"]], pa.string()),
                    "pairs": pa.ListArray.from_arrays(pa.array(ends), linked)})
                at += len(texts)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                 "n_links long, groups string, pairs array<struct<a:int,b:int,times:int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: a, b, links, and best (no id of A has more links with b)."""
    counts = (aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.times").alias("links")))
    # A window holds the partners of one id, at most a vocabulary.
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def alignment_report(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """How well the two vocabularies agree on every text: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_best`` are the links whose id pair is the commonest of its B id in the corpus, ties included;
    ``count_sum`` adds up the corpus-wide links of the pair over the text's links.  Odd rows: see ``alignments``.
    """
    digest = lambda g: sha256(g).hexdigest()
    each = saved(alignments(docs, a, b, digest).withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = each.select("row", F.explode("pairs").alias("p")).select("row", "p.*")
    # The counts have one row a pair, so hashing them never meets a hot key.
    met = links.join(pair_counts(each).hint("shuffle_hash"), ["a", "b"])
    sums = met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    return each.join(sums, "row", "left").select(
        F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-level and the sentence-piece vocabulary aligned over all documents."""
    return alignment_report(documents(spark, folder), vocabulary_bytes("byte_bpe_50k.json"), vocabulary_bytes("piece_bpe_32k.model"))
