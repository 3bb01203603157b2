import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendlens.llm import alignment
from spendlens.llm.bpe import byte_letters
from tests.llm.helpers import docs, table


@pytest.fixture(scope="module")
def contents():
    return alignment.vocabulary_bytes("byte_bpe_50k.json"), alignment.vocabulary_bytes("piece_bpe_32k.model")


def spelled(text):
    """(id, start, end) of the tokens of both libraries; none if they don't spell the text."""
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ids_a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = second.encode(text or "")
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    out = []
    for ids, spell in ((ids_a, lambda i: bytes(letters[c] for c in first.id_to_token(i))), (ids_b, lambda i: piece(second.id_to_piece(i)))):
        tokens, at = [], 0
        for i in ids:
            tokens.append((i, at, at + len(spell(i))))
            at = tokens[-1][2]
        if not text or b"".join(map(spell, ids)) != (" " + text).encode():
            return [], []
        out.append(tokens)
    return out


def plain(texts):
    """Groups and links of every text, from all pairs of its tokens."""
    every, corpus = {}, Counter()
    for i, text in texts:
        a, b = spelled(text)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        inside = lambda tokens, low, high: ",".join(str(t) for t, s, e in tokens if low <= s and e <= high)
        groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends)]
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        corpus.update(links)
        every[i] = a, b, groups, links
    top = {y: max(n for (_, z), n in corpus.items() if z == y) for _, y in corpus}
    return {i: (i, len(a), len(b), len(g), len(links), sum(corpus[p] == top[p[1]] for p in links), sum(corpus[p] for p in links),
                sha256(";".join(g).encode()).hexdigest() if g else "") for i, (a, b, g, links) in every.items()}


def test_matches_all_pairs_of_tokens(spark, contents):
    texts = [None, "", " ", "Unbelievable tokenisation of naïve façades!", "the cat, the dog and the catalogue", "  two  spaces\t\nand tabs\r\n",
             "<|endoftext|> </s> <0x41>", "中文字 🙂🙂 \x00", "▁ can't be spelled", "the cat, the dog and the catalogue", "é ﬁ", "x" * 300]
    rows = list(enumerate(texts))
    frame = docs(spark, rows).selectExpr("*", "1 as a", "2 as row", "'x' as pairs")
    assert {i: tuple(r) for i, r in table(alignment.alignment_report(frame, *contents)).items()} == plain(rows)


def test_long_texts_and_slices(contents):
    both = alignment.models(*contents)
    texts = [" " * 300_000 + "x", "word " * 100_000, "", "▁", "a b"]
    whole = alignment.aligned_texts(texts, *both)
    for i, t in enumerate(texts):
        alone = alignment.aligned_texts([t], *both)
        assert all(whole[k][i] == alone[k][0] for k in ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs"))


def test_empty_table(spark, contents):
    assert alignment.alignment_report(docs(spark, []), *contents).count() == 0
