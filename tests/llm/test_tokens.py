import os
import random
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import tokens
from spendlens.llm.bpe import automaton
from tests.llm.helpers import docs, table


@pytest.fixture(scope="module")
def content():
    return tokens.vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


PIECES = ["a", "aa", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "é", "ß", "中", "🙂", "'s", "'ll", "1", "٣", "ⅷ", "!", "...",
          "<|endoftext|>", "<|endof", "\x00"]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=30), st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text("ab ", max_size=60)))
def test_encodes_and_decodes_as_the_library(content, library, text):
    model = automaton(content)
    ids = library.encode(text, add_special_tokens=False).ids
    assert model.encode(text) == ids
    assert model.decode(ids).decode(errors="replace") == library.decode(ids, skip_special_tokens=False)
    for chunk in (1, 3, 7):
        assert tokens.counts(model, [text, "", text], chunk) == [len(ids), 0, len(ids)]


def test_tables(spark, content, library):
    rng = random.Random(4)
    texts = [None, "", "<|endoftext|>x", " ".join(rng.choice(["word", "Wörter", "x" * 90, "\n", ""]) for _ in range(60_000))]
    rows = docs(spark, list(enumerate(texts))).withColumn("ids", F.lit("clash"))
    counted, trips = table(tokens.token_counts(rows, content)), table(tokens.round_trip(rows, content))
    back = table(tokens.decoded(tokens.encoded(rows, content), content))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert counted[i][1:] == (len((text or "").encode()), len(ids), len(ids) > 1024)
        assert trips[i][1:] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
        assert back[i].text == (text or "")
    assert tokens.token_counts(rows.limit(0), content).count() == 0


def test_replaced_tables_change_nothing(content, library, monkeypatch):
    from spendlens.llm import bpe
    monkeypatch.setattr(bpe, "KEPT_STATES", 7)
    monkeypatch.setattr(bpe, "KEPT", 3)
    text = "Unbelievable reinterpretations, 12345 naïve façades; tokenisation\n\n  indented words again and again " * 3
    model = bpe.TokenAutomaton(content)
    assert model.encode(text) == library.encode(text, add_special_tokens=False).ids
    assert [model.encode(w) for w in text.split()] == [library.encode(w).ids for w in text.split()]
    assert len(model.states) < len(bpe.TokenAutomaton(content).states) + 200


def test_idle_automaton_is_freed(content, monkeypatch):
    from spendlens.llm import bpe
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.2)
    model = bpe.automaton(content)
    bpe.done()
    assert bpe.automaton(content) is model  # the next task came in time
    time.sleep(0.5)
    assert bpe.automaton(content) is model  # and is still at work
    bpe.done()
    time.sleep(0.5)
    assert not bpe._compiled


def test_idle_worker_hands_memory_back(content, monkeypatch):
    from spendlens.llm import bpe
    used = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.2)
    bpe.automaton(content)
    parts = [bytearray(10_000) for _ in range(20_000)]
    last = parts[-1]  # keeps the memory below it from going back by itself
    full = used()
    del parts
    bpe.done()
    time.sleep(1)
    assert len(last) and used() < full - 150
