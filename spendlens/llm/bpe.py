"""Byte-pair encoding by a token automaton.

A BPE vocabulary is compiled to a deterministic automaton over tokens: its states are the last
token read, and an arc leads from token s to token t if BPE can leave t right behind s.  Every
merge (u, v) is a gadget that cuts arcs: once it applies, no output has a piece ending in u next
to a piece beginning with v.  A byte string has exactly one path of arcs that spells it, which is its
encoding; reading the labels of a path back gives the bytes again.
"""

from __future__ import annotations

import json
import marshal
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from threading import Timer

import numpy as np
import regex

from spendlens.llm.common import hand_back_memory

NEVER = 1 << 60
#: How byte-level vocabularies split text before merging (the published pattern).
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Text between places where white space follows something else; no split word crosses one.
#: (The control characters 28-31 are white space to Python but not to the split pattern.)
FRAGMENT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
START = None, ((b"", ()),)
#: States compiled by a task before it starts afresh.
KEPT_STATES = 400_000
#: Fragments whose encoding a task keeps; the store starts afresh beyond it.
KEPT = 100_000
#: How long a Python worker keeps an automaton that no task uses.
IDLE_SECONDS = 2.0
#: Bytes of the longest word that is read beside others, byte by byte; longer ones are read alone.
TOGETHER = 48


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """The automaton of one byte-level vocabulary file; also splits texts and encodes them whole."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the content of a tokenizer's JSON file."""
        spec, letters = json.loads(vocabulary), byte_letters()
        pre = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (spec["normalizer"] or pre.get("type") != "ByteLevel" or pre["add_prefix_space"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level vocabularies can be compiled")
        spell = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in added}
        self.ids = {spell(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.labels = {i: str(i) for i in self.bytes_of}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.starts = {t[:n] for t in self.ids for n in range(1, len(t))}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            u, v = map(spell, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[u], self.ids[v]
            self.merge_rank[pair] = rank
            self.parts.setdefault(self.ids[u + v], (rank, *pair))
        self.restart()
        self.kept: dict[str, list[int]] = {}
        self.sizes: dict[str, int] = {}

    def restart(self) -> None:
        """An empty table of transitions: only the start state is compiled.

        The transitions of a state lie in pages of 16 bytes each; page 0 holds those not compiled yet.  Each names the
        state after it and what it emits, a number in ``emitted``.
        """
        self.arcs: dict[int, bool] = {}
        self.states, self.number = [], {}
        self.emitted, self.emission, self.lengths = [], {}, np.zeros(0, np.int64)
        self.pages, self.rest = np.zeros((1024, 16), np.int32), np.zeros(1024, np.int32)
        self.to, self.out, self.used = np.full((1024, 16), -1, np.int32), np.zeros((1024, 16), np.int32), 1
        self.emit(())
        self.state(START)

    def border(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The pieces that begin (side 1) or end (side 2) a token while it is built.

        Each has the ranks of the merges that make it and use it up: the side on which a gadget can cut arcs.
        """
        pieces, used = [], NEVER
        while token in self.parts:
            made = self.parts[token]
            pieces.append((token, made[0], used))
            used, token = made[0], made[side]
        return [*pieces, (token, -1, used)]

    def arc(self, s: int, t: int) -> bool:
        """Whether the automaton has an arc from s to t; looked up once, then kept.

        A merge cuts it if both of its pieces lie at the border at the merge's turn.  Of two
        equal pairs BPE merges the left one first, hence the uneven comparisons.
        """
        known = self.arcs.get(s << 32 | t)
        if known is None:
            known, after = True, self.border(t, 1)
            for u, made_u, used_u in self.border(s, 2):
                for v, made_v, used_v in after:
                    rank = self.merge_rank.get((u, v), NEVER)
                    if made_u < rank < used_u and made_v < rank <= used_v:
                        known = False
            self.arcs[s << 32 | t] = known
        return known

    def step(self, state: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """The state after one more byte, and the tokens that no further byte can change.

        A state holds the last token settled and every way to go on: the start of a token not
        yet complete, with the tokens before it.  Just one way ends a complete token here.
        """
        settled, ways = state
        after = []
        for pending, tokens in ways:
            pending += bytes((byte,))
            t = self.ids.get(pending)
            if t is not None:
                last = tokens[-1] if tokens else settled
                if last is None or self.arc(last, t):
                    after.append((b"", (*tokens, t)))
            if pending in self.starts:
                after.append((pending, tokens))
        same = 0
        for column in zip(*(tokens for _, tokens in after)):
            if len(set(column)) > 1:
                break
            same += 1
        out = after[0][1][:same]
        ways = tuple((pending, tokens[same:]) for pending, tokens in after)
        settled = out[-1] if out else settled
        return (settled if any(not tokens for _, tokens in ways) else None, ways), out

    def emit(self, tokens: tuple[int, ...]) -> int:
        """The number of an emission; its length is the count that transitions carry."""
        found = self.emission.get(tokens)
        if found is None:
            found = self.emission[tokens] = len(self.emitted)
            self.emitted.append(tokens)
        return found

    def state(self, state: tuple) -> int:
        """The number of a state, with what it still has to emit if the word ends there."""
        packed = marshal.dumps(state, 2)  # a few bytes in place of many objects; equal states pack alike
        found = self.number.get(packed)
        if found is None:
            found = self.number[packed] = len(self.states)
            self.states.append(packed)
            if found == len(self.pages):
                self.pages, self.rest = longer(self.pages, 0), longer(self.rest, 0)
            self.rest[found] = self.emit(next(tokens for pending, tokens in state[1] if not pending))
        return found

    def compile(self, at: int, byte: int) -> None:
        """Add the transition of a state by a byte on its first use."""
        state, out = self.step(marshal.loads(self.states[at]), byte)
        to = self.state(state)
        page = self.pages[at, byte >> 4]
        if not page:
            if self.used == len(self.to):
                self.to, self.out = longer(self.to, -1), longer(self.out, 0)
            page = self.pages[at, byte >> 4] = self.used
            self.used += 1
        self.to[page, byte & 15], self.out[page, byte & 15] = to, self.emit(out)

    def read(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Read all words at once, a byte of each in turn: per step, positions of words and the numbers of what they emit."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        start, text = (np.cumsum(size) - size)[order], np.frombuffer(b"".join(words), np.uint8)
        at = np.zeros(len(words), np.int32)
        ending = np.cumsum(np.bincount(size, minlength=1)[::-1])[::-1]  # words of at least so many bytes
        for i in range(size.max(initial=0)):
            n = ending[i + 1]
            byte, now = text[start[:n] + i], at[:n]
            page = self.pages[now, byte >> 4]
            lacking = self.to[page, byte & 15] < 0
            if lacking.any():
                for key in np.unique(now[lacking].astype(np.int64) << 8 | byte[lacking]).tolist():
                    self.compile(key >> 8, key & 255)
                page = self.pages[now, byte >> 4]
            at[:n] = self.to[page, byte & 15]
            out = self.out[page, byte & 15]
            some = np.flatnonzero(out)
            yield order[some], out[some]
        yield order, self.rest[at]

    def read_alone(self, word: bytes) -> list[int]:
        """What one long word emits, in order."""
        at, found, moves = 0, [], {}
        for byte in word:
            move = moves.get((at, byte))
            if move is None:
                if self.to[self.pages[at, byte >> 4], byte & 15] < 0:
                    self.compile(at, byte)
                page = self.pages[at, byte >> 4]
                move = moves[at, byte] = int(self.to[page, byte & 15]), int(self.out[page, byte & 15])
            at, out = move
            if out:
                found.append(out)
        return [*found, int(self.rest[at])]

    def emissions(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What the fragments emit: positions of fragments, ascending, and numbers of emissions.

        A special token is an emission of its own.
        """
        if len(self.states) > KEPT_STATES:
            self.restart()
        words, owner, found, where = [], [], [], []
        special = self.special_split and self.special_split.search("\n".join(fragments))
        place = 0  # of a word among all: orders what is found
        for i, text in enumerate(fragments):
            if text.isalpha() or text[0] == " " and text[1:].isalpha():  # one word: nothing to split
                parts = (text,)
            elif special:
                parts = [w for k, part in enumerate(self.special_split.split(text)) for w in ([part] if k % 2 else SPLIT.findall(part))]
            else:
                parts = SPLIT.findall(text)
            for word in parts:
                data = word.encode()
                if special and word in self.special:
                    found.append((place, [self.emit((self.special[word],))]))
                elif len(data) > TOGETHER:
                    found.append((place, self.read_alone(data)))
                else:
                    words.append(data)
                    where.append(place)
                owner.append(i)
                place += 1
        where = np.array(where, np.int64)
        steps = [(where[w], out) for w, out in self.read(words)]
        steps += [(np.full(len(out), at), np.array(out, np.int32)) for at, out in found]
        at, out = map(np.concatenate, zip(*steps))
        order = np.argsort(at, kind="stable")
        return np.array(owner, np.int64)[at[order]], out[order]

    def learn(self, fragments: Iterable[str]) -> None:
        """Encode the fragments that aren't in the store yet."""
        wanted = set(fragments)
        if len(self.kept) > KEPT:
            self.kept = {f: self.kept[f] for f in wanted & self.kept.keys()}
        if new := list(wanted - self.kept.keys()):
            owner, out = self.emissions(new)
            found = [self.emitted[o] for o in out.tolist()]
            ends = np.cumsum(np.bincount(owner, minlength=len(new))).tolist()
            self.kept.update((f, list(chain.from_iterable(found[a:b]))) for f, a, b in zip(new, [0, *ends], ends))

    def measure(self, fragments: Iterable[str]) -> None:
        """Count the tokens of the fragments that aren't in the store yet, from the counts on their transitions alone."""
        wanted = set(fragments)
        if len(self.sizes) > KEPT:
            self.sizes = {f: self.sizes[f] for f in wanted & self.sizes.keys()}
        if new := list(wanted - self.sizes.keys()):
            owner, out = self.emissions(new)
            fresh = [len(tokens) for tokens in self.emitted[len(self.lengths):]]
            self.lengths = np.concatenate([self.lengths, np.array(fresh, np.int64)])
            self.sizes.update(zip(new, np.bincount(owner, self.lengths[out], len(new)).astype(np.int64).tolist()))

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of whole texts; strings of special tokens become those tokens."""
        parts = [FRAGMENT.findall(t) for t in texts]
        self.learn(chain.from_iterable(parts))
        return [list(chain.from_iterable(map(self.kept.__getitem__, p))) for p in parts]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the arcs of a path spell."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


def longer(array: np.ndarray, fill: int) -> np.ndarray:
    """The array with a quarter more rows, all holding ``fill``."""
    return np.concatenate([array, np.full_like(array[:len(array) // 4], fill)])


_compiled: dict[int, TokenAutomaton] = {}
_expiry: list[Timer] = []


def automaton(vocabulary: str) -> TokenAutomaton:
    """The compiled automaton of a vocabulary; a Python worker compiles it once for tasks that follow each other."""
    while _expiry:
        _expiry.pop().cancel()
    key = hash(vocabulary)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenAutomaton(vocabulary)
    return _compiled[key]


def forget() -> None:
    """Free the compiled automaton, and the memory that encoding left unused."""
    _compiled.clear()
    hand_back_memory()


def done() -> None:
    """A task has ended: free the automaton's memory for other work unless the next task asks for it soon."""
    timer = Timer(IDLE_SECONDS, forget)
    timer.daemon = True
    timer.start()
    _expiry.append(timer)
