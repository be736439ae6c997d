"""Unigram vocabularies and the lattices of all their segmentations of a text.

No piece holds a word-start mark after another character, so a text's lattice
is a chain of independent lattices, one for each run of marks with the word
after it (a unit). Equal units of a slice of texts share one lattice, and the
lattices of all distinct units are built and solved together with NumPy.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

#: Appended to a model file, these bytes set its trainer's model type to unigram.
UNIGRAM_TYPE = b"\x12\x02\x18\x01"
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
UNIT = re.compile("▁+[^▁]*|[^▁]+")


def varint(data: bytes, at: int) -> tuple[int, int]:
    """(number, position after it) of a variable-length integer in a model file."""
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value, at


def unigram_model(ranked: bytes) -> bytes:
    """A merge-based model file as a unigram one: log-probabilities by Zipf's law take the place of merge ranks.

    The file is a list of length-prefixed fields. Field 1 is a piece: its
    length-prefixed text, then after the byte 0x15 its score as a 32-bit float.
    """
    fields, at = [], 0
    while at < len(ranked):
        (tag, start) = varint(ranked, at)
        (size, start) = varint(ranked, start)
        fields.append((tag >> 3, at, start, start + size))
        at = start + size
    n = sum(number == 1 for number, *_ in fields)
    total = math.log(sum(1 / (r + 1) for r in range(n)))
    out = []
    for number, at, start, end in fields:
        field = bytearray(ranked[at:end])
        if number == 1:
            length, text = varint(ranked, start + 1)
            score = text + length - at
            (rank,) = struct.unpack_from("<f", field, score + 1)
            struct.pack_into("<f", field, score + 1, -math.log(1 + min(-rank, n)) - total)
        out.append(bytes(field))
    return b"".join(out) + UNIGRAM_TYPE


def divided(text: str, by: str) -> str | None:
    """A normalized text with the character ``by`` between its units; None without units."""
    if "▁▁" in text or text[:1] != "▁":
        return by.join(UNIT.findall(text)) or None
    return text.replace("▁", by + "▁")[1:]  # much faster, and right without runs of marks


class PrefixTree:
    """Finds the pieces of two or more characters at all positions of a text together, one character a step.

    The tree's branches are in a hash table: the key is a node with a
    character, the value the node that it leads to. Node 0 means that there is none.
    """

    def __init__(self, pieces: dict[str, int]):
        nodes = {prefix: 0 for piece in pieces for prefix in (piece[:n] for n in range(1, len(piece) + 1))}
        nodes = {prefix: i for i, prefix in enumerate(nodes, 1)}
        self.roots = np.zeros(0x110000, np.int32)
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.piece[[nodes[piece] for piece in pieces]] = list(pieces.values())
        self.branches = np.zeros(len(nodes) + 1, bool)
        branches = {}
        for prefix, node in nodes.items():
            if len(prefix) == 1:
                self.roots[ord(prefix)] = node
            else:
                branches[nodes[prefix[:-1]] << 21 | ord(prefix[-1])] = node
        keys, to = np.array(list(branches), np.int64), np.array(list(branches.values()), np.int32)
        self.branches[keys >> 21] = True
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys, self.to = np.zeros(1 << self.bits, np.int64), np.zeros(1 << self.bits, np.int32)
        slot, left = self.slots(keys), np.arange(len(keys))
        while len(left):  # a key whose slot is taken goes to the next one
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
        self.to[slot] = to

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def follow(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        keys = node.astype(np.int64) << 21 | code
        slot = self.slots(keys)
        found = self.keys[slot]
        other = np.flatnonzero((found != keys) & (found != 0))
        while len(other):
            slot[other] = (slot[other] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[other]]
            other = other[(found != keys[other]) & (found != 0)]
        return self.to[slot]

    def matches(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(start, piece) of the pieces of 2, 3, ... characters. The last character must be in no piece."""
        node = self.roots[codes]
        start = np.flatnonzero(node).astype(np.int32)
        node, size = node[start], 1
        while len(start):
            node = self.follow(node, codes[start + size])
            size += 1
            piece = self.piece[node]
            whole = piece >= 0
            yield start[whole], piece[whole]
            more = self.branches[node]
            start, node = start[more], node[more]


class Vocabulary:
    """The pieces of a unigram SentencePiece model with their scores, and ways to find them."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        self.pieces = [sp.id_to_piece(i) for i in ids]
        self.scores = np.array([sp.get_score(i) for i in ids])
        self.lengths = np.array([len(p) for p in self.pieces], np.int32)
        self.unknown_id = sp.unk_id()
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(sp.is_byte, ids)) else [])
        self.scores[self.unknown_id] = self.scores[plain].min() - UNKNOWN_PENALTY
        self.single = np.full(0x110000, self.unknown_id, np.int32)
        for i in plain:
            if len(self.pieces[i]) == 1:
                self.single[ord(self.pieces[i])] = i
        self.longer = {self.pieces[i]: i for i in plain if len(self.pieces[i]) > 1}
        used = set(chain.from_iterable(self.pieces[i] for i in plain))
        self.separator = next(c for c in map(chr, range(1, 0x10000)) if c not in used)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i in self.longer.items():
            found.add_word(piece, i)
        found.make_automaton()
        return found

    @cached_property
    def tree(self) -> PrefixTree:
        return PrefixTree(self.longer)

    def units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """(units of each text, the distinct unit at each place of all texts in turn, distinct units)."""
        found = self.processor.normalize(texts) if texts else []
        by = next(c for c in map(chr, range(1, 0xD800)) if not any(c in t for t in found))
        units = pc.split_pattern(pa.array([divided(t, by) for t in found], pa.string()), by)
        counts = pc.fill_null(pc.list_value_length(units), 0).to_numpy().astype(np.int64)
        distinct = units.flatten().dictionary_encode()
        return counts, distinct.indices.to_numpy().astype(np.int64), distinct.dictionary.to_pylist()


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file, built once in each worker."""
    return Vocabulary(model)


@dataclass
class Edges:
    """Pieces that match in the units, as edges between character positions of their joined text.

    They are in order of their end, then of their start.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    n_ids: np.ndarray
    first: np.ndarray  # position where each unit starts
    last: np.ndarray  # position where each unit ends
    text: str

    @property
    def nodes(self) -> int:
        return len(self.text) + 1


def by_automaton(vocab: Vocabulary, text: str, codes: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, piece) of all edges by an Aho-Corasick automaton."""
    matches = vocab.automaton.iter(text) if len(vocab.automaton) else ()
    found = np.fromiter(chain.from_iterable(matches), np.int32)
    end, piece = found[0::2] + 1, found[1::2]
    places = np.searchsorted(end, alone + 1, side="right")
    start = np.insert(end - vocab.lengths[piece], places, alone)
    return start, np.insert(end, places, alone + 1), np.insert(piece, places, vocab.single[codes[alone]])


def by_tree(vocab: Vocabulary, text: str, codes: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same edges in the same order by a prefix tree, which takes less time for each match."""
    by_size = [(alone, vocab.single[codes[alone]]), *vocab.tree.matches(codes)]
    ending = np.zeros(len(text) + 1, np.int32)
    for size, (at, _) in enumerate(by_size, 1):
        ending[at + size] += 1
    place = np.cumsum(ending, dtype=np.int32) - ending
    end = np.repeat(np.arange(len(ending), dtype=np.int32), ending)
    start, piece = np.empty_like(end), np.empty_like(end)
    for size, (at, found) in reversed([*enumerate(by_size, 1)]):
        to = place[at + size]
        start[to], piece[to] = at, found
        place[at + size] += 1
    return start, end, piece


def edges(vocab: Vocabulary, units: list[str], find: Callable = by_automaton) -> Edges:
    """All vocabulary matches in the units; a character that no piece covers alone gets an unknown edge."""
    text = vocab.separator.join(units) + vocab.separator
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    last = np.cumsum(sizes + 1) - 1
    first = last - sizes
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
    alone = np.ones(len(text), bool)
    alone[last] = False
    alone = np.flatnonzero(alone).astype(np.int32)
    start, end, piece = find(vocab, text, codes, alone)
    n_ids = np.ones(len(piece), np.int8)
    unknown = np.flatnonzero(piece == vocab.unknown_id)
    if len(vocab.byte_ids) and len(unknown):
        n_ids[unknown] = [len(text[i].encode("utf-8", "replace")) for i in start[unknown].tolist()]
    return Edges(start, end, piece, n_ids, first, last, text)


def by_distance(distance: np.ndarray) -> list[np.ndarray]:
    """Positions of each distance, from the smallest, in their given order."""
    short = distance.astype(np.uint16) if distance.max(initial=0) < 65536 else distance
    order = np.argsort(short, kind="stable")
    return [at for at in np.split(order, np.cumsum(np.bincount(distance))[:-1]) if len(at)]


def groups(key: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
