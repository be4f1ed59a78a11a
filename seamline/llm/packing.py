"""Packing of tokenized documents into fixed-length training sequences.

Documents keep their order. The token stream of each partition may be cut after any
document, sentence or clause; dynamic programming picks the cuts for which padding plus a
penalty for every document cut short is smallest. With cut positions p and cost f,

    f[j] = min over i with p[j] - p[i] <= length of  f[i] + length - (p[j] - p[i]) + penalty[j]

so the best i is the minimum of f[i] + p[i] in a sliding window, which a monotone
queue yields in constant time. What is left at the end of a partition becomes
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from seamline.llm.frames import slices, table, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Padding tokens that it is worth to avoid one cut after a sentence, after a clause,
# or within one.
SENTENCE_PENALTY = 4
CLAUSE_PENALTY = 8
INNER_PENALTY = 24
# Text that runs on for more tokens than this without a mark may be cut at every such step.
INNER_STEP = 64
CACHED_WORDS = 1_000_000
JOINED_PARTS = 256

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
# The tokenizer always splits where letters end, and where they begin unless an apostrophe
# stands in the characters before them.
_PARTS = re.compile(r"[^\W\d_]+|(?:[\d_]|[^\w\s'])*'(?:[\d_]|[^\w\s])*[^\W\d_]*|(?:[\d_]|[^\w\s])+")
# White space to Python alone, and a letter whose lower case is not only letters.
_UNUSUAL = re.compile("[\x1c-\x1f\u0130]")


class WordTokenizer:
    """A tokenizer that splits texts into words, with the ids of known ones kept: words as white
    space separates them, and the parts that some of these consist of."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # What a cut after each token costs, -1 where none is offered.
        self.cut_penalty = np.full(self.tokenizer.get_vocab_size(), -1)
        for penalty, marks in ((CLAUSE_PENALTY, r"[,;:|)]+</w>$"), (SENTENCE_PENALTY, r"[.!?]+</w>$")):
            self.cut_penalty[[i for t, i in self.tokenizer.get_vocab().items() if re.search(marks, t)]] = penalty
        self.ends_word = np.zeros(len(self.cut_penalty), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, without special tokens."""
        unusual = {i: t for i, t in enumerate(texts) if _UNUSUAL.search(t)}
        split = [[] if i in unusual else
                 (t if unicodedata.is_normalized("NFC", t) else unicodedata.normalize("NFC", t)).split()
                 for i, t in enumerate(texts)]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        unseen = set(chain.from_iterable(split)).difference(self.words)
        parts = {w: _PARTS.findall(w) for w in unseen if not w.isalpha()}
        self._learn(unseen.difference(parts).union(*parts.values()).difference(self.words))
        self.words.update((w, b"".join([self.words[p] for p in ps])) for w, ps in parts.items() if len(ps) > 1)
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, ws)), "<u4") for ws in split]
        for i, found in zip(unusual, self._encode(list(unusual.values()))):
            ids[i] = found
        return ids

    def _learn(self, unseen: set[str]) -> None:
        """Keep the ids of ``unseen`` parts. Parts of letters alone are encoded many in one
        text, where a token that ends a word ends a part."""
        letters = [p for p in unseen if p.isalpha()]
        alone = list(unseen.difference(letters))
        groups = [letters[i:i + JOINED_PARTS] for i in range(0, len(letters), JOINED_PARTS)]
        for group, found in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = (np.flatnonzero(self.ends_word[found]) + 1).tolist()
            if len(ends) != len(group):
                alone += group
                continue
            ids = found.tobytes()
            self.words.update((p, ids[4 * a:4 * b]) for p, a, b in zip(group, [0, *ends], ends))
        self.words.update((p, found.tobytes()) for p, found in zip(alone, self._encode(alone)))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file; a Python worker loads it once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[int]:
    """The cuts of least cost among ``places`` (ascending, at most ``length`` apart,
    counted from 0), up to the best one within the last ``length`` tokens."""
    costs, came_from = [0], [-1]
    at = [0, *places.tolist()]
    best = deque([0])
    for j, (place, penalty) in enumerate(zip(at[1:], penalties.tolist()), 1):
        while at[best[0]] < place - length:
            best.popleft()
        came_from.append(best[0])
        # f[j] + p[j]; the queue holds these sums, smallest first.
        cost = costs[best[0]] + length + penalty
        costs.append(cost)
        while best and costs[best[-1]] >= cost:
            best.pop()
        best.append(j)
    # End where least is lost so far; what follows belongs to the next sequence.
    last = range(bisect_right(at, at[-1] - length), len(at))
    j, cuts = min(last, key=lambda j: costs[j] - at[j]), []
    while j > 0:
        cuts.append(at[j])
        j = came_from[j]
    return cuts[::-1]


class Packer:
    """Packs one partition's documents, a bounded number of tokens at a time."""

    def __init__(self, cut_penalty: np.ndarray, first_sequence: int, length: int = SEQUENCE_TOKENS,
                 tokens_at_once: int = 1 << 19):
        self.cut_penalty, self.sequence = cut_penalty, first_sequence
        self.length, self.tokens_at_once = length, tokens_at_once
        self.held: list[tuple[object, int, int, np.ndarray]] = []  # id, start, document's tokens, ids
        self.n_held = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple]:
        self.held.append((doc_id, 0, len(ids), ids))
        self.n_held += len(ids)
        if self.n_held >= self.tokens_at_once:
            yield from self._pack(choose_cuts(*self._places(), self.length))

    def finish(self) -> Iterator[tuple]:
        if not self.n_held:
            return
        cuts = choose_cuts(*self._places(), self.length)
        place = cuts[-1] if cuts else 0
        while rest := self.n_held - place:
            place += 1 << (min(rest, self.length).bit_length() - 1)
            cuts.append(place)
        yield from self._pack(cuts)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        penalty = np.zeros(self.n_held + 1, int)
        place = 0
        for _, _, _, ids in self.held:
            penalty[place + 1:place + len(ids)] = self.cut_penalty[ids[:-1]]
            place += len(ids)
        places = np.flatnonzero(penalty >= 0)
        for i in np.flatnonzero(np.diff(places) > INNER_STEP):
            penalty[places[i] + INNER_STEP:places[i + 1]:INNER_STEP] = INNER_PENALTY
        places = np.flatnonzero(penalty >= 0)[1:]
        return places, penalty[places]

    def _pack(self, cuts: list[int]) -> Iterator[tuple]:
        held, self.held = deque(self.held), []
        before = 0
        for cut in cuts:
            offset, room = 0, cut - before
            while room:
                doc_id, start, total, ids = held.popleft()
                piece, rest = ids[:room], ids[room:]
                yield (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), total, self.sequence, offset, piece)
                offset, room = offset + len(piece), room - len(piece)
                if len(rest):
                    held.appendleft((doc_id, start + len(piece), total, rest))
            self.sequence += 1
            before = cut
        self.held = list(held)
        self.n_held -= before


def _pack_partition(batches: Iterator[pa.RecordBatch], path: str, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    words = tokenizer(path)
    packer = Packer(words.cut_penalty, TaskContext.get().partitionId() << 36, length)
    names = [field.split()[0] for field in PIECES.split(", ")]

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        *numbers, ids = zip(*pieces)
        columns = [pa.array(c, pa.int64()) for c in numbers]
        if not with_ids:
            return pa.RecordBatch.from_arrays(columns, names)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
        return pa.RecordBatch.from_arrays([*columns, ids], [*names, "ids"])

    for batch in slices(batches, 128):
        pieces = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(texts_of(batch.column(1)))):
            pieces += packer.add(doc_id, np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4"))
        if pieces:
            yield rows(pieces)
    if pieces := list(packer.finish()):
        yield rows(pieces)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Where each part of each document lies in sequences of at most ``length`` tokens.

    One row per piece: the document, the tokens before the piece, its length and the
    CRC-32 of its ids, the document's tokens with the closing one, the sequence and
    the place in it; ``with_ids`` adds the ids themselves, so that the pieces of a sequence in
    the order of ``offset`` are what to train on. A null or empty text is one closing token. Documents stay in the
    order of their partition and are not shuffled; rows with the same id are packed
    each for itself. Document ids must be integers or null, and ``length`` a power of two."""
    return docs.select(id_col, text_col).mapInArrow(
        partial(_pack_partition, path=tokenizer_path, length=length, with_ids=with_ids),
        PIECES + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(table(spark, folder, "documents"), path)
