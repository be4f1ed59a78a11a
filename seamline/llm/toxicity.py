"""Toxicity scores that see through disguised spelling.

Abusive words are often written with digits, signs, gaps or stretched letters. Such a
spelling is read as a lattice of the letters that each sign may stand for, and a
Viterbi search finds the reading that a character model of the corpus finds most
likely. In a row of short pieces the search also chooses which gaps divide words, by how
common the words are in the corpus; longer pieces are put together where they make up a
word of the corpus that is likelier than the pieces. The restored words are then compared
with evidence from labelled documents: how much more often a word, or the start of one,
occurs in toxic texts. A logistic model turns the strongest evidence of a text into a
probability.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.frames import free_name, slices, stored, table, texts_of
from seamline.llm.labels import fold, labelled_texts

FOLDS, HELD_OUT = 4, 2
TOXIC_FROM = 0.3
# Words are counted in portions of about this many different ones.
COUNTED_WORDS = 400_000
# So many tokens are remembered at a time. Frequent ones are soon learnt again.
CACHED_WORDS = 100_000
# Texts of about so many characters are hashed together.
TAKEN_TOGETHER = 100_000
# The features of words that cost less, about one in 160,000, are remembered.
KEPT_COST = 12.0
BUCKETS = 1 << 18

# Letters that digits and signs stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
FILLERS = frozenset(".-_*'~^`´·,:;/\\#%&=\"!|$+")
LOOKALIKE_COST = 1.0
# Costs of reading over a gap and of a word that is not in the vocabulary.
JOIN_COST = 0.5
UNKNOWN_COST = 4.0
# Pieces that cost less, about one word in a thousand, are words; a row is searched if it holds any other.
COMMON_COST = 7.0
# A word is known if it is at least one in so many words of all texts; rarer ones are judged by their letters.
KNOWN_IN = 1_000_000
LONGEST_WORD = 24
READINGS = 64
# Rows of pieces up to this length are remembered with their reading.
CACHED_LENGTH = 40

# The character model knows a-z, one class for other letters and one for a word's edge.
_CLASSES = 28
_EDGE, _OTHER = 0, 27
_AROUND = ".,;:!?\"'()-"
_WORDS = re.compile(r"[^\W\d_]+")
_QUOTED_WORDS = re.compile(r"(?:[^\W\d_]|['’])+")
_DISGUISED = re.compile(r"[^\W\d_].*[\d@$!|+(€£._*\-~^].*[^\W\d_]|[\d@$!|(€£][^\W\d_]|[^\W\d_][\d@$][\d@$!|]*$|([^\W\d_])\1\1")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_EMAIL = re.compile(r"[\w.+%-]@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2}")
# Up to this length, pieces in a row may be letters of one word.
SHORT = 3


def _class_table() -> np.ndarray:
    known = np.full(0x250, _EDGE, np.uint8)
    for code in range(0x250):
        if chr(code).isalpha():
            known[code] = _OTHER
    known[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return known


_CLASS_OF = _class_table()
_CLASS_OF_LETTER = {chr(code): int(known) for code, known in enumerate(_CLASS_OF)}


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 0x250, _CLASS_OF[np.minimum(codes, 0x24F)], _OTHER).astype(np.int32)


def character_model(docs: DataFrame, text_col: str = "text") -> list[list[list[float]]]:
    """Costs (negative logarithms) of a character after two others, counted over all
    texts. At most 28^3 counts leave a task or reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES ** 3, np.int64)
        for batch in slices(batches):
            c = _classes(" " + "  ".join(texts_of(batch.column(0))) + " ")
            total += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=total.size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})

    counted = docs.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    counts = np.full(_CLASSES ** 3, 0.1)
    for gram, n in counted:
        counts[gram] += n
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    return (-np.log(counts / counts.sum(2, keepdims=True))).tolist()


def _readings(sign: str, n: int) -> list[tuple[str, float]]:
    """What a sign written n times can stand for, with costs."""
    if sign.isalpha():
        return [(sign * k, 0.0) for k in ((1, 2) if n > 2 else (n,))]
    options = [(letter * k, LOOKALIKE_COST * k) for letter in LOOKALIKES.get(sign, "") for k in range(1, min(n, 2) + 1)]
    return options + ([("", LOOKALIKE_COST)] if sign in FILLERS or not options else [])


def restore(word: str, costs: list) -> str:
    """The most likely plain spelling of a disguised word."""
    # For the last two characters read: the cost, and the letters so far as a chain.
    paths: dict = {(_EDGE, _EDGE): (0.0, None)}
    for sign, run in groupby(word):
        options = _readings(sign, len(list(run)))
        reached: dict = {}
        for (a, b), (cost, before) in paths.items():
            for letters, extra in options:
                x, y, total = a, b, cost + extra
                for letter in letters:
                    z = _CLASS_OF_LETTER.get(letter, _OTHER)
                    x, y, total = y, z, total + costs[x][y][z]
                if total < reached.get((x, y), (np.inf,))[0]:
                    reached[x, y] = (total, (before, letters) if letters else before)
        paths = reached
    return "".join(_unchained(min(((cost + costs[a][b][_EDGE], chain) for (a, b), (cost, chain) in paths.items()),
                                  key=lambda p: p[0])[1]))


def _unchained(chain: tuple | None) -> list[str]:
    out = []
    while chain:
        chain, part = chain
        out.append(part)
    return out[::-1]


def vocabulary(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Costs of the words that make up at least one in ``KNOWN_IN`` of all texts' words, so that
    there are at most as many, however large the corpus is."""
    def summed(tokens: Counter) -> pa.RecordBatch:
        words = Counter({token: n for token, n in tokens.items() if token.isalpha()})
        for token, n in tokens.items():
            if not token.isalpha():
                for word in _QUOTED_WORDS.findall(token):
                    words[word] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens: Counter = Counter()
        for batch in slices(batches):
            for text in texts_of(batch.column(0)):
                tokens.update(text.lower().split())
            if len(tokens) > COUNTED_WORDS:
                yield summed(tokens)
                tokens.clear()
        yield summed(tokens)

    counts = stored(docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.filter(F.col("n") * KNOWN_IN >= total).toArrow()
    return dict(zip(known["word"].to_pylist(), np.log(total / known["n"].to_numpy()).tolist()))


def word_cost(word: str, costs: list, words: dict[str, float]) -> float:
    """What a word costs by its frequency or, if ``words`` lacks it, by the character model."""
    if not word:
        return 0.0
    if word in words:
        return words[word]
    x, y, total = _EDGE, _EDGE, UNKNOWN_COST
    for letter in word + " ":
        z = _CLASS_OF_LETTER.get(letter, _OTHER)
        x, y, total = y, z, total + costs[x][y][z]
    return total


def join_pieces(row: str, costs: list, words: dict[str, float]) -> str:
    """The most likely words of a row of short pieces: each gap stays or goes, and signs
    stand for letters or divide words."""
    known: dict[str, float] = {}

    def cost_of(word: str) -> float:
        cost = known.get(word)
        if cost is None:
            cost = known[word] = word_cost(word, costs, words)
        return cost

    def end() -> tuple[float, tuple]:
        return min(((cost + cost_of(word), (before, word)) for word, (cost, before) in paths.items()), key=lambda p: p[0])

    # For each reading of the word under way: the cost before it and the words before it.
    paths: dict = {"": (0.0, None)}
    for sign, run in groupby(" ".join(row.split())):
        n = len(list(run))
        options = [("", JOIN_COST)] if sign == " " else _readings(sign, n)
        reached: dict = {}
        if not sign.isalpha():
            cost, before = end()
            reached[""] = (cost + (0 if sign == " " else LOOKALIKE_COST * n), before)
        for word, (cost, before) in paths.items():
            for letters, extra in options:
                longer = word + letters
                if len(longer) <= LONGEST_WORD and cost + extra < reached.get(longer, (np.inf,))[0]:
                    reached[longer] = (cost + extra, before)
        if len(reached) > READINGS:
            best = sorted(reached, key=lambda w: reached[w][0] + cost_of(w))[:READINGS]
            reached = {w: reached[w] for w in best}
        # A longer run of one letter is no word.
        paths = reached or {"": end()}
    return " ".join(filter(None, _unchained(end()[1])))


# Marks the hash of a whole word, as against the start of a longer one.
_WHOLE = zlib.crc32(b"=")


def _checksum_steps() -> np.ndarray:
    """How each byte changes a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ 0xEDB88320, steps >> 1).astype(np.uint32)
    return steps


_STEPS = _checksum_steps()
_IS_LETTER = np.array([chr(code).isalpha() and code < 128 for code in range(256)])
# Longer words are hashed one by one.
_HASHED_TOGETHER = 32
# What ``_WHOLE`` changes in the hash of a word depends on the word's length only.
_WHOLE_OF_LENGTH = np.array([zlib.crc32(bytes(n), _WHOLE) ^ zlib.crc32(bytes(n)) for n in range(_HASHED_TOGETHER + 1)], np.uint32)


def hashed_words(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all plain tokens of several texts, as ``WordFeatures.of_plain`` gives them, and the
    number of the text that each is of. Words in ASCII are hashed together, letter by letter."""
    joined = [" ".join(tokens) for tokens in texts]
    found, owners = [], []

    def one_by_one(owner: int, text: str) -> None:
        found.append(np.frombuffer(WordFeatures.of_plain(text), np.uint32))
        owners.append(np.full(len(found[-1]), owner))

    for owner, text in enumerate(joined):
        if not text.isascii():
            one_by_one(owner, " ".join([token for token in texts[owner] if not token.isascii()]))
            joined[owner] = " ".join([token for token in texts[owner] if token.isascii()])
    text = f" {' '.join(joined)} "
    ends = np.cumsum([len(part) + 1 for part in joined])
    letters = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_LETTER[letters])) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    # The longest first, so that those that go on are always the first ones.
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    owner_of = np.searchsorted(ends, starts, side="right")
    n_long = int(np.searchsorted(-lengths, -_HASHED_TOGETHER))
    for k in range(n_long):
        one_by_one(int(owner_of[k]), text[starts[k]:starts[k] + lengths[k]])
    starts, lengths, owner_of = starts[n_long:], lengths[n_long:], owner_of[n_long:]
    hashes = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    going = np.searchsorted(-lengths, -np.arange(1, _HASHED_TOGETHER + 2), side="right").tolist()
    for k, n in enumerate(going[:-1]):
        if not n:
            break
        part = hashes[:n]
        hashes[:n] = _STEPS[(part ^ letters[starts[:n] + k]) & 0xFF] ^ part >> 8
        if 4 <= k + 1 < 8:
            found.append(~hashes[:going[k + 1]])
            owners.append(owner_of[:going[k + 1]])
    return np.concatenate([*found, ~hashes ^ _WHOLE_OF_LENGTH[lengths]]), np.concatenate([*owners, owner_of])


# A token in plain spelling, and its features. Plain tuples cost the garbage collector nothing,
# however many are remembered.
Token = tuple[str, bytes]


@dataclass
class WordFeatures:
    """Hashed features of texts: restored words and the starts of longer ones."""

    costs: list
    words: dict[str, float] = field(default_factory=dict)
    known: dict[str, Token] = field(default_factory=dict)
    searched: dict[str, str] = field(default_factory=dict)
    joined: dict[str, list[str]] = field(default_factory=dict)
    starts: set[str] = field(default_factory=set)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "searched": {}, "joined": {}, "starts": set()}

    def may_join(self, row: str) -> bool:
        """Whether a row has an uncommon piece, and signs for letters or pieces that make up a known word."""
        plain = [p.strip(".,;:!?\"'()-0123456789") for p in row.split()]
        if not self.words or all(not p or self.words.get(p, np.inf) <= COMMON_COST for p in plain):
            return False
        if any(not p.strip(_AROUND).isalpha() for p in row.split()):
            return True
        return any("".join(plain[i:j]) in self.words for i in range(len(plain))
                   for j in range(i + 2, min(i + LONGEST_WORD, len(plain)) + 1))

    def join(self, pieces: list[str]) -> list[str]:
        """A row of short pieces as the words that they most likely are."""
        row = " ".join(pieces)
        words = self.joined.get(row)
        if words is None:
            words = join_pieces(row, self.costs, self.words).split() if self.may_join(row) else pieces
            if len(row) <= CACHED_LENGTH:
                self.joined[row] = words
        return words

    def tokens(self, text: str) -> list[str]:
        """The lower-case tokens of a text, with rows of short ones joined."""
        tokens = text.lower().split()
        short = [i for i, token in enumerate(tokens) if len(token) <= SHORT]
        # From the end, so that the places before a row stay as they are.
        end = len(short)
        for k in range(len(short) - 1, -1, -1):
            if k and short[k - 1] == short[k] - 1:
                continue
            if end - k > 1:
                tokens[short[k]:short[end - 1] + 1] = self.join(tokens[short[k]:short[end - 1] + 1])
            end = k
        return tokens

    def restored(self, token: str) -> str:
        """A token in plain spelling, without signs around it."""
        core = token.rstrip("#*$%&!.,;:?|")
        if (_STRETCHED if core.isalpha() else _DISGUISED).search(core) and not ("@" in token and _EMAIL.search(token)):
            plain = self.searched.get(token)
            if plain is None:
                plain = self.searched[token] = restore(token, self.costs)
            token = plain
        return token.strip(_AROUND)

    def split_words(self, tokens: list[Token], odd: list[int]) -> list[str]:
        """Words that stand in ``tokens`` in pieces of any length and are likelier than these.
        One of the first two pieces must be ``odd``, no word itself, as words in a row are seldom one."""
        if not self.starts:
            self.starts = {word[:n] for word in self.words for n in range(2, len(word) + 1)} or {""}
        starts = self.starts
        found = []
        firsts = {i for k in odd for i in (k - 1, k) if 0 <= i < len(tokens) - 1}
        for i in [i for i in firsts if tokens[i][0] + tokens[i + 1][0] in starts]:
            word = tokens[i][0]
            for n, (piece, _) in enumerate(tokens[i + 1:i + LONGEST_WORD], 1):
                word += piece
                if not piece or word not in starts:
                    break
                if word in self.words:
                    apart = sum(word_cost(part, self.costs, self.words) for part, _ in tokens[i:i + n + 1])
                    if self.words[word] + n * JOIN_COST < apart:
                        found.append(word)
        return found

    def plain(self, tokens: list[str]) -> list[str]:
        """Each token in plain spelling. One search tells whether any word of letters needs a closer look."""
        if _STRETCHED.search(" ".join(tokens)):
            return [self.restored(token) for token in tokens]
        return [token if token.isalpha() else self.restored(token) for token in tokens]

    def learn(self, tokens: list[str]) -> tuple[list[Token], list[int], list[str]]:
        """The plain spelling and the features of each token, the places of those that are no known
        words, and the plain spellings whose features ``hashed_words`` is to find.
        Those are the rarer ones: as they seldom come again, only the others are kept for the next time."""
        found = list(map(self.known.get, tokens))
        odd, rare = [], []
        new = [i for i, token in enumerate(found) if token is None]
        cost_of = self.words.get
        for i, plain in zip(new, self.plain([tokens[i] for i in new])):
            cost = cost_of(plain)
            if cost is not None and cost <= KEPT_COST:
                found[i] = self.known[tokens[i]] = (plain, self.of_plain(plain))
                continue
            found[i] = (plain, b"")
            if plain:
                rare.append(plain)
                if cost is None:
                    odd.append(i)
        return found, odd, rare

    def of_token(self, token: str) -> bytes:
        return self.of_plain(self.restored(token))

    @staticmethod
    def of_plain(token: str) -> bytes:
        if token.isascii() and token.isalpha():
            letters = token.encode()
            return array("I", [zlib.crc32(letters, _WHOLE), *[zlib.crc32(letters[:n]) for n in range(4, min(len(letters), 8))]]).tobytes()
        found = []
        for word in (token,) if token.isalpha() else _WORDS.findall(token):
            letters = word.encode("utf-8", "replace")
            found.append(zlib.crc32(letters, _WHOLE))
            if len(letters) > len(word):
                found += [zlib.crc32(word[:n].encode("utf-8", "replace")) for n in range(4, min(len(word), 8))]
            else:
                found += [zlib.crc32(letters[:n]) for n in range(4, min(len(word), 8))]
        return array("I", found).tobytes()

    def of_text(self, text: str) -> np.ndarray:
        """Distinct features of a text; those that occur again also count as second
        features, numbered from ``BUCKETS``."""
        return self._of_some([text])[0]

    def of_texts(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """``of_text`` of each text, some of them at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text) + 1
            if size > TAKEN_TOGETHER:
                yield from self._of_some(some)
                some, size = [], 0
        if some:
            yield from self._of_some(some)

    def _of_some(self, texts: list[str]) -> list[np.ndarray]:
        kept, rare = [], []
        for text in texts:
            for remembered in (self.known, self.searched, self.joined):
                if len(remembered) > CACHED_WORDS:
                    remembered.clear()
            tokens, odd, new = self.learn(self.tokens(text))
            split, _, new_split = self.learn(self.split_words(tokens, odd))
            kept.append(b"".join([features for _, features in tokens + split]))
            rare.append(new + new_split)
        hashed, owners = hashed_words(rare)
        every = np.concatenate([np.frombuffer(b"".join(kept), np.uint32), hashed]).astype(np.int64) & (BUCKETS - 1)
        # Sorted by text and feature.
        every += np.concatenate([np.repeat(np.arange(len(texts)), [len(part) // 4 for part in kept]), owners]) * BUCKETS
        every.sort()
        first = np.ones(len(every) + 1, bool)
        np.not_equal(every[1:], every[:-1], out=first[1:-1])
        once, again = every[first[:-1]], every[first[:-1] & ~first[1:]]
        bounds = np.arange(1, len(texts)) * BUCKETS
        features = [(part & (BUCKETS - 1)).astype(np.int32) for part in (once, again)]
        return [np.concatenate([a, b + BUCKETS]) for a, b in zip(np.split(features[0], np.searchsorted(once, bounds)),
                                                                 np.split(features[1], np.searchsorted(again, bounds)))]


SHRINK = 3.0
STRONGEST = 4


def _summary(evidence: np.ndarray, n_first: int) -> np.ndarray:
    """The strongest values and sums of a text's evidence, for features that occur and
    for those that occur again."""
    out = []
    for part in (evidence[:n_first], evidence[n_first:]):
        top = np.zeros(STRONGEST)
        best = np.sort(part)[::-1][:STRONGEST]
        top[:len(best)] = best
        out += [*top, np.log1p(np.maximum(part - 2, 0).sum()), np.maximum(part - 1.5, 0).sum() / np.sqrt(len(part) + 1)]
    return np.array([*out, 1.0])


@dataclass
class ToxicityModel:
    features: WordFeatures
    evidence: np.ndarray
    weights: np.ndarray

    def probability(self, text: str | None) -> float:
        return next(self.probabilities([text]))

    def probabilities(self, texts: Iterable[str | None]) -> Iterator[float]:
        for found in self.features.of_texts(text or "" for text in texts):
            odds = _summary(self.evidence[found], np.searchsorted(found, BUCKETS)) @ self.weights
            yield float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _evidence(toxic: np.ndarray, clean: np.ndarray, odds: float) -> np.ndarray:
    return np.log((toxic + SHRINK * odds) / (clean + SHRINK)) - np.log(odds)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = FOLDS, held_out: int = HELD_OUT) -> ToxicityModel:
    """Learn the character model and the vocabulary from all ``docs`` and the evidence from all
    labelled ones outside the held-out fold. Without labels of both kinds every text gets the same
    score, the smoothed share of toxic labels."""
    labelled = stored(labelled_texts(docs, labels, label, folds, held_out), "labelled-texts")
    features = WordFeatures(character_model(docs), vocabulary(docs))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [found.tobytes() for found in features.of_texts(texts_of(batch.column("text")))]
            yield pa.RecordBatch.from_pydict({"features": found, "label": batch.column("label").cast(pa.int32())})

    return ToxicityModel(features, *_fit_evidence(stored(labelled.mapInArrow(extract, "features binary, label int"), "labelled-features")))


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int]]:
    for batch in slices(batches):
        for features, toxic in zip(batch.column("features").to_pylist(), batch.column("label").to_pylist()):
            yield np.frombuffer(features, np.int32), toxic


def _feature_counts(found: DataFrame) -> np.ndarray:
    """In how many clean and toxic texts each feature occurs. At most one row for each
    feature leaves a task or reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * BUCKETS), np.int64)
        for features, toxic in _labelled_features(batches):
            counts[toxic, features] += 1
        seen = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_pydict({"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})

    summed = (found.mapInArrow(count, "feature long, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, 2 * BUCKETS))
    counts[:, summed["feature"].to_numpy()] = summed["clean"].to_numpy(), summed["toxic"].to_numpy()
    return counts


def _fit_evidence(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of each feature, and the weights of a text's summary, from ``found(features, label)``."""
    n_texts = dict(found.groupBy("label").count().collect())
    n_clean, n_toxic = n_texts.get(0, 0), n_texts.get(1, 0)
    odds = (n_toxic + 0.1) / (n_clean + 1)
    counts = _feature_counts(found)
    weights = np.zeros(2 * STRONGEST + 5)
    weights[-1] = np.log(odds)
    if n_toxic and n_clean:
        def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A text must not be its own evidence, so its label is taken out of the counts.
            for batch in slices(batches):
                rows = [(_summary(_evidence(counts[1, f] - y, counts[0, f] - (1 - y), odds), np.searchsorted(f, BUCKETS))[:-1], float(y))
                        for f, y in _labelled_features([batch])]
                yield pa.RecordBatch.from_pydict({"summary": [r[0] for r in rows], "label": [r[1] for r in rows], "weight": [1.0] * len(rows)})

        # Texts that hold no evidence at all, such as empty ones, are examples of clean ones.
        silent = 10.0 + (n_clean + n_toxic) // 20
        schema = "summary array<double>, label double, weight double"
        nothing = found.sparkSession.createDataFrame([(_summary(np.empty(0), 0)[:-1].tolist(), 0.0, silent)], schema)
        examples = stored(found.mapInArrow(summarise, schema).unionByName(nothing), "evidence-summaries")
        model = LogisticRegression(featuresCol="x", weightCol="weight", regParam=1 / (n_clean + n_toxic + silent)).fit(
            examples.withColumn("x", array_to_vector("summary")))
        weights = np.array([*model.coefficients, model.intercept])
    return _evidence(counts[1], counts[0], odds).astype(np.float32), weights


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. A null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Few texts at a time are Python objects, however many an Arrow batch holds.
        return pa.array(model.probabilities(t.as_py() for t in texts), pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that are probably toxic. Each row is judged alone by
    its whole text; repeated rows share their fate."""
    score = free_name(docs, "toxicity")
    model = fit(docs.select("doc_id", F.col(text_col).alias("text")), labels)
    return docs.withColumn(score, toxicity(F.col(text_col), model)).filter(F.col(score) < TOXIC_FROM).drop(score)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the held-out fold took no part in training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
