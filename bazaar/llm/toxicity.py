"""Toxicity scores that see through disguised spelling.

Insults are often disguised: leetspeak (1d10t), spaced letters (i d i o t) and
stretched ones (idiooot).  A noisy channel undoes this.  Each disguised passage
becomes a lattice of what every character may stand for, and Viterbi decoding
picks the reading that a character trigram model of the whole corpus finds
likeliest, less a cost for each undone disguise.  Between spaced letters it also
finds the borders of words.

The restored text is scored by word beginnings learned from labelled documents.
They are chosen one by one, each for the toxic documents that no earlier one
explains, so words that merely stand near insults, or in copies of a toxic
document, are never taken for toxic themselves.  Insults that always came with
others would be left out that way; words that many toxic documents and no others
have are therefore added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, held_out, read_corpus
from bazaar.operators.staging import stored

#: Letters that a sign may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il"}
#: Costs of undone disguises, in nats.
SIGN_COST, DROP_COST, BREAK_COST = 0.5, 2.0, 0.5
#: Cost of a sign that means itself: the model knows only that no letter stands there.
PLAIN_COST = 3.0
#: Cost of a sign that stands for no letter, as in most codes.
UNREAD_COST = 8.0
SIGNS = frozenset("0123456789@$!|")
#: Lengths of word beginnings, and how many different words with one may be asked for.
PREFIXES, COUNTS = range(3, 9), (1, 2, 3)
#: The most labelled documents to learn from, drawn by a hash of their ids.
SAMPLE_ROWS = 20_000
MIN_TOXIC, MIN_PRECISION = 3, 0.6
#: Words in so large a part of the toxic documents, and hardly ever in others, are rules too.
USUAL_SHARE, USUAL_PRECISION = 0.1, 0.98

_EDGE, _OTHER, _SYMBOLS = 0, 27, 28  # besides a to z: what ends a word, and any other letter
_SIGN = re.compile(r"[0-9@$!|][a-z]|[a-z][0-9@$]")
_SIGNS = re.compile(r"(?<![a-z0-9@$!|])(?=[0-9@$!|]*+[a-z])(?=[a-z]*+(?:[0-9@$]|[!|]++[a-z0-9@$]))"
                    r"[a-z0-9@$!|]*[a-z0-9@$]")
_STRETCHED = re.compile(r"([a-z])\1\1")
_STRETCHES = re.compile(r"(?<![^\W\d_])[^\W\d_]*?([a-z])\1\1[^\W\d_]*+")
_SPACED = re.compile(r"(?<=[ ._*-])[a-z0-9@$!|][ ._*-][a-z0-9@$!|](?=[ ._*-])")
_SPACES = re.compile(r"(?<![^\s._*-])(?:[a-z0-9@$!|][ ._*-]){3,}[a-z0-9@$!|](?![^\s.,;:?!*-])")
_WORD = re.compile(r"[^\W\d_]+")


def symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else _OTHER if char.isalpha() else _EDGE


def _symbol_table() -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[128:] = _OTHER
    table[97:123] = table[65:91] = np.arange(1, 27)
    return table


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts of ``docs``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _symbol_table(), np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = text.as_buffer() if text.is_valid else None
                for at in range(0, data.size if data else 0, 1 << 20):
                    s = table[np.frombuffer(data, np.uint8)[max(0, at - 2):at + (1 << 20)]]
                    total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counts = np.zeros(_SYMBOLS ** 3)
    rows = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n"))
    for code, n in rows.collect():  # at most one row for each three symbols
        counts[code] = n
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Of a symbol after two others, smoothed by its probability after one."""
    three = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    two = three.sum(axis=0) + 0.1
    after_one = two / two.sum(axis=1, keepdims=True)
    return np.log((three + 5 * after_one) / (three.sum(axis=2, keepdims=True) + 5))


def decode(chars: str, model: np.ndarray) -> tuple[float, str]:
    """The likeliest reading of a disguised passage, and its log probability.
    A space in the passage may stand between two words or within one."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(_EDGE, _EDGE): (0.0, ())}
    last = ""
    for c in chars:
        readings: list[tuple[str, float]] = [(x, SIGN_COST) for x in LEET.get(c, "")]
        if c == " ":
            readings = [("", 0.0), (" ", BREAK_COST)]
        elif c.isalpha():
            readings = [(c, 0.0)]
            if last == c:
                readings.append(("", DROP_COST))
        elif not readings:
            readings = [("", DROP_COST if c not in SIGNS else UNREAD_COST)]
        last = last if c == " " else c
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (points, read) in best.items():
            for letter, cost in readings:
                state, value = (a, b), points - cost
                if letter:
                    state = (b, symbol(letter))
                    value += model[a, b, state[1]]
                if state not in after or value > after[state][0]:
                    after[state] = value, (read, letter) if letter else read
        best = after
    points, read = max(((points + model[a, b, _EDGE], read) for (a, b), (points, read) in best.items()),
                       key=lambda found: found[0])
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return float(points), "".join(reversed(letters))


def as_written(chars: str, model: np.ndarray) -> float:
    """Log probability of a passage whose signs mean themselves."""
    a = b = _EDGE
    points = 0.0
    for c in chars + " ":
        a, b, points = b, symbol(c), points + model[a, b, symbol(c)] - PLAIN_COST * (c in SIGNS)
    return float(points)


class Restorer:
    """Lower-cases texts and undoes disguised spelling in them."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def _decoded(self, chars: str) -> str:
        if chars not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            points, word = decode(chars, self.model)
            # Codes and numbers with units are likelier as they are written.
            plain = " " not in chars and not SIGNS.isdisjoint(chars) and as_written(chars, self.model) >= points
            if len(chars) > 100:  # hardly ever seen again
                return chars if plain else word
            self.known[chars] = chars if plain or len(word) <= 2 else word
        return self.known[chars]

    def __call__(self, text: str) -> str:
        text = text.lower()
        if _SPACED.search(text):
            text = _SPACES.sub(lambda m: self._decoded(re.sub(r"[._*-]", " ", m.group())), text)
        if _SIGN.search(text):
            text = _SIGNS.sub(lambda m: self._decoded(m.group()), text)
        if _STRETCHED.search(text):
            text = _STRETCHES.sub(lambda m: self._decoded(m.group()), text)
        return text


def word_marks(restored: str, heads: frozenset[str] | None = None) -> set[str]:
    """Marks of a text: its words (=word) and, for each word beginning, whether
    one, two or three different words have it (begin*2).  With ``heads``, only
    words that start with one of these three letters count."""
    begins: Counter[str] = Counter()
    marks = set()
    for word in set(_WORD.findall(restored)):
        if heads is None or word[:3] in heads:
            marks.add("=" + word)
            begins.update(word[:n] for n in PREFIXES if len(word) > n)
    for begin, n in begins.items():
        marks.update(f"{begin}*{k}" for k in COUNTS if n >= k)
    return marks


@dataclass
class ToxicityModel:
    trigrams: np.ndarray
    rules: dict[str, float]  # mark: probability that a document with it is toxic
    otherwise: float         # probability if no rule applies

    def score(self, text: str | None, restore: Restorer, heads: frozenset[str]) -> float:
        clean = 1 - self.otherwise
        for mark in word_marks(restore(text or ""), heads) & self.rules.keys():
            clean *= 1 - self.rules[mark]
        return 1 - clean


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, y, text) of at most ``rows`` labelled documents outside the held-out
    fold.  A document with several labels counts as 1 if any says so."""
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # The limit bounds what is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "y", "text")


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the character model from all of ``docs`` and the rules from labelled ones."""
    trigrams = log_probabilities(trigram_counts(docs))

    @F.arrow_udf("string")
    def restored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = Restorer(trigrams)
        for batch in texts:
            yield pa.array([restore(t.as_py() or "") for t in batch], pa.string())

    sample = stored(labelled_sample(docs, labels, "toxic", rows)
                    .select("doc_id", "y", restored("text").alias("text")), "toxicity-sample")
    toxic, clean = sample.where("y = 1"), sample.where("y <> 1")

    def per_mark(part: DataFrame, among: Iterable[str] | None = None) -> DataFrame:
        return part.select(F.explode(marks_among(among)("text")).alias("mark")).groupBy("mark").count()

    hits = {r["mark"]: r["count"] for r in per_mark(toxic).where(F.col("count") >= MIN_TOXIC).collect()}
    misses = {r["mark"]: r["count"] for r in per_mark(clean, hits).collect()} if hits else {}
    counts = {m: (t, t + misses.get(m, 0)) for m, t in hits.items()
              if t >= MIN_PRECISION * (t + misses.get(m, 0))}
    own = toxic.select(marks_among(counts)("text").alias("marks")).collect() if counts else []
    return ToxicityModel(trigrams, *choose_rules(
        counts, [set(r["marks"]) for r in own], sample.count(), toxic.count()))


def marks_among(known: Iterable[str] | None) -> Callable[[str], Column]:
    """The marks of restored texts, or those of them that are in ``known``."""
    known = None if known is None else frozenset(known)

    @F.arrow_udf("array<string>")
    def marks(texts: pa.Array) -> pa.Array:
        found = (word_marks(t.as_py()) for t in texts)
        return pa.array([sorted(m if known is None else m & known) for m in found], pa.list_(pa.string()))

    return marks


def choose_rules(counts: dict[str, tuple[int, int]], toxic: list[set[str]], n_docs: int,
                 n_toxic: int) -> tuple[dict[str, float], float]:
    """Marks that explain the toxic documents, each chosen for those still unexplained."""
    where: dict[str, set[int]] = {mark: set() for mark in counts}
    for i, own in enumerate(toxic):
        for mark in own & where.keys():
            where[mark].add(i)
    left, rules = set(range(len(toxic))), {}
    while where:
        # Ties go to the shorter mark, which speaks for more words.
        gain, _, mark = max((len(own & left) - 2 * (counts[m][1] - counts[m][0]), -len(m), m)
                            for m, own in where.items())
        if gain < 2:
            break
        hits, seen = counts[mark]
        rules[mark] = (hits + 0.5) / (seen + 1)
        left -= where.pop(mark)
    for mark, (hits, seen) in counts.items():
        if mark[0] == "=" and hits >= max(10, USUAL_SHARE * len(toxic)) and hits >= USUAL_PRECISION * seen:
            rules[mark] = (hits + 0.5) / (seen + 1)
    explained = len(toxic) - len(left)
    return rules, (n_toxic - explained + 0.5) / (n_docs - explained + 2)


def toxicity_score(model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that ``text`` is toxic; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = Restorer(model.trigrams)
        heads = frozenset(mark.lstrip("=")[:3] for mark in model.rules)
        for batch in texts:
            yield pa.array([model.score(t.as_py(), restore, heads) for t in batch], pa.float64())

    return score("text")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``."""
    score = fresh_name(docs, "score")
    return (docs.withColumn(score, toxicity_score(train(docs, labels)))
            .where(F.col(score) < threshold).drop(score))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from training."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = train(docs, read_corpus(spark, base_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
