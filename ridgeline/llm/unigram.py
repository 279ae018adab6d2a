"""Unigram vocabularies: piece probabilities learned from a corpus, and token counts of texts.

A count is the best segmentation's length; its pieces are never listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import append_columns, slices, texts_of, written
from ridgeline.llm.memo import Remembered
from ridgeline.session import ship_package

SPACE = "▁"
REMEMBERED = 300_000
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: A piece that the corpus hardly needs counts as seen this often, so that its score is finite.
LEAST_COUNT = 0.5
#: Places times piece lengths that are looked up at once; bounds the memory of a Python worker.
CELLS = 1_000_000
_MIX = 0x9E3779B97F4A7C15


def read_vocabulary(path: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model file with their scores."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                    or model.is_unused(i))}


def crosses(vocabulary: Iterable[str]) -> bool:
    """Whether a piece runs on from a text character into a space mark."""
    return any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocabulary)


class Counter:
    """Best score and piece count of texts over a unigram vocabulary."""

    def __init__(self, vocabulary: Mapping[str, float], byte_fallback: bool = True):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), float(score)))
        self.matches.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        # Where no piece runs on from a text character into a space mark, such a place is
        # always a boundary and the stretches between them can be counted one by one.
        self.stretches = None if crosses(vocabulary) else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known = Remembered(self.best, REMEMBERED)

    def best(self, text: str) -> tuple[float, int, bool, bool]:
        """Score and number of pieces; whether the first and the last are unknown.

        A place keeps the first of equally good ways to it, with starts taken from left to
        right: the longest last piece wins a tie. A character without a piece of its own is
        unknown. Neighbouring unknown characters are one piece, or with byte fallback as
        many pieces as they have bytes.
        """
        n = len(text)
        ending = [[] for _ in range(n)]
        for end, found in self.matches.iter(text):
            ending[end].append(found)
        scores, counts = [0.0] * (n + 1), [0] * (n + 1)
        unknown, opens = [False] * (n + 1), [False] * (n + 1)
        for end, found in enumerate(ending, 1):
            found.sort(reverse=True)
            if not found or found[-1][0] != 1:
                found.append((1, None))
            top = None
            for length, score in found:
                total = scores[end - length] + (self.unknown if score is None else score)
                if top is None or total > top:
                    top, start, missing = total, end - length, score is None
            if not missing:
                more = 1
            elif self.byte_fallback:
                more = len(text[start].encode("utf-8", "replace"))
            else:
                more = 0 if unknown[start] else 1
            scores[end], counts[end], unknown[end] = top, counts[start] + more, missing
            opens[end] = missing if start == 0 else opens[start]
        return scores[n], counts[n], opens[n], unknown[n]

    def count(self, text: str) -> tuple[float, int]:
        """Score and number of pieces of a text whose spaces are already marked."""
        if self.stretches is None:
            return self.best(text)[:2]
        score, pieces, last = 0.0, 0, False
        for own, n, opens, ends in map(self.known.__getitem__, self.stretches.findall(text)):
            score += own
            pieces += n - (last and opens and not self.byte_fallback)
            last = ends
        return score, pieces


class Pieces:
    """Pieces found by the hashes of their characters, for many strings at once."""

    def __init__(self, pieces: list[str]):
        hashes = []
        for piece in pieces:
            h = 0
            for c in piece:
                h = (h * _MIX + ord(c) + 1) % (1 << 64)
            hashes.append(h)
        hashes = np.array(hashes, np.uint64)
        self.number = np.argsort(hashes)
        self.hashes = hashes[self.number]
        self.longest = max(map(len, pieces))
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self._slot(hashes)] = True

    @staticmethod
    def _slot(h: np.ndarray) -> np.ndarray:
        return ((h ^ (h >> np.uint64(32))) * np.uint64(_MIX)) >> np.uint64(44)

    def find(self, h: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, -1 where there is none."""
        out = np.full(h.shape, -1)
        maybe = np.nonzero(self.likely[self._slot(h)])
        asked = h[maybe]
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == asked, self.number[at], -1)
        return out

    def expected(self, words: list[str], times: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece occurs in ``words``, over all segmentations by probability."""
        sizes = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum(sizes) - sizes
        by = np.argsort(sizes, kind="stable")
        out = np.zeros(len(scores))
        for same in np.split(by, np.flatnonzero(np.diff(sizes[by])) + 1):
            size = int(sizes[same[0]]) if len(same) else 0
            step = max(1, CELLS // max(size * self.longest, 1))
            for i in range(0, len(same) if size else 0, step):
                part = same[i:i + step]
                text = codes[begin[part] + np.arange(size)[:, None]].astype(np.uint64)
                out += self._expected(text, times[part], scores)
        return out

    def _expected(self, text: np.ndarray, times: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """``expected`` for strings of one size, a column of ``text`` each.

        Forward and backward sums over the segmentations. The sums of the last places are
        kept relative to the newest one, so that long strings don't underflow.
        """
        size, n = text.shape
        longest = min(self.longest, size)
        number = np.full((size, longest, n), -1)
        h = np.zeros_like(text)
        for k in range(longest):
            h = h[:size - k] * np.uint64(_MIX) + text[k:] + np.uint64(1)
            number[:size - k, k] = self.find(h)
        score = np.where(number >= 0, scores[number], -np.inf)
        score[:, 0][number[:, 0] < 0] = scores.min() - UNKNOWN_PENALTY
        chance = np.exp(score)
        ending = np.zeros_like(chance)
        for k in range(longest):
            ending[k:, k] = chance[:size - k, k]

        def sums(steps: Iterable[np.ndarray]) -> np.ndarray:
            near, out = np.zeros((longest, n)), np.zeros((size + 1, n))
            near[0] = 1.0
            for i, step in enumerate(steps, 1):
                total = (step * near).sum(axis=0)
                out[i] = out[i - 1] + np.log(total)
                near[1:] = near[:-1] / total
                near[0] = 1.0
            return out

        before, after = sums(ending), sums(chance[::-1])[::-1]
        out = np.zeros(len(scores))
        for k in range(longest):
            own = number[:size - k, k]
            share = np.exp(before[:size - k] + score[:size - k, k] + after[k + 1:] - before[-1]) * times
            out += np.bincount(own[own >= 0], share[own >= 0], len(scores))
        return out


def _stretches(docs: DataFrame, text: str, whole: bool) -> DataFrame:
    """(word, n): all stretches of text that no piece leaves, and how often they occur."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, 8_000_000):
                t = pc.replace_substring(part.column(0), " ", SPACE)
                t = pc.binary_join_element_wise(SPACE, t, "")
                if not whole:
                    # A cut before every space mark, but none within a run of them.
                    t = pc.replace_substring(t, SPACE, "\0" + SPACE)
                    for _ in range(2):
                        t = pc.replace_substring(t, f"{SPACE}\0{SPACE}", SPACE * 2)
                    t = pc.split_pattern(t, "\0").flatten()
                found = t.value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])
            pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(text).alias("t")).filter(F.col("t") != "")
    return rows.mapInArrow(run, "word string, n long").filter(F.col("word") != "") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def learn_scores(docs: DataFrame, pieces: Iterable[str], text: str = "text",
                 rounds: int = 4) -> dict[str, float]:
    """Log-probabilities of ``pieces`` under which the texts are likely.

    Expectation maximisation from equal probabilities: each round counts how often every
    piece is expected in the segmentations of all texts, and the shares of these counts are
    the next probabilities. Equal stretches of text are counted once and weighted.
    """
    spark, pieces = docs.sparkSession, list(pieces)
    ship_package(spark)
    words = written(spark, _stretches(docs, text, crosses(pieces)), "unigram-stretches")
    known = spark.sparkContext.broadcast(Pieces(pieces))
    scores = np.full(len(pieces), -np.log(len(pieces)))

    def count(now: np.ndarray):
        def run(batches):
            total = np.zeros(len(now))
            for batch in batches:
                for part in slices(batch):
                    total += known.value.expected(texts_of(part.column(0)), part.column(1).to_numpy(), now)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "n"])
        return run

    for _ in range(rounds):
        found = words.mapInArrow(count(scores), "piece long, n double") \
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        n = np.full(len(pieces), LEAST_COUNT)
        n[found["piece"]] = np.maximum(found["n"], LEAST_COUNT)
        # Rounded, so that the order in which tasks are summed doesn't show.
        scores = np.round(np.log(n / n.sum()), 6)
    return dict(zip(pieces, scores.tolist()))


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple, byte_fallback: bool) -> Counter:
    return Counter(dict(vocabulary), byte_fallback)


def token_counts(docs: DataFrame, vocabulary: Mapping[str, float], text: str = "text",
                 keep: list[str] | None = None, byte_fallback: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``score`` of the best unigram segmentation of each text.

    Spaces become space marks and one mark is put before the text, as SentencePiece does.
    An Aho-Corasick automaton lists every vocabulary match; dynamic programming over them
    carries only the best score and its piece count. A null or empty text has no tokens.
    Scores are summed stretch by stretch, so vocabularies whose scores are not whole
    numbers may round ties differently from a sum over the whole text.
    """
    table = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary.items()))

    def prepare():
        count = _counter(table.value, byte_fallback).count

        def run(texts: list) -> list:
            found = [count(SPACE + t.replace(" ", SPACE)) if t else (0.0, 0) for t in texts]
            return [[n for _, n in found], [s for s, _ in found]]
        return run

    return append_columns(docs, text, [("n_tokens", "long"), ("score", "double")], prepare, keep)
