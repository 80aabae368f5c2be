"""Find texts that hold passages of a benchmark, edited ones included.

Passages and text are compared as sequences of words under edit distance.  A
passage is cut into pieces of at most ``PIECE_WORDS`` words: if a copy has no
more than a share of its words edited, neither has one of its pieces.

A random walk (CGK embedding) copies a sequence's words into a longer one,
staying on a word or moving on by a coin that the word and the step decide.
Walks over sequences that differ by few edits soon fall into step again, so
edit distance becomes Hamming distance, and sequences collide if they agree at
a few sampled steps.  Walks and samples are repeated until a piece at the limit
collides with the chance ``RECALL``; exact edit distance of the whole passage
then decides.

Windows of text are as long as the piece they are held against.  They are laid
only where the piece's least common words stand in step with each other, as
some of them do in every copy, so nearly all of a corpus is passed over after
one lookup for each word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from viewtrends.llm.words import chunks, mix, slices, word_hashes
from viewtrends.operators.sizing import materialize

MOST_EDITS = 0.2  # share of a passage's words
RECALL = 0.999  # chance that a piece with as many edits collides
PIECE_WORDS = 50  # the longer a piece with its share of edits, the rarer walks fall into step
BLOCK_BYTES = 16 << 20  # benchmark text that is held against the corpus in one pass
CHUNK_BYTES = 1 << 21  # text that is searched together

_HITS = 1 << 20  # anchors found in text that are looked at together
_WINDOWS = 10_000  # windows whose walks are held together
_SAMPLED = 3  # steps that must agree in one sample
_SAMPLES = 8  # of each walk
_COLLIDING = 0.45  # least chance that one of a walk's samples agrees, for a piece at the limit (0.47 measured at 50 words, 0.74 at 5)
WALKS = math.ceil(math.log(1 - RECALL) / math.log(1 - _COLLIDING))
_MARKS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def _plain(text: str) -> bytes:
    """Lower case, with ASCII punctuation turned into spaces."""
    return text.lower().encode("utf-8", "replace").translate(_MARKS)


def walks(words: np.ndarray, begin: np.ndarray, end: np.ndarray, steps: int, coins: int) -> np.ndarray:
    """The embedding of each sequence ``words[begin:end]`` as a row; steps
    after its end are 0.  ``coins`` names one of many independent sets."""
    rows = np.zeros((steps, len(begin)), dtype=np.uint64)
    padded = np.append(words, np.uint64(0))
    at = begin.copy()
    for step in range(steps):
        rows[step] = np.where(at < end, padded[np.minimum(at, len(words))], np.uint64(0))
        at += (mix(rows[step] ^ np.uint64(step << 32 | coins)) >> np.uint64(63)).astype(np.int64)
    return rows.T


def edits_within(passage: np.ndarray, text: np.ndarray) -> int:
    """Least edit distance, in words, of ``passage`` to any part of ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for done, word in enumerate(passage, 1):
        changed = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.append(done, changed) - places) + places
    return int(row.min())


class PassageIndex:
    """Benchmark passages prepared for search.  Its size grows with the number
    of their words only, however long the longest passage is."""

    def __init__(self, ids: Sequence, texts: Sequence[str]):
        encoded = [_plain(t or "") for t in texts]
        words, sizes, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in chunks(encoded, CHUNK_BYTES):
            hashes, starts, first = word_hashes(encoded[a:b])
            words.append(hashes)
            sizes.append(np.diff(starts, append=sum(len(e) + 1 for e in encoded[a:b])))  # with the blanks after a word
            lengths.append(np.diff(first))
        self.words, size, lengths = np.concatenate(words), np.concatenate(sizes), np.concatenate(lengths)
        some = np.flatnonzero(lengths)
        self.ids = [ids[i] for i in some]
        self.lengths = lengths[some]
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.most = (MOST_EDITS * self.lengths).astype(np.int64)
        pieces = -(-self.lengths // PIECE_WORDS)
        self.passage = np.repeat(np.arange(len(some)), pieces)  # of each piece
        number = np.arange(len(self.passage)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.offset = number * self.lengths[self.passage] // pieces[self.passage]
        self.piece = self.starts[self.passage] + self.offset
        self.size = np.diff(self.piece, append=len(self.words))
        self.edits = (MOST_EDITS * self.size).astype(np.int64)
        self.in_step = 1 + self.size // 10  # anchors that a copy of the piece keeps
        self.reach = int((self.size + self.edits).max()) if len(some) else 0
        _, same, counts = np.unique(self.words, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(self.piece)), self.size)
        rarest = np.lexsort((-size, counts[same], owner))  # of each piece in turn, long words first
        rank = np.arange(len(owner)) - self.piece[owner]
        anchors = rarest[rank < (self.edits + self.in_step)[owner]]
        anchors = anchors[np.argsort(self.words[anchors], kind="stable")]
        self.anchor_words = self.words[anchors]
        self.anchor_piece = owner[anchors]
        self.anchor_place = anchors - self.piece[self.anchor_piece]
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.anchor_words >> np.uint64(48)).astype(np.int64)] = True

    def _windows(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text, piece and begin of the windows laid where enough of a piece's
        anchors are in step: one for each beginning that these tell."""
        at = np.flatnonzero(self.maybe[(words >> np.uint64(48)).astype(np.int64)])
        low = np.searchsorted(self.anchor_words, words[at], side="left")
        many = np.searchsorted(self.anchor_words, words[at], side="right") - low
        at, low, many = at[many > 0], low[many > 0], many[many > 0]
        hits = np.cumsum(many)
        start = stop = 0
        while stop < len(at):
            # The next part begins within this one, so that each piece is whole in one of them.
            start, limit = stop, (hits[stop - 1] if stop else 0) + _HITS
            stop = max(start + 1, int(np.searchsorted(hits, limit, side="right")))
            last = int(np.searchsorted(at, at[stop - 1] + self.reach, side="right"))
            yield from self._in_step(at[start:last], low[start:last], many[start:last], first)
            if last == len(at):
                break

    def _in_step(self, at: np.ndarray, low: np.ndarray, many: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at, piece = np.repeat(at, many), self.anchor_piece[entry]
        begin = at - self.anchor_place[entry]  # of the piece, if no word before the anchor was added or left out
        pair = (np.searchsorted(first, at, side="right") - 1) * len(self.piece) + piece
        order = np.lexsort((begin, pair))
        pair, begin = pair[order], begin[order]
        piece = pair % len(self.piece)
        last = np.arange(len(pair)) + self.in_step[piece] - 1
        inside = np.minimum(last, len(pair) - 1)
        near = np.flatnonzero((last < len(pair)) & (pair[inside] == pair) & (begin[inside] - begin <= self.edits[piece]))
        # Every anchor from the first to the last of a group in step tells a beginning.
        open_groups = np.bincount(near, minlength=len(pair) + 1) - np.bincount(last[near] + 1, minlength=len(pair) + 1)
        told = np.cumsum(open_groups[:-1]) > 0
        told[1:] &= (pair[1:] != pair[:-1]) | (begin[1:] != begin[:-1]) | ~told[:-1]
        for part in np.array_split(np.flatnonzero(told), told.sum() // _WINDOWS + 1):
            yield pair[part] // len(self.piece), piece[part], begin[part]

    def _colliding(self, words: np.ndarray, first: np.ndarray, text: np.ndarray, piece: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Which windows agree with their piece in all steps of a sample."""
        found = np.zeros(len(text), dtype=bool)
        begin = np.maximum(begin, first[text])
        end = np.minimum(begin + self.size[piece], first[text + 1])
        shares = np.random.default_rng(0).random((WALKS, _SAMPLES * _SAMPLED))  # of the way that a walk needs for most of its piece
        for coins in range(WALKS):
            rest = np.flatnonzero(~found)
            if not len(rest):
                break
            own, which = np.unique(piece[rest], return_inverse=True)
            steps = int(1.5 * self.size[own].max()) + 1
            of_pieces = walks(self.words, self.piece[own], self.piece[own] + self.size[own], steps, coins)
            of_text = walks(words, begin[rest], end[rest], steps, coins)
            sampled = (shares[coins] * 1.5 * self.size[piece[rest], None]).astype(np.int64)
            agree = np.take_along_axis(of_text, sampled, axis=1) == of_pieces[which[:, None], sampled]
            found[rest] = agree.reshape(len(rest), _SAMPLES, _SAMPLED).all(axis=2).any(axis=1)
        return found

    def _places(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, passage, begin and end of every stretch of text that can hold
        the whole passage around a piece whose walk collides."""
        for text, piece, begin in self._windows(words, first):
            hit = np.flatnonzero(self._colliding(words, first, text, piece, begin))
            if not len(hit):
                continue
            text, item, begin = text[hit], self.passage[piece[hit]], begin[hit] - self.offset[piece[hit]]
            order = np.lexsort((begin, item, text))
            text, item, begin = text[order], item[order], begin[order]
            end = np.minimum(begin + self.lengths[item] + self.most[item], first[text + 1])
            begin = np.maximum(begin - self.most[item], first[text])
            # Stretches that overlap are one.
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])))
            yield from zip(text[new].tolist(), item[new].tolist(), begin[new].tolist(), end[np.append(new[1:], len(hit)) - 1].tolist())

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Text, passage and least edits for every passage that a text holds."""
        encoded = [_plain(t or "") for t in texts] if self.ids else []
        for a, b in chunks(encoded, CHUNK_BYTES):
            words, _, first = word_hashes(encoded[a:b])
            least: dict[tuple[int, int], int] = {}
            for text, item, begin, end in self._places(words, first):
                edits = edits_within(self.words[self.starts[item] : self.ends[item]], words[begin:end])
                if edits <= min(self.most[item], least.get((text, item), edits)):
                    least[text, item] = edits
            for (text, item), edits in least.items():
                yield a + text, item, edits


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", passage_col: str = "text"
) -> DataFrame:
    """One row (id, item, ``edits``) for every benchmark passage that a text of
    ``docs`` holds with at most a fifth of its words edited; ``edits`` counts
    words changed, added or left out where these are fewest.  Copies as they
    are always collide; those at the limit are found with the chance ``RECALL``.

    Case, ASCII punctuation and white space do not count.  Passages of fewer
    than five words must occur as they are; null and empty texts hold none and
    empty passages are in no text.  A benchmark larger than ``BLOCK_BYTES`` is
    held against the texts in several passes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(passage_col).alias("text")).where("text IS NOT NULL")
    items = materialize(items.distinct())
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, edits int"
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1

    def held_against(ids: list, texts: list[str]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(ids, texts)  # made in the task, so that only text passes through the driver
            for batch in slices(batches):
                found = list(index.search(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([t for t, _, _ in found], pa.int64())),
                        pa.array([index.ids[i] for _, i, _ in found], item_type),
                        pa.array([e for _, _, e in found], pa.int32()),
                    ],
                    names=["id", "item", "edits"],
                )

        return rows.mapInArrow(run, schema)

    item_type = to_arrow_type(items.schema["item"].dataType)
    found = None
    for block in range(blocks):
        passages = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        own = held_against([r.item for r in passages], [r.text for r in passages])
        if blocks > 1:
            own = materialize(own)  # so that the driver holds one block at a time
        found = own if found is None else found.unionByName(own)
    # A repeated row of a text or a passage is told once.
    return found.groupBy("id", "item").agg(F.min("edits").alias("edits")).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "edits")
