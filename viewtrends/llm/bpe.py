"""Encode and decode text with a byte-pair vocabulary whose words have ends.

The vocabulary is a ``tokenizers`` JSON file: lower case, white space
dropped, and ``</w>`` on the last symbol of each word.  Spark deals out the
texts; within a task the distinct words of a batch are merged together.  Their
symbols lie in one flat array, and in each round all words find their
lowest-ranked pair by binary search over the sorted pair keys and merge it.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewtrends.llm.words import slices

WORD_END = "</w>"
BATCH_CHARS = 4_000_000  # texts are encoded in groups of about this size

KNOWN_RUNS = 1_000_000  # a task forgets what it has cut beyond this many distinct runs, and cuts them again when they return

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_RUNS = regex.compile(r"\P{White_Space}+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")  # white space to str.split, not to Unicode
_NO_RANK = np.iinfo(np.int64).max


class _Numbers(dict):
    """Numbers new keys in order of arrival."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next free one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def _take(lengths: np.ndarray, starts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Positions of the members of lists ``which``, one list after another."""
    sizes = lengths[which]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - ends + sizes, sizes)


class WordBpe:
    """A vocabulary read from the text of its file."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._runs: _Numbers | None = None  # runs between white space that were cut before, kept for later texts

    def __reduce__(self):
        return _loaded, (self.vocabulary,)

    @cached_property
    def _tables(self) -> dict:
        file = json.loads(self.vocabulary)
        ids = file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        names = {i: s for s, i in (ids | special).items()}
        symbols = _byte_symbols()
        return {
            "special": special,
            "inner": np.array([ids[s] for s in symbols], dtype=np.int64),
            "last": np.array([ids[s + WORD_END] for s in symbols], dtype=np.int64),
            "keys": keys[order],
            "ranks": order.astype(np.int64),
            "merged": np.array([ids[a + b] for a, b in pairs], dtype=np.int64)[order],
            "names": [names.get(i, "") for i in range(max(names) + 1)],
            "split": regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None,
        }

    def _merge(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has."""
        t = self._tables
        encoded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        letters = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols = t["inner"][letters]
        symbols[np.cumsum(sizes) - 1] = t["last"][letters[np.cumsum(sizes) - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owner = [], []
        while len(symbols):
            pair = np.append(symbols[:-1] << 32 | symbols[1:], -1)
            pair[:-1][owner[:-1] != owner[1:]] = -1
            found = np.minimum(np.searchsorted(t["keys"], pair), len(t["keys"]) - 1)
            rank = np.where(t["keys"][found] == pair, t["ranks"][found], _NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            over = best == _NO_RANK
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            at = np.flatnonzero((rank == best) & ~over)
            # Of pairs that overlap (as in a run of one letter), every second one merges.
            runs = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
            place = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = t["merged"][found[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([np.zeros(0, np.int64), *done_owner])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([np.zeros(0, np.int64), *done_symbols])[order], np.bincount(owner, minlength=len(words))

    def _reset(self) -> None:
        """Forget the runs cut so far, but for the special tokens."""
        special = self._tables["special"]
        self._runs = _Numbers((name, i) for i, name in enumerate(special))
        self._ids = np.array([*special.values()], dtype="<u4")
        self._sizes = np.ones(len(special), dtype=np.int64)

    def _learn(self) -> None:
        """Cut the runs seen for the first time into words, and those into
        tokens.  A capital sigma is lowered without regard to its place."""
        words = _Numbers()
        flat, counts = [], []
        for run in islice(self._runs, len(self._sizes), None):
            run = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
            if run.isalpha():
                flat.append(words[run])
                counts.append(1)
            else:
                cut = _WORDS.findall(run)
                flat += [words[w] for w in cut]
                counts.append(len(cut))
        ids, sizes = self._merge(list(words))
        flat = np.array(flat, dtype=np.int64)
        of_run = np.repeat(np.arange(len(counts)), counts)
        self._sizes = np.concatenate((self._sizes, np.bincount(of_run, weights=sizes[flat], minlength=len(counts)).astype(np.int64)))
        self._ids = np.concatenate((self._ids, ids[_take(sizes, np.cumsum(sizes) - sizes, flat)].astype("<u4")))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit numbers.  Special
        tokens written in a text get their own ids; none are added."""
        if self._runs is None or len(self._runs) > KNOWN_RUNS:
            self._reset()
        split, special, runs = self._tables["split"], self._tables["special"], self._runs
        rows = []
        for text in texts:
            numbers: list[int] = []
            for piece in split.split(text) if split and split.search(text) else [text]:
                if piece in special:
                    numbers.append(runs[piece])
                else:
                    numbers.extend(map(runs.__getitem__, _RUNS.findall(piece) if _SEPARATORS.search(piece) else piece.split()))
            rows.append(np.array(numbers, dtype=np.int64))
        self._learn()
        starts = np.cumsum(self._sizes) - self._sizes
        return [self._ids[_take(self._sizes, starts, row)] for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, word ends included, as the
        vocabulary names no decoder."""
        return " ".join(map(self._tables["names"].__getitem__, ids.tolist()))


@lru_cache(1)
def _loaded(vocabulary: str) -> WordBpe:
    """One object for all tasks of a Python worker, with what it has cut."""
    return WordBpe(vocabulary)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    yield group


def _by_text(docs: DataFrame, bpe: WordBpe, id_col: str, text_col: str, columns: str, made: Callable[[np.ndarray], tuple]) -> DataFrame:
    """The id of each row with ``columns`` made from the token ids of its text."""
    chosen = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = f"_id {chosen.schema['_id'].dataType.simpleString()}, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [to_arrow_type(f.dataType) for f in StructType.fromDDL(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = 0
            for group in _groups(batch.column(1).to_pylist()):
                rows = [made(ids) for ids in bpe.encode(group)]
                own = batch.column(0).slice(done, len(group))
                done += len(group)
                values = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([own, *values], names=names)

    return chosen.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def encode_texts(docs: DataFrame, bpe: WordBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (token ids as
    little-endian unsigned 32-bit numbers) and ``n_tokens``.  Null and empty
    texts have no tokens."""
    return _by_text(docs, bpe, id_col, text_col, "ids binary, n_tokens bigint", lambda ids: (ids.tobytes(), len(ids)))


def decode_ids(encoded: DataFrame, bpe: WordBpe, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded`` beside it: the text of its ids."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else bpe.decode(np.frombuffer(i, dtype="<u4")) for i in ids.to_pylist()], pa.string())

    return encoded.withColumn("decoded", decoded(F.col(ids_col)))


def token_digests(docs: DataFrame, bpe: WordBpe, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens`` and SHA-256 digests
    of the token ids and of the text decoded from them, made in one pass; with
    ``keep_ids`` the ids as well."""

    def digests(ids: np.ndarray) -> tuple:
        raw = ids.tobytes()
        made = len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()
        return (*made, raw) if keep_ids else made

    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return _by_text(docs, bpe, id_col, text_col, columns, digests)
