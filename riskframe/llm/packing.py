"""Pack tokenized documents into training sequences of equal length.

A document longer than a sequence fills whole ones first.  What remains is
placed as it arrives, by the sum-of-squares rule: of all fill levels that have
room for it, and a new sequence, choose the one after which the squared counts
of partly filled sequences per level add up to the least.  This keeps the
levels varied, so that most remainders soon find a place that they fill up.

Each task packs the documents it reads, without moving them.  At its end, the
emptiest open sequences are cut up to fill the others, so that at most one
sequence per task is left with room.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskframe.llm.merges import MergeTable, Recent, slices

ID_BYTES = 4
# Characters that the tokenizer keeps or lowers each by itself: ASCII, Latin letters, and punctuation.
_PLAIN = r"\t\n\r\x20-\x7e\u00c0-\u012f\u0131-\u017f\u2010-\u2027"
PLAIN = re.compile(f"[{_PLAIN}]*")
#: How the tokenizer word_bpe_49k.json splits such text once it is in lower case.
_LETTERS = r"a-z\u00df-\u00f6\u00f8-\u017f"
WORDS = re.compile(f"[{_LETTERS}]++|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\\s0-9{_LETTERS}]++")
WHITE = re.compile(r"[\t\n\r ]+")
#: Characters of new words merged together: few enough for the processor's cache.
LEARNED = 20_000
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
PIECE_FIELDS = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]


class TextIds:
    """Ids of texts as little-endian bytes, equal to those that the tokenizer gives.

    Words of plain characters are encoded here, all new ones together, and kept
    for the next texts.  A string with any other character goes to the tokenizer
    as it is, since normalizing can change what stands beside it.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(vocabulary)["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])]
        self.table = MergeTable(np.array(merges), len(ids))
        # How the tokenizer writes each byte as a character.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        signs = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.inside = np.array([ids[signs[b]] for b in range(256)])
        self.last = np.array([ids[signs[b] + suffix] for b in range(256)])
        self.known = Recent()

    def _learn(self, words: list[str]) -> None:
        spelled = [word.encode() for word in words]
        code = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        ends = np.cumsum([len(s) for s in spelled])
        symbols = self.inside[code]
        symbols[ends - 1] = self.last[code[ends - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        symbols, word = self.table.merge(symbols, word)
        ids = symbols.astype("<u4").tobytes()
        cuts = (np.searchsorted(word, np.arange(len(words) + 1)) * ID_BYTES).tolist()
        self.known.add(dict(zip(words, (ids[a:b] for a, b in pairwise(cuts)), strict=True)))

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words of plain characters, and whole strings between white space that hold others."""
        if PLAIN.fullmatch(text):
            return WORDS.findall(text.lower())
        strings = filter(None, WHITE.split(text))
        return [w for s in strings for w in (WORDS.findall(s.lower()) if PLAIN.fullmatch(s) else [s])]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        new = self.known.missing(set().union(*split))
        others = [s for s in new if not PLAIN.fullmatch(s)]
        for words in slices(list(set(new).difference(others)) if others else new, LEARNED):
            self._learn(words)
        if others:
            found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            self.known.add({s: np.array(f.ids, dtype="<u4").tobytes() for s, f in zip(others, found, strict=True)})
        return [b"".join(map(self.known.now.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def text_ids(vocabulary: str) -> TextIds:
    """One for all tasks that a Python process runs, as they meet the same words."""
    return TextIds(vocabulary)


@dataclass
class Piece:
    """Ids from ``start`` on of a document with ``doc_tokens`` ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[: at * ID_BYTES]),
            Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at * ID_BYTES:]),
        )


class SequencePacker:
    """Places pieces into sequences of ``size`` ids and gives out the full ones."""

    def __init__(self, size: int):
        self.size = size
        #: Open sequences by fill level, and how many there are of each.
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, dtype=np.int64)

    def best_level(self, length: int) -> int:
        """The level, 0 for a new sequence, where a piece adds least to the sum of squares."""
        below = self.counts[: self.size - length + 1]
        change = self.counts[length:] - below + 1
        change[-1] = -below[-1]  # a full sequence is no longer open
        change[below == 0] = np.iinfo(np.int64).max
        change[0] = self.counts[length]
        # Of equal changes the fullest sequence is taken.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if not len(piece):
            return
        level = self.best_level(len(piece))
        sequence = self.levels[level].pop() if level else []
        self.counts[level] -= bool(level)
        sequence.append(piece)
        level += len(piece)
        if level == self.size:
            yield sequence
        else:
            self.levels[level].append(sequence)
            self.counts[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """The open sequences, the fullest filled up with pieces of the emptiest."""
        left = deque(s for level in reversed(self.levels) for s in level)
        while left:
            sequence = left.popleft()
            room = self.size - sum(map(len, sequence))
            while room and left:
                piece = left[-1].pop()
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    left[-1].append(rest)
                sequence.append(piece)
                room -= len(piece)
                if not left[-1]:
                    left.pop()
            yield sequence


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, size: int = 2048, end_id: int = 1
) -> DataFrame:
    """Where the ids of every document (doc_id, text) go: one row per piece.

    A document is its text's ids and then ``end_id``; null text counts as empty.
    A piece has ``length`` ids from ``start`` on and begins at ``offset`` of its
    sequence.  ``tokenizer_path`` is the file of a tokenizer that splits words as
    WORDS does; by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    Control strings in a text are encoded as ordinary text.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, rows = text_ids(vocabulary.value), SequencePacker(size), []
        next_id = TaskContext.get().partitionId() << 33

        def place(sequences: Iterator[list[Piece]]) -> None:
            nonlocal next_id
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, next_id, offset))
                    offset += len(p)
                next_id += 1

        def packed() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(PIECE_FIELDS)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE_FIELDS)

        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in slices([text or "" for text in batch.column("text").to_pylist()]):
                for ids in words.encode(texts):
                    ids += end
                    place(packer.add(Piece(next(doc_ids), 0, len(ids) // ID_BYTES, ids)))
            yield packed()
            rows.clear()
        place(packer.finish())
        yield packed()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
