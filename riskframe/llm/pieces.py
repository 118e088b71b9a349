"""Encode texts with a SentencePiece BPE model, and decode the ids again.

A text is cut where no piece of the vocabulary can reach across, most often
before the spaces that lead a word.  Equal parts are encoded once per batch, all
together, by rounds of merges over flat arrays (see ``merges``), and kept for the
next batches.  The ids are those that the sentencepiece library gives.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from riskframe.llm.merges import MergeTable, Recent, slices

SPACE = "▁"  # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Characters of new parts merged together: few enough for the processor's cache.
LEARNED = 20_000
# The library gives a replacement character for each byte that is no part of a character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Text to ids and back, for BPE models that leave texts as they are and encode rare characters as bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, normalizer = proto.trainer_spec, proto.normalizer_spec
        plain = normalizer.add_dummy_prefix and normalizer.escape_whitespaces and not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or spec.treat_whitespace_as_suffix)
        kinds = np.array([p.type for p in proto.pieces])
        if spec.model_type != spec.BPE or not plain or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("this needs a BPE model without normalization or special pieces")
        self.begin, self.end = spec.bos_id, spec.eos_id
        pieces = [p.piece for p in proto.pieces]
        ids = {piece: i for i, piece in enumerate(pieces) if kinds[i] == NORMAL}
        self.bytes = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)])
        self._prepare_decoding(pieces, kinds, spec.unk_surface)

        # Characters that stand in pieces but are none themselves get symbols after the pieces.
        extra = sorted({c for piece in ids for c in piece} - set(ids))
        symbols = ids | {c: len(pieces) + i for i, c in enumerate(extra)}
        order = {score: i for i, score in enumerate(sorted({-proto.pieces[i].score for i in ids.values()}))}
        rank = {piece: order[-proto.pieces[i].score] for piece, i in ids.items()}
        splits = [
            (symbols[piece[:k]], symbols[piece[k:]], rank[piece], i)
            for piece, i in ids.items() for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        ]
        # A piece that ends or begins another of the same or a better rank must merge one by one.
        singly = {
            ids[part] for piece in ids for k in range(1, len(piece)) for part in (piece[:k], piece[k:])
            if part in ids and rank[piece] <= rank[part]
        }
        self.table = MergeTable(np.array(splits), len(pieces) + len(extra), np.array(sorted(singly), dtype=int))
        self.pieces = len(pieces)

        characters = [s for s in symbols if len(s) == 1]
        #: A number for each character of the pieces, from 1, and which of them stand side by side in a piece.
        self.numbers = np.zeros(0x110000, dtype=np.int32)
        self.numbers[list(map(ord, characters))] = np.arange(1, len(characters) + 1)
        self.characters = np.array([0, *map(ord, characters)])
        self.symbols = np.array([0, *map(symbols.get, characters)])
        self.neighbours = np.zeros((len(characters) + 1, len(characters) + 1), dtype=bool)
        pairs = np.array([(ord(a), ord(b)) for piece in ids for a, b in pairwise(piece)])
        self.neighbours[tuple(self.numbers[pairs].T)] = True
        self.parts = self._cut_before_words(ids)
        self.known = Recent()

    def _cut_before_words(self, ids: dict[str, int]) -> re.Pattern:
        """Cuts a text before the spaces that lead a word.

        A run of more spaces than the longest piece of spaces holds begins with
        that piece, if the merges show so; then it is cut off too.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids):
            return re.compile("(?s).+")
        longest = max(len(piece) for piece in ids if set(piece) == {SPACE})

        def run(length: int) -> list[int]:
            spaces = np.full(length, ids[SPACE])
            return self.table.merge(spaces, np.zeros(length, dtype=int))[0].tolist()

        regular = all(run(n) == [ids[SPACE * longest], *run(n - longest)] for n in range(longest, 3 * longest))
        mixed = any(piece.startswith(SPACE * 2) and set(piece) != {SPACE} for piece in ids)
        long_run = f"{SPACE}{{{longest}}}(?={SPACE})|" if regular and not mixed else ""
        return re.compile(f"{long_run}{SPACE}*+[^{SPACE}]++|{SPACE}++")

    def _learn(self, parts: list[str]) -> None:
        code = np.frombuffer("".join(parts).encode("utf-32-le"), dtype="<u4")
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        part = np.repeat(np.arange(len(parts)), lengths)
        number = self.numbers[code]
        known = number > 0
        # Unknown characters never merge; their code, after all symbols, is kept for the bytes.
        last = self.table.symbols
        # Cut wherever two characters stand side by side in no piece.
        cut = ~self.neighbours[number[:-1], number[1:]] | (part[1:] != part[:-1])
        word = np.append(0, np.cumsum(cut))
        part_of_word = part[np.flatnonzero(np.append(True, cut))]

        merged, words = self.table.merge(self.symbols[number[known]], word[known])
        symbols = np.concatenate([merged, last + code[~known].astype(np.int64)])
        words = np.concatenate([words, word[~known]])
        order = np.argsort(words, kind="stable")  # an unknown character is a word of its own
        symbols, part = symbols[order], part_of_word[words[order]]
        symbols, part = self._spell_out(symbols, part)
        ends = np.searchsorted(part, np.arange(len(parts) + 1)) * 4
        ids = symbols.astype("<u4").tobytes()
        self.known.add(dict(zip(parts, (ids[a:b] for a, b in pairwise(ends.tolist())), strict=True)))

    def _spell_out(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no pieces as their UTF-8 bytes."""
        rare = symbols >= self.pieces
        if not rare.any():
            return symbols, part
        extra = {int(s): int(c) for c, s in zip(self.characters, self.symbols, strict=True) if s >= self.pieces}
        spelled = [chr(extra.get(s, s - self.table.symbols)).encode() for s in symbols[rare].tolist()]
        count = np.ones(len(symbols), dtype=np.int64)
        count[rare] = [len(s) for s in spelled]
        out = np.repeat(symbols, count)
        out[np.repeat(rare, count)] = self.bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return out, np.repeat(part, count)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, with those that mark its begin and end."""
        return [np.frombuffer(ids, dtype="<u4") for ids in self.encode_bytes(texts)]

    def encode_bytes(self, texts: list[str]) -> list[bytes]:
        """The same ids as little-endian bytes."""
        cut = [self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if new := self.known.missing(set().union(*cut)):
            for part in slices(new, LEARNED):
                self._learn(part)
        lookup = self.known.now.__getitem__
        ends = [np.array([i], dtype="<u4").tobytes() for i in (self.begin, self.end)]
        return [b"".join((ends[0], *map(lookup, parts), ends[1])) for parts in cut]

    def _prepare_decoding(self, pieces: list[str], kinds: np.ndarray, unknown: str) -> None:
        def surface(i: int, piece: str) -> bytes:
            if kinds[i] == BYTE:
                return bytes([int(piece[3:5], 16)])
            return {CONTROL: "", UNKNOWN: unknown}.get(int(kinds[i]), piece.replace(SPACE, " ")).encode()

        self.surfaces = [surface(i, piece) for i, piece in enumerate(pieces)]
        self.controls = kinds == CONTROL
        self.leads = np.array([piece.startswith(SPACE) for piece in pieces])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        control = self.controls[ids]
        # Bytes on both sides of a control piece are no part of one character.
        runs = [run[~self.controls[run]] for run in np.split(ids, np.flatnonzero(control))]
        text = "".join(b"".join(map(self.surfaces.__getitem__, run.tolist())).decode("utf-8", "each_byte") for run in runs)
        return text[1:] if not control.all() and self.leads[ids[~control][0]] else text


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One for all tasks that a Python process runs, as they meet the same words."""
    return PieceCodec(model)


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, the ``ids`` of each text, and the text ``decoded`` from them.

    The ids are packed as little-endian unsigned 32-bit integers, as training files hold them.
    A null text counts as empty, and an empty one has only the ids for begin and
    end.  ``model_path`` is a SentencePiece model; by default piece_bpe_32k.model
    in the folder TOKENIZER_DIR.  Control strings in a text are ordinary text.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text").to_pylist()):
                ids = pieces.encode_bytes(texts)
                decoded = [pieces.decode(np.frombuffer(i, dtype="<u4")) for i in ids]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(done, len(texts)),
                    pa.array(ids, pa.binary()), pa.array(decoded, pa.string()),
                ], ["doc_id", "ids", "decoded"])
                done += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, ids binary, decoded string")
