"""Archives are read back as written, and sequences hold every id once."""

import io
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskframe.llm import warc
from riskframe.llm.merges import Recent
from riskframe.llm.packing import Piece, SequencePacker, TextIds, pack_documents


def source(data: bytes) -> warc.Source:
    return warc.Source(pa.PythonFile(io.BytesIO(data), mode="r"), len(data))


def test_every_record_has_one_owner():
    rng = np.random.default_rng(5)
    inner = b"".join(warc._record(f"urn:inner:{i}", None, None, rng.bytes(300), "d") for i in range(40))
    payloads = [b"", b"text" * 1000, inner, rng.bytes(200_000), *(rng.bytes(int(n)) for n in rng.integers(0, 3000, 60))]
    data = b"".join(warc._record(f"urn:outer:{i}", "http://a/ü\r\n", None, p, "d") for i, p in enumerate(payloads))
    for size in (700, 10_000, 65_536, len(data)):
        found = [
            warc.parse_record(r) for start in range(0, len(data), size)
            for r in warc.records_in_range(source(data), start, start + size)
        ]
        assert [f["record_id"] for f in found] == [f"urn:outer:{i}" for i in range(len(payloads))]
        assert [f["payload"] for f in found] == payloads
    damaged = data[:5] + b"damaged" + data[12:]
    assert len(list(warc.records_in_range(source(damaged), 0, len(data)))) == len(payloads) - 1
    assert len(list(warc.records_in_range(source(data[:-9]), 0, len(data)))) == len(payloads) - 1


def test_pages_round_trip(spark):
    rows = [(3, "http://a/", "same"), (1, None, "same"), (2, "x", None), (4, "y", ""), (5, "z", "é"), (None, "n", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.archive_pages(spark, pages)
    found = {r.page_id: r for r in warc.page_records(warc.read_archives(files, range_bytes=100)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1),
        2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert (found[3].payload_bytes, found[5].payload_bytes) == (4, 2)
    assert found[3].payload_digest == warc.payload_digest(b"same")
    assert warc.read_archives(warc.archive_pages(spark, pages.limit(0))).count() == 0


def test_packer_fills_sequences():
    rng = np.random.default_rng(2)
    packer, sequences = SequencePacker(64), []
    lengths = [int(n) for n in rng.integers(1, 200, 500)]
    for i, n in enumerate(lengths):
        sequences += packer.add(Piece(i, 0, n, bytes(4 * n)))
    sequences += packer.finish()
    used = [sum(map(len, s)) for s in sequences]
    assert sum(used) == sum(lengths) and len(used) == -(-sum(lengths) // 64)
    assert sum(n < 64 for n in used) <= 1


def test_pieces_hold_the_tokenizers_ids(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {1: "Don't SHOUT, it's 2024!", 2: None, 3: "", 4: "Σίσυφος İstanbul ½ é\u0301 \x1c日本語", 5: "word " * 5000, None: "x"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(table, size=128).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert set(pieces) == set(texts)
    for doc_id, rows in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at: at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for rows in sequences.values():
        ends = sorted((r.offset, r.offset + r.length) for r in rows)
        assert ends[0][0] == 0 and ends[-1][1] <= 128
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))


def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_are_the_tokenizers_for_every_character():
    tokenizer = Tokenizer.from_str(vocabulary())
    tokenizer.encode_special_tokens = True
    characters = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"{c} a{c}b " for c in characters[i:i + 8]) for i in range(0, len(characters), 8)]
    # Marks that combine with the letter before them, also as the first character of a word.
    texts += [f"{c}\u030c {c}\u0301x \u0331{c}" for c in characters[:0x600]]
    texts += ["J\u030c alpha beta", "alpha beta", "<|endoftext|> don't 'S x_1 12-ab's"]
    found = TextIds(vocabulary()).encode(texts)
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [text for text, f, w in zip(texts, found, want, strict=True) if f != np.array(w.ids, dtype="<u4").tobytes()] == []


def test_kept_strings_are_bounded():
    known = Recent(most=50, most_characters=1000)
    for i in range(100):
        strings = {"often", f"word{i}", f"word{i // 2}"}
        known.add({s: s.encode() for s in known.missing(strings)})
        assert strings <= set(known.now)
        assert len(known.now) + len(known.before) < 120
    assert known.missing({"often"}) == []
