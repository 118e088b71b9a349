"""The whole pipeline over small tables with odd rows."""

import os

import pytest

import corpus_pipeline
from riskframe import workspace

# Made-up documents: prose, copies, an item of a benchmark, an address, and rows without text.
PROSE = [
    f"The {thing} stood by the river for many years, and people came to see it in spring. "
    f"Nobody knew who had built the {thing}, but everyone had a story about it, and most were long."
    for thing in ("mill", "house", "bridge", "tower", "church", "barn", "school", "station")
]
ITEM = "Which of these four metals melts at the lowest temperature when heated slowly in an open dish at sea level"


@pytest.fixture()
def folder(spark, tmp_path):
    texts = {i: text for i, text in enumerate(PROSE)}
    texts |= {20: PROSE[0], 21: f"{PROSE[1]} {ITEM}?", 22: f"Write to anna@example.org. {PROSE[2]}{PROSE[3]}", 23: None, 24: ""}
    texts |= {30 + i: f"x{i} $$ {i} %% ## !! {i}{i} ;; qq {i} ~~" for i in range(8)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i < 30), 0) for i in texts if i not in (23, 24)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    written = []
    fresh_dir = workspace.fresh_dir
    monkeypatch.setattr(corpus_pipeline, "fresh_dir", lambda *args: written.append(fresh_dir(*args)) or written[-1])
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in packed}
    assert {2, 3, 4, 5, 6, 7} <= kept
    assert not kept & {21, *range(30, 38)}
    assert len(kept & {0, 20}) == 1
    assert sum(row.length for row in packed if row.doc_id == 4) == next(r.doc_tokens for r in packed if r.doc_id == 4)
    # Texts from before personal data was hidden don't stay.
    assert [workspace.path_exists(spark, path) for path in written] == [False] * 4 + [True]
