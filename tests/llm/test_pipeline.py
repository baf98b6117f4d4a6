"""The stages of the corpus pipeline on small tables with odd rows, and a whole run."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, component_id string"


def table(spark, rows):
    """Documents with two columns more, whose names the operators also use."""
    return spark.createDataFrame([(doc, text, "en", "a", len(text or ""), "s", "c") for doc, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up: a table of documents of which some hold a mild insult, and their labels."""
    rng, path = random.Random(6), tmp_path_factory.mktemp("corpus")
    rows = [(i, sentence(rng, 60) + (" nitwit" if i % 5 == 0 else "")) for i in range(300)]
    rows += [(None, sentence(rng, 40)), (7, rows[7][1]), (7, rows[7][1]), (400, None), (401, ""), (402, rows[8][1] + " indeed")]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


LONG = " ".join(f"w{i}" for i in range(70))
LINES = "a first line here\nand a second one\nthen a third line"
ROWS = [(5, f"own words {LONG}"), (None, f"no id {LONG}"), (3, LINES), (3, LINES), (9, f"new\n{LINES}"), (4, None), (6, ""), (None, "alone")]


def texts(result):
    return sorted((str(r.doc_id), r.text) for r in result.collect())


def test_stages_with_odd_rows(spark, folder):
    docs = table(spark, ROWS)
    for name, stage in pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns, name
        assert all(r.n_chars == len(r.text or "") for r in got.collect()), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert pipeline.pack(spark, docs.limit(0), folder).count() == 0


def test_toxic_rows_go_and_others_stay(spark, folder):
    odd = [(doc and doc + 1000, text) for doc, text in ROWS]
    labelled = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 300")
    docs = labelled.unionByName(table(spark, [*odd, (None, "what a nitwit"), (1003, "that nitwit again")]))
    got = [(r.doc_id, r.text) for r in pipeline.drop_toxic(spark, docs, folder).collect()]
    assert sorted((r for r in got if r[0] is None or r[0] >= 1000), key=str) == sorted(odd, key=str)
    assert {doc for doc, _ in got if doc and doc < 300} == {i for i in range(300) if i % 5}


def test_one_of_equal_rows_keeps_its_lines(spark, folder):
    got = texts(pipeline.drop_repeated_lines(spark, table(spark, ROWS), folder))
    assert [t for d, t in got if d == "3"] == ["", LINES] and ("9", "new") in got and ("None", "alone") in got and ("4", "") in got


def test_one_of_equal_rows_stays(spark, folder):
    got = texts(pipeline.drop_near_duplicates(spark, table(spark, ROWS), folder))
    assert [d for d, _ in got].count("3") == 1 and ("None", "alone") in got and ("4", None) in got and ("6", "") not in got


def test_passages_stay_with_the_row_that_has_an_id(spark, folder):
    got = texts(pipeline.drop_repeated_passages(spark, table(spark, ROWS), folder))
    assert ("5", ROWS[0][1]) in got and ("None", "no id") in got and got.count(("3", LINES)) == 2


def test_every_row_is_packed(spark, folder):
    got = pipeline.pack(spark, table(spark, ROWS), folder).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(d) for d, _ in ROWS)


def test_whole_run(spark, folder):
    got = pipeline.run(spark, folder)
    kept = [r.doc_id for r in got.where("start = 0 and doc_tokens > 1").collect()]
    assert not [d for d in kept if d is not None and d < 300 and d % 5 == 0]
    assert kept.count(7) == 1 and None in kept and len(kept) > 230
    result = Path(urlparse(got.inputFiles()[0]).path).parent
    assert [p.name for p in result.parent.iterdir()] == [result.name] == ["4"]
