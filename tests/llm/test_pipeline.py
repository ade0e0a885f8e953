"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from engagekit.llm import bpe
from tests.llm.test_documents import vocabulary

#: The columns of the documents table and some that bear the names of intermediate results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, kept string, spans string, component_id string, n_words string")
QUESTION = ("A train leaves the old town with 40 people, and at the next stop Maria sees 40 people, "
            "so how many seats of 95 are free after 3 hours?")


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abdegiklmnorstu", k=6)) for _ in range(10)) + "."
                     for _ in range(sentences))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    passage = prose(90, 7)
    return {1: prose(1), 2: prose(2) + "\n" + passage, 3: prose(2) + "\n" + passage, 4: passage + "\n" + prose(4),
            5: prose(5) + "\n" + QUESTION.replace("40", "61").replace("Maria", "Ahmed"), 6: None, 7: "", 8: "too short.",
            9: prose(9) + "\nHome | News | Sport | Shop", None: prose(10)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, None, None, *"abcde") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, QUESTION), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def after(name: str) -> dict[int | None, str]:
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        assert all(r.row + r.kept + r.spans + r.component_id + r.n_words == "abcde" for r in rows)
        assert sum(r.doc_id == 1 for r in rows) == 2
        return {r.doc_id: r.text for r in rows}

    cleaned = after("quality rules")
    assert cleaned.keys() == texts.keys() - {6, 7, 8}
    assert cleaned[9] == prose(9) and cleaned[1] == texts[1]
    assert after("near-duplicates").keys() == texts.keys() - {3, 7}  # null and empty texts are alike
    cut = after("repeated passages")
    assert cut.keys() == texts.keys() - {3, 6, 7}
    assert cut[2] == texts[2] and cut[4].split() == prose(4).split()
    assert after("decontamination").keys() == texts.keys() - {5}


def test_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1, 2, 4, 9]
    machine = bpe.transducer(vocabulary())
    assert all(r.ids == bpe.encode_all(machine, [r.text.encode()])[0].tolist() for r in rows)


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
