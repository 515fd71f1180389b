"""Each stage of the corpus pipeline on made-up documents, with columns named like internal ones."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_words string, toxicity int, n_removed int, votes int"


def sentence(draw: random.Random) -> str:
    return " ".join(draw.choice("abcdefgh") + draw.choice("klmnop") * draw.randint(1, 4) for _ in range(9)).capitalize() + "."


def prose(seed: int, sentences: int = 12) -> str:
    draw = random.Random(seed)
    return "\n".join(sentence(draw) for _ in range(sentences))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for documents 0 to 119, every fourth of them toxic."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, texts: dict):
    return spark.createDataFrame([(i, t, f"own {i}", i, -1, 7) for i, t in texts.items()], SCHEMA)


def run(spark, name, docs, folder):
    result = dict(pipeline.STAGES)[name](spark, docs, folder)
    rows = result.collect()
    if name != "packing":
        assert result.columns == docs.columns
        assert all((r.n_words, r.toxicity, r.n_removed, r.votes) == (f"own {r.doc_id}", r.doc_id, -1, 7) for r in rows)
    assert dict(pipeline.STAGES)[name](spark, docs.limit(0), folder).count() == 0
    return {r.doc_id: r for r in rows}


def test_toxic_documents_go(spark, folder):
    texts = {i: prose(i) + (" You zorkelbart, you zorkelnich!" if i % 4 == 0 else "") for i in range(160)} | {901: None, 902: ""}
    kept = run(spark, "toxicity", documents(spark, texts), folder)
    assert set(kept) == {i for i in texts if i % 4}


def test_poor_documents_go(spark, folder):
    texts = {i: prose(i) for i in range(80)} | {i: "&& ".join(prose(i).split()) + "&&" for i in range(80, 90)}
    texts |= {900: None, 901: "too short", 902: "again and " * 300}
    assert set(run(spark, "quality", documents(spark, texts), folder)) == set(range(80))


def test_one_document_of_each_group_stays(spark, folder):
    texts = {i: prose(i) for i in range(10)} | {i: prose(i - 10) + " End" for i in range(10, 20)} | {900: None, 901: ""}
    assert set(run(spark, "near_duplicates", documents(spark, texts), folder)) == {*range(10), 900, 901}


def test_repeated_passages_are_cut_once(spark, folder):
    shared = prose(99, 5)
    texts = {i: f"{prose(i)}\n{shared}\n{prose(i + 50)}" for i in range(4)} | {900: None}
    cut = run(spark, "repeated_passages", documents(spark, texts), folder)
    assert cut[0].text == texts[0] and cut[900].text is None
    assert all(shared not in cut[i].text and prose(i) in cut[i].text for i in (1, 2, 3))


def test_all_documents_are_packed(spark, folder):
    texts = {i: prose(i) for i in range(30)} | {900: None}
    pieces = run(spark, "packing", documents(spark, texts), folder)
    assert set(pieces) == set(texts) and pieces[900].length == 1
