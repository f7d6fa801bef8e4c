"""Test each stage of the corpus pipeline on synthetic documents with injected defects."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from undertone.sources.workspace import materialize

FOOTER = "All rights reserved, page 1"
PASSAGE = corpus.generate_prose(20, 90)
UNIQUE_TEXTS = [
    corpus.generate_prose(seed, 150, "ta ri on el mu sa ken lo ver")
    for seed in range(10)
]
DOCUMENTS = {
    0: UNIQUE_TEXTS[0],
    1: "too short",
    2: f"{UNIQUE_TEXTS[2]}\n{FOOTER}",
    3: f"{UNIQUE_TEXTS[3]}\n{FOOTER.replace('1', '2')}",
    4: UNIQUE_TEXTS[0],
    5: UNIQUE_TEXTS[5],
    6: UNIQUE_TEXTS[5].replace("ta", "TA"),
    7: f"{UNIQUE_TEXTS[7]}1{PASSAGE}",
    8: f"{PASSAGE}2{UNIQUE_TEXTS[8]}",
    9: None,
}


def documents(spark, rows):
    return corpus.table(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )


def test_each_stage_produces_expected_output(spark):
    docs = corpus.with_extra_columns(
        documents(spark, DOCUMENTS.items()), "kept_text", "kept"
    )
    input_dtypes, expected = docs.dtypes, dict(DOCUMENTS)
    changes_by_stage = [
        {1: None},
        {3: UNIQUE_TEXTS[3], 4: None},
        {6: None},
        {7: f"{UNIQUE_TEXTS[7]}1", 8: f"2{UNIQUE_TEXTS[8]}"},
    ]
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES[:-1], changes_by_stage, strict=True
    ):
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        docs = materialize(stage(spark, docs, ""))
        rows = docs.collect()
        assert sorted((row.doc_id, row.text) for row in rows) == list(expected.items())
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text) and row.kept_text == "extra" for row in rows
        )
        corpus.assert_extra_columns_preserved(rows)

    tokenizer = Tokenizer.from_file(corpus.vocabulary_path("word_bpe_49k.json"))
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {
        row.doc_id: np.frombuffer(row.tokens, "<u4").tolist() for row in chunks
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected.items()
    }


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("p", 51), ("s", 50))
    )
    wrapped = passage.replace("0 ", "0\n")
    assert len(passage.encode()) < 400
    unchanged = {
        3: f"{UNIQUE_TEXTS[3]} {short_passage}",
        4: f"{short_passage} {UNIQUE_TEXTS[4]}",
        5: UNIQUE_TEXTS[5],
    }
    rows = {
        0: f"{UNIQUE_TEXTS[0]} {passage} end",
        1: f"{passage}\n{UNIQUE_TEXTS[1]}",
        2: f"{UNIQUE_TEXTS[2]} {wrapped}",
        6: passage,
    } | unchanged
    deduped_rows = corpus_pipeline.suffix_array_dedup(
        spark, documents(spark, rows.items()), ""
    ).collect()
    expected = {
        0: f"{UNIQUE_TEXTS[0]}  end",
        1: f"\n{UNIQUE_TEXTS[1]}",
        2: f"{UNIQUE_TEXTS[2]} ",
    } | unchanged
    assert sorted((row.doc_id, row.text, row.n_chars) for row in deduped_rows) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    "rows, kept_ids",
    [([], set()), (corpus.edge_case_documents(), {None, 1002, 1003, 1005, 2**63 - 1})],
    ids=["empty", "odd"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept_ids):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    doc_ids = [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ]
    assert set(doc_ids) == kept_ids and doc_ids.count(1002) <= 1
