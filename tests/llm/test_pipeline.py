"""The pipeline, and what holds for every corpus query."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from skyledger.llm import queries
from skyledger.storage.workspace import materialize
from tests.compare import physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    generate_text,
    read_rows,
    write_corpus,
)

NATIVE_QUERIES = [queries.document_shards, queries.source_mix]
QUERIES = [
    queries.document_languages,
    queries.embedding_neighbours,
    queries.documents_without_boilerplate,
    queries.token_round_trip,
    queries.near_copy_groups,
    queries.exact_copy_groups,
    queries.quality_selection,
    queries.secret_spans,
    *NATIVE_QUERIES,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_no_rows_and_no_plan_pairs_all_rows(
    spark, tmp_path, monkeypatch, query
):
    forbidden = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
    forbidden += ["Python", "Arrow", "Pandas", "RDD"] if query in NATIVE_QUERIES else []
    write = DataFrameWriter.parquet

    def checked(rows):
        assert not [step for step in forbidden if step in physical_plan(rows)]
        return rows

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (checked(writer._df), write(writer, path)),
    )
    assert checked(query(spark, write_corpus(tmp_path))).collect() == []


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, tmp_path):
    clean = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(100)]
    # The junk is made up for the test.
    junk = [(n, f"word{n} " * 200, "en", "a") for n in range(100, 130)]
    copies = [
        (500, generate_text(0, 200).capitalize(), "en", "a"),
        (2000, LONG_TEXT + " more", "en", "a"),
    ]
    data_dir = write_corpus(
        tmp_path, labels=[(n, int(n < 100)) for n in range(0, 130, 2)]
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES

    docs = create_df(spark, clean + junk + copies + EDGE_CASE_ROWS)
    ids = [Counter(row[0] for row in collect_documents(docs))]
    for _, stage in filters:
        result = materialize(stage(spark, docs, data_dir))
        assert result.columns == docs.columns and set(collect_documents(result)) <= set(
            collect_documents(docs)
        )
        docs = result
        ids.append(Counter(row[0] for row in collect_documents(docs)))

    assert ids[0] - ids[1] == Counter([*range(100, 130), 1001, 1002, 1003, None])
    assert ids[1] - ids[2] == Counter([0, 1005])
    assert ids[2] - ids[3] == Counter([2000])
    assert ids[3].total() < ids[4].total() and all(
        ids[4][n] <= 2 * ids[3][n] for n in ids[4]
    )
    encoded = (
        tokenize(spark, docs.union(create_df(spark, [(3000, None)])), data_dir)
        .drop("token_ids")
        .collect()
    )
    assert Counter(row.doc_id for row in encoded) == ids[4] + Counter([3000])
    assert all(
        row.round_trip and (row.n_tokens == 0) == (row.doc_id == 3000)
        for row in encoded
    )
    assert all(encoded[0][name] == name for name in CONFLICTING_COLUMNS)


def test_a_realistic_corpus_loses_its_junk_and_copies(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    junk = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"] == 0
    }
    mixed = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "round_trip").collect()
    )
    copies = Counter(row.doc_id for row in mixed)
    assert all(row.round_trip for row in mixed) and set(copies.values()) == {1, 2}
    assert (
        len({texts[doc_id].lower() for doc_id in copies})
        == len(copies)
        > 0.6 * len(texts)
    )
    assert len(junk & copies.keys()) <= 0.05 * len(junk)
