"""Tests for language identification."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from skyledger.llm import language_id
from skyledger.llm.language_id import identify_languages, fit_language_filters
from skyledger.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    generate_text,
    read_rows,
    write_corpus,
)

# Use more languages than fit in one byte of a filter slot, each with a distinct alphabet.
ALPHABETS = {"en": "etaoinshr"} | {
    f"x{n}": "".join(chr(0x4E00 + 64 * n + i) for i in range(9)) for n in range(10)
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_text(n, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(3)
    ]
    return fit_language_filters(create_df(spark, rows + EDGE_CASE_ROWS))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: is_held_out(doc_id) for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            (n, generate_text(n, letters="xyzq"), "hidden")
            if is_held_out(n)
            else (n, generate_text(n), "en")
        )
        for n in range(30)
    ]
    predictions_df = document_languages(
        spark, write_corpus(tmp_path, documents=[*rows, (None, "xyz", "nameless")])
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"en"}


def test_identifies_languages_in_every_filter_byte_plane(filters):
    for lang, letters in ALPHABETS.items():
        predicted_lang, score = filters.best(
            generate_text("new", 20, letters).upper().encode()
        )
        assert predicted_lang == lang and score > 0.5


def test_every_edge_case_row_gets_a_prediction(spark, filters):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 … 😀", "en", None), (2, "ж", "x1", None)]
    result_df = identify_languages(
        create_df(spark, rows).selectExpr("*", "7 AS lang_pred", "'high' AS score"),
        filters,
    )
    assert collect_documents(result_df) == in_order(rows)
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in result_df.drop("text").collect()
    }
    assert {predictions[doc_id] for doc_id in (1, 1001, 1002, 1003)} == {("und", 0)}
    assert predictions[2] == ("en", 0)
    assert predictions[1004] == ("en", pytest.approx(1, abs=0.01))


def test_ngrams_are_preserved_across_window_boundaries(filters, monkeypatch):
    text = (generate_text(1) + generate_text(2, letters=ALPHABETS["x3"])).encode()
    expected = filters.shares(text)
    monkeypatch.setattr(language_id, "WINDOW_BYTES", 4)
    assert np.array_equal(filters.shares(text), expected)


def test_false_positive_correction_removes_saturated_filter_bias(spark):
    low_resource_text = generate_text(2, 40, letters="quxyz")
    unknown_text = generate_text(3, 120, letters="bcdfgjklmpvw")
    small_filters = fit_language_filters(
        create_df(
            spark, [(1, generate_text(1, 3000), "rich"), (2, low_resource_text, "poor")]
        ),
        slots_per_gram=1,
    )
    uncorrected = replace(small_filters, false_positive_rates=np.zeros(2))
    assert uncorrected.best(f"{unknown_text} {low_resource_text}".encode())[0] == "rich"
    assert (
        small_filters.best(f"{unknown_text} {low_resource_text}".encode())[0] == "poor"
    )
