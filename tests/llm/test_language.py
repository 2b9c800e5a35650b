import random
from zlib import crc32

import pytest

from eventatlas.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_documents,
    language_id,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support.rows import read_rows

# Syllables of each synthetic test language.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ra".split(),
    "bb": "sch ung ein ber ich ter en ge ma st".split(),
    "cc": "eau oi que ent ré ou ai le ra ch".split(),
}


def generate_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, n), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    rows += [(generate_text("aa", 0), "aa")] * 500 + [
        (None, "aa"),
        ("123", "zz"),
        (generate_text("bb", 1), None),
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def judge(spark, model, *texts):
    rows = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    return [tuple(row["language"]) for row in rows]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = language_id(spark, sample_dir).collect()
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    held_out = [row for row in rows if row["held_out"]]
    accuracy = sum(row["lang_pred"] == labels[row["doc_id"]] for row in held_out) / len(
        held_out
    )
    assert accuracy > 0.98
    confidence = sum(row["score"] for row in held_out) / len(held_out)
    assert confidence == pytest.approx(accuracy, abs=0.02)
    assert sum(row["rejected"] for row in rows) < 0.01 * len(rows)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = generate_text("aa", 7, 900) + generate_text("cc", 8, 90_000)
    ((language, score, rejected),) = judge(spark, model, text)
    assert (language, rejected) == ("cc", False) and score > 0.9


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    assert (
        judge(spark, model, None, "", " \n", "12 + 3 😀 \x00")
        == [("und", 0.0, True)] * 4
    )
    ((language, _, rejected),) = judge(
        spark, model, "совершенно незнакомый язык для модели"
    )
    assert language in SYLLABLES and rejected


def test_model_is_independent_of_row_order_and_partitioning(labelled, model):
    refitted_model = fit_language_model(labelled.repartition(3))
    assert (refitted_model.embeddings == model.embeddings).all()
    assert (refitted_model.temperature, refitted_model.threshold) == (
        model.temperature,
        model.threshold,
    )


def test_model_trained_on_empty_input_rejects_all_texts(spark, labelled):
    assert judge(spark, fit_language_model(labelled.limit(0)), "kakiku") == [
        ("und", 0.0, True)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [*edge_case_documents()[:3], *[(None, generate_text("bb", 99))] * 2]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "language", "score", "rejected"
    )
    assert filter_identified_documents(df, model).collect() == df.collect()[3:]
    assert (
        identify_languages(
            make_documents_df(spark, edge_case_documents()), model
        ).count()
        == 10
    )
    assert filter_identified_documents(df.limit(0), model).collect() == []
