"""Tests for language identification and mixture estimation on synthetic languages."""

import pytest

from tailrace.frames import create_literal_df
from tailrace.llm import language
from tests.llm.support import documents, generate_text, records, add_conflicting_columns
from tests.support import rows_of

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo str ung eit sch",
    "cc": "ção ne ão lh que ta",
    "dd": "ж ст ов ни ка ем",
    "ee": "中 文 字 語 言 学",
}


def generate_language_text(lang, n_words, seed):
    return generate_text(n_words, seed, SYLLABLES[lang])


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [(None, "unlabelled"), ("aa", None), ("wordless", "12 34"), rows[0]]
    return language.train_language_model(make_labelled_df(spark, rows))


def test_identifies_language_of_held_out_monolingual_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    rows = [
        (n, generate_language_text(lang, 10 + 20 * n, 100 + n).title())
        for n, lang in enumerate(expected)
    ]
    docs = add_conflicting_columns(documents(spark, rows), "lang", "score", "mixture")
    for row in records(language.identify_languages(docs, model)):
        assert (row["lang_pred"], row["score"], len(row["mixture"])) == (
            expected[row["doc_id"]],
            1,
            1,
        )


def test_estimates_mixture_proportions_from_full_text(spark, model):
    mixtures = [
        {"bb": 70, "aa": 30},
        {"cc": 500, "ee": 300, "dd": 200},
        {"aa": 300_000, "cc": 90_000},
    ]
    texts = [
        " ".join(generate_language_text(*part, 9) for part in reversed(mixture.items()))
        for mixture in mixtures
    ]
    texts.append(
        f"{generate_language_text('aa', 300, 9)} {generate_language_text('dd', 1, 9)}"
    )
    docs = documents(spark, enumerate(texts))
    predictions = records(language.identify_languages(docs, model), "doc_id")
    for doc_id, mixture in enumerate([*mixtures, {"aa": 1}]):
        assert [entry["lang"] for entry in predictions[doc_id]["mixture"]] == list(
            mixture
        )
        shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [
            entry["share"] for entry in predictions[doc_id]["mixture"]
        ] == pytest.approx(shares, abs=0.04)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in (None, None, "", " 12 — €\n")]
    result_df = language.identify_languages(documents(spark, [*rows, (1, "ᚠ")]), model)
    *undetermined_rows, (_, predicted_lang, score) = rows_of(
        result_df, "doc_id", "lang_pred", "score"
    )
    assert undetermined_rows == [(None, "und", 0)] * 4
    assert predicted_lang in SYLLABLES and 0 < score <= 1


def test_empty_tables(spark, model):
    assert model.languages == tuple(SYLLABLES)
    assert records(language.identify_languages(documents(spark, []), model)) == []
    empty_model = language.train_language_model(make_labelled_df(spark, []))
    result_df = language.identify_languages(
        documents(spark, [(1, "kalo")]), empty_model
    )
    assert rows_of(result_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        language.train_language_model(
            make_labelled_df(spark, [(str(n), "a") for n in range(300)])
        )
