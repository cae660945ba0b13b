import random
import re

import pytest

from pricedock.llm.language_id import LanguageModel, filter_by_language_confidence
from tests.comparing import evaluate, create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeoubdgr", "cc": "eiyöszvw"}


def generate_language_text(language: str, n_words: int) -> str:
    return generate_prose(random.Random(n_words), n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_language_text(lang, 2000 + n), lang)
        for lang in ALPHABETS
        for n in range(10)
    ]
    rows += [
        (None, "aa"),
        ("123", "no words"),
        (generate_language_text("aa", 50), None),
        rows[0],
    ]
    return LanguageModel.fit(create_df(spark, rows, "text string, lang string"))


def test_identifies_short_and_long_monolingual_texts(spark, model):
    lang_by_text = {
        generate_language_text(lang, n): lang
        for lang in ALPHABETS
        for n in (3, 40, 50_000)
    }
    for text, prediction in evaluate(
        spark, model.identify("value"), lang_by_text
    ).items():
        assert (prediction["lang"], prediction["score"]) == (lang_by_text[text], 1.0)
        assert prediction["mixture"] == [{"lang": lang_by_text[text], "share": 1.0}]


def test_estimates_language_proportions_in_mixed_text(spark, model):
    text = "\n".join(
        [generate_language_text("cc", 300), generate_language_text("aa", 700)]
    )
    mixture = evaluate(spark, model.identify("value"), [text])[text]["mixture"]
    assert [component["lang"] for component in mixture] == ["aa", "cc"]
    assert [component["share"] for component in mixture] == pytest.approx(
        [0.7, 0.3], abs=0.03
    )


def test_high_penalty_suppresses_minority_language(spark, model):
    text = f"{generate_language_text('aa', 500)}\n{generate_language_text('bb', 8)}"
    lenient, strict = (
        evaluate(spark, model.identify("value", p), [text]) for p in (0.5, 50)
    )
    assert [len(predictions[text]["mixture"]) for predictions in (lenient, strict)] == [
        2,
        1,
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(ALPHABETS)
    for text, prediction in evaluate(
        spark, model.identify("value"), EDGE_CASE_TEXTS
    ).items():
        assert (prediction["lang"] in ALPHABETS) == any(map(str.isalpha, text or ""))
        assert (
            prediction["lang"] in [*ALPHABETS, "und"] and 0 <= prediction["score"] <= 1
        )


def test_unknown_scripts_and_even_mixtures_are_rejected(spark, model):
    mixed_text = "\n".join(generate_language_text(lang, 300) for lang in ALPHABETS)
    texts = [
        generate_language_text("bb", 30),
        mixed_text,
        "совсем другой язык",
        "1 2 3",
        None,
    ]
    documents_df = create_documents_df(spark, enumerate(texts), "score", "mixture")
    filtered_df = filter_by_language_confidence(documents_df, model)
    assert len(re.findall(r"of_texts\(", get_physical_plan(filtered_df))) == 1
    assert filtered_df.collect() == documents_df.where("doc_id = 0").collect()


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(create_df(spark, [], "text string, lang string"))
    assert evaluate(spark, model.identify("value")["lang"], ["words"]) == {
        "words": "und"
    }
    filtered_df = filter_by_language_confidence(
        create_documents_df(spark, enumerate(["words", "1 2", None])), model
    )
    assert [row.text for row in filtered_df.collect()] == ["words"]
