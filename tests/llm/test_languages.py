import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import create_df, collect_sorted_rows
from vitrine.llm import queries
from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.languages import LanguageIdentifier

# Syllables for synthetic test languages. The first three differ by only one syllable.
SYLLABLES = {
    "es": "la de co ra ción",
    "pt": "la de co ra ção",
    "it": "la de co ra zione",
    "de": "sch ung ein keit ber",
    "zz": "жи ва ку ло ры",
}


def generate_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return create_df(spark, "doc_id long, text string, lang string", rows)


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate(list(SYLLABLES) * 30)
    ]
    invalid_rows = [
        (500, generate_text("es", 1), None),
        (501, None, "xx"),
        (502, "12 34", "yy"),
        (None, "abc", "ww"),
    ]
    return LanguageIdentifier.fit(make_labelled_df(spark, rows + invalid_rows))


def test_trains_pairwise_classifiers_only_within_language_families(identifier):
    shapes = {
        family.name: (family.languages, family.duels.shape[1])
        for family in identifier.families
    }
    assert shapes == {
        "germanic": (("de",), 0),
        "romance": (("es", "it", "pt"), 3),
        "zz": (("zz",), 0),
    }


def test_distinguishes_similar_languages_regardless_of_case(spark, identifier):
    expected = list(enumerate(list(SYLLABLES) * 8))
    rows = [
        (n, (str.upper if n % 2 else str)(generate_text(language, 1000 + n)))
        for n, language in expected
    ]
    assert (
        collect_sorted_rows(
            identifier.identify(make_documents_df(spark, rows)), "doc_id", "lang_pred"
        )
        == expected
    )


def test_prediction_uses_full_text(identifier):
    text = f"{generate_text('de', 1, 3_000)} {generate_text('pt', 2, 90_000)}"
    assert identifier.identify_text(text.encode())[0] == "pt"


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_sorted_rows(
        identifier.identify(
            make_documents_df(spark, [*edge_case_rows(), (1, "12 ½ 🙂 _-")])
        )
    )
    assert [doc_id for doc_id, language, _, _ in rows if language == "und"] == [
        None,
        1,
        901,
        902,
        903,
    ]
    assert all(
        language in SYLLABLES and 0 <= score <= 1 or score == 0
        for _, language, score, _ in rows
    )
    assert len(rows) == len(edge_case_rows()) + 1
    assert identifier.identify(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "rows, language", [([], "und"), ([(1, "uma frase", "pt")], "pt")]
)
def test_handles_empty_or_single_row_training_set(spark, rows, language):
    assert (
        LanguageIdentifier.fit(make_labelled_df(spark, rows)).identify_text(
            b"some text"
        )[0]
        == language
    )


def test_accuracy_on_held_out_documents(spark, regular_dir):
    predictions_df = queries.language_id(spark, regular_dir).join(
        read_corpus_table(spark, regular_dir, "documents"), "doc_id"
    )
    count, accuracy = (
        predictions_df.filter("held_out")
        .agg(F.count("*"), avg(expr("int(lang = lang_pred)")))
        .first()
    )
    assert 200 < count < 300 and accuracy >= 0.98
