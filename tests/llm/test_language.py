import zlib
from statistics import fmean

from medley.llm.documents import read_table
from medley.llm.language import LanguageModel, fit_language_model, identify_language
from medley.llm.queries import document_languages
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
OTHER_LANGUAGE_CHAR_MAP = str.maketrans("aeiouklmnpr", "ywqxfaeioub")


def generate_other_language_text(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).lower().translate(OTHER_LANGUAGE_CHAR_MAP)


def test_classifies_full_text_and_handles_edge_case_rows(corpus):
    training = [(n, generate_text(n, 80), "one") for n in range(30)]
    training += [(n, generate_other_language_text(n, 80), "two") for n in range(20)] * 2
    training += [(None, None, "none"), (1, "123", "digits"), (2, "words", None)]
    model = fit_language_model(corpus(training, LABELLED_SCHEMA), sample_texts=16)
    assert list(model.dictionaries) == ["two", "one"]
    assert all(len(sample) <= 16 * 513 for sample in model.dictionaries.values())

    cases = [
        *[(generate_text(100, 30).upper(), "one")] * 2,
        (generate_other_language_text(101, 30), "two"),
        (
            f"{generate_text(102, 2_000)} {generate_other_language_text(103, 30_000)}",
            "two",
        ),
        *((text, "und") for text in (None, "", "12 + 3 …")),
    ]
    predictions = identify_language(
        corpus([(None, text) for text, _ in cases]), model
    ).collect()
    assert_same_rows([(row.text, row.language) for row in predictions], cases)
    assert all(
        row.score == 0 if row.language == "und" else row.score > 0.9
        for row in predictions
    )


def test_tie_is_undetermined_but_reports_best_language(corpus):
    sample = generate_text(1, 300).lower().encode()
    model = LanguageModel({"first": sample, "second": sample})
    row = identify_language(corpus([(1, generate_text(2, 50))]), model).first()
    assert (row.best_language, row.score, row.margin, row.language) == (
        "first",
        0.5,
        0,
        "und",
    )


def test_empty_tables(corpus):
    model = fit_language_model(corpus([], LABELLED_SCHEMA))
    assert identify_language(corpus([]), model).isEmpty()
    assert (
        identify_language(corpus([(1, "words")]), model).first().best_language == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    documents = read_table(spark, larger_sample_dir, "documents")
    true_labels = dict(documents.select("doc_id", "lang").collect())
    predictions = document_languages(spark, larger_sample_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        >= 0.98
    )
