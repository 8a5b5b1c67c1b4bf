"""Tests for language identification from combined signals. The two "languages" and the URLs here are synthetic."""

import pytest

from marquee.llm import queries
from marquee.llm.language_id import identify_languages, extract_language_signals
from marquee.llm.language_profiles import train_profiles
from marquee.llm.tables import SCHEMAS, read_corpus
from marquee.session import session_settings
from tests.llm.support import (
    NO_BROADCAST_CONF,
    run_corpus_sql,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.tables import create_df, rows

EVIDENCE_SCHEMA = "name string, host string, declared string, text string"
GERMAN = generate_text(1, 40, "ensch")
FRENCH = generate_text(1, 40, "oiqué")


@pytest.fixture(scope="module")
def profiles(spark):
    training_rows = [
        ("DE-at", generate_text(2, 900, "ensch")),
        ("fr", generate_text(2, 900, "oiqué")),
        (None, "x"),
        ("it", None),
        ("", "y"),
    ]
    return train_profiles(
        create_df_with_conflicting_columns(
            spark, "lang string, text string", training_rows
        )
    )


def _predict_languages(spark, profiles, cases, background_rows):
    evidence_df = create_df_with_conflicting_columns(
        spark, EVIDENCE_SCHEMA, [*cases, *((None, *row) for row in background_rows)]
    )
    return {
        name: language
        for name, language, *_ in rows(
            identify_languages(evidence_df, ["name"], profiles)
        )
        if name
    }


def test_uses_strongest_available_signal(spark, profiles):
    background_rows = [
        *[("a.example.com", "de", GERMAN)] * 150,
        *[("www.paris.com", "fr", FRENCH)] * 30,
        *[("berlin.paris.com", None, GERMAN)] * 10,
        *[("a.example.test", None, FRENCH)] * 10,
    ]
    cases = {
        ("nothing", None, None, None): "de",
        ("country suffix", "new.example.fr", None, ""): "fr",
        ("learned suffix", "new.test", None, ""): "fr",
        ("domain", "NEW.paris.com", None, ""): "fr",
        ("host", "berlin.paris.com", None, "..."): "de",
        ("declaration", None, "fr-CA", ""): "fr",
        ("unknown declaration", "new.example.fr", "xx", ""): "fr",
        ("text", "a.example.com", "de", f"{FRENCH} " * 5_000): "fr",
    }
    with session_settings(spark, NO_BROADCAST_CONF):
        assert _predict_languages(spark, profiles, cases, background_rows) == {
            case[0]: expected for case, expected in cases.items()
        }


def test_language_declared_by_every_page_is_uninformative(spark, profiles):
    background_rows = [(None, "de", FRENCH)] * 100 + [(None, "de", GERMAN)] * 60
    assert _predict_languages(
        spark, profiles, [("blank", None, "de", "")], background_rows
    ) == {"blank": "fr"}


def test_handles_ties_empty_input_and_missing_profiles(spark, profiles):
    blank_df = create_df(spark, EVIDENCE_SCHEMA, [("blank", None, None, None)])
    assert profiles.languages == ["de", "fr"]
    assert rows(identify_languages(blank_df, ["name"], profiles)) == [
        ("blank", "de", 0.5, None)
    ]
    assert rows(identify_languages(blank_df.limit(0), ["name"], profiles)) == []
    empty_profiles = train_profiles(create_df(spark, "lang string, text string", []))
    assert rows(identify_languages(blank_df, ["name"], empty_profiles)) == [
        ("blank", None, None, None)
    ]


def test_extracts_host_declared_language_and_text_from_page(spark):
    pages = [
        (
            1,
            "https://user@a.example.fr.:8080/x?y",
            '<html lang="fr"><nav>menu</nav><p>texte',
        ),
        (
            2,
            "example.de",
            '<meta http-equiv="Content-Language" content="de"><footer>nur dies',
        ),
        (3, None, None),
    ]
    actual = rows(
        extract_language_signals(
            create_df_with_conflicting_columns(spark, SCHEMAS["pages"], pages)
        )
    )
    assert actual == [
        (1, "a.example.fr", "fr", "texte"),
        (2, "example.de", "de", "nur dies"),
        (3, None, None, ""),
    ]


def test_accuracy_on_held_out_documents(spark, corpus):
    docs_df = read_corpus(spark, corpus, "documents").selectExpr(
        "*", "source AS host", "string(NULL) AS declared"
    )
    predictions = rows(
        identify_languages(
            docs_df.filter("doc_id >= 500"),
            ["lang"],
            train_profiles(docs_df.filter("doc_id < 500")),
        )
    )
    assert (
        sum(label == language for label, language, *_ in predictions) / len(predictions)
        >= 0.97
    )


def test_query_returns_language_for_every_page_and_document(spark, corpus):
    keys_sql = "SELECT doc_id, NULL::BIGINT FROM documents UNION ALL SELECT NULL, page_id FROM pages"
    actual = rows(queries.languages(spark, corpus))
    assert [row[:2] for row in actual] == rows(run_corpus_sql(corpus, keys_sql))
    assert {row[2] for row in actual} == {"de", "en", "es", "fr"}
