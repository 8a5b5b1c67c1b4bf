"""Tests for toxicity lexicon matching and learning. The insults here are synthetic test data."""

import math

import pytest

from marquee.llm import queries
from marquee.llm.folding import fold, strip_accents
from marquee.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    run_corpus_sql,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.tables import create_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 1.0, "idiot*": 0.5, "trash": 1.0, "get lost": 2.0, "râté": 1.0}
)


@pytest.mark.parametrize(
    ("plain", "disguises"),
    [
        (
            "idiot",
            [
                "IDIOT!!",
                "1d10t",
                "ídіοt",
                "id\u200biot",
                "ｉｄｉｏｔ",
                "id!ot",
                "idiot$$$",
                "(idiot)",
            ],
        ),
        ("worthless", ["w0r7h1e55", "worthle$$", "worth|ess"]),
    ],
)
def test_obfuscated_spellings_normalize_to_plain_word(plain, disguises):
    assert (
        {strip_accents(fold(word)) for word in disguises}
        == {fold(plain)}
        == {fold(fold(plain))}
    )


def test_matching_respects_word_boundaries_stems_phrases_and_exceptions(spark):
    expected_counts = {
        "you 1d10t, you TRASH": 2,
        "idiot idiot": 2,
        "idiotic": 1,
        "ídiot, ra\u0302té at any rate": 2,
        "trashed whitetrash": 0,
        "get\n  lost!": 1,
        "an idiot-proof trash can": 0,
        "put it in the trash can, trash": 1,
    }
    actual = rows(
        score_toxicity(
            create_df(spark, DOCS_SCHEMA, enumerate(expected_counts)), LEXICON
        )
    )
    assert [count for _, count, _ in actual] == list(expected_counts.values())


def test_handles_edge_case_rows(spark):
    def approx_score(weight, num_words):
        return pytest.approx(
            1 / (1 + math.exp(4 - 60 * math.sqrt(weight / (num_words + 50))))
        )

    docs_df = create_df_with_conflicting_columns(
        spark,
        DOCS_SCHEMA,
        [
            (None, None),
            (1, ""),
            (2, "idiot"),
            (2, "idiot"),
            (3, f"{'a ' * 499_999}trash"),
        ],
    )
    assert rows(score_toxicity(docs_df, LEXICON)) == [
        *[(None, 0, approx_score(0, 0)), (1, 0, approx_score(0, 0))],
        *[
            (2, 1, approx_score(1, 1)),
            (2, 1, approx_score(1, 1)),
            (3, 1, approx_score(1, 500_000)),
        ],
    ]
    assert rows(score_toxicity(docs_df.limit(0), LEXICON)) == []
    empty_lexicon = learn_lexicon(
        docs_df, create_df(spark, LABELS_SCHEMA, []), exceptions=()
    )
    assert {
        round(score, 3) for *_, score in rows(score_toxicity(docs_df, empty_lexicon))
    } == {0.018}


def test_learned_lexicon_flags_unseen_variants_but_not_benign_words(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} grobnik{generate_text(n, 1)} zarfel {'weather' * (n < 8)} snerd"
        for n in range(20)
    ]
    clean_texts = [generate_text(n, 30) for n in range(20, 80)]
    docs_df = create_df_with_conflicting_columns(
        spark,
        DOCS_SCHEMA,
        [*enumerate([*toxic_texts, *clean_texts, None, ""]), (None, "zarfel")],
    )
    labels_df = create_df_with_conflicting_columns(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n < 20)) for n in range(82)), (0, 0), (30, None), (None, 1)],
    )
    unseen_texts = [
        f"{generate_text('a', 30)} GR0BNIKISH z@rfel",
        f"{generate_text('b', 30)} weather weather",
    ]
    scored_df = score_toxicity(
        create_df(spark, DOCS_SCHEMA, enumerate(unseen_texts)),
        learn_lexicon(docs_df, labels_df),
    )
    assert [score >= 0.5 for *_, score in rows(scored_df)] == [True, False]


def test_query_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    corpus = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, corpus).where("held_out").toArrow()
    labelled_pdf = scores.join(
        run_corpus_sql(corpus, "FROM labels"), "doc_id", join_type="inner"
    ).to_pandas()
    assert labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() >= 0.85
    assert labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() <= 0.01
