"""Tests for the quality filter rules and their evaluation order. The low-quality texts here are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql.functions import col, length, repeat, sha2

from marquee.llm import quality_rules, queries
from marquee.llm.quality_rules import (
    RULES,
    QualityRule,
    drop_low_quality,
    first_failed_rule,
    plan_rule_order,
    build_quality_report,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    run_corpus_sql,
    generate_text,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, get_executed_plan, create_df, rows

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": " ".join(
        [generate_text(2, 10), generate_text(3, 46), generate_text(2, 10)]
    ),
    "symbols": generate_text(4, 40).replace(" ", " | "),
    "capitals": generate_text(5, 40).upper(),
    "digits": generate_text(6, 40, "0123456789"),
    "repeated_lines": generate_text(7, 90) + "\nbuy now" * 4,
    "stutter": " ".join(
        word for word in generate_text(8, 12).split() for _ in range(3)
    ),
    "word_length": " ".join(word * 6 for word in generate_text(9, 30).split()),
}
CLEAN_TEXTS = [
    generate_text(10, 20),
    " ".join([generate_text(11, 9), generate_text(12, 42), generate_text(11, 9)]),
    generate_text(13, 60_000),
]


def _compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_report_matches_reference_metrics_and_filter_output(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\t\r", "é😀#\x0b", "\xa0"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(80)
    ]
    texts = [
        None,
        "",
        " \n ",
        "x " * 8,
        "x " * 9,
        *random_texts,
        *LOW_QUALITY_TEXTS.values(),
        *CLEAN_TEXTS,
    ]
    records = [
        *enumerate(texts),
        (None, CLEAN_TEXTS[0]),
        (-1, CLEAN_TEXTS[0]),
        (-1, CLEAN_TEXTS[0]),
    ]
    docs_df = create_df_with_conflicting_columns(spark, DOCS_SCHEMA, records)
    report = rows(build_quality_report(docs_df, sample_rows=5))
    filtered_df = drop_low_quality(docs_df, sample_rows=5)
    assert Counter(row[:-1] for row in report) == Counter(
        (doc_id, *_compute_expected_metrics(text)) for doc_id, text in records
    )
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.select("doc_id")) == [row[:1] for row in report if row[-1]]


def test_each_rule_rejects_its_target_text_and_accepts_clean_text(spark):
    docs_df = create_df(
        spark, DOCS_SCHEMA, enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS])
    )
    actual = rows(
        docs_df.select("doc_id", first_failed_rule(RULES, col("text")).alias("rule"))
    )
    assert [rule for _, rule in actual] == [*LOW_QUALITY_TEXTS, None, None, None]


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    rules = [
        QualityRule("empty", lambda text: text == ""),
        QualityRule("fails_if_empty", lambda text: 1 / length(text) > 1),
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, [(1, ""), (2, "a")]).repartition(1)
    assert rows(docs_df.select("doc_id", first_failed_rule(rules, col("text")))) == [
        (1, "empty"),
        (2, None),
    ]


def test_orders_rules_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False,) * 4: 40,
    }
    assert quality_rules.order_by_rejection_per_cost(outcomes, [2, 1, 4, 0.5]) == [
        1,
        2,
        3,
        0,
    ]


def test_cheaper_rule_runs_first_when_rejection_rates_match(spark):
    def expensive_predicate(text):
        return sha2(repeat(text, 20_000), 512) != ""

    rules = [
        QualityRule("idle", lambda text: text == ""),
        QualityRule("costly", expensive_predicate),
        QualityRule("cheap", lambda text: text != ""),
    ]
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, generate_text(doc_id, 50)) for doc_id in range(60)],
    )
    assert plan_rule_order(docs_df, rules)[0].name == "cheap"


def test_empty_input_returns_no_rows(spark):
    assert rows(build_quality_report(create_df(spark, DOCS_SCHEMA, []))) == []


def test_query_matches_sql_and_labels_without_udfs_or_shuffles(spark, corpus):
    report_df = queries.quality_verdicts(spark, corpus)
    assert not any(
        operator in get_executed_plan(report_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    result = report_df.toArrow()
    assert_same_rows(
        result.drop_columns("kept"), run_corpus_sql(corpus, queries.TEXT_MEASURES_SQL)
    )
    labelled_pdf = result.join(
        run_corpus_sql(corpus, "FROM labels"), "doc_id", join_type="inner"
    ).to_pandas()
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1))[
        ~labelled_pdf.base_failed
    ].mean() >= 0.99
