"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF labels each block as main text or boilerplate based on its ancestors, its text (:mod:`html_features`) and
its neighbours' labels. It is trained on a bounded sample of labelled pages and has only a few hundred parameters, so
extraction is a single pass over the pages with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from marquee.llm.batches import map_blocks
from marquee.llm.crf import Chain, Crf, fit_crf
from marquee.llm.frames import sample_by_hash, sanitise_text
from marquee.llm.html_blocks import Page, parse_page
from marquee.llm.html_features import build_block_contexts, page_chain
from marquee.llm.page_layouts import labelled_layout

MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_PAGE_BLOCKS = 1_000
NUM_SYNTHETIC_PAGES = 900
MAX_SELF_LABELLED_PAGES = 200


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row.

    ``text`` joins the main-text blocks in page order with single spaces; it is empty if the page is null or has none.
    There is no limit on page length or nesting depth. Null ids, null URLs and duplicate rows pass through, label
    ties resolve to boilerplate, and extra columns are ignored.
    """

    def extract_page_text(html: str) -> str:
        page = parse_page(html)
        return " ".join(
            block.text
            for block in compress(page.blocks, model.decode(page_chain(page)))
        )

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            [extract_page_text(html) for html in batch["text"].to_pylist()],
        ]

    html_df = pages.select("page_id", "url", sanitise_text("html").alias("text"))
    extracted = map_blocks(
        html_df, extract_batch, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def train_extractor(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_PAGE_BLOCKS,
) -> Crf:
    """Fit a CRF on up to ``max_pages`` rows of ``(html, main_text)``, where ``main_text`` has one block per line.

    Pages with a null label or more than ``max_blocks`` blocks are excluded from training.
    """

    def featurise(batch: pa.RecordBatch) -> list:
        pages = [parse_page(html) for html in batch["text"].to_pylist()]
        return [
            *zip(*map(page_chain, pages)),
            list(map(_align_block_labels, pages, batch["main_text"].to_pylist())),
        ]

    valid_df = labelled.filter("main_text is not null").select(
        sanitise_text("html").alias("text"), "main_text"
    )
    schema = "features array<array<string>>, edges array<int>, labels array<int>"
    sample = sample_by_hash(valid_df, max_pages).repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )
    examples = (
        map_blocks(sample, featurise, schema)
        .filter(F.size("labels") <= max_blocks)
        .toArrow()
        .to_pydict()
    )
    # Sort so that floating-point rounding in the sums, and hence the model, is independent of partitioning.
    rows = sorted(zip(*examples.values()))
    return fit_crf(
        [Chain(features, edges) for features, edges, _ in rows],
        [labels for *_, labels in rows],
    )


def bootstrap_labels(
    pages: DataFrame,
    num_synthetic_pages: int = NUM_SYNTHETIC_PAGES,
    max_pages: int = MAX_SELF_LABELLED_PAGES,
) -> DataFrame:
    """Build ``(html, main_text)`` training data for an unlabelled corpus.

    Combines ``num_synthetic_pages`` generated pages with those in a sample of ``max_pages`` that have article markup.
    """

    def label_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["text"],
            [
                _extract_marked_text(parse_page(html))
                for html in batch["text"].to_pylist()
            ],
        ]

    sample = sample_by_hash(
        pages.select("page_id", sanitise_text("html").alias("text")), max_pages
    )
    self_labelled = map_blocks(
        sample, label_batch, "html string, main_text string"
    ).filter("main_text != ''")
    return generate_synthetic_pages(pages.sparkSession, num_synthetic_pages).union(
        self_labelled
    )


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``(html, main_text)`` using :mod:`page_layouts`."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            columns = zip(*map(labelled_layout, seeds["id"].to_pylist()))
            yield pa.record_batch(list(columns), names=["html", "main_text"])

    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        generate, "html string, main_text string"
    )


def _extract_marked_text(page: Page) -> str:
    article_mask = (
        context.is_marked_as_article for context in build_block_contexts(page)
    )
    return "\n".join(block.text for block in compress(page.blocks, article_mask))


def _align_block_labels(page: Page, main_text: str) -> list[int]:
    """Label blocks by sequence alignment with ``main_text``, so a menu entry equal to a heading is not mislabelled."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(page.blocks)
    for start, _, size in SequenceMatcher(
        None, [b.text for b in page.blocks], lines, False
    ).get_matching_blocks():
        labels[start : start + size] = [1] * size
    return labels
