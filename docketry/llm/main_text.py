"""Extract the main text of web pages using line-block text density.

After stripping markup (see ``markup``), a page is a list of lines: one per text block, with blank lines between
layout areas. Density is the sum of non-link text lengths over a sliding window of lines. The extracted range covers
the first through the last window that meets the density threshold, extended in both directions until the density
drops to zero. No shuffle is required.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length

from docketry.llm.corpus import read_corpus
from docketry.llm.markup import Line, extract_content_lines

WINDOW_LINES = 3
# A window is dense if it reaches both this character count and this fraction of the page's peak density.
DENSITY_THRESHOLD_CHARS = 120
DENSITY_THRESHOLD_RATIO = 0.4


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of every page as plain text."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the ``text`` extracted from ``html`` and its ``n_chars`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null pages and pages with no main content produce an empty string. Null IDs and URLs are preserved.
    """
    extracted = pages.select(
        "page_id", "url", main_text_column(col("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text_column(html: Column) -> Column:
    """Return a column expression that applies ``main_text`` to ``html``."""

    @arrow_udf("string")
    def extract_main_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "") for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract_main_text_udf(html.cast("string"))


def main_text(html: str) -> str:
    """Extract one page's main text, searching only elements marked as main content if they contain text."""
    lines = extract_content_lines(html)
    content_lines = [line for line in lines if line.element.in_content]
    padded_lines = _insert_area_separators(
        content_lines if any(map(_effective_length, content_lines)) else lines
    )
    densities = window_sums(
        [_effective_length(line) if line else 0 for line in padded_lines]
    )
    start, stop = find_content_bounds(densities)
    return "\n\n".join(line.text for line in padded_lines[start:stop] if line)


def _effective_length(line: Line) -> int:
    """Return the non-link text length. Link-heavy lines count as 0, or 1 inside an article to avoid splitting it."""
    return (
        line.plain_chars
        if 3 * line.plain_chars >= len(line.text)
        else int(line.element.in_article)
    )


def _insert_area_separators(lines: list[Line]) -> list[Line | None]:
    """Insert a full window of blank lines between layout areas, keeping a headline with the text that follows it."""
    padded_lines: list[Line | None] = lines[:1]
    for previous, line in zip(lines, lines[1:]):
        follows_headline = previous.element.tag == "h1" and line.element.tag != "h1"
        if line.element.area is not previous.element.area and not follows_headline:
            padded_lines += [None] * WINDOW_LINES
        padded_lines.append(line)
    return padded_lines


def window_sums(lengths: list[int]) -> list[int]:
    """Return the total length of the window of ``WINDOW_LINES`` lines starting at each line."""
    prefix_sums = [0, *accumulate(lengths + [0] * (WINDOW_LINES - 1))]
    return [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[WINDOW_LINES:])
    ]


def find_content_bounds(densities: list[int]) -> tuple[int, int]:
    """Return the ``[start, stop)`` line range covering all dense windows, extended until the density drops to zero.

    If no window reaches ``DENSITY_THRESHOLD_CHARS``, the peak density is used as the threshold.
    """
    peak = max(densities, default=0)
    if not peak:
        return 0, 0
    threshold = min(peak, max(DENSITY_THRESHOLD_CHARS, DENSITY_THRESHOLD_RATIO * peak))
    dense_indices = [
        index for index, density in enumerate(densities) if density >= threshold
    ]
    start = next(
        (
            index + WINDOW_LINES
            for index in range(dense_indices[0], -1, -1)
            if not densities[index]
        ),
        0,
    )
    stop = next(
        (
            index
            for index in range(dense_indices[-1], len(densities))
            if not densities[index]
        ),
        len(densities),
    )
    return start, stop
