"""Main text extraction from web pages using the line-block distribution of text length.

Once markup is stripped, the text length summed over a sliding window of lines is consistently high
within the article, and low or intermittent around it. The article lies between the *surge*, where
that sum rises above a threshold, and the point where it next drops to zero. An article with several
sections produces several such spans, which are grouped by their enclosing containers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.markup import Line, extract_page_lines
from snapgrid.llm.tasks import map_texts


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extracts article text by finding dense blocks of ``window`` lines.

    A block is dense if it reaches ``surge`` characters, or the page's maximum if that is lower.
    The longest span is kept, along with all spans in ``main`` or in its enclosing container.
    Any other span counts as a second article if it has at least ``rival_share`` of that length.
    """

    window: int = 3
    surge: int = 120
    rival_share: float = 0.8

    def extract(self, html: str) -> str:
        """Return the article's blocks of text, joined by single spaces."""
        lines = extract_page_lines(html, self.window)
        has_article = any(line.in_article for line in lines)
        line_numbers, lengths = [], []
        for line_number, line in enumerate(lines):
            # Discount link text. If the page marks up its article, ignore all text outside it.
            length = max(len(line.text) - line.linked, 1) * (
                line.in_article == has_article
            )
            blanks = min(line.blanks, self.window)
            line_numbers += [*[None] * blanks, line_number]
            lengths += [*[0] * blanks, length]
        slices = list(self.stretches(lengths))
        if not slices:
            return ""
        sizes = [sum(lengths[span]) for span in slices]
        spans = [[n for n in line_numbers[span] if n is not None] for span in slices]
        max_size = max(sizes)
        article = _find_article_lines(lines, spans, spans[sizes.index(max_size)])
        return " ".join(
            lines[n].text
            for size, span in zip(sizes, spans)
            if size >= self.rival_share * max_size
            or any(n in article or lines[n].in_main for n in span)
            for n in span
        )

    def stretches(self, lengths: Sequence[int]) -> Iterator[slice]:
        """Yield a slice for each span of dense text, given the text length of every line.

        Short lines adjacent to a dense block, such as a headline or closing line, are included.
        """
        totals = list(accumulate([*lengths, *[0] * self.window], initial=0))
        blocks = [
            totals[line + self.window] - totals[line] for line in range(len(lengths))
        ]
        threshold = min(self.surge, max(blocks, default=0))
        for has_text, run in groupby(range(len(blocks)), lambda line: blocks[line] > 0):
            dense = [line for line in run if has_text and blocks[line] >= threshold]
            if dense:
                start = dense[0]
                end = min(dense[-1] + self.window, len(lengths))
                while start > 0 and lengths[start] and lengths[start - 1]:
                    start -= 1
                while end < len(lengths) and lengths[end - 1] and lengths[end]:
                    end += 1
                yield slice(start, end)


def _find_article_lines(
    lines: list[Line], spans: list[list[int]], longest: list[int]
) -> range:
    """Return the line range of the longest span's parent container, extended to the headline.

    ``body`` does not count as a container, because it also holds all non-article content.
    """
    containers = {
        range(start, end) for end, line in enumerate(lines, 1) for start in line.closes
    }
    enclosing = sorted(
        (c for c in containers if longest[0] in c and longest[-1] in c), key=len
    )
    parent = max([range(longest[0], longest[-1] + 1), *enclosing[:2]], key=len)
    headlines = (n for span in spans for n in span if lines[n].is_headline)
    headline = max((n for n in headlines if n < parent.stop), default=parent.start)
    if headline in parent:
        return parent
    return next((c for c in enclosing if headline in c), range(headline, parent.stop))


def extract_main_text(
    pages: DataFrame, extractor: LineBlockExtractor = LineBlockExtractor()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row.

    Character references are decoded and whitespace is collapsed. Null, empty or boilerplate-only
    ``html`` produces empty text. If two articles are equally long, both are kept.
    Duplicate rows and null ids or URLs are preserved, other columns are ignored, and empty input
    returns no rows.
    """

    def extract_batch(batch: list[bytes]) -> Sequence:
        return [[extractor.extract(html.decode(errors="replace")) for html in batch]]

    articles = map_texts(
        pages, ["page_id", "url"], extract_batch, "text string", text="html"
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))
