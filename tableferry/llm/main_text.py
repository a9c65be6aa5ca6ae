"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density. The second
labels the remaining ambiguous blocks from their nearest classified neighbours. The algorithm is
from Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

The first pass covers every visible block and locates the page's prose. Comments and ads also look like prose,
so tags and element names are used as extra signals, but never to exclude the element containing the article.
Inside the article, ambiguous blocks are biased towards being kept. When names give no signal, the page structure
is used: the article is the element containing the title and most of the prose, and comments follow their heading.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.html_blocks import (
    ARTICLE,
    ARTICLE_HEADER,
    COMMENTS,
    ENCLOSED_ARTICLE,
    FORM,
    HEADINGS,
    UNMARKED,
    Block,
    BoilerplateCandidate,
    split_blocks,
)
from tableferry.llm.stop_words import STOP_WORDS
from tableferry.llm.texts import map_text_batches

GOOD = "good"
NEAR_GOOD = "near good"
AMBIGUOUS = "ambiguous"
BAD = "bad"

_WORD = re.compile(r"\w+")
_SENTENCE_MARK = re.compile("[.!?:\N{IDEOGRAPHIC FULL STOP}\N{DEVANAGARI DANDA}]")
# Weight of a boilerplate candidate's text, relative to regular page text, if it contains an article but no title.
_UNTITLED_WEIGHT = 0.25
# Comment section headings, in the languages of the built-in stop words.
_COMMENTS = "comments?|responses?|replies|reply|kommentare?|commentaires?|comentarios?"
_COMMENTS_HEADING = re.compile(
    rf"(?i)(\d+ |reader |leave a )?(?:{_COMMENTS})( ?\(\d+\))? ?:?"
)


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules and thresholds.

    Lengths are in characters. The density thresholds assume a short stop-word list, like the built-in one.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.33
    max_article_link_density: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the text of the page's article blocks, separated by blank lines."""
        blocks = split_blocks(html)
        labels = list(map(self.label, blocks))
        if exempt_ids := _find_article_wrappers(blocks, labels) | _find_topic_sections(
            blocks, labels
        ):
            blocks = split_blocks(html, exempt_ids)
        return "\n\n".join(block.text for block in self.select(blocks, labels))

    def select(
        self, blocks: Sequence[Block], initial_labels: Sequence[str]
    ) -> list[Block]:
        """Select content blocks from the marked-up article, falling back to the whole page (second pass)."""

        def select_as_article(indices: Sequence[int]) -> list[Block]:
            article_blocks = [blocks[i] for i in indices]
            article_labels = [
                (
                    self.label(blocks[i], True)
                    if initial_labels[i] == BAD
                    else initial_labels[i]
                )
                for i in indices
            ]
            return list(
                _select_content_blocks(article_blocks, article_labels, in_article=True)
            )

        blocks = list(_mark_comment_blocks(blocks))
        if article := select_as_article(_find_marked_article(blocks)):
            return article
        labels = [
            label if block.region == UNMARKED else BAD
            for block, label in zip(blocks, initial_labels, strict=True)
        ]
        if article_slice := _find_titled_element(blocks, labels):
            return list(
                _select_content_blocks(
                    blocks[article_slice], labels[article_slice], in_article=True
                )
            )
        # If no prose is found, treat all non-boilerplate blocks as the article. If that also yields nothing,
        # look for an article nested inside boilerplate, such as a menu with no closing tag.
        return (
            list(_select_content_blocks(blocks, labels, in_article=False))
            or select_as_article(
                [i for i, block in enumerate(blocks) if block.region == UNMARKED]
            )
            or select_as_article(
                [
                    i
                    for i, block in enumerate(blocks)
                    if block.region == ENCLOSED_ARTICLE
                ]
            )
        )

    def label(self, block: Block, in_article: bool = False) -> str:
        """Classify a block independently of its neighbours (first pass)."""
        if block.link_density > (
            self.max_article_link_density if in_article else self.max_link_density
        ):
            return AMBIGUOUS if block.tag == "h1" else BAD
        if len(block.text) < self.short_length:
            return AMBIGUOUS
        words = _WORD.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density < self.low_stop_density:
            # Articles can contain lists, tables and sentences in other languages, but not keyword-only divs.
            is_plausible = in_article and (
                block.tag != "div" or stop_density or _SENTENCE_MARK.search(block.text)
            )
            return (
                AMBIGUOUS
                if is_plausible or block.tag in HEADINGS or block.tag in ("p", "pre")
                else BAD
            )
        return (
            GOOD
            if stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
            else NEAR_GOOD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text``, preserving all rows and without a shuffle.

    The text is empty for null pages and pages with no article. Malformed HTML is parsed leniently, as in
    a browser. An existing ``text`` column is overwritten. Each page is processed in a single task,
    regardless of length, and empty input returns no rows.
    """
    text = map_text_batches(
        lambda html_batch: pa.array(
            map(rules.main_text, html_batch.to_pylist()), pa.string()
        ),
        "string",
        "html",
    )
    return pages.withColumn("text", text).drop("html")


def _find_article_wrappers(blocks: Sequence[Block], labels: Sequence[str]) -> set[int]:
    """Return the IDs of boilerplate candidates that wrap the article, e.g. a sidebar layout or page-wide form.

    Prefer a location with a title and text inside article markup. Otherwise, choose the one with the most text
    left after the first pass: the page itself, a candidate with a title, a form, or a candidate with article markup.
    """
    text_lengths, article_candidates, title_is_marked = Counter(), set(), {}
    for block, label in zip(blocks, labels, strict=True):
        candidate = block.suspect
        if block.tag == "h1":
            title_is_marked[candidate] = (
                title_is_marked.get(candidate) or block.is_marked
            )
            if candidate and candidate.region == ARTICLE_HEADER:
                title_is_marked[candidate.outer] = (
                    title_is_marked.get(candidate.outer) or candidate.in_marked
                )
        elif label != BAD:
            text_lengths[candidate] += len(block.text)
            article_candidates |= (
                {candidate}
                if block.is_marked
                or (candidate and candidate.region == FORM and label == GOOD)
                else set()
            )

    def score_candidate(candidate: BoilerplateCandidate | None) -> tuple[bool, float]:
        if candidate is None or candidate in title_is_marked:
            return (
                bool(title_is_marked.get(candidate) and text_lengths[candidate]),
                text_lengths[candidate],
            )
        return False, text_lengths[candidate] * _UNTITLED_WEIGHT * (
            candidate in article_candidates and candidate.region != COMMENTS
        )

    wrapper = max([None, *text_lengths], key=score_candidate)
    wrapper_ids = set()
    while wrapper:
        wrapper_ids.add(wrapper.number)
        wrapper = wrapper.outer
    return wrapper_ids


def _find_topic_sections(blocks: Sequence[Block], labels: Sequence[str]) -> set[int]:
    """Find sections with an HTML id like "discussion" that have prose in direct child paragraphs and no form."""
    form_parents = {
        block.suspect.outer
        for block in blocks
        if block.suspect and block.suspect.region == FORM
    }
    prose_blocks = [
        block
        for block, label in zip(blocks, labels, strict=True)
        if label in (GOOD, NEAR_GOOD) and block.suspect
    ]
    sections = {
        block.suspect
        for block in prose_blocks
        if block.tag == "p" and block.parent == block.suspect.number
    }
    return {section.number for section in sections - form_parents if section.is_topic}


def _mark_comment_blocks(blocks: Sequence[Block]) -> Iterator[Block]:
    """Yield all blocks, marking those from a heading like "3 comments" to the end of its parent as comments.

    Such a heading is ignored between a title and its first paragraph, where it only refers to the comments.
    """
    heading, seen_paragraph = None, False
    for prev_block, block, next_block in zip(
        [None, *blocks], blocks, [*blocks[1:], None]
    ):
        if heading and (
            block.shared_level < heading.level - 1
            or (block.tag in HEADINGS and block.tag < heading.tag)
        ):
            heading = None
        if (
            not heading
            and seen_paragraph
            and _starts_comment_section(prev_block, block, next_block)
        ):
            heading = block
        seen_paragraph = block.tag == "p" or (seen_paragraph and block.tag != "h1")
        yield replace(block, region=COMMENTS) if heading else block


def _starts_comment_section(
    prev_block: Block, block: Block, next_block: Block | None
) -> bool:
    """Return whether ``block`` is the heading of a reader comment section.

    Reader comments have their own container elements, unlike the paragraphs of an article section about comments.
    """
    if (
        block.tag not in HEADINGS
        or block.tag == "h1"
        or not (heading_match := _COMMENTS_HEADING.fullmatch(block.text))
    ):
        return False
    if (
        next_block
        and next_block.tag in ("p", "pre")
        and next_block.parent == block.parent
    ):
        return any(heading_match.groups()) and prev_block.parent != block.parent
    return True


def _find_titled_element(
    blocks: Sequence[Block], labels: Sequence[str]
) -> slice | None:
    """Return the block slice of the smallest element containing the title and over half of the prose.

    The title is the last ``<h1>`` before the midpoint of the prose. Return ``None`` if there is no title, if the
    element spans the whole page, or if a bad block such as a menu separates the heading from the text below it,
    since the heading may then be the site name.
    """
    prose_offsets = [
        0,
        *accumulate(
            len(block.text) * (label in (GOOD, NEAR_GOOD))
            for block, label in zip(blocks, labels)
        ),
    ]
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1"
        and block.region == UNMARKED
        and 2 * prose_offsets[i] < prose_offsets[-1]
    ]
    if not title_indices:
        return None
    remaining_labels = labels[title_indices[-1] :]
    if (
        BAD
        in remaining_labels[
            : remaining_labels.index(GOOD if GOOD in remaining_labels else NEAR_GOOD)
        ]
    ):
        return None
    start = title_indices[-1]
    stop = title_indices[-1] + 1
    for level in reversed(range(blocks[start].level)):
        while start > 0 and blocks[start].shared_level >= level:
            start -= 1
        while stop < len(blocks) and blocks[stop].shared_level >= level:
            stop += 1
        if 2 * (prose_offsets[stop] - prose_offsets[start]) > prose_offsets[-1]:
            break
    return slice(start, stop) if stop - start < len(blocks) else None


def _find_marked_article(blocks: Sequence[Block]) -> list[int]:
    """Return the indices of blocks inside article markup, plus any title immediately before them.

    Teasers and replies also use ``<article>``. They are excluded if another ``<article>`` has a title and body text.
    """
    indices = [
        i
        for i, block in enumerate(blocks)
        if block.region == ARTICLE
        or (block.region == ARTICLE_HEADER and block.tag in HEADINGS)
    ]
    ids_with_title = {blocks[i].article for i in indices if blocks[i].tag == "h1"}
    ids_with_text = {
        blocks[i].article for i in indices if blocks[i].tag not in HEADINGS
    }
    if main_article_ids := (ids_with_title & ids_with_text) - {0}:
        indices = [i for i in indices if blocks[i].article in main_article_ids]
    preceding = range(indices[0])[-1:] if indices else []
    return [
        i for i in preceding if blocks[i].tag == "h1" and blocks[i].region == UNMARKED
    ] + indices


def _select_content_blocks(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> Iterator[Block]:
    """Yield the good blocks and those that inherit that label from their neighbours (second pass).

    Article boundaries count as good neighbours and page boundaries as bad ones. When the two neighbours
    disagree, a block is kept if it and the good neighbour are both in the article or are siblings, or if a
    near-good block separates it from the bad one. A heading inherits the label of the block it introduces.
    """
    anchors = [
        -1,
        *(i for i, label in enumerate(labels) if label in (GOOD, BAD)),
        len(blocks),
    ]
    good_indices = {i for i, label in enumerate(labels) if label == GOOD} | (
        {-1, len(blocks)} if in_article else set()
    )
    for left, right in pairwise(anchors):
        undecided = range(left + 1, right)
        near_good = [i for i in undecided if labels[i] == NEAR_GOOD]
        if left in good_indices and right in good_indices:
            selected = list(undecided)
        elif left in good_indices or right in good_indices:
            anchor = left if left in good_indices else right
            good_span = range(min([anchor, *near_good]), max([anchor, *near_good]) + 1)
            selected = [
                i
                for i in undecided
                if in_article
                or i in good_span
                or blocks[i].parent == blocks[anchor].parent
            ]
            if (
                right not in good_indices
                and selected
                and blocks[selected[-1]].tag in HEADINGS - {"h1"}
            ):
                selected.pop()
            elif (
                right in good_indices
                and (heading_idx := min([right, *selected]) - 1) > left
                and blocks[heading_idx].tag in HEADINGS
            ):
                selected.insert(0, heading_idx)
        else:
            selected = (
                list(range(near_good[0], near_good[-1] + 1))
                if in_article and near_good
                else []
            )
        yield from (blocks[i] for i in selected)
        if right in good_indices and right < len(blocks):
            yield blocks[right]
