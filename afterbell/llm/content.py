"""Classify the blocks of a page as main text or not, given how many pages of the same host contain each block.

Page frequency is the primary signal: blocks shared by many pages are template. Markup catches the boilerplate that
frequency cannot, such as user comments or the menu of a single-page host. Markup signals are weighed against the
page's unique text, so that a misleadingly named element or a teaser tagged as an article cannot drop the real content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from afterbell.llm.markup import (
    ARTICLE,
    FORM,
    FURNITURE,
    MAIN,
    NAMED,
    SUSPECT,
    TITLE,
    ElementSpan,
)

MAJORITY_THRESHOLD = 0.5
# One amount of text dominates another if it is this many times as large.
DOMINANCE_RATIO = 4


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a repeated substring of at least `run_tokens` tokens as template.

    The substring must occur in both a minimum number and a minimum fraction of the host's distinct pages. Thresholds
    are higher inside the article, where quotations and syndicated paragraphs also repeat. They are also higher for a
    near-duplicate: a page that shares at least `passage_words` words with only a few others and has little unique text.
    """

    run_tokens: int = 6
    pages: int = 2
    share: float = 0.05
    pages_in_article: int = 5
    share_in_article: float = 0.6
    passage_words: int = 40


class BlockClassifier:
    """Classifies the blocks of one page from its element spans (`boxes`) and four per-block features.

    The features are the word count (`words`), the number of pages containing the block (`page_counts`), whether it is
    mostly links (`linky`), and whether it sits directly in a container rather than in a paragraph, heading, list or
    table (`is_bare_text`).
    """

    def __init__(
        self,
        words: np.ndarray,
        page_counts: np.ndarray,
        linky: np.ndarray,
        is_bare_text: np.ndarray,
        boxes: Sequence[ElementSpan],
    ):
        self._words = words
        self._holders = page_counts
        self._linky = linky
        self._loose = is_bare_text
        self._boxes = boxes
        # Unique-text weight: a word shared by n pages counts as 1/n, and link-heavy blocks count as 0.
        self._own = words * ~linky / page_counts

    def _spans(self, *kinds: int) -> list[slice]:
        return [slice(start, end) for kind, start, end in self._boxes if kind in kinds]

    def _within(self, spans: Sequence[slice]) -> np.ndarray:
        mask = np.zeros(len(self._words), bool)
        for span in spans:
            mask[span] = True
        return mask

    def _outside_furniture(self) -> np.ndarray:
        """Return a mask of the blocks outside boilerplate elements.

        Some sites wrap the whole page in a form or a misleadingly named element. Such wrappers are not boilerplate.
        """
        is_flagged = self._within(self._spans(FURNITURE, NAMED, FORM))
        unflagged_weight = self._own[~is_flagged].sum()
        boilerplate_spans = []
        in_main = self._within(self._spans(MAIN))
        in_title = self._within(self._spans(TITLE))
        if self._within(self._spans(MAIN, ARTICLE))[in_title & ~is_flagged].any():
            return ~is_flagged
        for kind in (FURNITURE, NAMED, FORM):
            for span in self._spans(kind):
                may_be_wrapper = (
                    kind == FORM
                    or in_main[span].any()
                    or kind == NAMED
                    and in_title[span].any()
                )
                if not (
                    may_be_wrapper
                    and self._own[span].sum()
                    > max(
                        DOMINANCE_RATIO * unflagged_weight,
                        MAJORITY_THRESHOLD * self._own.sum(),
                    )
                ):
                    boilerplate_spans.append(span)
        return ~self._within(boilerplate_spans)

    def _marked_content(self, candidates: np.ndarray) -> np.ndarray | None:
        """Return a mask of the candidate blocks in `<main>` and `<article>` elements, or None if no element qualifies.

        Elements qualify if they contain the page title or are not dominated by the rest of the page's text.
        """
        content_mask = None
        not_suspect = ~self._within(self._spans(SUSPECT))
        in_title = self._within(self._spans(TITLE))
        for kind in (MAIN, ARTICLE):
            block_weights = self._own * candidates
            if spans := [span for span in self._spans(kind) if candidates[span].any()]:
                span_weights = [block_weights[span].sum() for span in spans]
                min_weight = max(span_weights) / DOMINANCE_RATIO
                inside = (
                    self._within(
                        [
                            span
                            for span, weight in zip(spans, span_weights)
                            if weight >= min_weight
                        ]
                    )
                    & candidates
                )
                contains_title = (
                    in_title[inside].any() and not in_title[candidates & ~inside].any()
                )
                outside_weight = (
                    block_weights[~inside & not_suspect].sum()
                    + block_weights[~inside & ~not_suspect].sum() / DOMINANCE_RATIO
                )
                if (
                    contains_title
                    or DOMINANCE_RATIO * block_weights[inside].sum() >= outside_weight
                ):
                    content_mask = candidates = inside
        return content_mask

    def _core(self, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the smallest multi-block element that contains most of the page's unique text, if any.

        This is the fallback for pages without article markup.
        """
        prefix_sums = np.append(0, np.cumsum(self._own * candidates))
        elements = [
            (end - start, start)
            for _, start, end in self._boxes
            if 1 < end - start < len(candidates)
        ]
        majority_elements = [
            (size, start)
            for size, start in elements
            if prefix_sums[start + size] - prefix_sums[start]
            > MAJORITY_THRESHOLD * prefix_sums[-1]
        ]
        return self._within(
            [
                slice(start, start + size)
                for size, start in sorted(majority_elements)[:1]
            ]
        )

    def _stray_lines(self, core: np.ndarray, rules: TemplateRules) -> np.ndarray:
        """Return a mask of short bare-text blocks outside the core, provided the core is mostly paragraphs.

        These are typically ads and notices that change too often to be detected as template.
        """
        is_mostly_paragraphs = (
            self._own[core & ~self._loose].sum()
            > MAJORITY_THRESHOLD * self._own[core].sum()
        )
        return (
            is_mostly_paragraphs
            & ~core
            & self._loose
            & (self._words < rules.passage_words)
        )

    def _suspicions_borne_out(self, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the suspect elements that are mostly links or repeated text and are not the main content.

        A suspect element is one whose name is only a weak boilerplate signal.
        """
        block_weights = self._own * candidates
        link_or_repeated_words = self._words * (self._linky | (self._holders > 1))
        minor_spans = [
            span
            for span in self._spans(SUSPECT)
            if block_weights[span].sum() < MAJORITY_THRESHOLD * block_weights.sum()
        ]
        return self._within(
            [
                span
                for span in minor_spans
                if link_or_repeated_words[span].sum()
                > MAJORITY_THRESHOLD * self._words[span].sum()
            ]
        )

    def judge(
        self, host_pages: int, rules: TemplateRules
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the main-text blocks, and the blocks removed as template."""
        word_counts = self._words
        page_counts = self._holders
        candidates = self._outside_furniture()
        content_mask = self._marked_content(candidates)
        meets_base_threshold = page_counts >= max(rules.pages, rules.share * host_pages)
        meets_article_share = page_counts >= max(
            rules.pages, rules.share_in_article * host_pages
        )
        meets_article_threshold = meets_article_share & (
            page_counts >= rules.pages_in_article
        )
        if content_mask is None:
            core = self._core(candidates)
            candidates = candidates & ~self._linky & ~self._stray_lines(core, rules)
            is_template = np.where(core, meets_article_share, meets_base_threshold)
            shared_words = word_counts[
                candidates & is_template & ~meets_article_threshold
            ].sum()
            unique_words = word_counts[candidates & ~is_template].sum()
            if not unique_words or shared_words >= max(
                rules.passage_words, DOMINANCE_RATIO * unique_words
            ):
                is_template = meets_article_threshold
        else:
            candidates = content_mask
            is_template = np.where(
                content_mask, meets_article_threshold, meets_base_threshold
            )
        # A mostly-template article or an all-template page is content duplicated across the host, so keep it.
        if word_counts[candidates & ~is_template].sum() <= (
            0
            if content_mask is None
            else MAJORITY_THRESHOLD * word_counts[candidates].sum()
        ):
            is_template = is_template & ~candidates
        return (
            candidates & ~is_template & ~self._suspicions_borne_out(candidates),
            is_template,
        )
