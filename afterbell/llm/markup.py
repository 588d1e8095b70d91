"""Parse HTML into visible text blocks and the spans of their enclosing elements. Malformed markup is tolerated."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element kinds. FURNITURE is boilerplate by its HTML tag, NAMED is boilerplate by its class, id or role, and
# SUSPECT has a label that only hints at boilerplate. UNSEEN is never rendered as text.
PLAIN, TITLE, MAIN, ARTICLE, SUSPECT, NAMED, FORM, FURNITURE, UNSEEN = range(9)

TAG_PATTERN = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:=\s*"[^"<]*"|=\s*'[^'<]*'|[^>])*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
TITLE_PATTERN = re.compile(r"<title>([^<]*)", re.IGNORECASE)
# A trailing slash on an unquoted attribute value is part of the value and does not close the tag.
SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")

# Standard HTML tags, grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas head label object select svg template video".split()
)
TAG_KINDS = {
    **dict.fromkeys(NON_TEXT_TAGS, UNSEEN),
    **dict.fromkeys("aside dialog footer header menu nav".split(), FURNITURE),
    **{"form": FORM, "main": MAIN, "article": ARTICLE, "h1": TITLE},
}
CONTAINER_TAGS = {"", "body", "center", "div", "form", "html"}
IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
# Keywords in class names, ids and roles. The four sets indicate boilerplate, possible boilerplate, layout only,
# and main content, respectively.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo recommended related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar".split()
)
AMBIGUOUS_WORDS = {"discussion", "search", "widget"}
LAYOUT_WORDS = set(
    "area articles bar block body bottom box buttons container form global inner item items left links list main page "
    "panel post posts primary reader right section site slot stories text thread top unit user wrap wrapper".split()
)
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}


class TextBlock(NamedTuple):
    text: str
    element: str
    link_share: float


class ElementSpan(NamedTuple):
    """An element's kind and the half-open index range of the text blocks it contains."""

    kind: int
    start: int
    end: int


def _parse_attribute_labels(attributes: str) -> list[set[str]] | None:
    """Tokenize each class name, id and role into a set of lowercase words. Return None if the element is hidden."""
    labels = []
    for name, *values in ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            labels += [
                set(map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)))
                for label in value.split()
            ]
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            return None
    return labels


def _classify_element(tag: str, attributes: str, in_content: bool) -> int:
    """Return the element's kind. A header inside `<main>` or `<article>` is content, not site boilerplate."""
    kind = PLAIN if tag == "header" and in_content else TAG_KINDS.get(tag, PLAIN)
    labels = (
        _parse_attribute_labels(attributes)
        if attributes and tag not in ("a", "html", "body")
        else []
    )
    if labels is None:
        return UNSEEN
    keywords = (
        BOILERPLATE_WORDS - {"header"} if labels and in_content else BOILERPLATE_WORDS
    )
    if kind in (MAIN, TITLE, FURNITURE, UNSEEN) or not any(
        words & keywords or words & AMBIGUOUS_WORDS for words in labels
    ):
        return (
            MAIN
            if kind == PLAIN and {"main"} in labels and "role" in attributes
            else kind
        )
    has_boilerplate_label = any(
        words & keywords and not words - keywords - LAYOUT_WORDS - AMBIGUOUS_WORDS
        for words in labels
    )
    if has_boilerplate_label and not any(
        words and words <= CONTENT_WORDS for words in labels
    ):
        return NAMED
    return kind or SUSPECT


def parse_page(html: str) -> tuple[list[TextBlock], list[ElementSpan]]:
    """Return the page's text blocks in document order and the spans of the elements that enclose them.

    Character references are decoded and whitespace is collapsed. A PLAIN element needs at least two blocks to get
    a span; other kinds need one. Text directly inside a generic container is tagged as a title if it is a substring
    of the page title.
    """
    title = (
        " ".join(unescape(title_match[1]).split())
        if (title_match := TITLE_PATTERN.search(html))
        else ""
    )
    blocks, spans, text_buffer, link_chars = [], [], [], 0
    # One entry per open element: (tag, kind, index of its first block, nearest non-inline tag).
    stack, open_counts = [("", PLAIN, 0, "")], Counter()

    def flush_block():
        nonlocal link_chars
        if text_buffer:
            raw_text = "".join(text_buffer)
            if text := " ".join(raw_text.split()):
                tag = (
                    "title"
                    if stack[-1][3] in CONTAINER_TAGS and text in title
                    else stack[-1][3]
                )
                blocks.append(TextBlock(text, tag, link_chars / len(raw_text)))
            text_buffer.clear()
            link_chars = 0

    def close_element(tag):
        while open_counts[tag]:
            if stack[-1][1] not in (PLAIN, UNSEEN):
                flush_block()
            popped_tag, kind, start, _ = stack.pop()
            open_counts[popped_tag] -= 1
            if len(blocks) - start > (kind == PLAIN) and spans[-1:] != [
                (kind, start, len(blocks))
            ]:
                spans.append(ElementSpan(kind, start, len(blocks)))
            if popped_tag == tag:
                break

    parts = TAG_PATTERN.split(html)
    for i in range(0, len(parts), 5):
        if parts[i] and stack[-1][1] != UNSEEN:
            text_buffer.append(unescape(parts[i]))
            link_chars += len(text_buffer[-1]) if open_counts["a"] else 0
        if i + 1 == len(parts) or not parts[i + 3]:
            continue
        closing_slash, tag, attributes = (
            parts[i + 2],
            parts[i + 3].lower(),
            parts[i + 4],
        )
        if tag not in INLINE_TAGS:
            flush_block()
            if open_counts["head"] and tag not in VOID_TAGS and tag != "template":
                close_element("head")
        if closing_slash:
            close_element(tag)
        elif tag not in VOID_TAGS and not SELF_CLOSING_PATTERN.search(attributes[-2:]):
            # A <p> cannot contain block-level elements, so opening one implicitly closes it.
            if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
                close_element("p")
            if tag in IMPLICITLY_CLOSED_TAGS and stack[-1][0] == tag or tag == "a":
                close_element(tag)
            _, parent_kind, _, block_tag = stack[-1]
            kind = (
                parent_kind
                if parent_kind == UNSEEN
                else _classify_element(
                    tag, attributes, open_counts["main"] + open_counts["article"] > 0
                )
            )
            if tag in INLINE_TAGS and kind == SUSPECT:
                kind = PLAIN
            if kind not in (PLAIN, UNSEEN):
                flush_block()
            stack.append(
                (tag, kind, len(blocks), block_tag if tag in INLINE_TAGS else tag)
            )
            open_counts[tag] += 1
    flush_block()
    while len(stack) > 1:
        close_element(stack[-1][0])
    return blocks, spans
