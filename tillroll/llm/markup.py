"""Extract lines of text from HTML and classify them using the page's markup."""

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from itertools import chain
from typing import NamedTuple

# Standard HTML elements: void elements, those whose content is not page text, and block elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote caption dd dt figcaption li p pre section td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address aside body br center details dialog div dl fieldset figure footer form header hgroup"
    " hr html legend main menu nav ol option summary table tbody tfoot thead tr ul".split()
)
# An element without an end tag is implicitly closed by a sibling in the same group.
_TAG_GROUPS = {
    "li": "item",
    "dd": "term",
    "dt": "term",
    "td": "cell",
    "th": "cell",
    "tr": "row",
}

# Tags, ARIA roles and class/id words that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs"
    " comment comments consent cookie cookies disqus footer gdpr header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " signup social sponsor sponsored subscribe".split()
)
# These words mark the site title and tagline, which are never article content.
_MASTHEAD_WORDS = {"banner", "header", "masthead"}
# Tags and class/id words that indicate the main content region and the article itself.
_MAIN_WORDS = {"content", "main"}
_ARTICLE_WORDS = {"article", "articlebody", "entry", "post", "story"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <(?:[!?/][^>]*+>?|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Sentinel container IDs (``box``) for unmarked text and definite boilerplate. Positive IDs denote
# suspected boilerplate: a form, or an element flagged only by its class or id, either of which may
# turn out to wrap the whole article.
_OPEN, _CERTAIN_FURNITURE = 0, -1


class Line(NamedTuple):
    """A block's text, and whether it is prose (paragraph, heading, etc.) in a marked article."""

    text: str
    is_article_prose: bool


class _PageRegion(IntEnum):
    """Page regions, ordered from least to most specific."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class _ElementContext(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    part: _PageRegion = _PageRegion.PAGE
    in_link: bool = False
    in_title_box: bool = False
    box: int = _OPEN


def extract_text_lines(html: str, trust_markup: bool = True) -> list[Line]:
    """Return the page's text blocks, with character references decoded and whitespace collapsed.

    Tags, comments, scripts and styles are always stripped. ``trust_markup`` also drops hidden
    elements, marked boilerplate such as menus and adverts, link-only lines outside the article, and
    anything outside a marked main region that contains the title or at least a quarter of the text.
    A form or an element such as ``<div class="sidebar-right">`` is kept if it wraps the article.
    """
    blocks = list(_iter_text_blocks(html))
    lines = []
    line_contexts = []
    container_id = _find_article_container(blocks)
    for fragments in blocks:
        if trust_markup:
            fragments = [
                (text, ctx)
                for text, ctx in fragments
                if _should_keep(ctx, container_id)
            ]
        contexts = [ctx for text, ctx in fragments if text.strip()]
        if not contexts:
            continue
        first_ctx = contexts[0]
        is_prose = (
            trust_markup
            and first_ctx.part == _PageRegion.ARTICLE
            and first_ctx.block in _PROSE_TAGS
        )
        if trust_markup and not is_prose and all(ctx.in_link for ctx in contexts):
            continue
        lines.append(
            Line(" ".join("".join(text for text, _ in fragments).split()), is_prose)
        )
        line_contexts.append(first_ctx)
    return _select_main_content(lines, line_contexts) if trust_markup else lines


def _select_main_content(
    lines: list[Line], contexts: list[_ElementContext]
) -> list[Line]:
    """Return the title and the most specific marked region that plausibly contains the article."""
    total_chars = sum(len(line.text) for line in lines)
    pairs = list(zip(lines, contexts))
    for region in (_PageRegion.ARTICLE, _PageRegion.MAIN):
        candidates = [(line, ctx) for line, ctx in pairs if ctx.part >= region]
        if len(candidates) > 1 and any(ctx.block == "h1" for _, ctx in candidates):
            return [line for line, _ in candidates]
        if 4 * sum(len(line.text) for line, _ in candidates) >= total_chars:
            return [
                line for line, ctx in pairs if ctx.part >= region or ctx.block == "h1"
            ]
    return lines


def _find_article_container(blocks: list[list[tuple[str, _ElementContext]]]) -> int:
    """Return the ID of the container that wraps the article, or ``_OPEN`` if there is none.

    Selects the container with an ``h1`` and the most text, provided the unmarked part of the page
    has no ``h1`` and less than a quarter as much text.
    """
    candidate_ids = {
        ctx.box for block in blocks for _, ctx in block if ctx.block == "h1"
    }
    candidate_ids.discard(_CERTAIN_FURNITURE)
    if not candidate_ids or _OPEN in candidate_ids:
        return _OPEN
    char_counts = Counter()
    for text, ctx in chain.from_iterable(blocks):
        if not ctx.in_link and ctx.block not in _HEADING_TAGS:
            char_counts[ctx.box] += len(text.strip())
    largest_id = max(sorted(candidate_ids), key=char_counts.__getitem__)
    return largest_id if char_counts[largest_id] > 4 * char_counts[_OPEN] else _OPEN


def _should_keep(ctx: _ElementContext, container_id: int) -> bool:
    return ctx.box == container_id and (
        not ctx.in_title_box or ctx.block in _HEADING_TAGS
    )


def _iter_text_blocks(html: str) -> Iterator[list[tuple[str, _ElementContext]]]:
    """Yield the text fragments between block boundaries, tolerating unclosed and unmatched tags."""
    stack = [_ElementContext()]
    open_tags = Counter()
    fragments = []

    def close_element(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > max(remaining, 0):
            open_tags[stack.pop().tag] -= 1

    for token_id, (text, is_end_tag, tag, attributes) in enumerate(
        _tokenize_html(html), start=1
    ):
        if text:
            fragments.append(
                (unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)), stack[-1])
            )
        if fragments and tag in _BLOCK_TAGS:
            yield fragments
            fragments = []
        if is_end_tag:
            close_element(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            if tag in _BLOCK_TAGS:
                close_element("p")
            if tag in _TAG_GROUPS and _TAG_GROUPS[tag] == _TAG_GROUPS.get(
                stack[-1].block
            ):
                close_element(stack[-1].block)
            stack.append(_enter_element(stack[-1], tag, attributes, token_id))
            open_tags[tag] += 1
    yield fragments


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup token."""
    position = 0
    while match := _MARKUP.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(slash), tag, attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _enter_element(
    parent: _ElementContext, tag: str, attribute_text: str, token_id: int
) -> _ElementContext:
    raw_attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    attributes = {name: value.lower() for name, value in raw_attributes.items()}
    is_main = tag == "main" or attributes.get("role") == "main"
    words = set() if tag in ("html", "body") else _class_and_id_words(raw_attributes)
    names = {tag, attributes.get("role"), attributes.get("itemprop"), *words}
    region = (
        _PageRegion.ARTICLE
        if names & _ARTICLE_WORDS
        else _PageRegion(bool(names & _MAIN_WORDS))
    )
    explicit_markers = _find_boilerplate_markers(tag, attributes)
    markers = set() if is_main else explicit_markers | (words & _BOILERPLATE_WORDS)
    # An article's own header contains its title as well as bylines and other metadata.
    is_article_header = parent.part > _PageRegion.PAGE and markers == {"header"}
    container_id = _OPEN if is_main else parent.box
    if markers and not is_article_header and container_id != _CERTAIN_FURNITURE:
        container_id = (
            _CERTAIN_FURNITURE
            if explicit_markers - {"form"} or markers & _MASTHEAD_WORDS
            else token_id
        )
    return _ElementContext(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        max(parent.part, region),
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.in_title_box or is_article_header,
        container_id,
    )


def _class_and_id_words(attributes: dict[str, str]) -> set[str]:
    """Split class and id values into words, skipping names like "has-sidebar" or "tag-social"."""
    all_words = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        variants = f"{name} {_CAMEL_CASE_BOUNDARY.sub('-', name)}".lower()
        words = [
            word.rstrip("0123456789") for word in re.findall(r"[a-z0-9]+", variants)
        ]
        if not {"category", "has", "no", "tag", "with"}.intersection(words):
            all_words.update(words)
    return all_words


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    markers = ({tag} & _BOILERPLATE_TAGS) | (
        {attributes.get("role")} & _BOILERPLATE_ROLES
    )
    style = attributes.get("style", "").replace(" ", "")
    if (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    ):
        markers.add("hidden")
    return markers
