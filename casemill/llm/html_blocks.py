"""Extract visible text blocks from HTML and label them by their markup. Accepts any input and runs in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Content levels, by increasing confidence that a block is main content: no signal, class name hint, <main>, <article>.
UNMARKED, HINTED, MAIN, ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes, such as "has-sidebar", describe the page rather than the element.
_STATE_WORDS = frozenset("category has is no tag with without".split())


class _Element(NamedTuple):
    """An open element and its inherited state: the nearest block tag, content level and exclusion reason."""

    tag: str = ""
    block: str = ""
    mark: int = UNMARKED
    left_out: str = ""


def extract_text_blocks(html: str) -> list[tuple[int, str]]:
    """Return each block's content level and text in document order, with entities decoded and whitespace collapsed.

    Excludes scripts, styles, hidden elements, elements whose tag, role, id or class indicates boilerplate, and blocks
    with high link density outside an article. The headline in an article's own header is kept.
    """
    blocks, text_parts, link_texts = [], [], []
    stack = [_Element()]
    open_tag_counts = defaultdict(int)

    def flush_block() -> None:
        text, (_, block_tag, level, _) = (
            " ".join("".join(text_parts).split()),
            stack[-1],
        )
        is_menu = (
            link_texts
            and level < ARTICLE
            and block_tag != "h1"
            and 5 * len(" ".join(link_texts)) >= 4 * len(text)
        )
        if text and not is_menu:
            blocks.append((level, text))
        text_parts.clear()
        link_texts.clear()

    def close_tag(tag: str) -> None:
        depth = open_tag_counts[tag]
        while depth and open_tag_counts[tag] == depth:
            open_tag_counts[stack.pop().tag] -= 1

    tokens = iter([None, None, None, None, *_MARKUP_PATTERN.split(html)])
    for _, is_end_tag, tag, attributes, text in zip(*[tokens] * 5):
        if tag:
            tag = tag.lower()
            is_block = tag in _BLOCK_TAGS
            if is_block and text_parts:
                flush_block()
            if is_end_tag:
                close_tag(tag)
            elif tag in _VOID_TAGS or (
                attributes.endswith("/") and not is_block and tag != "a"
            ):
                text_parts.append(" " if tag == "br" else "")
            else:
                if is_block and open_tag_counts["p"]:
                    close_tag("p")
                if tag == "a" or (
                    tag == stack[-1].block and tag in _IMPLICITLY_CLOSED_TAGS
                ):
                    close_tag(tag)
                stack.append(_make_child_element(stack[-1], tag, is_block, attributes))
                open_tag_counts[tag] += 1
        if text and not stack[-1].left_out:
            text_parts.append(unescape(text))
            if open_tag_counts["a"]:
                link_texts.append(text_parts[-1].strip())
    flush_block()
    return blocks


def _make_child_element(
    parent: _Element, tag: str, is_block: bool, attributes: str
) -> _Element:
    _, block_tag, level, exclusion_reason = parent
    role = _infer_role(attributes) if attributes and tag not in ("html", "body") else ""
    if "main" in (tag, role):
        level, exclusion_reason = max(level, MAIN), ""
    elif tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_WORDS or role == "hidden":
        exclusion_reason = (
            "furniture"
            if exclusion_reason
            else tag if tag in _BOILERPLATE_TAGS else role
        )
    elif "article" in (tag, role):
        # Some sites wrap the whole page in one form.
        level = ARTICLE
        exclusion_reason = "" if exclusion_reason == "form" else exclusion_reason
    elif tag == "h1" and exclusion_reason == "header" and level > UNMARKED:
        exclusion_reason = ""
    elif role == "content":
        level = max(level, HINTED)
    return _Element(tag, tag if is_block else block_tag, level, exclusion_reason)


def _infer_role(attributes: str) -> str:
    """Infer an element's role from its attributes: 'hidden', a known role, a boilerplate keyword, 'content' or ''."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return "hidden"
    if (role := attrs.get("role")) in ("main", "article") or role in _BOILERPLATE_WORDS:
        return role
    split_names = [
        re.split("[-_]+", name)
        for name in f"{attrs.get('id', '')} {attrs.get('class', '')}".split()
    ]
    keywords = {
        word
        for words in split_names
        if words[0] not in _STATE_WORDS
        for word in (words[0], words[-1])
    }
    return min(
        keywords & _BOILERPLATE_WORDS,
        default="content" if keywords & _CONTENT_WORDS else "",
    )
