"""A lenient HTML parser that builds a tree of block elements and their text."""

import re
from html import unescape

# Elements that don't start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not markup, or is never rendered as text.
_SKIPPED_TAGS = (
    "script style title textarea noscript template svg iframe select".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Tags and id, role or class keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MAX_DEPTH = 100

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(_SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z]{3})")
_WORD = re.compile(r"[a-z]+")


class Element:
    """A block element. ``content`` holds its child elements and text nodes in document order.

    ``label`` is the tag followed by the words in its id and first class. ``prose`` is the character count of
    its direct text, excluding links. ``is_furniture`` is true if its markup identifies it as boilerplate,
    such as a menu or ad.
    """

    __slots__ = ("tag", "label", "is_furniture", "content", "children", "prose")

    def __init__(self, tag: str, label: str, is_boilerplate: bool):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.content: list[Element | str] = []
        self.children: list[Element] = []
        self.prose = 0


def parse(html: str) -> Element:
    """Parse a page and return its body element, decoding character references and collapsing whitespace.

    Missing and unmatched end tags are tolerated. Text in elements nested beyond ``MAX_DEPTH`` is attached
    to the deepest retained ancestor.
    """
    root = Element("body", "body", False)
    stack, open_tags, text_buffer, link_chars, in_link = [root], [""], [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            stack[-1].content.append(text)
            stack[-1].prose += max(len(text) - link_chars, 0)
        text_buffer.clear()
        link_chars = 0

    tokens = _MARKUP.split(html) + [None] * 4
    for text, closing, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) if in_link else 0
        if tag is None or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if tag == "br":
            text_buffer.append(" ")
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif closing:
            if tag in open_tags:
                flush_text()
                depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del stack[depth:], open_tags[depth:]
                in_link = False
            elif tag not in _INLINE_TAGS:
                flush_text()
        else:
            effective_tag, label, is_boilerplate = _classify_element(tag, attributes)
            if tag in _INLINE_TAGS and (
                not is_boilerplate or tag in _VOID_TAGS or "pre" in open_tags
            ):
                continue
            flush_text()
            while open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ()) or (
                open_tags[-1] == "p" and tag not in _INLINE_TAGS and tag != "button"
            ):
                del stack[-1], open_tags[-1]
            if tag not in _VOID_TAGS and len(stack) < MAX_DEPTH:
                element = Element(effective_tag, label, is_boilerplate)
                stack[-1].content.append(element)
                stack[-1].children.append(element)
                stack.append(element)
                open_tags.append(tag)
    flush_text()
    return root


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's tag (overridden by a ``main`` or ``article`` role), label and boilerplate flag."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return tag, tag, tag in _BOILERPLATE_TAGS
    hyphenated = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(hyphenated)}
    element_id = values.get("id", "")
    role = values.get("role", "")
    classes = _STATE_CLASS.sub("", values.get("class", "")).split()
    # Ignore heading ids: they are usually generated from the text and don't indicate the element's purpose.
    element_id = "" if tag in _HEADING_TAGS else element_id
    is_hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        _WORD.findall(" ".join((element_id, role, *classes)))
    )
    label = " ".join((tag, *_WORD.findall(" ".join((element_id, *classes[:1])))))
    return (
        role if role in ("main", "article") else tag,
        label,
        tag in _BOILERPLATE_TAGS or is_hidden or has_keyword,
    )
