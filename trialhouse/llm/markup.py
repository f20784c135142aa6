"""Parse an HTML page into an element tree, with a score and a normalised path per container."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from operator import attrgetter

from xxhash import xxh3_64_intdigest

# Matches comments, elements whose content is never page text, tags, and declarations. Each branch
# also accepts the end of input, so truncated markup cannot fail to match after a long scan.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Position and layout affixes found in compound names such as "mainmenu" and "commentlist".
_AFFIX_PATTERN = re.compile(
    r"^(?:bottom|left|main|page|right|site|sub|top)"
    r"|(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)$"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
_CONTAINER_TAGS = {"article", "center", "div", "main", "section", "td"}
_LIST_TAGS = {"dl", "ol", "table", "ul"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTROL_TAGS = set("audio button canvas object select svg template video".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _LIST_TAGS | _HEADING_TAGS | _BOILERPLATE_TAGS) | set(
    "address blockquote caption dd details dt fieldset figcaption figure form hgroup hr li p pre "
    "summary tbody tfoot th thead tr".split()
)
# Maps a start tag to the open blocks it implicitly closes (those with optional end tags).
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_COMMENT_WORDS = {"comment", "comments"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# These indicate boilerplate only as a class or role: the same id may anchor an article section.
_BOILERPLATE_CLASSES = {"discussion", "responses"}
_BOILERPLATE_ROLES = {"alertdialog", "form", "menubar", "search"}
# Classes with these prefixes describe a page's state or topic, not the element's purpose.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Fraction of a container's score that propagates to the enclosing container.
_SCORE_DECAY = 0.35
# A container or list with multiple links is treated as a menu above this link density.
_MENU_LINK_DENSITY = 0.7
_get_score = attrgetter("score")


class Element:
    """A node in the element tree. Its counts cover its whole subtree, excluding boilerplate."""

    characters = link_characters = links = prose = 0
    has_title = is_furniture = False

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.classes = ""
        self.step = tag if tag in _BLOCK_TAGS else ""
        self.children: list[Element | str] = []
        self.block = self if self.step or not parent else parent.block
        self.in_link = tag == "a" or bool(parent and parent.in_link and not self.step)
        self.article = self if tag == "article" else parent and parent.article
        self.weight = (parent.weight if parent else 1.0) * (
            3 if tag == "article" else 1
        )
        is_content_header = tag == "header" and (self.article or parent.tag == "main")
        if tag in _CONTROL_TAGS or tag in _BOILERPLATE_TAGS and not is_content_header:
            self._mark_furniture(0.0)
        elif tag == "form":
            self._mark_furniture(0.1)
        if attributes:
            self._read_attributes(attributes)
        # Hash the path incrementally: unlike the full path, this costs the same at any depth.
        self.path_id = parent.path_id if parent else 0
        if self.step:
            self.path_id = xxh3_64_intdigest(self.step.encode(), self.path_id) >> 1

    @property
    def score(self) -> float:
        return 0.0 if self.is_furniture else self.prose * self.weight

    @property
    def path(self) -> str:
        """The block path from the root to this element, with each block's tag and first class."""
        return ">".join(
            reversed([element.step for element in self.lineage() if element.step])
        )

    def lineage(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    def text(self) -> str:
        """Return the non-boilerplate text, with single spaces within and between blocks."""
        parts, stack = [], self.children[::-1]
        while stack:
            child = stack.pop()
            if isinstance(child, str):
                parts.append(child)
            else:
                sep = " " if child.step else ""
                stack += (
                    [sep]
                    if child.is_furniture
                    else [sep, *reversed(child.children), sep]
                )
        return " ".join("".join(parts).split())

    def _mark_furniture(self, weight: float) -> None:
        """Mark this element as boilerplate and scale its weight.

        Descendants may keep some weight, because names can mislead and a form may wrap a page.
        """
        self.is_furniture = True
        self.weight *= weight

    def _read_attributes(self, attributes: str) -> None:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.classes = values.get("class", "")
        classes, ids, roles = (
            _parse_attribute_names(values.get(key, ""))
            for key in ("class", "id", "role")
        )
        if self.step and (names := classes or ids or roles):
            self.step += "." + _SERIAL_NUMBER_PATTERN.sub("", names[0].lower())
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
            self._mark_furniture(0.0)
        # Ignore syntax-highlighting names in code, and heading ids, which repeat the heading text.
        if not self.step and (self.block.tag == "pre" or self.parent.tag == "code"):
            return
        if _BOILERPLATE_CLASSES.intersection(
            classes
        ) or _BOILERPLATE_ROLES.intersection(roles):
            self._mark_furniture(0.1)
        self._weigh_names(roles + classes + ([] if self.tag in _HEADING_TAGS else ids))

    def _weigh_names(self, names: list[str]) -> None:
        """Weight the element by the first name containing a boilerplate or content keyword.

        A name that is exactly "comment" or "comments" takes precedence.
        """
        for name in _COMMENT_WORDS.intersection(names) or names:
            words = _words(name)
            if self.article or words & _ARTICLE_WORDS:
                words -= {"header"}
            if words & _BOILERPLATE_WORDS:
                self._mark_furniture(0.0 if words & _COMMENT_WORDS else 0.1)
                break
            if words & _CONTENT_WORDS:
                self.weight *= 1.5
                break


class Page:
    """A parsed HTML page. Parsing takes linear time and tolerates any malformed markup."""

    def __init__(self, html: str):
        root, *descendants = _parse_elements(html)
        for element in reversed(descendants):
            _add_stats_to_parent(element)
        self._containers = [
            root,
            *(element for element in descendants if element.tag in _CONTAINER_TAGS),
        ]

    def path_ids(self) -> set[int]:
        """Return the path hashes of all containers."""
        return {container.path_id for container in self._containers}

    def best_container(self) -> Element | None:
        """Return the likeliest article container from this page alone, or None if all score 0."""
        best = max(self._containers, key=_get_score)
        return _expand_candidate(best) if best.score > 0 else None

    def container_at(self, path_id: int) -> Element | None:
        """Return the highest-scoring container with this path, or None if there is no match."""
        matches = (
            container for container in self._containers if container.path_id == path_id
        )
        return max(matches, key=_get_score, default=None)

    def article_at(self, path_id: int) -> Element | None:
        """Return the best container with this path, if any, expanded to cover a split article."""
        best = self.container_at(path_id)
        parts = [
            container
            for container in self._containers
            if _is_content_part(container, path_id)
        ]
        if len(parts) < 2 or best not in parts:
            return best
        expanded = _expand_candidate(best)
        return _merge_sibling_parts(best) if expanded is best else expanded


def _parse_attribute_names(attribute: str) -> list[str]:
    return [
        name for name in attribute.split() if not name.startswith(_MODIFIER_PREFIXES)
    ]


@lru_cache(maxsize=4_096)
def _words(name: str) -> frozenset[str]:
    """Return a name's lowercase words and their concatenation, with and without affixes."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    words.append("".join(words))
    return frozenset([*words, *(_AFFIX_PATTERN.sub("", word) for word in words)])


def _parse_elements(html: str) -> list[Element]:
    """Parse HTML and return the root followed by all elements in document order."""
    current = Element("", "", None)
    elements = [current]
    open_by_tag = defaultdict(list)

    def close_tag(tag: str) -> Element:
        for element in current.lineage():
            open_by_tag[element.tag].pop()
            if element.tag == tag:
                return element.parent

    parts = [*_MARKUP_PATTERN.split(html), None, None, None, None]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            current.children.append(unescape(text))
            text_length = len(text.strip())
            current.characters += text_length
            current.link_characters += text_length * current.in_link
            current.prose += text_length * (not current.in_link)
        if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if closing and open_by_tag[tag]:
            matched = open_by_tag[tag][-1]
            # Misnested formatting, as in <b><div>one</b> two</div>, does not close a block.
            if matched.step or matched.is_furniture or matched.block is current.block:
                current = close_tag(tag)
        elif (
            closing
            or tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag in _CONTROL_TAGS
        ):
            current.children.append(" " if tag == "br" or tag in _BLOCK_TAGS else "")
        else:
            while tag in _BLOCK_TAGS and current.block.tag in _IMPLIED_END_TAGS.get(
                tag, {"p"}
            ):
                current = close_tag(current.block.tag)
            current = Element(tag, attributes, current)
            current.parent.children.append(current)
            elements.append(current)
            open_by_tag[tag].append(current)
    return elements


def _add_stats_to_parent(element: Element) -> None:
    is_container = element.tag in _CONTAINER_TAGS
    if (is_container or element.tag in _LIST_TAGS) and element.links > 1:
        element.is_furniture |= (
            element.link_characters > _MENU_LINK_DENSITY * element.characters
        )
    if element.tag == "header" and not element.article:
        element.is_furniture |= not element.has_title
    if not element.is_furniture:
        parent = element.parent
        parent.characters += element.characters
        parent.link_characters += element.link_characters
        parent.links += element.links + (element.tag == "a")
        parent.prose += element.prose * (_SCORE_DECAY if is_container else 1)
        parent.has_title |= element.has_title or element.tag == "h1"


def _expand_candidate(candidate: Element) -> Element:
    """Expand to the enclosing article, or to ancestors that add only a title or continued text."""
    article = candidate.article
    for element in candidate.lineage():
        parent = element.parent
        if element is article:
            return element
        if not parent or not parent.parent or parent.is_furniture:
            break
        if not article and not all(
            _should_merge_sibling(element, child) for child in parent.children
        ):
            break
        if parent.tag in _CONTAINER_TAGS and parent.characters > candidate.characters:
            candidate = parent
    return candidate


def _is_content_part(node: Element | str, path_id: int) -> bool:
    if isinstance(node, str) or node.is_furniture:
        return False
    return node.path_id == path_id and node.characters > 0


def _merge_sibling_parts(part: Element) -> Element:
    """Merge the siblings that share a part's path, plus the headings and paragraphs between them.

    Articles are not merged because they are self-contained. Neither are unnamed blocks other than
    sections, because they share a path regardless of their purpose.
    """
    if part.tag == "article" or part.step == part.tag != "section":
        return part
    siblings = part.parent.children
    indices = [
        index
        for index, sibling in enumerate(siblings)
        if _is_content_part(sibling, part.path_id)
    ]
    merged = Element("", "", part.parent)
    merged.children = [
        sibling
        for sibling in siblings[indices[0] : indices[-1] + 1]
        if isinstance(sibling, str)
        or sibling.tag not in _CONTAINER_TAGS
        or sibling.step == part.step
    ]
    return merged


def _should_merge_sibling(part: Element, sibling: Element | str) -> bool:
    if sibling is part or isinstance(sibling, str) or sibling.is_furniture:
        return True
    if not sibling.characters:
        return True
    same_tag_and_classes = (sibling.tag, sibling.classes) == (part.tag, part.classes)
    is_continuation = same_tag_and_classes and bool(
        part.classes or part.tag == "section"
    )
    return not part.has_title and (
        is_continuation or sibling.has_title or sibling.tag not in _CONTAINER_TAGS
    )
