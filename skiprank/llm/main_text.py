"""Main text extraction from web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors,
decaying with each level. A container's score is discounted by its link density. The top-scoring
container is kept, together with any siblings that appear to continue it.

An element's class and id adjust its score. A clear boilerplate name, such as 'sidebar', excludes
the element as long as the page has other prose. A weak hint, such as 'social-impact', reduces the
score to a tenth, and the element's content then determines whether it stays in the article.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.llm.columns import sanitize_utf8

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd figcaption caption address summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div center blockquote figure details fieldset hgroup "
    "ul ol dl table thead tbody tfoot tr td th hr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_TABLE_ROW_TAGS = frozenset("thead tbody tfoot tr th".split())
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object video audio canvas "
    "button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter pager pagination popup "
    "promo replies reply sidebar signup sponsor sponsored subscribe toolbar topbar".split()
)
# Words that mark boilerplate on their own, but are only weak hints when combined with other words.
_AMBIGUOUS_WORDS = frozenset(
    "alert foot header notice related share sharing social".split()
)
# Page builders label every container a widget, including the article's.
_HINT_WORDS = _AMBIGUOUS_WORDS | {"widget"}
# Compound names without a separator, such as 'commentlist' or 'leftsidebar'.
_BOILERPLATE_COMPOUND = re.compile(
    r"(?:adsby|advert|breadcrumb|comment(?!ar[yi])|cookie|footer|kommentar|sidebar).*"
    r"|.+(?:banner|comments|dialog|footer|menu|nav|sidebar)"
)
_HEADER_WORDS = frozenset("header masthead banner".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())
# Modifier classes such as 'has-sidebar', 'tag-cookies' or 'comments-open' do not describe the
# element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:tag|category)-\S*|\S*[-_](?:open|closed|enabled|disabled|free)(?!\S))"
    r"|(?<![^\s_-])(?:has|with|no)[-_]\S*"
)
# Headings that introduce reader comments or related articles.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|replies|kommentare|commentaires|comentarios)"
    r"(?: ?\(\d+\))?:?|\d+ responses?|(?:leave|add|post) a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?…。！？]\W{0,2}\Z")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises on integer strings with thousands of digits. Eight digits already exceed the
# Unicode range, so truncating is safe.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a paragraph's score propagated to its parent, grandparent and higher ancestors.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_HINTED_WEIGHT = 0.1
_SIBLING_SCORE_RATIO = 0.2
_MENU_LINK_DENSITY = 0.7
_PROSE_LINK_DENSITY = 0.25
# Minimum length for a block to count as prose, with and without sentence-ending punctuation.
_SENTENCE_CHARS, _PROSE_CHARS = 20, 80
_MAX_NAME_CHARS = 30


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Extract the article text from each page's full ``html``, adding or replacing column ``name``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded and whitespace is collapsed to single spaces. The
    text is empty if the HTML is null or contains no article. Unclosed and stray tags are tolerated.
    Rows are processed independently, so duplicates are preserved and no shuffle is needed.
    Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py() or "") for page in html), pa.string()
        )

    return pages.withColumn(name, extract(sanitize_utf8("html")))


def extract_main_text(html: str) -> str:
    page = _Page()
    page.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
    page.close()
    _mark_appendices(page)
    _mark_boilerplate(page)
    _mark_reader_comments(page)
    blocks = [block for block in page.blocks if not block.element.dropped]
    _aggregate_text_stats(page.elements, blocks)
    for block in blocks:
        block.pass_points()
    best = max(page.elements, key=_Element.score)
    if best.score() <= 0:
        return ""

    article_elements = _with_siblings(_find_article_root(best), page.elements)
    for element in page.elements:
        if element.parent in article_elements and not element.is_link_list():
            article_elements.add(element)
    article_blocks = [block for block in blocks if block.element in article_elements]
    ignored_hints = best.doubts | _find_uninformative_hints(article_blocks)
    return " ".join(
        block.text for block in article_blocks if block.element.doubts <= ignored_hints
    )


@dataclass(eq=False)
class _Element:
    """A block-level element.

    ``chars``, ``linked`` and ``prose`` count the characters, link characters and prose blocks in
    its subtree. ``names`` holds the words of each class and role, and ``slug`` those of the id.
    ``doubts`` holds the boilerplate hint words on the element or its ancestors. ``ends`` holds its
    first two and last two text blocks.
    """

    tag: str
    parent: "_Element | None"
    names: tuple[frozenset[str], ...] = ()
    slug: frozenset[str] = frozenset()
    in_article: bool = False
    holds_main: bool = False
    holds_title: bool = False
    holds_content: bool = False
    is_teaser: bool = False
    dropped: bool = False
    chars: int = 0
    linked: int = 0
    prose: int = 0
    points: float = 0.0
    doubts: frozenset[str] = frozenset()
    ends: list["_Block"] = field(default_factory=list)

    def __post_init__(self):
        self.words = self.slug.union(*self.names)

    def link_density(self) -> float:
        return self.linked / max(self.chars, 1)

    def is_link_list(self) -> bool:
        list_tags = ("ul", "ol", "div", "section", "table")
        return self.tag in list_tags and self.link_density() > _MENU_LINK_DENSITY

    def is_article_header(self) -> bool:
        is_header = self.tag == "header" or bool(
            self.words & {"header", "headline", "title"}
        )
        return is_header and (self.in_article or bool(self.words & _ARTICLE_WORDS))

    def weight(self) -> float:
        return _HINTED_WEIGHT if self.doubts else 1

    def score(self) -> float:
        boost = (3 if self.in_article else 1) * (
            1.5 if self.words & _CONTENT_WORDS else 1
        )
        return self.points * boost * (1 - self.link_density())


@dataclass
class _Block:
    """A run of text between block tags. ``lead_in`` is true if it starts with a short inline element."""

    element: _Element
    text: str
    number: int
    lead_in: bool
    linked: int = 0

    @property
    def chars(self) -> int:
        return len(self.text) - self.text.count(" ")

    @property
    def is_prose(self) -> bool:
        if self.element.tag in _HEADING_TAGS or self.linked > _MENU_LINK_DENSITY * len(
            self.text
        ):
            return False
        is_sentence = _SENTENCE_END.search(self.text[-3:])
        return len(self.text) >= (_SENTENCE_CHARS if is_sentence else _PROSE_CHARS)

    def pass_points(self) -> None:
        num_commas = sum(map(self.text.count, ",，、،"))
        points = min(len(self.text) / 25, 1) + min(len(self.text) / 100, 3) + num_commas
        points *= self.element.weight()
        ancestor = (
            self.element.parent if self.element.tag in _PARAGRAPH_TAGS else self.element
        )
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            ancestor.points += points * weight
            ancestor = ancestor.parent


class _Page(HTMLParser):
    """Parser that collects block elements, parents first, and text blocks in document order."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("html", None)]
        self.blocks = []
        # Stack of open tags: (tag name, enclosing block element, whether its text is hidden,
        # whether it is inside an inline element with a boilerplate name).
        self._open = [("", self.elements[0], False, False)]
        self._depth = Counter()
        # Text fragments of the current block: (text, inline boilerplate flag, innermost tag).
        self._pieces = []
        # Link character counts by block index, for all finished links and for the open link, if any.
        self._linked, self._link = Counter(), None

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not (self._open[-1][2] and self._open[-1][0] != "p"):
            self._end_block()
            while self._open[-1][1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open[-1][1].tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {key: value or "" for key, value in attrs}
        if tag == "a":
            self._end_link(is_closed=False)
            self._link = (
                Counter() if "href" in attributes or "name" not in attributes else None
            )
        names, slug = (
            _tokenize_names(tag, attributes) if attributes else ((), frozenset())
        )
        _, element, hidden, is_boilerplate = self._open[-1]
        hidden |= (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
        hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        if tag in _BLOCK_TAGS:
            in_article = element.in_article or tag in ("article", "main")
            element = _Element(
                tag, element, names, slug, in_article, tag == "main", tag == "h1"
            )
            element.holds_content = in_article or bool(element.words & _CONTENT_WORDS)
            self.elements.append(element)
        elif (names or slug) and not (self._depth["pre"] or self._depth["code"]):
            words = slug.union(*names)
            is_boilerplate |= _is_boilerplate_name(words) or bool(
                words & _AMBIGUOUS_WORDS
            )
        self._open.append((tag, element, hidden, is_boilerplate))
        self._depth[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._end_link(is_closed=True)
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self._end_block()
        target_depth = self._depth[tag] - 1
        while self._depth[tag] > target_depth >= 0:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            self._depth[self._open.pop()[0]] -= 1

    def handle_data(self, data):
        tag, _, hidden, is_boilerplate = self._open[-1]
        if not hidden:
            self._pieces.append((data, is_boilerplate, tag))
            if self._link is not None and self._depth["a"] and not is_boilerplate:
                self._link[len(self.blocks)] += len("".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...]>`` as a comment, as browsers do; some Python versions would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()
        self._end_link(is_closed=False)
        for index, block in enumerate(self.blocks):
            block.linked = self._linked[index]
            block.element.ends.append(block)
        for element in reversed(self.elements[1:]):
            element.ends.sort(key=lambda block: block.number)
            del element.ends[2:-2]
            element.parent.ends += element.ends

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join(_join_inline_text(self._pieces).split())):
            first_text, _, tag = next(
                fragment for fragment in self._pieces if fragment[0].strip()
            )
            lead_in = (
                bool(tag)
                and tag not in _BLOCK_TAGS
                and len(first_text) < min(_MAX_NAME_CHARS, len(text))
            )
            self.blocks.append(
                _Block(self._open[-1][1], text, len(self.blocks), lead_in)
            )
        self._pieces = []

    def _end_link(self, is_closed: bool) -> None:
        """Record the open link's character counts. An unclosed link counts in its first block only."""
        if self._link:
            self._linked.update(
                self._link if is_closed else dict([min(self._link.items())])
            )
        self._link = None


def _join_inline_text(fragments: Iterable[tuple[str, bool, str]]) -> str:
    """Join a block's text fragments, dropping inline boilerplate that is not part of a sentence."""
    runs = groupby(fragments, lambda fragment: fragment[1])
    runs = [
        ("".join(fragment[0] for fragment in run), is_boilerplate)
        for is_boilerplate, run in runs
    ]
    padded = [("", False), *runs, ("", False)]
    parts = []
    for (before, _), (text, is_boilerplate), (after, _) in zip(
        padded, runs, padded[2:]
    ):
        if is_boilerplate:
            before = before.rstrip()[-3:]
            after = after.lstrip()[:1]
            is_mid_sentence = before and not _SENTENCE_END.search(before)
            if not is_mid_sentence and not (after.islower() or after in tuple(",.;:")):
                continue
        parts.append(text)
    return "".join(parts)


def _tokenize_names(
    tag: str, attributes: dict[str, str]
) -> tuple[tuple[frozenset[str], ...], frozenset[str]]:
    """Return the words of each class, role, itemprop and ARIA label, and the words of the id.

    Heading ids and long labels are ignored because they only repeat the page's text.
    """

    def tokenize(name: str) -> frozenset[str]:
        return frozenset(
            map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", name)))
        )

    names = " ".join(
        attributes.get(key, "") for key in ("class", "role", "itemprop")
    ).split()
    if len(label_words := attributes.get("aria-label", "").split()) <= 2:
        names += label_words
    slug = tokenize("" if tag in _HEADING_TAGS else attributes.get("id", ""))
    return tuple(filter(None, map(tokenize, names))), slug


def _is_boilerplate_name(name: frozenset[str]) -> bool:
    if name & _BOILERPLATE_WORDS or (name & _AMBIGUOUS_WORDS and name <= _HINT_WORDS):
        return True
    return any(map(_BOILERPLATE_COMPOUND.fullmatch, name))


def _get_informative_names(element: _Element) -> tuple[frozenset[str], ...]:
    """Return the element's names, plus its id unless that is a heading or prose section slug."""
    slug = element.slug
    if element.prose and element.link_density() < _PROSE_LINK_DENSITY and len(slug) > 1:
        first_block = element.ends[0]
        matches_heading = first_block.element.tag in _HEADING_TAGS and all(
            w in first_block.text.lower() for w in slug
        )
        is_topic = element.tag == "section" and not _is_boilerplate_name(slug)
        if is_topic or (
            matches_heading and (element.in_article or not _is_boilerplate_name(slug))
        ):
            return element.names
    return *element.names, slug


def _find_uninformative_hints(article_blocks: list[_Block]) -> set[str]:
    """Return the hint words that apply to at least half of the article's prose blocks."""
    prose_blocks = [block for block in article_blocks if block.is_prose]
    counts = Counter(word for block in prose_blocks for word in block.element.doubts)
    return {word for word, count in counts.items() if 2 * count >= len(prose_blocks)}


def _aggregate_text_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    for element in elements:
        element.chars = element.linked = element.prose = 0
    for block in blocks:
        block.element.chars += block.chars
        block.element.linked += block.linked
        block.element.prose += block.is_prose
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked
        element.parent.prose += element.prose
        element.parent.holds_main |= element.holds_main
        element.parent.holds_title |= element.holds_title
        element.parent.holds_content |= element.holds_content


def _mark_appendices(page: _Page) -> None:
    """Mark teasers, and drop sections whose heading introduces comments or related articles.

    A bare 'Comments' heading above plain paragraphs is treated as part of the article.
    """
    appendix_headings = {}
    for block in page.blocks:
        if block.element.tag in _HEADING_TAGS and block.element.tag != "h1":
            block.element.parent.is_teaser |= block.linked == block.chars
            if _APPENDIX_HEADING.fullmatch(block.text):
                appendix_headings[block.element] = block.text
    open_heading = {}
    for element, next_element in pairwise([*page.elements, page.elements[0]]):
        if element.tag in _HEADING_TAGS and element.tag <= open_heading.get(
            element.parent, ""
        ):
            del open_heading[element.parent]
        if element in appendix_headings:
            if not (
                appendix_headings[element].isalpha()
                and next_element.tag in _PARAGRAPH_TAGS
            ):
                open_heading.setdefault(element.parent, element.tag)
        element.dropped = element.parent in open_heading


def _mark_boilerplate(page: _Page) -> None:
    """Drop or down-weight boilerplate by tag and name, keeping the article's headings and lead.

    If that leaves no prose and no article element, a second pass keeps elements with several prose
    blocks despite their names.
    """
    root, *elements = page.elements
    _aggregate_text_stats(
        page.elements,
        [block for block in page.blocks if block.element.tag not in _HEADING_TAGS],
    )
    appendices = {element for element in elements if element.dropped}
    for strict in (True, False):
        header_elements = set()
        for element in elements:
            parent = element.parent
            names = _get_informative_names(element)
            has_boilerplate_name = element.tag not in _TABLE_ROW_TAGS and any(
                map(_is_boilerplate_name, names)
            )
            has_boilerplate_name &= (
                strict or element.prose < 2 or "comments" in element.words
            )
            is_boilerplate = element.tag in _BOILERPLATE_TAGS or has_boilerplate_name
            hints = _HINT_WORDS & frozenset().union(*names)
            if element.tag in _TABLE_ROW_TAGS or (
                (is_boilerplate or hints) and _wraps_article(element, root)
            ):
                is_boilerplate, hints = False, frozenset()
            element.dropped = element in appendices or parent.dropped or is_boilerplate
            element.doubts = parent.doubts | hints

            in_header = parent in header_elements
            is_header = element.is_article_header() and (
                in_header or not parent.dropped
            )
            if is_header or (in_header and not is_boilerplate and not hints):
                header_elements.add(element)
                element.doubts = parent.doubts
                is_text = element.tag in _HEADING_TAGS or (
                    element.tag == "p" and element.prose > 0
                )
                element.dropped &= not is_text or element in appendices
        if any(e.in_article for e in elements if not e.dropped) or _has_prose(page):
            return


def _has_prose(page: _Page) -> bool:
    return any(block.is_prose and not block.element.dropped for block in page.blocks)


def _mark_reader_comments(page: _Page) -> None:
    """Drop reader comments that have no identifying class or id.

    They are detected as similar sibling elements that follow the first prose block and each have a
    signature. Outside the article, any short line or lead-in counts as a signature. Inside it, the
    signatures must all end in the same word, such as 'wrote:' or 'Reply'.
    """
    sibling_groups = defaultdict(list)
    for element in page.elements[1:]:
        if (
            element.tag in ("div", "li", "article")
            and element.ends
            and not element.dropped
        ):
            sibling_groups[element.parent, element.tag, element.names[:1]].append(
                element
            )
    if not (
        repeated_groups := [
            siblings for siblings in sibling_groups.values() if len(siblings) > 1
        ]
    ):
        return
    blocks = [block for block in page.blocks if not block.element.dropped]
    first_prose = next((block for block in blocks if block.is_prose), None)
    _aggregate_text_stats(page.elements, blocks)
    for siblings in repeated_groups:
        signatures = list(map(_extract_signatures, siblings))
        first_block = siblings[0].ends[0]
        if not (
            first_prose and first_prose.number < first_block.number and all(signatures)
        ):
            continue
        thread = siblings
        prose_count = sum(sibling.prose for sibling in siblings)
        while (
            container := thread[0].parent
        ).prose == prose_count and not container.holds_title:
            thread = [container]
        outside_article = (
            thread is not siblings and container is not first_prose.element.parent
        )
        outside_article &= container.tag != "article" and not (
            container.parent and container.parent.in_article
        )
        if prose_count and (
            set.intersection(*signatures)
            or (outside_article and _starts_with_heading(thread[0]))
        ):
            previous = page.blocks[thread[0].ends[0].number - 1].element
            previous.dropped |= (
                previous.tag in _HEADING_TAGS and previous.parent is container
            )
            for element in thread:
                element.dropped = not element.holds_title
    for element in page.elements[1:]:
        element.dropped |= element.parent.dropped


def _extract_signatures(box: _Element) -> set[str]:
    """Return an element's candidate comment signatures, or none if it starts with a heading.

    These are the last word of each short leading or trailing line, plus the text of the first block
    if it has a lead-in.
    """
    if _starts_with_heading(box):
        return set()
    lines = (block for block in box.ends if not _SENTENCE_END.search(block.text[-3:]))
    signatures = {
        block.text.split()[-1]
        for block in lines
        if not block.is_prose and len(box.ends) > 1
    }
    return signatures | {box.ends[0].text} if box.ends[0].lead_in else signatures


def _starts_with_heading(element: _Element) -> bool:
    return element.ends[0].element.tag in _HEADING_TAGS


def _wraps_article(element: _Element, root: _Element) -> bool:
    """Return whether an element that looks like boilerplate actually contains the article."""
    if element.holds_main:
        return True
    if element.tag == "header" or element.words & _HEADER_WORDS:
        return False
    has_most_text = 2 * (element.chars - element.linked) > root.chars - root.linked
    if element.holds_title:
        is_layout = bool(element.words & {"layout", "wrap", "wrapper"})
        return has_most_text or (is_layout and element.holds_content)
    is_plain_form = element.tag == "form" and not _is_boilerplate_name(element.words)
    return (
        is_plain_form
        and has_most_text
        and element.holds_content
        and not root.holds_title
    )


def _find_article_root(best: _Element) -> _Element:
    """Return the ``<article>`` enclosing ``best``, or else its outermost wrapper with no extra text."""
    ancestor = best
    while ancestor.in_article:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.parent
    non_root_tags = ("ul", "ol", "dl", "blockquote")
    while best.parent and (
        best.parent.chars == best.chars or best.tag in non_root_tags
    ):
        best.parent.points = max(best.parent.points, best.points)
        best = best.parent
    return best


def _are_matching_sections(left: _Element, right: _Element) -> bool:
    """Return whether both are ``<section>`` elements with the same names, ignoring their ids."""
    return left.tag == right.tag == "section" and left.names == right.names


def _with_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    def is_continuation(sibling: _Element) -> bool:
        if best.tag == "article" and (sibling.tag != "article" or sibling.is_teaser):
            return False
        if sibling.is_article_header() and sibling.holds_title:
            return not best.holds_title
        is_similar = (sibling.tag, sibling.words) == (best.tag, best.words)
        if (
            sibling.tag in _PARAGRAPH_TAGS
            or (is_similar and best.words)
            or _are_matching_sections(sibling, best)
        ):
            return sibling.link_density() < _PROSE_LINK_DENSITY
        min_score = (
            _SIBLING_SCORE_RATIO * best.score() * sibling.weight() / best.weight()
        )
        is_eligible = sibling.doubts <= best.doubts and not sibling.is_link_list()
        return is_eligible and sibling.score() >= min_score

    return {
        best,
        *(e for e in elements if e.parent is best.parent and is_continuation(e)),
    }
