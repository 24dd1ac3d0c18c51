"""Parse an HTML page into text runs and the element subtrees that contain them.

Unclosed and unmatched tags are tolerated as in a browser, so any string can be parsed. No recursion
is used, so nesting depth is unlimited.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import xxhash

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
_LAYOUT_TAGS = frozenset("div form td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as readable text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_HINT_ATTRIBUTES = frozenset("class hidden id role style".split())

# Class names that describe a layout or a topic, such as "has-sidebar" or "tag-cookies".
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without|category|tag)[-_]", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Maps each tag with an optional end tag to (open tags it implicitly closes, scope boundary tags).
# An open tag is not closed if a scope boundary tag is nearer the top of the stack.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
}


@dataclass(slots=True)
class Subtree:
    """An HTML element and its descendants.

    Attributes:
        tag: the tag name, or ``article`` or ``main`` if the element has that ARIA role.
        start: index of its first text run in the page.
        end: index one past its last text run.
        is_unread: whether it is non-text content, such as a script or control, or is hidden.
        is_labelled: whether its tag, role, class or id marks it as boilerplate, e.g. a menu or ad.
        title_size: number of characters in its ``h1`` headings.
        has_main: whether it contains the main element, or an article with an ``h1`` heading.
        digest: hash of its tags and text. Attributes are excluded because they vary between pages.
    """

    tag: str
    start: int
    end: int = 0
    is_unread: bool = False
    is_labelled: bool = False
    title_size: int = 0
    has_main: bool = False
    digest: int = 0

    @property
    def is_paragraph(self) -> bool:
        """Whether the element is a paragraph-level text block rather than a container."""
        return self.tag in _PARAGRAPH_TAGS


class _PageParser(HTMLParser):
    """Collects text ``runs``, with None at block boundaries, and ``subtrees`` in post-order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.runs: list[str | None] = []
        self.linked: set[int] = set()
        self.subtrees: list[Subtree] = []
        self._open = [("", Subtree("", 0))]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        # HTMLParser raises on unknown marked sections, which browsers treat as comments, and on
        # numeric character references with thousands of digits. Truncating those to eight digits
        # is safe because they remain out of range.
        sanitized = _LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-["))
        self.feed(sanitized.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth(tags_to_close)) and depth > self._depth(
                scope_tags
            ):
                self._close_from(depth)
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            self.runs.append(None)
        if tag == "br":
            self.runs.append(" ")
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append((tag, self._described(tag, dict(attrs))))

    def handle_endtag(self, tag: str) -> None:
        if (depth := self._depths[tag][-1]) and tag not in ("body", "html"):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if text := data.strip():
            _, subtree = self._open[-1]
            subtree.digest = _update_digest(subtree.digest, text)
            if self._depths["h1"][-1]:
                subtree.title_size += len(text)
            if self._depths["a"][-1]:
                self.linked.add(len(self.runs))
        self.runs.append(data)

    def _depth(self, tags: Iterable[str]) -> int:
        return max([0] + [self._depths[tag][-1] for tag in tags])

    def _described(self, tag: str, attributes: dict[str, str | None]) -> Subtree:
        subtree = Subtree(tag, len(self.runs), is_unread=tag in _SKIPPED_TAGS)
        labels = [tag] if tag in _BOILERPLATE_TAGS else []
        if not _HINT_ATTRIBUTES.isdisjoint(attributes) and tag not in ("body", "html"):
            element_id, classes, role, style = (
                attributes.get(name) or "" for name in ("id", "class", "role", "style")
            )
            names = (
                f"{'' if tag in _HEADING_TAGS else element_id} {classes} {role}".split()
            )
            for name in itertools.filterfalse(_MODIFIER_NAME_PATTERN.search, names):
                labels += _BOILERPLATE_KEYWORDS.intersection(
                    map(str.lower, _NAME_TOKEN_PATTERN.findall(name))
                )
            subtree.is_unread |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(style)
            )
            if role in ("article", "main"):
                subtree.tag = role
        # Classes in code blocks are for syntax highlighting. An article's header holds its title.
        if labels and not self._depth(("pre", "code")):
            subtree.is_labelled = (
                set(labels) != {"header"} or not self._depths["article"][-1]
            )
        return subtree

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, subtree = self._open.pop()
            self._depths[tag].pop()
            subtree.end = len(self.runs)
            subtree.digest = _update_digest(subtree.digest, tag)
            if subtree.tag == "main" or (
                subtree.tag == "article" and subtree.title_size
            ):
                subtree.has_main = True
            if (
                subtree.tag in _BLOCK_TAGS
                or subtree.is_unread
                or subtree.is_labelled
                or not self._open
            ):
                self.subtrees.append(subtree)
            if tag in _BLOCK_TAGS:
                self.runs.append(None)
            if self._open and not subtree.is_unread:
                _, parent = self._open[-1]
                parent.digest = xxhash.xxh3_64_intdigest(
                    subtree.digest.to_bytes(8), parent.digest
                )
                parent.title_size += subtree.title_size
                parent.has_main |= subtree.has_main


def _update_digest(digest: int, text: str) -> int:
    """Hash ``text`` into the running digest, returning a value that fits in a bigint."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), digest) >> 1


class Page:
    """A parsed page with hidden content and labelled boilerplate (menus, ads, comments) removed."""

    def __init__(self, html: str) -> None:
        parser = _PageParser(html)
        self._runs = parser.runs
        self._linked = parser.linked
        self._subtrees = parser.subtrees
        self._delete(subtree for subtree in self._subtrees if subtree.is_unread)
        self._delete(
            [subtree for subtree in self._subtrees if self._is_furniture(subtree)]
        )

    def blocks(self) -> list[Subtree]:
        """Return the block-level subtrees that still contain text."""
        return [
            tree
            for tree in self._subtrees
            if tree.tag in _BLOCK_TAGS and self._size(tree)
        ]

    def main_text(self, template: Collection[int] = ()) -> str:
        """Delete the subtrees whose digests are in ``template`` and return the article text."""
        if template:
            self._delete(
                [subtree for subtree in self.blocks() if subtree.digest in template]
            )
        articles = self._articles()
        if articles[0].tag != "article":
            self._delete(self._link_lists())
        runs = (
            run
            for tree in articles
            for run in (*self._runs[tree.start : tree.end], None)
        )
        blocks = (
            group
            for is_boundary, group in itertools.groupby(runs, _is_block_boundary)
            if not is_boundary
        )
        return "\n\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _delete(self, subtrees: Iterable[Subtree]) -> None:
        for tree in _get_outermost_subtrees(subtrees):
            span = slice(tree.start, tree.end)
            self._runs[span] = [run and "" for run in self._runs[span]]
        run_sizes = (len(run.strip()) if run else 0 for run in self._runs)
        self._size_before = [0, *itertools.accumulate(run_sizes)]

    def _size(self, subtree: Subtree) -> int:
        return self._size_before[subtree.end] - self._size_before[subtree.start]

    def _is_furniture(self, subtree: Subtree) -> bool:
        """Check for labelled boilerplate, excluding article wrappers such as a page-wide form."""
        return subtree.is_labelled and not (
            subtree.has_main or self._wraps_story(subtree)
        )

    def _articles(self) -> list[Subtree]:
        """Return the subtrees marked as main content, falling back to the most likely container."""
        content_trees = [
            t for t in self._subtrees if t.tag in ("article", "main") and self._size(t)
        ]
        titled_trees = [tree for tree in content_trees if tree.title_size]
        for candidates, tag in itertools.product(
            (titled_trees, content_trees), ("article", "main")
        ):
            matches = _get_outermost_subtrees(
                tree for tree in candidates if tree.tag == tag
            )
            # Untitled articles with a small share of the text are teasers for other pages.
            has_enough_text = 3 * sum(map(self._size, matches)) >= self._size_before[-1]
            if matches and (
                candidates is titled_trees or tag == "main" or has_enough_text
            ):
                return matches
        return [next(filter(self._wraps_story, self.blocks()), self._subtrees[-1])]

    def _wraps_story(self, subtree: Subtree) -> bool:
        """Check whether a layout element contains the title and most of the remaining text."""
        if subtree.tag not in _LAYOUT_TAGS or not subtree.title_size:
            return False
        text_size = self._size(subtree)
        return text_size - subtree.title_size > self._size_before[-1] - text_size

    def _link_lists(self) -> list[Subtree]:
        """Return containers with multiple links and high link density, i.e. unlabelled menus."""
        link_sizes = [
            len(run.strip()) if i in self._linked else 0
            for i, run in enumerate(self._runs)
        ]
        cumulative_link_chars = [0, *itertools.accumulate(link_sizes)]
        cumulative_links = [0, *itertools.accumulate(map(bool, link_sizes))]
        return [
            tree
            for tree in self.blocks()
            if not (tree.is_paragraph or tree.title_size)
            and cumulative_links[tree.end] - cumulative_links[tree.start] > 1
            and 5
            * (cumulative_link_chars[tree.end] - cumulative_link_chars[tree.start])
            > 4 * self._size(tree)
        ]


def _is_block_boundary(run: str | None) -> bool:
    return run is None


def _get_outermost_subtrees(subtrees: Iterable[Subtree]) -> list[Subtree]:
    """Return the subtrees not nested in any of the others. The input must be in post-order."""
    outermost: list[Subtree] = []
    for subtree in subtrees:
        while outermost and outermost[-1].start >= subtree.start:
            outermost.pop()
        outermost.append(subtree)
    return outermost
