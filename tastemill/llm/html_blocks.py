"""Parse a web page into a flat list of text blocks with features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

SCHEMA = """array<struct<
    text: string, words: int, link_density: double, region: int, shape: int,
    container_share: double, under_headline: int
>>"""

# A block's region: in boilerplate, outside the marked article, on a page with no marked article, or in the article.
FURNITURE, BESIDE_ARTICLE, UNMARKED, IN_ARTICLE = range(4)
# A block's shape, determined by its enclosing element.
LOOSE, LIST_ITEM, PARAGRAPH, HEADING = range(4)

# HTML tags, grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = (
    set("article body center details div fieldset figure html main section td".split())
    | _BOILERPLATE_TAGS
)
_SHAPE_BY_TAG = {
    **dict.fromkeys("dd dt li".split(), LIST_ITEM),
    **dict.fromkeys("blockquote p pre".split(), PARAGRAPH),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
}
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *_SHAPE_BY_TAG,
    *"address caption dl figcaption hr legend ol summary table th tr ul".split(),
}
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disclaimer foot footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
# Classes such as "has-sidebar" describe the surrounding page, not the element itself.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _OpenElement(NamedTuple):
    """Parser state for an open element. ``claim`` is 2 inside ``<article>``, 1 inside other main content, else 0."""

    tag: str = ""
    unread: bool = False
    link: bool = False
    furniture: str = ""
    claim: int = 0
    shape: int = LOOSE
    container: int = 0
    parent_container: int = 0


def blocks(html: str | None) -> list[dict]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    Candidate content excludes boilerplate and link-heavy blocks. ``container_share`` is the fraction of candidate
    words in the block's container, and ``under_headline`` is 1 if that container holds the first candidate heading.
    """
    parsed_blocks = _BlockParser().read(html or "")
    candidates = [
        (n_words, scope)
        for _, n_words, link_density, scope in parsed_blocks
        if not scope.furniture and link_density < 0.5
    ]
    headline = next(
        (scope for _, scope in candidates if scope.shape == HEADING),
        _OpenElement(parent_container=-1),
    )
    words_per_container: Counter = Counter()
    for n_words, scope in candidates:
        words_per_container[scope.parent_container] += n_words
    total_words = max(words_per_container.total(), 1)
    # A weak hint such as class="entry" marks the article only if it covers the headline or at least 25% of the text.
    use_weak_hints = (
        headline.claim
        or 4 * sum(n_words for n_words, scope in candidates if scope.claim)
        >= total_words
    )
    max_content_score = max(
        (scope.claim for _, scope in candidates if use_weak_hints or scope.claim > 1),
        default=0,
    )

    def get_layout_features(scope: _OpenElement) -> dict:
        if scope.furniture or scope.claim < max_content_score:
            region = FURNITURE if scope.furniture else BESIDE_ARTICLE
            return {"region": region, "container_share": 0, "under_headline": 0}
        return {
            "region": IN_ARTICLE if max_content_score else UNMARKED,
            "container_share": words_per_container[scope.parent_container]
            / total_words,
            "under_headline": int(scope.parent_container == headline.parent_container),
        }

    return [
        {
            "text": text,
            "words": n_words,
            "link_density": link_density,
            "shape": scope.shape,
            **get_layout_features(scope),
        }
        for text, n_words, link_density, scope in parsed_blocks
    ]


class _BlockParser(HTMLParser):
    """HTML parser that keeps a stack of open elements instead of a tree, to tolerate unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self._found: list[tuple[str, int, float, _OpenElement]] = []
        self._scopes = [_OpenElement()]
        self._open: Counter = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._containers = 0

    def read(self, html: str) -> list[tuple[str, int, float, _OpenElement]]:
        """Return each block's text, word count, link density and scope. Truncated trailing markup is dropped."""
        self.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()
        return self._found

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if (
            tag in _BLOCK_TAGS
            and not self._scopes[-1].unread
            or tag == self._scopes[-1].tag == "p"
        ):
            self._close("p")
        while self._scopes[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._scopes[-1].tag)
        if tag not in _VOID_TAGS:
            self._scopes.append(self._entered(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._scopes[-1].unread:
            self._pieces.append((data, self._scopes[-1]))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join([data for data, _ in fragments]).split():
            lengths = [len(data.strip()) for data, _ in fragments]
            link_chars = sum(
                length for length, (_, scope) in zip(lengths, fragments) if scope.link
            )
            self._found.append(
                (
                    " ".join(words),
                    len(words),
                    link_chars / sum(lengths),
                    fragments[lengths.index(max(lengths))][1],
                )
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._open[self._scopes.pop().tag] -= 1

    def _entered(self, tag: str, attrs: dict[str, str | None]) -> _OpenElement:
        (
            _,
            in_hidden,
            in_link,
            boilerplate_kind,
            content_score,
            shape,
            container,
            parent_container,
        ) = self._scopes[-1]
        if tag == "main" or tag == "article" and boilerplate_kind == "form":
            boilerplate_kind = ""
        if tag in ("main", "article"):
            content_score = max(content_score, 1 + (tag == "article"))
        elif tag in _BOILERPLATE_TAGS:
            boilerplate_kind = boilerplate_kind or tag
        if attrs and tag not in ("html", "body", "main"):
            attr_text = _STATE_CLASS.sub(
                "", " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
            )
            words = {word.lower() for word in _NAME_WORD.findall(attr_text)}
            boilerplate_kind = (
                "named" if words & _BOILERPLATE_WORDS else boilerplate_kind
            )
            content_score = max(
                content_score,
                int(tag in _CONTAINER_TAGS and bool(words & _CONTENT_WORDS)),
            )
        if tag in _BLOCK_TAGS:
            shape = _SHAPE_BY_TAG.get(tag, LOOSE)
            parent_container = container
        if tag in _CONTAINER_TAGS:
            container = self._containers = self._containers + 1
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
        )
        is_link = tag == "a" and "href" in attrs
        return _OpenElement(
            tag,
            in_hidden or is_hidden,
            in_link or is_link,
            boilerplate_kind,
            content_score,
            shape,
            container,
            parent_container,
        )
