"""Main content extraction from web pages using tag path ratios (Wu, Li, Hu and Wu, 2013).

1. Assign each text block to its path of block-level tags from the root.
2. Compute four features per path: non-link text length and punctuation count, each as a total and
   as a per-block average.
3. Smooth the features over the path tree, so that a short heading, list or quotation benefits from
   the surrounding prose.
4. Score each path by the features' geometric mean. Paths close to the page's top score are content.

Paths that the markup identifies as boilerplate, such as menus or adverts, get zero weight.
"""

import re
import string
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from jobtide.llm.texts import make_text_udf
from jobtide.runtime import ensure_parallelism

# HTML elements, ARIA roles and class name keywords, grouped by their role in the layout.
_CONTAINER_TAGS = {"body", "main", "article", "div", "td", "form"}
_BLOCK_TAGS = _CONTAINER_TAGS | {
    *"address aside blockquote caption center dd details dialog dl dt fieldset figcaption".split(),
    *"figure footer h1 h2 h3 h4 h5 h6 header hgroup li menu nav ol p pre section summary".split(),
    *"table tbody tfoot th thead tr ul".split(),
}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = {*"area base col embed img input link meta param source track wbr".split()}
_NON_CONTENT_TAGS = {
    *"script style title noscript template svg iframe object canvas video audio".split(),
    *"button select textarea label nav aside footer menu dialog".split(),
}
_BOILERPLATE_ROLES = {
    *"navigation banner contentinfo complementary search dialog alert".split()
}
_BOILERPLATE_WORDS = {
    *"ad ads advert adverts advertisement sponsor sponsored promo banner".split(),
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer".split(),
    *"sidebar side widget related recommended share social tags newsletter subscribe".split(),
    *"cookie cookies consent notice popup modal comment comments reply replies".split(),
}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")
_IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Decay factors for propagating features from parent to child container, and from child to parent.
_INWARDS, _OUTWARDS = 0.85, 0.25
# A path's rank indicates whether it is inside the page's main element or inside an article.
_TAG_RANKS = {"main": 1, "article": 2}
# Feature multipliers for each rank level and for being under the headline.
_RANK_WEIGHT, _HEADLINE_WEIGHT = 4.0, 8.0
_SITE_NAME_LENGTH = 20


@dataclass(eq=False)
class _Path:
    """A node in the tag path tree, with aggregate statistics for its own text blocks."""

    tag: str
    parent: "_Path | None"
    number: int
    rank: int = 0
    is_headline: bool = False
    is_unnamed_box: bool = False
    excluded: bool = False
    suspect: bool = False
    children: dict = field(default_factory=dict)
    elements: int = 0
    blocks: int = 0
    characters: int = 0
    link_characters: int = 0
    punctuation: int = 0


def parse_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the main text, one block per line, with entities decoded and whitespace normalized."""
    page = _ParsedPage(html)
    is_content = _classify_content_paths(page.paths, threshold)
    return "\n".join(text for path, text in page.blocks if is_content[path.number])


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text` and `n_chars`.

    Every row is kept, regardless of its id or URL. A path is content if it scores at least
    `threshold` times the page's top score, so ties are all included. There is no limit on page
    length or nesting depth, and malformed markup is parsed on a best-effort basis. Null, empty and
    boilerplate-only pages yield an empty string.
    """
    extract_udf = make_text_udf(
        lambda htmls: [parse_main_text(html, threshold) for html in htmls], "string"
    )
    return (
        ensure_parallelism(pages.select("page_id", "url", "html"))
        .select("page_id", "url", extract_udf("html").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _classify_content_paths(paths: list[_Path], threshold: float) -> np.ndarray:
    """Return a boolean mask of content paths. Parents must precede their children in `paths`."""
    eligible = _find_eligible_paths(paths)
    container_ids = _find_nearest_containers(paths)
    prose_features, headline_features = np.zeros((2, len(paths), 4))
    for path in (path for path in paths if eligible[path.number]):
        totals = np.array(
            [path.characters - path.link_characters + 1, path.punctuation + 1]
        )
        container = paths[container_ids[path.number]]
        # Dampen totals so repeated containers, such as comments, don't score their combined length.
        features = [*totals / np.sqrt(container.elements or 1), *totals / path.blocks]
        (headline_features if path.is_headline else prose_features)[
            container.number
        ] += features
    scores = _smooth_features(
        paths, container_ids, prose_features, headline_features
    ).prod(1)[container_ids] ** (1 / 4)
    return eligible & (scores >= threshold * scores.max())


def _smooth_features(
    paths: list[_Path],
    container_ids: list[int],
    prose_features: np.ndarray,
    headline_features: np.ndarray,
) -> np.ndarray:
    """Weight each container's features and propagate them between parent and child containers.

    A headline's container inherits the features of its best descendant in full, but does not pass
    them down to its other children, which may be comments.
    """
    edges = [
        (child, container_ids[paths[child].parent.number])
        for child in sorted(set(container_ids) - {0})
    ]
    edges = [
        (child, parent)
        for child, parent in edges
        if paths[parent].tag not in ("", "body")
    ]
    under_headline = headline_features.any(1)
    for child, parent in edges:
        under_headline[child] |= (
            under_headline[parent] and paths[child].tag != "article"
        )
    weights = _HEADLINE_WEIGHT**under_headline * [
        _RANK_WEIGHT**path.rank for path in paths
    ]

    smoothed = prose_features * weights[:, None]
    for child, parent in edges:
        if paths[child].tag != "article":
            smoothed[child] = np.maximum(smoothed[child], _INWARDS * smoothed[parent])
    smoothed += headline_features * weights[:, None]
    for child, parent in reversed(edges):
        decay = 1 if under_headline[parent] else _OUTWARDS
        smoothed[parent] = np.maximum(smoothed[parent], decay * smoothed[child])
    return smoothed


def _find_eligible_paths(paths: list[_Path]) -> np.ndarray:
    """Return a boolean mask of paths that have text and are neither boilerplate nor link-heavy."""
    subtree_chars = [0 if path.excluded else path.characters for path in paths]
    has_headline_or_main = [path.is_headline or path.tag == "main" for path in paths]
    for path in reversed(paths[1:]):
        if has_headline_or_main[path.number] or not path.suspect:
            subtree_chars[path.parent.number] += subtree_chars[path.number]
            has_headline_or_main[path.parent.number] |= has_headline_or_main[
                path.number
            ]
    is_boilerplate = [False] * len(paths)
    for path in paths[1:]:
        # A form or "has-sidebar" element with the headline and most of the text is a page wrapper.
        wraps_page = (
            has_headline_or_main[path.number]
            and 2 * subtree_chars[path.number] > subtree_chars[0]
        )
        is_flagged = path.excluded or path.suspect and not wraps_page
        is_boilerplate[path.number] = is_flagged or is_boilerplate[path.parent.number]
    is_prose = [
        path.blocks > 0
        and (2 * path.link_characters <= path.characters or _allows_link_text(path))
        for path in paths
    ]
    return np.array(is_prose) & ~np.array(is_boilerplate)


def _allows_link_text(path: _Path) -> bool:
    return path.rank == _TAG_RANKS["article"] and path.tag in (*_HEADING_TAGS, "p")


def _find_nearest_containers(paths: list[_Path]) -> list[int]:
    """Return the index of each path's nearest layout container, either itself or an ancestor.

    Repeated text-only containers act as paragraphs or cells and are skipped. So are containers
    within an article, and those that only wrap a headline longer than a site name.
    """
    container_ids = [0]
    for path in paths[1:]:
        child_headline_flags = [
            c.is_headline and c.characters > _SITE_NAME_LENGTH
            for c in path.children.values()
        ]
        is_section = (
            path.tag in _CONTAINER_TAGS
            and (path.elements == 1 or child_headline_flags)
            and child_headline_flags != [True]
        )
        is_container = (
            path.tag == "article" or is_section and path.rank < _TAG_RANKS["article"]
        )
        container_ids.append(
            path.number if is_container else container_ids[path.parent.number]
        )
    return container_ids


class _ParsedPage(HTMLParser):
    """A page parsed into its text blocks, in document order, and their tag path tree."""

    def __init__(self, html: str):
        super().__init__()
        self.paths = [_Path("", None, 0)]
        self.blocks: list[tuple[_Path, str]] = []
        self._current = self.paths[0]
        self._open = Counter()
        self._pieces = []
        self._link_characters = 0
        self._in_link = False
        self._title = ""
        # HTMLParser rejects unknown marked sections and very long numeric character references.
        self.feed(re.sub(r"&#[0-9]{100,};?", "�", html).replace("<![", "<!"))
        self.close()
        self._end_block()
        self._mark_headline()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag not in _VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._in_link |= tag == "a" and "href" in attributes
            if tag in _BLOCK_TAGS:
                self._end_block()
                while (
                    self._current.tag == "p"
                    or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
                ):
                    self._leave()
            if tag in _BLOCK_TAGS or self._open[tag] or _is_excluded(tag, attributes):
                self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        self._in_link &= tag not in ("a", "li", "p", "div", "nav", "td")
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._current.tag == "title":
            self._title = self._title or " ".join(data.split())
        elif not self._current.excluded:
            if not self._pieces:
                self._block_path = self._current
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if self._in_link else 0

    def _mark_headline(self) -> None:
        """Mark the longest heading found in the title as the headline; fall back to every `h1`."""
        headings = [
            (path, text) for path, text in self.blocks if path.tag in _HEADING_TAGS
        ]
        candidates = [
            (path, text) for path, text in headings if 3 * len(text) > len(self._title)
        ]
        title_matches = [
            (path, text) for path, text in candidates if text in self._title
        ]
        if title_matches:
            max(title_matches, key=lambda heading: len(heading[1]))[0].is_headline = (
                True
            )
        else:
            for path, _ in headings:
                path.is_headline = path.tag == "h1"

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element. Unnamed containers share a path only while they contain just text."""
        parent = self._current
        if parent.is_unnamed_box and parent.elements > 1 and tag in _BLOCK_TAGS:
            parent.elements -= 1
            parent = self._new_path(parent.parent, parent.tag, {})
            parent.elements = 1
        path = parent.children.get(_build_path_key(tag, attributes))
        if path is None or path.is_unnamed_box and path.children:
            path = self._new_path(parent, tag, attributes)
        path.elements += 1
        self._current = path
        self._open[tag] += 1

    def _new_path(self, parent: _Path, tag: str, attributes: dict[str, str]) -> _Path:
        key = _build_path_key(tag, attributes)
        parent.children[key] = _Path(
            tag,
            parent,
            len(self.paths),
            rank=max(
                parent.rank,
                _TAG_RANKS.get(tag, 0),
                _TAG_RANKS.get(attributes.get("role"), 0),
            ),
            is_unnamed_box=tag in _CONTAINER_TAGS and key == _build_path_key(tag, {}),
            excluded=parent.excluded or _is_excluded(tag, attributes),
            suspect=_is_likely_boilerplate(tag, attributes, in_article=parent.rank > 0),
        )
        self.paths.append(parent.children[key])
        return self.paths[-1]

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._block_path
            path.blocks += 1
            path.characters += len(text)
            path.link_characters += min(self._link_characters, len(text))
            path.punctuation += len(_PUNCTUATION_PATTERN.findall(text))
            self.blocks.append((path, text))
        self._pieces, self._link_characters = [], 0


def _build_path_key(tag: str, attributes: dict[str, str]) -> tuple:
    """Build the key that groups elements into one path node, ignoring numeric id suffixes."""
    names = attributes.get("class", ""), attributes.get("id", "").rstrip(string.digits)
    return tag, *names, attributes.get("role"), _is_excluded(tag, attributes)


def _is_likely_boilerplate(
    tag: str, attributes: dict[str, str], in_article: bool
) -> bool:
    """Return whether an element's tag, class or id suggests boilerplate."""
    class_words, id_words = (
        {
            word.lower()
            for word in _IDENTIFIER_WORD_PATTERN.findall(attributes.get(name, ""))
        }
        for name in ("class", "id")
    )
    # Within an article, an id such as "related-work" is often just a heading anchor.
    is_heading_anchor = (
        in_article
        and tag not in _CONTAINER_TAGS
        and not id_words <= _BOILERPLATE_WORDS | {"section"}
    )
    words = {tag} | class_words | (set() if is_heading_anchor else id_words)
    is_site_header = (
        "header" in words and not in_article and words.isdisjoint(_ARTICLE_WORDS)
    )
    has_boilerplate_word = not words.isdisjoint(_BOILERPLATE_WORDS)
    return tag != "body" and (tag == "form" or is_site_header or has_boilerplate_word)


def _is_excluded(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
