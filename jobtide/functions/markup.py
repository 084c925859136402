"""Extract selected elements from an HTML column.

Real pages are not well-formed, so Spark's XPath functions cannot parse them. This module only
extracts elements and their text; downstream Column expressions interpret the values.

Tag and attribute names are case-insensitive, and classes match as whole tokens. Comments, scripts
and styles are skipped. An unclosed element ends with its parent or at the end of the page, and an
end tag with no matching open element is ignored.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial
from html import unescape
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_SUFFIX_PATTERN = (
    r"""(?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+ (?: > | \Z )"""
)
_MARKUP_PATTERN = re.compile(
    rf"""( < (?: !-- .*? (?: --> | \Z )
               | (?i: script (?=[\s/>]) {_TAG_SUFFIX_PATTERN} (?<!/>) .*? (?: </script\s*> | \Z ) )
               | (?i: style  (?=[\s/>]) {_TAG_SUFFIX_PATTERN} (?<!/>) .*? (?: </style\s*>  | \Z ) )
               | /? [a-zA-Z] {_TAG_SUFFIX_PATTERN}
               | [!?/] [^>]*+ (?: > | \Z ) ) )""",
    re.VERBOSE | re.DOTALL,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_START_KEY = attrgetter("start")


@dataclass(frozen=True)
class Selector:
    """A CSS-style selector and the value to extract from matching elements.

    `path` is one or more descendant steps, each of the form `tag`, `.class` or `tag.class`.
    Each match yields a struct of `fields`, its `attribute`, or otherwise its text joined by
    `separator`. The result is the first match, or an array of all matches if `every` is set.
    """

    path: str
    fields: Mapping[str, Selector] = field(default_factory=dict)
    attribute: str | None = None
    separator: str = ""
    every: bool = False

    def steps(self) -> set[str]:
        """Return all path steps used by this selector and its nested fields."""
        return set(self.path.split()).union(
            *(child.steps() for child in self.fields.values())
        )

    def data_type(self) -> DataType:
        """Return the Spark data type of the extracted value."""
        fields = [
            StructField(name, child.data_type()) for name, child in self.fields.items()
        ]
        element_type = StructType(fields) if fields else StringType()
        return ArrayType(element_type) if self.every else element_type


class _Tag(NamedTuple):
    name: str
    is_end: bool = False
    is_empty: bool = False
    steps: Iterable[str] = ()
    attributes: dict[str, str] | None = None


@dataclass(slots=True)
class _Element:
    """An element spanning the page's text fragments from `start` to `end` (exclusive)."""

    start: int
    end: int
    depth: int = 0
    attributes: dict[str, str] | None = None


def read_markup(pages: DataFrame, fields: Mapping[str, Selector]) -> DataFrame:
    """Replace the `html` column with one column per field. Null HTML is treated as an empty page."""
    root_selector = Selector("", fields)
    selector_steps = root_selector.steps()
    arrow_type = to_arrow_type(root_selector.data_type())
    schema = StructType([*pages.drop("html").schema, *root_selector.data_type()])
    column_names = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache parsed tags, since pages from the same site repeat the same few tags.
        parse_tag = lru_cache(maxsize=4096)(partial(_parse_tag, selector_steps))
        for batch in batches:
            rows = [
                _ParsedPage(html.as_py() or "", parse_tag).read(fields)
                for html in batch["html"]
            ]
            columns = (
                batch.drop_columns("html").columns
                + pa.array(rows, arrow_type).flatten()
            )
            yield pa.RecordBatch.from_arrays(columns, column_names)

    return pages.mapInArrow(parse_batches, schema)


def join_text(fragments: Iterable[str], separator: str) -> str:
    """Unescape and strip each text fragment, then join the non-empty ones."""
    return separator.join(filter(None, map(str.strip, map(unescape, fragments))))


def _parse_tag(wanted: set[str], markup: str) -> _Tag | None:
    """Parse a tag and the `wanted` steps it matches. Return None for non-tags, scripts and styles."""
    name_match = _TAG_NAME_PATTERN.match(markup)
    name = name_match[2].lower() if name_match and markup.endswith(">") else None
    if name in (None, "script", "style"):
        return None
    if name_match[1]:
        return _Tag(name, is_end=True)
    attributes, end = {}, name_match.end()
    for match in _ATTRIBUTE_PATTERN.finditer(markup, end):
        attributes[match[1].lower()] = unescape(match[2] or match[3] or match[4] or "")
        end = match.end()
    classes = attributes.get("class", "").split()
    steps = {
        name,
        *(f"{tag}.{class_name}" for class_name in classes for tag in ("", name)),
    }
    is_empty = name in _VOID_TAGS or markup.endswith("/>", end)
    return _Tag(name, False, is_empty, steps & wanted, attributes)


class _ParsedPage:
    """A page's text fragments and its elements indexed by selector step, in document order."""

    def __init__(self, html: str, parse_tag: Callable[[str], _Tag | None]) -> None:
        tokens = _MARKUP_PATTERN.split(html)
        self.pieces = tokens[0::2]
        self.elements: dict[str, list[_Element]] = defaultdict(list)
        open_tags: list[str] = []
        open_elements: list[_Element] = []
        for position, tag in enumerate(map(parse_tag, tokens[1::2]), start=1):
            if tag is None:
                continue
            name, is_end, is_empty, steps, attributes = tag
            if is_end:
                if open_tags and (open_tags[-1] == name or name in open_tags):
                    while open_tags.pop() != name:
                        pass
                    while open_elements and open_elements[-1].depth >= len(open_tags):
                        open_elements.pop().end = position
                continue
            if steps:
                element = _Element(position, position, len(open_tags), attributes)
                for step in steps:
                    self.elements[step].append(element)
                if not is_empty:
                    element.end = len(self.pieces)
                    open_elements.append(element)
            if not is_empty:
                open_tags.append(name)

    def read(
        self, fields: Mapping[str, Selector], scope: _Element | None = None
    ) -> tuple:
        """Extract the value of each field within `scope`, which defaults to the whole page."""
        scope = scope or _Element(0, len(self.pieces))
        values = []
        for selector in fields.values():
            first_step, *remaining_steps = selector.path.split()
            matches = (
                self._inside(scope, first_step) if first_step in self.elements else []
            )
            for step in remaining_steps:
                matches = [
                    descendant
                    for ancestor in matches
                    for descendant in self._inside(ancestor, step)
                ]
            if selector.every:
                values.append([self._value(selector, element) for element in matches])
            else:
                values.append(self._value(selector, matches[0]) if matches else None)
        return tuple(values)

    def _inside(self, ancestor: _Element, step: str) -> list[_Element]:
        elements = self.elements[step]
        start_index = bisect_right(elements, ancestor.start, key=_START_KEY)
        return elements[
            start_index : bisect_left(
                elements, ancestor.end, start_index, key=_START_KEY
            )
        ]

    def _value(self, selector: Selector, element: _Element) -> Any:
        if selector.fields:
            return self.read(selector.fields, element)
        if selector.attribute:
            return element.attributes.get(selector.attribute)
        return join_text(self.pieces[element.start : element.end], selector.separator)
