"""Match a host's template against a page to validate class nesting and locate the main content."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

from starlot.llm.html_tokens import ARTICLE, CONTAINER, HEADLINE, MAIN, Outline

# Article text shared by fewer pages than this may be coincidental, so it is treated as content.
MIN_PAGES_INSIDE_ARTICLE = 5


class Template:
    """A set of equivalence classes, each with its ``roles`` in page order and a ``pages`` count.

    A class is identified by its first role. Its ``main_roles`` are the roles of the opening tags
    that most of its pages selected as the main content element.
    """

    def __init__(self, classes: Iterable[Mapping] | None):
        self._place_of = {}
        self._pages = {}
        self._main_roles = set()
        for equivalence_class in classes or ():
            roles = equivalence_class["roles"]
            self._place_of.update(
                {role: (roles[0], i, len(roles)) for i, role in enumerate(roles)}
            )
            self._pages.update(dict.fromkeys(roles, equivalence_class["pages"]))
            self._main_roles.update(equivalence_class.get("main_roles") or ())

    def misfits(self, page: Outline) -> set[int]:
        """Return the classes that are out of order on this page or span slots of another class."""
        invalid_classes, expected_positions = set(), {}
        for class_id, position, size in filter(
            None, map(self._place_of.get, page.roles)
        ):
            # Open classes are tracked outermost first. Any nested in this one must be closed by now.
            if class_id in expected_positions:
                while (
                    inner_class_id := next(reversed(expected_positions))
                ) != class_id:
                    invalid_classes.add(inner_class_id)
                    del expected_positions[inner_class_id]
            if expected_positions.pop(class_id, 0) != position:
                invalid_classes.add(class_id)
            elif position + 1 < size:
                expected_positions[class_id] = position + 1
        return invalid_classes | expected_positions.keys()

    def copies(self, page: Outline, broader_template: Template) -> list[int]:
        """Return the classes covering most of the main text, if ``broader_template`` locates it."""
        if broader_template._main_roles.isdisjoint(page.roles):
            return []
        chars_by_class = Counter()
        for index in broader_template.main_texts(page):
            chars_by_class[
                self._place_of.get(page.roles[index], [None])[0]
            ] += page.chars[index]
        return [
            class_id
            for class_id, n in chars_by_class.items()
            if class_id is not None and 2 * n > chars_by_class.total()
        ]

    def vote(self, page: Outline) -> tuple[int, int] | None:
        """Return the main element's class and role, or None if it is unknown or mostly boilerplate."""
        content_chars = self._own_chars(page)
        start = _find_main_element(page, content_chars)
        role = page.roles[start]
        span = slice(start, page.ends[start])
        if role in self._place_of and 2 * sum(content_chars[span]) > sum(
            page.chars[span]
        ):
            return self._place_of[role][0], role
        return None

    def main_texts(self, page: Outline) -> list[int]:
        """Return the indices of the content text nodes in the page's main element.

        If the host's pages have no consensus element, the one detected on this page is used in
        full: the pages may be duplicates of one article, making all its text look like boilerplate.
        """
        content_chars = self._own_chars(page)
        if candidates := [
            index for index, role in enumerate(page.roles) if role in self._main_roles
        ]:
            start = max(
                candidates,
                key=lambda index: sum(content_chars[index : page.ends[index]]),
            )
            is_article = page.kinds[start] == ARTICLE
            retained_chars = (
                self._own_chars(page, MIN_PAGES_INSIDE_ARTICLE)
                if is_article
                else content_chars
            )
        else:
            is_duplicate = 2 * sum(content_chars) < sum(page.chars)
            start = _find_main_element(
                page, page.chars if is_duplicate else content_chars
            )
            retained_chars = (
                page.chars
                if is_duplicate or page.kinds[start] == ARTICLE
                else content_chars
            )
        end = page.ends[start]
        if page.kinds[start] != ARTICLE:
            start = next(_iter_headlines(page, retained_chars, start), start)
        return [index for index in range(start, end) if retained_chars[index]]

    def _own_chars(self, page: Outline, min_pages: int = 1) -> list[int]:
        """Return the page's text lengths, zeroing template text seen on at least ``min_pages`` pages."""
        return [
            char_count if char_count and self._pages.get(role, 0) < min_pages else 0
            for role, char_count in zip(page.roles, page.chars)
        ]


def _find_main_element(page: Outline, char_counts: Sequence[int]) -> int:
    """Return the index of the article, or the smallest container with the headline and most text."""
    prefix_sums = list(accumulate(char_counts))

    def get_text_length(index: int) -> int:
        return prefix_sums[page.ends[index]] - prefix_sums[index]

    def find_largest(kind: int) -> int:
        candidates = (
            index
            for index, node_kind in enumerate(page.kinds)
            if node_kind == kind and get_text_length(index)
        )
        return max(candidates, key=get_text_length, default=0)

    if article := find_largest(ARTICLE):
        if 4 * get_text_length(article) >= get_text_length(0) or any(
            _iter_headlines(page, char_counts, article)
        ):
            return article
    current = find_largest(MAIN)
    headline = next(_iter_headlines(page, char_counts, current), None)
    while child := max(
        _iter_child_containers(page, current), key=get_text_length, default=0
    ):
        has_enough_text = 3 * get_text_length(child) > (
            1 if headline else 2
        ) * get_text_length(current)
        if not has_enough_text or headline and not child < headline < page.ends[child]:
            break
        current = child
    return current


def _iter_child_containers(page: Outline, parent: int) -> Iterator[int]:
    index = parent + 1
    while index < page.ends[parent]:
        if page.kinds[index] >= CONTAINER:
            yield index
        index = page.ends[index] + 1


def _iter_headlines(
    page: Outline, char_counts: Sequence[int], parent: int
) -> Iterator[int]:
    indices = range(parent, page.ends[parent])
    return (
        index
        for index in indices
        if page.kinds[index] == HEADLINE and char_counts[index + 1]
    )
