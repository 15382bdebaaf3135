"""Wrapper induction: learn a host's page template using simple tree matching (Yang, 1991).

A wrapper is a tree of slots. Each page yields a single-page wrapper, and wrappers are merged by aligning
their trees, so a host's wrapper can be aggregated from any partitioning of its pages. Text that appears
in a slot on every page is boilerplate; slots with variable text hold the content.
"""

import json
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gaugelake.llm.dom import Element

MIN_PAGES = 3
# The content region narrows to a child while that child holds more than this fraction of the variable prose.
DOMINANT_SHARE = 0.7

# Larger alignment tables are split in half first, which gives an equally good mapping in less time and memory.
_SMALL_ALIGNMENT_CELLS = 1_024
# Body text elements. Adjacent ones collapse into one repeating slot, and none can be the content region.
_FLOW_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote li dt dd".split())
_TEXT_BLOCK_TAGS = _FLOW_TAGS | {"h1", "ul", "ol", "dl", "figure"}


class Slot:
    """A node in a host's wrapper tree.

    ``pages`` is the number of pages containing the slot, and ``prose`` is its total amount of prose across them.
    ``constants`` holds the checksums of the texts present on all of those pages. ``size`` is the number of slots in
    the subtree, ``shape`` hashes their labels and order, and ``digest`` also hashes their texts. Both hashes are
    only stable within one process.
    """

    __slots__ = (
        "label",
        "pages",
        "prose",
        "constants",
        "children",
        "size",
        "shape",
        "digest",
    )

    def __init__(
        self,
        label: str,
        pages: int,
        prose: int,
        constants: set[int],
        children: list["Slot"],
    ):
        self.label = label
        self.pages = pages
        self.prose = prose
        self.constants = constants
        self.children = children
        self.summarize()

    def summarize(self) -> None:
        """Recompute ``size``, ``shape`` and ``digest`` from the children."""
        size = 1
        shape = hash(self.label)
        digest = hash((self.label, self.prose > 0, frozenset(self.constants)))
        for child in self.children:
            size = size + child.size
            shape = hash((shape, child.shape))
            digest = hash((digest, child.digest))
        self.size, self.shape, self.digest = size, shape, digest

    def to_json(self) -> str:
        """Serialize the wrapper as nested JSON arrays."""

        def to_list(slot: Slot) -> list:
            return [
                slot.label,
                slot.pages,
                slot.prose,
                sorted(slot.constants),
                list(map(to_list, slot.children)),
            ]

        return json.dumps(to_list(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Slot":
        """Deserialize a wrapper produced by ``to_json``."""

        def decode(
            label: str, pages: int, prose: int, constants: list[int], children: list
        ) -> Slot:
            return Slot(
                label,
                pages,
                prose,
                set(constants),
                [decode(*child) for child in children],
            )

        return decode(*json.loads(text))


def build_page_wrapper(
    page: Element, elements_by_slot: dict[Slot, list[Element]] | None = None
) -> Slot:
    """Build a single-page wrapper, recording each slot's source elements in ``elements_by_slot``."""
    return _build_slot([page], {} if elements_by_slot is None else elements_by_slot)


def _build_slot(
    elements: list[Element], elements_by_slot: dict[Slot, list[Element]]
) -> Slot:
    groups, previous_label = [], None
    for child in elements[0].children:
        if (label := _label(child)) == previous_label == "#flow":
            groups[-1].append(child)
        else:
            groups.append([child])
        previous_label = label
    texts = [
        part
        for element in elements
        for part in element.content
        if isinstance(part, str)
    ]
    prose = sum(el.prose for el in elements)
    children = [_build_slot(group, elements_by_slot) for group in groups]
    slot = Slot(_label(elements[0]), 1, prose, set(map(_checksum, texts)), children)
    elements_by_slot[slot] = elements
    return slot


def _label(element: Element) -> str:
    return (
        "#flow"
        if element.label in _FLOW_TAGS and not element.children
        else element.label
    )


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def match(left: Slot, right: Slot) -> tuple[int, list]:
    """Return ``(size, mapping)`` for the largest top-down mapping that preserves labels and sibling order.

    Uses simple tree matching. The mapping is a list of (left child index, right child index, child mapping).
    Ties between sibling alignments are broken in favour of the one with the most identical subtrees.
    """
    if left.label != right.label:
        return 0, []
    return _TreeMatcher().match(left, right)


class _TreeMatcher:
    """Aligns trees, matching identical subtrees by hash and memoizing the match size for each pair of shapes."""

    def __init__(self):
        self._sizes: dict[tuple[int, int], int] = {}

    def match(self, left: Slot, right: Slot) -> tuple[int, list]:
        total, mapping = 1, []
        for i, j in self._pairs(left, right):
            size, child_mapping = self.match(left.children[i], right.children[j])
            total += size
            mapping.append((i, j, child_mapping))
        return total, mapping

    def _size(self, left: Slot, right: Slot) -> int:
        if left.shape == right.shape:
            return left.size
        if left.label != right.label:
            return 0
        if (key := (left.shape, right.shape)) not in self._sizes:
            pairs = self._pairs(left, right)
            self._sizes[key] = 1 + sum(
                self._size(left.children[i], right.children[j]) for i, j in pairs
            )
        return self._sizes[key]

    def _pairs(self, left_parent: Slot, right_parent: Slot) -> list[tuple[int, int]]:
        """Return the index pairs of the children aligned by a maximum mapping."""
        left = left_parent.children
        right = right_parent.children
        if not (left and right):
            return []
        if left_parent.shape == right_parent.shape:
            return [(i, i) for i in range(len(left))]
        # Trim the common prefix and suffix, since pairing those identical subtrees is always optimal.
        start, left_end, right_end = 0, len(left), len(right)
        while (
            start < min(left_end, right_end)
            and left[start].digest == right[start].digest
        ):
            start += 1
        while (
            start < min(left_end, right_end)
            and left[left_end - 1].digest == right[right_end - 1].digest
        ):
            left_end, right_end = left_end - 1, right_end - 1
        shared_labels = {slot.label for slot in left[start:left_end]} & {
            slot.label for slot in right[start:right_end]
        }
        rows = [i for i in range(start, left_end) if left[i].label in shared_labels]
        columns = [
            j for j in range(start, right_end) if right[j].label in shared_labels
        ]
        pairs = [(i, i) for i in range(start)]
        stack = [(rows, columns)]
        # One extra matched slot outweighs any number of identical pairs, which only break ties.
        slot_weight = len(rows) + 1
        while stack:
            rows, columns = stack.pop()
            subproblem = (
                [left[i] for i in rows],
                [right[j] for j in columns],
                slot_weight,
            )
            if (mid := len(rows) // 2) and len(rows) * len(
                columns
            ) > _SMALL_ALIGNMENT_CELLS:
                split = self._crossing(*subproblem, mid)
                stack += [(rows[mid:], columns[split:]), (rows[:mid], columns[:split])]
            else:
                pairs += [
                    (rows[i], columns[j]) for i, j in self._plain_pairs(*subproblem)
                ]
        return [*pairs, *zip(range(left_end, len(left)), range(right_end, len(right)))]

    def _plain_pairs(
        self, left: list[Slot], right: list[Slot], slot_weight: int
    ) -> list[tuple[int, int]]:
        # Each DP cell holds the best score for two sibling prefixes, and its matched pairs as a linked list.
        row = [(0, None)] * (len(right) + 1)
        for i, slot in enumerate(left):
            prev_row, row = row, row[:1]
            for j, other in enumerate(right):
                best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
                if slot.label == other.label:
                    score = (
                        prev_row[j][0]
                        + self._size(slot, other) * slot_weight
                        + (slot.digest == other.digest)
                    )
                    if score > best[0]:
                        best = score, ((i, j), prev_row[j][1])
                row.append(best)
        backpointer, pairs = row[-1][1], []
        while backpointer:
            pair, backpointer = backpointer
            pairs.append(pair)
        return pairs[::-1]

    def _crossing(
        self, left: list[Slot], right: list[Slot], slot_weight: int, mid: int
    ) -> int:
        """Return the optimal split index in ``right`` when ``left`` is split at ``mid`` (Hirschberg, 1975)."""
        prefix_scores = self._gains(left[:mid], right, slot_weight)
        totals = (
            prefix_scores
            + self._gains(left[mid:][::-1], right[::-1], slot_weight)[::-1]
        )
        return int(np.argmax(np.where(totals == totals.max(), prefix_scores, -1)))

    def _gains(
        self, left: list[Slot], right: list[Slot], slot_weight: int
    ) -> np.ndarray:
        """Return the best alignment score of all of ``left`` against each prefix of ``right``."""
        _, first_indices, inverse = np.unique(
            [other.shape for other in right], return_index=True, return_inverse=True
        )
        digests = np.array([other.digest for other in right])
        row = np.zeros(len(right) + 1, np.int64)
        for slot in left:
            scores = np.array(
                [self._size(slot, right[j]) * slot_weight for j in first_indices]
            )
            row[1:] = np.maximum.accumulate(
                np.maximum(
                    row[1:], row[:-1] + scores[inverse] + (digests == slot.digest)
                )
            )
        return row


def merge(wrapper: Slot, other: Slot) -> Slot:
    """Merge ``other`` into ``wrapper`` in place."""
    _merge_into_slot(wrapper, other, match(wrapper, other)[1])
    return wrapper


def _merge_into_slot(slot: Slot, other: Slot, mapping: list) -> None:
    slot.pages, slot.prose = slot.pages + other.pages, slot.prose + other.prose
    slot.constants &= other.constants
    children, next_i, next_j = [], 0, 0
    for i, j, child_mapping in mapping:
        _merge_into_slot(slot.children[i], other.children[j], child_mapping)
        children += [
            *slot.children[next_i:i],
            *other.children[next_j:j],
            slot.children[i],
        ]
        next_i, next_j = i + 1, j + 1
    slot.children = children + slot.children[next_i:] + other.children[next_j:]
    slot.summarize()


def without_strays(wrapper: Slot) -> Slot:
    """Prune a fully merged wrapper of rare slots that share no label with a frequent sibling, such as one-off ids.

    This is safe because an element is treated as variable whether it matches a rare slot or no slot, and
    elements with these labels cannot be misaligned to a frequent slot.
    """
    min_support = _min_page_support(wrapper)

    def prune(slot: Slot) -> Slot:
        if slot.pages < min_support:
            return slot
        frequent_labels = {
            child.label for child in slot.children if child.pages >= min_support
        }
        children = [
            prune(child) for child in slot.children if child.label in frequent_labels
        ]
        return Slot(slot.label, slot.pages, slot.prose, slot.constants, children)

    return prune(wrapper)


def _min_page_support(wrapper: Slot) -> float:
    """Return the minimum number of pages a slot must appear on to be used for template detection."""
    return max(MIN_PAGES, wrapper.pages / 2)


def get_main_text(page: Element, wrapper: Slot | None) -> str:
    """Extract the variable text blocks from a page's content region, joined by spaces.

    All blocks are treated as variable if there is no wrapper with at least ``MIN_PAGES`` pages. The same fallback
    applies if nothing in the region varies, since the host's pages are then duplicates and reveal no template.
    """
    stats_by_element, elements_by_slot = {}, {}
    if wrapper:
        page_wrapper = build_page_wrapper(page, elements_by_slot)
        stack = [(wrapper, page_wrapper, match(wrapper, page_wrapper)[1])]
        while stack:
            slot, page_slot, mapping = stack.pop()
            if slot.pages >= _min_page_support(wrapper):
                elements = elements_by_slot[page_slot]
                is_constant = page_slot.constants <= slot.constants
                stats = _SlotStats(
                    slot.constants, is_constant, slot.prose / slot.pages / len(elements)
                )
                stats_by_element |= dict.fromkeys(elements, stats)
                stack += [
                    (slot.children[i], page_slot.children[j], child_mapping)
                    for i, j, child_mapping in mapping
                ]
    aligned_page = _AlignedPage(page, stats_by_element)
    return (aligned_page.shows_variation() and aligned_page.text()) or _AlignedPage(
        page, {}
    ).text()


class _SlotStats(NamedTuple):
    """An element's slot statistics: constant text checksums, whether all text is constant, and mean prose per page."""

    constants: set[int]
    is_constant: bool
    usual_prose: float


class _AlignedPage:
    """A page whose elements are annotated with the statistics of their matching wrapper slots."""

    def __init__(self, page: Element, stats_by_element: dict[Element, _SlotStats]):
        self._page = page
        self._slots = stats_by_element
        self._story_path = _story_path(page)
        # Amount of variable prose in the subtree of each non-boilerplate element.
        self._weights: dict[Element, float] = {}
        self._weigh(page, in_article=False, in_story=False)

    def shows_variation(self) -> bool:
        return any(
            not stats.is_constant
            for element, stats in self._slots.items()
            if element in self._weights
        )

    def text(self) -> str:
        return " ".join(self._blocks(self._region()))

    def _varies(self, element: Element, text: str) -> bool:
        stats = self._slots.get(element)
        return not (
            stats
            and stats.constants
            and (stats.is_constant or _checksum(text) in stats.constants)
        )

    def _weigh(self, element: Element, in_article: bool, in_story: bool) -> float:
        """Compute subtree weights from each slot's mean prose per page, so one short article doesn't skew them."""
        stats = self._slots.get(element)
        weight = stats.usual_prose * (not stats.is_constant) if stats else element.prose
        is_article_body = element.tag == "article" and any(
            child.tag == "p" for child in element.children
        )
        in_story = in_story or is_article_body or element in self._story_path[-1:]
        in_article = in_article or in_story or element.tag in ("main", "article")
        for child in element.children:
            is_boilerplate = child.is_furniture or (
                not in_article and "header" in child.label.split()
            )
            is_comment = in_story and child.tag == "article"
            if (
                not (is_boilerplate or is_comment)
                or child in self._story_path
                or _wraps_article(child)
            ):
                weight += self._weigh(child, in_article, in_story)
        self._weights[element] = weight
        return weight

    def _region(self) -> Element:
        """Find the content region from the highest-weight main, article or story element, or else by variable prose."""
        weights = self._weights
        candidates = [
            element for element in weights if element.tag in ("main", "article")
        ]
        region = max(
            [*candidates, *self._story_path[-1:]], key=weights.get, default=self._page
        )
        while region.tag != "article" and (
            children := [child for child in region.children if child in weights]
        ):
            best_child = max(children, key=weights.get)
            has_own_text = region is not self._page and any(
                child.tag in ("h1", "h2", "p") and weights[child] for child in children
            )
            is_container = best_child.tag not in _TEXT_BLOCK_TAGS and (
                best_child.tag == "article" or not has_own_text
            )
            if (
                not is_container
                or weights[best_child] <= DOMINANT_SHARE * weights[region]
            ):
                break
            region = best_child
        return region

    def _blocks(self, element: Element) -> Iterator[str]:
        for part in element.content:
            if isinstance(part, str):
                if self._varies(element, part):
                    yield part
            elif part in self._weights:
                yield from self._blocks(part)


def _story_path(page: Element) -> tuple[Element, ...]:
    """Return the path from the root to the *story* element, or an empty tuple if there is none.

    The story has an ``h1`` heading and paragraphs containing most of the page's prose. It is treated as the
    article regardless of its own tag or the labels of its ancestors.
    """
    paths = [(page,)]
    for path in paths:
        paths += [(*path, child) for child in path[-1].children if child.children]
    total_prose = page.prose + sum(
        child.prose for path in paths for child in path[-1].children
    )
    for path in paths[1:]:
        children = path[-1].children
        if (
            not path[-1].is_furniture
            and 2 * sum(child.prose for child in children if child.tag == "p")
            > total_prose
        ):
            headings = children + [
                part
                for child in children
                if child.tag == "header"
                for part in child.children
            ]
            return (
                path
                if path[-1].tag != "header"
                and any(part.tag == "h1" for part in headings)
                else ()
            )
    return ()


def _wraps_article(element: Element) -> bool:
    """Return whether apparent boilerplate, such as a form around the whole page, contains the main content."""
    if element.tag == "main" or (
        element.tag == "article"
        and any(child.tag == "h1" for child in element.children)
    ):
        return True
    return any(map(_wraps_article, element.children))
