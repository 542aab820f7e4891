"""Feature extraction for the block labeller: tag paths, structural features and hashed words."""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseloom.llm.arrays import Words, hash_strings, lengths_to_segment_ids
from pulseloom.llm.html_blocks import BLOCK_TAGS, Element, Page

WORD_BUCKETS = 64
# Larger inputs are learned faster, and numeric features generalize to new sites better than tags.
_NUMERIC_FEATURE_SCALE = 2

# Tag names and class, id and role tokens that indicate boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion footer form gdpr header legal login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply responses search share sharing sidebar signup social sponsor sponsored "
    "subscribe tags teaser toolbar topbar widget".split()
)
# Tag names and tokens that indicate the main content.
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_TAG_INDICES = {tag: index for index, tag in enumerate(BLOCK_TAGS)}


class _PathFeatures(NamedTuple):
    """Features of the DOM path from the root to an element. ``tags`` is a bitmask of its tags."""

    tags: int = 0
    in_furniture: bool = False
    in_content: bool = False
    in_lead_article: bool = False
    in_densest: bool = False
    beside_headline: bool = False


class PageFeatures:
    """A page's blocks and the features derived from its DOM tree."""

    def __init__(self, page: Page):
        self.blocks = page.blocks
        self._prose = Counter()
        self._direct_prose = Counter()
        for block in page.blocks:
            non_link_chars = len(block.text) * (1 - block.link_share)
            self._prose[block.element] += non_link_chars
            self._direct_prose[block.element.parent] += non_link_chars
        self._tags_within = Counter()
        for element in reversed(page.elements):
            self._prose[element.parent] += self._prose[element]
            self._tags_within[element.parent] |= self._tags_within[element] | _tag_bit(
                element.tag
            )
        self._paths = self._trace(page.elements)

    def marked_labels(self) -> list[float]:
        """Derive weak labels from markup: 1 for content, 0 for boilerplate, NaN if ambiguous."""
        paths = [self._paths[block.element] for block in self.blocks]
        return [
            (
                0.0
                if path.in_furniture
                else 1.0 if is_prose and path.in_lead_article else math.nan
            )
            for path, is_prose in zip(
                paths, (b.link_share < 0.5 for b in self.blocks), strict=True
            )
        ]

    def describe(self) -> list[tuple[float, ...]]:
        """Return a row per block: path tag bitmask, element tag bit, then numeric features."""
        paths = [self._paths[block.element] for block in self.blocks]
        has_article = any(path.in_lead_article for path in paths)
        has_content = any(path.in_content and not path.in_furniture for path in paths)
        total_chars = self._prose[None] + 1
        previous_parent = None
        rows = []
        for block, path in zip(self.blocks, paths, strict=True):
            parent = block.element.parent
            rows.append(
                (
                    path.tags,
                    _tag_bit(block.element.tag),
                    2 * path.in_furniture,
                    *(flag and not path.in_furniture for flag in path[2:]),
                    has_article,
                    has_content,
                    block.link_share,
                    math.log(len(block.text)) / 5,
                    block.text[-1] in ".!?",
                    self._direct_prose[parent] / total_chars,
                    parent is previous_parent,
                )
            )
            previous_parent = parent
        return rows

    def _trace(
        self, elements: Sequence[Element]
    ) -> dict[Element | None, _PathFeatures]:
        flags = {None: (False, False)}
        for element in elements:
            in_boilerplate, in_content = flags[element.parent]
            is_content = (
                element.tag in _CONTENT_KEYWORDS
                or not _CONTENT_KEYWORDS.isdisjoint(element.names)
            )
            flags[element] = (
                in_boilerplate or self._is_furniture(element, in_content),
                in_content or (is_content and element.tag != "body"),
            )
        candidates = [element for element in elements if not flags[element][0]]
        articles = [element for element in candidates if element.tag == "article"]
        lead_article = max(
            articles, key=lambda e: (self._holds(e, "h1"), self._prose[e]), default=None
        )
        densest = max(candidates, key=self._direct_prose.__getitem__)
        headline_parents = {
            element.parent for element in candidates if element.tag == "h1"
        }

        paths = {None: _PathFeatures()}
        for element in elements:
            parent_path = paths[element.parent]
            paths[element] = _PathFeatures(
                parent_path.tags | _tag_bit(element.tag),
                *flags[element],
                parent_path.in_lead_article or element is lead_article,
                parent_path.in_densest or element is densest,
                parent_path.beside_headline or element in headline_parents,
            )
        return paths

    def _is_furniture(self, element: Element, in_content: bool) -> bool:
        """Check for boilerplate, excluding article wrappers with names like ``has-sidebar``."""
        keywords = _BOILERPLATE_KEYWORDS & {element.tag, *element.names}
        if (
            not keywords
            or element.tag in ("html", "body", "main")
            or self._holds(element, "main")
        ):
            return False
        if not self._holds(element, "h1"):
            return True
        is_wrapper = (
            self._holds(element, "article")
            or 2 * self._prose[element] > self._prose[None]
        )
        is_title_area = in_content and keywords == {"header"}
        return not (is_title_area or (is_wrapper and element.tag != "header"))

    def _holds(self, element: Element, tag: str) -> bool:
        return bool(self._tags_within[element] & _tag_bit(tag))


def _tag_bit(tag: str) -> int:
    return 1 << _TAG_INDICES[tag]


def _hashed_term_frequencies(texts: Sequence[str]) -> np.ndarray:
    """Return each text's relative term frequency per hash bucket, damped for short texts."""
    words = Words.of(pc.ascii_lower(pa.array(texts, pa.string())))
    encoded = words.values.dictionary_encode()
    buckets = (hash_strings(encoded.dictionary, 0) % WORD_BUCKETS).astype(np.int64)
    flat_indices = (
        lengths_to_segment_ids(words.counts) * WORD_BUCKETS
        + buckets[encoded.indices.to_numpy()]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / (words.counts[:, None] + 4)


def build_block_vectors(pages: Sequence[PageFeatures]) -> np.ndarray:
    """Build one feature vector per block. ``pages`` must contain at least one block in total."""
    features = np.array([row for page in pages for row in page.describe()], np.float64)
    tag_bytes = features[:, :2].astype("<u8").view(np.uint8).reshape(-1, 2, 8)
    tags = np.unpackbits(tag_bytes, axis=2, count=len(BLOCK_TAGS), bitorder="little")
    term_freqs = _hashed_term_frequencies(
        [block.text for page in pages for block in page.blocks]
    )
    numeric_features = _NUMERIC_FEATURE_SCALE * features[:, 2:]
    return np.hstack(
        [tags.reshape(len(tags), -1), numeric_features, term_freqs], dtype=np.float32
    )
