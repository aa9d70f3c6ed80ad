"""Single-page heuristics for locating the article and detecting boilerplate.

Subtree counts cannot detect boilerplate that varies between pages, such as reader comments, and do
not work for hosts with only one or two pages. So the page's own tags, roles and class names are
used as well.
"""

import itertools
import re
from collections.abc import Container, Iterable
from typing import NamedTuple

import xxhash

from pulsefold.llm.pages.markup import Subtree, parse_attributes, parse_html

# Tags, and keywords in roles, classes and ids, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup related search share sharing side sidebar social subscribe toolbar "
    "topbar widget".split()
)

# Keywords for boilerplate that differs on every page, which subtree counts therefore miss.
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts comment comments disqus promo replies reply "
    "sponsor sponsored".split()
)

# Words that only describe position or layout, and prefixes of modifier classes like `has-sidebar`.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container global inner left links list "
    "page panel posts primary right secondary section site slot top wrap wrapper".split()
)
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_CONTENT_WORDS = frozenset("article content entry main post story".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAIN_LABEL = "<main>"

# These elements legitimately repeat across similar articles, e.g. `Method` and `Salt` in recipes.
_OUTLINE_TAGS = _HEADING_TAGS | frozenset("caption dd dt li td th thead tr".split())

# Matches the words in `site-menu2` or `siteMenu`, but not letters among digits in generated names.
_WORD = re.compile(
    "(?:[A-Z][a-z]++|(?<![A-Za-z0-9])(?:[a-z]++|[A-Z]++))(?![0-9]++[A-Za-z])"
)


class MainText(NamedTuple):
    """A page's article text and the number of blocks removed as the host's template."""

    text: str
    n_template_blocks: int


class PageLayout:
    """A parsed page and its `core`, the range of blocks that contains the article.

    Unless the markup identifies the article, the core is a heuristic estimate, used only to decide
    how often a subtree must recur before it is removed.
    """

    def __init__(self, source: str):
        self._page = page = parse_html(source)
        self._sizes = _prefix_sums(map(len, page.texts))
        self._titles = _prefix_sums(
            self._covered(t for t in page.subtrees if t.tag == "h1")
        )
        labelled = [(tree, _extract_labels(tree)) for tree in page.subtrees]
        self._furniture = self._covered(self._find_furniture(labelled))
        self._prose = _prefix_sums(
            0 if is_boilerplate else len(text)
            for text, is_boilerplate in zip(page.texts, self._furniture)
        )
        self._articles = self._find_articles(labelled)
        self.core = (
            _bounding_range(self._articles) if self._articles else self._guess_core()
        )

    def digests(self) -> list[int]:
        """Return the distinct hashes of the page's subtrees."""
        return list({tree.digest for tree in self._page.subtrees})

    def core_digest(self) -> int:
        """Return a hash of the article text, for deduplicating pages regardless of boilerplate."""
        texts = (
            self._page.texts[block] for block in self.core if not self._furniture[block]
        )
        return xxhash.xxh3_64_intdigest("\n".join(texts).encode()) >> 1

    def main_text(
        self, recurring: Container[int], ubiquitous: Container[int]
    ) -> MainText:
        """Remove template and boilerplate blocks, then extract the article from the remainder."""
        template_mask = self._template(recurring, ubiquitous)
        texts = [
            "" if is_template or is_boilerplate else text
            for text, is_template, is_boilerplate in zip(
                self._page.texts, template_mask, self._furniture
            )
        ]
        article_mask = (
            self._covered(self._articles)
            if self._articles
            else self._likely_article(texts)
        )
        return MainText(
            "\n".join(filter(None, itertools.compress(texts, article_mask))),
            sum(template_mask),
        )

    def _template(
        self, recurring: Container[int], ubiquitous: Container[int]
    ) -> list[bool]:
        """Flag blocks of `recurring` subtrees outside the core and `ubiquitous` ones inside it."""

        def is_template(tree: Subtree) -> bool:
            if _ranges_overlap(tree.blocks, self.core):
                return tree.digest in ubiquitous and tree.tag not in _OUTLINE_TAGS
            return tree.digest in recurring

        mask = self._covered(filter(is_template, self._page.subtrees))
        # Keep the article if its title and most of its text recur: the host has many versions of it.
        title_flags = [
            mask[n] for n in self.core if self._titles[n + 1] > self._titles[n]
        ]
        net_template_chars = sum(
            len(self._page.texts[n]) * (1 if mask[n] else -1) for n in self.core
        )
        if (
            self._articles
            and title_flags
            and all(title_flags)
            and net_template_chars > 0
        ):
            mask[self.core.start : self.core.stop] = [False] * len(self.core)
        return mask

    def _likely_article(self, texts: list[str]) -> list[bool]:
        """Flag the blocks of the smallest subtree that contains the title and most of the prose.

        Subtrees with matching markup are included too. Blocks that are mostly links are excluded,
        unless they are headings.
        """
        trees = self._page.subtrees
        heading_mask = self._covered(
            tree for tree in trees if tree.tag in _HEADING_TAGS
        )
        prose_mask = [
            is_heading or not is_link
            for is_heading, is_link in zip(heading_mask, self._page.links)
        ]
        prose_sums = _prefix_sums(
            len(text) * is_prose for text, is_prose in zip(texts, prose_mask)
        )
        for tree in trees:
            has_most_prose = 3 * _total(prose_sums, tree) > 2 * prose_sums[-1]
            if has_most_prose and len(tree.blocks) > 1 and _total(self._titles, tree):
                match_mask = self._covered(
                    other for other in trees if _has_matching_markup(tree, other)
                )
                return [
                    is_match and is_prose
                    for is_match, is_prose in zip(match_mask, prose_mask)
                ]
        return prose_mask

    def _covered(self, trees: Iterable[Subtree]) -> list[bool]:
        deltas = [0] * (len(self._page.texts) + 1)
        for tree in trees:
            deltas[tree.blocks.start] += 1
            deltas[tree.blocks.stop] -= 1
        return [depth > 0 for depth in itertools.accumulate(deltas[:-1])]

    def _find_furniture(
        self, labelled: list[tuple[Subtree, set[str]]]
    ) -> Iterable[Subtree]:
        """Yield subtrees labelled as boilerplate, except the article's wrappers and heading."""
        main_trees = {
            tree
            for tree, labels in labelled
            if _MAIN_LABEL in labels
            or (tree.tag == "article" and _total(self._titles, tree))
        }
        posts = {
            tree
            for tree, labels in labelled
            if tree.tag == "article" or "post" in labels
        }
        article_mask = self._covered(main_trees | posts)
        heading_sums = _prefix_sums(
            self._covered(t for t, _ in labelled if t.tag in _HEADING_TAGS)
        )
        last_main_start = -1
        for tree, labels in labelled:
            signals = labels - _CONTENT_WORDS | {tree.tag} & _BOILERPLATE_TAGS
            if tree in main_trees:
                last_main_start = tree.blocks.start
            elif signals and tree.tag != "body":
                has_heading = _total(heading_sums, tree)
                in_article = article_mask[
                    tree.blocks.start
                ] or labels & _CONTENT_WORDS - {"main"}
                is_article_header = has_heading and signals == {"header"} and in_article
                text_fraction = _total(self._sizes, tree) / self._sizes[-1]
                could_wrap = (
                    _total(self._titles, tree) or not signals & _AD_AND_COMMENT_WORDS
                )
                is_article_like = has_heading or tree.tag == "article"
                is_wrapper = could_wrap and text_fraction > (
                    0.5 if is_article_like else 0.9
                )
                if not (
                    is_article_header
                    or is_wrapper
                    or last_main_start >= tree.blocks.start
                ):
                    yield tree

    def _find_articles(self, labelled: list[tuple[Subtree, set[str]]]) -> list[Subtree]:
        """Return the subtrees that the markup most explicitly identifies as the article."""
        non_empty = [
            (tree, labels) for tree, labels in labelled if _total(self._prose, tree)
        ]
        articles = [tree for tree, _ in non_empty if tree.tag == "article"]
        content_trees = (
            tree
            for tree, labels in non_empty
            if labels & _CONTENT_WORDS and tree.tag != "body"
        )
        return (
            [tree for tree in articles if _total(self._titles, tree)]
            or [tree for tree, labels in non_empty if _MAIN_LABEL in labels]
            or [
                tree
                for tree in content_trees
                if _total(self._titles, tree) and self._has_most(tree)
            ][:1]
            or (
                articles
                if any(map(self._has_most, articles)) or not self._titles[-1]
                else []
            )
        )

    def _guess_core(self) -> range:
        """Return the blocks of the smallest subtree with most of the prose and a title, if any."""
        for tree in self._page.subtrees:
            passes_title_check = _total(self._titles, tree) or not self._titles[-1]
            if passes_title_check and len(tree.blocks) > 1 and self._has_most(tree):
                return tree.blocks
        return range(len(self._page.texts))

    def _has_most(self, tree: Subtree) -> bool:
        return 2 * _total(self._prose, tree) > self._prose[-1]


def _extract_labels(tree: Subtree) -> set[str]:
    """Return labels from an element's role, classes and id; `_MAIN_LABEL` for the main landmark."""
    labels = {_MAIN_LABEL} if tree.tag == "main" else set()
    if tree.attributes:
        attributes = parse_attributes(tree.attributes)
        for (
            name
        ) in f"{attributes.get('role', '')} {attributes.get('class', '')}".split():
            labels |= _extract_keywords(name, _AD_AND_COMMENT_WORDS | _CONTENT_WORDS)
        # Heading and section ids are usually anchors generated from the heading text.
        if tree.tag not in _HEADING_TAGS:
            id_labels = _extract_keywords(attributes.get("id", ""), _CONTENT_WORDS)
            labels |= (
                id_labels - _BOILERPLATE_WORDS if tree.tag == "section" else id_labels
            )
        if attributes.get("role") == "main":
            labels.add(_MAIN_LABEL)
    return labels


def _extract_keywords(name: str, strong_keywords: frozenset[str]) -> set[str]:
    """Return the known keywords in `name`, or only `strong_keywords` if it has unknown words."""
    words = {word.lower() for word in _WORD.findall(name)} - _NEUTRAL_WORDS
    if words & _MODIFIER_WORDS:
        return set()
    unknown = words - _BOILERPLATE_WORDS - _AD_AND_COMMENT_WORDS - _CONTENT_WORDS
    return words & strong_keywords if unknown else words


def _has_matching_markup(left: Subtree, right: Subtree) -> bool:
    """Check for equal tags and attributes. Bare tags other than `section` match only themselves."""
    same_markup = (left.tag, left.attributes) == (right.tag, right.attributes)
    return left is right or (
        same_markup and (bool(left.attributes) or left.tag == "section")
    )


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(itertools.accumulate(values, initial=0))


def _total(prefix_sums: list[int], tree: Subtree) -> int:
    return prefix_sums[tree.blocks.stop] - prefix_sums[tree.blocks.start]


def _bounding_range(trees: list[Subtree]) -> range:
    return range(
        min(tree.blocks.start for tree in trees),
        max(tree.blocks.stop for tree in trees),
    )


def _ranges_overlap(left: range, right: range) -> bool:
    return left.start < right.stop and right.start < left.stop
