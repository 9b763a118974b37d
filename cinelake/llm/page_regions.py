"""Extract the main article content from a parsed web page."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass, field

from cinelake.llm.page_trees import TEXT, Node

# Tag names and class, id and role tokens that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer form header hidden masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Link density above which text is treated as navigation and its slot as template.
LINK_SHARE = 0.8

# Pages needed to strip template text inside <article>; fewer could just be near-duplicates.
_MIN_PAGES_TO_OVERRIDE_MARKUP = 5
# Fraction of its parent's content that a child needs to count as the main container.
_MAIN_SHARE = 0.6
# Tags used for page layout and for article prose, respectively.
_CONTAINER_TAGS = frozenset("center div form section table tbody td tr".split())
_PROSE_TAGS = frozenset([TEXT, "blockquote", "p", "pre"])
# Tags that belong to the article even when they are siblings of its container.
_SUPPLEMENTARY_TAGS = frozenset("dl figure ol table ul".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class HostEvidence:
    """Statistics for one page's text runs, derived from `n_pages` pages of the same host.

    `template` holds the runs that are not content. `usual_sizes` maps each run to its slot's mean
    character count per page, so that a long comment does not outweigh a short article.
    """

    n_pages: int = 1
    template: Set[Node] = frozenset()
    usual_sizes: Mapping[Node, float] = field(default_factory=dict)

    def size(self, node: Node) -> float:
        """Return the expected content length of an element, in characters."""
        return sum(self.usual_sizes.get(run, len(run.text)) for run in node.texts())


def extract_main_blocks(root: Node, evidence: HostEvidence) -> list[str]:
    """Return the main region's text blocks, preceded by the title if it lies just outside.

    If the template covers all text, the host's pages are duplicates of one article and the template
    is ignored. The main <article> is also kept if the template would remove most of it.
    """
    page = _strip_boilerplate(root, evidence) or _strip_boilerplate(
        root, HostEvidence()
    )
    if page is None:
        return []
    article = _find_main_article(page, evidence)
    parts = (
        [_find_title(page, article), article]
        if article
        else _collect_article_parts(page, evidence)
    )
    selected_runs = {run for part in parts for run in part.texts()}
    selected_runs.update(_find_templated_article_runs(root, evidence))
    return [run.text for run in root.texts() if run in selected_runs]


def get_title_and_content_runs(root: Node) -> tuple[list[Node], list[Node]]:
    """Return the title runs and all non-boilerplate runs, used to compare pages."""
    page = _strip_boilerplate(root, HostEvidence(n_pages=2)) or root
    return [
        run for title in _find_outermost_by_tag(page, "h1") for run in title.texts()
    ], list(page.texts())


def _find_main_article(page: Node, evidence: HostEvidence) -> Node | None:
    """Find the <article> with the title or much of the content, skipping teasers and replies."""
    articles = [
        node
        for node in _find_outermost_by_tag(page, "article")
        if _has_tag(node, "h1")
        or evidence.size(node) >= (1 - _MAIN_SHARE) * evidence.size(page)
    ]
    return max(
        articles,
        key=lambda node: (_has_tag(node, "h1"), evidence.size(node)),
        default=None,
    )


def _find_templated_article_runs(root: Node, evidence: HostEvidence) -> list[Node]:
    """Return the runs of the main <article> if most of its characters are marked as template."""
    markup_only = HostEvidence(evidence.n_pages)
    page = (
        _strip_boilerplate(root, markup_only)
        if evidence.template and _has_tag(root, "article")
        else None
    )
    article = page and _find_main_article(page, markup_only)
    if not article:
        return []
    runs = list(article.texts())
    template_chars = sum(len(run.text) for run in runs if run in evidence.template)
    return runs if 2 * template_chars > sum(len(run.text) for run in runs) else []


def _collect_article_parts(page: Node, evidence: HostEvidence) -> list[Node]:
    """Collect the main container, its title, the text between them and sibling lists and tables."""
    region = max(_find_outermost_by_tag(page, "main"), key=evidence.size, default=page)
    headings, supplements, sidebar_runs = [], [], set()
    while main_child := _find_main_child(region, evidence):
        index = region.children.index(main_child)
        before, after = region.children[:index], region.children[index + 1 :]
        headings += [node for node in before if node.tag == "h2"]
        if region.tag != "tr":
            supplements += _find_supplementary_blocks(after) + (
                [] if _has_tag(page, "h1") else _find_supplementary_blocks(before)
            )
        elif evidence.n_pages == 1:
            # With only one page, there is no evidence that the column left of the article varies.
            sidebar_runs.update(run for node in before for run in node.texts())
        region = main_child
    headings.append(_find_title(page, region))
    runs = list(page.texts())
    positions = {run: index for index, run in enumerate(runs)}
    *starts, stop = (positions[next(node.texts())] for node in [*headings, region])
    lead = [
        run
        for run in runs[min(starts) : stop]
        if run not in sidebar_runs and not _has_high_link_density(run)
    ]
    return [*headings, *lead, region, *supplements]


def _find_title(page: Node, region: Node) -> Node:
    """Return the page's first <h1>, or the region itself if it has one or the page has none."""
    return (
        region
        if _has_tag(region, "h1")
        else next(_find_outermost_by_tag(page, "h1"), region)
    )


def _find_supplementary_blocks(siblings: list[Node]) -> list[Node]:
    """Find the lists, tables and figures in `siblings`, plus the subheadings just before them."""
    blocks, should_include = [], False
    for node in reversed(siblings):
        should_include = _is_supplementary_block(node) and (
            should_include or any(_has_tag(node, t) for t in _SUPPLEMENTARY_TAGS)
        )
        if should_include:
            blocks.append(node)
    return blocks


def _is_supplementary_block(node: Node) -> bool:
    """Check that an element has only lists, tables, figures and subheadings, and no navigation."""
    if node.tag in _SUPPLEMENTARY_TAGS | _SUBHEADING_TAGS:
        return not _has_high_link_density(node)
    return node.tag in _CONTAINER_TAGS and all(
        map(_is_supplementary_block, node.children)
    )


def _has_high_link_density(node: Node) -> bool:
    return sum(run.linked - LINK_SHARE * len(run.text) for run in node.texts()) > 0


def _strip_boilerplate(root: Node, evidence: HostEvidence) -> Node | None:
    """Return a copy of the tree without boilerplate or template text, or None if no text is left."""

    def prune(node: Node, in_article: bool) -> Node | None:
        if node.text:
            trust_template = (
                not in_article or evidence.n_pages >= _MIN_PAGES_TO_OVERRIDE_MARKUP
            )
            return None if trust_template and node in evidence.template else node
        pruned = Node(node.tag, node.names)
        children = (
            prune(child, in_article or node.tag == "article") for child in node.children
        )
        pruned.children = [child for child in children if child]
        markers = BOILERPLATE_NAMES.intersection([node.tag, *node.names.split()])
        if not pruned.children or (
            markers and not has_main_content(pruned, markers, in_article)
        ):
            return None
        return pruned

    def has_main_content(node: Node, markers: Set[str], in_article: bool) -> bool:
        """Detect article headers and content wrappers, which can carry boilerplate markers."""
        if _has_tag(node, "main") or (in_article and markers == {"header"}):
            return True
        has_most_text = _has_tag(node, "p") and 2 * evidence.size(node) > evidence.size(
            root
        )
        return _has_tag(node, "h1") and (evidence.n_pages > 1 or has_most_text)

    return prune(root, False)


def _find_main_child(node: Node, evidence: HostEvidence) -> Node | None:
    """Return the child container to descend into, or None if the article spans its siblings."""
    candidates = [
        n
        for n in node.children
        if _has_tag(n, "h1") and len(list(_find_outermost_by_tag(n, "p"))) > 1
    ]
    main_child = max(candidates or node.children, key=evidence.size)
    siblings = [child for child in node.children if child is not main_child]
    if main_child.tag not in _CONTAINER_TAGS or any(
        n.tag in _PROSE_TAGS for n in siblings
    ):
        return None
    has_matching_sibling = any(
        (n.tag, n.names) == (main_child.tag, main_child.names) for n in siblings
    )
    if has_matching_sibling and (
        main_child.tag == "section" or not _has_tag(main_child, "h1")
    ):
        return None
    return (
        main_child
        if candidates or evidence.size(main_child) >= _MAIN_SHARE * evidence.size(node)
        else None
    )


def _find_outermost_by_tag(node: Node, tag: str) -> Iterator[Node]:
    """Yield the outermost elements with the given tag."""
    if node.tag == tag:
        yield node
    else:
        for child in node.children:
            yield from _find_outermost_by_tag(child, tag)


def _has_tag(node: Node, tag: str) -> bool:
    return any(_find_outermost_by_tag(node, tag))
