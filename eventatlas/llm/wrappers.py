"""Extract the main text of web pages by inducing each site's template from its pages.

Each page tree of a host is aligned with the template (wrapper) and merged into it, using simple
tree matching (Yang, 1991; Zhai and Liu, 2005). Text that appears in the same slot for most distinct
articles is template text; the rest is content. Comments and adverts also vary, so they are
separated from the article by markup, link density, structure and distance from the highest-weight
slot.

Large hosts are hash-partitioned into cohorts, and each cohort induces a template from all its
pages. A task holds at most one cohort in memory at a time.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice, pairwise, takewhile
from math import fsum
from operator import attrgetter, itemgetter
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, expr, lit, lower, nvl, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema

from eventatlas.llm.batches import map_batches, runs, sanitize_utf8
from eventatlas.llm.near_copies import find_canonical_indices
from eventatlas.llm.page_tree import Node, parse_page
from eventatlas.llm.tables import load
from eventatlas.operators.lookup import LookupTable
from eventatlas.parallel import repartition_by_keys

MAX_COHORT_CHARS = 16_000_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"

# Maximum offset from a child's proportional position, which keeps alignment linear for wide nodes.
_ALIGNMENT_BAND = 12

# Minimum share and number of articles for a block within varying text to count as template text.
_CONSTANT_SHARE, _CONSTANT_PAGES = 0.9, 4

# Text with a link density above this threshold is treated as a menu.
_MENU_LINK_DENSITY = 2 / 3

# Maximum length of the byline (such as a name and date) that starts a comment or teaser.
_BYLINE_CHARS = 60

# Linked list of child matches, last first: (slot index, node index, subtree matches, previous).
type _Matches = tuple[int, int, _Matches, _Matches] | None


@dataclass(eq=False)
class _Slot:
    """A node of the template tree. `seen` holds the text blocks observed at this position."""

    tag: str
    name: str
    children: list["_Slot"] = field(default_factory=list)
    seen: set[str] = field(default_factory=set)


@dataclass
class _SlotContent:
    """A slot's text runs by article. Articles have equal weight regardless of length or copies."""

    articles: dict[int, list[Node]] = field(default_factory=dict)

    def _mean(self, metric: Callable[[Node], float]) -> float:
        return fmean(
            fmean(map(metric, versions)) for versions in self.articles.values()
        )

    @cached_property
    def blocks(self) -> Counter:
        """The number of articles that contain each block in this slot."""
        return Counter(
            block
            for versions in self.articles.values()
            for block in {block for run in versions for block in run.blocks}
        )

    @cached_property
    def is_varied(self) -> bool:
        """Whether at least half of the articles have unique text in this slot."""
        return (
            self._mean(lambda run: any(self.blocks[block] == 1 for block in run.blocks))
            >= 0.5
        )

    @cached_property
    def link_share(self) -> float:
        return self._mean(_link_density)

    @cached_property
    def weight(self) -> float:
        """The mean amount of non-link text per article, weighted towards unique blocks."""

        def block_weight(block: str) -> float:
            return len(block) * (
                10 if self.blocks[block] == 1 else 1 / self.blocks[block]
            )

        return self._mean(lambda run: fsum(map(block_weight, set(run.blocks)))) * (
            1 - self.link_share
        )

    def own_chars(self, run: Node) -> float:
        """Return the run's length, dividing each block's length by its article count."""
        return sum(len(block) / self.blocks[block] for block in run.blocks)

    def is_constant(self, block: str) -> bool:
        return self.blocks[block] >= max(
            _CONSTANT_PAGES, _CONSTANT_SHARE * len(self.articles)
        )


def _link_density(run: Node) -> float:
    return run.link_chars / run.chars


def _match_trees(slot: _Slot, node: Node) -> tuple[int, _Matches]:
    """Find the best order-preserving alignment of same-tag children by simple tree matching."""
    best = [(0, None)] * (len(node.children) + 1)
    for slot_idx, child in enumerate(slot.children):
        low, high = (
            i * len(node.children) // len(slot.children)
            for i in (slot_idx, slot_idx + 1)
        )
        low = max(low - _ALIGNMENT_BAND, 0)
        high = min(high + _ALIGNMENT_BAND, len(node.children))
        diagonal = best[low]
        for node_idx in range(low, high):
            candidates = [best[node_idx + 1], best[node_idx]]
            if child.tag == node.children[node_idx].tag:
                score, child_matches = _match_trees(child, node.children[node_idx])
                candidates.append(
                    (
                        diagonal[0] + score,
                        (slot_idx, node_idx, child_matches, diagonal[1]),
                    )
                )
            diagonal, best[node_idx + 1] = candidates[0], max(
                candidates, key=itemgetter(0)
            )
    score, matches = max(best, key=itemgetter(0))
    has_seen_text = bool(node.blocks) and node.blocks[0] in slot.seen
    return score + 1 + 2 * (slot.name == node.name) + 2 * has_seen_text, matches


def _merge_into_template(
    slot: _Slot, node: Node, matches: _Matches, slot_by_run: dict[Node, _Slot]
) -> None:
    """Merge a page node into its slot, inserting new slots in order for unmatched children."""
    if node.blocks:
        slot_by_run[node] = slot
        slot.seen.update(node.blocks)
    alignment = {}
    while matches:
        slot_idx, node_idx, child_matches, matches = matches
        alignment[node_idx] = slot_idx, child_matches
    children, num_copied = [], 0
    for node_idx, child in enumerate(node.children):
        slot_idx, child_matches = alignment.get(node_idx, (None, None))
        if slot_idx is None:
            children.append(_Slot(child.tag, child.name))
        else:
            children += slot.children[num_copied : slot_idx + 1]
            num_copied = slot_idx + 1
        _merge_into_template(children[-1], child, child_matches, slot_by_run)
    slot.children = children + slot.children[num_copied:]


def _iter_non_boilerplate_runs(node: Node, page_chars: int) -> Iterator[Node]:
    """Yield text runs, skipping boilerplate unless it wraps most text and a headline or <main>."""
    if node.blocks:
        yield node
    elif not node.is_furniture or (
        2 * node.chars > page_chars
        and any(
            descendant.has_headline or descendant.tag == "main"
            for descendant in node.walk()
        )
    ):
        for child in node.children:
            yield from _iter_non_boilerplate_runs(child, page_chars)


def _has_byline(box: Node) -> bool:
    """Check for multiple blocks, the first of which is short and not a heading or sentence."""
    first_blocks = list(
        islice(((run, block) for run in box.runs() for block in run.blocks), 2)
    )
    if len(first_blocks) < 2:
        return False
    run, block = first_blocks[0]
    is_prose = run.opens_section or run.has_headline or block.endswith((".", "!", "?"))
    return len(block) <= _BYLINE_CHARS and not is_prose


def _find_comment_runs(anchor: Node) -> set[Node]:
    """Find comment runs after the article: consecutive similar elements that each have a byline."""
    box = next(
        (box for box in anchor.ancestors() if box.tag == "article"), anchor.parent
    )
    comment_runs = set()
    while box.parent:
        remaining = box.parent.children[box.parent.children.index(box) :]
        for siblings in [
            remaining,
            *(node.children for subtree in remaining[1:] for node in subtree.walk()),
        ]:
            for (tag, _), group in groupby(siblings, attrgetter("tag", "name")):
                records = list(group)
                is_list = (
                    tag in ("article", "div", "li")
                    and len(records) > 1
                    and box not in records
                )
                if is_list and all(map(_has_byline, records)):
                    comment_runs.update(
                        run for record in records for run in record.runs()
                    )
        box = box.parent
    return comment_runs


def _find_article_container(anchor: Node, chars_by_run: Mapping[Node, float]) -> Node:
    """Return the anchor's enclosing landmark, or its smallest ancestor with most of the content."""
    ancestors = list(anchor.ancestors())
    if landmark := next((box for box in ancestors if box.is_landmark), None):
        return landmark
    subtree_chars = Counter()
    for run, chars in chars_by_run.items():
        subtree_chars.update(dict.fromkeys([run, *run.ancestors()], chars))

    def is_continuation(box: Node, sibling: Node) -> bool:
        is_similar = (sibling.tag, sibling.name) == (box.tag, box.name)
        return bool(
            sibling.blocks or (is_similar and (box.name or box.tag == "section"))
        )

    for box in ancestors[:-1]:
        siblings = [
            node
            for node in box.parent.children
            if subtree_chars[node] and node is not box
        ]
        if 3 * subtree_chars[box] >= 2 * subtree_chars[ancestors[-1]] and not any(
            is_continuation(box, s) for s in siblings
        ):
            return box
    return ancestors[-1]


def _word_bigrams(text_runs: Iterable[Node]) -> set[tuple[str, str]]:
    words = " ".join(block for run in text_runs for block in run.blocks).split()
    return set(pairwise(["", *words]))


def _article_fingerprint(anchor: Node, candidate_runs: Sequence[Node]) -> set[tuple]:
    """Return (headline, bigram) pairs for the anchor and its landmark or headline container."""
    containers = [box for box in anchor.ancestors() if box.is_landmark]
    for headline in reversed([run for run in candidate_runs if run.has_headline]):
        containers += (box for box in headline.ancestors() if box.tag != "h1")
    container_runs = {anchor, *(run for box in containers[:1] for run in box.runs())}
    article_runs = [run for run in candidate_runs if run in container_runs]
    title = tuple(run.blocks[0] for run in article_runs if run.has_headline)
    return {(title, bigram) for bigram in _word_bigrams(article_runs)}


class _SiteTemplate:
    """A template induced from one site's aligned pages, used to classify their text runs."""

    def __init__(self, trees: Sequence[Node]) -> None:
        root, self._slots = _Slot("#page", ""), {}
        for tree in trees:
            _merge_into_template(root, tree, _match_trees(root, tree)[1], self._slots)
        self._unmarked = {
            tree: list(_iter_non_boilerplate_runs(tree, tree.chars)) for tree in trees
        }
        article_ids = {tree: i for i, tree in enumerate(trees)}
        self._fillings = self._fill(article_ids)

        # Deduplicate article versions, or their shared text would look like template text.
        article_ids |= {
            tree: article_ids[canonical]
            for tree, canonical in self._first_versions().items()
        }
        self._fillings = self._fill(article_ids)
        anchors = self._anchors()
        self._majority = max(2, len({article_ids[tree] for tree in anchors}) // 2 + 1)
        self._cores = {
            run
            for run in anchors.values()
            if self._filling(run).is_varied and _link_density(run) <= _MENU_LINK_DENSITY
        }
        self._records = defaultdict(set)
        for tree, anchor in anchors.items():
            for run in _find_comment_runs(anchor):
                self._records[self._slots[run]].add(article_ids[tree])

    def _fill(self, article_ids: Mapping[Node, int]) -> dict[_Slot, _SlotContent]:
        content_by_slot = defaultdict(_SlotContent)
        for tree, article_id in article_ids.items():
            for run in tree.runs():
                content_by_slot[self._slots[run]].articles.setdefault(
                    article_id, []
                ).append(run)
        return content_by_slot

    def _filling(self, run: Node) -> _SlotContent:
        return self._fillings[self._slots[run]]

    def _standing(self, run: Node) -> tuple[bool, float]:
        return (
            any(box.is_landmark for box in run.ancestors()),
            self._filling(run).weight,
        )

    def _anchors(self) -> dict[Node, Node]:
        """Return the top-ranked run (the anchor) of each page that has non-boilerplate text."""
        pages = self._unmarked.items()
        return {
            tree: max(candidates, key=self._standing)
            for tree, candidates in pages
            if candidates
        }

    def _first_versions(self) -> dict[Node, Node]:
        """Map each page with text to the first page with the same or a near-duplicate article.

        With many versions, the anchor may be the only line that differs, so pages with the same
        headline are also compared by the text around the anchor.
        """
        anchors = self._anchors()
        trees = list(anchors)
        by_article = find_canonical_indices(
            [
                _article_fingerprint(run, self._unmarked[tree])
                for tree, run in anchors.items()
            ]
        )
        by_anchor = find_canonical_indices(
            [_word_bigrams([run]) for run in anchors.values()]
        )
        return {
            tree: trees[by_anchor[idx]]
            for tree, idx in zip(trees, by_article, strict=True)
        }

    def _content(self, run: Node) -> list[str]:
        """Return the run's non-template blocks.

        A template block must appear in this slot in most articles and, within varying text, must
        also be constant. An article's core (its top-ranked run) is never removed entirely.
        """
        slot_content = self._filling(run)
        is_core = run in self._cores
        template = {
            block
            for block in run.blocks
            if slot_content.blocks[block] >= self._majority
        }
        if is_core or not template.issuperset(run.blocks):
            template = set(filter(slot_content.is_constant, template))
        content = [block for block in run.blocks if block not in template]
        return run.blocks if is_core and not content else content

    def _is_menu(self, run: Node) -> bool:
        return (
            self._filling(run).link_share > _MENU_LINK_DENSITY
            and run not in self._cores
        )

    def _is_record(self, run: Node) -> bool:
        """Detect comments by slot, so pages with several comments help identify a single one."""
        return 2 * len(self._records[self._slots[run]]) >= len(
            self._filling(run).articles
        )

    def _article(self, tree: Node) -> list[Node]:
        """Return the article container's content runs, adding the preceding headline if needed."""
        content_runs = [run for run in self._unmarked[tree] if self._content(run)]
        body = [
            run
            for run in content_runs
            if not (self._is_menu(run) or self._is_record(run))
        ]
        body = body or [run for run in content_runs if run in self._cores]
        if not body:
            return []
        chars_by_run = {run: self._filling(run).own_chars(run) for run in body}
        container_runs = set(
            _find_article_container(max(body, key=self._standing), chars_by_run).runs()
        )
        article_runs = container_runs & {
            *body,
            *(run for run in content_runs if run.has_headline),
        }
        if not any(run.has_headline for run in article_runs):
            preceding_runs = takewhile(lambda run: run not in container_runs, body)
            article_runs.update(
                [run for run in preceding_runs if run.has_headline][-1:]
            )
        return [run for run in content_runs if run in article_runs]

    def extract(self, tree: Node) -> tuple[str, int]:
        """Return the main text and template character count of one of the aligned pages."""
        content_chars = sum(
            len(block) for run in tree.runs() for block in self._content(run)
        )
        lines = [block for run in self._article(tree) for block in self._content(run)]
        return "\n".join(lines), tree.chars - content_chars


def extract_cohort(pages: Sequence[str]) -> list[tuple[str, int]]:
    """Return the main text and template character count for each page of a single-site cohort."""
    trees = {html: parse_page(html) for html in dict.fromkeys(pages)}
    template = _SiteTemplate(list(trees.values()))
    results = {html: template.extract(tree) for html, tree in trees.items()}
    return [results[html] for html in pages]


def _split_oversized_cohort(
    batches: Iterable[pa.RecordBatch], max_pages: int
) -> Iterator[list[dict]]:
    """Yield a cohort's rows in chunks, splitting once the page or character limit is reached."""
    chunk, chars = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if chunk and (
                len(chunk) >= max_pages
                or chars >= MAX_COHORT_CHARS
                or row["host"] == ""
            ):
                yield chunk
                chunk, chars = [], 0
            chunk.append(row)
            chars += len(row["html"])
    yield chunk


def extract_main_text(pages: DataFrame, cohort_pages: int = 128) -> DataFrame:
    """Extract the main text from each row of `page_id`, `url` and `html`.

    Returns `page_id`, `url`, `text`, `n_chars` and `template_chars`. `text` holds the article's
    blocks in page order, one per line, and is empty if the HTML is null or has no article.
    `template_chars` counts the characters classified as template text.

    A page that is the only one on its host, or whose URL has no host, has no template and is
    extracted from its markup alone. Duplicate and near-duplicate articles count once in the
    template, but each gets an output row with its own text. Other columns are ignored, and the
    result does not depend on input order or partitioning.
    """
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    with_host = pages.select(
        "page_id",
        sanitize_utf8("url").alias("url"),
        nvl(sanitize_utf8("html"), lit("")).alias("html"),
        nvl(host, lit("")).alias("host"),
    )
    splits = with_host.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("splits")
    )
    with_splits = LookupTable(splits.where("splits > 1"), ["host"]).join(
        with_host, "left"
    )
    cohort = expr(
        "xxhash64(host, pmod(xxhash64(page_id, url), nvl(splits, 1))) AS cohort"
    )
    sorted_pages = repartition_by_keys(
        with_splits.select(*with_host.columns, cohort), "cohort"
    ).sortWithinPartitions("cohort", "url", "page_id", "html")

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cohort_batches in runs(batches, "cohort"):
            for chunk in _split_oversized_cohort(cohort_batches, 2 * cohort_pages):
                results = extract_cohort([row["html"] for row in chunk])
                for row, result in zip(chunk, results, strict=True):
                    row["text"], row["template_chars"] = result
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    schema = with_host.selectExpr(
        "page_id", "url", "html AS text", "0L AS template_chars"
    ).schema
    arrow_schema = to_arrow_schema(schema)
    return map_batches(sorted_pages, extract_partition, schema).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_chars"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, adverts and other boilerplate."""
    return extract_main_text(load(spark, data_dir, "pages"))
