"""Extract the main text of web pages using per-host wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching (Yang, "Identifying Syntactic
Differences Between Two Programs", 1991) and merged into one tree of slots. Text that is constant in
its slot is boilerplate. Among the variable slots, the region with most of the host's text is the
article; the rest is dynamic peripheral content.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count_distinct,
    greatest,
    inline,
    length,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from rimelake.llm.batches import make_arrow_udf
from rimelake.llm.columns import text_digest, extract_host, text_or_empty
from rimelake.llm.dom import FLOW_TAGS, PROSE_TAG, BlockFingerprint, Node, parse
from rimelake.llm.outlines import (
    collect_blocks,
    fingerprint_blocks,
    deserialize_outline,
    run_sizes,
    serialize_outline,
)
from rimelake.operators.joins import lookup_join
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize, release

pickle_module_by_value(__name__)

COHORT_BYTES = 4 << 20
# Long sibling lists are aligned in windows of this size to keep the cost linear.
ALIGNMENT_WINDOW_SIZE = 64
# A whole run of blocks is boilerplate if it appears on this fraction of pages, and on at least two.
TEMPLATE_THRESHOLD = 0.6
# Articles can share single lines by chance, so blocks within a variable run use stricter thresholds.
EMBEDDED_SHARE, EMBEDDED_PAGES = 0.9, 5

OUTLINE_TYPE = "struct<outline: string, text_key: bigint, runs: array<struct<key: long, chars: long>>>"
SELECTED_BLOCKS_SCHEMA = (
    "host string, outline_digest binary, positions array<int>, n_aligned int"
)

Pairs = list[tuple[int, int, "Pairs"]]


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and text length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with blank lines in document order. In addition to template boilerplate, elements marked up as
    menus, ads, forms or comments are dropped, since these also vary between pages.
    ``n_aligned`` is the number of distinct pages aligned in the page's cohort.

    Boilerplate frequencies are computed over all distinct pages of a host. To find the main region,
    page outlines are hash-partitioned into cohorts of about ``cohort_pages`` (fewer for large
    outlines) and aligned per cohort. This covers every page, uses no extra space for duplicates,
    and avoids loading an entire host into one task.

    Boilerplate is removed at any tree width and depth, but the search for the main region is
    limited to the top ``MAX_DEPTH`` levels of a page.

    Null or empty HTML produces empty text, and HTML is never truncated. Pages without a URL are
    grouped as one host. A single-page host has no template. Duplicate pages count once in the
    statistics, but every input row gets a result. Empty input produces empty output, and other
    columns are ignored.
    """
    spark = pages.sparkSession
    url = F.col("url").cast("string")
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    pages = pages.select("page_id", url, html, extract_host(url).alias("host"))
    pages = pages.withColumn("digest", text_digest(F.col("html")))

    outline = make_arrow_udf(spark, lambda: _build_page_outlines, OUTLINE_TYPE)(
        F.col("html")
    )
    page_outlines = pages.select("host", "digest", outline.alias("page"))
    page_outlines = page_outlines.select("host", "digest", "page.*")
    page_outlines = page_outlines.withColumn(
        "outline_digest", text_digest(F.col("outline"))
    )
    page_outlines = materialize(page_outlines, "outlined")
    outline_keys = ["host", "outline_digest"]
    unique_outlines = materialize(
        page_outlines.drop("digest").dropDuplicates(outline_keys), "outlines"
    )
    hosts = materialize(_build_host_templates(unique_outlines, cohort_pages), "hosts")

    cohort_outlines = lookup_join(unique_outlines.drop("runs"), hosts, ["host"])
    cohort_outlines = cohort_outlines.withColumn(
        "cohort", pmod(xxhash64("outline_digest"), F.col("cohorts"))
    )
    selected_blocks = cohort_outlines.groupBy("host", "cohort").applyInArrow(
        _align_cohort, SELECTED_BLOCKS_SCHEMA
    )
    page_digests = page_outlines.select(*outline_keys, "digest").distinct()
    selected_blocks = lookup_join(
        page_digests,
        selected_blocks,
        outline_keys,
        shaped_like=page_outlines,
        may_broadcast=False,
    )
    selected_blocks = materialize(selected_blocks.drop("outline_digest"), "choices")

    # Disable broadcasting: position arrays are much larger in memory than on disk.
    pages = lookup_join(
        pages,
        selected_blocks,
        ["host", "digest"],
        shaped_like=page_outlines,
        may_broadcast=False,
    )
    release(page_outlines, unique_outlines, hosts)
    text = make_arrow_udf(spark, lambda: _extract_selected_texts, "string")(
        F.col("html"), F.col("positions")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.withColumn("text", text).select(
        "page_id", "url", "text", n_chars, "n_aligned"
    )


def _build_page_outlines(htmls: pa.Array) -> list[tuple]:
    pages, outlines_by_html = htmls.to_pylist(), {}
    for html in set(pages):
        text_key = fingerprint_blocks(tree := parse(html))
        outlines_by_html[html] = (
            serialize_outline(tree),
            text_key,
            list(run_sizes(tree).items()),
        )
    return [outlines_by_html[html] for html in pages]


def _build_host_templates(outlines: DataFrame, cohort_pages: int) -> DataFrame:
    """Count ``cohorts`` and distinct-text ``pages`` per host, and collect its ``common`` blocks.

    Common blocks appear on over half the pages, so their number is bounded by twice the average
    block count per page.
    """
    outline_bytes = F.sum(octet_length("outline"))
    has_text = size("runs") > 0
    hosts = outlines.groupBy("host").agg(
        ceil(greatest(F.count("*") / cohort_pages, outline_bytes / COHORT_BYTES)).alias(
            "cohorts"
        ),
        count_distinct(when(has_text, F.col("text_key"))).alias("pages"),
    )
    repeated_blocks = (
        outlines.groupBy("host", "text_key")
        .agg(min_by("runs", "outline_digest").alias("runs"))
        .select("host", inline("runs"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
        .filter("count > 1")
    )
    common_blocks = (
        lookup_join(repeated_blocks, hosts, ["host"], shaped_like=outlines)
        .filter(F.col("count") >= TEMPLATE_THRESHOLD * F.col("pages"))
        .groupBy("host")
        .agg(collect_list(struct("key", "count", "chars")).alias("common"))
    )
    return hosts.join(common_blocks, "host", "left")


def _align_cohort(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by("outline")
    host_stats = HostBlockStats(pages["pages"][0].as_py(), Counter(), Counter())
    for block in pages["common"][0].as_py() or []:
        host_stats.counts[block["key"]] = block["count"]
        host_stats.run_chars[block["key"]] = block["chars"]
    trees = [deserialize_outline(outline) for outline in pages["outline"].to_pylist()]
    template = PageTemplate(trees, pages["text_key"].to_pylist(), host_stats)
    positions = pa.array(
        [template.positions(tree) for tree in trees], pa.list_(pa.int32())
    )
    n_aligned = pa.repeat(pa.scalar(template.root.pages, pa.int32()), len(trees))
    key_table = pages.select(["host", "outline_digest"])
    return key_table.append_column("positions", positions).append_column(
        "n_aligned", n_aligned
    )


def _extract_selected_texts(htmls: pa.Array, positions: pa.Array) -> list[str]:
    pages = htmls.to_pylist()
    blocks = {html: collect_blocks(parse(html)) for html in set(pages)}
    selections = zip(pages, positions.to_pylist())
    return [
        "\n\n".join(blocks[html][i] for i in indices) for html, indices in selections
    ]


def _total_chars(blocks: list[BlockFingerprint]) -> int:
    return sum(block.chars for block in blocks)


class HostBlockStats(NamedTuple):
    """A host's distinct page count, plus the page count and total run size for each block key."""

    pages: int
    counts: Counter[int]
    run_chars: Counter[int]


def _collect_block_stats(trees: list[Node], text_keys: list[int]) -> HostBlockStats:
    sizes_by_page = {
        key: sizes for key, sizes in zip(text_keys, map(run_sizes, trees)) if sizes
    }
    host_stats = HostBlockStats(len(sizes_by_page), Counter(), Counter())
    for sizes in sizes_by_page.values():
        host_stats.counts.update(sizes.keys())
        host_stats.run_chars.update(sizes)
    return host_stats


class TemplateSlot:
    """A node in a host's merged layout, tracking its page count and block keys."""

    def __init__(self, label: str) -> None:
        self.label = label
        self.pages = 0
        self.content_chars = 0
        self.children: list[TemplateSlot] = []
        self.keys: set[int] = set()


def match_trees(slot: TemplateSlot, node: Node) -> tuple[int, Pairs]:
    """Return the score and child pairs of the maximum matching that preserves order and ancestry.

    Identical text adds one to the score, which disambiguates siblings with the same label. If both
    sides have more than two windows of children, they are matched window by window from both ends.
    """
    score = 1 + bool(node.marks and node.marks[0].key in slot.keys)
    pairs = []
    if not (min_children := min(len(slot.children), len(node.children))):
        return score, pairs
    windows_per_end = (min_children - 1) // (2 * ALIGNMENT_WINDOW_SIZE)
    windows = _alignment_windows(
        len(slot.children), windows_per_end
    ), _alignment_windows(len(node.children), windows_per_end)
    for slot_window, node_window in zip(*windows):
        window_score, window_pairs = _match_children(
            slot, node, slot_window, node_window
        )
        score += window_score
        pairs += window_pairs
    return score, pairs


def _alignment_windows(count: int, windows_per_end: int) -> list[range]:
    """Split ``count`` indices into full windows at each end and one range for the middle."""
    span = windows_per_end * ALIGNMENT_WINDOW_SIZE
    bounds = [
        *range(0, span + 1, ALIGNMENT_WINDOW_SIZE),
        *range(count - span, count + 1, ALIGNMENT_WINDOW_SIZE),
    ]
    return [range(*endpoints) for endpoints in pairwise(bounds)]


def _match_children(
    slot: TemplateSlot, node: Node, slot_window: range, node_window: range
) -> tuple[int, Pairs]:
    row: list[tuple[int, Pairs]] = [(0, [])] * (len(node_window) + 1)
    for i in slot_window:
        prev_row = row
        row = row[:1]
        child_slot = slot.children[i]
        for col, j in enumerate(node_window):
            best = (
                prev_row[col + 1] if prev_row[col + 1][0] >= row[col][0] else row[col]
            )
            if child_slot.label == node.children[j].label:
                score, child_pairs = match_trees(child_slot, node.children[j])
                if prev_row[col][0] + score > best[0]:
                    best = (
                        prev_row[col][0] + score,
                        [*prev_row[col][1], (i, j, child_pairs)],
                    )
            row.append(best)
    return row[-1]


class PageTemplate:
    """The merged layout of a set of pages, with the content blocks identified in each.

    Parsed trees are assumed to cover an entire host. When passing outlines, also pass their
    ``text_keys`` and the ``host_stats`` of the host they belong to.
    """

    def __init__(
        self,
        trees: list[Node],
        text_keys: list[int] | None = None,
        host_stats: HostBlockStats | None = None,
    ) -> None:
        text_keys = text_keys or [fingerprint_blocks(tree) for tree in trees]
        self.evidence = host_stats or _collect_block_stats(trees, text_keys)
        self.root = TemplateSlot("body")
        self.slots: dict[Node, TemplateSlot] = {}
        self.content: dict[Node, list[BlockFingerprint]] = {}
        seen = set()
        for tree, key in zip(trees, text_keys):
            update_stats = key not in seen and any(tree.leaves())
            self._merge(self.root, tree, match_trees(self.root, tree)[1], update_stats)
            seen.add(key)
        for tree in trees:
            self._find_content(tree)

    def positions(self, node: Node) -> list[int]:
        """Return the positions of the content blocks in the page's main region."""
        while (main_child := self._main_child(node)) is not None:
            node = main_child
        return [block.position for block in self.content[node]]

    def article(self, tree: Node) -> list[str]:
        """Return the text of the content blocks in a parsed page's main region."""
        blocks = collect_blocks(tree)
        return [blocks[position] for position in self.positions(tree)]

    def _merge(
        self, slot: TemplateSlot, node: Node, pairs: Pairs, update_stats: bool
    ) -> None:
        """Merge the node into its slot, creating a new slot for each unmatched child."""
        self.slots[node] = slot
        if update_stats:
            slot.pages += 1
            slot.keys.update(block.key for block in node.marks)
        matched = {j: (slot.children[i], child_pairs) for i, j, child_pairs in pairs}
        position = 0
        for j, child in enumerate(node.children):
            child_slot, child_pairs = matched.get(j) or (TemplateSlot(child.label), [])
            if j not in matched:
                slot.children.insert(position, child_slot)
            position = slot.children.index(child_slot, position) + 1
            self._merge(child_slot, child, child_pairs, update_stats)

    def _find_content(self, node: Node) -> list[BlockFingerprint]:
        if node.tag == PROSE_TAG:
            blocks = self._varying(node.marks)
        else:
            blocks = [
                block for child in node.children for block in self._find_content(child)
            ]
        if not blocks and node.tag == "article" and "h1" in node.landmarks:
            # An article repeated on most pages is still content, not boilerplate.
            blocks = [block for leaf in node.leaves() for block in leaf.marks]
        self.content[node] = blocks
        self.slots[node].content_chars += _total_chars(blocks)
        return blocks

    def _varying(self, blocks: list[BlockFingerprint]) -> list[BlockFingerprint]:
        n_pages, counts, run_chars = self.evidence
        if all(
            counts[block.key] >= max(2, TEMPLATE_THRESHOLD * n_pages)
            for block in blocks
        ):
            return []
        min_pages = max(EMBEDDED_PAGES, EMBEDDED_SHARE * n_pages)
        constant_blocks = {
            block.key: block.chars for block in blocks if counts[block.key] >= min_pages
        }
        typical_run_chars = max(
            (run_chars[key] / counts[key] for key in constant_blocks), default=0
        )
        # A run that is mostly, but not entirely, constant indicates near-duplicate articles.
        if 2 * sum(constant_blocks.values()) > typical_run_chars:
            return blocks
        return [block for block in blocks if block.key not in constant_blocks]

    def _main_child(self, node: Node) -> Node | None:
        """Return the child containing the whole article, or None if no single child does."""
        children = [child for child in node.children if self.content[child]]
        if node.tag == "article" or not children:
            return None
        landmark_children = [
            child for child in children if child.landmarks & {"article", "main"}
        ]
        if len(landmark_children) == 1 and landmark_children[0].landmarks & {
            "main",
            "h1",
        }:
            return landmark_children[0]
        main = max(children, key=lambda child: self.slots[child].content_chars)
        if 2 * self.slots[main].content_chars <= self.slots[node].content_chars:
            return None
        if any(
            self._belongs_with(sibling, main)
            for sibling in children
            if sibling is not main
        ):
            return None
        return main

    def _belongs_with(self, sibling: Node, main: Node) -> bool:
        """Check whether a sibling is the main region's headline, bare prose or another section."""
        if "h1" in main.landmarks:
            return sibling.label == main.label and sibling.tag == "section"
        n_pages = self.slots[main].pages
        host_stats = self.evidence
        is_recurring = n_pages > 1 or host_stats.counts[main.group_key] >= max(
            2, TEMPLATE_THRESHOLD * host_stats.pages
        )
        is_layout = is_recurring and self.slots[sibling].pages == n_pages
        is_section = sibling.label == main.label and (
            sibling.tag == "section" or not is_layout
        )
        return (
            "h1" in sibling.landmarks
            or is_section
            or bool({sibling.tag, main.tag} & {PROSE_TAG, *FLOW_TAGS})
        )
