"""Exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Sets in the same size band hash their shingles into the same segments. Similar sets differ
by at most ``distance`` shingles, so ``distance + 1`` probes find all matches for a set. A segment's
first probe finds sets that are identical in that segment, and its second finds those that differ by
one shingle. Each set allocates its probes to the shortest posting lists in the inverted index.

Candidate pairs are never materialized. Instead, the sets on a probed posting list are grouped under
a leader, and each candidate group is verified in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rimelake.functions.columns import named, unique_column_name
from rimelake.llm.batches import make_arrow_udf
from rimelake.llm.columns import text_digest, text_or_empty
from rimelake.llm.shingle_sets import JaccardSimilarity
from rimelake.operators.components import connected_components, min_component_labels
from rimelake.operators.joins import lookup_join
from rimelake.sources.scratch import materialize, release

SUBSETS = "struct<n_shingles: bigint, bands: array<struct<distance: int, keys: array<bigint>>>>"
DELETIONS = "array<struct<segment: int, key: bigint>>"
# Lookup cost of a second probe, in posting list entries. Lists up to this length count as short.
LOOKUP_COST = 8
BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1024
SIEVE_BITS = 1 << 27
# The low bits of a block ID are flags for the kind of sets in the block.
PROBING, SETTLED, KINDS = 1, 2, 4


@dataclass(frozen=True)
class JaccardJoinResult:
    """Result of ``jaccard_join``. Exact duplicates share one node, so they are never paired.

    * ``rows``: ``doc_id``, ``digest`` and ``n_shingles`` of every input row.
    * ``nodes``: ``node``, ``digest``, minimum ``doc_id`` and ``copies`` of each text that may have
      an exact or near duplicate.
    * ``links``: the ``src`` and ``dst`` of similar nodes.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    has_every_link: bool

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the minimum ``doc_id`` in the row's connected component, or null if all
        of its IDs are null. If the join used ``every_link``, the result also includes ``n_links``,
        the number of other similar rows.
        """
        nodes = self._with_heads().withColumn("component_id", col("head.doc_id"))
        columns = [coalesce("component_id", "doc_id").alias("component_id")]
        if self.has_every_link:
            nodes = nodes.join(self._partner_counts(), "node", "left")
            n_links = coalesce("copies", lit(1)) - 1 + coalesce("partners", lit(0))
            columns.append(n_links.alias("n_links"))
        nodes = materialize(nodes.drop("node", "doc_id", "head"), "components")
        return lookup_join(self.rows, nodes, ["digest"]).select(
            "doc_id", "n_shingles", *columns
        )

    def surplus(self) -> DataFrame:
        """Return ``doc_id`` and ``digest`` for the duplicates of each component's canonical row.

        The canonical row itself is included, flagged ``is_head``, only if other rows share its ID
        and text.
        """
        canonical = materialize(self._with_heads().select("digest", "head"), "heads")
        rows = lookup_join(self.rows, canonical, ["digest"], "inner")
        is_canonical = (_dedup_sort_key() == col("head")).alias("is_head")
        counts = rows.groupBy("doc_id", "digest", is_canonical).count()
        return materialize(
            counts.filter("count > 1 OR NOT is_head").drop("count"), "surplus"
        )

    def _with_heads(self) -> DataFrame:
        nodes = self.nodes.join(connected_components(self.links), "node", "left")
        nodes = materialize(
            nodes.withColumn("component", coalesce("component", "node")), "nodes"
        )
        canonical = nodes.groupBy("component").agg(
            F.min(_dedup_sort_key()).alias("head")
        )
        return lookup_join(nodes, canonical, ["component"]).drop("component")

    def _partner_counts(self) -> DataFrame:
        symmetric_links = self.links.union(self.links.select("dst", "src")).toDF(
            "linked", "node"
        )
        neighbours = symmetric_links.join(self.nodes, "node").groupBy(
            col("linked").alias("node")
        )
        return neighbours.agg(F.sum("copies").alias("partners"))


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, every_link: bool = False
) -> JaccardJoinResult:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of ``width`` words, or the whole word sequence if it is shorter. A text that is null or
    has no words has no shingles and matches nothing. Long texts are not truncated. Each row is
    treated as a separate document regardless of its ID, and empty input returns no rows. Columns
    other than ``doc_id`` and ``text`` are ignored.

    By default, redundant links are skipped. The connected components are unchanged, and run time is
    linear in the size of a near-duplicate cluster. Set ``every_link`` to keep all links, at a cost
    that is quadratic in the cluster size.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    similarity = JaccardSimilarity(width, Fraction(threshold).limit_denominator(10**6))
    docs = docs.select(
        "doc_id",
        text_digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    rows, candidates = _screen_candidates(docs, similarity)
    texts = _distinct_texts(docs, candidates)
    index = _build_inverted_index(texts, similarity)
    members = _build_candidate_groups(index, texts)
    links = _verify_candidates(members, texts, similarity, every_link)
    release(candidates, index, members)
    return JaccardJoinResult(rows, texts.drop("text", "weight"), links, every_link)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per connected component of ``jaccard_join``, preserving all columns.

    The row with the lowest ``doc_id`` (nulls last) is kept, with ties broken by row content.
    Identical rows are deduplicated. Rows without words belong to no component and are all kept.
    """
    duplicates = jaccard_join(docs, width, threshold).surplus()
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    possible_matches, non_matches = _split_by_id_filter(docs, duplicates)
    keyed = possible_matches.withColumn(
        key_col, _row_join_key(text_digest(text_or_empty()))
    )
    duplicate_key = _row_join_key(col("digest")).alias(key_col)
    deduplicated = keyed.join(duplicates.select(duplicate_key), key_col, "anti")
    if not (tied_keys := duplicates.filter("is_head").select(duplicate_key)).isEmpty():
        content = to_json(struct(*map(named, docs.columns)))
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(content))
        tied_rows = keyed.join(tied_keys, key_col, "semi").withColumn(
            row_number_col, row_number
        )
        deduplicated = deduplicated.union(
            tied_rows.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return non_matches.union(deduplicated.drop(key_col))


def _row_join_key(digest: Column) -> Column:
    """Build a null-safe join key from ID and text digest. The ID avoids skew on duplicate texts."""
    return struct("doc_id", digest.alias("digest"))


def _split_by_id_filter(
    docs: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches for the IDs in ``wanted``.

    Only the possible matches need to be shuffled for an exact join. The filter is a fixed-size
    broadcast bitmap. If the IDs would saturate it, every document is treated as a possible match.
    """
    if wanted.count() > SIEVE_BITS // 2:
        return docs, docs.limit(0)
    bit_index = pmod(xxhash64("doc_id"), lit(SIEVE_BITS))
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap = wanted.groupBy(shiftright(bit_index, 6).alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    is_set = (col(word_col) == shiftright(bit_index, 6)) & (
        col(bits_col).bitwiseAND(mask) != 0
    )
    possible_matches, non_matches = (
        docs.join(broadcast(bitmap), is_set, how) for how in ("semi", "anti")
    )
    return possible_matches, non_matches


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "digest")


def _build_sketches(
    texts: DataFrame, similarity: JaccardSimilarity, *keep: str
) -> DataFrame:
    """Return one row of segment ``keys`` per text and ``band``. Band 0 is the text's own band."""
    subsets_udf = make_arrow_udf(
        texts.sparkSession, lambda: similarity.subsets, SUBSETS
    )
    sets = texts.select(*keep, subsets_udf(col("text")).alias("set"))
    exploded_bands = posexplode_outer("set.bands").alias("band", "entry")
    bands = sets.select(*keep, "set.n_shingles", exploded_bands)
    return bands.select(*keep, "n_shingles", "band", "entry.*").fillna({"band": 0})


def _screen_candidates(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count, and one row per text that may have exact or near duplicates.

    A set with more than ``distance`` unique subsets can direct every probe to a posting list with
    no other entries, so it has no match. This prunes most of a corpus in one aggregation, where
    frequent keys are combined map-side.
    """
    sketches = _build_sketches(docs, similarity, "doc_id", "digest")
    sketches = sketches.withColumn("sketch", monotonically_increasing_id())
    sketches = materialize(sketches, "sketches")
    posting_lists = sketches.select("sketch", explode("keys").alias("key")).groupBy(
        "key"
    )
    key_stats = posting_lists.agg(
        count("*").alias("length"), F.min("sketch").alias("sketch")
    )
    unique_key_counts = key_stats.filter("length = 1").groupBy("sketch").count()
    candidates = (
        sketches.filter("n_shingles > 0")
        .join(unique_key_counts, "sketch", "left")
        .filter(coalesce("count", lit(0)) <= col("distance"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            greatest(count_if(col("band") == 0), lit(1)).alias("copies"),
        )
    )
    candidates = materialize(candidates, "suspects")
    rows = materialize(
        sketches.filter("band = 0").select("doc_id", "digest", "n_shingles"), "rows"
    )
    release(sketches)
    return rows, candidates


def _distinct_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct candidate texts with a ``node`` ID and a ``weight`` (fraction of a block)."""
    join_key = _row_join_key(col("digest")).alias("key")
    possible_matches = _split_by_id_filter(docs, candidates)[0].select(join_key, "text")
    texts = (
        possible_matches.join(candidates.select("*", join_key), "key")
        .drop("key")
        .dropDuplicates(["digest"])
    )
    weight = greatest(octet_length("text") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS))
    texts = texts.withColumns({"node": monotonically_increasing_id(), "weight": weight})
    return materialize(texts, "texts")


def _build_inverted_index(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Index subsets and one-deletion neighbours, with both posting list lengths for each key.

    A set with more than ``distance`` subsets on short posting lists needs no second probe. It also
    shares a short list with each of its matches, which probe that list before any second probe.
    Deletions are therefore indexed only for the remaining sets.
    """
    sketches = _build_sketches(texts, similarity, "node").withColumn(
        "segments", size("keys")
    )
    subsets = sketches.select(
        "node",
        "band",
        "distance",
        "segments",
        posexplode("keys").alias("segment", "key"),
    )
    subsets = materialize(subsets, "subsets")
    frequent_keys = (
        subsets.groupBy("key").count().filter(col("count") > LOOKUP_COST).select("key")
    )
    frequent_keys = materialize(frequent_keys, "long-lists")
    nodes_to_expand = (
        subsets.join(frequent_keys, "key", "semi")
        .groupBy("node", "band", "distance", "segments")
        .count()
        .filter("segments - count <= distance")
    )
    deletions_udf = make_arrow_udf(
        texts.sparkSession, lambda: similarity.deletions, DELETIONS
    )
    deletions = texts.join(nodes_to_expand, "node").select(
        "node",
        "band",
        "distance",
        deletions_udf(col("text"), col("band")).alias("entries"),
    )
    deletions = deletions.select("node", "band", "distance", inline("entries"))
    deletions = materialize(deletions, "deletions")

    subset_entries = subsets.drop("segments").withColumn("deleted", lit(False))
    entries = subset_entries.unionByName(deletions.withColumn("deleted", lit(True)))
    lengths = entries.groupBy("key").agg(
        count_if(~col("deleted")).alias("n_subsets"),
        count_if("deleted").alias("n_deletions"),
    )
    lengths = materialize(
        lengths.filter("n_subsets > 0 AND n_subsets + n_deletions > 1"), "lengths"
    )
    index = lookup_join(entries, lengths, ["key"]).filter(
        "n_subsets IS NOT NULL OR NOT deleted"
    )
    index = materialize(index.fillna({"n_subsets": 1, "n_deletions": 0}), "index")
    release(subsets, frequent_keys, deletions, lengths)
    return index


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Select the ``distance + 1`` cheapest probes for each set.

    Returns each posting ``list`` to read, with the set's total probe cost as ``load``. A key
    identifies its subset list, and its bitwise complement identifies its deletion list. A segment's
    second probe always costs more than its first, so it is never selected without the first.
    """
    key = col("key")
    is_deletion = col("deleted")
    n_other_subsets = col("n_subsets") - 1
    first_probe = struct(
        F.max(when(~is_deletion, n_other_subsets)).alias("cost"),
        collect_list(when(~is_deletion & (n_other_subsets > 0), key)).alias("lists"),
    )
    entries_read = when(is_deletion, col("n_subsets")).otherwise(
        n_other_subsets + col("n_deletions")
    )
    neighbour_list_id = when(is_deletion, key).when(
        col("n_deletions") > 0, bitwise_not(key)
    )
    second_probe = struct(
        (F.sum(entries_read) + LOOKUP_COST).alias("cost"),
        collect_list(neighbour_list_id).alias("lists"),
    )
    segments = (
        index.filter("band = 0")
        .repartition("node")
        .groupBy("node", "distance", "segment")
    )
    probes = segments.agg(array(first_probe, second_probe).alias("probes"))
    node_window = Window.partitionBy("node")
    return (
        probes.select("node", "distance", "segment", inline("probes"))
        .withColumn(
            "place", F.row_number().over(node_window.orderBy("cost", "segment"))
        )
        .filter("place <= distance + 1")
        .withColumn("load", F.sum("cost").over(node_window))
        .select("node", "load", explode("lists").alias("list"))
    )


def _build_candidate_groups(index: DataFrame, texts: DataFrame) -> DataFrame:
    """Group nodes by ``leader`` so that every candidate pair shares at least one group.

    A posting list's leader is the probing node with the highest load, which tends to be central in
    a near-duplicate cluster. Each leader's lists are then reassigned to the highest-load leader
    among the groups it belongs to, so a cluster is verified once rather than once per leader.
    Reassignment is limited to one hop to stop chains of weak matches from merging into one group.
    """
    probes = materialize(_allocate_probes(index), "probes")
    leaders = probes.groupBy("list").agg(F.max(struct("load", "node")).alias("head"))
    leaders = materialize(leaders, "leaders")
    list_id = when(col("deleted"), bitwise_not("key")).otherwise(col("key"))
    postings = index.filter("n_subsets + n_deletions > 1").select(
        "node", list_id, lit(False)
    )
    list_members = probes.select("node", "list", lit(True).alias("probing")).union(
        postings
    )
    is_probing = F.max("probing").alias("probing")
    initial_members = lookup_join(list_members, leaders, ["list"], "inner").groupBy(
        "head", "node"
    )
    initial_members = materialize(initial_members.agg(is_probing), "followers")

    best_leaders = (
        initial_members.groupBy("node")
        .agg(F.max("head")["node"])
        .toDF("head", "leader")
    )
    reassigned = lookup_join(
        initial_members.withColumn("head", col("head.node")), best_leaders, ["head"]
    )
    leader_entry = struct(col("leader").alias("node"), lit(False).alias("probing"))
    members = (
        reassigned.select(
            "leader", inline(array(struct("node", "probing"), leader_entry))
        )
        .groupBy("leader", "node")
        .agg(is_probing)
        .join(texts.select("node", "weight"), "node")
    )
    members = materialize(members, "members")
    release(probes, leaders, initial_members)
    return members


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    every_link: bool,
) -> DataFrame:
    """Compare the texts within each candidate group and return the links between similar nodes.

    Each block is first verified together with its leader. Blocks of a large group are then compared
    pairwise, unless neither has a probing node or both are known to be connected to the leader.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        leader = tile["leader"][0].as_py()
        order = np.lexsort((nodes, nodes != leader))
        left, right = similarity.links(tile["text"].take(order).combine_chunks())
        if not every_link:
            roots = min_component_labels(left, right, len(nodes))
            right = np.flatnonzero(roots != np.arange(len(nodes)))
            left = roots[right]
        endpoints = {"src": nodes[order][left], "dst": nodes[order][right]}
        return pa.table({"leader": np.full(len(left), leader), **endpoints})

    def find_links(tiles: DataFrame) -> DataFrame:
        tiles = tiles.join(texts.select("node", "text"), "node").groupBy(
            "leader", "tile"
        )
        links = tiles.applyInArrow(verify_tile, "leader bigint, src bigint, dst bigint")
        return materialize(links, "links")

    block_counts = members.groupBy("leader").agg(ceil(F.sum("weight")).alias("blocks"))
    large_groups = materialize(
        block_counts.filter("blocks > 1"), "large-neighbourhoods"
    )
    members = lookup_join(members, large_groups, ["leader"]).fillna({"blocks": 1})
    block_id = pmod(xxhash64("node"), col("blocks"))
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    tiles = when(col("node") == col("leader"), all_block_ids).otherwise(array(block_id))
    links = find_links(members.select("leader", "node", explode(tiles).alias("tile")))
    if not large_groups.isEmpty():
        linked_to_leader = links.filter(
            (col("src") == col("leader")) & lit(not every_link)
        )
        linked_to_leader = linked_to_leader.select("leader", col("dst").alias("node"))
        non_leaders = members.filter("blocks > 1 AND node != leader")
        links = links.union(
            find_links(_assign_block_pairs(non_leaders, linked_to_leader))
        )
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return links.select(endpoints).distinct()


def _assign_block_pairs(members: DataFrame, linked_to_leader: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks) where it may produce a new link."""
    members = members.join(
        linked_to_leader.withColumn("kind", lit(SETTLED)), ["leader", "node"], "left"
    )
    kind = coalesce("kind", lit(0)) + PROBING * col("probing").cast("int")
    members = materialize(
        members.select("leader", "node", "weight", kind.alias("kind")), "kinds"
    )
    block_counts = members.groupBy("leader", "kind").agg(
        ceil(F.sum("weight")).alias("blocks")
    )
    block_counts = materialize(block_counts, "blocks")
    block_id = pmod(xxhash64("node"), col("blocks")) * KINDS + col("kind")
    members = lookup_join(members, block_counts, ["leader", "kind"]).withColumn(
        "own", block_id
    )
    all_block_ids = sequence("kind", col("blocks") * KINDS - 1, lit(KINDS))
    other_blocks = block_counts.select("leader", explode(all_block_ids).alias("other"))
    return (
        lookup_join(members, other_blocks, ["leader"], "inner", may_broadcast=False)
        .filter(f"((own | other) & {PROBING}) > 0 AND (own & other & {SETTLED}) = 0")
        .select("leader", "node", sort_array(array("own", "other")).alias("tile"))
    )
