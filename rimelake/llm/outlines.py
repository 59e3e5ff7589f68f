"""Page outlines: DOM trees with text blocks replaced by fingerprints to avoid shuffling text."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from itertools import count

from rimelake.llm.dom import BlockFingerprint, Node
from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)


def collect_blocks(tree: Node) -> list[str]:
    """Return the page's text blocks in document order."""
    return [block for leaf in tree.leaves() for block in leaf.blocks]


def fingerprint_blocks(tree: Node) -> int:
    """Fingerprint each block in place and return a hash of the page's full text.

    A block's key is a hash of its text and its label path from the root. An alignment slot only
    holds nodes with the same label path, so keys are consistent whichever pages are aligned.
    """
    positions = count()

    def visit(node: Node, parent_hash: int) -> None:
        path_hash = _key(f"{parent_hash} {node.label}")
        node.marks = [
            BlockFingerprint(_key(f"{path_hash} {b}"), len(b), next(positions))
            for b in node.blocks
        ]
        label_counts = Counter(child.label for child in node.children)
        for child in node.children:
            if label_counts[child.label] > 1:
                child.group_key = _key(
                    f"{path_hash}/{label_counts[child.label]} {child.label}"
                )
            visit(child, path_hash)

    visit(tree, 0)
    return _key("\n".join(collect_blocks(tree)))


def run_sizes(tree: Node) -> dict[int, int]:
    """Map each block key to the total character count of its node's blocks, and group keys to 0."""
    sizes = dict.fromkeys(
        (fingerprint.key for fingerprint in tree.marks),
        sum(fingerprint.chars for fingerprint in tree.marks),
    )
    for child in tree.children:
        sizes |= run_sizes(child)
    if sizes and tree.group_key:
        sizes[tree.group_key] = 0
    return sizes


def serialize_outline(tree: Node) -> str:
    """Serialize a fingerprinted tree to JSON. Equal trees produce identical output."""

    def encode_node(node: Node) -> list:
        children = [encode_node(child) for child in node.children]
        return [
            node.tag,
            node.label,
            node.group_key,
            sorted(node.landmarks),
            node.marks,
            children,
        ]

    return json.dumps(encode_node(tree), separators=(",", ":"))


def deserialize_outline(outline: str) -> Node:
    """Deserialize a JSON outline into a tree with fingerprints but no text blocks."""

    def decode_node(
        tag: str,
        label: str,
        group_key: int,
        landmarks: list,
        fingerprints: list,
        children: list,
    ) -> Node:
        node = Node(tag, label)
        node.landmarks, node.marks = set(landmarks), [
            BlockFingerprint(*fields) for fields in fingerprints
        ]
        node.group_key, node.children = group_key, [
            decode_node(*child) for child in children
        ]
        return node

    return decode_node(*json.loads(outline))


def _key(text: str) -> int:
    digest = hashlib.blake2b(text.encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)
