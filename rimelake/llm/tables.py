"""Definitions of the corpus tables stored in a data directory."""

from rimelake.sources.lake import LakeTable

DOCUMENTS = LakeTable(
    "documents", "doc_id bigint, text string, lang string, source string"
)
PAGES = LakeTable("pages", "page_id bigint, url string, html string")
# Evaluation items that must be excluded from training data. ``item_id`` may be of any type.
BENCHMARK = LakeTable("benchmark", "text string")
# Labels for a subset of documents: ``quality`` is 1 for high quality and 0 for low quality.
LABELS = LakeTable("labels", "doc_id bigint")
