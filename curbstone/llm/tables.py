"""The corpus tables and their declared schemas."""

from curbstone.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

LABELS = Table(
    "labels", "doc_id bigint, quality bigint, toxic bigint", optional=("quality",)
)

CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
