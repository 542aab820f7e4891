"""Schema definitions for the corpus tables."""

from pulseloom.sources.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
# The Parquet reader widens floats to doubles, so either type loads without loss of precision.
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
