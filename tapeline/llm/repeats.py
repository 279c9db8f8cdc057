"""Row deduplication with a fast path for inputs without duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all rows with a null id.

    The ids are checked first, so the wide rows are shuffled only if there are duplicates.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return docs_with_id.dropDuplicates(["doc_id"]).union(
        docs.filter(F.isnull("doc_id"))
    )
