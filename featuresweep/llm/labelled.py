"""Sample a bounded set of labelled texts for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from featuresweep.llm.columns import deterministic_uniform, text_or_empty
from featuresweep.scratch import checkpoint_to_scratch


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, labels without a document, and ids or texts with conflicting labels are
    dropped. Texts are deduplicated, and an id with multiple texts uses the first in code point order.
    """
    consistent_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    doc_labels = checkpoint_to_scratch(
        valid_labels.groupBy("doc_id")
        .agg(consistent_label)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample_key = deterministic_uniform(seed, "doc_id")
    # Pre-filter so that the top-k step does not collect ``max_rows`` ids from every partition.
    candidates = doc_labels.filter(
        sample_key < (2 * max_rows + 100) / max(doc_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return texts.groupBy("text").agg(consistent_label).dropna()
