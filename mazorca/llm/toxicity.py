"""Score texts for toxicity with a factorization machine over hashed words and word stems.

The model learns both individual term weights and pairwise interactions, such as an insult
co-occurring with the name of a group. It is trained on a bounded sample of the labelled documents,
which also bounds the model size, and then scores any number of texts without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from mazorca.llm.factorization import FactorizationMachine, FitSettings, TermSets
from mazorca.llm.ragged import to_list_array, find_run_boundaries
from mazorca.llm.tasks import make_batched_udf, sanitize_text
from mazorca.llm.words import ALPHANUMERIC_TABLE, Words, hash_spans, mix64
from mazorca.operators.joins import broadcast_if_small
from mazorca.scratch import stage

THRESHOLD = 0.5

# Word prefixes serve as stems, so the model generalizes to word forms not seen in training.
_STEM_BYTES = (4, 5, 6)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_terms: int = 16_000_000,
    settings: FitSettings = FitSettings(),
) -> FactorizationMachine:
    """Train a toxicity model from ``labels``, which maps ``doc_id`` to a ``toxic`` label of 0 or 1.

    The training set is sampled by id hash and has at most ``max_examples`` untruncated texts and
    ``max_terms`` terms in total, with half of each limit per class. Null or invalid labels and null
    ids are ignored, conflicting labels resolve to 1, and duplicate rows count once. Features are
    derived from the text only.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    negatives, positives = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(negatives.union(positives), max_examples)

    def term_hashes(texts: pa.Array) -> pa.Array:
        term_sets = hash_terms(texts)
        return to_list_array(term_sets.terms, term_sets.counts)

    terms = make_batched_udf(docs.sparkSession, term_hashes, "array<int>")(
        sanitize_text("text")
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sort_key = xxhash64("doc_id", "text").alias("turn")
    sample = stage(labelled.select("toxic", sort_key, terms.alias("terms")))
    terms_by_class = [
        _collect_terms(
            sample.filter(col("toxic") == label), max_examples // 2, max_terms // 2
        )
        for label in (0, 1)
    ]
    all_terms = pa.concat_arrays(terms_by_class)
    examples = TermSets(
        all_terms.flatten().to_numpy(), all_terms.value_lengths().to_numpy()
    )
    return FactorizationMachine.fit(
        examples, np.repeat([0, 1], [*map(len, terms_by_class)]), settings
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` from 0 to 1. Null texts and texts without words get the baseline score."""
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(_score_column(docs, model) < threshold)


def hash_terms(texts: pa.Array) -> TermSets:
    """Return 32-bit hashes of the distinct lowercased words and stems in each untruncated text."""
    words = Words(texts, ALPHANUMERIC_TABLE)
    text_index_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << 32, words.counts
    )
    keys = [text_index_bits | words.hashes >> 32]
    for stem_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > stem_bytes)
        stem_hashes = hash_spans(
            words.data, words.starts[long_words], np.full(len(long_words), stem_bytes)
        )
        keys.append(text_index_bits[long_words] | mix64(stem_hashes) >> 32)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[find_run_boundaries(sorted_keys)[:-1]].view(np.int64)
    return TermSets(
        distinct_keys.astype(np.int32),
        np.bincount(distinct_keys >> 32, minlength=len(texts)),
    )


def _score_column(docs: DataFrame, model: FactorizationMachine) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(hash_terms(texts)))

    return make_batched_udf(docs.sparkSession, toxicity, "double")(
        sanitize_text("text")
    )


def _collect_terms(
    sample: DataFrame, max_examples: int, max_terms: int
) -> pa.ListArray:
    term_counts = sample.select("turn", size("terms").alias("size")).distinct()
    candidates = term_counts.orderBy("turn").limit(max_examples).toArrow()
    sort_keys = candidates["turn"].to_numpy()[
        candidates["size"].to_numpy().cumsum() <= max_terms
    ]
    within_limit = (
        sample.filter(col("turn") <= int(sort_keys[-1]))
        if len(sort_keys)
        else sample.limit(0)
    )
    rows = within_limit.dropDuplicates(["turn"]).toArrow().sort_by("turn")
    return rows["terms"].combine_chunks()
