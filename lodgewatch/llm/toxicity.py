"""Score toxicity with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words regardless of topic, so neighbours over the full vocabulary would only be topically
similar. Features are therefore restricted to terms (words, and their prefixes as stems) associated with toxicity in
the labelled examples. Cosine similarity ignores magnitude, so repeated use of a word or stem is a separate term. Every
toxic example contributes its most predictive terms, however rare, so that languages and types of abuse with few labels
are still detected. Document frequencies are computed over the whole corpus.

The examples are stored in a size-bounded block-max inverted index, which is broadcast so that scoring needs no shuffle.
Neighbour votes are weighted by inverse distance and calibrated to a probability with a logistic curve fitted to the
examples' leave-one-out votes (Platt, "Probabilistic Outputs for Support Vector Machines", 1999).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    TextFunction,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    decode_strings,
    apply_text_udf,
    split_text_batches,
)
from lodgewatch.llm.block_max import BlockMaxIndex, SparseRows
from lodgewatch.llm.hashing import HashSet
from lodgewatch.llm.stages import bounded_sample, checkpoint_table
from lodgewatch.llm.words import WordHasher
from lodgewatch.operators.ranking import first_per_group

STEM_LENGTHS = (4, 5, 7)
# Added to each neighbour's distance so that an exact match has a large but finite weight.
DISTANCE_FLOOR = 0.1

# The lowest bit of a term's hash is set if the term is a word or stem used more than once.
_REPEATED_TERM_FLAG = np.uint64(1)
_RESULT_SCHEMA = "struct<score: double, evidence: array<struct<example_id: bigint, similarity: double, toxic: int>>>"


class ToxicitySettings(NamedTuple):
    """Neighbour count, feature selection thresholds and model size limits.

    A term is significant if its G statistic is at least `min_evidence` and it is at least `min_lift` times as frequent
    in toxic examples as in clean ones; the top `max_terms` are kept. A toxic example containing none of them adds its
    own most predictive terms, which are exempt from those three limits. Examples are sampled by id hash up to
    `max_examples` texts or `max_postings` postings. Model size scales with the number of postings.
    """

    neighbours: int = 15
    min_evidence: float = 15.0
    min_lift: float = 10.0
    max_terms: int = 4096
    max_examples: int = 40_000
    max_postings: int = 2_000_000


class _Examples(NamedTuple):
    """Examples with at least one vocabulary term, sorted by id. `base_rate` is the smoothed toxic rate of the rest."""

    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    base_rate: float

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted fraction of toxic neighbours, counting the base rate as a zero-similarity neighbour."""
        weights = 1 / (1 + DISTANCE_FLOOR - np.append(similarities, 0))
        return weights @ np.append(self.toxic[rows], self.base_rate) / weights.sum()


class _FittedModel(NamedTuple):
    vocabulary: np.ndarray
    idf: np.ndarray
    examples: _Examples
    neighbours: int
    curve: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model, broadcast to the executors."""

    fitted: Broadcast

    def score(self, text: Column | str) -> Column:
        """Return a struct of `score`, the probability that the whole text is toxic, and `evidence`, its neighbours.

        Evidence is sorted by descending similarity, then ascending id. A text that shares no term with any example,
        such as a null or empty one, has no evidence and gets the calibrated base rate. A model without examples always
        returns 0.5. Identical texts get identical scores.
        """
        return apply_text_udf(text, partial(_make_scorer, self.fitted), _RESULT_SCHEMA)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1). Other columns are ignored.

    Labels with a null or no matching document are dropped. Conflicting labels resolve to toxic. Identical texts are
    deduplicated, preferring a toxic label and then the lowest id, so that one text cannot dominate the vote.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sample_df = checkpoint_table(
        _sample_labelled_docs(docs, labels, settings.max_examples), "toxicity-examples"
    )
    vocabulary = _select_predictive_terms(sample_df, settings)
    idf = _inverse_document_frequencies(docs, vocabulary)

    ids, toxic, counts = _collect_example_counts(
        sample_df, vocabulary, settings.max_postings
    )
    has_terms = np.diff(counts.offsets) > 0
    vectors = _normalized_tfidf(counts._replace(offsets=np.unique(counts.offsets)), idf)
    base_rate = (toxic[~has_terms].sum() + 0.5) / ((~has_terms).sum() + 1)
    examples = _Examples(
        BlockMaxIndex.of(vectors, len(vocabulary)),
        ids[has_terms],
        toxic[has_terms],
        base_rate,
    )

    votes = np.full(len(ids), base_rate)
    votes[has_terms] = _leave_one_out_votes(examples, vectors, settings.neighbours)
    fitted = _FittedModel(
        vocabulary,
        idf,
        examples,
        settings.neighbours,
        _fit_logistic_curve(votes, toxic),
    )
    return ToxicityModel(
        docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(fitted))
    )


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sampled_labels_df = bounded_sample(
        valid_labels_df, "doc_id", size, prefer=[F.desc("toxic")]
    )
    labelled_df = docs.join(F.broadcast(sampled_labels_df), "doc_id").withColumn(
        "digest", F.xxhash64("text")
    )
    return first_per_group(labelled_df, ["digest"], [F.desc("toxic"), "doc_id"]).drop(
        "digest"
    )


def _select_predictive_terms(
    sample_df: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return sorted hashes of the terms most predictive of toxicity, overall and for each unmatched toxic example."""
    num_examples, num_toxic = sample_df.agg(
        F.count("*"), F.zeroifnull(F.sum("toxic"))
    ).first()
    num_clean = num_examples - num_toxic
    if not (num_toxic and num_clean):
        return np.empty(0, np.uint64)
    counts = sample_df.mapInArrow(
        _count_by_label, "term bigint, toxic bigint, clean bigint"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    toxic, clean = F.col("toxic"), F.col("clean")
    term_rate = (toxic + clean) / num_examples
    contingency_cells = [
        (toxic, num_toxic * term_rate),
        (num_toxic - toxic, num_toxic * (1 - term_rate)),
    ]
    contingency_cells += [
        (clean, num_clean * term_rate),
        (num_clean - clean, num_clean * (1 - term_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    meets_min_lift = toxic / num_toxic >= settings.min_lift * clean / num_clean
    signed_g = F.signum(toxic / num_toxic - clean / num_clean) * g_statistic
    scored_df = counts.filter(toxic > 0).select(
        "term", meets_min_lift.alias("lifted"), signed_g.alias("evidence")
    )
    scored_df = checkpoint_table(scored_df, "toxicity-terms")

    significant_df = scored_df.filter(
        F.col("lifted") & (F.col("evidence") >= settings.min_evidence)
    )
    top_terms = _collect_term_hashes(
        significant_df.orderBy(F.desc("evidence"), "term").limit(settings.max_terms)
    )
    unmatched_df = sample_df.filter(toxic > 0).mapInArrow(
        partial(_unmatched_terms, vocabulary=top_terms), "doc_id bigint, term bigint"
    )
    term_rank = F.rank().over(
        Window.partitionBy("doc_id").orderBy(F.desc("lifted"), F.desc("evidence"))
    )
    fallback_df = (
        unmatched_df.join(scored_df, "term")
        .withColumn("place", term_rank)
        .filter(F.col("place") == 1)
    )
    return np.union1d(
        top_terms, _collect_term_hashes(fallback_df.select("term").distinct())
    )


def _collect_term_hashes(terms_df: DataFrame) -> np.ndarray:
    return np.sort(terms_df.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _unmatched_terms(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit (doc_id, term) rows for each text that contains no vocabulary term."""
    hasher = WordHasher()
    counter = _TermCounter(vocabulary)
    for batch in split_text_batches(batches):
        unmatched = batch.filter(pa.array(np.diff(counter(batch["text"]).offsets) == 0))
        if terms_by_text := _terms_per_text(hasher, unmatched["text"]):
            ids = np.repeat(
                unmatched["doc_id"].to_numpy(),
                [len(text_terms) for text_terms in terms_by_text],
            )
            yield pa.record_batch(
                {"doc_id": ids, "term": np.concatenate(terms_by_text).view(np.int64)}
            )


def _count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in split_text_batches(batches, 4 << 20):
        terms_by_text = _terms_per_text(hasher, batch["text"])
        terms = np.concatenate(terms_by_text)
        is_toxic = np.repeat(
            batch["toxic"].to_numpy() > 0,
            [len(text_terms) for text_terms in terms_by_text],
        )
        unique_terms, total_counts = np.unique(terms, return_counts=True)
        toxic_counts = np.bincount(
            np.searchsorted(unique_terms, terms[is_toxic]), minlength=len(unique_terms)
        )
        yield pa.record_batch(
            {
                "term": unique_terms.view(np.int64),
                "toxic": toxic_counts,
                "clean": total_counts - toxic_counts,
            }
        )


def _terms_per_text(hasher: WordHasher, texts: pa.Array) -> list[np.ndarray]:
    hash_groups = hasher.words_and_stems(decode_strings(texts), STEM_LENGTHS)
    return [
        _hashes_to_terms(np.concatenate(parts))
        for parts in zip(*(hash_group.split() for hash_group in hash_groups))
    ]


def _hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes & ~_REPEATED_TERM_FLAG)
    runs = run_offsets(hashes)
    unique_hashes = hashes[runs[:-1]]
    return np.concatenate(
        [unique_hashes, unique_hashes[np.diff(runs) > 1] | _REPEATED_TERM_FLAG]
    )


class _TermCounter:
    """Counts occurrences of vocabulary terms in each text."""

    def __init__(self, vocabulary: np.ndarray):
        self._hasher = WordHasher()
        self._vocabulary = HashSet.of(vocabulary & ~_REPEATED_TERM_FLAG)
        self._least_uses = 1 + (vocabulary & _REPEATED_TERM_FLAG).astype(np.int64)

    def __call__(self, texts: pa.Array) -> SparseRows:
        text_term_keys = []
        for hash_group in self._hasher.words_and_stems(
            decode_strings(texts), STEM_LENGTHS
        ):
            positions, match_starts, match_counts = self._vocabulary.find(
                hash_group.values & ~_REPEATED_TERM_FLAG
            )
            text_indices = np.searchsorted(hash_group.offsets, positions, "right") - 1
            text_term_keys.append(
                (np.repeat(text_indices, match_counts) << 32)
                | concat_ranges(match_starts, match_counts)
            )
        text_term_keys, counts = np.unique(
            np.concatenate(text_term_keys), return_counts=True
        )
        text_indices = text_term_keys >> 32
        term_indices = text_term_keys.astype(np.int32)
        meets_min_count = counts >= self._least_uses[term_indices]
        return SparseRows(
            np.searchsorted(text_indices[meets_min_count], np.arange(len(texts) + 1)),
            term_indices[meets_min_count],
            counts[meets_min_count],
        )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per term seen, and its document count as a final sentinel term."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TermCounter(vocabulary)
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_text_batches(batches):
            totals += np.append(
                np.bincount(counter(batch["text"]).terms, minlength=len(vocabulary)),
                len(batch),
            )
        seen_terms = np.flatnonzero(totals)
        yield pa.record_batch({"term": seen_terms, "docs": totals[seen_terms]})

    totals = np.zeros(len(vocabulary) + 1)
    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "term bigint, docs bigint"
    )
    for term, total in partial_counts_df.groupBy("term").sum("docs").collect():
        totals[term] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _collect_example_counts(
    sample_df: DataFrame, vocabulary: np.ndarray, max_postings: int
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the ids, labels and term counts of the examples that fit within `max_postings`, sorted by id."""

    def make_counter() -> TextFunction:
        counter = _TermCounter(vocabulary)

        def count_terms(texts: pa.Array) -> pa.Array:
            offsets, *columns = counter(texts)
            return pa.StructArray.from_arrays(
                [list_array(offsets, column) for column in columns], ["terms", "counts"]
            )

        return count_terms

    vector = apply_text_udf(
        "text", make_counter, "struct<terms: array<int>, counts: array<bigint>>"
    )
    counts_df = sample_df.select("doc_id", "toxic", vector.alias("vector")).select(
        "doc_id", "toxic", "vector.*"
    )
    cumulative_postings = F.sum(F.size("terms")).over(
        Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("doc_id"))
    )
    table = (
        counts_df.withColumn("postings", cumulative_postings)
        .filter(F.col("postings") <= max_postings)
        .toArrow()
        .sort_by("doc_id")
    )
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    rows = SparseRows(offsets, terms.flatten().to_numpy(), counts.flatten().to_numpy())
    return table["doc_id"].to_numpy(), table["toxic"].to_numpy(), rows


def _normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    row_indices = offsets_to_parent_indices(counts.offsets)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    )


def _leave_one_out_votes(
    examples: _Examples, vectors: SparseRows, k: int
) -> list[float]:
    votes = []
    for held_out in range(len(examples.ids)):
        rows, similarities = examples.index.nearest(*vectors.row(held_out), k + 1)
        votes.append(
            examples.vote(
                rows[rows != held_out][:k], similarities[rows != held_out][:k]
            )
        )
    return votes


def _fit_logistic_curve(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope. Labels are smoothed so that separable data has a finite optimum."""
    num_positives = toxic.sum()
    targets = np.where(
        toxic > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(toxic) - num_positives + 2),
    )
    design_matrix = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    while True:
        predicted = _predict_probabilities(coefficients, votes)
        hessian = design_matrix.T * (predicted * (1 - predicted)) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (targets - predicted), rcond=1e-9
        )[0]
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return coefficients


def _predict_probabilities(coefficients: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((coefficients[0] + coefficients[1] * votes) / 2)


def _make_scorer(model: Broadcast) -> TextFunction:
    vocabulary, idf, examples, k, coefficients = cloudpickle.loads(model.value)
    counter = _TermCounter(vocabulary)

    def score(texts: pa.Array) -> pa.Array:
        vectors = _normalized_tfidf(counter(texts), idf)
        query_indices = np.flatnonzero(np.diff(vectors.offsets))
        knn_results = [
            examples.index.nearest(*vectors.row(i), k) for i in query_indices
        ]
        votes = np.full(len(texts), examples.base_rate)
        neighbour_counts = np.zeros(len(texts), np.int64)
        votes[query_indices] = [
            examples.vote(*neighbours) for neighbours in knn_results
        ]
        neighbour_counts[query_indices] = [len(rows) for rows, _ in knn_results]
        evidence = list_array(
            sizes_to_offsets(neighbour_counts), _build_evidence(examples, knn_results)
        )
        return pa.StructArray.from_arrays(
            [pa.array(_predict_probabilities(coefficients, votes)), evidence],
            ["score", "evidence"],
        )

    return score


def _build_evidence(
    examples: _Examples, knn_results: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    rows, similarities = map(
        np.concatenate, zip((np.empty(0, np.int64), np.empty(0)), *knn_results)
    )
    columns = [examples.ids[rows], similarities, examples.toxic[rows]]
    return pa.StructArray.from_arrays(
        [pa.array(column) for column in columns], ["example_id", "similarity", "toxic"]
    )
