"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text, pre-aggregating within each task before a single shuffle. The model
is a log-probability matrix with one row per hashed feature and one column per language, so its size is independent of
the corpus size. It is broadcast, and each batch of texts is scored by multiplying a sparse count matrix by it.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    TextFunction,
    offsets_to_parent_indices,
    run_offsets,
    decode_strings,
    apply_text_udf,
    slice_texts_by_size,
)
from lodgewatch.llm.hashing import minhash_multipliers
from lodgewatch.llm.words import BLOCK_CHARS, fold_case, build_case_fold_table, joined

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_HASH_BITS = 16
NUM_FEATURES = 1 << FEATURE_HASH_BITS
# Limits the broadcast matrix to 64 MB.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding alphabetically sorted languages, their log priors and feature log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, text_col: Column | str) -> Column:
        """Return a struct with the most likely language of the full text (`lang`) and its posterior (`score`).

        Returns 'und' with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties are broken alphabetically.
        """
        scorer_factory = partial(
            _make_scorer, self.languages, self.log_priors, self.log_probabilities
        )
        return apply_text_udf(
            text_col, scorer_factory, "struct<lang: string, score: double>"
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on all rows with non-null `text` and `lang`. Rows are not deduplicated.

    `smoothing` is the pseudocount added to every feature of the language with the least text, scaled proportionally for
    the others. This makes an unseen n-gram equally likely in every language, regardless of class imbalance.
    """
    labelled_docs = docs.select("lang", "text").dropna()
    language_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    languages = tuple(row.lang for row in language_counts)

    partial_counts = labelled_docs.mapInArrow(
        partial(_count_ngrams, languages=languages),
        "language int, slot int, count bigint",
    )
    totals = (
        partial_counts.groupBy("language", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((NUM_FEATURES, len(languages)))
    counts[totals["slot"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    ngram_totals = counts.sum(axis=0)
    trained_indices = np.flatnonzero(ngram_totals)
    frequencies = counts[:, trained_indices] / ngram_totals[
        trained_indices
    ] + smoothing / ngram_totals[trained_indices].min(initial=np.inf)
    doc_counts = np.array([row["count"] for row in language_counts])[trained_indices]
    return LanguageModel(
        tuple(languages[index] for index in trained_indices),
        np.log(doc_counts / doc_counts.sum()),
        docs.sparkSession.sparkContext.broadcast(
            np.log(frequencies / frequencies.sum(axis=0)).astype(np.float32, order="C")
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is classified as one of `languages` with a score of at least `min_score`.

    All columns are preserved, and `languages` defaults to every language the model knows. If the model had no training
    data and `languages` is not set, only texts without letters are dropped.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    predictions = docs.select(
        F.struct("*").alias("row"), model.predict("text").alias("found")
    )
    return predictions.filter(
        F.col("found.lang").isin(allowed_languages)
        & (F.col("found.score") >= min_score)
    ).select("row.*")


def _ngram_blocks(
    texts: Sequence[str], case_fold_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature indices) per block for each word's character n-grams, including boundary markers."""
    text, offsets = joined(texts)
    multipliers = minhash_multipliers(MAX_NGRAM_LENGTH)
    for start in range(0, len(text), BLOCK_CHARS):
        size = min(BLOCK_CHARS, len(text) - start)
        text_indices = offsets_to_parent_indices(np.clip(offsets, start, start + size))
        previous_char = text[start - 1] if start else " "
        codes = fold_case(
            previous_char
            + text[start : start + size + MAX_NGRAM_LENGTH].ljust(
                size + MAX_NGRAM_LENGTH
            ),
            case_fold_table,
        )
        hashes = codes[:size] * multipliers[0]
        in_word = codes[:size] != 0
        ngrams = [(text_indices[in_word], hashes[in_word])]
        for char_offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                (hashes >> 15) ^ hashes ^ codes[char_offset : char_offset + size]
            ) * multipliers[char_offset]
            in_word = (
                in_word | (codes[1 : size + 1] != 0)
                if char_offset == 1
                else in_word & (codes[char_offset - 1 :][:size] != 0)
            )
            ngrams.append((text_indices[in_word], hashes[in_word]))
        text_indices, hashes = map(np.concatenate, zip(*ngrams))
        yield text_indices, hashes >> (32 - FEATURE_HASH_BITS)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    case_fold_table = build_case_fold_table(digits=False)
    counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_FEATURES, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in slice_texts_by_size(texts):
                for _, feature_indices in _ngram_blocks(
                    decode_strings(texts[text_slice]), case_fold_table
                ):
                    counts[languages.index(language.as_py())] += np.bincount(
                        feature_indices, minlength=NUM_FEATURES
                    )
    for language, feature_counts in counts.items():
        feature_indices = np.flatnonzero(feature_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(feature_indices, language),
                "slot": feature_indices,
                "count": feature_counts[feature_indices],
            }
        )


def _make_scorer(
    languages: Sequence[str], log_priors: np.ndarray, log_probabilities: Broadcast
) -> TextFunction:
    case_fold_table = build_case_fold_table(digits=False)
    log_prob_matrix = log_probabilities.value
    labels = pa.array([*languages, UNDETERMINED], pa.string())

    def score_batch(column: pa.Array) -> pa.Array:
        texts = decode_strings(column)
        log_likelihoods = np.tile(log_priors, (len(texts), 1))
        for text_indices, feature_indices in _ngram_blocks(texts, case_fold_table):
            flat_indices = np.sort(
                (text_indices << FEATURE_HASH_BITS) | feature_indices
            )
            offsets = run_offsets(flat_indices)
            flat_indices = flat_indices[offsets[:-1]]
            counts = np.diff(offsets).astype(np.float64)
            row_starts = run_offsets(flat_indices >> FEATURE_HASH_BITS)[:-1]
            weighted_log_probs = (
                log_prob_matrix.take(flat_indices & (NUM_FEATURES - 1), axis=0)
                * counts[:, None]
            )
            log_likelihoods[
                flat_indices[row_starts] >> FEATURE_HASH_BITS
            ] += np.add.reduceat(weighted_log_probs, row_starts)

        label_indices = np.full(len(texts), len(languages))
        posterior = np.zeros(len(texts))
        if languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts], bool
            )
            log_likelihoods = log_likelihoods[has_letters]
            label_indices[has_letters] = log_likelihoods.argmax(axis=1)
            posterior[has_letters] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(posterior)], ["lang", "score"]
        )

    return score_batch
