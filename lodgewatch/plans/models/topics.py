"""Topic modeling of guest comments with latent Dirichlet allocation (LDA), treating each comment as a document.

The model is a DataFrame of word-topic counts, so the vocabulary size is not capped. Each iteration computes every
document's expected word-topic counts and sums them into the next model (variational EM; Blei, Ng and Jordan, "Latent
Dirichlet Allocation", 2003).

The tokenized documents are materialized once and read in place. Counts for a bounded number of common words are
broadcast, and counts for all other words are joined to the documents that contain them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.ranking import top_per_group
from lodgewatch.operators.skew import repartition_evenly
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

NUM_TOPICS = 10
KEYWORDS_PER_TOPIC = 8
STOP_WORD_LANGUAGES = ("english", "spanish", "french", "german", "russian")

# Training stops when an iteration improves the per-token log-likelihood by less than this.
TOLERANCE = 0.02
# Number of updates to each document's topic distribution within one E-step.
E_STEP_ITERATIONS = 12

# Maximum number of words whose topic counts are broadcast (about 10 MB). Does not affect the result.
MAX_COMMON_WORDS = 100_000
# Approximate number of tokens that a task processes at a time.
WORDS_PER_BATCH = 50_000

# Chinese has no spaces, so each of its characters counts as a word.
_WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{M}&&[^\p{IsHan}]]++"


class _TopicModel(NamedTuple):
    """Word-topic counts (`words`), per-topic `totals` and the previous iteration's per-token log-likelihood (`fit`)."""

    words: DataFrame
    totals: np.ndarray
    fit: float


class _Corpus(NamedTuple):
    """Tokenized documents, split by whether they contain rare words.

    `words` is the full vocabulary and `common` is its broadcast subset. `plain` documents contain only common words,
    `mixed` documents contain at least one rare word, and `rare` holds the distinct (document, rare word) pairs.
    """

    words: DataFrame
    common: DataFrame
    plain: DataFrame
    mixed: DataFrame | None = None
    rare: DataFrame | None = None


class _DocumentBatch(NamedTuple):
    """A batch of documents (`texts`) with its `vocabulary` and sparse document-term matrix.

    The NumPy arrays have one entry per distinct (document, word) pair: the document index (`text`), the vocabulary
    index (`word`), the term frequency (`uses`) and the word's probability under each topic (`likelihood`).
    """

    texts: pa.RecordBatch
    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray
    uses: np.ndarray
    likelihood: np.ndarray


def extract_listing_topics(
    comments: DataFrame,
    topics: int = NUM_TOPICS,
    tolerance: float = TOLERANCE,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Fit LDA on the typed comments and return the `keywords` and mean `share` per listing and `topic`.

    A listing's shares sum to 1. The `comments` column counts comments with at least one word that is not a stop word.
    Listings with no such comments fall back to the corpus-wide topic distribution.
    """
    documents = materialize(
        comments.select("listing_id", "comments", F.xxhash64("comments").alias("text")),
        "comments",
    )
    corpus = _build_corpus(documents, common_words)
    model = _train(corpus, topics, tolerance)

    doc_topics = _map_corpus(
        corpus, model, _compute_document_topics, "text bigint, mix array<double>"
    )
    by_listing = join_lookup(
        documents.drop("comments"), doc_topics, ["text"], "left"
    ).groupBy("listing_id")
    corpus_shares = ((model.totals + 1) / (model.totals + 1).sum()).tolist()
    shares = F.array(
        *(
            F.coalesce(F.avg(F.col("mix")[i]), F.lit(corpus_shares[i]))
            for i in range(topics)
        )
    )
    listing_shares = by_listing.agg(
        F.count("mix").alias("comments"), shares.alias("shares")
    )
    return listing_shares.select("*", F.posexplode("shares")).select(
        "listing_id",
        F.expr("pos + 1 AS topic"),
        _topic_keywords(model)[F.col("pos")].alias("keywords"),
        "comments",
        F.col("col").alias("share"),
    )


def _build_bags_of_words(documents: DataFrame) -> DataFrame:
    """Deduplicate and tokenize documents, removing stop words and recording each document's number of `copies`."""
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    deduplicated = repartition_evenly(
        documents.groupBy("text", "comments").agg(F.count("*").alias("copies"))
    )
    normalized_text = F.regexp_replace(F.lower("comments"), "<br ?/?>", " ")
    tokenized = deduplicated.withColumn(
        "words", F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0)
    )
    stop_words_sql = ", ".join(f"'{word}'" for word in stop_words if word.isalpha())
    return tokenized.selectExpr(
        "text",
        "copies",
        f"filter(words, word -> word NOT IN ({stop_words_sql})) AS words",
    )


def _build_corpus(documents: DataFrame, common_words: int) -> _Corpus:
    bags = materialize(_build_bags_of_words(documents), "word-bags").filter(
        "size(words) > 0"
    )
    tokens = bags.select("text", F.explode("words").alias("word"))
    vocabulary = materialize(tokens.groupBy("word").count(), "vocabulary")
    if vocabulary.count() <= common_words:
        return _Corpus(vocabulary, vocabulary, bags)
    common_vocab = materialize(
        vocabulary.orderBy(F.desc("count"), "word").limit(common_words), "common-words"
    )
    rare_pairs = materialize(
        tokens.join(F.broadcast(common_vocab), "word", "anti").distinct(), "rare-uses"
    )
    common_docs, mixed_docs = (
        materialize(bags.join(rare_pairs, "text", how), "word-bags")
        for how in ("anti", "semi")
    )
    return _Corpus(vocabulary, common_vocab, common_docs, mixed_docs, rare_pairs)


def _train(corpus: _Corpus, topics: int, tolerance: float) -> _TopicModel:
    def materialize_model(word_counts: DataFrame) -> _TopicModel:
        word_counts = materialize(word_counts, "topic-words")
        log_likelihood, *totals = (
            word_counts.agg(F.sum("fit"), *topic_sums).fillna(0).first()
        )
        return _TopicModel(
            word_counts, np.array(totals), log_likelihood / max(sum(totals), 1)
        )

    topic_sums = [F.sum(F.col("usage")[i]).alias(f"topic_{i}") for i in range(topics)]
    initial_counts = F.array(
        *(F.expr(f"exp(pmod(xxhash64(word, {i}), 1000) / 500D)") for i in range(topics))
    )
    model = materialize_model(
        corpus.words.select("word").withColumns(
            {"usage": initial_counts, "fit": F.lit(float("-inf"))}
        )
    )
    while True:
        by_word = _map_corpus(
            corpus,
            model,
            _compute_word_topic_counts,
            "word string, usage array<double>, fit double",
        ).groupBy("word")
        previous_model = model
        model = materialize_model(
            by_word.agg(F.array(*topic_sums).alias("usage"), F.sum("fit").alias("fit"))
        )
        if model.fit - previous_model.fit < tolerance:
            return model


def _map_corpus(
    corpus: _Corpus,
    model: _TopicModel,
    rows: Callable[[_DocumentBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Attach the model's word-topic counts to the documents and apply the `rows` function to each document batch."""
    documents = corpus.plain.withColumn(
        "rare", F.lit(None).cast("array<struct<word: string, usage: array<double>>>")
    )
    if corpus.rare is not None:
        by_document = corpus.rare.join(model.words, "word").groupBy("text")
        rare_counts = by_document.agg(
            F.collect_list(F.struct("word", "usage")).alias("rare")
        )
        documents = documents.unionByName(corpus.mixed.join(rare_counts, "text"))
    common = (
        model.words.join(F.broadcast(corpus.common), "word", "semi")
        .select("word", "usage")
        .toArrow()
    )
    common = documents.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in common.columns]
    )
    return documents.mapInArrow(
        partial(_map_document_batches, rows=rows, common=common, totals=model.totals),
        schema,
    )


def _map_document_batches(
    batches: Iterable[pa.RecordBatch],
    rows: Callable[[_DocumentBatch], pa.RecordBatch],
    common: Broadcast,
    totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(batch["words"].value_lengths().to_numpy()) // WORDS_PER_BATCH
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield rows(_build_document_batch(batch[start:stop], *common.value, totals))


def _build_document_batch(
    documents: pa.RecordBatch,
    common_words: pa.Array,
    common_counts: pa.Array,
    totals: np.ndarray,
) -> _DocumentBatch:
    tokens = documents["words"].flatten()
    rare_words, rare_counts = documents["rare"].flatten().flatten()
    vocabulary = pa.concat_arrays([common_words.cast(tokens.type), rare_words])
    word_topic_counts = np.concatenate(
        [part.flatten().to_numpy() for part in (common_counts, rare_counts)]
    ).reshape(-1, len(totals))
    doc_idx = np.repeat(
        np.arange(len(documents)), documents["words"].value_lengths().to_numpy()
    )
    pair_keys, term_counts = np.unique(
        doc_idx * len(vocabulary) + pc.index_in(tokens, vocabulary).to_numpy(),
        return_counts=True,
    )
    doc_idx, word_idx = np.divmod(pair_keys, len(vocabulary))
    return _DocumentBatch(
        documents,
        vocabulary,
        doc_idx,
        word_idx,
        term_counts,
        word_topic_counts[word_idx] / np.maximum(totals, 1e-100),
    )


def _run_e_step(step: _DocumentBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document-topic distributions, plus expected topic counts and log-likelihood per (document, word) pair."""
    doc_idx = step.text
    term_counts = step.uses
    likelihood = step.likelihood
    doc_offsets = np.searchsorted(doc_idx, np.arange(len(step.texts)))
    num_topics = likelihood.shape[1]
    weights = np.ones((len(doc_offsets), num_topics))
    for _ in range(E_STEP_ITERATIONS):
        expected_counts = _exp_digamma(weights).take(doc_idx, axis=0)
        expected_counts *= likelihood
        expected_counts *= (term_counts / np.einsum("ij->i", expected_counts))[:, None]
        weights = 1 / num_topics + np.add.reduceat(expected_counts, doc_offsets)
    doc_topics = weights / weights.sum(axis=1, keepdims=True)
    return (
        doc_topics,
        expected_counts,
        term_counts * np.log((likelihood * doc_topics[doc_idx]).sum(axis=1)),
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about four digits with the asymptotic series at x + 2 and two recurrence steps."""
    return (x + 1.5 + 1 / (24 * (x + 1.5))) * np.exp(-1 / x - 1 / (x + 1))


def _compute_word_topic_counts(step: _DocumentBatch) -> pa.RecordBatch:
    _, expected_counts, log_likelihood = _run_e_step(step)
    word_idx, inverse_idx = np.unique(step.word, return_inverse=True)
    copies = step.texts["copies"].to_numpy()[step.text]
    log_likelihood, *topic_counts = (
        np.bincount(inverse_idx, copies * column)
        for column in (log_likelihood, *expected_counts.T)
    )
    return pa.record_batch(
        {
            "word": step.vocabulary.take(word_idx),
            "usage": list(np.column_stack(topic_counts)),
            "fit": log_likelihood,
        }
    )


def _compute_document_topics(step: _DocumentBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"text": step.texts["text"], "mix": list(_run_e_step(step)[0])}
    )


def _topic_keywords(model: _TopicModel) -> Column:
    word_topic_counts = model.words.select(
        "word", F.posexplode("usage").alias("topic", "used")
    )
    top_words = sorted(
        top_per_group(
            word_topic_counts, ["topic"], [F.desc("used"), "word"], KEYWORDS_PER_TOPIC
        )
        .select("rank", "*")
        .collect()
    )
    keywords_by_topic = (
        [F.lit(row.word) for row in top_words if row.topic == topic]
        for topic in range(len(model.totals))
    )
    return F.array(
        *(F.array(*words).cast("array<string>") for words in keywords_by_topic)
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the guest comments and return each listing's topic distribution."""
    return extract_listing_topics(JobInputs(spark, data_dir).typed_comments)
