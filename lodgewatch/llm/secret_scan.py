"""Detect and redact credentials.

Three regex patterns match the common formats. Every other long token is scored by two character-level Markov models,
one for random strings and one for ordinary identifiers, and is classified as a secret if it is far more likely under
the first. The words in a URL or path would offset the score of an embedded key, so a token's delimited parts and
highest-scoring substrings are also scored. Both models are trained on labelled samples and have fixed-size tables, so
scanning requires no shuffle.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    flatten_to_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    decode_strings,
    apply_text_udf,
    split_text_batches,
)
from lodgewatch.llm.stages import bounded_sample, checkpoint_table
from lodgewatch.llm.words import BLOCK_CHARS

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
SECRET_KINDS = (*PATTERNS, "random")

ALPHABET = string.ascii_letters + string.digits + "+/_-"
MIN_TOKEN_CHARS = 16
# A shorter part next to a key is indistinguishable from a fragment of that key.
MIN_WORD_CHARS = 3
DOCUMENTS_PER_TASK = 1000
# Number of observations at which a context's counts start to outweigh the lower-order estimate.
BACKOFF_COUNT = 20.0
# Minimum weight of the lower-order estimate, since a corpus contains words that are not in the training samples.
BACKOFF_WEIGHT = 0.3

# Words that are common in identifiers and paths but may be missing from a prose corpus.
CODE_WORDS = """
    access account action adapter add address application array async backup base batch block buffer build button cache
    callback change channel check child class click client close column command common component config connection
    content context control copy count create current custom data debug default delete device display document download
    element empty enable engine error event exception export factory field file filter find flag folder format
    frame function get global graph group handler header helper host image index input instance item job join json key
    label layout length level library limit link list load local lock manager map max message method model module
    network node number object offset option order output package page parse path policy project property provider proxy
    public query queue quick read record remote request response result row schema script search select server service
    session set share size source start state storage stream string switch system table task test text thread time type
    update user util value version view widget window work write zone
""".split()

_TOKEN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}}={{0,2}}"
_SEPARATORS = "/_-"
# Candidate keys within a token: parts delimited by any separator, and path segments.
_PARTS = [
    re.compile(rf"[^={delimiters}]{{{MIN_TOKEN_CHARS},}}=*")
    for delimiters in (_SEPARATORS, "/")
]
_POSSIBLE_WORD = re.compile(rf"[^{_SEPARATORS}]{{{MIN_WORD_CHARS},}}")
_WORD_SHAPE = re.compile(r"(?:[a-z]*(?:[A-Z][a-z]{2,})*|[A-Z]+|[0-9]+)=*")
_WORD_OR_NUMBER = r"\b(?:[A-Za-z][a-z]{0,29}|[0-9]{1,20})\b"
_NUM_SYMBOLS = len(ALPHABET) + 1
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier based on character-trigram log-likelihood ratios (secret vs. ordinary identifier).

    A token is a secret if its ratios sum to at least `min_ratio` and average at least `min_ratio_per_char`. Otherwise
    the same thresholds are applied to its parts and highest-scoring substrings of at least MIN_TOKEN_CHARS characters.
    """

    log_ratios: np.ndarray
    min_ratio: float = 15.0
    min_ratio_per_char: float = 0.6

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return all secrets in the text as an array of (kind, start, end), sorted by start, then SECRET_KINDS order.

        Offsets are in code points and the end is exclusive. Each pattern yields leftmost, non-overlapping matches, but
        spans of different kinds may overlap. The model scans any text not covered by a pattern. A null or empty text
        has no spans. Rows are scanned independently, so duplicate rows and other columns have no effect.

        The span of an assignment covers its value, or with `whole_matches` the name through the end of the value.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(self._find(texts, whole_matches), pa.list_(_SPAN_TYPE))

        return apply_text_udf(
            text,
            lambda: find_spans,
            "array<struct<kind: string, start: bigint, end: bigint>>",
        )

    def redacted(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace each group of overlapping secret spans with `placeholder`. Nulls are preserved."""

        def redact(texts: pa.Array) -> pa.Array:
            redacted_texts = [
                _replace(text, spans, placeholder)
                for text, spans in zip(decode_strings(texts), self._find(texts))
            ]
            return pa.array(
                redacted_texts,
                pa.string(),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            )

        return apply_text_udf(text, lambda: redact, "string")

    def log_likelihood_ratios(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio (secret vs. identifier), in nats."""
        ratios = np.zeros(len(tokens))
        for token_indices, transitions in _iter_transitions(
            pa.array(tokens, pa.string())
        ):
            ratios += np.bincount(
                token_indices, self.log_ratios[transitions], len(tokens)
            )
        return ratios

    def _find(self, column: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        texts = decode_strings(column)
        result_spans: list[list[Span]] = [[] for _ in texts]
        secret_spans: list[list[Span]] = [[] for _ in texts]
        for kind, (pattern, group, min_length) in PATTERNS.items():
            for row, match in _find_regex_matches(column, texts, pattern):
                if len(match[group]) >= min_length:
                    secret_spans[row].append((kind, *match.span(group)))
                    result_spans[row].append(
                        (kind, *match.span(0 if whole_matches else group))
                    )

        masked_texts = [
            _mask_spans(text, spans) for text, spans in zip(texts, secret_spans)
        ]
        tokens = list(_find_regex_matches(column, masked_texts, _TOKEN))
        for (row, token), key_spans in zip(
            tokens, self._keys([token[0] for _, token in tokens])
        ):
            result_spans[row] += [
                ("random", token.start() + start, token.start() + end)
                for start, end in key_spans
            ]
        return [
            sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
            for spans in result_spans
        ]

    def _keys(self, tokens: Sequence[str]) -> list[list[tuple[int, int]]]:
        """Return the key spans in each token: the whole token if it is random, else its random parts and substrings."""
        key_spans = [
            [(0, len(token))] if is_random else []
            for token, is_random in zip(tokens, self._are_random(tokens))
        ]
        unflagged_tokens = [
            (token, spans) for token, spans in zip(tokens, key_spans) if not spans
        ]
        parts = [
            (part, spans)
            for token, spans in unflagged_tokens
            for pattern in _PARTS
            for part in pattern.finditer(token)
        ]
        for (part, spans), is_random in zip(
            parts, self._are_random([part[0] for part, _ in parts])
        ):
            if is_random:
                spans.append(part.span())
        for (token, spans), ratios in zip(
            unflagged_tokens,
            self._character_ratios([token for token, _ in unflagged_tokens]),
        ):
            spans += [
                _snap_to_word_boundaries(token, ratios, *span)
                for span in self._random_stretches(ratios)
            ]
        return list(map(_merge_spans, key_spans))

    def _are_random(self, tokens: Sequence[str]) -> list[bool]:
        return list(
            map(self._is_random, self.log_likelihood_ratios(tokens), map(len, tokens))
        )

    def _is_random(self, ratio: float, length: int) -> bool:
        return length >= MIN_TOKEN_CHARS and ratio >= max(
            self.min_ratio, self.min_ratio_per_char * length
        )

    def _character_ratios(self, tokens: Sequence[str]) -> Iterator[memoryview]:
        """Return the per-character log-likelihood ratios of each token, excluding trailing `=` padding."""
        blocks = (
            self.log_ratios[transitions]
            for _, transitions in _iter_transitions(pa.array(tokens, pa.string()))
        )
        ratios = memoryview(np.concatenate([self.log_ratios[:0], *blocks]))
        offsets = sizes_to_offsets(
            [len(token.rstrip("=")) for token in tokens]
        ).tolist()
        return (ratios[start:stop] for start, stop in pairwise(offsets))

    def _random_stretches(self, ratios: memoryview) -> Iterator[tuple[int, int]]:
        """Yield the highest-scoring spans that are classified as random.

        The pass without a penalty captures the full extent of a key. The pass with a per-character penalty prevents
        low-scoring neighbours from diluting a key's score.
        """
        for char_penalty in (0, self.min_ratio_per_char):
            for start, end in _find_max_scoring_runs(
                ratios, char_penalty, self.min_ratio
            ):
                if self._is_random(sum(ratios[start:end]), end - start):
                    yield start, end


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train a model on all of `samples` (text, is_secret). Rows with nulls are dropped; duplicates count each time.

    Unless both classes have samples, the model detects nothing and only the regex patterns apply.
    """
    partial_counts = (
        samples.select("text", "is_secret")
        .dropna()
        .mapInArrow(_count_transitions, "cell bigint, count bigint")
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(2 * _NUM_SYMBOLS**3)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    non_secret_counts, secret_counts = counts.reshape(
        2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS
    )
    ratios = np.log(
        _backoff_probabilities(secret_counts)
        / _backoff_probabilities(non_secret_counts)
    ) * (non_secret_counts.any() and secret_counts.any())
    return SecretModel(ratios.ravel().astype(np.float32))


def generate_training_samples(
    docs: DataFrame, max_documents: int = 5_000, keys_per_document: int = 8
) -> DataFrame:
    """Generate training samples (text, is_secret) from at most `max_documents` texts of an unlabelled corpus.

    Negative samples are the corpus's words and numbers, plus identifiers in common naming styles built from those words
    and CODE_WORDS. Positive samples are hash digests in common key encodings, so they are random by construction.
    """
    sampled_texts = bounded_sample(docs.select("text"), "text", max_documents).dropna()
    sample = checkpoint_table(
        sampled_texts.repartition(1 + max_documents // DOCUMENTS_PER_TASK),
        "secret-samples",
    )

    words = sample.select(
        F.regexp_extract_all("text", F.lit(_WORD_OR_NUMBER), 0).alias("words")
    )
    identifier_parts = words.selectExpr(
        "words", "explode(sequence(1, size(words) + 1, 20)) AS start"
    ).select(
        F.explode(
            F.array(
                F.slice("words", "start", 3), F.array(*map(_pick_code_word, range(3)))
            )
        ).alias("parts"),
        F.abs(F.xxhash64("start", F.size("words")) % 10**18).alias("number"),
    )
    negatives = words.select(F.explode("words")).union(
        identifier_parts.select(F.explode(_generate_identifiers("parts", "number")))
    )

    seeds = sample.selectExpr(
        "xxhash64(text) AS draw", f"explode(sequence(1, {keys_per_document})) AS copy"
    )
    positives = seeds.select(
        F.explode(
            _encode_digest_variants(F.sha2(F.concat_ws(":", "draw", "copy"), 256))
        )
    )
    return (
        negatives.toDF("text")
        .withColumn("is_secret", F.lit(False))
        .union(positives.withColumn("is_secret", F.lit(True)))
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, length_column: str = "n_chars"
) -> DataFrame:
    """Redact secrets in `text`, keeping all rows and columns. Update `length_column`, if present, for changed texts."""
    with_redacted = docs.select(
        F.struct("*").alias("row"), model.redacted("text").alias("redacted")
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if length_column in docs.columns:
        is_changed = F.col("redacted") != F.col("row.text")
        row = row.withField(
            length_column,
            F.when(is_changed, F.length("redacted")).otherwise(
                F.col("row")[length_column]
            ),
        )
    return with_redacted.select(row.alias("row")).select("row.*")


def _pick_code_word(seed: int) -> Column:
    return F.get(
        F.lit(CODE_WORDS),
        F.pmod(
            F.hash(F.slice("words", "start", 3), F.lit(seed)), F.lit(len(CODE_WORDS))
        ),
    )


def _generate_identifiers(parts_column: str, number_column: str) -> Column:
    snake_case = F.lower(F.array_join(parts_column, "_"))
    camel_case = F.array_join(
        F.transform(parts_column, lambda part: F.initcap(part)), ""
    )
    digits = F.col(number_column).cast("string")
    date_suffix = F.concat_ws(
        "-",
        F.left(digits, F.lit(4)),
        F.substring(digits, 5, 2),
        F.substring(digits, 7, 2),
    )
    kebab_case = F.translate(snake_case, "_", "-")
    path = F.translate(snake_case, "_", "/")
    numbered = F.concat_ws("_", snake_case, F.right(digits, F.lit(2)))
    separator_runs = F.lit("____----////++++")
    return F.array(
        numbered,
        F.upper(snake_case),
        camel_case,
        F.concat_ws("-", kebab_case, date_suffix),
        path,
        digits,
        separator_runs,
    )


def _encode_digest_variants(digest: Column) -> Column:
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    return F.array(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base62),
        F.lower(base62),
    )


def _iter_transitions(tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in blocks, the token index and flattened trigram index of every character that is in ALPHABET."""
    data, offsets = flatten_to_bytes(tokens)
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[list(ALPHABET.encode())] = np.arange(1, _NUM_SYMBOLS)
    padded = np.insert(byte_to_symbol[data], np.repeat(offsets[:-1], 2), 0)
    offsets = offsets + 2 * np.arange(len(offsets))
    for start in range(2, len(padded), BLOCK_CHARS):
        symbols = padded[start - 2 : start + BLOCK_CHARS].astype(np.int64)
        token_indices = offsets_to_parent_indices(
            np.clip(offsets, start, start + BLOCK_CHARS)
        )
        in_alphabet = symbols[2:] > 0
        yield token_indices[in_alphabet], (
            (symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]) * _NUM_SYMBOLS + symbols[2:]
        )[in_alphabet]


def _count_transitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_SYMBOLS**3, np.int64)
    for batch in split_text_batches(batches):
        is_secret = batch["is_secret"].to_numpy(zero_copy_only=False)
        for token_indices, transitions in _iter_transitions(batch["text"]):
            np.add.at(
                counts, is_secret[token_indices] * _NUM_SYMBOLS**3 + transitions, 1
            )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "count": counts[nonzero_indices]})


def _backoff_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate conditional trigram probabilities, backing off to bigram, unigram and uniform distributions."""
    estimate = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        smoothed = (ngram_counts + BACKOFF_COUNT * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + BACKOFF_COUNT
        )
        estimate = (1 - BACKOFF_WEIGHT) * smoothed + BACKOFF_WEIGHT * estimate
    return estimate


def _find_regex_matches(
    column: pa.Array, texts: Sequence[str], pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row, match) pairs, prefiltering with Arrow's linear-time matcher so `re` scans only candidate rows."""
    is_candidate = pc.match_substring_regex(
        column.cast(pa.large_binary()), pattern
    ).fill_null(False)
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
        for match in compiled.finditer(texts[row]):
            yield row, match


def _find_max_scoring_runs(
    ratios: Iterable[float], char_penalty: float, max_drop: float
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) of each run with a locally maximal score, subtracting `char_penalty` per character.

    A new run starts when the score falls to zero or drops `max_drop` below its peak.
    """
    start = end = score = peak_score = 0
    for position, ratio in enumerate(ratios, 1):
        score += ratio - char_penalty
        if score > peak_score:
            end, peak_score = position, score
        elif score <= 0 or score <= peak_score - max_drop:
            if peak_score:
                yield start, end
            start, score, peak_score = position, 0, 0
    if peak_score:
        yield start, end


def _snap_to_word_boundaries(
    token: str, ratios: memoryview, start: int, end: int
) -> tuple[int, int]:
    """Snap a span's boundaries to the adjacent ordinary words, since the ends of a key can score low by chance."""
    span_start = max(start - MIN_TOKEN_CHARS, 0)
    span_end = min(end + MIN_TOKEN_CHARS, len(token))
    for word in _POSSIBLE_WORD.finditer(token, span_start, span_end):
        word_start, word_end = word.span()
        has_minimal_overlap = (
            min(word_end, end) - max(word_start, start) < MIN_WORD_CHARS
        )
        if (
            has_minimal_overlap
            and _WORD_SHAPE.fullmatch(word[0])
            and sum(ratios[word_start:word_end]) < 0
        ):
            if word_start > start:
                return span_start, word_start - 1
            span_start = word_end + 1
    return span_start, span_end


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for start, end in _merge_spans(span[1:] for span in spans):
        parts += [text[position:start], " " * (end - start)]
        position = end
    return "".join([*parts, text[position:]])


def _replace(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])
