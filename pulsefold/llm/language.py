"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in all labelled texts. Counts are pre-aggregated within each task, so
the shuffle has at most one row per task, language and bucket, regardless of language skew. The
model is a language-by-bucket matrix whose size is checked before it is collected and broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.llm.batches import Tokens, broadcast, make_chunked_udf, chunk_texts
from pulsefold.llm.columns import sanitize_utf8
from pulsefold.operators.tuning import spread

UNDETERMINED = "und"

_MAX_WEIGHTS = 1 << 24
_HASH_SEED = 0x10FFFF
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes character n-grams of length 1 to `longest` into 2 ** `bits` buckets.

    N-grams are taken from words: lowercased sequences of letters, padded with a space on each side.
    """

    longest: int = 4
    bits: int = 16

    def of(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (rows, columns) of a sparse distinct-token-by-bucket matrix per n-gram length."""
        code_points = np.frombuffer(
            f"{tokens.spelled_out().lower()}\n".encode("utf-32-le"), np.uint32
        )
        token_ids = np.cumsum(code_points == ord("\n")) - 1
        is_letter = np.strings.isalpha(code_points.view("U1"))
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
        hashes = np.full(len(code_points) + 1, _HASH_SEED, np.uint32)
        for size in range(1, min(self.longest, len(code_points)) + 1):
            hashes = (
                (hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            mask = _within_word_mask(is_letter, size)
            buckets = hashes[mask] >> (32 - self.bits)
            yield token_ids[: len(mask)][mask], buckets.astype(np.intp)


def _within_word_mask(is_letter: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the n-grams that contain a letter and have non-letters only at the ends."""
    if size <= 2:
        return is_letter[: len(is_letter) - size + 1] | is_letter[size - 1 :]
    n_ngrams = len(is_letter) - size + 1
    return np.logical_and.reduce(
        [is_letter[offset : offset + n_ngrams] for offset in range(1, size - 1)]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted `languages` with their log priors and bucket log likelihoods."""

    ngrams: NgramFeaturizer
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `language`, `score` and `known_letters`; see `identify_language`."""
        lang_ids = np.full(len(texts), len(self.languages))
        score = known_letters = np.zeros(len(texts))
        if self.languages:
            lang_ids, score, known_letters = self._judge(Tokens.of(texts), len(texts))
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        fields = [labels, pa.array(score), pa.array(known_letters)]
        return pa.StructArray.from_arrays(
            fields, ["language", "score", "known_letters"]
        )

    def _judge(
        self, tokens: Tokens, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def sum_by_text(token_values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.text, token_values, n_texts)

        token_scores, known_counts, letter_counts = self._weigh(tokens)
        log_joint = np.array(
            [sum_by_text(lang_scores[tokens.index]) for lang_scores in token_scores]
        )
        log_joint = log_joint + self.log_priors[:, None]
        lang_ids = log_joint.argmax(axis=0)
        n_letters = sum_by_text(letter_counts[tokens.index])
        return (
            np.where(n_letters, lang_ids, len(self.languages)),
            np.where(
                n_letters, 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0), 0
            ),
            sum_by_text(known_counts[lang_ids[tokens.text], tokens.index])
            / np.maximum(n_letters, 1),
        )

    def _weigh(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's log likelihood and known letters per language, and letter count."""
        n_tokens = len(tokens.distinct)
        features = self.ngrams.of(tokens)
        token_scores, known_counts = np.zeros((2, len(self.languages), n_tokens))
        uniform_log_prob = -self.ngrams.bits * np.log(2)
        token_ids, unigram_buckets = next(features)
        for lang_id, weights in enumerate(self.log_likelihoods):
            token_scores[lang_id] = np.bincount(
                token_ids, weights[unigram_buckets], n_tokens
            )
            known_counts[lang_id] = np.bincount(
                token_ids, weights[unigram_buckets] > uniform_log_prob, n_tokens
            )
        for rows, buckets in features:
            for lang_scores, weights in zip(token_scores, self.log_likelihoods):
                lang_scores += np.bincount(rows, weights[buckets], n_tokens)
        return token_scores, known_counts, np.bincount(token_ids, minlength=n_tokens)


def train_language_model(
    labelled: DataFrame,
    ngrams: NgramFeaturizer = NgramFeaturizer(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on all rows with non-null `text` and `lang`. Duplicate rows are counted separately."""
    examples = labelled.select("lang", "text").dropna()
    max_languages = _MAX_WEIGHTS >> ngrams.bits
    class_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(class_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {ngrams.bits} hash bits"
        )
    languages = list(class_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(1 << ngrams.bits))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_texts(texts):
                    tokens = Tokens.of(texts[chunk])
                    token_counts = np.bincount(tokens.index)
                    for rows, buckets in ngrams.of(tokens):
                        counts_by_lang[language] += np.bincount(
                            buckets, token_counts[rows], 1 << ngrams.bits
                        )
        for language, bucket_counts in counts_by_lang.items():
            nonzero_buckets = np.flatnonzero(bucket_counts)
            flat_indices = (languages.index(language) << ngrams.bits) + nonzero_buckets
            yield pa.record_batch(
                {"cell": flat_indices, "n": bucket_counts[nonzero_buckets]}
            )

    texts = spread(examples).withColumn("text", sanitize_utf8("text"))
    partial_counts = texts.mapInArrow(count_ngrams, "cell bigint, n double")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << ngrams.bits), smoothing)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
    priors = np.array(list(class_counts.values()), float)
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        ngrams, languages, np.log(priors / priors.sum()), np.log(likelihoods)
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: ColumnLike
) -> Column:
    """Return a struct with the most probable `language` and its posterior probability, `score`.

    The score is normalized over the trained languages, so it can be near 1 even for text in another
    language. Use `known_letters` to detect unseen scripts: it is the fraction of the text's letters
    that are more likely under the predicted language than under a uniform bucket distribution.

    Returns `und` and zeros if the text is null or has no letters, or if the model was trained on no
    examples. Ties between languages are broken alphabetically.
    """
    broadcast_model = broadcast(spark, model)
    return_type = "struct<language: string, score: double, known_letters: double>"
    classify_udf = make_chunked_udf(
        lambda texts: broadcast_model.value.classify(texts), return_type
    )
    # Mark as nondeterministic so the optimizer does not duplicate the UDF in downstream filters.
    return classify_udf.asNondeterministic()(sanitize_utf8(text))
