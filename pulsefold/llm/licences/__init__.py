"""Detect licences by comparing texts with templates using the Dice coefficient of word bigrams.

A licence may be a whole file, a header or one sentence, so each text is compared as a whole, by
paragraph, by line and by sentence. A long licence embedded in other text fits none of these, so it
is detected as a span of template bigrams. Bigram sets of sizes a and b can reach a coefficient t
only if a / b lies between t / (2 - t) and its inverse. This size filter prunes candidate templates
before any overlap is computed.

Implemented entirely in Spark SQL. Only bigrams shared with templates are shuffled, not the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import let
from pulsefold.llm.columns import DOCUMENT_KEY, document_key_columns, null_to_empty
from pulsefold.operators.tuning import (
    broadcast_if_few_rows,
    with_columns_no_inline,
    spread,
)
from pulsefold.workspace import materialize

_MATCHES_SCHEMA = "array<struct<licence: string, dice: double>>"

# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*\n", r"\n", r"[.!?|]\s")
_WORD = r"[\p{L}\p{N}]+(?:\.(?<=[0-9]\.)[0-9]+)?"

# Copyright notices are stripped because the holder differs between copies of a licence. A notice
# ends at a line end, a sentence end (ignoring the period after an initial) or a licence keyword.
_LICENCE_KEYWORDS = (
    "all rights|distributed|licensed|permission|redistribution|released|spdx|this"
)
_COPYRIGHT_NOTICE_PATTERN = rf"(?m)copyright +(?:\(c\)|©|\d{{4}}).*?(?=$|[|;]|\.(?<! \p{{L}}\.)\s|\b(?:{_LICENCE_KEYWORDS})\b)"

# Normalise spelling variants and version formats (e.g. `v2.0`) that do not distinguish licences.
_SPELLING_REPLACEMENTS = {"licence": "license", "https:": "http:"}
_VERSION_REPLACEMENTS = {
    r"v(?<!\wv)\.? ?(?=[0-9])": "version ",
    r"\.0(?<=[0-9]\.0)\b": "",
}

# An SPDX expression may contain several identifiers; each is also treated as its own passage.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_IDENTIFIER = r"([\w.-]+?)(?:-only|-or-later)?(?![\w.-])"

# Maximum number of consecutive non-template bigrams, such as those of a name, allowed in a span.
_MAX_SPAN_GAP = 6

# Tolerance for the size bounds, so that floating-point error cannot prune a match.
_EPSILON = 1e-9


def scan_licences(
    documents: DataFrame,
    templates: DataFrame,
    threshold: float = 0.8,
    min_stretch: int = 20,
) -> DataFrame:
    """Return `doc_id` and `licences` for each row, given `templates` with `licence` and `text`.

    Each passage of `text` is matched to the template with the highest Dice coefficient, provided it
    reaches `threshold`. `licences` lists each matched `licence` once with its best `dice`, in
    descending order. Ties are broken by name. Case, punctuation and copyright holders are ignored.

    Licences can differ by a single word, so a template may define a required `phrase`, such as its
    name and version, whose bigrams must all occur in the passage. A span within a sentence counts
    as a passage only if it has at least `min_stretch` bigrams; lower values also report licences
    that are only mentioned.

    Texts that are null or shorter than two words have no licences. Templates that are null, shorter
    than two words or unnamed never match. Duplicate templates are counted once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_index = materialize(_build_template_bigrams(templates, threshold))
    min_size, max_size = template_index.agg(F.min("fewest"), F.max("most")).first()
    texts = documents.select("doc_id", "text")
    normalised = spread(texts).select(
        *document_key_columns(), _normalise(F.col("text")).alias("text")
    )
    lookup = broadcast_if_few_rows(template_index)
    spans = _find_candidate_spans(normalised, lookup).filter(
        F.col("size") >= min_stretch
    )
    passages = _split_passages(normalised).unionByName(spans)
    passages = passages.filter(F.col("size").between(min_size, max_size))

    passage_bigrams = passages.select(
        *DOCUMENT_KEY, "passage", "size", F.explode("bigrams").alias("bigram")
    )
    size_in_range = F.col("size").between(F.col("fewest"), F.col("most"))
    shared_bigrams = passage_bigrams.join(lookup, "bigram").filter(size_in_range)
    pairs = shared_bigrams.groupBy(
        *DOCUMENT_KEY, "passage", "size", "template", "template_size", "licence"
    )
    # Deduplicate, as duplicate rows repeat their bigrams. The template size bounds the set size.
    overlap = F.size(F.collect_set("bigram"))
    phrase_overlap = F.size(F.collect_set(F.when(F.col("in_phrase"), F.col("bigram"))))
    dice = 2 * overlap / (F.col("size") + F.col("template_size"))
    scored = pairs.agg(
        F.when(phrase_overlap == F.max("phrase_size"), dice).alias("dice")
    )

    document_keys = texts.select("doc_id", *document_key_columns())
    best_matches = _select_best_licences(scored.filter(F.col("dice") >= threshold))
    licences = F.coalesce("licences", F.array().cast(_MATCHES_SCHEMA)).alias("licences")
    return document_keys.join(best_matches, DOCUMENT_KEY, "left").select(
        "doc_id", licences
    )


def _normalise(text: Column) -> Column:
    text = F.lower(null_to_empty(text))
    for variant, replacement in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    for pattern, replacement in _VERSION_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(text, _COPYRIGHT_NOTICE_PATTERN, "")


def _distinct_bigrams(text: Column) -> Column:
    return F.array_distinct(_hash_bigrams(text))


def _hash_bigrams(text: Column) -> Column:
    """Return the word bigrams of `text` as 64-bit hashes."""

    def hash_adjacent_words(words: Column) -> Column:
        n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
        left_words = F.slice(words, 1, n_bigrams)
        right_words = F.slice(words, 2, n_bigrams)
        return F.zip_with(
            left_words, right_words, lambda left, right: F.xxhash64(left, right)
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), hash_adjacent_words)


def _build_template_bigrams(templates: DataFrame, threshold: float) -> DataFrame:
    """Return one row per template bigram, with the size bounds (`fewest`, `most`) for a match."""
    named_templates = templates.filter(F.col("licence").isNotNull())
    phrase = F.col("phrase") if "phrase" in templates.columns else F.lit("")
    bigrams, phrase_bigrams = (
        _distinct_bigrams(_normalise(text)) for text in (F.col("text"), phrase)
    )
    bigram_sets = named_templates.select(
        "licence", bigrams, F.array_intersect(phrase_bigrams, bigrams)
    ).distinct()
    bigram_sets = bigram_sets.toDF("licence", "bigrams", "phrase")
    size = F.size("bigrams")
    min_ratio = threshold / (2 - threshold)
    exploded = bigram_sets.select(
        "licence",
        "phrase",
        F.xxhash64("licence", "bigrams", "phrase").alias("template"),
        size.alias("template_size"),
        F.ceil(size * min_ratio - _EPSILON).alias("fewest"),
        F.floor(size / min_ratio + _EPSILON).alias("most"),
        F.size("phrase").alias("phrase_size"),
        F.explode("bigrams").alias("bigram"),
    )
    return exploded.withColumn(
        "in_phrase", F.array_contains("phrase", F.col("bigram"))
    ).drop("phrase")


def _split_passages(texts: DataFrame) -> DataFrame:
    """Return the `bigrams` of each text and of its distinct paragraphs, lines and sentences."""
    spdx_expressions = F.array_join(
        F.regexp_extract_all("text", F.lit(f"{_SPDX_TAG}(.*)"), 1), " "
    )
    identifiers = F.regexp_extract_all(spdx_expressions, F.lit(_SPDX_IDENTIFIER), 1)
    tags = F.transform(
        identifiers, lambda identifier: F.concat(F.lit(_SPDX_TAG), identifier)
    )
    passages = F.concat(
        F.array("text"),
        *[F.split("text", pattern) for pattern in _PASSAGE_DELIMITERS],
        tags,
    )
    exploded = texts.select(
        *DOCUMENT_KEY,
        F.posexplode(F.array_distinct(passages)).alias("passage", "words"),
    )
    bigram_sets = with_columns_no_inline(
        exploded, bigrams=_distinct_bigrams(F.col("words"))
    )
    return bigram_sets.withColumn("size", F.size("bigrams")).drop("words")


def _find_candidate_spans(texts: DataFrame, template_index: DataFrame) -> DataFrame:
    """Return spans of bigrams that occur in any template, as passages with negative IDs.

    Non-template bigrams within a span cannot match, so each only adds one to its `size`.
    """
    indexed_bigrams = F.posexplode(_hash_bigrams(F.col("text"))).alias(
        "place", "bigram"
    )
    matched = (
        texts.select(*DOCUMENT_KEY, indexed_bigrams)
        .join(template_index, "bigram", "semi")
        .distinct()
    )
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    gap = F.col("place") - F.lag("place").over(window) - 1
    with_span_starts = matched.withColumn(
        "is_first", F.coalesce(gap > _MAX_SPAN_GAP, F.lit(True))
    )
    with_span_ids = with_span_starts.withColumn(
        "passage", -F.count_if("is_first").over(window)
    )
    n_unmatched = F.max("place") - F.min("place") + 1 - F.count("*")
    bigrams = F.collect_set("bigram")
    return with_span_ids.groupBy(*DOCUMENT_KEY, "passage").agg(
        bigrams.alias("bigrams"), (F.size(bigrams) + n_unmatched).alias("size")
    )


def _select_best_licences(matches: DataFrame) -> DataFrame:
    def build_sort_key() -> Column:
        return F.struct(
            (-F.col("dice")).alias("rank"), F.struct("licence", "dice").alias("match")
        )

    best_per_passage = matches.groupBy(*DOCUMENT_KEY, "passage").agg(
        F.min(build_sort_key()).alias("best")
    )
    best_matches = best_per_passage.select(*DOCUMENT_KEY, "best.match.*")
    licences = best_matches.groupBy(*DOCUMENT_KEY, "licence").agg(
        F.max("dice").alias("dice")
    )
    sorted_matches = F.sort_array(F.collect_list(build_sort_key()))["match"]
    return licences.groupBy(*DOCUMENT_KEY).agg(sorted_matches.alias("licences"))
