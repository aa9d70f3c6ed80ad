"""Queries that apply each corpus operator to a full table, replacing large outputs with digests."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.divergence import compute_source_divergence
from pulsefold.llm.language import identify_language, train_language_model
from pulsefold.llm.leaks import find_leaks, split_benchmark_items
from pulsefold.llm.licences import scan_licences
from pulsefold.llm.licences.templates import load_standard_templates
from pulsefold.llm.likelihood import score_documents
from pulsefold.llm.neighbours import build_index, find_nearest_neighbours
from pulsefold.llm.pages import extract_main_text, build_site_templates
from pulsefold.llm.pieces import Tokenizer, token_count
from pulsefold.llm.repeats import remove_repeated_substrings
from pulsefold.llm.secrets import GENERIC_RULES, BlobLedger, scan_secrets
from pulsefold.llm.simhash import near_duplicate_groups
from pulsefold.llm.tables import read_table
from pulsefold.llm.token_files import Vocabulary, read_token_files, write_token_files
from pulsefold.llm.trie import build_trie, compute_end_node_digests
from pulsefold.operators.tuning import spread
from pulsefold.workspace import create_scratch_folder

# DuckDB equivalent of `source_divergence`.
SOURCE_DIVERGENCE_SQL = (
    Path(__file__).with_name("source_divergence.sql").read_text("utf-8")
)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all of its licence matches."""
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), load_standard_templates(spark)
    )
    best_match = F.get("licences", 0)
    return scanned.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "licences",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likelihood under a model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_assign_fold(10) == 0
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte windows, returning per-document counts and a digest of the rest."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of two.
    """
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of generic findings."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_secrets(
        documents, BlobLedger(spark, create_scratch_folder(spark, "ledger"))
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return documents.select(
        "doc_id", Tokenizer(spark).round_trip("text").alias("trip")
    ).select(
        "doc_id",
        token_count("trip.ids").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, build_site_templates(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, with the evidence for each item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_leaks(
        documents, split_benchmark_items(read_table(spark, data_dir, "benchmark"))
    )
    n_leaks = F.size("leaks")
    return scanned.select(
        "doc_id",
        (n_leaks > 0).alias("contaminated"),
        n_leaks.cast("long").alias("n_items"),
        "leaks",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = train_language_model(documents.filter(~held_out))
    predictions = spread(documents.select("doc_id", "text")).select(
        "doc_id", identify_language(spark, model, "text").alias("guess")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.language").alias("lang_pred"),
        "guess.score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", 1)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def trie_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each node of the prefix trie, with a digest of the conversations that end there.

    Each Unicode code point counts as one token.
    """
    trie = build_trie(turns, conversations)
    return trie.nodes.join(compute_end_node_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and 200 most distinctive terms."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
