"""Incremental secret scanning over every version of every file, tracked in a scan ledger.

Each file version is a blob, identified by the SHA-256 of its text. The ledger records which rule
versions have scanned a blob and the match offsets, but never the secret itself. A run therefore
scans new blobs, and rescans existing blobs only with new or changed rules. The implementation is
pure Spark SQL; no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.functions.columns import let
from pulsefold.llm.columns import complement_spans, merge_spans, null_to_empty
from pulsefold.llm.sieve import sift
from pulsefold.workspace import materialize

_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_LEDGER_SCHEMA = "blob binary, rules array<string>, matches array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex `pattern`.

    The pattern must not match the empty string. A match is dropped if its capture `group` has fewer
    than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever its definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Assignments to secret-like variable names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Regex fragments for an ASCII-armored private key. They allow for escaped line breaks (keys inside
# string literals) and a missing END marker (truncated keys).
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]{0,80}+"
_KEY_LINE = rf"(?:\s|\\++[rn])*+(?:{_KEY_HEADER}|[A-Za-z0-9+/=]{{16,}}+)"
_KEY_END = rf"""[A-Za-z0-9+/=\s\\"',]*+-----END {_KEY_LABEL}"""

# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    Rule("private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_LINE})*+(?:{_KEY_END})?"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet table with one row per blob scanned in each run.

    Each row stores both the applied rules and their matches, so a failed run never leaves a blob
    partially recorded, and duplicate entries from two runs are harmless.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return all ledger rows, with columns `blob`, `rules` and `matches`."""
        if not filesystem.exists(self.spark, self.path):
            # `createDataFrame` would start Python workers, even for an empty DataFrame.
            return self.spark.range(0).select(
                F.inline(F.array(F.from_json(F.lit("{}"), _LEDGER_SCHEMA)))
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def record(self, versions: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan each distinct `text` with the rules not yet applied to it, and append the results.

        The ledger lookup uses only content hashes, to avoid shuffling already scanned texts.
        """
        blobs = versions.select(
            _content_hash().alias("blob"), null_to_empty("text").alias("text")
        )
        rule_versions = F.lit([rule.version for rule in rules])
        if self.entries().isEmpty():
            unscanned = blobs.dropDuplicates(["blob"]).withColumn(
                "rules", F.array_distinct(rule_versions)
            )
        else:
            pending = materialize(
                self._pending(blobs.select("blob").distinct(), rule_versions)
            )
            if pending.isEmpty():
                return
            unscanned = (
                sift(blobs, pending, ["blob"])
                .dropDuplicates(["blob"])
                .join(pending, "blob")
            )
        _scan_blobs(unscanned, rules).write.mode("append").parquet(self.path)

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the `findings` of the given rules for each `blob` with at least one match."""
        rule_position = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        )
        kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("place"))
        matches = self.entries().select("blob", F.inline("matches"))
        active_matches = matches.withColumn("place", rule_position.cast("int")).filter(
            "place > 0"
        )
        finding = F.struct(kind.alias("kind"), "start", "end").alias("finding")
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "place", finding))
        )
        return active_matches.groupBy("blob").agg(
            sorted_findings["finding"].alias("findings")
        )

    def _pending(self, blobs: DataFrame, rule_versions: Column) -> DataFrame:
        """Return the `rule_versions` not yet applied to each blob, omitting fully scanned blobs."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            rule_versions, F.coalesce("seen", F.array())
        ).alias("rules")
        return (
            blobs.join(scanned, "blob", "left")
            .select("blob", pending_rules)
            .filter(F.size("rules") > 0)
        )


def scan_secrets(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan the `text` of each row, update the ledger, and add a `findings` column.

    Other columns, such as path and commit, pass through; an existing `findings` column is replaced.
    Each finding has a `kind`, and `start` and `end` offsets in code points. Findings are sorted by
    start offset, then by rule order. Null or empty text has no findings.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    ledger.record(versions, rules)
    blob_findings = materialize(ledger.findings(rules))
    rows = versions.drop("findings").select(
        F.struct("*").alias("row"), _content_hash().alias("blob")
    )
    findings = F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA)).alias(
        "findings"
    )
    return rows.join(blob_findings, "blob", "left").select("row.*", findings)


def redact(text: Column, findings: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each run of adjacent or overlapping findings with `placeholder`, preserving nulls."""

    # An array slice costs O(slice length), whereas `substring` scans from the start of the text.
    def replace_findings(characters: Column) -> Column:
        def extract_span(span: Column) -> Column:
            length = span["end"] - span["start"]
            return F.array_join(F.slice(characters, span["start"] + 1, length), "")

        clean_spans = let(
            merge_spans(findings),
            lambda merged: complement_spans(merged, F.size(characters)),
        )
        return F.array_join(F.transform(clean_spans, extract_span), placeholder)

    redacted = let(F.split(F.make_valid_utf8(text), ""), replace_findings)
    return F.when(F.size(findings) > 0, redacted).otherwise(text)


def _content_hash() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _scan_blobs(unscanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return ledger rows. Rows stay partitioned by blob, so this adds no shuffle."""
    rule_matches = [
        F.when(
            F.array_contains("rules", rule.version), _matches_with_offset_deltas(rule)
        )
        for rule in rules
    ]
    all_matches = F.flatten(F.array_compact(F.array(*rule_matches)))
    match_rows = unscanned.select("blob", "rules", F.inline_outer(all_matches))
    window = Window.partitionBy("blob", "rule").orderBy("number")
    end = (
        F.sum("advance")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    match = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    by_blob = match_rows.withColumn("end", end).groupBy("blob", "rules")
    return by_blob.agg(
        F.collect_list(F.when(F.col("accepted"), match)).alias("matches")
    )


def _matches_with_offset_deltas(rule: Rule) -> Column:
    """Return a rule's matches, each with the delta from the previous match's end offset to its own.

    Spark has no function for the offsets of all matches, so they are recovered as a running sum of
    these deltas.
    """
    pattern = F.lit(rule.pattern)

    def build_delta(entry: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(entry["match"]).alias("length"),
            (F.length(entry["gap"]) + F.length(entry["match"])).alias("advance"),
            (F.length(entry["value"]) >= rule.min_length).alias("accepted"),
        )

    def build_deltas(matches: Column) -> Column:
        entries = F.arrays_zip(
            matches.alias("match"),
            F.slice(F.split("text", pattern), 1, F.size(matches)).alias("gap"),
            F.regexp_extract_all("text", pattern, rule.group).alias("value"),
        )
        return F.when(F.size(matches) > 0, F.transform(entries, build_delta))

    return let(F.regexp_extract_all("text", pattern, 0), build_deltas)
