"""Incremental secret scanning over every version of a corpus, using only built-in Spark functions.

Each text is a blob, content-addressed by its SHA-256. A ledger records which rule versions have scanned each
blob and what they found, so a run only scans new content or applies new or changed rules. The ledger stores
offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.llm.columns import unused_column_name
from logweir.llm.shuffles import salted_join
from logweir.sources.scratch import materialize
from logweir.sources.storage import Storage

LEDGER_SCHEMA = "blob binary, rule_versions array<string>, findings array<struct<rule_version:string, start:long, end:long>>"
# Up to this many pending blobs (3.2 MB of hashes), use a broadcast semi join to avoid shuffling already scanned text.
MAX_BROADCAST_BLOBS = 100_000


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of the Java regex `pattern`, which must not match the empty string.

    A match is dropped if its capture `group` has fewer than `min_chars` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.pattern}\n{self.min_chars}\n{self.group}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:16]}"


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials detected by their documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


class ScanResult(NamedTuple):
    """The findings for every version, and the number of (blob, rule version) pairs scanned in this run."""

    versions: DataFrame
    scanned_pairs: int


def scan_history(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> ScanResult:
    """Incrementally scan `versions`, update the ledger at `ledger_path` and return each version's findings.

    `versions` has a `text` column and any number of metadata columns, such as a path and a revision. The
    result has one row per input row, including duplicates, with the metadata columns, `blob` (hexadecimal) and
    `findings`; the last two replace input columns of the same name. Findings are the `kind, start, end` of full
    matches, as zero-based code point offsets with an exclusive end, ordered by start and then by rule.

    Texts are scanned in full, and null is treated as empty. Empty input appends nothing. Ledger rows are
    self-contained and duplicates are harmless, so an interrupted or concurrent scan leaves the ledger consistent.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and none twice")
    spark = versions.sparkSession
    Storage(spark).make_folder(ledger_path)
    text = F.coalesce("text", F.lit(""))
    blob_hash = F.unhex(F.sha2(text, 256))
    hash_col = unused_column_name(versions, "blob")
    hashed = versions.withColumn(hash_col, blob_hash).drop("text")
    row_id = F.monotonically_increasing_id().alias("row")
    locations = materialize(
        hashed.select(
            F.col(hash_col).alias("blob"), F.struct("*").alias("place"), row_id
        )
    )

    pending = materialize(
        _find_unscanned_blobs(locations, _read_ledger(spark, ledger_path), rules)
    )
    pending_count, scanned_pairs = pending.agg(
        F.count("*"), F.sum(F.size("rule_versions"))
    ).first()
    if pending_count:
        blobs = versions.select(blob_hash.alias("blob"), text.alias("text"))
        if pending_count <= MAX_BROADCAST_BLOBS:
            blobs = blobs.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        _scan(
            blobs.dropDuplicates(["blob"]).join(pending, "blob"), rules
        ).write.parquet(ledger_path, mode="append")

    findings = _current_findings(_read_ledger(spark, ledger_path), rules)
    joined = salted_join(locations, findings, "blob", ["row"], "left")
    metadata_cols = [
        column
        for column in hashed.columns
        if column.lower() not in (hash_col, "blob", "findings")
    ]
    report = joined.select(
        *[F.col("place")[column].alias(column) for column in metadata_cols],
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )
    return ScanResult(report, scanned_pairs or 0)


def _read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _find_unscanned_blobs(
    locations: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each `blob` that still needs scanning, with its pending `rule_versions`."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    pending_versions = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    blobs = locations.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", pending_versions.alias("rule_versions")).filter(
        F.size("rule_versions") > 0
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob and return its ledger row. Offsets are running sums of match and gap lengths."""
    matches = blobs.select(
        "blob", "rule_versions", F.inline_outer(F.concat(*map(_matches, rules)))
    )
    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("passes"), finding))
    return with_offsets.groupBy("blob", "rule_versions").agg(findings.alias("findings"))


def _matches(rule: SecretRule) -> Column:
    """Return the rule's matches in `text`, or an empty array if the rule is not in the row's `rule_versions`."""
    pattern = F.lit(rule.pattern)
    raw_matches = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("checked"),
        F.split("text", pattern).alias("before"),
    )

    def to_match_struct(raw_match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(raw_match["before"]).alias("gap"),
            F.length(raw_match["whole"]).alias("length"),
            (F.length(raw_match["checked"]) >= rule.min_chars).alias("passes"),
        )

    rule_applies = F.array_contains("rule_versions", rule.version) & F.col(
        "text"
    ).rlike(rule.pattern)
    return F.when(rule_applies, F.transform(raw_matches, to_match_struct)).otherwise(
        F.array()
    )


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return `blob, findings` for `rules`. Findings from other rule versions stay in the ledger, unreported."""
    rule_order = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    findings = (
        ledger.select("blob", F.inline("findings"))
        .withColumn("order", rule_order)
        .filter(F.col("order") > 0)
    )
    kinds = F.lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["order"])
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "order", "end")))
    return findings.groupBy("blob").agg(
        F.transform(sorted_findings, resolve_kind).alias("findings")
    )
