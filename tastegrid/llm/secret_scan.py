"""Incremental secret scanning using only built-in DataFrame functions.

Each file version is a *blob*, identified by the SHA-256 of its text, and each rule has a version derived from its
definition. A ledger table records the rule versions applied to each blob and their findings. A run scans only the
(blob, rule version) pairs missing from the ledger, so a new snapshot scans only changed files and editing a rule
reruns only that rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm import spans
from tastegrid.llm.rows import ROW_KEY, join_results, select_with_row_key
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import top_per_group
from tastegrid.sources.versioned import AppendTable
from tastegrid.sources.workspace import (
    materialize,
    materialize_with_count,
    scratch_path,
)

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, kind: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    Matches whose capture `group` is shorter than `min_length` are ignored. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Heuristic rules: assignments to credential-like names, access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Secrets in standard formats: PEM private keys, JSON Web Tokens, and credentials in URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
    SecretRule("authorization", r"Authorization: (?:Bearer|Basic) [\w+/.~=-]{16,}"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add a `secrets` column of spans (`kind`, `start`, `end`), sorted by start offset and then by rule order.

    The input may contain the full version history of every path. The ledger at `ledger_path` is appended to atomically
    and stores no document text. Without a path, a new ledger is used; identical texts are still scanned only once.

    Null text is treated as empty and has no secrets. Duplicate rows get the same result. Null ids and other columns are
    preserved, and empty input produces empty output.
    """
    spark = docs.sparkSession
    ledger = AppendTable(spark, ledger_path or scratch_path(spark), LEDGER_SCHEMA)
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("there must be at least one rule")
    versions = [rule.version for rule in rules]
    doc_hashes = materialize(
        select_with_row_key(docs).select(
            *ROW_KEY, F.expr("unhex(sha2(coalesce(text, ''), 256)) as blob")
        )
    )

    unscanned, n_unscanned = materialize_with_count(
        _find_unscanned_blobs(doc_hashes, ledger.read(), versions)
    )
    if n_unscanned:
        ledger.append(_scan(select_with_row_key(docs).join(unscanned, ROW_KEY), rules))

    findings = (
        ledger.read()
        .selectExpr("blob", "inline(findings)")
        .filter(F.col("rule_version").isin(versions))
    )
    sorted_spans = spans.sort_spans(
        F.collect_set(F.struct("kind", "start", "end")), [rule.kind for rule in rules]
    )
    doc_secrets = join_dimensions(
        doc_hashes,
        {"blob": findings.groupBy("blob").agg(sorted_spans.alias("secrets"))},
    )
    annotated = join_results(docs, doc_secrets.drop("blob").dropDuplicates(ROW_KEY))
    return annotated.withColumn("secrets", F.coalesce("secrets", F.array()))


def _find_unscanned_blobs(
    doc_hashes: DataFrame, ledger: DataFrame, versions: Sequence[str]
) -> DataFrame:
    """Return one row per blob that still needs scanning, with its pending `rule_versions`."""
    scanned = ledger.selectExpr("blob", "explode(rule_versions) as version").groupBy(
        "blob"
    )
    scanned = scanned.agg(F.collect_set("version").alias("seen"))
    blobs = top_per_group(doc_hashes, ["blob"], ROW_KEY, 1).join(
        scanned, "blob", "left"
    )
    pending_versions = F.array_except(
        F.lit(list(versions)), F.coalesce("seen", F.array())
    )
    return blobs.select(
        *ROW_KEY, "blob", pending_versions.alias("rule_versions")
    ).filter("size(rule_versions) > 0")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return their ledger rows.

    Spark's regex functions return the matches and the gaps between them but not their offsets, so offsets are computed
    as a running sum of lengths. The scan task outputs only those lengths, never the text.
    """
    scanned = materialize(
        blobs.select(
            "blob", "rule_versions", F.concat(*map(_matches, rules)).alias("matches")
        )
    )
    scanned = scanned.dropDuplicates(["blob"])
    matches = scanned.selectExpr(
        "blob", "posexplode(matches) as (place, found)"
    ).select("blob", "place", "found.*")
    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_matches = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window).cast("int")
    ).filter("counts")
    finding = F.expr("struct(rule_version, kind, `end` - length as start, `end`)")
    findings = valid_matches.groupBy("blob").agg(
        F.collect_list(finding).alias("findings")
    )
    return scanned.drop("matches").join(findings, "blob", "left")


def _matches(rule: SecretRule) -> Column:
    """Return a struct per match of a pending rule: the preceding gap, its length, and whether it meets `min_length`."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.lit(rule.kind).alias("kind"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & F.regexp_like(
        "text", pattern
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), to_match_struct
    )
    return F.when(should_extract, matches).otherwise(F.array())
