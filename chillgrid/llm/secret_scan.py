"""Secrets in every version of every file, scanned once per distinct content.

A ledger names each content by its digest and keeps its findings under the
version of the rules that made them. A scan reads all versions, looks only into
contents that the ledger lacks for the current rules, appends their findings and
joins the findings back to every path. All steps are SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chillgrid.llm.spans import find_spans, labelled, listed
from chillgrid.session import run_id
from chillgrid.sources.publish import VERSION_PREFIX, committed_versions, publish_table

#: Names the patterns below; change it with them, and every content is scanned again.
RULES_VERSION = "2"
KINDS = ("assign", "access", "hex", "pem")
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "pem": r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----",
}
#: The value of an assignment must have eight characters.
LONG_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{8,}$"""
FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"


def secret_spans(text: Column) -> Column:
    """All findings of a text as ``FINDINGS``, by start, then kind."""
    found = {kind: find_spans(text, PATTERNS[kind]) for kind in KINDS}
    found["assign"] = F.filter(found["assign"], lambda s: s["hit"].rlike(LONG_VALUE))
    spans = F.concat(*(labelled(found[kind], kind, i) for i, kind in enumerate(KINDS)))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")
    )))
    return F.transform(by_start, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Findings per content and rules version from every committed scan; empty for a new ledger."""
    schema = f"blob string, rules string, findings {FINDINGS}"
    paths = [f"{ledger}/{VERSION_PREFIX}{v}" for v in committed_versions(spark, ledger)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings for every row of ``versions``: its id, ``blob`` and ``findings``.

    Null texts count as empty; repeated rows each get their result. A scan that
    stops before it commits leaves the ledger as it was.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.sha2(text, 256)
    known = read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION).select("blob")
    unseen = versions.select(blob.alias("blob"), text.alias("body")).join(known, "blob", "left_anti").distinct()
    scanned = unseen.select("blob", F.lit(RULES_VERSION).alias("rules"), secret_spans(F.col("body")).alias("findings"))
    publish_table(scanned, ledger, run_id())
    findings = read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION).select("blob", "findings")
    paths = versions.select(F.col(id_col), blob.alias("blob"))
    return paths.join(findings.dropDuplicates(["blob"]), "blob").select(id_col, "blob", "findings")


def secret_report(versions: DataFrame, ledger: str) -> DataFrame:
    """Counts of the three basic kinds per document, a digest of their spans, and all spans."""
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return scan_versions(versions, ledger).select(
        "doc_id", *counts, F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans")
    )
