"""Find secrets in every version of every document, scanning each distinct text once.

A text is addressed by its SHA-256 digest. A ledger (a Parquet folder that only grows)
records which rules, at which version, have scanned which text, with what they found.
A run scans only pairs of text and rule version that the ledger lacks: new texts under all
rules, known texts under new or changed rules. Findings are then joined back to every
document that holds the text.

Scanning is per text and independent; copies of a text collapse before they are moved.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import join_groups
from trendlake.session import stored

#: Rule: its version, its pattern, the group that has the secret, and that group's least length.
#: A change to a pattern or a length needs a new version.
RULES: dict[str, tuple[int, re.Pattern[str], int, int]] = {
    "assign": (1, re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), 2, 12),
    "access": (1, re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (1, re.compile(r"[0-9a-f]{16,}"), 0, 16),
    "private_key": (1, re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*"), 0, 0),
    "url_login": (1, re.compile(r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)"), 0, 0),
    "web_token": (1, re.compile(r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", re.ASCII), 0, 0),
}

#: Up to this many findings (about 30 bytes each) are broadcast to the documents.
BROADCAST_FINDINGS = 1_000_000

_FOUND = "array<struct<rule string, start long, end long>>"
_LEDGER = f"blob binary, checks array<string>, found {_FOUND}"


def _checks(rules: dict) -> list[str]:
    return [f"{name}:{rule[0]}" for name, rule in rules.items()]


def scan_text(text: str, rules: dict) -> list[tuple[str, int, int]]:
    """(rule, start, end) of each secret, in code points, by start and then by rule in the
    order of ``rules``. The matches of one rule never overlap."""
    found = [
        (m.start(), order, name, m.end())
        for order, (name, (_, pattern, group, least)) in enumerate(rules.items())
        for m in pattern.finditer(text) if len(m[group]) >= least
    ]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def update_ledger(docs: DataFrame, ledger: str, rules: dict = RULES, text: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it there, and return all of the ledger.

    A missing text counts as empty. A run that stops before its end adds nothing.
    """
    spark = docs.sparkSession
    wanted = F.array(*[F.lit(c) for c in _checks(rules)])
    blobs = (
        docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
        .groupBy(F.unhex(F.sha2("text", 256)).alias("blob")).agg(F.first("text").alias("text"))
    )
    known = _read_ledger(spark, ledger)
    if known is None:
        todo = blobs.withColumn("checks", wanted)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_list("checks")).alias("done"))
        todo = blobs.join(done, "blob", "left").withColumn(
            "checks", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
        ).where(F.size("checks") > 0)

    @F.pandas_udf(_FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, checks in batches:
            yield pd.Series([
                [{"rule": r, "start": s, "end": e} for r, s, e in
                 scan_text(t, {n: rule for n, rule in rules.items() if f"{n}:{rule[0]}" in c})]
                for t, c in zip(texts, checks)
            ], dtype=object)

    todo.select("blob", "checks", scan("text", "checks").alias("found")).write.parquet(f"{ledger}/run={uuid.uuid4().hex}")
    return _read_ledger(spark, ledger)


def _read_ledger(spark, ledger: str) -> DataFrame | None:
    """The ledger's rows; None if the folder doesn't exist yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(f"{ledger}/run=*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def find_secrets(docs: DataFrame, ledger: str, rules: dict = RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``found``, an array of (rule, start, end) in code
    points, by start and then by rule. Empty and missing texts, and texts without a secret,
    have an empty array; repeated rows each get their own. Other columns aren't looked at."""
    checks, names = _checks(rules), list(rules)
    entries = update_ledger(docs, ledger, rules, text)
    # Findings of rules that have changed or gone since stay in the ledger but don't count.
    current = entries.where(F.size("found") > 0).select(
        "blob", F.filter("found", lambda f: F.array_contains(
            F.transform(F.filter("checks", lambda c: c.isin(checks)), lambda c: F.split_part(c, F.lit(":"), F.lit(1))),
            f["rule"])).alias("found"))
    order = F.array(*[F.lit(n) for n in names])
    by_blob = current.groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found")).select(
        "blob", F.transform(
            F.array_sort(F.transform("found", lambda f: F.struct(
                f["start"].alias("start"), F.array_position(order, f["rule"]).alias("place"), f["end"].alias("end")))),
            lambda f: F.struct(F.element_at(order, f["place"].cast("int")).alias("rule"), f["start"], f["end"]),
        ).alias("found"))
    versions = stored(docs.select(
        F.col(doc_id).alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("blob")), "versions")
    # One text may belong to most documents, so its rows are spread over several tasks.
    copies = versions.groupBy("blob").agg(F.count("*").alias("copies"))
    groups = stored(by_blob.join(copies, "blob"), "findings")
    findings = groups.agg(F.sum(F.size("found"))).first()[0] or 0
    most = 250_000 if findings <= BROADCAST_FINDINGS else 0
    return join_groups(versions, groups, ["blob"], "copies", "id", how="left", most=most).select(
        F.col("id").alias(doc_id), F.coalesce("found", F.array().cast(_FOUND)).alias("found"))
