"""Credentials in texts, judged by who else has them.

Patterns find candidate secrets in every text.  The corpus then tells how
many distinct repositories and owners carry each candidate's value: a value
found with many owners is a copied example, one that stays with few looks
like a live credential.  Random-looking strings that match no known pattern
count as findings only when they are owner-specific.

Only findings travel between tasks, never texts.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage, text_mark

KINDS = ("assign", "access", "hex", "random")

# Names before an assigned secret are matched in either case, ASCII letters only.
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_NAME_PARTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_FINDING = "array<struct<kind:int,start:int,end:int,value_start:int,value_end:int,value:string>>"


def _looks_random(value: str) -> bool:
    """Letters of both cases or digits mixed in, and at least 3.5 bits per character."""
    classes = (re.search("[a-z]", value), re.search("[A-Z]", value), re.search("[0-9]", value))
    if not classes[2] or not (classes[0] or classes[1]):
        return False
    n = len(value)
    return -sum(value.count(c) / n * math.log2(value.count(c) / n) for c in set(value)) >= 3.5


def find_candidates(text: str | None) -> list[tuple[int, int, int, int, int, str]]:
    """Candidates ``(kind, start, end, value_start, value_end, value)`` in code points.

    Matches are leftmost and non-overlapping per kind; matches too short for
    their kind are dropped after matching.
    """
    found = []
    if not text:
        return found
    lower = text.lower()
    if any(part in lower for part in _NAME_PARTS):
        for m in _ASSIGN.finditer(text):
            if len(m.group(1)) >= 6:
                found.append((0, m.start(), m.end(), m.start(1), m.end(1), m.group(1)))
    runs = [m for m in _RUN.finditer(text)]
    if not runs:
        return found
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if len(m.group()) >= 20:
                found.append((1, *m.span(), *m.span(), m.group()))
    for m in _HEX.finditer(text):
        found.append((2, *m.span(), *m.span(), m.group()))
    known = [(f[3], f[4]) for f in found]
    for m in runs:
        if not any(a < m.end() and m.start() < b for a, b in known) and _looks_random(m.group()):
            found.append((3, *m.span(), *m.span(), m.group()))
    return found


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    repository_cols: tuple[str, ...] = ("source", "lang"), owner_cols: tuple[str, ...] = ("source",),
    shared_owners: int = 5,
) -> DataFrame:
    """Return ``(id, text_mark, findings)``, one row per input row.

    ``findings`` lists ``start, kind, end, value_start, value_end, owners,
    repositories, shared`` in order of start and kind.  ``shared`` marks
    values that at least ``shared_owners`` distinct owners carry.  Shared
    strings of kind ``random`` are left out.  Null and empty texts have no
    findings; null repositories and owners count as one.
    """

    @F.pandas_udf(_FINDING)
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([find_candidates(t) for t in texts], dtype=object)

    scanned = stage(
        docs.select(
            F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark"),
            F.xxhash64(*repository_cols).alias("repository"), F.xxhash64(*owner_cols).alias("owner"),
            F.monotonically_increasing_id().alias("row"), candidates(F.col(text_col)).alias("found"),
        ),
        "secret-candidates",
    )
    single = scanned.where("size(found) > 0").select(
        "id", "mark", "repository", "owner", "row", F.inline("found")
    ).withColumn("secret", F.sha2("value", 256))
    # Stored, so that no aggregate stands between the exchange and the join and
    # Spark can split the copies of one very common example.
    usage = stage(
        single.select("secret", "repository", "owner").distinct()
        .groupBy("secret")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")),
        "secret-usage",
    )
    judged = single.join(usage, "secret").withColumn("shared", F.col("owners") >= shared_owners)
    listed = (
        judged.where("kind < 3 or not shared")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", "value_start", "value_end", "owners", "repositories", "shared"
        ))).alias("findings"))
    )
    nothing = F.array().cast(listed.schema["findings"].dataType)
    some = scanned.where("size(found) > 0").select("id", "mark", "row").join(listed, "row", "left")
    return some.select("id", "mark", F.coalesce("findings", nothing).alias("findings")).unionByName(
        scanned.where("size(found) = 0").select("id", "mark", nothing.alias("findings"))
    ).select(F.col("id").alias(id_col), F.col("mark").alias("text_mark"), "findings")


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Overwrite owner-specific secrets with asterisks of the same length.

    Copied examples stay readable; every row and every other column stays.
    """
    live = stage(
        scan_secrets(docs, id_col, text_col, **settings)
        .select(F.col(id_col).alias("id"), "text_mark", F.expr("filter(findings, f -> not f.shared)").alias("live"))
        .where("size(live) > 0")
        .dropDuplicates(["id", "text_mark"]),
        "live-secrets",
    )
    same = docs[id_col].eqNullSafe(live["id"]) & (text_mark(docs[text_col]) == live["text_mark"])
    masked = F.aggregate(
        live["live"], docs[text_col],
        lambda text, f: F.overlay(
            text, F.repeat(F.lit("*"), f["value_end"] - f["value_start"]), f["value_start"] + 1,
            f["value_end"] - f["value_start"],
        ),
    )
    text = F.when(live["live"].isNull(), docs[text_col]).otherwise(masked).alias(text_col)
    return docs.join(live, same, "left").select(*[text if c == text_col else docs[c] for c in docs.columns])
