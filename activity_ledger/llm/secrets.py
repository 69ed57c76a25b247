"""Secrets in texts, alone and as parts of one credential.

Some secrets show by their form: a value assigned to a name such as
``password``, an access key id, a long hexadecimal string.  The parts of a
multipart credential do not: a 40-character key or an endpoint's address is
harmless by itself.  These weak candidates are reported only where their
complements stand within the same scope, a stretch of text around them: a key
near an access key id, and an endpoint near both an access key id and a key or
an assigned value.

The parts are interval-joined by a range window over each document's
candidates, which looks up what lies within the scope without forming pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_ledger.llm.tables import keep

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6

# Kinds of span in the order in which spans with one start are listed.  The first three are reported
# wherever they match, the others only next to their complements.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
    "endpoint": r"https?://[^\s\"'<>]+",
}
KINDS = list(PATTERNS)
STRONG = ("assign", "access", "hex")


def _measured(kind: str, gaps: Column, matches: Column) -> Column:
    """Per match its kind, rank, length, and the length of the text since the match before."""
    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    valid = lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= SHORTEST_VALUE if kind == "assign" else F.lit(True)
    measured = F.transform(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        lambda p, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("nth"),
            F.length(p["gap"]).cast("long").alias("gap"),
            F.length(p["match"]).cast("long").alias("length"),
            valid(p["match"]).alias("valid"),
        ),
    )
    none = F.array().cast("array<struct<kind:int,nth:int,gap:bigint,length:bigint,valid:boolean>>")
    return F.when(F.size(matches) > 0, measured).otherwise(none)


def scan_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text", scope: int = 400) -> DataFrame:
    """Find secrets in each document.

    Returns per input row ``key`` and ``spans``, an array of (start, order,
    kind, end) in code points with ``end`` exclusive, sorted by start and then
    by the order of ``PATTERNS``.  Parts of one credential may lie up to
    ``scope`` characters apart.

    NULL and empty texts have no spans.  Repeated rows are scanned one by one.
    The intermediate table holds lengths only, never a secret.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    matched = docs.select(
        F.col(key).alias("key"),
        value.alias("text"),
        *[F.regexp_extract_all(value, F.lit(p), F.lit(0)).alias(f"{k}_matches") for k, p in PATTERNS.items()],
    )
    split = matched.select(
        "key",
        *[f"{k}_matches" for k in KINDS],
        *[
            F.when(F.size(f"{k}_matches") > 0, F.split("text", p, -1)).otherwise(F.array().cast("array<string>")).alias(f"{k}_gaps")
            for k, p in PATTERNS.items()
        ],
    )
    candidates = F.concat(*[_measured(k, F.col(f"{k}_gaps"), F.col(f"{k}_matches")) for k in KINDS])
    scanned = keep(
        split.select(F.monotonically_increasing_id().alias("row"), "key", candidates.alias("candidates")), "secret-spans"
    )

    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        scanned.select("row", F.inline("candidates"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where("valid")
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    beside = lambda *kinds: F.max(F.col("kind").isin([KINDS.index(k) for k in kinds])).over(near)
    linked = (
        placed.withColumn("by_access", beside("access"))
        .withColumn("by_secret", beside("assign", "key"))
        .where(
            F.col("kind").isin([KINDS.index(k) for k in STRONG])
            | ((F.col("kind") == KINDS.index("key")) & F.col("by_access"))
            | ((F.col("kind") == KINDS.index("endpoint")) & F.col("by_access") & F.col("by_secret"))
        )
    )
    name = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1)
    spans = linked.groupBy("row").agg(
        F.sort_array(
            F.collect_list(F.struct("start", F.col("kind").alias("order"), name.alias("kind"), "end"))
        ).alias("spans")
    )
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    return scanned.join(spans, "row", "left").select(F.col("key").alias(key), F.coalesce("spans", none).alias("spans"))
