"""Credentials in text, judged by who else has them.

Candidates are found by format. A credential that several owners hold is an example that was copied
from documentation; one that stays with a single owner looks live, however often that owner repeats
it. So every candidate's value is hashed and counted over the whole corpus, by distinct owners and,
where they are known, repositories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved
from ratingkit.llm.spans import counted, listed, redacted, with_matches

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
BASE = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
# Formats of credentials with a fixed prefix, and private keys.
PREFIXED = {
    "prefixed": r"\b(?:ghp_|gho_|glpat-|sk_live_|sk-|xox[abprs]-|AIza)[A-Za-z0-9_-]{20,}+|-----BEGIN [A-Z ]*PRIVATE KEY-----",
}
KINDS = [*BASE, *PREFIXED]
SCAN = "array<struct<start:int,rank:int,kind:string,end:int,hash:string>>"


def _secret(span: Column) -> Column:
    """The credential itself: for an assignment, what is assigned."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNED, 2)).otherwise(span["value"])


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
            repository_column: str | None = None, example_owners: int = 3, example_repositories: int = 20) -> DataFrame:
    """One row per row of ``docs``: the id as doc_id, text_hash, and ``secrets``, an array in order of start.

    An element has start and end (code points, end exclusive), rank and kind, a hash of the
    credential, its distinct owners and repositories, and live: false from ``example_owners`` owners
    on, if they hold it in at least ``example_repositories`` repositories. Without a
    ``repository_column``, repositories is null and owners decide alone. Null owners or repositories
    count as one. A null text counts as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    repository = F.coalesce(F.col(repository_column).cast("string"), F.lit("")) if repository_column else F.lit(None).cast("string")
    narrow = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"),
                         F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
                         repository.alias("repository"))
    spans = F.filter(F.concat(*(F.col(k) for k in KINDS)), lambda s: (s["kind"] != "assign") | (F.length(_secret(s)) >= 6))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (F.array_position(F.lit(KINDS), s["kind"]).cast("int")).alias("rank"), s["kind"].alias("kind"),
        s["end"].alias("end"), F.sha2(_secret(s), 256).alias("hash"))))
    rows = saved(with_matches(narrow, "text", BASE | PREFIXED)
                 .select("doc_id", "text_hash", "owner", "repository", ranked.cast(SCAN).alias("found"),
                         F.monotonically_increasing_id().alias("slot")))  # stored, as a later read may number rows anew
    held = saved(rows.filter(F.size("found") > 0).select("slot", "owner", "repository", F.explode("found").alias("s")))
    by_hash = F.col("s.hash").alias("hash")
    repositories = F.countDistinct("repository") if repository_column else F.lit(None).cast("long")
    spread = saved(held.groupBy(by_hash).agg(F.countDistinct("owner").alias("owners"), repositories.alias("repositories")))
    copied = (F.col("owners") >= example_owners) & F.coalesce(F.col("repositories") >= example_repositories, F.lit(True))
    known = held.select("slot", "s", by_hash).join(spread, "hash").groupBy("slot").agg(F.sort_array(F.collect_list(F.struct(
        "s.start", "s.rank", "s.kind", "s.end", "hash", "owners", "repositories", (~copied).alias("live")))).alias("secrets"))
    return (rows.select("slot", "doc_id", "text_hash").join(known, "slot", "left")
            .select("doc_id", "text_hash", F.coalesce("secrets", F.array()).alias("secrets")))


def summary(found: DataFrame) -> DataFrame:
    """Per row: spans counted by base kind, a digest of these spans, all spans as text, and how many
    look live."""
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *(counted("secrets", kind) for kind in BASE),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def without_live_secrets(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         mark: str = "[SECRET]") -> DataFrame:
    """The rows of ``docs`` with a mark in place of each credential that ``found``, from ``secrets``,
    calls live. Rows are matched by id and text, so repeated ids do no harm. Only texts with a candidate
    are moved."""
    live = saved(found.select("doc_id", "text_hash", F.filter("secrets", lambda s: s["live"]).alias("live_secrets"))
                 .filter(F.size("live_secrets") > 0).dropDuplicates(["doc_id", "text_hash"])
                 .select(F.col("doc_id").alias("live_id"), F.col("text_hash").alias("live_hash"), "live_secrets"))
    same = docs[id_column].eqNullSafe(live["live_id"]) & (F.xxhash64(docs[text_column].cast("string")) == live["live_hash"])
    masked = F.when(F.col("live_secrets").isNotNull(), redacted(docs[text_column], F.col("live_secrets"), mark)).otherwise(docs[text_column])
    candidate = F.coalesce(docs[text_column].rlike("|".join(f"(?:{p})" for p in (BASE | PREFIXED).values())), F.lit(False))
    joined = docs.filter(candidate).join(live, same, "left").select(*(masked.alias(c) if c == text_column else docs[c] for c in docs.columns))
    return joined.unionByName(docs.filter(~candidate))
