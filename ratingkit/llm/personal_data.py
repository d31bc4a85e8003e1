"""Personal data in text, by weak supervision with SQL functions only.

Four kinds have a checked format and are always reported: e-mail addresses, IP addresses, card
numbers and phone numbers with a country code. Looser candidates are reported if a classifier accepts
them: names after a title, national ids and the like, and card and phone numbers that their checked
pattern misses because other digits stand next to them.

Nobody labels the classifier's training data. Labelers that look at the format, at check digits, at word
lists and at the text around a span vote on every span. For each kind, expectation maximisation estimates
how reliable each labeler is and how likely each combination of votes means personal data. What passes a
check is certain to be, and what fails it is certain not to be. A logistic classifier on votes, kind and what else stands nearby is trained
on these likelihoods. All of this needs only the number of spans for each combination, so its input stays
small at any corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import saved
from ratingkit.llm.spans import counted, listed, with_matches

# A match of these patterns can only begin at the start of a run of its characters or where the last
# match ended; the first group says so, which keeps long runs from being searched at every position.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "card_number": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
    "phone_number": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}(?![0-9])",
    "name": r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
    "national_id": r"(?<![0-9A-Za-z.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "local_phone": r"(?<![0-9A-Za-z.+)-])(?<![0-9)]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9A-Za-z-])",
    "birth_date": r"(?<![0-9./-])(?:[0-3]?[0-9][./-][01]?[0-9][./-]|[0-9]{4}-[01][0-9]-)(?:19|20)?[0-9]{2}(?![0-9./-])",
}
# Matches of checked kinds that fail the check. They are examples to learn from and never reported.
FAILED = {kind: f"no_{kind}" for kind in BASE}
# Kinds whose labelers are judged together with those of a checked kind.
FAMILY = {"card_number": "card", "phone_number": "phone"} | {failed: kind for kind, failed in FAILED.items()}

# Common given names, and domains of public mail providers.
GIVEN_NAMES = ["Ahmed", "Ana", "Anna", "Carlos", "David", "Elena", "Emma", "Hans", "Ivan", "James", "Jean", "John", "José", "Juan",
               "Karl", "Laura", "Li", "Maria", "Marie", "Mary", "Michael", "Mohammed", "Paul", "Peter", "Pierre", "Robert", "Sofia", "Thomas"]
MAIL_HOSTS = ["gmail", "gmx", "hotmail", "icloud", "mail", "outlook", "proton", "yahoo"]


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a span."""
    before, after, value = F.lower(span["before"]), F.lower(span["after"]), span["value"]
    return {
        "format": value.rlike(r"^\+[0-9]{1,3}[ (.-]|\.[A-Za-z]{2,6}$|^[0-9]{16}$|^[0-9]{4}([ -][0-9]{4}){3}$|^[1-9][0-9]*\.|^\p{L}+\.? \p{L}+ \p{L}+$|^(?!000|666|9)[0-9]{3}-(?!00)"),
        "names": value.rlike(r"\b(" + "|".join(GIVEN_NAMES) + r")\b|@(" + "|".join(MAIL_HOSTS) + r")[0-9]*\."),
        "cue_before": before.rlike(r"\b(address|born|call|card|cell|contact|dear|e-?mail|fax|from|ip|mobile|name|phone|reach|ssn|tel|visa|write)\b[^.!?\n]{0,20}$"),
        "other_meaning": before.rlike(r"\b(build|chapter|figure|isbn|invoice|order|page|part|release|section|serial|table|v|version)\b[^\p{L}]{0,5}$"),
        "stands_alone": before.rlike(r"(^|[\s(\[<\"':,;|])$") & after.rlike(r"^($|[\s)\]>\"':,;.|!?])"),
        "check_digit": F.call_function("luhn_check", _digits(value)) & (F.length(_digits(value)) > 12),
    }


def surroundings(span: Column) -> dict[str, Column]:
    """What else the final classifier looks at."""
    around = F.concat_ws(" ", span["before"], span["after"])
    return {"near_contact": around.rlike(r"@|\+[0-9]"), "near_digits": around.rlike("[0-9]{3}"), "starts_line": span["before"].rlike(r"(^|\n)\s*$")}


LABELERS = ["format", "names", "cue_before", "other_meaning", "stands_alone", "check_digit"]
SURROUNDINGS = ["near_contact", "near_digits", "starts_line"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(span: Column) -> Column:
    """Whether a match of a checked kind passes its check."""
    digits = _digits(span["value"])
    return (F.when(span["kind"] == "ip", span["value"].rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$"))
            .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(8, 15))
            .otherwise(F.lit(True)))


def _missed(span: Column) -> Column:
    """Whether a loose match has digits beside it, so that the checked pattern has taken them in. Otherwise
    that pattern has judged the card or phone number itself."""
    before, after = span["before"], span["after"]
    next_to = before.rlike("[0-9][ -]?$") | (before.rlike("^[ -]?$") & (span["start"] > F.length(before)))
    return (F.when(span["kind"] == "card_number", next_to | after.rlike("^[ -]?[0-9]") | (after.rlike("^[ -]$")))
            .when(span["kind"] == "phone_number", after.rlike("^[ ().-]*[0-9]")).otherwise(F.lit(True)))


# The kind of a span, its votes and its surroundings.
Group = tuple[str, tuple[bool, ...], tuple[bool, ...]]


def estimate(counts: dict[Group, int], rounds: int = 50) -> dict[tuple[str, tuple[bool, ...]], float]:
    """The likelihood of personal data for each kind and combination of votes, by expectation maximisation.

    It begins with the share of votes in favour; ``other_meaning`` votes against. Matches of checked kinds
    are known to be personal data or not. Labelers have reliabilities of their own for each kind.
    """
    known = dict.fromkeys(BASE, 1.0) | dict.fromkeys(FAILED.values(), 0.0)
    against, families = LABELERS.index("other_meaning"), {}
    for (kind, vote, _), n in counts.items():
        votes_of = families.setdefault(FAMILY.get(kind, kind), {})
        votes_of[known.get(kind), vote] = votes_of.get((known.get(kind), vote), 0) + n
    found = {}
    for family, totals in families.items():
        likely = {(sure, v): (sum(x != (k == against) for k, x in enumerate(v)) + 0.5) / (len(v) + 1) if sure is None else sure for sure, v in totals}
        everything = sum(totals.values())
        for _ in range(rounds):
            real = sum(likely[v] * n for v, n in totals.items())
            prior = (real + 1) / (everything + 2)
            rates = [((sum(likely[v] * n for v, n in totals.items() if v[1][k]) + 1) / (real + 2),
                      (sum((1 - likely[v]) * n for v, n in totals.items() if v[1][k]) + 1) / (everything - real + 2)) for k in range(len(LABELERS))]
            for sure, v in totals:
                yes = prior * math.prod(r if x else 1 - r for x, (r, _) in zip(v, rates, strict=True))
                no = (1 - prior) * math.prod(r if x else 1 - r for x, (_, r) in zip(v, rates, strict=True))
                likely[sure, v] = yes / (yes + no) if sure is None else sure
        found |= {(kind, v): likely[known.get(kind), v] for kind, v, _ in counts if FAMILY.get(kind, kind) == family}
    return found


def _features(kind: str, vote: tuple[bool, ...], around: tuple[bool, ...]) -> list[str]:
    """What holds for a span: the labelers of each kind have weights of their own."""
    cast = [name for name, x in zip(LABELERS, vote, strict=True) if x]
    return ["bias", kind, *(f"{kind} {name}" for name in cast), *(name for name, x in zip(SURROUNDINGS, around, strict=True) if x)]


def train(counts: dict[Group, int], likely: dict[tuple[str, tuple[bool, ...]], float], steps: int = 500) -> dict[str, float]:
    """Weights of a logistic classifier, fitted to the estimated likelihoods. Each kind counts the same,
    however many spans it has."""
    totals: dict[str, int] = {}
    for (kind, _, _), n in counts.items():
        totals[kind] = totals.get(kind, 0) + n
    weights = {name: 0.0 for group in counts for name in _features(*group)}
    for _ in range(steps):
        slope = dict.fromkeys(weights, 0.0)
        for (kind, vote, around), n in counts.items():
            active = _features(kind, vote, around)
            missed = likely[kind, vote] - 1 / (1 + math.exp(-sum(weights[a] for a in active)))
            for name in active:
                slope[name] += missed * n / totals[kind]
        weights = {name: w + slope[name] - 0.001 * w for name, w in weights.items()}
    return weights


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id as doc_id, base (spans of the four checked kinds) and
    spans (those and the accepted looser ones), both by kind and then start.

    A span has kind, start and end (code points, end exclusive), value, and text before and after. A
    null text counts as empty and has no spans. Repeated rows are kept, other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = with_matches(texts, "text", BASE | LOOSE)
    checked = F.concat(*(F.col(k) for k in BASE))
    base = F.filter(checked, _holds)
    failed = F.transform(F.filter(checked, lambda s: ~_holds(s)), lambda s: s.withField("kind", F.concat(F.lit("no_"), s["kind"])))
    loose = F.filter(F.concat(*(F.col(k) for k in LOOSE)), _missed)
    voted = F.transform(F.concat(F.col("base"), failed, loose), lambda s: F.struct(
        s.alias("span"), *(F.coalesce(v, F.lit(False)).alias(name) for name, v in (votes(s) | surroundings(s)).items())))
    rows = saved(found.withColumn("base", base).select("doc_id", "base", voted.alias("voted")))
    names = [*LABELERS, *SURROUNDINGS]
    groups = rows.select(F.explode("voted").alias("v")).groupBy(F.col("v.span.kind").alias("kind"), *(F.col(f"v.{name}") for name in names)).count().collect()
    counts = {(g["kind"], tuple(g[name] for name in LABELERS), tuple(g[name] for name in SURROUNDINGS)): g["count"] for g in groups}
    weights = train(counts, estimate(counts))

    def accepted(v: Column) -> Column:
        def weight(name: str, holds: Column) -> Column:
            return F.when(holds, weights.get(name, 0.0)).otherwise(0.0)

        score = F.lit(weights.get("bias", 0.0))
        for kind in LOOSE:
            own = v["span"]["kind"] == kind
            score += weight(kind, own) + sum((weight(f"{kind} {name}", own & v[name]) for name in LABELERS if f"{kind} {name}" in weights), F.lit(0.0))
        for name in SURROUNDINGS:
            score += weight(name, v[name])
        return v["span"]["kind"].isin(*BASE) | (v["span"]["kind"].isin(*LOOSE) & (score >= 0))

    return rows.select("doc_id", "base", F.transform(F.filter("voted", accepted), lambda v: v["span"]).alias("spans"))


def summary(found: DataFrame) -> DataFrame:
    """Per row: spans counted by checked kind, a digest of these spans, and all spans as text."""
    return found.select("doc_id", *(counted("base", kind) for kind in BASE),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
