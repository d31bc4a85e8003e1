"""Personal data: checked spans against plain patterns, and what the trained classifier adds."""

import random
import re

from ratingkit.llm.personal_data import BASE, personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and passes(digits), "phone": 8 <= len(digits) <= 15}[kind]


def card(draw, valid=True):
    """A made-up number of 16 digits that passes or fails the check."""
    while True:
        digits = "".join(draw.choices("0123456789", k=16))
        if passes(digits) == valid:
            return digits


def test_checked_spans_match_plain_patterns(spark):
    draw = random.Random(6)
    parts = ["ann@b.example", "@", "a.b@c", ".org", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "+1 (555) 010-0199", "+", "4111 1111 1111 1111", "12-34", " ", ", ", "x",
             "é", "\n", "0", "4111111111111111", "-", "("]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)] + ["", None, "9" * 50_000, "a" * 50_000 + "@"]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        want = [(kind, m.start(), m.end()) for kind in BASE for m in re.finditer(PLAIN[kind], texts[r.doc_id] or "") if holds(kind, m.group())]
        assert [(s.kind, s.start, s.end) for s in r.base] == want
    assert len(rows) == len(texts)


def test_classifier_adds_what_patterns_miss(spark):
    # Made-up card and phone numbers: alone, next to each other, and numbers that fail the check.
    draw = random.Random(9)
    texts, real, decoys = [], set(), set()
    for k in range(600):
        words = " ".join(draw.choices(["some", "words", "of", "text"], k=8))
        if k % 3 == 0:
            texts.append(f"{words} {card(draw) if k % 2 else '+1 (555) 010-0199'} {words}")
        elif k % 3 == 1:
            texts.append(f"{words} {card(draw, False)} {words}")
            decoys.add((k, len(words) + 1))
        else:
            first, second = card(draw, k % 2 == 0), draw.choice([card(draw), "+1 (555) 010-0199 77 1234567"])
            texts.append(f"{words} {first} {second} {words}")
            real.add((k, len(words) + 18))
            if second[0] != "+":
                (real if k % 2 == 0 else decoys).add((k, len(words) + 1))
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    added = {(r.doc_id, s.start) for r in found for s in r.spans if s.kind not in BASE}
    assert len(added & real) >= 0.95 * len(real)
    assert len(added & decoys) <= 0.05 * len(decoys) and len(added - real) <= 0.05 * len(added)
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
