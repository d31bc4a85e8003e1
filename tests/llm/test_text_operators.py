"""Text operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import os
import random
import re
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ratingkit.llm import chat, decontamination, packing, page_text, personal_data, quality, secret_scan, token_counts, vector_search
from ratingkit.llm.near_duplicates import MinHash, near_duplicates, without_inner_stars
from ratingkit.llm.page_tree import FEATURES, PageTree

WORD_TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string"
ODD = ["", None, " ", "a", "a  b\n\n c ", "x" * 30_000, "<|endoftext|> don't É.é, ß.", "one two\tthree " * 3000, "日本 語"]


def odd_docs(spark, more=()):
    rows = [*enumerate([*ODD, *more]), (0, ""), (None, "a b c")]
    return spark.createDataFrame([(i, t, None if t is None else "s") for i, t in rows], DOCS).withColumn("score", F.lit("kept"))


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base * 8:
        words = list(words)
        for k in draw.sample(range(len(words)), draw.choice([0, 1, 4, 7, 12])):
            words[k] = f"new{draw.randint(0, 9999)}"
        texts.append(" ".join(words))
    docs = odd_docs(spark, texts)
    held = {r.doc_id: (r.text or "").lower().split() for r in docs.collect() if r.doc_id is not None}
    sets = {i: {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set() for i, w in held.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    for how in (MinHash(width=2), MinHash(width=2, block_rows=5)):  # the second deals stars into blocks
        rows = near_duplicates(docs, how).collect()
        assert len(rows) == docs.count()
        for r in rows:
            if r.doc_id is None:
                assert r.component_id is None and r.kept
            else:
                assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_without_own_ids_are_kept(spark):
    texts = [" ".join(f"{letter}{k}" for k in range(20)) for letter in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, texts[4]), (7, texts[4])]
    for some in (rows, rows[:2]):
        docs = spark.createDataFrame([(i, t, "s") for i, t in some], DOCS)
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
        assert sorted(r.text for r in kept) == sorted({t for _, t in some})


def test_stars_within_others_are_left_out(spark):
    stars = {1: {1, 2, 3, 4}, 2: {2, 3}, 3: {3, 4, 5}, 4: {4, 5}, 6: {6, 7}}
    rows = spark.createDataFrame([(c, n) for c, nodes in stars.items() for n in nodes], "centre long, node long")
    kept = {(r.centre, r.node) for r in without_inner_stars(rows).collect()}
    assert {c for c, _ in kept} == {1, 3, 4, 6}  # 4 is compared with the least star that holds it, 1, only
    assert kept == {(c, n) for c in (1, 3, 4, 6) for n in stars[c]}


def test_packed_sequences_give_the_documents_back(spark):
    docs = odd_docs(spark)
    packed = packing.pack(packing.token_pieces(docs, WORD_TOKENS, keep_ids=True)).collect()
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packing.pack(packing.token_pieces(docs, WORD_TOKENS, keep_ids=True))).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in packed)
    assert max(map(len, sequences.values())) <= 2048
    tokenizer = Tokenizer.from_file(WORD_TOKENS)
    for doc_id, text in enumerate(ODD[1:], 1):
        ids = [i for r in sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece) for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_sum_of_squares_fills_bins():
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 5000))[::-1]
    bins, offsets = packing.sum_of_squares(lengths, 100)
    used, gaps = np.bincount(bins, lengths), []
    for length in lengths:  # best fit, longest first
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    assert used.max() <= 100 and len(used) <= 1.02 * len(gaps)
    for k in range(50):
        inside = np.flatnonzero(bins == k)
        assert offsets[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1]]


def test_token_counts_of_prefixes(spark):
    tokenizer = Tokenizer.from_file(BYTE_TOKENS)
    docs = odd_docs(spark)

    def count(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    for r in token_counts.token_counts(docs, BYTE_TOKENS, limit=5).filter("doc_id > 0").collect():
        text = ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count(text), count(text) > 5)
        assert count(text[:r.fitting_chars]) <= 5 and (r.fitting_chars == len(text) or count(text[:r.fitting_chars + 1]) > 5)
    for r in token_counts.prefix_counts(docs.filter(F.length("text") < 100), BYTE_TOKENS).filter("doc_id > 0").collect():
        assert r.tokens == [count(ODD[r.doc_id][:k + 1]) for k in range(len(ODD[r.doc_id]))]


def test_token_limit_inside_long_words():
    draw = random.Random(4)
    letters = ["日本語中文的是不了人我在有他这", "abcXYZ019+/", "x", "x-", "ก็ไม่ได้", "é'redst,.\n"]
    tokenizer = Tokenizer.from_file(BYTE_TOKENS)
    words = ["".join(draw.choices(chars + more, k=400)) for chars in letters for more in ("", "。")]
    for limit in (1, 7, 60):
        counts = token_counts.PrefixCounts(pa.array(words), BYTE_TOKENS)
        for word, found in zip(words, counts.longest_prefixes(limit), strict=True):
            known = [len(tokenizer.encode(word[:k], add_special_tokens=False).ids) for k in range(1, len(word) + 1)]
            assert found == max((k for k, n in enumerate(known, 1) if n <= limit), default=0)


def test_counts_at_every_place_of_texts(spark):
    tokenizer, draw = Tokenizer.from_file(BYTE_TOKENS), random.Random(1)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'re", "'ll", "'s", "don't", "'", "é", "日", "😀", "<|endoftext|>", "<|end", "12", "...", "\x1c", "\x85"]
    table = token_counts.prefix_table(BYTE_TOKENS)
    for _ in range(1000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 20)))
        assert table.prefixes(text) == [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
    endless = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    counts = table.prefixes(endless)
    assert all(counts[k - 1] == len(tokenizer.encode(endless[:k], add_special_tokens=False).ids) for k in (1, 5_000, 777_777, 1_000_000))
    docs = odd_docs(spark).limit(0)
    assert token_counts.token_counts(docs, BYTE_TOKENS).count() == token_counts.prefix_counts(docs, BYTE_TOKENS).count() == 0


def test_quality_of_held_out_texts(spark):
    draw = random.Random(5)
    good = [" ".join(draw.choices(["this", "Text", "reads", "well,", "mostly."], k=40)) for _ in range(60)]
    junk = [" ".join(w + draw.choice("#$%") * 3 for w in t.split()) for t in good]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(good + junk)], DOCS)
    labels = docs.selectExpr("doc_id", "int(doc_id < 60) as quality").filter("doc_id % 2 = 0")
    model = quality.fit_quality(docs, labels)
    rows = quality.quality_scores(docs, model).filter("doc_id % 2 = 1").collect()
    assert all(r.predicted == (r.doc_id < 60) for r in rows)
    odd = quality.quality_scores(odd_docs(spark), model).collect()
    assert len(odd) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in odd)
    assert quality.quality_scores(docs, quality.fit_quality(docs, labels.limit(0))).filter("score <> 0.5").count() == 0


def test_long_benchmarks_are_searched_in_blocks(spark, monkeypatch):
    draw = random.Random(6)
    items = [(k, "".join(draw.choices("abcdefg ", k=60))) for k in range(30)]
    docs = spark.createDataFrame([(d, " -- ".join(t for _, t in items[d:d + 4]), "x") for d in range(30)] + [(90, None, None), (91, "clean", "")],
                                 "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        rows = decontamination.with_leaks(docs, benchmark)
        assert rows.count() == docs.count() and rows.columns.count("leaks") == 1
        return {r.doc_id: sorted(map(tuple, r.leaks)) for r in rows.collect()}

    whole = found()
    assert all(len(whole[d]) >= 4 for d in range(27)) and whole[90] == whole[91] == []
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    assert found() == whole


def test_leaks_are_found_despite_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    texts = [f"before {item} after", f"x {item.upper()}", item.replace("fox", "fix").replace("lazy ", "lazy"), "the quick brown fox", item[:40]]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "  "), (1, item)], "item_id long, text string")
    found = decontamination.with_leaks(odd_docs(spark, texts), benchmark)
    leaks = {r.doc_id - len(ODD): (r.start, r.end, r.distance) for r in decontamination.leaked_passages(found).collect()}
    assert leaks == {0: (7, 7 + len(item), 0), 1: (2, 2 + len(item), 0), 2: (0, len(item) - 1, 2)}
    assert decontamination.without_leaks(found).count() == found.count() - 3
    assert decontamination.with_leaks(odd_docs(spark), benchmark.limit(0)).filter("size(leaks) > 0").count() == 0


@pytest.mark.parametrize("pattern, text, most", [("abcd", "xxabxdxx", 2), ("abcd", "abcd", 0), ("aaaa", "bbbb", 4), ("kitten", "a sitting cat", 3)])
def test_closest_end_matches_the_table_method(pattern, text, most):
    row = list(range(len(pattern) + 1))
    ends = []
    for char in text:
        new = [0]
        for k, p in enumerate(pattern, 1):
            new.append(min(row[k] + 1, new[k - 1] + 1, row[k - 1] + (p != char)))
        row = new
        ends.append(row[-1])
    found = decontamination.closest_end(pattern, text, most)
    assert found == ((min(ends), ends.index(min(ends)) + 1) if min(ends) <= most else None)


def test_personal_data_and_secrets_have_exact_positions(spark):
    # Made-up addresses, numbers and credentials.
    text = "é ann@b.example.org, 10.0.0.300 and 10.0.0.255; +1 (555) 010-0199; 4111 1111 1111 1111; token = 'abcdef12'"
    docs = odd_docs(spark, [text])
    found = personal_data.summary(personal_data.personal_data(docs)).filter(F.col("doc_id") == len(ODD)).first()
    want = [f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in [
        ("email", "ann@b.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]]
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    assert found.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
    scan = secret_scan.secrets(docs)
    assert scan.count() == docs.count()
    masked = {r.doc_id: r.text for r in secret_scan.without_live_secrets(docs, scan).collect()}
    assert masked[len(ODD)] == re.sub("token = 'abcdef12", "[SECRET]", text) and masked[1] is None


@contextmanager
def read_whole(spark):
    """Read tables in one partition, as a cluster with fewer cores would."""
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_credentials_stay_with_their_rows_when_cores_change(spark):
    # Made-up credentials.
    rows = [(k, f"secret: only-mine-{k}" + " and more" * (k % 7), f"owner{k}") for k in range(64)]
    scan = secret_scan.secrets(spark.createDataFrame(rows, DOCS).repartition(8))
    with read_whole(spark):
        found = {r.doc_id: [s.hash for s in r.secrets] for r in scan.collect()}
    assert found == {k: [hashlib.sha256(f"only-mine-{k}".encode()).hexdigest()] for k in range(64)}


def test_copied_credentials_are_examples(spark):
    # Made-up credentials: one that many owners copied, and one with a single owner.
    rows = [(k, "secret: copied-everywhere", f"owner{k}") for k in range(5)] + [(9, "secret: only-mine", "owner9")]
    live = secret_scan.secrets(spark.createDataFrame(rows, DOCS)).selectExpr("doc_id", "secrets[0].live as live").collect()
    assert {r.doc_id for r in live if r.live} == {9}


def test_credentials_that_one_owner_repeats_are_live(spark):
    # Made-up credentials: one in 30 texts of a single owner, and one in 30 texts of three owners.
    rows = [(k, "secret: mine-repeated", "owner") for k in range(30)] + [(k, "secret: copied-often", f"owner{k % 3}") for k in range(30, 60)]
    docs = spark.createDataFrame(rows, DOCS)
    for more in ({}, {"repository_column": "doc_id", "example_repositories": 10}):
        found = secret_scan.secrets(docs, **more)
        assert {r.doc_id for r in secret_scan.summary(found).filter("n_live = 1").collect()} == set(range(30))
    masked = secret_scan.without_live_secrets(docs, secret_scan.secrets(docs))
    assert masked.filter("text = '[SECRET]'").count() == 30


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some with the control strings of templates.
    rows = [(1, 0, "system", "be brief"), *((1, k, "user" if k % 2 else "assistant", f"turn {k} " * 20) for k in range(1, 12)),
            (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<|end|>\n\\<\\|"), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, BYTE_TOKENS, budget=200, history=60)
    assert windows.filter("conv_id = 1 and window > 0 and not startswith(text, '<|system|>')").count() == 0
    assert windows.agg(F.max("n_tokens")).first()[0] <= 200
    read = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in (1, 2, 3):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        assert read[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (read[conv].loss_chars, read[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_with_long_turns_keep_to_the_budget():
    sizes = [20, 50, 60, 190, 10, 170, 300, 5]
    talk, windows = chat.Conversation(1, budget=200, history=60), []
    for k, size in enumerate(sizes):
        windows += talk.add(chat.Turn("user" if k else "system", f"{k};", size))
    windows.append(talk.close())
    assert [(w[2], w[4]) for w in windows] == [("0;1;2;", 130), ("3;4;", 200), ("0;4;5;", 200), ("6;", 300), ("0;7;", 25)]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [9.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 70)
    whole, want = np.floor(vectors * 256), []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect())) == want
    found = vector_search.top_inner_products(frame.repartition(8), F.col("vec_id") % 50 == 0)
    with read_whole(spark):  # after the first shard was searched
        assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("html, shown", [
    ("<html><head><title>T</title><article><p>One</article>", ["One"]),
    ("<head><meta charset=utf-8><title>T</title>One<p>Two", ["One", "Two"]),
    ("<head><title>T</title><script>x()</script></head><body><p>One", ["One"]),
    *((f"<div><{tag}><div>x</div>y</div><p>One</p>", ["One"]) for tag in ("button", "object", "video", "select")),
    ("<div><svg><g/><path d=''/></svg>One<button><p>x</button>Two</div>", ["OneTwo"]),
])
def test_text_after_elements_left_open_is_kept(html, shown):
    assert [node.text for node in PageTree(html).nodes if node.text] == shown


def test_main_text_of_pages(spark):
    model = page_text.fit_extractor(spark, pages=200, trees=10)
    html = ("<body><nav><a href=/>Home</a></nav><div class='article-body'><h1>A &amp; B</h1><p>First  part of the text, with words.<p>Second part."
            "<script>x()</script></div><div class='comments'><p>I disagree with all of this.</p></div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (1, "u", html)], "page_id long, url string, html string")
    rows = sorted((r.page_id, r.text, r.n_chars) for r in page_text.main_text(pages, model).collect())
    text = "A & B\n\nFirst part of the text, with words.\n\nSecond part."
    assert rows == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]


@pytest.mark.parametrize("siblings", [150, 250])
def test_place_among_siblings_is_told_for_any_number(siblings):
    rows = PageTree("<div>" + "<p>One.</p>" * siblings + "</div>").features()
    places = [row[FEATURES.index("sibling")] for row in rows[2::2]]
    assert places == [k / siblings for k in range(siblings)]
