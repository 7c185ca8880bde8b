"""Text operators on small invented rows, against brute force."""

import base64
import datetime as dt
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from caseaudit.llm import (
    common, decontaminate, host_trust, line_dedup, quality_rules, secret_scan, simhash, toxicity, web_archive)

SCHEMA = "doc_id BIGINT, text STRING, n INT, line INT, kinds STRING"
WORDS = [f"w{n}x" for n in range(400)]
LONG = " ".join(WORDS[n % 397] + str(n // 397) for n in range(6000))
# Invented texts: near and exact copies, NULLs, empty and long ones, repeated rows.
TEXTS = [(1, " ".join(WORDS[:60])), (2, " ".join([*WORDS[:30], "changed", *WORDS[31:60]])), (3, " ".join(WORDS[:60])),
         (4, None), (5, ""), (6, LONG), (7, "short\nshort\n\nother line"), (7, "short\nshort\n\nother line"),
         (None, "no key here at all"), (8, " ".join(WORDS[100:160]) + "\n" + " ".join(WORDS[:60]))]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(d, t, 1, 2, "x") for d, t in TEXTS], SCHEMA)


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(documents):
    marks = {d: _fingerprint(t) for d, t in TEXTS}
    for r in simhash.near_duplicates(documents).collect():
        assert int(r.fingerprint, 16) == marks[r.doc_id]
        if r.doc_id is not None:
            near, seen = {r.doc_id}, set()
            while near - seen:
                d = (near - seen).pop()
                seen.add(d)
                near |= {e for e, m in marks.items() if e is not None and (m ^ marks[d]).bit_count() <= 2}
            assert r.component_id == min(near)
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_tiles_find_every_close_pair(spark):
    rng = np.random.default_rng(1)
    marks = rng.integers(-2 ** 62, 2 ** 62, 300)
    marks = np.unique(np.concatenate([marks, marks ^ (1 << rng.integers(0, 62, 300)), marks[:99] ^ 3]))
    frame = spark.createDataFrame([(int(m),) for m in marks], "fingerprint BIGINT")
    parent = {int(m): int(m) for m in marks}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in simhash.links(frame, 2, tile=3).collect():
        assert (r.a ^ r.b) and root(r.a) is not None
        parent[root(r.a)] = root(r.b)
    for i, j in zip(*np.nonzero(np.bitwise_count((marks[:, None] ^ marks).view(np.uint64)) <= 2)):
        assert root(int(marks[i])) == root(int(marks[j]))


def test_repeated_lines_go_and_the_first_stays(documents):
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents).collect()}
    assert rows[1].text == TEXTS[0][1] and rows[2].text == "" == rows[3].text
    assert rows[4].text is None and rows[6].text == LONG
    assert rows[7].text == "short\n\nother line" and rows[7].removed_lines == 1
    assert rows[8].text == " ".join(WORDS[100:160]) and rows[8].kinds == "x"
    assert line_dedup.without_repeated_lines(documents.limit(0)).count() == 0


def test_benchmark_items_are_found_inside_long_documents(spark, documents):
    items = [(1, " ".join(LONG.split()[3000:3040]).upper()), (2, "KEY here"), (3, None), (4, " ".join(WORDS[200:240])),
             (5, "here key"), (6, "short")]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = decontaminate.contained_items(documents, benchmark).collect()
    assert sorted(found, key=str) == [(6, 1, 1.0), (7, 6, 1.0), (7, 6, 1.0), (None, 2, 1.0)]
    assert decontaminate.contained_items(documents, benchmark.limit(0)).count() == 0


def test_benchmark_recall_by_item_length(spark):
    # Made-up documents of random words, each holding one item of 1 to 40 words.
    rng = random.Random(3)
    vocabulary = [f"v{n}" for n in range(50_000)]
    sizes = [1, 2, 3, 4, 5, 6, 8, 13, 40] * 60
    items = [(n, " ".join([f"item{n}", *rng.sample(vocabulary, size - 1)])) for n, size in enumerate(sizes)]
    texts = [(n, " ".join([*rng.choices(vocabulary, k=rng.randrange(400)), text, *rng.choices(vocabulary, k=200)]))
             for n, text in items]
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(
        spark.createDataFrame(texts, "doc_id BIGINT, text STRING"),
        spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()}
    assert all(a == b for a, b in found)  # every item has a word of its own
    for size in sorted(set(sizes)):
        wanted = [n for n, s in enumerate(sizes) if s == size]
        recall = sum((n, n) in found for n in wanted) / len(wanted)
        assert recall == 1 if size != 5 else recall > 0.95, (size, recall)


def test_secret_spans(spark):
    # Made-up credentials.
    text = "é password: hunter22, secret: token: abcdefgh AKIA" + "A1" * 8 + " " + "0a" * 12
    rows = spark.createDataFrame([(1, text), (2, None), (1, text)], "doc_id BIGINT, text STRING")
    found = {(r.doc_id, r.spans) for r in secret_scan.scan(rows).select(
        "doc_id", secret_scan.spans("found").alias("spans")).collect()}
    at = text.index("AKIA")
    assert found == {(1, f"assign:2:20,access:{at}:{at + 20},hex:{at + 21}:{at + 45}"), (2, "")}
    assert secret_scan.trigram_query(secret_scan.RULES[2]) == []


def test_spans_equal_regular_expressions_in_texts_of_many_matches(spark):
    # Made-up credentials, some of which are too short to count.
    rng = random.Random(8)
    parts = ["password=abc", "token: a.b-c_d=", "AKIA" + "B" * 16, "AKIA" + "B" * 15, "0a" * 12, "0a" * 11, "word", "é",
             "ghp_" + "a" * 36, "Secret = x1y2z3"]
    texts = [" ".join(rng.choices(parts, k=k)) for k in (0, 1, 30, 300, 3000)] + ["0a" * 12 + " " + "0b1 " * 3, ("0a" * 12 + " ") * 40_000]
    got = {r.doc_id: r.spans for r in secret_scan.scan(spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text STRING")).select("doc_id", secret_scan.spans("found").alias("spans")).collect()}
    for n, text in enumerate(texts):
        found = sorted((m.start(), order, f"{rule.kind}:{m.start()}:{m.end()}") for order, rule in enumerate(secret_scan.RULES)
                       for m in re.finditer(rule.pattern, text, re.IGNORECASE * rule.ignore_case)
                       if len(m[rule.group]) >= rule.minimum)
        assert got[n] == ",".join(span for _, _, span in found)


def test_text_statistics(documents, spark):
    block = " ".join(WORDS[:10])
    rows = spark.createDataFrame([(1, f"{block} mid {block}"), (2, None), (3, "a# <b>\n \na# <b>")],
                                 "doc_id BIGINT, text STRING")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality_rules.text_statistics(rows).collect()}
    assert got == {1: (21, 2 * len(block.replace(" ", "")) + 3, 0, 0, 20), 2: (0, 0, 0, 0, 0), 3: (4, 10, 6, 1, 0)}
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    assert quality_rules.judge(documents, labels).count() == len(TEXTS)


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    # b.org links to a blocked host only; c.org is linked by an allowed one.
    pages = [(1, "http://x.net/es/1", None), (2, "http://b.org/1", '<a href="http://X.net/es/1">'),
             (3, "http://ok.com/1", "<a href='//c.org/'>"), (4, "HTTP no host", ""), (5, None, None),
             *[(10 + n, f"http://x.net/es/{n}", "") for n in range(9)]]
    frame = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in host_trust.judge(frame).collect()}
    assert got[1] == ("x.net", "net/es/", "block") and got[2] == ("b.org", None, "block")
    assert got[3] == ("ok.com", "com/", "allow") and got[4] == got[5] == ("", None, "allow")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_archives_round_trip(spark, out_dir, zone):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "http://c/", "\r\n\r\n" * 3),
             (5, "http://d/", "twice"), (5, "http://d/", "twice"), (None, "http://e/", "<p>é</p>"), (6, "http://f/", "x" * 9000)]
    frame = spark.createDataFrame([(*p, "a", 0) for p in pages],
                                  "page_id BIGINT, url STRING, html STRING, archive STRING, length INT").repartition(3)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        index = web_archive.write_archives(frame, out_dir, archive_bytes=4000)
        rows = web_archive.read_records(index).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len({(r.path, r.start) for r in index.collect()}) == len(rows) == len(pages)
    for page_id, _, html in pages:
        body, r = (html or "").encode(), next(r for r in rows if r.page_id == page_id)
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (bytes(r.payload), r.refers_to) == (body, None) if page_id not in (1, None) else (r.payload, r.refers_to) == (None, 2)
    written = b"".join(open(r.path.removeprefix("file:"), "rb").read() for r in index.select("path").distinct().collect())
    stamp = dt.datetime.strptime(re.search(rb"WARC-Date: (\S+)", written)[1].decode(), "%Y-%m-%dT%H:%M:%SZ")
    assert abs(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - stamp) < dt.timedelta(minutes=10)
    assert written.count(b"WARC/1.1\r\n") == len(pages)


def test_no_pages_give_no_records(spark, out_dir):
    frame = spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")
    assert web_archive.read_records(web_archive.write_archives(frame, out_dir)).count() == 0


def test_paths_are_named_for_arrow():
    assert web_archive._arrow_uri("s3a://bucket/a") == "s3://bucket/a"
    assert web_archive._arrow_uri("file:/tmp/a") == "file:///tmp/a"


def test_toxicity_is_learned_without_clean_labels(spark):
    rng = np.random.default_rng(3)
    rows = [(n, " ".join(rng.choice(WORDS, 50)) + (" vileword" if n % 5 == 0 else "")) for n in range(900)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(450)], "doc_id BIGINT, toxic INT")
    model = toxicity.train(documents, labels)
    right = [(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in toxicity.score(documents, model).collect() if r.doc_id >= 450]
    assert np.mean(right) > 0.97
    none = toxicity.train(documents, labels.limit(0))
    assert toxicity.score(spark.createDataFrame([(1, None)], documents.schema), none).first().score < 0.01


def test_repeated_lines_equal_brute_force(spark):
    # Made-up lines: variants of a few templates, with frequent and rare words.
    rng = random.Random(5)
    common = [f"w{i}" for i in range(12)]
    templates = [[rng.choice(common) if rng.random() < 0.4 else f"r{t}x{i}"
                  for i in range(rng.choice((1, 4, 9, 30, 150)))] for t in range(25)]

    def line():
        found = list(rng.choice(templates))
        for _ in range(rng.choice((0, 0, 1, 2, len(found) // 7))):
            found[rng.randrange(len(found))] = rng.choice(common + [f"n{rng.randrange(400)}"])
        return " ".join(found[:rng.choice((len(found), len(found), 1 + len(found) * 9 // 10))])

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 6)))) for i in range(220)]
    seen, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for one in text.split("\n"):
            mine = set(one.split())
            if not any(len(mine & s) * 5 >= 4 * len(mine | s) for s in seen):
                kept.append(one)
            seen.append(mine)
        expected[doc_id] = "\n".join(kept)
    frame = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame).collect()} == expected


def test_lines_unlike_all_others_are_not_staged_word_by_word(spark, monkeypatch):
    # Made-up lines: ten variants of one, and many that share single words but are not similar.
    variants = [" ".join([*WORDS[:30], f"own{n}"]) for n in range(10)]
    others = [" ".join(WORDS[40 + (n * k) % 331] for k in range(1, 21)) for n in range(1, 200)]
    frame = spark.createDataFrame(list(enumerate(variants + others)), "doc_id BIGINT, text STRING")
    staged, write = [], common._write

    def counted(df, path):
        table = write(df, path)
        staged.append(table.count())
        return table

    monkeypatch.setattr(common, "_write", counted)
    rows = {r.doc_id: r.removed_lines for r in line_dedup.without_repeated_lines(frame).collect()}
    assert [rows[n] for n in range(10)] == [0] + [1] * 9
    assert sum(staged) < 6 * len(rows)


def test_lines_are_shuffled_once_to_meet_each_other(spark, monkeypatch):
    # Made-up lines: prefixes of one, of lengths around that from which more parity bits are used.
    sizes = [line_dedup.LONG + n for n in (-9, 0, 1, 6, 40)]
    frame = spark.createDataFrame([(n, " ".join(WORDS[:n])) for n in sizes], "doc_id BIGINT, text STRING")
    plans, write = [], common._write

    def noted(df, path):
        plans.append((path, df._jdf.queryExecution().executedPlan().toString()))
        return write(df, path)

    monkeypatch.setattr(common, "_write", noted)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = line_dedup.without_repeated_lines(frame).orderBy("doc_id").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.removed_lines for r in rows] == [0, 1, 1, 1, 0]
    assert sum("line-pairs" in path and "ReusedExchange" in plan for path, plan in plans) == line_dedup.PASSES


def test_large_families_of_variants_keep_the_first_line(spark, monkeypatch):
    # Made-up variants of one line.
    monkeypatch.setattr(line_dedup, "CROWD", 5)
    frame = spark.createDataFrame([(n, " ".join([*WORDS[:30], f"own{n}"])) for n in range(20)], "doc_id BIGINT, text STRING")
    assert [r.doc_id for r in line_dedup.without_repeated_lines(frame).where("removed_lines = 0").collect()] == [0]
