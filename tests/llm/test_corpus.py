"""Corpus operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import chat, decontaminate, exact, html_text, near, packing, quality, secret_scan, urls, warc

# Made-up texts: copies that differ in white space, near copies, odd and empty rows.
BASE = " ".join(f"word{i % 37} part{i}" for i in range(60))
TEXTS = [
    BASE,
    BASE.replace(" ", "\t", 3),
    BASE + " more",
    BASE.replace("part30", "changed"),
    "Short text.",
    "short  TEXT.",
    "",
    None,
    "é ü \x00 ß",
    "a" * 50_000,
    " ".join(f"other{i}" for i in range(3000)),
    "one two three",
    BASE,
    "one<|endoftext|>two <|endoftext|> three",
    "<|startoftext|>one <|startoftext|>\n<|endoftext|><|startoftext|> two",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


def test_exact_groups(docs):
    groups: dict[str, list] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
        for k, g in groups.items()
        for _, i in g
    }
    rows = exact.exact_duplicates(docs, capacity=2).collect()
    assert {r[0]: tuple(r)[1:] for r in rows if r[0] is not None} == expected
    assert len(rows) == len(TEXTS) + 1


def test_directory_splits_overfull_buckets():
    counts = {0b0000: 3, 0b0001: 3, 0b1000: 1}
    slots = exact.grow_directory(counts, capacity=4, max_depth=4)
    assert len(slots) == 16 and slots[0] != slots[1]
    assert len(set(slots[8:])) == 1
    assert exact.grow_directory({5: 100}, capacity=4, max_depth=4)[5] != exact.grow_directory({5: 100}, 4, 4)[4]


def test_bucket_owners_settle_their_chains(spark, capfd):
    rows = spark.range(3000).selectExpr(
        "xxhash64(id % 1000) as key", "sha2(string(id % 1000), 256) as digest", "struct(id) as best", "1L as size"
    )
    entries = rows.withColumn("slot", exact.F.shiftrightunsigned("key", 64 - exact.MAX_DEPTH))
    counts = {r.slot: r["count"] for r in entries.groupBy("slot").count().collect()}
    chains = exact.settled_chains(entries, exact.grow_directory(counts, capacity=50))
    settled = chains.withColumn("owner", exact.F.spark_partition_id()).collect()
    assert len(settled) == 1000 and {r.group_size for r in settled} == {3}
    assert len({r.bucket for r in settled}) > 20
    assert len({(r.bucket, r.owner) for r in settled}) == len({r.bucket for r in settled})
    chains.explain()
    plan = capfd.readouterr().out
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def _near_truth(size):
    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets, label = [runs(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block_runs", [near.BLOCK_RUNS, 100])
def test_near_duplicates(docs, block_runs):
    rows = near.near_duplicates(docs, size=4, block_runs=block_runs).collect()
    assert {r.id: (r.runs, r.component) for r in rows if r.id is not None} == _near_truth(4)


def test_benchmark_matches(spark, docs):
    items = [(1, " ".join(BASE.split()[10:25])), (2, "Three"), (3, None), (4, "..."), (5, "absent " * 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: r for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert (got[0].n_words, got[0].n_hit, got[0].items) == (120, 15, ["1"])
    assert [tuple(m) for m in got[0].matches] == [(10, 15, "1", 0)]
    assert (got[11].n_hit, got[11].items) == (1, ["2"])
    assert got[7].n_words == got[6].n_words == got[10].n_hit == 0


def test_longest_matches_of_random_texts(spark):
    """Every match of three or more words that cannot be made longer, by brute force."""
    draw = np.random.default_rng(5)
    make = lambda n: [" ".join(draw.choice(list("abc"), k)) for k in draw.integers(0, 25, n)]
    texts, items = make(60), [*make(12), "a", "b", "c a"]
    expected = set()
    for d, text in enumerate(texts):
        a = text.split()
        for i, item in enumerate(items):
            b = item.split()
            for x, y in np.ndindex(len(a), len(b)):
                if x and y and a[x - 1] == b[y - 1]:
                    continue
                n = 0
                while x + n < len(a) and y + n < len(b) and a[x + n] == b[y + n]:
                    n += 1
                if n >= min(3, len(b)):
                    expected.add((d, x, n, str(i), y))
    rows = decontaminate.benchmark_matches(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
        window=3,
    ).collect()
    got = [(r.id, *m) for r in rows for m in r.matches]
    assert len(got) == len(set(got)) and set(got) == expected
    for r in rows:
        assert r.n_hit == len({w for m in r.matches for w in range(m.start, m.start + m.length)})


def test_benchmark_in_blocks(spark, docs, monkeypatch):
    words = BASE.split()
    items = [(k, " ".join(words[k : k + 12])) for k in (0, 6, 50)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = decontaminate.benchmark_matches(docs, benchmark).collect()
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 10)
    parts = decontaminate.benchmark_matches(docs, benchmark).collect()
    key = lambda rows: Counter(
        (r.id, r.n_words, r.n_hit, tuple(sorted(r.items)), tuple(sorted(r.matches))) for r in rows
    )
    assert key(whole) == key(parts)


def test_packing_is_a_round_trip(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file, end_id=2, window=512).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.id == i)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence, r.offset)):
        assert r.offset == ends.get(r.sequence, 0)
        ends[r.sequence] = r.offset + r.length
    assert max(ends.values()) <= 512


def test_recipes_use_up_what_fits():
    lengths = np.array([3000] * 50 + [1096] * 50)
    plan = packing.plan_batch(lengths)
    assert all(length in (3000, 1096) for _, _, length, _, _ in plan[:90])
    assert len({s for *_, s, _ in plan}) <= 51


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40)]
        rows.append((i, " ".join(words if i % 3 else [w.upper() + "!!" for w in words]), int(i % 3 > 0)))
    frame = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")
    scored = quality.score_quality(frame.drop("quality"), frame.drop("text")).collect()
    held = [r for r in scored if r.held_out]
    assert len(scored) == 301 and len(held) > 50
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95
    none = quality.score_quality(frame.drop("quality"), frame.drop("text").limit(0)).collect()
    assert {r.score for r in none} == {0.5}


def test_level_with_the_fewest_errors():
    assert quality.best_step({-4: (5, 0), 2: (0, 9)}) == -0.5
    assert quality.best_step({-4: (5, 0), -3: (0, 2), 0: (1, 0), 2: (0, 9)}) == -3
    assert quality.best_step({0: (3, 2)}) == 1


def test_secrets(spark):
    # Made-up credentials, written for this test.
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [
        f"é password = 'hunter2hunter2' and {key}; token: abc",
        "secret=token: abcdefghij " + "0123456789abcdef" * 3,
        None,
        "",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: [tuple(s)[:3] for s in r.secrets] for r in secret_scan.find_secrets(frame).collect()}
    assert got[0] == [(2, "assign", 28), (34, "access", 54)]
    assert got[1] == [(25, "hex", 73)]
    assert got[2] == got[3] == []


def test_random_strings_are_told_from_identifiers(spark):
    rng = np.random.default_rng(5)
    alphabet = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    noise = ["".join(rng.choice(alphabet, 24)) for _ in range(200)]
    names = ["".join(rng.choice(["data", "set", "name", "item", "value"], 5)) for _ in range(200)]
    rows = [(n, True) for n in noise[:150]] + [(n, False) for n in names[:150]]
    table = secret_scan.transitions(spark.createDataFrame(rows, "text string, random boolean"))
    ratio = secret_scan.randomness(secret_scan.F.col("text"), table)
    held = spark.createDataFrame([(n,) for n in noise[150:] + names[150:]], "text string")
    scores = [r[0] for r in held.select(ratio).collect()]
    assert min(scores[:50]) > max(scores[50:])


def _share_found(spark, tokens):
    """The share of tokens that are found as random strings, each in a text of its own."""
    frame = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(tokens)], "doc_id long, text string")
    rows = secret_scan.find_secrets(frame).collect()
    return np.mean([[s.text for s in r.secrets if s.kind == "random"] == [tokens[r.id]] for r in rows])


def test_random_keys_are_found_without_any_named_secret(spark):
    # Made-up keys, drawn for this test.
    rng = np.random.default_rng(11)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet, length in ((upper + lower + digits, 24), (upper + lower + digits + "+/", 40), (upper + digits, 24)):
        assert _share_found(spark, ["".join(rng.choice(list(alphabet), length)) for _ in range(200)]) > 0.95
    names = ["get_customer_address", "wp-content/uploads/2014/05", "OrderHistoryTable2", "x" * 20, "MAX_RETRY_INTERVAL"]
    assert _share_found(spark, names) == 0


def test_lower_case_keys_are_told_from_long_words(spark):
    # Made-up passwords of lower-case letters alone, drawn for this test.
    rng = np.random.default_rng(12)
    keys = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 16)) for _ in range(300)]
    assert _share_found(spark, keys) > 0.85
    words = ["Geschwindigkeitsbegrenzung", "internationalisation", "responsabilidades", "anticonstitutionnellement"]
    assert _share_found(spark, words) == 0


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="http://bad.net/x">'
    pages = [
        (1, "http://a.net/x", ""),
        (2, "https://WWW.example.net/en/1?q#f", None),
        (3, "http://plain.com/1", link),
        (4, "http://plain.com/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (5, "http://plain.com/3", None),
        (6, None, None),
        (7, "net/no-scheme", ""),
        (8, "http://anet/", ""),
        (9, "http://x.org/fr/1", link.replace("bad.net/x", "good.com/1")),
        (10, "http://good.com/1", link.replace("bad", "worse")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    got = {r.id: tuple(r)[1:] for r in urls.filter_urls(frame, rules).collect()}
    assert got[1] == ("a.net", "/x", "net/", "block")
    assert got[2] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert [got[k][3] for k in (3, 4, 5)] == ["block", "block", "allow"]
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][3] == "allow"
    assert got[10] == ("good.com", "/1", None, "allow")  # an explicit allow comes before a block


def test_spellings_of_an_address_are_one_page(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://plain.com/1", link.format("HTTP://Example.COM:80/de/?a=1&amp;b=2#top")),
        (2, "http://example.com/de/?a=1&b=2", None),
        (3, "http://plain.com/3", link.format("http://plain.com/4?x=1&amp;y=2")),
        (4, "http://PLAIN.com/4?x=1&y=2#part", link.format("http://example.com/de/4")),
        (5, "http://plain.com/5", link.format("https://other.com")),
        (6, "https://other.com:443/#a", link.format("http://a.net")),
        (7, "http://plain.com/7", link.format("http://plain.com/4?x=1")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    got = {r.id: r.verdict for r in urls.filter_urls(frame, rules).collect()}
    assert [k for k, verdict in sorted(got.items()) if verdict == "block"] == [1, 2, 3, 4, 5, 6]


def test_relative_links_are_aliases(spark):
    page = "http://example.com/a/b/page.html?q=1#top"
    cases = {
        "de/index.html": "http://example.com/a/b/de/index.html",
        "../x": "http://example.com/a/x",
        "../../../x/./y/..": "http://example.com/x/",
        "?p=2": "http://example.com/a/b/page.html?p=2",
        "/de/": "http://example.com/de/",
        "//other.com/../x?u=/../y": "http://other.com/x?u=/../y",
        "go?to=http://other.com/": "http://example.com/a/b/go?to=http://other.com/",
        "https://other.com/1": "https://other.com/1",
    }
    frame = spark.createDataFrame([(page, k, v) for k, v in cases.items()], "page string, target string, full string")
    full = urls.resolved(urls.F.col("target"), urls.F.col("page"))
    assert [r[0] for r in frame.select(full).collect()] == list(cases.values())

    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://example.com", refresh.format("de/index.html")),
        (2, "http://plain.com/a/1", refresh.format("../b/2")),
        (3, "http://plain.com/b/2", refresh.format("?p=2")),
        (4, "http://plain.com/b/2?p=2", '<link rel="canonical" href="http://example.com/de/4">'),
        (5, "http://plain.com/a/5", '<base href="http://example.com/de/">' + refresh.format("5")),
        (6, "http://plain.com/a/6", refresh.format("7")),
        (7, None, refresh.format("de/7")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    got = {r.id: r.verdict for r in urls.filter_urls(frame, rules).collect()}
    assert [k for k, verdict in sorted(got.items()) if verdict == "block"] == [1, 2, 3, 4, 5]


def test_archives_round_trip(spark, tmp_path):
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    pages = [(1, "http://a/1", tricky), (2, "http://a/2", tricky), (3, None, None), (4, "http://a/\r\n4", "ü")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    warc.write_archives(frame, folder, "2025-01-01T00:00:00Z")
    rows = warc.captures(warc.read_records(spark, folder)).collect()
    got = {bytes(r.metadata[0].block): r for r in rows}
    assert len(rows) == 4 and all(len(r.requests) == 1 for r in rows)
    first, second = got[b"page-id: 1\r\n"].response, got[b"page-id: 2\r\n"]
    assert (first.type, first.refers_to, first.payload_bytes) == ("revisit", second.id, len(tricky))
    assert bytes(second.response.block).decode() == tricky
    assert bytes(got[b"page-id: 4\r\n"].response.block).decode() == "ü"


PAGE = (
    "<html><head><title>T</title></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav>"
    "<div class='ad'>Buy {0}</div><article><h1>Head {0}</h1><p>First  &amp; {0}<p>Second<br>line</article>"
    "<footer>Foot {0}</footer></body></html>"
)


def test_main_text(spark):
    rows = [(i, "u", PAGE.format("word " * (i % 7 + 1))) for i in range(60)]
    frame = spark.createDataFrame([*rows, (60, None, None), (61, "u", "")], "page_id long, url string, html string")
    got = {r.id: r.text for r in html_text.main_text(frame, html_text.fit_trees(frame)).collect()}
    assert got[0] == "Head word\nFirst & word\nSecond line"
    assert got[60] == got[61] == ""
    assert all(t.startswith("Head") and "Foot" not in t for k, t in got.items() if k < 60)


def test_copies_do_not_crowd_out_other_pages(spark, monkeypatch):
    monkeypatch.setattr(html_text, "SAMPLE_PAGES", 20)
    once = [(PAGE.replace("<p>Second", "<p>More" * i + "<p>Second").format(i),) for i in range(20)]
    a, b = (html_text.fit_trees(spark.createDataFrame(rows, "html string")) for rows in (once, once * 20))
    assert a.base == b.base and len(a.trees) == len(b.trees)
    assert all(np.array_equal(x, y) for s, t in zip(a.trees, b.trees, strict=True) for x, y in zip(s, t, strict=True))


def _cheapest(roles):
    """Try every way to name the turns."""
    ways = {chat.START: 0.0}
    for role in roles:
        costs = chat._turn_costs(role)
        ways = {
            b: min(c + chat.STEPS[a, b][0] + costs[b] for a, c in ways.items() if (a, b) in chat.STEPS)
            for b in range(1, 4)
            if any((a, b) in chat.STEPS for a in ways)
        }
    return min(ways.values())


def test_role_repair(spark):
    rng = np.random.default_rng(1)
    names = ["system", "user", "assistant", "tool", None]
    talks = {c: [names[k] for k in rng.integers(0, 5, rng.integers(1, 30))] for c in range(20)}
    rows = [(c, t, role, f"{c}-{t}") for c, talk in talks.items() for t, role in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, parts = (chat.format_conversations(frame, n).collect() for n in (1, 9))
    for got in (whole, parts):
        for c, talk in talks.items():
            turns = sorted((r for r in got if r.conv_id == c), key=lambda r: r.position)
            assert [r.text for r in turns if r.action != "insert"] == [f"{c}-{t}" for t in range(len(talk))]
            order = [r.role for r in turns if r.action != "merge"]
            assert all(a != b for a, b in zip(order, order[1:])) and "system" not in order[1:]
            cost = sum({"merge": chat.MERGE, "insert": chat.INSERT}.get(r.action, 0) for r in turns)
            named = zip(talk, (r.role for r in turns if r.action != "insert"))
            cost += sum(chat._turn_costs(a)[chat.ROLES.index(b)] for a, b in named)
            assert cost == pytest.approx(_cheapest(talk))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        exact.exact_duplicates(docs),
        near.near_duplicates(docs),
        decontaminate.benchmark_matches(docs, items),
        packing.pack_documents(docs, file, 2),
        quality.score_quality(docs, labels),
        secret_scan.find_secrets(docs),
        urls.filter_urls(pages, rules),
        html_text.main_text(pages, html_text.fit_trees(pages)),
        chat.format_conversations(turns),
    ):
        assert result.count() == 0
