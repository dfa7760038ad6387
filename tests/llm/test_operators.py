"""Text operators against brute-force versions, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrace.llm import decontaminate, fuzzy_lines, licenses, mixing, near_copies, passages, quality, token_counts, url_rules, warc
from terrace.session import checkpoint_root

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "sö") for b in ("ta", "vi", "po", "zu", "", "x")]


def prose(seed: int, n: int) -> list[str]:
    return [WORDS[int(hashlib.md5(f"{seed}.{i}".encode()).hexdigest(), 16) % len(WORDS)] + str(seed % 7 if i % 5 == 0 else "") for i in range(n)]


BASE = prose(1, 120)
NEAR = [*BASE[:60], "changed", *BASE[61:]]
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join(NEAR), "\n".join(" ".join(prose(s, 60)) for s in (2, 3)), None, "", " \n ", "one",
    "Released under the MIT License. CC BY-NC 4.0, cc by cc by", " ".join(prose(4, 3000)), "ÉCOLE K école " * 40,
    " ".join(prose(5, 40) + BASE[20:60] + prose(6, 40)), "Gnu general PUBLIC license, version 3; Apache License",
]
ROWS = [(i, t, "en" if i % 2 else None, "s1" if i % 3 else None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one row repeated, and columns whose names the operators use themselves."""
    rows = [(*r, 0, "x") for r in [*ROWS, ROWS[3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, text_key int, row string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


SPACED, ALPHANUMERIC = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_near_copies(docs, empty):
    def shingles(text):
        w = words(text, SPACED)
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in ROWS}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_copies.near_copy_groups(docs, "doc_id", "text", 4, 85).collect()
    assert len(found) == len(ROWS) + 1
    assert {(r.id, r.n_shingles, r.group) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = near_copies.one_per_group(docs, "doc_id", "text", 4, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if group[i] == i)
    assert near_copies.one_per_group(empty, "doc_id", "text").count() == 0


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_passages(docs, empty, length):
    rows = docs.collect()
    starts = Counter(b[i : i + length] for r in rows for b in [(r.text or "").encode()] for i in range(len(b) - length + 1))
    expected = []
    for r in rows:
        data = (r.text or "").encode()
        gone = {k for i in range(len(data) - length + 1) if starts[data[i : i + length]] > 1 for k in range(i, i + length)}
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((r.doc_id, len(data), len(gone), runs, bytes(b for k, b in enumerate(data) if k not in gone)))
    found = passages.remove_repeats(docs, "doc_id", "text", length).collect()
    assert sorted((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert passages.remove_repeats(empty, "doc_id", "text", length).count() == 0


def test_benchmark_hits(spark, docs, empty):
    items = spark.createDataFrame(
        [(1, " ".join(BASE[30:55])), (2, "one"), (3, None), (10, "Mit LICENSE"), (10, "Mit LICENSE"), (4, "école k")], "item_id int, text string")
    windows = {(r.item_id, tuple(w[i : i + 13])) for r in items.collect() for w in [words(r.text, ALPHANUMERIC)] if w for i in range(max(1, len(w) - 12))}
    expected = set()
    for i, text, *_ in ROWS:
        w = words(text, ALPHANUMERIC)
        hits = [(item, k, len(v)) for item, v in windows for k in range(len(w) - len(v) + 1) if tuple(w[k : k + len(v)]) == v]
        covered = {p for _, k, n in hits for p in range(k, k + n)}
        expected.add((i, len(w), len(covered), tuple(sorted({str(h[0]) for h in hits}))))
    found = decontaminate.benchmark_hits(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in found} == expected
    assert decontaminate.benchmark_hits(docs, "doc_id", "text", items.filter("false"), "item_id", "text").filter("n_hit > 0").isEmpty()
    assert decontaminate.benchmark_hits(empty, "doc_id", "text", items, "item_id", "text").count() == 0


def test_licenses(docs, empty):
    found = {r.id: r for r in licenses.license_report(docs, "doc_id", "text").collect()}
    assert (found[8].n_names, found[8].first_word, found[8].names, found[8].labels) == (4, 3, "cc-by,mit", "cc-by,cc-by-nc,mit")
    assert (found[12].n_names, found[12].labels, found[12].score) == (2, "apache,gpl,gpl-3.0", 1.0)
    assert (found[4].n_words, found[4].n_names, found[4].first_word, found[4].labels, found[4].score) == (0, 0, None, "", 0.0)
    assert licenses.license_report(empty, "doc_id", "text").count() == 0


def test_changed_notice(spark):
    notice = next(t for t in licenses.NOTICES if t.label == "bsd").words.split()
    changed = spark.createDataFrame([(1, " ".join(["x", *notice[:9], "new", *notice[9:]])), (2, " ".join(notice[::-1]))], "id int, text string")
    found = licenses.license_spans(changed, "id", "text").collect()
    assert [(r.id, r.label, r.start, r.exact) for r in found] == [(1, "bsd", 1, False)]


def test_token_counts(docs):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = token_counts.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    unknown = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    model = tokenizers.models.Unigram([*unknown, *vocabulary.pieces], 0, True)
    expected = {i: len(model.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for i, t, *_ in ROWS}
    assert {r.id: r.n_tokens for r in token_counts.token_counts(docs, "doc_id", "text", vocabulary).collect()} == expected


def test_archives_round_trip(spark):
    payloads = ["<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\n\r\n", "<p>a</p>", "\r\n\r\n", "é" * 5000]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    folder = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    warc.write_archives(pages, "page_id", "url", "html", folder)
    data = [(p or "").encode() for p in payloads]
    expected = [
        (str(i), len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), None if data.index(d) == i else str(data.index(d))) for i, d in enumerate(data)
    ]
    found = warc.resolve_revisits(warc.read_archives(spark, folder)).collect()
    assert sorted((r.id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_archives_keep_line_breaks_at_the_end(spark):
    ends = ["\r", "\n", "\r\n", "\r\n\r", "\r\n\r\n", "\r\n" * 3, "\r\n" * 4, "\n\r\n"]
    payloads = [start + end for end in ends for start in ("", "a page")]
    pages = spark.createDataFrame([(i, "http://a/", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    # In one archive each payload is followed by another record, in single ones by the end of the file.
    for parts in (1, len(payloads)):
        folder = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
        warc.write_archives(pages.repartitionByRange(parts, "page_id"), "page_id", "url", "html", folder)
        found = {int(r.id): bytes(r.payload).decode() for r in warc.read_archives(spark, folder).collect()}
        assert found == dict(enumerate(payloads))


def test_quality_of_small_groups(spark):
    """Texts of small sources and small languages are judged as well."""
    good = [(i, " ".join(prose(i, 120)), "en" if i < 180 else "fr", f"s{i % 10}") for i in range(100, 190)]
    bad = [(998, " ".join(w + "##$$" for w in prose(77, 100)), "en", "s1"), (999, " ".join(w + "##$$" for w in prose(78, 100)), "fr", "s1")]
    rows = spark.createDataFrame([*good, *bad], "doc_id long, text string, lang string, source string")
    found = quality.judge_quality(rows, "doc_id", "text").collect()
    assert all(r.distance is not None for r in found)
    assert {r.id for r in found if not r.kept} == {998, 999}


def test_quality(spark, docs, empty):
    good = [(i, "\n".join(" ".join(prose(i * 9 + k, 30)) for k in range(4)), "en", "s") for i in range(100, 180)]
    bad = (999, " ".join(w + "##$$" for w in prose(77, 100)), "en", "s")
    rows = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame([*good, bad], "a long, b string, c string, d string"))
    found = {r.id: r for r in quality.judge_quality(rows, "doc_id", "text").collect()}
    assert all(found[i].kept for i, *_ in good) and not found[999].kept and not found[999].base_failed
    assert found[4].base_failed and found[4].n_words == 0 and found[10].n_repeat_words == 120
    assert quality.judge_quality(empty, "doc_id", "text").count() == 0


def test_mixing(docs, empty):
    mixed = mixing.mix_sources(docs, "doc_id", "text", "source").select("row.source", "size", "source_size", "target", "copies")
    rows = mixed.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixed.collect()), key=str)
    assert all(0 <= r.copies <= 2 for r in rows)
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    assert mixing.mix_sources(empty, "doc_id", "text", "source").count() == 0


def test_fuzzy_lines(spark, empty):
    line = " ".join(f"w{c}{d}" for c in "abcdefghij" for d in "klmnopqrst")
    rows = [(1, f"{line}\nown words here"), (2, f"{line.upper()}!\nother things there"), (3, None), (4, ""), (5, "12\n12"), (6, f"Own words, here.\n{line}")]
    found = fuzzy_lines.remove_repeated_lines(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()
    assert {r.row.id: r.kept_text for r in found} == {1: rows[0][1], 2: "other things there", 3: None, 4: "", 5: "12\n12", 6: ""}
    assert fuzzy_lines.remove_repeated_lines(empty, "doc_id", "text").count() == 0


def test_fuzzy_lines_finds_every_similar_line(spark):
    """Lines with 1 to 25 % of their words replaced, left out or added go exactly where the edit distance says."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(400)]

    def edits(a: list[str], b: list[str]) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pairs = []
    for n in (4, 5, 9, 10, 20, 40, 100):
        for share in (0.01, 0.05, 0.1, 0.15, 0.2, 0.25):
            for kind in ("replace", "leave out", "add"):
                line = draw.choices(vocabulary, k=n)
                changed = list(line)
                for at in sorted(draw.sample(range(n), max(1, int(share * n))), reverse=True):
                    changed[at : at + (kind != "add")] = [] if kind == "leave out" else [draw.choice(vocabulary)]
                pairs.append((line, changed))
    rows = [(2 * i + k, " ".join(line)) for i, pair in enumerate(pairs) for k, line in enumerate(pair)]
    found = fuzzy_lines.remove_repeated_lines(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()
    expected = {2 * i + 1 for i, (a, b) in enumerate(pairs) if 5 * edits(a, b) <= max(len(a), len(b))}
    assert len(expected) > 80 and {r.row.id for r in found if r.n_removed} == expected


def test_fuzzy_lines_of_many_words(spark):
    """Lines of 60,000 words with one in twenty replaced are one line; with one in three replaced they are two."""
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(5000)]
    line = draw.choices(vocabulary, k=60_000)
    near, far = ([draw.choice(vocabulary) if draw.random() < share else w for w in line] for share in (0.05, 0.33))
    rows = [(i, " ".join(words)) for i, words in enumerate((line, near, far))]
    found = fuzzy_lines.remove_repeated_lines(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()
    assert {r.row.id: r.n_removed for r in found} == {0: 0, 1: 1, 2: 0}


def test_bitmaps_rule_out_long_unlike_lines(spark):
    # Lines of made-up words, in which only the first three are the same.
    rows = [(i, ["one", "two", "three", *(f"w{i}x{j}" for j in range(150))]) for i in range(20)]
    words = spark.createDataFrame(rows, "line long, words array<string>")
    codes = F.transform("words", lambda word: F.pmod(F.hash(word), F.lit(53_000)))
    signs = fuzzy_lines._coded(words.select("line", F.size("words").alias("n_words"), codes.alias("codes"))).select("node", "sign")
    pairs = signs.alias("a").join(signs.alias("b"), F.col("a.node") <= F.col("b.node"))
    possible = pairs.filter(fuzzy_lines._possible(F.col("a.sign"), F.col("b.sign"), 80)).select("a.node", "b.node")
    assert sorted(map(tuple, possible.collect())) == [(i, i) for i in range(20)]


def test_fuzzy_lines_of_many_words_with_some_left_out(spark):
    """A line of 3,000 words without its first 400 agrees in more than 80 % of the words; without 700, it doesn't."""
    line = [f"{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i // 100 % 10]}{'abcdefghij'[i // 1000]}" for i in range(3000)]
    for left_out, removed in ((400, 1), (700, 0)):
        rows = [(0, " ".join(line)), (1, " ".join(line[left_out:]))]
        found = fuzzy_lines.remove_repeated_lines(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()
        assert {r.row.id: r.n_removed for r in found} == {0: 0, 1: removed}


def test_url_rules(spark):
    index = url_rules.build_index(spark, [url_rules.Rule("net", "/", "block"), url_rules.Rule("a.net", "/en/", "allow")])
    urls = ["http://x.NET/p?q", "https://b.a.net/en/1#t", "http://a.net/de", "http://net", "http://casino-win.org/", None, "a.net/", "http://xa.net/en/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(rows, "page_id", "url", index).collect()}
    assert found == {
        0: ("x.net", "/p", "net/", "block"), 1: ("b.a.net", "/en/1", "a.net/en/", "allow"), 2: ("a.net", "/de", "net/", "block"),
        3: ("net", "", None, "allow"), 4: ("casino-win.org", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("xa.net", "/en/", "net/", "block"),
    }


def test_pipeline_stages(spark, docs, empty, tables_small):
    import corpus_pipeline

    for _, stage in corpus_pipeline.STAGES:
        for table in (docs, empty):
            out = stage(spark, table, tables_small)
            assert out.columns[: len(docs.columns)] == docs.columns
            assert out.filter(F.col("doc_id").isNull()).isEmpty()


def test_pipeline_keeps_numbers_below_a_shared_header(spark):
    import corpus_pipeline

    rows = [(1, "year and amount\n2001 17\n2002 18"), (2, "year and amount\n2003 19\n2004 20"), (3, "Year and amount\n ")]
    kept = corpus_pipeline.line_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.text for r in kept} == {1: rows[0][1], 2: "2003 19\n2004 20"}
