"""License names, text statistics, source targets and URL verdicts against plain versions written word by word.

All texts and addresses are made up for the tests; one text is several megabytes long.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from terrace.llm import licenses, mixing, quality, url_rules

SPACED, ALPHANUMERIC = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PARTS = ["GNU General Public License", "apache\nlicense", "CC-BY", "MIT License", "mit", "license", "cc", "by", "ä", "#", "$x", "one two three", "a b"]


def texts() -> list[str | None]:
    rng = random.Random(11)
    short = [" ".join(rng.choices(PARTS, k=rng.randint(1, 40))).replace("three", rng.choice(["three", "three\n"])) for _ in range(60)]
    long = " ".join(rng.choices([*PARTS, *(f"word{i}" for i in range(3000))], k=400_000))
    return [None, "", " \n ", "x", short[0], short[0], *short, long]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None, "c"][i % 4], 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_license_names(docs):
    def brute(text):
        words = re.findall(ALPHANUMERIC, lowered(text))
        starts = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
        places = [i for i, _ in starts]
        return len(words), len(starts), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in starts}))

    found = {r.id: (r.n_words, r.n_names, r.first_word, r.last_word, r.names) for r in licenses.license_report(docs, "doc_id", "text").collect()}
    assert found == {i: brute(t) for i, t in enumerate(texts())}
    assert licenses.license_report(docs.filter("false"), "doc_id", "text").count() == 0


def test_text_statistics(docs):
    def brute(text):
        words = re.findall(SPACED, text or "")
        lines = [line for line in (text or "").split("\n") if re.search(SPACED, line)]
        threes = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, three in enumerate(zip(words, words[1:], words[2:], strict=False)) if threes[three] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    found = quality.text_statistics(docs, "doc_id", "text").collect()
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {i: brute(t) for i, t in enumerate(texts())}


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 90)), ["a", "b", "c", None][i % 7 % 4]) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a"), (9001, "", "b"), *rows[:3]], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, "doc_id", "text", "source", weights=(3, 1, 2), percent=150).select("row.source", "size", "source_size", "target", "copies").collect()
    sizes = Counter()
    for r in found:
        sizes[r.source] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, targets = dict(zip(order, (3, 1, 2, 3), strict=True)), 1.5 * sizes.total(), {}
    while True:  # sources whose share is more than twice their size give the rest away
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in weights if share[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            del weights[s]
    targets |= share
    for source in order:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(targets[source], rel=0.02)
        assert max(r.copies for r in own) <= 2


def test_url_verdicts(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    rng = random.Random(4)
    hosts, paths = ["net", "a.net", "Example.NET", "b.example.net", "example.com", "x.org", "notexample.com", "orgs"], ["", "/", "/en/", "/de/x", "/fr", "/fr/?q", "?a/", "#/en/"]
    urls = [None, "", "example.net/en/", "://", *(f"{rng.choice(['http', 'a://b', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300))]

    def brute(url):
        rest = url.partition("://")[2] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
        host = lowered(host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best and best[2]

    df = spark.createDataFrame([*enumerate(urls), (0, None)], "page_id int, url string")
    index = url_rules.build_index(spark, [url_rules.Rule(*r) for r in rules])
    found = url_rules.judge_urls(df, "page_id", "url", index).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        host, path, rule, verdict = brute(urls[r.id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.id]
        assert r.verdict in ("allow", "block") and verdict in (None, r.verdict)
    assert url_rules.judge_urls(df.filter("false"), "page_id", "url", index).count() == 0
