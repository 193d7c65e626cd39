"""The reports over a folder of tables, each against a short plain computation. All texts and labels are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtime.llm import queries
from tests.llm.test_corpus import smallest_reachable

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def texts() -> dict[int, tuple]:
    """Id to text, language and source: ordinary, repeated, very long, blank and null ones."""
    draw = random.Random(12)
    words = ["Sun", "rain", "über", "road|", "x1", "token:", "abcdefgh12", "AKIAQWERTYUIOPASD", "deadbeef" * 5, "#", "a-b", "ÉTÉ"]
    out = {i: (" ".join(draw.choices(words, k=draw.choice([1, 3, 12, 60]))).replace("rain ", "rain\n"), draw.choice(["en", "de"]), draw.choice("abc"))
           for i in range(1, 60)}
    long = " ".join(f"w{i % 5000}" for i in range(40_000))
    more = [(None, "en", "a"), ("", None, None), (" \t\n ", "de", "b"), ("½ 12 %", "en", "b"), (long, "en", "c"), (long + " end", None, "c"), (out[7][0], "en", None),
            ("one two three four five six seven eight nine ten eleven", "en", "a"), ("So: YES, of course", "en", "a"), ("password = 'short' secret=longenough1", "en", "b")]
    return out | {100 + i: row for i, row in enumerate(more)}


ITEMS = [(1, "Two three four, five six seven eight nine ten ELEVEN twelve"), (2, "yes"), (3, None), (4, "..."), (5, " ".join(f"w{i}" for i in range(300, 320))), (10, "yes")]
URLS = ["http://example.com/en/x", "HTTPS://www.Example.com/en/", "http://a.net/fr/?q", "http://a.net/de/", "http://shop.example.com/en", "nothing", None, "x://NET/es/#a"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, *row) for i, row in texts().items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id int, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(1, 60)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string").write.parquet(f"{out}/pages.parquet")
    return out


def collected(df, *columns) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_benchmark_overlap(spark, folder):
    windows = {}
    for item, text in ITEMS:
        words = TOKEN.findall(lower(text or ""))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    expected = {}
    for i, (text, *_) in texts().items():
        words, hit, items = TOKEN.findall(lower(text or "")), set(), set()
        for window, found in windows.items():
            for k in range(len(words) - len(window) + 1):
                if words[k] == window[0] and tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= found
        expected[i] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert sum(e[-1] for e in expected.values()) == 4
    assert collected(queries.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_near_duplicate_groups(spark, folder):
    sets = {}
    for i, (text, *_) in texts().items():
        words = SPACE.findall(lower(text or ""))
        sets[i] = frozenset(tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()
    group = smallest_reachable(sets, 85)
    assert collected(queries.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_document_secrets(spark, folder):
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, re.I | re.A),
             "access": (r"AKIA[A-Z0-9]+", 0, 16, 0), "hex": (r"[0-9a-f]+", 0, 32, 0)}
    expected = {}
    for i, (text, *_) in texts().items():
        found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least, flags)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        count = Counter(f[2] for f in found)
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        expected[i] = (*(count[kind] for kind in kinds), hashlib.sha256(written.encode()).hexdigest())
    assert collected(queries.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_quality_verdicts(spark, folder):
    expected = {}
    for i, (text, *_) in texts().items():
        words, text = SPACE.findall(text or ""), text or ""
        triples = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    got = collected(queries.quality_verdicts(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: row[:-1] for i, row in got.items()} == expected
    assert not any(row[-1] for row in got.values() if row[-2])


def test_url_verdicts(spark, folder):
    expected = {}
    for i, url in enumerate(URLS):
        _, found, rest = (url or "").partition("://")
        host = lower(re.split(r"[/?#]", rest)[0]) if found else ""
        path = re.split(r"[?#]", rest[len(host):])[0] if found else ""
        fitting = [(len(h + p), h + p, verdict) for h, p, verdict in queries.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        expected[i] = (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))
    assert collected(queries.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict") == expected


@pytest.mark.parametrize("report, parts, part", [("toxicity_scores", 5, 0), ("document_languages", 4, 2)])
def test_scores_learn_nothing_from_held_out_labels(spark, folder, tmp_path, report, parts, part):
    """Other labels of held-out documents change no score."""
    def held_out(i):
        return zlib.crc32(str(i).encode()) % parts == part

    scores = queries.__dict__[report](spark, folder).orderBy("doc_id").collect()
    assert {r["doc_id"]: r["held_out"] for r in scores} == {i: held_out(i) for i in texts()}
    assert all(0 <= r["score"] <= 1 for r in scores)
    changed = F.col("doc_id").isin([i for i in texts() if held_out(i)])
    for name, column, other in (("documents", "lang", "xx"), ("labels", "toxic", 1)):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.withColumn(column, F.when(changed, other).otherwise(F.col(column))).write.parquet(f"{tmp_path}/{name}.parquet")
    assert queries.__dict__[report](spark, str(tmp_path)).orderBy("doc_id").collect() == scores


def test_source_mix(spark, folder):
    sizes = {i: len(SPACE.findall(text or "")) for i, (text, *_) in texts().items()}
    of = {}
    for i, (_, _, source) in texts().items():
        of.setdefault(source, []).append(i)
    total = {s: sum(sizes[i] for i in ids) for s, ids in of.items()}
    weight = dict(zip(sorted(of, key=lambda s: (s is None, s)), [5, 2, 1] * 2))
    targets, left = {}, 1.5 * sum(total.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in of if x not in targets) for s in of if s not in targets}
        full = {s: 2.0 * total[s] for s in share if share[s] > 2 * total[s]}
        if not full:
            targets |= share
            break
        targets |= full
        left -= sum(full.values())
    got = collected(queries.source_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")
    for source, ids in of.items():
        assert all(got[i][:2] == (sizes[i], total[source]) and got[i][2] == pytest.approx(targets[source]) and got[i][3] <= 2 * sizes[i] for i in ids)
        assert abs(sum(got[i][3] for i in ids) - targets[source]) < 1
    assert collected(queries.source_mix(spark, folder), "doc_id", "taken") == {i: row[3:] for i, row in got.items()}
