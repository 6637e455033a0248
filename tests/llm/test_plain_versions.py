"""URL lists, edit distances and fingerprints against plain versions, on made-up rows."""
import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm import bloom
from cadenza.llm.fuzzy_fingerprints import edit_distance, fingerprint_report, likeness
from cadenza.llm.url_filter import UrlRule, judge_urls

RANDOM = random.Random(11)
RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "b.org", "/x"), UrlRule("block", "net", "/x/y"))


def plain_verdict(url, listed):
    """Split, look for the longest rule, else compare with the list."""
    rest = url.partition("://")[2] if url else ""
    host, slash, path = rest.partition("/")
    fitting = [r for r in RULES if ("." + host).endswith("." + r.host) and (slash + path).startswith(r.path)]
    if fitting:
        return max(fitting, key=lambda r: len(r.host + r.path)).verdict
    return "block" if url in listed else "allow"


@pytest.mark.parametrize("most", [1, 1 << 19])
def test_urls_by_rules_and_list(spark, monkeypatch, most):
    """Also where the filter is far too small for its keys."""
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most)
    hosts = ["a.org", "b.org", "c.b.org", "xb.org", "a.net", "net", "d.com"]
    urls = [f"http://{RANDOM.choice(hosts)}/{'/'.join(RANDOM.choices('xyz', k=RANDOM.randint(1, 5)))}" for _ in range(700)] + [None, "none", None]
    listed = set(RANDOM.sample(urls[:700], 200))
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame([(url,) for url in listed] * 2, "url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, table, RULES).collect()}
    assert found == {i: plain_verdict(url, listed) for i, url in enumerate(urls)}
    assert judge_urls(pages.limit(0), table, RULES).count() == 0
    assert judge_urls(pages.union(pages), table.limit(0), RULES).where("rule is null and verdict = 'block'").count() == 0


def test_filter_grows_with_its_keys(spark):
    """Few other keys pass, however many keys there are."""
    keys = spark.range(300_000).select(F.col("id").alias("key"))
    blocks = bloom.blocks_for(300_000)
    passed = bloom.probe(spark.range(400_000).toDF("n"), F.col("n"), bloom.build_filter(keys, "key", blocks), "maybe", blocks).where("maybe")
    assert passed.where("n < 300000").count() == 300_000
    assert passed.where("n >= 300000").count() < 1000
    assert bloom.blocks_for(0) == 1 and bloom.blocks_for(1 << 60) == bloom.MOST_BLOCKS


def plain_distance(a, b):
    above = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def test_edit_distances():
    for _ in range(2000):
        a, b = ("".join(RANDOM.choices("abcd", k=RANDOM.randint(0, 70))) for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a, b)


def test_likeness_of_edited_and_other_texts(spark):
    """A text is far more like its edited self than like another; the report's figures are those of its fingerprints."""
    words = ["".join(RANDOM.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = [" ".join(RANDOM.choices(words, k=RANDOM.randint(300, 900))) for _ in range(40)]
    rows = fingerprint_report(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    for r in rows:
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == likeness(r.fingerprint, prints[(r.doc_id - 1) % len(texts)])
        assert r.near_edited > r.near_next
    assert sum(r.near_edited for r in rows) > 0.5 * len(rows) > 2 * sum(r.near_next for r in rows)
