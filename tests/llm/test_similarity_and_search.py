"""SimHash components, centroid clustering and lexical search against plain Python on made-up rows."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from voltaplan.llm import column_kmeans, lexical_search, simhash_links
from voltaplan.llm.common import prepare_text

DOCS = "doc_id long, text string, bits int, component string, n string, label int"
WORDS = [a + b for a in "ka lo mi ne pu ra so tu".split() for b in "ba de fi go hu".split()]


def made_up_texts() -> list:
    """Families of near copies, exact copies, odd white space, nulls and a long text."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One", "two  words", "x\n" * 50, "Ünïcode ☃ 日本語 Ünïcode"]
    for _ in range(12):
        words = [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(60)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(60)] = rng.choice(WORDS)
        texts.append(texts[-1])
    texts.append(" ".join(rng.choice(WORDS) for _ in range(30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, 0, "x", "y", None) for i, t in enumerate(made_up_texts())]
    rows += [rows[10], (None, "one", None, None, None, None)]
    return prepare_text(spark).createDataFrame(rows, DOCS)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def components(links: set, ids: list) -> dict:
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


# ---------------------------------------------------------------- fingerprints

def plain_fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_equal_a_comparison_of_all_pairs(docs):
    rows = docs.collect()
    marks = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows if r["doc_id"] is not None}
    links = {(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3}
    want = components(links, list(marks))
    got = simhash_links.similar_fingerprints(docs).collect()
    assert len(got) == len(rows)
    assert len(set(want.values())) < len(set(marks.values()))
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert r["fingerprint"] == f"{marks[r['doc_id']]:016x}"
            assert r["component_id"] == want[r["doc_id"]]


@pytest.mark.parametrize("most", [4, 100_000])
def test_trie_join_loses_no_link_in_dense_families(spark, monkeypatch, most):
    """Made-up fingerprints around a few centres, with subtrees cut at all depths."""
    rng = random.Random(most)
    values = set()
    for _ in range(8):
        centre = rng.getrandbits(64)
        for _ in range(60):
            x = centre
            for _ in range(rng.randrange(6)):
                x ^= 1 << rng.randrange(64)
            values.add(x)
    values = sorted(values)
    monkeypatch.setattr(simhash_links, "MOST_IN_SUBTREE", most)
    turned = {v: (v << 32 | v >> 32) & (1 << 64) - 1 for v in values}
    signed = np.array([[v, turned[v]] for v in values], np.uint64).view(np.int64).tolist()
    entries = spark.createDataFrame([(t, x[t], i) for i, x in enumerate(signed) for t in (0, 1)],
                                    "trie int, bits long, id long")
    full = simhash_links.full_nodes(entries)
    assert bool(len(full[0])) == (most == 4)
    found = simhash_links.deal(entries, full).groupBy("trie", "node").applyInArrow(
        simhash_links._links, "a long, b long").collect()
    links = {(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3}
    assert all((values[r["a"]] ^ values[r["b"]]) for r in found)
    ids = list(range(len(values)))
    assert components({tuple(r) for r in found}, ids) == components(links, ids)


# ---------------------------------------------------------------- clusters

def test_clusters_equal_plain_lloyd_and_leave_odd_vectors_out(spark):
    rng = random.Random(3)
    vectors = {i: [rng.gauss(i % 5, 0.3) for _ in range(5)] for i in range(80)}
    odd = [(90, None), (91, []), (92, [1.0] * 4), (93, [1.0, None, 0.0, 0.0, 0.0]),
           (94, [float("nan")] + [0.0] * 4), (95, [0.0] * 4 + [float("inf")])]
    rows = [(i, v, "x", 1) for i, v in [*vectors.items(), *odd]]
    df = prepare_text(spark).createDataFrame(rows, "vec_id long, embedding array<double>, tile string, label int")
    got = column_kmeans.cluster_vectors(df, dimensions=5, clusters=4, rounds=3, block=2).collect()

    points = {i: [math.floor(64 * c) for c in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:4]
    centres = [points[i] for i in first]

    def place():
        far = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for i, p in points.items()}
        return {i: (f.index(min(f)), min(f)) for i, f in far.items()}

    for _ in range(3):
        at = place()
        for k in range(4):
            own = [points[i] for i in points if at[i][0] == k]
            if own:
                centres[k] = [sum(c) // len(own) for c in zip(*own)]
    at = place()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == at
    for r in got:
        assert r["cluster_inertia"] == sum(d for k, d in at.values() if k == r["cluster"])
        assert r["inertia"] == sum(d for _, d in at.values())
        text = ",".join(map(str, centres[r["cluster"]]))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_equal_vectors_and_few_vectors_give_the_first_cluster(spark):
    df = spark.createDataFrame([(i, [0.5, -0.5]) for i in range(3)], "vec_id long, embedding array<float>")
    got = column_kmeans.cluster_vectors(df, dimensions=2).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in got] == [(0, 0, 0)] * 3


# ---------------------------------------------------------------- search

def test_search_equals_scoring_every_document(spark, docs):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(WORDS) + rng.choice(["", "3"]) for _ in range(12)) for i in range(15)}
    texts |= {20: None, 21: "", 22: "nowhere-to-be-found", 23: "ONE, words! ünïcode"}
    items = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "item_id int, text string, query int")
    got = {}
    for r in lexical_search.search_items(docs, items).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    bags = [(r["doc_id"], Counter(terms(r["text"]))) for r in docs.collect()]
    filled = sum(1 for _, b in bags if b)
    length = sum(b.total() for _, b in bags)
    for item, text in texts.items():
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * bag.total() * filled // length
            score = 0
            for t in set(terms(text)) & set(bag):
                df = sum(1 for _, b in bags if t in b)
                score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (
                    10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        want = [(k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:10])]
        assert sorted(got.get(item, [])) == want


def test_empty_tables(spark):
    docs = prepare_text(spark).createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert simhash_links.similar_fingerprints(docs).count() == 0
    assert lexical_search.search_items(docs, items).count() == 0
    assert lexical_search.search_items(docs, items.limit(0)).count() == 0
    assert column_kmeans.cluster_vectors(vectors).count() == 0


def test_a_step_leaves_no_shuffle_files(spark, tmp_path):
    prepare_text(spark)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> set:
        found = disk.getAllFiles()
        return {n for n in (found.apply(i).getName() for i in range(found.size())) if n.startswith("shuffle_")}

    before = files()
    spark.range(1000).repartition(4, "id").write.parquet(str(tmp_path / "rows"))
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
