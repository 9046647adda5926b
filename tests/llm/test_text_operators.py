"""The text operators on small made-up rows: exact results, odd rows and empty tables."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltaplan.llm import (fingerprints, jaccard_join, line_quality, neural_lm, range_coding,
                           sentence_pieces, sharding, token_files, tokenizing, toxicity,
                           url_filter, vector_packing, words)
from voltaplan.llm.common import prepare_text
from voltaplan.session import new_run_dir, work_root

SCHEMA = "doc_id long, text string, source string, shard int, offset string, score string, toxic int"
WORDS = [a + b for a in "ka lo mi ne pu ra so tu".split() for b in "ba de fi go hu".split()]


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows and ids, odd white space."""
    long = text(1, 20_000)
    texts = [None, "", " ", "one", "a  b \n c ", "Ünïcode  ☃ 日本語", text(2, 80), text(2, 80),
             text(3, 300), text(3, 299) + " changed", long, "x\n" * 40, text(4, 60)]
    rows = [(i, t, "h" if i % 2 else None, 1, "x", "y", 0) for i, t in enumerate(texts)]
    rows += [(3, "one", "h", 1, "x", "y", 0), (None, "no id", None, None, None, None, None)]
    return prepare_text(spark).createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return prepare_text(spark).createDataFrame([], SCHEMA)


def byte_size(df):
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1


def run_all(df):
    """Rows returned by every operator that keeps one row per input row."""
    spark = df.sparkSession
    key = sharding.order_key(F.xxhash64("text"), F.col("doc_id"))
    pieces = tokenizing.tokenizer_file("piece_bpe_32k.model")
    folder = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(df, folder, tokenizing.tokenizer_file("byte_bpe_50k.json"))
    labels = df.select("doc_id", "toxic")
    return {
        "shards": sharding.shard_by_size(df, key, byte_size(df), 4).count(),
        "marks": df.select(fingerprints.sketch(F.col("text"))).count(),
        "tokens": token_files.read_token_files(spark, folder).count(),
        "pieces": sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(df, pieces), pieces).count(),
        "quality": line_quality.judge_documents(df).count(),
        "toxicity": toxicity.score_toxicity(df, toxicity.fit_toxicity(df, labels)).count(),
        "similar": jaccard_join.similar_components(df).count(),
        "language model": neural_lm.score_documents(df, F.lit(False)).count(),
        "packed": vector_packing.cut_documents(df, tokenizing.tokenizer_file("word_bpe_49k.json"))
        .filter("start = 0").count(),
    }


def test_every_operator_keeps_odd_rows(odd):
    n = odd.count()
    assert set(run_all(odd).values()) == {n}


def test_every_operator_accepts_an_empty_table(empty):
    assert set(run_all(empty).values()) == {0}


def test_shards_are_balanced_and_gapless(spark):
    docs = spark.range(3000).withColumn("size", F.pmod(F.xxhash64("id"), F.lit(90)) + 1)
    rows = sharding.shard_by_size(docs, sharding.order_key(F.col("id")), F.col("size"), 8).collect()
    slots, size = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append((r["slot"], r["id"]))
        size[r["shard"]] = size.get(r["shard"], 0) + r["size"]
    assert sorted(slots) == list(range(8))
    assert max(size.values()) - min(size.values()) <= 2 * 91
    ordered = [i for s in range(8) for _, i in sorted(slots[s])]
    assert ordered == list(range(3000))
    assert all([p for p, _ in sorted(v)] == list(range(len(v))) for v in slots.values())


def test_fingerprints_merge_and_estimate(spark):
    a, b = text(5, 400), text(6, 400)
    df = spark.createDataFrame([(a, b, a[:len(a) // 2] + b[len(b) // 2:])], "a string, b string, c string")
    sk = {c: fingerprints.sketch(F.col(c)) for c in "abc"}
    row = df.select(fingerprints.resemblance(sk["a"], sk["a"]), fingerprints.resemblance(sk["a"], sk["b"]),
                    fingerprints.containment(sk["c"], sk["a"]), fingerprints.distinct_shingles(sk["a"])).first()
    assert row[0] == 1 and row[1] < 0.05 and abs(row[2] - 0.5) < 0.2 and abs(row[3] - 396) < 120
    parts = df.select(F.explode(F.array("a", "b")).alias("t")).select(
        F.lit(1).alias("k"), fingerprints.sketch(F.col("t")).alias("s"))
    whole = df.select(fingerprints.merge(sk["a"], sk["b"])).first()[0]
    assert fingerprints.merge_groups(parts, ["k"], "s").first()["s"] == whole


def test_url_rules_and_block_list(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/2?x=1", "http://x.net/es/1", None,
            "http://bad.org/p/?utm_source=f#top", "http://good.org/p", "no scheme", "http://x.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "possible int, url string")
    listed = spark.createDataFrame([("https://www.bad.org/p",), (None,), ("https://www.bad.org/p",)], "url string")
    got = {r["possible"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("a.example.com", "/en/2", "example.com/en/", "block"), 2: ("x.net", "/es/1", "net/es/", "block"),
        3: ("", "", None, "allow"), 4: ("bad.org", "/p/", None, "block"), 5: ("good.org", "/p", None, "allow"),
        6: ("", "", None, "allow"), 7: ("x.com", "", None, "allow")}


@pytest.mark.parametrize("name,spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoding_by_parts_equals_the_library(name, spaced):
    from tokenizers import Tokenizer

    texts = ["a  b", "", "x\n y \n\n z ", None, " lead", "tail ", "don't 12 34", "a  b « c ", "\t\tq",
             "one <|endoftext|> two", "a<|endoftext|>b"]
    own = tokenizing.TextEncoder(tokenizing.tokenizer_file(name), spaced)
    ids, lengths = own.encode(pa.array(texts))
    library = Tokenizer.from_file(tokenizing.tokenizer_file(name))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


@pytest.mark.parametrize("name,spaced,most", [("byte_bpe_50k.json", True, 40), ("word_bpe_49k.json", False, 20)])
def test_signs_and_case_do_not_make_new_parts(name, spaced, most):
    from tokenizers import Tokenizer

    words = ["zorgle", "Zorgle", "zorgl\u00e9", "\u0130x", "vam's"]  # made up for the test
    texts = [" ".join(f"{a}{w}{b}" for w in words for b in ",.;:!?") for a in ("", "(", "x\n")]
    own = tokenizing.TextEncoder(tokenizing.tokenizer_file(name), spaced)
    ids, lengths = own.encode(pa.array(texts))
    library = Tokenizer.from_file(tokenizing.tokenizer_file(name))
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(own._keys) <= most


def test_pieces_decode_to_the_text():
    own = sentence_pieces.piece_encoder(tokenizing.tokenizer_file("piece_bpe_32k.model"))
    texts = ["a  b", " lead", "tail ", "日本語 ☃ 🦙", "x\n y", text(7, 50)]
    ids, counts = own.encode(pa.array(texts))
    assert [own.decode(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == texts


def test_coded_blocks_round_trip_and_detect_damage():
    ids = (np.random.default_rng(1).zipf(1.4, 600_000) % 5000).astype(np.uint32)
    table = range_coding.table(range_coding.scale_counts(np.bincount(ids)))
    block = range_coding.encode(ids, table)
    assert (range_coding.decode(block, table) == ids).all()
    step = range_coding.LANES * range_coding.STRIDE
    assert (range_coding.decode(block, table, 1) == ids[step:2 * step]).all()
    with pytest.raises(ValueError):
        range_coding.decode(block[:-400] + bytes(400), table)


def test_similar_documents_match_brute_force(spark):
    rng, docs = random.Random(8), []
    for family in range(12):
        base = text(100 + family, rng.randrange(4, 120)).split()
        for _ in range(rng.randrange(1, 7)):
            own = list(base)
            for _ in range(rng.randrange(0, 4)):
                own[rng.randrange(len(own))] = "edit" + str(rng.randrange(9))
            docs.append(" ".join(own))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, docs)]
    part = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    want = {i: (len(s), min(j for j in range(len(docs)) if part[j] == part[i])) for i, s in enumerate(sets)}
    df = prepare_text(spark).createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.similar_components(df).collect()}
    assert got == want


def test_similar_documents_with_equal_prefixes_link_without_the_first(spark):
    """Of three texts that differ at the end, the last two are similar and the first is not."""
    docs = []
    for i in range(300):
        base = text(5000 + i, 12).split()
        docs += [" ".join(base[:11] + ["z", "u"]), " ".join(base + ["x"]), " ".join(base + ["y"])]
    df = prepare_text(spark).createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_components(df).collect()}
    assert got == {i: i - (i % 3 == 2) for i in range(900)}


def test_similar_documents_keep_only_the_tables_that_the_result_reads(spark):
    """The prefixes and shingle sets of the steps are larger than the texts, so they go as soon as they can."""
    def tables(job: str) -> set:
        return {(p.parent.name, p.name) for p in Path(work_root(spark).removeprefix("file:"), job).glob("run-*/*")}

    before = {job: tables(job) for job in ("similar-texts", "components")}
    docs = [(3 * i + k, text(7000 + i, 40) + end) for i in range(20) for k, end in enumerate(("", " x", " y"))]
    df = prepare_text(spark).createDataFrame(docs, "doc_id long, text string")
    found = jaccard_join.similar_components(df)
    assert [name for _, name in tables("similar-texts") - before["similar-texts"]] == ["sizes"]
    assert all(n == 1 for n in Counter(run for run, _ in tables("components") - before["components"]).values())
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - i % 3 for i in range(60)}


def test_shared_lines_reject_depleted_documents(spark):
    menu = text(9, 60)
    rows = [(i, f"{menu}\n{text(200 + i, 55)}" if i < 30 else f"{menu}\n{text(200 + i, 200)}", "h")
            for i in range(60)]
    df = prepare_text(spark).createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in line_quality.judge_documents(df).collect()}
    assert [i for i, k in kept.items() if k] == [i for i in kept if i >= 30]


def test_all_of_several_shared_lines_are_found(spark):
    """Each of 40 documents has ten shared lines; copies of one clean text share theirs with nobody."""
    menu = "\n".join(text(300 + k, 6) for k in range(10))
    rows = [(i, f"{menu}\n{text(400 + i, 25)}\n{text(500 + i, 25)}", "h") for i in range(40)]
    rows += [(i, f"{text(600, 40)}\n{text(601, 40)}", "h") for i in range(40, 80)]
    df = prepare_text(spark).createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["lost_words"], r["kept"]) for r in line_quality.judge_documents(df).collect()}
    assert got == {i: (60, False) if i < 40 else (0, True) for i in range(80)}


def test_kept_texts_lose_the_lines_that_their_host_shares(spark):
    menu = text(700, 5)
    own = {i: f"{text(710 + i, 40)}\n\n{text(750 + i, 30)}" for i in range(30)}
    rows = [(i, f"{menu.upper()}\n{t}\n {menu} ", "h", "x") for i, t in own.items()]
    rows += [rows[0], (40, own[3], "h", "x"), (41, f"{menu}\n{own[4]}", "other", "x"), (42, None, "h", "x")]
    df = prepare_text(spark).createDataFrame(rows, "doc_id long, text string, source string, shared_lines string")
    kept = line_quality.keep_good(df)
    assert kept.columns == df.columns
    got = sorted((r["doc_id"], r["text"]) for r in kept.collect())
    assert got == sorted([*own.items(), (0, own[0]), (40, own[3]), (41, f"{menu}\n{own[4]}")])


def test_packing_respects_every_limit(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 100), 1, rng.randrange(0, 60)) for i in range(2000)]
    df = prepare_text(spark).createDataFrame(rows, "i int, tokens int, segments int, loss int")
    limits = {"tokens": 100, "segments": 4, "loss": 60}
    packed = vector_packing.pack_vectors(df, limits)
    full = packed.groupBy("sequence_id").agg(*(F.sum(c).alias(c) for c in limits)).collect()
    assert all(r[c] <= limit for r in full for c, limit in limits.items())
    assert packed.select("i").distinct().count() == 2000
    # Fewer sequences than filling them in order of arrival.
    used, room = 0, [0, 0, 0]
    for _, *demand in rows:
        if any(d > r for d, r in zip(demand, room)):
            used, room = used + 1, list(limits.values())
        room = [r - d for d, r in zip(demand, room)]
    assert len(full) < 0.85 * used


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults, not real ones.
    insults = ["zorgface", "plimhead", "quockel"]
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        own = text(1000 + i, 60).split()
        for w in random.Random(i).sample(insults, 2) if bad else []:
            own.insert(7, w)
        rows.append((i, " ".join(own), int(bad)))
    df = prepare_text(spark).createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.filter("doc_id < 400").select("doc_id", "toxic"))
    scores = toxicity.score_toxicity(df.filter("doc_id >= 400"), model).join(df, "doc_id").collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scores)


def test_toxic_words_with_equal_counts_all_count(spark):
    # Made-up insults, not real ones. Each is in as many texts as the others, but not in the same.
    insults = ["zorgface", "plimhead", "quockel", "brantling"]
    rows = [(i, text(2000 + i, 40) + (f" {insults[i // 5 % 4]}" if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(400)]
    df = prepare_text(spark).createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.select("doc_id", "toxic"))
    found = words.scan(pa.array(insults))
    assert (toxicity.stem_counts(found, model.stems).sum(axis=1) == 1).all()


def test_language_model_is_normalised():
    counts = np.random.default_rng(2).integers(0, 50, neural_lm.UNITS)
    model = neural_lm.Trainer(counts, 1)
    unit = np.random.default_rng(3).integers(0, neural_lm.UNITS, 4000)
    model.learn(unit[2:], unit[1:-1], unit[:-2])
    scores = neural_lm.score_table(model.rows)
    total = np.exp(scores.bias + scores.last[5] + scores.second[9] - scores.total[5, 9]).sum()
    assert abs(total - 1) < 1e-4


def test_word_hashes_do_not_depend_on_place():
    column = pa.array(["Alpha beta", None, "x  ALPHA\nbeta"])
    found = words.scan(column)
    assert found.doc.tolist() == [0, 0, 2, 2, 2]
    assert found.hash[0] == found.hash[3] and found.hash[1] == found.hash[4]
    assert zlib.crc32(found.data.tobytes()) == zlib.crc32(b"Alpha betax  ALPHA\nbeta")


def test_boundary_search_is_exact_and_sees_few_rows(spark, monkeypatch):
    # Made-up keys: even ones, 3000 that lie close together, and one key that outweighs two ranges.
    near = F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, F.lit(1 << 40)).otherwise(
        F.xxhash64("id"))
    df = spark.range(9000).select(sharding.order_key(near, F.when(F.col("id") % 3 != 1, F.lit(0)).otherwise(
        F.floor(F.col("id") / 6))).alias("key"), (F.col("id") % 50 + 1).alias("size"))
    rows = sorted((r["key"], r["size"]) for r in df.collect())
    seen, count_below = [], sharding.count_below

    def watched(keys, prefixes, digits):
        cells = count_below(keys, prefixes, digits)
        seen.append((digits, len(prefixes), sum(map(len, cells.values()))))
        return cells

    monkeypatch.setattr(sharding, "count_below", watched)
    count = 200
    ranges = sharding.plan_ranges(df, count)
    total = sum(size for _, size in rows)
    for cut, below, size in zip(ranges.cuts, ranges.rows_below, ranges.bytes_below):
        under = [s for k, s in rows if k < cut]
        assert (len(under), sum(under)) == (below, size)
    # Every wanted boundary is met as closely as the tolerance or one key's own size allows.
    heaviest = 2 * 50
    assert all(min(abs(size - total * j / count) for size in ranges.bytes_below) <= heaviest for j in range(1, count))
    assert all(found <= 16 * prefixes for digits, prefixes, found in seen if digits == 1)
    assert all(prefixes < count for _, prefixes, _ in seen) and len(seen) <= 12


def test_neighbours_follow_descending_ids(spark):
    docs = prepare_text(spark).createDataFrame(
        [(i * 7 - 20, text(i, 30)) for i in range(40)], "doc_id long, text string")
    rows, window, own = fingerprints.with_neighbour(docs, "doc_id", "text")
    got = {r["doc_id"]: r["next"] for r in rows.withColumn("next", F.lead("doc_id").over(window)).filter(own).collect()}
    ids = sorted(got, reverse=True)
    assert got == dict(zip(ids, ids[1:] + ids[:1])) and len(ids) == 40
