"""Operators on texts against their definitions, worked out plainly on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from furrow.llm import byte_pairs, decontamination, near_duplicates, quality, token_counts, token_files, toxicity
from furrow.llm.words import PIECES, library_encoder
from tests.conftest import data_root

ODD_TEXTS = [None, "", "  ", "\n\n", "One.", "a\tb  c \n d ", "x" * 5000, "日本 é it's 12ab!!! \x00", " lead, trail ", "<|endoftext|> y"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: exact and near copies, a benchmark passage, odd white space, no text."""
    words = [f"w{i * i % 97}x{i}" for i in range(200)]
    texts = ODD_TEXTS + [" ".join(words), " ".join(words), " ".join([*words[:-3], "new"]), " ".join(words[::2])]
    texts += ["start " + " ".join(words[20:45]) + " end", "rest\n" * 30, "one two three " * 40]
    # A clashing name and a column that no operator knows.
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, hits string, n_words int").cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def vocabulary(name: str, mode: str = "r"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as f:
        return f.read()


def test_quality_measures(docs):
    got = {r.doc_id: r.ledger for r in quality.ledger(docs).collect()}
    for doc_id, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[doc_id])[:5] == want, text[:50]


def test_quality_ablation_agrees_with_the_ledger(docs):
    ledgers = quality.ledger(docs).cache()
    failures = [r.failures for r in ledgers.select("ledger.failures").collect()]
    for row in quality.ablation(ledgers).collect():
        bit = quality.mask([row.rule])
        assert (row.rejected, row.rejected_alone) == (sum(f & bit > 0 for f in failures), failures.count(bit))


@pytest.mark.parametrize("block_docs", [1000, 2])
def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    base = [f"v{i}" for i in range(60)]
    chain = [(100 + i, " ".join(base[4 * i : 4 * i + 40]), "x", i) for i in range(5)]  # each like the next, the ends unlike
    docs = docs.union(spark.createDataFrame(chain, docs.schema))
    sets = {}
    for doc_id, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(spark, docs).collect()
    assert {tuple(r) for r in got} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(spark, docs.limit(0)).count() == 0


def test_pipeline_drops_near_duplicates_by_five_word_shingles(spark):
    """Made-up texts and copies with one word changed; of 44 words, 0.82 of the four-word and 0.78 of the five-word shingles are shared."""
    rows = []
    for name, n in (("a", 44), ("b", 60)):
        words = [f"{name}{i}" for i in range(n)]
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join([*words[:20], "new", *words[21:]]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    for size in (1, 2, 7, 300):
        assert near_duplicates.sketch(near_duplicates.mix(np.arange(size, dtype=np.uint64))).max() < 2**64 - 1
    a, b = np.arange(900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    same = near_duplicates.sketch(near_duplicates.mix(a), 2000) == near_duplicates.sketch(near_duplicates.mix(b), 2000)
    assert abs(same.mean() - 0.8) < 0.04


@pytest.mark.parametrize("item_words, piece_words, shard_texts", [(500_000, 1000, 1000), (12, 3, 2)])
def test_decontamination_equals_brute_force(spark, docs, monkeypatch, item_words, piece_words, shard_texts):
    monkeypatch.setattr(decontamination, "ITEM_WORDS", item_words)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", piece_words)
    monkeypatch.setattr(decontamination, "SHARD_TEXTS", shard_texts)
    text = texts_of(docs)
    items = spark.createDataFrame([(1, text[10]), (2, "One"), (2, "nowhere to be found"), (3, None), (None, "rest")], "item_id long, text string")
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in decontamination.with_hits(docs, items).withColumn("n", decontamination.n_hit(F.col("hits.spans"))).collect()}
    for doc_id, value in text.items():
        words, hit, found = words_of(value), set(), set()
        for item in items.collect():
            phrase = words_of(item.text)
            for window in [phrase[i : i + 10] for i in range(max(1, len(phrase) - 9)) if phrase]:
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(str(item.item_id) if item.item_id is not None else "null")
        assert (got[doc_id].hits.n_words, got[doc_id].n, got[doc_id].hits["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.with_hits(docs, items.limit(0)).where("size(hits.spans) > 0").count() == 0


def test_benchmark_items_stay_off_the_driver(spark, docs, monkeypatch):
    """Made-up items; their phrases lie in several files, and only the files' names are collected."""
    monkeypatch.setattr(decontamination, "ITEM_WORDS", 100)
    monkeypatch.setattr(type(docs), "toLocalIterator", None)
    items = spark.range(60).selectExpr("id AS item_id", "concat_ws(' ', transform(sequence(1, 20), i -> concat('w', id, 'x', i))) AS text")
    assert len(decontamination.phrase_files(items)) > 5
    assert decontamination.with_hits(items, items).where("size(hits.items) = 1 AND hits.items[0] = item_id").count() == 60


def test_words_encode_as_the_library_does():
    encoder = library_encoder(vocabulary("byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for text in filter(None, ODD_TEXTS):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 24, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8 and (token_files.unpack(packed, bits, 1001) == ids).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    files = token_files.write_token_files(docs, str(tmp_path), vocabulary("byte_bpe_50k.json"), 16, 2)
    start = 0
    for row, (doc_id, text) in zip(token_files.read_token_files(spark, files).orderBy("doc_id").collect(), sorted(texts_of(docs).items())):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)
    one = token_files.TokenFile(files[0][0])
    assert (one.read(3, 9) == one.read(0, one.n_tokens)[3:9]).all()


def test_byte_pairs_equal_the_merges_and_decode(docs):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", "rb")
    library = tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    text = texts_of(docs)
    for row in byte_pairs.encoded_documents(docs, ranks).collect():
        ids = library.encode_ordinary(text[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text[row.doc_id].encode()).hexdigest()


def test_stored_ids_decode_to_the_texts(docs):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", "rb")
    ids = docs.select("text", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    back = ids.select("text", byte_pairs.decode(F.col("ids"), ranks).alias("back"))
    assert all(bytes(r.back).decode() == (r.text or "") for r in back.collect())


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 1, 1, 5, 5, 5, 1500, 4000, None]
    rows = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = np.array(lengths[:-1])
    assert sorted(r.n_tokens for r in rows) == [0, 1, 5, 1500, 4000]
    for r in rows:
        assert r.tokens_kept == np.minimum(known, r.n_tokens).sum() and r.docs_within == (known <= r.n_tokens).sum()


def test_segments_are_the_maximal_ones():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])  # worked example of the algorithm's authors
    assert [(b, e) for _, b, e in toxicity.segments(scores)] == [(0, 1), (2, 3), (4, 11)]


def test_every_part_of_an_unspaced_clause_is_a_token():
    assert toxicity.tokens("Inflected été 12345") == ["infl", "été", "1234"]
    assert toxicity.tokens("今日は天気が悪い。犬 Running後ろ") == ["今日", "日は", "は天", "天気", "気が", "が悪", "悪い", "犬", "runn", "後ろ"]


def test_toxicity_on_held_out_labels(spark):
    """Made-up texts in which a few words mark the label."""
    rng = np.random.default_rng(0)
    rows = []
    for i in range(800):
        words = [f"word{n}" if n % 2 else f"{n}term" for n in rng.integers(0, 60, 80)]
        toxic = i % 4 == 0
        if toxic:
            words[10:13] = ["rotten", "rotters", "vile"]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int").cache()
    got = {r.doc_id: r.score for r in toxicity.toxicity(spark, docs, docs.select("doc_id", "toxic")).collect()}
    held_out = [(i, t) for i, _, t in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(got[i] >= 0.5) == bool(t) for i, t in held_out]) > 0.95
    assert len(got) == 802 and got[900] == got[901] < 0.3
    passages = {r.doc_id: r.passages for r in toxicity.toxicity(spark, docs, docs.select("doc_id", "toxic")).collect()}
    assert np.mean([any(p.begin < 13 and p.end > 10 for p in passages[i]) == bool(t) for i, t in held_out]) > 0.95
    assert toxicity.toxicity(spark, docs, docs.select("doc_id", "toxic").limit(0)).where("score > 0").count() == 0


def test_equal_texts_are_equally_toxic(spark):
    """Made-up texts, each under six keys and with labels for some of them."""
    rng = np.random.default_rng(3)
    texts = [" ".join([f"word{n}" for n in rng.integers(0, 40, 30)] + ["rotten", "vile"] * (i % 3 == 0)) for i in range(100)]
    docs = spark.createDataFrame([(i, texts[i % 100], int(i % 100 % 3 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    scores = toxicity.toxicity(spark, docs, docs.select("doc_id", "toxic")).join(docs, "doc_id").groupBy("text")
    assert scores.agg(F.count_distinct("score").alias("n")).where("n > 1").count() == 0


def test_texts_without_passages_of_several_blocks(spark, monkeypatch):
    """Made-up items whose phrases lie in several files and overlap in the text."""
    monkeypatch.setattr(decontamination, "ITEM_WORDS", 12)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(words[a:b])) for i, (a, b) in enumerate([(5, 20), (12, 30), (40, 52)])]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "Some text."), (3, None), (4, ""), (5, items[0][1])], "doc_id long, text string")
    found = decontamination.with_hits(docs, spark.createDataFrame(items, "item_id long, text string"), left="left")
    assert {r.doc_id: r.left and r.left.split() for r in found.collect()} == {1: words[:5] + words[30:40] + words[52:], 2: ["Some", "text."], 3: None, 4: "", 5: ""}


def test_pipeline_drops_what_the_scorer_calls_toxic(spark, tmp_path, monkeypatch):
    """Made-up scores on both sides of the threshold."""
    score = toxicity.toxicity
    monkeypatch.setattr(toxicity, "toxicity", lambda *a, **k: score(*a, **k).withColumn("score", F.col("doc_id") / 100))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(n, "some text") for n in (0, 29, 30, 49, 50, 99)], "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 29]


def test_pipeline_keeps_one_copy_whatever_the_ids(spark):
    """Made-up texts whose rows repeat an id or have none."""
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(None, a), (5, a), (5, a), (9, a), (5, b), (None, b + " new"), (None, c), (None, c), (None, None), (None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(5, a), (5, b), (None, c), (None, None), (None, "")]))


def test_pipeline_drops_toxic_rows_whatever_the_ids(spark, tmp_path):
    """Made-up texts in which a few words mark the label; some rows repeat an id or have none."""
    rng = np.random.default_rng(0)
    rows = [(i, " ".join([f"word{n}" for n in rng.integers(0, 60, 80)] + ["rotten", "vile"] * (i % 4 == 0))) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    toxic, clean = rows[0][1], rows[1][1]
    odd = [(None, toxic + " 1"), (None, clean + " 2"), (1000, toxic + " 3"), (1000, clean + " 4"), (1000, clean + " 4")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text[-1] for r in kept.where("doc_id IS NULL OR doc_id = 1000").collect()) == ["2", "4", "4"]


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark):
    root = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.keep_good_texts(spark, docs, root).columns == docs.columns
    cut = corpus_pipeline.cut_benchmarks(spark, docs, root)
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    assert cut.columns == docs.columns and docs.count() - cut.count() < 60
    assert decontamination.with_hits(cut, items).where("size(hits.items) > 0").count() == 0


def test_large_batches_are_encoded_in_portions():
    """Made-up texts: a batch of many is never encoded at once, and none is lost."""
    texts = pa.array([None, *map(str, range(2 * byte_pairs.TEXTS))])
    found = list(byte_pairs.portions(iter([texts, texts[:0], texts[:3]])))
    assert max(map(len, found)) <= byte_pairs.TEXTS
    assert pa.concat_arrays(found).to_pylist() == texts.to_pylist() + texts[:3].to_pylist()
