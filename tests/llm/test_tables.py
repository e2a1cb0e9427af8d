"""Every column that the whole-table operators return, against plain versions, on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from furrow.llm import byte_pairs, decontamination, near_duplicates, quality, sharding, token_counts, token_files, toxicity, warc
from furrow.llm.words import PIECES

PASSAGE = " ".join(f"item{i}" for i in range(14))
GOOD = " ".join(f"plain{i * 7 % 61}" for i in range(70))
TEXTS = {
    3: None, 4: "", 7: " \n ", 8: "Same text", 12: "Same text", 13: f"Before it {PASSAGE.upper()} after it", 14: "só curto",
    21: GOOD, 22: GOOD + " more", 30: "a b c " * 40, 31: "日本語 <|endoftext|> # $\n# $", 40: " ".join(PASSAGE.split()[:9]),
}
ITEMS = [("q2", PASSAGE), ("q10", "Só, curto!"), ("q3", None), ("q4", "not found anywhere"), ("q2", PASSAGE)]
PAGES = {1: "<p>é</p>", 5: "<p>é</p>", 6: None, 9: "", 10: "x"}
WORDS = r"[^\x20\x09-\x0D]+"
ITEM_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def write(spark, folder: str, keep: slice) -> str:
    """The four tables, with columns that no operator knows."""
    tables = {
        "documents": ([(i, t, "xx", "web", len(t or "")) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string, n_chars int"),
        "benchmark": (ITEMS, "item_id string, text string"),
        "pages": ([(i, f"http://a.example/{i}", t) for i, t in PAGES.items()], "page_id long, url string, html string"),
        "labels": ([(i, i % 2, int(i == 30)) for i in TEXTS], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows[keep], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("tables")), slice(None))


def rows_of(result) -> dict[int, tuple]:
    rows = result.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_files(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want, start = {}, 0
    for doc_id, text in sorted(TEXTS.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc_id] = start, len(ids), crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert rows_of(token_files.document_token_files(spark, root)) == want


def test_benchmark_leaks(spark, root):
    items = {(key, tuple(re.findall(ITEM_WORDS, lower(text)))) for key, text in ITEMS}
    want = {}
    for doc_id, text in TEXTS.items():
        words, hit, found = re.findall(ITEM_WORDS, lower(text)), set(), set()
        for key, item in items:
            for window in {item[i : i + 10] for i in range(max(1, len(item) - 9))} - {()}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(key)
        want[doc_id] = len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)
    assert rows_of(decontamination.document_leaks(spark, root)) == want
    assert want[13][1:3] == (14, 1) and want[14][1:3] == (2, 1) and want[40][1] == 0


def test_near_duplicate_groups(spark, root):
    sets = {}
    for doc_id, text in TEXTS.items():
        words = re.findall(WORDS, lower(text))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} - {()}
    group = {doc_id: doc_id for doc_id in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {i: (len(sets[i]), group[i], group[i] == i) for i in TEXTS}
    assert rows_of(near_duplicates.document_near_duplicates(spark, root)) == want
    assert group[12] == 8 and group[22] == 21


def test_byte_pairs(spark, root):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text or "") for i, text in TEXTS.items()}
    want = {i: (len(x), sha256(",".join(map(str, x))), sha256(TEXTS[i] or "")) for i, x in ids.items()}
    assert rows_of(byte_pairs.document_byte_pairs(spark, root)) == want


def test_page_archives(spark, root):
    want = {}
    for page_id, html in PAGES.items():
        data = (html or "").encode()
        last = max(i for i, other in PAGES.items() if (other or "") == (html or ""))
        kind = ("response", None) if last == page_id else ("revisit", last)
        want[page_id] = len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind
    assert rows_of(warc.page_archives(spark, root)) == want


def test_toxicity_columns(spark, root):
    found = rows_of(toxicity.document_toxicity(spark, root))
    assert set(found) == set(TEXTS) and found[8][1] == found[12][1]
    for doc_id, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == (score >= 0.3)


def test_shards(spark, root):
    found = rows_of(sharding.document_shards(spark, root))
    for doc_id, (size, crc, law, shard, _, grown) in found.items():
        data = (TEXTS[doc_id] or "").encode()
        assert (size, crc, law) == (len(data) + 8, crc32(data), "key") and grown in (shard, 24) and 0 <= shard < 24
    assert set(found) == set(TEXTS)
    for shard, n in Counter(row[3] for row in found.values()).items():
        assert sorted(row[4] for row in found.values() if row[3] == shard) == list(range(n))
    again = rows_of(sharding.document_shards(spark, root, 25))
    assert {i: row[3] for i, row in again.items()} == {i: row[5] for i, row in found.items()}


def test_quality_verdicts(spark, root):
    found = rows_of(quality.document_quality(spark, root))
    for doc_id, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, _) in found.items():
        text = TEXTS[doc_id] or ""
        words, lines = re.findall(WORDS, text), [x for x in text.split("\n") if re.search(WORDS, x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) == want
        assert base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words) and not (kept and base_failed)
    assert set(found) == set(TEXTS) and found[21][6] and found[30][5]


def test_pipeline_from_end_to_end(spark, root):
    """Of all the texts only the two long plain ones are good, and one of them is a near copy."""
    rows = corpus_pipeline.run(spark, root).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    ids = library.encode_ordinary(GOOD)
    assert [(r.doc_id, r.n_tokens, list(r.ids)) for r in rows] == [(21, len(ids), ids)]


def test_empty_tables(spark, tmp_path):
    root = write(spark, str(tmp_path), slice(0))
    jobs = [
        token_files.document_token_files, decontamination.document_leaks, near_duplicates.document_near_duplicates,
        byte_pairs.document_byte_pairs, warc.page_archives, toxicity.document_toxicity, sharding.document_shards,
        quality.document_quality, token_counts.document_token_counts, corpus_pipeline.run,
    ]
    assert [job.__name__ for job in jobs if job(spark, root).count()] == []
