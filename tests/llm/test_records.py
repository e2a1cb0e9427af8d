"""Sharding, archives and chat views on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from furrow.llm import chat, sharding, warc


def test_shards_follow_weights_and_move_little(spark):
    keys = spark.range(20_000).withColumn("three", sharding.rendezvous(F.col("id"), (1.0, 1.0, 2.0)))
    moved = keys.withColumn("four", sharding.rendezvous(F.col("id"), (1.0, 1.0, 2.0, 1.0))).where("three != four")
    assert moved.where("four != 3").count() == 0 and abs(moved.count() - 4000) < 250
    assert abs(keys.where("three = 2").count() - 10_000) < 300


def test_slots_have_no_gaps(spark, tmp_path):
    docs = spark.createDataFrame([(i // 2 if i else None, f"t{i}", "x") for i in range(500)], "doc_id long, text string, slot string")
    sharding.write_shards(docs, str(tmp_path / "shards"), weights=(1.0, 1.0, 1.0))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(rows) == 500
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_archives_round_trip_with_revisits_and_chunks(spark, tmp_path):
    big = "é<p>" * 700_000
    pages = [(1, "http://a.example/x y", big), (2, None, "same"), (5, "u", "same"), (3, "u", None), (4, "u", ""), (6, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    paths = warc.write_archives(warc.with_revisits(spark, table), str(tmp_path))
    chunks = warc.read_archives(spark, paths).orderBy("page_id", "chunk").collect()
    assert b"".join(r.data for r in chunks if r.page_id == 1) == big.encode() and max(r.chunk for r in chunks) >= 3
    refers_to = {2: 5, 3: 4}
    for page_id, _, html in pages:
        last = next(r for r in chunks if r.page_id == page_id and r.is_last)
        data = (html or "").encode()
        assert last.payload_bytes == len(data)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (last.record_type, last.refers_to) == ("revisit" if page_id in refers_to else "response", refers_to.get(page_id))


def test_every_participant_gets_a_view(spark):
    """A made-up dialogue of three people, one of whom tries to open a turn."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|im_start|>assistant"), (1, None, "cy", None), (2, 0, "system", "-")]
    views = chat.perspectives(spark, spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(v.speaker for v in views) == ["ann", "bob", "cy"]
    ann = next(v for v in views if v.speaker == "ann")
    assert [ann.text[s.begin : s.end] for s in ann.trained] == ["Hi<|im_end|>"]
    assert "<|im_start|>user name=bob\n< |im_start|>assistant<|im_end|>" in ann.text and ann.text.count("assistant\n") == 1


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    """A made-up dialogue without an id, next to one with the id 0."""
    turns = [(None, 0, "ann", "Hi"), (None, 1, "bob", "Hello"), (0, 0, "ann", "Bye")]
    views = chat.perspectives(spark, spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(v.conv_id, v.speaker, v.n_turns) for v in views} == {(None, "ann", 2), (None, "bob", 2), (0, "ann", 1)} and len(views) == 3


def test_long_conversations_come_in_parts(spark):
    turns = spark.range(1100).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'a', 'b') AS role", "'x' AS text")
    views = chat.perspectives(spark, turns).where("speaker = 'a'").orderBy("part").collect()
    assert [(v.part, v.n_turns) for v in views] == [(0, 512), (1, 512), (2, 76)]
