"""Every job over the small and the odd tables: all rows, stated columns, and plain recounts where short."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import pytest

from tarifstar.llm import jobs
from tarifstar.sources.storage import read_table

COLUMNS = {
    jobs.personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    jobs.near_duplicate_groups: ["doc_id", "n_shingles", "component_id", "kept"],
    jobs.quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.document_shards: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    jobs.token_ids: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    jobs.token_counts: ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
    jobs.source_mix: ["doc_id", "source", "mix_slot", "mix_place", "mix_block"],
    jobs.repeated_passages: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.languages: ["doc_id", "held_out", "lang_pred", "score"],
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, odd_dir, job):
    result = job(spark, odd_dir)
    assert result.columns == COLUMNS[job]
    ids = [r.doc_id for r in read_table(spark, odd_dir, "documents").select("doc_id").collect()]
    assert sorted(r.doc_id for r in result.select("doc_id").collect()) == sorted(ids)


def test_pages_and_vectors(spark, odd_dir):
    pages = jobs.page_archives(spark, odd_dir)
    assert pages.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert pages.count() == read_table(spark, odd_dir, "pages").count()
    vectors = jobs.nearest_vectors(spark, odd_dir)
    assert vectors.columns == ["query_id", "rank", "vec_id", "score"] and vectors.count() > 0


def test_language_of_held_out_documents(spark, mid_dir):
    truth = read_table(spark, mid_dir, "documents").select("doc_id", "lang").where("lang is not null")
    found = jobs.languages(spark, mid_dir).where("held_out").join(truth, "doc_id").collect()
    assert len(found) > 200 and sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_spans_digest(spark, small_dir):
    rows = jobs.personal_data(spark, small_dir).collect()
    assert any(r.n_email for r in rows)
    for r in rows:
        if not r.spans:
            assert r.base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_pipeline(spark, scale, request):
    folder = request.getfixturevalue(scale)
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, folder).cache()
        assert 0.5 * before < docs.count() <= before, name
        columns = columns + ["mix_slot", "mix_place"] if name == "source_mix" else columns
        assert name == "token_ids" or docs.columns == columns
    assert docs.columns == ["doc_id", "mix_slot", "mix_place", "ids", "decoded"]
    empty = read_table(spark, folder, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0


def test_pipeline_result_is_in_the_order_of_the_mix(spark, scratch):
    rows = [(i, f"text {i} " * (9000 if i % 50 == 7 else 1 + i % 9), "en", f"s{i % 3}", 1, "") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, blocks string")
    mixed = corpus_pipeline.interleave_sources(spark, docs, "")
    mixed.write.option("maxRecordsPerFile", 30).parquet(f"{scratch}/mixed")
    stored = spark.read.parquet(f"{scratch}/mixed")
    order = [r.doc_id for r in sorted(stored.collect(), key=lambda r: (r.mix_slot, r.mix_place))]
    corpus_pipeline.encode_texts(spark, stored, "").write.parquet(f"{scratch}/encoded")
    result = spark.read.parquet(f"{scratch}/encoded").select("*", "_metadata.file_name", "_metadata.row_index").collect()
    assert [r.doc_id for r in sorted(result, key=lambda r: (r.file_name, r.row_index))] == order
    assert [r.doc_id for r in sorted(result, key=lambda r: (r.mix_slot, r.mix_place))] == order


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles of five words
    # Ten new words at the end leave 90 of 110 shingles in common (0.82), twenty leave 80 of 120 (0.67).
    texts = [words, words[:94] + [f"x{i}" for i in range(10)], words[:84] + [f"y{i}" for i in range(20)]]
    rows = [(i, " ".join(t), "en", "s", 1, "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, blocks string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_pipeline_keeps_different_texts_of_one_id(spark):
    texts = {i: " ".join(f"{c}{n}" for n in range(60)) for i, c in enumerate("abc")}
    rows = [(7, texts[0], "en", "s", 1, ""), (7, texts[1], "en", "s", 1, ""), (7, texts[1], "en", "s", 1, ""), (8, texts[2], "en", "s", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, blocks string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(7, texts[0]), (7, texts[1]), (8, texts[2])]
