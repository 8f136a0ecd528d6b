"""The corpus jobs over whole tables: columns, counts and checksums against plain versions."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256

import corpus_pipeline
import numpy as np
import pytest
from plain import contamination_of, groups_of, secrets_of, without_repeats_of
from tokenizers import Tokenizer

from tidepool.llm import decontamination, packing, page_text, repeats, secret_scan, similar


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_groups_of_near_copies(spark, folder, texts):
    rows = similar.document_groups(spark, folder).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in rows} == groups_of(texts)


def test_contamination(spark, folder, texts):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
           for r in decontamination.document_contamination(spark, folder).collect()}
    assert got == {i: (n, hit, len(ids), digest(",".join(ids)), bad) for i, (n, hit, ids, bad) in contamination_of(texts, items).items()}


def test_repeats(spark, folder, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.document_repeats(spark, folder).collect()}
    assert got == {i: (n, removed, digest(kept)) for i, (n, removed, kept) in without_repeats_of(texts).items()}


def test_secrets(spark, folder, texts):
    rows = secret_scan.document_secrets(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 5
    for r in rows:
        found = secrets_of(texts[r.doc_id])
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        assert r.base_sha256 == digest(",".join(spans)) and set(spans) <= set(r.spans.split(",")), r.doc_id
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[2] == k for x in found) for k in ("assign", "access", "hex"))


def ends_packed(rows, texts):
    """Checks that the pieces of each text cover its tokens once, and each sequence has no gap."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at: at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_pieces(spark, folder, texts):
    ends_packed(packing.document_pieces(spark, folder).collect(), texts)


def test_page_texts(spark, folder):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_text.page_texts(spark, folder).collect()
    assert {r.page_id: r.url for r in rows} == pages
    assert all(r.n_chars == len(r.text) and "\n\n" not in r.text for r in rows) and sum(r.n_chars > 0 for r in rows) > 0.8 * len(rows)


def test_pipeline_packs_what_its_stages_keep(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    packed = {r.doc_id for r in rows}
    assert packed < ids and len(packed) > 0.5 * len(ids)
