from __future__ import annotations

import os

import corpus_pipeline
import numpy as np
from conftest import prose
from tokenizers import Tokenizer


def test_each_stage_takes_odd_documents(spark, odd_docs, no_docs, data_root):
    docs = odd_docs.withColumnRenamed("fingerprint", "n_chars")
    for docs_in in (docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs_in, f"{data_root}/sf0.001")
            assert out.select("doc_id").distinct().count() <= docs_in.select("doc_id").distinct().count(), name
            if name != "packing":
                assert out.columns == docs_in.columns


def test_pipeline_places_every_document_that_it_keeps(spark, data_root):
    placed = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert 100 < len({r.doc_id for r in placed}) < 200
    assert all(r.offset + r.length <= 4096 for r in placed)


def test_packed_sequences_decode_to_their_documents(spark, data_root):
    texts = {i: prose(i, 40 + 30 * i) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, f"{data_root}/sf0.001").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def words(ids) -> str:
        return "".join(map(tokenizer.id_to_token, ids.tolist())).replace("</w>", " ").strip()

    sequences: dict[int, list] = {}
    for piece in pieces:  # in the order of the result
        assert piece.offset == sum(p.length for p in sequences.setdefault(piece.sequence_id, []))
        sequences[piece.sequence_id].append(piece)
    found = {}
    for own in sequences.values():
        tokens = np.frombuffer(b"".join(p.ids for p in own), "<u4")
        assert len(tokens) <= 4096
        parts = np.split(tokens, np.flatnonzero(tokens == 1) + 1)[:-1]
        found |= {p.doc_id: words(part[:-1]) for p, part in zip(own, parts, strict=True)}
    assert found == texts
