"""Token files read back against the tokenizer itself."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from crimescope.llm.token_files import Encoder, _blocks, read_token_files, write_token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with tokenizers")
# Made-up texts: white space, special strings, letters of several bytes.
TEXTS = [
    None, "", " ", "one", " two  three\n\n four \t", "a <|endoftext|> b<|endoftext|>", "é ß 漢字 3's 've", "x" * 5000,
    "one", "long " * 40_000 + "end", "line\r\n  indented   more",
]


def expected(texts, ids):
    tokenizer = Tokenizer.from_file(FILE)
    rows, start = [], 0
    for i, text in sorted(zip(ids, texts, strict=True), key=lambda x: x[0]):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        rows.append((i, start, len(own), own))
        start += len(own)
    return rows


def found(df):
    return sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in df.collect())


@needs_tokenizer
def test_documents_come_back_in_order(spark, tmp_root):
    ids = [(7 * k) % len(TEXTS) - 3 for k in range(len(TEXTS))]
    rows = [(i, t, 0, "clash") for i, t in zip(ids, TEXTS, strict=True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(5)
    write_token_files(documents, f"{tmp_root}/out", FILE, pack_bytes=2000)
    rows = expected(TEXTS, ids)
    assert found(read_token_files(spark, f"{tmp_root}/out")) == rows
    some = [ids[0], ids[5], 999]
    assert found(read_token_files(spark, f"{tmp_root}/out", some)) == [r for r in rows if r[0] in some]
    assert found(read_token_files(spark, f"{tmp_root}/out", [])) == []


@needs_tokenizer
def test_repeated_and_missing_ids_and_empty_tables(spark, tmp_root):
    rows = [(1, "same"), (1, "same"), (None, "no id"), (None, "no id either"), (0, "first")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_root}/odd", FILE)
    read = read_token_files(spark, f"{tmp_root}/odd").orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, None, 0, 1, 1]
    assert [r.start for r in read] == [sum(x.n_tokens for x in read[:k]) for k in range(5)]
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_root}/none", FILE)
    assert read_token_files(spark, f"{tmp_root}/none").collect() == []


@needs_tokenizer
def test_pieces_join_to_the_whole_encoding():
    with open(FILE, "rb") as f:
        encoder = Encoder("byte_bpe_50k.json", f.read())
    tokenizer = Tokenizer.from_file(FILE)
    for text in TEXTS[1:]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_blocks_are_cut_before_words():
    text = "ab  cd\n ef gh" * 9
    assert "".join(_blocks(text, 5)) == text
    assert all(b.startswith(" ") and not b[1].isspace() for b in list(_blocks(text, 5))[1:])
