"""Token ids against the library that defines them, and an exact round trip."""

from __future__ import annotations

import os

import numpy as np
import tiktoken

from emporium.llm.byte_bpe import PATTERN, _ranks, decode, encode, read_vocabulary
from tests.llm.corpus import by_id, documents, odd_texts

WHITE = "x\x1c\x1d y\x85\xa0 z  q ​﻿ '''s 'll don't I'LL 12½³ ٣٤ 𝟙 á 👩‍👩‍👧 \r\n\r\n  end  "


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=_ranks(vocabulary), special_tokens={})
    texts = [*odd_texts(), WHITE, "<|endoftext|>", "Straße über naïve Ключ 東京"]
    got = by_id(decode(encode(documents(spark, texts), vocabulary), vocabulary))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == whole.encode_ordinary(text or ""), i
        assert bytes(got[i].bytes) == (text or "").encode()
    assert {i: row.bytes for i, row in by_id(encode(documents(spark, texts), vocabulary, with_decoded=True)).items()} == {i: row.bytes for i, row in got.items()}


def test_empty_table(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert decode(encode(documents(spark, ["a"]).filter("doc_id < 0"), vocabulary), vocabulary).count() == 0
