import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from augur.llm.packing import pack, packed_documents, tokenizer_definition
from augur.llm.tokens import WordTokens, pack_ids
from augur.tables import load

#: Texts made up to hit boundaries of white space, letters, marks and composed characters.
ODD = [None, "", "\n", " a\t\tb\r\nc ", "don't. DON'T! o'S, 's.'s", "Σas ΑΣ. J̌o İstanbul é.É. ́.",
       "12.5 3,4 ab12cd", "x…. ². Ⅷ! a².", "a\u0085b\x1cc d", "<|endoftext|> a<|endoftext|>B", "word " * 9000]


def test_cached_words_give_the_tokenizers_ids():
    definition = tokenizer_definition()
    words, tokenizer = WordTokens(definition, limit=5), Tokenizer.from_str(definition)
    for text in ODD[1:]:
        assert words.of(text) == pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def check_sequences(pieces, expected, length=2048):
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == set(expected)
    for doc_id, ids in expected.items():
        at = 0
        for p in sorted(documents[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    padding = 0
    for rows in sequences.values():
        at = 0
        for p in sorted(rows, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= length
        padding += 0 if at & (at - 1) == 0 else length - at
    return padding


def test_every_id_lies_in_one_piece(spark, small):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
                for r in load(spark, small, "documents").collect()}
    padding = check_sequences(packed_documents(spark, small).collect(), expected)
    assert padding < 0.01 * sum(map(len, expected.values()))


def test_odd_rows(spark):
    from pyspark.sql import functions as F

    rows = [(n, text, "x") for n, text in enumerate(ODD)]
    docs = spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, text string, length string")
    pieces = pack(docs, tokenizer_definition(), open_windows=2).withColumn("ids_crc32", F.crc32("ids")).collect()
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    expected = {n: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for n, text, _ in rows}
    expected[None] = tokenizer.encode("a", add_special_tokens=False).ids + [1]
    check_sequences(pieces, expected)
    assert pack(docs.limit(0), tokenizer_definition()).count() == 0
