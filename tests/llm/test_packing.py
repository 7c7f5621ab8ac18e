import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from conftest import tables
from riskflow.llm.packing import fill, pack, pack_documents, spread
from riskflow.llm.token_ids import encoder, vocabulary


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer_library():
    rng = random.Random(1)
    bits = ["'s", "'re", "'ll", "'", "''", " ", "  ", "\n", " \n", "\t", "a", "bc", "é", "1", "23", "!?", " x", "\u0085",
            "ll", "re", "<|endoftext|>", "字", "😀", "²"]
    texts = ["".join(rng.choices(bits[:rng.randint(5, len(bits))], k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "a" * 200_000, "ab " * 50_000]
    want = library().encode_batch([t or "" for t in texts], add_special_tokens=False)
    for text, ids, expected in zip(texts, encoder(vocabulary()).encode(pa.array(texts)), want):
        assert ids.tolist() == expected.ids, text


def test_differencing_balances():
    rng = random.Random(2)
    sizes = [rng.randint(1, 256) for _ in range(400)]
    parts = spread(sizes, 40)
    assert sorted(i for part in parts for i in part) == list(range(400))
    sums = [sum(sizes[i] for i in part) for part in parts]
    assert max(sums) - min(sums) <= 5
    assert fill([], 10) == [] and len(fill([6, 6, 6], 10)) == 3 and len(fill([5, 5, 5], 10)) == 2


def check(pieces, texts, capacity=1024):
    """Every id of every document lies in one piece, and every sequence is gapless."""
    encoded = library().encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    ids = {key: [*e.ids, 0] for key, e in zip(texts, encoded)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()
        assert zlib.crc32(part) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for spans, length in [*((sorted(by_doc[key]), len(ids[key])) for key in ids),
                          *((sorted(s), None) for s in by_sequence.values())]:
        at = 0
        for start, size in spans:
            assert start == at and size > 0
            at += size
        assert at == length if length else at <= capacity
    return sum(map(len, ids.values())) / (capacity * len(by_sequence))


def test_pieces_of_all_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables("0.01") + "/documents.parquet").collect()}
    assert check(pack_documents(spark, tables("0.01")).collect(), texts) > 0.98


def test_odd_rows(spark):
    texts = {0: None, 1: "", 2: "x", 3: "word " * 5000, 4: "x", None: "no id"}
    docs = spark.createDataFrame([(k, t, 7) for k, t in texts.items()], "doc_id long, text string, start int").repartition(2)
    rows = pack(docs, capacity=16, with_ids=True).collect()
    check(rows, texts, 16)
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert pack(docs.limit(0)).count() == 0
