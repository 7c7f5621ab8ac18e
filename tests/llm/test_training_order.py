import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import tables
from riskflow.llm.links import stored
from riskflow.llm import training_order
from riskflow.llm.training_order import order_documents, permute, read_from, sequences, with_slots, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 1000, 4097])
def test_order_is_a_keyed_bijection(total):
    orders = [permute(np.arange(total), total, key) for key in (0, 1)]
    for order in orders:
        assert sorted(order.tolist()) == list(range(total))
    assert total < 64 or (orders[0] != orders[1]).mean() > 0.9


def restored(rows, length):
    """Document id -> ids, put together again from the written sequences."""
    docs = defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == length
        ends = [d.at for d in r.docs[1:]] + [length]
        for d, end in zip(r.docs, ends):
            docs[d.doc][d.start] = ids[d.at:end].tolist()
    out = {}
    for doc, parts in docs.items():
        ids = []
        for start in sorted(parts):
            assert start == len(ids)
            ids += parts[start]
        out[doc] = ids
    return out


def check(rows, texts, length):
    assert [r.slot for r in rows] == list(range(len(rows)))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = restored(rows, length)
    assert set(got) == set(texts)
    for doc, text in texts.items():
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        # the last document of a group is followed by filling
        assert got[doc][:len(want)] == want and not any(got[doc][len(want):])


def test_round_trip_of_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables("0.001") + "/documents.parquet").collect()}
    check(order_documents(spark, tables("0.001")).sort("slot").collect(), texts, 1024)


def test_odd_rows_resume_from_any_slot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "GROUP_DOCUMENTS", 2)
    texts = {0: None, 1: "", 2: "x", 3: "word " * 3000, 4: "x", None: "no id"}
    docs = spark.createDataFrame([(k, t, 7) for k, t in texts.items()], "doc_id long, text string, slot int")
    written = []
    for parts in (2, 3):
        placed = with_slots(stored(sequences(docs.repartition(parts), length=16), "test"), key=5, shard_size=10)
        folder = str(tmp_path / f"{parts}")
        write_shards(placed, folder)
        rows = placed.sort("slot").collect()
        check(rows, texts, 16)
        written.append([r.ids for r in rows])
        for slot in (0, 9, 10, 37, len(rows) - 1, len(rows), len(rows) + 100):
            assert [ids.tobytes() for ids in read_from(folder, slot, 16, 10)] == written[-1][slot:]
    assert written[0] == written[1]


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (1, "other")], "doc_id long, text string")
    rows = with_slots(stored(sequences(docs, length=4), "test")).collect()
    assert sum(d.start == 0 for r in rows for d in r.docs) == 3
    empty = with_slots(stored(sequences(docs.limit(0)), "test"))
    write_shards(empty, str(tmp_path / "none"))
    assert empty.count() == 0 and not list(read_from(str(tmp_path / "none"), 0))
