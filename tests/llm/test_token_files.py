"""Files are read back with a plain Arrow reader and with Spark, and compared with encoding each text."""

import glob
import os
import zlib

import numpy as np
import pyarrow as pa

from probestats.llm.token_files import document_token_index, read_token_files, write_token_files
from tests.llm.test_sequence_packing import ODD


def test_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "long " * 3000, "same", "same", "same"]
    rows = [(len(texts) - i if i % 5 else None, t, "x") for i, t in enumerate(texts)] + [(4, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    folder = f"{scratch}/files"
    write_token_files(docs.repartition(3), folder, path, end_id=1, length=16, file_tokens=40)

    want = sorted((-1 if d is None else d, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (1,)) for d, t, _ in rows)
    stored = read_token_files(spark, folder, with_ids=True).orderBy("task", "file", "place").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, tuple(r.input_ids)) for r in stored) == want
    order = [-1 if r.doc_id is None else r.doc_id for r in stored]
    assert order == sorted(order)
    start = 0
    index = sorted(document_token_index(spark, folder).collect(), key=lambda r: r.start)
    for r, s in zip(index, stored):
        assert (r.doc_id, r.start, r.n_tokens) == (s.doc_id, start, len(s.input_ids))
        assert r.ids_crc32 == zlib.crc32(np.asarray(s.input_ids, "<u4").tobytes())
        start += r.n_tokens

    part = max(glob.glob(f"{folder}/part-*"), key=os.path.getsize)
    with pa.memory_map(part) as source:  # a standard file: any sequence by number, without a copy
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.schema.field("input_ids").type == pa.list_(pa.field("item", pa.uint16()), 16)
        assert batch.column("input_ids").flatten().to_numpy(zero_copy_only=True)[:16].shape == (16,)


def test_no_documents(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", path, end_id=1)
    assert document_token_index(spark, f"{scratch}/none").collect() == []
