import os
import random
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from termwise.llm.packing import load_tokenizer, pack_sequences

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_ids_equal_the_tokenizers(data_root):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t ", " ", "\x1c", " ", "it's", "'ll", "été", "１２", "12", "ß", "—", "👍🏽", "a_b", "<|endoftext|>", "x" * 70, "...", "日本語"]
    texts = ["", " ", " a", "a ", "<|endoftext|>"] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    tokenizer, own = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), load_tokenizer(RANKS)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_without_gaps(spark):
    rng = random.Random(6)
    texts = [None, "", "one", "one"] + ["word " * rng.randint(0, 300) for _ in range(60)] + ["long text " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(7)
    rows = pack_sequences(docs, RANKS, length=64).orderBy("sequence_id", "offset").collect()
    used = {k: list(v) for k, v in groupby(rows, key=lambda r: r.sequence_id)}
    assert list(used) == list(range(len(used)))
    for k, pieces in used.items():
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert sum(p.length for p in pieces) == 64 or k == len(used) - 1
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert ids == [*np.frombuffer(load_tokenizer(RANKS).encode(text or ""), "<u2").tolist(), 1] and own[0].doc_tokens == len(ids)
    assert pack_sequences(docs.limit(0), RANKS).count() == 0
