"""Token files against the tokenizer library, and round trips through planes and files."""

import os
import random

import numpy as np
import pytest

from marklake.llm import token_files


def test_ids_survive_planes_and_blocks(tmp_path):
    draw = np.random.default_rng(1)
    ids = np.r_[draw.integers(0, 50_000, 1000), 2**32 - 1, 0].astype(np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids), len(ids)) == ids).all()
    path = str(tmp_path / "one.planes")
    out = token_files.IdWriter(path, block_ids=64)
    for part in np.split(ids, [0, 5, 300, 301, 900]):
        out.add(part)
    out.close()
    reader = token_files.IdReader(path)
    for start, stop in ((0, len(ids)), (63, 65), (64, 64), (500, 501), (1000, 1002)):
        assert (reader.read(start, stop) == ids[start:stop]).all()
    with open(path, "r+b") as file:
        file.truncate(200)
    with pytest.raises(ValueError):
        token_files.IdReader(path)


def test_files_hold_what_the_library_gives(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(2)
    # Made-up strings of white space of all kinds, contractions, marks and special strings.
    odd = ["".join(draw.choices(["a", "bc", "'s", "é", "7", " ", "  ", "\n", "\t", "\x1c", "\xa0", "　", "!", "?", "日", "<|endoftext|>"], k=20))
           for _ in range(1500)]
    texts = [None, "", " ", *odd, odd[0], "x" * 40_000, "long text " * 20_000]
    rows = [*((i - 3, t) for i, t in enumerate(texts)), (7, odd[9]), (None, "no id")]
    library = tokenizers.Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, file string").repartition(4)
    index = token_files.write_token_files(docs, path, str(tmp_path / "ids"), end_id=9, block_ids=500)
    got = token_files.read_token_ids(index, ["doc_id", "start", "n_tokens"]).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    want = {}
    for i, text in rows:
        want.setdefault(i, []).append([*library.encode(text or "", add_special_tokens=False).ids, 9])
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in want[r.doc_id] and (r.start, r.n_tokens) == (start, len(ids))
        want[r.doc_id].remove(ids)
        start += len(ids)
    assert token_files.write_token_files(docs.limit(0), path, str(tmp_path / "none")).count() == 0
