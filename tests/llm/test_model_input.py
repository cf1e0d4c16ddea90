"""Fill-in-the-middle texts, byte-pair ids and repaired conversations."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from corpus import frame, odd_rows, rows
from pyspark.sql import functions as F

from encore.llm import byte_pairs, conversations, fill_middle

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def test_wavelet_ranks():
    pick = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = pick.integers(0, 6, size).astype(np.uint8)
        matrix = fill_middle.WaveletMatrix(symbols)
        places = np.arange(size + 1)
        for symbol in range(6):
            assert matrix.rank(symbol, places).tolist() == [int((symbols[:k] == symbol).sum()) for k in places]


def test_rearranged_texts(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice("abZ <>.\n1éß漢🙂") for _ in range(k % 50)) for k in range(300)]
    data = rows([*texts, "x" * 100_000, "é" * 70_000, "holds <M> itself", "<P", "é"]) + odd_rows()
    found = fill_middle.rearrange_texts(frame(spark, data))
    found = found.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form")))
    want = []
    for doc_id, text, *_ in data:
        text = text or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            form = ("plain", None, None, text)
        elif draws[3] % 100 < 20:
            form = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            form = ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        want.append((doc_id, len(units), *form, text))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert fill_middle.rearrange_texts(frame(spark, [])).count() == 0


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_ids_equal_the_tokenizer_library(spark, ranks):
    pick = random.Random(5)
    letters = lambda some, n: "".join(pick.choice(some) for _ in range(n))
    texts = [letters("etaoin shr'dl.1\n", 200) for _ in range(50)] + [letters("étäñ漢🙂  ", 100) for _ in range(20)]
    texts += ["a" * 50_000, letters("abcdef", 100_000), " " * 5000 + "x", "\t\n " * 900, "<|endoftext|> can't WE'LL"]
    data = rows(texts) + odd_rows()
    encoded = byte_pairs.encode_texts(frame(spark, data), ranks)
    found = byte_pairs.decode_texts(encoded, ranks).collect()
    library = tiktoken.Encoding(
        "own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={}
    )
    want = [(r[0], np.array(library.encode_ordinary(r[1] or ""), "<u4").tobytes(), (r[1] or "").encode()) for r in data]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=str) == sorted(want, key=str)
    assert byte_pairs.encode_texts(frame(spark, []), ranks).count() == 0


def test_small_vocabulary():
    singles = [bytes([b]) for b in range(256)]
    tokens = [*singles, b"aa", b"ab", b"aaaa", b"aab"]
    lines = b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens))
    merge = byte_pairs.Vocabulary(lines).merge
    ids = lambda piece: np.frombuffer(merge([piece])[0], "<u4").tolist()
    assert ids(b"aaa") == [256, 97] and ids(b"aaaaaaa") == [258, 256, 97] and ids(b"aaab") == [256, 257]
    assert merge([]) == [] and [len(x) // 4 for x in merge([b"xyz", b"aa", b"q"])] == [3, 1, 1]


def test_repaired_conversations(spark):
    # Made-up turns.
    turns = [
        ("a", 0, "system", "Be kind."), ("a", 1, "user", "Hello."), ("a", 2, "assistant", "Hi!"), ("a", 4, "user", " "),
        ("b", 0, "user", "One?"), ("b", 0, "user", "One?"), ("b", 1, "user", "Two."), ("b", 2, "assistant", "cut"),
        ("c", None, "system", "Alone."),
    ]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id string, turn int, role string, text string, number int")
    report, repaired = conversations.repair_conversations(table)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("a", 1, 1, 0, 0, 0, 3, "KKKD"), ("b", 0, 0, 1, 1, 2, 6, "KDIKK"),
        ("c", 0, 0, 0, 0, 0, 3, "D"),
    ]
    assert [tuple(r) for r in repaired.where("conv_id = 'b'").orderBy("place").collect()] == [
        ("b", 0, "user", "One?"), ("b", 1, "assistant", ""), ("b", 2, "user", "Two."), ("b", 3, "assistant", "cut"),
    ]
    assert conversations.repaired_conversations(table.limit(0)).count() == 0
