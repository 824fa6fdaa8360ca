import os

import numpy as np
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bosun.llm import range_coder
from bosun.llm.packing import pack_documents
from bosun.sources.storage import new_folder
from bosun.llm.token_counts import CACHE_SCHEMA, count_tokens
from bosun.llm.token_files import read_token_files, write_token_files
from tests.llm.helpers import documents, odd_documents, prose, seeded, tokenizer

TEXTS = ["It's HERE, isn't it? don'T", "Straße élan ΟΔΟΣ ὈΔΥΣΣΕΎΣ. İstanbul ﬁne", "a  b\t\tc\n\n d", "x<|endoftext|>y", "1234 5,6 ...!!",
         "été ñ", "tab\x1csep \x85 　wide", "", " ", "日本語 テキスト 한국어", "ﷺ İı ª º ²", "🙂👍🏽 a‍b", "À,B.c;d"]


def direct_ids(name="word_bpe_49k.json"):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(spark, name):
    encoder, direct, random = tokenizer(spark, name).encoder(), direct_ids(name), seeded()
    signs = list("aZé'Σσİ .,!\n\t0₂ñ́<|>-_ß")
    for text in TEXTS + ["".join(random.choice(signs, 30)) for _ in range(500)]:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == direct(text), text


def test_piece_counts_are_those_of_the_library(spark):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = tokenizer(spark, "piece_bpe_32k.model").encoder()
    for text in TEXTS + [" lead", "trail ", "two  spaces", "▁ mark", "a▁ ▁b", "▁▂▁ ▁▁▃ low"]:
        assert encoder.count(text) == len(library.encode(text)), text


def test_counts_use_and_fill_the_cache(spark):
    pieces, cache = tokenizer(spark, "piece_bpe_32k.model"), new_folder(spark, "cache")
    docs = documents(spark, ["one text", "one text", "other", None, ""])
    first = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, pieces, cache).collect()}
    assert first[0] == first[1] == (8, pieces.encoder().count("one text")) and first[3] == first[4] == (0, 0)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    assert stored.count() == 3
    count_tokens(documents(spark, ["other", "new"]), pieces, cache).collect()
    assert spark.read.schema(CACHE_SCHEMA).parquet(cache).count() == 4
    assert count_tokens(odd_documents(spark), pieces, cache).count() == 10
    assert count_tokens(documents(spark, []), pieces, cache).count() == 0


def check_packing(docs, pieces, window):
    """Every id lies in one piece, sequences are gapless, and all but one are full."""
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        by_doc.setdefault(piece.doc_id, []).append((piece.start, piece.ids, piece.doc_tokens))
        by_sequence.setdefault(piece.sequence_id, []).append((piece.offset, len(piece.ids) // 4))
    for doc_id, ids in docs.items():
        parts = sorted(by_doc.pop(doc_id))
        assert b"".join(p[1] for p in parts) == np.array(ids, "<u4").tobytes()
        assert [p[0] for p in parts] == np.cumsum([0] + [len(p[1]) // 4 for p in parts])[:-1].tolist()
        assert {p[2] for p in parts} == {len(ids)}
    assert not by_doc
    sizes = []
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts])[:-1].tolist()
        sizes.append(sum(p[1] for p in parts))
    assert max(sizes) <= window and sum(s < window for s in sizes) <= 1


def test_packing_keeps_every_token_once(spark):
    random, direct = seeded(1), direct_ids()
    texts = [prose(random, int(n)) for n in random.integers(0, 90, 120)] + [prose(random, 900), None, ""]
    docs = documents(spark, texts).repartition(5)
    pieces = pack_documents(docs, tokenizer(spark), window=64, end_id=1, open_windows=4).collect()
    check_packing({i: direct(t) + [1] for i, t in enumerate(texts)}, pieces, 64)


def test_packing_of_odd_and_empty_tables(spark):
    direct = direct_ids()
    odd = odd_documents(spark)
    pieces = pack_documents(odd, tokenizer(spark), window=256).collect()
    assert sum(len(p.ids) for p in pieces) // 4 == sum(len(direct(r.text)) + 1 for r in odd.collect())
    assert pack_documents(documents(spark, []), tokenizer(spark)).count() == 0


@pytest.mark.parametrize("ids", [[7], [5] * 5000, list(range(3000)), [2 ** 32 - 1, 0, 2 ** 31]])
def test_range_coder_round_trip(ids):
    coded = range_coder.encode(np.array(ids, np.uint32))
    assert range_coder.decode(coded).tolist() == ids
    if len(ids) > 2048:
        assert range_coder.decode(coded, 1, 2).tolist() == ids[1024:2048]


def test_range_coder_notices_damage():
    coded = range_coder.encode(seeded().integers(0, 900, 4000).astype(np.uint32))
    words = bytearray(coded["words"])
    words[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(coded | {"words": bytes(words)})


def test_token_files_hold_documents_in_id_order(spark):
    random, direct = seeded(2), direct_ids()
    texts = [prose(random, int(n)) for n in random.integers(0, 60, 200)]
    texts[3] = None
    path = new_folder(spark, "tokens")
    write_token_files(documents(spark, texts).repartition(7), tokenizer(spark), path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    expected = [np.array(direct(t) + [1], "<u4") for t in texts]
    assert [r.ids for r in rows] == [e.tobytes() for e in expected]
    assert [r.start for r in rows] == np.cumsum([0] + [len(e) for e in expected])[:-1].tolist()


def test_token_files_of_odd_and_empty_tables(spark):
    for docs, rows in ((odd_documents(spark), 10), (documents(spark, []), 0)):
        path = new_folder(spark, "tokens")
        write_token_files(docs, tokenizer(spark), path)
        assert read_token_files(spark, path).count() == rows


def test_damaged_token_files_fail_to_read(spark):
    path, broken = new_folder(spark, "tokens"), new_folder(spark, "tokens")
    write_token_files(documents(spark, ["some words to code"] * 50), tokenizer(spark), path)
    spark.read.parquet(path).selectExpr("* EXCEPT (block_crc32)", "CAST('0000' AS BINARY) AS block_crc32").write.parquet(broken)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, broken).collect()
