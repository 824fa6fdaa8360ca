"""Rows that corpus jobs must bear: NULLs, empty and repeated rows, clashing column names."""

import os

import numpy as np

from bosun.llm.tokenizers import TokenizerFile

SCHEMA = "doc_id long, text string, id string, row long, shard int, n_lines string, size double"


def documents(spark, texts, first=0):
    """Documents with ids from ``first`` and extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(first + i, t, None, i, None, "x", 0.5) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """NULL and repeated ids, NULL, empty and blank texts, an exact repeat and a long word."""
    texts = [(1, "a plain text"), (1, "a plain text"), (1, "another text of the same id"), (None, "no id"), (None, None),
             (2, None), (3, ""), (4, " \n\t "), (5, "x" * 30_000), (6, "é ΑΣ İ ﬁ 👍🏽 \x1c   it's")]
    return spark.createDataFrame([(i, t, None, 0, 0, None, None) for i, t in texts], SCHEMA)


def prose(random, words, vocabulary=500):
    """A made-up text of random words."""
    return " ".join(f"w{i}" for i in random.integers(0, vocabulary, words))


def tokenizer(spark, name="word_bpe_49k.json"):
    return TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def seeded(seed=0):
    return np.random.default_rng(seed)
