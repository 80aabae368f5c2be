"""The whole pipeline on a small corpus made up for this test."""

import random

import numpy as np

import corpus_pipeline
from viewtrends.llm import bpe
from viewtrends.llm.queries import word_vocabulary

SYLLABLES = {"l1": "ba ko mi ru te sha lo ni".split(), "l2": "wug zep qix vand fyr hjo glu drem".split()}
SECRET = "AKIA" + "Q7Z2" * 4  # no real key


def _text(language: str, seed: int, words: int = 120) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    texts = {i: (_text(lang, i), lang) for i, lang in enumerate(["l1", "l2"] * 20)}
    passage = _text("l1", 999, 60)
    texts |= {
        100: (texts[3][0], "l2"),  # a copy
        101: (texts[4][0] + " end", "l1"),  # a near copy
        102: (_text("l1", 50) + " " + passage + " " + _text("l1", 51), "l1"),
        103: (_text("l2", 52) + f" key {SECRET} " + _text("l2", 53), "l2"),
        104: (None, None),
        105: ("", "l1"),
    }
    rows = [(i, text, lang, None if i % 5 else "site.example", len(text or "")) for i, (text, lang) in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(40), 103}
    direct = {r.doc_id: r.ids_sha256 for r in bpe.token_digests(docs, word_vocabulary()).collect()}
    assert all(found[i].ids_sha256 == direct[i] for i in range(40))
    masked = word_vocabulary().decode(np.frombuffer(found[103].ids, dtype="<u4"))
    assert SECRET not in masked and found[103].ids_sha256 != direct[103]


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
