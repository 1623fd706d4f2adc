"""The corpus pipeline as a whole, on invented documents with odd columns."""

import tempfile

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, n_chars long, stat_chars int, quality_score string, row int, spans int"


def _prose(seed, words=120):
    random = np.random.default_rng(seed)
    common = "the a of to and in it was for on with as he she they that this not but had".split()
    return " ".join(random.choice(common) if random.random() < 0.5 else f"word{random.integers(0, 3000)}" for _ in range(words)) + "."


def _folder(spark, docs, labels, items):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_documents_pass_all_stages(spark):
    texts = {k: _prose(k) for k in range(60)}
    texts |= {k: "$$$ ### " * 60 for k in range(60, 100)}
    texts[200] = texts[3]  # a copy
    passage = " ".join(f"exam{k}" for k in range(12))
    texts[201] = _prose(201) + " " + passage
    texts[202] = _prose(202) + " Write to someone@example.org now."
    docs = [(k, t, "en", len(t), 1, "x", 2, 3) for k, t in texts.items()]
    folder = _folder(spark, docs, [(k, int(k < 60), 0) for k in range(100)], [("i", passage), (None, None)])
    out = corpus_pipeline.run(spark, folder)
    got = {r.doc_id: r for r in out.collect()}
    assert {k for k in got if k < 60} == set(range(60))
    assert set(got) == {*range(60), 202}
    assert {(r.stat_chars, r.quality_score, r.row, r.spans, r.n_tokens == len(r.ids) / 4 > 100) for r in got.values()} == {(1, "x", 2, 3, True)}
    assert got[202].n_chars == len(texts[202].replace("someone@example.org", "[EMAIL]"))


def test_an_empty_table_passes_all_stages(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [], [])).count() == 0
