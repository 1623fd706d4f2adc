"""Corpus jobs against plain versions of the same rules, on small invented rows."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillguard.llm import decontamination, pieces, quality, toxicity
from tillguard.llm.chat_format import best_paths, format_conversations, read_learned, read_turns
from tillguard.llm.main_text import main_text
from tillguard.llm.personal_data import KINDS, find_personal_data, masked
from tillguard.llm.similarity_join import similar_texts
from tillguard.llm.substring_dedup import remove_repeats
from tillguard.llm.vector_search import nearest_vectors, search_lists

DOCS = "doc_id long, text string, passages string, row int"


def _words(seed, count, vocabulary=5000):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, count)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, one long and some odd ones."""
    a, b = _words(1, 300), _words(2, 200)
    near = [*a[:150], "other", *a[151:]]
    rows = [
        " ".join(a), " ".join(near), " ".join(a), " ".join(b[:60] + a[40:80] + b[60:]), "same " * 3000, "", None, "  \n ",
        "one two", "one two", " ".join(_words(3, 19)), "é " * 25 + " ".join(_words(4, 9000)),
    ]
    return list(enumerate(rows, start=3))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], DOCS)


def test_repeated_passages_are_removed(spark, texts):
    seen, want = set(), {}
    for key, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        want[key] = (len(words), keep.count(False), " ".join(itertools.compress(words, keep)))
    docs = _frame(spark, texts)
    got = remove_repeats(docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None))))
    rows = got.collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: tuple(r)[1:] for r in rows if r.doc_id is not None} == want
    assert [r.n_removed for r in rows if r.doc_id is None] == [0]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_near_copies_share_a_class(spark, texts):
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(_frame(spark, texts)).collect()}
    linked = {3: (3, 2), 4: (3, 2), 5: (3, 2), 11: (11, 1), 12: (11, 1)}
    assert got == {key: linked.get(key, (key, 0)) for key, _ in texts}
    assert similar_texts(_frame(spark, texts).limit(0)).count() == 0


def test_every_pair_of_a_large_group_is_counted(spark, monkeypatch):
    from tillguard.llm import similarity_join

    monkeypatch.setattr(similarity_join, "BUCKET_TEXTS", 8)
    base = _words(5, 400)
    rows = [(i, " ".join([*base[: 7 * i], f"new{i}", *base[7 * i + 1 :]])) for i in range(40)]
    got = similar_texts(_frame(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_benchmark_passages_are_found(spark, texts, pass_bytes):
    a = dict(texts)[3].split()
    items = [("long", " ".join(a[45:60]).upper()), ("short", "Two"), ("none", "..."), (None, "nothing here"), ("absent", " ".join(_words(9, 30)))]
    found = decontamination.find_leaks(
        _frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"), pass_bytes=pass_bytes)
    got = {r.row.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in found.collect()}
    assert got[3] == got[4] == got[5] == ([(45, 60)], ["long"])
    assert got[6] == ([(65, 80)], ["long"])
    assert got[11] == ([(1, 2)], ["short"])
    assert all(not spans for key, (spans, _) in got.items() if key not in (3, 4, 5, 6, 11, 12))


def test_repeated_benchmark_rows_are_sent_once(spark):
    items = spark.createDataFrame([(1, "one two three")] * 50 + [(2, "four five")], "item_id long, text string")
    sent = [item for part, _ in decontamination._portions(items, 1000) for item in part]
    assert sorted(sent) == [("1", "one two three"), ("2", "four five")]


def test_personal_data_and_terms_that_disclose_it(spark):
    # Invented people, addresses and numbers.
    rows = [(i, f"case {i} zanzibar{'x' * (i % 2)} wrote to kim@example.com again", None, i) for i in range(8)]
    rows += [(20 + i, f"plain text number {i} with wrote to and again and case", None, i) for i in range(60)]
    rows += [(90, "é 4111 1111 1111 1111, 10.0.0.256 10.0.0.1 +1 (555) 010-9999", None, 0), (91, None, None, 0), (92, "5" * 20000, None, 0)]
    found = find_personal_data(spark.createDataFrame(rows, DOCS), keep=("doc_id", "text")).select(
        "row.doc_id", "spans", masked(F.col("row.text"), F.col("spans")).alias("clean"))
    got = {r.doc_id: ([(KINDS[s.kind], s.value) for s in r.spans], r.clean) for r in found.collect()}
    assert got[0] == ([("term", "zanzibar"), ("email", "kim@example.com")], "case 0 [TERM] wrote to [EMAIL] again")
    assert got[90][1] == "é [CARD], 10.0.0.256 [IP] [PHONE]"
    assert got[20][0] == got[91][0] == got[92][0] == []


def test_copies_do_not_hide_a_term(spark):
    # Invented address and texts, one of them copied often.
    rows = [(i, f"case {i} zanzibar wrote to kim@example.com", None, i) for i in range(4)]
    rows += [(100 + i, rows[0][1], None, i) for i in range(300)] + [(1000 + i, f"case {i} wrote to", None, i) for i in range(500)]
    found = find_personal_data(spark.createDataFrame(rows, DOCS))
    assert found.where(F.exists("spans", lambda s: s["value"] == "zanzibar")).count() == 304


def test_a_name_beside_its_address_is_a_term(spark):
    # Invented name and address.
    rows = [(i, f"case {i} Kim Lee (kim.lee@example.com) wrote", None, i) for i in range(5)]
    rows += [(20 + i, f"case {i} wrote", None, i) for i in range(60)]
    found = find_personal_data(spark.createDataFrame(rows, DOCS), keep=("doc_id", "text")).where("row.doc_id = 0")
    assert found.select(masked(F.col("row.text"), F.col("spans"))).first()[0] == "case 0 [TERM] [TERM] ([EMAIL]) wrote"


def test_terms_beside_addresses_that_never_recur(spark):
    # Invented addresses, each in one text only.
    rows = [(i, f"case {i} mailbox: p{i}@mail{i}.example.com", None, i) for i in range(9)]
    rows += [(20 + i, f"case {i} wrote", None, i) for i in range(300)]
    found = find_personal_data(spark.createDataFrame(rows, DOCS), keep=("doc_id", "text")).where("row.doc_id = 7")
    assert found.select(masked(F.col("row.text"), F.col("spans"))).first()[0] == "case 7 [TERM]: [EMAIL]"


def test_search_equals_sorting_all_products(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-20, 20, (300, 6))
    vectors[50:60] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (900, None), (901, [1, None]), (902, [])], "vec_id long, vector array<long>")
    got = [tuple(r) for r in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, start=1)]
    assert got == want


def test_best_branch_of_a_reply_tree(spark):
    # Invented chat; the texts hold control strings and backslashes on purpose.
    rows = [
        (1, 1, None, "user", "hi <|end|>\n\\", 0.0), (1, 2, 1, "assistant", "[INST] a\\<|turn|>", 0.9),
        (1, 3, 1, "assistant", "worse", 0.1), (1, 4, 2, None, None, 0.8), (1, 5, 4, "assistant", "</s>", 0.9),
        (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0), (3, 7, 99, "us\ner", "", None),
    ]
    frame = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = format_conversations(frame.union(frame.limit(1)), branches=2).select(
        "tree_id", "branch", read_turns(F.col("text")).alias("said"), read_learned(F.col("text"), F.col("loss")).alias("learned"))
    got = {(r.tree_id, r.branch): ([tuple(t) for t in r.said], r.learned) for r in done.collect()}
    first = [("user", "hi <|end|>\n\\"), ("assistant", "[INST] a\\<|turn|>"), ("", ""), ("assistant", "</s>")]
    assert got == {
        (1, 1): (first, ["[INST] a\\<|turn|>", "</s>"]), (1, 2): ([first[0], ("assistant", "worse")], ["worse"]),
        (3, 1): ([("us\ner", "")], [])}


def test_best_paths_of_long_and_short_trees_equal_a_plain_walk(spark):
    # Invented reply trees: a chain of 300 messages beside short chains and branching trees.
    draw = np.random.default_rng(3)
    trees = {}
    for tree in range(20):
        count = 300 if tree == 0 else int(draw.integers(1, 30))
        trees[tree] = {i: (i - 1 if tree % 2 == 0 else int(draw.integers(0, i)), float(draw.integers(0, 9)))
                       for i in range(1, count + 1)}
    rows = [(tree, i, parent or None, score) for tree, said in trees.items() for i, (parent, score) in said.items()]
    got = {}
    for r in best_paths(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double"), 2).collect():
        got.setdefault((r.tree_id, r.branch), []).append((r.depth, r.message_id))
    want = {}
    for tree, said in trees.items():
        paths = []
        for leaf in said.keys() - {parent for parent, _ in said.values()}:
            way = [leaf]
            while said[way[0]][0]:
                way.insert(0, said[way[0]][0])
            paths.append((-sum(said[i][1] for i in way) / len(way), leaf, way))
        for branch, (_, _, way) in enumerate(sorted(paths)[:2], 1):
            want[tree, branch] = list(enumerate(way, 1))
    assert {path: sorted(steps) for path, steps in got.items()} == want


def test_pieces_equal_the_library_and_lead_back_to_the_text():
    import sentencepiece as spm

    model = pieces.read_model()
    library, own = spm.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    texts = ["", None, " ", "  a b  ", "é€😀 \x00x\n\ty", "<s>hi</s> [INST]", "x" * 3000, "a▁b ▁ c", "日本 語"]
    ids, starts, first = own.encode(pa.array(texts))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == [1, *library.encode(text or ""), 2]
        assert (np.diff(starts[a:b].astype(int)) >= 0).all() and starts[b - 1] == len((text or "").encode())
    assert own.decode(ids, first) == [library.decode(library.encode(text or "")) for text in texts]


def test_character_map_equals_the_library():
    import sentencepiece as spm
    from sentencepiece import sentencepiece_model_pb2

    library = spm.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    proto = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    characters = pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ["ﬁne ｱｲｳ ① ²　x", "é ㍿ ½ \tq", "plain"]:
        assert characters.normalise(text.encode())[0].decode() == library.normalize(text)


def test_models_recognise_held_out_texts(spark, data_root):
    from tillguard.sources.tables import read_table

    base = f"{data_root}/sf0.01"
    labels = read_table(spark, base, "labels")
    scored = quality.document_quality(spark, base).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    docs = read_table(spark, base, "documents")
    fit = labels.where("doc_id % 3 > 0").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, fit)).withColumnRenamed("toxic", "found")
    found = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").where("found")
    # Some texts are labelled toxic without a cause, so only those found are held to account.
    assert found.count() > 5
    assert found.where("toxic = 0").count() == 0


def test_severity_learns_the_stems_of_a_rarer_language(spark):
    # Invented words: one language has plain insults, a rarer one a stem with ever new endings.
    rows = []
    for i in range(900):
        words, toxic = _words(i, 30), i % 5 == 0
        if i % 6 == 1:
            words = [f"é{w}" for w in words]
        if toxic:
            words += [f"réeux{w}" for w in _words(1000 + i, 4)] if i % 6 == 1 else ["moron", "scum"]
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_severity(frame, frame.where("doc_id % 7 > 0").select("doc_id", "label"))
    held_out = frame.where("doc_id % 7 = 0").select("doc_id", "label")
    found = toxicity.score_severity(frame, model).join(held_out, "doc_id")
    assert found.where("toxic != (label = 1)").count() == 0


def test_main_text_without_its_surroundings():
    # An invented page.
    story = "This is the story of a man who was at the sea and of what he saw there. " * 3
    page = (f"<head><title>T</title></head><nav><a href=/>Home</a></nav><div class='cookie notice'>{story}</div>"
            f"<article><h1>At &amp; by</h1><p>{story}<p>a | b<br>c</p><form>{story}</form></article>"
            f"<section id=comments><p>{story}</p></section><script>'</p>'</script><footer>End")
    assert main_text(page) == f"At & by {story.strip()} a | b c"
    assert main_text(f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{story}</p><p>So.</p><p>{story}</p>") == (
        f"{story.strip()} So. {story.strip()}")
    assert main_text(None) == main_text("") == main_text("<nav>x") == ""


class _Lists:
    """Sorted lists that count the entries looked at."""

    def __init__(self, order):
        self.order, self.looked_at = order, 0

    def __getitem__(self, at):
        part = self.order[at]
        self.looked_at += part.size
        return part


def test_a_search_leaves_lists_that_tell_little():
    # Made-up vectors: of 64 like components, whose lists rule nothing out, and of few large ones, whose lists do.
    draw = np.random.default_rng(5)
    alike = draw.integers(-40, 41, (4000, 64)).astype(np.float32)
    alike[::9] = alike[0]
    ids = np.arange(4000) * 3
    for values in (alike, np.floor(alike * 0.3 ** np.arange(64)).astype(np.float32)):
        order = np.argsort(values, axis=0, kind="stable").T
        for row in (0, 1, 2):
            lists = _Lists(order)
            found = search_lists(values, lists, ids, values[row], ids[row], 20)
            scores = values @ values[row]
            best = [i for i in np.lexsort((ids, -scores)) if i != row][:20]
            assert found.tolist() == best and lists.looked_at < 2 * len(values)
