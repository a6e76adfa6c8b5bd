"""Each operator against a plain version of itself, on small rows with nulls, empty texts, ties and repeats.

All texts, conversations and vectors here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm.components import connected_components
from marketlens.llm.exact import exact_duplicates
from marketlens.llm.language import language, train_language_model
from marketlens.llm.mixing import mixed_documents, words_taken
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.preferences import format_preferences
from marketlens.llm.quality import quality_score, train_quality_model
from marketlens.llm.sentencepiece import encode_documents, model_path
from marketlens.llm.simhash import fingerprint, near_duplicates
from marketlens.llm.tokenfiles import IdEncoder, read_document, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, fingerprint string, ids string"
WORDS = np.random.default_rng(1).choice(["river", "stone", "light", "walks", "under", "green", "seven", "houses"], 4000)
ODD = [None, "", " \t\n ", "a", "a", "A  b\nc", "A b c", "naïve 日本 \U0001f600 x", "x   y  ", " ".join(WORDS)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [" ".join(WORDS[i * 40 : i * 40 + 60]) for i in range(30)] + [" ".join(WORDS[:60])]
    sources = ["s1", None, "s2"]
    rows = [(i, t, sources[i % 3], "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_exact_duplicates(docs):
    groups = {}
    for i, text in _texts(docs).items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for bucket_bytes in (64 << 20, 500):
        found = exact_duplicates(docs, bucket_bytes).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_link_all_close_fingerprints(docs):
    prints = {i: fingerprint(t) for i, t in _texts(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 300 for i in [*range(300, 340), 500]}


def _shared_out(sizes, weights, share, cap):
    """Divide by weight, hold sources at their cap and divide the excess again."""
    left, open_, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while True:
        level = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if level * weights[i] > cap * sizes[i]}
        if not over:
            return [level * weights[i] if i in open_ else targets[i] for i in range(len(sizes))]
        for i in over:
            targets[i] = cap * sizes[i]
            left -= targets[i]
        open_ -= over


def test_mix_meets_its_targets(docs):
    rows = words_taken(docs, block_words=16).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    by_source = {s: [r for r in rows if source[r.doc_id] == s] for s in ("s1", "s2", None)}
    sizes = [sum(r.size for r in group) for group in by_source.values()]
    for group, size, target in zip(by_source.values(), sizes, _shared_out(sizes, [5, 2, 1], 1.5, 2)):
        assert {r.source_size for r in group} == {size}
        assert group[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in group) - target) <= 32
    assert all(r.taken <= 2 * r.size for r in rows) and len(rows) == docs.count()
    assert sorted(rows) == sorted(words_taken(docs, block_words=16).collect())


def test_mixed_documents_keep_columns_and_words(docs):
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    taken = sum(r.taken for r in words_taken(docs, block_words=16).collect())
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == taken
    assert mixed_documents(docs.limit(0)).count() == 0


def test_mixed_texts_skip_no_words(spark):
    texts = {i: " ".join(f"w{i}x{j}" for j in range(300)) for i in range(12)}
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = mixed_documents(docs, block_words=16).collect()
    assert all(r.text in texts[r.doc_id] for r in mixed)
    taken = sum(r.taken for r in words_taken(docs, block_words=16).collect())
    assert sum(len(r.text.split()) for r in mixed) == taken
    # blocks side by side stay together: sources taken once or more give whole documents
    assert sum(r.text == texts[r.doc_id] for r in mixed) >= 8


def test_pieces_equal_the_library_and_decode(docs):
    library = SentencePieceProcessor(model_file=model_path())
    rows = encode_documents(docs, model_path(), decoded="decoded").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_token_files_round_trip(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, file)
    rows = sorted(read_token_files(spark, path).collect())
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, (doc_id, text) in zip(rows, sorted(_texts(docs).items()), strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(expected), expected)
        start += len(expected)
    assert read_document(spark, path, 3).tolist() == rows[3].ids
    assert read_document(spark, path, 999) is None


def test_ids_of_odd_texts_equal_the_library():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer, draw = IdEncoder(file), Tokenizer.from_file(file), random.Random(3)
    signs = [*"ab sS't.,!_-$\n\t1é²½×中\"", "\u0301", "'s", "'re", "  ", "\r\n", "\x1c", "\x85", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 14)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0], repr(text)


def test_quality_learns_from_labels(spark):
    good = [(i, " ".join(WORDS[i * 9 : i * 9 + 50]) + ".") for i in range(80)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in WORDS[i * 9 : i * 9 + 50])) for i in range(80)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "")], "doc_id long, text string")
    labels = [(i, int(i < 100)) for i, _ in good + bad if i % 4] + [(901, None), (5555, 1)]
    model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i < 100) for i in scores if i < 900)
    assert 0 <= scores[900] == scores[901] <= 1
    untrained = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(F.col("text"), untrained).alias("s")).distinct().collect()[0].s == 0.5


def test_language_of_mixed_and_empty_texts(spark):
    en, de = "the house and the river with light", "das haus und der fluss mit licht"
    train = spark.createDataFrame([("en", en), ("de", de), (None, "xx"), ("en", None)], "lang string, text string")
    model = train_language_model(train)
    texts = [en, de, f"{en} {en} {de}", None, "", "12 | 34"]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.l for r in asked.select("doc_id", language(F.col("text"), model).alias("l")).collect()}
    assert [found[i].lang for i in range(6)] == ["en", "de", "en", "und", "und", "und"]
    assert found[2].score < found[0].score <= 1
    shares = model.proportions(asked.toPandas()["text"][2:3])[0]
    assert shares[1] == pytest.approx(2 / 3, abs=0.1)


def test_nearest_neighbours_with_copies_and_unusable_vectors(spark):
    x = np.random.default_rng(0).normal(size=(300, 16)).round(3)
    x[100:120] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        sims = (unit @ unit[q]).round(9)
        sims[q] = -2
        expected = np.lexsort((np.arange(300), -sims))[:5].tolist()
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == expected
    assert {r.query_id for r in found} == set(range(0, 300, 50))


def test_nearest_neighbours_in_a_large_group_of_nearly_equal_vectors(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(4500, 16))
    x[500:] = x[0] + draw.normal(size=(4000, 16)) * 1e-4
    x[1000:1400] = x[1000] * draw.uniform(0.5, 2, size=(400, 1))  # multiples of one vector are ties
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q in range(0, 4500, 50):
        sims = (unit @ unit[q]).round(12)
        sims[q] = -2
        hits += len({*found[q]} & {*np.lexsort((np.arange(4500), -sims))[:5].tolist()})
    assert hits >= 0.99 * 5 * 90


def test_preferences_share_one_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 1, "assistant", "good"), (1, 0, "user", "q"), (2, 0, "user", None), (3, 0, "user", "x")]
    rejected = [(1, 0, "user", "q"), (1, 1, "assistant", "bad"), (2, 0, "user", ""), (2, 1, "assistant", "more")]
    found = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    one, two = sorted(found.collect())
    assert (one.prompt_turns, one.prompt) == (1, "<|user|>\nq<|end|>\n")
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(s) for s in one.rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert (two.prompt_turns, two.chosen, len(two.rejected)) == (1, [], 2)
