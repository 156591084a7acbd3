"""Operators on small tables made up for the tests, against plain restatements."""

import hashlib
import itertools
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ledgerflow.llm import (
    chat,
    decontamination,
    language,
    language_model,
    neighbours,
    personal_data,
    similar_texts,
    token_files,
    toxicity,
)

SCHEMA = "doc_id long, text string"
WORDS = "the river carries old stones past quiet mills while farmers mend their wooden fences near town".split()


def sentence(seed, length=30):
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(40)) for i in rng.integers(0, len(WORDS), length))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (905, "Two words"), (906, "x" * 5000)]


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0d]+", lower)


def test_similar_texts_match_all_pairs(spark):
    texts = [(i, sentence(i, 60)) for i in range(20)]
    texts += [(100 + i, t + (" end" if i % 2 else "")) for i, t in texts[:12]]
    texts += [(200 + i, t.rsplit(" ", 12)[0]) for i, t in texts[:6]] + ODD + [(0, texts[0][1])]
    sets = {}
    for i, t in texts:
        w = words_of(t)
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared and 100 * shared >= 90 * union and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = similar_texts.similar_groups(spark.createDataFrame(texts, SCHEMA)).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, len(sets[i]), group[i]) for i, _ in texts)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_have_an_equal_part(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 19, 40, 150, 600]:
        for _ in range(40):
            whole = rng.integers(0, 2**63, size).astype(np.uint64)
            fewer = whole[: -(-percent * size // 100)]
            parts, counts = similar_texts.equal_parts(np.concatenate([whole, fewer]), np.array([size, len(fewer)]), percent)
            assert set(parts[: counts[0]]) & set(parts[counts[0] :])


def test_texts_with_common_phrases_share_no_part():
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, 2**63, 40).astype(np.uint64)
    sets = [np.concatenate([phrase, rng.integers(0, 2**63, 160).astype(np.uint64)]) for _ in range(300)]
    parts, _ = similar_texts.equal_parts(np.concatenate(sets), np.full(300, 200), 90)
    assert len(np.unique(parts)) > 0.99 * len(parts)


def test_similar_texts_of_empty_table(spark):
    assert similar_texts.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_toxicity_learns_words_and_their_disguise(spark):
    rows = [(sentence(i) + (" you zorkish fool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, sentence(500) + " Z0RKISH f00l"), (2, sentence(501)), *ODD], SCHEMA)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, lexicon).collect()}
    assert scores.pop(1) > 0.5
    assert all(0 <= s < 0.5 for s in scores.values()) and len(scores) == 8


def test_rare_toxic_words_stay_with_many_labels(spark):
    toxic = [(f"{sentence(i, 12)} {'blarfing' if i % 120 == 0 else 'zorkish'}", 1) for i in range(600)]
    clean = [(sentence(1000 + i, 12), 0) for i in range(4000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert min(lexicon.scores([f"{sentence(9000, 12)} {word}" for word in ("blarfing", "zorkish")])) > 0.5
    assert lexicon.scores([sentence(9001, 12)])[0] < 0.5


def test_exception_phrase_takes_weight_back():
    lexicon = toxicity.Lexicon({"idiot": 5.0}, {"idiot board": 5.0}, slope=3.0, offset=5.0)
    harmful, harmless = lexicon.scores(["an idiot here", "an idiot board here"])
    assert harmful > 0.5 > harmless


def test_toxicity_without_labels(spark):
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert max(lexicon.scores(["anything", None, ""])) < 0.5


@pytest.mark.parametrize("text, found", [
    ("mail a.b@mail.example.com, now", ["email:5:25"]),  # all values here are made up for the test
    ("a@b.co_x@c.de @x.y z@", ["email:0:6", "email:6:13"]),
    ("host 10.0.0.255 and 10.0.0.256", ["ip:5:15"]),
    ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", ["card:5:24"]),
    ("card 4111-1111-1111-1111.", ["card:5:24"]),
    ("call +1 (555) 010-9999 today", ["phone:5:22"]),
    ("é 7 +12", []),
])
def test_entity_spans(text, found):
    assert [f"{k}:{s}:{e}" for k, s, e in personal_data.entity_spans(text)] == found


def test_words_beside_entities_are_generalised(spark):
    # Made-up rows: "Quillfeather" stands only beside addresses, "contact" also elsewhere.
    rows = [(i, f"{sentence(i, 8)} contact Quillfeather u{i}@mail.example.com {sentence(i + 50, 8)}") for i in range(20)]
    rows += [(100 + i, f"contact {sentence(i)}") for i in range(60)] + ODD
    docs = spark.createDataFrame(rows, SCHEMA)
    terms = personal_data.disclosing_terms(docs)
    assert set(terms) == {"quillfeather"}
    clean = {r.doc_id: r for r in personal_data.sanitize(docs, terms).collect()}
    assert "contact [TERM] [EMAIL] " in clean[3].text and clean[3].n_email == clean[3].n_term == 1
    assert clean[900].text is None and clean[900].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert clean[101].text == dict(rows)[101]


def test_copied_texts_disclose_like_single_ones(spark):
    # Made-up rows: "Quillfeather" stands only beside addresses, in texts copied three times;
    # "often" stands beside addresses, between two of them, in one of three places.
    rows = [(i, f"{sentence(i % 20, 8)} Quillfeather u{i % 20}@mail.example.com {sentence(i % 20 + 50, 8)}") for i in range(60)]
    rows += [(100 + i, f"a{i}@mail.example.com often b{i}@mail.example.com {sentence(i, 8)} often {sentence(i + 50, 8)} often") for i in range(20)]
    assert set(personal_data.disclosing_terms(spark.createDataFrame(rows, SCHEMA))) == {"quillfeather"}


def test_chat_windows_hold_each_turn_and_target_once(spark):
    marks = "\\### user: </turn>\n ok \\"
    turns = [(1, 0, "system", "Be brief."), *((1, n, "assistant" if n % 2 == 0 else "user", f"{n} {marks}" * 9) for n in range(1, 30))]
    turns += [(2, 0, None, None), (2, 1, "a:b\n", ""), (3, 0, "assistant", "long " * 3000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(frame, budget=400, history=120)
    rows = sorted(windows.where("conv_id = 1").collect(), key=lambda r: r.window)
    assert len(rows) > 3
    assert all(r.text.startswith("### system: Be brief.</turn>") for r in rows)
    assert [t for r in rows for t in chat.window_turns(r.text, r.n_repeated)] == [(r, t) for c, _, r, t in turns if c == 1]
    got = {r.conv_id: r for r in chat.summarize_windows(windows).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        target = "".join(t for r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(target), hashlib.sha256(target.encode()).hexdigest())


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(5, "a  b\n c "), (2, " it's, ok. é ü 日本, 12."), (9, "a b. c, d"), (2, "again"), (11, "say <|endoftext|> x.Y"), *ODD]
    tokenizer = Tokenizer.from_file(path)
    for bits in (False, True):
        folder = str(tmp_path / str(bits))
        token_files.write_tokens(spark.createDataFrame(texts, SCHEMA), folder, path, end_id=2, bits=bits, block=64, row_ids=128)
        rows = spark.read.parquet(f"{folder}/ids").orderBy("part", "chunk").collect()
        got = [(d, ids.tolist()) for r in rows for d, ids in zip(r.doc_ids, token_files.row_tokens(r.counts, r.planes, 64))]
        expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in sorted(texts, key=lambda r: (r[0], r[1] or ""))]
        assert got == expected
        starts = sorted((r.start, r.n_tokens) for r in token_files.summarize_tokens(spark, folder, 64).collect())
        assert [s for s, _ in starts] == [sum(n for _, n in starts[:k]) for k in range(len(starts))]


def test_toxicity_unpacks_a_slice_of_texts_at_a_time(spark):
    class Sizes(toxicity.Lexicon):
        def scores(self, texts):
            sizes = [len(t or "") for t in texts]
            return np.full(len(sizes), float(sum(sizes)))

    docs = spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 400).alias("text"))
    assert toxicity.score_texts(docs, Sizes({})).agg(F.max("score")).first()[0] <= toxicity.SLICE


def test_parities_tell_near_misses_from_similar_sets():
    # sets of 600 that differ in 100 elements, where similar ones differ in at most 63
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 2**63, (200, 650)).astype(np.uint64)
    sizes = np.full(200, 600)
    one, two = (similar_texts.parities(e.ravel(), sizes) for e in (elements[:, :600], elements[:, 50:]))
    differing = np.unpackbits((one ^ two).view(np.uint8), axis=1).sum(1)
    assert differing.max() <= 100
    assert (differing > 63).mean() > 0.95


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[700:740] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = neighbours.nearest(frame, frame.where("id % 20 = 0"), k=10, row_block=400, query_block=30).collect()
    products, found = vectors @ vectors.T, {(r.query_id, r.id) for r in got}
    expected = {(q, int(i)) for q in range(0, 1500, 20) for i in np.lexsort((np.arange(1500), -products[q].round(9))) [:11] if i != q}
    expected = {(q, i) for q, i in expected if sum((products[q] > products[q, i] + 1e-9) & (np.arange(1500) != q)) < 10}
    assert len(got) == 750 and len(found & expected) >= 0.9 * 750
    assert all(abs(r.score - products[r.query_id, r.id]) < 1e-9 for r in got)


def test_leaks_and_paraphrases(spark):
    items = [(i, sentence(1000 + i, 25), None) for i in range(12)]
    reworded = items[3][1].split()
    reworded[2:20:3] = ["instead"] * 6
    rows = [(i, sentence(i, 300)) for i in range(40)] + ODD
    rows += [(50, f"{sentence(60, 200)} {items[1][1].upper()} {sentence(61, 50)}"), (51, " ".join(reworded))]
    got = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(50, 1), (51, 3)}
    assert decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), [(1, None, None)]).collect() == []


def test_leaks_with_a_changed_word_in_many_texts(spark):
    item = sentence(2000, 25)
    rows = [(i, sentence(i, 100)) for i in range(1000)]
    for i in range(0, 1000, 20):
        words = item.split()
        words[i // 20 % 25] = "changed"
        rows[i] = (i, f"{sentence(i, 40)} {' '.join(words)} {sentence(i + 5000, 40)}")
    items = [(1, f"{item} unseen", None)]  # its last word is the only one that few texts hold
    got = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {r.doc_id for r in got} == set(range(0, 1000, 20))


def test_copies_are_found_among_thousands_of_benchmark_texts(spark):
    items = [(i, sentence(10000 + i, 12 + i % 20), None) for i in range(3000)]
    rows = [(i, f"{sentence(i, 60)} {items[i * 7][1]} {sentence(i + 5000, 60)}") for i in range(400)]
    got = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i * 7) for i in range(400)}


def test_model_scores(spark):
    rows = [(i, sentence(i % 30, 40)) for i in range(60)] + ODD
    docs = spark.createDataFrame(rows, SCHEMA)
    training = docs.where("doc_id % 5 <> 0")
    got = {r.doc_id: r for r in language_model.score_texts(docs, training).collect()}
    counts = Counter(w for i, t in rows if i % 5 for w in [*words_of(t), None])
    total, different = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*words_of(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert -math.inf < got[i].score < 0
    assert got[31].score > got[31].base_score


def test_languages_on_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("".join(rng.choice(list(letters[k]), 5)) for _ in range(60)), k) for i in range(160) for k in letters]
    docs = spark.createDataFrame([*rows, (999, None, "aa"), (998, "12 34", "bb"), (997, "x", None)], "doc_id long, text string, lang string")
    network = language.train_network(docs.where("doc_id < 80"))
    got = language.identify(docs.where("doc_id >= 80"), network).collect()
    assert np.mean([r.lang == r.lang_pred for r in got if r.doc_id < 900]) > 0.97
    assert {r.lang_pred for r in got if r.doc_id in (998, 999)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)


def test_word_sums_of_planes():
    ids = np.arange(1000, dtype=np.uint32) * 77
    for bits in (False, True):
        assert (token_files.from_planes(token_files.to_planes(ids, bits), len(ids)) == ids).all()
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, ends = encoder.encode(pa.array(["", None]), 2)
    assert found.tolist() == [2, 2] and ends.tolist() == [1, 2]
