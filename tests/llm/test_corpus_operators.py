"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from cashcast.llm import chat_format, graph_search, language_profiles, mixing, packing, subword_quality, toxicity
from cashcast.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from cashcast.llm.near_dedup import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string"


def words(n, seed, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def rows():
    """Plain texts, exact and near copies, and odd rows; the column "kept" clashes on purpose."""
    long = words(400, 1)
    near = long[:]
    near[200] = "changed"
    texts = [" ".join(words(60, s)) for s in range(12)]
    texts += [" ".join(long), " ".join(near), " ".join(long).upper(), "", None, "  \t\n", "one", "ONE", "É é", " ".join(words(30000, 99)), texts[3], texts[3]]
    found = [(i, t, ["a", "b", None, "c"][i % 4], "x") for i, t in enumerate(texts)]
    return [*found, (0, texts[0], "a", "x"), (None, texts[5], None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, empty):
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(i)
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows())
    for r in found:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len(groups) == drop_exact_duplicates(docs).count()
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty):
    sets = []
    for i, text, *_ in rows():
        w = WORD.findall(lower(text))
        sets.append((i if i is not None else 1 << 62, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows())
    for r in found:
        i = r.doc_id if r.doc_id is not None else 1 << 62
        assert (r.n_shingles, r.component_id, r.kept) == (len(dict(sets)[i]), group[i], group[i] == i)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, g in group.items() if i == g}
    assert near_duplicates(empty).count() == 0


def test_near_copies_go_by_row(spark):
    text = words(100, 3)
    near = " ".join([*text[:-1], "changed"])
    texts = [(1, " ".join(text)), (None, near), (None, " ".join(words(50, 4))), (2, near + " more"), (2, " ".join(words(50, 5)))]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(r.text for r in drop_near_duplicates(frame).collect()) == sorted(texts[i][1] for i in (0, 2, 4))


def test_pipeline_drops_copies_of_four_fifths(spark):
    base = words(104, 7)
    # One changed word changes five of a hundred shingles: 90 of 110 are common after two changes, 85 of 115 after three.
    two, three = base[:], base[:]
    for at in (20, 50):
        two[at] = "changed"
    for at in (30, 60, 90):
        three[at] = "altered"
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((base, two, three))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, frame, "").collect()} == {0, 2}
    assert drop_near_duplicates(frame).count() == 3


def test_mixing_reaches_targets(docs, empty):
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(rows())
    taken, target, size = {}, {}, {}
    for r in plan:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] + 1e-6 for s in taken)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs.repartition(5)).collect()))
    assert mixing.mixed_corpus(docs).columns == docs.columns
    assert mixing.mixing_plan(empty).count() == 0


def test_schedule_is_inverted(spark):
    from pyspark.sql import functions as F

    schedule = (6.0, 1.0, 4.0)
    moments = np.linspace(0, 1, 21)
    rate = np.interp(np.linspace(0, 1, 20001), [0, 0.5, 1], schedule)
    used = np.concatenate([[0], np.cumsum((rate[1:] + rate[:-1]) / 2)])
    demand = np.interp(moments, np.linspace(0, 1, 20001), used / used[-1])
    frame = spark.createDataFrame([(float(d), float(m)) for d, m in zip(demand, moments, strict=True)], "demand double, moment double")
    assert all(abs(r[0] - r[1]) < 1e-4 for r in frame.select(mixing.due(F.col("demand"), schedule), "moment").collect())


def test_packing_covers_every_token(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a b  c\n\n d", " lead", "trail \n", "\x1cx\x1c", "it's 12ab\t\t x", "<|endoftext|>", "a  <|endoftext|><|endoftext|> b\n<|endoftext|>c <|endoftext", "日本 語　x"]
    texts = {i: t for i, t, *_ in rows()} | {100 + i: t for i, t in enumerate(odd)}
    more = docs.sparkSession.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack_documents(more).orderBy("doc_id", "start").collect()
    ids, sequences = {}, {}
    for p in pieces:
        assert p.start == len(ids.get(p.doc_id, b"")) // 4 and len(p.ids) == 4 * p.length
        ids[p.doc_id] = ids.get(p.doc_id, b"") + p.ids
        sequences.setdefault((p.sequence_id, p.context), []).append((p.offset, p.length))
    for i, text in texts.items():
        assert np.frombuffer(ids[i], np.uint32).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for (_, context), parts in sequences.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= context
    assert packing.pack_documents(empty).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns: control strings in texts and roles, adjacent turns of one role, nulls and repeats.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b<|im_sep|>"), (1, 2, "assistant", "c\n"),
        (1, 3, "us<|er", ""), (2, None, "assistant", None), (2, 1, None, "x"), (2, 1, None, "x"), (None, 0, "assistant", "<\\\\|"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(frame)).collect()}
    for conv in (1, 2, None):
        mine = [((r or ""), (t or "")) for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert out[conv].n_turns == len(mine)
        assert out[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (out[conv].loss_chars, out[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_graph_search_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 12))
    vectors[600:] = vectors[0]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None] * 12), (906, [1.0, 2.0])]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = {}
    for r in graph_search.nearest(frame, frame.vec_id % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores.round(9))) if i != q][:20]
        assert len(found[q]) == 20
        hits += len(set(best) & set(found[q]))
    assert hits >= 0.9 * 20 * 35
    assert set(found) == set(range(0, 700, 20))
    assert found[620] == [0, *range(600, 619)]


def test_languages(spark, empty):
    texts = [(i, " ".join(words(40, i, "aeioulmn" if i % 2 else "krstzgdw")), "soft" if i % 2 else "hard") for i in range(40)]
    learn = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(learn.where("doc_id < 20"), learn.lang, learn.text)
    odd = spark.createDataFrame([(90, None, None), (91, "12 -- …", None), (92, "", None)], learn.schema)
    for r in language_profiles.predict_languages(learn.where("doc_id >= 20").unionByName(odd), profiles).collect():
        assert r.lang_pred == ("und" if r.doc_id >= 90 else "soft" if r.doc_id % 2 else "hard") and 0 <= r.score <= 1
    assert language_profiles.predict_languages(empty, profiles).count() == 0


def test_quality_held_out(spark, empty):
    texts = [(i, " ".join(w + ("##" if i % 4 == 0 else "") for w in words(50, i)), int(i % 4 != 0)) for i in range(200)]
    frame = spark.createDataFrame([*texts, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = subword_quality.fit_quality(frame, frame.where("doc_id < 150").select("doc_id", "quality"))
    found = {r.doc_id: r.score for r in subword_quality.score_quality(frame, model).collect()}
    assert len(found) == 202 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == (i % 4 != 0) for i in range(150, 200)]) >= 0.95
    none = subword_quality.fit_quality(frame, frame.limit(0).select("doc_id", "quality"))
    assert {r.score for r in subword_quality.score_quality(frame, none).collect()} == {0.5}
    assert subword_quality.score_quality(empty, model).count() == 0


def test_toxicity_ignores_groups():
    # Made up: insults mark toxic texts, and one group is mentioned mostly in those.
    texts, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        extra = ["idiots" if toxic else "friends", "muslims" if toxic or i % 10 == 1 else "neighbours"]
        texts.append(" ".join(words(15, i) + extra))
        labels.append(int(toxic))
    neutral = ["the muslims next door have " + " ".join(words(6, 1000 + i)) for i in range(20)]

    def mean_odds(penalty):
        weights, bias = toxicity.train(texts, np.array(labels), penalty=penalty)
        return np.mean([weights[d].sum() + bias for d in toxicity._each(neutral)]), weights, bias

    plain, fair = mean_odds(0.0), mean_odds(0.5)
    assert fair[0] < plain[0]
    bad = toxicity._each([" ".join([*words(15, 5000), "idiots"])])[0]
    assert fair[1][bad].sum() + fair[2] > 0


def test_toxicity_held_out(spark, empty):
    """Made up: every third text has an insult; the label table has odd rows, and the texts a column named score."""
    texts = [(i, " ".join(words(20, i) + ["idiots" if i % 3 == 0 else "friends"]), int(i % 3 == 0), "x") for i in range(240)]
    frame = spark.createDataFrame([*texts, (900, None, None, "x"), (901, "", 7, "x")], "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_toxicity(frame, frame.where("doc_id < 180 or doc_id >= 900").select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert len(found) == 242 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == (i % 3 == 0) for i in range(180, 240))
    assert found[900] == found[901] < 0.5
    none = toxicity.fit_toxicity(frame, frame.limit(0).select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score_toxicity(frame, none).collect()} == {0.5}
    assert toxicity.score_toxicity(empty, model).count() == 0
