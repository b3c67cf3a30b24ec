"""The corpus operators on small invented texts: brute-force comparison, exact round trips, held-out accuracy, odd rows."""

import base64
import hashlib
import random
import re
import textwrap
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sensorframe.llm import attention, components, decontamination, id_runs, language, licenses, neighbours, packing, quality, scoring, simhash, token_files, warc
from sensorframe.llm.tokens import LETTERS, PLAIN, TokenEncoder, vocabulary

# Invented syllables, so that two made-up languages differ; no text here is real.
SOUNDS = {"aa": ["ka", "to", "mi", "ren", "su"], "bb": ["vel", "dro", "ix", "qua", "ph"]}


def prose(lang: str, words: int, seed: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(SOUNDS[lang], k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and long texts, repeated rows, a null id, and columns named as the operators name theirs."""
    long = prose("aa", 6000, 1)
    rows = [(1, None), (2, ""), (3, "x"), (4, long), (4, long), (5, long), (None, "ka to mi"), (6, "\U0001f600 \t\n "), (7, prose("bb", 300, 2))]
    return [(i, t, "aa", n, "s", 0.5, 1) for n, (i, t) in enumerate(rows)]


COLUMNS = "doc_id long, text string, lang string, hash int, words string, score double, shard int"


@pytest.fixture(scope="module")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def test_fingerprints_link_as_pairwise_comparison_does(spark, odd_docs, no_docs):
    base = prose("aa", 60, 3).split()
    texts = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 60, 3)] * 2 + [prose("bb", 40, s) for s in range(20)]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {}
    for r in rows:
        words = texts[r.doc_id].split()
        hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group
    odd = simhash.near_duplicates(odd_docs).collect()
    assert len(odd) == 9 and {r.component_id for r in odd if r.fingerprint == "0" * 16} == {1}
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.keep_one_each(odd_docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 4, 6, 7]
    assert kept.columns == odd_docs.columns and [r.text for r in kept.where("doc_id is null").collect()] == ["ka to mi"]


def test_rows_with_one_id_and_several_texts_count_by_text(spark):
    """Made-up texts: row (2, one) is a copy of document 1, row (2, other) has a text of its own that document 3 copies."""
    one, other = prose("aa", 50, 1), prose("bb", 50, 2)
    docs = spark.createDataFrame([(1, one, 0), (2, one, 1), (2, other, 2), (2, other, 3), (3, other, 4)], "doc_id long, text string, own int")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, one), (2, other)]


def test_close_fingerprints_in_a_dense_group_stay_connected():
    rnd = np.random.default_rng(1)
    prints = np.unique(rnd.integers(0, 1 << 12, 300).astype(np.uint64))
    nodes = np.arange(len(prints))
    a, b = simhash.link_run(0, prints, nodes)
    root = nodes.copy()
    for _ in range(len(nodes)):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low), np.minimum.at(root, b, low)
        if (root == before).all():
            break
    for i, j in zip(*np.nonzero(np.bitwise_count(prints ^ prints[:, None]) <= 2)):
        assert root[i] == root[j]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components.components(links).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_packing_is_whole_gapless_and_tight(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1000 + i, prose("aa", 20 * (i % 13) + 1, i)) for i in range(120)], "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    rows = packing.pack_documents(docs, vocabulary(), capacity=512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert all(o == sum(n for _, n in own[:i]) for i, (o, _) in enumerate(own)) and sum(n for _, n in own) <= 512
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 512 + 1
    whole = Tokenizer.from_file(vocabulary())
    ids = np.array([*whole.encode(prose("aa", 6000, 1), add_special_tokens=False).ids, 0], "<u4")
    own = [r for r in rows if r.doc_id == 5]
    assert own and all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert packing.pack_documents(no_docs, vocabulary()).count() == 0


def test_plans_use_every_length_once():
    rng = np.random.default_rng(2)
    for _ in range(20):
        counts = rng.integers(0, 6, 65) * (rng.random(65) < 0.4)
        counts[0] = 0
        plan, used = packing.plan_sequences(counts, 64), np.zeros(65, int)
        for n, lengths in plan:
            assert n > 0 and sum(lengths) <= 64
            np.add.at(used, list(lengths), n)
        assert (used == counts).all()


def test_pieces_encode_as_the_whole_text_does():
    own, whole = TokenEncoder(vocabulary()), Tokenizer.from_file(vocabulary())
    whole.encode_special_tokens = True
    for text in ["", " ", "it's  A-1 b\n\n c ", "naïve Ünïcode, déjà", "<|endoftext|>", "漢字   x² ½ ١٢", "a b\x85c \x1c d"]:
        assert own.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_files_read_back_exactly(spark, odd_docs, no_docs, workdir):
    rng = np.random.default_rng(3)
    for n in (1, 2, token_files.BLOCK, token_files.BLOCK + 9):
        ids = np.minimum(rng.zipf(1.3, n), 50_000).astype("<u4")
        data = token_files.pack_file(np.array([7]), np.array([n]), ids)
        assert (token_files.unpack_file(data)[2] == ids).all()
    with pytest.raises(ValueError):
        token_files.unpack_file(data[:-40] + bytes(40))
    rows = sorted(token_files.read_tokens(token_files.write_tokens(odd_docs, vocabulary(), f"{workdir}/a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 4, 5, 6, 7] and rows[0].n_tokens == 1
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:]))
    assert token_files.read_tokens(token_files.write_tokens(no_docs, vocabulary(), f"{workdir}/b")).count() == 0
    whole = Tokenizer.from_file(vocabulary())
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id is not null").collect()}
    for r in rows:
        ids = np.array([*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), crc32(ids.tobytes()))


def test_token_files_mix_what_single_ids_and_runs_tell():
    rng = np.random.default_rng(8)
    share = rng.permutation(1 / np.arange(1, 3001))
    share /= share.sum()
    alone = rng.choice(3000, 200_000, p=share).astype("<u4")  # nothing but their shares tells these ids
    runs = np.cumsum(rng.choice([1, 7], 200_000, p=[0.9, 0.1])).astype("<u4") % 3000  # each id has two followers, one of them likely
    for ids, bits in ((alone, 1.5 - (share * np.log2(share)).sum()), (runs, 3.5)):
        data = token_files.pack_file(np.array([7]), np.array([len(ids)]), ids)
        assert (token_files.unpack_file(data)[2] == ids).all() and len(data) * 8 / len(ids) < bits


def test_token_files_keep_more_ids_than_they_tell_apart():
    ids = np.random.default_rng(9).permutation(np.append(np.arange(70_000), np.zeros(9000, int))).astype("<u4")
    assert (token_files.unpack_file(token_files.pack_file(np.array([7]), np.array([len(ids)]), ids))[2] == ids).all()


def test_languages_are_told_apart_on_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(lang, 30, i), lang) for i in range(200) for lang in ["aa" if i % 2 else "bb"]]
    found = language.predict_languages(spark.createDataFrame([*rows, (900, "123 !", "aa"), (901, None, "bb"), (902, "\U0001f600", "aa")], "doc_id long, text string, lang string")).collect()
    known = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == known.get(r.doc_id, "und") and 0 <= r.score <= 1 for r in found)
    assert any(r.held_out for r in found)
    assert language.predict_languages(odd_docs).count() == 9 and language.predict_languages(no_docs).count() == 0
    assert language.keep_known_languages(odd_docs).columns == odd_docs.columns


def test_languages_are_learned_from_whole_texts(spark):
    """Made-up documents of 9,000 characters whose one telling word stands where no sample of a few pieces would see it."""
    rows = [(i, "x " * 2000 + ("velocity" if i % 2 else "tomorrow") + " x" * 2500, "bb" if i % 2 else "aa") for i in range(40)]
    m = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [m.names[int(np.argmin(language.entropies(m, w)[0]))] for w in (b"tomorrow", b"velocity")] == ["aa", "bb"]
    whole = [language.count_grams([t.encode() for i, t, k in rows if k == lang and crc32(str(i).encode()) % 5]) for lang in ("aa", "bb")]
    alone = language.join_languages(["aa", "bb"], [language.smooth(g) for g in whole])
    for ours, theirs in zip(m.keys + m.logs + m.weights, alone.keys + alone.logs + alone.weights):
        np.testing.assert_allclose(ours, theirs, rtol=1e-6)


def test_character_probabilities_add_up():
    models = [language.smooth(language.count_grams([prose(k, 300, 5).encode()])) for k in SOUNDS]
    m = language.join_languages(list(SOUNDS), models)
    share = lambda c: np.exp(language.lookup(m, np.array([97, 32, 107, c], np.uint32), np.array([3]), 4)[0])
    every = [ord(c) for c in "abcdefghijklmnopqrstuvwxyz "]
    total = sum(map(share, every)) + (language.ALPHABET - len(every)) * share(0x4E00)
    assert np.allclose(total, 1, atol=0.01)


def test_quality_is_learned_and_odd_rows_are_scored(spark, odd_docs, no_docs):
    rows = [(i, prose("aa", 80, i) if i % 2 else " ### ".join(prose("aa", 80, i).split())) for i in range(240)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, quality int")
    found = quality.classify_quality(docs, labels).where("held_out").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in found]) > 0.95
    assert quality.classify_quality(odd_docs, labels).where("score between 0 and 1").count() == 9
    assert quality.classify_quality(no_docs, labels).count() == 0


def test_benchmark_items_are_found_by_exact_share(spark, odd_docs, no_docs):
    item = prose("bb", 30, 9).split()
    near = [*item[:29], "changed"]
    docs = [(1, " ".join([prose("aa", 5000, 8), *item, "end"])), (2, " ".join(item[:20])), (3, " ".join(near).upper()), (4, None), (5, prose("aa", 50, 4))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_benchmark_items(frame, items).collect()}
    assert found == {(1, 7): 1.0, (3, 7): pytest.approx(25 / 26)}
    assert [r.doc_id for r in decontamination.drop_contaminated(frame, items).orderBy("doc_id").collect()] == [2, 4, 5]
    assert decontamination.drop_contaminated(odd_docs, items).count() == 9
    assert decontamination.find_benchmark_items(no_docs, items).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    """Made-up items of few words, and of scripts that put no spaces between words."""
    items = [(1, "Ka to?"), (2, "mi"), (3, "水は何度で沸騰しますか"), (4, "天空"), (5, "ren su ka to vel dro"), (6, "?!")]
    docs = [(1, "su ka, to ren"), (2, "kato mi"), (3, "ix 問題:水は何度で沸騰しますか。答え"), (4, "青天空中"), (5, "天の空"), (6, "to ka"), (7, "x ren su ka to vel dro"), (8, "")]
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string")
    found = decontamination.find_benchmark_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0), (7, 1, 1.0), (7, 5, 1.0)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(frame(docs, "doc_id"), frame(items, "item_id")).collect()) == [5, 6, 8]


def test_archives_read_back_and_equal_payloads_are_kept_once(spark, workdir):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 5000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    files = warc.write_warc(pages, f"{workdir}/w", "2024-01-01T00:00:00Z", shard_bytes=3000, file_bytes=300)
    rows = {r.page_id: r for r in warc.read_warc(files).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert rows[i].payload_bytes == len(data) and rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if last == i else ("revisit", last))
    again = warc.write_warc(pages, f"{workdir}/v", "2024-01-01T00:00:00Z", shard_bytes=3000, file_bytes=300)
    read = lambda m: [open(r.file, "rb").read() for r in m.orderBy("file").collect()]
    assert read(files) == read(again) and files.count() > 1
    assert warc.read_warc(warc.write_warc(pages.limit(0), f"{workdir}/e", "2024-01-01T00:00:00Z")).count() == 0


def test_pages_that_share_an_id_keep_their_own_payloads(spark, workdir):
    """Made-up pages: page 1 once copies page 2 and once stands alone; page 9 lies far from all others."""
    pages = spark.createDataFrame([(1, "u", "a" * 50), (1, "u", "b" * 60), (2, "u", "a" * 50), (1 << 60, "u", "c")], "page_id long, url string, html string")
    found = warc.read_warc(warc.write_warc(pages, f"{workdir}/w", "2024-01-01T00:00:00Z")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in found) == [
        (1, 50, "revisit"), (1, 60, "response"), (2, 50, "response"), (1 << 60, 1, "response")]


def test_archives_are_cut_by_bytes_however_ids_lie(spark, workdir):
    ids = [*range(40), 1 << 50, 1 << 61]
    pages = spark.createDataFrame([(i, "u", "x" * 400) for i in ids], "page_id long, url string, html string")
    assert warc.cuts(pages.repartition(5), 10_000).tolist() == ids[10::10]
    files = warc.write_warc(pages, f"{workdir}/w", "2024-01-01T00:00:00Z", shard_bytes=10_000).orderBy("first_id").collect()
    assert [(r.first_id, r.records) for r in files] == [(0, 10), (10, 10), (20, 10), (30, 10), (1 << 50, 2)]


def test_neighbours_reach_the_exact_ones(spark):
    x = np.random.default_rng(4).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_rows=1000).collect()
    own = {}
    for r in sorted(found, key=lambda r: r.rank):
        own.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        hits += len(set(np.argsort(d)[:10].tolist()) & set(own[q]))
    assert set(own) == set(range(0, 3000, 100)) and hits >= 0.9 * 300


def test_neighbours_are_found_around_a_large_group_of_copies(spark):
    x = np.random.default_rng(7).normal(size=(3000, 8))
    x[np.arange(3000) % 3 == 0] = x[0]
    x[np.arange(3000) % 100 == 50] = x[0] + np.random.default_rng(8).normal(size=(30, 8)) * 0.3  # queries beside the group
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    own = {}
    for r in neighbours.nearest_neighbours(frame, every=50, shard_rows=1000).collect():
        own.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 3000, 50):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        hits += len(own[q] & set(np.lexsort((np.arange(3000), d))[:10].tolist()))
    assert hits >= 0.98 * 600


def test_base_scores_follow_the_word_counts(spark, odd_docs, no_docs):
    texts = {i: prose("aa", 30, i) for i in range(60)} | {60: None}
    rows = {r.doc_id: r for r in scoring.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary()).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in texts.items()}
    train = [w for i, own in tokens.items() if crc32(str(i).encode()) % 10 for w in own]
    n, v = len(train), len(set(train))
    for i, own in tokens.items():
        assert rows[i].base_score == pytest.approx(sum(np.log10((train.count(w) + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert rows[i].n_tokens == len(own) and rows[i].n_known == sum(w in train for w in own) and rows[i].score < 0
    assert scoring.score_documents(odd_docs, vocabulary()).count() == 9 and scoring.score_documents(no_docs, vocabulary()).count() == 0


def test_runs_of_ids_are_counted_over_all_training_texts(spark):
    texts = [(i, i, i % 5 == 0, prose("aa", 40, i)) for i in range(50)] + [(50, 50, False, ""), (51, 51, True, "ka")]
    packs = id_runs.encode_packs(spark.createDataFrame(texts, "doc_id long, mark long, held boolean, text string").repartition(3), vocabulary(), 60_000, size=700).checkpoint()
    answers = id_runs.count_runs(packs, 4).toArrow()
    encode, pairs, triples, seen = TokenEncoder(vocabulary()).encode, Counter(), Counter(), 0
    own = {i: [60_000, 60_000, *np.frombuffer(encode(t), "<u4").tolist(), 60_000] for i, _, _, t in texts}
    for i, _, held, _ in texts:
        if not held:
            pairs.update(zip(own[i][1:], own[i][2:])), triples.update(zip(own[i], own[i][1:], own[i][2:]))
    for row in packs.toArrow().to_pylist():
        found = id_runs.totals_of(id_runs.Pack.read(row), answers.filter(pc.equal(answers["pack"], row["pack"])), 4)
        ids = [own[i] for i in row["doc_id"]]
        assert found[0].tolist() == [pairs[r] for x in ids for r in zip(x[1:], x[2:])]
        assert found[1].tolist() == [triples[r] for x in ids for r in zip(x, x[1:], x[2:])]
        seen += len(ids)
    assert seen == 52 and packs.count() > 3


def test_attention_sees_only_the_past_and_scores_each_id_once():
    rng = np.random.default_rng(6)
    texts = np.concatenate([np.concatenate([[99], rng.integers(0, 50, 400), [99]]) for _ in range(12)])
    counts = np.bincount(texts, minlength=100).astype(float)
    class_of, log_share = attention.classes_of(counts)
    m = attention.new_model(counts, class_of, log_share, np.zeros((attention.CLASSES, attention.CLASSES)))
    m.weights = attention.improve(m.weights, np.lib.stride_tricks.sliding_window_view(class_of[texts], attention.WINDOW + 1), steps=5)
    ids = np.concatenate([[99], rng.integers(0, 50, 300), [99]])
    changed = ids.copy()
    changed[200:300] = 7
    a, b = attention.probabilities(m, ids), attention.probabilities(m, changed)
    assert np.allclose(a[:199], b[:199], rtol=1e-4) and len(a) == len(ids) - 1


def test_attention_never_sees_the_id_it_predicts_wherever_a_patch_ends():
    rng = np.random.default_rng(8)
    class_of, log_share = attention.classes_of(np.ones(200))
    m = attention.new_model(np.ones(200), class_of, log_share, np.ones((attention.CLASSES, attention.CLASSES)))
    ids = rng.integers(0, 200, 150)
    before = attention.probabilities(m, ids)
    for k in (1, 2, 3, 4, 5, 62, 63, 64, 65, 66, 67, 113, 114, 149):
        changed = np.where(np.arange(150) >= k, (ids + 7) % 200, ids)
        after = attention.probabilities(m, changed)
        assert np.allclose(before[: k - 1], after[: k - 1], rtol=1e-4)
        assert k == 149 or not np.allclose(before[k:], after[k:], rtol=1e-4)


def test_attention_trains_by_the_slopes_of_its_loss():
    rng = np.random.default_rng(9)
    class_of, log_share = attention.classes_of(np.ones(256))
    p = attention.new_model(np.ones(256), class_of, log_share, np.ones((attention.CLASSES, attention.CLASSES))).weights
    x = rng.integers(0, 256, (4, attention.WINDOW + 1))

    def loss(p):
        h, a, b = attention.forward(p, x[:, :-1])[0], x[:, :-1].ravel(), x[:, 1:].ravel()
        return -attention.log_chance(p, h, a, b).mean()

    p = {k: v.astype(np.float64) for k, v in p.items()}
    for name, g in attention.gradients(p, x[:, :-1], x[:, 1:]).items():
        way = rng.normal(size=g.shape)
        up, down = (loss(p | {name: p[name] + s * 1e-3 * way}) for s in (1, -1))
        assert (up - down) / 2e-3 == pytest.approx((g * way).sum(), rel=0.05, abs=2e-4), name


def test_attention_learns_from_every_id_of_the_training_texts():
    for size in (0, 1, 2, 40, attention.WINDOW, attention.WINDOW + 1, 1000, 20_000):
        x = np.arange(size)
        windows = np.concatenate([scoring.training_windows(x, 3, n) for n in range(scoring.ROUNDS)])
        assert set(windows[:, 1:].ravel().tolist()) >= set(range(1, size)) and len(windows) == -(-max(size - 1, 0) // attention.WINDOW)


def test_attention_scores_texts_together_as_it_does_alone():
    rng = np.random.default_rng(4)
    class_of, log_share = attention.classes_of(rng.integers(1, 90, 400).astype(float))
    m = attention.new_model(np.ones(400), class_of, log_share, rng.integers(0, 9, (attention.CLASSES, attention.CLASSES)))
    texts = [rng.integers(0, 400, n) for n in (2, 3, 64, 65, 66, 113, 700)]
    alone = np.concatenate([attention.probabilities(m, x) for x in texts])
    assert np.allclose(attention.probabilities(m, np.concatenate(texts), np.array([len(x) for x in texts])), alone, rtol=1e-4)
    before = texts[-1][:30]  # the chances of all ids after the same text add up to one
    assert sum(attention.probabilities(m, np.append(before, i))[-1] for i in range(400)) == pytest.approx(1, abs=1e-3)


def test_license_notices_follow_a_wording(spark):
    docs = [(1, "ka to\nLicensed under the Apache License, Version 2.0.\nmi"), (2, "Released under the MIT License."), (3, "Licensed under the Apache License, Version 1.1."), (4, None),
            (5, "This work is licensed under the GNU General Public License, version 3."), (6, "A licence to talk")]
    found = [(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found == [(1, "Apache-2.0"), (2, "MIT"), (5, "GPL-3.0")]


def test_wrapped_license_notices_are_found_whole():
    known = licenses.wordings()
    for w in known:
        notice = w.text.decode()
        for width in (30, 72):
            lines = textwrap.wrap(notice, width, break_long_words=False, break_on_hyphens=False)
            text = "Some file of ka to mi\n" + "\n".join(f" * {x}" for x in lines) + "\n * ren su\n\nvel dro"
            (start, end, name, saved, odd), = licenses.find_notices(text, known)
            assert (name, odd) == (w.name, []) and saved > 0
            assert licenses.words_of(text[start:end]) == w.words


def test_all_license_notices_of_a_text_are_found():
    known = licenses.wordings()
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    names = lambda text: [n[2] for n in licenses.find_notices(text, known)]
    assert names(f"{apache}\n{mit}") == ["Apache-2.0", "MIT"]
    assert names(f"ka to {mit} mi {apache} ren {mit}") == ["MIT", "Apache-2.0", "MIT"]
    assert names(f"{prose('aa', 90, 1)}\nThis work is licensed under the GNU General Public License, version 3.") == ["GPL-3.0"]
    assert names(" ".join(w.text.decode() for w in known)) == [w.name for w in known]


def test_changed_words_that_carry_meaning_rule_a_license_out():
    known = licenses.wordings()
    names = lambda text: [n[2] for n in licenses.find_notices(text, known)]
    cc, gpl = "This work is licensed under the Creative Commons Attribution{} 4.0 International License.", "licensed under the GNU {}General Public License, version 3."
    assert [names(cc.format(x)) for x in ("", "-NonCommercial", "-NoDerivatives")] == [["CC-BY-4.0"], ["CC-BY-NC-4.0"], []]
    assert [names(f"This {x} {gpl.format(y)}") for x, y in (("program is", ""), ("work is", "Lesser "), ("is not", ""), ("work is not", ""))] == [["GPL-3.0"], ["LGPL-3.0"], [], []]
    assert names("Not released under the MIT License.") == [] and names("Released under the MIT License.") == ["MIT"]


def test_own_wordings_are_found_without_the_usual_words(spark):
    docs = spark.createDataFrame([(1, "ka to. Use it as you like, at home and abroad, and tell your friends about it. mi"), (2, "Use it or not")], "doc_id long, text string")
    own = "House-Rule\nUse it as you like, at home or abroad, and tell your friends about it."
    assert [(r.doc_id, r.license, r.differences) for r in licenses.scan_licenses(docs, own).collect()] == [(1, "House-Rule", ["or -> and"])]
    assert licenses.scan_licenses(docs, "").count() == 0 and licenses.scan_licenses(docs.limit(0)).count() == 0


def test_letters_of_the_splitter():
    """Every character that the fast splitter may meet is a letter, a digit or neither, as Unicode has it."""
    plain = [chr(c) for c in range(0x3000) if PLAIN.fullmatch(chr(c))]
    letter = re.compile(f"[{LETTERS}]")
    assert len(plain) > 600
    assert [c for c in plain if bool(letter.match(c)) != c.isalpha()] == []
    assert [c for c in plain if c.isdecimal() != (c in "0123456789")] == []


def test_split_texts_encode_as_the_library_does():
    """Made-up texts of characters that the splitting rules tell apart."""
    ours, rng = TokenEncoder(vocabulary()), np.random.default_rng(5)
    signs = list("aZé×÷ΩяА09 _'’–….,\n\t\"") + ["'s", "'ll", "'RE", "  ", " the", "¿", "²", "\x1c", " "]
    for n in (0, 1, 2, *[40] * 400):
        text = "".join(rng.choice(signs, n))
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ours.whole.encode(text, add_special_tokens=False).ids, text
