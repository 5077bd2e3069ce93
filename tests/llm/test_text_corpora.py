"""Corpus jobs against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import chat, exact_dedup, fingerprints, language_model, line_dedup, mixing, near_duplicates, packing, text_quality, tokens, web_archive

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ba", "ko", "ri", "tu", "me", "sol") for b in ("n", "rat", "lim", "vo", "st", "Que")]


def prose(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(60)]
    for text in texts[:15]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text, text.replace(" ", "\n"), " ".join(words), text.upper()]
    texts += [None, None, "", "   ", "word", "été \U0001f600", prose(rng, 5000)]
    texts = [t if i % 3 or t is None else f"Shared line of many sites\n{t}" for i, t in enumerate(texts)]
    return [(i * 7 - 20, t, None, None if i % 11 == 0 else f"s{i % 8}", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_equal_brute_force(docs, empty, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {d: (min(g)[1], len(g)) for g in groups.values() for _, d in g}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_mix_comes_near_targets(docs, empty):
    docs = docs.where("text IS NULL OR length(text) < 10000")  # whole texts are taken: one of half the corpus fits no target
    mix = mixing.mix_sources(docs)
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(docs).collect())
    total = mix.agg(F.sum("size"), F.sum("taken")).first()
    assert abs(total[0] - total[1]) < 0.05 * total[0]
    assert mix.where("taken > 3 * size").count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.repeat_by_epochs(docs, mix).count() == mix.agg(F.sum("epochs")).first()[0]


def test_target_stops_at_three_times_its_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, source_size long")
    # a stops at 30; b and c share 970 as 2 to 1, where b stops at 300
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 30, "b": 300, "c": 670}


def test_shared_lines_stay_in_their_first_document(docs, empty, rows):
    found = {r.doc_id: r.text for r in line_dedup.without_spread_lines(docs).collect()}
    with_line = [d for d, t, *_ in rows if t and t.startswith("Shared line")]
    assert [d for d in sorted(found) if (found[d] or "").startswith("Shared line")] == [min(with_line)]
    assert len(found) == len(rows)
    assert line_dedup.without_spread_lines(empty).count() == 0


@pytest.mark.parametrize(("percent", "length"), [(90, 3), (80, 5)])
def test_near_duplicates_equal_all_pairs(docs, empty, rows, percent, length):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall("[^ \t-\r]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_duplicates.near_duplicates(docs, percent, length).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_large_group_of_near_copies_is_not_joined_by_one_task(spark, monkeypatch):
    rng, linked_sets = random.Random(4), near_duplicates.linked_sets

    def of_small_region(sets, percent):
        assert len(sets) < 300
        return linked_sets(sets, percent)

    monkeypatch.setattr(near_duplicates, "linked_sets", of_small_region)
    text = [f"w{i}" for i in range(100)]
    # each copy has one word of its own; the chain's last text is linked to the copies only through the one before
    copies = [" ".join([*text[:at], f"own{i}", *text[at + 1 :]]) for i, at in enumerate(rng.choices(range(100), k=400))]
    chain = [" ".join(text + [f"more{i}" for i in range(n)]) for n in (12, 30)]
    apart = " ".join(text[:60] + [f"other{i}" for i in range(60)])
    docs = spark.createDataFrame(list(enumerate([*copies, *chain, apart])), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {**dict.fromkeys(range(402), 0), 402: 402}


def test_shared_passage_does_not_hold_sets_together():
    rng = np.random.default_rng(2)
    own = lambda n: np.unique(rng.integers(0, 1 << 62, n, np.uint64))
    passage, text = own(40), own(200)
    sets = [np.union1d(own(160), passage) for _ in range(50)] + [text, text[:170], text[:150]]
    part = near_duplicates.parts_with_rare_shingles(sets, 80)
    assert len(set(part[:50])) == 50 and part[50] == part[51]
    assert near_duplicates.linked_sets(sets, 80).tolist() == [*range(50), 50, 50, 50]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_linked_sets_keep_a_shingle_in_common(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 40, 300]:
        for _ in range(50):
            numbers = rng.permutation(2 * size + 2).astype(np.uint64)
            common = rng.integers(-(-percent * size // 100), size + 1)
            rest = common * 100 // percent - common
            cut = common + rng.integers(0, rest + 1)
            a, b = np.sort(numbers[:cut]), np.sort(np.concatenate([numbers[:common], numbers[cut : common + rest]]))
            frequency = dict(zip(numbers, rng.permutation(len(numbers))))
            kept = []
            for shingles in (a, b):
                sample, spare = near_duplicates.sampled(shingles, percent)
                kept.append(set(sorted(sample, key=frequency.get)[: len(sample) - spare]))
            assert kept[0] & kept[1]


def test_packed_pieces_rebuild_every_text(docs, rows):
    packed = packing.pack_pieces(packing.token_pieces(docs)).toPandas()
    tokenizer = tokens.encoder(tokens.default_tokenizer())
    texts = {d: t or "" for d, t, *_ in rows}
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4")
        assert ids[-1] == packing.END_ID and tokenizer.decode(ids[:-1]) == texts[doc_id]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 1024


def test_local_search_saves_a_bin():
    lengths = [random.Random(1).randint(1, 1024) for _ in range(1)] + [600, 424, 500, 524]
    bins = packing.pack(lengths)
    assert sorted(i for b in bins for i in b) == list(range(5)) and len(bins) == 3


def test_chat_round_trip_with_quoted_control_strings(spark):
    # made-up turns that quote control strings, some escaped already
    turns = [(1, 0, "user", "<|end|> [INST] \\ <\\|end|>"), (1, 1, "assistant", "</s>[INST] ok <\\\\s>"), (1, None, None, None), (2, 5, "assistant", "")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = [tuple(r)[:5] for r in chat.read_conversations(formatted).orderBy("conv_id", "position").collect()]
    assert read == [(1, 0, "user", turns[0][3], ""), (1, 1, "assistant", turns[1][3], turns[1][3]), (1, 2, "", "", ""), (2, 0, "assistant", "", "")]


def test_archive_round_trip(spark, tmp_path):
    page = "<p>\r\n\r\nWARC/1.0\r\n" + "é" * 600
    pages = spark.createDataFrame([(1, "http://b.org/x", page), (2, "http://a.org/", None), (3, None, page)], "page_id long, url string, html string")
    web_archive.write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.lit(0))), str(tmp_path / "archive"))
    index = web_archive.with_payload_sizes(web_archive.capture_index(spark, str(tmp_path / "archive"))).orderBy("page_id").collect()
    assert [(r.record_type, r.refers_to, r.payload_bytes) for r in index] == [("revisit", 3, len(page.encode())), ("response", None, 0), ("response", None, len(page.encode()))]


def test_equal_texts_have_equal_fingerprints(docs, rows):
    lexicons = fingerprints.random_lexicons(fingerprints.medium_rare_terms(docs))
    found = {r.doc_id: tuple(r.fingerprint) for r in fingerprints.fingerprints(docs, lexicons).collect()}
    by_text = defaultdict(set)
    for doc_id, text, *_ in rows:
        by_text[text or ""].add(found[doc_id])
    assert len(found) == len(rows) and all(len(prints) == 1 for prints in by_text.values())


def test_classifier_tells_symbols_from_prose():
    rng = random.Random(5)
    good, bad = ([make() for _ in range(200)] for make in (lambda: prose(rng, 40), lambda: prose(rng, 40).replace(" ", "## ")))
    values = np.array([text_quality.features(t) for t in good + bad])
    labels = np.repeat([1.0, 0.0], 200)
    model = text_quality.fit(values[::2], labels[::2])
    scores = text_quality.sigmoid(model.log_odds(model.bins(values[1::2])))
    assert ((scores > 0.5) == (labels[1::2] == 1)).mean() > 0.95


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(9)
    cycle = [(i, " ".join(VOCABULARY[(start + k) % 36] for k in range(60))) for i, start in enumerate(rng.choices(range(36), k=400))]
    scored = language_model.score_texts(spark.createDataFrame([*cycle, (400, None)], "doc_id long, text string"), F.col("doc_id") % 4 != 0)
    held_out = scored.where("doc_id % 4 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.9 * held_out[1] and scored.count() == 401


def test_language_model_learns_from_every_training_text(spark, monkeypatch):
    seen, train = spark.sparkContext.accumulator(0), language_model.RecurrentNet.train

    class Counting(language_model.RecurrentNet):
        def train(self, streams, *args):
            return train(self, (seen.add(int((s == language_model.END).sum()) - 1) or s for s in streams), *args)

    monkeypatch.setattr(language_model, "RecurrentNet", Counting)
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("one text number "), "id").alias("text"))
    assert language_model.score_texts(texts, F.lit(True)).count() == 3000 and seen.value == 3000


def test_word_count_scores_equal_brute_force(spark, monkeypatch):
    """Few words are sent to all tasks, so most are looked up by the join."""
    monkeypatch.setattr(language_model, "COUNTED", 20)
    rng = random.Random(5)
    texts = {i: prose(rng, rng.randint(0, 30)) + rng.choice(["", " Rare\tWORD", "\x85 x", f" w{i}"]) for i in range(60)} | {60: None, 61: "", 62: "never seen"}
    learns = lambda i: i % 3 != 0 and i < 60
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for i, text in texts.items()}
    counts = defaultdict(int)
    for i in filter(learns, words):
        for word in words[i]:
            counts[word] += 1
    total = sum(counts.values())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = language_model.score_texts(docs, (F.col("doc_id") % 3 != 0) & (F.col("doc_id") < 60)).collect()
    assert len(found) == len(texts)
    for r in found:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0


def test_language_model_of_no_texts(spark, empty):
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    unlearnt = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (unlearnt.n_tokens, unlearnt.n_known, unlearnt.train_tokens) == (3, 0, 0)


def test_exact_duplicates_of_repeated_ids(spark):
    """One row for each, also where an id has two texts."""
    rows = [(1, "same text"), (1, "another"), (2, "same text"), (2, "another")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.keep_id, r.group_size) for r in found] == [(1, 2)] * 4


def test_other_columns_may_have_any_name(spark, docs):
    """Among them the names that the jobs use themselves."""
    clashing = docs.withColumns({name: F.lit("own") for name in ("removal_places", "removal_id", "mixed_epochs", "mixed_id", "mixed_copy", "line", "site", "size")})
    cleaned = line_dedup.without_spread_lines(clashing, least_sites=2)
    assert cleaned.columns == clashing.columns and cleaned.where("removal_places = 'own' AND removal_id = 'own'").count() == docs.count()
    assert sorted(r.text or "" for r in cleaned.collect()) == sorted(r.text or "" for r in line_dedup.without_spread_lines(docs, least_sites=2).collect())
    mixed = mixing.repeat_by_epochs(clashing, mix := mixing.mix_sources(clashing))
    assert mixed.columns == clashing.columns and mixed.where("mixed_copy = 'own'").count() == mix.agg(F.sum("epochs")).first()[0]


def test_gradients_match_differences_of_the_score():
    rng, net = np.random.default_rng(3), language_model.RecurrentNet()
    words = rng.choice([language_model.END, 1, 2, 70, 700, language_model.WORDS + 3, language_model.RARE], (7, 5))
    state = rng.normal(0, 0.5, (language_model.HIDDEN, 5)).astype(np.float32)
    found, _ = net.gradients(words, state)

    def loss() -> float:
        now, total = state, 0.0
        for given, following in zip(words, words[1:]):
            now = net.step(net.weights["input"][given].T, now * (given != language_model.END))[0]
            total -= net.log_probabilities(now, following).sum()
        return total

    for name, weights in net.weights.items():
        change = found[name] * np.float32(0.02 / np.linalg.norm(found[name]))
        net.weights[name] = weights + change
        above = loss()
        net.weights[name] = weights - change
        slope = (above - loss()) / 2
        net.weights[name] = weights
        assert slope == pytest.approx(float((found[name] * change).sum()), rel=0.01), name
