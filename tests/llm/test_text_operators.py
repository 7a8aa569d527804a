"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import json
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import bpe, components, lmscoring, packing, pii, quality, sharding, similarity, texts, tokenfiles, toxicity, winnowing

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "or", "il", "ue") for c in ("", "ta", "son", "é")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, score double"


def prose(rng, n):
    return " ".join(rng.choice(WORDS, n))


def table(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), 1, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, repeated rows, a repeated and a null id, white space only, one very long word and text."""
    rng = np.random.default_rng(5)
    long = prose(rng, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, long), (6, long + " end"), (7, "x" * 50_000),
            (None, "no id"), (None, None), (8, "日本語 text"), (9, "a  b\n \n c <|endoftext|> \n"), (5, "another text")]
    return table(spark, rows)


def test_every_operator_keeps_odd_rows(spark, odd, tmp_path):
    n = odd.count()
    shards = sharding.with_slots(odd.select("doc_id", sharding.shard_of(F.col("doc_id"), 3).alias("shard"))).collect()
    by_shard = defaultdict(list)
    for r in shards:
        by_shard[r.shard].append(r.slot)
    assert len(shards) == n and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert odd.select(quality.text_counts("text")).count() == n
    assert odd.select(pii.personal_data(F.col("text"))).count() == n
    assert pii.mask_documents(odd).columns == odd.columns
    assert bpe.encode_and_decode(odd).where("decoded IS NOT NULL").count() == n
    assert toxicity.ToxicityModel().score(odd).where("score = 0").count() == n
    pieces = packing.pack_documents(odd, capacity=1000).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in odd.collect()}
    assert odd.select(winnowing.fingerprint(F.col("text")).alias("f")).where("f IS NOT NULL").count() == n
    assert lmscoring.cross_entropy_difference(odd.withColumn("target", F.lit(True))).count() == n
    groups = {r.doc_id: r.component_id for r in similarity.similar_groups(odd).collect()}
    assert groups == {5: 5, 6: 5}
    assert similarity.keep_one_of_each(odd).columns == odd.columns
    tokenfiles.write_tokens(odd, str(tmp_path / "t"))
    assert tokenfiles.read_tokens(spark, str(tmp_path / "t")).count() == n


def test_every_operator_takes_an_empty_table(spark, tmp_path):
    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sharding.with_slots(none.select("doc_id", F.lit(0).alias("shard"))).count() == 0
    assert quality.keep_good(none, labels).count() == 0
    assert toxicity.keep_civil(none, labels).count() == 0
    assert similarity.keep_one_of_each(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert lmscoring.cross_entropy_difference(none.withColumn("target", F.lit(True))).count() == 0
    tokenfiles.write_tokens(none, str(tmp_path / "t"))
    assert tokenfiles.read_tokens(spark, str(tmp_path / "t")).count() == 0


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before, after = sharding.jump(keys, 40), sharding.jump(keys, 41)
    assert (after[before != after] == 40).all() and 300 < (before != after).sum() < 700
    assert np.bincount(before, minlength=40).min() > 350


def test_slots_take_the_place_of_a_column_of_that_name(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("shard"), F.lit("old").alias("slot"))
    placed = sharding.with_slots(rows)
    assert placed.columns == ["id", "shard", "slot"]
    assert {(r.shard, r.slot) for r in placed.collect()} == {(i % 3, i // 3) for i in range(100)}


def test_text_counts():
    text = "A b c d\nx y\nA b c d\n\n# b! c?\nx y"
    assert quality.count_text(text) == (15, 17, 1, 2, 8, 5, 2, 2)
    assert quality.count_text("") == (0,) * 8


def test_decision_list_rejects_only_what_labels_call_bad(spark):
    rng = np.random.default_rng(2)
    good = [(i, prose(rng, 80), 1) for i in range(150)]
    bad = [(i, "### ".join(rng.choice(WORDS, 80)), 0) for i in range(150, 200)]
    rows = table(spark, [r[:2] for r in good + bad])
    labels = spark.createDataFrame([(r[0], r[2], 0) for r in good + bad], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in quality.keep_good(rows, labels).collect()} == set(range(150))
    assert quality.keep_good(rows, labels.limit(0)).count() == 200


def test_automaton_reads_what_the_library_reads():
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_text()
    library, (automaton, encode) = Tokenizer.from_str(definition), bpe.automaton(definition)
    rng = np.random.default_rng(3)
    parts = ["a", "the", "aaaa", "  ", " ", "\n", "é", "'s", "12", "--", "\t", "ing", " ", "日本", "<|endoftext|>", "😀"]
    cases = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(2000)] + ["a" * 3000, " " * 99, ""]
    got = encode(cases)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e.ids for e in library.encode_batch(cases, add_special_tokens=False)]
    assert [automaton.decode(g) for g in got] == cases


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(int(i), prose(rng, int(rng.integers(0, 60)))) for i in rng.permutation(300)]
    tokenfiles.write_tokens(table(spark, rows), str(tmp_path / "t"))
    encode, start = tokenfiles.library_encoder(tokenfiles.tokenizer_text()), 0
    for r in tokenfiles.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        want = np.frombuffer(encode([dict(rows)[r.doc_id]])[0], "<u4").tolist() + [0]
        assert (r.start, r.ids) == (start, want)
        start += len(want)


@pytest.mark.parametrize("ignore_merges", [False, True])
def test_token_files_hold_what_the_library_reads(ignore_merges):
    from tokenizers import Tokenizer

    definition = json.loads(tokenfiles.tokenizer_text())
    definition["model"]["ignore_merges"] = ignore_merges
    definition = json.dumps(definition)
    rng = np.random.default_rng(8)
    parts = ["a", "the", "  ", " ", " ", "\n", "\x1c", "\x85", "\u00a0", "\u3000", "é", "ÿ", "'", "'s", "12", "--", "²", "日本",
             "<|endoftext|>", "😀"]
    cases = ["".join(rng.choice(parts[:n], rng.integers(0, 25))) for n in (len(parts), 9) for _ in range(2000)] + ["", " " * 99, "a" * 3000]
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(cases, add_special_tokens=False)]
    for remember in (0, 4000, 1 << 20):
        encode = tokenfiles.LibraryEncoder(definition, remember)
        got = [ids for i in range(0, len(cases), 500) for ids in encode(cases[i:i + 500])]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want


def test_new_words_reach_the_tokenizer_many_at_a_time():
    class Counted:
        calls = 0

        def tokenize(self, text):
            self.calls += 1
            return model.tokenize(text)

    encode = tokenfiles.LibraryEncoder(tokenfiles.tokenizer_text())
    model, encode.model = encode.model, Counted()
    encode([" ".join(f"{a}{b}" for b in WORDS) for a in WORDS])
    assert 0 < encode.model.calls < len(WORDS) ** 2 / 50


def test_personal_data_matches_the_plain_patterns():
    # Addresses and numbers here are made up from random parts.
    rng = np.random.default_rng(6)
    parts = ["1", "2", "12", ".", "@", "a", "b.c", " ", "-", "+", "(", "255", "4111111111111111", "x@y.z", "0", "é"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
             "card": lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and pii.luhn(re.sub(r"\D", "", m)),
             "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15}
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 30)))
        want = {(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])}
        assert {s for s in pii.find_spans(text) if s[2] in patterns} == want
    assert pii.mask("account number 1234 5678 9012, password: hunter2x, the password is required, token = reader") == (
        "account number [ACCOUNT], password: [ACCOUNT], the password is required, token = reader")
    assert pii.mask("Write to jo@ex.org or +1 (555) 010-9999, iban: DE89 3704 0044 0532 0130 00.") == "Write to [EMAIL] or [PHONE], iban: [ACCOUNT]."


def test_best_fit_respects_room_and_conflicts():
    rng = np.random.default_rng(7)
    sizes = rng.integers(1, 101, 1500).tolist()
    sources = rng.choice(["hot", "a", "b", None], 1500, p=[0.4, 0.3, 0.2, 0.1]).tolist()
    clusters = [7 if x < 0.3 else int(i) for i, x in enumerate(rng.random(1500))]
    bins, offsets = packing.best_fit(sizes, sources, clusters, 100, 3)
    held = defaultdict(list)
    for i, b in enumerate(bins):
        held[b].append(i)
    for own in held.values():
        spans = sorted((offsets[i], offsets[i] + sizes[i]) for i in own)
        assert spans[0][0] == 0 and spans[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert max(Counter(clusters[i] for i in own).values()) == 1
        assert all(n <= 3 for s, n in Counter(sources[i] for i in own).items() if s)


def test_near_copies_lie_in_different_bins(spark):
    base = prose(np.random.default_rng(3), 60)
    docs = table(spark, [(i, f"{base} {i}") for i in range(12)] + [(i, f"other text {i}") for i in range(12, 40)])
    groups = similarity.similar_groups(docs)
    bins = defaultdict(list)
    for r in packing.pack_documents(docs, groups=groups).collect():
        bins[r.bin].append(r.doc_id)
    assert sorted(sum(bins.values(), [])) == list(range(40))
    assert max(sum(i < 12 for i in ids) for ids in bins.values()) == 1


def test_pieces_cover_each_text_once(spark):
    rows = packing.pack_documents(table(spark, [(i, "x" * (i * 37)) for i in range(60)]), capacity=500).orderBy("doc_id", "piece").collect()
    covered = defaultdict(int)
    for r in rows:
        assert r.start == covered[r.doc_id] and r.length <= 499
        covered[r.doc_id] += r.length
    assert covered == {i: i * 37 for i in range(60)}


def brute_winnow(grams, window):
    """Positions kept from each window: the smallest hash, the rightmost if equal."""
    windows = [range(i, i + window) for i in range(len(grams) - window + 1)] or ([range(len(grams))] if grams else [])
    return {min(w, key=lambda i: (grams[i], -i)) for w in windows}


def test_winnowing_keeps_rightmost_minimum_of_each_window(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(WORDS[:6], n))) for i, n in enumerate([0, 1, 2, 3, 7, 10, 11, 60, 200])]
    grams = spark.createDataFrame(rows, "id long, text string").select(
        "id", "text", winnowing.fingerprint(F.col("text")).alias("all"), winnowing.fingerprint(F.col("text"), window=1).alias("each"))
    for r in grams.collect():
        hashes = [m >> 32 for m in r["each"]]
        assert {(1 << 32) - 1 - (m & (1 << 32) - 1) for m in r["all"]} == brute_winnow(hashes, 8)
    pair = spark.createDataFrame([("a b c d e f g h i j k", "A B C D E F G H I J K"), ("", None), ("a b c", "")], "l string, r string")
    assert [x[0] for x in pair.select(winnowing.likeness(winnowing.fingerprint(F.col("l")), winnowing.fingerprint(F.col("r")))).collect()] == [1, 1, 0]


def brute_components(rows, words, percent):
    sets = {i: set(s.tolist()) for (i, _), s in zip(rows, texts.shingle_hashes(pa.array([t for _, t in rows]), words))}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("block, common", [(2048, 128), (8, 1)])
def test_similar_groups_are_exact(spark, block, common):
    rng = np.random.default_rng(9)
    passage, rows = prose(rng, 60), []
    for size in (4, 5, 8, 12, 20, 40, 90, 200):
        for _ in range(4):
            base = list(rng.choice(WORDS, size))
            for edits in range(7):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.integers(0, size)] = str(rng.choice(WORDS))
                rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, passage + " " + prose(rng, 40)) for i in range(60)]
    got = {r.doc_id: r.component_id for r in similarity.similar_groups(table(spark, rows), 4, 85, block=block, common=common).collect()}
    assert {i: got.get(i, i) for i, _ in rows} == brute_components(rows, 4, 85)


def test_frequent_keys_connect_linked_sets_in_other_batches(spark):
    """Sets made up so that each leaves some of the keys it shares with a linked set elsewhere to others in its batch."""
    rng = np.random.default_rng(12)
    batches = [[] for _ in range(6)]
    for _ in range(30):
        base = rng.integers(0, 1 << 62, 120).astype(np.uint64)
        for batch in batches:
            for drop in (0.02, 0.05, 0.08):
                kept = base[rng.random(120) > drop]
                batch.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 62, int(rng.integers(0, 9))).astype(np.uint64)])))
    rows, sets = [], []
    for batch in batches:
        all_keys, owners = similarity.part_keys(batch, 85)
        keys, which, leads = similarity.combined(all_keys, owners, batch, 85)
        # What a set leaves to others stays with its leader's sets, so these count at least as many frequent keys.
        held = set(zip(keys.tolist(), leads[which].tolist()))
        assert all((key, leads[owner]) in held for key, owner in zip(all_keys.tolist(), owners.tolist()))
        assert len(keys) < len(all_keys)
        rows += zip(keys.view(np.int64).tolist(), (which + len(sets)).tolist(), (leads[which] + len(sets)).tolist())
        sets += batch
    pairs = similarity._maybe_linked(spark.createDataFrame(rows, "key long, node long, lead long"), many=2).collect()
    found = similarity.Links(len(sets))
    for a, b in pairs:
        found.join(a, b)
    missed = [(i, j) for i in range(len(sets)) for j in range(i) if found.root(i) != found.root(j) and similarity.alike(sets[i], sets[j], 85)]
    assert missed == []


def test_documents_meet_only_if_they_share_enough_keys(spark):
    """Each document shares two even keys with the one before it and two with the one behind; the last two share four."""
    rows = [(100 * i + k, node, node) for i in range(9) for k in (2, 4) for node in (i, i + 1)]
    rows += [(2000 + k, node, node) for k in (2, 4) for node in (8, 9)]
    pairs = similarity._maybe_linked(spark.createDataFrame(rows, "key long, node long, lead long")).collect()
    assert {frozenset(p) for p in pairs} == {frozenset((8, 9))}


def test_near_copies_connect_at_few_of_their_keys(spark):
    """Sixty documents share fifty keys, and each lacks one of them."""
    rows = [(2 * k, node, node) for node in range(60) for k in range(50) if k != node % 50]
    keys = spark.createDataFrame(rows, "key long, node long, lead long").repartition(7)
    pairs = similarity._maybe_linked(keys).collect()
    assert len(pairs) <= 59 * (similarity._MEETINGS + 2)
    found = similarity.Links(60)
    for a, b in pairs:
        found.join(a, b)
    assert {found.root(i) for i in range(60)} == {0}


def test_near_copies_bring_their_keys_to_few_meetings(spark):
    """Documents meet at a few keys first, and after that only where they share keys with documents of other components."""
    held = spark.createDataFrame([(i, list(range(2, 162, 2)) + [1000 + 2 * (i // 2)]) for i in range(4)], "lead long, keys array<long>")
    assert similarity._meetings(held, similarity._FIRST).count() == 4 * similarity._FIRST
    near = spark.createDataFrame([(i, 0) for i in range(4)], "node long, component long")
    assert similarity._still_apart(held, near).count() == 0
    left = {r.lead: r["keys"] for r in similarity._still_apart(held, near.where("node < 2")).collect()}
    assert left == {i: list(range(2, 162, 2)) for i in range(4)} | {i: list(range(2, 162, 2)) + [1002] for i in (2, 3)}


@pytest.mark.parametrize("few", [0, 1 << 20])
def test_components_of_chains_and_stars(spark, few):
    rng = np.random.default_rng(14)
    edges = [(i, i + 1) for i in range(40)] + [(100, int(i)) for i in range(101, 160)] + [(7, 7)]
    edges = [edges[i] for i in rng.permutation(len(edges))]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5), few).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert len(found) == 101


@pytest.mark.parametrize("size", [700, 5000])
def test_large_sets_at_the_limit_share_enough_keys(size):
    rng = np.random.default_rng(size)
    own = size // 9  # of each set alone, so that the two are just alike enough
    for _ in range(200):
        tokens = rng.integers(0, 1 << 63, size + own, dtype=np.uint64)
        pair = [np.sort(tokens[:size]), np.sort(tokens[own:])]
        assert similarity.alike(*pair, 80) and not similarity.alike(pair[0], np.sort(tokens[own:])[size // 50:], 80)
        keys, which = similarity.part_keys(pair, 80)
        assert len(np.intersect1d(keys[which == 0], keys[which == 1])) > similarity._COMMON
        assert len(keys) <= 4 * similarity._ENOUGH  # however long the texts are


def test_chance_to_miss_a_large_pair():
    equal = math.exp(-similarity._DIFFERING)
    few = sum(math.comb(similarity._ENOUGH, k) * equal**k * (1 - equal)**(similarity._ENOUGH - k) for k in range(similarity._COMMON + 1))
    assert few < 1e-6


def test_signature_tree_finds_all_links():
    rng = np.random.default_rng(10)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 1 << 62, int(rng.integers(5, 200))).astype(np.uint64)
        sets += [np.unique(np.concatenate([base[rng.random(len(base)) > drop], base[:1]])) for drop in (0, 0.05, 0.1, 0.15, 0.2)]
    links = similarity.link_sets(sets, 80, similarity.Links(len(sets)))
    want = similarity.Links(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            if similarity.alike(sets[i], sets[j], 80):
                want.join(i, j)
    assert [links.root(i) for i in range(len(sets))] == [want.root(i) for i in range(len(sets))]


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(11)
    rows, labels = [], []
    for i in range(600):
        words = list(rng.choice(WORDS, 60))
        toxic = int(i % 4 == 0)
        if toxic:  # insults made up for the test stand among ordinary words
            for at in rng.integers(0, 60, 5):
                words[at] = str(rng.choice(["idiot", "1d10t", "scum", "zorkelfant", "zorkelmann"]))
        rows.append((i, " ".join(words)))
        labels.append((i, 1, toxic))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = table(spark, rows).withColumns({c: F.lit("kept") for c in ("features", "probability", "raw", "prediction")})
    scored = toxicity.fit_toxicity(docs, labels).score(docs)
    assert sorted(scored.columns) == sorted(docs.columns) and scored.where("features <> 'kept' OR raw <> 'kept'").count() == 0
    scores = {r.doc_id: r.score for r in scored.collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in held) >= 0.95 * len(held)


def test_toxicity_without_toxic_labels_relies_on_the_fixed_list(spark):
    # The insults are made up for the test.
    docs = table(spark, [(1, "you idiot you are scum"), (2, "idiot " + "word " * 200), (3, "a plain text"), (4, None)])
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    assert [r.doc_id for r in toxicity.keep_civil(docs, labels).orderBy("doc_id").collect()] == [2, 3, 4]


def test_lexicon_remembers_a_bounded_number_of_words():
    lexicon = toxicity.Lexicon()
    for i in range(12):
        assert lexicon.marks([f"word{i}x{j}" for j in range(20_000)] + ["idiot"])[-1] == 1
        assert len(lexicon.known) <= 121_000


def test_rare_toxic_labels_reach_both_parts(spark):
    # Eight toxic texts among 400, with insults made up for the test.
    rng = np.random.default_rng(13)
    rows = [(i, prose(rng, 30) + (" you idiot scum idiot" if i % 50 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 50 == 0)) for i, _ in rows], "doc_id long, quality int, toxic int")
    assert toxicity.fit_toxicity(table(spark, rows), labels).trees is not None


def test_cross_entropy_difference_prefers_the_target(spark):
    rng = np.random.default_rng(12)
    one, two = WORDS[:30], WORDS[30:]
    rows = [(i, " ".join(rng.choice(one if i % 2 else two, 50))) for i in range(200)]
    docs = table(spark, rows).withColumn("target", F.expr("doc_id % 2 = 1 AND doc_id < 100"))
    got = {r.doc_id: r.difference for r in lmscoring.cross_entropy_difference(docs, 1 << 12, 1 << 14).collect()}
    assert max(got[i] for i in range(101, 200, 2)) < min(got[i] for i in range(100, 200, 2))


@pytest.mark.parametrize("common, bucket", [(20_000, 1 << 21), (40, 500), (1, 500)])
def test_language_models_count_every_word_and_pair(spark, common, bucket):
    rng = np.random.default_rng(13)
    rows = [(i, " ".join([*rng.choice(WORDS[:12], 20), *(f"w{x}" for x in rng.integers(0, 400, i % 40))])) for i in range(150)] + [(150, "one"), (151, "")]
    docs = table(spark, rows).withColumn("target", F.expr("doc_id % 3 = 0")).repartition(3)
    split = {i: t.split() for i, t in rows}
    single, double = {i: Counter(w) for i, w in split.items()}, {i: Counter(zip(w, w[1:])) for i, w in split.items()}
    distinct = len(set().union(*single.values()))
    want = {}
    for name, chosen in (("target_loss", [i for i in split if i % 3 == 0]), ("background_loss", list(split))):
        words, pairs = sum((single[i] for i in chosen), Counter()), sum((double[i] for i in chosen), Counter())
        for i, text in split.items():
            own = (single[i], double[i]) if i in chosen else (Counter(), Counter())
            loss = 0.0
            for before, word in zip([None, *text], text):
                p = (words[word] - own[0][word] + 0.5) / (sum(words.values()) + 0.5 * distinct)
                if before is not None:
                    p = (pairs[before, word] - own[1][before, word] + 8 * p) / (words[before] - own[0][before] + 8)
                loss -= np.log(p)
            want[i, name] = loss / len(text) if text else None
    got = lmscoring.cross_entropy_difference(docs, common, bucket).collect()
    assert sorted(r.doc_id for r in got) == sorted(split)
    for r in got:
        assert r.n_words == len(split[r.doc_id])
        for name in ("target_loss", "background_loss"):
            assert r[name] == (None if want[r.doc_id, name] is None else pytest.approx(want[r.doc_id, name], rel=1e-5))


def test_equal_words_and_pairs_travel_once():
    hashes = np.repeat(np.array([3, 1 << 63, 9], np.uint64), [1, 300, 2])
    sent = lmscoring.runs(hashes)
    assert [len(x) for x in sent] == [24, 6]
    assert (lmscoring.repeated(*sent) == hashes).all()


@pytest.mark.parametrize("most", [{}, {"most": 0}])
def test_target_model_counts_all_good_documents(spark, tmp_path, most):
    ids = spark.range(25_000).withColumnRenamed("id", "doc_id")
    text = "concat('a', doc_id % 7, ' b', doc_id % 11) AS text"
    ids.selectExpr("doc_id", text).unionByName(spark.createDataFrame([(None, "c"), (1 << 60, "c")], "doc_id long, text string")).write.parquet(f"{tmp_path}/documents.parquet")
    ids.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    scores = lmscoring.score_documents(spark, str(tmp_path), **most).toPandas()
    good = scores[scores["doc_id"] < 25_000]
    assert len(scores) == 25_002 and len(good) == 25_000 and np.ptp(good["difference"]) < 1e-3 and abs(good["difference"]).max() < 1e-3


def test_bins_hold_the_masked_texts(spark, odd):
    # The address is made up.
    docs = odd.unionByName(table(spark, [(20, "write to jo@ex.org " * 2000)]))
    masked = pii.mask_documents(docs).localCheckpoint()
    whole = defaultdict(list)
    for r in corpus_pipeline.packing(spark, masked, "").orderBy("doc_id", "bin", "piece").collect():
        assert len(r.text or "") == r.length
        whole[r.doc_id].append((r.piece, r.text))
    want = defaultdict(list)
    for r in masked.collect():
        want[r.doc_id] += [(i, r.text and r.text[i * 16_383:(i + 1) * 16_383]) for i in range(max(1, -(-len(r.text or "") // 16_383)))]
    order = lambda pieces: sorted(pieces, key=str)
    assert {i: order(p) for i, p in whole.items()} == {i: order(p) for i, p in want.items()}
    assert "jo@ex.org" not in "".join(t for _, t in whole[20])
