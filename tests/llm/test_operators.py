"""Each corpus operator against a brute-force version, a round trip or held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from climagrid.llm import (exact_dedup, fertility, language_id, mixing, packing, personal_data,
                           queries, repeat_index, simhash_dedup, slicing, substring_dedup, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, slice string, epoch string, _key string"
WORDS = "the of und der le la des rain wind snow cloud élan größe mañana sun fog hail storm".split()


def prose(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice("    \n\t,.") + " " for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, NULLs, empty and white texts, repeated rows, one long text."""
    rng = random.Random(5)
    shared = prose(rng, 60)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [prose(rng, 20) + shared + prose(rng, 10) for _ in range(12)] + [shared] * 3
    texts += [texts[0].upper(), "a" * 700, "ab" * 300, "", " \n ", None, "!!!", prose(rng, 9000)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], None, None, "x", "y", "z"), (7, "another text", "en", "s1", "", "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def key(row):
    return tuple((x is None, x) for x in row)


def same(got, want):
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_codes_round_trip():
    rng = np.random.default_rng(1)
    for top in (10, 1 << 20, (1 << 63) - 1):
        values = np.sort(rng.integers(0, top, 500, dtype=np.uint64))
        assert (slicing.decode_sorted(slicing.encode_sorted(values)) == values).all()


def test_substring_dedup(docs, rows):
    last, first = 1 << 62, {}
    for i, text, *_ in rows:
        words = split(text)
        for p in range(len(words) - 12):
            window = tuple(words[p:p + 13])
            first[window] = min(first.get(window, last), last if i is None else i)
    want = []
    for i, text, *_ in rows:
        words, gone = split(text), set()
        for p in range(len(words) - 12):
            if first[tuple(words[p:p + 13])] < (last if i is None else i):
                gone.update(range(p, p + 13))
        want.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)))
    same(substring_dedup.remove_repeated_passages(docs).collect(), want)


def test_a_passage_repeated_in_a_slice_is_probed_once():
    texts = [b"one two three four five six seven"] * 5000 + [b"a b c d e f g"]
    rows = [substring_dedup._probes(i, texts[i:], 7, 40, 1).to_pylist() for i in (0, 4999, 5000)]
    assert [len(slicing.decode_sorted(r["hashes"])) for r, in rows] == [2, 2, 1]
    for chosen, hits in ((rows[:1], [1]), (rows[1:2], [0]), (rows[1:], [1, 1])):
        table = pa.Table.from_pylist([r for r, in chosen])
        answers = substring_dedup._answer_probes((pa.scalar(0),), table).to_pylist()
        assert [slicing.unpacked(r["bits"], 8).sum() for r in answers] == hits


@pytest.mark.parametrize("frequent", [2000, 2])
def test_repeated_bytes(docs, rows, frequent):
    seen = Counter(t[p:p + 200] for _, text, *_ in rows for t in [(text or "").encode()] for p in range(len(t) - 199))
    want = []
    for i, text, *_ in rows:
        t = (text or "").encode()
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 199):
            gone[p:p + 200] |= seen[t[p:p + 200]] > 1
        spans = int((gone[:-1] & ~gone[1:]).sum())
        want.append((i, len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    same(repeat_index.remove_repeated_bytes(docs, frequent=frequent).collect(), want)


@pytest.mark.parametrize("owner_rows", [exact_dedup.OWNER_ROWS, 4])
def test_exact_duplicates(spark, docs, rows, monkeypatch, owner_rows):
    """With one owner of fingerprints, and with 25 behind many relays, each shuffle in several partitions."""
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check_exact_duplicates(docs, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def check_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").encode().translate(exact_dedup.FOLD)].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    got = exact_dedup.exact_duplicates(docs).collect()
    same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got],
         [(i, largest[t], len(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids])
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(t).hexdigest(): 1 for t in groups})
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    same([(r.doc_id, (r.text or "").encode().translate(exact_dedup.FOLD)) for r in kept.collect()],
         [(i, t) for t, i in largest.items()])


def test_fingerprint_messages_stay_long():
    """However many rows there are, relays and owners hold as much, and messages do not shrink to single values."""
    for rows in (10 ** 6, 10 ** 9, 5 * 10 ** 10):
        routes = exact_dedup.Routes(rows // exact_dedup.BLOCK_ROWS + 1, rows)
        assert rows / routes.owners <= exact_dedup.OWNER_ROWS
        assert rows / routes.wide / routes.bundles <= 1.1 * exact_dedup.OWNER_ROWS
        assert exact_dedup.BLOCK_ROWS / routes.wide > 50
        assert rows / routes.bundles / routes.owners > 1000


def test_simhash_groups(docs, rows):
    prints = []
    for _, text, *_ in rows:
        words = [w.translate(exact_dedup.FOLD) for w in split(text)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash_dedup.simhash_groups(docs).collect()
    same([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got],
         [(r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group)])
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_trie_join_finds_chains_and_dense_groups():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (60, 12, 3)).astype(np.uint64), axis=2)
    leaves = np.unique(np.concatenate((base, (base[:, None] ^ flips).ravel())))
    orders = simhash_dedup.block_pairs(4)
    assert len(orders) == 15
    found = np.zeros((len(leaves), len(leaves)), bool)
    near = np.bitwise_count(leaves[:, None] ^ leaves[None]) <= 4
    group = np.arange(len(leaves))
    for _ in range(20):
        group = np.where(near, group[None], len(leaves)).min(1)
    for order in orders:
        turned = simhash_dedup.led_by(leaves, order)
        assert len(np.unique(turned)) == len(leaves)
        rank, lead = np.argsort(turned), order[0][1] + order[1][1]
        root = simhash_dedup.trie_groups(turned[rank], 4, lead)
        got = np.empty(len(leaves), int)
        got[rank] = rank[root]
        led = (turned[:, None] ^ turned[None]) >> np.uint64(64 - lead) == 0
        together = got[:, None] == got[None]
        assert together[near & led].all()            # every link that this pair of blocks leads
        assert (group[got] == group).all()           # and no other group
        found |= together
    assert found[near].all()


@pytest.mark.parametrize("crowd", [1 << 18, 40])
def test_near_copies_that_crowd_a_node(spark, monkeypatch, crowd):
    """Fingerprints round one text, cut into parts or not, and each dealt 15 times if not."""
    monkeypatch.setattr(simhash_dedup, "CROWD", crowd)
    rng = random.Random(6)
    values = {-1, 0, rng.getrandbits(63)}
    while len(values) < 400:
        near = rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(2, 7)))
        values.add(near)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    if crowd > 400:
        assert simhash_dedup._dealt(distinct, simhash_dedup.block_pairs(4), 0).count() == 15 * 400
    else:
        parts = simhash_dedup._dealt(distinct, simhash_dedup.block_pairs(4), 0).groupBy("node", "part", "other")
        assert max(r["count"] for r in parts.count().collect()) < 80
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    def groups(links):
        root.update({v: v for v in values})
        for a, b in links:
            root[top(a)] = top(b)
        members = defaultdict(set)
        for v in values:
            members[top(v)].add(v)
        return sorted(map(sorted, members.values()))

    want = groups([(a, b) for a in values for b in values if ((a ^ b) % (1 << 64)).bit_count() <= 4])
    assert 1 < len(want) < 400
    assert groups([tuple(r) for r in simhash_dedup._links(distinct, 4).collect()]) == want


def test_packing(docs, rows):
    path = queries.tokenizer("word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, 256).collect()
    counts = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows]
    want = [(r[0], k, s, min(256, n - s)) for r, n in zip(rows, counts) for k, s in enumerate(range(0, n, 256))]
    same([(r.doc_id, r.piece, r.start, r.length) for r in got], want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) <= -(-sum(counts) // 256) + 1


def test_words_encode_as_in_their_text():
    path = queries.tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    rng = random.Random(3)
    parts = ["a", "B", "É", "́", " ", " ", "\n", "'s", "'", "12", "!", ".", "ß", "Σ", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "日本"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assert encoder.ids(text) == encoder._whole(text), text


def test_mixing(docs, rows):
    used = mixing.mix_sources(docs, max_epochs=2.0).select("row.*", "tokens", "position").collect()
    size, total = Counter(), Counter()
    for r in rows:
        size[r[3]] += max(1, len(split(r[1])))
    for r in used:
        total[r.source] += r.tokens
    assert {(r.doc_id, r.text) for r in used} == {(r[0], r[1]) for r in rows}
    # A block may hold a single long document, so shares hold up to the largest one.
    assert all(size[s] <= total[s] <= 2 * size[s] + 9000 for s in size)


def test_mixing_meets_its_limits_or_fails(spark):
    sizes = {"a": 8000, "b": 1500, "c": 500}
    df = spark.createDataFrame([(i, s, "w " * 10) for s, n in sizes.items() for i in range(n // 10)],
                               "`doc.id` int, `from.where` string, text string")
    entropy = lambda parts: -sum(p * np.log(p) for p in parts if p)
    for target in (0.2, 0.5, entropy([0.8, 0.15, 0.05]), 0.9, 1.09):
        used = {r[0]: r[1] for r in mixing.mix_sources(df, target_entropy=target, budget=20_000, source_col="from.where")
                .groupBy("row.`from.where`").agg({"tokens": "sum"}).collect()}
        assert sum(used.values()) == pytest.approx(20_000, rel=0.02)
        assert entropy([n / sum(used.values()) for n in used.values()]) == pytest.approx(target, abs=0.03)
    for limits in ({"target_entropy": 1.2}, {"target_entropy": -0.1}, {"budget": 20_000, "max_epochs": 1.25}):
        with pytest.raises(ValueError):
            mixing.mix_sources(df, source_col="from.where", **limits)
    assert mixing.mix_sources(df, budget=12_000, max_epochs=1.25, source_col="from.where").count() == pytest.approx(1200, rel=0.02)


def test_small_sources_gain_in_the_mixture(spark, tmp_path):
    """A source of a twentieth of the largest one's size is seen four times, not just a little more than once."""
    import corpus_pipeline

    sizes = {"large": 8000, "middle": 2000, "small": 400}
    docs = spark.createDataFrame([(i, "w " * 10, s) for s, n in sizes.items() for i in range(n)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for mixed in (queries.source_mixture(spark, str(tmp_path)), corpus_pipeline.mixed_sources(spark, docs, "")):
        used = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
        assert used["large"] == 8000 and used["small"] == pytest.approx(1600, rel=0.02) and used["middle"] > 3000


def test_a_text_in_a_third_of_all_rows_is_sent_once_a_block():
    texts = ["same"] * 40_000 + [str(i) for i in range(80_000)] + ["7", "8"]
    blocks = []
    for start in range(0, len(texts), exact_dedup.BLOCK_ROWS):
        part = texts[start:start + exact_dedup.BLOCK_ROWS]
        values, times = np.unique(exact_dedup._fingerprints(b"".join(hashlib.sha256(t.encode()).digest() for t in part)), return_counts=True)
        blocks.append((0, len(blocks), slicing.encode_sorted(values), slicing.packed(times > 1), values))
    same = exact_dedup._fingerprints(hashlib.sha256(b"same").digest())[0]
    assert sum((b[4] == same).sum() for b in blocks) == 3
    answers = exact_dedup._twice((pa.scalar(0),), slicing.table_of(exact_dedup.REQUEST, [b[:4] for b in blocks]))
    twice = set()
    for row in answers.to_pylist():
        values = blocks[row["slice"]][4]
        twice |= set(values[slicing.unpacked(row["bits"], len(values))].tolist())
    assert twice == {int(exact_dedup._fingerprints(hashlib.sha256(t).digest())[0]) for t in (b"same", b"7", b"8")}


def test_column_names_with_dots(spark):
    df = spark.createDataFrame([(1, "a text", "x"), (2, "A text", "y"), (3, "other words here", None)], "doc_id int, text string, `a.b` string")
    for keep in (exact_dedup.drop_exact_duplicates, simhash_dedup.drop_near_duplicates):
        kept = keep(df)
        assert kept.columns == df.columns and kept.count() == 2


def test_quality_counts(docs, rows):
    want = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(again), len(words) < 50 or 2 * len(again) > len(words)))
    got = fertility.quality_rules(docs, [queries.tokenizer("piece_bpe_32k.model")]).collect()
    same([tuple(r[c] for c in ("doc_id", *fertility.COUNTS, "base_failed")) for r in got], want)
    assert not any(r.kept and r.base_failed for r in got)


def test_fertility_measures_of_each_vocabulary():
    """Against tokens of each text, counted one by one."""
    texts = ["the rain and the wind and the rain", "größe élan 雨雪 🜁🜂 mañana", "x", "", "###$$$ &&&"]
    for name in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"):
        with open(queries.tokenizer(name), "rb") as file:
            vocabulary = fertility.vocabulary("." + name.split(".")[1], file.read())
        got = list(zip(*vocabulary.measures([t.encode() for t in texts])))
        for text, (chars, byte_share, entropy) in zip(texts, got):
            tokens = [t for word in text.split() for t in vocabulary.encode([word])[0]]
            if not tokens:
                assert np.isnan([chars, byte_share, entropy]).all()
                continue
            n = len(tokens)
            assert np.isclose(chars, len("".join(text.split())) / n)
            assert np.isclose(byte_share, sum(bool(vocabulary.is_byte[t]) for t in tokens) / n)
            shares = np.array(list(Counter(tokens).values())) / n
            assert np.isclose(entropy, -(shares * np.log(shares)).sum() / np.log(n) if n > 1 else 1)
        assert got[0][1] == 0 and got[1][1] > 0
    with pytest.raises(ValueError):
        fertility.vocabulary(".txt", b"")


def test_words_are_encoded_together_as_alone():
    """One call for all different words of some texts gives the tokens that each has by itself."""
    texts = ["wind größe 雨雪 'tis x's ### 12ab \u00a0 rain\u00a0 \u00a0snow \u3000\u00a0 \u2003fog\u2003 wind", "wind sun\u00a0", "", "\u00a0hail"]
    with open(queries.tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        vocabulary = fertility.vocabulary(".tiktoken", file.read())
    words, which, counts = fertility.different_words([t.encode() for t in texts])
    assert len(set(words)) == len(words) and counts == [len(split(t)) for t in texts]
    assert [words[i].encode() for i in which] == [w for t in texts for w in split(t)]
    assert vocabulary.encode(words) == [vocabulary.encode([w])[0] for w in words]
    calls = []
    counted = fertility.Vocabulary(lambda words: calls.append(words) or vocabulary.encode(words), vocabulary.is_byte)
    counted.measures([t.encode() for t in texts])
    assert calls == [words]


def test_quality_bands_part_junk_from_prose(spark, sf01):
    judged = queries.document_quality(spark, sf01).filter("not base_failed").join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    good, junk = ([r.kept for r in judged if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(junk) < 0.2


def test_language_gradients_and_accuracy(spark, sf01):
    network = language_id.Network(["a", "b"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, label = language_id.padded([b"hello", b"ab", b"xyzzy12"]), np.array([0, 1, 1])

    def loss():
        return -np.log(network.forward(words)[np.arange(3), :, label])[words != 0].mean()

    for name, gradient in network.gradients(words, label).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, ends = network.weights[name][at], []
        for step in (0.01, -0.01):
            network.weights[name][at] = value + step
            ends.append(loss())
        network.weights[name][at] = value
        assert abs((ends[0] - ends[1]) / 0.02 - gradient[at]) < 1e-3
    judged = queries.document_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in judged]) > 0.97


def test_language_of_odd_texts(docs):
    for r in language_id.identify_language(docs, language_id.train_network(docs)).collect():
        assert r.lang_pred in ("en", "und") and 0 <= r.score <= 1


def test_long_words_are_read_whole():
    """Every position of a word counts once, and has its surroundings."""
    word = bytes(range(1, 200))
    for n in (1, 24, 25, 33, 40, 41, 199):
        parts = language_id.parts_of(word[:n])
        assert b"".join(p[a:b] for p, a, b in parts) == word[:n]
        assert all(len(p) <= language_id.LONGEST for p, _, _ in parts)
        assert all(a == language_id.CONTEXT for _, a, _ in parts[1:])
        assert all(len(p) - b == language_id.CONTEXT for p, _, b in parts[:-1])
    assert not any(map(language_id.has_letter, (None, "", "\u00bd 12", "\u00b2 \u2460 \u2167")))
    assert language_id.has_letter("1 \u4e2d")


def test_rare_languages_are_learned_from_whole_texts(spark):
    rng = random.Random(4)
    header = "terms and conditions of this licence " * 30
    rows = [(i, header + "".join(rng.choice("aeiou") + rng.choice("bdg") for _ in range(4)) + " wind rain" * 200, "en") for i in range(2000)]
    rows += [(-i, header + "žluťoučký kůň úpěl ďábelské ódy " * 100, "cs") for i in range(1, 6)]
    network = language_id.train_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert network.labels == ["cs", "en"]
    assert language_id.Reader(network).judge(["příliš žluťoučký kůň", "wind rain"])[0] == ["cs", "en"]


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    """A word in one of 5,000 documents is counted, and all held-out documents tell the least score."""
    rows = [(i, f"wind rain only{i}", "en") for i in range(5000)] + [(-i, f"vent pluie seul{i}", "fr") for i in range(1, 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counted = language_id._known(docs, "text", "lang").mapInArrow(language_id._count_words, "lang string, word binary, times long")
    got = Counter()
    for r in counted.collect():
        got[r.lang, bytes(r.word).decode()] += r.times
    assert got == Counter((lang, word) for _, text, lang in rows for word in text.split())
    seen, least_score = [], language_id.least_score
    monkeypatch.setattr(language_id, "PART_WORDS", 5000)
    monkeypatch.setattr(language_id, "least_score", lambda judged, times: seen.append(sum(times)) or least_score(judged, times))
    network, _ = language_id.train_with_least_score(docs)
    held_out = docs.filter("pmod(xxhash64(text, cast(doc_id as string)), 10) = 0").count()
    assert seen == [held_out]
    assert language_id.Reader(network).judge(["wind rain", "vent pluie"])[0] == ["en", "fr"]


def test_language_stage_without_labels_keeps_texts(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "wind and rain", None), (2, "123 !", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()] == [1]


def test_least_score_parts_wrong_labels_from_right(spark, sf01):
    mixed = [(0.3, False), (0.4, False), (0.5, True), (0.6, False), (0.9, True), (0.95, True)]
    assert 0.4 < language_id.least_score(mixed) < 0.5
    assert 0 < language_id.least_score([(0.3, True), (0.4, False), (0.9, True)]) < 0.3
    assert language_id.least_score([]) == 0.0
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    network, least = language_id.train_with_least_score(docs)
    good = docs.join(spark.read.parquet(f"{sf01}/labels.parquet").filter("quality = 1"), "doc_id", "left_semi")
    assert least > 0 and language_id.keep_identified(good, network, least).count() >= 0.99 * good.count()


def test_personal_data_equals_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("a@._1+3 -().0259\n", k=60))
        want = [(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text)
                if kind == "email" or personal_data.CHECKS[kind][1](m[0])]
        got = [(s["kind"], s["start"], s["end"]) for s in personal_data.find_spans(text)]
        assert [s for s in got if s[0] in plain] == want
    # A published example account number, and a made-up one that fails its check.
    assert [s["kind"] for s in personal_data.find_spans("IBAN DE89 3704 0044 0532 0130 00")] == ["iban"]
    assert not personal_data.find_spans("IBAN DE88 3704 0044 0532 0130 00")


def test_accounts_and_secrets_whatever_their_surroundings():
    # Published example account numbers; the rest is made up for the test.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, want in ((f"IBAN {german} BIC COBADEFFXXX", [german]), (f"IBAN {german} 2024", [german]),
                       (f"IBAN {german} {british} EUR", [german, british]), (f"IBAN NR12 {german}.", [german]),
                       (f"IBAN {german.replace(' ', '')} BIC", [german.replace(" ", "")])):
        assert [text[s["start"]:s["end"]] for s in personal_data.find_spans(text) if s["kind"] == "iban"] == want
    for length in (40, 200, 201, 5000):
        spans = personal_data.find_spans("token = " + ("aB3x" * length)[:length])
        assert [(s["kind"], s["end"] - s["start"]) for s in spans] == [("secret", length)]


def test_personal_data_digests(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]).collect()}
    repeated = {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").groupBy("doc_id").count().filter("count > 1").collect()}
    seen = Counter()
    for r in queries.personal_spans(spark, odd).collect():
        if r.doc_id in repeated:
            continue
        spans = personal_data.find_spans(texts[r.doc_id] or "")
        kinds = Counter(s["kind"] for s in spans)
        text = [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans]
        basic = ",".join(t for t in text if t.split(":")[0] in personal_data.BASE_KINDS)
        assert [r[f"n_{k}"] for k in personal_data.BASE_KINDS] == [kinds[k] for k in personal_data.BASE_KINDS]
        assert r.spans == ",".join(text) and r.base_sha256 == hashlib.sha256(basic.encode()).hexdigest()
        seen += kinds
    assert all(seen[k] for k in personal_data.BASE_KINDS)


def test_urls(spark):
    urls = ["http://a.NET/x", "https://example.net/en/1?q", "http://b.example.com/de/", "x.net/", None, "http://planet/",
            "http://best-casino.example.com/en/1", "http://city-library.example.com/en/1", "http://w.org/fr/#://y.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, queries.URL_RULES).collect()}
    assert [got[i].rule for i in range(9)] == ["net/", "example.net/en/", "example.com/de/", None, None, None, None, None, "org/fr/"]
    assert [got[i].verdict for i in (0, 1, 2, 6, 7, 8)] == ["block", "allow", "block", "block", "allow", "allow"]
    assert (got[0].host, got[0].path, got[3].host, got[4].path) == ("a.net", "/x", "", "")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path, model = queries.tokenizer("word_bpe_49k.json"), queries.tokenizer("piece_bpe_32k.model")
    for result in (substring_dedup.remove_repeated_passages(none), repeat_index.remove_repeated_bytes(none),
                   exact_dedup.exact_duplicates(none), exact_dedup.drop_exact_duplicates(none),
                   simhash_dedup.simhash_groups(none), simhash_dedup.drop_near_duplicates(none), mixing.mix_sources(none),
                   packing.pack_documents(none, path), fertility.quality_rules(none, [model]), personal_data.personal_data(none),
                   language_id.identify_language(none, language_id.train_network(none)), language_id.keep_identified(none, None)):
        assert result.count() == 0


def test_pipeline_on_odd_rows(spark, odd):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0
