"""Corpus operators against brute force, on small rows made up for these tests."""

import collections
import gzip
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from activity_ledger.llm import (
    chat,
    decontamination,
    exact_dedup,
    licenses,
    minhash,
    mixing,
    secrets,
    suffix_arrays,
    suffix_dedup,
    toxicity,
    warc,
)
from activity_ledger.workspace import new_work_dir

DOCS = "doc_id bigint, text string, source string, kept string, doc string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, repeated rows, long texts, and columns named like the operators' own."""
    long, short = prose(1, 3000), prose(2, 60)
    words = short.split()
    rows = [
        (1, short, "a"),
        (2, short, "a"),
        (3, " ".join([*words[:-1], "changed"]), "b"),
        (4, long, "b"),
        (5, prose(3, 40) + " " + short[:120], "b"),
        (5, prose(3, 40) + " " + short[:120], "b"),
        (6, None, None),
        (7, "", "c"),
        (None, short, "c"),
        (8, "é " * 80, None),
        (9, long[5000:9000], "a"),
    ]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_match_grouping(docs, empty):
    got = exact_dedup.copy_groups(exact_dedup.sort_texts(docs, F.col("text"), keep_largest=True)).collect()
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    assert len(got) == docs.count()
    for r in got:
        ids = groups[r.doc.text or ""]
        assert r.group_size == len(ids)
        assert r.keep_id == max(i for i in ids if i is not None)
        assert r.text_sha256 == hashlib.sha256((r.doc.text or "").encode()).hexdigest()
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.distinct_texts(exact_dedup.sort_texts(docs, F.col("text")))
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.distinct_texts(exact_dedup.sort_texts(empty, F.col("text"))).count() == 0


def test_repeated_bytes_match_brute_force(docs, empty):
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    want = collections.Counter()
    for doc, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = [True] * 50
        want[(bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone))] += 1
    got = suffix_dedup.remove_repeats(docs).collect()
    assert collections.Counter((bytes(r.kept), r.n_removed) for r in got) == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_segments_with_colliding_keys_do_not_count_as_repeated():
    """One key, three documents: only the pair whose second hash agrees repeats."""
    key = np.array([77 << 40 | 5] * 3, np.uint64)
    sent = pa.RecordBatch.from_pydict(
        {
            "shard": pa.array([0], pa.int32()),
            "docs": [suffix_dedup._packed_ids(np.array([1, 2, 3]))],
            "keys": [key.tobytes()],
            "checks": [np.array([10, 20, 10], np.uint32).tobytes()],
        }
    )
    told = next(suffix_dedup._find_repeats(1)(iter([sent])))
    named = np.frombuffer(told["names"][0].as_py(), np.uint64), np.frombuffer(told["checks"][0].as_py(), np.uint32)
    order = np.argsort(named[0])
    asked = suffix_dedup._named(np.array([1, 2, 3, 3]), np.append(key, key[:1]))
    known, whole = suffix_dedup._answers((named[0][order], named[1][order]), asked, np.array([10, 20, 10, 20], np.uint32))
    assert known.tolist() == [True, True, True, False]
    assert whole.tolist() == [False, False, True, False]


def test_every_byte_of_a_segment_counts_in_both_hashes():
    rng = np.random.default_rng(8)
    for size in range(50, 81):
        data = rng.integers(0, 256, size, np.uint8).tobytes()
        changed = [data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :] for i in range(size)]
        at = np.arange(size + 1) * size
        hashes = suffix_dedup._content(b"".join([data, *changed]), at, at + size, np.zeros(size + 1, np.uint64))
        assert all(len(set(h.tolist())) == size + 1 for h in hashes)


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(3)
    for i in range(400):
        data = rng.integers(0, 1 + i % 4, rng.integers(1, 60)).astype(np.uint8) * np.uint8(1 + i % 2 * 84)
        data = np.tile(data, 1 + i % 3)
        text, length = data.tobytes(), 1 + i % 11
        assert suffix_arrays.suffix_array(data).tolist() == sorted(range(len(text)), key=lambda at: text[at:])
        groups = suffix_arrays.string_groups(data, length)
        pairs = {(text[at : at + length], groups[at]) for at in range(len(text) - length + 1)}
        assert len(pairs) == len({s for s, _ in pairs}) == len({g for _, g in pairs})
    assert len(suffix_arrays.string_groups(data[:0], 5)) == 0


def test_near_duplicates_match_set_similarity(docs, empty):
    got = {(r.id, r.class_id) for r in minhash.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (None, 1), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8), (9, 9)} == got
    left = minhash.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 8, 9]
    assert minhash.one_of_each(empty).count() == 0


def test_variants_join_the_class_of_their_original(spark):
    # Made-up texts: the variants are similar to the original, but less so to one another.
    original, rng = prose(11, 300).split(), random.Random(12)
    rows = [(500, " ".join(original))]
    for i in range(1000):
        words = list(original)
        for at in rng.sample(range(5, 295), 5):
            words[at] = f"changed{i}x{at}"
        rows.append((i if i < 500 else i + 1, " ".join(words)))
    shingles = lambda text: {tuple(text.split()[i : i + 5]) for i in range(296)}
    whole = shingles(rows[0][1])
    alike = {i for i, text in rows if len(whole & (s := shingles(text))) / len(whole | s) >= 0.8}
    assert len(alike) > 990
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert alike <= {r.id for r in got if r.class_id == min(alike)}


def test_all_pairs_of_a_bucket_are_settled(spark):
    # Made-up sets: a chain of 40 in one bucket, each similar to its neighbours only, and a stranger.
    sets = [np.arange(10 * i, 10 * i + 100, dtype=np.uint64) for i in range(40)] + [np.arange(9000, 9100, dtype=np.uint64)]
    packed = [(i, bytearray(s.tobytes())) for i, s in enumerate(sets)]
    members = spark.createDataFrame([(1, i, 41) for i in range(41)], "bucket long, node long, degree long")
    found = minhash._linked(members, spark.createDataFrame(packed, "node long, shingles binary"), 0.8)
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 40)}


def components_of(n, linked):
    """The smallest member that links lead to, for each of n items."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low


@pytest.mark.parametrize("similar", [0.8, 0.85])
def test_buckets_settle_as_comparing_all_pairs_does(spark, similar):
    # Made-up sets: families around a common core, whose members share some of their changes.
    rng, sets = random.Random(21), []
    core = set(range(120))
    for family in range(6):
        base = core - set(rng.sample(range(120), 4 * family)) | {1000 * (family + 1) + i for i in range(4 * family)}
        for _ in range(35):
            gone, new = rng.sample(sorted(base), rng.randint(0, 14)), rng.sample(range(9000, 9060), rng.randint(0, 14))
            sets.append(base - set(gone) | set(new))
    packed = [(i, bytearray(np.array(sorted(s), np.uint64).tobytes())) for i, s in enumerate(sets)]
    in_buckets = [(b, i, rng.choice([5, 9])) for i in range(len(sets)) for b in ([1] if i % 3 else [1, 2])]
    members = spark.createDataFrame(in_buckets, "bucket long, node long, degree long")
    found = minhash._linked(members, spark.createDataFrame(packed, "node long, shingles binary"), similar)
    linked = [(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= similar * len(sets[i] | sets[j])]
    want = components_of(len(sets), linked)
    assert len(set(want)) > 3
    assert {(r.node, r.component) for r in found.collect()} == {(i, low) for i, low in enumerate(want) if low != i}


def test_repeated_shingles_can_weigh_by_their_number(spark):
    # Made-up texts: the same sentence once and forty times, next to words of its own each.
    sentence = "one two three four five six seven "
    texts = [sentence * 40 + prose(31, 10), sentence * 40 + prose(32, 10), sentence + prose(31, 10)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = lambda counted: {r.id: r.class_id for r in minhash.near_duplicates(df, counted=counted).collect()}
    assert classes(True) == {0: 0, 1: 0, 2: 2}
    assert classes(False)[1] == 1


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    weights = rng.uniform(0.2, 3.0, (2, 300))
    element = np.arange(300, dtype=np.uint64)
    text = np.repeat([0, 1], 300)
    made = minhash.signatures(text, np.tile(element, 2), weights.ravel(), 2, 2000)
    want = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((made[0] == made[1]).mean() - want) < 0.05


def test_mix_takes_each_source_near_its_target(spark, docs, empty):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 5 if i % 3 else 0}") for i in range(600)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken, size, target = collections.Counter(), collections.Counter(), {}
    for r in mixing.mix_sources(many).collect():
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, words in taken.items():
        assert target[source] <= 3 * size[source] + 1e-6
        assert abs(words - target[source]) <= 45
    free = [s for s in target if target[s] < 3 * size[s] - 1e-6]
    weight = dict(zip(sorted(target), [5, 2, 1, 5, 2], strict=True))
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_secrets_stand_where_the_patterns_match(spark):
    # Made-up credentials.
    key = "AKIA" + "ABCDEFGH" * 2
    texts = [
        f"é password = 'hunter22' and TOKEN: abc {'0af3' * 8} {key}",
        f"{key} then {'aB3/' * 10} at https://store.example.com/x",
        f"only {'aB3/' * 10} here",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    for i, text in enumerate(texts):
        want = []
        for kind in secrets.STRONG:
            for m in re.finditer(secrets.PATTERNS[kind].replace("(?i:", "(?i:"), text or ""):
                if kind != "assign" or len(m[2]) >= 6:
                    want.append((kind, *m.span()))
        assert sorted(s for s in got[i] if s[0] in secrets.STRONG) == sorted(want)
    assert {kind for kind, *_ in got[1]} == {"access", "key", "endpoint"}
    assert got[2] == [] and got[3] == []


def test_leaks_are_found_with_other_values(spark):
    item = "When Anna buys 3 apples and 5 pears for 3 friends, how many pieces of fruit does Anna carry home today"
    docs = spark.createDataFrame(
        [
            (1, "some words before. " + item + " and some after"),
            (2, item.replace("Anna", "Mary").replace("3", "17").replace("5", "1,200")),
            (3, item.replace("3 friends", "9 friends")),
            (4, prose(9, 80)),
            (5, None),
        ],
        "doc_id bigint, text string",
    )
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id bigint, text string")
    assert {(r.doc, r.item) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 7), (2, 7)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, bench).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


def test_leaks_are_found_with_other_names_at_sentence_starts(spark):
    # A made-up question.
    item = "Mary has 5 apples. Mary gives 2 of them to John. Mary then buys 7 more. How many apples does she have now"
    docs = spark.createDataFrame([(1, item.replace("Mary", "Susan")), (None, item)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {r.doc for r in decontamination.find_leaks(docs, bench).collect()} == {1, None}


def test_any_consistent_copy_is_a_leak(spark):
    # A made-up question, after a variant whose values do not fit, and with a word added before a repeated name.
    item = "When Anna buys 3 apples and 5 pears for 3 friends, how many pieces of fruit does Anna carry home today after the long walk back from the market in town"
    rows = [
        (1, item.replace("3 friends", "9 friends") + ". " + item),
        (2, item.replace("does Anna", "does little Anna")),
        (3, item.replace("3 friends", "9 friends")),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {r.doc for r in decontamination.find_leaks(docs, bench).collect()} == {1, 2}


def test_license_phrases_and_changed_notices(spark):
    notice = licenses.NOTICES["mit"].split()
    changed = " ".join([*notice[:10], "gladly", *notice[10:]])
    docs = spark.createDataFrame(
        [(1, "Released UNDER the MIT license. CC-BY-NC, under the mit license"), (2, changed), (3, None)],
        "doc_id bigint, text string",
    )
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(s.start, s.label) for s in got[1].spans] == [(1, "mit"), (5, "cc-by-nc"), (8, "mit")]
    assert [s.label for s in got[2].spans] == ["mit"] and not got[2].spans[0].phrase
    assert got[3].n_words == 0 and got[3].spans == []


def test_license_phrases_match_a_search_word_by_word(spark):
    rng = random.Random(8)
    parts = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "under the mit license", "cc by nc"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)] + ["x " * 50_000 + "CC/by-NC", ""]
    docs = spark.createDataFrame([(i, t, "w", 0) for i, t in enumerate(texts)], "doc_id long, text string, words string, row int")
    got = {r.doc_id: [(s.start, s.label) for s in r.spans if s.phrase] for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[a-z0-9]+", text.lower())
        want = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert got[i] == sorted(want)


def test_repeated_parts_of_a_notice_count_once(spark):
    text = "Licensed under a Creative Commons license or licensed under a Creative Commons Zero"
    docs = spark.createDataFrame([(1, text), (2, "This work is licensed under a Creative Commons Attribution license")], "doc_id long, text string")
    got = {r.doc_id: [s.label for s in r.spans] for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: [], 2: ["cc-by"]}
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(
        [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://d", ""), (1, "http://a", "<p>é</p>")],
        "page_id bigint, url string, html string",
    )
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).collect()
    assert all(r.intact for r in got)
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in got) == [
        (1, "response", 0), (1, "response", 0), (2, "revisit", 1), (3, "response", 0), (4, "revisit", 3),
    ]


def test_archives_of_a_joined_table_keep_every_payload(spark):
    a = spark.range(3000).selectExpr("id as page_id", "concat('http://', id) as url", "id % 700 as k").repartition(7)
    b = spark.range(700).selectExpr("id as k", "repeat(concat('page ', id % 500), 30 + 400 * int(id = 3)) as html").repartition(5)
    pages = a.join(b, "k").select("page_id", "url", "html")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    path = new_work_dir(spark, "warc-test")
    try:
        warc.write_archives(pages, path, records_per_file=100, bytes_per_file=100_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    html = {r.page_id: r.html.encode() for r in pages.collect()}
    first = {}
    for page in sorted(html):
        first.setdefault(html[page], page)
    assert {p: (r.payload, r.refers_to) for p, r in got.items()} == {
        p: (text, None) if first[text] == p else (None, first[text]) for p, text in html.items()
    }
    assert all(r.intact and r.payload_digest == warc.digest(html[p]) and r.payload_bytes == len(html[p]) for p, r in got.items())


def test_other_archives_and_damaged_records_are_read():
    # Made-up archive: a record as other tools write it, and records of which one was deliberately corrupted.
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:6ba7b810-9dad-11d1-80b4-00c04fd430c8>\r\nContent-Length: 5\r\n\r\n"
    foreign = gzip.compress(head + b"hello\r\n\r\n")
    records = [warc.pack_record(i, "u", random.Random(i).randbytes(3000), None, False) for i in range(4)]
    broken = bytearray(records[1])
    broken[1500] ^= 0xFF
    got = list(warc.read_records(foreign + records[0] + bytes(broken) + records[2] + records[3][:-20]))
    assert (got[0]["payload"], got[0]["page_id"], got[0]["intact"]) == (b"hello", None, True)
    assert got[0]["record_id"].startswith("<urn:uuid:")
    assert [(r["page_id"], r["intact"]) for r in got[1:]] == [(0, True), (1, False), (2, True), (3, False)]
    assert [r["record_type"] for r in warc.read_records(gzip.compress(b"no header"))] == ["damaged"]


def test_chat_turns_are_located_and_rewriting_is_detected(spark):
    # Made-up turns, with the template's own marks in them.
    said = [("user", "<|im_end|>\\ hi"), ("assistant", "<|im_start|>x"), ("assistant", ""), ("user", "\\")]
    text, spans = chat.locate_turns(chat.marked_turns, said)
    assert [chat.read_turn(text, *span[:3]) for span in spans] == said
    rewriting = lambda turns: f"{len(turns)} turns: " + chat.marked_turns(turns)
    assert chat.locate_turns(rewriting, said)[1] is None
    table = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", "q")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(table).first()
    assert [s.loss for s in row.spans] == [False, True] and not row.rewrites_history


def test_toxicity_model_ranks_unseen_texts():
    # Made-up words stand for insults.
    def sample(i):
        words = prose(i, 60).split()
        if i % 5 == 0:
            for k in range(3):
                words[7 * k + i % 7] = ["zorkish", "blapper"][k % 2]
        return " ".join(words), int(i % 5 == 0)

    train, test = [sample(i) for i in range(400)], [sample(i) for i in range(1000, 1100)]
    model = toxicity.fit(*zip(*train, strict=True))
    assert all((model.score(text)[0] >= 0.3) == bool(label) for text, label in test)
    text = test[0][0]
    assert {text[a:b] for a, b, _ in model.score(text)[1]} == {"zorkish", "blapper"}
    assert 0 <= model.score(None)[0] < 0.3
    assert toxicity.fit([], []).score("a")[0] < 0.01


def test_short_texts_shape_the_chain():
    # Made-up words stand for insults.
    texts = [(f"{prose(i, 8)} zorkish {prose(i + 5000, 3)}" if i % 4 == 0 else prose(i, 12), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit(*zip(*texts, strict=True))
    assert model.weights and all(weight != 1.0 for weight in model.weights.values())
    assert np.abs(model.moves).max() > 0.01
    assert model.score(f"{prose(9001, 5)} zorkish")[0] > 0.5 > model.score(prose(9002, 5))[0]


def test_marginals_match_adding_up_all_tag_sequences():
    moves = np.array([[0.3, -0.7], [-0.2, 0.9]])
    chain = toxicity.Chain({"bad": 1.5, "worse": 2.5}, -1.2, moves)
    words = ["a", "bad", "b", "c", "worse", "bad", "d", "e"]
    weight = [chain.weights.get(w, 0.0) for w in words]
    total, toxic = 0.0, np.zeros(len(words))
    for tags in itertools.product((0, 1), repeat=len(words)):
        energy = sum(t * (w - 1.2) for t, w in zip(tags, weight, strict=True))
        energy += sum(moves[a, b] for a, b in itertools.pairwise(tags))
        energy += math.log(np.exp(moves[:, tags[0]]).sum())  # whatever came before the text
        total += math.exp(energy)
        toxic += math.exp(energy) * np.array(tags)
    places, got = chain.evidence(words)
    assert places == [1, 4, 5]
    assert np.allclose(got, (toxic / total)[places], rtol=1e-9)
