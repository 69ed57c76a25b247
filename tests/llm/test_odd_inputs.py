"""Empty tables, NULLs, very long texts and columns named like the operators' own, on rows made up for these tests."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from activity_ledger.llm import chat, decontamination, jobs, licenses, secrets, toxicity, warc
from activity_ledger.workspace import new_work_dir

CLASHING = (
    "spans", "words", "row", "kind", "start", "end", "size", "label", "score", "item", "doc", "found", "value", "place", "window",
    "id", "n", "key", "turns", "payload", "number", "file", "target", "copies", "slot", "slots", "hash", "offset", "digest", "html_bytes",
)
# Made-up credential and question.
SECRET = "password = 'hunter22' "
QUESTION = "When Anna buys 3 apples and 5 pears for 3 friends, how many pieces of fruit does Anna carry home today"


def with_clashes(df):
    """The table with text columns named like columns that operators make themselves."""
    return df.select("*", *[F.lit("x").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def texts():
    filler = "some plain words without meaning " * 20_000
    long = filler + SECRET + "under the mit license. " + QUESTION + ". " + filler
    return [(1, long), (2, None), (3, ""), (4, "short"), (4, "short"), (None, SECRET), (5, "\x00   😀" * 50)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return with_clashes(spark.createDataFrame(texts, "doc_id bigint, text string"))


@pytest.fixture(scope="module")
def bench(spark):
    return with_clashes(spark.createDataFrame([(7, QUESTION), (8, ""), (9, None)], "item_id bigint, text string"))


def test_secrets(docs, texts):
    got = secrets.scan_secrets(docs).select("doc_id", "spans").collect()
    at = texts[0][1].index(SECRET)
    assert sorted((r.doc_id or 0, [(s.kind, s.start) for s in r.spans]) for r in got) == [
        (0, [("assign", 0)]), (1, [("assign", at)]), (2, []), (3, []), (4, []), (4, []), (5, []),
    ]
    assert secrets.scan_secrets(docs.limit(0)).collect() == []


def test_licenses(docs):
    got = licenses.scan_licenses(docs).select("doc_id", "spans").collect()
    assert sorted((r.doc_id or 0, [s.label for s in r.spans]) for r in got) == [(0, []), (1, ["mit"]), (2, []), (3, []), (4, []), (4, []), (5, [])]
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_benchmark_leaks(docs, bench):
    assert [(r.doc, r.item) for r in decontamination.find_leaks(docs, bench).collect()] == [(1, 7)]
    left = decontamination.without_leaks(docs, bench)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.select("doc_id").collect()) == [0, 2, 3, 4, 4, 5]
    assert decontamination.find_leaks(docs, bench.limit(0)).collect() == []
    assert decontamination.without_leaks(docs, bench.limit(0)).count() == docs.count()


def test_archives(spark, docs, texts):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a").alias("url"), F.col("text").alias("html"), *CLASHING)
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).select("page_id", "payload_bytes", "intact").collect()
    assert all(r.intact for r in got)
    assert sorted((r.page_id or 0, r.payload_bytes) for r in got) == sorted((i or 0, len((t or "").encode())) for i, t in texts)
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(pages.limit(0), path)
    assert warc.read_archives(spark, path).collect() == []


def test_toxicity(spark, docs):
    rng = random.Random(1)
    plain = [" ".join(rng.choices(["good", "day", "tree", "river", "stone"], k=30)) for _ in range(200)]
    rows = [(i, t + " zorkish" * (i % 4 == 0)) for i, t in enumerate(plain)]
    train_on = with_clashes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    model = toxicity.train(train_on, labels)
    scored = docs.select("doc_id", toxicity.score_texts(F.col("text"), model).alias("scored"))
    got = scored.select("doc_id", "scored.score").collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert scored.limit(0).collect() == []


def test_conversations_read_back_whatever_they_say(spark):
    rng = random.Random(5)
    parts = ["<|im_end|>", "<|im_start|>", "\\", "|", "<", "\n", "assistant", "é😀", "\x00", " ", ""]
    said = [
        (conv, turn, rng.choice(["user", "assistant", None]), "".join(rng.choices(parts, k=rng.randint(0, 12))) or None)
        for conv in range(40) for turn in range(rng.randint(1, 9))
    ]
    lost = [(None, 0, "user", "a"), (None, 1, "assistant", "b")]
    table = with_clashes(spark.createDataFrame(said + lost, "conv_id bigint, turn bigint, role string, text string").repartition(5))
    got = chat.format_conversations(table).collect()
    read = {}
    for r in got:
        turns = [(chat.read_turn(r.formatted, s.start, s.text_start, s.text_end), s.loss) for s in r.spans]
        read.setdefault(r.conv_id, []).append(turns)
    want = {}
    for conv, _, role, text in said:
        want.setdefault(conv, []).append(((role or "", text or ""), role == "assistant"))
    assert {c: t for c, t in read.items() if c is not None} == {c: [t] for c, t in want.items()}
    # Each row without a conversation stands alone.
    assert sorted(read[None]) == [[(("assistant", "b"), True)], [(("user", "a"), False)]]
    assert chat.format_conversations(table.limit(0)).collect() == []


# The kinds of secrets that are always reported: pattern, group that counts, and its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_secret_digests_match_a_plain_search(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    want = {}
    for r in jobs.load(spark, tables, "documents").select("doc_id", "text").collect():
        found = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (pattern, group, least)) in enumerate(KINDS.items())
            for m in re.finditer(pattern, r.text or "")
            if len(m[group]) >= least
        ]
        counts = tuple(sum(f[1] == i for f in found) for i in range(3))
        want[r.doc_id] = (*counts, hashlib.sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest())
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in jobs.secret_spans(spark, tables).collect()}
    assert got == want


def test_toxicity_finds_labelled_documents_it_has_not_seen(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in jobs.load(spark, tables, "labels").collect()}
    rows = [r for r in jobs.toxicity_scores(spark, tables).collect() if r.held_out and toxic.get(r.doc_id) is not None]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    hits = sum(r.predicted and toxic[r.doc_id] for r in rows)
    assert hits >= 0.9 * sum(toxic[r.doc_id] for r in rows)
    assert hits >= 0.9 * sum(r.predicted for r in rows)
