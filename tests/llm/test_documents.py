"""Document operators against plain Python, on small made-up texts with odd rows among them."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from clickflow.llm import contamination, language_model, minhash, mixing, quality, repeats, secrets, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: near copies, repeated passages, nulls, blanks and non-ASCII words."""
    draw = random.Random(3)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(60)]
    texts = [None, "", "  \n\t ", "one", "One two three", "x" * 3000]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.randint(5, 120))]
        texts += [" ".join(base), " ".join(base), " ".join(base[:3] + ["Changed"] + base[4:]), "\n".join([" ".join(base[:9])] * 3)]
    return [(i, t, None, ["b", "a", None][i % 3], "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = [x.lower() for x in split(text)]
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, words=4).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_with_text_and_null_ids(docs):
    numbered = minhash.near_duplicates(docs.where("doc_id >= 10"), words=4).collect()  # ids of two digits sort alike as text
    named = minhash.near_duplicates(docs.where("doc_id >= 10").withColumn("doc_id", F.concat(F.when(F.col("doc_id") < 100, "a").otherwise("b"), "doc_id")), words=4)
    assert sorted((int(r.doc_id[1:]), int(r.component_id[1:]), r.kept) for r in named.collect()) == sorted((r.doc_id, r.component_id, r.kept) for r in numbered)
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 4 != 2, F.col("doc_id")))
    assert all(r.kept is not None and r.component_id is not None for r in minhash.near_duplicates(unnamed, words=4).collect())
    left = minhash.first_of_each_group(unnamed, words=4)
    assert left.where("text is not null").select("text").distinct().count() <= docs.select("text").distinct().count()
    assert left.columns == docs.columns


@pytest.mark.parametrize("length", [32, 45])
def test_repeated_strings_match_all_windows(docs, rows, length):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    starts = collections.Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    expected = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if starts[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        left = bytes(c for c, g in zip(t, gone) if not g)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        expected[i] = (len(t), sum(gone), runs, hashlib.sha256(left).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.without_repeats(docs, length).collect()}
    assert found == expected


def test_quality_counts_match_plain_python(docs, rows):
    for r in quality.with_counts(docs).collect():
        w = split(r.text)
        windows = collections.Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_quality_verdict_does_not_depend_on_the_order(docs):
    kept = {r.doc_id for r in quality.passing(docs).collect()}
    assert {r.doc_id for r in quality.judged(docs).collect() if r.rejected_by is None} == kept
    count = lambda name: quality.COUNTS[name](F.col("text"), quality.words(F.col("text")))
    for order in (list(quality.RULES), list(reversed(quality.RULES))):
        assert {r.doc_id for r in docs.where(quality.verdict(order, count).isNull()).collect()} == kept


def test_further_quality_rules(spark):
    prose = "the quick brown fox jumps over the lazy dog and then sleeps under an old tree until the sun goes down again"
    texts = {"few_letters": " ".join(str(12345 + i) for i in range(40)), "cut_lines": f"{prose}...\nmore of it \u2026 \nend",
             "bullet_list": "\n".join(f"- item {w} of many" for w in prose.split()), None: f"{prose}\n- one\n- two ... three"}
    found = quality.judged(spark.createDataFrame([(k, t) for k, t in texts.items()], "rule string, text string")).collect()
    assert {r.rule: r.rejected_by for r in found} == {k: k for k in texts}


def test_benchmark_passages(spark, docs, rows, monkeypatch):
    items = [(1, rows[6][1]), (2, "one"), (3, None), (None, rows[10][1])]
    bare = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = {}
    for i, text, *_ in rows:
        w, covered, found = bare(text), set(), set()
        for item, passage in items:
            p = bare(passage)
            n = min(10, len(p))
            runs = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if p else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in runs:
                    covered |= set(range(k, k + n))
                    found |= {str(item)} if item else set()
        expected[i] = (len(w), len(covered), sorted(found))
    hits = contamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in hits.withColumn("n_hit", contamination.words_covered(F.col("spans"))).collect()}
    assert got == expected
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 0)
    shuffled = contamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in shuffled.withColumn("n_hit", contamination.words_covered(F.col("spans"))).collect()} == expected


@pytest.mark.parametrize("kind", ["long", "string"])
def test_texts_without_an_id_are_judged_one_by_one(spark, kind):
    draw = random.Random(5)
    passage, other, clean = (" ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(30)) for _ in range(3))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(None, f"{passage} {other}"), (None, clean), (None, None), (None, f"end {other}")], f"doc_id {kind}, text string")
    hits = contamination.benchmark_hits(docs, benchmark).collect()
    assert sorted((r.n_words, len(r.spans) > 0) for r in hits) == [(0, False), (30, False), (31, False), (60, True)]
    assert {r.text for r in contamination.without_benchmark(docs, benchmark).collect()} == {clean, None, f"end {other}"}
    left = {bytes(r.kept_bytes or b"").decode().strip() for r in repeats.without_repeats(docs, 100).collect()}
    assert left == {passage, clean, "", "end"}


def test_mixture_reaches_targets(docs, rows):
    clashing = {c: F.lit("mine") for c in ("draw_key", "source_size", "copies", "of")}
    mixed = mixing.mixture(docs.withColumns(clashing))
    assert sorted(set(mixed.columns)) == sorted(mixed.columns) and mixed.select("of", "draw_key").distinct().collect() == [("mine", "mine")]
    taken = mixed.collect()
    assert len(taken) == len(rows)
    by_source = collections.defaultdict(list)
    for r in taken:
        assert r.size == len(split(r.text)) and r.taken <= 3 * r.size
        by_source[r.source].append(r)
    total = sum(r.size for r in taken)
    assert sum(x[0].target for x in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)


def test_language_model_counts(docs, rows):
    training = F.col("doc_id") % 4 != 0
    tokens = {i: [x.encode().lower() for x in split(t)] + [None] for i, t, *_ in rows}
    counts = collections.Counter(w for i, t in tokens.items() if i % 4 for w in t)
    for r in language_model.language_scores(docs, training).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]), sum(counts.values()))
        assert r.score < 0


def test_toxic_texts_score_higher(spark):
    """Ordinary words and one marked word, made up for the test."""
    draw = random.Random(1)
    words = [f"v{i}" for i in range(200)]
    texts = [" ".join(draw.choice(words) for _ in range(40)) + (" vile " + draw.choice(words) if i % 3 == 0 else "") for i in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 == 0) for i in range(1200, 1500)]
    assert sum(right) > 0.97 * len(right)
    assert 0 <= scores[9000] < 0.5


def test_secrets_are_confirmed_by_structure():
    """The credentials are made up for the test."""
    import base64
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"made up"}', b"not a real signature"))
    assert secrets.find_secrets(f"é {token}") == [("signed_token", 2, 2 + len(token))]
    assert secrets.find_secrets(token.replace("eyJ", "abc")) == []
    assert secrets.find_secrets(f"my-session.{token}") == [("signed_token", 11, 11 + len(token))]
    key = b"\x30\x29\x02\x01\x01\x04\x20" + bytes(range(32)) + b"\xa0\x02\x05\x00"
    assert secrets.is_private_key(key) and not secrets.is_private_key(key[:-1])
    assert secrets.find_secrets("secret=token:abcdefgh") == []
    assert secrets.redact("password: hunter22 and more") == "[secret] and more"
    assert secrets.redact(None) is None


def test_private_keys_are_found_in_usual_forms():
    """The keys are made up for the test."""
    import base64
    import json
    import textwrap
    octets = bytes(range(7, 207))
    inner = b"\x30\x81\xcb\x04\x81\xc8" + octets
    body = b"\x02\x01\x00\x30\x0d\x06\x09" + bytes(9) + b"\x05\x00\x04\x81\xce" + inner
    key = b"\x30\x81" + bytes([len(body)]) + body
    assert secrets.is_private_key(key)
    code = base64.b64encode(key).decode()
    lines = "\n".join(textwrap.wrap(code, 64))
    pem = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
    whole = base64.b64encode(pem.encode()).decode()
    bare = code.rstrip("=")
    escaped = json.dumps(lines)[1:-1]
    forms = {
        "plain": (pem, lines), "escaped": (json.dumps({"private_key": pem}), escaped), "escaped twice": (json.dumps(json.dumps(pem)), json.dumps(escaped)[1:-1]),
        "indented": (textwrap.indent(pem, "    "), lines.replace("\n", "\n    ")), "windows": (pem.replace("\n", "\r\n"), lines.replace("\n", "\r\n")),
        "whole file": (f"key-data: {whole}\nuser: a", whole), "whole file in lines": ("\n".join(textwrap.wrap(whole, 76)) + "\n", "\n".join(textwrap.wrap(whole, 76))),
        "word below": (f"{bare}\nNext line", bare), "word above": (f"{'x' * 45}\n{bare}\nNext line", bare), "upper-case hex": (f"key {key.hex().upper()}.", key.hex().upper()),
        "hex": (key.hex(), key.hex()),
    }
    for name, (text, secret) in forms.items():
        assert [text[a:b].rstrip("=") for kind, a, b in secrets.find_secrets(text) if kind == "private_key"] == [secret.rstrip("=")], name
        assert secret.rstrip("=") not in secrets.redact(text), name
    assert secrets.encoded_keys(code[:-8]) == secrets.encoded_keys(base64.b64encode(key + b"more").decode()) == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [minhash.near_duplicates(empty), repeats.without_repeats(empty), quality.passing(empty), secrets.secret_spans(empty),
               contamination.benchmark_hits(empty, benchmark), mixing.mixture(empty), toxicity.score(empty, toxicity.fit(empty, labels)),
               language_model.language_scores(empty, F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
