"""Operators on documents, against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvid.llm import (
    jobs,
    language,
    mixing,
    near_duplicates,
    packing,
    secret_scan,
    sharding,
    spotsigs,
    token_files,
    tokens,
)
from corvid.llm.bagminhash import signatures
from corvid.llm.grammar import Grammar, compress
from corvid.llm.tokens import Encoder, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"

# Odd texts: runs of white space, control characters, marks of tokenizers, no letters.
ODD = [None, "", " ", "a", "a  b\n\n c", "x\0y z", "İ  ß\n", "<|endoftext|> hi", "12 34 !?", "the " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else f"s{i}", "x", "y") for i, t in enumerate(ODD)]
    rows += [rows[3], rows[3], (None, "a b c", "en", "s", "x", "y"), (3, "another text", None, None, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name, tables, spark):
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    tokenizer.encode_special_tokens = True
    texts = ODD + [r[0] for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").limit(40).collect()]
    ids, lengths = Encoder(tokenizer_json(name)).encode(texts, end=2)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("shards", [1, 24, 25, 30])
def test_shards_number_their_rows_and_grow_into_the_new_shard_only(spark, odd, none, shards):
    wide = spark.range(5000).selectExpr("id doc_id", "'t' text")
    tree = sharding.even_tree(shards)
    grown = sharding.with_new_shard(tree)
    for docs in (wide, odd, none):
        rows = sharding.assign_shards(docs, tree, grown).collect()
        assert len(rows) == docs.count()
        for shard in {r.shard for r in rows}:
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
        assert {r.grown_shard for r in rows if r.grown_shard != r.shard} <= {shards}
        if docs is wide:
            sizes = Counter(r.shard for r in rows)
            assert len(sizes) == shards and max(sizes.values()) < 1.5 * 5000 / shards
            assert 0.5 < sum(r.grown_shard == shards for r in rows) * (shards + 1) / 5000 < 1.5


def test_heavier_shard_only_gains_from_outside_its_rack(spark):
    key = F.col("id")
    before, after = [[[1, 1], [1, 1]], [[1, 1]]], [[[1, 1], [1, 1]], [[1, 3]]]
    moved = (
        spark.range(4000)
        .select(sharding.shard_of(key, before).alias("a"), sharding.shard_of(key, after).alias("b"))
        .where("a != b")
        .collect()
    )
    assert moved and all(r.b in (4, 5) for r in moved)


def test_mixture_meets_its_targets(spark, odd, none):
    docs = spark.range(3000).selectExpr("id doc_id", "concat('s', id % 7 % 5) source", "id % 50 size")
    rows = mixing.mix(docs, block_words=256).collect()
    taken, target = Counter(), {}
    for r in rows:
        words = sum(v.words for v in r.visits)
        assert words <= 2 * r.row["size"]
        taken[r.row.source] += words
        target[r.row.source] = r.target
    assert len(rows) == 3000 and all(abs(taken[s] - target[s]) <= 1 for s in target)
    sized = odd.drop("size").withColumn("size", mixing.word_count(F.col("text")))
    assert mixing.mix(sized).count() == odd.count()
    documents = mixing.mixed_documents(mixing.mix(sized), odd.columns).collect()
    assert documents and all(r.text for r in documents)
    assert mixing.mix(none.drop("size").withColumn("size", F.lit(1).cast("long"))).count() == 0


def test_slots_hold_sources_near_their_weights_throughout(spark):
    sources = [mixing.Source(i, str(i), 10**6, t, 1000) for i, t in enumerate((500_000.0, 300_000.0, 200_000.0))]
    order = [r.number for r in mixing.schedule(spark, sources).orderBy("slot").collect()]
    for end in range(100, 1001, 100):
        assert abs(order[:end].count(0) - end / 2) <= 5


def test_closest_fill_equals_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        items = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        room = draw.randint(1, 90)
        sums = {0}
        for i in items:
            sums |= {s + i for s in sums if s + i <= room}
        fill = packing.closest_fill(dict(Counter(items)), room)
        assert sum(n * c for n, c in fill.items()) == max(sums)
        assert all(c <= items.count(n) for n, c in fill.items())


def test_packing_places_every_id_once(odd, none):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    rows = packing.pack(odd, tokenizer, length=64, with_ids=True).collect()
    by_sequence = {}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    ids, _ = Encoder(tokenizer).encode([r.text for r in odd.collect()], 2)
    assert sum(r.length for r in rows) == len(ids)
    assert packing.pack(none, tokenizer).count() == 0


def test_grammar_round_trip_and_random_access():
    random_ids = np.random.default_rng(0).integers(0, 20, 5000)
    for ids in (random_ids, np.zeros(999, int), np.array([7]), np.array([], int), np.tile([1, 2, 3], 400)):
        grammar = Grammar.from_bytes(compress(ids).to_bytes())
        assert grammar.expand(grammar.symbols).tolist() == ids.tolist()
        for start, length in ((0, 5), (100, 250), (len(ids) - 1, 1)):
            if 0 <= start and start + length <= len(ids):
                assert grammar.read(start, length).tolist() == ids[start : start + length].tolist()


def test_token_files_read_back_in_document_order(spark, odd, none, scratch):
    tokenizer, path = tokenizer_json("byte_bpe_50k.json"), scratch("tokens")
    token_files.write_token_files(odd, path, tokenizer, shard_ids=100)
    rows = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    last = next(r for r in rows if r.doc_id == 9)
    assert token_files.read_span(spark, path, 9, 10, 20) == last.ids[10:30]
    empty = scratch("tokens")
    token_files.write_token_files(none, empty, tokenizer)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_languages_are_told_on_held_out_documents(spark, tables, odd, none):
    found = jobs.identify_languages(spark, os.path.join(os.path.dirname(tables), "sf0.01"))
    docs = spark.read.parquet(os.path.join(os.path.dirname(tables), "sf0.01", "documents.parquet"))
    both = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert both.where("lang = lang_pred").count() >= 0.97 * both.count()
    model = language.train([("the cat is here", "en"), ("der hund ist da", "de")] * 10)
    rows = language.identify(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= r.lang_score <= 1 for r in rows)
    assert all(r.lang_pred == "und" and not r.lang_accepted for r in rows if not r.text or r.text == "12 34 !?")
    assert language.identify(none, model).count() == 0


def test_signatures_estimate_weighted_jaccard():
    draw = np.random.default_rng(3)
    a, b = draw.integers(0, 9, 300), draw.integers(0, 9, 300)
    elements = draw.integers(0, 2**63, 300).astype(np.uint64)
    owner = np.repeat([0, 1], 300)
    weight = np.concatenate([a, b])
    used = weight > 0
    found = signatures(owner[used], np.tile(elements, 2)[used], weight[used], 2, 4000)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - exact) < 0.04


def test_near_duplicates_equal_brute_force(spark, odd, none):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(3, 120))) for _ in range(60)]
    for i in range(40):  # copies with a word or two changed, and chains of them
        copy = texts[draw.randrange(len(texts)) if i % 2 else 0].split()
        copy[draw.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    texts += texts[:5]
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) or Counter([t]) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = near_duplicates.near_duplicate_classes(docs)
    assert {r.doc_id: r.class_id for r in classes.collect()} == dict(enumerate(root))
    kept = near_duplicates.keep_first(docs, classes)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    odd_classes = near_duplicates.near_duplicate_classes(odd)
    assert odd_classes.count() == odd.count()
    assert near_duplicates.keep_first(odd, odd_classes).count() == len({" ".join((t or "").lower().split()) for t in [*ODD, "a b c", "another text"]})
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_edited_texts_and_fingerprints(spark, odd, none):
    texts = ["The cat sat on the old mat by a red door", "", "ü" * 7, None, "is it of any use to us now"]
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in spotsigs.edited_likeness(docs).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        half, after = len(text) // 2, plain[(i + 1) % len(plain)]
        edited = text[: len(text) - half] + after[:half]
        row = rows[10 * i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
    assert rows[10].fingerprint == rows[30].fingerprint and rows[10].near_next < 1
    assert spotsigs.edited_likeness(odd).count() == odd.count()
    assert spotsigs.edited_likeness(none).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_documents_equal_brute_force(spark, odd, none, threshold):
    draw = random.Random(3)
    words = [*(f"w{i}" for i in range(300)), *["the", "of", "a"] * 40]
    texts = [" ".join(draw.choices(words, k=draw.randint(3, 200))) for _ in range(40)]
    for i in range(60):  # copies with a few words changed or the end cut off
        copy = texts[draw.randrange(len(texts)) if i % 2 else 0].split()
        copy[draw.randrange(len(copy))] = "new"
        texts.append(" ".join(copy[: len(copy) - draw.randrange(1 + len(copy) // 3)]))
    texts += [*texts[:5], texts[0], "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = {r.doc_id: frozenset(r.s) for r in docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()}
    first = {}
    for i, s in sorted(sets.items()):
        first.setdefault(s, i)
    expected = {(first[s], i): 1.0 for i, s in sets.items() if i != first[s]}
    for a, i in first.items():
        expected |= {(i, j): len(a & b) / len(a | b) for b, j in first.items() if i < j and len(a & b) / len(a | b) >= threshold}
    found = [tuple(r) for r in spotsigs.similar_documents(docs, threshold).collect()]
    assert {(i, j): likeness for i, j, likeness in found} == expected and len(found) == len(expected) > 6
    assert spotsigs.similar_documents(odd, threshold).count() > 0
    assert spotsigs.similar_documents(none, threshold).count() == 0


def test_secrets_are_found_and_masked(spark, tables, odd, none):
    source = spark.read.parquet(f"{tables}/documents.parquet")
    model = jobs.train_secret_model(source)
    secret = hashlib.sha1(b"made up for this test").hexdigest()
    rows = [
        (1, f'Then he wrote token = "{secret}" on it. Again: {secret}.'),
        (2, "Call 4844508665317339 or see commit 12 of report-2021-final-draft today."),
        (2, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs, model)
    assert sorted((r.doc_id, r.start, r.value) for r in found.collect()) == [(1, 23, secret), (1, 79, secret)]
    masked = {r.text for r in secret_scan.redact(docs, found).collect()}
    assert masked == {rows[0][1].replace(secret, "<secret>"), rows[1][1], None}
    assert secret_scan.redact(odd, secret_scan.find_secrets(odd, model)).count() == odd.count()
    assert secret_scan.find_secrets(none, model).count() == 0


def test_words_before_a_look_alike_mark_it_as_harmless(spark, tables):
    # Order numbers and the like, made up for this test.
    mixed = ["aB3xK9mQ2pLr7TzW", "Zt7Qw2LmX9cVb4Nk", "q8RfT3yHj6UpLs1D", "M4nBv7CxZ2aSd9Fg"]
    leads = ["See commit ", "He sent order ", "It is version ", "They read file "]
    before = spark.createDataFrame([(b, mixed[0], "") for b in [*leads, "a token "]], "before string, value string, after string")
    features = [r.features.toArray() for r in secret_scan._features(before, ["the"]).collect()]
    assert [f[-2] for f in features] == [1, 1, 1, 1, 0]
    model = jobs.train_secret_model(spark.read.parquet(f"{tables}/documents.parquet"))
    rows = [(i, f"In the morning {lead.lower()}{value} and went home.") for i, (lead, value) in enumerate((a, b) for a in leads for b in mixed)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model, chance=0)
    chances = {r.doc_id: r.probability for r in found.collect()}
    assert len(chances) == len(rows) and max(chances.values()) < 0.5, chances


def test_known_words_come_from_all_documents(spark):
    words = ["".join(chr(97 + i // 10**n % 10) for n in range(4)) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert secret_scan.common_words(docs) == sorted(words)


def test_secrets_are_judged_in_every_place(spark, tables):
    model = jobs.train_secret_model(spark.read.parquet(f"{tables}/documents.parquet"))
    # Credentials made up for this test.
    secret, password = hashlib.sha1(b"made up, too").hexdigest(), "Xk9#vQ2!pL7z"
    texts = [
        f'é😀 See commit {secret} for it. Then he wrote token = "{secret}" on it.',
        f'In /home/{password}/notes he wrote password = "{password}" and left.',
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, model)
    starts = {(r.doc_id, r.start) for r in found.collect() if r.value in (secret, password)}
    assert starts == {(0, texts[0].index(secret)), (0, texts[0].rindex(secret)), (1, texts[1].rindex(password))}
    assert not any(s in r.text for r in secret_scan.redact(docs, found).collect() for s in (secret, password))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_encoded_together_give_the_ids_of_the_whole_text(name):
    # Texts made up for the test: separators inside words, marks, quotes and odd white space.
    texts = [
        "!x\n!y", "a\x01b \x01 c", "é ́x\ńy", "'s\n's don't it'S", " lead", "a  b", "\n\na",
        "<|endoftext|> a</s>\n<s>b", "\r\nfoo \r bar", "9 9\n9", "　a \x85b\x85 c", "", " ", None,
    ]
    tokenizer = Encoder(tokenizer_json(name))
    ids, sizes = tokenizer.encode(texts, 2)
    whole = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert sizes.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


def test_an_encoder_keeps_its_arrays_when_it_learns_a_few_words():
    tokenizer = Encoder(tokenizer_json("byte_bpe_50k.json"))
    tokenizer.encode([" ".join(f"made{i}" for i in range(2000))])
    kept = tokenizer.ids, tokenizer.first, tokenizer.count
    tokenizer.encode(["three other words"])
    assert all(a is b for a, b in zip(kept, (tokenizer.ids, tokenizer.first, tokenizer.count), strict=True))


def test_an_encoder_short_of_room_keeps_the_words_it_meets_again(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PARTS", 300)
    tokenizer = Encoder(tokenizer_json("byte_bpe_50k.json"))
    texts = [" ".join(f"made{i}" for i in range(280)), *["often  so", "it is often so"] * 3]
    texts += [" ".join(f"other{i}" for i in range(40)), "it is often so"]
    for text in texts:
        ids, _ = tokenizer.encode([text])
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(tokenizer.parts) < 150
    assert {" is", " often", " so"} <= set(tokenizer.parts)


@pytest.mark.parametrize("largest", [50_000, 70_000])
def test_grammars_give_back_all_ids_and_any_stretch(largest):
    ids = np.array([1, 2, 3, 4] * 50 + [largest] + [7, 7, 7] * 20 + list(range(300)), np.uint32)
    made = Grammar.from_bytes(compress(ids).to_bytes())
    assert len(made.rules) and made.expand(made.symbols).tolist() == ids.tolist()
    assert made.expand(made.symbols[:2]).tolist() == ids[: made.widths(made.symbols[:2]).sum()].tolist()
    assert made.read(190, 30).tolist() == ids[190:220].tolist()


def test_overlaps_match_counted_shingles():
    draw = random.Random(5)
    texts = ["", "a", "a b " * 9] + [" ".join(draw.choices("abc", k=n)) for n in range(5, 40)]

    def counted(text):
        words = text.split() + [""] * (5 - len(text.split()))
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    overlap = near_duplicates.Overlaps(5)
    overlap.learn({str(i).encode(): t for i, t in enumerate(texts)})
    for i, left in enumerate(texts):
        for j, right in enumerate(texts):
            a, b = counted(left), counted(right)
            expected = (a & b).total() / (a | b).total()
            assert overlap(str(i).encode(), str(j).encode()) == pytest.approx(expected)
