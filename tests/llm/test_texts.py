"""Quality rules, near-duplicates and encoding against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from marketlift.llm import bpe, golay, quality_rules, queries, simhash

DOCS = "doc_id long, text string, source string, id string, words string"
CLEAN = "The river is wide and the old bridge was built by hand in the spring of that year. "


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "of", "Tree", "é", "漢字", "#", "a|b", "x y", "run", "Run"]
    odd = [None, "", " \t\n", "one", "one two", "a b a b a b", "same line\nsame line\n\nsame line", "x " * 5000]
    near = [CLEAN * 8, CLEAN * 8, CLEAN * 8 + "end", CLEAN.upper() * 8, CLEAN * 7 + "* # $ " * 60]
    made = [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randrange(3, 120))) for _ in range(60)]
    return odd + near + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like internal ones must not disturb, and a repeated row and a null id stay.
    rows = [(i, t, "s", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, CLEAN, None, None, None)], DOCS)


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_rule_counts_equal_brute_force(docs):
    given = sorted((str(r.doc_id), counted(r.text)) for r in docs.collect())
    got = quality_rules.judge(docs).collect()
    assert sorted((str(r.doc_id), (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words))
                  for r in got) == given
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(1)
    prose = " ".join(rng.choice("the of and river bridge old wide built spring year stone".split()) + str(i % 9)
                     if i % 3 else "the" for i in range(90))
    junk = " ".join(f"tree{i}###" for i in range(90))
    docs = spark.createDataFrame([(1, prose), (2, junk), (3, None)], "doc_id long, text string")
    kept = quality_rules.keep_good(docs)
    assert [r.doc_id for r in kept.collect()] == [1]
    assert kept.columns == docs.columns


def test_near_words_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 3000)
    flips = np.array([(1 << int(a)) | (1 << int(b)) for a, b in rng.integers(0, 23, (3000, 2))])
    for a, b in zip(golay.codeword_indices(words), golay.codeword_indices(words ^ flips)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints: list[int]) -> dict[int, int]:
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(docs, texts):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group, smallest = groups_by_hand(prints), {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            smallest[group[p]] = min(r.doc_id, smallest.get(group[p], r.doc_id))
    want = sorted((str(r.doc_id), f"{p:016x}", smallest.get(group[p])) for r, p in zip(rows, prints))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group.values()))


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(5)
    prints = {0x0123456789ABCDEF}
    while len(prints) < 120:  # a long trail of fingerprints, each one or two bits from another
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(40)))
    prints |= {rng.getrandbits(63) for _ in range(50)}
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    for crowded in (2, 1000):
        found = {r.node: r.component for r in simhash.connected_components(simhash.links(frame, crowded)).collect()}
        want = groups_by_hand(sorted(prints))
        assert {p: found.get(p, p) for p in prints} == want


@pytest.fixture(scope="module")
def reference() -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY), "rb") as file:
        return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(file.read()),
                                 special_tokens={})


def test_encoding_equals_reference_and_decodes(spark, docs, reference):
    rng = random.Random(2)
    hard = ["".join(rng.choices("abehinorst'  \n\té漢🙂019.,<|", k=300)) for _ in range(50)] + ["a" * 3000, "<|endoftext|>"]
    more = spark.createDataFrame([(i, t) for i, t in enumerate(hard, 1000)], "doc_id long, text string")
    codec = queries.tokenizer(spark)
    rows = docs.select("doc_id", "text").union(more).withColumn("ids", codec.encode(F.col("text")))
    rows = rows.withColumn("both", codec.round_trip(F.col("text")))
    for r in rows.withColumn("back", codec.decode(F.col("ids"))).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
        assert r.back == (r.text or "")
        assert r.both == (r.ids, r.back)


def test_streaming_decoder_waits_for_whole_characters(reference):
    vocabulary = [reference.decode_single_token_bytes(i) for i in range(reference.n_vocab)]
    stream, text = bpe.StreamDecoder(vocabulary), "漢字 🙂 é"
    parts = [stream.push([i]) for i in reference.encode_ordinary(text)]
    assert "".join(parts) + stream.finish() == text
    assert "�" not in "".join(parts)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert quality_rules.judge(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_first(empty).count() == 0


def test_stop_words_are_asked_for_only_where_there_is_a_list(spark):
    # Made-up sentences: Russian without a listed word, and the same under other language tags.
    text = " ".join(f"слово{i} пример{i}" for i in range(40))
    rows = [(1, text, "ru"), (2, text, "de-AT"), (3, text, None), (4, text, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == {1: True, 2: False, 3: False, 4: True}
    assert not quality_rules.judge(docs.where("doc_id = 1").drop("lang")).first().kept
