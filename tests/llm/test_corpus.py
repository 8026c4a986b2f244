"""Mixing, chat, URLs, surrogates, classifiers and vector search on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from marketlift.llm import chat, line_quality, mixing, surrogates, toxicity, url_rules, vectors


def test_every_place_is_within_one_block_of_its_share():
    counts = {1: 500, 2: 300, 3: 199, 4: 1}
    places = mixing.schedule_round(counts)
    assert sorted(p for source in places.values() for p in source) == list(range(1000))
    for source, count in counts.items():
        given = np.searchsorted(places[source], np.arange(1000), side="right")
        assert np.abs(given - count * np.arange(1, 1001) / 1000).max() < 1


def test_mixing_gives_every_row_one_place(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}") for i in range(2000)] + [(5, None), (5, None), (None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    got = mixing.mixed_positions(docs, weights={"big": 1.0, "s0": 1.0, "s3": 2.0}).select("row.source", "position").collect()
    assert sorted(r.position for r in got) == list(range(len(rows)))
    first = [r.source for r in sorted(got, key=lambda r: r.position)][:80]
    assert abs(first.count("big") - 20) <= 1 and abs(first.count("s3") - 40) <= 1
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_stored_order_is_known_after_reading(spark, tmp_path):
    # Later files are larger, so a reader that takes large files first turns the order round.
    rows = spark.range(4000).select("id", F.expr("repeat(uuid(), cast(id div 500 as int))").alias("text"))
    rows.repartitionByRange(8, "id").sortWithinPartitions("id").write.parquet(str(tmp_path / "sorted"))
    got = corpus_pipeline.with_position(spark.read.parquet(str(tmp_path / "sorted")))
    assert got.columns == ["id", "text", "position"]
    assert got.count() == 4000 and got.where("id <> position").isEmpty()


def test_stored_columns_may_have_any_name(spark, tmp_path):
    names = ["file", "in_file", "start", "row", "position"]
    spark.range(10).select(*[F.col("id").alias(n) for n in names]).write.parquet(str(tmp_path / "named"))
    got = corpus_pipeline.with_position(spark.read.parquet(str(tmp_path / "named")))
    assert got.columns == names and got.where("start = file and row = in_file").count() == 10
    assert sorted(r.position for r in got.collect()) == list(range(10))


def test_chat_text_reads_back_exactly(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 1, "assistant", "<|end|> <\\|x"), (1, 0, "user", "<|turn|>a<"), (2, 0, None, None), (None, 0, "assistant", "é\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_messages(rows.withColumn("parts", chat.text_part(F.col("text"))))
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    digest = lambda text: chat.hashlib.sha256(text.encode()).hexdigest()
    assert back[1].turns_sha256 == digest("user\n<|turn|>a<\nassistant\n<|end|> <\\|x\n")
    assert (back[1].n_turns, back[1].loss_chars, back[1].loss_sha256) == (2, 12, digest("<|end|> <\\|x"))
    assert back[2].turns_sha256 == digest("\n\n") and back[None].loss_chars == 2


def test_long_messages_stay_whole(spark):
    # A made-up turn of 21 million characters.
    rows = spark.range(1).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"),
                                 chat.text_part(F.repeat(F.lit("a"), F.lit(21_000_000))).alias("parts"))
    formatted = chat.format_messages(rows).select(F.length("formatted")).first()[0]
    assert formatted == 21_000_000 + len(chat.TURN + "user" + chat.BODY + chat.END)


def test_attachments_become_placeholders_in_order():
    part = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    done = chat.format_message("user", [part | {"kind": "text", "text": "see"}, part | {"kind": "image", "ref": "a.png", "width": 28, "height": 15},
                                        part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}, part | {"kind": "document", "ref": "c", "pages": 3}])
    assert done.text.endswith("see<|image|><|audio|><|document|><|end|>")
    assert [(a["ref"], a["tokens"]) for a in done.attachments] == [("a.png", 4), ("b.wav", 50), ("c", 3072)]


def test_url_rules(spark):
    rules = (url_rules.site_rule("block", "net"), url_rules.site_rule("allow", "example.net", "/en/"), *url_rules.UNWANTED)
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://NET": ("net", "", None, "allow"),
            "http://a.b.Net/X?y": ("a.b.net", "/X", "net/", "block"), "http://xnet/": ("xnet", "/", None, "allow"),
            "ftp://example.net/en/#z": ("example.net", "/en/", "example.net/en/", "allow"),
            "https://m.casino-win.org/a": ("m.casino-win.org", "/a", "casino site", "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_surrogates_keep_format_and_identity(spark):
    # Made-up persons, numbers and keys.
    first = "Ask Mr. John Smith, john.s@mail.test.com or +1 (017) 555-7713; Frau Weber, 10.1.2.3, card 4111 1111 1111 1111."
    second = "Mr. John Smith wrote: key 0cf1bbc67ab39b2ddebadc0cf1bbc67ab39b2dde, version 4.0 of 2024-01-02."
    docs = spark.createDataFrame([(1, first, "a"), (2, second, "a"), (3, None, "a"), (4, "", None), (1, first, "a")],
                                 "doc_id long, text string, entity string")
    got = surrogates.replace_entities(docs, "key").collect()
    texts = {r.doc_id: r.text for r in got}
    assert len(got) == 5 and texts[3] is None and texts[4] == ""
    shape = (r"Ask (Mr\. \w+ \w+), \w{4}\.\w@\w{4}\.example or \+1 \(\d{3}\) \d{3}-\d{4}; Frau \w+, 2[45]\d\.\d+\.\d+\.\d+, "
             r"card \d{4} \d{4} \d{4} \d{4}\.")
    person = re.fullmatch(shape, texts[1])[1]
    assert "Smith" not in person and texts[2].startswith(person + " wrote")
    assert texts[2].endswith(", version 4.0 of 2024-01-02.") and "0cf1bbc" not in texts[2]


def test_all_forms_of_personal_data_are_found(spark):
    # Made-up persons and numbers.
    forms = ["+44 20 7946 0958", "+49 30 1234567", "+49 (0)30 1234567", "+33 1 23 45 67 89", "+34 612 345 678", "+15551234567", "0049 30 1234567",
             "020 7946 0958", "612 34 56 78", "5552345678", "2001:db8:0:0:8:800:200c:417a", "fe80::1ff:fe23:4567:890a", "3782 822463 10005"]
    persons = ["Mr J. Smith", "Dr Anna Smith", "Mr John Paul Jones", "Prof. Dr. Weber", "Señora María de la Cruz", "M. Dupont", "Ms O'Neil"]
    plain = ["on 01.02.2024 10:30 at 2024-01-02 10:30:00", "0.0123456789 of 12,345,678", "id 01234567-8912-4abc-8def-0123456789ab", "std::abs and 10:30:45"]
    docs = spark.createDataFrame([(i, f"ask {t}, then go") for i, t in enumerate(forms + persons + plain)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    for i, form in enumerate(forms):
        rest = got[i].removeprefix("ask ").removesuffix(", then go")
        assert rest != form and (":" in form or re.sub(r"\d", "9", rest) == re.sub(r"\d", "9", form)), (form, rest)
        assert ":" in form or sum(a == b for a, b in zip(form[4:], rest[4:]) if a.isdigit()) < 6, (form, rest)
    for i, person in enumerate(persons, len(forms)):
        assert not re.search(r"J\.|Smith|Anna|John|Paul|Jones|Weber|María|Cruz|Dupont|Neil", got[i]), (person, got[i])
    assert [got[i] for i in range(len(forms + persons), len(got))] == [f"ask {t}, then go" for t in plain]


def test_every_mention_of_an_entity_has_one_surrogate(spark):
    # Made-up persons and numbers.
    text = ("Mrs Anna Smith|Mrs. Smith|Anna Smith|Smith|A. Smith|+1 (555) 123-4567|555-123-4567|Anna@x.com|anna@x.com|"
            "4111 1111 1111 1111|4111111111111111|2001:db8::1|2001:0DB8:0:0:0:0:0:1|The Smithsonian")
    docs = spark.createDataFrame([(1, text), (2, "Mr Smith|Smith"), (3, "Smith")], "doc_id long, text string")
    got = {r.doc_id: r.text.split("|") for r in surrogates.replace_entities(docs, "key").collect()}
    full, short, untitled, family, initial, phone, local, mail, lower, card, joined, brief, whole, other = got[1]
    _, first, last = full.split(" ")
    assert (short, untitled, family, initial) == (f"Mrs. {last}", f"{first} {last}", last, f"{first[0]}. {last}")
    assert phone == f"+1 ({local[:3]}) {local[4:]}" and mail.lower() == lower and mail[0].isupper()
    assert card.replace(" ", "") == joined and brief == whole and other == "The Smithsonian"
    assert got[2] == [f"Mr {last}", last] and got[3] == ["Smith"]


def test_taken_surrogates_are_drawn_anew(spark):
    numbers = [f"{i}.{j}.7.7" for i in range(1, 250) for j in range(12)]
    key = "k"
    taken = spark.range(1).select(surrogates.surrogate(F.lit(numbers[0]), key, F.lit(0))).first()[0]
    docs = spark.createDataFrame([(i, f"from {n} on") for i, n in enumerate(numbers + [taken])], "doc_id long, text string")
    new = [r.text for r in surrogates.replace_entities(docs, key).collect()]
    assert len(set(new)) == len(new) and f"from {taken} on" not in new


def labelled(spark, good, bad):
    rows = [(i, (good if i % 2 else bad)(random.Random(i)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")


def accuracy(docs, labels, score):
    rows = docs.select("doc_id", score.alias("score")).join(labels.where("doc_id >= 200"), "doc_id").collect()
    assert len(rows) == 200
    return np.mean([(r.score >= 0.5) == (r.label == 1) for r in rows])


def test_line_quality_on_held_out_documents(spark):
    words = "the of and river bridge old wide built spring year stone".split()
    good = lambda r: "\n".join(" ".join(r.choices(words, k=9)) for _ in range(5))
    bad = lambda r: good(r) + "\n" + "\n".join("### ".join(r.choices(words, k=9)) for _ in range(12))
    docs, labels = labelled(spark, good, bad)
    chain = line_quality.train(docs, labels, F.col("doc_id") < 200, "label")
    assert accuracy(docs, labels, line_quality.score(chain, F.col("text"))) > 0.95
    assert all(0 <= r[0] <= 1 for r in docs.select(line_quality.score(chain, F.col("text"))).collect())


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    chain = line_quality.LineChain(np.array([1.0]), rng.normal(size=(2, 2)), 0.5)
    scores, total = rng.normal(size=(5, 1)), np.zeros(6)
    for labels in np.ndindex(2, 2, 2, 2, 2):
        weight = np.exp(sum(scores[i, 0] * k for i, k in enumerate(labels)) + sum(chain.steps[a, b] for a, b in zip(labels, labels[1:])))
        total += weight * np.array([*labels, 1])
    assert np.allclose(chain.marginals(scores), total[:5] / total[5])


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults, also with look-alike signs.
    words = "the of and river bridge old wide built spring year stone".split()
    clean = lambda r: " ".join(r.choices(words, k=60))
    toxic = lambda r: clean(r) + " " + r.choice(["grumblehead", "Grumbl3head!", "snotface", "sn0tfасе"]) + " " + clean(r)
    docs, labels = labelled(spark, toxic, clean)
    model = toxicity.train(docs, labels, F.col("doc_id") < 200, "label")
    assert accuracy(docs, labels, toxicity.score(model, F.col("text"))) > 0.95
    assert model.score(None) < 0.5


def test_exception_phrases_cover_their_words():
    model = toxicity.ToxicityModel({" trash": 4.0, " trash can": 0.0}, np.array([-2.0, 5.0, 0, 0]))
    assert model.score("You tr4sh") > 0.5 > model.score("the trash can")


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 12)).astype("float32").tolist()
    points[7] = points[9] = points[20]
    rows = list(enumerate(points)) + [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12), (None, points[1])]
    got = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    table = np.array(points)
    want = {(q, rank, int(i)) for q in range(0, 300, 20) for rank, i in
            enumerate([i for i in np.lexsort((np.arange(300), -np.round(table @ table[q], 9))) if i != q][:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got.collect()} == want


def test_pipeline_on_odd_rows(spark, odd):
    done = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "text", "lang", "source", "n_chars", "token_ids"} <= set(done.columns)
    assert 0 < done.count() < 1000
    assert sorted(r.position for r in done.select("position").collect()) == list(range(done.count()))


def test_neighbouring_entries_both_count():
    # Made-up insults: whole words side by side, one of them inside a harmless phrase.
    model = toxicity.ToxicityModel({" idiot ": 3.0, " stupid ": 4.0, " clown": 5.0, toxicity.fold("clown fish"): 0.0})
    weights = [model.measures(t)[2] * 10 for t in ("you idiot stupid  clown", "Idiot,stupid", "a clown fish", " st​up1d idiot!", "idiotic")]
    assert weights == [12.0, 7.0, 0.0, 7.0, 0.0]
