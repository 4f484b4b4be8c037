"""Language, toxicity and credential models on held-out made-up texts, and
shards."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinestat.llm import language, samples, secret_scan, sharding, toxicity

# Invented languages: words made of each one's syllables.
SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung zt ein pf".split()}


def text_in(name: str, draw: random.Random, words: int = 30) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark, documents):
    draw = random.Random(1)
    model = language.LanguageModel([(text_in(x, draw), x) for x in SYLLABLES for _ in range(20)])
    texts = [(text_in(x, draw), x) for x in SYLLABLES for _ in range(50)]
    assert sum(model.predict(t)[0] == x for t, x in texts) == len(texts)
    rows = documents.select("text", language.language_of(spark, F.col("text"), model).alias("r")).collect()
    assert all((r.r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert all(0 <= r.r.score <= 1 for r in rows)
    assert language.LanguageModel([]).predict("text") == ("und", 0.0)
    assert all(model.predict(text) == ("und", 0.0) for text in ["½ ²", "①", "ⅷ", "12 _ 3"])
    assert documents.where("false").select(language.language_of(spark, F.col("text"), model)).collect() == []


def test_words_parsed_together_are_cut_as_each_alone():
    draw = random.Random(2)
    model = language.LanguageModel([(text_in(x, draw), x) for x in SYLLABLES for _ in range(5)])
    words = ["".join(draw.choices("kalomischungé你", k=draw.choice([1, 2, 5, 9, 64, 65, 300]))) for _ in range(400)]
    alone = [[language.phrases(f" {word} ", parser.moves) for parser in model.parsers] for word in words]
    assert model._phrases(words).tolist() == alone
    texts = [None, "", "12 _", " ".join(words), *words, words[0]]
    assert model.predict_all(texts) == [model.predict(text) for text in texts]
    assert model.predict_all([]) == []


def test_long_runs_of_letters_count_whole():
    draw = random.Random(3)
    runs = {name: "".join(draw.choices(letters, k=900)) for name, letters in (("aa", "日本語文字"), ("bb", "日本語文字"))}
    model = language.LanguageModel([(text, name) for name, text in runs.items()])
    assert all(model.predict(text[k:k + 60])[0] == name for name, text in runs.items() for k in range(0, 840, 60))


def test_suffix_automaton_reads_exactly_the_substrings():
    words = ["banana", "bandana", "nab", "anna"]
    moves = language.suffix_automaton(words)

    def reads(text):
        state = 0
        for letter in text:
            state = moves.get(state << 21 | ord(letter))
            if state is None:
                return False
        return True

    parts = {w[a:b] for w in words for a in range(len(w)) for b in range(a + 1, len(w) + 1)}
    draw = random.Random(4)
    for text in parts | {"".join(draw.choices("band", k=draw.randint(1, 5))) for _ in range(500)}:
        assert reads(text) == (text in parts)


def test_toxicity_of_unseen_texts(spark, documents):
    draw = random.Random(2)

    def sample(toxic: int) -> tuple[str, int]:
        words = text_in("aa", draw, draw.randint(10, 150)).split()
        for _ in range(toxic * (1 + len(words) // 20)):
            words[draw.randrange(len(words))] = draw.choice(["grumble", "grumbling", "snarl"])
        return " ".join(words), toxic

    network = toxicity.train([sample(k % 2) for k in range(300)], steps=60)
    texts = [sample(k % 2) for k in range(200)]
    right = (network.score([t for t, _ in texts]) >= 0.5) == np.array([y for _, y in texts])
    assert right.mean() > 0.95
    assert network.score(["", "..."]).tolist() == [0, 0]
    rows = documents.select("text", toxicity.toxicity(spark, F.col("text"), network).alias("score")).collect()
    assert np.allclose([r.score for r in rows], [network.score([r.text or ""])[0] for r in rows], atol=1e-6)
    assert documents.where("false").select(toxicity.toxicity(spark, F.col("text"), network)).collect() == []


def test_toxicity_without_examples_of_both_labels():
    for samples, score in [([], 0), ([("a b", 0), ("...", 1)], 0), ([("a b", 1), ("", 0)], 1)]:
        assert round(float(toxicity.train(samples).score(["some words"])[0])) == score


def test_gradients_match_differences_of_the_loss():
    texts = ["a bad word and more", "fine words " * 40, "x"]
    words, windows, text = toxicity.all_windows(texts)
    y, net = np.array([1, 0, 1])[text], toxicity.Network(3)
    net.p = {name: value.astype(float) for name, value in net.p.items()}

    def loss() -> float:
        z = net.forward(net.inputs(words), windows)
        return float((np.log1p(np.exp(z)) - y * z).sum())

    vectors, trace = net.inputs(words), []
    error = toxicity.sigmoid(net.forward(vectors, windows, trace)) - y
    found = net.backward(words, vectors, windows, trace, error)
    for name in ("in", "bias", "state", "look", "out", "base"):
        value, at = net.p[name], np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        kept = value[at]
        value[at] = kept + 0.01
        above = loss()
        value[at] = kept - 0.01
        assert abs((above - loss()) / 0.02 - found[name][at]) < 0.02 * abs(found[name][at]) + 1e-3, name
        value[at] = kept


def test_samples_are_whole_texts_of_each_label(spark, documents):
    rows = [(k, None if k % 7 == 0 else "x" * k, k % 2, "b") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, _label string").repartition(5)
    found = samples.labelled_texts(docs, 10, longest=200)
    assert Counter(label for _, label in found) == {0: 10, 1: 10}
    assert all(len(text) % 2 == label and len(text) <= 200 for text, label in found)
    # Labels of another table, repeated there, give the same sample.
    labels = docs.select("doc_id", "label")
    assert samples.labelled_texts(docs.drop("label"), 10, labels=labels.union(labels), longest=200) == found
    assert samples.labelled_texts(docs.where("false"), 10) == []


def test_windows_cover_every_word():
    words = toxicity.Words(["", "a b", " ".join(map(str, range(500))), "x\ny"])
    windows, text = words.windows()
    assert Counter(text.tolist()) == {1: 1, 2: 11, 3: 1}
    assert set(words.of[2:502].tolist()) == set(windows[text == 2].ravel().tolist()) - {-1}


def test_credentials_and_look_alikes(spark, documents):
    forest = secret_scan.train(secret_scan.reviewed_findings())
    unseen = secret_scan.reviewed_findings(600, seed=9)
    scores = forest.predict(np.array([secret_scan.features(*finding) for finding, _ in unseen]))
    assert ((scores >= 0.5) == np.array([label for _, label in unseen])).mean() > 0.97
    # A made-up key and a made-up card number.
    text = 'a token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f" b 4041894974608795 c'
    assert [(start, length) for start, length, _ in secret_scan.scan(text, forest)] == [(11, 40)]
    rows = documents.select("text", secret_scan.secrets(spark, F.col("text"), forest).alias("r")).collect()
    assert all(r.r.clean == r.text for r in rows if not r.r.found)


def test_named_values_of_any_form_are_judged():
    forest = secret_scan.train(secret_scan.reviewed_findings())
    # All credentials here are made up for the test.
    for lead, value, end in [("password=", "hunter2024", " "), ('password: "', "Tr0ub4dor3", '"'), ("password=", "P@ssw0rd-2024!", "\n"),
                             ('api_key = "', "qwertyuiopasdfghjklzxcvb", '"'), ("?user=a&pwd=", "k7#x", " ")]:
        text = f"see {lead}{value}{end} and more"
        assert [(a, n) for a, n, _ in secret_scan.scan(text, forest)] == [(4 + len(lead), len(value))], text
    for text in ["The password: required for all.", "token = next_token(stream)", "password=${DB_PASSWORD}", "max_tokens: 4096",
                 "It was a secret: nobody knew.", "password:", "auth: none"]:
        assert secret_scan.scan(text, forest) == [], text


def test_shards_follow_weights_and_move_few_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    placed = sharding.shard_documents(rows, [1, 1, 2], [1, 1, 2, 1]).toPandas()
    share = placed.shard.value_counts(normalize=True)
    assert abs(share[2] - 0.5) < 0.02 and abs(share[0] - 0.25) < 0.02
    assert (placed.grown_shard[placed.grown_shard != placed.shard] == 3).all()
    assert abs((placed.grown_shard == 3).mean() - 0.2) < 0.02
    assert (placed["size"] == 10).all()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    small = sharding.with_slots(rows.withColumn("s", F.lit(0)), "s", F.col("doc_id"), rows_per_group=100)
    assert small.agg(F.countDistinct("slot"), F.max("slot")).first() == (20_000, 19_999)


def test_shards_of_an_odd_table(documents):
    assert sharding.shard_documents(documents, [1.0], [1.0, 1.0]).count() == documents.count()
    assert sharding.shard_documents(documents.where("false"), [1.0], [1.0, 1.0]).collect() == []
