"""Token counts, encoding, quality, languages and secrets over small invented texts."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoplens.llm import bpe, languages, quality, secrets, token_counts
from hoplens.llm.byte_bpe import read_vocabulary

#: Pieces that texts are built from: contractions, runs, scripts, and whole and broken special strings.
PIECES = [" ", "  ", "\n", "'", "s", "re", "ab", "12", "!", "é", "😀", "あ", "<|endoftext|>", "<|endo", "text|>", "the", "aaaa", "==", "\t", "՘", "\U00016ea0"]
ODD = [None, "", " ", "\n\n", "x" * 5000, "= " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(6)
    return ODD + ["".join(rnd.choices(PIECES, k=rnd.randrange(1, 200))) for _ in range(300)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 0.5, "r") for k, t in enumerate(texts)], "doc_id long, text string, id string, score double, row string")


def test_counts_and_ids_are_the_librarys(documents, texts, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, vocabulary_file).collect()}
    assert counts == {k: (len((t or "").encode()), len(want[k])) for k, t in enumerate(texts)}
    back = bpe.decode(bpe.encode(documents, vocabulary_file, part_chars=40), vocabulary_file).collect()
    assert {r.doc_id: r.ids for r in back} == want
    assert {r.doc_id: r.text for r in back} == {k: t or "" for k, t in enumerate(texts)}


@pytest.mark.parametrize("signs", [["a"], ["a", "b"], [" "], ["'", "s", "l"], ["=", "-"], ["é", "あ"], PIECES])
def test_joined_halves_are_the_whole(signs, vocabulary_file):
    vocabulary, rnd = read_vocabulary(vocabulary_file), random.Random(2)
    for _ in range(60):
        text = "".join(rnd.choices(signs, k=rnd.randrange(300)))
        parts = [vocabulary.encode(part) for part in bpe.halves(text, rnd.choice([5, 30, 90]))]
        assert bpe.join_parts(parts, vocabulary) == vocabulary.encode(text)


def _prose(rnd, words):
    return " ".join(rnd.choice(words) for _ in range(rnd.randrange(20, 80)))


def test_quality_of_unseen_texts(spark):
    rnd, words = random.Random(3), ["river", "stone", "walks", "under", "quiet", "bridge", "morning", "of", "the"]
    good = [_prose(rnd, words) for _ in range(300)]
    bad = [" ".join(w + "&&&" for w in t.split()) if k % 2 else " ".join([t.split()[0]] * 40) for k, t in enumerate(good)]
    rows = spark.createDataFrame([(k, t, int(k < 300)) for k, t in enumerate(good + bad)] + [(-1, None, 1), (-2, "", 0), (-3, "odd", None)],
                                 "doc_id long, text string, quality int")
    model = quality.train(rows, rows.filter("doc_id % 3 != 0"), rows_per_label=150)
    got = rows.filter("doc_id >= 0 and doc_id % 3 = 0").select("quality", quality.score(rows.text, model).alias("score")).toPandas()
    assert ((got.score >= 0.5) == (got.quality == 1)).mean() > 0.97
    empty = rows.filter("doc_id in (-1, -2)").select(quality.score(rows.text, model).alias("s")).collect()
    assert empty[0].s == empty[1].s and 0 <= empty[0].s <= 1
    assert rows.limit(1).select(quality.score(rows.text, quality.train(rows, rows.filter("quality = 1"))).alias("s")).first().s == 0.5


def test_a_score_does_not_depend_on_neighbours(spark):
    model = quality.QualityModel(np.random.default_rng(1).integers(-2 ** 24, 2 ** 24, quality.BUCKETS), 0.1)
    texts = ["one two two three", "a" * 3_000_000, "one two two three", ""]
    scores = [spark.createDataFrame([(t,) for t in part], "t string").coalesce(1).select(quality.score("t", model)).toPandas().iloc[:, 0].tolist()
              for part in (texts, texts[::-1])]
    assert scores[0] == scores[1][::-1] and scores[0][0] == scores[0][2]


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(9)
    words = {"aa": ["kolo", "manu", "pelo", "tiku"], "bb": ["schrenk", "wurz", "grimpf", "stolz"], "cc": ["ñaro", "queza", "lleno", "ción"]}
    rows = [(k, _prose(rnd, words[name]).upper() if k % 7 == 0 else _prose(rnd, words[name]), name) for k, name in enumerate(list(words) * 80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(table.filter("doc_id % 4 != 0"))
    got = languages.identify(table, model).join(table, "doc_id").filter("doc_id % 4 = 0").collect()
    assert all(r.language == r.lang and 0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !! 7"), (4, "в жук"), (4, "в жук")], "doc_id long, text string")
    assert [(r.doc_id, r.language == "und", r.rejected) for r in languages.identify(odd, model).orderBy("doc_id").collect()] == [
        (1, True, True), (2, True, True), (3, True, True), (4, False, True), (4, False, True)]
    assert languages.identify(odd, languages.train(table.limit(0))).filter("language != 'und'").count() == 0


#: Invented credentials, each with what must be found: kind and text.
# All secrets here are made up for the test.
PEM = "-----BEGIN PRIVATE KEY-----\\nMIIq7Zebra41x\\n-----END PRIVATE KEY-----"
SECRETS = {
    'token = "0123456789abcdef01"': [("assign", 'token = "0123456789abcdef01'), ("hex", "0123456789abcdef01"), ("literal", "0123456789abcdef01")],
    "see AKIAQWERTYUIOP0123 é": [("access", "AKIAQWERTYUIOP0123")],
    "AKIASHORT and secret: tiny": [],
    'pool = "q7-Zebra_41x"\nlogin.passphrase = pool': [("literal", "q7-Zebra_41x")],
    "<clientSecret>n0-Fish9kW</clientSecret>": [("literal", "n0-Fish9kW")],
    f'{{"private_key": "{PEM}\\n"}}': [("literal", PEM)],
    'passphrase = "seven zebras swim slowly"': [("literal", "seven zebras swim slowly")],
    'db.password: "$2b$12$Q7zebraN0fish/kW"': [("literal", "$2b$12$Q7zebraN0fish/kW")],
    'password="${DB_PASS_1}" passwd="$DB_PASS_1" pwd="%DB_PASS_1%"': [],
    "$db_password = 'p@ss!W0rd#2024'": [("literal", "p@ss!W0rd#2024")],
    "$pool = 'q7-Zebra_41x'; $passphrase = $pool;": [("literal", "q7-Zebra_41x")],
    'os.environ["API_TOKEN"] = "q7-Zebra_41x"': [("literal", "q7-Zebra_41x")],
    "$config['password'] = 'q7-Zebra!41x'": [("literal", "q7-Zebra!41x")],
    'apiKey: string = "q7-Zebra!41x"': [("literal", "q7-Zebra!41x")],
    'api_token: Optional[str] = "q7-Zebra!41x"': [("literal", "q7-Zebra!41x")],
    "API_KEY: &'static str = \"q7-Zebra!41x\"": [("literal", "q7-Zebra!41x")],
    f"pwd{' ' * 50}={' ' * 50}q7-Zebra_41x": [("literal", "q7-Zebra_41x")],
    f"{'long_' * 30}pwd = q7-Zebra_41x": [("literal", "q7-Zebra_41x")],
    "passphrase: q7Zebra41xN0=\n'next'": [("literal", "q7Zebra41xN0=")],
    "password_hint: your dog's name": [],
    'tokenizer = "Llama-3-8b"': [],
    'author_key = "Smith2020-x"': [],
    'secretary: "Room-12B west"': [],
    'token_url = "https://q7.example/Zebra41x"': [],
    'dbpassword = """q7-Zebra\n41x"""\nnext = "w8-Tiger_52y"': [("literal", "q7-Zebra\n41x")],
    "password: |\n  q7-Zebra_41x\n  n0-Fish\nother: w8-Tiger_52y": [("literal", "q7-Zebra_41x\n  n0-Fish")],
    "passphrase = 'q7-Zeb' + \"ra_41x\"": [("literal", "q7-Zeb' + \"ra_41x")],
    'passwords = ("q7-Zeb"\n  "ra_41x")': [("literal", 'q7-Zeb"\n  "ra_41x')],
    '<add key="DbPassword" value="q7-Zebra_41x" />': [("literal", "q7-Zebra_41x")],
    "the secret: nobody knows": [],
    "passwd=changeme-please-1": [("assign", "passwd=changeme-please-1")],
    "": [],
}


@pytest.mark.parametrize("part", ['token="', 'token="""', "token= ", '<a value="token" ', "token", "token=(", "token: |\n  a\n", 'token="a"+', "token: List["])
def test_long_texts_are_scanned_in_linear_time(part):
    for text in (part * 50_000, "".join(f"token{k} = token{k + 1}\n" for k in range(20_000))):
        started = time.perf_counter()
        secrets.redact(text)
        assert time.perf_counter() - started < 5


def test_secrets(spark):
    rows = list(SECRETS) + [None]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    for r in got:
        text = rows[r.doc_id] or ""
        assert [(s.kind, text[s.start:s.end]) for s in r.spans] == SECRETS.get(text, []), text
    masked = secrets.redact_secrets(spark.createDataFrame([(rows[0],), (None,), ("plain",)], "text string")).collect()
    assert [r.text for r in masked] == ['[SECRET]"', None, "plain"]
