"""Near duplicates, leaks, fingerprints, pages and URL lists against brute force over small invented tables."""

import datetime as dt
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoplens.llm import decontamination, fingerprints, html_text, near_duplicates, url_filters

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "se") for b in ("rin", "dal", "pos", "vek", "num", "")]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def _edited(rnd, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rnd.randrange(len(words))] = rnd.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Originals with copies and edits of all degrees, a large group of near copies, and odd rows."""
    rnd = random.Random(12)
    originals = [rnd.choices(WORDS, k=rnd.randrange(5, 150)) for _ in range(60)]
    found = [_edited(rnd, words, changes) for words in originals for changes in (0, 0, 1, 2, 4)]
    crowd = rnd.choices(WORDS, k=400)
    found += [_edited(rnd, crowd, rnd.randrange(5)) for _ in range(700)]
    return found + [None, "", "  ", "two words", "Two  words", "two words"]


def test_near_duplicates(spark, texts):
    ids = [k // 2 if k < 4 else k for k in range(len(texts))]  # the first IDs repeat
    table = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, same string")
    same = {}
    for k, text in enumerate(texts):
        same.setdefault(" ".join((text or "").lower().split()), []).append(ids[k])
    names, sets = list(same), [_shingles(text) for text in same]
    root, links = list(range(len(names))), [0] * len(names)
    for a in range(len(names)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min(i for k, name in enumerate(names) if root[k] == r for i in same[name]) for r in set(root)}
    want = sorted((i, least[root[k]], links[k], len(same[name])) for k, name in enumerate(names) for i in same[name])
    got = near_duplicates.group_near_duplicates(table).collect()
    assert sorted(map(tuple, got)) == want
    kept = near_duplicates.keep_one_of_each(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    assert near_duplicates.group_near_duplicates(table.limit(0)).count() == 0


def test_leaks(spark, texts):
    rnd = random.Random(5)
    items = [" ".join(rnd.choices(WORDS, k=rnd.choice([3, 5, 8, 20, 60]))) for _ in range(40)] + [None, ""]
    leaky = [f"{t or ''} {_edited(rnd, items[k % 40].split(), k % 4)} end" for k, t in enumerate(texts[:200])] + texts[-6:]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(leaky)], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(d, i) for d, t in enumerate(leaky) for i, item in enumerate(items)
            if _shingles(item) and len(_shingles(item) & _shingles(t)) >= 0.8 * len(_shingles(item))}
    got = decontamination.find_contained(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 50
    assert decontamination.find_contained(documents, benchmark.limit(0)).count() == 0


def test_fingerprints(spark, texts):
    rnd = np.random.default_rng(0)
    data = rnd.integers(0, 9, 400).astype(np.uint8)
    for level, start in zip(fingerprints._levels(data), range(400)):
        share = np.bincount(data[start:start + fingerprints.WINDOW]) / fingerprints.WINDOW
        entropy = -(share[share > 0] * np.log2(share[share > 0])).sum() / np.log2(fingerprints.WINDOW)
        assert abs(level - entropy * (fingerprints.LEVELS - 1)) <= 1
    long = [t for t in texts[:300] if len(t) > 300]
    table = spark.createDataFrame([(t, t[:len(t) * 3 // 4], long[k - 7]) for k, t in enumerate(long)] + [(None, "", "a b")], "a string, b string, c string")
    ranks = fingerprints.entropy_ranks(table, "a")
    marks = table.select(*[fingerprints.fingerprint(F.col(c), ranks).alias(c) for c in "abc"])
    rows = marks.select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.likeness(F.col("a"), F.col("c")).alias("far")).toPandas()
    assert rows.near[:-1].min() > 0.6 > 0.5 > rows.far[:-1].median()
    assert rows.a.iloc[-1] == rows.b.iloc[-1] == "" and rows.near.iloc[-1] == 1 and rows.far.iloc[-1] == 0


def test_a_fingerprint_does_not_depend_on_neighbours(spark, texts):
    ranks = np.random.default_rng(3).permutation(fingerprints.LEVELS)
    before, after = texts[10], texts[20]
    for text in (max(texts[:300], key=len), "few words that fill no neighbourhood"):
        marks = set()
        for batch in ([text], [text, before, after], [before, after, text], [before, text, after], [after, text, before]):
            rows = spark.createDataFrame([(t,) for t in batch], "text string").coalesce(1)
            found = rows.select("text", fingerprints.fingerprint(F.col("text"), ranks).alias("mark")).collect()
            marks.update(r.mark for r in found if r.text == text)
        assert len(marks) == 1


def test_long_texts_lose_no_features_where_they_are_cut(texts):
    ranks = np.random.default_rng(3).permutation(fingerprints.LEVELS)
    column = pa.array([" ".join(texts[:40]), "= " * 1500, None, texts[10], "few words", "= " * 1250 + " ".join(texts[40:60]), ""])
    whole = fingerprints._digests(column, ranks, run=1 << 30)
    assert whole[2] == whole[6] == "" and len(set(whole)) == 6
    for run in (200, 777, 4096):
        assert fingerprints._digests(column, ranks, run) == whole


def _page(body, note):
    return (f"<html><head><title>T</title><script>if (a < b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>{note}</div>"
            f"<div id=page-7>Our motto<div class=story>{body}</div><section class=comments><p>First!</p></section></div><aside>More</aside><footer>End</footer>")


def test_main_text(spark):
    bodies = [f"<h1>Tide {k}</h1><p>Low &amp; <b>h</b>igh&nbsp;<br>water <p>{'ebb ' * k}<form><input></form><!-- <p>no -->" for k in range(1, 6)]
    pages = [(k, "https://Sea.example/x", _page(body, f"note {k}")) for k, body in enumerate(bodies)]
    pages += [(10, None, None), (11, "https://alone.example", "just text"), (12, "https://alone2.example", ""), (0, "https://sea.example/x", pages[0][2])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert got == {**{k: f"Tide {k + 1} Low & high water {' '.join(['ebb'] * (k + 1))}" for k in range(5)}, 10: "", 11: "just text", 12: ""}


def _main_texts(spark, pages):
    table = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_text(table).orderBy("page_id").collect()]


def test_short_texts_beside_a_long_one_stay(spark):
    stories = [f"{'ebb and flow ' * 400}{k}" for k in range(4)]
    pages = [("https://sea.example/", f"<body><article><h1>Tide {k}</h1><div class=story>{story}</div></article>") for k, story in enumerate(stories)]
    assert _main_texts(spark, pages) == [f"Tide {k} {story}" for k, story in enumerate(stories)]


def test_wrappers_of_whole_pages_are_not_outside(spark):
    wrapped = ["<body class='has-sidebar'><p>Tide</p>", "<body class=sidebar><p>Tide</p>", "<body><div id=page class='with-nav no-sidebar'><p>Tide</p></div>",
               "<body><form id=all><nav>Home</nav><div><p>Tide</p></div></form>", "<html><head><title>T</title><body><p>Tide</p>",
               "<body><div class=sidebar>More</div><div class='site-footer'>End</div><form>Name</form><p>Tide</p>"]
    assert _main_texts(spark, [(f"https://sea{k}.example/", page) for k, page in enumerate(wrapped)]) == ["Tide"] * len(wrapped)


def test_repeated_notices_within_the_article_are_template(spark):
    notice = "<div class=info>We move in May</div>"
    pages = [("https://sea.example/", f"<body><article><h1>Tide {k}</h1>{notice}<p>Ebb {k}</article>") for k in range(4)]
    versions = [("https://bay.example/", f"<body>Read {k} times<article>Low water</article>") for k in range(2)]
    assert _main_texts(spark, pages + versions) == [f"Tide {k} Ebb {k}" for k in range(4)] + [f"Read {k} times Low water" for k in range(2)]


def test_articles_under_several_addresses_stay(spark):
    story = "<article><h1>Low water</h1><p>The ebb was early this week.</p></article>"
    pages = [("https://sea.example/", f"<body><div class=info>Read {k} times</div>{story}") for k in range(5)]
    assert _main_texts(spark, pages) == [f"Read {k} times Low water The ebb was early this week." for k in range(5)]


def test_odd_markup_loses_no_text(spark):
    pages = {"<p title='it's'>Hello <b>world</b>. We don't go</p><p>More</p>": "Hello world. We don't go More", '<p class="x"">One</p>': "One",
             "<article><header><h1>Title</h1></header><p>Text</p></article>": "Title Text", "<p>1 < 2 and 3 > 2</p>": "1 < 2 and 3 > 2",
             '<p title="a > b">One</p><p data-x = \'"\'>Two': "One Two", "<p>One<!-- > --><!--> Two<script>'</p>'</script >Three<a href='x": "One TwoThree",
             '<p title="open>One</p>': "One", "<header>Site</header><p>One</p>": "One"}
    assert _main_texts(spark, [(f"https://sea{k}.example/", f"<body>{page}") for k, page in enumerate(pages)]) == list(pages.values())


@pytest.mark.parametrize("part", ["<a ", "<a =\"", "<a ='", "<!-", "<!--", "<script ", "<script>", "</", "<a href=", "<div>", "</div>", "<div><form>", "<div></nav>", "<header>", "&", "=\"'"])
def test_broken_markup_takes_linear_time(part):
    started = time.perf_counter()
    html_text.read_blocks(part * 100_000)
    assert time.perf_counter() - started < 5


def test_templates_against_plain_comparison(spark):
    rnd = random.Random(17)
    pages = []
    for k in range(60):
        parts = [f"<section class=s{name}>{text}</section>" for name, text in (("a", "We move in May"), ("b", "Open daily"), ("c", f"tide {k % 20}"), ("d", "one two"))
                 if rnd.random() < 0.7]
        pages.append((f"https://sea{k % 3}.example/{k}", f"<body><article>{' ebb' * rnd.randrange(3)} {k % 25}</article>{''.join(parts)}"))
    table = spark.createDataFrame(pages, "url string, html string")
    want = {}
    for host in range(3):
        found = {}
        for _, html in pages[host::3]:
            slots = {}
            for path, text in html_text.read_blocks(html):
                slots[path] = f"{slots.get(path, '')} {text}".strip()
            found[tuple((path, " ".join(text.split())) for path, text in slots.items() if text)] = None
        on, texts = {}, {}
        for page in found:
            for path, text in page:
                on.setdefault(path, set()).add(page)
                texts.setdefault(path, set()).add(text)
        fixed = {path for path in on if len(texts[path]) == 1 and len(on[path]) >= 3}
        template = set()
        for path in fixed:
            same = [other for other in fixed if on[other] == on[path]]
            own = sum(len(text.split()) for other in same for text in texts[other]) * len(on[path])
            varying = sum(len(text.split()) for page in on[path] for other, text in page if other not in fixed)
            template |= {path} if own <= varying else set()
        if template:
            want[f"sea{host}.example"] = template
    assert {r.host: set(r.template) for r in html_text.deduce_templates(table).collect()} == want and want


def test_urls_are_judged_at_fetch_time(spark):
    rnd, start = random.Random(7), dt.datetime(2026, 1, 1)
    domains = ["example", "bad.example", "a.bad.example", "good.example"]
    entries = [(rnd.choice(domains[1:]), start + dt.timedelta(days=rnd.randrange(20)), rnd.random() < 0.5) for _ in range(30)]
    captures = [(k, f"http://u@{rnd.choice(['', 'www.'])}{rnd.choice(domains)}:80/p?x", start + dt.timedelta(days=rnd.randrange(22))) for k in range(200)]
    state = {}
    for domain, since, listed in entries:
        state[domain, since] = state.get((domain, since), False) or listed

    def blocked(url, at):
        host = url.split("@")[1].split(":")[0]
        for domain in sorted(domains, key=len, reverse=True):
            times = [s for d, s in state if d == domain and s <= at]
            if (host == domain or host.endswith("." + domain)) and times and state[domain, max(times)]:
                return domain
        return None

    captures += [(900, None, start), (901, "not a url", start), (902, "http://bad.example/", None)]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(entries + [(None, start, True)], "domain string, since timestamp, listed boolean")
    got = {r.page_id: (r.blocked, r.domain) for r in url_filters.judge_captures(table, lists).collect()}
    want = {k: blocked(url, at) if k < 900 else None for k, url, at in captures}
    assert got == {k: (domain is not None, domain) for k, domain in want.items()}
