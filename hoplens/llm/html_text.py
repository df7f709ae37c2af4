"""Main text of web pages, by deducing the template that pages of a host share.

A page is a set of slots: its container elements, named by their path with
class and id, with the text that each holds itself. Slots whose text is the
same wherever they occur and that occur on the same pages of a host are an
equivalence class, such as the parts of one notice. A class belongs to the
template if it is found on several differing pages and has no more words than
vary around it; otherwise it is an article under several addresses. The main
text is what the other slots hold, without elements that say they are menus,
adverts or the like.

Texts are compared by hashes that tasks combine before the shuffle, so no task
needs all pages of a host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.llm.url_filters import host_of
from hoplens.session import new_run_dir

#: A comment, a tag with its attributes, or another declaration. A quote only opens a value after "="; a tag that the page
#: breaks off ends with the page. No part is read twice, so odd markup takes no longer than any other.
_MARKUP = re.compile(r"""<!--(?:>|->|.*?(?:-->|\Z))|<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
                     re.I | re.S)
#: Elements whose content is no text of the page, with what ends them.
_UNREAD = {tag: re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I) for tag in
           "script style noscript template svg iframe object textarea title".split()}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold others and make up a page's structure.
CONTAINERS = set("html body main article section div header footer nav aside form ul ol dl table tbody thead tr td th figure "
                 "blockquote details dialog fieldset menu button select".split())
#: Elements within a line; any other element parts blocks.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article.
OUTSIDE = set("nav header footer aside menu button select dialog".split())
#: Elements that hold the article, whatever their names say.
INSIDE = set("html body main article".split())
#: Names in class, id and role that mark menus, headers, footers, sidebars, notices, adverts and reader comments.
OUTSIDE_NAMES = set("nav navigation navbar menu breadcrumb breadcrumbs header masthead footer sidebar aside ad ads advert adverts "
                    "advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe "
                    "share sharing social related comment comments disqus login search pagination pager widget complementary "
                    "contentinfo skip".split())
#: Words that such names may be joined with; with any other, as in "has-sidebar", a name says something else.
NAME_PARTS = set("site main top bottom global container wrapper area list links buttons box bar".split())
#: Differing pages on which a class must be found to be template; fewer may be versions of one article.
SUPPORT = 3


def _is_outside(name: str) -> bool:
    """Whether a class, id or role as a whole marks an element outside the article."""
    words = set(re.findall(r"[a-z]+", name))
    return not words.isdisjoint(OUTSIDE_NAMES) and words <= OUTSIDE_NAMES | NAME_PARTS


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in paths, and whether it is outside the article."""
    names = re.sub(r"\d+", "", " ".join("".join(m) for m in _NAMED.findall(attributes)).lower())
    outside = tag in OUTSIDE or tag not in INSIDE and any(map(_is_outside, names.split()))
    return ".".join([tag, *re.findall(r"[a-z]+", names)]), outside


def read_blocks(html: str) -> list[tuple[str, str]]:
    """(path, raw text) in page order; markup within lines is gone, and other markup leaves a line feed.

    The path stands for the containers around the text; one outside the article
    ends in "!". Elements left open end with the element around them. A form is
    outside unless it holds more text than there is around the page's forms:
    some sites wrap whole pages in one.
    """
    found: list[tuple[str, str, int]] = []  # path, text, number of the form around it
    stack: list[tuple[str, str, bool, int, bool]] = []  # tag, path, outside, form, within an article
    open_tags: Counter[str] = Counter()
    at, path, form, forms = 0, "", 0, 0
    while mark := _MARKUP.search(html, at):
        if mark.start() > at:
            found.append((path, html[at:mark.start()], form))
        at = mark.end()
        tag, attributes = (mark[2] or "").lower(), mark[3] or ""
        if tag in _UNREAD:
            if not mark[1] and not attributes.endswith("/"):
                end = _UNREAD[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if not tag or tag in INLINE:
            continue
        found.append((path, "\n", form))
        if tag not in CONTAINERS:
            continue
        if mark[1]:
            while open_tags[tag]:
                ended = stack.pop()[0]
                open_tags[ended] -= 1
                if ended == tag:
                    break
        elif not attributes.endswith("/"):
            label, outside = _label(tag, attributes)
            outer = stack[-1] if stack else ("", "", False, 0, False)
            if tag == "header" and outer[4]:
                outside = False  # it holds the article's title
            outside = tag != "main" and (outside or outer[2])
            if tag == "form" and not form:
                forms += 1
                form = forms
            name = blake2b(f"{outer[1].removesuffix('!')}/{label}".encode(), digest_size=12).hexdigest()  # as long for deep elements as for others
            stack.append((tag, name + "!" * outside, outside, form, outer[4] or tag == "article"))
            open_tags[tag] += 1
        path, form = (stack[-1][1], stack[-1][3]) if stack else ("", 0)
    if at < len(html):
        found.append((path, html[at:], form))
    sizes = [0] * (forms + 1)
    for path, text, form in found:
        if forms and not path.endswith("!"):
            sizes[form] += len(text.strip())
    return [(path.removesuffix("!") + "!" if form and sizes[form] <= sizes[0] else path, text) for path, text, form in found]


def _joined(parts: list[str]) -> str:
    return " ".join(unescape("".join(parts)).split())


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _structure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per page and slot with text: hashes of the page's and the slot's text, and its words; none for slots outside the article."""
    for batch in batches:
        hosts, pages, paths, texts, words = [], [], [], [], []
        for host, html in zip(batch.column("host"), batch.column("html")):
            own: dict[str, list[str]] = {}
            for path, text in read_blocks(html.as_py() or ""):
                if not path.endswith("!"):
                    own.setdefault(path, []).append(text)
            slots = {path: text for path, parts in own.items() if (text := _joined(parts))}
            hosts += [host.as_py()] * len(slots)
            pages += [_digest("\n".join(slots.values()))] * len(slots)
            paths += slots
            texts += map(_digest, slots.values())
            words += [text.count(" ") + 1 for text in slots.values()]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(paths, pa.string()),
                                          pa.array(texts, pa.int64()), pa.array(words, pa.int64())], ["host", "page", "path", "text", "words"])


def deduce_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, template): the paths of the slots in the valid classes of each host. Equal pages count as one."""
    spark, where = pages.sparkSession, new_run_dir(pages.sparkSession, "slots")
    schema = "host string, page long, path string, text long, words long"
    (pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(_structure, schema)
     .groupBy("host", "page", "path").agg(F.first("text").alias("text"), F.first("words").alias("words")).write.parquet(where))
    slots = spark.read.schema(schema).parquet(where)
    # Slots on the same pages have the same combined hashes of these pages.
    constant = (slots.groupBy("host", "path").agg((F.min("text") == F.max("text")).alias("constant"), F.count(F.lit(1)).alias("pages"),
                                                  F.bit_xor(F.xxhash64("page")).alias("occurrence"), F.max("words").alias("own"))
                .filter(F.col("constant") & (F.col("pages") >= SUPPORT)).drop("constant"))
    constant.write.parquet(f"{where}-constant")  # reread, so that Spark can split the rows of a large host in the join
    constant = spark.read.schema(constant.schema).parquet(f"{where}-constant")
    around = (slots.join(constant.select("host", "path", "occurrence"), ["host", "path"], "left").groupBy("host", "page")
              .agg(F.coalesce(F.sum(F.when(F.col("occurrence").isNull(), F.col("words"))), F.lit(0)).alias("varying"),
                   F.collect_set("occurrence").alias("classes")))  # a page's classes
    around = around.select("host", F.explode("classes").alias("occurrence"), "varying").groupBy("host", "occurrence").agg(F.sum("varying").alias("varying"))
    classes = constant.groupBy("host", "occurrence").agg(F.sum(F.col("own") * F.col("pages")).alias("own"), F.collect_list("path").alias("paths"))
    return (classes.join(around, ["host", "occurrence"]).filter(F.col("own") <= F.col("varying"))
            .groupBy("host").agg(F.flatten(F.collect_list("paths")).alias("template")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(``id_column``, ``url``, text) for every row: the page's article without markup.

    Character references are decoded and white space becomes single spaces.
    Null and empty pages have an empty text, as have pages without an article.
    Pages without a host are taken as one host; a page with nothing but its
    host's template gives all text that is not marked as outside an article.
    Repeated rows stay.
    """
    where = new_run_dir(pages.sparkSession, "templates")
    deduce_templates(pages, url, html).write.parquet(where)  # reread, so that Spark knows its size when it plans the join
    templates = pages.sparkSession.read.schema("host string, template array<string>").parquet(where)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), host_of(F.col(url)).alias("host"))

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for page, paths in zip(htmls, templates):
            blocks = [b for b in read_blocks(page.as_py() or "") if not b[0].endswith("!")]
            template = set(paths.as_py() or ())
            out.append(_joined([text for path, text in blocks if path not in template]) or _joined([text for _, text in blocks]))
        return pa.array(out, pa.string())

    return (rows.join(templates, "host", "left")
            .select(F.col("id").alias(id_column), F.col("url").alias(url), main_text("html", "template").alias("text")))
