"""Main text of web pages: flat text blocks, sorted out by a decision tree.

A page becomes a flat list of text blocks.  Each has its number of words, the
share of them inside links, and its place: in an article, in page furniture
(menus, footers, adverts, forms, comments) or elsewhere.  A decision tree, fitted
on a small labelled table, looks at a block and at its neighbours and keeps
the article's blocks.  The fitted tree becomes a column expression, so pages
neither shuffle nor leave their row.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import inline_table
from tidemark.llm.labelled_blocks import LABELLED_BLOCKS
from tidemark.sources.tables import read_table

# A comment, a tag (quotes may hold ">") or another declaration.  Nothing is tried twice, and what is never
# closed ends with the page, so the time grows with the length of the page only.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
                    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
                      (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
                    |<[!?/][^>]*+(?:>|\Z)""", re.X | re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|style|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

words = lambda text: frozenset(text.split())
VOID = words("area base br col embed hr img input link meta param source track wbr")
RAW = words("script style title textarea xmp iframe noembed noframes")  # end only with their own closing tag
UNSEEN = RAW | words("head template noscript svg math object select button datalist audio video canvas")
INLINE = words("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
               "span strike strong sub sup time tt u var wbr")
HEAD_CONTENT = words("base link meta noscript script style template title")
ITEMS = {"li": words("ul ol menu"), "dt": words("dl"), "dd": words("dl"), "tr": words("table"), "td": words("table tr"),
         "th": words("table tr")}
SIBLINGS = {"li": words("li"), "dt": words("dt dd"), "dd": words("dt dd"), "tr": words("tr"), "td": words("td th"), "th": words("td th")}

ARTICLE_TAGS = words("article main")
SHUT_TAGS = words("nav footer aside dialog menu")
# Words in class, id and role that name an article, the head of something, and page furniture.
ARTICLE_WORDS = words("article articlebody content entry main post story")
HEAD_WORDS = words("banner header masthead top")
COMMENT_WORDS = words("comment comments disqus discussion replies reply respond responses")
FURNITURE_WORDS = words(
    "ad ads adsbygoogle advert advertisement advertisements advertising adverts alert aside bottom breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr legal login menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup privacy promo promoted promotion recommended related "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar trending widget widgets")
LAYOUT_WORDS = words("has no with without")  # as in "with-sidebar", which wraps the whole page

FURNITURE, OUTSIDE, UNKNOWN, ARTICLE = -1, 0, 1, 2
BLOCKS = "array<struct<text: string, words: int, linked: double, place: int>>"
FEATURES = ["words", "linked", "place", "words_before", "linked_before", "words_after", "linked_after"]


def place_of(tag: str, rest: str, place: int, shut: bool) -> tuple[int, bool]:
    """Place of an element's text, given that around it; ``shut`` means that nothing inside can be an article."""
    if shut or tag in ("html", "body"):
        return place, shut
    named: set[str] = set()
    for name, *value in ATTRIBUTE.findall(rest):
        value = "".join(value).lower()
        if name.lower() == "hidden" or name.lower() == "style" and re.search(r"display\s*:\s*none", value):
            return FURNITURE, True
        if name.lower() != "style":
            named.update(re.findall(r"[a-z]+", value))
    if tag in SHUT_TAGS or named & COMMENT_WORDS and tag != "main":
        return FURNITURE, True
    if tag in ARTICLE_TAGS:
        return ARTICLE, False  # what was taken for furniture only wraps the page
    if place == FURNITURE or tag == "form" or named & FURNITURE_WORDS and not named & LAYOUT_WORDS:
        return FURNITURE, False
    if place != ARTICLE and (tag == "header" or named & HEAD_WORDS and not named & ARTICLE_WORDS):
        return FURNITURE, False
    return (ARTICLE if named & ARTICLE_WORDS else place), False


def text_blocks(html: str | None) -> list[tuple[str, int, float, int]]:
    """The page's text blocks in order: text, words, share of words in links, place."""
    html = html or ""
    blocks: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    linked = 0
    # Open elements, with what held around them: place of the text, whether an article can follow, whether text is seen.
    stack, opened, place, shut, seen = [], {}, UNKNOWN, False, True

    def end_block() -> None:
        nonlocal linked
        found = "".join(parts).split()
        if found:
            at = FURNITURE if found[0].startswith("©") and place != ARTICLE else place
            blocks.append((" ".join(found), len(found), min(1.0, linked / len(found)), at))
        parts.clear()
        linked = 0

    def close(tags: frozenset[str]) -> None:
        """Close open elements up to the innermost one of ``tags``."""
        nonlocal place, shut, seen
        while True:
            tag, place, shut, seen = stack.pop()
            opened[tag] -= 1
            if tag in tags:
                return

    at = 0
    while at < len(html):
        mark = MARKUP.search(html, at)
        text = html[at:mark.start() if mark else len(html)]
        if seen and text:
            text = unescape(text)
            parts.append(text)
            linked += len(text.split()) if opened.get("a") else 0
        if not mark:
            break
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if mark["end"]:
            if opened.get(tag):
                close(frozenset([tag]))
            continue
        if tag in VOID:
            parts.append(" " if tag == "br" and seen else "")
            continue
        if tag not in INLINE and opened.get("p"):
            close(frozenset(["p"]))  # a paragraph holds no other block
        if tag == "a" and opened.get("a"):
            close(frozenset(["a"]))
        if tag not in HEAD_CONTENT and opened.get("head"):
            close(frozenset(["head"]))
        if any(opened.get(t) for t in SIBLINGS.get(tag, ())):  # an item ends the one before it in the same list
            around = next(e[0] for e in reversed(stack) if e[0] in SIBLINGS[tag] | ITEMS[tag])
            if around in SIBLINGS[tag]:
                close(SIBLINGS[tag])
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        stack.append((tag, place, shut, seen))
        opened[tag] = opened.get(tag, 0) + 1
        place, shut = place_of(tag, mark["rest"], place, shut)
        seen = seen and tag not in UNSEEN
    end_block()
    if any(b[3] == ARTICLE for b in blocks):  # then what is in no article is outside of it
        blocks = [(*b[:3], OUTSIDE if b[3] == UNKNOWN else b[3]) for b in blocks]
    return blocks


def fit_tree(spark: SparkSession, labelled: list[dict] | None = None, depth: int = 6):
    """Fit the decision tree on labelled blocks: ``page``, ``block`` (its number), ``place``, ``words``, ``linked``, ``main`` (0 or 1)."""
    rows = inline_table(spark, labelled or LABELLED_BLOCKS, "page int, block int, place int, words int, linked double, main double")
    order = Window.partitionBy("page").orderBy("block")
    for name in ("words", "linked"):
        rows = (rows.withColumn(f"{name}_before", F.coalesce(F.lag(name).over(order), F.lit(0)).cast("double"))
                    .withColumn(f"{name}_after", F.coalesce(F.lead(name).over(order), F.lit(0)).cast("double")))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.coalesce(1))
    return DecisionTreeClassifier(featuresCol="features", labelCol="main", maxDepth=depth, maxBins=256, seed=7).fit(rows)


def tree_column(model, features: list[Column]) -> Column:
    """The class a fitted tree predicts, as nested conditions over ``features``."""
    def branch(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(node.prediction())
        split = node.split()
        return (F.when(features[split.featureIndex()] <= split.threshold(), branch(node.leftChild()))
                 .otherwise(branch(node.rightChild())))
    return branch(model._java_obj.rootNode())


def extract_text(pages: DataFrame, model=None) -> DataFrame:
    """Replace ``html`` by ``text``: the main text, one line for each block, and ``n_chars``, its characters.

    Character references are decoded and white space inside a block becomes
    one space.  A page that is NULL, empty or without an article gives an empty
    text.  Each row is treated alone, so repeated and NULL ids are fine.  A page must fit a
    task.  Columns named ``text`` or ``n_chars`` are replaced.
    """
    @F.pandas_udf(BLOCKS)
    def cut(pages: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("text", "words", "linked", "place"), b)) for b in text_blocks(html)] for html in pages], dtype=object)

    model = model or fit_tree(pages.sparkSession)

    def is_main(block: Column, at: Column) -> Column:
        near = lambda name, step: F.coalesce(F.get("__blocks", at + step)[name], F.lit(0)).cast("double")
        return tree_column(model, [*(block[f] for f in FEATURES[:3]), near("words", -1), near("linked", -1),
                                   near("words", 1), near("linked", 1)]) == 1.0

    rest = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    text = F.array_join(F.transform(F.filter("__blocks", is_main), lambda b: b["text"]), "\n")
    return (pages.select(*rest, cut("html").alias("__blocks")).select(*rest, text.alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))


def run_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the table."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
