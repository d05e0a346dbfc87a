"""The main text of web pages, found through the template that a host's pages share.

Pages of one host are mostly filled in by one program: the same frame with
other contents.  Each start tag, told apart by its place in the page's tree,
and each piece of text is a token.  Tokens that occur equally often on every
page have the same occurrence vector and form an equivalence class.  Classes
that are frequent, ordered and nested in one another make up the template;
what lies between them are slots.  Text of the template is the same on every
page and goes; so do slots that hold menus, notices, adverts and the like.
The article is what remains.

A vector is as long as the host has pages.  It is never built: a sum of hashes
of (page, number of occurrences) stands for it, which Spark adds up in parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.columns import free_name
from lumenlog.session import durable

#: Fewer pages of a host than this don't show what is constant.
MIN_PAGES = 10
#: Share of a host's pages on which a part of its template occurs.
MIN_SHARE = 0.5
#: A slot of which links fill more than this share is a menu.
MAX_LINK_SHARE = 0.6
#: Tokens of all templates together that may be broadcast; more are joined by host.
BROADCAST_TOKENS = 1_000_000
SALTS = 16

#: A comment, a tag with its name and attributes, or a declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*+>""", re.S
)
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose contents are no text of the page.
SKIPPED = frozenset("script style textarea title iframe noscript template svg button select object audio video canvas".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    """html head body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
EMPTY = frozenset(["hr"])
#: Which open elements a start tag closes, besides an open paragraph.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "body": {"head"}}
CONTENT = frozenset(["article", "main"])
#: Elements, and words in their class, id or role, that mark what isn't the article.
ASIDE = frozenset(
    """head nav menu aside form footer dialog search ad ads advert adverts advertisement alert banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disqus login modal navbar navigation newsletter notice pager
    pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
#: These head an article as well as a page: inside an article they belong to it.
PAGE_HEAD = frozenset(["header", "masthead", "topbar"])
SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Element:
    """An open element, or the page itself."""

    name: str
    token: int
    aside: bool = False
    content: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block tags."""

    parent: Element
    text: str
    linked: int
    token: int = 0


@dataclass(slots=True)
class Page:
    """Tokens of a page in order, their parents, and its blocks of text."""

    tokens: list[int] = field(default_factory=list)
    parents: dict[int, int] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)


def token_of(parent: int, text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8, key=parent.to_bytes(8, "big", signed=True)).digest(), "big", signed=True)


def read_page(html: str) -> Page:
    """Takes a page apart, forgiving unclosed and stray tags as browsers do."""
    page = Page()
    stack = [Element("", 0)]
    page.tokens.append(0)
    pieces: list[str] = []
    linked, link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            parent = stack[-1]
            token = token_of(parent.token, " " + text)
            page.blocks.append(Block(parent, text, min(linked, len(text)), token))
            page.tokens.append(token)
            page.parents[token] = parent.token
        pieces.clear()
        linked = 0

    while at < len(html):
        tag = MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            pieces.append(text)
            linked += len(text) if link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            link = 0 if tag["end"] else len(stack)
        elif name in SKIPPED and not tag["end"]:
            close = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            if close:
                at = close.start()
            elif name in ("script", "style"):
                break
        elif name in BLOCKS:
            end_block()
            if tag["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
                if depth:
                    del stack[depth:]
            else:
                closed = CLOSES.get(name, ())
                while stack[-1].name == "p" or stack[-1].name in closed:
                    stack.pop()
                if name not in EMPTY:
                    stack.append(opened(stack[-1], name, tag["more"]))
                    page.tokens.append(stack[-1].token)
                    page.parents[stack[-1].token] = stack[-2].token
            if link > len(stack):
                link = 0
    end_block()
    return page


def opened(parent: Element, name: str, attributes: str) -> Element:
    """The element that a start tag opens.  Numbers in labels tell pages apart, not roles."""
    labels = " ".join(filter(None, (x for found in LABELS.findall(attributes) for x in found))).lower() if attributes else ""
    words = {name, *re.findall("[a-z]+", labels)} if name not in ("html", "body") else set()
    aside = parent.aside or not words.isdisjoint(ASIDE) or (not parent.content and not words.isdisjoint(PAGE_HEAD))
    content = not aside and (parent.content or name in CONTENT or "main" in words)
    return Element(name, token_of(parent.token, f"{name} {re.sub('[0-9]+', '', labels)}"), aside, content)


def menu_slots(blocks: list[Block]) -> set[int]:
    """Slots of one page that mostly hold links."""
    size, linked = Counter(), Counter()
    for block in blocks:
        size[block.parent.token] += len(block.text)
        linked[block.parent.token] += block.linked
    return {slot for slot, n in size.items() if linked[slot] > MAX_LINK_SHARE * n}


def article_of(page: Page, constant: list[int] | None, order: list[int] | None, menus: list[int] | None) -> str:
    """Text of a page outside its host's template, menus and the like.

    ``order`` lists the template's tokens as they follow one another.  On a
    page where they come in another order the template doesn't hold.
    """
    kept = [b for b in page.blocks if not b.parent.aside]
    if any(b.parent.content for b in kept):
        kept = [b for b in kept if b.parent.content]
    else:
        links = menu_slots(kept) if menus is None else set(menus)
        kept = [b for b in kept if b.parent.token not in links]
    if constant:
        rank = {token: i for i, token in enumerate(order)}
        places = [rank[t] for t in dict.fromkeys(page.tokens) if t in rank]
        if places == sorted(places):
            fixed = set(constant)
            # Where nothing varies, nothing tells the article from its frame.
            kept = [b for b in kept if b.token not in fixed] or kept
    return "\n".join(b.text for b in kept)


def page_tokens(pages: DataFrame) -> DataFrame:
    """Distinct tokens of each page: whether it is ``text``, how often it occurs, its first place.

    ``size`` and ``linked`` count the characters of text right inside an element.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for host, key, html in batch.iloc[at : at + 500].itertuples(index=False):
                    page = read_page(html)
                    size, linked = Counter(), Counter()
                    for block in page.blocks:
                        size[block.parent.token] += len(block.text)
                        linked[block.parent.token] += block.linked
                    texts = {block.token for block in page.blocks}
                    out += [
                        (host, key, token, page.parents.get(token, 0), token in texts, n, place, size[token], linked[token])
                        for place, (token, n) in enumerate(Counter(page.tokens).items())
                    ]
                yield pd.DataFrame(out, columns=names)

    schema = "host string, page long, token long, parent long, text boolean, n long, place long, size long, linked long"
    names = [c.split()[0] for c in schema.split(", ")]
    return pages.mapInPandas(rows, schema)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host with at least ``MIN_PAGES`` pages, given ``host, page, html``.

    ``constant`` holds the tokens of texts that belong to the template,
    ``order`` those of their classes as they follow one another on a page, and
    ``menus`` the slots that mostly hold links.
    """
    half = F.lit((1 << 31) - 1)
    vector = [F.sum(F.xxhash64("page", "n", F.lit(seed)).bitwiseAND(half)).alias(name) for seed, name in ((1, "v"), (2, "w"))]
    tokens = (
        page_tokens(pages)
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            *vector,
            F.first("parent").alias("parent"),
            F.first("text").alias("text"),
            F.avg("place").alias("place"),
            F.sum("size").alias("size"),
            F.sum("linked").alias("linked"),
        )
        .where(F.col("pages") >= MIN_PAGES)
    )
    tokens = durable(tokens)
    hosts = tokens.where("token = 0").select("host", F.col("pages").alias("all"))
    frequent = tokens.join(hosts, "host").where(F.col("pages") >= MIN_SHARE * F.col("all"))
    # Text is part of the template when its class also holds the element around it.
    around = frequent.select("host", F.col("token").alias("parent"), "v", "w")
    texts = frequent.where("text").join(around, ["host", "parent", "v", "w"])
    classes = texts.select("host", "v", "w").distinct()
    ordered = frequent.join(classes, ["host", "v", "w"], "left_semi").groupBy("host").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "token"))), lambda t: t["token"]).alias("order")
    )
    menus = tokens.where((F.col("size") > 0) & (F.col("linked") > MAX_LINK_SHARE * F.col("size")))
    return (
        hosts.select("host")
        .join(texts.groupBy("host").agg(F.collect_list("token").alias("constant")), "host", "left")
        .join(ordered, "host", "left")
        .join(menus.groupBy("host").agg(F.collect_list("token").alias("menus")), "host", "left")
        .withColumn("menus", F.coalesce("menus", F.array().cast("array<long>")))
    )


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Adds ``article``, the main text of each page, one line per block.

    A null or empty page has an empty article.  Pages with a null or odd
    ``url`` share one nameless host.  Repeated rows all get their text; a
    column ``article`` of the table is replaced, others stay as they are.
    """
    host, key, found = (free_name(pages, name) for name in ("host", "page", "template"))
    name = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    rows = pages.withColumns({host: name, key: F.xxhash64(url, html)})
    written = rows.where(F.length(html) > 0).select(F.col(host).alias("host"), F.col(key).alias("page"), F.col(html).alias("html"))
    templates = durable(deduce_templates(written.select("host", "page", "html")))
    size = templates.agg(F.sum(F.greatest(F.size("order"), F.lit(0)) + F.size("menus"))).first()[0] or 0
    template = templates.select(F.col("host").alias(host), F.struct("constant", "order", "menus").alias(found))
    if size <= BROADCAST_TOKENS:
        joined = rows.join(F.broadcast(template), host, "left")
    else:
        # A host with very many pages is spread over several tasks.
        salt = free_name(pages, "salt")
        spread = template.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        joined = rows.withColumn(salt, F.pmod(F.col(key), F.lit(SALTS))).join(spread, [host, salt], "left").drop(salt)

    @F.pandas_udf("string")
    def article(texts: pd.Series, constant: pd.Series, order: pd.Series, menus: pd.Series) -> pd.Series:
        rows = zip(texts, constant, order, menus)
        return pd.Series([article_of(read_page(t), *map(listed, x)) if t else "" for t, *x in rows], dtype=object)

    parts = [F.col(found)[part] for part in ("constant", "order", "menus")]
    return joined.withColumn("article", article(F.col(html), *parts)).drop(host, key, found)


def listed(values: np.ndarray | None) -> list[int] | None:
    return None if values is None else values.tolist()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, with its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = extract_articles(pages.select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
