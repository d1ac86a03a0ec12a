"""Main text of web pages, by deducing each host's page template.

Tokens of a page are its elements, each told apart by its classes and by the
elements around it, and the blocks of text outside articles. Tokens that occur
equally often on every page of a host form an equivalence class. Classes on
most of its pages nest in one another, as each token names what it lies in,
and make up the template. What the template leaves open are slots: those of
its article elements hold the main text. Without such, all slots do but
those for menus, adverts, comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import cut_lineage

# A host needs so many pages before its repeated text counts as template.
LEAST_PAGES = 4
# Tasks that share the classes and the pages of one host.
SHARES = 16

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)

RAW = frozenset("script style title textarea noscript template svg iframe object select option math canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that authors often leave open; nothing counts as lying in them.
FLAT = VOID | frozenset("p li dt dd tr td th thead tbody".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
APART = frozenset("nav footer aside form menu dialog button fieldset".split())
APART_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side-bar|menu\w*|nav\w*|breadcrumbs?|footer|masthead|site-header|page-header|cookies?|consent|gdpr|notices?|"
    r"alert|popup|modal|overlay|comments?|comment-\w+|respond|replies|disqus|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|widget|pagination|pager|skip-link|toolbar|"
    r"complementary|navigation|contentinfo|search|dialog)(?:$|[\s_-])", re.I)


def blocks(html: str) -> Iterator[tuple[str, str, bool]]:
    """The page in order as (tag with its classes, "", ...) and ("", block of text, whether in the article).

    Text in scripts, menus, adverts and the like comes with a tag of "-".
    """
    at, parts, skip, depth = 0, [], "", 0
    article: list[str] = []

    def flush():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        return [("-" if skip else "", text, bool(article))] if text else []

    n = len(html)
    while at < n:
        tag = _TAG.search(html, at)
        if tag is None:
            parts.append(html[at:])
            break
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] == "/", tag[3]
        if name in INLINE and not (attributes and not closing and name not in VOID and APART_WORDS.search(" ".join(map("".join, _NAMES.findall(attributes))))):
            if name == "br":
                parts.append(" ")
            if not (skip and name == skip):
                continue
        yield from flush()
        if name in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else n
            continue
        if closing:
            if skip == name:
                depth -= 1
                skip = skip if depth else ""
            elif article and name == article[-1] and not skip:
                article.pop()
            yield "/" + name, "", bool(article)
            continue
        names = " ".join(map("".join, _NAMES.findall(attributes))) if attributes else ""
        if skip and name in ("article", "main") and skip not in ("article", "main") and not APART_WORDS.search(names) and not article:
            skip, depth = "", 0  # an element that was never closed
        if skip:
            depth += name == skip
        elif name not in VOID and name not in ("body", "html") and (
                name in APART or name == "header" and not article or names and APART_WORDS.search(names) or attributes and _HIDDEN.search(attributes)):
            skip, depth = name, 1
        elif name in ("article", "main"):
            article.append(name)
        yield f"{name} {names}".rstrip(), "", bool(article)
    yield from flush()


def token(what: str, around: bytes = b"") -> bytes:
    return blake2b(around + what.encode("utf-8", "replace"), digest_size=8).digest()


def outline(html: str) -> Iterator[tuple[bytes, str, tuple[bytes, ...]]]:
    """The page's elements as (token, "", ...) and its blocks of text as (b"", text, tokens of the articles around).

    Text in menus, adverts and the like is left out.
    """
    within: list[tuple[str, bytes, tuple[bytes, ...]]] = [("", b"", ())]
    count: Counter[str] = Counter()
    for tag, text, inside in blocks(html):
        if text:
            if not tag:
                yield b"", text, (within[-1][2] or (b"",)) if inside else ()
        elif tag[0] == "/":
            name = tag[1:]
            while count[name]:
                last = within.pop()[0]
                count[last] -= 1
                if last == name:
                    break
        else:
            name = tag.partition(" ")[0]
            own = token(tag, within[-1][1])
            yield own, "", ()
            if name not in FLAT:
                count[name] += 1
                within.append((name, own, (*within[-1][2][-3:], own) if name in ("article", "main") else within[-1][2]))


def main_text(html: str, template: frozenset[bytes]) -> str:
    """The text in the slots of the template's articles, one block a line.

    If the template has none on this page, the page's own articles count, and
    without those all blocks that are not part of the template.
    """
    found = [(text, articles) for _, text, articles in outline(html) if text]
    for chosen in ([t for t, articles in found if not template.isdisjoint(articles)], [t for t, articles in found if articles]):
        if chosen:
            return "\n".join(chosen)
    return "\n".join(t for t, _ in found if not template or token("=" + t) not in template)


def templates(pages: DataFrame) -> DataFrame:
    """The template of each ``host``: the tokens in its valid equivalence classes, eight bytes each.

    A token's occurrence vector over the pages is kept as one combined hash, so
    no task ever holds a host's pages together. Valid classes have two tokens
    or more and lie on at least half of the host's pages.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, counts, sizes, names = [], [], [], []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                # Text in articles is never part of a template. The token of the page itself is 0.
                found = Counter(own or token("=" + text) for own, text, articles in outline(html or "") if not articles)
                found[bytes(8)] = 1
                listed += found
                counts += found.values()
                sizes.append(len(found))
                names.append(token(f"{url}\n{html}"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(np.frombuffer(b"".join(names), np.int64)[row]),
                                              pa.array(np.frombuffer(b"".join(listed), np.int64)), pa.array(counts, pa.int64())], names=["host", "page", "token", "n"])

    found = (pages.select("host", "url", "html").mapInArrow(tokens, "host string, page long, token long, n long")
             .groupBy("host", "token").agg(F.count("*").alias("pages"), F.sum("n").alias("total"), F.bit_xor(F.xxhash64("page", "n")).alias("vector")))
    # The page's own token is on all pages, so its class tells how many there are.
    classes = cut_lineage(found.where("pages > 1").groupBy("host", "pages", "total", "vector").agg(F.collect_list("token").alias("tokens")).where("size(tokens) > 1 OR tokens[0] = 0"))
    # A host may have most of the classes, so they are dealt out before they meet its page count.
    hosts = (classes.where(F.array_contains("tokens", F.lit(0).cast("long"))).where(F.col("pages") >= LEAST_PAGES)
             .select("host", F.col("pages").alias("all_pages"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    return (classes.where("size(tokens) > 1").withColumn("share", F.pmod(F.xxhash64("vector"), F.lit(SHARES)).cast("int")).join(hosts, ["host", "share"])
            .where("2 * pages >= all_pages").groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page, with its id and url.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks. A null or empty page has an
    empty text; pages without a url are judged without a template. Rows with
    equal or null ids stay apart; other columns are not read.
    """
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                          F.lower(F.regexp_extract(url_column, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"))
    deduced = templates(source.where("host <> ''"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, frozenset[bytes]] = {}
            texts = []
            for html, template in zip(batch.column(2), batch.column(3)):
                values = template.values.to_numpy() if template.is_valid else np.zeros(0, np.int64)
                key = values.tobytes()
                if key not in known:
                    known[key] = frozenset(key[k:k + 8] for k in range(0, len(key), 8))
                texts.append(main_text(html.as_py() or "", known[key]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    # A host may have most of the pages, so they are dealt out, and each share gets the host's template.
    dealt = source.withColumn("share", F.pmod(F.xxhash64("url", "html"), F.lit(SHARES)).cast("int"))
    shared = deduced.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (dealt.join(shared, ["host", "share"], "left").select("id", "url", "html", "template")
            .mapInArrow(run, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_column, "url": url_column}))
