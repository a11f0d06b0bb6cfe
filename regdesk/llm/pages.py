"""Main text of web pages, without the template that pages of one host share.

A token is a container or a text at its place in the tags. Tokens that occur equally
often on the same pages of a host form a class: the software of the host wrote them
together. The class that is on nearly all pages is the template; one on some of them,
with a container of its own around its text, is an optional part nested in it. What
lies between differs by page. Of that, parts whose tag or class tells that they lie
beside an article are left out, unless the host marks most of its own text in that way.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regdesk.llm.hashing import utf8
from regdesk.session import work_folder

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*>|[^>]*(?:>|\Z))|([^<]+|<)", re.S | re.I)
MARK = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME = re.compile(r"[^\W\d_]+")
# Classes that tell what a part has beside it, such as "no-sidebar".
BESIDE = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
WHOLE = set("html body main".split())
# Table parts that end when the next one begins, and what they end.
CELLS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
# Parts of a page that are not its article, by tag and by words of class, id or role.
ASIDE_TAGS = set("aside button dialog footer form head header iframe menu nav select title".split())
ASIDE_MARKS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer form header login menu modal nav navbar navigation newsletter notice popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split())
# Words that often mean something else next to a word of the text, as in "share-price" or "entry-header";
# next to a word for a part of the layout they do not.
DOUBTFUL = set("alert form header related search share".split())
LAYOUT = set("bar block bottom box button buttons container global icons inner left links list main page panel right row "
             "section site top wrap wrapper".split())
# A class is the template if it is on this share of a host's pages, and an optional part from the smaller share on.
TEMPLATE_SHARE, PART_SHARE = 0.9, 0.05
# Texts without a container of their own, and optional parts, have to be on so many different pages.
LEAST_PAGES = 10
# A tag or word that marks more than this share of a host's own text does not tell what lies beside an article.
PLAIN_SHARE = 0.75
HOST_SHARES = 64
# Templates of all hosts go to every executor up to this size; larger ones are joined by a shuffle.
BROADCAST_BYTES = 8 << 20
NONE: frozenset[str] = frozenset()


class Place(NamedTuple):
    """Where a text is: a hash of the tags around it, whether the nearest has a class or id, whether in an article."""

    path: int
    named: bool
    article: bool


ROOT = Place(0, False, False)


def _signs(values: str) -> set[str]:
    """Words in ``values`` of class, id or role that mark an aside; doubtful ones start with a question mark."""
    found = set()
    for value in BESIDE.sub("", values).split():
        words = set(NAME.findall(value))
        doubtful = words - ASIDE_MARKS - LAYOUT
        found |= {f"?{w}" if doubtful and w in DOUBTFUL else w for w in words & ASIDE_MARKS}
    return found


def blocks(page: str, plain: frozenset[str] = NONE, links: list[int] | None = None) -> Iterator[tuple[Place, frozenset[str], str]]:
    """(place, signs, text) of each block of text.

    ``signs`` are the tags and words around it, but for those in ``plain``, that mark
    what is not part of an article. White space in a block is one space, character
    references are decoded; an unclosed tag ends with the tag around it. ``links``
    gets the length of each block's linked text. The time taken is in proportion to
    the page's length, however deep its tags nest.
    """
    stack, parts, at = [("", ROOT, NONE)], [], (ROOT, NONE)
    depths, linked, linked_chars = defaultdict(list), False, 0

    def block() -> Iterator[tuple[Place, frozenset[str], str]]:
        nonlocal linked_chars
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            if links is not None:
                links.append(min(linked_chars, len(text)))
            yield *at, text
        linked_chars = 0

    def push(name: str, place: Place, signs: frozenset[str]) -> None:
        depths[name].append(len(stack))
        stack.append((name, place, signs))

    def close(*names: str, within: str = "") -> None:
        """End the innermost open tag of ``names``, if it lies in the innermost ``within``, and all in it."""
        depth = max((depths[n][-1] for n in names if depths[n]), default=0)
        if depth > (depths[within][-1] if depths[within] else 0):
            for name, *_ in stack[depth:]:
                depths[name].pop()
            del stack[depth:]

    for match in TOKEN.finditer(page):
        _, closing, name, rest, text = match.groups()
        if text is not None:
            if bool(stack[-1][2]) == bool(at[1]):
                parts.append(text)
                linked_chars += len(text) if linked else 0
            elif text := " ".join(html.unescape(text).split()):  # an aside within a line, such as a button
                if links is not None:
                    links.append(len(text) if linked else 0)
                yield *stack[-1][1:], text
            continue
        if name is None:
            continue
        name, values = name.lower(), ""
        if name == "a":
            linked = not closing
        if not closing:
            values = " ".join(m[1] or m[2] or m[3] or "" for m in MARK.finditer(rest)).lower()
        if name in CELLS and not closing:
            yield from block()
            close(*CELLS[name], within="table")
        _, above, signs = stack[-1]
        own = frozenset() if name in WHOLE or not values else frozenset(_signs(values))
        if name in ASIDE_TAGS:
            own = own | {name}
        if own:
            own = own - plain - ({"header", "?header"} if above.article else NONE)  # an article's header has its title
            signs = signs | own
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif closing and stack[-1][2]:
                close(name)
                if stack[-1][0] not in INLINE and stack[-1][1:] != at:
                    yield from block()
                    at = stack[-1][1:]
            elif not closing and signs and name not in VOID:
                push(name, above, signs)
            continue
        yield from block()
        if closing:
            close(name)
        elif name not in VOID:
            if name in ("p", "li"):
                depth = len(stack) - 1
                while stack[depth][0] in INLINE:
                    depth -= 1
                if stack[depth][0] == name:
                    close(name)
                    _, above, signs = stack[-1]
                    signs = signs | own
            # Without numbers, which differ by page.
            marks = sorted(set(NAME.findall(BESIDE.sub("", values))))[:4]
            path = xxhash.xxh64_intdigest(utf8(".".join([name, *marks])), above.path)
            push(name, Place(path, bool(marks), above.article or name == "article"), signs)
        at = stack[-1][1:]
    yield from block()


def _signed(number: int) -> int:
    return (number + (1 << 63)) % (1 << 64) - (1 << 63)


def _token(place: Place, text: str) -> int:
    return _signed(xxhash.xxh64_intdigest(utf8(text), place.path))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


OUTLINE = pa.schema([(name, pa.string()) for name in ("host", "signs")] + [
    (name, pa.int64()) for name in ("token", "container", "chars", "links", "kind", "vector")])
OUTLINED = "host string, signs string, token long, container long, chars long, links long, kind long, vector long"
TEMPLATE = pa.schema([("host", pa.string()), ("plain", pa.list_(pa.string())), ("template", pa.list_(pa.int64()))])


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page with text, token 0 and each of its tokens.

    ``container`` is the named container right around a text, or the token itself for
    a container. ``kind`` is one of 63 bits, the same for copies. The exclusive or of
    ``vector`` over pages stands for how often a token is on each.
    """
    for batch in batches:
        rows = []
        for host, number, page in zip(*(c.to_pylist() for c in batch.columns)):
            links, found, texts, holds = [], {}, defaultdict(list), Counter()
            for i, (place, signs, text) in enumerate(blocks(page or "", links=links)):
                container = _signed(place.path) if place.named else 0
                key = " ".join(sorted(signs)), _token(place, text), container
                times, chars, linked = found.get(key, (0, 0, 0))
                found[key] = times + 1, chars + len(text), linked + links[i]
                texts[signs].append(text)
                holds[container] += 1
            if found:
                # Menus and adverts may differ between copies, so the kind of text that there is most of tells.
                kind = 1 << _token(ROOT, max(map("\n".join, texts.values()), key=len)) % 63
                own = xxhash.xxh64_intdigest(utf8(page), (number or 0) % (1 << 64))
                vector = lambda times: _signed(own * (2 * times + 1))
                rows.append((host, "", 0, 0, 0, 0, kind, vector(1)))
                rows += [(host, "", c, c, 0, 0, kind, vector(times)) for c, times in holds.items() if c]
                rows += [(host, *key, chars, linked, kind, vector(times)) for key, (times, chars, linked) in found.items()]
        yield _table(rows, OUTLINE)


def _deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that mark no asides on a host, and its template's tokens outside of asides."""
    for batch in batches:
        rows = []
        for host, parts, shared in zip(*(c.to_pylist() for c in batch.columns)):
            own, total, linked, again = Counter(), Counter(), Counter(), Counter()
            for part in parts:
                signs = frozenset(part["signs"].split())
                own[signs] += part["chars"]
                for sign in signs:
                    total[sign] += part["chars"]
                    linked[sign] += part["links"]
                    again[sign] += part["again"]
            for token in shared or ():
                own[frozenset(token["signs"].split())] -= token["chars"]
            plain = {sign for sign in total if sum(n for signs, n in own.items() if sign in signs) > PLAIN_SHARE * own.total()
                     or sign[0] == "?" and 2 * max(linked[sign], again[sign]) < total[sign]}
            kept = [t for t in shared or () if plain.issuperset(t["signs"].split())]
            # Where few pages share most of their text, they are versions of one article.
            article = [part for part in parts if plain.issuperset(part["signs"].split())]
            differ = 2 * sum(part["again"] for part in article) < sum(part["chars"] for part in article)
            rows.append((host, sorted(plain), [t["token"] for t in kept if differ or not t["few"]]))
        yield _table(rows, TEMPLATE)


def templates(pages: DataFrame, folder: str) -> DataFrame:
    """For each host of ``pages`` (host, page_id, html): ``template``, the tokens of its template and
    optional parts outside of asides, and ``plain``, the tags and words that do not mark asides there.

    Copies of a page count as one different page, so that a text is not taken for a
    template's because its page was stored often. The counts of tokens are written
    to ``folder``, so that each page is parsed once for them.
    """
    pages.select("host", F.col("page_id").cast("long"), "html").mapInArrow(_outline, OUTLINED).groupBy(
        "host", "signs", "token", "container").agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("links").alias("links"),
        F.bit_count(F.bit_or("kind")).alias("kinds"), F.bit_xor("vector").alias("vector")).write.parquet(f"{folder}/tokens")
    tokens = pages.sparkSession.read.parquet(f"{folder}/tokens")
    parts = tokens.groupBy("host", "signs").agg(
        F.sum("chars").alias("chars"), F.sum("links").alias("links"),
        F.sum(F.when(F.col("kinds") > 1, F.col("chars")).otherwise(0)).alias("again"),
        F.max(F.when(F.col("token") == 0, F.col("pages"))).alias("pages"))
    hosts = parts.groupBy("host").agg(
        F.max("pages").alias("all_pages"), F.collect_list(F.struct("signs", "chars", "links", "again")).alias("parts"))

    # All tokens of a class are on each of its pages, so a class is no longer than a page.
    classes = tokens.where("kinds > 1 and token != 0").groupBy("host", "pages", "vector").agg(
        F.collect_list(F.when(F.col("token") == F.col("container"), F.col("token"))).alias("containers"),
        F.collect_list(F.when(F.col("token") != F.col("container"), F.struct(
            "token", "container", "signs", "chars", "kinds"))).alias("texts"))
    held = F.expr("array_contains(containers, text.container)")
    many, whole = F.col("text.kinds") >= LEAST_PAGES, F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages")
    shared = classes.where(F.size("texts") > 0).join(hosts.select("host", "all_pages"), "host").where(
        F.col("pages") >= PART_SHARE * F.col("all_pages")).withColumn("text", F.explode("texts")).where(
        whole & many | held & (whole | many)).groupBy("host").agg(
        F.collect_list(F.struct("text.token", "text.signs", "text.chars", (~many).alias("few"))).alias("shared"))
    return hosts.join(shared, "host", "left").select("host", "parts", "shared").mapInArrow(
        _deduce, "host string, plain array<string>, template array<long>")


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text`` in place of ``html``: the article's blocks, a line each.

    A null or empty page, or one without an article, gives an empty text; pages
    without a host in their url are taken as one host's.
    """
    at = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", at.alias("host"))
    schema = "page_id long, url string, text string"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, plain, template in zip(*(batch.column(c) for c in ("html", "plain", "template"))):
                shared = set(template.as_py() or ())
                texts.append("\n".join(
                    text for place, signs, text in blocks(page.as_py() or "", frozenset(plain.as_py() or ()))
                    if not signs and not (shared and _token(place, text) in shared)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    folder = work_folder(pages.sparkSession, "pages")
    templates(hosted, folder).write.parquet(f"{folder}/templates")
    found = pages.sparkSession.read.parquet(f"{folder}/templates")
    size = found.agg(F.sum(F.octet_length("host") + 8 * F.size("template") + 16 * F.size("plain"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        met = hosted.join(F.broadcast(found), "host", "left")
    else:  # in one of several shares of each host, so that a large host is many tasks' work
        shares = found.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
        met = hosted.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int")).join(
            shares, ["host", "share"], "left")
    return met.select(F.col("page_id").cast("long"), "url", "html", "plain", "template").mapInArrow(extract, schema)


def main_text_report(pages: DataFrame) -> DataFrame:
    """One row per page: the text and its length in code points."""
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
