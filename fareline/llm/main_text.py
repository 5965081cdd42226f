"""Main text of web pages: what differs between the pages of a host, within its content part."""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.DOTALL)
TAG_START = re.compile(r"</?[a-zA-Z]|<[!?]")
#: The same, but the first ``>`` ends a tag, and without one the next tag does.
PLAIN_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)([^<>]*)>?|<[!?][^<>]*>?|[^<]+|<", re.DOTALL)
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements within a line of text; they neither start nor end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn del em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text until their own end tag.
RAW = frozenset("script style textarea title noscript template iframe svg xmp".split())
#: Elements around the article.
AROUND = frozenset("head nav footer aside button select dialog menu script style textarea title noscript template iframe svg xmp".split())
#: Elements and class, id or role words that hint at a part around the article. Some pages
#: have them on a part that holds the article too, such as a form around the whole page.
AROUND_HINTS = frozenset(["form"])
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Readers' words differ from page to page as articles do.
REPLY_WORDS = frozenset("comment comments disqus".split())
#: Tasks that the pages of one host are dealt to.
SHARES = 32
ARTICLE = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article main content post entry story".split())


@dataclass
class Page:
    """A page's text blocks, each with the block element that it stands in.

    Elements with the same steps from the root are one node; a step is an element's name and
    its class, id and role words. Node 0 is the root, and a parent comes before its children.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    steps: list[str] = field(default_factory=lambda: [""])
    keys: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    known: dict[tuple[int, str], int] = field(default_factory=dict)

    def child(self, parent: int, step: str) -> int:
        node = self.known.setdefault((parent, step), len(self.steps))
        if node == len(self.steps):
            self.parents.append(parent)
            self.steps.append(step)
            self.keys.append(_key(self.keys[parent], step))
        return node


def _key(*values: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, values)).encode(), digest_size=8).digest(), "little", signed=True)


def read_page(page: str) -> Page:
    """Find the text blocks of a page.

    A paragraph ends where the next block starts, as browsers have it; missing end tags are
    tolerated. After a tag whose quotes never close, tags end at the next ``>``. The time
    taken grows with the length of the page, however odd it is.
    """
    out = Page()
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    at, length, token_at = 0, len(page), TOKEN.match

    def block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            out.blocks.append((stack[-1][1] if stack else 0, text))

    def close() -> str:
        name = stack.pop()[0]
        opened[name] -= 1
        return name

    while at < length:
        token = token_at(page, at)
        if token[0] == "<" and TAG_START.match(page, at) and token_at != PLAIN_TOKEN.match:
            token_at = PLAIN_TOKEN.match
            token = token_at(page, at)
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            if not token[0].startswith(("<!", "<?")):
                parts.append(html.unescape(token[0]))
        elif name in INLINE:
            if name == "br":
                parts.append(" ")
        elif token[1]:
            block()
            if opened[name]:
                while close() != name:
                    pass
        else:
            block()
            if stack and stack[-1][0] == "p":
                close()
            if stack and stack[-1][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                close()
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else length
            elif name not in EMPTY and not token[3].endswith("/"):
                words = " ".join(next(filter(None, m.groups()), "") for m in MARK.finditer(token[3]))
                step = ".".join([name, *re.findall(r"[A-Za-z]+", words.lower())])
                stack.append((name, out.child(stack[-1][1] if stack else 0, step)))
                opened[name] += 1
    block()
    return out


def _is(step: str, names: frozenset[str], words: frozenset[str] = frozenset()) -> bool:
    name, *marks = step.split(".")
    return name in names or not words.isdisjoint(marks)


def _hinted(step: str) -> bool:
    return step.split(".")[0] not in ("html", "body") and _is(step, AROUND_HINTS, AROUND_WORDS)


def _within(page: Page, test: Callable[[int], bool]) -> list[bool]:
    """For every node, whether it or an element around it passes the test."""
    out = [False] * len(page.steps)
    for node in range(1, len(out)):
        out[node] = out[page.parents[node]] or test(node)
    return out


def article_nodes(page: Page, constant: frozenset[int] = frozenset()) -> list[bool]:
    """Which nodes of a page belong to its article.

    These are the nodes within an article element, failing that within a part that is marked
    as content, failing that anywhere; never those within menus, footers and the like. A
    content part whose marks hint at something else as well (``post has-sidebar``) counts if
    most of the page's text is in it. Only blocks that are not ``constant`` (by their place in
    the page) have a say.
    """
    steps = page.steps
    outside = _within(page, lambda node: _is(steps[node], AROUND))
    varying = [(node, len(text)) for i, (node, text) in enumerate(page.blocks) if i not in constant and not outside[node]]
    held = [0] * len(steps)
    for node, size in varying:
        held[node] += size
    for node in range(len(steps) - 1, 0, -1):
        held[page.parents[node]] += held[node]

    def around(node: int) -> bool:
        replies = _is(steps[node], frozenset(), REPLY_WORDS) and not _is(steps[node], frozenset(), ARTICLE_WORDS)
        return _hinted(steps[node]) and (replies or 2 * held[node] <= held[0])

    left_out = [a or b for a, b in zip(outside, _within(page, around), strict=True)]
    for names, words in ((ARTICLE, frozenset()), (frozenset(), ARTICLE_WORDS)):
        inside = _within(page, lambda node, n=names, w=words: _is(steps[node], n, w))
        if any(inside[node] and not left_out[node] for node, _ in varying):
            return [a and not b for a, b in zip(inside, left_out, strict=True)]
    beside = _within(page, lambda node: _hinted(steps[node]) or steps[node].split(".")[0] == "header")
    return [not (a or b) for a, b in zip(left_out, beside, strict=True)]


def block_keys(page: Page) -> list[int | None]:
    """A key for every block that may be content: its node, its text and how often the page has it."""
    outside = _within(page, lambda node: _is(page.steps[node], AROUND))
    times = Counter(page.blocks)
    return [None if outside[node] else _key(page.keys[node], text, times[node, text]) for node, text in page.blocks]


def article_text(page: Page, template: frozenset[int]) -> str:
    """The article of a page, given the keys of its host's constant texts.

    Constant texts before and after the article are left out; those between its parts, such
    as headings that return on every page, belong to it.
    """
    constant = frozenset(i for i, key in enumerate(block_keys(page)) if key in template) if template else frozenset()
    inside = article_nodes(page, constant)
    own = [i for i, (node, _) in enumerate(page.blocks) if inside[node]]
    varying = [i for i in own if i not in constant]
    return "\n\n".join(page.blocks[i][1] for i in own if varying and varying[0] <= i <= varying[-1])


def _seen_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[str, int, int | None, int]] = []
        for host, text in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = read_page(text.as_py() or "")
            inside = article_nodes(page)
            keys = {block: key for block, key in zip(page.blocks, block_keys(page), strict=True) if key is not None}
            longest = sorted((b for b in keys if inside[b[0]]), key=lambda b: (-len(b[1]), page.keys[b[0]], b[1]))[:3]
            whole = _key(*(keys[b] for b in longest[:2]))
            rows += [(host, page.keys[node], None, whole) for node in {node for node, _ in keys}]
            for block, key in keys.items():
                beside = _key(*[keys[b] for b in longest if b != block][:2]) if block in longest else whole
                rows.append((host, page.keys[block[0]], key, beside))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "slot", "block", "beside"])


def infer_templates(pages: DataFrame) -> DataFrame:
    """The constant texts of each ``host``: ``template``, a list of :func:`block_keys`.

    Blocks of different pages are matched by their path. A text is part of the template if
    at least three pages and nine in ten of those with its path have it, each equally
    often; texts that differ are content. Pages count as one if the longest article
    blocks beside the text are the same, so copies of an article do not make it a template.
    """
    seen = pages.select("host", "html").mapInArrow(_seen_blocks, "host string, slot long, block long, beside long").distinct()
    counts = seen.groupBy("host", "slot", "block").agg(F.count("*").alias("n")).where("block is null or n >= 3").checkpoint()
    slots = counts.where("block is null").select("host", "slot", F.col("n").alias("of"))
    constant = counts.where("block is not null").join(slots, ["host", "slot"]).where("10 * n >= 9 * of")
    return constant.groupBy("host").agg(F.sort_array(F.collect_set("block")).alias("template"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(batch.column("html"), batch.column("template"), strict=True)
        texts = [article_text(read_page(page.as_py() or ""), frozenset(template.as_py() or ())) for page, template in columns]
        counts = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), counts], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Texts that
    stay the same on the pages of a host don't start or end an article (see :func:`infer_templates`; pages
    without a host in their address form a group), then every page is searched for its own
    article (see :func:`article_nodes`). Blocks are joined by an empty line; character
    references are decoded and white space within a block becomes one space. Null and empty
    pages, and pages without an article, have an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    # Stored, so that Spark knows their size: few templates are broadcast and no page is
    # shuffled. Many are joined by host and share, so one host's pages go to many tasks.
    path = run_dir(pages.sparkSession, "templates")
    infer_templates(pages).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = pages.withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).cast("int"))
    return shared.join(templates, ["host", "share"], "left").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
