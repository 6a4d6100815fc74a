"""The main text of web pages."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.numbering import number_rows
from mrrkit.llm.workers import arrow_udf
from mrrkit.plans.lineage import materialize

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is no markup; it ends at their own end tag only.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
#: Elements never part of an article, nor anything in them.
_APART = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "object", "video", "audio", "dialog"}
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li td th tr dt dd pre blockquote figcaption caption hr summary address".split())
#: Elements that must be closed, so that what they enclose is certain.
_CONTAINERS = _APART | set("html body main article header section div ul ol dl table figure details fieldset".split())
#: Elements that hold the whole page or article, whose class often tells what else is on it ("sidebar", "has-comments").
_WHOLE = {"html", "body", "main", "article"}
#: Whole names in class, id or role that mark a part as no article text.
_ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsored subscribe toolbar widget complementary contentinfo "
    "ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comments-area cookie-banner cookie-consent "
    "cookie-notice disqus-thread main-menu main-nav nav-links nav-menu newsletter-signup page-footer post-navigation "
    "related-articles related-posts share-buttons sharing-buttons site-footer site-header site-nav site-navigation "
    "social-links social-share widget-area".split()
)


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, without menus, adverts and other set-apart parts.

    Each block comes with whether an ``article`` or ``main`` element encloses
    it. If any does, the others are left out. White space in a block is one space.
    """
    html = html or ""
    blocks: list[tuple[str, bool]] = []
    open_parts: list[tuple[str, bool, bool]] = []  # name, set apart, inside an article
    parts: list[str] = []
    at, skip_block = 0, False

    def end_block() -> None:
        words = " ".join("".join(parts).split())
        if words:
            blocks.append((words, bool(open_parts) and open_parts[-1][2]))
        parts.clear()

    while tag := _MARKUP.search(html, at):
        apart = skip_block or (bool(open_parts) and open_parts[-1][1])
        if not apart and tag.start() > at:
            parts.append(unescape(html[at : tag.start()]))
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name in _CONTAINERS:
            end_block()
            skip_block = False
            if closing:
                names = [part[0] for part in open_parts]
                if name in names:
                    del open_parts[len(names) - 1 - names[::-1].index(name) :]
            elif not tag[3].endswith("/"):
                within = bool(open_parts) and open_parts[-1][2]
                apart = bool(open_parts) and open_parts[-1][1]
                apart |= name in _APART or (name == "header" and not within)
                apart |= name not in _WHOLE and _is_aside(tag[3])
                open_parts.append((name, apart, within or name in ("article", "main")))
        elif name in _BLOCKS:
            end_block()
            skip_block = not closing and _is_aside(tag[3])
        elif name == "br":
            parts.append(" ")
    if not (skip_block or (open_parts and open_parts[-1][1])):
        parts.append(unescape(html[at:]))
    end_block()
    return [b for b in blocks if b[1]] or blocks


def _is_aside(attributes: str) -> bool:
    return any(
        name in _ASIDE_NAMES
        for marks in _MARKS.finditer(attributes)
        for name in (marks[1] or marks[2] or marks[3] or "").lower().replace("_", "-").split()
    )


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of the two lists of lines."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    # The last place in b of the best chain of each length, and for each line in a how its chain goes on.
    ends: list[int] = []
    tops: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, tops[k - 1] if k else None)
            ends[k : k + 1] = [j]
            tops[k : k + 1] = [link]
    found, link = set(), tops[-1] if tops else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def repeated_lines(
    lines: list, sizes: list[int], sure: bool, path: str, neighbours: list[tuple[str, list]], frame: set
) -> list[int]:
    """Places in ``lines`` of what the site repeats: its ``frame``, and what the neighbour with the nearest URL path shares.

    A neighbour that shares over half of the characters outside the frame is a near copy of the
    page, whose shared lines are text, so the next one is asked.

    ``sure`` lines are an article's own, which may quote another page or have headings that each
    page has. Of them only the frame before and after the text counts, where a neighbour has it
    too, such as a call to subscribe. If it is over half of the article, it is copied text.
    """
    near = sorted(neighbours, key=lambda n: -len(commonprefix([path, n[0]])))
    if sure:
        shared = shared_lines(lines, near[0][1]) if frame and near else set()
        own = [i for i, line in enumerate(lines) if line not in frame or i not in shared]
        ends = [*range(own[0]), *range(own[-1] + 1, len(lines))] if own else []
        return ends if 2 * sum(sizes[i] for i in ends) <= sum(sizes) else []
    own = {i for i, line in enumerate(lines) if line not in frame}
    size = sum(sizes[i] for i in own)
    for _, other in near:
        shared = own & shared_lines(lines, other)
        if 2 * sum(sizes[i] for i in shared) <= size:
            own -= shared
            break
    return [i for i in range(len(lines)) if i not in own]


def _blocks(html: str) -> Column:
    @arrow_udf("array<struct<text:string,sure:boolean>>")
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("sure", pa.bool_())]))
        for pages in batches:
            yield pa.array([[{"text": t, "sure": s} for t, s in page_blocks(p.as_py())] for p in pages], kind)

    return blocks(html)


def _repeated(page: Column, before: str, after: str) -> Column:
    @arrow_udf("array<int>")
    def repeated(own: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        out = []
        for page, *others in zip(own.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True):
            same_host = [(o["path"], o["lines"]) for o in others if o and o["host"] == page["host"]]
            frame = set(page["frame"] or ())
            out.append(repeated_lines(page["lines"], page["sizes"], page["sure"], page["path"], same_host, frame))
        return pa.array(out, pa.list_(pa.int32()))

    return repeated(page, before, after)


def _frames(pages: DataFrame) -> DataFrame:
    """The lines that over three quarters of a host's pages hold, on hosts with three pages or more."""
    lines = pages.select("host", F.explode(F.array_distinct("lines")).alias("line"))
    held = lines.groupBy("host", "line").agg(F.count("*").alias("n")).filter("n > 2")
    sizes = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    return held.join(sizes, "host").filter("4 * n > 3 * n_pages").groupBy("host").agg(F.collect_list("line").alias("frame"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per row of ``pages``.

    The text is the article's blocks in page order, one per line, with
    character references decoded. What the site repeats is found by comparing
    its pages: pages of a host with equal lines count as one, and lines that over
    three quarters of the host's pages hold are its frame. The pages are then ordered by URL
    path, each is aligned with its nearest neighbour by a longest common subsequence
    of lines, and shared lines are deleted, unless the neighbour is a near copy. On a host with
    two different pages, nothing tells a frame from copied text, so lines
    that make up over half of a page stay. Text that an ``article`` or ``main`` element
    encloses loses only the frame at its start and end (see :func:`repeated_lines`).

    Pages are compared by hashes of their lines. Each page is parsed once for these and
    once for its text, which is cheaper than to store the texts in between.

    A null or empty page has the text ''. Pages without a URL are compared
    with each other. An empty table gives an empty result.
    """
    address = F.lower(F.coalesce("url", F.lit("")))
    sure = F.exists("blocks", lambda b: b.sure)
    content = F.concat_ws("\n", sure.cast("string"), F.col("blocks.text"))
    parsed = pages.select(
        "page_id",
        "url",
        _blocks("html").alias("blocks"),
        F.regexp_extract(address, r"^[^/?#]*//([^/?#]*)", 1).alias("host"),
        F.regexp_extract(address, r"^(?:[^/?#]*//[^/?#]*)?([^?#]*)", 1).alias("path"),
    ).withColumn("digest", F.unhex(F.sha2(content.cast("binary"), 256)))
    copy = ["host", "digest"]
    outlines = parsed.filter(F.size("blocks") > 0).select(
        *copy,
        "path",
        F.transform("blocks", lambda b: F.xxhash64(b.text)).alias("lines"),
        F.transform("blocks", lambda b: F.length(b.text)).alias("sizes"),
        sure.alias("sure"),
    )
    firsts = [F.first(c).alias(c) for c in ("lines", "sizes", "sure")]
    distinct = materialize(outlines.groupBy(*copy).agg(F.min("path").alias("path"), *firsts), "distinct-pages")
    order = ["host", "path", "digest"]
    frames = materialize(_frames(distinct), "frames")
    framed = distinct.join(frames, "host", "left").repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = number_rows(framed, [], "at", "neighbours")
    page = F.struct("host", "path", "lines")
    before = ranked.select((F.col("at") + 1).alias("at"), page.alias("before"))
    after = ranked.select((F.col("at") - 1).alias("at"), page.alias("after"))
    compared = ranked.join(before, "at", "left").join(after, "at", "left")
    own = F.struct("host", "path", "lines", "sizes", "sure", "frame")
    compared = compared.select(*copy, _repeated(own, "before", "after").alias("repeated"))
    # Stored, so that Spark knows how few pages lose lines and need not shuffle all texts to find them.
    losing = materialize(compared.filter(F.size("repeated") > 0), "repeated-lines")
    kept = F.filter("blocks", lambda b, i: ~F.array_contains(F.coalesce("repeated", F.array().cast("array<int>")), i))
    text = F.array_join(F.transform(kept, lambda b: b.text), "\n")
    texts = parsed.join(losing, copy, "left").select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
