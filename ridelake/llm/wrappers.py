"""Main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over a page's tags: literal tags,
text slots, optional groups and repeated groups, without alternatives.  It starts
as the tag stream of one page.  Each further page of the host is aligned with it:
neighbouring equal stretches fold into a repeated group, and what only one side
has becomes optional.  Classes and ids that only one page has are left out of the
tags.  The slots select the text: all that pages mark as main, and what lies in
slots that are content on most pages without such a mark, but never menus,
adverts or other page furniture.  Outside a marked main region, text that most
differing pages of the host show before or after their own text is left out too.  A page that its wrapper does not match is read by the same rules for
furniture and regions, without slots.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import cut

# A quotation mark opens a quotation only right after an equals sign.
_PIECES = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|([^<]+|<)",
                     re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is never text of the page.
_RAW = frozenset("script style noscript template textarea svg annotation iframe object title select button".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others part blocks.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup "
                    "msubsup munder mover munderover".split())
# Elements, and whole names in class, id or role, that mark page furniture.  Names that only
# hold such a word, such as "right-sidebar" or "comments-open", often tell of a page's layout.
_FURNITURE = frozenset("nav header footer aside form menu dialog head".split())
_FURNITURE_NAMES = re.compile(
    r"(?<!\S)(?:site-)?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|header|footer|side-?bar|aside|cookie\w*|consent|"
    r"notice|alert|popup|modal|newsletter|subscribe|comments?|replies|disqus|share|social|related|breadcrumbs?|pagination|"
    r"widget|toolbar|masthead|complementary|contentinfo|search)(?:-(?:area|list|box|bar|links|buttons))?(?!\S)", re.IGNORECASE)
# Words that mark furniture as a part of a name too, as in "comment-thread", and those that then tell of a layout.
_FURNITURE_PARTS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo nav navigation navbar menu sidebar cookie cookies comment "
                             "comments newsletter breadcrumb breadcrumbs pagination footer social related".split())
_LAYOUT_PARTS = frozenset("no has with without open closed".split())
# Elements that hold the page's text whatever their names, and those that head an article inside one.
_NEVER_FURNITURE = frozenset("html body main article".split())
_HEADINGS = frozenset("header hgroup h1 h2 h3 h4 h5 h6".split())
_MAIN = frozenset(("article", "main"))
# What a head may hold; anything else ends it, as pages may leave </head> out.
_IN_HEAD = frozenset("base basefont bgsound link meta".split()) | _RAW
_CLOSED_BY = {"p": frozenset("p div article section ul ol table h1 h2 h3 h4 h5 h6 blockquote pre footer header nav aside form main".split()),
              "li": frozenset(("li",)), "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")),
              "th": frozenset(("td", "th", "tr")), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
              "option": frozenset(("option",))}


@dataclass
class Page:
    """A page as tag names and text blocks; ``slots`` gives the place of each block in ``tags``."""

    tags: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    slots: list[int] = field(default_factory=list)
    furniture: list[bool] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)


@lru_cache(maxsize=10_000)
def furniture_names(names: str) -> frozenset[str]:
    """Those of some classes, ids and roles that mark page furniture."""
    found = {m[0].lower() for m in _FURNITURE_NAMES.finditer(names)}
    for name in names.lower().split():
        parts = set(re.split("[-_]+", name))
        if len(parts) > 1 and parts & _FURNITURE_PARTS and not parts & _LAYOUT_PARTS:
            found.add(name)
    return frozenset(found)


def read_page(source: str | None) -> Page:
    """Part a whole page into block tags and text blocks with decoded references and single spaces."""
    page, text = Page(), []
    # Name, in furniture, in main region, and whether it lies inside a line.  Of the inline
    # elements only furniture, and those of the same name inside it, are kept here.
    open_tags: list[tuple[str, bool, bool, bool]] = []
    open_names: Counter[str] = Counter()

    def start(*tag) -> None:
        open_tags.append(tag)
        open_names[tag[0]] += 1

    def end(depth: int) -> None:
        open_names.subtract(tag[0] for tag in open_tags[depth:])
        del open_tags[depth:]

    def innermost(name: str) -> int:
        """Place of the innermost open element of a name, which is open."""
        return next(d for d in range(len(open_tags) - 1, -1, -1) if open_tags[d][0] == name)

    def outer() -> int:
        """Place of the innermost open block element, or -1."""
        return next((d for d in range(len(open_tags) - 1, -1, -1) if not open_tags[d][3]), -1)

    def end_block() -> None:
        words = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if words:
            page.slots.append(len(page.tags))
            page.tags.append("#")
            page.blocks.append(words)
            _, furniture, main, _ = open_tags[outer()] if outer() >= 0 else ("", False, False, False)
            page.furniture.append(furniture)
            page.main.append(main)

    source, at = source or "", 0
    last = source.rfind(">")
    while match := _PIECES.match(source, at) if at <= last else None:
        at = match.end()
        closing, name, rest, words = match.groups()
        if open_tags and open_tags[-1][0] == "head" and (words.strip() if words is not None else name and name.lower() not in _IN_HEAD):
            if not (closing and name.lower() == "head"):
                end(len(open_tags) - 1)
        if words is not None:
            if not (open_tags and open_tags[-1][3]):  # a share link or advert inside a line is left out of it
                text.append(words)
            continue
        if name is None:
            continue
        name = name.lower()
        if name in _RAW and not closing:
            if not rest.endswith("/"):
                close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
                at = close.end() if close else len(source)
            continue
        inline = name in _INLINE
        if name == "br":
            text.append(" ")
        names = " ".join(filter(None, (g for m in _NAMES.finditer(rest) for g in m.groups()))) if rest else ""
        if inline:
            if closing and open_names[name]:
                depth = innermost(name)
                if outer() > depth:
                    end_block()
                end(depth)
            elif not closing and name not in _VOID and (open_names[name] or furniture_names(names)):
                start(name, True, bool(open_tags) and open_tags[-1][2], True)
            continue
        end_block()
        if closing:
            if not open_names[name]:
                continue
            end(innermost(name))
            if name not in _CLOSED_BY:  # pages may leave those ends out
                page.tags.append(f"/{name}")
            continue
        while (depth := outer()) >= 0 and name in _CLOSED_BY.get(open_tags[depth][0], ()):
            end(depth)
        page.tags.append(f"{name} {names}".strip())
        if name not in _VOID and not rest.endswith("/"):
            _, furniture, main, _ = open_tags[-1] if open_tags else ("", False, False, False)
            main = main or name in _MAIN or "main" in names.lower().split()
            # An article's own heading is part of it.
            if name not in _NEVER_FURNITURE and not (main and name in _HEADINGS):
                marks = furniture_names(names) - ({"header"} if main else set())
                furniture = furniture or name in _FURNITURE or bool(marks)
            start(name, furniture, main, False)
    rest = source[at:].partition("<!--")[0]  # no tag ends here
    if rest.strip() and open_tags and open_tags[-1][0] == "head":
        end(len(open_tags) - 1)
    if not (open_tags and open_tags[-1][3]):
        text.append(rest)
    end_block()
    return page


def standing_texts(pages: list[Page]) -> frozenset[str]:
    """Texts that most of some differing pages show around their own text, never within it.

    Headings may recur in every article, so they are none.
    """
    seen = Counter(text for page in pages for text in set(page.blocks))
    recurring = {text for text, n in seen.items() if n > 1 and 2 * n > len(pages)}
    within: set[str] = set()
    for page in pages:
        own = [n for n, (text, good) in enumerate(zip(page.blocks, plain_content(page))) if good and text not in recurring]
        within.update(page.blocks[own[0]:own[-1]] if own else page.blocks)
        within.update(text for text, slot in zip(page.blocks, page.slots) if slot and page.tags[slot - 1].split()[0] in _HEADINGS)
    return frozenset(recurring - within)


def fold(atoms: list[str], longest: int = 24) -> list[str]:
    """Replace stretches that repeat at once by one repeated group, the shortest stretches first."""
    for size in range(1, longest + 1):
        out, at = [], 0
        while at < len(atoms):
            unit, end = atoms[at:at + size], at + size
            while len(unit) == size and atoms[end:end + size] == unit:
                end += size
            if end > at + size:
                whole = "".join(unit)
                out.append(whole if size == 1 and whole.endswith("++") else f"(?:{whole})++")
                at = end
            else:
                out.append(atoms[at])
                at += 1
        atoms = out
    return atoms


def _group_singles(atoms: list[str], groups: list[tuple[list[str], str]]) -> list[str]:
    """Write a stretch that other pages repeat as the repeated group even where it comes once."""
    for unit, group in groups:
        out, at = [], 0
        while at < len(atoms):
            if atoms[at:at + len(unit)] == unit:
                out.append(group)
                at += len(unit)
            else:
                out.append(atoms[at])
                at += 1
        atoms = out
    return atoms


@dataclass
class Wrapper:
    """The letters of a host's tags, its expression with one group for each part, and which parts hold content.

    ``content`` is 1 for parts that are content outside a marked main region, -1 for
    those that never are, and 0 where each page's own region decides.
    """

    letters: dict[str, str]
    pattern: str
    content: list[int]
    constant: frozenset[str]

    def __post_init__(self) -> None:
        self.names = frozenset(n for tag in self.letters for n in tag.split()[1:])

    def stream(self, page: Page) -> str:
        """The page's tags as letters, whatever classes and ids only it has."""
        return "".join(self.letters.get(common_tag(t, self.names), "\uffff") for t in page.tags)


def common_tag(tag: str, names: frozenset[str]) -> str:
    """A tag with only those of its classes, ids and roles that are in ``names``."""
    if " " not in tag:
        return tag
    element, *own = tag.split()
    return " ".join([element, *(n for n in own if n in names)])


def differing_pages(pages: list[Page]) -> list[Page]:
    """Pages without later copies: each has more than half of its content text for itself against every earlier one."""
    kept: list[tuple[Page, set[str]]] = []
    for page in pages:
        blocks = {b for b, good in zip(page.blocks, plain_content(page)) if good}
        size = sum(map(len, blocks))
        if all(2 * sum(map(len, blocks - other)) > size for _, other in kept):
            kept.append((page, blocks))
    return [page for page, _ in kept]


def infer_wrapper(sources: list[str | None]) -> Wrapper:
    """Wrapper of some pages of one host."""
    pages = [read_page(s) for s in sources]
    differing = differing_pages(pages)  # an article that a host shows many times is no standing text
    named = Counter(n for page in differing for n in {n for tag in page.tags for n in tag.split()[1:]})
    names = frozenset(n for n, count in named.items() if count > 1)
    letters: dict[str, str] = {}
    streams = [[letters.setdefault(common_tag(t, names), chr(0x4E00 + len(letters))) for t in page.tags] for page in pages]
    folded = [fold(stream) for stream in streams]
    simple = {a for stream in folded for a in stream if a.startswith("(?:") and a.count("(?:") == 1}
    groups = sorted(((list(a[3:-3]), a) for a in simple), key=lambda g: (-len(g[0]), g[1]))
    parts: list[list] = []
    for stream in folded:
        atoms = fold(_group_singles(stream, groups))
        if not parts:
            parts = [[a, False] for a in atoms]
            continue
        merged = []
        for what, i, j, k, end in SequenceMatcher(None, [p[0] for p in parts], atoms, autojunk=False).get_opcodes():
            if what == "equal":
                merged += parts[i:j]
            else:
                merged += [[a, True] for a, _ in parts[i:j]] + [[a, True] for a in atoms[k:end]]
        parts = merged
    pattern = "".join(f"({atom}){'?+' if optional else ''}" for atom, optional in parts)
    constant = standing_texts(differing)
    votes = [[0, 0] for _ in parts]
    expression = re.compile(pattern)
    for page, stream in zip(pages, streams):
        if match := expression.fullmatch("".join(stream)):
            good = plain_content(page)
            for part, slot in _blocks_by_part(match, page.slots):
                if not page.main[slot] and not page.furniture[slot]:
                    votes[part][good[slot]] += 1
    return Wrapper(letters, pattern, [1 if yes > no else -1 if no and not yes else 0 for no, yes in votes], constant)


def _blocks_by_part(match: re.Match, slots: list[int]) -> Iterator[tuple[int, int]]:
    """Which part of the expression took each text block."""
    part, parts = 1, match.re.groups
    for block, place in enumerate(slots):
        while part < parts and match.end(part) <= place:
            part += 1
        yield part - 1, block


def plain_content(page: Page) -> list[bool]:
    """Content by furniture and main region alone; a page without a main region counts as one."""
    region = any(m and not f for m, f in zip(page.main, page.furniture))
    return [not f and (m or not region) for m, f in zip(page.main, page.furniture)]


def main_text(source: str | None, wrapper: Wrapper | None, expression: re.Pattern | None) -> str:
    """Content blocks of a whole page in order, parted by an empty line."""
    page = read_page(source)
    keep = plain_content(page)
    if wrapper is not None:
        if match := expression.fullmatch(wrapper.stream(page)):
            chosen = keep.copy()
            for part, block in _blocks_by_part(match, page.slots):
                if not page.main[block] and not page.furniture[block] and wrapper.content[part]:
                    chosen[block] = wrapper.content[part] > 0
            keep = chosen if any(chosen) else keep  # a page without a main region among pages that have one
        # In a marked main region, text that other pages share may still be the article's own.
        keep = [k and (m or b not in wrapper.constant) for k, m, b in zip(keep, page.main, page.blocks)]
    return "\n\n".join(block for block, good in zip(page.blocks, keep) if good)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 sample_pages: int = 12, max_broadcast_chars: int = 50_000_000) -> DataFrame:
    """``id, url, text`` for every row: the main text of its whole page.

    At most ``sample_pages`` pages of a host, drawn by hash, give its wrapper, so a
    host with most of the pages costs no more than others.  Wrappers of up to
    ``max_broadcast_chars`` in all go to every executor, so that pages stay where
    they are read; beyond that, pages and wrappers are joined by host.  Pages
    without a host share one wrapper.  Null and empty pages have an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    turn = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("id", "url"), "id"))
    samples = rows.where("html is not null").withColumn("turn", turn).where(F.col("turn") <= sample_pages)

    def infer(group: pa.Table) -> pa.Table:
        wrapper = infer_wrapper(sorted(filter(None, group["html"].to_pylist()))[:sample_pages] or [""])
        return pa.table({"host": group["host"][:1].cast(pa.string()), "tags": pa.array([list(wrapper.letters)], pa.list_(pa.string())),
                         "pattern": [wrapper.pattern], "content": pa.array([wrapper.content], pa.list_(pa.int32())),
                         "constant": pa.array([sorted(wrapper.constant)], pa.list_(pa.string()))})

    wrappers = cut(samples.select("host", "html").groupBy("host").applyInArrow(
        infer, "host string, tags array<string>, pattern string, content array<int>, constant array<string>"))
    length = F.length("pattern") + F.length(F.concat_ws("", "tags", "constant")) + 100
    small = (wrappers.agg(F.sum(length)).first()[0] or 0) <= max_broadcast_chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            texts = []
            for row, (name, source) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html"))):
                if name not in known:
                    tags, pattern, content, constant = (batch.column(c)[row].as_py() for c in ("tags", "pattern", "content", "constant"))
                    if len(known) > 1_000:
                        known.clear()
                    known[name] = (None, None) if pattern is None else (
                        Wrapper({t: chr(0x4E00 + n) for n, t in enumerate(tags)}, pattern, content, frozenset(constant)),
                        re.compile(pattern))
                texts.append(main_text(source.as_py(), *known[name]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    joined = rows.join(F.broadcast(wrappers) if small else wrappers, "host", "left")
    return joined.mapInArrow(run, f"id {pages.schema[id_col].dataType.simpleString()}, url string, text string")
