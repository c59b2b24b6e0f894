"""Main text of web pages by two passes over their blocks.

The markup is cut into blocks of text; elements that never hold main text are
left out. The first pass decides each block on its own: blocks of links are
boilerplate, long blocks with many function words are main text. On a page in a
language whose function words are not known, all long blocks but those of links are.
Short blocks, and long ones of an article with few function words, say too little by
themselves; the second pass gives them the verdict of their nearest decided neighbours.

Article elements are one more sign: the main text lies inside or outside them, wherever
the first pass found more of it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from reservekit.llm.textblocks import map_texts

TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.DOTALL
)
#: Elements whose content is code, markup or a control: it ends at the next matching end tag, whatever it holds.
RAW = frozenset("script style noscript template textarea title iframe svg math object select option button".split())
#: Elements around the main text.
ASIDE = frozenset("head nav footer aside form dialog menu".split())
#: Surroundings that may hold articles of their own, such as teasers.
HOLDS_ARTICLES = frozenset("aside form dialog div section ul li".split())
#: Elements that hold the main text where a page has them.
MAIN = frozenset("article main".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that name what stands around an article.
AROUND = re.compile(
    r"(?:^|\s)(?!(?:has|with|without|no)[_-])(?:\S*[_-])?(?:ad|ads|adv|advert|adverts|advertisement|advertising|sponsored|sponsor|promo|banner|sidebar|comment|comments"
    r"|respond|replies|disqus|cookie|cookies|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|menu|navbar"
    r"|nav|navigation|breadcrumb|breadcrumbs|pagination|pager|footer|masthead|site-header|page-header|topbar|toolbar|share|sharing"
    r"|social|related|recommended|trending|widget|login|search|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset(
    "a about an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were what which who will with you "
    "aber als auch auf aus bei das dem den der des die ein eine einen einer es für im ist mit nach nicht sich sie sind so und von vor wie wird zu "
    "au aux avec ce ces cette dans de des du elle en est et il la le les leur ne nous ou par pas plus pour qui que sa se ses son sur un une vous "
    "al como con del el ella en era esta este fue las lo los más no para pero por que se si sin sobre su sus una y "
    "che da di e gli il non più per sono un una "
    "ao com das do dos em foi mais na não nas no nos os ou pela pelo são seu sua uma "
    "de dat een het ik niet ook op te van voor was wat zijn".split()
)


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass; lengths in characters, densities as shares."""

    short: int = 70
    max_link_density: float = 0.5
    min_function_words: float = 0.15


@dataclass
class _Open:
    name: str
    around: bool
    main: bool


class _Page:
    """Blocks of a page as (text, characters in links, inside an article)."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, bool]] = []
        self.open: list[_Open] = []
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.links = 0
        at, size = 0, len(html)
        while at < size:
            tag = TAG.search(html, at)
            self.text(html[at : tag.start()] if tag else html[at:])
            if tag is None:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if tag[1]:
                self.end(name)
            elif name in RAW:
                closing = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
                if closing:
                    at = closing.end()
                elif name in ("script", "style"):
                    at = size
            elif name:
                self.start(name, tag[3])
        self.flush()

    def text(self, text: str) -> None:
        if text and not (self.open and self.open[-1].around):
            self.parts.append(text)
            if self.links:
                self.linked.append(text)

    def flush(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            linked = len(" ".join(unescape("".join(self.linked)).split()))
            self.blocks.append((text, linked, bool(self.open) and self.open[-1].main))
        self.parts, self.linked = [], []

    def start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.links = 1
        elif name == "br":
            self.text("\n")
        if name in BLOCKS:
            self.flush()
            self.links = 0
        if name in VOID or name not in BLOCKS and "=" not in attributes:
            return
        if name == "p" and self.open and self.open[-1].name == "p":
            self.open.pop()
        above = self.open[-1] if self.open else _Open("", False, False)
        called = " ".join("".join(m) for m in NAMES.findall(attributes)) if name not in ("html", "body") else ""
        around = name in ASIDE or name == "header" and not above.main or bool(AROUND.search(called) or HIDDEN.search(attributes))
        if name in MAIN and not around:  # also ends surroundings that were never closed
            while self.open and self.open[-1].around and self.open[-1].name not in HOLDS_ARTICLES:
                self.open.pop()
            above = self.open[-1] if self.open else _Open("", False, False)
        self.open.append(_Open(name, around or above.around, above.main or name in MAIN))

    def end(self, name: str) -> None:
        if name == "a":
            self.links = 0
        if name in BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name == name:
                del self.open[i:]
                break


def decide_blocks(blocks: list[tuple[str, int, bool]], rules: BlockRules = BlockRules()) -> list[bool | None]:
    """First pass: whether each block (text, characters in links, inside an article) is main text; None if unclear."""
    verdicts: list[bool | None] = []
    shares: dict[int, tuple[int, int]] = {}  # function words and words of long blocks
    for i, (text, linked, _) in enumerate(blocks):
        if linked > rules.max_link_density * len(text):
            verdicts.append(False)
        elif len(text) < rules.short:
            verdicts.append(None)
        else:
            words = WORD.findall(text.lower())
            shares[i] = sum(w in FUNCTION_WORDS for w in words), max(1, len(words))
            verdicts.append(True)
    common, every = (sum(share[k] for share in shares.values()) for k in range(2))
    if common >= rules.min_function_words * every:  # the page is in a known language
        for i, (common, every) in shares.items():
            if common < rules.min_function_words * every:
                verdicts[i] = None if blocks[i][2] else False
    return verdicts


def inherit_verdicts(verdicts: list[bool | None]) -> list[bool]:
    """Second pass: unclear blocks take the verdict of the nearest decided one; main text wins at equal distance."""
    near: list[list[tuple[int, bool]]] = [[] for _ in verdicts]
    for order in (range(len(verdicts)), range(len(verdicts) - 1, -1, -1)):
        last = None
        for i in order:
            last = i if verdicts[i] is not None else last
            if last is not None:
                near[i].append((abs(i - last), not verdicts[last]))
    return [not min(found)[1] if found else True for found in near]


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """The main text of one page, one line per block."""
    blocks = _Page(html).blocks
    verdicts = decide_blocks(blocks, rules)
    found = {inside: sum(len(b[0]) for b, v in zip(blocks, verdicts) if v and b[2] == inside) for inside in (True, False)}
    if any(inside for _, _, inside in blocks):
        side = found[True] >= found[False]
        chosen = [i for i, block in enumerate(blocks) if block[2] == side]
    else:
        chosen = list(range(len(blocks)))
    kept = inherit_verdicts([verdicts[i] for i in chosen])
    return "\n".join(blocks[i][0] for i, keep in zip(chosen, kept) if keep)


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules(), keep: list[str] | None = None) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of every page; other columns stay.

    A null or empty page, and one without main text, has an empty text.
    Repeated rows stay repeated. A column of ``pages`` named ``text`` gives way.
    """

    def extract(pages_html: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(x.as_py() or "", rules) for x in pages_html], pa.string())]

    carried = [c for c in (pages.columns if keep is None else keep) if c.lower() != "html"]
    return map_texts(pages, extract, [StructField("text", StringType())], "html", carried)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and its length in code points, for every page."""
    return extract_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
