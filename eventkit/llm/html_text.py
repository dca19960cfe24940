"""Main text of web pages: the contiguous stretch of a page with the highest score.

A page is read as words and tags.  Words add to the score and tags take from it, with
weights learned from pages whose publisher marked the article.  One pass over the page
finds the best stretch, which may start and end anywhere.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000
"""Pages at most, or nearly so, from which the weights are learned."""
LABEL = "article"

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_TEXT = frozenset("script style noscript template head title textarea select option button svg math iframe object canvas".split())
"""Elements whose content is never part of a text."""
ASIDE = frozenset("nav header footer aside form menu dialog".split())
"""Elements that hold no article text unless labelled pages show otherwise."""
ASIDE_NAMES = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|newsletter|notice|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?:[^a-z]|$)")
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[-_]\S+")
"""Names that tell how a page is laid out, not what an element holds."""
PAGE = frozenset("html body main".split())
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|[^<]+|<", re.S | re.I)
_NAME = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """Kind, content, innermost block and whether it lies in an element that is no text.

    Kinds are ``open`` and ``close`` for block tags, and ``text``.  The label element is
    reported as ``label`` and is no block.  An element that a class or id names as an aside is an
    ordinary one if it holds most of the page's words: the name then tells of the page's layout.
    """
    found, held = _tokens(page, frozenset())
    layout = frozenset(n for n, words in held.items() if n and 2 * words > sum(held.values()))
    return iter(_tokens(page, layout)[0] if layout else found)


def _tokens(page: str, layout: frozenset[int]) -> tuple[list[tuple[str, str, str, bool]], Counter]:
    """The tokens, and the words under each element named as an aside, by the place of its tag; 0 for others."""
    held, named, out, labels = Counter(), [], [], 0
    stack: list[tuple[str, str, bool]] = []
    for m in _TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        block, silent = (stack[-1][1], stack[-1][2]) if stack else ("body", False)
        if not tag:
            if m[1] or m[0].startswith(("<!", "<?")):
                continue
            out.append(("text", m[0], block, silent))
            if not silent:
                held[named[0][1] if named else 0] += m[0].count(" ") + 1
        elif tag == LABEL:
            labels += -1 if m[2] else 1
            out.append(("label", m[2], "", False))
        elif tag == "hr":
            out.append(("close", tag, tag, silent))
        elif tag in INLINE or tag in VOID:
            out.append(("text", " " if tag == "br" else "", block, silent))
        elif m[2]:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
                while named and named[-1][0] >= len(stack):
                    named.pop()
            out.append(("close", tag, tag, bool(stack and stack[-1][2])))
        else:
            if stack and stack[-1][0] in CLOSED_BY_BLOCK:
                stack.pop()
            names = " ".join(filter(None, (x for n in _NAME.findall(m[4]) for x in n))).lower()
            by_name = tag not in PAGE and m.start() not in layout and bool(ASIDE_NAMES.search(LAYOUT_NAMES.sub(" ", names)))
            own_header = tag == "header" and labels > 0  # the title of the article, not of the site
            aside = by_name or tag in ASIDE and not own_header
            silent = tag in NEVER_TEXT or bool(stack and stack[-1][2])
            outer = stack[-1][1] if stack else "body"
            block = f"{tag}.aside" if aside else outer if outer.endswith(".aside") else tag
            if by_name:
                named.append((len(stack), m.start()))
            stack.append((tag, block, silent))
            out.append(("open", block, block, silent))
    return out, held


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Log odds that a block's words lie inside the marked article, and costs of block tags."""
    inside, outside = Counter(), Counter()
    for page in pages:
        labelled = 0
        for kind, content, block, silent in tokens(page):
            if kind == "label":
                labelled += -1 if content else 1
            elif kind == "text" and not silent:
                (inside if labelled > 0 else outside)[block] += len(content.split())
            elif kind == "open":
                (inside if labelled > 0 else outside)[f"<{block}>"] += 1
    return {k: math.log((inside[k] + 0.5) / (outside[k] + 0.5)) for k in inside.keys() | outside.keys()}


def _score(kind: str, content: str, block: str, weights: dict[str, float]) -> float:
    """Words of article blocks count 1 and of others -1; asides only cost their tags, as they are cut out."""
    aside = block.endswith(".aside")
    if kind == "text":
        return 0.0 if aside else len(content.split()) * (1.0 if weights.get(block, 1.0) > 0 else -1.0)
    if kind == "open":
        return -0.1 if weights.get(f"<{block}>", -1.0 if aside else 1.0) > 0 else -1.0
    return -0.1


def main_text(page: str, weights: dict[str, float]) -> str:
    """Blocks of the best-scoring stretch, one on a line.

    Asides that lie within the stretch are left out.
    """
    parts = [t for t in tokens(page) if t[0] != "label" and not t[3]]
    best, span, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (kind, content, block, _) in enumerate(parts):
        if total <= 0:
            total, begin = 0.0, i
        total += _score(kind, content, block, weights)
        if total > best:
            best, span = total, (begin, i + 1)
    blocks: list[list[str]] = [[]]
    for kind, content, block, _ in parts[span[0] : span[1]]:
        if kind != "text":
            blocks.append([])
        elif not block.endswith(".aside"):
            blocks[-1].append(content)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def labelled_sample(pages: DataFrame, limit: int = LABELLED_PAGES) -> list[str]:
    """About ``limit`` different pages with a marked article at most, the same ones at every run.

    Pages are chosen by their hash, so only the chosen ones come to the driver.
    """
    rows = pages.select(F.col("html").cast("string").alias("html")).where(F.lower("html").contains(f"<{LABEL}"))
    place = F.pmod(F.xxhash64("html"), F.lit(1 << 40))
    count = rows.agg(F.approx_count_distinct(place)).first()[0]
    return sorted(r.html for r in rows.where(place < int((1 << 40) * min(1.0, limit / max(count, 1)))).distinct().collect())


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``pages`` and a column ``text`` with the main text of ``html``, empty if there is none.

    Without ``weights`` they are learned from marked pages of the same table; if it has
    none, HTML's own meaning of the elements decides.  Null and empty pages have an empty
    text.  Repeated rows are treated alike; an input column ``text`` is replaced.
    """
    weights = learn_weights(labelled_sample(pages)) if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x or "", weights) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "text"]).alias("row"), F.col("html").cast("string").alias("html"))
    schema = rows.select("row", F.col("html").alias("text")).schema
    return rows.mapInArrow(run, schema).select("row.*", "text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
