"""The main text of web pages, by the maximum-scoring run of words and tags.

Words count for the content and tags against it, with weights learned from pages that mark
their article themselves. One pass finds the run of highest total; what it holds of menus,
forms, notices and comments is left out.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from math import log

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in an element's class, id or role, that mark what is not the article.
ASIDE = frozenset("nav aside footer form button menu dialog".split())
#: Parts of a name count, so that `comments-area` is one of comments, but not what a holder is said to have or lack.
ASIDE_WORD = re.compile(
    r"(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!without[-_])(?<![^\s_-])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navigation|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|(?:site|top|global)[-_]header)"
    r"(?![^\s_-])",
    re.I,
)
#: Elements that hold the article, whatever they are called.
CONTENT = frozenset("html body main article".split())
#: An element with more than this share of a region's words is the content itself, such as a form around the whole page.
MOST = 0.8
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words seen in (content, elsewhere) before any page is read, so that few labelled pages suffice.
PRIOR = {"p": (50, 5), "h1": (20, 2), "h2": (20, 5), "blockquote": (20, 2), "pre": (20, 2), "td": (10, 10)}
PRIOR |= dict.fromkeys(("li", "dd", "dt"), (20, 5))  # menus are lists too, but of links
PRIOR |= dict.fromkeys(("nav", "aside", "footer", "header", "form", "a", "aside-word"), (2, 20))
TRAINING_PAGES = 2000
LABELLED = r"(?i)<(article|main)\b"
#: A part of class names marks a side part if labelled pages have this many words under it, all outside their article.
NAME_WORDS = 200


def name_parts(attrs: str) -> set[str]:
    """The parts of an element's class names, id and role, as keys of learned weights."""
    names = " ".join("".join(x) for x in NAMED.findall(attrs)).lower()
    return {f".{part}" for part in re.split(r"[\s_-]+", names) if part.isalpha()}


def tokens(
    html: str, asides: list[int] | None = None, known: Container[str] = (), parts: list[set[str]] | None = None
) -> Iterator[tuple[str, str, int, str]]:
    """(tag, text, the innermost element set aside, the element around it) in page order.

    A tag has no text, and a text no tag. `/` stands before the name of a closed element. Elements
    set aside are numbered from 1; `asides` receives for each the number of the next one around it, or 0.
    Elements with a name part in `known` are set aside too. `parts` holds the name parts of all open elements.
    """
    asides = [] if asides is None else asides
    asides.append(0)
    parts = [] if parts is None else parts
    labelled = re.search(LABELLED, html) is not None
    open_: list[tuple[str, int]] = []
    for m in TOKEN.finditer(html):
        name, apart, around = m["tag"], open_[-1][1] if open_ else 0, open_[-1][0] if open_ else "body"
        if m["text"]:
            yield "", m["text"], apart, around
        elif name:
            name = name.lower()
            if m["end"]:
                at = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0].removesuffix("!") == name), None)
                if at is not None:
                    del open_[at:], parts[at:]
                yield "/" + name, "", apart, around
                continue
            own = name_parts(m["attrs"]) if m["attrs"] else set()
            named = name not in CONTENT and (
                any(ASIDE_WORD.search("".join(x)) for x in NAMED.findall(m["attrs"])) or any(part in known for part in own)
            )
            if name == "header" and labelled and not any(o[0] in ("article", "main") for o in open_):
                named = True  # the page's own header, not the article's
            if name == "p" and open_ and open_[-1][0] in ("p", "b", "i", "em", "strong", "span"):
                while open_ and open_[-1][0] in ("p", "b", "i", "em", "strong", "span"):
                    open_.pop()  # a new paragraph ends one that was left open
                    parts.pop()
                apart = open_[-1][1] if open_ else 0
            if name not in VOID:
                if named or name in ASIDE:
                    asides.append(apart)
                    apart = len(asides) - 1
                open_.append((name + "!" * named, apart))
                parts.append(own)
            yield name, "", apart, around


def _place(around: str) -> str:
    return "aside-word" if around.endswith("!") else around


def learned_weights(pages: DataFrame, html: str = "html", most: int = TRAINING_PAGES) -> dict[str, tuple[float, float]]:
    """Scores (of a word, of the tag) for each element name, from at most `most` labelled pages.

    A page is labelled if it marks its content by an article or main element. Parts of class names
    that only occur outside the content are learned too, each under a leading dot. Only counts of
    the most frequent names reach the driver.
    """
    labelled = pages.select(F.col(f"`{html}`").alias("html")).filter(F.col("html").rlike(LABELLED))
    labelled = labelled.withColumn("hash", F.xxhash64("html"))
    # Hashes choose the pages, so that no task gathers whole pages to choose from. Copies of a page count once.
    last = labelled.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    sample = labelled.filter(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                depth, parts = 0, []
                for tag, text, apart, around in tokens(page.as_py(), parts=parts):
                    depth += (tag in ("article", "main")) - (tag in ("/article", "/main"))
                    if text and (n := len(text.split())):
                        counts = inside if depth > 0 else outside
                        if not apart or around in PRIOR and PRIOR[around][0] < PRIOR[around][1] or around.endswith("!"):
                            counts[_place(around)] += n  # lists in menus say nothing about lists in articles
                        for part in set().union(*parts):
                            counts[part] += n
        names = [n for n in {*inside, *outside} if n.removeprefix(".").isalnum() or n == "aside-word"]
        yield pa.RecordBatch.from_pydict(
            {"name": names, "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]},
            schema=pa.schema({"name": pa.string(), "inside": pa.int64(), "outside": pa.int64()}),
        )

    counts = sample.mapInArrow(count, "name string, inside long, outside long").groupBy("name")
    rows = counts.agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).orderBy(F.desc(F.col("i") + F.col("o")))
    seen = {r["name"]: (r["i"], r["o"]) for r in rows.limit(500).collect()}
    weights = {}
    for name in {*seen, *PRIOR}:
        if name.startswith("."):
            if seen[name][0] == 0 and seen[name][1] >= NAME_WORDS:
                weights[name] = (-3.0, -1.5)
            continue
        i, o = (a + b + 1 for a, b in zip(seen.get(name, (0, 0)), PRIOR.get(name, (2, 2)), strict=True))
        word = max(-3.0, min(3.0, log(i / o)))
        weights[name] = (word, min(-0.1, word / 2))
    return weights


def main_text(html: str, weights: dict[str, tuple[float, float]]) -> str:
    """The blocks of the best region, with references decoded and white space made single."""
    asides: list[int] = []
    page = list(tokens(html, asides, weights))
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for at, (tag, text, _, around) in enumerate(page):
        if text:
            total += len(text.split()) * weights.get(_place(around), (0.5, -0.1))[0]
        else:
            total += weights.get(tag.removeprefix("/"), (0.5, -0.1))[1]
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_run = total, (start, at + 1)
    words = [0] * len(asides)
    for _, text, apart, _ in page[slice(*best_run)]:
        words[apart] += len(text.split())
    for k in range(len(asides) - 1, 0, -1):
        words[asides[k]] += words[k]  # an element comes after those around it
    left_out = [False] * len(asides)
    for k in range(1, len(asides)):
        left_out[k] = left_out[asides[k]] or words[k] <= MOST * words[0]
    blocks, block = [], []
    for tag, text, apart, _ in page[slice(*best_run)]:
        if tag.removeprefix("/") in BLOCKS:
            blocks.append(block)
            block = []
        elif tag == "br":
            block.append(" ")
        elif text and not left_out[apart]:
            block.append(text)
    texts = (" ".join(unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, html: str = "html", carry: list[str] | None = None) -> DataFrame:
    """Adds `text`, the article of each page, empty if there is none or the page is NULL.

    `carry` names the columns to return (all but a `text` by default). An empty table gives no rows.
    """
    weights = learned_weights(pages, html)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page or "", weights))

    wanted = [F.col(f"`{c}`") for c in (pages.columns if carry is None else carry) if c.lower() != "text"]
    return pages.select(*wanted, extract(F.col(f"`{html}`")).alias("text"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), carry=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
