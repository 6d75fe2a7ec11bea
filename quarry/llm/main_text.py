"""Main text of web pages by classified text blocks.

A page is a flat row of text blocks. A decision tree judges each by its own word count and link
density, those of the blocks before and after it, and the kind of element around it. Where a name
such as "sidebar" speaks for page furniture, it also sees how much of the page's text lies in that
element: a wrapper around the article holds most of it. The tree is trained on the blocks of a few
labelled pages whenever a job starts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decision_tree import Split, decided, trained_tree
from quarry.llm.page_blocks import Block, Named, page_blocks
from quarry.llm.tables import corpus_table

SENTENCE = 40
"""Characters of a block that count as text in front of readers' comments."""

LABELLED_PAGES = [
    "<nav><ul><li><a>{1}</a><li><a>{2}</a><li><a>{1}</a></ul></nav><div class=ad>{9}</div>"
    "<article data-main><h1>{8}</h1><p>{60}<p>{3}<p>{25}<p>{90}<p>{1}</article><footer>{12}</footer>",
    "<header><a>{2}</a><p>{6}</p></header><main data-main><h1>{5}</h1><p>{40}<h2>{3}</h2><p>{12}"
    "<ul><li>{4}<li>{7}</ul><p>{30}</main><aside><h3>{2}</h3><p>{20}</p><a>{5}</a></aside>",
    "<div><a>{1}</a> <a>{1}</a> <a>{2}</a></div><div data-main><h1>{6}</h1><p>{35}<p>{50}<p>{9}"
    "<p>{28}</div><div><a>{4}</a></div><div><a>{6}</a></div><div class=footer>{15}</div>",
    "<div class=cookie-notice><p>{30}</p><button>{1}</button></div><article><div data-main><h1>{7}"
    "</h1><p>{2}<p>{45}<p><a>{5}</a><p>{33}</div><div class=ad>{14}</div><div data-main><p>{22}"
    "</div><section class=comments><h3>{1}</h3><p>{25}<p>{4}<p>{60}</section></article>",
    "<form><p>{10}</p><label>{2}</label></form><article data-main><h1>{4}</h1><p>{5}</article>"
    "<div class=sidebar><p>{40}</p><ul><li><a>{3}</a><li><a>{4}</a></ul></div>",
    "<table><tr><td><a>{1}</a><td><a>{1}</a></table><div data-main><p>{70}<p>{15}<p>{44}</div>"
    "<p><a>{2}</a> <a>{2}</a></p><p><a>{3}</a></p>",
    "<nav><a>{3}</a></nav><div class='content has-sidebar'><div data-main><h1>{6}</h1><p>{40}<p>{18}"
    "<p>{55}<p>{7}<p>{80}</div><div class=sidebar><h3>{2}</h3><p>{30}<p>{12}</div></div>",
    "<article><div data-main><h1>{5}</h1><p>{45}<h2 id=related-work>{2}</h2><p>{38}<section"
    " id=discussion><h2>{1}</h2><p>{52}<p>{8}<p>{27}</section></div><div class=related><h3>{2}</h3><ul>"
    "<li><a>{6}</a><li><a>{8}</a></ul></div></article><div id=discussion><h3>{1}</h3><p>{35}<p>{6}</div>",
    "<div class='page sidebar-right'><div data-main><h1>{5}</h1><p>{50}<p>{30}<section id=discussion>"
    "<h2>{1}</h2><p>{12}<p>{20}</section></div></div><div class=comments><p>{50}<p>{9}<p>{31}</div>",
    "<article data-main><h1>{4}</h1><p>{60}<p>{90}<section class=notice><h2>{2}</h2><p>{11}<p>{3}</section>"
    "</article><div class=responses><h3>{2}</h3><p>{70}<p>{14}<p>{48}</div>",
    "<header><p>{9}</p><p>{31}</p></header><div data-main><h1>{6}</h1><p>{44}<p>{13}<p>{62}</div><aside>"
    "<p>{50}<p>{8}</aside><article><h3>{4}</h3><a>{9}</a></article><footer><p>{24}<p>{47}</footer>",
    "<ul><li><a>{1}</a><li><a>{2}</a></ul><article data-main><h1>{6}</h1><p>{48}<p>{2}<ul><li><a>{3}</a><li>"
    "<a>{7}</a><li><a>{2}</a></ul><p>{30}<h2>{1}</h2><ol><li><a>{9}</a><li><a>{14}</a><li><a>{4}</a></ol>"
    "</article><p><a>{2}</a></p><ul><li><a>{3}</a><li><a>{8}</a></ul>",
    "<article><div data-main><h1>{5}</h1><p>{36}<p>{51}<h2>{1}</h2><ul><li><a>{8}</a><li><a>{5}</a></ul></div>"
    "<div class=share><a>{1}</a></div><section class=related><h2>{2}</h2><ul><li><a>{5}</a><li><a>{9}</a></ul>"
    "</section></article><aside><ul><li><a>{4}</a></ul></aside>",
    "<nav><a>{2}</a></nav><article data-main><h1>{7}</h1><p>{20}<p>{45}<h2>{1}</h2><ol><li><a>{6}</a><li><a>{11}"
    "</a></ol></article><footer><p>{10}</footer>",
    "<article data-main><h1>{7}</h1><p>{32}<ul><li><a>{2}</a><li><a>{5}</a></ul></article>",
]
"""Made-up pages for training: ``{n}`` stands for n words, ``data-main`` marks main text."""

VARIANTS = 30


def with_words(page: str, variant: int = 0) -> str:
    """A labelled page with its placeholders filled in.

    Every variant but 0 scales each number of words by chance, between a quarter and four times. So the
    tree can't lean on the lengths that the few pages happen to have.
    """
    chance = Random(variant)

    def words(found: re.Match[str]) -> str:
        scale = 4 ** chance.uniform(-1, 1) if variant else 1
        return " ".join(["word"] * max(1, round(int(found[1]) * scale)))

    return re.sub(r"\{(\d+)\}", words, page)


def labelled_tree() -> Split | bool:
    """The tree trained on all variants of the labelled pages."""
    return block_tree([with_words(page, variant) for page in LABELLED_PAGES for variant in range(VARIANTS)])


def named_shares(blocks: Sequence[Block]) -> list[float]:
    """Share of the page's plain text in the innermost ``named`` element around each block.

    1 for a block without such elements. Text in furniture doesn't count. On pages with an article
    or a main heading, elements that hold none of it stand beside the text, and their share is 0. So
    is that of readers' comments that follow other text and hold no main heading, however long.
    """
    plain = [0 if x.in_furniture else max(0, len(x.text) - x.linked) for x in blocks]
    sizes: Counter[int] = Counter()
    elements: dict[int, Named] = {}
    after_text: set[int] = set()
    has_text = False
    for size, block in zip(plain, blocks, strict=True):
        element = block.named
        if element:
            sizes[element.number] += size
        while element and element.number not in elements:
            elements[element.number] = element
            if has_text:
                after_text.add(element.number)
            element = element.outer
        has_text = has_text or not block.named and not block.heading and size >= SENTENCE
    for number in sorted(elements, reverse=True):
        outer = elements[number].outer
        if outer:
            sizes[outer.number] += sizes[number]

    def around(inner: Iterable[Block]) -> set[int]:
        found: set[int] = set()
        for block in inner:
            element = block.named
            while element and element.number not in found:
                found.add(element.number)
                element = element.outer
        return found

    titles = [x for x in blocks if x.title and not x.in_furniture]
    texts = [x for x in blocks if x.in_article and not x.in_furniture] + titles
    beside = {number for number in after_text if elements[number].comments} - around(titles)
    if texts:
        beside |= elements.keys() - around(texts)
    for number in sorted(elements):
        outer = elements[number].outer
        if number in beside or outer and outer.number in beside:
            beside.add(number)
            sizes[number] = 0
    total = max(1, sum(plain))
    return [sizes[x.named.number] / total if x.named else 1.0 for x in blocks]


def block_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Features of each block: surroundings, then words and link density of three blocks.

    A doubtful name only counts beside an article that holds a good part of the page's text: inside it, or
    on a page without one, it may name a section of the text.
    """
    named = named_shares(blocks)
    plain = [(x.in_article, 0 if x.in_furniture else len(x.text) - x.linked) for x in blocks]
    beside_article = 4 * sum(size for inside, size in plain if inside) > sum(size for _, size in plain)
    own = [(float(len(x.text.split())), min(1.0, x.linked / len(x.text))) for x in blocks]
    own = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [
        (
            float(x.in_furniture),
            named[k - 1],
            float(x.doubtful and beside_article and not x.in_article),
            float(x.doubtful),
            float(x.in_article),
            float(x.heading),
            *own[k],
            *own[k - 1],
            *own[k + 1],
        )
        for k, x in enumerate(blocks, 1)
    ]


def block_tree(pages: Sequence[str]) -> Split | bool:
    """The tree trained on all blocks of labelled pages."""
    blocks = [list(page_blocks(page)) for page in pages]
    rows = [row for page in blocks for row in block_features(page)]
    return trained_tree(np.array(rows), np.array([x.marked for page in blocks for x in page]))


def main_text(html: str | None, tree: Split | bool) -> str:
    """The blocks of a page that the tree takes for main text, with a blank line between."""
    blocks = list(page_blocks(html))
    rows = block_features(blocks)
    return "\n\n".join(x.text for x, row in zip(blocks, rows, strict=True) if decided(tree, row))


def extracted_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    A null or empty page, or one without main text, gives an empty text.
    """
    tree = labelled_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(texts, pa.string()),
                    pa.array(map(len, texts), pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_text(corpus_table(spark, base_dir, "pages"))
