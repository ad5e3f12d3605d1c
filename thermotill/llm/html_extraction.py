"""Extract the main text of web pages by per-host template inference (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template have equal counts on every page of the host, so
tokens are grouped into equivalence classes by occurrence vector. The ordered, properly nested
classes form the template, and the text between their tokens fills its slots. The main text is taken
from the slots under the element that holds the most slot text across the host's pages.

Ads, menus and comments also vary between pages, so they are slots too. They are distinguished from
the article by their position in the template and by hints in the markup.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from thermotill.llm import markup, tasks
from thermotill.llm.markup import Block, Element, Page
from thermotill.llm.text import null_to_empty
from thermotill.storage import scratch

HOST_REGEX = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+([^/?#:\s]+)"
OCCURRENCES_SCHEMA = (
    "host string, page long, content long, layout long, token long, times long, first long, "
    "n_chars long"
)
# Elements with less than this share of the enclosing slot text are treated as teasers or widgets.
MIN_ARTICLE_SHARE = 0.2


@dataclass(frozen=True)
class Template:
    """Token classes by descending support and size, and the mean text length of their elements."""

    classes: list[list[int]]
    mean_chars: dict[int, float]

    def tokens_on(self, page: Page) -> set[int]:
        """Return the tokens of the classes that are ordered and properly nested on this page.

        A class is ordered if its tokens always appear in the same sequence. Two classes nest if each
        occurrence of one lies within a single gap of the other. If not, the rarer one is dropped.
        """
        class_ids = {
            token: class_id
            for class_id, members in enumerate(self.classes)
            for token in members
        }
        tokens_by_class = defaultdict(list)
        for token in filter(class_ids.__contains__, page.tokens):
            tokens_by_class[class_ids[token]].append(token)
        valid_ids = {
            class_id
            for class_id, tokens in tokens_by_class.items()
            if tokens
            == self.classes[class_id] * (len(tokens) // len(self.classes[class_id]))
        }
        stack: list[int] = []
        for token in page.tokens:
            if (class_id := class_ids.get(token)) not in valid_ids:
                continue
            if token == self.classes[class_id][0]:
                stack.append(class_id)
            while class_id in valid_ids and stack[-1] != class_id:
                rarer_id = max(class_id, stack[-1])
                valid_ids.remove(rarer_id)
                stack.remove(rarer_id)
            if class_id in valid_ids and token == self.classes[class_id][-1]:
                stack.pop()
        return {token for class_id in valid_ids for token in self.classes[class_id]}

    def without_article_of(self, page: Page) -> Template:
        """Drop any class formed by this page's article being republished with its own element.

        Such a class contains the title, at a position where other pages have different titles, and
        has more characters than the page's variable text.
        """
        class_ids = {
            token: class_id
            for class_id, members in enumerate(self.classes)
            for token in members
        }
        n_chars, title_classes = Counter(), set()
        for block in page.blocks:
            if not block.element.is_furniture:
                class_id = class_ids.get(block.token)
                n_chars[class_id] += block.n_unlinked
                if block.element.tag == "h1" and class_id != class_ids.get(
                    block.element.token
                ):
                    title_classes.add(class_id)
        duplicates = {
            class_id for class_id in title_classes if n_chars[class_id] > n_chars[None]
        }
        classes = [
            members
            for class_id, members in enumerate(self.classes)
            if class_id not in duplicates
        ]
        return Template(classes, self.mean_chars)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and `text` (article blocks joined by blank lines) for each input row.

    HTML entities are decoded and whitespace within a block is collapsed. A token class must appear
    on at least `min_pages` pages, regardless of host size. Each page is joined only to the classes
    it contains, so its template is never larger than the page itself.

    A page whose host has fewer pages, or whose URL is null or unparseable, has no template and is
    treated as a single slot, scored on its own text. Null, empty or textless HTML yields an empty
    string; long or malformed HTML is parsed in full. Ties between article candidates go to the
    first. Duplicate rows are preserved, and copies of a page do not cause its article to be treated
    as template text. Empty input returns no rows. Other columns are ignored.
    """
    tasks.ship_library(pages.sparkSession)
    normalized = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        F.regexp_extract(F.lower(null_to_empty(url_column)), HOST_REGEX, 1).alias(
            "host"
        ),
        null_to_empty(html_column).alias("html"),
    )
    with_host = normalized.filter("host != ''")
    # Materialize so Spark knows the size and can broadcast the templates or split a skewed layout.
    templates = scratch.materialize(infer_templates(with_host, min_pages))
    with_layout = normalized.withColumn(
        "layout", F.arrow_udf(_hash_layouts, "long")("html")
    )
    text = F.arrow_udf(_extract_page_texts, "string")("html", "classes").alias("text")
    return with_layout.join(templates, ["host", "layout"], "left").select(
        "page_id", "url", text
    )


def infer_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Infer the equivalence `classes` per host and `layout` from page_id, url, host and html.

    An occurrence vector has one entry per page of the host. It is represented by two sums of entry
    hashes, which support partial aggregation, so a host's pages never have to be collected into one
    partition.

    Classes are computed across the whole host. A layout is a set of elements, and its row lists
    their classes as JSON, so even a page with a unique layout gets a template.
    """
    page_hash = F.xxhash64("page_id", "url")
    content_hash = F.xxhash64("html")
    keyed = pages.select(
        "host", page_hash.alias("page"), content_hash.alias("content"), "html"
    )
    vector_hash = F.array(
        *(F.sum(F.hash(F.lit(seed), "page", "times")) for seed in (1, 2))
    )
    # In a single pass, count tokens per host (under a null layout) and list each layout's elements.
    layout_keys = F.expr("IF(n_chars IS NULL, array(NULL), array(NULL, layout))")
    tokens = scratch.materialize(
        keyed.mapInArrow(_count_token_occurrences, OCCURRENCES_SCHEMA)
        .withColumn("layout", F.explode(layout_keys))
        .groupBy("host", "layout", "token")
        .agg(
            vector_hash.alias("vector"),
            F.count("*").alias("support"),
            (F.min("content") < F.max("content")).alias("pages_differ"),
            F.sum("first").alias("place"),
            (F.sum("n_chars") / F.sum("times")).alias("mean_chars"),
        )
        .filter(
            F.isnotnull("layout")
            | (F.col("pages_differ") & (F.col("support") >= min_pages))
        )
    )
    # Require an element per class: a text-only class is just a passage shared by some articles.
    members = F.sort_array(F.collect_list(F.struct("place", "token", "mean_chars")))
    element = F.min(F.when(F.isnotnull("mean_chars"), F.col("token")))
    classes = scratch.materialize(
        tokens.filter("layout IS NULL")
        .groupBy("host", "vector", "support")
        .agg(members.alias("members"), element.alias("element"))
        .filter("element IS NOT NULL")
    )
    # All tokens of a class appear on the same pages, so one element can serve as its join key.
    layouts = tokens.filter("layout IS NOT NULL").selectExpr(
        "host", "layout", "token AS element"
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("support", F.size("members"), "members")), False
    )
    return (
        layouts.join(classes, ["host", "element"])
        .groupBy("host", "layout")
        .agg(F.to_json(ranked["members"]).alias("classes"))
    )


def extract_page_text(page: Page, template: Template) -> str:
    template_tokens = template.without_article_of(page).tokens_on(page)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    template_chars: Counter[Element] = Counter()
    for block in blocks:
        if block.token in template_tokens:
            template_chars[block.element] += block.n_unlinked
    slot_chars = {}
    token_counts = Counter(element.token for element in page.elements)
    for element in reversed(page.elements):
        template_chars[element.parent] += template_chars[element]
        use_host_mean = (
            element.token in template_tokens and token_counts[element.token] == 1
        )
        expected_chars = (
            template.mean_chars[element.token] if use_host_mean else element.n_chars
        )
        slot_chars[element] = (
            0 if element.is_furniture else expected_chars - template_chars[element]
        )

    slots = [block for block in blocks if block.token not in template_tokens]
    article = _Outline(page, slots, slot_chars).article()
    if template_chars[article] > slot_chars[article] and len(slots) < len(blocks) / 2:
        # So little text varies that these pages are near-duplicates. Retry without a template.
        return extract_page_text(page, Template([], {}))

    article_elements = {article}
    article_elements.update(
        element for element in page.elements if element.parent in article_elements
    )
    article_blocks = [
        block
        for block in slots
        if block.element in article_elements
        and (article.tag == "article" or not _is_menu_item(block))
    ]
    if article_blocks and not any(
        block.element.tag == "h1" for block in article_blocks
    ):
        leading, trailing = _find_surrounding_blocks(
            page, slots, article, article_elements
        )
        article_blocks = [*leading, *article_blocks, *trailing]
    return "\n\n".join(block.text for block in article_blocks)


def _find_surrounding_blocks(
    page: Page, slots: list[Block], article: Element, article_elements: set[Element]
) -> tuple[list[Block], list[Block]]:
    """Return the content blocks before and after the article element.

    The range runs from the preceding title to the end of the lowest common ancestor of the title
    and the article. An `article` tag marks its own end, so it gets no trailing blocks. Trailing
    blocks in containers nested deeper than the article are treated as comments and skipped.
    """
    start_idx = next(
        i for i, block in enumerate(slots) if block.element in article_elements
    )
    title_idx = next(
        (i for i in reversed(range(start_idx)) if slots[i].element.tag == "h1"), None
    )
    if title_idx is None:
        return [], []
    title_ancestors = {slots[title_idx].element}
    title_ancestors.update(
        node.parent for node in reversed(page.elements) if node in title_ancestors
    )
    common_ancestor = article
    while common_ancestor not in title_ancestors:
        common_ancestor = common_ancestor.parent
    depths = {common_ancestor: 0}
    for element in page.elements:
        if element.parent in depths:
            is_container = element.tag in ("article", "div", "section")
            depths[element] = depths[element.parent] + is_container

    def is_content(block: Block) -> bool:
        # Outside `main`, bare text in a container next to the article is an ad or a label.
        is_label = (
            block.element.tag in markup.CONTAINER_TAGS and common_ancestor.tag != "main"
        )
        return block.element in depths and not is_label and not _is_menu_item(block)

    candidates = (
        [] if article.tag == "article" else filter(is_content, slots[start_idx:])
    )
    trailing = [
        block
        for block in candidates
        if block.element not in article_elements
        and depths[block.element] <= depths[article]
    ]
    return list(filter(is_content, slots[title_idx:start_idx])), trailing


class _Outline:
    """Per-element summary of a page's slots: titles, paragraphs and text length."""

    def __init__(
        self, page: Page, slots: list[Block], slot_chars: dict[Element, float]
    ) -> None:
        self.elements = page.elements
        self.body = page.elements[0]
        self.slot_chars = slot_chars
        self.children = defaultdict(list)
        self.own_chars = Counter()
        for element in page.elements[1:]:
            self.children[element.parent].append(element)
        for block in slots:
            self.own_chars[block.element] += block.n_unlinked
        self.with_prose = {
            block.element.parent for block in slots if block.element.tag == "p"
        }
        self.titled = {block.element for block in slots if block.element.tag == "h1"}
        self.titled.update(
            node.parent for node in reversed(page.elements) if node in self.titled
        )

    def article(self) -> Element:
        """Find the article element from semantic tags, then narrow it by expected slot text length."""
        min_chars = MIN_ARTICLE_SHARE * self._total(self.body)
        candidates = [
            element
            for element in self.elements
            if element.tag in ("article", "main") and not element.is_furniture
            if element in self.titled or self.slot_chars[element] >= min_chars
        ]
        with_title = [element for element in candidates if element in self.titled]
        best = max(with_title or candidates, key=self.slot_chars.get, default=self.body)
        while best.tag != "article" and (child := self._narrower(best)):
            best = child
        return best

    def _narrower(self, parent: Element) -> Element | None:
        total = self._total(parent)
        containers = [
            child
            for child in self.children[parent]
            if child.tag in markup.CONTAINER_TAGS
        ]
        candidates = [
            child
            for child in containers
            if self.slot_chars[child] > MIN_ARTICLE_SHARE * total
        ]
        with_title = [child for child in candidates if child in self.titled]
        articles = [
            child
            for child in with_title
            if child in self.with_prose or child.tag == "article"
        ]
        if articles:
            return max(articles, key=self.slot_chars.get)
        if not candidates or (parent in self.with_prose and parent is not self.body):
            return None

        # Sibling paragraphs under a title form the article body; each comment has its own container.
        with_prose = [child for child in candidates if child in self.with_prose]
        has_title = parent in self.titled and not with_title and parent is not self.body
        is_article_body = has_title and len(with_prose) == 1
        best = (
            with_prose[0]
            if is_article_body
            else max(candidates, key=self.slot_chars.get)
        )
        same_token = [
            child
            for child in containers
            if child.token == best.token and self.slot_chars[child]
        ]
        is_fragment = (
            parent in self.titled or best.tag == "section" or not self.children[best]
        )
        if len(same_token) > 1 and is_fragment and best not in self.titled:
            return None
        return best if is_article_body or self.slot_chars[best] > total / 2 else None

    def _total(self, element: Element) -> float:
        return self.own_chars[element] + sum(
            map(self.slot_chars.get, self.children[element])
        )


def _is_prose(block: Block) -> bool:
    return block.element.tag == "p" or block.element.tag in markup.HEADING_TAGS


def _is_menu_item(block: Block) -> bool:
    return not _is_prose(block) and block.n_unlinked < len(block.text) / 4


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and distinct token. `n_chars` is null except for start-tag tokens."""
    for batch in batches:
        for row_slice in tasks.iter_slices(batch["html"]):
            pages, page_indices = batch[row_slice], []
            columns = {
                "layout": [],
                "token": [],
                "times": [],
                "first": [],
                "n_chars": [],
            }
            for page_idx, html in enumerate(pages["html"].to_pylist()):
                page = markup.parse(html)
                token_counts = Counter(page.tokens)
                first_positions = dict(
                    zip(reversed(page.tokens), range(len(page.tokens), 0, -1))
                )
                n_chars = defaultdict(int)
                for element in page.elements:
                    n_chars[element.token] += element.n_chars
                page_indices += [page_idx] * len(token_counts)
                columns["layout"] += [_hash_layout(page)] * len(token_counts)
                columns["token"] += token_counts
                columns["times"] += token_counts.values()
                columns["first"] += map(first_positions.get, token_counts)
                columns["n_chars"] += map(n_chars.get, token_counts)
            keys = pages.select(["host", "page", "content"]).take(
                pa.array(page_indices, pa.int64())
            )
            arrays = [pa.array(values, pa.int64()) for values in columns.values()]
            yield pa.record_batch(
                [*keys.columns, *arrays], [*keys.column_names, *columns]
            )


def _hash_layout(page: Page) -> int:
    """Hash the page's distinct element tokens."""
    tokens = sorted({element.token for element in page.elements})
    return xxh64_intdigest(array("q", tokens).tobytes()) >> 1


def _hash_layouts(htmls: pa.Array) -> pa.Array:
    return pa.array(
        (_hash_layout(markup.parse(html.as_py())) for html in htmls), pa.int64()
    )


def _extract_page_texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    texts = (
        extract_page_text(
            markup.parse(html.as_py()), _parse_template(classes.as_py() or "[]")
        )
        for html, classes in zip(htmls, templates)
    )
    return pa.array(texts, pa.string())


@lru_cache(maxsize=128)
def _parse_template(classes_json: str) -> Template:
    classes = json.loads(classes_json)
    return Template(
        [[member["token"] for member in members] for members in classes],
        {
            member["token"]: member.get("mean_chars")
            for members in classes
            for member in members
        },
    )
