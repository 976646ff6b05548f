"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates. Every page is aligned with one
reference page of its host by simple tree matching, so that its text blocks fall
into that page's slots. A text that fills the same slot beside many different
texts belongs to the template; what varies is content. The template's text is taken
out, along with the elements that mark themselves as menus, adverts, comments and so on.
"""

from __future__ import annotations

import json

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.html_tree import Node, read_page
from starloom.llm.url_filter import url_host
from starloom.session import cut_lineage

LEAST_TEXTS_BESIDE = 5
LEAST_SHARE = 0.5


def matched_nodes(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest set of node pairs that keeps labels, ancestry and sibling order."""
    if a.label != b.label:
        return 0, []
    left, right = list(a.children.values()), list(b.children.values())
    best: list[tuple[int, list]] = [(0, [])] * (len(right) + 1)
    for x in left:
        row = [(0, [])]
        for j, y in enumerate(right):
            inner = matched_nodes(x, y)
            joined = (best[j][0] + inner[0], best[j][1] + inner[1]) if inner[0] else (0, [])
            row.append(max(best[j + 1], row[j], joined, key=lambda m: m[0]))
        best = row
    return best[-1][0] + 1, [(a, b), *best[-1][1]]


def _text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


class Wrapper:
    """A host's reference tree, its slots numbered from the root down, and the template's text hashes in each slot."""

    def __init__(self, form: str, template: list | None = None) -> None:
        self.slots: dict[int, int] = {}
        self.root = self._tree(json.loads(form))
        self.template = {(t["slot"], t["text"]) for t in template} if template is not None else set()

    def _tree(self, form: list) -> Node:
        node = Node(form[0])
        self.slots[id(node)] = len(self.slots)
        node.children = {c[0]: self._tree(c) for c in form[1]}
        return node

    def align(self, page: Node) -> dict[int, int]:
        """Slot of every node of the page that has one, by the node's id."""
        return {id(b): self.slots[id(a)] for a, b in matched_nodes(self.root, page)[1]}


def reference_form(page: str) -> str:
    """Tree of a page as JSON: [label, children]."""
    form = lambda node: [node.label, [form(c) for c in node.children.values()]]
    return json.dumps(form(read_page(page)[0]))


def filled_slots(page: str | None, wrapper: Wrapper) -> tuple[int, list[tuple[int, int, int]]]:
    """Hash of the page's texts, and (slot, text hash, hash of the text beside it) of all blocks with a slot.

    The text beside a block is the longest other one of the page. A block more than
    twice as long as that is the page's content itself and stands alone, beside its own text.
    """
    root, blocks = read_page(page)
    slots, kept = wrapper.align(root), [(n, t) for n, t in blocks if not n.aside]
    longest = sorted({t for _, t in kept}, key=lambda t: (-len(t), t))[:2]

    def beside(text: str) -> str:
        other = longest[-1] if text == longest[0] else longest[0]
        return other if 2 * len(other) >= len(text) else text

    found = {(slots[id(n)], _text_hash(t), _text_hash(beside(t))) for n, t in kept if id(n) in slots}
    return _text_hash("\n".join(t for _, t in kept)), sorted(found)


def main_text(page: str | None, wrapper: Wrapper | None) -> str:
    """Text blocks of the page's main part, joined by empty lines.

    If the page marks an article or main element, only blocks inside count.
    """
    root, blocks = read_page(page)
    kept = [(n, t) for n, t in blocks if not n.aside]
    if wrapper and wrapper.template:
        slots = wrapper.align(root)
        kept = [(n, t) for n, t in kept if (slots.get(id(n)), _text_hash(t)) not in wrapper.template]
    inside = [(n, t) for n, t in kept if n.main]
    return "\n\n".join(t for _, t in inside or kept)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, form, template) of every host, from all its pages.

    A text is template if it fills its slot beside at least ``LEAST_TEXTS_BESIDE``
    different texts, as many as ``LEAST_SHARE`` of the host's different pages. Copies of
    one article stand beside the same texts, so however many there are, they stay content.
    """
    @F.pandas_udf("string")
    def form(html: pd.Series) -> pd.Series:
        return html.map(reference_form)

    @F.pandas_udf("page long, slots array<struct<slot: int, text: long, beside: long>>")
    def fill(html: pd.Series, forms: pd.Series) -> pd.DataFrame:
        wrappers = {f: Wrapper(f) for f in forms.unique()}
        rows = [filled_slots(p, wrappers[f]) for p, f in zip(html, forms)]
        slots = [[dict(slot=s, text=t, beside=b) for s, t, b in found] for _, found in rows]
        return pd.DataFrame({"page": [page for page, _ in rows], "slots": slots})

    pages = pages.where(F.col("html").isNotNull())
    turn = F.struct(F.xxhash64("url", "page_id"), "html")
    references = cut_lineage(pages.groupBy("host").agg(F.min(turn)["html"].alias("html")).select("host", form("html").alias("form")))
    filled = cut_lineage(pages.join(references, "host").select("host", fill.asNondeterministic()("html", "form").alias("f")))
    different = filled.select("host", "f.page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    seen = filled.select("host", F.explode("f.slots").alias("s")).select("host", "s.*").distinct()
    often = seen.groupBy("host", "slot", "text").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS_BESIDE)
    template = often.join(different, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages")).groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("slot", "text"))).alias("template"))  # about twice the blocks of a page at most
    return references.join(template, "host", "left")


def extracted_text(html: Column, host: Column, form: Column, template: Column) -> Column:
    """Main text of an HTML column by the wrapper of its host; null pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series, hosts: pd.Series, forms: pd.Series, templates: pd.Series) -> pd.Series:
        wrappers: dict[str, Wrapper] = {}
        texts = []
        for page, name, tree, found in zip(pages, hosts, forms, templates):
            if found is not None and name not in wrappers:
                wrappers[name] = Wrapper(tree, found)
            texts.append(main_text(page, wrappers.get(name)))
        return pd.Series(texts, dtype=object)

    return extract.asNondeterministic()(html, host, form, template)  # evaluated once, however often it is used


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; pages without main text have an empty one.

    Null URLs share the empty host. The wrappers are small and written first, so
    that Spark knows their size and sends them to the pages while they are few.
    """
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = cut_lineage(host_wrappers(pages))
    return (
        pages.join(wrappers, "host", "left")
        .select("page_id", "url", extracted_text(*map(F.col, ("html", "host", "form", "template"))).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
