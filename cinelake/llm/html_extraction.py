"""Main text extraction from web pages using per-host wrapper induction.

Each of a host's layouts is aligned with its most common layout by simple tree matching, which
assigns every text run to a slot. Counts over all of the host's pages then identify the template:
constant texts, slots with few distinct texts, and link lists. The remaining slots are content, and
the main text is the page region where they are concentrated.

Comments and ads vary just as articles do, and a host's only page has nothing to be compared with,
so elements that the markup itself identifies as boilerplate are excluded as well.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from cinelake.llm.page_regions import (
    BOILERPLATE_NAMES,
    LINK_SHARE,
    HostEvidence,
    extract_main_blocks,
    get_title_and_content_runs,
)
from cinelake.llm.page_trees import Node, enumerate_text_runs, parse, slot_paths
from cinelake.llm.steps import Batches, select_and_repartition, store
from cinelake.operators.skew import HotKeys, salted_lookup_join

# A text is constant if this fraction of a host's pages, and most stories, have it in the same slot.
_CONSTANT_SHARE = 0.8
# A slot is classified only if this fraction of pages fills it, which also bounds the wrapper size.
_REGULAR_SHARE = 0.05
# A slot is template if less than this fraction of the stories that fill it have unique text there.
_FRESH_SHARE = 0.1
# Pages share a story if their titles and largest sections, up to this fraction of the text, match.
_STORY_SHARE = 0.8

_BROADCAST_BYTES = 32 << 20
_ROWS_PER_BATCH = 256


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (page_id, url, html).

    The text has the article's blocks in page order, one per line, with character references decoded
    and whitespace collapsed. It is empty if the HTML is null or has no main text. A page with no
    parseable host, or its host's only page, is extracted using its markup alone. Rows with null or
    duplicate ids are processed normally, and other columns are ignored.
    """
    wrappers = store(induce_wrappers(pages))
    host_pages = pages.select(
        F.col("page_id").cast("bigint"), "url", "html", _extract_host()
    )
    n_bytes = F.octet_length(F.to_json(F.struct(*wrappers.columns)))
    repartitioned = select_and_repartition(host_pages, "*")
    if (wrappers.agg(F.sum(n_bytes)).first()[0] or 0) <= _BROADCAST_BYTES:
        joined = repartitioned.join(F.broadcast(wrappers), "host", "left")
    else:
        joined = HotKeys.find(host_pages, "host").join(
            host_pages, wrappers, "left", by=["page_id"]
        )

    def extract_partition(rows: Iterator[dict]) -> Iterator[dict]:
        get_slots = lru_cache(maxsize=1024)(_hash_slot_paths)
        for row in rows:
            root = parse(row["html"] or "", BOILERPLATE_NAMES)
            evidence = HostEvidence()
            if row["model"]:
                evidence = _evidence(
                    root, get_slots(json.dumps(root.layout), row["model"]), row
                )
            text = "\n".join(extract_main_blocks(root, evidence))
            yield {"page_id": row["page_id"], "url": row["url"], "text": text}

    return _map_rows(
        joined, extract_partition, "page_id bigint, url string, text string"
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return `n_pages`, the `model` layout, `template` and `sizes` per `host` with multiple pages.

    `template` lists the hashes of whole slots and of individual texts in their slots. `sizes` holds
    the mean characters per page of each regular slot. Pages differing only in boilerplate count
    once, and near-duplicates count as one story, so a repeated article is not treated as template.
    """

    def build_outlines(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            root = parse(row["html"], BOILERPLATE_NAMES)
            if runs := enumerate_text_runs(root):
                blocks = sorted(
                    {(i, _hash(run.text), len(run.text), run.linked) for i, run in runs}
                )
                page = {
                    "host": row["host"],
                    "layout": json.dumps(root.layout),
                    "blocks": blocks,
                }
                yield page | _compute_fingerprints(root, runs)

    def align_layouts(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row | {"slots": _hash_slot_paths(row["layout"], row["model"])}
            for row in rows
        )

    blocks_type = (
        "array<struct<leaf: int, text: bigint, chars: bigint, linked: bigint>>"
    )
    host_pages = select_and_repartition(pages, _extract_host(), "html").dropna()
    schema_ddl = f"host string, content bigint, story bigint, layout string, blocks {blocks_type}"
    outlines = store(
        _map_rows(host_pages, build_outlines, schema_ddl)
        .groupBy("host", "content")
        .agg(F.min(F.struct("story", "layout", "blocks")).alias("page"))
        .select("host", "page.*")
    )
    layouts = store(outlines.groupBy("host", "layout").count())
    hosts = layouts.groupBy("host").agg(
        F.sum("count").alias("n_pages"),
        F.max(F.struct("count", "layout"))["layout"].alias("model"),
    )
    story_counts = outlines.groupBy("host").agg(
        F.count_distinct("story").alias("n_stories")
    )
    aligned = _map_rows(
        salted_lookup_join(
            layouts,
            store(hosts.where("n_pages > 1").join(story_counts, "host")),
            "host",
        ),
        align_layouts,
        "host string, layout string, n_pages bigint, n_stories bigint, slots array<bigint>",
    )
    pages_with_slots = HotKeys.counted(layouts, "host", "layout").join(
        outlines, store(aligned)
    )
    return hosts.join(_infer_templates(pages_with_slots), "host")


def _compute_fingerprints(root: Node, runs: list[tuple[int, Node]]) -> dict[str, int]:
    """Hash a page without its boilerplate. Duplicates share `content`, near-duplicates `story`."""

    def hash_runs(text_runs: Iterable[Node]) -> int:
        return _hash("\n".join(sorted({run.text for run in text_runs})))

    def count_unlinked_chars(section: list[Node]) -> int:
        return sum(len(run.text) - run.linked for run in section)

    title, content = get_title_and_content_runs(root)
    leaf_by_run = {run: leaf for leaf, run in runs}
    runs_by_leaf = defaultdict(list)
    for run in content:
        runs_by_leaf[leaf_by_run[run]].append(run)
    story_runs = list(title)
    remaining_chars = _STORY_SHARE * count_unlinked_chars(content)
    for section in sorted(
        runs_by_leaf.values(), key=count_unlinked_chars, reverse=True
    ):
        story_runs += section
        remaining_chars -= count_unlinked_chars(section)
        if remaining_chars < 0:
            break
    return {"content": hash_runs(content), "story": hash_runs(story_runs)}


def _infer_templates(pages_with_slots: DataFrame) -> DataFrame:
    """Infer each host's template from the page and story counts of each text in each slot."""
    keys = ["host", "n_pages", "n_stories"]
    slot_text_stats = (
        pages_with_slots.select(*keys, "story", "slots", F.inline("blocks"))
        .groupBy(*keys, F.col("slots")[F.col("leaf")].alias("slot"), "text")
        .agg(
            F.count("*").alias("pages"),
            F.count_distinct("story").alias("stories"),
            F.min("story").alias("story"),
            *[F.sum(name).alias(name) for name in ("chars", "linked")],
        )
    )
    slot_story_counts = (
        pages_with_slots.select("host", "story", F.explode("slots").alias("slot"))
        .groupBy("host", "slot")
        .agg(F.count_distinct("story").alias("filled"))
    )
    pages = F.col("pages")
    n_pages = F.col("n_pages")
    stories = F.col("stories")
    is_constant = (pages >= _CONSTANT_SHARE * n_pages) & (
        2 * stories > F.col("n_stories")
    )
    constant_hash = F.when(is_constant, F.col("slot").bitwiseXOR(F.col("text")))
    is_regular = F.sum(pages) >= F.greatest(
        _REGULAR_SHARE * n_pages, F.least(n_pages, F.lit(5))
    )
    is_repetitive = F.col("fresh") < _FRESH_SHARE * F.col("filled")
    is_link_list = F.sum("linked") > LINK_SHARE * F.sum("chars")
    entries = F.when(
        F.isnotnull("size") & (is_repetitive | F.col("is_links")), F.array("slot")
    )
    return (
        slot_text_stats.groupBy("host", "n_pages", "slot")
        .agg(
            F.count_distinct(F.when(stories == 1, F.col("story"))).alias("fresh"),
            F.collect_list(constant_hash).alias("constants"),
            is_link_list.alias("is_links"),
            F.when(is_regular, F.struct("slot", F.sum("chars") / n_pages)).alias(
                "size"
            ),
        )
        .join(slot_story_counts, ["host", "slot"])
        .withColumn("entries", entries.otherwise(F.col("constants")))
        .where("size(entries) > 0 OR size IS NOT NULL")
        .groupBy("host")
        .agg(
            F.sort_array(F.flatten(F.collect_list("entries"))).alias("template"),
            F.map_from_entries(F.collect_list("size")).alias("sizes"),
        )
    )


def _evidence(root: Node, slots: list[int], wrapper: dict) -> HostEvidence:
    """Apply a host's wrapper to one of its pages, given the slots of that page's layout."""
    template = set(wrapper["template"])
    sizes = dict(wrapper["sizes"])
    slot_by_run = {run: slots[leaf] for leaf, run in enumerate_text_runs(root)}
    run_counts = Counter(slot_by_run.values())
    return HostEvidence(
        wrapper["n_pages"],
        {
            run
            for run, slot in slot_by_run.items()
            if template & {slot, slot ^ _hash(run.text)}
        },
        {
            run: sizes[slot] / run_counts[slot]
            for run, slot in slot_by_run.items()
            if slot in sizes
        },
    )


def _extract_host() -> Column:
    host = F.lower(
        F.regexp_extract("url", r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    )
    return F.nullif(host, F.lit("")).alias("host")


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


def _hash_slot_paths(layout: str, model: str) -> list[int]:
    return [_hash(path) for path in slot_paths(json.loads(layout), json.loads(model))]


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition's rows, converting them to Python objects in small batches."""
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def map_partition(batches: Batches) -> Batches:
        for results in batched(func(iter_rows(batches)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(results, schema)

    return df.mapInArrow(map_partition, schema_ddl)
