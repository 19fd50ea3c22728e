"""Extract the main text of web pages using per-host wrapper induction.

A host's skeleton is the union of its pages' DOM trees. Slot IDs are stable across pages, so each task
builds only the part of the skeleton that its own pages use, and Spark counts the texts in each slot.
A slot whose texts recur across pages is template, whether it holds one constant text or rotates through
a few; slots whose texts vary are content. Only hashes are shuffled, never the pages themselves, so a
very large host does not cause task skew.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscore.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    unique_column_name,
    with_lookup,
)
from segscore.llm.kernels.alignment import (
    extract_article_text,
    match_text_slots,
    build_skeleton,
    text_hash,
)
from segscore.llm.kernels.dom import parse
from segscore.session import materialize
from segscore.sources.output import materialize_to_parquet

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Wildcard keys: each text is also counted across all page layouts and across all positions in its slot.
ANY_LAYOUT = ANY_PLACE = 0
POSITION_KEYS = ["host", "layout", "slot", "place"]


def induce_wrappers(pages: DataFrame, *, min_recurring_share: float = 0.8) -> DataFrame:
    """Return (host, wrapper) for each host in ``pages`` (url, html) that has template text.

    Text runs are indexed by position from both ends of their slot. A slot is template if, at each position, at least
    ``min_recurring_share`` of the pages with text there share it with another page. Pages with the same title
    and headlines are treated as duplicates and counted once. The slot with the most distinct text is never
    template. For slots that mix template and content, the wrapper lists the boilerplate texts in ``boxes``.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host_pages = pages.select(_url_host().alias("host"), "html").dropna()
    texts = _text_counts(materialize_to_parquet(_extract_text_runs(host_pages)))
    positions = materialize(_position_counts(texts))

    template = _find_template_slots(positions, min_recurring_share)
    boilerplate = _find_boilerplate_texts(texts, positions, min_recurring_share)
    entries = template.unionByName(
        boilerplate.join(template, ["host", "slot"], "anti"), allowMissingColumns=True
    )
    is_boilerplate_text = F.col("text_hash").isNotNull()
    hosts = entries.groupBy("host").agg(
        F.map_from_entries(
            F.collect_list(F.when(~is_boilerplate_text, F.struct("slot", "longest")))
        ).alias("template"),
        F.collect_set(F.when(is_boilerplate_text, F.struct("slot", "text_hash"))).alias(
            "boxes"
        ),
    )
    return hosts.select("host", F.struct("template", "boxes").alias("wrapper"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column to ``pages`` (url, html, ...) with each page's article, one block per line.

    ``wrappers`` are induced from ``pages`` if not provided. Character references are decoded and whitespace
    within a block is collapsed. Pages with a null url or no wrapper for their host are extracted from their
    own markup alone. Null or empty html yields empty text, and long or malformed html is parsed in full.
    All rows are preserved, including duplicates, and an existing ``text`` column is replaced.
    """
    limit_arrow_batch_size(pages.sparkSession)
    wrappers = (
        induce_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    wrapper_bytes = (
        F.octet_length("host")
        + 16 * F.size("wrapper.template")
        + 32 * F.size("wrapper.boxes")
    )

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, page_wrappers: pa.Array) -> pa.Array:
        texts = []
        for html, wrapper in zip(htmls.to_pylist(), page_wrappers.to_pylist()):
            page = parse(html)
            template = dict(wrapper["template"]) if wrapper else {}
            boilerplate = (
                {(entry["slot"], entry["text_hash"]) for entry in wrapper["boxes"]}
                if wrapper
                else ()
            )
            texts.append(
                extract_article_text(
                    page,
                    build_skeleton([page]) if wrapper else None,
                    template,
                    boilerplate,
                )
            )
        return pa.array(texts, pa.string())

    wrapper_col = unique_column_name(pages, "wrapper")
    with_wrappers = with_lookup(
        pages, wrapper_col, [_url_host()], broadcast_if_small(wrappers, wrapper_bytes)
    )
    return with_wrappers.withColumn("text", extract_text("html", wrapper_col)).drop(
        wrapper_col
    )


def _url_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit(""))


def _extract_text_runs(pages: DataFrame) -> DataFrame:
    """Return one row per text run, with its position among the ``n_runs`` in its slot and its neighbours' hashes."""
    long_cols = (
        "layout",
        "slot",
        "place",
        "n_runs",
        "before",
        "text_hash",
        "after",
        "n_chars",
        "page_hash",
    )
    schema = pa.schema(
        [("host", pa.string()), *[(name, pa.int64()) for name in long_cols]]
    )

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                page = parse(row["html"])
                page_hash = text_hash(
                    page.titles
                    or [block for node in page.walk() for block in node.blocks]
                )
                runs_by_slot = defaultdict(list)
                for slot, run in match_text_slots(page, build_skeleton([page])):
                    runs_by_slot[slot].append(run)
                layout = text_hash(map(str, runs_by_slot))
                for slot, runs in runs_by_slot.items():
                    hashes = [
                        page_hash,
                        *(text_hash(run.blocks) for run in runs),
                        page_hash,
                    ]
                    for position, run in enumerate(runs, 1):
                        hash_window = hashes[position - 1 : position + 2]
                        values = (
                            row["host"],
                            layout,
                            slot,
                            position,
                            len(runs),
                            *hash_window,
                            run.n_chars,
                            page_hash,
                        )
                        records.append(dict(zip(schema.names, values)))
            yield pa.RecordBatch.from_pylist(records, schema)

    return pages.mapInArrow(
        align_pages, ", ".join(["host string", *[f"{name} long" for name in long_cols]])
    )


def _text_counts(runs: DataFrame) -> DataFrame:
    """Count distinct pages per position and text, and flag texts whose neighbours on both sides vary."""
    positions = F.array("place", F.col("place") - F.col("n_runs") - 1, F.lit(ANY_PLACE))
    layouts = F.array("layout", F.lit(ANY_LAYOUT))
    exploded = runs.withColumn("place", F.explode(positions)).withColumn(
        "layout", F.explode(layouts)
    )
    return exploded.groupBy(*POSITION_KEYS, "text_hash", "n_chars").agg(
        F.count_distinct("page_hash").alias("n_pages"),
        ((F.min("before") < F.max("before")) & (F.min("after") < F.max("after"))).alias(
            "is_inserted"
        ),
    )


def _position_counts(texts: DataFrame) -> DataFrame:
    """Count the pages with text at each position and in its slot, and measure how much of that text recurs."""
    n_pages = F.col("n_pages")
    n_chars = F.col("n_chars")
    positions = texts.groupBy(*POSITION_KEYS).agg(
        F.sum(n_pages).alias("n_filled"),
        F.sum(F.when(n_pages > 1, n_pages).otherwise(0)).alias("n_recurring"),
        F.sum(F.when((n_pages > 1) & F.col("is_inserted"), n_pages).otherwise(0)).alias(
            "n_inserted"
        ),
        F.max(F.when(n_pages > 1, n_chars)).alias("longest"),
        F.sum(n_chars).alias("distinct_chars"),
        F.sum(F.when(n_pages > 1, n_chars).otherwise(0)).alias("recurring_chars"),
    )
    n_first = F.max(F.when(F.col("place") == 1, F.col("n_filled")))
    return positions.withColumn(
        "n_in_slot", n_first.over(Window.partitionBy("host", "layout", "slot"))
    )


def _find_template_slots(positions: DataFrame, min_share: float) -> DataFrame:
    """Return (host, slot, longest) for the slots that contain only template text."""
    slots = (
        positions.filter(F.col("layout") == ANY_LAYOUT)
        .groupBy("host", "slot")
        .agg(
            F.min(F.col("n_recurring") / F.col("n_filled")).alias("recurring_share"),
            F.max("longest").alias("longest"),
            F.max("distinct_chars").alias("distinct_chars"),
        )
    )
    main_slots = slots.groupBy("host").agg(
        F.max_by("slot", F.struct("distinct_chars", "slot")).alias("slot")
    )
    recurring_slots = slots.filter(F.col("recurring_share") >= min_share).select(
        "host", "slot", "longest"
    )
    return recurring_slots.join(main_slots, ["host", "slot"], "anti")


def _find_boilerplate_texts(
    texts: DataFrame, positions: DataFrame, min_share: float
) -> DataFrame:
    """Return (host, slot, text_hash) for texts that are boilerplate across a host or within one of its layouts.

    A text qualifies if it appears on at least ``min_share`` of the pages that use its slot, or rotates with other
    texts at one position. At a position that few pages have, its neighbours must also vary, since it could
    otherwise be part of a republished article. Layouts whose pages share their main text are excluded, because
    repetition there is no evidence of boilerplate.
    """

    def meets_share(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.col(denominator) >= min_share

    is_fixed = F.col("place") != ANY_PLACE
    size_key = F.struct("distinct_chars", "slot", "place")
    main_position_recurs = F.max_by(
        meets_share("n_recurring", "n_filled"), F.when(is_fixed, size_key)
    )
    main_slot_recurs = F.max_by(
        2 * F.col("recurring_chars") > F.col("distinct_chars"), size_key
    )
    layouts = positions.groupBy("host", "layout").agg(
        (main_position_recurs | main_slot_recurs).alias("recurs")
    )
    candidates = positions.join(
        layouts.filter("recurs"), ["host", "layout"], "anti"
    ).filter("n_recurring > 0")
    is_rotating = is_fixed & (
        meets_share("n_recurring", "n_in_slot") | meets_share("n_inserted", "n_filled")
    )
    boilerplate = (
        texts.filter("n_pages > 1")
        .join(candidates, POSITION_KEYS)
        .filter(meets_share("n_pages", "n_in_slot") | is_rotating)
    )
    return boilerplate.select("host", "slot", "text_hash")
