"""Extract the main text of web pages by removing boilerplate shared across each host's pages.

Each page is tokenized as the tag of each block followed by its words. A host's token streams are concatenated and
suffix-sorted, which groups identical *runs* (token n-grams). Runs found on many distinct pages form the host's
template. Blocks covered by those runs are removed, and unique blocks are kept.

Repetition alone would miss an ad that appears once on a small host, and would misclassify an article published twice
as a template. Markup is therefore used as a second signal (:mod:`subtally.llm.html_blocks`), and repeated text is
removed only if it appears on more pages than the body of its page does.

Large hosts are partitioned into slices. A run that is frequent on the host must be frequent in at least one slice, so
each slice's suffix array generates candidate runs, which are then counted across all slices. The result does not
depend on the partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from subtally.llm import arrays
from subtally.llm.corpus import deduplicate_by_id, utf8_or_empty
from subtally.llm.execution import (
    Columns,
    arrow_schema,
    map_texts,
    to_record_batch,
    settle,
)
from subtally.llm.html_blocks import Zone, parse_blocks
from subtally.llm.suffix_sorting import compute_suffix_ranks
from subtally.llm.words import Words, is_visible
from subtally.operators.joins import lookup

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PARSED_SCHEMA = (
    "page_id long, url string, host string, slice long, n_slices long, "
    "blocks array<struct<tag: string, text: string, zone: byte>>"
)
_RUNS_SCHEMA = "host string, n_slices long, run long, n_pages long"
_RESULT_SCHEMA = "page_id long, url string, text string, n_blocks int, n_repeated_blocks int, n_kept_blocks int"

_PAGES_PER_SLICE = 128
# A block's page frequency is the largest n for which runs on at least n pages cover this fraction of its tokens.
_COVERAGE_THRESHOLD = 0.7
# Text on this fraction of a host's pages is treated as template regardless of the rest of the page.
_SITE_WIDE_SHARE = 0.8
# Inside an article element, site-wide text is removed only if it appears on at least this many pages.
_MIN_PAGES_IN_ARTICLE = 8


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template detection.

    A run of ``run_tokens`` tokens is part of the template if it appears on at least ``min_share`` of its host's pages
    and on at least ``min_pages`` pages. ``slice_bytes`` sets how much HTML a task processes at once and does not
    affect the result.
    """

    run_tokens: int = 6
    min_pages: int = 2
    min_share: float = 0.1
    slice_bytes: int = 1 << 24


def extract_main_text(
    pages: DataFrame, template: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks``, ``n_repeated_blocks`` and ``n_kept_blocks`` for each page.

    ``text`` is the kept blocks in page order, joined by single spaces. It is empty if the HTML is null, empty or all
    boilerplate. Pages with a null URL are grouped as one host. Identical pages keep their text. See
    :mod:`subtally.llm` for other edge cases. Pages are parsed and shuffled only once.
    """
    slices = _parse_and_partition(pages, template.slice_bytes)
    find_candidates = partial(
        _apply_to_slice,
        partial(_find_frequent_runs, template=template),
        arrow_schema(_RUNS_SCHEMA),
    )
    candidates = slices.groupBy("host", "slice").applyInArrow(
        lambda table: find_candidates(table), _RUNS_SCHEMA
    )
    slice_counts = _map_slices_with_runs(
        slices,
        candidates.distinct(),
        partial(_count_runs, template=template),
        _RUNS_SCHEMA,
    )
    run_counts = slice_counts.groupBy("host", "n_slices", "run").agg(
        F.sum("n_pages").alias("n_pages")
    )
    return _map_slices_with_runs(
        slices,
        run_counts,
        partial(_extract_slice_texts, template=template),
        _RESULT_SCHEMA,
    )


def _parse_and_partition(pages: DataFrame, slice_bytes: int) -> DataFrame:
    pages = deduplicate_by_id(pages, "page_id", "html").select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        lower(regexp_extract(utf8_or_empty("url"), _HOST_PATTERN, 1)).alias("host"),
        utf8_or_empty("html").alias("text"),
    )
    page_bytes = greatest(octet_length("text"), lit(slice_bytes // _PAGES_PER_SLICE))
    large_hosts = settle(
        pages.groupBy("host")
        .agg(ceil(F.sum(page_bytes) / slice_bytes).alias("n_slices"))
        .filter("n_slices > 1")
    )
    n_slices = coalesce("n_slices", lit(1))
    sliced_pages = lookup(pages, large_hosts, "host").select(
        "page_id",
        "url",
        "host",
        pmod(xxhash64("page_id"), n_slices).alias("slice"),
        n_slices.alias("n"),
        "text",
    )

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:-1], [
            parse_blocks(html) for html in batch["text"].to_pylist()
        ]

    return map_texts(sliced_pages, parse_batch, _PARSED_SCHEMA).repartition(
        "host", "slice"
    )


def _map_slices_with_runs(
    slices: DataFrame, runs: DataFrame, function: Callable[..., Columns], schema: str
) -> DataFrame:
    """Cogroup each slice with all of its host's ``runs`` and apply ``function`` to each pair."""
    slice_id = explode(sequence(lit(0), col("n_slices") - 1))
    replicated_runs = runs.select("host", slice_id, "run", "n_pages").toDF(
        "run_host", "run_slice", "hash", "n_hosted"
    )
    process_slice = partial(_apply_to_slice, function, arrow_schema(schema))
    cogrouped = slices.groupBy("host", "slice").cogroup(
        replicated_runs.groupBy("run_host", "run_slice")
    )
    return cogrouped.applyInArrow(
        lambda pages, host_runs: process_slice(pages, host_runs), schema
    )


def _apply_to_slice(
    function: Callable[..., Columns],
    schema: pa.Schema,
    pages: pa.Table,
    *more: pa.Table,
) -> pa.Table:
    if not len(pages):
        return schema.empty_table()
    return pa.Table.from_batches(
        [to_record_batch(function(_Slice(pages), *more), schema)]
    )


class _Slice:
    """The concatenated token streams for one partition of a host's pages."""

    def __init__(self, table: pa.Table):
        self.pages = pa.concat_batches(table.to_batches())
        tags, self.texts, zones = self.pages["blocks"].flatten().flatten()
        self.zones = zones.to_numpy()
        self.block_offsets = arrays.sizes_to_offsets(
            pc.list_value_length(self.pages["blocks"]).to_numpy()
        )
        tagged_texts = pc.binary_join_element_wise(tags, self.texts, "> ")
        streams = pc.binary_join(
            arrays.to_list_array(tagged_texts, self.block_offsets), " "
        )
        self.tokens = Words(streams, is_visible)
        self.token_offsets = arrays.sizes_to_offsets(
            pc.count_substring(self.texts, " ").to_numpy() + 2
        )

    def pages_per_class(
        self, classes: np.ndarray, positions: np.ndarray, n_classes: int
    ) -> np.ndarray:
        """Count the distinct pages for each class, given the class of the token at each of ``positions``."""
        pairs = np.sort(classes * len(self.pages) + self.tokens.owners[positions])
        return np.bincount(
            pairs[arrays.is_run_start(pairs)] // len(self.pages), minlength=n_classes
        )

    def find(
        self, runs: pa.ChunkedArray, run_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run index and token position of every occurrence of ``runs``."""
        run_indices = (
            pc.index_in(self.tokens.ngram_hashes(run_tokens).view(np.int64), runs)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(run_indices >= 0)
        return run_indices[positions].astype(np.int64), positions

    def run_rows(self, runs: pa.Array, n_pages: np.ndarray) -> Columns:
        """Build the ``_RUNS_SCHEMA`` columns for this host's ``runs``."""
        first_row = np.zeros(len(runs), np.int64)
        return (
            self.pages["host"].take(first_row),
            self.pages["n_slices"].take(first_row),
            runs,
            n_pages,
        )


def _find_frequent_runs(part: _Slice, template: TemplateConfig) -> Columns:
    """Find the slice's frequent runs using its suffix array, and append a null sentinel run to count all pages."""
    ranks = compute_suffix_ranks(part.tokens.hashes, depth=template.run_tokens)
    positions = np.flatnonzero(part.tokens.remaining >= template.run_tokens)
    n_pages = part.pages_per_class(ranks[positions], positions, len(ranks))
    is_whole_host = part.pages["n_slices"][0].as_py() == 1
    min_support = max(
        template.min_share * len(part.pages), template.min_pages if is_whole_host else 1
    )
    frequent_positions = positions[n_pages[ranks[positions]] >= min_support - 1e-9]
    runs = np.unique(
        part.tokens.ngram_hashes(template.run_tokens)[frequent_positions]
    ).view(np.int64)
    return part.run_rows(
        pa.concat_arrays([pa.array(runs), pa.nulls(1, pa.int64())]),
        np.zeros(len(runs) + 1, np.int64),
    )


def _count_runs(part: _Slice, runs: pa.Table, template: TemplateConfig) -> Columns:
    hashes = runs["hash"].combine_chunks()
    n_pages = part.pages_per_class(*part.find(hashes, template.run_tokens), len(runs))
    n_pages[hashes.is_null().to_numpy(zero_copy_only=False)] = len(part.pages)
    return part.run_rows(hashes.filter(n_pages > 0), n_pages[n_pages > 0])


def _extract_slice_texts(
    part: _Slice, runs: pa.Table, template: TemplateConfig
) -> Columns:
    n_host_pages = pc.max(runs["n_hosted"]).as_py()
    runs = runs.filter(
        runs["n_hosted"].to_numpy()
        >= max(template.min_share * n_host_pages, template.min_pages)
    )
    run_indices, positions = part.find(runs["hash"], template.run_tokens)
    token_freqs = np.zeros(len(part.tokens), np.int64)
    run_freqs = runs["n_hosted"].to_numpy()[run_indices]
    for offset in range(template.run_tokens):
        token_freqs[positions + offset] = np.maximum(
            token_freqs[positions + offset], run_freqs
        )

    sizes = np.diff(part.token_offsets)
    sorted_freqs = np.sort(
        arrays.owners(part.token_offsets) * (n_host_pages + 1) + token_freqs
    ) % (n_host_pages + 1)
    block_freqs = sorted_freqs[
        part.token_offsets[1:] - np.ceil(_COVERAGE_THRESHOLD * sizes).astype(np.int64)
    ]

    texts = []
    blocks = part.texts.to_pylist()
    is_kept = np.zeros(len(sizes), bool)
    for start, end in pairwise(part.block_offsets.tolist()):
        span = slice(start, end)
        is_kept[span] = _select_main_blocks(
            part.zones[span], sizes[span], block_freqs[span], n_host_pages
        )
        texts.append(" ".join(compress(blocks[span], is_kept[span])))
    n_repeated, n_kept = (
        np.diff(arrays.sizes_to_offsets(mask)[part.block_offsets])
        for mask in (block_freqs > 0, is_kept)
    )
    return (
        part.pages["page_id"],
        part.pages["url"],
        texts,
        np.diff(part.block_offsets),
        n_repeated,
        n_kept,
    )


def _select_main_blocks(
    zones: np.ndarray, sizes: np.ndarray, block_freqs: np.ndarray, n_host_pages: int
) -> np.ndarray:
    """Return a boolean mask of a page's main content blocks.

    ``block_freqs`` holds each block's page frequency, or 0 if the block is not part of the template.
    """
    is_kept = zones != Zone.FURNITURE.value
    if block_freqs[is_kept].any():
        token_freqs = np.repeat(block_freqs, sizes * is_kept)
        in_article = zones == Zone.ARTICLE.value
        is_site_wide = (block_freqs >= _SITE_WIDE_SHARE * n_host_pages) & (
            block_freqs > token_freqs.min()
        )
        is_notice = block_freqs >= max(
            _MIN_PAGES_IN_ARTICLE, 2 * np.median(token_freqs)
        )
        is_kept &= ~(is_site_wide & (is_notice | ~in_article))
        body_freqs = np.sort(np.repeat(block_freqs, sizes * is_kept))
        is_kept &= in_article | (block_freqs <= body_freqs[len(body_freqs) // 4])
    # Prefer the innermost content zone, unless it holds under 20% of the kept tokens and is likely just a teaser.
    for zone in (Zone.ARTICLE, Zone.MAIN):
        in_zone = is_kept & (zones >= zone.value)
        if 5 * (sizes @ in_zone) >= sizes @ is_kept:
            return in_zone
    return is_kept
