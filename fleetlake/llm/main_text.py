"""Extract the main text of web pages by removing boilerplate repeated across a host.

Each page is tokenised into one token per text block, including its tag. A suffix array is built
over the concatenated tokens of a host's pages. Each interval of the array with a long common prefix
represents one substring and identifies the pages that contain it.

Hosts are skewed and one may own most pages, so each task builds partial suffix arrays over the
pages it reads. The intervals are then aggregated by substring to get exact page counts per host.
A block's page frequency (`spread`) is the highest page count of any long substring that covers it.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    hash_spans,
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    make_struct_array,
)
from fleetlake.llm.batches import Batches, chunks, with_kernel_columns, map_partitions
from fleetlake.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    stored,
    materialise_with_cleanup,
    sanitise_text,
)
from fleetlake.llm.html_blocks import PROSE_TAGS, Block, Page
from fleetlake.llm.suffix_arrays import sort_suffixes
from fleetlake.llm.urls import url_host
from fleetlake.operators.joins import lookup_join

_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    Attributes:
        min_chars: Minimum length of a repeated substring, in characters of text.
        template_share: Minimum fraction of the host's pages that must contain an article paragraph
            before it is removed. Articles quote and copy each other, so a repeat is not enough.
        template_pages: Minimum number of pages that must contain that paragraph, in addition to
            `template_share`.
        max_link_share: Link density above which a block is treated as a menu, unless it is a
            paragraph or heading of the article.
    """

    min_chars: int = 24
    template_share: float = 0.8
    template_pages: int = 5
    max_link_share: float = 0.5


def _find_suffix_intervals(
    tokens: np.ndarray,
    sizes: np.ndarray,
    offsets: np.ndarray,
    min_chars: int,
    min_tokens: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes and group them into intervals by common prefix.

    A suffix is included only if it reaches `min_chars` within its page and takes at least
    `min_tokens` tokens to do so.

    Returns:
        The start positions in suffix order, the number of tokens each suffix needs to reach
        `min_chars`, and the start index of each interval.
    """
    char_offsets = lengths_to_offsets(sizes)
    ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    prefix_lengths = ends - np.arange(len(tokens))
    starts = np.flatnonzero(
        (ends <= offsets[offsets_to_segment_ids(offsets) + 1])
        & (prefix_lengths >= min_tokens)
    )
    depth = int(prefix_lengths[starts].max(initial=1))
    suffix_array, lcp = sort_suffixes(
        np.append(tokens, np.zeros(depth, np.uint64)), starts, depth
    )
    return (
        suffix_array,
        prefix_lengths[suffix_array],
        np.flatnonzero(lcp < prefix_lengths[suffix_array]),
    )


def _count_substrings(min_chars: int, batches: Batches) -> Iterator[list]:
    """Yield each chunk's suffix array intervals with their page counts and occurrences."""
    for chunk in chunks(batches, _CHUNK_BYTES):
        row_ids, row_hashes, hosts, htmls = chunk.columns
        pages = [Page(html).blocks for html in htmls.to_pylist()]
        block_hashes = (
            xxhash.xxh3_64_intdigest(f"{host} {block.tag} {block.text}".encode())
            for host, blocks in zip(hosts.to_pylist(), pages)
            for block in blocks
        )
        tokens = np.fromiter(block_hashes, np.uint64)
        sizes = np.array(
            [len(block.text) + 1 for blocks in pages for block in blocks], np.int64
        )
        offsets = lengths_to_offsets(np.array([len(blocks) for blocks in pages]))

        # Short blocks at the end of a repeat start no long suffix, so also scan in reverse.
        reversed_stream = (
            tokens[::-1].copy(),
            sizes[::-1],
            offsets[-1] - offsets[::-1],
        )
        for is_reversed, stream in enumerate(
            [(tokens, sizes, offsets), reversed_stream]
        ):
            starts, lengths, interval_starts = _find_suffix_intervals(
                *stream, min_chars, 1 + is_reversed
            )
            substring_hashes = hash_spans(
                stream[0].view(np.uint8),
                8 * starts[interval_starts],
                8 * lengths[interval_starts],
            )
            starts = len(tokens) - starts - lengths if is_reversed else starts
            page_indices = offsets_to_segment_ids(offsets)[starts]
            interval_offsets = np.append(interval_starts, len(starts))
            interval_page_keys = np.sort(
                offsets_to_segment_ids(interval_offsets) << 32 | page_indices
            )
            occurrences = make_struct_array(
                row_id=row_ids.take(page_indices),
                row_hash=row_hashes.take(page_indices),
                first=starts - offsets[page_indices],
                blocks=lengths,
            )
            yield [
                hosts.take(page_indices[interval_starts]),
                (substring_hashes + np.uint64(is_reversed)).view(np.int64),
                np.bincount(interval_page_keys[run_starts(interval_page_keys)] >> 32),
                lists(occurrences, interval_offsets),
            ]


def _key() -> list[Column]:
    return row_key("page_id", "url", "html")


def _find_repeats(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return the `repeats` and host page count for each page that shares long substrings."""
    host_key = F.when(url_host() == "", F.xxhash64(*_key())).otherwise(
        F.xxhash64(url_host())
    )
    keyed_pages = pages.select(*_key(), host_key.alias("host"), sanitise_text("html"))
    occurrence_type = (
        "struct<row_id: bigint, row_hash: bigint, first: int, blocks: int>"
    )
    schema = f"host bigint, substring bigint, pages int, occurrences array<{occurrence_type}>"
    partial_counts = map_partitions(
        keyed_pages, partial(_count_substrings, rules.min_chars), schema
    )
    partial_counts = stored(partial_counts, "page-substrings")

    total_counts = partial_counts.groupBy("substring").agg(
        F.sum("pages").alias("spread")
    )
    repeated_substrings = lookup_join(
        partial_counts, total_counts.where(F.col("spread") > 1), ["substring"]
    )
    repeats_by_page = (
        repeated_substrings.select("host", "spread", F.inline("occurrences"))
        .groupBy(*ROW_KEY, "host")
        .agg(F.collect_set(F.struct("first", "blocks", "spread")).alias("repeats"))
    )
    host_counts = keyed_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return lookup_join(repeats_by_page, host_counts, ["host"]).drop("host")


def _find_declared_article(blocks: Sequence[Block], weights: Sequence[float]) -> int:
    """Return the id of the article or main element with the most page-specific text, or 0."""
    totals = Counter()
    for block, weight in zip(blocks, weights):
        totals[block.article] += weight
    # An article element with little text and no headline is a teaser for another page.
    ids_with_headline = {
        block.article for block in blocks if block.tag == "h1" and not block.furniture
    }
    min_weight = totals.total() / 5
    candidates = (
        n
        for n, weight in totals.items()
        if n and (n in ids_with_headline or weight >= min_weight)
    )
    return max(candidates, key=totals.get, default=0)


def _find_article(
    page: Page, page_frequencies: Sequence[int]
) -> tuple[list[int], set[int] | None]:
    """Return the block indices of the body and, if its extent is known, of the whole article.

    The body is the group of same-tag siblings with the most page-specific text. If the markup
    declares no article, the element containing both the body and its headline is used.
    """
    blocks = page.blocks
    weights = [
        0 if block.furniture else len(block.text) * (1 - block.link_share) / frequency
        for block, frequency in zip(blocks, page_frequencies)
    ]
    article_id = _find_declared_article(blocks, weights)
    article_indices = [
        index for index, block in enumerate(blocks) if block.article == article_id
    ]
    siblings = defaultdict(list)
    for index in article_indices:
        siblings[blocks[index].parent, blocks[index].tag].append(index)
    body_indices = max(
        siblings.values(),
        key=lambda indices: sum(weights[i] for i in indices),
        default=[],
    )
    if article_id:
        return body_indices, set(article_indices)

    headlines = [
        i
        for i in article_indices
        if blocks[i].tag == "h1" and weights[i] and i < body_indices[0]
    ]
    enclosing_sections = (
        span
        for span in page.sections
        if headlines[-1] in span and body_indices[-1] in span
    )
    section = next(enclosing_sections, None) if headlines else None
    return body_indices, section and set(article_indices).intersection(section)


def _select_main_text(
    page: Page,
    page_frequencies: Sequence[int],
    host_pages: int,
    rules: BoilerplateRules,
) -> tuple[str, int]:
    """Return the main text and the number of blocks removed as repeats."""
    body_indices, article_indices = _find_article(page, page_frequencies)
    # The lowest page frequency in the body is the number of pages that contain this same article.
    n_copies = min((page_frequencies[index] for index in body_indices), default=1)
    template_threshold = max(rules.template_pages, rules.template_share * host_pages)
    prose_indices = {
        *body_indices,
        *(
            index
            for index in article_indices or ()
            if page.blocks[index].tag in PROSE_TAGS
        ),
    }

    text_blocks, n_repeated = [], 0
    for index, (block, frequency) in enumerate(zip(page.blocks, page_frequencies)):
        is_template = frequency >= template_threshold and (
            frequency > n_copies or not article_indices
        )
        if is_template or (frequency > n_copies and index not in prose_indices):
            n_repeated += 1
            continue
        # Comments and rotating ads are unique to a page, so only the markup can identify them.
        is_menu_candidate = block.tag == "li" or index not in prose_indices
        is_menu = is_menu_candidate and block.link_share > rules.max_link_share
        is_outside_article = (
            index not in article_indices if article_indices else block.article != 0
        )
        if not (block.furniture or is_menu or is_outside_article):
            text_blocks.append(block.text)
    return "\n".join(text_blocks), n_repeated


def _extract_batch(
    rules: BoilerplateRules,
    htmls: pa.Array,
    repeats: pa.Array,
    host_page_counts: pa.Array,
) -> list:
    rows = []
    for html, page_repeats, host_pages in zip(
        htmls.to_pylist(), repeats.to_pylist(), host_page_counts.to_pylist()
    ):
        page = Page(html)
        page_frequencies = [1] * len(page.blocks)
        for repeat in page_repeats or ():
            for index in range(repeat["first"], repeat["first"] + repeat["blocks"]):
                page_frequencies[index] = max(page_frequencies[index], repeat["spread"])
        text, n_repeated = _select_main_text(
            page, page_frequencies, host_pages or 1, rules
        )
        rows.append((text, len(text), len(page.blocks), n_repeated))
    return list(map(list, zip(*rows)))


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Extract the article text from each row of `pages`, which needs `page_id`, `url` and `html`.

    Blocks covered by substrings repeated on other pages of the same host are removed, except that
    pages duplicating an article retain it. Unique blocks are removed if the markup identifies them
    as boilerplate or places them outside the article. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined with newlines.

    Null HTML is treated as empty, malformed HTML is parsed on a best-effort basis, and long pages
    are not truncated. Pages without a host are not compared with other pages. Every row produces a
    result and counts as a page, even with a null or duplicate id. If two articles tie, the first is
    used. Other columns are ignored, and empty input produces empty output.

    Returns:
        `page_id`, `url`, `text`, `n_chars`, and the page's `n_blocks` and `n_repeated_blocks`.
    """
    pages = pages.select("page_id", "url", "html")
    repeats = materialise_with_cleanup(
        pages.sparkSession, partial(_find_repeats, pages, rules), "page-repeats"
    )
    return with_kernel_columns(
        join_on_row_key(pages, _key(), repeats),
        [sanitise_text("html"), F.col("repeats"), F.col("host_pages")],
        partial(_extract_batch, rules),
        "text string, n_chars bigint, n_blocks bigint, n_repeated_blocks bigint",
        drop=["html", "repeats", "host_pages"],
    )
